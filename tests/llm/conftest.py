import pytest

from gridfold.llm import hot_keys


@pytest.fixture(params=["broadcast", "salted"])
def either_lookup(request, monkeypatch):
    """Run a test twice: with the default broadcast threshold, and with broadcasting disabled to force salted joins."""
    if request.param == "salted":
        monkeypatch.setattr(hot_keys, "LOOKUP_BROADCAST_BYTES", -1)
