"""Small synthetic test corpora with text generated from random syllables."""

import random
import re
import string
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "ka lo mi ne ru sta ven dor il ä é".split()
_STOP_WORDS = "the of and to in is".split()
_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, num_words: int, per_line: int = 12) -> str:
    """Generate text whose lines and long n-grams are unique, both within the text and across seeds."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(_STOP_WORDS)
            if i % 3 == 1
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 5)))
        )
        for i in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + per_line]).capitalize() + "."
        for i in range(0, num_words, per_line)
    )


def make_near_duplicate(text: str, seed: int, num_changes: int) -> str:
    """Return a copy of the text with `num_changes` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_changes):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) rows with nulls, empty and very long texts, unusual whitespace, and duplicate IDs and rows."""
    shared_text = generate_text(1, 72)
    base_text = generate_text(2, 240)
    return [
        (0, None),
        (1, ""),
        (2, " \t\r\n\v\f \n"),
        (3, "one"),
        (4, "ONE"),
        (5, f"{generate_text(3, 60)}\n{shared_text}\n{generate_text(4, 24)}"),
        (6, f"{shared_text}\n\n{generate_text(5, 48)}\n"),
        (7, base_text),
        (7, base_text),
        (7, make_near_duplicate(base_text, 1, 1)),
        (-8, make_near_duplicate(base_text, 2, 2)),
        (None, generate_text(6, 90)),
        (None, None),
        (9, "again and " * 60),
        (10, "no\u00a0break\u2003here \x1c\x85 😀 e\u0301 İ \0 <|endoftext|>"),
        (2**62, generate_text(7, 30_000) + "\n" + shared_text),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) rows, with some nulls in the other columns."""
    records = [
        (
            doc_id,
            text,
            None,
            None if text is None else f"host{len(text) % 3}",
            None if text is None else len(text),
        )
        for doc_id, text in rows
    ]
    return spark.createDataFrame(records, DOCUMENT_SCHEMA)


def sort_documents(
    rows: Iterable[tuple[int | None, str | None]],
) -> list[tuple[int | None, str | None]]:
    """Sort rows in the order the operators use: by ID (nulls last), then by text (nulls first)."""
    return sorted(
        rows,
        key=lambda row: (row[0] is None, row[0] or 0, row[1] is not None, row[1] or ""),
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^ \t-\r]+", (text or "").translate(_LOWER_ASCII if lower else {})
    )


def find_connected_components(
    items: Sequence, are_linked: Callable
) -> tuple[list[int], list[int]]:
    """Compare all pairs and return each item's component root (lowest reachable index) and degree."""
    neighbours = [
        [j for j, other in enumerate(items) if i != j and are_linked(item, other)]
        for i, item in enumerate(items)
    ]
    roots = list(range(len(items)))
    while roots != (
        new_roots := [
            min(roots[i] for i in (node, *adjacent))
            for node, adjacent in enumerate(neighbours)
        ]
    ):
        roots = new_roots
    return roots, list(map(len, neighbours))
