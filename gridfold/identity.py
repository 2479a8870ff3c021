"""Input fingerprints, used to detect whether a job's input has changed between runs."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, isnull, xxhash64


class InputChangedError(RuntimeError):
    """Raised when a run can't be resumed because its output directory was written from different input."""


def content_digest(*columns: str) -> Column:
    """Return an aggregate expression that hashes these columns, independent of row order and partitioning."""
    row_hash = xxhash64(*columns, *map(isnull, columns)).cast("decimal(28, 0)")
    return concat_ws("_", count("*"), F.sum(row_hash))


def fingerprint(df: DataFrame) -> str:
    """Compute the ``content_digest`` of an entire DataFrame."""
    return df.agg(content_digest(*df.columns)).first()[0]


def fingerprint_files(*dfs: DataFrame) -> str:
    """Fingerprint the DataFrames' input files from file metadata, without reading their contents."""
    paths = [unquote(uri) for df in dfs for uri in df.inputFiles()]
    return fingerprint(
        dfs[0].sparkSession.read.load(paths, "binaryFile").drop("content")
    )
