"""Listing and reading loose files on executors.

Spark's file sources skip empty files and names starting with an underscore, and ``binaryFile`` can only read whole
files. Here a file is identified by a ``root`` directory and a relative ``path``, and any byte range can be read.
"""

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, struct

from gridfold.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Directories down to this depth are distributed across tasks, which then list the deeper levels recursively.
_DISTRIBUTED_LISTING_LEVELS = 2
_LOOKAHEAD_BYTES = 64 * 1024
_ENTRY_SCHEMA = (
    "path string, is_folder boolean, modified_at timestamp_ntz, bytes bigint"
)


def resolve_arrow_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style directory URI, including its scheme, to an Arrow filesystem and path."""
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


class LazyFileBytes:
    """A lazy view of a file's bytes that reads only the requested slices."""

    def __init__(self, root: str, path: str):
        filesystem, root_path = resolve_arrow_filesystem(root)
        self._file = filesystem.open_input_file(f"{root_path}/{path}")

    def __len__(self) -> int:
        return self._file.size()

    def __getitem__(self, byte_range: slice) -> bytes:
        start, stop, _ = byte_range.indices(len(self))
        return self._file.read_at(max(stop - start, 0), start)

    def line_break_from(self, offset: int) -> int:
        """Return the position of the first newline at or after ``offset``, or the file size if there is none."""
        while chunk := self[offset : offset + _LOOKAHEAD_BYTES]:
            if b"\n" in chunk:
                return offset + chunk.index(b"\n")
            offset += len(chunk)
        return len(self)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the files under ``root``, with their ``path``, ``modified_at``, ``bytes`` and ``root``."""

    def expand_directories(entries_df: DataFrame, recursive: bool) -> DataFrame:
        def expand_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, root_path = resolve_arrow_filesystem(root)
            for batch in batches:
                yield batch.filter(
                    [not is_folder for is_folder in batch["is_folder"].to_pylist()]
                )
                for directory in batch["path"].filter(batch["is_folder"]).to_pylist():
                    children = [
                        (
                            entry.path[len(root_path) + 1 :],
                            not entry.is_file,
                            entry.mtime,
                            entry.size,
                        )
                        for entry in filesystem.get_file_info(
                            fs.FileSelector(
                                f"{root_path}/{directory}", recursive=recursive
                            )
                        )
                    ]
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(children, pa.struct(batch.schema))
                    )

        return entries_df.repartition("path").mapInArrow(expand_batches, _ENTRY_SCHEMA)

    entries_df = spark.createDataFrame([("", True, None, None)], _ENTRY_SCHEMA)
    for level in range(_DISTRIBUTED_LISTING_LEVELS + 1):
        entries_df = expand_directories(
            entries_df, recursive=level == _DISTRIBUTED_LISTING_LEVELS
        )
    return (
        entries_df.filter(~col("is_folder"))
        .drop("is_folder")
        .withColumn("root", lit(root))
    )


def read_line_range(start: Column, end: Column) -> Column:
    """Read a loose file's bytes from the first newline at or after ``start`` through the first at or after ``end``.

    A ``start`` of 0 reads from the beginning of the file. Adjacent ranges overlap by one newline, and no line is split.
    Returns null if ``root`` is null.
    """

    def read_range(root: str, path: str, start: int, end: int) -> bytes:
        content = LazyFileBytes(root, path)
        return content[
            start and content.line_break_from(start) : content.line_break_from(end) + 1
        ]

    def read_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for request in batch.to_pylist():
                yield pa.array([request["root"] and read_range(**request)], pa.binary())

    return arrow_udf(read_batches, "binary")(
        struct("root", "path", start.alias("start"), end.alias("end"))
    )
