"""Helpers for reading input tables as streams and writing streams to tables."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, month, quarter, year
from pyspark.sql.types import StructType

from gridfold.identity import InputChangedError
from gridfold.runtime import held
from gridfold.sinks.outputs import Outputs
from gridfold.sinks.table import Step, Table
from gridfold.sources.inbox import PACKED_FILES_TABLE, has_packed_files, loose_files
from gridfold.sources.tables import read_table, table_path
from gridfold.storage import Folder

# Split a backlog into roughly this many micro-batches, so that an interruption loses only part of the work.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
_SMALL_FILE_ROWS = 50_000

BatchWriter = Callable[[DataFrame, Step], None]


def read_table_stream(outputs: Outputs, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream with its declared schema. Rows added later are picked up by the next run.

    A directory is streamed in place. Micro-batches consume whole files, so for a single-file table each run copies
    the new rows to a feed directory of small files. Raises ``InputChangedError`` if rows were removed from that file.
    """
    spark = outputs.spark
    source_df = read_table(spark, data_dir, name)
    stream_dir = table_path(data_dir, name)
    if not Folder(spark, stream_dir).exists():
        stream_dir = f"{outputs.root}/feeds/{name}"
        staged_df = _read_feed_rows(spark, stream_dir, source_df.schema)
        if staged_df is not None and not staged_df.exceptAll(source_df).isEmpty():
            raise InputChangedError(
                f"Rows of {name} that the stream has taken in are gone; give a new output folder"
            )
        _append_to_feed(
            source_df if staged_df is None else source_df.exceptAll(staged_df),
            stream_dir,
        )
    return _read_file_stream(spark, stream_dir, source_df.schema)


def read_inbox_streams(outputs: Outputs, data_dir: str) -> dict[str, DataFrame]:
    """Return streams of the ``loose`` and ``packed`` deliveries, where present, deduplicated by path across the two."""
    spark = outputs.spark
    feed_dir = f"{outputs.root}/feeds/loose_files"
    streams = {}
    if (loose_df := loose_files(spark, data_dir)) is not None:
        staged_df = _read_feed_rows(spark, feed_dir, loose_df.schema)
        _append_to_feed(
            (
                loose_df
                if staged_df is None
                else loose_df.join(staged_df, "path", "left_anti")
            ),
            feed_dir,
        )
        streams["loose"] = _read_file_stream(spark, feed_dir, loose_df.schema)
    if has_packed_files(spark, data_dir) or not streams:
        packed_df = read_table_stream(outputs, data_dir, PACKED_FILES_TABLE)
        staged_df = _read_feed_rows(spark, feed_dir, "path string")
        streams["packed"] = (
            packed_df
            if staged_df is None
            else packed_df.join(staged_df, "path", "left_anti")
        )
    return streams


def run_available_now(
    outputs: Outputs, name: str, stream: DataFrame, write_batch: BatchWriter
) -> None:
    """Run a named stream until all available data is processed. Aggregations emit only updated rows.

    After an interruption Spark replays the last batch with the same ``Step``, which writers use as an idempotency key.
    """
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(
            lambda batch_df, batch_id: write_batch(batch_df, Step(name, batch_id))
        )
        .option("checkpointLocation", f"{outputs.root}/checkpoints/{name}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def make_append_writer(table: Table) -> BatchWriter:
    """Return a writer that appends each batch to a table exactly once."""

    def write_batch(batch_df: DataFrame, step: Step) -> None:
        if not table.has_done(step):
            table.append(batch_df, step)

    return write_batch


def make_merge_writer(
    table: Table, combine: Callable[[DataFrame], DataFrame]
) -> BatchWriter:
    """Return a writer that merges each batch exactly once with the existing rows of the affected partitions.

    ``combine`` reduces any rows with the table's schema to one row per key, so the table itself is the only state.
    """

    def write_batch(batch_df: DataFrame, step: Step) -> None:
        if not table.has_done(step):
            with held(combine(batch_df)) as changes:
                partitions = table.partitions_of(changes)
                table.replace(
                    (
                        combine(table.read(partitions).unionByName(changes))
                        if partitions
                        else changes
                    ),
                    partitions,
                    step,
                )

    return write_batch


def upsert_stream_aggregate(
    outputs: Outputs,
    name: str,
    aggregate: DataFrame,
    key_cols: Sequence[str],
    partitioning: Mapping[str, Column],
) -> DataFrame:
    """Run a streaming aggregation, upserting each batch into the named table by key, and return the table."""
    table = outputs.table(name, partitioning)
    table.create(aggregate.schema)

    def upsert_batch(batch_df: DataFrame, step: Step) -> None:
        # Materialise the batch even if it was already merged, since Spark only saves aggregation state when it runs.
        changes = outputs.save(f"changes/{name}", batch_df)
        if not table.has_done(step):
            table.merge(changes, key_cols, step)

    run_available_now(outputs, name, aggregate, upsert_batch)
    return table.read()


def month_partitioning(date_col: str = "date") -> dict[str, Column]:
    """Return a monthly partition spec for cell-level tables, so that a batch rewrites only the affected months."""
    return {"month": concat_ws("-", year(date_col), month(date_col))}


def quarter_partitioning(date_col: str = "date") -> dict[str, Column]:
    """Return a quarterly partition spec, like ``month_partitioning`` but for the much smaller zone-level tables."""
    return {"quarter": concat_ws("-", year(date_col), quarter(date_col))}


def _read_feed_rows(
    spark: SparkSession, feed_dir: str, schema: StructType | str
) -> DataFrame | None:
    return (
        spark.read.schema(schema).parquet(feed_dir)
        if Folder(spark, feed_dir).exists()
        else None
    )


def _append_to_feed(df: DataFrame, feed_dir: str) -> None:
    """Append rows to a feed directory, targeting one file per core per batch unless the files would be too small."""
    row_count = df.count()
    if not row_count and Folder(df.sparkSession, feed_dir).exists():
        return
    rows_per_batch = row_count // BACKLOG_BATCHES + 1
    files_per_batch = min(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(rows_per_batch / _SMALL_FILE_ROWS),
    )
    df.write.option(
        "maxRecordsPerFile", math.ceil(rows_per_batch / files_per_batch)
    ).parquet(feed_dir, mode="append")


def _read_file_stream(
    spark: SparkSession, stream_dir: str, schema: StructType
) -> DataFrame:
    file_count = len(spark.read.schema(schema).parquet(stream_dir).inputFiles())
    files_per_batch = min(
        max(math.ceil(file_count / BACKLOG_BATCHES), 1), MAX_FILES_PER_BATCH
    )
    return spark.readStream.load(
        stream_dir, "parquet", schema, maxFilesPerTrigger=files_per_batch
    )
