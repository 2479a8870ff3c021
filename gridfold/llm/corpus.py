"""Wrap a text DataFrame with the unique row numbers and size statistics that the operators require."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    count,
    count_distinct,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from gridfold.llm.words import BATCH_BYTES, ROW_BYTES, text_batches
from gridfold.runtime import materialize, new_scratch_dir

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Corpus:
    """Documents with unique row numbers assigned in ID order.

    Unique integer IDs are used directly. Otherwise, row numbers are generated once and materialized to shared storage.
    """

    def __init__(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"):
        doc_sizes = docs.select(
            F.col(id_col).alias("id"), octet_length(text_col).alias("size")
        )
        self.count, distinct_ids, text_bytes = doc_sizes.agg(
            count("*"), count_distinct("id"), F.sum("size")
        ).first()
        self.size = (text_bytes or 0) + ROW_BYTES * self.count
        self.id_col = id_col
        self.text_col = text_col
        self.columns = docs.columns
        self._number = unique_column_name(docs, "row_number")
        if distinct_ids == self.count and isinstance(
            doc_sizes.schema["id"].dataType, IntegralType
        ):
            self._docs = docs.withColumn(self._number, F.col(id_col).cast("long"))
        else:
            # Break remaining ties by source partition so the sort can spread identical rows across tasks.
            tie_cols = [text_col, self._number] if distinct_ids < self.count else []
            ordered = docs.withColumn(self._number, spark_partition_id()).orderBy(
                asc_nulls_last(id_col), *tie_cols
            )
            self._docs = materialize(
                ordered.withColumn(self._number, monotonically_increasing_id())
            )

    def select(self, **columns: Column | str) -> DataFrame:
        """Select each document's row number as ``row``, along with the given column expressions."""
        aliased = (
            (F.col(value) if isinstance(value, str) else value).alias(name)
            for name, value in columns.items()
        )
        return self._docs.select(F.col(self._number).alias("row"), *aliased)

    def block_count(self, block_bytes: int = BATCH_BYTES) -> int:
        """Return the number of blocks of ``block_bytes`` needed to hold the corpus."""
        return self.size // block_bytes + 1

    def blocks(
        self, block_bytes: int = BATCH_BYTES, **columns: Column | str
    ) -> DataFrame:
        """Select ``row``, ``text`` and a ``block`` ID, hashed from the row number so content cannot cause skew."""
        block = pmod(xxhash64("row"), lit(self.block_count(block_bytes)))
        return self.select(text=self.text_col, **columns).withColumn("block", block)

    def attach(self, results: DataFrame) -> DataFrame:
        """Left-join ``results`` onto the documents by ``row``, which must be unique in ``results``."""
        keyed = results.withColumnRenamed("row", self._number)
        result_cols = [name for name in keyed.columns if name != self._number]
        return (
            self._docs.drop(*result_cols)
            .join(keyed.hint("merge"), self._number, "left")
            .drop(self._number)
        )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name += "_"
    return name


def column_named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def apply_text_udf(
    func: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF over size-bounded batches. The first column must contain the text."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in text_batches(batch.field(0)):
                yield func(*batch[batch_slice].flatten())
                pa.default_memory_pool().release_unused()

    fields = (
        (F.col(col) if isinstance(col, str) else col).alias(f"_{i}")
        for i, col in enumerate(columns)
    )
    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()(struct(*fields))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and reuse it throughout ``body``, including inside higher-order function lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each action in this context finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def stored(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage as Parquet and read it back, so it survives executor loss."""
    spark = df.sparkSession
    path = new_scratch_dir(df.sparkSession)
    with releasing_shuffles(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
