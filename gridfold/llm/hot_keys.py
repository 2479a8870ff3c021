"""Salted aggregations and joins for tables with skewed keys."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, struct, xxhash64

from gridfold.llm.corpus import unique_column_name
from gridfold.runtime import get_shuffle_partitions, materialize_with_metrics, row_bytes

LOOKUP_BROADCAST_BYTES = 32 * 1024 * 1024


def salt(df: DataFrame, spread_by: Column | str) -> Column:
    """Return a salt that spreads the rows of a single key across all shuffle partitions."""
    return pmod(xxhash64(spread_by), lit(get_shuffle_partitions(df.sparkSession)))


def with_group_totals(
    rows: DataFrame,
    key: str,
    spread_by: str,
    **totals: tuple[Callable[[Column | str], Column], Column | str]
) -> DataFrame:
    """Add per-key aggregates to each row, using salting to avoid shuffling all of a key's rows to one partition.

    Each aggregate is a pair such as ``(F.min, "id")``, whose function must also be able to merge its partial results.
    Rows with a null key are dropped.
    """
    salted = rows.withColumn("salt", salt(rows, spread_by))
    partial = salted.groupBy(key, "salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in totals.items())
    )
    key_window = Window.partitionBy(key)
    merged = partial.withColumns(
        {name: agg_fn(name).over(key_window) for name, (agg_fn, _) in totals.items()}
    )
    return salted.join(merged.hint("merge"), [key, "salt"]).drop("salt")


class LookupTable:
    """A materialized table with a flat schema and one row per key, whose size determines the join strategy."""

    def __init__(self, table: DataFrame, key: str):
        self.table, metrics = materialize_with_metrics(
            table, size=F.sum(row_bytes(table))
        )
        self._key = key
        self._is_small = (metrics["size"] or 0) <= LOOKUP_BROADCAST_BYTES

    def join(
        self, rows: DataFrame, key: Column, output_col: str, spread_by: Column | str
    ) -> DataFrame:
        """Left-join the table on ``key``, adding the matched row as the struct ``output_col`` (null if unmatched).

        Small tables are broadcast. Large tables use a salted join that replicates each lookup row only for the salts
        that occur with its key in ``rows``.
        """
        entries = self.table.select(struct("*").alias(output_col))
        key_matches = key == col(output_col)[self._key]
        if self._is_small:
            return rows.join(broadcast(entries), key_matches, "left")
        row_salt = salt(rows, spread_by)
        salt_col = unique_column_name(rows, "asked_salt")
        salted_keys = rows.select(
            key.alias("asked_key"), row_salt.alias(salt_col)
        ).distinct()
        replicated = salted_keys.join(
            entries.hint("merge"), col("asked_key") == col(output_col)[self._key]
        ).drop("asked_key")
        return rows.join(
            replicated.hint("merge"), key_matches & (row_salt == col(salt_col)), "left"
        ).drop(salt_col)
