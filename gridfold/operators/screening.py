"""Constraint validation for the series tables: column types, maximum label length and unique keys.

As in a relational unique index, a key that contains a null never conflicts with another key.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    expr,
    raise_error,
    when,
    xxhash64,
)

from gridfold.catalog import ZONE_TYPES
from gridfold.functions.values import all_not_null
from gridfold.runtime import (
    fits_broadcast,
    materialize_with_metrics,
    materialize_for_join,
    new_scratch_dir,
    row_bytes,
    estimate_task_count,
)
from gridfold.schemas import MAX_LABEL_LENGTH, TableFamily


class Verdicts(NamedTuple):
    """Validation result: input rows split into accepted rows and rejected rows with their ``reason``."""

    accepted: DataFrame
    refused: DataFrame

    @classmethod
    def by(cls, rows: DataFrame, reason: Column) -> "Verdicts":
        """Split the rows, rejecting those whose ``reason`` isn't null."""
        return cls(
            rows.filter(reason.isNull()),
            rows.withColumn("reason", reason).filter("reason IS NOT NULL"),
        )

    def then(self, next_result: "Verdicts") -> "Verdicts":
        """Combine with the result of a subsequent check on the rows accepted so far."""
        return Verdicts(
            next_result.accepted, self.refused.unionByName(next_result.refused)
        )


def conform_to_schema(rows: DataFrame, family: TableFamily) -> DataFrame:
    """Select the table family's columns by name, in schema order, and cast them to the schema's types."""
    label_exprs = (
        f"string({label}) AS {label}" for label in ("zone_type", *family.labels)
    )
    return rows.selectExpr(*label_exprs, "date(date) AS date", "double(value) AS value")


def has_long_label(family: TableFamily) -> Column:
    """Return true if any label is longer than ``MAX_LABEL_LENGTH`` characters; never null."""
    lengths = ", ".join(f"length({label})" for label in family.labels)
    return expr(f"greatest(0, {lengths}) > {MAX_LABEL_LENGTH}")


def conform_to_schema_strict(rows: DataFrame, family: TableFamily) -> DataFrame:
    """Apply ``conform_to_schema`` to rows expected to be valid: an overlong label fails any job that evaluates them."""
    length_error = raise_error(
        f"The {family.name} tables take no label over {MAX_LABEL_LENGTH} characters"
    )
    return conform_to_schema(rows, family).withColumn(
        "name", when(has_long_label(family), length_error).otherwise(col("name"))
    )


def validate_labels(rows: DataFrame, family: TableFamily) -> Verdicts:
    """Reject rows whose labels exceed the length limit, with reason ``long_label``."""
    return Verdicts.by(rows, when(has_long_label(family), "long_label"))


def validate_zone_types(rows: DataFrame) -> Verdicts:
    """Reject rows with an unrecognised zone type, with reason ``unknown_zone_type``."""
    return Verdicts.by(
        rows, when(~col("zone_type").isin(*ZONE_TYPES), "unknown_zone_type")
    )


def key_clashes(rows: DataFrame, family: TableFamily, stored: DataFrame) -> DataFrame:
    """Return the non-null keys in ``rows`` that are duplicated (``batch_rows``) or ``already_stored``.

    Both inputs go through one aggregation, so duplicates are combined before the shuffle, however many there are.
    """
    all_keys = rows.selectExpr(*family.key, "false AS stored").union(
        stored.selectExpr(*family.key, "true")
    )
    return (
        all_keys.filter(all_not_null(family.key))
        .groupBy(*family.key)
        .agg(
            expr("count_if(NOT stored) AS batch_rows"),
            expr("bool_or(stored) AS already_stored"),
        )
        .filter("batch_rows > 1 OR (batch_rows = 1 AND already_stored)")
    )


def validate_rows(
    rows: DataFrame,
    family: TableFamily,
    stored: DataFrame | None = None,
    doubtful: DataFrame | None = None,
) -> Verdicts:
    """Validate rows individually: reject for ``long_label`` first, then the rest for ``repeated_key`` or ``stored_key``.

    ``doubtful`` is the subset of rows that may have duplicate keys. If it is given and ``stored`` is not, only its
    keys are shuffled. Reading the result triggers no further shuffle, however many keys conflict.
    """
    label_result = validate_labels(rows, family)
    candidates = validate_labels(
        rows if doubtful is None or stored is not None else doubtful, family
    ).accepted
    stored_keys = (
        (rows.limit(0) if stored is None else stored)
        .select(*family.key)
        .filter(all_not_null(family.key))
    )
    conflicts = _try_broadcast_conflicts(candidates, family, stored_keys)
    if conflicts is None:
        annotated = _with_key_occurrences(label_result.accepted, family, stored_keys)
    else:
        annotated = label_result.accepted.join(conflicts, list(family.key), "left")
    reason = when(expr("batch_rows > 1"), "repeated_key").when(
        col("already_stored"), "stored_key"
    )
    accepted, rejected = Verdicts.by(annotated, reason)
    return label_result.then(
        Verdicts(
            accepted.select(*rows.columns), rejected.select(*rows.columns, "reason")
        )
    )


def validate_batches(
    rows: DataFrame, batch_key: Sequence[str], family: TableFamily, stored: DataFrame
) -> DataFrame:
    """Return each batch's row count (``offered_rows``) and the ``reason`` to reject the whole batch, or null.

    The reason is the first that applies to any of its rows: ``long_label``, ``repeated_key`` (checked across all
    batches), or ``stored_key``. No batch's result depends on another's, so the order of batches doesn't matter.
    """
    reason = (
        when(bool_or(has_long_label(family)), "long_label")
        .when(F.max("batch_rows") > 1, "repeated_key")
        .when(bool_or("already_stored"), "stored_key")
    )
    return (
        rows.join(
            materialize_for_join(key_clashes(rows, family, stored)),
            list(family.key),
            "left",
        )
        .groupBy(*batch_key)
        .agg(count("*").alias("offered_rows"), reason.alias("reason"))
    )


def _try_broadcast_conflicts(
    rows: DataFrame, family: TableFamily, stored_keys: DataFrame
) -> DataFrame | None:
    """Return ``key_clashes`` for a broadcast join, or None if the conflicts or stored keys are too large to broadcast."""
    if not fits_broadcast(
        stored_keys.agg(F.sum(row_bytes(stored_keys))).first()[0] or 0
    ):
        return None
    conflicts = key_clashes(rows, family, stored_keys)
    conflicts, metrics = materialize_with_metrics(
        conflicts, size=F.sum(row_bytes(conflicts))
    )
    if not metrics["size"]:
        return conflicts.limit(0)
    return broadcast(conflicts) if fits_broadcast(metrics["size"]) else None


def _with_key_occurrences(
    rows: DataFrame, family: TableFamily, stored_keys: DataFrame
) -> DataFrame:
    """Add ``batch_rows`` and ``already_stored`` to rows with a non-null key, using one shuffle of both inputs.

    Rows are partitioned by series, so the result compresses well when written to shared storage as Parquet.
    """
    spark = rows.sparkSession
    has_complete_key = all_not_null(family.key)
    incoming = rows.filter(has_complete_key).selectExpr("*", "false AS stored")
    is_stored = col("stored")
    combined = incoming.unionByName(
        stored_keys.selectExpr("*", "true AS stored"), allowMissingColumns=True
    )
    key_window = Window.partitionBy("series", *family.key)
    scratch_dir = new_scratch_dir(spark)
    annotated = (
        combined.withColumn(
            "series", xxhash64(*(name for name in family.key if name != "date"))
        )
        .repartition(estimate_task_count(spark, combined.count()), "series")
        .select(
            "*",
            count_if(~is_stored).over(key_window).alias("batch_rows"),
            bool_or(is_stored).over(key_window).alias("already_stored"),
        )
        .filter(~is_stored)
        .drop("series", "stored")
    )
    annotated.write.parquet(scratch_dir)
    return (
        spark.read.schema(annotated.schema)
        .parquet(scratch_dir)
        .unionByName(rows.filter(~has_complete_key), allowMissingColumns=True)
    )
