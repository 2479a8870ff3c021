"""Data quality audits for zones and stored tables, and repair of stored zone labels."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    add_months,
    col,
    expr,
    lag,
    lit,
    monotonically_increasing_id,
    when,
)

from gridfold.functions.dates import month_number
from gridfold.functions.values import all_not_null
from gridfold.functions.variables import is_yearly
from gridfold.operators.outlines import find_geometry_issues
from gridfold.operators.series import clean_historical_rows
from gridfold.runtime import (
    materialize,
    materialize_for_join,
    run_concurrently,
    union_all,
)
from gridfold.schemas import (
    FAMILIES,
    MAX_LABEL_LENGTH,
    SERIES_KEY,
    ZONE_KEY,
    TableFamily,
)
from gridfold.sinks.outputs import Outputs
from gridfold.sources.tables import read_table, read_tables


def stored_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of missing months between each monthly series' first and last value, to plan backfills."""
    monthly_df = clean_historical_rows(
        read_table(spark, data_dir, "stored_historical")
    ).filter(~is_yearly(col("variable")))
    return (
        monthly_df.withColumn(
            "previous",
            lag("date").over(Window.partitionBy(*SERIES_KEY).orderBy("date")),
        )
        .select(
            *SERIES_KEY,
            add_months("previous", 1).alias("gap_start"),
            add_months("date", -1).alias("gap_end"),
            (month_number("date") - month_number("previous") - 1).alias("months"),
        )
        .filter("months > 0")
    )


def stored_zone_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored tables with the zones, flagging unknown ids, zones never loaded and outdated names."""
    zones, *stored_dfs = read_tables(
        spark, data_dir, "zones", *(family.input_table for family in FAMILIES)
    )
    known_zones = zones.selectExpr(*ZONE_KEY, "name AS zone_name", "true AS listed")
    status_sql = """
        CASE WHEN listed IS NULL THEN 'unknown_zone'
             WHEN stored_rows = 0 THEN 'not_loaded'
             WHEN other_name_rows > 0 THEN 'outdated_name'
             ELSE 'ok' END AS status
    """
    audits = [
        stored.filter("id IS NOT NULL")
        .groupBy(*ZONE_KEY, "name")
        .count()
        .join(known_zones, list(ZONE_KEY), "full")
        .groupBy(*ZONE_KEY, "listed")
        .agg(
            expr("sum(coalesce(count, 0)) AS stored_rows"),
            expr(
                "sum(if(listed AND NOT name <=> zone_name, coalesce(count, 0), 0)) AS other_name_rows"
            ),
        )
        .selectExpr(
            f"'{family.name}' AS family",
            *ZONE_KEY,
            status_sql,
            "stored_rows",
            "other_name_rows",
        )
        for family, stored in zip(FAMILIES, stored_dfs)
    ]
    return union_all(audits)


def stored_zone_relabel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update stored rows to their zone's current name, and merge tribal series whose ids differ only in apostrophes.

    Returns all rows of the eight tables with a ``change`` status: kept, renamed, rekeyed, unknown_zone or refused.
    A change is refused if the new label is too long or the new key would collide with a row that has another id.
    """
    zones, *stored_dfs = read_tables(
        spark, data_dir, "zones", *(family.input_table for family in FAMILIES)
    )
    outputs = Outputs(spark, out_dir)
    relabel_tasks = (
        partial(_relabel_family, outputs, zones, *pair)
        for pair in zip(FAMILIES, stored_dfs)
    )
    future, historical = run_concurrently(spark, *relabel_tasks)
    return future.unionByName(historical, allowMissingColumns=True)


def zone_outline_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid rings, misplaced holes and overlapping polygons in active and draft zones."""
    zones, drafts = read_tables(spark, data_dir, "zones", "zone_drafts")
    all_zones = drafts.unionByName(zones, allowMissingColumns=True)
    outlines = materialize(
        all_zones.withColumn("outline", monotonically_increasing_id())
    )
    issues = find_geometry_issues(outlines).join(
        outlines.select("outline", "draft_id", *ZONE_KEY), "outline"
    )
    return issues.select(
        "draft_id", *ZONE_KEY, "polygon", "ring", "other_polygon", "problem"
    )


def _relabel_family(
    outputs: Outputs, zones: DataFrame, family: TableFamily, stored: DataFrame
) -> DataFrame:
    tables = outputs.series(family).adopt(stored)
    id_mapping = materialize_for_join(
        _resolve_zone_ids(tables.read().select(*ZONE_KEY).distinct(), zones)
    )
    mapped_df = tables.read().join(id_mapping, list(ZONE_KEY), "left")

    new_key = ["zone_id" if name == "id" else name for name in family.key]
    conflicting_keys = materialize_for_join(
        mapped_df.filter(all_not_null(family.key))
        .join(id_mapping.filter("id != zone_id"), ["zone_type", "zone_id"], "left_semi")
        .groupBy(new_key)
        .agg(expr("min(id) != max(id) AS is_contested"))
        .filter("is_contested")
    )
    change_sql = f"""
        CASE WHEN zone_id IS NULL THEN 'unknown_zone'
             WHEN id = zone_id AND name <=> zone_name THEN 'kept'
             WHEN greatest(length(zone_id), length(zone_name)) > {MAX_LABEL_LENGTH} THEN 'refused'
             WHEN id = zone_id THEN 'renamed'
             WHEN is_contested THEN 'refused'
             ELSE 'rekeyed' END
    """
    has_changed = col("change").isin("renamed", "rekeyed")
    label_cols = {
        name: when(has_changed, col(f"zone_{name}")).otherwise(col(name))
        for name in ("id", "name")
    }
    relabelled_df = (
        mapped_df.join(conflicting_keys, new_key, "left")
        .withColumn("change", expr(change_sql))
        .withColumns(label_cols)
    )
    rejected_df = relabelled_df.filter("change = 'refused'")
    run_concurrently(
        outputs.spark,
        lambda: tables.relabel(relabelled_df, has_changed),
        lambda: outputs.report(
            f"{family.name}_unknown_zones",
            mapped_df.filter("zone_id IS NULL").groupBy(*ZONE_KEY).count(),
        ),
        lambda: outputs.report(
            f"{family.name}_unrepaired_rows", rejected_df.select(*family.columns)
        ),
    )
    return relabelled_df.select(
        lit(family.name).alias("family"), *family.columns, "change"
    )


def _resolve_zone_ids(stored_ids: DataFrame, zones: DataFrame) -> DataFrame:
    """Map each stored id to its zone by exact match, falling back to a unique tribal match that ignores apostrophes."""
    normalized_id = expr("if(zone_type = 'tribes', replace(id, chr(39)), id)").alias(
        "bare_id"
    )
    candidates = zones.select(
        "zone_type",
        normalized_id,
        expr("struct(id AS zone_id, name AS zone_name) AS zone"),
    )
    exact_match = "max(if(id = zone.zone_id, zone, NULL))"
    unique_match = "if(count(*) = 1, max(zone), NULL)"
    return (
        stored_ids.select("*", normalized_id)
        .join(candidates, ["zone_type", "bare_id"])
        .groupBy(*ZONE_KEY)
        .agg(expr(f"coalesce({exact_match}, {unique_match}) AS zone"))
        .select(*ZONE_KEY, "zone.*")
    )
