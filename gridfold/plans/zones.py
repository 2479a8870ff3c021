"""Jobs that build and maintain the zone table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, lit

from gridfold.functions.crs import (
    NATIONAL_ATLAS,
    SATELLITE_SINUSOIDAL,
    transform_points,
)
from gridfold.functions.names import extract_zone_id, zone_slug
from gridfold.operators.screening import Verdicts
from gridfold.runtime import materialize, run_concurrently
from gridfold.schemas import ZONE_KEY
from gridfold.sinks.outputs import Outputs
from gridfold.sources.geojson import scan_zone_files
from gridfold.sources.inbox import read_inbox
from gridfold.sources.tables import read_table, read_tables

DEFAULT_STATE = "Norvale"

_INCOMPLETE_REASON_SQL = (
    "CASE WHEN id IS NULL THEN 'no_id' WHEN geometry IS NULL THEN 'no_outline' END"
)


def zone_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the GeoJSON boundary files in the inbox into a zone table, one row per feature."""
    features, unreadable_files = scan_zone_files(read_inbox(spark, data_dir))
    outputs = Outputs(spark, out_dir)
    zones, _ = run_concurrently(
        spark,
        lambda: outputs.save("delivered_zones", features.drop("source_id")),
        lambda: outputs.report("unreadable_zone_files", unreadable_files),
    )
    outputs.report(
        "incomplete_features",
        Verdicts.by(zones, expr(_INCOMPLETE_REASON_SQL)).refused.drop("geometry"),
    )
    return zones


def tribal_id_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each incoming tribal zone's id under all three id schemes and match them against the zone table."""
    inbox = read_inbox(spark, data_dir).filter(col("path").endswith("/tribes.geojson"))
    known_zones = read_table(spark, data_dir, "zones").filter("zone_type = 'tribes'")
    candidate_ids = {
        "slug": zone_slug("name"),
        "bare_slug": zone_slug("name", all_apostrophes=True),
        "token": extract_zone_id("source_id"),
    }
    features = scan_zone_files(inbox).rows.withColumns(candidate_ids)
    for id_col in candidate_ids:
        features = features.join(
            known_zones.selectExpr(f"id AS {id_col}", f"id AS known_{id_col}"),
            id_col,
            "left",
        )
    return features.select(
        "path",
        "position",
        "name",
        *candidate_ids,
        coalesce(*(f"known_{id_col}" for id_col in candidate_ids)).alias("zone_id"),
        expr("(slug = bare_slug AND slug = token) IS TRUE").alias("all_agree"),
    )


def county_zones(
    spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE
) -> DataFrame:
    """Build zones from one state's counties in the national boundary file, reprojected to longitude and latitude."""
    return _select_state_counties(read_table(spark, data_dir, "county_outlines"), state)


def county_zone_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Upsert a new release of one state's counties into the zone table, and return it with a ``change`` column.

    Rows with a null id or geometry, and all rows of an id with conflicting versions, are reported and skipped.
    """
    outlines, zones = read_tables(spark, data_dir, "county_outlines", "zones")
    incoming_df = _select_state_counties(outlines.distinct(), state)
    version_counts = (
        incoming_df.filter("geometry IS NOT NULL")
        .groupBy("id")
        .agg(count("*").alias("versions"))
    )
    reject_reason = coalesce(
        expr(_INCOMPLETE_REASON_SQL), expr("if(versions > 1, 'disputed', NULL)")
    )
    valid_df, rejected_df = Verdicts.by(
        materialize(incoming_df.join(version_counts, "id", "left")), reject_reason
    )
    merged_df = (
        zones.withColumn("known", lit(True))
        .join(
            valid_df.selectExpr(
                *ZONE_KEY, "name AS new_name", "geometry AS new_geometry"
            ),
            list(ZONE_KEY),
            "full",
        )
        .selectExpr(
            *ZONE_KEY,
            "if(new_geometry IS NULL, name, new_name) AS name",
            "coalesce(new_geometry, geometry) AS geometry",
            "CASE WHEN new_geometry IS NULL THEN 'kept' WHEN known THEN 'updated' ELSE 'inserted' END AS change",
        )
    )
    outputs = Outputs(spark, out_dir)
    saved_df, _ = run_concurrently(
        spark,
        lambda: outputs.save("zones", merged_df),
        lambda: outputs.report("refused_counties", rejected_df.drop("versions")),
    )
    return saved_df


def reproject_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject zone geometries to the sinusoidal CRS of the 500 m satellite products."""
    zones = read_table(spark, data_dir, "zones")
    return zones.withColumn(
        "geometry", transform_points("geometry", SATELLITE_SINUSOIDAL.from_degrees)
    )


def _select_state_counties(outlines: DataFrame, state: str) -> DataFrame:
    return outlines.filter(col("state_name") == state).select(
        lit("county").alias("zone_type"),
        col("county_name").alias("name"),
        col("county_fips").alias("id"),
        transform_points("geometry", NATIONAL_ATLAS.to_degrees).alias("geometry"),
    )
