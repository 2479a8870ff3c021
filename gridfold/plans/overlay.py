"""Spatial overlay jobs that intersect zones with grids and with other zones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array

from gridfold.operators.grids import get_grids_by_id, get_referenced_grids, list_grids
from gridfold.operators.spans import (
    centre_spans,
    coverage_spans,
    explode_spans,
    span_length,
)
from gridfold.operators.weather import DailyWeather
from gridfold.operators.zonal import ZoneIndex, fill_missing_zones
from gridfold.runtime import materialize, run_concurrently
from gridfold.schemas import CELL_KEY, ZONE_KEY
from gridfold.sources.tables import read_tables


def cell_zone_join(
    spark: SparkSession,
    data_dir: str,
    grid_ids: tuple[str, ...] = ("weather", "projection"),
) -> DataFrame:
    """Assign each cell of the given grids, with or without data, to every zone that contains its centre."""
    grids, zones = read_tables(spark, data_dir, "grids", "zones")
    return explode_spans(centre_spans(zones, get_grids_by_id(grids, *grid_ids))).select(
        "grid_id", *ZONE_KEY, "cx", "cy"
    )


def cell_zone_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each cell that appears in any image by the exact fraction of its area inside each zone."""
    pixels, scenes, grids, zones = read_tables(
        spark, data_dir, "scene_pixels", "scenes", "grids", "zones"
    )
    cells = pixels.join(scenes, "scene_id").select(*CELL_KEY).distinct()
    zone_index = ZoneIndex.by_coverage(zones, get_referenced_grids(grids, scenes))
    return zone_index.attach(cells).select("grid_id", *ZONE_KEY, "cx", "cy", "weight")


def zone_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each zone's cells on every grid, by centre and by area coverage, to find zones a grid can't resolve.

    A zone that contains no cell centre gets null weather values from the cell-centre method and needs area weighting.
    """
    grids, zones = read_tables(spark, data_dir, "grids", "zones")
    grid_list = list_grids(grids)
    centre_counts = centre_spans(zones, grid_list).withColumn(
        "held_cells", span_length()
    )
    coverage_counts = coverage_spans(zones, grid_list).withColumn(
        "covered_cells", span_length() * col("weight")
    )
    counts = (
        centre_counts.unionByName(coverage_counts, allowMissingColumns=True)
        .groupBy(*ZONE_KEY, "grid_id")
        .agg(
            F.sum("held_cells").alias("held_cells"),
            F.sum("covered_cells").alias("covered_cells"),
        )
    )
    return fill_missing_zones(
        counts, zones.select(*ZONE_KEY), grids.select("grid_id"), (*ZONE_KEY, "grid_id")
    ).fillna(0)


def zone_overlap(
    spark: SparkSession, data_dir: str, grid_id: str = "fine"
) -> DataFrame:
    """Build a crosswalk from counties to the other zones that overlap them, measuring area in grid cells."""
    grids, zones = read_tables(spark, data_dir, "grids", "zones")
    zone_index = ZoneIndex.by_centre(zones, get_grids_by_id(grids, grid_id))
    county_sizes = (
        zone_index.spans.filter("zone_type = 'county'")
        .groupBy(col("id").alias("own_id"))
        .agg(F.sum(span_length()).alias("county_cells"))
    )
    return (
        zone_index.shared_cells("county")
        .join(county_sizes.hint("merge"), "own_id")
        .selectExpr(
            "own_id AS county_id",
            *ZONE_KEY,
            "shared_cells",
            "shared_cells / county_cells AS county_fraction"
        )
    )


def county_tiling_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weather cells that fall in no county (``gap``) or in more than one (``overlap``)."""
    cells, grids, zones = read_tables(
        spark, data_dir, "weather_cells", "grids", "zones"
    )
    weather = DailyWeather(cells)
    distinct_cells, county_index = run_concurrently(
        spark,
        lambda: materialize(weather.readings().select(*CELL_KEY).distinct()),
        lambda: ZoneIndex.by_centre(
            zones.filter("zone_type = 'county'"),
            get_referenced_grids(grids, weather.layers),
        ),
    )
    return (
        county_index.attach(distinct_cells)
        .unionByName(distinct_cells, allowMissingColumns=True)
        .groupBy(*CELL_KEY)
        .agg(sort_array(collect_list("id")).alias("county_ids"))
        .filter("size(county_ids) != 1")
        .selectExpr(
            *CELL_KEY,
            "if(size(county_ids) = 0, 'gap', 'overlap') AS problem",
            "county_ids"
        )
    )
