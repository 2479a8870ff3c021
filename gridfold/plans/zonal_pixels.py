"""Zonal pixel statistics: clear coverage, cover change, quantiles and sampled means."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    expr,
    inline,
    lag,
    percentile_approx,
    sqrt,
    stddev_samp,
    try_divide,
    xxhash64,
)

from gridfold import catalog
from gridfold.functions.dates import month_start
from gridfold.operators.grids import get_referenced_grids
from gridfold.operators.imagery import ImageCollection
from gridfold.operators.zonal import ZoneIndex, fill_missing_zones
from gridfold.plans.extraction import IMAGE_INPUTS
from gridfold.runtime import materialize_for_join
from gridfold.schemas import CELL_KEY, ZONE_KEY
from gridfold.sources.tables import read_tables

# The relative rank error of the quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 400


def zone_clear_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed and clear area, in cells, per zone and scene, as a measure of zonal mean reliability."""
    collection, index, _ = _load_collection_and_index(
        spark, data_dir, catalog.MASKED_PRODUCTS, ZoneIndex.by_coverage
    )
    return (
        index.attach(collection.pixels())
        .groupBy(*ZONE_KEY, "scene_id", "product", "ts")
        .agg(
            F.sum("weight").alias("seen"),
            expr("sum(if(clear, weight, 0))").alias("clear"),
        )
        .withColumn("clear_fraction", expr("least(clear / seen, 1)"))
    )


def cover_change(
    spark: SparkSession, data_dir: str, min_change: float = 10.0
) -> DataFrame:
    """Compare each cover scene with the previous one per zone and band, using pixels that are valid in both.

    Cells count as lost or gained if their cover changed by at least ``min_change`` percentage points.
    """
    collection, index, _ = _load_collection_and_index(
        spark, data_dir, [catalog.COVER], ZoneIndex.by_centre
    )
    bands = catalog.COVER.bands
    pixels = collection.masked_pixels().select(
        "scene_id", *CELL_KEY, *(band.lower() for band in bands)
    )
    prev_pixels = pixels.toDF(
        "earlier_scene_id", *CELL_KEY, *(f"{band.lower()}_before" for band in bands)
    )
    prev_pixels = prev_pixels.join(
        materialize_for_join(_pair_with_previous_scene(collection.scenes)),
        "earlier_scene_id",
    )

    def build_change_stats(band: str) -> Column:
        after = band.lower()
        before = f"{band.lower()}_before"
        both_not_null = f"{after} IS NOT NULL AND {before} IS NOT NULL"
        return expr(f"""struct(
            '{band}' AS variable,
            count_if({both_not_null}) AS cells,
            avg({before}) FILTER (WHERE {both_not_null}) AS mean_before,
            avg({after}) FILTER (WHERE {both_not_null}) AS mean_after,
            count_if({before} - {after} >= {min_change}D) AS cells_lost,
            count_if({after} - {before} >= {min_change}D) AS cells_gained)""")

    return (
        index.attach(
            pixels.join(prev_pixels.hint("merge"), ["cy", "cx", "scene_id", "grid_id"])
        )
        .groupBy(*ZONE_KEY, "scene_id", "earlier_scene_id")
        .agg(inline(array(*map(build_change_stats, bands))))
        .filter("cells > 0")
    )


def zonal_pixel_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of each band's valid pixels per zone and scene.

    Quantile sketches are merged across tasks, so no task has to hold all the pixels of a large zone.
    """
    collection, index, _ = _load_collection_and_index(
        spark, data_dir, catalog.PRODUCTS, ZoneIndex.by_centre
    )

    def build_aggregates(band: Column) -> dict[str, Column]:
        return {
            "pixels": count(band),
            "q": percentile_approx(band, [0.1, 0.5, 0.9], QUANTILE_ACCURACY),
        }

    # Sketches use sort-based aggregation, which is much faster when the leading sort key distinguishes the groups.
    zone_pixels = index.attach(collection.slotted_pixels()).withColumn(
        "sort_key", xxhash64("scene_id", *ZONE_KEY)
    )
    return (
        collection.reduce(zone_pixels, ("sort_key", *ZONE_KEY), build_aggregates)
        .filter("pixels > 0")
        .selectExpr(
            *ZONE_KEY,
            "scene_id",
            "variable",
            "pixels",
            "q[0] AS p10",
            "q[1] AS p50",
            "q[2] AS p90",
        )
    )


def clear_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct cells with at least one clear observation per zone, product and month.

    The count is exact. Pre-aggregating by cell shrinks the join input and is faster than using a sketch.
    """
    collection, index, _ = _load_collection_and_index(
        spark, data_dir, catalog.MASKED_PRODUCTS, ZoneIndex.by_centre
    )
    clear_counts = (
        collection.pixels()
        .filter("clear")
        .groupBy(*CELL_KEY, "product", month_start("ts").alias("date"))
        .count()
    )
    return (
        index.attach(clear_counts)
        .groupBy(*ZONE_KEY, "product", "date")
        .agg(F.sum("count").alias("clear_pixels"), count("*").alias("clear_cells"))
    )


def sampled_zonal_mean(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Estimate the yearly products' zonal means, with a standard error, from a sample of the pixels.

    Pixels are sampled by a hash of scene and cell, so the sample is independent of values and partitioning.
    """
    collection, index, zones = _load_collection_and_index(
        spark, data_dir, catalog.YEARLY_PRODUCTS, ZoneIndex.by_centre
    )
    uniform_hash = xxhash64("scene_id", "cx", "cy") / 2.0**64 + 0.5

    def build_aggregates(band: Column) -> dict[str, Column]:
        standard_error = try_divide(stddev_samp(band), sqrt(count(band)))
        return {
            "sampled": count(band),
            "estimate": avg(band),
            "standard_error": standard_error,
        }

    stats = collection.reduce(
        index.attach(collection.slotted_pixels().filter(uniform_hash < fraction)),
        ZONE_KEY,
        build_aggregates,
    )
    layers = collection.scene_bands().select("scene_id", "variable")
    return fill_missing_zones(
        stats, zones.select(*ZONE_KEY), layers, (*ZONE_KEY, *layers.columns)
    ).fillna(0, ["sampled"])


def _pair_with_previous_scene(scenes: DataFrame) -> DataFrame:
    """Pair each scene with the previous one on its grid, breaking timestamp ties by the highest ``scene_id``."""
    last_scene_by_ts = scenes.groupBy("grid_id", "ts").agg(
        F.max("scene_id").alias("last")
    )
    prev_scene_id = lag("last").over(Window.partitionBy("grid_id").orderBy("ts"))
    pairs = scenes.join(
        last_scene_by_ts.withColumn("earlier_scene_id", prev_scene_id),
        ["grid_id", "ts"],
    )
    return pairs.select("scene_id", "earlier_scene_id")


def _load_collection_and_index(
    spark: SparkSession,
    data_dir: str,
    products: Sequence[catalog.Product],
    build_index: Callable[..., ZoneIndex],
) -> tuple[ImageCollection, ZoneIndex, DataFrame]:
    pixels, scenes, grids, zones = read_tables(spark, data_dir, *IMAGE_INPUTS)
    collection = ImageCollection(pixels, scenes, products)
    return (
        collection,
        build_index(zones, get_referenced_grids(grids, collection.scenes)),
        zones,
    )
