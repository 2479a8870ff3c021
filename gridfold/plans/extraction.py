"""Jobs that extract zonal observations from satellite pixels."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, struct, when

from gridfold.catalog import (
    MASKED_PRODUCTS,
    PRODUCT_BY_NAME,
    PRODUCTS,
    SATELLITE_CUTOFF,
    ZONE_TYPES,
)
from gridfold.functions.dates import parse_date_prefix
from gridfold.functions.names import staged_file_name
from gridfold.functions.values import lookup, nan_to_null
from gridfold.operators.grids import get_referenced_grids, has_supported_crs
from gridfold.operators.imagery import ImageCollection, zonal_observations
from gridfold.operators.observations import (
    STAGED_COLUMNS,
    filter_loadable_rows,
    aggregate_monthly,
)
from gridfold.operators.resample import resample_to_extraction_grid
from gridfold.operators.screening import Verdicts
from gridfold.operators.zonal import ZoneIndex
from gridfold.runtime import materialize, run_concurrently
from gridfold.schemas import HISTORICAL, ZONE_KEY
from gridfold.sinks.outputs import Outputs
from gridfold.sources.tables import read_tables, read_zones

IMAGE_INPUTS = ("scene_pixels", "scenes", "grids", "zones")

# Absolute tolerance, so that tiny differences between near-zero values are not flagged as drift.
MIN_DRIFT = 1e-6


def satellite_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    resample: bool = False,
    zone_types: tuple[str, ...] = (),
    products: tuple[str, ...] = tuple(PRODUCT_BY_NAME),
    zones_dir: str | None = None,
) -> DataFrame:
    """Mask low-quality pixels, compute area-weighted band means per image and zone, and stage them as CSV.

    All products and zone types are processed in a single pass over the pixels. Values keep the bands' raw units.
    Images are aggregated on their own grid, unless ``resample`` is set to resample them to their product's resolution
    first. If ``zone_types`` or ``products`` selects a subset, the other staged datasets are left unchanged. Zones are
    read from ``zones_dir`` if it is given.
    """
    pixels, scenes, grids = read_tables(
        spark, data_dir, "scene_pixels", "scenes", "grids"
    )
    zones = read_zones(spark, zones_dir or data_dir, zone_types)
    collection = ImageCollection(
        pixels, scenes, [PRODUCT_BY_NAME[name] for name in products]
    )
    if resample:
        collection = resample_to_extraction_grid(collection, grids)
    observations = materialize(
        extract_observations(collection, grids, zones).select(
            "zone_type", "product", *STAGED_COLUMNS
        )
    )
    Outputs(spark, out_dir).stage(observations, zone_types, products)
    return observations


def native_grid_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute zonal means on each image's native grid and write them as CSV.

    Zones are reprojected to each grid's CRS, so no pixels are resampled. Images with an unknown grid or an
    unsupported CRS are reported.
    """
    pixels, scenes, grids, zones = read_tables(
        spark, data_dir, "native_pixels", "native_scenes", "native_grids", "zones"
    )
    reason = when(isnull("crs"), "unknown_grid").when(
        ~has_supported_crs(), "unsupported_crs"
    )
    valid_scenes, rejected_scenes = Verdicts.by(
        scenes.join(grids.select("grid_id", "crs"), "grid_id", "left"), reason
    )
    outputs = Outputs(spark, out_dir)
    observations, _ = run_concurrently(
        spark,
        lambda: materialize(
            extract_observations(
                ImageCollection(pixels, valid_scenes, MASKED_PRODUCTS), grids, zones
            )
        ),
        lambda: outputs.report("unplaced_scenes", rejected_scenes),
    )
    outputs.stage(observations, folder="native")
    return observations.select(
        *ZONE_KEY, "name", "scene_id", "product", "ts", "grid_id", "variable", "value"
    )


def extraction_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tolerance: float = 0.05,
) -> DataFrame:
    """Compare staged observations with a fresh extraction to detect exports made with outdated zone boundaries.

    The latest staged value for each zone, image and band is marked ``drifted`` if it differs from the fresh value by
    more than the relative ``tolerance``. Writes a report of compared and drifted counts per zone and product.
    """
    observations, pixels, scenes, grids, zones = read_tables(
        spark, data_dir, "observations", *IMAGE_INPUTS
    )
    product = col("product")
    variable = col("variable")
    join_keys = [*ZONE_KEY, "product", "date", "variable"]
    band_by_product = {
        p.name: lookup(variable, dict(zip(p.exported_bands, p.bands)), variable)
        for p in PRODUCTS
    }
    staged_df = (
        filter_loadable_rows(observations)
        .withColumns(
            {
                "date": parse_date_prefix("date"),
                "variable": lookup(product, band_by_product),
                "value": nan_to_null("value"),
            }
        )
        .groupBy(join_keys)
        .agg(
            count("*").alias("staged_rows"),
            F.max(struct("received_at", "value"))["value"].alias("staged_value"),
        )
    )
    fresh_df = extract_observations(
        ImageCollection(pixels, scenes), grids, zones
    ).withColumn("date", col("ts").cast("date"))
    staged_value = col("staged_value")
    fresh_value = nan_to_null("value")
    status = (
        when(col("staged_rows") == 0, "not_staged")
        .when(
            staged_value.isNull(),
            when(fresh_value.isNull(), "both_missing").otherwise("staged_missing"),
        )
        .when(fresh_value.isNull(), "fresh_missing")
        .when(
            F.abs(staged_value - fresh_value)
            > MIN_DRIFT + tolerance * F.abs(fresh_value),
            "drifted",
        )
        .otherwise("agrees")
    )
    comparison_df = materialize(
        fresh_df.join(staged_df.hint("merge"), join_keys, "left")
        .fillna({"staged_rows": 0})
        .select(
            *ZONE_KEY,
            "scene_id",
            *join_keys[2:],
            "staged_rows",
            staged_value,
            fresh_value.alias("fresh_value"),
            status.alias("status")
        )
    )
    count_exprs = (
        "count_if(status IN ('agrees', 'drifted')) AS compared",
        "count_if(status = 'drifted') AS drifted",
    )
    Outputs(spark, out_dir).report(
        "drift",
        comparison_df.groupBy(*ZONE_KEY, "product").agg(*map(expr, count_exprs)),
    )
    return comparison_df


def scenes_to_monthly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    before: date = SATELLITE_CUTOFF,
) -> DataFrame:
    """Aggregate pixels to monthly rows, load the historical tables without staging files, and return all the rows."""
    pixels, scenes, grids, zones = read_tables(spark, data_dir, *IMAGE_INPUTS)
    scenes_before_cutoff = scenes.filter(col("ts").cast("date") < before)
    monthly_df = materialize(
        aggregate_monthly(
            extract_observations(
                ImageCollection(pixels, scenes_before_cutoff), grids, zones
            ),
            before,
        )
    )
    outputs = Outputs(spark, out_dir)
    outputs.load("satellite", outputs.series(HISTORICAL), monthly_df)
    return monthly_df


def job_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the extraction job for each product and zone type, with its resolution, output name and size."""
    pixels, scenes, zones = read_tables(
        spark, data_dir, "scene_pixels", "scenes", "zones"
    )
    pairs = [
        [product.name, zone_type] for product in PRODUCTS for zone_type in ZONE_TYPES
    ]
    jobs = spark.tvf.explode(lit(pairs)).selectExpr(
        "col[0] AS product", "col[1] AS zone_type"
    )
    product_sizes = (
        scenes.join(pixels.groupBy("scene_id").count(), "scene_id", "left")
        .groupBy("product")
        .agg(count("*").alias("scenes"), F.sum("count").alias("pixels"))
    )
    product = col("product")
    return (
        jobs.join(product_sizes, "product", "left")
        .join(
            zones.groupBy("zone_type").agg(count("*").alias("zones")),
            "zone_type",
            "left",
        )
        .fillna(0)
        .select(
            "product",
            "zone_type",
            lookup(product, {p.name: p.metres for p in PRODUCTS}).alias("metres"),
            staged_file_name(col("zone_type"), product).alias("output_name"),
            "scenes",
            "pixels",
            "zones",
        )
        .withColumn(
            "expected_rows",
            expr("scenes * zones")
            * lookup(product, {p.name: len(p.bands) for p in PRODUCTS}),
        )
    )


def extract_observations(
    collection: ImageCollection, grids: DataFrame, zones: DataFrame
) -> DataFrame:
    """Compute the zonal observations for an image collection without writing any output."""
    zone_index = ZoneIndex.by_coverage(
        zones, get_referenced_grids(grids, collection.scenes)
    )
    return zonal_observations(collection, zone_index, zones)
