"""Pixel-level raster jobs: masking, resampling, compositing, gap filling and patch detection."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
)

from gridfold import catalog
from gridfold.functions.dates import month_start
from gridfold.functions.values import extract_bits, is_present, lookup
from gridfold.operators.gap_fill import fill_gaps
from gridfold.operators.grids import get_referenced_grids
from gridfold.operators.imagery import ImageCollection
from gridfold.operators.patches import find_connected_patches
from gridfold.operators.resample import (
    get_target_grid,
    to_contained_cells,
    to_containing_cells,
)
from gridfold.sources.tables import read_tables

NULL_QA_CODE = -1


def collection_scan(
    spark: SparkSession,
    data_dir: str,
    products: tuple[str, ...] = tuple(catalog.PRODUCT_BY_NAME),
) -> DataFrame:
    """Read the given products' images with their quality masks applied, as one row per pixel and band."""
    return _read_collection(
        spark, data_dir, *(catalog.PRODUCT_BY_NAME[name] for name in products)
    ).unpivoted_pixels()


def quality_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask low-quality and cloudy pixels for products that have a QA band. Rows for masked pixels are retained."""
    pixels = _read_collection(spark, data_dir, *catalog.MASKED_PRODUCTS).masked_pixels()
    bands = ("et", "pet", "gpp", "ndvi", "evi")
    return pixels.selectExpr(
        "scene_id", "product", "ts", "cx", "cy", "clear AS kept", *bands
    )


def qa_bit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each image's pixels per QA bit field and code, to show why pixels are masked."""

    def decode_field(field: catalog.BitField) -> Column:
        code = coalesce(extract_bits("qa", field.low, field.high), lit(NULL_QA_CODE))
        return struct(lit(field.name).alias("field"), code.alias("code"))

    fields_by_product = {
        product.name: array(*map(decode_field, product.qa_fields))
        for product in catalog.MASKED_PRODUCTS
    }
    return (
        _read_collection(spark, data_dir, *catalog.MASKED_PRODUCTS)
        .pixels()
        .groupBy("scene_id", "product", "qa")
        .count()
        .select(
            "scene_id",
            "product",
            "count",
            inline(lookup(col("product"), fields_by_product)),
        )
        .groupBy("scene_id", "product", "field", "code")
        .agg(F.sum("count").alias("pixels"))
        .withColumn(
            "fraction",
            col("pixels")
            / F.sum("pixels").over(Window.partitionBy("scene_id", "field")),
        )
    )


def resample_coarser(
    spark: SparkSession, data_dir: str, target: str = "coarse"
) -> DataFrame:
    """Downsample the cover and productivity images to a coarser grid by averaging each band."""
    pixels, scenes, grids = read_tables(
        spark, data_dir, "scene_pixels", "scenes", "grids"
    )
    collection = ImageCollection(pixels, scenes, catalog.YEARLY_PRODUCTS)
    source_grids = get_referenced_grids(grids, collection.scenes)
    regridded_pixels = to_containing_cells(
        collection.slotted_pixels(), source_grids, get_target_grid(grids, target)
    )
    return collection.reduce(
        regridded_pixels,
        ("cx", "cy"),
        lambda band: {"pixels": count(band), "value": avg(band)},
    )


def resample_finer(
    spark: SparkSession, data_dir: str, target: str = "fine"
) -> DataFrame:
    """Upsample the masked MYD13 images by sampling them at the cell centres of a finer grid."""
    pixels, scenes, grids = read_tables(
        spark, data_dir, "scene_pixels", "scenes", "grids"
    )
    collection = ImageCollection(pixels, scenes, [catalog.MYD13])
    source_grids = get_referenced_grids(grids, collection.scenes)
    upsampled_pixels = to_contained_cells(
        collection.masked_pixels(), source_grids, get_target_grid(grids, target)
    )
    return upsampled_pixels.select("scene_id", "cx", "cy", "ndvi", "evi")


def greenest_pixel_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly composites from both vegetation sensors, keeping each cell's clear pixel with the highest NDVI.

    Ties are broken by earliest timestamp, then by product name.
    """
    sort_key = expr("struct(-ndvi AS paleness, ts, product, scene_id, ndvi, evi)")
    scaled_bands = [
        (col(f"best.{band}") * catalog.SCALE_FACTORS[band]).alias(band)
        for band in ("ndvi", "evi")
    ]
    return (
        _read_collection(spark, data_dir, *catalog.VEGETATION_SENSORS)
        .masked_pixels()
        .filter("ndvi IS NOT NULL")
        .groupBy("cy", "cx", "grid_id", month_start("ts").alias("date"))
        .agg(count("*").alias("looks"), F.min(sort_key).alias("best"))
        .select("grid_id", "date", "cx", "cy", "looks", "best.scene_id", *scaled_bands)
    )


def masked_pixel_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill cloud gaps in the MOD13 images, working inward from the edges of each gap.

    Returns the masked pixels with their filled ``ndvi`` and their distance from the nearest clear pixel.
    """
    masked_pixels = _read_collection(spark, data_dir, catalog.MOD13).masked_pixels()
    filled_pixels = fill_gaps(masked_pixels.withColumnRenamed("ndvi", "value"))
    return filled_pixels.withColumnsRenamed({"value": "ndvi", "step": "fill_round"})


def tree_cover_patches(
    spark: SparkSession, data_dir: str, least_cover: float = 25.0
) -> DataFrame:
    """Find connected patches with tree cover of at least ``least_cover`` in each image, with their size and extent."""
    pixels = _read_collection(spark, data_dir, catalog.COVER).pixels()
    tree_pixels = pixels.filter(is_present("tre") & (col("tre") >= least_cover))
    return find_connected_patches(
        tree_pixels.withColumnRenamed("tre", "value")
    ).selectExpr(
        "scene_id",
        "cx",
        "cy",
        "pixels",
        "total / pixels AS mean_tre",
        "min_cx",
        "max_cx",
        "max_cy",
    )


def _read_collection(
    spark: SparkSession, data_dir: str, *products: catalog.Product
) -> ImageCollection:
    return ImageCollection(
        *read_tables(spark, data_dir, "scene_pixels", "scenes"), products
    )
