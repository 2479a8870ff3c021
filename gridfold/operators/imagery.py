"""Satellite imagery: product selection, quality masking and band aggregation."""

from collections.abc import Callable, Mapping, Sequence
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from gridfold.catalog import PRODUCTS, Product
from gridfold.functions.dates import format_timestamp
from gridfold.functions.values import lookup, nan_to_null
from gridfold.operators.zonal import ZoneIndex, fill_missing_zones
from gridfold.schemas import CELL_KEY, ZONE_KEY

MAX_LISTED_SCENES = 10_000

BandMeasures = Callable[[Column], Mapping[str, Column]]


class ImageCollection:
    """The scenes and pixels of a set of products.

    Each product uses only a few of the pixel table's band columns. To aggregate all products in one pass over
    narrow rows, each pixel's bands are packed into shared slot columns and mapped back to band names afterwards.
    """

    def __init__(
        self,
        pixels: DataFrame,
        scenes: DataFrame,
        products: Sequence[Product] = PRODUCTS,
    ):
        self.products = tuple(products)
        self.scenes = scenes.filter(
            col("product").isin([product.name for product in products])
        )
        self._all_pixels = pixels
        self._slots = [
            f"slot_{n}" for n in range(max(len(product.bands) for product in products))
        ]

    def pixels(self) -> DataFrame:
        """Return the pixels with their scene's ``product``, ``ts`` and ``grid_id``, and a ``clear`` flag.

        ``kind`` is the product's index in the collection, which is cheaper to compare per pixel than its name.
        """
        scenes = self.scenes.select("scene_id", "product", "ts", "grid_id").withColumns(
            {
                "kind": self._by_product(self.products.index),
                "qa_mask": self._by_product(attrgetter("qa_mask")),
            }
        )
        pixels = self._all_pixels
        scene_ids = [
            row.scene_id
            for row in scenes.select("scene_id").take(MAX_LISTED_SCENES + 1)
        ]
        if len(scene_ids) <= MAX_LISTED_SCENES:
            # Unlike the join, a literal IN filter is pushed down, so the scan skips other scenes' row groups.
            pixels, scenes = pixels.filter(col("scene_id").isin(scene_ids)), broadcast(
                scenes
            )
        is_clear = expr("qa_mask = 0 OR (qa & qa_mask) <=> 0")
        return (
            pixels.join(scenes, "scene_id")
            .withColumn("clear", is_clear)
            .drop("qa_mask")
        )

    def masked_pixels(self) -> DataFrame:
        """Return the pixels with a band set to null if it is NaN, not in the product, or the pixel is not clear."""

        def mask_band(band: str) -> Column:
            product_indices = [
                index
                for index, product in enumerate(self.products)
                if band in product.bands
            ]
            return when(
                col("clear") & col("kind").isin(product_indices),
                nan_to_null(band.lower()),
            )

        bands = dict.fromkeys(
            band for product in self.products for band in product.bands
        )
        return self.pixels().withColumns(
            {band.lower(): mask_band(band) for band in bands}
        )

    def unpivoted_pixels(self) -> DataFrame:
        """Return one row per pixel and product band (``variable``). Masked rows are kept with a null ``value``."""

        def band_struct(band: str) -> Column:
            return struct(lit(band).alias("variable"), col(band.lower()).alias("value"))

        bands = self._by_product(
            lambda product: array(*map(band_struct, product.bands))
        )
        return self.masked_pixels().select(
            "scene_id", "product", "ts", *CELL_KEY, inline(bands)
        )

    def slotted_pixels(self) -> DataFrame:
        """Return the clear pixels with their bands in slot columns, ready to join, filter and pass to ``reduce``."""

        def nth_band(n: int) -> Column:
            indexed_products = [
                (index, product)
                for index, product in enumerate(self.products)
                if n < len(product.bands)
            ]
            return lookup(
                col("kind"),
                {
                    index: col(product.bands[n].lower())
                    for index, product in indexed_products
                },
            )

        slots = {slot: nan_to_null(nth_band(n)) for n, slot in enumerate(self._slots)}
        return (
            self.pixels()
            .filter("clear")
            .withColumns(slots)
            .select("scene_id", "kind", *CELL_KEY, *slots)
        )

    def reduce(
        self, slotted_df: DataFrame, group_cols: Sequence[str], band_aggs: BandMeasures
    ) -> DataFrame:
        """Aggregate valid values with ``band_aggs``, returning one row per scene, group and band (``variable``)."""
        slot_aggs = [
            struct(*(agg.alias(name) for name, agg in band_aggs(col(slot)).items()))
            for slot in self._slots
        ]
        bands = lit([list(product.bands) for product in self.products])
        return (
            slotted_df.groupBy(*group_cols, "scene_id", "kind")
            .agg(array(*slot_aggs).alias("slots"))
            .select("*", posexplode(get(bands, "kind")).alias("slot", "variable"))
            .withColumn("measures", get("slots", "slot"))
            .select("scene_id", *group_cols, "variable", "measures.*")
        )

    def scene_bands(self) -> DataFrame:
        """Return one row per scene and product band (``variable``), including scenes without pixels."""
        bands = self._by_product(lambda product: lit(list(product.bands)))
        return self.scenes.select(
            "scene_id", "product", "ts", "grid_id", explode(bands).alias("variable")
        )

    def _by_product(self, value_fn: Callable[[Product], object]) -> Column:
        return lookup(
            col("product"),
            {product.name: value_fn(product) for product in self.products},
        )


def weighted_band_means(collection: ImageCollection, index: ZoneIndex) -> DataFrame:
    """Compute the total coverage (``weight``) and weighted mean ``value`` of valid pixels per zone, scene and band.

    Groups without a valid pixel are omitted. ``index`` must be coverage-weighted.
    """

    def band_aggs(band: Column) -> dict[str, Column]:
        total_weight = F.sum(when(isnotnull(band), col("weight")))
        return {
            "weight": total_weight,
            "value": try_divide(F.sum(band * col("weight")), total_weight),
        }

    means = collection.reduce(
        index.attach(collection.slotted_pixels()), ZONE_KEY, band_aggs
    )
    return means.filter("weight IS NOT NULL")


def zonal_observations(
    collection: ImageCollection, index: ZoneIndex, zones: DataFrame
) -> DataFrame:
    """Return one observation per zone, scene and band, with the scene's columns and start time as a ``date`` string.

    ``value`` is null if the zone has no valid pixel.
    """
    means = weighted_band_means(collection, index)
    observations = fill_missing_zones(
        means,
        zones.select(*ZONE_KEY, "name"),
        collection.scene_bands(),
        (*ZONE_KEY, "scene_id", "variable"),
    )
    return observations.withColumn("date", format_timestamp(col("ts"))).drop("weight")
