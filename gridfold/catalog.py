"""Domain constants: zone types, satellite products and variables."""

from dataclasses import dataclass
from datetime import date

ZONE_TYPES = ("county", "huc", "tribes", "blm")

# Staged file name prefixes, for zone types whose prefix differs from their name.
FILE_PREFIXES = {"tribes": "tribe"}


@dataclass(frozen=True)
class BitField:
    """An inclusive range of bits in a pixel's QA value; bit 0 is the least significant."""

    name: str
    low: int
    high: int

    @property
    def mask(self) -> int:
        """Bitmask with only this field's bits set."""
        return sum(1 << bit for bit in range(self.low, self.high + 1))


@dataclass(frozen=True)
class Product:
    """A satellite product. A pixel is clear when all of its ``qa_fields`` are zero."""

    name: str
    metres: int
    bands: tuple[str, ...]
    qa_fields: tuple[BitField, ...] = ()

    @property
    def qa_mask(self) -> int:
        """Bitmask of the QA bits that must be zero for a pixel to be clear."""
        return sum(field.mask for field in self.qa_fields)

    @property
    def exported_bands(self) -> tuple[str, ...]:
        """Band names in exported files. Single-band products use the reducer name instead."""
        return ("mean",) if len(self.bands) == 1 else self.bands


_QUALITY_AND_CLOUD_QA_FIELDS = (BitField("quality", 0, 0), BitField("cloud", 3, 4))
_INDEX_QA_FIELDS = (BitField("quality", 0, 1),)

# Products with their extraction resolution, bands and QA bit fields.
MOD16 = Product("mod16", 500, ("ET", "PET"), _QUALITY_AND_CLOUD_QA_FIELDS)
MOD17 = Product("mod17", 500, ("Gpp",), _QUALITY_AND_CLOUD_QA_FIELDS)
MOD13 = Product("mod13", 500, ("NDVI", "EVI"), _INDEX_QA_FIELDS)
MYD13 = Product("myd13", 30, ("NDVI", "EVI"), _INDEX_QA_FIELDS)
COVER = Product("cover", 30, ("AFG", "BGR", "LTR", "PFG", "SHR", "TRE"))
NPP = Product("npp", 30, ("afgNPP", "pfgNPP", "shrNPP", "treNPP"))

PRODUCTS = (MOD16, MOD17, MOD13, MYD13, COVER, NPP)
PRODUCT_BY_NAME = {product.name: product for product in PRODUCTS}
MASKED_PRODUCTS = tuple(product for product in PRODUCTS if product.qa_fields)
YEARLY_PRODUCTS = (COVER, NPP)
VEGETATION_SENSORS = (MOD13, MYD13)
MERGED_SENSOR = "mcd13"

# Grid id for each extraction resolution.
RESOLUTION_GRIDS = {500: "coarse", 30: "fine"}

# Stored satellite variables.
COVER_VARIABLES = ("afg", "bgr", "ltr", "pfg", "shr", "tre")
NPP_VARIABLES = ("afgnpp", "pfgnpp", "shrnpp", "trenpp")
INDEX_VARIABLES = ("evi", "ndvi")
FLUX_VARIABLES = ("et_m16", "gpp", "pet_m16")
SATELLITE_VARIABLES = COVER_VARIABLES + NPP_VARIABLES + INDEX_VARIABLES + FLUX_VARIABLES

# Bands that are stored under another name; all others are only lower-cased.
BAND_RENAMES = {"mean": "gpp", "ET": "et_m16", "PET": "pet_m16"}

# Scale factors from raw band values to physical units. NPP_SCALE_FACTOR applies to names containing NPP_NAME_MARKER.
SCALE_FACTORS = {
    "ndvi": 0.0001,
    "evi": 0.0001,
    "et_m16": 0.1,
    "pet_m16": 0.1,
    "gpp": 0.0001,
}
NPP_NAME_MARKER = "npp"
NPP_SCALE_FACTOR = 0.0001

# Satellite variables that are averaged over a month; all others are summed.
AVERAGED_SATELLITE_VARIABLES = COVER_VARIABLES + INDEX_VARIABLES

# Litter cover and images dated on or after the cutoff are not loaded.
EXCLUDED_VARIABLES = ("ltr",)
SATELLITE_CUTOFF = date(2021, 1, 1)

# Weather variables that are summed over a month; all others are averaged.
SUMMED_WEATHER_VARIABLES = ("pr", "etr", "pet")

# Daily weather layers are named by their day offset from this date.
WEATHER_EPOCH = date(1900, 1, 1)

# Maps each climate model variable to the observed weather variable it simulates.
OBSERVED_VARIABLES = {"pr": "pr", "tasmax": "tmmx"}
