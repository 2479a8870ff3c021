"""Readers for the input tables, each a Parquet file or directory ``<name>.parquet`` under a common data directory."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridfold.runtime import run_concurrently
from gridfold.schemas import FAMILIES, INPUT_TABLES
from gridfold.sinks.table import Table
from gridfold.storage import Folder

# Maps input tables that jobs also produce to their names in an output directory.
_OUTPUT_NAME_BY_INPUT = {family.input_table: family.name for family in FAMILIES} | {
    "zones": "zones"
}


class SchemaMismatchError(ValueError):
    """An input table is missing a declared column or has a column of the wrong type."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and validate it against its declared schema. Extra columns are dropped.

    If the zones or a stored table are missing, fall back to an earlier job's output in the same directory.
    """
    folder = Folder(spark, data_dir)
    output_name = _OUTPUT_NAME_BY_INPUT.get(name)
    if (
        output_name
        and folder.holds(output_name)
        and not folder.holds(f"{name}.parquet")
    ):
        df = Table(spark, f"{data_dir}/{output_name}").read()
    else:
        df = spark.read.parquet(table_path(data_dir, name))
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(INPUT_TABLES[name])
    }
    mismatches = [
        f"{column} should be {dtype} but is {actual_types.get(column, 'absent')}"
        for column, dtype in expected_types.items()
        if actual_types.get(column) != dtype
    ]
    if mismatches:
        raise SchemaMismatchError(f"Table {name}: {'; '.join(mismatches)}")
    return (
        df if list(actual_types) == list(expected_types) else df.select(*expected_types)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables concurrently, so that all are validated before a job writes anything."""
    return run_concurrently(
        spark, *(partial(read_table, spark, data_dir, name) for name in names)
    )


def read_zones(
    spark: SparkSession, data_dir: str, zone_types: Collection[str] = ()
) -> DataFrame:
    """Read zones from an input directory or an earlier job's output directory, optionally filtered by type."""
    zones = read_table(spark, data_dir, "zones")
    return zones.filter(zones.zone_type.isin(*zone_types)) if zone_types else zones
