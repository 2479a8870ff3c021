"""Monthly climate model rasters: run and date metadata for layers, and aggregation to zones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, posexplode

from gridfold.functions.names import RUN_FIELDS, is_model_output, parse_model_run
from gridfold.functions.values import is_present, round_half_even
from gridfold.operators.zonal import ZoneIndex
from gridfold.runtime import materialize_for_join
from gridfold.schemas import ZONE_KEY

DECIMALS = 3


def with_run_columns(df: DataFrame) -> DataFrame:
    """Keep the rows of validly named model files, adding model, scenario, member and variable parsed from ``path``."""
    parsed = _with_parsed_run(df).filter("run IS NOT NULL")
    return parsed.select(*df.columns, "run.*")


def find_misnamed_files(files: DataFrame) -> DataFrame:
    """Return the paths of model files whose name cannot be parsed into a run."""
    return _with_parsed_run(files).filter("run IS NULL").select("path")


def with_run_and_date(cells: DataFrame, files: DataFrame) -> DataFrame:
    """Join cells to their file's run and grid and their layer's date, dropping unmatched cells."""
    layers = (
        with_run_columns(files)
        .select(
            "file_id",
            "grid_id",
            *RUN_FIELDS,
            posexplode("time_axis").alias("position", "date")
        )
        .filter("date IS NOT NULL")
        .withColumn("layer", expr("position + 1"))
    )
    return cells.join(
        materialize_for_join(layers.drop("position")), ["file_id", "layer"]
    )


def projection_series(
    cells: DataFrame, index: ZoneIndex, zones: DataFrame
) -> DataFrame:
    """Compute the rounded mean for each zone, run and date that has data. Ensemble members are never pooled."""
    means = (
        index.attach(cells.filter(is_present("value")))
        .groupBy(*ZONE_KEY, *RUN_FIELDS, "date")
        .agg(round_half_even(avg("value"), DECIMALS).alias("value"))
    )
    joined = means.join(
        materialize_for_join(zones.select(*ZONE_KEY, "name")), list(ZONE_KEY)
    )
    return joined.select("zone_type", *RUN_FIELDS, "name", "date", "value", "id")


def _with_parsed_run(df: DataFrame) -> DataFrame:
    return df.filter(is_model_output(col("path"))).withColumn(
        "run", parse_model_run("path")
    )
