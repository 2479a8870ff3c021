"""Jobs that list, validate and decode incoming source files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, count, sort_array, when

from gridfold.functions.variables import is_summed_weather
from gridfold.operators.grids import get_grids_by_id
from gridfold.operators.observations import SENSOR_NAMES
from gridfold.runtime import materialize, run_concurrently
from gridfold.sinks.outputs import Outputs
from gridfold.sources.csv_files import scan_staged_files
from gridfold.sources.geojson import scan_export_files
from gridfold.sources.inbox import build_manifest, read_inbox
from gridfold.sources.rasters import (
    GRID_ID_BY_FOLDER,
    decode_slabs,
    select_raster_files,
    explode_slabs,
    summarise_files,
    select_unreadable_files,
)
from gridfold.sources.tables import read_table


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source files of the weather, projection and satellite jobs and parse their file names."""
    return build_manifest(read_inbox(spark, data_dir))


def group_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group files into units of work: weather by variable, with its reducer, and sensor files by prefix."""
    is_weather = col("source") == "weather"
    reducer = when(
        is_weather, when(is_summed_weather(col("variable")), "sum").otherwise("mean")
    )
    return (
        build_manifest(read_inbox(spark, data_dir))
        .filter(col("well_named") & (is_weather | col("product").isin(*SENSOR_NAMES)))
        .groupBy(
            "source",
            coalesce("variable", "prefix").alias("group_name"),
            reducer.alias("reducer"),
        )
        .agg(
            count("*").alias("files"),
            F.sum("bytes").alias("bytes"),
            sort_array(collect_list("path")).alias("paths"),
        )
    )


def raster_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raster files before ingestion, reporting each file's coverage or the reason it is unreadable."""
    return summarise_files(
        select_raster_files(read_inbox(spark, data_dir), *GRID_ID_BY_FOLDER)
    )


def raster_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode the weather and projection rasters into a table of dated cells, skipping and reporting unreadable files."""
    files = select_raster_files(read_inbox(spark, data_dir), *GRID_ID_BY_FOLDER)
    slabs, grids = run_concurrently(
        spark,
        lambda: materialize(decode_slabs(files)),
        lambda: get_grids_by_id(
            read_table(spark, data_dir, "grids"), *GRID_ID_BY_FOLDER.values()
        ),
    )
    cells = explode_slabs(slabs, grids).select(
        "path", "grid_id", "layer", "date", "cx", "cy", "value"
    )
    outputs = Outputs(spark, out_dir)
    saved_cells, _ = run_concurrently(
        spark,
        lambda: outputs.save("raster_cells", cells),
        lambda: outputs.report("unreadable_rasters", select_unreadable_files(slabs)),
    )
    return saved_cells


def observation_csv_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the staged observation files, regardless of column order, into typed rows with string ids."""
    scan = scan_staged_files(read_inbox(spark, data_dir))
    outputs = Outputs(spark, out_dir)
    run_concurrently(
        spark,
        lambda: outputs.report("files_lacking_columns", scan.files_lacking_columns),
        lambda: outputs.report("bad_values", scan.bad_values),
    )
    return scan.rows


def flatten_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten exported feature collections into one observation per band, and stage them as CSV."""
    observations, unreadable_files = scan_export_files(read_inbox(spark, data_dir))
    outputs = Outputs(spark, out_dir)
    observations, _ = run_concurrently(
        spark,
        lambda: materialize(observations),
        lambda: outputs.report("unreadable_exports", unreadable_files),
    )
    outputs.stage(observations, folder="flattened")
    return observations
