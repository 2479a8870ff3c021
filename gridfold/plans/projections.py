"""Jobs that aggregate monthly climate model rasters and load the future tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, size, sort_array

from gridfold.functions.names import RUN_FIELDS
from gridfold.functions.values import nan_to_null
from gridfold.operators.grids import get_grids_by_id, get_referenced_grids
from gridfold.operators.model_runs import (
    with_run_and_date,
    find_misnamed_files,
    with_run_columns,
    projection_series,
)
from gridfold.operators.zonal import ZoneIndex
from gridfold.runtime import materialize, materialize_for_join, run_concurrently
from gridfold.schemas import CELL_KEY, FUTURE
from gridfold.sinks.outputs import Outputs
from gridfold.sources.inbox import read_inbox
from gridfold.sources.rasters import (
    GRID_ID_BY_FOLDER,
    decode_slabs,
    select_raster_files,
    explode_slabs,
    select_unreadable_files,
)
from gridfold.sources.tables import read_tables, read_zones

PROJECTION_INPUTS = ("projection_cells", "projection_files", "grids", "zones")

_RUN_KEY = ["model", "scenario", "variable"]


def projection_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    write_csv: bool = False,
    zone_types: tuple[str, ...] = (),
    zones_dir: str | None = None,
) -> DataFrame:
    """Aggregate the model rasters to a rounded mean per zone, run and date, and load the future tables.

    Returns all rows, including their ensemble member. The tables have no member column, so keys duplicated across
    members are rejected rather than silently averaged. If ``zone_types`` selects a subset, the other exports are left
    unchanged. Zones are read from ``zones_dir`` if it is given.
    """
    cells, files, grids = read_tables(
        spark, data_dir, "projection_cells", "projection_files", "grids"
    )
    zones = read_zones(spark, zones_dir or data_dir, zone_types)
    outputs = Outputs(spark, out_dir)
    projections, multi_member_runs, _ = run_concurrently(
        spark,
        lambda: materialize(compute_zonal_projections(cells, files, grids, zones)),
        lambda: _find_multi_member_runs(files),
        lambda: outputs.report("projection_misnamed_files", find_misnamed_files(files)),
    )
    return _export_and_load(
        outputs, projections, multi_member_runs, write_csv, zone_types
    )


def projection_table_from_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    write_csv: bool = False,
) -> DataFrame:
    """Run ``projection_table`` on the NetCDF files in the inbox. Files with the same name are tiles of one run."""
    files = select_raster_files(read_inbox(spark, data_dir), "projections")
    grids, zones = read_tables(spark, data_dir, "grids", "zones")
    grid = get_grids_by_id(grids, GRID_ID_BY_FOLDER["projections"])
    outputs = Outputs(spark, out_dir)
    slabs, zone_index, _ = run_concurrently(
        spark,
        lambda: materialize(decode_slabs(files)),
        lambda: ZoneIndex.by_centre(zones, grid),
        lambda: outputs.report("projection_misnamed_files", find_misnamed_files(files)),
    )
    projections, multi_member_runs, _ = run_concurrently(
        spark,
        lambda: materialize(
            projection_series(
                explode_slabs(with_run_columns(slabs), grid), zone_index, zones
            )
        ),
        lambda: _find_multi_member_runs(files),
        lambda: outputs.report(
            "projection_unreadable_files", select_unreadable_files(slabs)
        ),
    )
    return _export_and_load(outputs, projections, multi_member_runs, write_csv)


def projection_resume_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resume an interrupted load by inserting and returning only the rows missing from the future tables."""
    *inputs, stored_df = read_tables(
        spark, data_dir, *PROJECTION_INPUTS, "stored_future"
    )
    outputs = Outputs(spark, out_dir)
    projections, tables = run_concurrently(
        spark,
        lambda: materialize(compute_zonal_projections(*inputs)),
        lambda: outputs.series(FUTURE).adopt(stored_df),
    )
    return outputs.load("projection", tables, projections).select(*FUTURE.columns)


def projection_member_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find future table keys that are duplicated across a model's ensemble members, with their min and max values."""
    return (
        compute_zonal_projections(*read_tables(spark, data_dir, *PROJECTION_INPUTS))
        .groupBy("zone_type", "id", "model", "scenario", "variable", "date")
        .agg(
            sort_array(collect_list("member")).alias("members"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
        .filter(size("members") > 1)
    )


def layer_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the run fields and layer date to every model raster cell, for analyses that don't need zones."""
    cells = with_run_and_date(
        *read_tables(spark, data_dir, "projection_cells", "projection_files")
    )
    return cells.withColumn("value", nan_to_null("value")).select(
        *RUN_FIELDS, "date", *CELL_KEY, "value"
    )


def compute_zonal_projections(
    cells: DataFrame, files: DataFrame, grids: DataFrame, zones: DataFrame
) -> DataFrame:
    """Compute the rows of ``projection_table`` without writing any output."""
    dated_cells, zone_index = run_concurrently(
        cells.sparkSession,
        lambda: with_run_and_date(cells, files),
        lambda: ZoneIndex.by_centre(zones, get_referenced_grids(grids, files)),
    )
    return projection_series(dated_cells, zone_index, zones)


def _find_multi_member_runs(files: DataFrame) -> DataFrame:
    runs = (
        with_run_columns(files.select("path"))
        .groupBy(_RUN_KEY)
        .agg(expr("min(member) != max(member) AS has_several"))
    )
    return materialize_for_join(runs.filter("has_several"))


def _export_and_load(
    outputs: Outputs,
    projections: DataFrame,
    multi_member_runs: DataFrame,
    write_csv: bool,
    zone_types: tuple[str, ...] = (),
) -> DataFrame:
    """Load the projections and optionally export them as CSV. Only multi-member runs can have duplicate keys."""
    if write_csv:
        outputs.export(FUTURE, projections, zone_types)
    outputs.load(
        "projection",
        outputs.series(FUTURE),
        projections,
        doubtful=projections.join(multi_member_runs, _RUN_KEY, "left_semi"),
    )
    return projections
