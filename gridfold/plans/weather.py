"""Jobs that build the historical tables from daily weather rasters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, size, sort_array

from gridfold.functions.dates import format_month_label, parse_month_label
from gridfold.operators.grids import crop_cells, get_grids_by_id, get_referenced_grids
from gridfold.operators.screening import validate_labels
from gridfold.operators.weather import (
    LAYER_KEY,
    DailyWeather,
    aggregate_cell_months,
    decoded_readings,
    build_historical_series,
    build_series_from_cell_months,
)
from gridfold.operators.zonal import ZoneIndex
from gridfold.runtime import materialize, run_concurrently
from gridfold.schemas import HISTORICAL, ZONE_KEY
from gridfold.sinks.outputs import Outputs
from gridfold.sources.inbox import read_inbox
from gridfold.sources.rasters import (
    GRID_ID_BY_FOLDER,
    decode_slabs,
    select_raster_files,
    explode_slabs,
    select_unreadable_files,
)
from gridfold.sources.tables import read_table, read_tables, read_zones

WEATHER_INPUTS = ("weather_cells", "grids", "zones")


def historical_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    zone_types: tuple[str, ...] = (),
    zones_dir: str | None = None,
) -> DataFrame:
    """Aggregate daily weather by cell and month, then by zone, export it and load the historical tables.

    Every zone gets a row for every variable and month, with a null value if it has no valid cell.
    Returns all rows, including those rejected on load. If ``zone_types`` is given, the exports of other types
    are left unchanged. Zones are read from ``zones_dir`` if it is set.
    """
    cells, grids = read_tables(spark, data_dir, "weather_cells", "grids")
    zones = read_zones(spark, zones_dir or data_dir, zone_types)
    weather = DailyWeather(cells)
    outputs = Outputs(spark, out_dir)
    series_df, _ = run_concurrently(
        spark,
        lambda: materialize(compute_zonal_weather(weather, grids, zones)),
        lambda: outputs.report("weather_unread_layers", weather.unread_layers()),
    )
    return _export_and_load(outputs, series_df, zone_types)


def historical_table_from_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run ``historical_table`` on the NetCDF files in the inbox."""
    files = select_raster_files(read_inbox(spark, data_dir), "weather")
    grids, zones = read_tables(spark, data_dir, "grids", "zones")
    grid = get_grids_by_id(grids, GRID_ID_BY_FOLDER["weather"])
    outputs = Outputs(spark, out_dir)
    slabs, index = run_concurrently(
        spark,
        lambda: materialize(decode_slabs(files)),
        lambda: ZoneIndex.by_centre(zones, grid),
    )
    layers = decoded_readings(slabs.filter("size(values) > 0"))
    series_df, _ = run_concurrently(
        spark,
        lambda: materialize(
            build_historical_series(explode_slabs(layers, grid), layers, index, zones)
        ),
        lambda: outputs.report(
            "weather_unreadable_files", select_unreadable_files(slabs)
        ),
    )
    return _export_and_load(outputs, series_df)


def historical_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert newly computed weather into the stored tables, replacing provisional months.

    Returns all rows of the tables, with a ``change`` column: updated, inserted or kept.
    """
    cells, grids, zones, stored_df = read_tables(
        spark, data_dir, *WEATHER_INPUTS, "stored_historical"
    )
    outputs = Outputs(spark, out_dir)
    series_df, tables = run_concurrently(
        spark,
        lambda: materialize(compute_zonal_weather(DailyWeather(cells), grids, zones)),
        lambda: outputs.series(HISTORICAL).adopt(stored_df),
    )
    valid_df, rejected_df = validate_labels(series_df, HISTORICAL)
    key = list(HISTORICAL.key)
    existing_keys = (
        tables.rivals_of(valid_df)
        .selectExpr(*key, "'updated' AS change")
        .distinct()
        .hint("merge")
    )
    changes, *_ = run_concurrently(
        spark,
        lambda: materialize(
            valid_df.select(key)
            .join(existing_keys, key, "left")
            .fillna({"change": "inserted"})
        ),
        lambda: tables.upsert(valid_df),
        lambda: outputs.report("weather_refused_rows", rejected_df),
    )
    return (
        tables.read_with(changes)
        .fillna({"change": "kept"})
        .select(*HISTORICAL.columns, "change")
    )


def new_zone_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute, append and return the weather history of zones that have no stored rows yet."""
    cells, grids, zones, stored_df = read_tables(
        spark, data_dir, *WEATHER_INPUTS, "stored_historical"
    )
    outputs = Outputs(spark, out_dir)
    weather, tables = run_concurrently(
        spark,
        lambda: DailyWeather(cells),
        lambda: outputs.series(HISTORICAL).adopt(stored_df),
    )
    new_zones = materialize(
        zones.join(
            tables.read().select(*ZONE_KEY).distinct(), list(ZONE_KEY), "left_anti"
        )
    )
    index = ZoneIndex.by_centre(new_zones, get_referenced_grids(grids, weather.layers))
    # There are few new zones, so filtering to their cells first avoids most of the shuffle.
    readings = index.within(weather.readings())
    return outputs.load(
        "backfill",
        tables,
        materialize(
            build_historical_series(readings, weather.layers, index, new_zones)
        ),
    )


def monthly_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate daily weather to monthly rasters, stacking all files of a variable, and write them as a table.

    Layers on different grids can't be stacked; they are kept separate and their variable is reported.
    """
    cell_months = aggregate_cell_months(
        DailyWeather(read_table(spark, data_dir, "weather_cells")).readings()
    )
    labelled_df = cell_months.select(
        "grid_id",
        "variable",
        "date",
        format_month_label("date").alias("layer_label"),
        "cx",
        "cy",
        "readings",
        "value",
    )
    outputs = Outputs(spark, out_dir)
    monthly_df = outputs.save("monthly_cells", labelled_df)
    grids_by_variable = monthly_df.groupBy("variable").agg(
        sort_array(collect_set("grid_id")).alias("grid_ids")
    )
    outputs.report(
        "variables_on_several_grids", grids_by_variable.filter(size("grid_ids") > 1)
    )
    return monthly_df


def historical_from_monthly_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the monthly rasters and aggregate them to the rows of ``historical_table``, without loading those rows.

    The monthly table is about 1/30 the size of the daily one, so it is the cheaper source when zone boundaries change.
    """
    grids, zones = read_tables(spark, data_dir, "grids", "zones")
    return compute_zonal_monthly_layers(
        monthly_cells(spark, data_dir, out_dir), grids, zones
    )


def crop_to_zones(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    zone_type: str = "blm",
) -> DataFrame:
    """Crop the daily rasters to the bounding box of one zone type, add layer dates and write the result."""
    cells, grids, zones = read_tables(spark, data_dir, *WEATHER_INPUTS)
    weather = DailyWeather(cells)
    selected_zones = zones.filter(col("zone_type") == zone_type)
    cropped_df = crop_cells(
        weather.readings(), get_referenced_grids(grids, weather.layers), selected_zones
    )
    columns = ("path", "layer_name", "grid_id", "variable", "date", "cx", "cy", "value")
    return Outputs(spark, out_dir).save("cropped_cells", cropped_df.select(*columns))


def compute_zonal_weather(
    weather: DailyWeather, grids: DataFrame, zones: DataFrame
) -> DataFrame:
    """Compute the rows of ``historical_table`` without writing them."""
    index = ZoneIndex.by_centre(zones, get_referenced_grids(grids, weather.layers))
    return build_historical_series(weather.readings(), weather.layers, index, zones)


def compute_zonal_monthly_layers(
    monthly_df: DataFrame, grids: DataFrame, zones: DataFrame
) -> DataFrame:
    """Compute historical rows from the ``monthly_cells`` table, parsing dates from the layer labels."""
    cell_months = monthly_df.withColumn("date", parse_month_label("layer_label"))
    layers = materialize(cell_months.select("grid_id", *LAYER_KEY).distinct())
    return build_series_from_cell_months(
        cell_months,
        layers,
        ZoneIndex.by_centre(zones, get_referenced_grids(grids, layers)),
        zones,
    )


def _export_and_load(
    outputs: Outputs, series_df: DataFrame, zone_types: tuple[str, ...] = ()
) -> DataFrame:
    """Export and load rows. Keys are already unique because the rows are aggregated by zone, variable and month."""
    run_concurrently(
        outputs.spark,
        lambda: outputs.load(
            "weather",
            outputs.series(HISTORICAL),
            series_df,
            doubtful=series_df.limit(0),
        ),
        lambda: outputs.export(HISTORICAL, series_df, zone_types),
    )
    return series_df
