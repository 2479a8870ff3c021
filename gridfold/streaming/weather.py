"""Streaming jobs that update zonal weather as daily layers arrive, possibly late and out of order."""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_or,
    call_function,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    datediff,
    element_at,
    expr,
    floor,
    inline,
    isnull,
    lit,
    shiftright,
    sort_array,
    struct,
    trunc,
    unix_date,
    when,
    year,
)
from pyspark.sql.types import StructType

from gridfold.operators.grids import get_grids_by_id, get_referenced_grids
from gridfold.operators.weather import (
    DailyWeather,
    streaming_readings,
    decoded_readings,
)
from gridfold.operators.zonal import ZoneIndex
from gridfold.runtime import held, run_concurrently
from gridfold.schemas import CELL_KEY
from gridfold.sinks.outputs import Outputs
from gridfold.sinks.table import Step
from gridfold.sources.rasters import (
    GRID_ID_BY_FOLDER,
    decode_slabs,
    select_raster_files,
    explode_slabs,
    select_unreadable_files,
)
from gridfold.sources.tables import read_tables
from gridfold.streaming.feed import (
    make_append_writer,
    run_available_now,
    make_merge_writer,
    read_inbox_streams,
    upsert_stream_aggregate,
    read_table_stream,
)
from gridfold.streaming.revision import DailyWaterBalance, MonthlyWeather

DRY_DAY_THRESHOLD_MM = 1.0
LATE_THRESHOLD_DAYS = 7

# Partition the dry spells table into tiles of this many cells per side, so a regional delivery rewrites little data.
REGION_CELLS = 128

# Each cell's days are stored as bitmaps of 64-bit words: bit b of word n is day 64 * n + b since the Unix epoch.
_DAY_BITMAP_TYPE = "array<struct<number: int, seen: bigint, wet: bigint>>"
_DRY_SPELLS_SCHEMA = "grid_id string, cx int, cy int, last_day date, current_run int, longest_run int, longest_start date"
_BITMAP_TO_DATES_SQL = """
    transform(filter(sequence(0, 63), b -> getbit({bits}, b) = 1), b -> date_from_unix_date(64 * {word}.number + b))
"""
_DRY_DAYS_SQL = f"flatten(transform(words, word -> {_BITMAP_TO_DATES_SQL.format(word='word', bits='word.seen & ~word.wet')}))"

# Scans a cell's dry days in order, tracking the run ending on the latest dry day and the longest run so far.
_DRY_RUNS_SQL = """
    aggregate(
        {days},
        named_struct('day', date(NULL), 'length', 0, 'longest', 0, 'start', date(NULL)),
        (run, day) -> named_struct(
            'day', day,
            'length', {length},
            'longest', greatest(run.longest, {length}),
            'start', if({length} > run.longest, day - {length} + 1, run.start)))
""".format(days=_DRY_DAYS_SQL, length="if(day = run.day + 1, run.length + 1, 1)")


def stream_historical_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update monthly weather for zones that have readings, recomputing months as late layers arrive."""
    grids, zones = read_tables(spark, data_dir, "grids", "zones")
    outputs = Outputs(spark, out_dir)
    series = MonthlyWeather(outputs, zones, "monthly_weather")
    get_index = _make_index_cache(grids, zones)

    def process_batch(cells: DataFrame, step: Step) -> None:
        weather = DailyWeather(cells)
        series.add(weather.readings(), get_index(weather), step)

    run_available_now(
        outputs,
        "monthly_weather",
        read_table_stream(outputs, data_dir, "weather_cells"),
        process_batch,
    )
    return series.table.read()


def stream_raster_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest each new weather raster into a cell table exactly once, and update the monthly zonal series."""
    grids, zones = read_tables(spark, data_dir, "grids", "zones")
    grid = get_grids_by_id(grids, GRID_ID_BY_FOLDER["weather"])
    outputs = Outputs(spark, out_dir)
    inbox_streams, index = run_concurrently(
        spark,
        lambda: read_inbox_streams(outputs, data_dir),
        lambda: ZoneIndex.by_centre(zones, grid),
    )
    series = MonthlyWeather(outputs, zones, "ingested_weather")
    append_cells = make_append_writer(outputs.table("ingested_cells"))
    quarantine = make_append_writer(outputs.table("reports/unreadable_deliveries"))

    def process_batch(files: DataFrame, step: Step) -> None:
        with held(decode_slabs(select_raster_files(files, "weather"))) as slabs:
            cells = explode_slabs(decoded_readings(slabs), grid)
            quarantine(select_unreadable_files(slabs), step)
            run_concurrently(
                spark,
                lambda: series.add(cells, index, step),
                lambda: append_cells(cells, step),
            )

    for source_type, files in inbox_streams.items():
        run_available_now(outputs, f"{source_type}_rasters", files, process_batch)
    return series.table.read()


def stream_daily_water_balance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each zone's daily precipitation minus evaporative demand, over cells that have both variables.

    A day's two layers may arrive arbitrarily far apart. Duplicate readings for a cell are averaged.
    """
    get_index = _make_index_cache(*read_tables(spark, data_dir, "grids", "zones"))
    outputs = Outputs(spark, out_dir)
    balance = DailyWaterBalance(outputs)

    def process_batch(cells: DataFrame, step: Step) -> None:
        weather = DailyWeather(cells)
        balance.add(weather, get_index(weather), step)

    run_available_now(
        outputs,
        "water_balance",
        read_table_stream(outputs, data_dir, "weather_cells"),
        process_batch,
    )
    return balance.table.read()


def stream_dry_spells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each cell's longest and current run of consecutive dry days.

    Each stored row also has two bits per day, ``seen`` and ``wet``, so a late layer can merge or split runs.
    """
    outputs = Outputs(spark, out_dir)
    region = concat_ws("_", *(floor(col(axis) / REGION_CELLS) for axis in ("cx", "cy")))
    table = outputs.table("dry_spells", {"region": region})
    table.create(StructType.fromDDL(f"{_DRY_SPELLS_SCHEMA}, words {_DAY_BITMAP_TYPE}"))
    merge_batch = make_merge_writer(table, _compute_dry_spells)
    epoch_day = unix_date("date")
    day_mask = call_function("shiftleft", lit(1).cast("bigint"), epoch_day)
    bitmap_word = struct(
        shiftright(epoch_day, 6),
        day_mask,
        when(col("value") >= DRY_DAY_THRESHOLD_MM, day_mask).otherwise(0),
    )

    def process_batch(cells: DataFrame, step: Step) -> None:
        readings = DailyWeather(cells).readings("pr").filter("value IS NOT NULL")
        merge_batch(
            readings.select(
                *CELL_KEY, array(bitmap_word).cast(_DAY_BITMAP_TYPE).alias("words")
            ),
            step,
        )

    run_available_now(
        outputs,
        "dry_spells",
        read_table_stream(outputs, data_dir, "weather_cells"),
        process_batch,
    )
    return table.read().drop("words")


def stream_arrival_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track the feed's volume, missing values and lateness by variable and arrival week (starting on Monday)."""
    outputs = Outputs(spark, out_dir)
    delay_days = datediff("received_at", "date")
    weekly_metrics = (
        streaming_readings(read_table_stream(outputs, data_dir, "weather_cells"))
        .groupBy("variable", trunc("received_at", "week").alias("week_start"))
        .agg(
            count("*").alias("readings"),
            count_if(isnull("value")).alias("missing_readings"),
            count_if(delay_days > LATE_THRESHOLD_DAYS).alias("late_readings"),
            F.max(delay_days).alias("longest_delay"),
            F.max("date").alias("newest_day"),
        )
    )
    return upsert_stream_aggregate(
        outputs,
        "arrivals",
        weekly_metrics,
        ("variable", "week_start"),
        {"year": year("week_start")},
    )


def _compute_dry_spells(cells: DataFrame) -> DataFrame:
    """Merge each cell's ``words`` bitmaps with a bitwise OR, and compute its current and longest dry runs."""
    return (
        cells.select(*CELL_KEY, inline("words"))
        .groupBy(*CELL_KEY, "number")
        .agg(
            struct(
                "number", bit_or("seen").alias("seen"), bit_or("wet").alias("wet")
            ).alias("word")
        )
        .groupBy(*CELL_KEY)
        .agg(sort_array(collect_list("word")).alias("words"))
        .withColumn("latest", element_at("words", -1))
        .withColumn(
            "last_day",
            array_max(
                expr(_BITMAP_TO_DATES_SQL.format(word="latest", bits="latest.seen"))
            ),
        )
        .withColumn("run", expr(_DRY_RUNS_SQL))
        .selectExpr(
            *(*CELL_KEY, "last_day"),
            "if(run.day = last_day, run.length, 0) AS current_run",
            "run.longest AS longest_run",
            "run.start AS longest_start",
            "words",
        )
    )


def _make_index_cache(
    grids: DataFrame, zones: DataFrame
) -> Callable[[DailyWeather], ZoneIndex]:
    """Return a function that builds the zone index for a batch's grids, caching it when there are only a few grids."""
    get_cached_index = cache(partial(ZoneIndex.by_centre, zones))

    def get_index(weather: DailyWeather) -> ZoneIndex:
        batch_grids = get_referenced_grids(grids, weather.layers)
        return (
            ZoneIndex.by_centre(zones, batch_grids)
            if isinstance(batch_grids, DataFrame)
            else get_cached_index(tuple(batch_grids))
        )

    return get_index
