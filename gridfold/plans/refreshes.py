"""Multi-step jobs that chain other jobs to refresh a subset of the tables.

Each step reads the previous step's results from the output directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from gridfold.catalog import SATELLITE_VARIABLES, ZONE_TYPES
from gridfold.functions.values import nan_to_null
from gridfold.identity import fingerprint
from gridfold.operators.imagery import ImageCollection
from gridfold.operators.observations import (
    STAGED_COLUMNS,
    filter_loadable_rows,
    aggregate_monthly,
)
from gridfold.operators.screening import (
    Verdicts,
    conform_to_schema,
    validate_labels,
    validate_rows,
)
from gridfold.operators.weather import DailyWeather
from gridfold.plans.bulk_loads import read_exported_rows
from gridfold.plans.extraction import extract_observations, satellite_extract
from gridfold.plans.projections import compute_zonal_projections
from gridfold.plans.satellite import reload_series
from gridfold.plans.weather import (
    monthly_cells,
    compute_zonal_monthly_layers,
    compute_zonal_weather,
)
from gridfold.plans.zones import DEFAULT_STATE, county_zone_refresh
from gridfold.runtime import materialize, materialize_for_join, run_concurrently
from gridfold.schemas import FUTURE, HISTORICAL, TableFamily
from gridfold.sinks.outputs import Outputs
from gridfold.sources.geojson import scan_zone_files
from gridfold.sources.inbox import read_inbox
from gridfold.sources.tables import read_tables, read_zones


def zone_type_onboarding(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    zone_type: str = "tribes",
) -> DataFrame:
    """Ingest a zone type's boundary files, populate its future and historical tables, and return their contents.

    The zones are written first. Projections and weather are exported as CSV and then bulk-loaded, and monthly satellite
    rows are loaded from the staged extraction. The zones, files and tables of other zone types are left unchanged.
    """
    if zone_type not in ZONE_TYPES:
        raise ValueError(f"There are no tables for the zone type {zone_type}")
    model_cells, model_files, weather_cells, pixels, scenes, grids = read_tables(
        spark,
        data_dir,
        "projection_cells",
        "projection_files",
        "weather_cells",
        "scene_pixels",
        "scenes",
        "grids",
    )
    outputs = Outputs(spark, out_dir)
    _overwrite_zones(outputs, read_inbox(spark, data_dir), zone_type)
    zones = read_zones(spark, outputs.root, [zone_type])

    def stage_and_aggregate_satellite() -> DataFrame:
        observations = extract_observations(
            ImageCollection(pixels, scenes), grids, zones
        )
        outputs.stage(
            materialize(observations.select("zone_type", "product", *STAGED_COLUMNS)),
            [zone_type],
        )
        return materialize(aggregate_monthly(outputs.staged(zone_type)))

    def validate_and_report(family: TableFamily, df: DataFrame) -> DataFrame:
        valid_df, rejected_df = validate_rows(df, family)
        outputs.report(
            f"{zone_type}_{family.name}_refused_rows",
            rejected_df.select(*family.columns, "reason"),
        )
        return valid_df

    def load_via_csv(family: TableFamily, df: DataFrame) -> None:
        outputs.export(family, df, [zone_type])
        batch_results, _ = outputs.load_batches(
            outputs.series(family),
            read_exported_rows(outputs, family, zone_type),
            ["path"],
        )
        outputs.report(
            f"{zone_type}_{family.name}_refused_files",
            batch_results.filter("reason IS NOT NULL"),
        )

    def load_future() -> None:
        projections = materialize(
            conform_to_schema(
                compute_zonal_projections(model_cells, model_files, grids, zones),
                FUTURE,
            )
        )
        load_via_csv(FUTURE, validate_and_report(FUTURE, projections))

    def load_historical() -> None:
        weather_df, satellite_df = run_concurrently(
            spark,
            lambda: materialize(
                compute_zonal_weather(DailyWeather(weather_cells), grids, zones)
            ),
            stage_and_aggregate_satellite,
        )
        combined_df = weather_df.selectExpr("*", "true AS is_weather").union(
            satellite_df.selectExpr(*weather_df.columns, "false")
        )
        valid_df = validate_and_report(HISTORICAL, combined_df)
        load_via_csv(HISTORICAL, valid_df.filter("is_weather"))
        outputs.load(
            f"{zone_type}_satellite",
            outputs.series(HISTORICAL),
            valid_df.filter("NOT is_weather"),
        )

    run_concurrently(spark, load_future, load_historical)
    future_df, historical_df = (
        outputs.series(family)
        .read(zone_type)
        .select(lit(family.name).alias("family"), "*")
        for family in (FUTURE, HISTORICAL)
    )
    return future_df.unionByName(historical_df, allowMissingColumns=True)


def satellite_product_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    products: tuple[str, ...] = ("mod16",),
    zone_types: tuple[str, ...] = ("tribes",),
) -> DataFrame:
    """Re-extract the given products and zone types, then reload those types' satellite series from the staged files.

    The ``observations`` table is staged first, unless identical rows were already staged, so earlier refreshes are not
    overwritten. Returns all rows of the historical tables, with ``change`` set to ``loaded`` or ``kept``.
    """
    observations, stored_df = read_tables(
        spark, data_dir, "observations", "stored_historical"
    )
    outputs = Outputs(spark, out_dir)
    baseline_df = filter_loadable_rows(observations).select(
        "zone_type", "product", *STAGED_COLUMNS
    )
    outputs.stage(baseline_df, once_for=fingerprint(observations))
    satellite_extract(
        spark, data_dir, outputs.root, zone_types=zone_types, products=products
    )
    historical_df = reload_series(
        outputs, outputs.staged(*zone_types), stored_df, zone_types
    )
    is_loaded = col("zone_type").isin(*zone_types) & col("variable").isin(
        *SATELLITE_VARIABLES
    )
    return historical_df.withColumn(
        "change", when(is_loaded, "loaded").otherwise("kept")
    )


def county_series_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Update one state's county boundaries and recompute weather for the changed counties from the monthly rasters.

    Returns all rows of the county table. ``change`` is ``recomputed`` for updated rows (with their ``old_value``),
    ``added`` for inserted rows, ``stale`` for a changed county's other rows, which are still based on its old
    boundary, and ``kept`` otherwise.
    """
    grids, stored_df = read_tables(spark, data_dir, "grids", "stored_historical")
    outputs = Outputs(spark, out_dir)
    zones, monthly_layers, tables = run_concurrently(
        spark,
        lambda: county_zone_refresh(spark, data_dir, outputs.root, state),
        lambda: monthly_cells(spark, data_dir, outputs.root),
        lambda: outputs.series(HISTORICAL).adopt(stored_df),
    )
    changed_zones = zones.filter("change != 'kept'")
    key_columns = list(HISTORICAL.key)
    updates_df, rejected_df = validate_labels(
        materialize(compute_zonal_monthly_layers(monthly_layers, grids, changed_zones)),
        HISTORICAL,
    )
    old_values = (
        tables.rivals_of(updates_df)
        .groupBy(key_columns)
        .agg(F.max(nan_to_null("value")).alias("old_value"))
    )
    changes = updates_df.select(key_columns).join(
        old_values.withColumn("change", lit("recomputed")).hint("merge"),
        key_columns,
        "left",
    )
    changes, stale_counties, *_ = run_concurrently(
        spark,
        lambda: materialize(changes.fillna({"change": "added"})),
        lambda: materialize_for_join(
            changed_zones.selectExpr("id", "'stale' AS otherwise")
        ),
        lambda: tables.upsert(updates_df),
        lambda: outputs.report("weather_refused_rows", rejected_df),
    )
    county_df = tables.read_with(changes, "county").join(stale_counties, "id", "left")
    return county_df.selectExpr(
        *HISTORICAL.csv_columns,
        "old_value",
        "coalesce(change, otherwise, 'kept') AS change",
    )


def _overwrite_zones(outputs: Outputs, inbox: DataFrame, zone_type: str) -> None:
    """Overwrite a zone type's zones with the features in the inbox, deduplicating by id and keeping the latest."""
    files = inbox.filter(col("path").endswith(f"/{zone_type}.geojson"))
    features, unreadable_files = scan_zone_files(files)
    features = materialize(features.join(files.select("path", "modified_at"), "path"))
    invalid_reason = expr(
        "CASE WHEN id IS NULL OR id = '' THEN 'no_id' WHEN geometry IS NULL THEN 'no_outline' END"
    )
    sort_key = struct("modified_at", "path", "position")
    latest_per_id = (
        features.filter(invalid_reason.isNull())
        .groupBy("id")
        .agg(F.max(sort_key).alias("latest"))
    )
    superseded_reason = when(sort_key != col("latest"), "superseded")
    zones, dropped_features = Verdicts.by(
        features.join(latest_per_id, "id", "left"),
        coalesce(invalid_reason, superseded_reason),
    )

    table, zones = outputs.table("zones"), zones.select(
        "zone_type", "id", "name", "geometry"
    )
    if table.exists():
        zones = zones.union(
            table.read().filter(col("zone_type") != zone_type).select(*zones.columns)
        )
    run_concurrently(
        outputs.spark,
        lambda: table.replace(zones),
        lambda: outputs.report(f"{zone_type}_unreadable_files", unreadable_files),
        lambda: outputs.report(
            f"{zone_type}_dropped_features",
            dropped_features.select("path", "position", "id", "reason"),
        ),
    )
