"""Models of NDVI and net primary productivity (NPP)."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    lower,
    map_from_arrays,
    month,
    regr_intercept,
    regr_slope,
    when,
)

from gridfold import catalog
from gridfold.functions.cells import clamp
from gridfold.functions.dates import parse_date_prefix, month_number, month_start
from gridfold.functions.values import is_present, all_not_null
from gridfold.functions.variables import unit_scale
from gridfold.operators.imagery import ImageCollection
from gridfold.operators.observations import SENSOR_NAMES, filter_loadable_rows
from gridfold.operators.regression import fit_least_squares, has_variance
from gridfold.operators.series import pivot_variables
from gridfold.runtime import materialize_with_metrics, run_concurrently
from gridfold.schemas import SERIES_KEY, ZONE_KEY
from gridfold.sinks.outputs import Outputs
from gridfold.sources.tables import read_table, read_tables

COVER_FEATURES = ("afg", "pfg", "shr", "tre")

# NDVI predictors: relative anomalies for precipitation and evapotranspiration, absolute (kelvin) for temperature.
WEATHER_ANOMALIES = {
    "pr": "try_divide(pr - pr_normal, pr_normal)",
    "etr": "try_divide(etr - etr_normal, etr_normal)",
    "tmmx": "tmmx - tmmx_normal",
}
WEATHER_LAGS = (0, 1, 2, 3)
MIN_TRAINING_YEARS = 3

_LAGGED_ANOMALIES = {
    f"{name}_lag_{lag}": (name, lag)
    for name in WEATHER_ANOMALIES
    for lag in WEATHER_LAGS
}
_NORMALS = {f"{name}_normal": name for name in ("ndvi", *WEATHER_ANOMALIES)}


def ndvi_from_weather(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_from: date = date(2016, 1, 1),
) -> DataFrame:
    """Predict each zone's monthly NDVI from recent weather over the held-out test period.

    The ``baseline`` is the zone's mean for the calendar month. A single linear model across all zones predicts
    the NDVI anomaly from current and lagged weather anomalies; missing weather anomalies are imputed as
    zero. The normals and the coefficients are saved.
    """
    is_training = col("date") < test_from
    ndvi_anomaly = expr("ndvi - ndvi_normal")
    features_df, metrics = materialize_with_metrics(
        _build_ndvi_features(
            read_table(spark, data_dir, "stored_historical"), is_training
        ),
        learnable=has_variance(when(is_training, ndvi_anomaly)),
    )
    feature_cols = list(_LAGGED_ANOMALIES)
    slopes = [0.0] * len(feature_cols)
    if metrics["learnable"]:
        train_df = features_df.filter(is_training).select(
            array_to_vector(array(*feature_cols)), ndvi_anomaly
        )
        regression = LinearRegression(
            solver="normal", regParam=1e-4, fitIntercept=False
        )
        slopes = (
            regression.fit(train_df.toDF("features", "label"))
            .coefficients.toArray()
            .tolist()
        )

    outputs = Outputs(spark, out_dir)
    coef_df = spark.tvf.explode(map_from_arrays(lit(feature_cols), lit(slopes))).toDF(
        "feature", "coefficient"
    )
    run_concurrently(
        spark,
        lambda: outputs.save("models/ndvi_coefficients", coef_df),
        lambda: outputs.save(
            "models/ndvi_normals",
            features_df.select(*ZONE_KEY, "month", *_NORMALS).distinct(),
        ),
    )
    predicted = col("ndvi_normal") + sum(
        col(name) * slope for name, slope in zip(feature_cols, slopes)
    )
    return (
        features_df.filter(~is_training)
        .withColumn("predicted", clamp(predicted, -1.0, 1.0))
        .selectExpr(
            *ZONE_KEY, "date", "ndvi AS actual", "ndvi_normal AS baseline", "predicted"
        )
    )


def sensor_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear calibration from the second vegetation sensor's monthly zonal means to the first's.

    ``rmse_before`` is the error from pooling the uncalibrated sensors; ``rmse_after`` is the residual error of the fit.
    """
    variable = col("variable")
    first_mean, second_mean = (
        avg(when(col("product") == sensor, col("value"))) * unit_scale(variable)
        for sensor in SENSOR_NAMES
    )
    pairs = (
        filter_loadable_rows(read_table(spark, data_dir, "observations"))
        .filter(col("product").isin(*SENSOR_NAMES) & is_present("value"))
        .withColumns(
            {
                "variable": lower(variable),
                "date": month_start(parse_date_prefix("date")),
            }
        )
        .filter(variable.isin(*catalog.INDEX_VARIABLES) & all_not_null(["id", "date"]))
        .groupBy(*SERIES_KEY, "date")
        .agg(first_mean.alias("y"), second_mean.alias("x"))
        .filter(all_not_null(["x", "y"]))
    )
    group_cols = ["zone_type", "variable"]
    fits = pairs.groupBy(*group_cols).agg(
        when(has_variance("x"), regr_slope("y", "x")).alias("slope"),
        when(has_variance("x"), regr_intercept("y", "x")).alias("intercept"),
    )
    # Sum residuals in a second pass: deriving them from the moments causes catastrophic cancellation on a close fit.
    # The broadcast is safe: there are at most eight fits, one per zone type and vegetation index.
    return (
        pairs.join(broadcast(fits), group_cols)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("pairs"),
            F.max("slope").alias("slope"),
            F.max("intercept").alias("intercept"),
            expr("sqrt(avg(pow(y - x, 2)))").alias("rmse_before"),
            expr("sqrt(avg(pow(y - intercept - slope * x, 2)))").alias("rmse_after"),
        )
    )


def npp_from_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress total NPP on the cover fractions of the same pixels, with one fit per year."""
    pixels, scenes = read_tables(spark, data_dir, "scene_pixels", "scenes")
    join_key = ["cy", "cx", "ts", "grid_id"]
    total_npp = expr(" + ".join(catalog.NPP_VARIABLES)) * catalog.NPP_SCALE_FACTOR
    cover_df = (
        ImageCollection(pixels, scenes, [catalog.COVER])
        .masked_pixels()
        .select(*join_key, *COVER_FEATURES)
    )
    npp_df = (
        ImageCollection(pixels, scenes, [catalog.NPP])
        .masked_pixels()
        .select(*join_key, total_npp.alias("total"))
    )
    joined_df = cover_df.join(npp_df.hint("merge"), join_key).filter(
        all_not_null([*COVER_FEATURES, "total"])
    )
    coef_exprs = (
        f"slopes[{i}] AS coef_{feature}" for i, feature in enumerate(COVER_FEATURES)
    )
    fits = fit_least_squares(joined_df, ["ts"], COVER_FEATURES, "total")
    return fits.selectExpr("ts", "rows AS pixels", "intercept", *coef_exprs, "rmse")


def _build_ndvi_features(stored_df: DataFrame, is_training: Column) -> DataFrame:
    """Build lagged anomaly features for months with NDVI and a baseline. Normals use only training months."""
    month_window = Window.partitionBy(*ZONE_KEY, "month")
    time_window = Window.partitionBy(*ZONE_KEY).orderBy("month_number")
    normals = {
        normal: avg(when(is_training, col(name))).over(month_window)
        for normal, name in _NORMALS.items()
    }
    lag_features = {
        feature: coalesce(
            F.max(name).over(time_window.rangeBetween(-lag, -lag)), lit(0.0)
        )
        for feature, (name, lag) in _LAGGED_ANOMALIES.items()
    }
    return (
        pivot_variables(stored_df, *_NORMALS.values())
        .withColumns({"month": month("date"), "month_number": month_number("date")})
        .withColumns(
            {
                **normals,
                "years": count(when(is_training, col("ndvi"))).over(month_window),
            }
        )
        .withColumns(
            {name: expr(anomaly) for name, anomaly in WEATHER_ANOMALIES.items()}
        )
        .withColumns(lag_features)
        .filter(f"ndvi IS NOT NULL AND years >= {MIN_TRAINING_YEARS}")
    )
