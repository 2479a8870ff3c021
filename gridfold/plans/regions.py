"""K-means clustering of zones into regions of similar climate."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    expr,
    get,
    lit,
    posexplode,
    size,
    stddev_pop,
    transform,
    when,
)

from gridfold.operators.regression import has_variance
from gridfold.operators.series import clean_historical_rows
from gridfold.runtime import materialize, run_concurrently
from gridfold.schemas import SERIES_KEY, ZONE_KEY
from gridfold.sinks.outputs import Outputs
from gridfold.sources.tables import read_table

# A zone's profile is its feature vector: the mean of each variable per calendar month, in alphabetical order.
PROFILE_VARIABLES = ("pr", "tmmx")
FEATURE_COLUMNS = [
    f"{variable}_{month:02d}"
    for variable in PROFILE_VARIABLES
    for month in range(1, 13)
]

_KMEANS_SEEDS = (1, 2, 3)
_ZONES_PER_PARTITION = 20_000


def climate_regions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, regions: int = 5
) -> DataFrame:
    """Cluster the zones by their standardised monthly means of precipitation and temperature.

    Returns each zone's ``region`` and ``distance`` from its centroid. Saves the scaling parameters and centroids.
    """
    profiles = materialize(
        _build_complete_profiles(read_table(spark, data_dir, "stored_historical"))
    )
    outputs = Outputs(spark, out_dir)
    scaling_params = sorted(
        outputs.save(
            "models/region_scaling", _compute_scaling_params(profiles)
        ).collect()
    )
    means, factors = (
        lit([row[name] for row in scaling_params]) for name in ("mean", "factor")
    )
    profiles = profiles.withColumn(
        "profile",
        transform("profile", lambda value, i: (value - means[i]) * factors[i]),
    )
    clustered_df = _cluster_profiles(profiles, regions)

    centroid_expr = array(
        *(avg(get("profile", i)) for i in range(len(FEATURE_COLUMNS)))
    )
    centroids = outputs.save(
        "models/region_means",
        clustered_df.groupBy("region").agg(centroid_expr.alias("centre")),
    )
    distance_sql = "sqrt(aggregate(zip_with(profile, centre, (p, c) -> p - c), 0D, (sum, d) -> sum + d * d))"
    return clustered_df.join(centroids, "region").selectExpr(
        *ZONE_KEY, "region", f"{distance_sql} AS distance"
    )


def _build_complete_profiles(stored_df: DataFrame) -> DataFrame:
    return (
        clean_historical_rows(
            stored_df.filter(col("variable").isin(*PROFILE_VARIABLES))
        )
        .groupBy(*SERIES_KEY, F.month("date").alias("month"))
        .agg(avg("value").alias("mean"))
        .groupBy(*ZONE_KEY)
        .agg(
            expr("sort_array(collect_list(struct(variable, month, mean))).mean").alias(
                "profile"
            )
        )
        .filter(size("profile") == len(FEATURE_COLUMNS))
    )


def _compute_scaling_params(profiles: DataFrame) -> DataFrame:
    """Return one row per feature with its mean and scale factor. Constant features get a factor of 0."""
    return (
        profiles.select(posexplode("profile").alias("position", "value"))
        .groupBy(get(lit(FEATURE_COLUMNS), "position").alias("feature"))
        .agg(
            avg("value").alias("mean"),
            when(has_variance("value"), 1 / stddev_pop("value"))
            .otherwise(0.0)
            .alias("factor"),
        )
    )


def _cluster_profiles(profiles: DataFrame, max_regions: int) -> DataFrame:
    """Add ``region`` from the lowest-cost of several k-means runs, capping k at the number of distinct profiles.

    K-means samples its initial centroids per partition, so the rows are first repartitioned and sorted by key to make
    the result independent of the input partitioning.
    """
    num_zones, num_distinct_profiles = profiles.agg(
        count("*"), count_distinct("profile")
    ).first()
    k = min(max_regions, num_distinct_profiles)
    if k < 2:
        return profiles.withColumn("region", lit(0))
    features_df = materialize(
        profiles.repartition(num_zones // _ZONES_PER_PARTITION + 1, *ZONE_KEY)
        .sortWithinPartitions(*ZONE_KEY)
        .withColumn("features", array_to_vector(col("profile")))
    )
    estimators = [
        KMeans(k=k, initSteps=k, seed=seed, maxIter=100, predictionCol="region")
        for seed in _KMEANS_SEEDS
    ]
    models = run_concurrently(
        features_df.sparkSession,
        *(partial(estimator.fit, features_df) for estimator in estimators),
    )
    return min(
        models, key=lambda model: round(model.summary.trainingCost / num_zones, 6)
    ).transform(features_df)
