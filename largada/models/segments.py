"""Runner segmentation by race frequency, distance and pace."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, count, exp, lit, log, stddev_pop

from largada.analytics.views import get_results_with_pace, with_athlete
from largada.sources.tables import Tables
from largada.sources.workspace import Workspace

FEATURE_COLUMNS = ("finishes", "typical_km", "typical_pace_s")
# A standard deviation this small is floating-point noise in a constant feature.
MIN_STDDEV = 1e-9


def segment_runners(tables: Tables, num_segments: int = 6, seed: int = 1) -> DataFrame:
    """Return each athlete's finish count, typical distance and pace (geometric means), and k-means ``segment``.

    Features are log-transformed and standardized before clustering, so that none dominates because of its scale.
    """
    profiles = (
        with_athlete(get_results_with_pace(tables))
        .groupBy("athlete")
        .agg(
            count("*").alias("finishes"),
            exp(avg(log("distance"))).alias("typical_km"),
            exp(avg(log("pace"))).alias("typical_pace_s"),
        )
    )
    profiles = Workspace(profiles.sparkSession, "segments").keep(profiles)
    feature_stats = profiles.agg(
        count("*").alias("athletes"),
        *(
            array(avg(log(feature)), stddev_pop(log(feature))).alias(feature)
            for feature in FEATURE_COLUMNS
        ),
    ).first()
    if feature_stats.athletes == 0:
        return profiles.withColumn("segment", lit(0))

    def standardize(feature: str) -> Column:
        mean, stddev = feature_stats[feature]
        return (log(feature) - mean) / stddev if stddev > MIN_STDDEV else lit(0.0)

    features = profiles.withColumn(
        "point", array_to_vector(array(*map(standardize, FEATURE_COLUMNS)))
    )
    k_means = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=40,
        tol=0.01,
        featuresCol="point",
        predictionCol="segment",
    )
    return k_means.fit(features).transform(features).drop("point")
