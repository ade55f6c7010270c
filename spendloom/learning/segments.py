"""Segment platform campaigns by daily impressions, CPM and click-through rate."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions.sql import cpm, comma_join
from spendloom.model import DSP
from spendloom.operators.relational import aggregate, sum_exprs
from spendloom.session import map_concurrently
from spendloom.sources.scratch import ScratchSpace

_FEATURE_COLUMNS = ("daily_impressions", "cpm", "ctr")


def segment_campaigns(
    platform_facts: DataFrame, n_segments: int = 5, n_init: int = 3
) -> DataFrame:
    """Cluster campaigns with k-means on three log-transformed, standardized features.

    K-means can converge to a poor local optimum, so the lowest-cost model of ``n_init`` seeded runs is used.
    """
    spark = platform_facts.sparkSession
    scratch = ScratchSpace(spark)
    totals = aggregate(
        platform_facts.filter("campaign_id != 0"),
        ["campaign_id"],
        *sum_exprs(DSP.metrics),
        "count(DISTINCT date) AS days",
    )
    campaigns = scratch.materialize(
        totals.filter("impressions > 0 AND clicks > 0 AND cost > 0").selectExpr(
            "campaign_id",
            "impressions / days AS daily_impressions",
            f"{cpm()} AS cpm",
            "clicks / impressions AS ctr",
        )
    )
    feature_stats = campaigns.selectExpr(
        *(
            f"struct(avg(ln({name})), stddev_pop(ln({name})))"
            for name in _FEATURE_COLUMNS
        )
    ).first()
    if feature_stats[0][0] is None:
        return campaigns.selectExpr("*", "0 AS segment")
    z_scores = [
        f"(ln({name}) - {mean}D) / {stddev}D" if stddev > 1e-12 else "0D"
        for name, (mean, stddev) in zip(_FEATURE_COLUMNS, feature_stats)
    ]
    features_df = campaigns.withColumn(
        "features", array_to_vector(F.expr(f"array({comma_join(*z_scores)})"))
    )

    def fit(seed: int):
        return KMeans(
            k=n_segments, seed=seed, maxIter=60, tol=0.01, predictionCol="segment"
        ).fit(features_df)

    best_model = min(
        map_concurrently(spark, fit, range(n_init)),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(features_df).drop("features")
