"""Segment stores by their sales patterns."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, lit

from stockwire.functions.predicates import (
    first_match,
    is_sale_or_return,
    is_sale_return,
    all_not_null,
)
from stockwire.operators.staging import stage
from stockwire.plans.bills import get_bills, with_line_totals
from stockwire.sources.tables import Source, Tables, open_tables

FEATURES = ("insured_share", "return_share", "multi_line_share")

_FIRST_ITERATIONS = 500
_MOST_STARTS = 10


def store_segments(
    spark: SparkSession, source: Source, segments: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster all stores by their shares of insured bills, returns and multi-line bills.

    Run k-means until the assignments converge. If there are at most `segments` distinct feature
    vectors, each becomes its own segment.
    """
    stores_df = stage(_build_store_features(open_tables(spark, source)))
    features = array(*FEATURES)
    distinct_vectors = sorted(stores_df.select(features).distinct().take(segments + 1))
    if len(distinct_vectors) <= segments:
        cases = [
            (features == lit(vector), i) for i, (vector,) in enumerate(distinct_vectors)
        ]
        return stores_df.withColumn("segment", first_match(cases) if cases else lit(0))
    features_df = stores_df.withColumn("features", array_to_vector(features))
    return (
        _fit_kmeans(features_df, segments, seed).transform(features_df).drop("features")
    )


def _build_store_features(tables: Tables) -> DataFrame:
    conditions = (col("yb_pay_flag"), is_sale_return(), col("lines") > 1)
    shares = (
        (count_if(condition) / count("*")).alias(name)
        for name, condition in zip(FEATURES, conditions)
    )
    return (
        get_bills(tables)
        .where(is_sale_or_return() & all_not_null("retail_id"))
        .transform(with_line_totals, tables)
        .groupBy("tenant", col("retail_id").alias("store_id"))
        .agg(count("*").alias("bills"), *shares)
    )


def _fit_kmeans(features_df: DataFrame, segments: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with more iterations on non-convergence or an empty cluster."""
    kmeans = KMeans(k=segments, tol=1e-9, predictionCol="segment")
    for attempt in range(_MOST_STARTS):
        max_iterations = _FIRST_ITERATIONS << attempt
        kmeans.setParams(
            seed=seed + attempt, initSteps=2 + attempt, maxIter=max_iterations
        )
        model = kmeans.fit(features_df)
        if model.summary.numIter < max_iterations and all(model.summary.clusterSizes):
            return model
    raise RuntimeError(
        f"k-means found no {segments} stable segments in {_MOST_STARTS} starts"
    )
