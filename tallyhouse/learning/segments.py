"""Segments of users with a similar mix of features, learned by k-means."""

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from tallyhouse.operators import activity
from tallyhouse.operators.cleaning import user_events
from tallyhouse.sources.scratch import cached, materialize

SHARE_COLUMNS = ("assistant_share", "vault_share", "workflow_share")

# The next seed is tried only if a fit leaves a segment empty.
SEEDS = range(10)

POINTS_PER_TASK = 250_000
MIN_TASKS = 4


def feature_mix(events: DataFrame, run_date: date) -> DataFrame:
    """The fractions of each user's events that use each feature."""
    users = activity.summarize(user_events(events, run_date), "user_id")
    counts = zip(activity.FEATURE_COUNTS, SHARE_COLUMNS)
    return users.select(
        "user_id",
        *((col(count) / col("total_queries")).alias(name) for count, name in counts),
    )


def assign(users: DataFrame, segments: int = 5) -> DataFrame:
    """Add a `segment` to each user's feature mix. Segments are numbered in order of their centres.

    Users with the same mix become one weighted point. The points are laid out in a way that
    depends on nothing but themselves, so the seeded fit is the same on every run and cluster.
    """
    users = materialize(users, "feature-mix")
    point = array_to_vector(array(*SHARE_COLUMNS))
    points = users.groupBy(*SHARE_COLUMNS).agg(F.count("*").alias("weight"))
    distinct_points = points.count()
    if distinct_points < 2:
        return users.withColumn("segment", lit(0))
    tasks = max(distinct_points // POINTS_PER_TASK, MIN_TASKS)
    arranged = points.repartition(tasks, *SHARE_COLUMNS).sortWithinPartitions(
        *SHARE_COLUMNS
    )
    with cached(arranged.withColumn("features", point)) as training:
        model = _fit(training, min(segments, distinct_points))
    centres = [tuple(centre) for centre in model.clusterCenters()]
    numbers = lit([sorted(centres).index(centre) for centre in centres])
    nearest = model.transform(users.withColumn("features", point))
    return nearest.select(*users.columns, numbers[col("prediction")].alias("segment"))


def _fit(points: DataFrame, segments: int) -> KMeansModel:
    for seed in SEEDS:
        k_means = KMeans(
            k=segments, weightCol="weight", initSteps=3, maxIter=100, seed=seed
        )
        model = k_means.fit(points)
        if all(model.summary.clusterSizes):
            return model
    raise RuntimeError(f"no seed filled all {segments} segments; ask for fewer")
