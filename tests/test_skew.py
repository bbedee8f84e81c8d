"""Tests that a hot key with a third of all rows is split across tasks, with broadcasts disabled."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tallyhouse.models.dimensions import FIRM
from tallyhouse.operators.point_in_time import attach_versions
from tallyhouse.operators.skew import join_skewed_aggregate
from tallyhouse.reports.networks import successor_chains
from tests.comparison import values
from tests.feeds import day, create_df, time

ROWS = 240_000
TODAY = day("2024-01-31")


@pytest.fixture
def skewed(spark, session_setting):
    """Return one day of skewed fact rows and scale down the AQE size thresholds to match."""
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    session_setting("spark.sql.shuffle.partitions", "32")
    session_setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    session_setting("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session_setting(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    return spark.range(ROWS, numPartitions=16).selectExpr(
        "hash(id) AS payload",
        "if(id % 3 = 0, 0, id % 5000) AS firm_id",
        f"DATE '{TODAY}' AS date",
    )


def get_largest_task_share(df, joined_column):
    task_stats_df = df.groupBy(spark_partition_id()).agg(
        F.count(joined_column), F.max("payload")
    )
    counts = [count for _, count, _ in task_stats_df.collect()]
    assert sum(counts) == ROWS
    return max(counts) / ROWS


def test_aggregate_join_splits_hot_key(skewed):
    totals_df = skewed.groupBy("firm_id").agg(F.sum("payload").alias("total"))
    assert (
        get_largest_task_share(
            join_skewed_aggregate(skewed, totals_df, ["firm_id"]), "total"
        )
        < 0.1
    )


def test_point_in_time_join_splits_hot_key(spark, skewed):
    snapshots_df = spark.range(5000).selectExpr(
        "id",
        "DATE '2024-01-01' AS created",
        "int(id) AS firm_size",
        "1 AS arr_in_thousands",
    )
    joined_df = attach_versions(
        skewed, FIRM.build(snapshots_df, TODAY), "firm_id", ["firm_size"], TODAY
    )
    assert get_largest_task_share(joined_df, "firm_size") < 0.1


def test_finds_successor_firm_when_many_memberships_end_simultaneously(
    spark, session_setting
):
    session_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    jan_1, jan_2, jan_3, jan_4 = (time(f"2024-01-0{n}") for n in range(1, 5))
    intervals = {firm: (jan_1, jan_2) for firm in range(200)}
    intervals |= {200: (jan_2, jan_4), 202: (jan_3, jan_4), 201: (jan_4, jan_4)}
    memberships_df = create_df(
        spark,
        "user_id bigint, firm_id bigint, queries bigint, joined timestamp_ntz,"
        " last_seen timestamp_ntz",
        [
            (user, firm, 1, *interval)
            for user in (1, 2)
            for firm, interval in intervals.items()
        ],
    )
    successors = values(successor_chains(memberships_df), "firm_id", "successor_id")
    assert successors == [(firm, 202 if firm < 200 else None) for firm in range(203)]
