"""Tests for global ranks and random positions computed across multiple buckets."""

from pyspark.sql import functions as F

from tests.support import frame
from wearcast.functions.randomness import random_key
from wearcast.operators.ordering import with_random_position, with_rank


def test_rank_is_contiguous_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(3000).withColumn("score", F.expr("if(id % 3 = 0, 50, id % 97)"))
    ranked = frame(with_rank(df, "place", F.desc("score"), "id"))
    expected = ranked.sort_values(["score", "id"], ascending=[False, True])
    assert expected.place.tolist() == list(range(1, 3001))


def test_random_positions_are_a_different_permutation_per_group(spark):
    df = spark.range(2000).withColumn("group", F.explode(F.lit([1, 2])))
    positions_df = with_random_position(
        df, random_key("test", 1, "group", "id"), 2000, ["group"]
    )
    positions = frame(positions_df).pivot(
        index="id", columns="group", values="position"
    )
    assert all(sorted(positions[group]) == list(range(2000)) for group in (1, 2))
    assert abs(positions[1].corr(positions[2])) < 0.1
    assert abs(positions[1].corr(positions.index.to_series())) < 0.1
