"""Test the query plan properties needed to handle large, skewed inputs."""

import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, col, lit, spark_partition_id, when

from halfstar.operators.joins import having, lacking, lookup
from halfstar.operators.ranking import top_k_per_group
from halfstar.plans import exploration, loading, modelling, modelling_sql
from halfstar.session import scoped_settings
from tests.helpers import (
    NO_BROADCAST_SETTINGS,
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
)

# Use Spark's built-in AQE skew join handling, with size thresholds scaled down to the test data.
LOW_SKEW_THRESHOLD_SETTINGS = NO_BROADCAST_SETTINGS | {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def skewed(spark):
    """Yield a ratings DataFrame in which one movie accounts for a third of the rows."""
    with scoped_settings(spark, LOW_SKEW_THRESHOLD_SETTINGS):
        yield spark.range(0, 60_000, numPartitions=8).selectExpr(
            "id DIV 10 AS user_id",
            "if(id % 3 = 0, 0, id % 1999) AS movie_id",
            "(pmod(hash(id), 10) + 1) / 2 AS rating",
            "abs(xxhash64(id)) % 1000000000 AS ts",
        )


def find_skew_joins(df):
    return [line for line in get_executed_plan(df).splitlines() if "skew=true" in line]


@pytest.mark.parametrize("join", [lookup, having, lacking])
def test_skew_join_is_optimized_between_aggregations_on_join_key(skewed, join):
    movie_means_df = skewed.groupBy("movie_id").agg(avg("rating").alias("mean"))
    joined_df = join(skewed, movie_means_df.filter("mean > 2.5"), "movie_id")
    assert find_skew_joins(
        joined_df.groupBy("movie_id").agg(*map(F.max, joined_df.columns))
    )


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salting_reduces_skew_without_changing_results(spark, skewed, how):
    df = skewed.withColumn("movie_id", when(col("user_id") % 3 > 0, col("movie_id")))
    lookup_df = spark.range(1000).selectExpr(
        "CAST(id AS INT) AS movie_id", "explode(array(1, 2)) AS x"
    )
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        unsalted_df = lookup(df, lookup_df, "movie_id", how=how)
        salted_df = lookup(df, lookup_df, "movie_id", how=how, salt_by=df)
        assert largest_task_share(salted_df) < largest_task_share(unsalted_df) / 2
        assert_same_rows(salted_df, unsalted_df)


def test_salting_distributes_hot_key_from_single_input_partition(spark, skewed):
    df = skewed.repartition("movie_id")
    lookup_df = spark.range(2000).toDF("movie_id")
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            largest_task_share(lookup(df, lookup_df, "movie_id", salt_by=skewed)) < 0.1
        )


def triggers_spark_job(spark, action):
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return bool(sc.statusTracker().getJobIdsForGroup(job_group_id))


def test_skew_detection_is_cached_per_stored_table_and_join_key(
    spark, skewed, tmp_path
):
    skewed.write.parquet(path := str(tmp_path / "ratings"))

    def triggers_skew_detection(df, join_key):
        lookup_df = spark.range(2000).toDF(join_key)
        return triggers_spark_job(
            spark, lambda: lookup(df, lookup_df, join_key, salt_by=df)
        )

    reloaded_df = spark.read.parquet(path).withColumn("stars", ceil("rating"))
    assert triggers_skew_detection(spark.read.parquet(path), "movie_id")
    assert not triggers_skew_detection(reloaded_df, "movie_id")
    assert triggers_skew_detection(reloaded_df, "user_id")
    assert triggers_skew_detection(reloaded_df.filter("stars > 3"), "movie_id")


def test_salting_distributes_new_hot_key_after_append(spark, skewed, tmp_path):
    path = str(tmp_path / "ratings")
    lookup_df = spark.range(2000).toDF("movie_id")
    for batch_df in (skewed, skewed.withColumn("movie_id", lit(7).cast("bigint"))):
        batch_df.write.mode("append").parquet(path)
        df = spark.read.parquet(path)
        with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            assert (
                largest_task_share(lookup(df, lookup_df, "movie_id", salt_by=df)) < 0.1
            )


def test_small_lookup_table_is_broadcast_without_salting(spark):
    df = spark.range(60_000).selectExpr("id % 2 AS movie_id")
    lookup_df = spark.range(5).selectExpr("id AS movie_id", "id AS x")
    plan = get_executed_plan(lookup(df, lookup_df, "movie_id", salt_by=df))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_leaderboard_matches_sql_with_broadcast_disabled(spark, small_dir):
    with scoped_settings(spark, NO_BROADCAST_SETTINGS):
        leaderboard_df = modelling.model_leaderboard(spark, small_dir)
        plan = get_executed_plan(leaderboard_df)
        assert "_salt" in plan and "Broadcast" not in plan
        assert_matches_sql(leaderboard_df, small_dir, modelling_sql.MODEL_LEADERBOARD)


def test_top_k_per_group_applies_partial_limit_before_shuffle(skewed):
    plan = get_executed_plan(top_k_per_group(skewed, 3, ["movie_id"], "user_id"))
    assert plan.index("Exchange") < plan.index("3, Partial")


def test_top_movies_prunes_columns_and_avoids_global_sort(spark, small_dir):
    plan = get_executed_plan(exploration.top_movies(spark, small_dir))
    assert "ReadSchema: struct<movie_id:bigint>" in plan
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_validity_filter_is_pushed_down_to_scan(spark, small_dir):
    assert "PushedFilters: [IsNotNull(" in get_executed_plan(
        modelling.global_mean(spark, small_dir)
    )


def test_filtering_parsed_lines_does_not_repeat_parsing(spark, small_dir):
    parsed_df = loading.scan_ratings(spark, small_dir)
    assert [
        get_executed_plan(df).count("RLIKE") for df in (parsed_df, parsed_df.dropna())
    ] == [4, 4]


def test_leaderboard_avoids_python_udfs_and_uses_only_equi_joins(spark, small_dir):
    plan = get_executed_plan(modelling.model_leaderboard(spark, small_dir))
    assert not any(node in plan for node in ("Python", "Cartesian", "NestedLoop"))
