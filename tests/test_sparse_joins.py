"""Test that sparse joins avoid shuffling unmatched rows, even when the right side is too large to broadcast."""

import uuid

import pytest
from pyspark.sql.functions import col, expr, lit

from tests.support import (
    assert_same_rows,
    encounter,
    january_timestamp,
    get_query_plan,
    collect_tuples,
)
from wardline.feed.audits import corrections_by_column
from wardline.feed.versions import apply_updates
from wardline.operators.joins import join_null_safe, join_screened
from wardline.operators.key_filter import build_bloom_filter
from wardline.quality import duplicates
from wardline.quality.quarantine import with_failed_rules
from wardline.storage import materialize

N_ROWS = 20_000


@pytest.fixture(scope="module")
def archive(spark):
    """Return synthetic encounters. In every 100 rows, two share an ID and one has a null ID."""
    columns = {
        name: lit(value).cast("string") for name, value in encounter().items()
    } | {
        "encounter_id": expr(
            "string(CASE id % 100 WHEN 1 THEN id - 1 WHEN 2 THEN NULL ELSE id END)"
        ),
        "patient_nbr": expr("string(id DIV 3)"),
    }
    return materialize(
        spark.range(N_ROWS, numPartitions=4).withColumns(columns).drop("id"), "archive"
    )


def run_and_count_shuffled_rows(spark, job):
    """Run a job and return its result and the total number of shuffle records written by its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = job().toArrow()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job_id).stageIds
    }
    attempts = (
        status_store.lastStageAttempt(stage)
        for stage in stages
        if tracker.getStageInfo(stage)
    )
    return result, sum(attempt.shuffleWriteRecords() for attempt in attempts)


@pytest.fixture
def assert_archive_stays_in_place(spark, configure):
    """Check that a job returns the same result and shuffles few extra rows when its IDs cannot be broadcast."""

    def check(job):
        configure({"spark.sql.autoBroadcastJoinThreshold": -1})
        expected, n_shuffled_with_broadcast = run_and_count_shuffled_rows(spark, job)
        configure({"spark.wardline.broadcastBytes": 2_000})
        actual, n_shuffled_without_broadcast = run_and_count_shuffled_rows(spark, job)
        assert_same_rows(actual, expected)
        assert (
            0 < n_shuffled_without_broadcast - n_shuffled_with_broadcast < N_ROWS / 10
        )

    return check


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).selectExpr(
        "string(nullif(id, 0)) AS key", "id % 20 = 0 AS is_listed"
    )
    candidates_df, unmatched_df = build_bloom_filter(
        df.filter("is_listed"), ["key"]
    ).split(df)
    assert (
        candidates_df.filter("is_listed").count() == 5_000
        and candidates_df.count() < 5_300
    )
    assert_same_rows(candidates_df.union(unmatched_df), df)


def test_bloom_filter_is_capped_at_broadcast_limit_and_skipped_when_saturated(
    spark, configure
):
    configure({"spark.wardline.broadcastBytes": 1_000})
    assert build_bloom_filter(spark.range(1_500), ["id"]).blocks.count() == 10
    assert build_bloom_filter(spark.range(15_000), ["id"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("n_side", [0, 150, 400], ids=["empty", "crowded", "too_many"])
def test_bloom_filter_join_matches_null_safe_join(
    spark, as_if_large, configure, n_side, how
):
    configure({"spark.wardline.broadcastBytes": 100})
    left_df = spark.range(3_000, numPartitions=3).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS key"
    )
    right_df = spark.range(n_side, numPartitions=1).selectExpr(
        "nullif(id % 140, 0) AS key", "id AS x"
    )
    assert_same_rows(
        join_screened(left_df, right_df, ["key"], how),
        join_null_safe(left_df, right_df, ["key"], how),
    )


def test_bloom_filter_join_salts_matching_hot_key(spark, as_if_large, configure):
    configure({"spark.wardline.broadcastBytes": 100})
    df = spark.range(3_000, numPartitions=3).selectExpr("if(id % 3 = 0, 0, id) AS id")
    plan = get_query_plan(join_screened(df, spark.range(5), ["id"]))
    assert "_block" in plan and "_salt" in plan


def test_bloom_filter_join_matches_keys_of_different_types(spark):
    joined_df = join_screened(
        spark.range(9), spark.range(2).selectExpr("int(id) AS id"), ["id"], "inner"
    )
    assert collect_tuples(joined_df) == [(0,), (1,)]


def test_duplicate_summary_avoids_shuffling_archive(
    archive, assert_archive_stays_in_place
):
    assert_archive_stays_in_place(lambda: duplicates.summarize_duplicates(archive))


def test_validation_avoids_shuffling_archive(archive, assert_archive_stays_in_place):
    assert_archive_stays_in_place(lambda: with_failed_rules(archive))


def test_deduplication_avoids_shuffling_archive(archive, assert_archive_stays_in_place):
    assert_archive_stays_in_place(lambda: duplicates.keep_most_complete(archive))


@pytest.mark.parametrize("job", [apply_updates, corrections_by_column])
def test_corrections_avoid_shuffling_archive(
    archive, assert_archive_stays_in_place, job
):
    updates_df = archive.filter("encounter_id LIKE '%07'").withColumns(
        {
            "update_id": col("encounter_id").cast("bigint"),
            "received_at": lit(january_timestamp(2)),
            "updated_at": lit(january_timestamp(1)),
            "age": lit("[70-80)"),
        }
    )
    assert_archive_stays_in_place(lambda: job(archive, updates_df))
