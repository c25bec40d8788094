import json

import pytest

from tests.support import (
    assert_same_rows,
    encounter,
    create_df,
    get_single_data_file,
    run_with_stage_metrics,
    collect_tuples,
)
from wardline.quality import duplicates
from wardline.quality.quarantine import quarantine, with_failed_rules
from wardline.sources.sinks import write_parquet
from wardline.sources.tables import read_bronze


def test_every_row_is_either_accepted_or_quarantined(spark, awkward_data, tmp_path):
    bronze_df = read_bronze(spark, awkward_data)
    accepted_df, quarantined_df = quarantine(bronze_df, str(tmp_path))
    assert accepted_df.count() > 0
    assert_same_rows(
        accepted_df.unionByName(quarantined_df.drop("failed_rules")), bronze_df
    )


def test_valid_load_clears_previous_quarantine(spark, tmp_path):
    quarantine(create_df(spark, "encounters", [encounter(age="old")]), str(tmp_path))
    accepted_df, quarantined_df = quarantine(
        create_df(spark, "encounters", [encounter()]), str(tmp_path)
    )
    assert (accepted_df.count(), quarantined_df.count()) == (1, 0)


def test_partitioning_by_status_uses_no_more_memory_than_unpartitioned_write(
    spark, medium_data, tmp_path
):
    def measure_peak_memory(job):
        return sum(
            stage.peakExecutionMemory()
            for stage in run_with_stage_metrics(spark, job)[1]
        )

    bronze_df = read_bronze(spark, medium_data)
    baseline_memory = measure_peak_memory(
        lambda: write_parquet(with_failed_rules(bronze_df), str(tmp_path / "plain"))
    )
    assert (
        0
        < measure_peak_memory(lambda: quarantine(bronze_df, str(tmp_path / "split")))
        <= baseline_memory
    )


def test_alternating_statuses_with_null_and_duplicate_ids_write_one_file_per_partition(
    spark, tmp_path
):
    rows = [encounter(encounter_id=value) for value in ("1", None, "1", None)]
    rows += [dict.fromkeys(encounter()), encounter(encounter_id="2")]
    accepted_df, quarantined_df = quarantine(
        create_df(spark, "encounters", rows).coalesce(1), str(tmp_path)
    )
    assert collect_tuples(accepted_df, "encounter_id") == [("2",), (None,), (None,)]
    assert collect_tuples(quarantined_df, "encounter_id", "failed_rules") == [
        ("1", "duplicate_encounter_id"),
        ("1", "duplicate_encounter_id"),
        (None, "stay_invalid"),
    ]
    assert get_single_data_file(tmp_path / "status=accepted") and get_single_data_file(
        tmp_path / "status=quarantined"
    )


@pytest.mark.parametrize("writers", [None, "1"])
def test_quarantine_of_empty_input_preserves_session_config(
    spark, tmp_path, configure, writers
):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    configure({key: writers} if writers else {})
    assert all(
        df.isEmpty()
        for df in quarantine(create_df(spark, "encounters", []), str(tmp_path))
    )
    assert spark.conf.get(key, None) == writers


def test_deduplication_accounts_for_every_row_and_is_idempotent(
    spark, awkward_data, tmp_path
):
    bronze_df = read_bronze(spark, awkward_data)
    deduped_df = duplicates.deduplicate(
        bronze_df, str(tmp_path / "kept"), str(tmp_path / "aside")
    )
    n_excluded = spark.read.parquet(str(tmp_path / "aside")).count()
    assert (
        n_excluded > 0
        and sum(n for (n,) in collect_tuples(deduped_df, "n_rows")) + n_excluded
        == bronze_df.count()
    )
    assert_same_rows(
        duplicates.keep_most_complete(deduped_df.drop("n_rows")).drop("n_rows"),
        deduped_df.drop("n_rows"),
    )


def test_deduplication_breaks_completeness_ties_with_nulls_last(spark):
    rows = [
        encounter(race=None, weight="a"),
        encounter(race="\U0010ffff"),
        encounter(race="A", gender=None),
    ]
    deduped_df = duplicates.keep_most_complete(create_df(spark, "encounters", rows))
    assert collect_tuples(deduped_df, "race", "weight", "n_rows") == [
        ("\U0010ffff", None, 3)
    ]
