"""Each stream gets its input out of order, over several batches and runs, and crashes on the way."""

import os
import re

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract, substring_index

from tests.support import (
    assert_same_rows,
    create_df,
    january_timestamp,
    make_message,
    get_query_plan,
    run_sql,
    run_with_stage_metrics,
    collect_tuples,
    write_extract_files,
    write_rows,
)
from wardline import cli
from wardline.statements import prepend_ctes, get_statement
from wardline.streaming import feed, landing, merged_table
from wardline.streaming.merged_table import MergeOnReadTable

REFERENCE_QUERY_BY_STREAM = {
    feed.CurrentEncounters: "winning_updates",
    feed.DailyReadmission: "stream_daily_readmission",
    feed.QualityMonitor: "stream_quality_monitor",
    feed.PatientTotals: "stream_patient_totals",
}


def inject_failure_after(function):
    def crash(*arguments):
        function(*arguments)
        raise ConnectionError("lost the cluster")

    return crash


@pytest.mark.parametrize("job", REFERENCE_QUERY_BY_STREAM, ids=lambda job: job.__name__)
def test_a_feed_stream_ends_with_the_batch_result(
    spark, awkward_data, tmp_path, monkeypatch, as_if_large, job
):
    messages = run_sql("SELECT * FROM encounter_updates", awkward_data).to_pylist()

    def deliver_and_run(*parts):
        for start, end in parts:
            write_rows(
                tmp_path / f"feed/{start}.parquet",
                "encounter_updates",
                messages[start:end],
            )
        stream = feed.read_feed(spark, str(tmp_path / "feed"), files_per_batch=1)
        return job(spark, str(tmp_path / "out")).catch_up(stream)

    deliver_and_run((0, 300))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            merged_table, "write_note", inject_failure_after(merged_table.write_note)
        )
        deliver_and_run((300, 380))
    result = deliver_and_run((380, 460), (460, None))
    assert_same_rows(
        result, run_sql(get_statement(REFERENCE_QUERY_BY_STREAM[job]), awkward_data)
    )


@pytest.mark.parametrize("crashes", [False, True])
def test_a_correction_takes_an_encounter_away_from_its_patient(
    spark, tmp_path, monkeypatch, crashes
):
    def catch_up():
        job = feed.PatientTotals(spark, str(tmp_path / "out"))
        return job.catch_up(feed.read_feed(spark, str(tmp_path / "feed")))

    def deliver(*messages):
        write_rows(
            tmp_path / f"feed/{messages[0]['update_id']}.parquet",
            "encounter_updates",
            messages,
        )
        if crashes:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(
                    feed.PatientTotals,
                    "apply",
                    inject_failure_after(feed.PatientTotals.apply),
                )
                catch_up()
        return sorted(tuple(row.values()) for row in catch_up().toArrow().to_pylist())

    assert deliver(
        make_message(1, january_timestamp(1), encounter_id="a", patient_nbr="p"),
        make_message(
            2, january_timestamp(5), encounter_id="b", patient_nbr="p", readmitted="<30"
        ),
        make_message(3, january_timestamp(5), encounter_id="c", patient_nbr="gone"),
    ) == [("gone", 1, 0, january_timestamp(5)), ("p", 2, 1, january_timestamp(5))]
    assert deliver(
        make_message(4, january_timestamp(9), encounter_id="b", patient_nbr="q"),
        make_message(5, january_timestamp(9), encounter_id="c", patient_nbr="?"),
    ) == [("p", 1, 0, january_timestamp(1)), ("q", 1, 0, january_timestamp(9))]


def test_each_landed_file_is_loaded_exactly_once(
    spark, awkward_data, tmp_path, monkeypatch
):
    job = landing.BronzeIngest(spark, str(tmp_path / "out"))

    def land_and_run(*file_ids):
        write_extract_files(awkward_data, tmp_path / "landing", file_ids)
        return job.catch_up(landing.read_landing(spark, str(tmp_path / "landing")))

    assert job.result().count() == 0
    land_and_run(10, 2)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            landing, "write_parquet", inject_failure_after(landing.write_parquet)
        )
        land_and_run(8, 3)
    files = land_and_run(1, 5, 9)

    file_id = regexp_extract("file_id", r"(\d+)\.csv$", 1).cast("bigint")
    figures = "SELECT * EXCLUDE (columns_loaded, column_names) FROM ingestion_report JOIN file_contents USING (file_id)"
    assert_same_rows(
        files.withColumn("file_id", file_id),
        run_sql(prepend_ctes(figures), awkward_data),
    )
    bronze = job.bronze().withColumn("file_id", file_id).drop("extra_fields")
    assert_same_rows(bronze, run_sql(get_statement("bronze_ingest"), awkward_data))


def test_a_batch_of_files_is_passed_over_five_times(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/a.csv").write_text(
        "encounter_id\n" + "".join(f"{n % 400}\n" for n in range(1_000))
    )
    job = landing.BronzeIngest(spark, str(tmp_path / "out"))
    stream = landing.read_landing(spark, f"{tmp_path}/landing")
    files, stages = run_with_stage_metrics(spark, lambda: job.catch_up(stream))
    assert collect_tuples(files.drop("file_id")) == [(1_000, 1_000, 0, 49_000, 400)]
    # To store the lines, number them, fetch the headers, parse the rows and sum them up.
    assert sum(stage.inputRecords() >= 1_000 for stage in stages) == 5


def test_late_headers_and_files_without_rows_or_ids_are_accounted_for(
    spark, tmp_path, as_if_large, configure
):
    configure({"spark.sql.files.maxPartitionBytes": 100})
    # Made up for the test. The first file's header comes after several splits of blank lines.
    texts = {
        "late": " \t\n" * 100
        + "encounter_id,race\n"
        + "7,Asian\n" * 30
        + "?,Asian\n8\n\n9,too,long\n",
        "blank": "\n \n\n",
        "header": "encounter_id\n",
        "no_ids": "race\nAsian\n",
    }
    (tmp_path / "landing").mkdir()
    for name, text in texts.items():
        (tmp_path / "landing" / name).write_text(text)
    job = landing.BronzeIngest(spark, str(tmp_path / "out"))
    files = job.catch_up(landing.read_landing(spark, str(tmp_path / "landing")))
    assert collect_tuples(
        files.withColumn("file_id", substring_index("file_id", "/", -1))
    ) == [
        ("blank", 2, 0, 2, 0, 0),
        ("header", 0, 0, 0, 0, 0),
        ("late", 134, 32, 102, 32 * 48 + 2, 2),
        ("no_ids", 1, 1, 0, 49, 0),
    ]
    assert collect_tuples(job.bronze().filter("encounter_id = '8'"), "line_no") == [
        (133,)
    ]


def test_the_command_line_loads_a_file_that_is_far_older_than_the_last(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    for name, modified in (
        ("new", january_timestamp(20)),
        ("delayed", january_timestamp(1)),
    ):
        file = tmp_path / f"landing/{name}.csv"
        file.write_text(f"race\n{name} \xe9\n", "latin-1")
        os.utime(file, (modified.timestamp(),) * 2)
        cli.main(
            [
                "stream",
                "bronze",
                f"--source={file.parent}",
                f"--output={tmp_path}",
                "--encoding=latin-1",
            ]
        )
    bronze = landing.BronzeIngest(spark, str(tmp_path / "live/bronze")).bronze()
    assert collect_tuples(bronze, "race") == [("delayed \xe9",), ("new \xe9",)]


@pytest.fixture
def counters(spark, tmp_path):
    def add_up(rows):
        return rows.groupBy("id").agg(F.sum("n").alias("n"))

    return MergeOnReadTable(spark, str(tmp_path), "id bigint, n bigint", "id", add_up)


def make_unit_counts(spark, n_keys):
    return spark.range(n_keys, numPartitions=1).selectExpr("id", "1L AS n")


def test_small_batches_do_not_rewrite_a_large_table(spark, counters, tmp_path):
    counters.upsert(make_unit_counts(spark, 50_000), 0)
    for batch_id in (1, 2, 2, 3):
        counters.upsert(make_unit_counts(spark, batch_id), batch_id)
    assert len(list(tmp_path.glob("*-snapshot-*"))) == 1
    assert collect_tuples(counters.read().filter("n > 1")) == [(0, 4), (1, 3), (2, 2)]
    assert collect_tuples(counters.look_up(spark.range(2), before=2)) == [
        (0, 2),
        (1, 1),
    ]


def test_a_lookup_shuffles_the_keys_and_not_the_stored_rows(
    spark, counters, as_if_large, configure
):
    counters.upsert(make_unit_counts(spark, 50_000), 0)
    configure({"spark.sql.shuffle.partitions": 20})
    counters.upsert(make_unit_counts(spark, 3), 1)
    found = counters.look_up(spark.range(2, 5))
    stored_side = re.search(
        r"SortMergeJoin(.*?)FileScan[^\n]*Bucketed: true",
        get_query_plan(found),
        re.DOTALL,
    )
    assert "Exchange" not in stored_side[1]
    assert collect_tuples(found) == [(2, 2), (3, 1), (4, 1)]


def test_an_old_replay_does_not_bring_in_the_days_since(spark):
    history = create_df(
        spark,
        "encounter_updates",
        [make_message(day, january_timestamp(day, 23)) for day in range(1, 20)],
    )
    batch = create_df(
        spark,
        "encounter_updates",
        [make_message(day, january_timestamp(day)) for day in (2, 17, 18)],
    )
    assert collect_tuples(
        history.filter(feed.received_date_filter(batch)), "update_id"
    ) == [(2,), (17,), (18,)]
    assert history.filter(feed.received_date_filter(batch.limit(0))).isEmpty()


def test_superseded_snapshots_go_and_unfinished_ones_are_ignored(
    spark, counters, tmp_path
):
    make_unit_counts(spark, 9).write.parquet(
        str(tmp_path / "0000000002-snapshot-unfinished")
    )
    for batch_id in range(5):
        counters.upsert(make_unit_counts(spark, 1), batch_id)
    assert collect_tuples(counters.read()) == [(0, 5)]
    kept = sorted(
        marker.parent.name[9:].split("-")[:2]
        for marker in tmp_path.glob("*/_committed")
    )
    assert kept == [["2", "snapshot"], ["3", "changes"], ["4", "snapshot"]]
    assert (tmp_path / "0000000002-snapshot-unfinished").exists()
