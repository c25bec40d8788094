from tests.support import (
    assert_same_rows,
    encounter,
    create_df,
    january_timestamp,
    make_message,
    run_sql,
    collect_tuples,
)
from wardline.feed.audits import lateness_by_day
from wardline.feed.incremental import refresh_weekly_summary
from wardline.feed.versions import get_snapshot_as_of, version_history
from wardline.functions.text import replace_markers_with_null
from wardline.sources.tables import read_bronze, read_updates
from wardline.statements import get_statement


def test_incremental_refresh_matches_full_recompute(spark, awkward_data, tmp_path):
    archive = read_bronze(spark, awkward_data)
    updates = read_updates(spark, awkward_data)

    def refresh_until(cutoff):
        return refresh_weekly_summary(
            archive, updates.filter(updates.received_at < cutoff), str(tmp_path)
        )

    assert refresh_until(january_timestamp(1)).count() == 0
    refresh_until(january_timestamp(7))
    first_week_files = list(tmp_path.glob("week_start=2024-12-30/part-*"))
    refresh_until(january_timestamp(21))
    summaries = refresh_until(january_timestamp(31))

    assert_same_rows(
        summaries.drop("n_readmitted"),
        run_sql(get_statement("incremental_summary_refresh"), awkward_data),
    )
    assert first_week_files and all(file.exists() for file in first_week_files)


def test_refresh_recomputes_partitions_from_earliest_changed_input(spark, tmp_path):
    archive = [encounter(encounter_id="archived")]
    feed = [
        make_message(day, january_timestamp(day), encounter_id=str(day))
        for day in (1, 8, 15)
    ]

    def refresh_totals():
        inputs = create_df(spark, "encounters", archive), create_df(
            spark, "encounter_updates", feed
        )
        return [
            n
            for _, n in collect_tuples(
                refresh_weekly_summary(*inputs, str(tmp_path)),
                "week_start",
                "n_encounters",
            )
        ]

    def list_files(week="*"):
        return set(tmp_path.glob(f"week_start={week}/part-*"))

    assert refresh_totals() == [2, 3, 4]
    first_week_files = list_files("2024-12-30")
    initial_files = list_files()
    assert refresh_totals() == [2, 3, 4] and list_files() == initial_files
    feed.append(make_message(12, january_timestamp(12, 23), encounter_id="late"))
    assert (
        refresh_totals() == [2, 4, 5]
        and list_files() & initial_files == first_week_files
    )
    archive[0]["encounter_id"] = "8"
    assert refresh_totals() == [2, 3, 4]
    del feed[2]
    assert refresh_totals() == [2, 3]


def test_history_is_ordered_by_event_time_and_supports_as_of_snapshots(spark):
    feed = [
        make_message(1, january_timestamp(9), january_timestamp(8), age="[80-90)"),
        make_message(
            2, january_timestamp(10), january_timestamp(2), age="[60-70)", weight="?"
        ),
        make_message(
            3, january_timestamp(11), january_timestamp(4), age="[60-70)", weight="NULL"
        ),
        make_message(4, january_timestamp(12), january_timestamp(8), age="[70-80)"),
    ]
    history = version_history(
        replace_markers_with_null(create_df(spark, "encounter_updates", feed * 2))
    )
    assert collect_tuples(history, "version_no", "update_id", "is_current") == [
        (1, 2, False),
        (2, 1, False),
        (3, 4, True),
    ]
    ages = [
        collect_tuples(get_snapshot_as_of(history, january_timestamp(day)), "age")
        for day in (1, 5, 8)
    ]
    assert ages == [[], [("[60-70)",)], [("[70-80)",)]]


def test_update_is_outdated_only_if_strictly_newer_update_arrived_strictly_earlier(
    spark,
):
    feed = [
        make_message(1, january_timestamp(5), january_timestamp(4)),
        make_message(2, january_timestamp(5), january_timestamp(3)),
        make_message(3, january_timestamp(6), january_timestamp(4)),
        make_message(4, january_timestamp(7), january_timestamp(3)),
        make_message(5, january_timestamp(8), january_timestamp(1), encounter_id=None),
    ]
    report = lateness_by_day(create_df(spark, "encounter_updates", feed))
    assert [
        row[1:] for row in collect_tuples(report, "received_on", "n_late", "n_outdated")
    ] == [
        (1, 0),
        (1, 0),
        (1, 1),
        (1, 0),
    ]
