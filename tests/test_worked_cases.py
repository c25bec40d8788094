"""Test jobs on small synthetic inputs against hand-calculated results."""

from datetime import date

import pytest

from tests.support import (
    encounter,
    january_timestamp,
    make_message,
    make_extract_lines,
    collect_tuples,
    write_tables,
)
from wardline.cli import discover_jobs
from wardline.schema import ENCOUNTER_COLUMNS, ID_COLUMNS, SILVER_REQUIRED_COLUMNS
from wardline.silver import cleaning, lookups

TWO_FILES = make_extract_lines(
    {
        9: [
            "Encounter ID,age,gender,time_in_hospital,Ward",
            "1,old,male,0,?",
            "1,[0-130),Male,3,East",
            "2",
            "?,?,?,x,",
            "?",
        ],
        4: ["", "encounter_id", "1", "1,too many", "7"],
        12: [" "],
    }
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: discover_jobs()[job](
        spark, write_tables(tmp_path, **tables)
    )


def make_encounters(columns, *rows):
    return [encounter(**dict(zip(columns.split(), row))) for row in rows]


def test_integer_ids_are_cast_and_joined_as_strings(spark):
    integer_ids = spark.createDataFrame(
        [(10, 20, 1, 2, None)], ", ".join(f"{name} bigint" for name in ID_COLUMNS)
    )
    assert collect_tuples(cleaning.cast_ids(integer_ids)) == [
        ("10", "20", "1", "2", None)
    ]
    lookup = spark.createDataFrame(
        [(1, "Urgent")], "admission_type_id int, description string"
    )
    assert collect_tuples(lookups.prepare_lookup(lookup, "admission_type_id")) == [
        ("1", "Urgent")
    ]
    ids = spark.createDataFrame([("1",), ("01",)], "admission_type_id string")
    assert collect_tuples(
        lookups.join_description(ids, lookup, "admission_type_id")
    ) == [("01", None), ("1", "Urgent")]


def test_cube_distinguishes_missing_values_from_subtotals(run):
    rows = [
        ("a", "1", "2", "<30"),
        ("a", "1", "4", "no"),
        ("?", "2", "x", ">30"),
        ("?", "?", "9", "maybe"),
    ]
    cube = run(
        "readmission_cube",
        encounters=make_encounters(
            "age patient_nbr time_in_hospital readmitted", *rows
        ),
    )
    metrics = "n_encounters n_unique_patients mean_los_days n_known_outcome any_flag_rate flag_30d_rate".split()
    actual = collect_tuples(cube, "grouped_by", "age", *metrics)
    assert len(actual) == 8 + 8 * 2
    assert [row for row in actual if row[0] in ("age", "all")] == [
        ("age", "a", 2, 1, 3.0, 2, 0.5, 0.5),
        ("age", None, 2, 1, 9.0, 1, 1.0, 0.0),
        ("all", None, 4, 2, 5.0, 3, 2 / 3, 1 / 3),
    ]


def test_clinical_category_prefers_narrowest_range_then_lowest_id(run):
    columns = ("range_id", "code_kind", "low_code", "high_code", "chapter", "category")
    ranges = [
        (1, "N", 400, 499, "c", "wide"),
        (3, "N", 420, 429, "c", "late"),
        (2, "N", 425, 434, "c", "tie"),
    ]
    ranges.append((4, "V", 1, 9, "v", "v"))
    rows = [
        ("428.9", "2", "<30"),
        ("434", "6", "NO"),
        ("420", "1", None),
        ("499", "?", ">30"),
    ]
    rows += [(" v05", "1", "NO"), ("E428", "5", "NO")]
    result = run(
        "clinical_category_summary",
        encounters=make_encounters("diag_1 time_in_hospital readmitted", *rows),
        diagnosis_ranges=[dict(zip(columns, values)) for values in ranges],
    )
    assert collect_tuples(result) == [
        ("c", "late", 1, 1.0, 1.0, 0.0),
        ("c", "tie", 2, 4.0, 0.5, 0.5),
        ("c", "wide", 1, None, 1.0, 0.0),
        ("v", "v", 1, 1.0, 0.0, 0.0),
        (None, None, 1, 5.0, 0.0, 0.0),
    ]


def test_association_includes_empty_cells_and_treats_null_as_a_level(run):
    rows = [
        ("a", "x", "<30"),
        ("a", "x", "<30"),
        ("?", "x", "NO"),
        ("?", "y", ">30"),
        ("b", "z", "unknown"),
    ]
    result = run(
        "readmission_factor_association",
        encounters=make_encounters("age race readmitted", *rows),
    )
    actual = {
        factor: metrics
        for factor, *metrics in collect_tuples(
            result, "factor", "n_levels", "chi_square", "cramers_v"
        )
    }
    # For race, the expected count is 1.5 in both x cells and 0.5 in both y cells. Each observed count differs by 0.5.
    assert actual["race"] == pytest.approx(
        [2, 2 * 0.25 / 1.5 + 2 * 0.25 / 0.5, 3**-0.5]
    )
    assert (len(actual), actual["age"], actual["gender"]) == (
        47,
        pytest.approx([2, 4, 1]),
        [1, None, None],
    )


def test_expected_readmissions_use_stratum_rates(run):
    rows = [
        ("A", "teen", "<30"),
        ("B", "teen", "NO"),
        ("A", "old", "<30"),
        *[("B", "old", None)] * 3,
        ("?", "?", "NO"),
    ]
    result = run(
        "standardized_readmission_by_specialty",
        encounters=make_encounters("medical_specialty age readmitted", *rows),
    )
    assert collect_tuples(result) == [
        ("A", 2, 2, 0.75, 2 / 0.75),
        ("B", 4, 0, 1.25, 0.0),
        (None, 1, 0, 0.0, None),
    ]


def test_drift_is_total_variation_distance(run):
    feed = [
        make_message(1, january_timestamp(5, 23), race="a"),
        make_message(3, january_timestamp(7), race="new"),
    ]
    feed += [make_message(2, january_timestamp(6), race="a")] * 2
    result = run(
        "weekly_distribution_drift",
        encounters=make_encounters("race", *zip("aab?")),
        encounter_updates=feed,
    )
    assert collect_tuples(result.filter("column_name IN ('race', 'age')")) == [
        (date(2024, 12, 30), "age", 1, 0, 0.0),
        (date(2024, 12, 30), "race", 1, 0, 0.5),
        (date(2025, 1, 6), "age", 2, 0, 0.0),
        (date(2025, 1, 6), "race", 2, 1, 0.5),
    ]


def test_each_archived_row_is_compared_with_latest_correction(run):
    rows = [
        ("1", "Asian", "?"),
        ("1", "?", "heavy"),
        ("1", "Other", "?"),
        ("2", "x", "x"),
    ]
    archive = make_encounters("encounter_id race weight", *rows)
    feed = [
        make_message(1, january_timestamp(2), january_timestamp(9), race="Other"),
        make_message(2, january_timestamp(8), race="Loses"),
    ]
    result = run("correction_audit", encounters=archive, encounter_updates=feed)
    counts = collect_tuples(
        result, "column_name", "n_same", "n_filled_in", "n_cleared", "n_changed"
    )
    actual = {row[0]: row[1:] for row in counts}
    assert (len(actual), actual["race"], actual["weight"], actual["age"]) == (
        49,
        (1, 1, 0, 1),
        (2, 0, 1, 0),
        (3, 0, 0, 0),
    )


def test_each_mapping_file_is_compared_with_previous_release(run):
    file_contents = {2: "1,Old\n2,Gone\n3,Same", 5: "1,New\n1,Old\n3,Same\n4,NULL"}
    releases = [
        {
            "release_id": release_id,
            "released_at": january_timestamp(release_id),
            "file_text": f"admission_type_id,description\n{text}",
        }
        for release_id, text in file_contents.items()
    ]
    archive = make_encounters("admission_type_id", *zip(["1", "1", "01", "2"]))
    result = run("lookup_release_changes", mapping_files=releases, encounters=archive)
    columns = "release_id lookup_id change_kind old_description new_description n_encounters".split()
    assert collect_tuples(result, *columns) == [
        (5, "1", "reworded", "Old", "New", 2),
        (5, "2", "removed", "Gone", None, 1),
        (5, "4", "added", None, None, 0),
    ]


def test_header_drift(run):
    full_header = "\ufeff" + ",".join(ENCOUNTER_COLUMNS).upper() + ",Bed/Room"
    files = {1: [full_header], 2: [",".join(SILVER_REQUIRED_COLUMNS)], 3: [""]}
    full, partial, blank = (
        run("header_drift_check", extract_lines=make_extract_lines(files))
        .orderBy("file_id")
        .collect()
    )
    assert full == (1, "", "bed_room", False, True, True)
    assert partial[1].startswith(
        "encounter_id|patient_nbr|age|weight|time"
    ) and partial[2:] == ("", True, True, False)
    assert blank == (3, "|".join(ENCOUNTER_COLUMNS), "", False, False, False)


def test_quality_by_file(run):
    assert collect_tuples(run("quality_by_file", extract_lines=TWO_FILES)) == [
        (4, 2, 2 * 49, 0, 2, 0, 0, 0),
        (9, 5, 5 * 50 - 10, 2, 4, 1, 2, 2),
        (12, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_absent_columns_are_reported_but_not_counted_as_invalid(run):
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(
            run("delivered_column_quality", extract_lines=TWO_FILES)
        )
    }
    assert len(actual) == 3 * 50 + 1
    assert actual[9, "encounter_id"] == ("delivered", 5, 2, 0.4, 2)
    assert actual[9, "time_in_hospital"] == ("delivered", 5, 2, 0.4, 4)
    assert actual[9, "ward"] == ("unknown", 5, 4, 0.8, None)
    assert actual[4, "time_in_hospital"] == ("absent", 2, None, None, None)
    assert actual[12, "age"] == ("absent", 0, None, None, None)


def test_preview_spans_multiple_files(run):
    assert [
        row[:3] for row in run("bronze_preview", extract_lines=TWO_FILES).collect()
    ] == [
        (4, 3, "1"),
        (4, 5, "7"),
        (9, 2, "1"),
        (9, 3, "1"),
        (9, 4, "2"),
    ]


def test_cleaning_losses(run):
    rows = [("?", "3.5", " Male", " no ", "odd"), ("?", "3.0", "Male", "later", "NULL")]
    rows.append((" Asian", "3.5", "Male", "NO", " ? "))
    result = run(
        "cleaning_loss_audit",
        encounters=make_encounters(
            "race time_in_hospital gender readmitted payer_code", *rows
        ),
    )
    assert collect_tuples(result, "column_name", "raw_value", "lost_at", "n_rows") == [
        ("gender", " Male", "silver", 1),
        ("payer_code", "NULL", "bronze", 1),
        ("race", "?", "bronze", 2),
        ("readmitted", "later", "silver", 1),
        ("time_in_hospital", "3.5", "silver", 2),
    ]


def test_column_profile(run):
    values = ["b", "b", "Zz", "Zz", "\U0001fa7a" * 3, "?", "?", "?"]
    result = run(
        "column_value_profile", encounters=make_encounters("race", *zip(values))
    )
    metrics = (
        "n_filled",
        "n_distinct",
        "top_value",
        "top_count",
        "min_length",
        "max_length",
    )
    actual = {
        row[0]: row[1:] for row in collect_tuples(result, "column_name", *metrics)
    }
    assert (len(actual), actual["race"], actual["weight"]) == (
        50,
        (5, 3, "Zz", 2, 1, 3),
        (0, 0, None, None, None, None),
    )


def test_distinguishes_exact_duplicates_from_conflicts(run):
    rows = [
        ("1", "?", "a"),
        ("1", "NULL", "a"),
        ("2", "x", "a"),
        ("2", "x", "a"),
        ("2", "?", "b"),
        ("3", "x", "a"),
    ]
    rows += [("?", "x", "a")] * 2
    result = run(
        "duplicate_encounter_conflicts",
        encounters=make_encounters("encounter_id weight race", *rows),
    )
    assert collect_tuples(result) == [("1", 2, 1, ""), ("2", 3, 2, "race|weight")]
