"""Tests for the most error-prone analytics rules, with manually calculated expected values."""

import pytest

from tests.support import encounter, create_df, collect_tuples
from wardline.analytics import patients, statistics, treatment
from wardline.schema import COUNT_COLUMNS, DRUG_COLUMNS


@pytest.fixture
def bronze_of(spark):
    return lambda *rows: create_df(
        spark, "encounters", (encounter(**overrides) for overrides in rows)
    )


def test_stay_sequence_uses_numeric_order_without_lookahead(bronze_of):
    stays = [
        ("10", "4", "NO"),
        ("9", "2", "<30"),
        ("9", "6", "NO"),
        ("100", None, "<30"),
    ]
    bronze = bronze_of(
        *(
            dict(zip(("encounter_id", "time_in_hospital", "readmitted"), stay))
            for stay in stays
        )
    )
    assert collect_tuples(patients.stay_sequence(bronze).drop("patient_nbr")) == [
        ("10", 2, "9", 4, False, 6.0, 1),
        ("100", 3, "10", None, True, 5.0, 1),
        ("9", 1, None, 6, True, None, 0),
    ]


def test_frequent_drug_sets_min_support_is_inclusive(bronze_of):
    treated = {"insulin": " Up", "acarbose": "Steady", "readmitted": "<30"}
    assert collect_tuples(
        treatment.frequent_drug_sets(bronze_of(treated, *[{}] * 999))
    ) == [
        ("acarbose", 1, 1, 1.0),
        ("acarbose|insulin", 2, 1, 1.0),
        ("insulin", 1, 1, 1.0),
    ]
    assert (
        collect_tuples(treatment.frequent_drug_sets(bronze_of(treated, *[{}] * 1_000)))
        == []
    )


def test_constant_column_correlation_is_null_despite_rounding_error(spark):
    # In double precision, 1 / 49 * 49 != 1, so merging 49-row partitions gives a constant column a tiny variance.
    bronze = spark.range(49 * 3, numPartitions=3).selectExpr(
        *(f"'1' AS {name}" for name in (*COUNT_COLUMNS, *DRUG_COLUMNS)),
        "if(id % 5 = 0, '<30', 'NO') AS readmitted",
    )
    assert (
        collect_tuples(statistics.count_correlations(bronze), "n_pairs", "correlation")
        == [(147, None)] * 45
    )
