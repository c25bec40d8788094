"""Compare sketch estimates with exact values, on tables large enough to introduce approximation error."""

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, unix_date, unix_seconds

from wardline.analytics import queries, sketches
from wardline.schema import COUNT_COLUMNS


@pytest.fixture(scope="module")
def bronze(spark):
    return spark.range(150_000, numPartitions=5).selectExpr(
        "string(id) AS encounter_id",
        "CASE WHEN id < 3 THEN NULL WHEN id % 3 = 0 THEN 'placeholder' ELSE string(id div 2) END AS patient_nbr",
        "CASE WHEN id < 3 THEN NULL WHEN id < 40 THEN 'rare' ELSE 'usual' END AS age",
        "if(id % 5 = 0, NULL, 'No') AS insulin",
        "CASE WHEN id % 100 = 0 THEN 'one percent' WHEN id % 210 = 1 THEN 'under half' ELSE string(id) END AS code",
        *(
            f"string(int(pow(id * 7919 % 10007, 2) / {10**i})) AS {name}"
            for i, name in enumerate(COUNT_COLUMNS[:7])
        ),
        f"if(id = 0, 'many', NULL) AS {COUNT_COLUMNS[7]}",
        "string(NULL) AS never_filled",
    )


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (estimate == 0) == (
        exact == 0
    )


def test_cohort_estimates(bronze):
    pdf = bronze.toPandas().fillna({"age": "", "insulin": ""})
    groups = pdf.groupby(["age", "insulin"])
    estimates = sketches.cohort_summary(bronze).fillna("").collect()
    assert len(estimates) == len(groups)
    for estimate in estimates:
        group = groups.get_group((estimate.age, estimate.insulin))
        days = group.time_in_hospital.astype(int)
        median = estimate.approx_median_los_days
        assert estimate.n_encounters == len(group)
        assert is_close(estimate.approx_unique_patients, group.patient_nbr.nunique())
        assert (
            median in days.values
            and max((days < median).mean(), (days > median).mean()) <= 0.51
        )


def test_cardinality_estimates(bronze):
    pdf = bronze.toPandas()
    estimates = sketches.column_cardinality(bronze).collect()
    assert sorted(name for name, _, _ in estimates) == sorted(pdf.columns)
    for name, n_non_null, n_distinct in estimates:
        assert n_non_null == pdf[name].count() and is_close(
            n_distinct, pdf[name].nunique()
        )


def test_percentile_estimates(bronze):
    pdf = bronze.toPandas()
    estimates = sketches.count_percentiles(bronze).collect()
    counts = {
        name: pd.to_numeric(pdf[name], errors="coerce").dropna()
        for name in COUNT_COLUMNS
    }
    assert len(estimates) == 56
    for name, percentile, n_values, value in estimates:
        assert n_values == len(counts[name]) and (value is None) == (n_values == 0)
        if n_values:
            min_rank = (counts[name] < value).sum() + 1
            max_rank = (counts[name] <= value).sum()
            tolerance = 0.001 * n_values + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= n_values * percentile / 100
                <= max_rank + tolerance
            )


def test_dominant_values(bronze):
    estimates = sketches.dominant_values(
        bronze, ["encounter_id", "patient_nbr", "code", "never_filled"]
    ).collect()
    exact = {
        ("patient_nbr", "placeholder", 149_997): 49_999,
        ("code", "one percent", 150_000): 1_500,
    }
    assert {row[:3] for row in estimates} == set(exact)
    assert all(
        abs(row.approx_rows - exact[row[:3]]) <= 0.001 * row.n_filled
        for row in estimates
    )


def test_rolling_patient_estimates_use_calendar_day_windows(spark, tmp_path):
    updates_df = spark.range(120_000).selectExpr(
        "timestamp_seconds(86400 * int(pow(id div 6000, 1.5))) AS received_at",
        "if(id < 6000, NULL, string(id * 7919 % 70001)) AS patient_nbr",
    )
    updates_df.write.parquet(str(tmp_path / "encounter_updates.parquet"))
    pdf = updates_df.select(
        (unix_seconds("received_at") / 86_400).alias("day"), "patient_nbr"
    ).toPandas()
    rolling_df = queries.approx_rolling_patients(spark, str(tmp_path), str(tmp_path))
    estimates = rolling_df.withColumn("received_on", unix_date("received_on")).collect()
    assert len(estimates) == pdf.day.nunique()
    for day, n_rows, *patient_counts in estimates:
        assert n_rows == (pdf.day == day).sum()
        for estimate, first_day in zip(patient_counts, (day, day - 29, 0)):
            assert is_close(
                estimate, pdf.patient_nbr[pdf.day.between(first_day, day)].nunique()
            )
    sketches_df = spark.read.parquet(str(tmp_path / "feed/daily_patient_sketches"))
    assert sketches_df.agg(F.max(length("patients"))).first()[0] < 17_000
