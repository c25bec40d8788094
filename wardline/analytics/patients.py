"""Patient-level analyses of encounter history.

A stay is a distinct pair of patient number and encounter id, and later stays have larger ids. All unidentified
patients share one placeholder number, so the data may be heavily skewed on ``patient_nbr``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    struct,
    try_divide,
    zeroifnull,
)

from wardline.analytics import measures
from wardline.analytics.diagnoses import patient_codes
from wardline.functions import clinical
from wardline.functions.numbers import parse_count
from wardline.functions.text import id_sort_key, nulls_last, recode
from wardline.operators.sequences import KeyedSequence, lag, sum_before

STAY_KEY = ["patient_nbr", "encounter_id"]


def patient_summary(bronze: DataFrame) -> DataFrame:
    """Return each patient's row, stay, readmission and code counts, first and last stay, and mean length of stay."""
    is_stay = col("encounter_id").isNotNull()
    stays = measures.aggregate_encounters(
        bronze.dropna(subset="patient_nbr"), *STAY_KEY
    )
    patients = stays.groupBy("patient_nbr").agg(
        F.sum("n_encounters").alias("n_rows"),
        count_if(is_stay).alias("n_stays"),
        F.min(id_sort_key("encounter_id"))["id"].alias("first_encounter_id"),
        F.max(id_sort_key("encounter_id"))["id"].alias("last_encounter_id"),
        count_if(is_stay & (col("n_readmitted_30d") > 0)).alias("n_readmitted_30d"),
        try_divide(F.sum("total_days"), F.sum("n_timed")).alias("mean_los_days"),
    )
    code_counts = (
        patient_codes(bronze)
        .groupBy("patient_nbr")
        .agg(count("*").alias("n_diagnosis_codes"))
    )
    return patients.join(code_counts.hint("merge"), "patient_nbr", "left").fillna(
        0, "n_diagnosis_codes"
    )


def stay_sequence(bronze: DataFrame) -> DataFrame:
    """Return each stay with its sequence number and running metrics over the patient's prior stays.

    A stay with multiple rows uses the maximum length of stay and is flagged as readmitted if any row is.
    """
    keyed_encounters = bronze.dropna(subset=STAY_KEY)
    stays = keyed_encounters.groupBy(*STAY_KEY).agg(
        F.max(parse_count("time_in_hospital")).alias("los_days"),
        F.max(clinical.is_readmitted_30d()).alias("readmitted_30d"),
    )
    history = _order_stays_by_patient(keyed_encounters).annotate(
        stays,
        previous_encounter_id=lag(col("encounter_id")),
        prior_stays=sum_before(lit(1)),
        prior_days=sum_before(col("los_days").cast("double")),
        prior_timed=sum_before(col("los_days").isNotNull().cast("int")),
        prior_readmissions=sum_before(col("readmitted_30d").cast("int")),
    )
    return history.select(
        *STAY_KEY,
        (zeroifnull("prior_stays") + 1).alias("stay_no"),
        "previous_encounter_id",
        "los_days",
        "readmitted_30d",
        try_divide("prior_days", "prior_timed").alias("prior_mean_los_days"),
        zeroifnull("prior_readmissions").alias("prior_readmissions_30d"),
    )


def first_stay_readmission(bronze: DataFrame) -> DataFrame:
    """Compute overall and 30-day readmission rates by age, using only each patient's first stay.

    If that stay has multiple rows, ties are broken by age, then outcome, in ascending order.
    """
    earliest_row = F.min(
        struct(
            id_sort_key("encounter_id").alias("stay"),
            *nulls_last(["age", "readmitted"]),
        )
    )
    first_stays = (
        bronze.dropna(subset=STAY_KEY)
        .groupBy("patient_nbr")
        .agg(earliest_row.alias("row"))
    )
    return (
        first_stays.select("row.age", "row.readmitted")
        .groupBy("age")
        .agg(
            count("*").alias("n_patients"),
            avg(clinical.is_readmitted().cast("int")).alias("readmission_rate_any"),
            avg(clinical.is_readmitted_30d().cast("int")).alias("readmission_rate_30d"),
        )
    )


def insulin_transitions(bronze: DataFrame) -> DataFrame:
    """Count insulin status transitions between each patient's consecutive stays.

    A stay with no status or with conflicting statuses is labeled ``unknown``.
    """
    keyed_encounters = bronze.dropna(subset=STAY_KEY)
    mask_by_label = {
        label: 1 << bit for bit, label in enumerate(clinical.DOSE_STATUSES)
    }
    status_by_mask = {
        mask_by_label[label]: status for label, status in clinical.DOSE_STATUSES.items()
    }
    stays = keyed_encounters.groupBy(*STAY_KEY).agg(
        bit_or(recode("insulin", mask_by_label, trim=True)).alias("seen")
    )
    stays = stays.withColumn(
        "to_status", coalesce(recode("seen", status_by_mask), lit("unknown"))
    )
    transitions = (
        _order_stays_by_patient(keyed_encounters)
        .annotate(stays, from_status=lag(col("to_status")))
        .dropna(subset="from_status")
        .groupBy("from_status", "to_status")
        .agg(count("*").alias("n_transitions"))
    )
    from_status_total = F.sum("n_transitions").over(Window.partitionBy("from_status"))
    return transitions.withColumn(
        "share_of_from", col("n_transitions") / from_status_total
    )


def _order_stays_by_patient(keyed_encounters: DataFrame) -> KeyedSequence:
    return KeyedSequence(
        keyed_encounters, ["patient_nbr"], [length("encounter_id"), col("encounter_id")]
    )
