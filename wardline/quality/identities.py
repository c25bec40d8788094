"""Checks for patient identity conflicts and incorrect readmission outcomes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    struct,
)

from wardline.functions import clinical
from wardline.functions.numbers import bracket_lower_bound
from wardline.functions.text import id_sort_key, recode
from wardline.operators.components import connected_components
from wardline.operators.joins import join_lookup, join_salted
from wardline.storage import materialize


def find_demographic_conflicts(bronze: DataFrame, max_age_gap: int = 10) -> DataFrame:
    """Return patients with conflicting genders or races, or age brackets more than ``max_age_gap`` years apart."""
    age_low = bracket_lower_bound("age")
    patients = (
        bronze.dropna(subset="patient_nbr")
        .groupBy("patient_nbr")
        .agg(
            count("*").alias("n_rows"),
            _count_distinct_labels("gender", ["Male", "Female"], trim=False).alias(
                "n_genders"
            ),
            _count_distinct_labels("race", list(clinical.RACES), trim=True).alias(
                "n_races"
            ),
            F.min(age_low).alias("age_low_min"),
            F.max(age_low).alias("age_low_max"),
        )
    )
    age_gap = col("age_low_max") - col("age_low_min")
    return patients.filter(
        (col("n_genders") > 1) | (col("n_races") > 1) | (age_gap > max_age_gap)
    )


def audit_outcomes(bronze: DataFrame) -> DataFrame:
    """Count rows and patients by recorded outcome and by whether the patient has a later encounter.

    Every encounter except a patient's last has a later one. Counting each patient's total rows and
    last-encounter rows is therefore enough, which avoids a sort or self-join.
    """
    outcomes = (*clinical.OUTCOMES, "unknown")
    outcome = coalesce(clinical.known_outcome(), lit("unknown"))
    encounters = (
        bronze.dropna(subset=["patient_nbr", "encounter_id"])
        .groupBy("patient_nbr", "encounter_id")
        .agg(array(*(count_if(outcome == label) for label in outcomes)).alias("rows"))
    )
    patients = encounters.groupBy("patient_nbr").agg(
        array(*(F.sum(col("rows")[i]) for i in range(len(outcomes)))).alias("all_rows"),
        max_by("rows", id_sort_key("encounter_id")).alias("last_rows"),
    )
    total_counts = col("all_rows")
    last_counts = col("last_rows")
    count_structs = [
        struct(
            lit(label).alias("outcome"),
            lit(has_later_stay).alias("has_later_stay"),
            n.alias("n"),
        )
        for i, label in enumerate(outcomes)
        for has_later_stay, n in (
            (True, total_counts[i] - last_counts[i]),
            (False, last_counts[i]),
        )
    ]
    audit = (
        patients.select(inline(array(*count_structs)))
        .filter(col("n") > 0)
        .groupBy("outcome", "has_later_stay")
        .agg(F.sum("n").alias("n_rows"), count("*").alias("n_patients"))
    )
    outcome_total = F.sum("n_rows").over(Window.partitionBy("outcome"))
    return audit.withColumn("share_of_outcome", col("n_rows") / outcome_total)


def find_identity_groups(bronze: DataFrame) -> DataFrame:
    """Find the connected components of patient numbers linked by shared encounter ids.

    The group id is the component's first patient number in id order. Patients sharing an encounter id are each
    linked to one anchor patient, which connects them without generating all pairwise edges.
    """
    records = bronze.select("encounter_id", "patient_nbr").dropna()
    shared_ids = (
        records.groupBy("encounter_id")
        .agg(
            F.min("patient_nbr").alias("anchor"), F.max("patient_nbr").alias("another")
        )
        .filter(col("anchor") != col("another"))
        .drop("another")
    )
    edges = join_lookup(
        records,
        materialize(shared_ids, "shared-ids"),
        ["encounter_id"],
        "inner",
        few_match=True,
    )
    members = connected_components(
        edges.select(id_sort_key("patient_nbr"), id_sort_key("anchor"))
    ).select(col("node.id").alias("patient_nbr"), col("component.id").alias("group_id"))
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return join_salted(members, group_sizes, ["group_id"], "inner")


def _count_distinct_labels(column_name: str, labels: list[str], trim: bool) -> Column:
    """Count how many of ``labels`` occur in a group. A bitmask avoids the extra shuffle of a distinct count."""
    bitmask = recode(
        column_name, {label: 1 << bit for bit, label in enumerate(labels)}, trim
    )
    return coalesce(bit_count(bit_or(bitmask)), lit(0)).cast("bigint")
