"""Case-mix features for encounters and the patient-level train/holdout split."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, least, lit, pmod, when, xxhash64

from wardline.functions import clinical
from wardline.functions.numbers import bracket_lower_bound
from wardline.schema import LOOKUP_ID_COLUMNS

# Counts are capped at these values so that a data entry error cannot dominate a linear model.
COUNT_UPPER_BOUNDS = {
    "time_in_hospital": 14,
    "num_lab_procedures": 150,
    "num_procedures": 10,
    "num_medications": 100,
    "number_outpatient": 20,
    "number_emergency": 15,
    "number_inpatient": 15,
    "number_diagnoses": 20,
}
AGE_UPPER_BOUND = 100


class Features(NamedTuple):
    """Named numeric and categorical feature expressions over bronze with parsed counts. Values may be null."""

    numbers: dict[str, Column]
    labels: dict[str, Column]


def build_case_mix_features(exclude: Collection[str] = ()) -> Features:
    """Build the features of a stay, omitting its ids, its outcome and any numeric features in ``exclude``."""
    numeric = {
        name: clamp(col(name), 0, upper_bound)
        for name, upper_bound in COUNT_UPPER_BOUNDS.items()
    }
    numeric["age"] = clamp(bracket_lower_bound("age"), 0, AGE_UPPER_BOUND)
    numeric["active_drugs"] = clinical.active_drug_count()
    categorical = {name: col(name) for name in LOOKUP_ID_COLUMNS} | {
        "diagnosis_group": clinical.diagnosis_group("diag_1"),
        "gender": clinical.gender_code(),
        "insulin": clinical.dose_status("insulin"),
        "a1cresult": clinical.lab_result("a1cresult"),
    }
    return Features(
        {name: value for name, value in numeric.items() if name not in exclude},
        categorical,
    )


def is_held_out(n_buckets: int = 5) -> Column:
    """Flag one in ``n_buckets`` patients as holdout by id hash, so that no patient appears in both splits."""
    return pmod(xxhash64("patient_nbr"), lit(n_buckets)) == 0


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return when(value.isNotNull(), least(greatest(value, lit(low)), lit(high)))
