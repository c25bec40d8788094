"""Column expressions that decode encounter fields: diagnoses, drugs, labs, demographics and the outcome."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_remove,
    arrays_overlap,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_like,
    size,
    transform,
    upper,
    when,
)

from wardline.functions.text import array_of, literal_array, null_if_in, recode, trimmed
from wardline.schema import DRUG_COLUMNS

# Mappings from source labels to silver values.
DOSE_STATUSES = {"No": "no", "Steady": "steady", "Up": "increased", "Down": "decreased"}
GENDERS = {"Male": "M", "Female": "F", "Unknown/Invalid": "U"}
RACES = {
    "Caucasian": "Caucasian",
    "AfricanAmerican": "African American",
    "Asian": "Asian",
    "Hispanic": "Hispanic",
    "Other": "Other",
}
ACTIVE_DOSES = ("Steady", "Up", "Down")
CHANGED_DOSES = ("Up", "Down")

# Outcome labels: not readmitted, readmitted within 30 days, readmitted after 30 days.
OUTCOMES = NOT_READMITTED, WITHIN_30_DAYS, AFTER_30_DAYS = ("NO", "<30", ">30")
_OUTCOME_SPELLINGS = {label: label.upper() for label in (*OUTCOMES, "No", "no", "nO")}

# ICD-9 prefix for diabetes mellitus, and inclusive code ranges for three organ systems.
DIABETES_PREFIX = "250"
ORGAN_SYSTEMS = {
    "circulatory": (390, 459),
    "respiratory": (460, 519),
    "digestive": (520, 579),
}
DIAGNOSIS_GROUPS = ("diabetes", *ORGAN_SYSTEMS, "other")


def diagnosis_code(text: Column | str) -> Column:
    """Trim and uppercase a diagnosis code, returning null if it is blank or ``?``."""
    return upper(null_if_in(trimmed(text), ("", "?")))


def diagnosis_group(text: Column | str) -> Column:
    """Classify a raw or cleaned diagnosis code by its numeric prefix; null where ``diagnosis_code`` is null.

    Range bounds are integers, so ``459.9`` maps to ``other``, as do all V and E codes.
    """
    prefix = regexp_extract(text, r"(?U)^\s*+([0-9]+(?:\.[0-9]+)?)", 1)
    numeric_code = concat(lit("0"), prefix).cast("double")
    has_code = ~regexp_like(text, lit(r"(?U)^\s*+\??\s*+\z"))
    # Check ranges first: Spark's subexpression elimination only applies if the first branch uses the expression.
    return coalesce(
        *(
            when(numeric_code.between(low, high), system)
            for system, (low, high) in ORGAN_SYSTEMS.items()
        ),
        when(prefix.startswith(DIABETES_PREFIX), "diabetes").when(has_code, "other"),
    )


def dose_status(column_name: str) -> Column:
    """Map a drug column to ``no``, ``steady``, ``increased`` or ``decreased``; null for unknown values."""
    return recode(column_name, DOSE_STATUSES, trim=True)


def active_flag(column_name: str) -> Column:
    """Return 1 if a drug was given, 0 if not, and null if its status is unknown."""
    return recode(
        column_name,
        {label: int(label in ACTIVE_DOSES) for label in DOSE_STATUSES},
        trim=True,
    )


def active_drug_mask() -> Column:
    """Encode an encounter's active drugs as a bitmask, where bit ``i`` represents ``DRUG_COLUMNS[i]``."""

    def append_bit(mask: Column, dose: Column) -> Column:
        return mask * 2 + when(
            (dose != "No") & trimmed(dose).isin(*ACTIVE_DOSES), 1
        ).otherwise(0)

    return aggregate(array_of(reversed(DRUG_COLUMNS)), lit(0), append_bit)


def active_drug_count(drug_columns: Iterable[str] = DRUG_COLUMNS) -> Column:
    """Count the active drugs among ``drug_columns``; never null."""
    return size(
        F.filter(
            _non_default_doses(drug_columns), lambda dose: dose.isin(*ACTIVE_DOSES)
        )
    ).cast("bigint")


def dose_changed(drug_columns: Iterable[str] = DRUG_COLUMNS) -> Column:
    """Return whether any dose in ``drug_columns`` increased or decreased; never null."""
    return arrays_overlap(
        _non_default_doses(drug_columns), literal_array(CHANGED_DOSES)
    ).eqNullSafe(True)


def all_doses_known() -> Column:
    """Return whether every drug has a valid status. If not, active drugs or dose changes may have been missed."""
    return (
        size(
            array_except(_non_default_doses(DRUG_COLUMNS), literal_array(DOSE_STATUSES))
        )
        == 0
    )


def _non_default_doses(drug_columns: Iterable[str]) -> Column:
    """Return trimmed drug values, first dropping exact ``No`` values (about 95%) to avoid trimming them."""
    return transform(array_remove(array_of(drug_columns), "No"), trimmed)


def lab_result(text: Column | str) -> Column:
    """Trim a lab value, preserving case; null if the test was not performed."""
    return null_if_in(trimmed(text), ("", "?", "None"))


def gender_code(column_name: str = "gender") -> Column:
    """Map exact gender labels to ``M``, ``F`` or ``U``. Padded labels are a data quality issue and map to null."""
    return recode(column_name, GENDERS)


def race_label(column_name: str = "race") -> Column:
    """Map race to one of five standard labels. Unknown values map to null, not ``Other``."""
    return recode(column_name, RACES, trim=True)


def outcome() -> Column:
    """Trim and uppercase the recorded outcome without validating it."""
    return upper(trimmed("readmitted"))


def known_outcome(column_name: str = "readmitted") -> Column:
    """Normalise the outcome to ``NO``, ``<30`` or ``>30``, ignoring case and padding; null for other values."""
    return recode(column_name, _OUTCOME_SPELLINGS, trim=True)


def is_readmitted() -> Column:
    """Return the predicate for overall readmission rates: any outcome but ``NO``, including null and unknown."""
    return ~known_outcome().eqNullSafe(NOT_READMITTED)


def is_readmitted_30d() -> Column:
    """Return whether the outcome is ``<30``; never null."""
    return known_outcome().eqNullSafe(WITHIN_30_DAYS)


def readmitted_any_flag() -> Column:
    """Return 1 if readmitted and 0 if not. Unlike ``is_readmitted``, this is null for an unknown outcome."""
    return (known_outcome() != NOT_READMITTED).cast("bigint")


def readmitted_30d_flag() -> Column:
    """Return 1 if readmitted within 30 days, 0 if not, and null for an unknown outcome."""
    return (known_outcome() == WITHIN_30_DAYS).cast("bigint")
