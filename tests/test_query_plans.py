"""Test physical plan properties that results and timings on small tables would not reveal."""

import re

import pytest

from tests.support import get_query_plan
from wardline.cli import discover_jobs


@pytest.mark.parametrize(
    "job", ["patient_stay_sequence", "insulin_transitions", "late_update_report"]
)
def test_id_windows_are_partitioned_by_slice(spark, awkward_data, as_if_large, job):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindow",
        get_query_plan(discover_jobs()[job](spark, awkward_data)),
    )
    id_windows = [
        window for window in windows if re.match("patient_nbr|encounter_id", window)
    ]
    assert id_windows and all("_slice" in window for window in id_windows)


@pytest.mark.parametrize(
    "job",
    ["patient_summary", "first_stay_readmission", "patient_demographic_conflicts"],
)
def test_patient_rollups_avoid_windows_and_broadcasts(spark, small_data, job):
    assert not re.search(
        "Window|Broadcast|Cartesian|Python",
        get_query_plan(discover_jobs()[job](spark, small_data)),
    )


def test_top_n_limit_is_applied_before_shuffle(spark, small_data):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_query_plan(discover_jobs()["top_diagnoses_by_age"](spark, small_data)),
    )
