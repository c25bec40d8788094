import hmac
import json

import pytest

from tests.support import (
    assert_same_rows,
    encounter,
    create_df,
    get_query_plan,
    run_sql,
    collect_tuples,
)
from wardline.schema import ENCOUNTER_COLUMNS
from wardline.silver import queries, star
from wardline.silver.deidentify import deidentify
from wardline.sources.tables import read_lookups
from wardline.statements import get_statement

# Dummy secret for tests only.
SECRET = "not-a-real-secret"


@pytest.fixture
def lookups(spark, awkward_data):
    return read_lookups(spark, awkward_data)


def assert_surrogate_keys_match_attributes(joined_df):
    for name, attributes in star.DIMENSIONS.items():
        pairs = set(collect_tuples(joined_df, f"{name}_key", *attributes))
        keys = {key for key, *_ in pairs}
        assert None not in keys and len(keys) == len(
            {pair[1:] for pair in pairs}
        ) == len(pairs)


def test_deidentified_export_suppresses_rare_combinations(
    spark, awkward_data, as_if_large
):
    export_df = queries.deidentified_export(spark, awkward_data, secret=SECRET)
    assert_same_rows(
        export_df.drop("patient_token"),
        run_sql(get_statement("deidentified_attributes"), awkward_data),
    )
    assert collect_tuples(export_df.select("suppressed").distinct()) == [
        (False,),
        (True,),
    ]


@pytest.mark.parametrize("secret", [SECRET, SECRET * 5])
def test_tokens_are_hmacs_and_query_plan_does_not_leak_secret(spark, secret):
    patient_numbers = ["1", " 1", "\xe9"]
    export_df = deidentify(
        create_df(
            spark,
            "encounters",
            (encounter(patient_nbr=n) for n in [*patient_numbers, None]),
        ),
        secret,
    )
    expected = {
        hmac.new(secret.encode(), number.encode(), "sha256").hexdigest()
        for number in patient_numbers
    }
    assert {
        token for (token,) in collect_tuples(export_df, "patient_token")
    } == expected | {None}
    plan = get_query_plan(export_df, "extended")
    assert secret not in plan and "363636" not in plan


def test_deidentified_export_requires_secret(spark, small_data, monkeypatch):
    monkeypatch.delenv(queries.TOKEN_SECRET_ENV_VAR, raising=False)
    with pytest.raises(ValueError, match="secret"):
        queries.deidentified_export(spark, small_data)
