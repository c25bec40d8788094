"""Parse numbers, counts and age brackets from strings. Invalid input yields null and never fails a job."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    get,
    lit,
    regexp_extract_all,
    stddev_pop,
    when,
)

from wardline.functions.text import quoted

# Spark's casts also accept "3d", "NaN" and "inf", so the format is validated before casting.
_NUMBER_PATTERN = r"^\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*\z"
_DIGITS_PATTERN = r"^\d{1,18}\z"
_BRACKET_PATTERN = r"(?U)^\s*\[\s*\+?([0-9]{1,18})\s*-\s*\+?([0-9]{1,18})\s*\)\s*\z"


def parse_number(col_name: str) -> Column:
    """Parse a string column as a double, allowing a sign, decimal point, exponent and surrounding whitespace."""
    col_sql = quoted(col_name)
    return expr(
        f"CASE WHEN {col_sql} RLIKE r'{_NUMBER_PATTERN}' THEN try_cast({col_sql} AS double) END"
    )


def parse_count(col_name: str) -> Column:
    """Parse a string column as a bigint if it is a whole number in range: ``3.0`` and ``1e1``, but not ``3.5``."""
    return expr(_sql_parse_count(quoted(col_name)))


def parse_count_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each of the given string columns with its ``parse_count`` result.

    The columns are parsed in a single ``transform``. With one expression per column, the generated code
    would be too large for the JVM to compile and would run several times slower.
    """
    columns_sql = ", ".join(map(quoted, columns))
    parsed_df = df.withColumn(
        "_counts",
        expr(f"transform(array({columns_sql}), text -> {_sql_parse_count('text')})"),
    )
    return parsed_df.withColumns(
        {name: get("_counts", i) for i, name in enumerate(columns)}
    ).drop("_counts")


def _sql_parse_count(col_sql: str) -> str:
    """Build the SQL expression for ``parse_count``.

    A double lacks the precision to tell whether a long number is whole. A number is whole exactly when rounding
    leaves its significant digits unchanged, so these are compared; the double only rejects extreme exponents.
    """
    rounded = f"try_cast({col_sql} AS decimal(20, 0))"
    significant_digits = f"btrim(regexp_replace({col_sql}, '[eE].*|[^0-9]', ''), '0')"
    return f"""
        CASE
            WHEN {col_sql} RLIKE r'{_DIGITS_PATTERN}' THEN cast({col_sql} AS bigint)
            WHEN {col_sql} NOT RLIKE r'{_NUMBER_PATTERN}' THEN NULL
            WHEN {col_sql} NOT RLIKE '^[^eE]*[1-9]' THEN 0
            WHEN abs(log10(abs(try_cast({col_sql} AS double)))) < 20
                THEN if({significant_digits} = btrim(cast({rounded} AS string), '-0'),
                        try_cast({rounded} AS bigint), NULL)
        END"""


def bracket_lower_bound(col_name: str) -> Column:
    """Extract the first bound of a bracket such as ``[60-70)``, or null if the format does not match."""
    return get(regexp_extract_all(col_name, lit(_BRACKET_PATTERN), 1), 0).cast("bigint")


def bracket_upper_bound(col_name: str) -> Column:
    """Extract the second bound of a bracket (not necessarily the larger), or null if the format does not match."""
    return get(regexp_extract_all(col_name, lit(_BRACKET_PATTERN), 2), 0).cast("bigint")


def spread(value: Column | str) -> Column:
    """Return the population standard deviation, exactly 0 for a constant. ``stddev_pop`` may be off by 1e-16."""
    return when(F.min(value) < F.max(value), stddev_pop(value)).otherwise(0.0)


def total(value: Column | str) -> Column:
    """Return the sum, or 0 instead of null when there are no values."""
    return coalesce(F.sum(value), lit(0))
