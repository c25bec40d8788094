"""Expressions for raw string columns: null markers, trimming, recoding, sort keys and whole-record comparison."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    expr,
    from_json,
    length,
    lit,
    lower,
    struct,
    substring,
    to_json,
    translate,
    when,
)

Constant = str | int | float

# Null markers that spreadsheets and export tools write to CSV files.
EXPORT_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Encounter records also use "?" as a null marker; in lookup tables it is a regular value.
MISSING_MARKERS = ("?", *EXPORT_MARKERS)

# The characters with the Unicode White_Space property.
WHITESPACE = (
    " \t\n\x0b\x0c\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Characters replaced with underscores in header names.
NAME_SEPARATORS = " -/"


def quoted(name: str) -> str:
    """Backtick-quote a column name so it is safe in ``F.col`` and SQL, whatever characters it contains."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value: Constant) -> str:
    """Format a constant as a SQL string, bigint or double literal."""
    if not isinstance(value, str):
        return f"{value}{'L' if isinstance(value, int) else 'D'}"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_literals(values: Iterable[Constant]) -> str:
    return ", ".join(map(sql_literal, values))


def literal_array(values: Iterable[Constant]) -> Column:
    return expr(f"array({sql_literals(values)})")


def array_of(columns: Iterable[str]) -> Column:
    """Combine the given columns into an array column."""
    return expr(f"array({', '.join(map(quoted, columns))})")


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` removes plain spaces only."""
    text = col(text) if isinstance(text, str) else text
    # Fast path: range-checking the first and last characters costs a third as much as searching the whitespace set.
    is_trimmed = text.between("!", "~") & substring(text, -1, 1).between("!", "~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITESPACE)))


def null_if_in(text: Column, values: Iterable[str]) -> Column:
    return when(~text.isin(*values), text)


def sql_null_if_in(text: str, values: Sequence[str]) -> str:
    """Build ``null_if_in`` as a SQL string, which is ten times faster to pass to Spark for each of 50 columns."""
    return f"if({text} IN ({sql_literals(values)}), NULL, {text})" if values else text


def replace_markers_with_null(
    df: DataFrame,
    markers: Sequence[str] = MISSING_MARKERS,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Replace null markers with null in the given columns (all string columns by default).

    Markers must match the whole value and are case-sensitive: ``" ? "`` and ``"none"`` are kept.
    """
    if columns is None:
        columns = [name for name, dtype in df.dtypes if dtype == "string"]

    def build_select_expr(name: str) -> str:
        col_sql = quoted(name)
        return (
            f"{sql_null_if_in(col_sql, markers)} AS {col_sql}"
            if name in columns
            else col_sql
        )

    return df.selectExpr(*map(build_select_expr, df.columns))


def count_nulls(columns: Iterable[str]) -> Column:
    """Count the nulls in each row across the given columns."""
    return expr(" + ".join(f"int({quoted(name)} IS NULL)" for name in columns))


def recode(
    name: str, mapping: Mapping[Constant, Constant], trim: bool = False
) -> Column:
    """Map a column's values through a case-sensitive lookup; unmapped values become null.

    With ``trim``, whitespace-padded values match too. The exact match is tried first as nearly all values are clean.
    """
    map_sql = f"map({sql_literals(chain.from_iterable(mapping.items()))})"
    exact_sql = f"{map_sql}[{quoted(name)}]"
    trimmed_sql = f"{map_sql}[btrim({quoted(name)}, {sql_literal(WHITESPACE)})]"
    return expr(f"coalesce({exact_sql}, {trimmed_sql})" if trim else exact_sql)


def id_sort_key(name: str) -> Column:
    """Build a sort key that puts shorter ids first, giving numeric order for digit strings of any length.

    The original id is in the key's ``id`` field. A null id yields a null key, which aggregates skip.
    """
    return when(
        col(name).isNotNull(),
        struct(length(name).alias("length"), col(name).alias("id")),
    )


def nulls_last(columns: Iterable[str]) -> list[Column]:
    """Build struct fields that sort by the given columns in order, with nulls last."""
    return [
        expr(field)
        for position, name in enumerate(map(quoted, columns))
        for field in (f"{name} IS NULL AS _null_{position}", name)
    ]


def snake_case(name: Column) -> Column:
    """Lowercase a header name and replace separators with underscores. Camel case is not split."""
    return lower(translate(name, NAME_SEPARATORS, "_" * len(NAME_SEPARATORS)))


def snake_case_name(name: str) -> str:
    """Apply the ``snake_case`` rules to a Python string, such as a field name in a schema."""
    return "".join("_" if char in NAME_SEPARATORS else char for char in name).lower()


def pack_record(columns: Iterable[str]) -> Column:
    """Serialise string columns to one JSON string. Two results match exactly when all columns are null-safe equal.

    One string is far cheaper to hash, sort and shuffle than 50 separate fields.
    """
    return to_json(array_of(columns))


def unpack_record(df: DataFrame, packed_col: str, columns: Sequence[str]) -> DataFrame:
    """Replace a column serialised by ``pack_record`` with the original columns."""
    fields = [
        f"{packed_col}[{position}] AS {quoted(name)}"
        for position, name in enumerate(columns)
    ]
    return (
        df.withColumn(packed_col, from_json(packed_col, "array<string>"))
        .selectExpr("*", *fields)
        .drop(packed_col)
    )
