"""Parse CSV lines whose number of fields is not known in advance.

Spark's CSV reader and ``from_csv`` need one schema for all lines, and which lines they flag as malformed
depends on the columns a query selects. Headers vary between source files, so lines are split into
arrays and mapped to their own file's header afterwards.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    ltrim,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    when,
)

# Matches one field and its trailing comma. A field only counts as quoted if its first character is a quote.
_FIELD_PATTERN = r'((?:"(?:[^"]++|"")*+")?[^,]*+),'
# Matches any complete fields followed by a quoted field that is still open at the end of the line.
_UNCLOSED_QUOTE_PATTERN = r'^(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces and tabs."""
    return ltrim(line, lit(" \t")) == ""


def strip_bom(line: Column) -> Column:
    return regexp_replace(line, "^\ufeff", "")


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. Spaces and backslashes are treated as literal text."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",", -1)
    )


def count_fields(line: Column) -> Column:
    """Return the length of ``split_fields(line)`` without building the array."""
    n_commas = octet_length(line) - octet_length(replace(line, lit(",")))
    n_matches = regexp_count(concat(line, lit(",")), lit(_FIELD_PATTERN))
    return when(line.contains('"'), n_matches).otherwise(n_commas + 1)


def ends_inside_quotes(line: Column) -> Column:
    """Return whether a line's last field has an unclosed opening quote."""
    return line.rlike(_UNCLOSED_QUOTE_PATTERN)


def _unquote(field: Column) -> Column:
    inner_length = length(field) - 2
    inner = replace(substring(field, 2, inner_length), lit('""'), lit('"'))
    return when(
        field.startswith('"') & field.endswith('"') & (inner_length >= 0), inner
    ).otherwise(field)
