"""Per-file data quality checks, so that issues can be traced back to the file's sender."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_keys,
    posexplode,
    size,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from wardline.functions.text import array_of, count_nulls, literal_array
from wardline.quality.rules import failed_fields
from wardline.schema import (
    ENCOUNTER_COLUMNS,
    SILVER_REQUIRED_COLUMNS,
    SUMMARY_REQUIRED_COLUMNS,
)
from wardline.sources.extracts import Delivery
from wardline.storage import materialize

# Maps each failure metric to the column that its rule validates.
_CHECKED_COLUMNS = {
    "age_failures": "age",
    "stay_failures": "time_in_hospital",
    "gender_failures": "gender",
}


def normalize_header_names(headers: DataFrame) -> DataFrame:
    """Return one row per header field with its source name, snake_case name and a name collision flag."""
    fields = headers.select(
        "file_id",
        "column_names",
        posexplode("source_names").alias("pos", "source_name"),
    )
    column_name = col("column_names")[col("pos")]
    n_occurrences = size("column_names") - size(
        array_remove("column_names", column_name)
    )
    return fields.select(
        "file_id",
        (col("pos") + 1).alias("column_no"),
        "source_name",
        column_name.alias("column_name"),
        (n_occurrences > 1).alias("collides"),
    )


def detect_schema_drift(headers: DataFrame) -> DataFrame:
    """Compare each header with the encounter schema and flag whether silver and summaries can be built."""
    actual = col("column_names")
    expected = literal_array(ENCOUNTER_COLUMNS)

    def has_columns(required: Sequence[str]) -> Column:
        return size(array_except(literal_array(required), actual)) == 0

    return headers.select(
        "file_id",
        array_join(array_except(expected, actual), "|").alias("missing_columns"),
        array_join(array_except(actual, expected), "|").alias("unknown_columns"),
        (array_intersect(actual, expected) != array_intersect(expected, actual)).alias(
            "reordered"
        ),
        has_columns(SILVER_REQUIRED_COLUMNS).alias("silver_ready"),
        has_columns(SUMMARY_REQUIRED_COLUMNS).alias("summary_ready"),
    )


def compute_file_metrics(delivery: Delivery) -> DataFrame:
    """Count each file's rows, missing values, rule failures, duplicates and rows with an id from an earlier file."""
    row_metrics = {"missing_values": count_nulls(ENCOUNTER_COLUMNS)} | failed_fields()
    id_metrics = (
        delivery.bronze()
        .groupBy("file_id", "encounter_id")
        .agg(
            count("*").alias("row_count"),
            *(
                F.sum(value.cast("int")).alias(name)
                for name, value in row_metrics.items()
            ),
        )
    )
    # Aggregating first leaves at most one row per id and file, so duplicates cannot skew the window.
    first_file_id = F.min("file_id").over(Window.partitionBy("encounter_id"))
    seen_earlier = col("encounter_id").isNotNull() & (col("file_id") > first_file_id)
    file_metrics = (
        id_metrics.withColumn("seen_earlier", seen_earlier)
        .groupBy("file_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("row_count", *row_metrics)),
            F.sum(col("row_count") - 1).alias("duplicates_by_encounter_id"),
            F.sum(when(col("seen_earlier"), col("row_count"))).alias(
                "seen_in_earlier_file"
            ),
        )
    )
    return (
        delivery.headers.select("file_id")
        .join(file_metrics, "file_id", "left")
        .fillna(0)
    )


def compute_column_metrics(delivery: Delivery) -> DataFrame:
    """Return each file's ``absent_columns`` and, in ``columns``, metrics for the 50 expected columns and any extras.

    A column missing from the header is marked absent and has null quality metrics, so it is not mistaken for bad data.
    """
    expected = literal_array(ENCOUNTER_COLUMNS)
    nulls = zip_with(
        expected,
        array_of(ENCOUNTER_COLUMNS),
        lambda name, value: when(value.isNull(), name),
    )
    extra_nulls = coalesce(
        map_keys(map_filter("extra_fields", lambda _, value: value.isNull())), array()
    )
    checks = {
        "null_columns": concat(array_compact(nulls), extra_nulls)
    } | failed_fields()
    rows = materialize(
        delivery.bronze()
        .withColumns(checks)
        .select("file_id", "encounter_id", *checks),
        "findings",
    )

    null_counts = (
        rows.select("file_id", explode("null_columns").alias("name"))
        .groupBy("file_id", "name")
        .count()
    )
    null_count_map = map_from_entries(collect_list(struct("name", "count")))
    missing = null_counts.groupBy("file_id").agg(null_count_map.alias("missing"))
    failures = {column: count_if(name) for name, column in _CHECKED_COLUMNS.items()}
    failures["encounter_id"] = count("*") - count_distinct(struct("encounter_id"))
    totals = rows.groupBy("file_id").agg(
        count("*").alias("n_rows"), *(n.alias(name) for name, n in failures.items())
    )
    failure_count_map = map_from_arrays(
        literal_array(failures), array(*map(zeroifnull, failures))
    )

    def build_metrics_struct(name: Column) -> Column:
        is_present = array_contains("column_names", name)
        n_missing = when(is_present, zeroifnull(try_element_at("missing", name)))
        status = (
            when(~is_present, "absent")
            .when(name.isin(*ENCOUNTER_COLUMNS), "delivered")
            .otherwise("unknown")
        )
        return struct(
            name.alias("column_name"),
            status.alias("status"),
            zeroifnull("n_rows").alias("n_rows"),
            n_missing.alias("missing_count"),
            try_divide(n_missing, col("n_rows")).alias("missing_pct"),
            when(is_present, try_element_at(failure_count_map, name)).alias(
                "n_failures"
            ),
        )

    return (
        delivery.headers.join(totals, "file_id", "left")
        .join(missing, "file_id", "left")
        .select(
            "file_id",
            array_except(expected, "column_names").alias("absent_columns"),
            transform(
                array_union(expected, "column_names"), build_metrics_struct
            ).alias("columns"),
        )
    )
