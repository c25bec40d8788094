"""Duplicate detection, conflict reporting and deduplication by encounter id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    expr,
    lit,
    size,
    struct,
    transform,
    zip_with,
)

from wardline.functions.text import array_of, quoted, sql_literal
from wardline.operators.joins import join_lookup, join_salted, total_bytes
from wardline.session import run_actions_concurrently
from wardline.sources.sinks import write_parquet
from wardline.storage import materialize, materialize_observed


def repeated_ids(bronze: DataFrame) -> DataFrame:
    """Materialize and return the duplicated non-null encounter ids with their row counts (``n_rows``)."""
    return materialize(_count_duplicates(bronze), "repeated-ids")


def summarize_duplicates(bronze: DataFrame) -> DataFrame:
    """Return the row count, distinct version count and conflicting columns for each duplicated id."""
    duplicates = join_lookup(
        bronze, repeated_ids(bronze), ["encounter_id"], "inner", few_match=True
    )
    versions = duplicates.select(
        "encounter_id", "n_rows", array_of(bronze.columns).alias("record")
    ).distinct()
    versions = materialize(versions, "versions")
    # A column has a conflict if and only if some version differs from the first, so one baseline is enough.
    baselines = versions.groupBy("encounter_id").agg(F.min("record").alias("first"))
    diff_flags = zip_with(
        "record",
        "first",
        lambda value, baseline: (~value.eqNullSafe(baseline)).cast("int"),
    )
    compared = join_salted(versions, baselines, ["encounter_id"], "inner").withColumn(
        "differs", diff_flags
    )
    diff_exprs = (
        f"if(max(differs[{i}]) = 1, {sql_literal(name)}, NULL)"
        for i, name in enumerate(bronze.columns)
    )
    return compared.groupBy("encounter_id", "n_rows").agg(
        count("*").alias("n_versions"),
        expr(f"concat_ws('|', {', '.join(diff_exprs)}) AS differing_columns"),
    )


def keep_most_complete(bronze: DataFrame) -> DataFrame:
    """Return the row with the fewest nulls for each non-null encounter id, with the id's row count (``n_rows``).

    Ties are broken column by column, ascending with nulls last, so the result does not depend on input order.
    Only rows with duplicated ids are ranked. Using ``min`` allows partial aggregation before the shuffle, so
    heavily duplicated ids do not cause skew.
    """
    rows_with_id = bronze.dropna(subset="encounter_id")
    duplicate_ids = _count_duplicates(bronze)
    duplicate_ids, metrics = materialize_observed(
        duplicate_ids, "repeated-ids", n_bytes=total_bytes(*duplicate_ids.columns)
    )
    joined = join_lookup(
        rows_with_id,
        duplicate_ids,
        ["encounter_id"],
        "left",
        metrics["n_bytes"],
        few_match=True,
    )
    unique_rows = joined.filter(col("n_rows").isNull())
    duplicate_rows = joined.filter(col("n_rows").isNotNull())
    cells = transform(
        "record",
        lambda value: struct(value.isNull().alias("is_null"), value.alias("value")),
    )
    sort_key = struct(
        (-size(array_compact("record"))).alias("emptiness"), cells.alias("cells")
    )
    candidates = duplicate_rows.select(
        "encounter_id", array_of(bronze.columns).alias("record")
    )
    most_complete = candidates.groupBy("encounter_id").agg(
        F.min(sort_key).alias("kept"), count("*").alias("n_rows")
    )
    select_exprs = (
        f"kept.cells[{i}].value AS {quoted(name)}"
        for i, name in enumerate(bronze.columns)
    )
    deduplicated = most_complete.selectExpr(*select_exprs, "n_rows")
    return deduplicated.unionByName(unique_rows.withColumn("n_rows", lit(1)))


def deduplicate(bronze: DataFrame, output_path: str, null_id_path: str) -> DataFrame:
    """Write and return the most complete row per encounter. Rows with a null id are written separately."""
    deduplicated, _ = run_actions_concurrently(
        bronze.sparkSession,
        lambda: write_parquet(keep_most_complete(bronze), output_path),
        lambda: write_parquet(
            bronze.filter(col("encounter_id").isNull()), null_id_path
        ),
    )
    return deduplicated


def _count_duplicates(bronze: DataFrame) -> DataFrame:
    counts = (
        bronze.dropna(subset="encounter_id")
        .groupBy("encounter_id")
        .agg(count("*").alias("n_rows"))
    )
    return counts.filter(col("n_rows") > 1)
