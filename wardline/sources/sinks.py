"""Writers and readers for tables and reports. Each output is a directory that is overwritten on write."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_list,
    count,
    lit,
    pmod,
    sort_array,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from wardline.session import CSV_FILE_ROWS
from wardline.storage import observe_metrics

# Spark's defaults trim values and escape quotes with a backslash; reporting tools expect neither.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_PRETTY_JSON_OPTIONS = {"pretty": "true", "ignoreNullFields": "false"}


def write_parquet(table: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and return the stored copy."""
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def write_parquet_with_count(table: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write a Parquet table and return the stored copy and the number of rows written."""
    table, observation = observe_metrics(table, n_rows=count("*"))
    return write_parquet(table, path), observation.get["n_rows"]


def write_csv(table: DataFrame, path: str, file_rows: int | None = None) -> DataFrame:
    """Write UTF-8 CSV files with headers in parallel and return the stored copy. Nulls become empty fields.

    ``file_rows`` caps the rows per file and defaults to the session's ``CSV_FILE_ROWS``. Use 0 for no limit.
    """
    spark = table.sparkSession
    writer = table.write.option(
        "maxRecordsPerFile",
        CSV_FILE_ROWS.value(spark) if file_rows is None else file_rows,
    )
    writer.mode("overwrite").csv(path, emptyValue="", **_CSV_DIALECT)
    return read_csv(spark, path, table.schema)


def write_sorted_csv(
    report: DataFrame, path: str, sort_columns: list[Column]
) -> DataFrame:
    """Write a materialized or single-row report as one sorted CSV file and return the stored copy."""
    coalesced = report.coalesce(1)
    return write_csv(
        coalesced.sortWithinPartitions(*sort_columns) if sort_columns else coalesced,
        path,
        file_rows=0,
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read files written by ``write_csv``, inferring the schema if none is given."""
    return spark.read.csv(
        path, schema, inferSchema=schema is None, multiLine=True, **_CSV_DIALECT
    )


def write_json_report(report: DataFrame, path: str) -> DataFrame:
    """Write a single-row report as a pretty-printed JSON object, including nulls, and return the stored copy."""
    report.select(to_json(struct("*"), _PRETTY_JSON_OPTIONS)).write.mode(
        "overwrite"
    ).text(path)
    return read_json(report.sparkSession, path, report.schema)


def write_json_list(
    entries: DataFrame,
    path: str,
    entries_per_file: int = 5_000,
    n_entries: int | None = None,
) -> DataFrame:
    """Write pretty-printed JSON arrays of about ``entries_per_file`` rows per file and return the stored copy.

    The first column must be unique: it is used to hash-partition rows into files and sort them within each file.
    Pass ``n_entries`` to avoid an extra count.
    """
    n_files = max(
        1,
        math.ceil(
            (entries.count() if n_entries is None else n_entries) / entries_per_file
        ),
    )
    json_arrays = entries.groupBy(pmod(xxhash64(entries.columns[0]), lit(n_files))).agg(
        to_json(sort_array(collect_list(struct("*"))), _PRETTY_JSON_OPTIONS).alias(
            "json"
        )
    )
    json_arrays.select("json").write.mode("overwrite").option(
        "maxRecordsPerFile", 1
    ).text(path)
    return read_json(entries.sparkSession, path, entries.schema)


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the fields named in ``schema`` from a JSON report or array."""
    return spark.read.json(path, schema, multiLine=True)
