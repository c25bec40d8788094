"""Ingest CSV files into bronze, parsing each file against its own header and reconciling line counts."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    size,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from wardline.errors import UsageError
from wardline.functions.csv import count_fields, is_blank, split_fields, strip_bom
from wardline.functions.text import (
    MISSING_MARKERS,
    literal_array,
    quoted,
    snake_case,
    sql_null_if_in,
)
from wardline.operators.joins import join_lookup, total_bytes
from wardline.operators.reshape import union_all
from wardline.schema import ENCOUNTER_COLUMNS
from wardline.sources.records import join_continued_lines
from wardline.sources.sinks import write_json_list, write_parquet_with_count
from wardline.sources.text_files import read_lines, skipped_files
from wardline.storage import materialize_observed

log = logging.getLogger(__name__)

LINE_METRICS = ("rows_in_file", "rows_loaded", "rows_rejected_estimated")

# Per-file metadata joined to every line. Limited to a few numeric columns so 300,000 files still fit in a broadcast.
_FILE_METADATA_COLUMNS = ("file_key", "header_line_no", "header_fields", "layout")


def count_data_lines(lines: DataFrame) -> DataFrame:
    """Count the physical lines in each file, including blank lines and excluding the header."""
    return lines.groupBy("file_id").agg((count("*") - 1).alias("rows_in_file"))


def parse_file_headers(
    lines: DataFrame, header_lines: DataFrame | None = None
) -> DataFrame:
    """Parse the first non-blank line of each file as its header and return one row per file.

    ``source_names`` holds the raw header fields and ``column_names`` their snake-case forms. If a file has only
    blank lines, both are empty and ``header_line_no`` is null. Files with the same column names share a ``layout``
    hash. Pass the ``header_lines`` returned by ``number_lines`` to avoid scanning ``lines`` for headers.
    """
    line = col("line_text")
    names = when(is_blank(line), array()).otherwise(split_fields(strip_bom(line)))
    return (
        (_find_header_lines(lines) if header_lines is None else header_lines)
        .select(
            "file_id",
            _file_key(),
            "rows_in_file",
            "header_line_no",
            names.alias("source_names"),
        )
        .withColumns(
            {
                "column_names": transform("source_names", snake_case),
                "header_fields": size("source_names"),
            }
        )
        .withColumn("layout", xxhash64("column_names"))
    )


def _find_header_lines(lines: DataFrame) -> DataFrame:
    """Find each file's header in two passes: compute its line number, then fetch only that line."""
    line_no = col("line_no")
    line = col("line_text")
    first_non_blank = F.min(when(~is_blank(line), line_no))
    header_positions = lines.groupBy(_file_key()).agg(
        (count("*") - 1).alias("rows_in_file"),
        first_non_blank.alias("header_line_no"),
        coalesce(first_non_blank, F.min(line_no)).alias("line_no"),
    )
    metric_exprs = {
        "n_bytes": total_bytes(*header_positions.columns),
        "last": F.max(line_no),
    }
    header_positions, metrics = materialize_observed(
        header_positions, "header-places", **metric_exprs
    )
    candidate_lines = lines.filter(line_no <= lit(metrics["last"])).select(
        "*", _file_key()
    )
    return join_lookup(
        candidate_lines,
        header_positions,
        ["file_key", "line_no"],
        "inner",
        metrics["n_bytes"],
    )


class Delivery:
    """A set of CSV files, represented as a DataFrame of ``file_id``, ``line_no`` and ``line_text``.

    Lines after a file's header are treated as data, including repeated headers. Blank lines and lines with more
    fields than the header are dropped; lines with fewer fields are padded with nulls.

    Headers are parsed once, at construction, and joined to the lines. Each line is therefore parsed in the task
    that reads it, regardless of file size.
    """

    def __init__(
        self,
        lines: DataFrame,
        headers: DataFrame | None = None,
        skipped: Mapping[str, str] | None = None,
    ):
        self.lines, self.skipped = lines, skipped or {}
        headers = parse_file_headers(lines) if headers is None else headers
        metric_exprs = {
            "n_files": count("*"),
            "n_bytes": total_bytes(*_FILE_METADATA_COLUMNS),
        }
        self.headers, metrics = materialize_observed(headers, "headers", **metric_exprs)
        self.n_files = metrics["n_files"]
        self._facts_bytes = metrics["n_bytes"]

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        path: str,
        encoding: str = "utf-8",
        multiline: bool = False,
    ) -> "Delivery":
        """Read the CSV files at a path or glob, using their paths as file IDs. Compressed files are supported.

        ``multiline`` allows line breaks in quoted fields, at the cost of extra passes over the lines.
        Empty and hidden files are recorded in ``skipped``, with a warning and an entry in the ingestion report.
        """
        lines = read_lines(spark, path, encoding)
        if skipped := skipped_files(spark, path):
            log.warning(
                "%d file(s) are empty or hidden and were not read, such as %s",
                len(skipped),
                min(skipped),
            )
        return cls(join_continued_lines(lines) if multiline else lines, skipped=skipped)

    def only(self, condition: Column) -> "Delivery":
        """Filter the delivery to files whose row in ``headers`` matches the condition."""
        return Delivery(self.lines, self.headers.filter(condition), self.skipped)

    def column_names(self, at_most: int = 2_000) -> list[str]:
        """Return the distinct snake-case column names in header order, for loading files with an unknown schema."""
        fields = self.headers.select(posexplode("column_names").alias("place", "name"))
        names = (
            fields.groupBy("name")
            .agg(F.min("place").alias("place"))
            .sort("place", "name")
            .take(at_most + 1)
        )
        if len(names) > at_most:
            raise UsageError(
                f"The headers name over {at_most} columns; some files may have no header"
            )
        return [row.name for row in names]

    def loadable_lines(self) -> DataFrame:
        """Return the lines that will be loaded as rows, with their field counts."""
        return (
            self._measured_lines()
            .filter(_is_loaded())
            .select("file_id", "line_no", "n_fields", "line_text")
        )

    def malformed_lines(self) -> DataFrame:
        """Return the dropped or padded lines with the reason for each, so the sender can fix them."""
        n_fields = col("n_fields")
        header_fields = col("header_fields")
        reason = (
            when(n_fields == 0, "blank")
            .when(n_fields > header_fields, "too_many_fields")
            .otherwise("too_few_fields")
        )
        is_header = col("line_no").eqNullSafe(col("header_line_no"))
        malformed = self._measured_lines().filter(
            ~is_header & ((n_fields != header_fields) | (header_fields == 0))
        )
        return malformed.select(
            "file_id",
            "line_no",
            reason.alias("problem"),
            n_fields,
            header_fields,
            _is_loaded().alias("loaded"),
            "line_text",
        )

    def bronze(
        self,
        columns: Sequence[str] = ENCOUNTER_COLUMNS,
        null_markers: Sequence[str] = MISSING_MARKERS,
    ) -> DataFrame:
        """Parse each loadable line into ``file_id``, ``line_no``, the given columns and ``extra_fields``.

        Fields are mapped to columns by snake-case header name, using the first occurrence of a duplicate name.
        Missing columns are null. Unmapped fields go in the ``extra_fields`` map, which is null if there are none.
        Missing-value markers are replaced with null; all other values are unchanged.
        """
        header_names = col("column_names")
        target_names = literal_array(columns)
        extra_names = array_except(header_names, target_names)

        def get_positions(names: Column) -> Column:
            return transform(
                names, lambda name: (array_position(header_names, name) - 1).cast("int")
            )

        layout_columns = {
            "positions": get_positions(target_names),
            "extra_names": extra_names,
            "extra_positions": when(size(extra_names) > 0, get_positions(extra_names)),
        }
        layouts = (
            self.headers.select("layout", header_names)
            .distinct()
            .withColumns(layout_columns)
            .drop("column_names")
        )
        layouts, metrics = materialize_observed(
            layouts, "layouts", n_bytes=total_bytes(*layouts.columns)
        )
        joined = join_lookup(
            self._measured_lines().filter(_is_loaded()),
            layouts,
            ["layout"],
            "inner",
            metrics["n_bytes"],
        )
        parsed = joined.select(
            "file_id",
            "line_no",
            *layout_columns,
            split_fields(col("line_text")).alias("fields"),
        )

        def build_field_sql(position: str) -> str:
            return sql_null_if_in(f"get(fields, {position})", null_markers)

        return parsed.selectExpr(
            "file_id",
            "line_no",
            *(
                f"{build_field_sql(f'get(positions, {i})')} AS {quoted(name)}"
                for i, name in enumerate(columns)
            ),
            f"map_from_arrays(extra_names, transform(extra_positions, i -> {build_field_sql('i')})) AS extra_fields",
        )

    def ingestion_report(
        self, bronze: DataFrame | None = None, **totals: Column
    ) -> DataFrame:
        """Return one row per file with its line count, loaded and rejected row counts, and raw header names.

        ``bronze`` is the stored bronze table, if available; otherwise the loadable lines are counted.
        ``totals`` are extra per-file aggregates computed in the same pass; they are 0 for files with no rows.
        """
        loaded_rows = (self.loadable_lines() if bronze is None else bronze).dropna(
            subset="file_id"
        )
        # Group by file key, which is much shorter than the path: a distinct count stores the key once per value.
        counts = loaded_rows.groupBy(_file_key()).agg(
            count("*").alias("count"),
            *(agg_expr.alias(name) for name, agg_expr in totals.items()),
        )
        rows_loaded = coalesce("count", lit(0))
        return self.headers.join(counts, "file_key", "left").select(
            "file_id",
            rows_loaded.alias("rows_loaded"),
            size("source_names").cast("bigint").alias("columns_loaded"),
            "rows_in_file",
            (col("rows_in_file") - rows_loaded).alias("rows_rejected_estimated"),
            col("source_names").alias("column_names"),
            *(zeroifnull(name).alias(name) for name in totals),
        )

    def _measured_lines(self) -> DataFrame:
        """Return each line with its field count (0 if blank) and file metadata."""
        line = col("line_text")
        n_fields = (
            when(is_blank(line), 0).otherwise(count_fields(line)).alias("n_fields")
        )
        lines = self.lines.select("file_id", "line_no", line, n_fields, _file_key())
        return join_lookup(
            lines,
            self.headers.select(*_FILE_METADATA_COLUMNS),
            ["file_key"],
            "inner",
            self._facts_bytes,
        )


def preview(lines: DataFrame, n_rows: int = 5) -> DataFrame:
    """Return the first bronze rows in file and line order, reading text from only as many files as needed."""
    file_ids, n_files = lines.select("file_id").distinct().orderBy("file_id"), 1
    while True:
        first_file_ids = [row.file_id for row in file_ids.take(n_files)]
        delivery = Delivery(
            lines.filter(
                col("file_id") <= lit(first_file_ids[-1] if first_file_ids else None)
            )
        )
        preview_lines = (
            delivery.loadable_lines().orderBy("file_id", "line_no").limit(n_rows)
        )
        preview_lines, metrics = materialize_observed(
            preview_lines, "preview", n_rows=count("*")
        )
        if metrics["n_rows"] == n_rows or len(first_file_ids) < n_files:
            return (
                Delivery(preview_lines, delivery.headers)
                .bronze()
                .orderBy("file_id", "line_no")
            )
        n_files *= 8


def _file_key() -> Column:
    return xxhash64("file_id").alias("file_key")


def _is_loaded() -> Column:
    # Use a single predicate over both the line and its header. Spark would push a separate n_fields filter
    # below the join and compute the field count twice.
    has_valid_field_count = col("n_fields").between(1, col("header_fields"))
    return (
        has_valid_field_count & (col("line_no") > col("header_line_no"))
    ).eqNullSafe(True)


def write_ingestion_report(
    delivery: Delivery, path: str, bronze: DataFrame | None = None
) -> DataFrame:
    """Write the ingestion report as JSON and return the stored copy.

    Each entry lists the ``file`` and either its missing encounter columns or the reason it was ``skipped``.
    """
    missing_columns = array_except(
        literal_array(ENCOUNTER_COLUMNS), transform("column_names", snake_case)
    )
    report = delivery.ingestion_report(bronze).withColumn(
        "absent_columns", missing_columns
    )
    if delivery.skipped:
        skipped = report.sparkSession.createDataFrame(
            delivery.skipped.items(), "file_id string, skipped string"
        )
        report = union_all([report, skipped])
    n_entries = delivery.n_files + len(delivery.skipped)
    stored_report = write_json_list(
        report.withColumnRenamed("file_id", "file"), path, n_entries=n_entries
    )
    return stored_report.withColumnRenamed("file", "file_id")


def ingest(
    delivery: Delivery, bronze_path: str, report_path: str
) -> tuple[DataFrame, int]:
    """Overwrite the bronze table and its ingestion report, and return the stored table and its row count."""
    bronze, n_rows = write_parquet_with_count(delivery.bronze(), bronze_path)
    write_ingestion_report(delivery, report_path, bronze)
    return bronze, n_rows


def with_extra_columns(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace ``extra_fields`` with a string column for each non-empty name not already in the table."""
    base_columns = [name for name in table.columns if name != "extra_fields"]
    extra_columns = (
        col("extra_fields")[name].alias(name)
        for name in names
        if name and name not in base_columns
    )
    return table.select(*map(quoted, base_columns), *extra_columns)
