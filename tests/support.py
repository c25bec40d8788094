"""Helpers for building small test tables and comparing results."""

import io
import math
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from wardline.schema import DRUG_COLUMNS, ENCOUNTER_COLUMNS
from wardline.sources.tables import LOOKUP_TABLES

# Exercise the large-table code paths on small inputs by disabling broadcasts and splitting hot keys.
LARGE_SCALE_CONF = {
    "spark.wardline.broadcastBytes": "0",
    "spark.wardline.minSliceRows": "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_ENCOUNTER_FIELDS = [(name, pa.string()) for name in ENCOUNTER_COLUMNS]
TABLE_SCHEMAS = {
    "encounters": pa.schema(_ENCOUNTER_FIELDS),
    "encounter_updates": pa.schema(
        [
            ("update_id", pa.int64()),
            ("received_at", _TIMESTAMP_TYPE),
            ("updated_at", _TIMESTAMP_TYPE),
            *_ENCOUNTER_FIELDS,
        ]
    ),
    "extract_lines": pa.schema(
        [("file_id", pa.int64()), ("line_no", pa.int64()), ("line_text", pa.string())]
    ),
    "mapping_files": pa.schema(
        [
            ("release_id", pa.int64()),
            ("released_at", _TIMESTAMP_TYPE),
            ("file_text", pa.string()),
        ]
    ),
    "diagnosis_ranges": pa.schema(
        [
            ("range_id", pa.int64()),
            ("code_kind", pa.string()),
            ("low_code", pa.int32()),
            ("high_code", pa.int32()),
            ("chapter", pa.string()),
            ("category", pa.string()),
        ]
    ),
    **{
        table_name: pa.schema([(id_column, pa.string()), ("description", pa.string())])
        for id_column, table_name in LOOKUP_TABLES.items()
    },
}


def encounter(**overrides):
    """Build a valid synthetic encounter record and apply the given overrides."""
    defaults = dict.fromkeys(ENCOUNTER_COLUMNS) | dict.fromkeys(DRUG_COLUMNS, "No")
    defaults.update(
        encounter_id="1",
        patient_nbr="1",
        race="Asian",
        gender="Female",
        age="[60-70)",
        time_in_hospital="3",
        admission_type_id="1",
        discharge_disposition_id="1",
        admission_source_id="1",
        diag_1="250",
        num_medications="10",
        readmitted="NO",
    )
    return defaults | overrides


def january_timestamp(day, hour=0):
    return datetime(2025, 1, day, hour, tzinfo=UTC)


def make_message(update_id, received_at, updated_at=None, **overrides):
    return {
        "update_id": update_id,
        "received_at": received_at,
        "updated_at": updated_at,
    } | encounter(**overrides)


def create_df(spark, table_name, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), TABLE_SCHEMAS[table_name])
    )


def write_rows(path, table_name, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), TABLE_SCHEMAS[table_name]), path)


def write_tables(data_dir, **rows_by_table):
    """Write each table as three Parquet files and return the data directory. Unspecified tables are empty."""
    for table_name in TABLE_SCHEMAS:
        rows = list(rows_by_table.get(table_name, ()))
        for part in range(3):
            write_rows(
                Path(data_dir, f"{table_name}.parquet", f"part-{part}.parquet"),
                table_name,
                rows[part::3],
            )
    return str(data_dir)


def make_extract_lines(lines_by_file):
    """Build ``extract_lines`` rows from a mapping of file IDs to lines."""
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": line}
        for file_id, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def run_sql(sql, data_dir):
    with duckdb.connect() as conn:
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return conn.sql(sql).to_arrow_table()


def write_extract_files(data_dir, output_dir, file_ids=None):
    """Export the ``extract_lines`` table in ``data_dir`` to files named ``<file_id>.csv``."""
    output_dir.mkdir(exist_ok=True)
    sql = "SELECT file_id, list(line_text ORDER BY line_no) AS lines FROM extract_lines GROUP BY file_id"
    for file in run_sql(sql, data_dir).to_pylist():
        if file_ids is None or file["file_id"] in file_ids:
            (output_dir / f"{file['file_id']}.csv").write_text(
                "\n".join(file["lines"]) + "\n", "utf-8"
            )


def get_single_data_file(output_dir):
    """Return the only part file in an output directory."""
    (path,) = Path(output_dir).glob("part-*")
    return path


def get_query_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode=mode)
    return stdout.getvalue()


def run_with_stage_metrics(spark, job):
    """Run a job and return its result and Spark's per-stage metrics, including stages of streaming queries."""
    sc = spark.sparkContext._jsc.sc()
    first_job_id = sc.dagScheduler().numTotalJobs()
    result = job()
    sc.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    job_ids = range(first_job_id, sc.dagScheduler().numTotalJobs())
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return result, [
        sc.statusStore().lastStageAttempt(stage)
        for stage in stage_ids
        if tracker.getStageInfo(stage)
    ]


def collect_tuples(df, *columns):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def assert_same_rows(actual, expected):
    """Assert that two Spark or Arrow tables have the same column names, types and rows, ignoring order."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    actual_rows, expected_rows = (
        sorted(zip(*(table[name].to_pylist() for name in columns)), key=_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        mismatches = {
            name: pair
            for name, *pair in zip(columns, actual_row, expected_row)
            if not _values_equal(*pair)
        }
        assert not mismatches, f"{mismatches} in {actual_row[:6]}"
    assert len(actual_rows) == len(expected_rows)


def _get_column_types(table):
    return {
        field.name: str(field.type).partition("[")[0].removeprefix("large_")
        for field in table.schema
    }


def _sort_key(row):
    return [(value is None, value) for value in row]


def _values_equal(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected
