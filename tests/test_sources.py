import csv
import gzip
import io
import json
import random
import re

import pytest
from pyspark.sql.functions import col, count, count_distinct, lit, spark_partition_id

from tests.support import (
    assert_same_rows,
    create_df,
    make_extract_lines,
    get_single_data_file,
    get_query_plan,
    collect_tuples,
)
from wardline.sources import extracts, sinks
from wardline.sources.extracts import Delivery, ingest
from wardline.sources.tables import read_extract_lines

# Synthetic CSV that deliberately includes a line with too few fields, one with too many and a blank line.
RAGGED_CSV = 'a,b,c\n1,x,y\n2,x\n3,x,y,z\n\n4,"p,q","r""s"\n5,?,""\n7, x ,None\n'


def test_ragged_csv_loads_same_rows_regardless_of_column_pruning(spark, tmp_path):
    (tmp_path / "ragged.csv").write_text(RAGGED_CSV)
    delivery = Delivery.from_files(spark, str(tmp_path))
    bronze_df = delivery.bronze(delivery.column_names())
    assert collect_tuples(bronze_df, "line_no", "a", "b", "c") == [
        (2, "1", "x", "y"),
        (3, "2", "x", None),
        (6, "4", "p,q", 'r"s'),
        (7, "5", None, None),
        (8, "7", " x ", None),
    ]
    assert bronze_df.count() == len(collect_tuples(bronze_df, "a")) == 5
    assert collect_tuples(delivery.ingestion_report().drop("file_id")) == [
        (5, 3, 7, 2, ["a", "b", "c"])
    ]
    assert collect_tuples(
        delivery.malformed_lines(), "line_no", "problem", "loaded"
    ) == [
        (3, "too_few_fields", True),
        (4, "too_many_fields", False),
        (5, "blank", False),
    ]


@pytest.mark.parametrize(
    "encoding", ["utf-8", "latin-1", "cp1250", "utf-16-le", "utf-16-be"]
)
def test_files_are_read_in_the_given_encoding(spark, tmp_path, encoding):
    word = "\xe9t\xe9" if encoding == "latin-1" else "\N{EURO SIGN}\xe9"
    bom = "\ufeff" if encoding.startswith("utf") else ""
    (tmp_path / "file.csv").write_bytes(f"{bom}race\r\n{word}\r\n".encode(encoding))
    assert collect_tuples(
        Delivery.from_files(spark, str(tmp_path), encoding).bronze(), "race"
    ) == [(word,)]


def test_multiline_parsing_matches_python_csv_reader(spark, tmp_path, as_if_large):
    rng = random.Random(8)
    fields = [
        "x",
        "y",
        '5"',
        '"a,b"',
        '"two\nlines"',
        '"\n"',
        '"gap\n\n""here""\n,"',
        '"\n,"""',
        'a""b',
    ]
    text = "a,b,c\n" + "".join(
        ",".join(rng.choices(fields, k=3)) + "\n" for _ in range(300)
    )
    (tmp_path / "notes.csv").write_text(text + 'x,"never closed\ny,y,y\n')
    delivery = Delivery.from_files(spark, str(tmp_path), multiline=True)
    *rows, unclosed_quote_row, last_row = (
        list(row[1:])
        for row in collect_tuples(delivery.bronze("abc"), "line_no", *"abc")
    )
    assert rows == list(csv.reader(io.StringIO(text)))[1:]
    assert unclosed_quote_row[0] == "x" and last_row == ["y", "y", "y"]


def test_ingestion_overwrites_bronze_preserves_unknown_columns_and_writes_json_report(
    spark, tmp_path
):
    def ingest_files(files):
        delivery = Delivery(
            create_df(spark, "extract_lines", make_extract_lines(files))
        )
        return ingest(delivery, str(tmp_path / "bronze"), str(tmp_path / "report"))[0]

    ingest_files({1: ["race", "Other"]})
    bronze_df = ingest_files(
        {2: ["Bed/Room,Race,race,Ward Name", "4a,Asian,Other,?"], 3: ["age", "old"]}
    )
    assert collect_tuples(bronze_df, "file_id", "race", "age", "extra_fields") == [
        (2, "Asian", None, {"bed_room": "4a", "ward_name": None}),
        (3, None, "old", None),
    ]
    report = get_single_data_file(tmp_path / "report").read_text()
    assert '\n  "rows_loaded"' in report
    assert [(entry["file"], entry["column_names"]) for entry in json.loads(report)] == [
        (2, ["Bed/Room", "Race", "race", "Ward Name"]),
        (3, ["age"]),
    ]


def test_null_file_id_reports_zero_rows_loaded(spark):
    delivery = Delivery(
        create_df(
            spark,
            "extract_lines",
            make_extract_lines({None: ["race", "Asian"], 1: ["race", "Other"]}),
        )
    )
    assert collect_tuples(
        delivery.ingestion_report(), "file_id", "rows_in_file", "rows_loaded"
    ) == [(1, 1, 1), (None, 1, 0)]


def test_column_discovery_merges_headers_and_enforces_limit(spark):
    delivery = Delivery(
        create_df(
            spark,
            "extract_lines",
            make_extract_lines({1: ["Race,Bed/Room"], 2: ["race,age,x"]}),
        )
    )
    assert delivery.column_names() == ["race", "age", "bed_room", "x"]
    with pytest.raises(ValueError, match="may have no header"):
        delivery.column_names(at_most=3)


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the query plans of intermediate tables materialized during ingestion, keyed by purpose."""
    plans = {}
    original_materialize = extracts.materialize_observed

    def capture_plan(df, purpose, **metrics):
        plans.setdefault(purpose, get_query_plan(df, "formatted"))
        return original_materialize(df, purpose, **metrics)

    monkeypatch.setattr(extracts, "materialize_observed", capture_plan)
    return plans


def test_reading_many_files_avoids_sort_and_shuffle(spark, stored_plans):
    lines_df = spark.range(400_000).selectExpr(
        "concat('store://landing/a-sender-with-a-long-name/2025-01-01/extract-', id DIV 2, '.csv') AS file_id",
        "id % 2 + 1 AS line_no",
        "if(id % 2 = 0, 'race,age', 'Asian,old') AS line_text",
    )
    plan = get_query_plan(Delivery(lines_df).bronze()) + stored_plans["headers"]
    assert "hashpartitioning" not in plan and "Python" not in plan
    assert "Sort" not in plan + stored_plans["header-places"]


def test_preview_pushes_down_first_file_filter(spark, small_data, stored_plans):
    assert extracts.preview(read_extract_lines(spark, small_data)).count() == 5
    for purpose in ("header-places", "headers", "preview"):
        assert re.search(
            r"PushedFilters: .*LessThanOrEqual\(file_id,", stored_plans[purpose]
        )


def test_header_is_not_reported_as_malformed(spark):
    delivery = Delivery(
        create_df(
            spark,
            "extract_lines",
            make_extract_lines({1: ['\ufeff"ward, bed",race', "a,Asian"]}),
        )
    )
    assert delivery.malformed_lines().isEmpty()


def test_csv_preserves_special_characters_for_spark_and_python_readers(spark, tmp_path):
    values = [
        " pad\t",
        "a,b",
        'say "hi"',
        "back\\",
        '\\"',
        "l\nf",
        "c\rr",
        "cr\r\nlf",
        "#",
        "\U0001fa7a",
        None,
    ]
    rows = [(value, index) for index, value in enumerate(values)]
    df = spark.createDataFrame(rows, "text string, n int")
    assert [
        tuple(row)
        for row in sinks.write_sorted_csv(df, str(tmp_path), [col("n")]).collect()
    ] == rows
    with get_single_data_file(tmp_path).open(newline="", encoding="utf-8") as file:
        assert list(csv.reader(file)) == [
            ["text", "n"],
            *([value or "", str(index)] for value, index in rows),
        ]


def test_csv_round_trip_preserves_random_special_characters(spark, tmp_path):
    rng = random.Random(9)
    symbols = "a \"\\,\n\r\t#\0'\ufeff\x85"
    rows = [
        tuple("".join(rng.choices(symbols, k=rng.randint(0, 4))) or None for _ in "xyz")
        for _ in range(3_000)
    ]
    df = spark.createDataFrame(rows, "x string, y string, z string")
    assert_same_rows(sinks.write_csv(df, str(tmp_path)), df)


def test_large_partition_is_split_into_multiple_csv_files(spark, tmp_path):
    written_df = sinks.write_csv(spark.range(250_000, numPartitions=1), str(tmp_path))
    assert sorted(
        len(file.read_text().splitlines()) for file in tmp_path.glob("part-*")
    ) == [50_001, 100_001, 100_001]
    assert collect_tuples(written_df.agg(count("*"), count_distinct("id"))) == [
        (250_000, 250_000)
    ]


def test_csv_splits_on_record_boundaries_and_sorted_csv_is_single_file(
    spark, configure, tmp_path
):
    configure(
        {"spark.wardline.csvFileRows": 4, "spark.sql.files.maxPartitionBytes": 16}
    )
    df = spark.range(10, numPartitions=1).withColumn("text", lit('two\n"lines"'))
    written_df = sinks.write_csv(df, str(tmp_path / "export"))
    assert collect_tuples(
        written_df.groupBy(spark_partition_id()).count(), "count"
    ) == [(2,), (4,), (4,)]
    assert_same_rows(written_df, df)
    assert_same_rows(
        sinks.write_sorted_csv(df, str(tmp_path / "report"), [col("id")]), df
    )
    assert get_single_data_file(tmp_path / "report")


def test_long_list_is_split_into_multiple_valid_json_files(spark, tmp_path):
    written_df = sinks.write_json_list(
        spark.range(100), str(tmp_path), entries_per_file=20
    )
    files = [json.loads(file.read_text()) for file in tmp_path.glob("part-*")]
    assert len(files) == 5 and sorted(
        entry["id"] for file in files for entry in file
    ) == list(range(100))
    assert written_df.count() == 100
