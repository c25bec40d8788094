"""Readers for the input tables, each stored as a ``<name>.parquet`` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from wardline import schema
from wardline.functions.text import EXPORT_MARKERS, replace_markers_with_null

LOOKUP_TABLES = {
    "admission_type_id": "admission_types",
    "discharge_disposition_id": "discharge_dispositions",
    "admission_source_id": "admission_sources",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_raw_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw encounter archive, preserving missing-value markers."""
    return spark.read.parquet(table_path(data_dir, "encounters"))


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the encounter archive, replacing missing-value markers with null."""
    return replace_markers_with_null(read_raw_encounters(spark, data_dir))


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed of new and corrected records, including replays, replacing missing-value markers with null."""
    path = table_path(data_dir, "encounter_updates")
    return replace_markers_with_null(
        spark.read.schema(schema.FEED_SCHEMA).parquet(path)
    )


def read_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table that stores raw CSV files as numbered lines."""
    return spark.read.schema(schema.LINES_SCHEMA).parquet(
        table_path(data_dir, "extract_lines")
    )


def read_mapping_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the mapping files, one row per release."""
    return spark.read.schema(schema.MAPPING_FILES_SCHEMA).parquet(
        table_path(data_dir, "mapping_files")
    )


def read_lookup(spark: SparkSession, data_dir: str, id_column: str) -> DataFrame:
    """Read the ID-to-description lookup table for ``id_column``, replacing missing-value markers with null."""
    path = table_path(data_dir, LOOKUP_TABLES[id_column])
    lookup = spark.read.schema(f"{id_column} string, description string").parquet(path)
    return replace_markers_with_null(lookup, EXPORT_MARKERS)


def read_lookups(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all three lookup tables, keyed by ID column."""
    return {
        id_column: read_lookup(spark, data_dir, id_column)
        for id_column in LOOKUP_TABLES
    }


def read_diagnosis_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    path = table_path(data_dir, "diagnosis_ranges")
    return spark.read.schema(schema.DIAGNOSIS_RANGES_SCHEMA).parquet(path)
