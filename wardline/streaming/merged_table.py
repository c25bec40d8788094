"""Exactly-once upserts into plain Parquet, for clusters that have no table format with ``MERGE``."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from wardline.functions.text import sql_literal
from wardline.storage import TempFolder, find, get_folder_size, write_note

_MAX_DELTA_RATIO = 0.25
_MAX_DELTA_PARTS = 100
_BUCKET_BYTES = 64 * 1024 * 1024
_COMMIT_MARKER = "_committed"


class _Part(NamedTuple):
    batch_id: int
    is_snapshot: bool
    n_buckets: int
    name: str


class MergeOnReadTable:
    """A table stored as a snapshot plus deltas, where ``merge`` reduces the rows to one per key.

    Each batch writes only its own delta, regardless of table size. Deltas are compacted into a new snapshot once they
    reach 25% of the snapshot size or 100 parts, which amortizes the rewrite cost over many batches. Every part is a
    new folder that becomes visible only once its commit marker is written, so batch retries are idempotent. A snapshot
    and its deltas share the same bucketing on ``key``, so key lookups never shuffle them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: str,
        merge: Callable[[DataFrame], DataFrame],
        sort_by: str | None = None,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._key = key
        self._merge = merge
        self._sort_by = sort_by or key
        self._written: dict[int, TempFolder] = {}

    def read(self) -> DataFrame:
        parts = self._live_parts()
        return self._merged(self._rows(parts), parts)

    def stored_rows(self) -> DataFrame:
        """Return the unmerged rows of the latest snapshot and all subsequent deltas."""
        return self._rows(self._live_parts())

    def look_up(
        self,
        keys_df: DataFrame,
        before: int | None = None,
        among: Column | str = "true",
    ) -> DataFrame:
        """Return the merged rows whose key is in ``keys_df``.

        If ``before`` is set, read the table as it was before that batch ID. ``among`` is a predicate applied before
        merging to limit the rows scanned.
        """
        parts = self._live_parts(before)
        df = self._rows(parts).filter(among)
        if parts:
            distinct_keys_df = (
                keys_df.select(self._key)
                .distinct()
                .repartition(parts[0].n_buckets, self._key)
            )
            df = df.join(distinct_keys_df.hint("merge"), self._key, "left_semi")
        return self._merged(df, parts)

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch containing one row per key, skipping it if it has already been committed."""
        parts = self._live_parts()
        if parts and parts[-1].batch_id >= batch_id:
            return
        sizes = [
            get_folder_size(self._spark, f"{self._folder}/{part.name}")
            for part in parts
        ]
        is_snapshot = (
            not parts
            or sum(sizes[1:]) >= sizes[0] * _MAX_DELTA_RATIO
            or len(parts) > _MAX_DELTA_PARTS
        )
        if parts and is_snapshot:
            updates_df = self._merge(self._rows(parts).unionByName(updates_df))
        part_type = "snapshot" if is_snapshot else "changes"
        target_buckets = max(
            self._spark.sparkContext.defaultParallelism, sum(sizes) // _BUCKET_BYTES
        )
        n_buckets = target_buckets if is_snapshot else parts[0].n_buckets
        folder = TempFolder(
            self._spark, self._folder, f"{batch_id:010d}-{part_type}-{n_buckets}"
        )
        writer = (
            updates_df.repartition(n_buckets, self._key)
            .write.bucketBy(n_buckets, self._key)
            .sortBy(self._sort_by)
        )
        with self._passing_name() as table_name:
            writer.saveAsTable(table_name, "parquet", path=folder.create())
        write_note(self._spark, f"{folder.path}/{_COMMIT_MARKER}", "")
        self._written[batch_id] = folder
        if parts and is_snapshot:
            # Retain the parts just compacted for in-flight readers and for a retry of this batch.
            for expired_id in [
                written_id
                for written_id in self._written
                if written_id < parts[0].batch_id
            ]:
                self._written.pop(expired_id).remove()

    def _merged(self, df: DataFrame, parts: list[_Part]) -> DataFrame:
        return self._merge(df) if len(parts) > 1 else df

    def _live_parts(self, before: int | None = None) -> list[_Part]:
        """Return the latest committed snapshot and its subsequent deltas, oldest first."""
        active_parts: list[_Part] = []
        for marker_path in find(self._spark, f"{self._folder}/*/{_COMMIT_MARKER}"):
            part_name = marker_path.split("/")[-2]
            batch_id, part_type, n_buckets, _ = part_name.split("-")
            part = _Part(
                int(batch_id), part_type == "snapshot", int(n_buckets), part_name
            )
            if before is None or part.batch_id < before:
                active_parts = [part] if part.is_snapshot else [*active_parts, part]
        return active_parts

    def _rows(self, parts: list[_Part]) -> DataFrame:
        if not parts:
            return self._spark.createDataFrame([], self._schema).limit(0)
        (folder,) = find(self._spark, self._folder)
        location = sql_literal(
            folder + "/{" + ",".join(part.name for part in parts) + "}"
        )
        bucketing = f"CLUSTERED BY ({self._key}) SORTED BY ({self._sort_by}) INTO {parts[0].n_buckets} BUCKETS"
        with self._passing_name() as table_name:
            self._spark.sql(
                f"CREATE TABLE {table_name} ({self._schema}) USING parquet {bucketing} LOCATION {location}"
            )
            return self._spark.table(table_name)

    @contextmanager
    def _passing_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark tracks bucketing metadata only in its catalog. Dropping an external table keeps its data files.
        """
        table_name = f"wardline_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")
