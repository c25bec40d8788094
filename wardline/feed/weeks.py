"""Tables partitioned by weekly feed batch, with checksum-based detection of stale partitions."""

import json
from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, concat_ws, expr

from wardline.functions.dates import utc_week_start
from wardline.functions.text import quoted
from wardline.storage import find, observe_metrics, read_text_file, write_note


def with_week_start(updates: DataFrame) -> DataFrame:
    """Add ``week_start``, the Monday of the UTC week in which each update was received, as a string."""
    return updates.withColumn(
        "week_start", utc_week_start("received_at").cast("string")
    )


class WeeklyTable:
    """A table of ``week_start=...`` partitions, each derived from base tables and all batches up to that week.

    A manifest stores the row count and checksum of every input. A week is ``settled`` while the base tables and all
    batches up to it are unchanged, so a late-arriving update makes its week and all later ones ``pending`` again.
    """

    def __init__(self, path: str, base_tables: Sequence[DataFrame], batches: DataFrame):
        self._spark = batches.sparkSession
        self._folder = path
        self._note = f"{path}/_inputs.json"
        self._base = [table.agg(_checksum(table)).first()[0] for table in base_tables]
        self._weeks = dict(
            sorted(batches.groupBy("week_start").agg(_checksum(batches)).collect())
        )
        manifest = self._read_note()
        self.base_has_changed = manifest.get("base") != self._base
        checksum_pairs = zip(
            self._weeks.items(),
            {} if self.base_has_changed else manifest["weeks"].items(),
        )
        self.settled = [
            current[0]
            for current, _ in takewhile(lambda pair: pair[0] == pair[1], checksum_pairs)
        ]
        self.pending = list(self._weeks)[len(self.settled) :]

    def invalidate(self) -> None:
        """Remove stale manifest entries before overwriting data, so a partial write is not treated as valid."""
        self._write_note(None if self.base_has_changed else self._base, self.settled)

    def replace_pending(self, df: DataFrame) -> None:
        """Overwrite all pending partitions and truncate existing partitions that no longer have any rows."""
        self.invalidate()
        df, observation = observe_metrics(
            df, weeks=concat_ws(" ", collect_set(col("week_start").cast("string")))
        )
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("week_start").parquet(self._folder)
        for path in find(self._spark, f"{self._folder}/week_start=*"):
            if path.rpartition("=")[2] not in (
                *self.settled,
                *observation.get["weeks"].split(),
            ):
                empty_df = self._spark.createDataFrame(
                    [], df.drop("week_start").schema
                ).limit(0)
                empty_df.write.parquet(path, "overwrite")
        self._write_note(self._base, self._weeks)

    def _write_note(self, base: list[str] | None, weeks) -> None:
        write_note(
            self._spark,
            self._note,
            json.dumps({"base": base, "weeks": {w: self._weeks[w] for w in weeks}}),
        )

    def _read_note(self) -> dict:
        """Read the manifest, treating invalid JSON (such as a file truncated by a crash) as missing."""
        try:
            return json.loads(read_text_file(self._spark, self._note) or "{}")
        except json.JSONDecodeError:
            return {}


def _checksum(df: DataFrame) -> Column:
    """Return an order-independent checksum of all rows. Null flags are hashed too, as ``xxhash64`` skips nulls."""
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in map(quoted, df.columns))
    return expr(
        f"concat_ws(':', count(*), sum(CAST(xxhash64({hash_args}) AS decimal(38, 0))))"
    )
