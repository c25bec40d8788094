"""Incremental load of weekly feed batches into silver, avoiding a full rebuild from the archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lag,
    least,
    lit,
    row_number,
)

from wardline.analytics import measures
from wardline.feed.versions import filter_identified_updates, get_weekly_latest_updates
from wardline.feed.weeks import WeeklyTable, with_week_start
from wardline.operators.joins import join_lookup
from wardline.operators.reshape import union_all
from wardline.schema import ENCOUNTER_COLUMNS
from wardline.silver.encounters import build_silver
from wardline.silver.lookups import DESCRIPTION_COLUMNS, Lookups
from wardline.sources.sinks import write_parquet
from wardline.storage import materialize

_TOTAL_COLUMNS = ("silver_rows", "n_fully_described", "n_readmitted_30d")


class WeeklySilver:
    """Merge-on-read silver table, with archive rows in ``base`` and each batch's changed encounters in ``weeks``.

    Each encounter is read from the latest partition that contains it. Writes are therefore proportional to
    batch size, and the table can be read as of any batch.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._base = f"{path}/base"
        self._weeks = f"{path}/weeks"

    def load(self, archive: DataFrame, updates: DataFrame, lookups: Lookups) -> None:
        """Apply new or changed batches. The base is rebuilt only if the archive or a lookup table has changed."""
        batches = with_week_start(updates)
        table = WeeklyTable(self._weeks, [archive, *lookups.values()], batches)
        if table.base_has_changed:
            table.invalidate()
            write_parquet(build_silver(archive, lookups), self._base)
        is_pending = col("week_start").isin(table.pending)
        latest_ids = materialize(
            get_weekly_latest_updates(filter_identified_updates(batches))
            .filter(is_pending)
            .select("best.update_id"),
            "winners",
        )
        records = join_lookup(
            batches.filter(is_pending), latest_ids, ["update_id"], "left_semi"
        )
        table.replace_pending(
            build_silver(
                records.select(*ENCOUNTER_COLUMNS, "week_start").distinct(), lookups
            )
        )

    def read(self, as_of_week: date | None = None) -> DataFrame:
        """Return the current silver snapshot, or the snapshot after the batch for ``as_of_week``."""
        versions = self._all_versions()
        if as_of_week:
            versions = versions.filter(
                col("week_start").isNull() | (col("week_start") <= as_of_week)
            )
        latest = (
            versions.dropna(subset="week_start")
            .groupBy("encounter_id")
            .agg(F.max("week_start").alias("latest"))
        )
        joined = join_lookup(
            versions,
            materialize(latest, "latest-weeks"),
            ["encounter_id"],
            few_match=True,
        )
        return joined.filter(col("week_start").eqNullSafe(col("latest"))).drop(
            "week_start", "latest"
        )

    def account(self, updates: DataFrame) -> DataFrame:
        """Return load metrics for each batch and the table's totals after applying it."""
        versions = (
            self._all_versions()
            .groupBy("encounter_id", "week_start")
            .agg(
                count("*").alias("silver_rows"),
                count_if(
                    least(*(col(name).isNotNull() for name in DESCRIPTION_COLUMNS))
                ).alias("n_fully_described"),
                count_if(col("readmitted_30d_flag") == 1).alias("n_readmitted_30d"),
            )
        )
        # After aggregation, each encounter has at most one row per week, regardless of its row count in silver.
        window = Window.partitionBy("encounter_id").orderBy("week_start")
        deltas = versions.select(
            "week_start",
            (row_number().over(window) == 1).alias("is_new"),
            *(
                (col(name) - lag(name, default=0).over(window)).alias(name)
                for name in _TOTAL_COLUMNS
            ),
        )
        load_metrics = deltas.groupBy("week_start").agg(
            count_if("is_new").alias("n_inserted"),
            count_if(~col("is_new")).alias("n_replaced"),
            *measures.sums(*_TOTAL_COLUMNS),
        )
        messages = (
            with_week_start(updates)
            .select(col("week_start").cast("date"), "update_id", "encounter_id")
            .distinct()
        )
        input_metrics = messages.groupBy("week_start").agg(
            count("*").alias("n_updates"),
            count_if(col("encounter_id").isNull()).alias("n_without_id"),
            count_distinct("encounter_id").alias("n_encounters"),
        )
        weekly_metrics = load_metrics.join(input_metrics, "week_start", "full").fillna(
            0
        )
        return weekly_metrics.select(
            "week_start",
            "n_updates",
            "n_without_id",
            "n_inserted",
            "n_replaced",
            (col("n_encounters") - col("n_inserted") - col("n_replaced")).alias(
                "n_stale"
            ),
            *(
                F.sum(name).over(Window.orderBy("week_start")).alias(name)
                for name in _TOTAL_COLUMNS
            ),
        ).dropna(subset="week_start")

    def _all_versions(self) -> DataFrame:
        """Return all stored rows with their batch's ``week_start``, which is null for archive rows."""
        base = self._spark.read.parquet(self._base).withColumn(
            "week_start", lit(None).cast("date")
        )
        return union_all(
            [base, self._spark.read.schema(base.schema).parquet(self._weeks)]
        )
