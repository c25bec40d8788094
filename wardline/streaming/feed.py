"""Streaming jobs that maintain tables from the feed of new and corrected encounters.

State that grows with the feed is stored in Parquet and merged with batch aggregations. Unlike streaming
deduplication, these partially aggregate before the shuffle, so a hot message or encounter key does not
overload a single task.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    max_by,
    struct,
    unix_date,
)

from wardline.analytics import measures
from wardline.feed.versions import (
    DETAIL_COLUMNS,
    filter_identified_updates,
    latest_update,
)
from wardline.functions.clinical import is_readmitted_30d
from wardline.functions.dates import change_time, utc_day
from wardline.functions.text import replace_markers_with_null, sql_literals
from wardline.operators.joins import join_lookup, join_shuffled
from wardline.operators.reshape import union_all
from wardline.quality.rules import failed_fields
from wardline.schema import ENCOUNTER_SCHEMA, FEED_SCHEMA
from wardline.storage import materialize
from wardline.streaming.job import StreamJob, create_file_stream_reader
from wardline.streaming.merged_table import MergeOnReadTable

_SECONDS_PER_DAY = 86_400
_PATIENT_BUCKETS = 1 << 16


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream the feed's Parquet files from a directory or glob, replacing missing-value markers with null."""
    return replace_markers_with_null(
        create_file_stream_reader(spark, files_per_batch)
        .schema(FEED_SCHEMA)
        .parquet(path)
    )


class ReplayDeduplicator:
    """Tracks the messages a job has processed and drops their replays from later batches."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._seen = MergeOnReadTable(
            spark,
            f"{output_dir}/seen_messages",
            "update_id bigint, received_at timestamp",
            key="update_id",
            merge=lambda df: df,
            sort_by="received_at",
        )

    def first_deliveries(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate messages within the batch and against earlier batches, and record the new ones as seen."""
        messages = materialize(batch.distinct(), "messages")
        if batch_id > 0:
            replayed = self._seen.look_up(
                messages, batch_id, among=received_date_filter(messages)
            )
            messages = materialize(
                join_shuffled(messages, replayed, ["update_id"], "left_anti"),
                "new-messages",
            )
        self._seen.upsert(messages.select("update_id", "received_at"), batch_id)
        return messages


def received_date_filter(messages: DataFrame) -> Column:
    """Build a filter for the messages' ``received_at`` dates. Replays keep this value, so other dates are skipped."""
    days = {
        row[0]
        for row in messages.select(unix_date(utc_day("received_at")))
        .distinct()
        .collect()
    }
    starts = sorted(day for day in days if day - 1 not in days)
    ends = sorted(day + 1 for day in days if day + 1 not in days)
    template = (
        "received_at >= timestamp_seconds({}) AND received_at < timestamp_seconds({})"
    )
    predicates = (
        template.format(start * _SECONDS_PER_DAY, end * _SECONDS_PER_DAY)
        for start, end in zip(starts, ends)
    )
    return expr(" OR ".join(predicates) or "false")


class CurrentEncounters(StreamJob):
    """Maintains the latest record for each encounter in the feed, with its change time and distinct message count."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._replays = ReplayDeduplicator(spark, output_dir)
        schema = f"{ENCOUNTER_SCHEMA}, update_id bigint, changed_at timestamp, n_updates bigint"
        self._current = MergeOnReadTable(
            spark,
            f"{output_dir}/current_encounters",
            schema,
            "encounter_id",
            self._merge,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_identified_updates(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # A replay cannot change which record is latest, so deduplicate only the IDs instead of full records.
        new_ids = self._replays.first_deliveries(
            batch.select("update_id", "received_at", "encounter_id"), batch_id
        )
        parts = [
            batch.withColumn("n_updates", lit(0)),
            new_ids.withColumn("n_updates", lit(1)),
        ]
        self._current.upsert(self._merge(union_all(parts)), batch_id)

    def result(self) -> DataFrame:
        return self._current.read()

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        merged = df.groupBy("encounter_id").agg(
            latest_update(*DETAIL_COLUMNS).alias("won"), *measures.sums("n_updates")
        )
        fields = (
            f"won.{name}" for name in (*DETAIL_COLUMNS, "update_id", "changed_at")
        )
        return merged.selectExpr("encounter_id", *fields, "n_updates")


class DailyReadmission(StreamJob):
    """Maintains length-of-stay and readmission metrics by change date and insulin status, over distinct messages."""

    _KEY = ("changed_on", "insulin")

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._replays = ReplayDeduplicator(spark, output_dir)
        self._tallies = MergeOnReadTable(
            spark,
            f"{output_dir}/daily_readmission",
            f"changed_on date, insulin string, {measures.AGGREGATE_SCHEMA}",
            key="changed_on",
            merge=lambda df: df.groupBy(*self._KEY).agg(
                *measures.sums(*measures.AGGREGATE_COLUMNS)
            ),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        with_change_date = stream.withColumn("changed_on", utc_day(change_time()))
        return with_change_date.select(
            "update_id", "received_at", *self._KEY, "time_in_hospital", "readmitted"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        messages = self._replays.first_deliveries(batch, batch_id)
        self._tallies.upsert(
            measures.aggregate_encounters(messages, *self._KEY), batch_id
        )

    def result(self) -> DataFrame:
        return self._tallies.read().select(
            *self._KEY,
            col("n_encounters").alias("n_updates"),
            *measures.summary_metrics(),
        )


class QualityMonitor(StreamJob):
    """Counts data quality rule failures by received date and flags days on which more than 10% of rows fail.

    Replays are counted too, so this is a plain streaming aggregation with one state row per day.
    """

    _COUNTS = (
        "n_rows",
        "age_failures",
        "stay_failures",
        "gender_failures",
        "failed_rows",
    )

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        # The stream emits running counts that never decrease, so each day's maximum is its latest value.
        self._days = MergeOnReadTable(
            spark,
            f"{output_dir}/daily_quality",
            "received_on date, " + ", ".join(f"{name} bigint" for name in self._COUNTS),
            key="received_on",
            merge=lambda df: df.groupBy("received_on").agg(
                *(F.max(name).alias(name) for name in self._COUNTS)
            ),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        failure_conditions = failed_fields()
        return stream.groupBy(utc_day("received_at").alias("received_on")).agg(
            count("*").alias("n_rows"),
            *(
                count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            ),
            count_if(greatest(*failure_conditions.values())).alias("failed_rows"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # The batch must be consumed even when it is already stored, or the state store would not commit it.
        self._days.upsert(materialize(batch, "changed-days"), batch_id)

    def result(self) -> DataFrame:
        return self._days.read().withColumn(
            "alert", col("failed_rows") * 10 > col("n_rows")
        )


class PatientTotals(StreamJob):
    """Maintains each patient's encounter count, 30-day readmission count and last change time.

    Totals are incremental: each encounter's latest update is added and the one it supersedes is subtracted, so
    cost scales with batch size rather than patient history. A maximum timestamp cannot be subtracted, so it is
    recomputed for the few patients whose most recently changed encounter is reassigned.
    """

    _FIELDS = ("patient_nbr", "readmitted_30d")

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._winners = MergeOnReadTable(
            spark,
            f"{output_dir}/winners",
            "encounter_id string, changed_at timestamp, update_id bigint, patient_nbr string, readmitted_30d int",
            key="encounter_id",
            merge=self._winner_per_encounter,
        )
        self._totals = MergeOnReadTable(
            spark,
            f"{output_dir}/patient_totals",
            "patient_nbr string, n_encounters bigint, n_readmitted_30d bigint, last_changed_at timestamp, "
            "batch_id bigint",
            key="patient_nbr",
            merge=self._latest_per_patient,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        updates = filter_identified_updates(stream).withColumn(
            "readmitted_30d", is_readmitted_30d().cast("int")
        )
        return updates.select("encounter_id", "changed_at", "update_id", *self._FIELDS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        changes = materialize(self._changes_of_lead(batch, batch_id), "leads")
        self._winners.upsert(changes.select("encounter_id", "new.*"), batch_id)
        totals = self._with_latest_changes_restored(
            self._adjusted_totals(changes, batch_id)
        )
        self._totals.upsert(
            totals.withColumn("batch_id", lit(batch_id).cast("bigint")), batch_id
        )

    def result(self) -> DataFrame:
        return self._totals.read().filter(col("n_encounters") > 0).drop("batch_id")

    def _changes_of_lead(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return encounters whose latest version changed, with the ``new`` version and the ``old`` one, if any."""
        incoming = materialize(
            batch.groupBy("encounter_id").agg(
                latest_update(*self._FIELDS).alias("new")
            ),
            "contenders",
        )
        stored = self._winners.look_up(incoming, batch_id)
        existing = stored.select(
            "encounter_id",
            struct("changed_at", "update_id", *self._FIELDS).alias("old"),
        )
        return join_shuffled(incoming, existing, ["encounter_id"]).filter(
            "old IS NULL OR new > old"
        )

    def _adjusted_totals(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Return each affected patient's updated totals and the latest change time of encounters reassigned away."""
        additions = changes.selectExpr(
            "new.patient_nbr",
            "1L AS n_encounters",
            "new.readmitted_30d AS n_readmitted_30d",
            "new.changed_at AS last_changed_at",
        )
        retractions = changes.selectExpr(
            "old.patient_nbr",
            "-1L AS n_encounters",
            "-old.readmitted_30d AS n_readmitted_30d",
            "if(old.patient_nbr <=> new.patient_nbr, NULL, old.changed_at) AS lost_change",
        )
        deltas = union_all([additions, retractions]).dropna(subset="patient_nbr")
        stored_totals = self._totals.look_up(deltas, batch_id)
        return (
            union_all([deltas, stored_totals])
            .groupBy("patient_nbr")
            .agg(
                *measures.sums("n_encounters", "n_readmitted_30d"),
                F.max("last_changed_at").alias("last_changed_at"),
                F.max("lost_change").alias("lost_change"),
            )
        )

    def _with_latest_changes_restored(self, adjusted_totals: DataFrame) -> DataFrame:
        totals = materialize(adjusted_totals, "totals")
        stale_totals = totals.filter(
            "lost_change = last_changed_at AND n_encounters > 0"
        )
        if stale_totals.isEmpty():
            return totals.drop("lost_change")

        # Encounters are not bucketed by patient, so apply a bounded-size hash filter to reduce the shuffle.
        bucket_expr = f"pmod(xxhash64(patient_nbr), {_PATIENT_BUCKETS})"
        bucket_ids = sql_literals(
            row[0] for row in stale_totals.selectExpr(bucket_expr).distinct().collect()
        )
        stored_versions = self._winners.stored_rows().filter(
            f"{bucket_expr} IN ({bucket_ids})"
        )
        candidates = materialize(self._winners.look_up(stored_versions), "candidates")
        current_encounters = join_lookup(
            candidates, stale_totals.select("patient_nbr"), ["patient_nbr"], "left_semi"
        )
        recomputed_times = current_encounters.groupBy("patient_nbr").agg(
            F.max("changed_at").alias("restored")
        )
        joined = join_shuffled(totals, recomputed_times, ["patient_nbr"])
        last_changed_at = coalesce("restored", "last_changed_at")
        return joined.withColumn("last_changed_at", last_changed_at).drop(
            "lost_change", "restored"
        )

    def _winner_per_encounter(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy("encounter_id")
            .agg(latest_update(*self._FIELDS).alias("won"))
            .select("encounter_id", "won.*")
        )

    @staticmethod
    def _latest_per_patient(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("patient_nbr")
            .agg(max_by(struct("*"), "batch_id").alias("row"))
            .select("row.*")
        )
