"""Current and historical versions of each encounter in the change feed."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, zeroifnull

from wardline.functions.dates import change_time
from wardline.functions.text import pack_record, unpack_record
from wardline.operators.joins import join_lookup
from wardline.operators.sequences import KeyedSequence, lead, lag, sum_before
from wardline.schema import ENCOUNTER_COLUMNS
from wardline.storage import materialize

# Columns an update can change: all except the encounter key.
DETAIL_COLUMNS = tuple(name for name in ENCOUNTER_COLUMNS if name != "encounter_id")


def filter_identified_updates(updates: DataFrame) -> DataFrame:
    """Drop updates with a null ``encounter_id`` and add the change time as ``changed_at``."""
    return updates.dropna(subset="encounter_id").withColumn("changed_at", change_time())


def latest_update(*fields: str) -> Column:
    """Return an aggregate selecting ``changed_at``, ``update_id`` and ``fields`` from a group's latest update."""
    return expr(f"max(struct({', '.join(('changed_at', 'update_id', *fields))}))")


def get_weekly_latest_updates(updates: DataFrame, *fields: str) -> DataFrame:
    """Return one row per encounter and ``week_start`` in which its latest update changed.

    ``best`` holds the new latest update and ``displaced`` holds the one it supersedes, if any.
    """
    weekly_latest = updates.groupBy("encounter_id", "week_start").agg(
        latest_update(*fields).alias("best")
    )
    # After aggregation, each encounter has at most one row per week, regardless of its update count.
    prior_weeks = (
        Window.partitionBy("encounter_id")
        .orderBy("week_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_previous = weekly_latest.withColumn(
        "displaced", F.max("best").over(prior_weeks)
    )
    return with_previous.filter("displaced IS NULL OR best > displaced")


def apply_updates(archive: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert each encounter's latest update into the archive, replacing all rows with the same id."""
    messages = filter_identified_updates(updates)
    latest = messages.groupBy("encounter_id").agg(
        latest_update(*DETAIL_COLUMNS).alias("won")
    )
    updated_ids = materialize(messages.select("encounter_id").distinct(), "fed-ids")
    unchanged = join_lookup(
        archive, updated_ids, ["encounter_id"], "left_anti", few_match=True
    )
    return unchanged.unionByName(
        latest.selectExpr("encounter_id", *(f"won.{name}" for name in DETAIL_COLUMNS))
    )


def version_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 table of every encounter version and its validity period.

    Updates are ordered by change time, not arrival time. No-op updates do not create a new version.
    """
    messages = filter_identified_updates(updates).select(
        "encounter_id",
        "changed_at",
        "update_id",
        pack_record(DETAIL_COLUMNS).alias("record"),
    )
    change_sequence = KeyedSequence(
        messages, ["encounter_id"], [col("changed_at"), col("update_id")]
    )
    with_previous = change_sequence.annotate(
        messages.distinct(), record_before=lag(col("record"))
    )
    versions = change_sequence.annotate(
        with_previous.filter(~col("record").eqNullSafe(col("record_before"))),
        n_earlier=sum_before(lit(1)),
        valid_to=lead(col("changed_at")),
    ).select(
        (zeroifnull("n_earlier") + 1).alias("version_no"),
        "update_id",
        col("changed_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
        "encounter_id",
        "record",
    )
    return unpack_record(versions, "record", DETAIL_COLUMNS)


def get_snapshot_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of feed encounters in the bronze schema, for reproducing past reports."""
    was_valid = (col("valid_from") <= as_of) & (
        col("is_current") | (col("valid_to") > as_of)
    )
    return history.filter(was_valid).select(*ENCOUNTER_COLUMNS)
