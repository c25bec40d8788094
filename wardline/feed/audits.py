"""Audits of feed corrections, mapping changes, late-arriving updates and distribution drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
    zip_with,
)

from wardline.feed.versions import (
    DETAIL_COLUMNS,
    filter_identified_updates,
    latest_update,
)
from wardline.functions.dates import (
    SECONDS_PER_DAY,
    change_time,
    utc_day,
    utc_week_start,
)
from wardline.functions.text import array_of
from wardline.operators.joins import join_lookup, join_null_safe
from wardline.operators.reshape import (
    with_column_names,
    column_name_at_position,
    value_counts,
)
from wardline.operators.sequences import KeyedSequence, max_before
from wardline.silver.lookups import ENTRY_KEY, count_id_usage
from wardline.sources.mappings import split_blocks
from wardline.storage import materialize

DRIFT_COLUMNS = (
    "race",
    "gender",
    "age",
    "payer_code",
    "admission_type_id",
    "insulin",
    "readmitted",
)


def corrections_by_column(archive: DataFrame, updates: DataFrame) -> DataFrame:
    """Count, per column, the archived values that the latest updates leave unchanged, fill in, clear or change."""
    messages = filter_identified_updates(updates).withColumn(
        "corrected", array_of(DETAIL_COLUMNS)
    )
    latest = messages.groupBy("encounter_id").agg(
        latest_update("corrected")["corrected"].alias("corrected")
    )
    archived = archive.dropna(subset="encounter_id").withColumn(
        "archived", array_of(DETAIL_COLUMNS)
    )
    joined = join_lookup(
        archived,
        materialize(latest, "winners"),
        ["encounter_id"],
        "inner",
        few_match=True,
    )
    metric_names = ("n_same", "n_filled_in", "n_cleared", "n_changed")

    def classify_change(old: Column, new: Column) -> Column:
        return (
            when(old.eqNullSafe(new), 0)
            .when(old.isNull(), 1)
            .when(new.isNull(), 2)
            .otherwise(3)
        )

    diff = joined.select(
        posexplode(zip_with("archived", "corrected", classify_change)).alias(
            "position", "effect"
        )
    )
    metrics = diff.groupBy("position").agg(
        *(
            count_if(col("effect") == code).alias(name)
            for code, name in enumerate(metric_names)
        )
    )
    return with_column_names(metrics, DETAIL_COLUMNS).drop("column_no").fillna(0)


def lateness_by_day(
    updates: DataFrame, late_after_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Count rows, distinct updates, and undated, late or outdated updates per arrival date.

    An update is outdated if it arrives after a newer change to the same encounter.
    """
    rows = updates.select(
        "update_id",
        "encounter_id",
        "received_at",
        "updated_at",
        change_time().alias("changed_at"),
    )
    # Break ties by change time so that updates received together do not mark each other as outdated.
    arrival_order = [col("received_at"), col("changed_at"), col("update_id")]
    messages = KeyedSequence(rows, ["encounter_id"], arrival_order).annotate(
        rows.groupBy(*rows.columns).count(), newest_known=max_before(col("changed_at"))
    )
    delay_seconds = (unix_micros("received_at") - unix_micros("updated_at")) / 1e6
    is_outdated = col("encounter_id").isNotNull() & (
        col("newest_known") > col("changed_at")
    )
    return messages.groupBy(utc_day("received_at").alias("received_on")).agg(
        F.sum("count").alias("n_rows"),
        count("*").alias("n_updates"),
        count_if(col("updated_at").isNull()).alias("n_undated"),
        count_if(delay_seconds > late_after_seconds).alias("n_late"),
        F.max(delay_seconds).alias("max_delay_seconds"),
        count_if(is_outdated).alias("n_outdated"),
    )


def weekly_drift(
    archive: DataFrame, updates: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Count unseen values and compute total variation distance from the archive per weekly batch and column.

    Both distributions sum to 1, so the distance equals the sum of the positive differences between batch and
    archive shares. Values found only in the archive therefore do not need a row for every week.
    """
    messages = updates.select(
        "update_id", utc_week_start("received_at").alias("week_start"), *columns
    ).distinct()
    batch_counts = materialize(
        value_counts(messages, columns, "week_start"), "batch-values"
    )
    group_keys = ["week_start", "position"]
    totals = batch_counts.groupBy(*group_keys).agg(F.sum("n_rows").alias("n_updates"))
    baseline = value_counts(archive, columns).withColumnRenamed("n_rows", "n_archived")
    joined = join_null_safe(
        join_lookup(batch_counts, totals, group_keys, "inner"),
        baseline,
        ["position", "value"],
    )

    archive_share = try_divide(zeroifnull("n_archived"), lit(archive.count()))
    share_diff = col("n_rows") / col("n_updates") - archive_share
    return joined.groupBy(
        "week_start", column_name_at_position(columns).alias("column_name"), "n_updates"
    ).agg(
        count_if(col("value").isNotNull() & col("n_archived").isNull()).alias(
            "n_new_values"
        ),
        F.sum(when(share_diff < 0, 0.0).otherwise(share_diff)).alias("drift"),
    )


def release_changes(releases: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the entries added, removed or reworded in each mapping release, with archived encounter counts.

    Duplicate ids within a file are resolved by keeping the first occurrence.
    """
    entries = (
        split_blocks(releases)
        .dropna(subset="lookup_id")
        .groupBy("release_id", *ENTRY_KEY)
        .agg(F.min(struct("block_no", "row_no", "description")).alias("entry"))
    )
    sorted_ids = releases.agg(sort_array(collect_list("release_id")).alias("ids"))
    release_pairs = (
        sorted_ids.select("ids", posexplode("ids").alias("place", "newer"))
        .filter("place > 0")
        .select(get("ids", col("place") - 1).alias("older"), "newer")
    )

    def get_release_entries(release_column: str) -> DataFrame:
        matched = entries.join(release_pairs, col("release_id") == col(release_column))
        return matched.select(
            col("newer").alias("release_id"),
            *ENTRY_KEY,
            col("entry").alias(release_column),
        )

    old, new = col("older"), col("newer")
    change_kind = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(~old["description"].eqNullSafe(new["description"]), "reworded")
    )
    joined = get_release_entries("older").join(
        get_release_entries("newer"), ["release_id", *ENTRY_KEY], "full"
    )
    changes = joined.select(
        "release_id",
        *ENTRY_KEY,
        change_kind.alias("change_kind"),
        old["description"].alias("old_description"),
        new["description"].alias("new_description"),
    ).dropna(subset="change_kind")
    return join_null_safe(changes, count_id_usage(archive), ENTRY_KEY).fillna(
        0, "n_encounters"
    )
