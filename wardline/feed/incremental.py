"""Incremental refresh of the readmission-by-age summary from each weekly batch's additions and retractions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from wardline.analytics import measures
from wardline.feed.versions import filter_identified_updates, get_weekly_latest_updates
from wardline.feed.weeks import WeeklyTable, with_week_start
from wardline.functions.clinical import is_readmitted
from wardline.functions.text import literal_array
from wardline.operators.joins import join_lookup, join_salted
from wardline.storage import materialize

_FIELDS = ("encounter_id", "age", "readmitted")
_COUNTS = ("n_encounters", "n_readmitted")
_STORED_SCHEMA = "age string, n_encounters bigint, n_readmitted bigint, readmission_rate double, week_start date"


def refresh_weekly_summary(
    archive: DataFrame, updates: DataFrame, path: str
) -> DataFrame:
    """Write a summary snapshot for each weekly batch to ``path/week_start=...`` and return all snapshots.

    Existing partitions are reused if the archive and all batches up to their week are unchanged. The rest are
    derived from the stored totals in a single pass that shuffles only the affected encounters.
    """
    spark = archive.sparkSession
    archive = archive.select(*_FIELDS)
    batches = with_week_start(
        updates.select("update_id", "received_at", "updated_at", *_FIELDS)
    )
    table = WeeklyTable(path, [archive], batches)
    if not table.pending:
        table.replace_pending(spark.createDataFrame([], _STORED_SCHEMA).limit(0))
        return spark.read.schema(_STORED_SCHEMA).parquet(path)

    is_pending = col("week_start") >= table.pending[0]
    if table.settled:
        baseline = (
            spark.read.schema(_STORED_SCHEMA)
            .parquet(path)
            .filter(col("week_start") == table.settled[-1])
        )
        affected_ids = materialize(
            filter_identified_updates(batches)
            .filter(is_pending)
            .select("encounter_id")
            .distinct(),
            "touched-ids",
        )
        archive, batches = (
            join_lookup(df, affected_ids, ["encounter_id"], "left_semi")
            for df in (archive, batches)
        )
    else:
        baseline = (
            archive.groupBy("age")
            .agg(count("*"), count_if(is_readmitted()))
            .toDF("age", *_COUNTS)
        )
    baseline = baseline.select(
        lit(table.pending[0]).alias("week_start"), "age", *_COUNTS
    )
    deltas = weekly_changes(archive, batches).filter(is_pending)
    table.replace_pending(
        _compute_running_totals(baseline.unionByName(deltas), table.pending)
    )
    return spark.read.schema(_STORED_SCHEMA).parquet(path)


def weekly_changes(archive: DataFrame, batches: DataFrame) -> DataFrame:
    """Compute the net change in encounter and readmission counts per ``week_start`` and age.

    When an update becomes the latest for its encounter, it is added and the version it supersedes is retracted:
    either the previous latest update or, for the first update, all archive rows with that id.
    """
    latest = get_weekly_latest_updates(
        filter_identified_updates(batches).withColumn("readmitted", is_readmitted()),
        "age",
        "readmitted",
    )
    current = col("best")
    previous = col("displaced")

    def build_delta(sign: int, record: Column) -> Column:
        return struct(
            lit(sign).alias("sign"),
            record["age"].alias("age"),
            record["readmitted"].alias("readmitted"),
        )

    feed_deltas = latest.select(
        "week_start",
        inline(
            array(
                build_delta(1, current),
                when(previous.isNotNull(), build_delta(-1, previous)),
            )
        ),
    ).dropna(subset="sign")
    first_updates = latest.filter(previous.isNull()).select(
        "encounter_id", "week_start"
    )
    archived = archive.dropna(subset="encounter_id").select(
        "encounter_id", "age", is_readmitted().alias("readmitted")
    )
    archive_retractions = join_salted(
        archived, first_updates, ["encounter_id"], "inner"
    ).withColumn("sign", lit(-1))
    return (
        feed_deltas.unionByName(archive_retractions.drop("encounter_id"))
        .groupBy("week_start", "age")
        .agg(
            F.sum("sign").alias("n_encounters"),
            F.sum(col("sign") * col("readmitted").cast("int")).alias("n_readmitted"),
        )
    )


def _compute_running_totals(deltas: DataFrame, weeks: list[str]) -> DataFrame:
    """Compute running totals per age by applying each delta to its own week and all later weeks."""
    effective_weeks = F.filter(
        literal_array(weeks), lambda week: week >= col("week_start")
    )
    totals = (
        deltas.withColumn("week_start", explode(effective_weeks))
        .groupBy("week_start", "age")
        .agg(*measures.sums(*_COUNTS))
    )
    return totals.filter(col("n_encounters") > 0).select(
        "*", measures.readmission_rate_any("readmission_rate")
    )
