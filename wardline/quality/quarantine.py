"""Validate bronze encounters and split them into accepted and quarantined rows."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, nullif, when

from wardline.operators.joins import join_lookup
from wardline.quality.duplicates import repeated_ids
from wardline.quality.rules import broken_rules
from wardline.session import temporary_setting


class QuarantineResult(NamedTuple):
    accepted: DataFrame
    quarantined: DataFrame


def with_failed_rules(bronze: DataFrame) -> DataFrame:
    """Add ``failed_rules``: the ``|``-delimited names of the failed rules, or null if all rules pass.

    In addition to the row-level rules, every row with a duplicated id fails ``duplicate_encounter_id``.
    """
    violations = broken_rules() | {"duplicate_encounter_id": col("n_rows").isNotNull()}
    rule_names = concat_ws(
        "|", *(when(condition, name) for name, condition in violations.items())
    )
    joined = join_lookup(bronze, repeated_ids(bronze), ["encounter_id"], few_match=True)
    return joined.withColumn("failed_rules", nullif(rule_names, lit(""))).drop("n_rows")


def quarantine(bronze: DataFrame, path: str) -> QuarantineResult:
    """Store every row under ``status=accepted`` or ``status=quarantined``, and return the stored parts.

    Both are written in one pass and one commit, so no row can end up in both or in neither. A task keeps a
    file open for each status, so that it need not hold all of its rows to sort them.
    """
    status = when(col("failed_rules").isNull(), "accepted").otherwise("quarantined")
    validated = with_failed_rules(bronze).withColumn("status", status)
    # Spark falls back to sorting once the writer limit is reached, so the limit must exceed the number of statuses.
    with temporary_setting(
        bronze.sparkSession,
        "spark.sql.maxConcurrentOutputFileWriters",
        len(QuarantineResult._fields) + 1,
    ):
        validated.write.mode("overwrite").partitionBy("status").parquet(path)
    stored = bronze.sparkSession.read.schema(validated.schema).parquet(path)
    return QuarantineResult(
        accepted=stored.filter(col("status") == "accepted").drop(
            "status", "failed_rules"
        ),
        quarantined=stored.filter(col("status") == "quarantined").drop("status"),
    )
