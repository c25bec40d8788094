"""Anomaly detection for encounters whose values are individually valid but rarely co-occur.

Each attribute is discretized into a few levels. For each attribute pair, a combination of levels is scored by how far
its count falls below the count expected under independence, after allowing for sampling noise. A value that is
only rare on its own therefore scores zero, while a one-day stay with 60 medications gets a positive score.
"""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    coalesce,
    col,
    lit,
    log1p,
    struct,
    when,
    width_bucket,
)

from wardline.functions import clinical
from wardline.functions.numbers import bracket_lower_bound, parse_count_columns
from wardline.functions.text import literal_array, recode
from wardline.quality.rules import breaks_any_rule
from wardline.schema import COUNT_COLUMNS, DIAGNOSIS_COLUMNS, DRUG_COLUMNS
from wardline.storage import materialize

# Maximum levels per attribute, which bounds the contingency table size. One extra level encodes unknown values.
_LEVELS = _UNKNOWN = 16
# Significance threshold in standard deviations. Without it, noise would accumulate over hundreds of independent pairs.
_SIGNIFICANT_DEVIATIONS = 3


def compute_anomaly_scores(bronze: DataFrame) -> DataFrame:
    """Return an anomaly score for each encounter that passes all quality rules.

    ``score`` is the total surprisal in bits, near 0 for a typical encounter. ``worst_pair`` names the
    highest-scoring attribute pair, and ``worst_pair_score`` is that pair's contribution to the total.
    """
    attributes = _discretize_attributes()
    level_columns = (
        coalesce(level.cast("int"), lit(_UNKNOWN)).alias(name)
        for name, level in attributes.items()
    )
    levels_df = parse_count_columns(
        bronze.filter(~breaks_any_rule()), COUNT_COLUMNS
    ).select("encounter_id", "patient_nbr", *level_columns)
    levels_df = materialize(levels_df, "attribute-levels")
    pairs = list(combinations(attributes, 2))
    surprisals = _compute_surprisal(
        _count_combinations(levels_df.select(*attributes), pairs)
    )

    @arrow_udf("score double, worst_pair int, worst_pair_score double")
    def score_batch(records: pa.Array) -> pa.Array:
        levels = {name: records.field(name).to_numpy() for name in records.type.names}
        pair_scores = np.stack(
            [
                table[levels[first], levels[second]]
                for (first, second), table in zip(pairs, surprisals)
            ]
        )
        metrics = (
            pair_scores.sum(axis=0),
            pair_scores.argmax(axis=0).astype(np.int32),
            pair_scores.max(axis=0),
        )
        return pa.StructArray.from_arrays(
            metrics, ["score", "worst_pair", "worst_pair_score"]
        )

    scored = levels_df.withColumn("sums", score_batch(struct(*attributes))).select(
        "encounter_id", "patient_nbr", "sums.*"
    )
    pair_name = literal_array(map("|".join, pairs))[col("worst_pair")]
    return scored.withColumn("worst_pair", when(col("worst_pair_score") > 0, pair_name))


def _discretize_attributes() -> dict[str, Column]:
    """Return expressions that map each attribute to a level from 0 to 15, or null if unknown."""

    def log_bucket(count: Column) -> Column:
        return width_bucket(log1p(count), lit(0.0), lit(math.log(128)), _LEVELS - 2)

    def encode_diagnosis_group(name: str) -> Column:
        return array_position(
            literal_array(clinical.DIAGNOSIS_GROUPS), clinical.diagnosis_group(name)
        )

    flag_levels = {"No": 0, "Yes": 1}
    dose_levels = {label: level for level, label in enumerate(clinical.DOSE_STATUSES)}
    # A misspelt drug status must not be treated as a drug that was not given.
    doses_known = clinical.all_doses_known()
    return {
        **{name: log_bucket(col(name)) for name in COUNT_COLUMNS},
        **{name: encode_diagnosis_group(name) for name in DIAGNOSIS_COLUMNS},
        "age": width_bucket(bracket_lower_bound("age"), lit(0), lit(100), 10),
        "num_active_diabetes_meds": when(
            doses_known, log_bucket(clinical.active_drug_count())
        ),
        "dose_changed": when(doses_known, clinical.dose_changed()),
        **{name: recode(name, dose_levels, trim=True) for name in DRUG_COLUMNS},
        "change": recode("change", flag_levels, trim=True),
        "diabetesmed": recode("diabetesmed", flag_levels, trim=True),
    }


def _count_combinations(df: DataFrame, pairs: list[tuple[str, str]]) -> np.ndarray:
    """Build a contingency table of known levels for each attribute pair, pre-aggregating within partitions."""
    shape = len(pairs), _LEVELS + 1, _LEVELS + 1

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            levels = {
                name: batch[name].to_numpy().astype(np.int64)
                for name in batch.schema.names
            }
            for (first, second), table in zip(pairs, counts):
                flat_indices = levels[first] * len(table) + levels[second]
                table += np.bincount(flat_indices, minlength=table.size).reshape(
                    table.shape
                )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n_rows": counts.take(cells)})

    totals = (
        df.mapInArrow(count_partition, "cell long, n_rows long")
        .groupBy("cell")
        .sum("n_rows")
        .toArrow()
    )
    observed = np.zeros(shape)
    observed.put(*(column.to_numpy() for column in totals.columns))
    observed[:, _UNKNOWN] = observed[:, :, _UNKNOWN] = 0
    return observed


def _compute_surprisal(observed: np.ndarray) -> np.ndarray:
    """Return log2(count expected under independence / upper confidence bound of observed count), floored at 0."""
    n_rows = np.maximum(observed.sum(axis=(1, 2), keepdims=True), 1)
    expected = (
        observed.sum(axis=2, keepdims=True)
        * observed.sum(axis=1, keepdims=True)
        / n_rows
    )
    # The square root of a Poisson count has a standard deviation of about 0.5.
    upper_bound = (np.sqrt(observed) + _SIGNIFICANT_DEVIATIONS / 2) ** 2
    return np.log2(np.maximum(expected / upper_bound, 1))
