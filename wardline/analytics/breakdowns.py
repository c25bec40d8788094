"""Length-of-stay and readmission metrics by admission context and demographics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from wardline.analytics import measures
from wardline.functions import clinical
from wardline.functions.numbers import total
from wardline.functions.text import recode
from wardline.operators.reshape import union_all
from wardline.schema import LOOKUP_ID_COLUMNS
from wardline.silver.lookups import Lookups, join_all_descriptions

CUBE_DIMENSIONS = ("age", "insulin", "gender_clean", "race_clean")


def by_admission_context(bronze: DataFrame, lookups: Lookups) -> DataFrame:
    """Compute metrics by the descriptions of admission type, admission source and discharge disposition.

    Encounters are pre-aggregated by id to reduce the input to the lookup joins. As in silver, an id that is
    duplicated in a lookup is counted once per matching row.
    """
    group_columns = (
        "admission_type_desc",
        "admission_source_desc",
        "discharge_disposition_desc",
    )
    enriched = join_all_descriptions(
        measures.aggregate_encounters(bronze, *LOOKUP_ID_COLUMNS), lookups
    )
    totals = enriched.groupBy(*group_columns).agg(
        *measures.sums(*measures.AGGREGATE_COLUMNS)
    )
    return totals.select(*group_columns, "n_encounters", *measures.summary_metrics())


def cube(bronze: DataFrame) -> DataFrame:
    """Compute metrics and exact distinct patient counts for all 16 grouping sets of age, insulin, gender and race.

    ``grouped_by`` identifies each row's grouping set, which distinguishes subtotal nulls from missing values.
    The rates exclude unknown outcomes, consistent with the silver flags.
    """
    encounters = bronze.withColumns(
        {"gender_clean": clinical.gender_code(), "race_clean": clinical.race_label()}
    )
    base_totals = encounters.groupBy(*CUBE_DIMENSIONS).agg(
        *measures.encounter_aggregates(encounters),
        count(clinical.known_outcome()).alias("n_known_outcome"),
    )
    partials = [
        _expand_grouping_sets(
            base_totals.withColumn("grouping", lit(0)), CUBE_DIMENSIONS
        ),
        _count_cube_patients(encounters),
    ]
    totals = (
        union_all(partials)
        .groupBy("grouping", *CUBE_DIMENSIONS)
        .agg(
            *measures.sums(*measures.AGGREGATE_COLUMNS, "n_known_outcome"),
            total("n_patients").alias("n_unique_patients"),
        )
    )
    grouping_label = concat_ws(
        "|", *(when(_is_grouped_by(name), name) for name in CUBE_DIMENSIONS)
    )
    n_unknown_outcome = col("n_encounters") - col("n_known_outcome")
    return totals.select(
        when(col("grouping") == 0, "all").otherwise(grouping_label).alias("grouped_by"),
        *CUBE_DIMENSIONS,
        "n_encounters",
        "n_unique_patients",
        measures.mean_length_of_stay(),
        "n_known_outcome",
        try_divide(col("n_readmitted") - n_unknown_outcome, "n_known_outcome").alias(
            "any_flag_rate"
        ),
        try_divide("n_readmitted_30d", "n_known_outcome").alias("flag_30d_rate"),
    )


def _count_cube_patients(encounters: DataFrame) -> DataFrame:
    """Return partial distinct patient counts that can be summed within each row of the cube.

    A plain distinct count would shuffle every patient once for each of the 16 grouping sets. Gender and race
    have only 24 combinations, so each patient's combinations fit in a bitmask. Patients are then shuffled only
    for the four grouping sets of age and insulin; the rest are derived once per distinct mask.
    """
    genders = [None, *clinical.GENDERS.values()]
    races = [None, *clinical.RACES.values()]

    def encode_label(name: str, labels: list[str | None]) -> Column:
        return zeroifnull(
            recode(name, {label: i for i, label in enumerate(labels) if label})
        )

    bit_index = (
        encode_label("gender_clean", genders) * len(races)
        + encode_label("race_clean", races)
    ).cast("int")
    encoded = encounters.dropna(subset="patient_nbr").withColumns(
        {"bit": bit_index, "grouping": lit(0)}
    )
    mask_counts = (
        _expand_grouping_sets(encoded, ["age", "insulin"])
        .groupBy("grouping", "age", "insulin", "patient_nbr")
        .agg(bit_or(expr("shiftleft(1, bit)")).alias("mask"))
        .groupBy("grouping", "age", "insulin", "mask")
        .agg(count("*").alias("n_patients"))
    )
    combinations = (
        mask_counts.select(
            "*", posexplode(lit(genders)).alias("gender_no", "gender_clean")
        )
        .select("*", posexplode(lit(races)).alias("race_no", "race_clean"))
        .filter(bit_get("mask", col("gender_no") * len(races) + col("race_no")) == 1)
        .drop("gender_no", "race_no")
    )
    return _expand_grouping_sets(
        combinations, ["gender_clean", "race_clean"]
    ).distinct()


def _expand_grouping_sets(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Emit each row once per subset of ``dimensions``, setting a ``grouping`` bit for each included dimension."""
    subset_masks = [0]
    for name in dimensions:
        subset_masks += [
            mask + (1 << CUBE_DIMENSIONS.index(name)) for mask in subset_masks
        ]
    exploded = df.withColumn("kept", explode(lit(subset_masks)))
    with_grouping = exploded.withColumn("grouping", col("grouping") + col("kept")).drop(
        "kept"
    )
    return with_grouping.withColumns(
        {name: when(_is_grouped_by(name), col(name)) for name in dimensions}
    )


def _is_grouped_by(dimension: str) -> Column:
    return col("grouping").bitwiseAND(1 << CUBE_DIMENSIONS.index(dimension)) != 0
