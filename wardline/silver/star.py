"""Silver as a star schema: an encounter fact table with demographic, diagnosis and admission dimensions.

Each dimension's surrogate key is a hash of its attributes, so the fact table derives its foreign keys without
a join and keys are stable across loads. Every load checks for hash collisions.
"""

from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, xxhash64

from wardline.functions.text import pack_record
from wardline.operators.joins import join_lookup
from wardline.session import run_concurrently
from wardline.silver.lookups import DESCRIPTION_COLUMNS
from wardline.sources.sinks import write_parquet

DIMENSIONS = {
    "demographic": ("age", "gender_clean", "race_clean"),
    "diagnosis": ("diag_1_clean", "diag_1_group"),
    "admission": DESCRIPTION_COLUMNS,
}
FACT_ID_COLUMNS = ("encounter_id", "patient_nbr")
MEASURES = (
    "time_in_hospital",
    "num_active_diabetes_meds",
    "readmitted_any_flag",
    "readmitted_30d_flag",
)


class StarSchema(NamedTuple):
    facts: DataFrame
    dimensions: dict[str, DataFrame]

    def joined(self) -> DataFrame:
        """Return the fact table denormalized with each dimension's key and attributes."""
        table, dimension_columns = self.facts, []
        for name, dimension in self.dimensions.items():
            table = join_lookup(table, dimension, [f"{name}_key"], "inner")
            dimension_columns += dimension.columns
        return table.select(*FACT_ID_COLUMNS, *dimension_columns, *MEASURES)


def write_star_schema(silver: DataFrame, output_dir: str) -> StarSchema:
    """Overwrite ``fact_encounters`` and the three ``dim_`` tables in ``output_dir`` and return the written tables."""

    def load_dimension(name: str) -> tuple[Column, DataFrame]:
        members = silver.select(*DIMENSIONS[name]).distinct()
        for seed in count():
            key = dimension_key(DIMENSIONS[name], seed).alias(f"{name}_key")
            dimension = write_parquet(
                members.select(key, "*"), f"{output_dir}/dim_{name}"
            )
            if dimension.groupBy(f"{name}_key").count().filter("count > 1").isEmpty():
                return key, dimension

    keys, dimensions = zip(
        *run_concurrently(silver.sparkSession, load_dimension, DIMENSIONS)
    )
    facts = write_parquet(
        silver.select(*FACT_ID_COLUMNS, *keys, *MEASURES),
        f"{output_dir}/fact_encounters",
    )
    return StarSchema(facts, dict(zip(DIMENSIONS, dimensions)))


def dimension_key(attributes: tuple[str, ...], seed: int) -> Column:
    """Hash the attributes into a surrogate key. The seed is incremented only after a hash collision."""
    return xxhash64(lit(seed), pack_record(attributes))
