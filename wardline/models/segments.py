"""Patient segmentation by hospital utilisation and treatment intensity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count

from wardline.functions.numbers import parse_count_columns
from wardline.operators.clustering import k_means
from wardline.sources.sinks import write_parquet
from wardline.storage import materialize, scratch_scope

SEGMENT_COUNT_COLUMNS = (
    "time_in_hospital",
    "num_medications",
    "num_lab_procedures",
    "number_inpatient",
    "number_emergency",
)
FEATURES = tuple(f"mean_{name}" for name in SEGMENT_COUNT_COLUMNS)


def build_patient_profiles(bronze: DataFrame) -> DataFrame:
    """Average the five count columns per patient, dropping patients with any null average."""
    means = (
        avg(name).alias(feature)
        for name, feature in zip(SEGMENT_COUNT_COLUMNS, FEATURES)
    )
    return (
        parse_count_columns(bronze.dropna(subset="patient_nbr"), SEGMENT_COUNT_COLUMNS)
        .groupBy("patient_nbr")
        .agg(*means)
        .dropna()
    )


def segment_patients(
    bronze: DataFrame, output_dir: str, n_segments: int = 5
) -> DataFrame:
    """Cluster patients, writing their profiles and segments to ``patients`` and the centroids to ``centres``."""
    with scratch_scope():
        profiles = materialize(build_patient_profiles(bronze), "profiles")
        segmented = profiles.withColumn(
            "segment", k_means(profiles, FEATURES, n_segments)
        )
        patients = write_parquet(segmented, f"{output_dir}/patients")
    centroids = patients.groupBy("segment").agg(
        count("*").alias("n_patients"),
        *(avg(feature).alias(feature) for feature in FEATURES),
    )
    write_parquet(centroids, f"{output_dir}/centres")
    return patients
