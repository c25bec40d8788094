"""De-identified export for external analysts that omits source ids and suppresses rare demographic combinations."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count_distinct, sha2, unhex, when

from wardline.errors import UsageError
from wardline.functions import clinical
from wardline.functions.numbers import parse_count
from wardline.operators.joins import join_lookup
from wardline.storage import materialize

QUASI_IDENTIFIERS = ("age", "gender_clean", "race_clean")


def deidentify(bronze: DataFrame, secret: str, min_patients: int = 10) -> DataFrame:
    """Return one row per encounter with a tokenized patient number and a subset of the silver measures.

    Applies small-cell suppression: if fewer than ``min_patients`` patients share an age, gender and race,
    all three are set to null and the row is flagged as ``suppressed``.
    """
    encounters = bronze.select(
        "patient_nbr",
        "age",
        clinical.gender_code().alias("gender_clean"),
        clinical.race_label().alias("race_clean"),
        clinical.diagnosis_group("diag_1").alias("diag_1_group"),
        parse_count("time_in_hospital").alias("time_in_hospital"),
        clinical.active_drug_count().alias("num_active_diabetes_meds"),
        clinical.readmitted_30d_flag().alias("readmitted_30d_flag"),
    )
    suppression_flags = encounters.groupBy(*QUASI_IDENTIFIERS).agg(
        (count_distinct("patient_nbr") < min_patients).alias("suppressed")
    )
    return join_lookup(
        encounters, materialize(suppression_flags, "cells"), QUASI_IDENTIFIERS, "inner"
    ).select(
        hmac_sha256(bronze.sparkSession, col("patient_nbr"), secret).alias(
            "patient_token"
        ),
        *(
            when(~col("suppressed"), col(name)).alias(name)
            for name in QUASI_IDENTIFIERS
        ),
        "suppressed",
        "diag_1_group",
        "time_in_hospital",
        "num_active_diabetes_meds",
        "readmitted_30d_flag",
    )


def hmac_sha256(spark: SparkSession, text: Column, secret: str) -> Column:
    """Return the hex-encoded HMAC-SHA-256 (RFC 2104) of ``text``, or null for null input.

    The key is passed through a scalar subquery, because a literal would leak into query plans and event logs.
    """
    if not secret:
        raise UsageError("Patient tokens need a secret")
    key, block_size = secret.encode(), hashlib.sha256().block_size
    key = (hashlib.sha256(key).digest() if len(key) > block_size else key).ljust(
        block_size, b"\0"
    )

    def hash_with_key(pad: int, message: Column) -> Column:
        padded_key = spark.createDataFrame(
            pa.table({"key": [bytes(byte ^ pad for byte in key)]})
        )
        return sha2(concat(padded_key.scalar(), message), 256)

    return hash_with_key(0x5C, unhex(hash_with_key(0x36, text.cast("binary"))))
