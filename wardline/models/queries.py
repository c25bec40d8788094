"""Modelling jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wardline.layout import Layout
from wardline.models.communities import code_communities
from wardline.models.odds_ratios import compute_odds_ratios
from wardline.models.predictors import LengthOfStayPredictor, ReadmissionRiskPredictor
from wardline.models.segments import segment_patients
from wardline.models.unusual import compute_anomaly_scores
from wardline.sources.tables import read_bronze


def readmission_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-day readmission odds ratios for prior visits, stay characteristics and insulin changes."""
    return compute_odds_ratios(read_bronze(spark, data_dir))


def readmission_risk_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a 30-day readmission model with its holdout metrics, and return each encounter's risk."""
    model = ReadmissionRiskPredictor(
        Layout.at(spark, output_dir).path("models/readmission_risk")
    )
    return model.train(read_bronze(spark, data_dir))


def stay_length_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a length-of-stay model with its holdout metrics, and return each encounter's prediction."""
    model = LengthOfStayPredictor(
        Layout.at(spark, output_dir).path("models/expected_stay")
    )
    return model.train(read_bronze(spark, data_dir))


def patient_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster patients into five segments by hospital utilisation, and save each segment's centroid and size."""
    model_dir = Layout.at(spark, output_dir).path("models/patient_segments")
    return segment_patients(read_bronze(spark, data_dir), model_dir)


def comorbidity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each diagnosis code to a community of frequently co-occurring codes."""
    return code_communities(read_bronze(spark, data_dir))


def unusual_encounter_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score for each encounter that passes the data quality rules."""
    return compute_anomaly_scores(read_bronze(spark, data_dir))
