"""Refresh queries over raw files stored as tables in a data directory."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.errors import DeliveryError, MappingFileError
from wardline.functions.text import array_of, literal_array
from wardline.layout import Layout
from wardline.plans.progress import StagedRefresh
from wardline.schema import ENCOUNTER_COLUMNS
from wardline.silver.lookups import DESCRIPTION_COLUMNS
from wardline.storage import find

log = logging.getLogger(__name__)

_RUNS_SCHEMA = (
    "run_no int, published boolean, n_files bigint, n_unusable_files bigint, missing_columns string, "
    "bronze_rows bigint, silver_rows bigint, readmission_rate_any double"
)
