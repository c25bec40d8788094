"""Training and scoring for the readmission risk and length-of-stay models.

Both are ridge-penalised linear models on case-mix features. Categorical features use smoothed target encoding, so
rare or unseen categories shrink to the global mean. Categories are hashed into buckets first, which bounds the
model size regardless of how dirty the values are.
"""

import json
from abc import ABC, abstractmethod

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, pmod, sqrt, when, zeroifnull

from wardline.functions import clinical
from wardline.functions.numbers import parse_count_columns
from wardline.models.features import build_case_mix_features, clamp, is_held_out
from wardline.operators.reshape import melt
from wardline.quality.rules import MAX_STAY, MIN_STAY
from wardline.schema import COUNT_COLUMNS
from wardline.sources.sinks import write_json_report, write_parquet
from wardline.storage import materialize, scratch_scope

_LABEL_BUCKETS = 1_024
# Smoothing strength: at this row count, a category's mean has the same weight as the global mean.
_LABEL_PRIOR_ROWS = 200
_L2_PENALTY = 1e-3


class Predictor(ABC):
    """Base class for predictors that persist their ``model``, ``scores`` and ``metrics`` under ``folder``."""

    target: str
    estimate: str
    target_range: tuple[int, int]
    unknown_beforehand: tuple[str, ...] = ()

    def __init__(self, folder: str):
        self.folder = folder

    def train(self, bronze: DataFrame) -> DataFrame:
        """Fit on the training split, save the model and its holdout metrics, and score every row."""
        with scratch_scope():
            inputs = materialize(self._inputs(bronze), "model-inputs")
            model = self._fit(
                inputs.filter(~col("held_out")).dropna(subset=self.target)
            )
            model.write().overwrite().save(f"{self.folder}/model")
            scores = write_parquet(self._scores(inputs), f"{self.folder}/scores")
        metrics = self._metrics(scores.filter("held_out").dropna(subset=self.target))
        write_json_report(metrics, f"{self.folder}/metrics")
        return scores

    def score(self, bronze: DataFrame) -> DataFrame:
        """Score new data with the saved model."""
        return self._scores(self._inputs(bronze))

    @abstractmethod
    def _observed(self) -> Column:
        """Return the observed target, or null where it is not valid for training."""

    @abstractmethod
    def _learner(self) -> Estimator:
        """Return the estimator, which reads the ``features`` column."""

    @abstractmethod
    def _estimated(self) -> Column:
        """Return the prediction, derived from the fitted model's output columns."""

    @abstractmethod
    def _metrics(self, held_out: DataFrame) -> DataFrame:
        """Return a single row of evaluation metrics for the holdout set."""

    def _inputs(self, bronze: DataFrame) -> DataFrame:
        """Select the ids, target, holdout flag, numeric features with missing indicators, and hashed categoricals."""
        numeric, categorical = build_case_mix_features(self.unknown_beforehand)
        inputs = {self.target: self._observed(), "held_out": is_held_out()}
        for name, value in numeric.items():
            inputs |= {
                f"number_{name}": zeroifnull(value),
                f"number_{name}_missing": value.isNull().cast("int"),
            }
        for name, value in categorical.items():
            inputs[f"label_{name}"] = pmod(F.hash(value), lit(_LABEL_BUCKETS))
        return parse_count_columns(bronze, COUNT_COLUMNS).select(
            "encounter_id",
            "patient_nbr",
            *(value.alias(name) for name, value in inputs.items()),
        )

    def _fit(self, training: DataFrame) -> PipelineModel:
        categorical_columns = [
            name for name in training.columns if name.startswith("label_")
        ]
        numeric_columns = [
            name for name in training.columns if name.startswith("number_")
        ]
        if training.isEmpty():
            # With no training data, fit on the bounds of the target range so that the model predicts its midpoint.
            target_bounds = training.sparkSession.createDataFrame(
                [(bound,) for bound in self.target_range], [self.target]
            )
            training = training.unionByName(
                target_bounds, allowMissingColumns=True
            ).fillna(0)
        assembler = VectorAssembler(
            inputCols=numeric_columns
            + [f"mean_by_{name}" for name in categorical_columns],
            outputCol="features",
        )
        return Pipeline(
            stages=[
                self._label_means(training, categorical_columns),
                assembler,
                self._learner(),
            ]
        ).fit(training)

    def _label_means(
        self, training: DataFrame, categorical_columns: list[str]
    ) -> SQLTransformer:
        """Build a smoothed target encoding stage. Spark's ``TargetEncoder`` would do a linear search per row."""
        buckets = melt(training, categorical_columns, self.target).groupBy(
            "position", "value"
        )
        n_rows, sums = np.zeros((2, len(categorical_columns), _LABEL_BUCKETS))
        for position, bucket, n, total in buckets.agg(
            count("*"), F.sum(self.target)
        ).collect():
            n_rows[position, bucket], sums[position, bucket] = n, total
        means = (sums + _LABEL_PRIOR_ROWS * sums.sum() / n_rows.sum()) / (
            n_rows + _LABEL_PRIOR_ROWS
        )
        lookups = (
            f"from_json('{json.dumps(bucket_means.round(6).tolist())}', 'array<double>')[{name}] AS mean_by_{name}"
            for name, bucket_means in zip(categorical_columns, means)
        )
        return SQLTransformer(statement=f"SELECT *, {', '.join(lookups)} FROM __THIS__")

    def _scores(self, inputs: DataFrame) -> DataFrame:
        model = PipelineModel.load(f"{self.folder}/model")
        prediction = self._estimated().alias(self.estimate)
        return model.transform(inputs).select(
            "encounter_id", "patient_nbr", self.target, "held_out", prediction
        )


class ReadmissionRiskPredictor(Predictor):
    """Logistic regression model for the probability of readmission within 30 days."""

    target = "readmitted_30d_flag"
    estimate = "risk"
    target_range = (0, 1)

    def _observed(self) -> Column:
        return clinical.readmitted_30d_flag()

    def _learner(self) -> Estimator:
        return LogisticRegression(
            labelCol=self.target, family="binomial", regParam=_L2_PENALTY, tol=1e-4
        )

    def _estimated(self) -> Column:
        return vector_to_array(col("probability"))[1]

    def _metrics(self, held_out: DataFrame) -> DataFrame:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol=self.estimate, labelCol=self.target, numBins=0
        )
        has_both_classes = held_out.select(self.target).distinct().count() == 2
        return held_out.agg(
            count("*").alias("held_out_rows"),
            lit(evaluator.evaluate(held_out) if has_both_classes else None)
            .cast("double")
            .alias("area_under_roc"),
            avg(self.estimate).alias("mean_risk"),
            avg(self.target).alias("readmission_rate"),
        )


class LengthOfStayPredictor(Predictor):
    """Linear regression model for the expected length of stay in days, given the case mix."""

    target = "los_days"
    estimate = "expected_days"
    target_range = (MIN_STAY, MAX_STAY)
    unknown_beforehand = ("time_in_hospital",)

    def _observed(self) -> Column:
        days = col("time_in_hospital")
        return when(days.between(*self.target_range), days)

    def _learner(self) -> Estimator:
        return LinearRegression(
            labelCol=self.target, regParam=_L2_PENALTY, solver="normal"
        )

    def _estimated(self) -> Column:
        return clamp(col("prediction"), *self.target_range)

    def _metrics(self, held_out: DataFrame) -> DataFrame:
        error = col(self.estimate) - col(self.target)
        return held_out.agg(
            count("*").alias("held_out_rows"),
            sqrt(avg(error * error)).alias("root_mean_squared_error"),
            avg(F.abs(error)).alias("mean_absolute_error"),
        )
