"""Shared training utilities: date-based splits, persisted random forests and metric reporting."""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftboard.functions.times import start_of_day, utc_date
from driftboard.operators.timeline import collect_distinct_dates
from driftboard.sources import parquet, schemas

logger = logging.getLogger(__name__)

METRICS_SCHEMA = schemas.build_struct(metric=schemas.STRING, value=schemas.DOUBLE)

# Lower than any real feature value, so a tree split can isolate missing values.
_MISSING_SENTINEL = -1e12


def split_by_date(
    examples: DataFrame, timestamp_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split into training and test sets, holding out the latest third of the UTC dates.

    A random split would leak trains from the same incident into both sets and inflate metrics.
    """
    dates = collect_distinct_dates(examples, utc_date(timestamp_col))
    if not dates:
        return examples, examples
    is_holdout = F.col(timestamp_col) >= start_of_day(dates[-math.ceil(len(dates) / 3)])
    return examples.filter(~is_holdout), examples.filter(is_holdout)


@dataclass(frozen=True)
class RandomForest:
    """A random forest regressor over ``features``. With a 0/1 target it estimates a probability."""

    features: tuple[str, ...]
    depth: int
    min_leaf: int
    trees: int = 30
    seed: int = 7

    def train(self, examples: DataFrame, target: Column, model_dir: str) -> bool:
        """Fit and save the model. Return whether there was any training data."""
        if examples.isEmpty():
            return False
        regressor = RandomForestRegressor(
            numTrees=self.trees,
            maxDepth=self.depth,
            minInstancesPerNode=self.min_leaf,
            featureSubsetStrategy="0.5",
            seed=self.seed,
        )
        train_df = examples.select(self._vector(), target.cast("double").alias("label"))
        regressor.fit(train_df).write().overwrite().save(f"{model_dir}/forest")
        return True

    def score(self, examples: DataFrame, model_dir: str) -> DataFrame:
        """Load the saved model and add a ``prediction`` column."""
        model = RandomForestRegressionModel.load(f"{model_dir}/forest")
        return model.transform(examples.select("*", self._vector())).drop("features")

    def train_and_score(
        self, train_df: DataFrame, test_df: DataFrame, target: Column, model_dir: str
    ) -> DataFrame:
        """Train the model and add ``prediction`` to ``test_df``, or 0 if ``train_df`` is empty."""
        if self.train(train_df, target, model_dir):
            return self.score(test_df, model_dir)
        return test_df.withColumn("prediction", F.lit(0.0))

    def _vector(self) -> Column:
        values = [
            F.coalesce(F.col(name).cast("double"), F.lit(_MISSING_SENTINEL))
            for name in self.features
        ]
        return array_to_vector(F.array(*values)).alias("features")


def report_metrics(
    spark: SparkSession, model_dir: str, metrics: Mapping[str, float | None]
) -> None:
    """Log test metrics and save them alongside the model."""
    logger.info("test quality of %s: %s", model_dir, dict(metrics))
    rows = [
        (name, None if value is None else float(value))
        for name, value in metrics.items()
    ]
    parquet.replace_table(
        parquet.create_small_df(spark, rows, METRICS_SCHEMA), f"{model_dir}/quality"
    )


def report_risk_metrics(scored_df: DataFrame, label_col: str, model_dir: str) -> None:
    """Report example counts and the ROC AUC of ``risk`` against the boolean ``label_col``."""
    n_examples, n_positive = scored_df.agg(F.count("*"), F.count_if(label_col)).first()
    auc = None
    if 0 < n_positive < n_examples:
        scores_and_labels = scored_df.select(
            "risk", F.col(label_col).cast("double").alias("label")
        )
        auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(
            scores_and_labels
        )
    metrics = {
        "n_examples": n_examples,
        "n_positive": n_positive,
        "area_under_roc": auc,
    }
    report_metrics(scored_df.sparkSession, model_dir, metrics)
