"""Fit a model on hashed features, save it and reload it for scoring."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, lit, log1p

from orderloom.operators.conform import add_missing_columns
from orderloom.sinks.runs import JobRun

_log = logging.getLogger(__name__)

# Hashing needs no vocabulary, so model size is fixed and unseen or null values need no handling.
NUM_HASH_FEATURES = 2**14


def fit_and_save(
    estimator: Estimator, train_df: DataFrame, feature_cols: Sequence[str], run: JobRun
) -> PipelineModel:
    """Fit a model, save it to the run directory and return the reloaded copy.

    ``train_df`` needs a ``label`` column. String features are categorical; numeric ones are used as is.
    """
    if train_df.isEmpty():
        _log.warning("%s has no orders to learn from and will predict zero", run.job)
        placeholder_df = train_df.sparkSession.range(1).select(lit(0.0).alias("label"))
        train_df = add_missing_columns(placeholder_df, train_df.schema)
    hasher = FeatureHasher(
        inputCols=[*feature_cols], outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    path = (run.folder / "model").path
    Pipeline(stages=[hasher, estimator]).fit(train_df).save(path)
    return PipelineModel.load(path)


def clipped_log1p(amount: Column | str) -> Column:
    """Return ``ln(1 + amount)``, treating null and negative amounts as zero."""
    return log1p(greatest(amount, lit(0)).cast("double"))
