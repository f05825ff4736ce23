"""Logistic regression on numeric and categorical features, with models persisted in the warehouse."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import create_local_dataframe
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

# Feature hashing avoids collecting a vocabulary and needs no special handling for unseen categories.
_NUM_HASHED_FEATURES = 1 << 14

# Precision of the Gaussian prior on each weight (L2 penalty). It shrinks rare categories and weakens with more data.
_PRIOR_PRECISION = 10.0

_MODEL_METADATA_SCHEMA = "training_rows bigint, base_rate double, numbers array<string>, categories array<string>, folder string"


def fit_classifier(
    warehouse: Warehouse,
    name: str,
    train_df: DataFrame,
    label_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> None:
    """Train a classifier on the boolean ``label_col`` and publish it as ``model_<name>``.

    The table holds one row of model metadata, including the path to the saved weights. Unless the training data
    contains both classes, fitting is skipped and the model predicts the base rate.
    """
    # Aggregate duplicate rows into weighted examples so that each training iteration scans far fewer rows.
    weighted_df = materialize(
        train_df.groupBy(label_col, *numeric_cols, *categorical_cols).agg(
            F.count("*").alias("weight")
        ),
        "examples",
    )
    weight = F.col("weight")
    row_count, positive_count = weighted_df.agg(
        F.zeroifnull(F.sum(weight)),
        F.zeroifnull(F.sum(F.when(F.col(label_col), weight))),
    ).first()
    model_dir = None
    if 0 < positive_count < row_count:
        examples = _with_features(
            weighted_df, numeric_cols, categorical_cols
        ).withColumn("label", F.col(label_col).cast("double"))
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=_PRIOR_PRECISION / row_count,
            standardization=False,
            maxIter=40,
            tol=1e-5,
        )
        model_dir = f"_models/{name}-{uuid.uuid4().hex}"
        estimator.fit(examples).save(f"{warehouse.root}/{model_dir}")
    metadata = {
        "training_rows": row_count,
        "base_rate": positive_count / max(row_count, 1),
        "numbers": list(numeric_cols),
        "categories": list(categorical_cols),
        "folder": model_dir,
    }
    warehouse.replace(
        f"model_{name}",
        create_local_dataframe(warehouse.spark, [metadata], _MODEL_METADATA_SCHEMA),
    )


def apply_classifier(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Add the stored model's ``probability`` to every row, including those with null or unseen feature values."""
    metadata = warehouse.read(f"model_{name}").first()
    if metadata.folder is None:
        return df.withColumn("probability", F.lit(metadata.base_rate))
    model = LogisticRegressionModel.load(f"{warehouse.root}/{metadata.folder}")
    predictions = model.transform(
        _with_features(df, metadata.numbers, metadata.categories)
    )
    return predictions.select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias("probability")
    )


def _with_features(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    # FeatureHasher skips nulls, so add indicator columns to distinguish a missing value from 0.
    missing_indicators = {
        f"{name}_is_missing": F.when(F.isnull(name), 1.0) for name in numeric_cols
    }
    hasher = FeatureHasher(
        inputCols=[*numeric_cols, *missing_indicators, *categorical_cols],
        categoricalCols=list(categorical_cols),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    return hasher.transform(df.withColumns(missing_indicators))
