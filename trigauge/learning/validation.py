"""K-fold cross-fitting grouped by graph, so no graph is scored by a model that was trained on it."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.ml import Estimator, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod

from trigauge.functions.draws import keyed_hash
from trigauge.plans.concurrency import run_concurrently
from trigauge.plans.scratch import materialize

FOLDS = 4


def fit(estimator: Estimator, examples: DataFrame, default: float) -> Transformer:
    """Fit on rows with a non-null ``label``. If there are none, the model predicts ``default``."""
    labelled = examples.dropna(subset="label")
    if labelled.isEmpty():
        return SQLTransformer(
            statement=f"SELECT *, {default!r}D AS prediction FROM __THIS__"
        )
    return estimator.copy().fit(labelled)


def cross_fit(
    estimator: Estimator,
    examples: DataFrame,
    default: float,
    seed: int,
    num_folds: int = FOLDS,
) -> tuple[Transformer, DataFrame]:
    """Return a model fitted on all ``examples``, and each example with its out-of-fold ``prediction``.

    Folds are assigned by ``graph_id``. Examples with a null label are scored but not trained on.
    """
    fold = pmod(keyed_hash(seed, "fold", "graph_id"), lit(num_folds))
    examples = materialize(examples.withColumn("fold", fold))
    train_filters = [
        lit(True),
        *(col("fold") != fold_id for fold_id in range(num_folds)),
    ]
    fit_tasks = (
        partial(fit, estimator, examples.filter(condition), default)
        for condition in train_filters
    )
    final_model, *fold_models = run_concurrently(examples.sparkSession, fit_tasks)
    predictions = (
        model.transform(examples.filter(col("fold") == fold_id)).select(
            *examples.columns, "prediction"
        )
        for fold_id, model in enumerate(fold_models)
    )
    held_out = reduce(DataFrame.unionByName, predictions)
    return final_model, held_out.drop("features", "label", "weight", "fold")
