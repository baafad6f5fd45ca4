"""Training, saving and evaluating a binary classifier."""

import logging
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbell.operators.ordering import Running, with_running_aggregates
from firmbell.sources.scratch import checkpoint
from firmbell.sources.warehouse import Warehouse

# Much coarser than the floating-point noise from partition summation order, so scores are reproducible.
_SCORE_DIGITS = 7

log = logging.getLogger(__name__)


def score_with_saved_model(model_path: str, df: DataFrame, score_col: str) -> DataFrame:
    """Add ``score_col``, the positive-class probability predicted by the model saved at ``model_path``."""
    predictions = PipelineModel.load(model_path).transform(df)
    probability = F.round(
        F.get(vector_to_array(F.col("probability")), 1), _SCORE_DIGITS
    )
    return predictions.withColumn(score_col, probability).select(*df.columns, score_col)


def compute_ranking_metrics(
    predictions: DataFrame, label_col: str, score_col: str
) -> DataFrame:
    """Return one row with the label counts, the mean score and the exact area under the ROC curve (AUC).

    AUC is the probability that a positive row scores higher than a negative one, with ties counting as half. It is
    null unless both classes are present.
    """
    counts_by_score = predictions.groupBy(F.expr("0 AS everything"), score_col).agg(
        F.expr(f"count_if({label_col}) AS positives"),
        F.expr(f"count_if(NOT {label_col}) AS negatives"),
    )
    return with_running_aggregates(
        counts_by_score,
        "everything",
        [score_col],
        {"below": Running("sum", "negatives")},
    ).selectExpr(
        "coalesce(sum(positives), 0) AS positive_rows",
        "coalesce(sum(negatives), 0) AS negative_rows",
        f"sum({score_col} * (positives + negatives)) / sum(positives + negatives) AS mean_score",
        """try_divide(sum(positives * (coalesce(below, 0) + negatives / 2)),
                      double(sum(positives)) * sum(negatives)) AS auc""",
    )


def _has_converged(model: PipelineModel) -> bool:
    """Return whether every logistic regression stage converged before reaching its iteration limit."""
    lr_stages = (
        stage for stage in model.stages if isinstance(stage, LogisticRegressionModel)
    )
    return all(
        stage.summary.totalIterations < stage.getMaxIter() for stage in lr_stages
    )


def train_and_score(
    warehouse: Warehouse,
    name: str,
    pipeline: Pipeline,
    train_df: DataFrame,
    scoring_df: DataFrame,
    label_col: str,
    score_col: str,
) -> DataFrame:
    """Fit on ``train_df``, save the model, score ``scoring_df`` with the saved copy, and publish scores and metrics.

    The ``<name>_quality`` table records the model path, for scoring other rows later, and whether the fit
    ``converged``.
    """
    model_path = warehouse.path("_models", f"{name}-{uuid.uuid4().hex}")
    model = pipeline.fit(train_df)
    if not (converged := _has_converged(model)):
        log.warning("fitting %s stopped at its last iteration without converging", name)
    model.save(model_path)
    predictions = checkpoint(score_with_saved_model(model_path, scoring_df, score_col))
    fit_metadata = {"converged": F.lit(converged), "model_path": F.lit(model_path)}
    metrics = compute_ranking_metrics(predictions, label_col, score_col).withColumns(
        fit_metadata
    )
    warehouse.publish(name, {f"{name}_scores": predictions, f"{name}_quality": metrics})
    return predictions
