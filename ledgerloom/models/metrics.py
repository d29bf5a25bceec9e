"""Exact evaluation metrics for forecasts and binary classifiers. Scores are never binned or sampled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    log,
    sqrt,
    struct,
    var_pop,
    when,
    zeroifnull,
)

from ledgerloom.functions.numeric import ColumnOrName, as_double, ratio, sum_or_zero
from ledgerloom.operators.ordering import with_running_totals
from ledgerloom.operators.rows import stack

DECISION_THRESHOLD = 0.5

# Clip probabilities to this minimum so that log loss stays finite for confidently wrong predictions.
_MIN_PROBABILITY = 1e-15


def forecast_errors(actual: ColumnOrName, predicted: ColumnOrName) -> list[Column]:
    """Return aggregate expressions for `n_days`, `mae`, `rmse`, `r2`, `wape` and `mape_pct`, null where undefined.

    WAPE is total absolute error over total absolute actuals. MAPE skips zero actuals. R-squared can be negative.
    """
    actual = as_double(actual)
    error = actual - as_double(predicted)
    variance = when(F.min(actual) < F.max(actual), var_pop(actual))
    return [
        count(error).alias("n_days"),
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
        (1 - ratio(avg(error * error), variance)).alias("r2"),
        ratio(F.sum(F.abs(error)), F.sum(F.abs(actual))).alias("wape"),
        (100 * avg(F.abs(ratio(error, actual)))).alias("mape_pct"),
    ]


def compare_forecasts(
    df: DataFrame,
    actual_col: str,
    prediction_cols: dict[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute `forecast_errors` per `model` and group. `prediction_cols` maps model names to column names."""
    stacked_predictions = stack(
        {"model": model, "_predicted": as_double(column)}
        for model, column in prediction_cols.items()
    )
    return (
        df.select(*by, actual_col, stacked_predictions)
        .groupBy(*by, "model")
        .agg(*forecast_errors(actual_col, "_predicted"))
    )


def f1_score(
    n_true_positive: Column, n_predicted_positive: Column, n_positive: Column
) -> Column:
    """Compute the F1 score from counts. Returns 0 if there are no predicted or actual positives."""
    return zeroifnull(ratio(2 * n_true_positive, n_predicted_positive + n_positive))


def _counts_by_threshold(
    scored_df: DataFrame, score_col: str, label_col: str
) -> DataFrame:
    """Count rows and positives per distinct score (`threshold`), with cumulative counts at or above that score."""
    counts_df = scored_df.groupBy(as_double(score_col).alias("threshold")).agg(
        count("*").alias("n_rows"), count_if(col(label_col) == 1).alias("n_positive")
    )
    sum_exprs = {"point_no": lit(1), "n_flagged": "n_rows", "n_true": "n_positive"}
    return with_running_totals(counts_df, [desc("threshold")], sum_exprs)


def classification_metrics(
    scored_df: DataFrame, score_col: str, label_col: str
) -> DataFrame:
    """Return one row with precision, recall and F1 for scores above 0.5, average precision, ROC AUC and log loss."""
    threshold = col("threshold")
    positives = col("n_positive")
    negatives = col("n_rows") - positives
    is_predicted_positive = threshold > DECISION_THRESHOLD
    n_true_positive = sum_or_zero(when(is_predicted_positive, positives))
    n_predicted_positive = sum_or_zero(when(is_predicted_positive, col("n_rows")))
    higher_ranked_positives = col("n_true") - positives / 2

    def negative_log_likelihood(probability: Column) -> Column:
        return -log(greatest(probability, lit(_MIN_PROBABILITY)))

    loss = positives * negative_log_likelihood(
        threshold
    ) + negatives * negative_log_likelihood(1 - threshold)
    return _counts_by_threshold(scored_df, score_col, label_col).agg(
        sum_or_zero("n_rows").alias("n_rows"),
        sum_or_zero(positives).alias("n_positive"),
        zeroifnull(ratio(n_true_positive, n_predicted_positive)).alias(
            "precision_at_half"
        ),
        zeroifnull(ratio(n_true_positive, F.sum(positives))).alias("recall_at_half"),
        f1_score(n_true_positive, n_predicted_positive, sum_or_zero(positives)).alias(
            "f1_at_half"
        ),
        ratio(F.sum(positives * ratio("n_true", "n_flagged")), F.sum(positives)).alias(
            "average_precision"
        ),
        ratio(
            F.sum(negatives * higher_ranked_positives),
            as_double(F.sum(positives)) * F.sum(negatives),
        ).alias("roc_auc"),
        ratio(F.sum(loss), F.sum("n_rows")).alias("log_loss"),
    )


def precision_recall_curve(
    scored_df: DataFrame, score_col: str, label_col: str, smoothing: float = 0.0
) -> DataFrame:
    """Return one point per distinct score, descending. `is_best` marks the highest F1; ties go to the lowest threshold.

    With `smoothing`, F1 is 2PR / (P + R + smoothing).
    """
    counts_df = _counts_by_threshold(scored_df, score_col, label_col)
    total_positives = lit(counts_df.agg(sum_or_zero("n_positive")).first()[0])
    precision = ratio("n_true", "n_flagged")
    recall = zeroifnull(ratio("n_true", total_positives))
    if smoothing:
        f1 = 2 * precision * recall / (precision + recall + smoothing)
    else:
        f1 = f1_score(col("n_true"), col("n_flagged"), total_positives)
    curve_df = counts_df.select(
        "point_no",
        "threshold",
        "n_flagged",
        "n_true",
        precision.alias("precision_value"),
        recall.alias("recall_value"),
        f1.alias("f1"),
    )
    best_point_no = curve_df.agg(F.max(struct("f1", "point_no"))["point_no"]).scalar()
    return curve_df.withColumn("is_best", col("point_no") == best_point_no)
