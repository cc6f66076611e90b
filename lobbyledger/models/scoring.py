"""Evaluation metrics for predictions on held-out data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accuracy(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> dict[str, float | None]:
    """Return the number of labelled rows and the accuracy of their predictions."""
    is_correct = (F.col(label_col) == F.col(prediction_col)).cast("int")
    metrics = predictions.agg(
        F.count(label_col).alias("held_out"), F.avg(is_correct).alias("accuracy")
    )
    return metrics.first().asDict()


def compute_forecast_errors(forecasts: DataFrame) -> dict[str, float | None]:
    """Return backtest mean relative errors for the forecast and a first-half doubling baseline."""
    actual = F.col("actual_usd")
    estimates = {
        "forecast": F.col("forecast_usd"),
        "doubling": F.col("first_half_usd") * 2,
    }
    errors = [
        F.avg(F.abs(estimate - actual) / actual).cast("double").alias(f"{name}_error")
        for name, estimate in estimates.items()
    ]
    return forecasts.agg(F.count(actual).alias("held_out"), *errors).first().asDict()
