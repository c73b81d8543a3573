"""Evaluate model accuracy on held-out data."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

logger = logging.getLogger(__name__)


def report_accuracy(
    df: DataFrame, prediction_column: str, label_column: str
) -> float | None:
    """Log and return the accuracy on rows with a non-null label, or None if there are none."""
    row_count, accuracy = df.agg(
        F.count(label_column),
        F.avg((F.col(prediction_column) == F.col(label_column)).cast("int")),
    ).first()
    logger.info(
        "Held-out accuracy of %s: %s on %d rows", prediction_column, accuracy, row_count
    )
    return accuracy
