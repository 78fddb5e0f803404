"""Joins of rows with what was derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame


def attach_predictions(df: DataFrame, predictions: DataFrame, key: str = "row_id") -> DataFrame:
    """One-to-one inner join of rows with their predictions on the row key.
    Both sides are as large as the test set, so this is a shuffled equi-join."""
    return df.join(predictions, key, "inner")
