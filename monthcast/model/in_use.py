"""Which saved model is in use: scoring asks here for the folder to load.

Each promotion is a commit of its own under ``<models>/in_use``, and the latest complete one counts. A
run that fails before or while it promotes a model therefore leaves the earlier one in use.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass
from datetime import date

from pyspark.sql import SparkSession

from monthcast.operators.panel_store import commit_numbers

SCHEMA = "path string, train_rows bigint, last_train_period date"


@dataclass(frozen=True)
class SavedModel:
    """A saved forecaster's folder, and what it learned from."""

    path: str
    train_rows: int
    last_train_period: date


def model_in_use(spark: SparkSession, models: str) -> SavedModel | None:
    """The model promoted last, or None before the first promotion."""
    complete, _, _ = commit_numbers(spark, f"{models}/in_use")
    if not complete:
        return None
    return SavedModel(*spark.read.schema(SCHEMA).json(f"{models}/in_use/commit={complete[-1]}").first())


def promote(spark: SparkSession, models: str, model: SavedModel) -> None:
    """Put ``model`` in use."""
    _, highest, _ = commit_numbers(spark, f"{models}/in_use")
    spark.createDataFrame([astuple(model)], SCHEMA).coalesce(1).write.json(f"{models}/in_use/commit={highest + 1}")
