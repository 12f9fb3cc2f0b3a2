"""Scoring rows with a model the caller supplies.

The model runs in Python workers over Arrow batches (an iterator ``pandas_udf``): it is built once per task
from a factory, then called on whole batches of feature rows, never row by row. Only the features pass through
Python, so other columns keep their exact values.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

Predict = Callable[[pd.DataFrame], "pd.Series"]


def score_batches(df: DataFrame, features: Sequence[str], model_factory: Callable[[], Predict],
                  score_col: str = "score") -> DataFrame:
    """Add ``score_col`` (double) to every row of ``df``: ``model_factory()`` gives a function from a
    pandas frame of ``features`` to one score per row."""

    @F.pandas_udf(DoubleType())
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        predict = model_factory()
        for batch in batches:
            yield pd.Series(predict(batch), index=batch.index, dtype="float64")

    return df.withColumn(score_col, score(F.struct(*features)))


class OverheatShareModel:
    """A transparent default maintenance model: the share of a week's days spent overheating,
    raised by speeding days, capped at 1. Callers pass their own trained model instead."""

    def __call__(self, features: pd.DataFrame) -> pd.Series:
        hot = features["days_overheating"].astype("float64")
        fast = features["days_over_speed_limit"].astype("float64")
        return ((hot + 0.5 * fast) / 7.0).clip(upper=1.0)
