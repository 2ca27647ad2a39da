"""Raking (iterative proportional fitting) to calibrate record weights to known marginal totals."""

from collections.abc import Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_raking_weights(
    cells: DataFrame, count_col: str, margins: Mapping[str, str], iterations: int
) -> DataFrame:
    """Compute the per-record ``weight`` for each cell of a contingency table.

    ``cells`` has one row per combination of margin labels, with its record count. ``margins`` maps each label
    column to the column holding its target total. Each iteration scales the weights to each margin in turn;
    labels whose weights sum to zero are left unchanged.

    Records in the same cell always share a weight, so fitting runs on the table rather than the individual records.
    The table must fit in one task, which holds when the margins come from dimensions.
    """
    label_cols = list(margins)

    # Nested so that it is pickled by value and executors do not need this package installed.
    def fit_weights(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(label_cols).assign(weight=1.0)
        for _ in range(iterations):
            for label_col, target_col in margins.items():
                weighted_total = (
                    (pdf["weight"] * pdf[count_col])
                    .groupby(pdf[label_col])
                    .transform("sum")
                )
                pdf["weight"] *= (pdf[target_col] / weighted_total).where(
                    weighted_total != 0, 1.0
                )
        return pdf[[*label_cols, "weight"]]

    return cells.groupBy().applyInPandas(
        fit_weights, cells.select(*label_cols, F.lit(1.0).alias("weight")).schema
    )
