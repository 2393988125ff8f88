"""Convert manual reviews to labels, with a time-based holdout for model evaluation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tilltrace.functions.days import day_start


def labels_from_reviews(
    reviews: DataFrame,
    key_cols: Sequence[str],
    verdict_col: str,
    hold_out_from: date | None,
) -> DataFrame:
    """Return the latest verdict, `label` and `held_out` for each key with a non-null verdict.

    `label` is the latest verdict before the UTC day `hold_out_from` and the only one to train on.
    Keys without a label are marked `held_out`. Timestamp ties are broken by the highest review ID.
    """
    review = struct("reviewed_at", "review_id", verdict_col)
    is_training = (
        col("reviewed_at") < day_start(hold_out_from) if hold_out_from else lit(True)
    )
    return (
        reviews.filter(col(verdict_col).isNotNull())
        .groupBy(*key_cols)
        .agg(
            F.max(review)[verdict_col].alias(verdict_col),
            F.max(when(is_training, review))[verdict_col].alias("label"),
        )
        .withColumn("held_out", col("label").isNull())
    )
