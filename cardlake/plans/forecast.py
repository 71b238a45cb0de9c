"""A forecast of each customer's card spend in the coming month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions.text import CENTS, month_key, sum_cents
from cardlake.session import checkpointed

HISTORY_MONTHS = 12
# Forecasts to choose from: the mean of so many months, times a factor. Spend is skewed, so factors below 1 can fit better.
SPANS = (1, 2, 3, 6, 11)
FACTORS = (0.5, 0.6, 0.7, 0.8, 0.9, 1.0, 1.1)


def months_before(month: str, count: int) -> list[str]:
    """The ``count`` months before ``month`` (YYYYMM), latest first."""
    number = int(month[:4]) * 12 + int(month[4:]) - 1
    return [f"{n // 12:04d}{n % 12 + 1:02d}" for n in range(number - 1, number - 1 - count, -1)]


def _mean_of(first: int, span: int, factor: float) -> Column:
    """``factor`` times the mean of ``span`` months, the ``first`` latest ones left out."""
    return sum(F.col(f"back_{i}").cast("double") for i in range(first, first + span)) * F.lit(factor / span)


def customer_spend_forecast(txn: DataFrame, month: str) -> DataFrame:
    """Predicted and actual spend in ``month`` for every customer with an earlier transaction.

    The span of months and the factor are those that would have predicted the
    month before with the least mean absolute error. Nothing from ``month`` on
    enters the forecast.
    """
    def spend(of: str) -> Column:
        value = F.when(month_key("TIMEID") == of, F.col("TRANSACTION_VALUE"))
        return F.coalesce(sum_cents(value), F.lit(0).cast(CENTS))

    past = [spend(m).alias(f"back_{i}") for i, m in enumerate(months_before(month, HISTORY_MONTHS))]
    spends = checkpointed(txn.where(F.col("CUST_SSN").isNotNull()).groupBy("CUST_SSN").agg(
        F.count_if(F.col("TIMEID") < month).alias("known"), spend(month).alias("actual"), *past)
        .where(F.col("known") > 0))
    choices = [(span, factor) for span in SPANS for factor in FACTORS]
    errors = spends.agg(*(F.avg(F.abs(_mean_of(1, *c) - F.col("back_0"))).alias(f"e{i}") for i, c in enumerate(choices))).first()
    best = min(range(len(choices)), key=lambda i: errors[i] or 0.0)
    return spends.select("CUST_SSN", _mean_of(0, *choices[best]).alias("predicted"), "actual")
