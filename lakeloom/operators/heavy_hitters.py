"""Best sellers of any period from small summaries that can be added up.

A summary holds the exact totals of the ``size`` largest items of one part of the data, such as
one file's month; every item that it leaves out is smaller than each of them. Added over many
parts, an item's total is too low by at most the parts' grand total divided by ``size`` + 1,
so parts can be summarised once and combined into any period later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUMMARY_SIZE = 1000  # items kept per part: totals are off by less than 0.1 % of a period's total


def summarise(rows: DataFrame, part: list[str], item: str, amount: str, size: int = SUMMARY_SIZE) -> DataFrame:
    """The ``size`` items with the largest summed ``amount`` of each part, with their exact sums.

    Amounts must be above zero.
    """
    sums = rows.groupBy(*part, item).agg(F.sum(amount).alias(amount))
    largest = Window.partitionBy(*part).orderBy(F.desc(amount), item)
    return sums.withColumn("_place", F.row_number().over(largest)).where(F.col("_place") <= size).drop("_place")


def best_of_periods(summaries: DataFrame, month: str, item: str, amount: str, count: int = 10) -> DataFrame:
    """The ``count`` largest items of every month, quarter and year, and of all of them together.

    ``month`` is the first day of a summary's month. Ties go to the smaller item.
    """
    day = F.col(month)
    periods = F.array(F.date_format(day, "yyyy-MM"), F.concat(F.date_format(day, "yyyy"), F.lit("-Q"), F.quarter(day)),
                      F.date_format(day, "yyyy"), F.lit("all"))
    sums = summaries.select(F.explode(periods).alias("period"), item, amount).groupBy("period", item).agg(
        F.sum(amount).alias(amount))
    largest = Window.partitionBy("period").orderBy(F.desc(amount), item)
    return sums.withColumn("position", F.row_number().over(largest)).where(F.col("position") <= count).select(
        "period", "position", item, amount)
