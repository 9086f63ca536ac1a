"""Column types of files of unknown layout, found from all of their values.

Every value is classified once, and the classes of a file's columns are added up in a single
aggregation over all files. The summaries are small and can be merged, so a file may be spread
over any number of tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.dates import CLOCK, DMY_PATTERN, YMD_PATTERN, date_part

WHOLE = r"^[+-]?\d+\z"
DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
TRUTH_VALUES = ["True", "False", "TRUE", "FALSE", "true", "false"]
WITH_CLOCK = r"^\S+\s+" + CLOCK + r"\z"

DAY_FIRST, MONTH_FIRST, CONFLICT = "day first", "month first", "conflict"


def column_summaries(cells: DataFrame, keys: list[str]) -> DataFrame:
    """What the values of each column are: one row per ``keys`` and ``position``.

    ``cells`` has ``keys``, ``position`` and ``value``; null values don't count. For each kind
    there is the number of values that fit it, and for each date order the first and last day.
    """
    value = F.col("value")
    ymd = date_part(value, "yyyy-M-d", YMD_PATTERN)
    dmy, mdy = date_part(value, "d/M/yyyy", DMY_PATTERN), date_part(value, "M/d/yyyy", DMY_PATTERN)
    marked = cells.where(value.isNotNull()).select(
        *keys, "position", value.rlike(WHOLE) & value.try_cast("bigint").isNotNull(), value.rlike(DECIMAL),
        value.isin(*TRUTH_VALUES), value.rlike(WITH_CLOCK), ymd, dmy, mdy).toDF(
        *keys, "position", "is_whole", "is_number", "is_truth", "has_clock", "ymd", "dmy", "mdy")

    def count(condition: Column) -> Column:
        return F.count(F.when(condition, 1))

    days = [part for order in ("ymd", "dmy", "mdy") for part in (
        F.count(order).alias(order), F.min(order).alias(f"{order}_first"), F.max(order).alias(f"{order}_last"))]
    return marked.groupBy(*keys, "position").agg(
        F.count("*").alias("filled"), count(F.col("is_whole")).alias("whole"), count(F.col("is_number")).alias("number"),
        count(F.col("is_truth")).alias("truth"), count(F.col("has_clock")).alias("clock"), *days,
        count(F.col("dmy").isNotNull() | F.col("mdy").isNotNull()).alias("slashed"),
        count(F.col("dmy").isNotNull() & F.col("mdy").isNull()).alias("only_dmy"),
        count(F.col("mdy").isNotNull() & F.col("dmy").isNull()).alias("only_mdy"))


def date_orders(summaries: DataFrame, keys: list[str]) -> DataFrame:
    """Per file, whether its dates are written day first or month first.

    Only columns that hold nothing but dates with slashes count. ``day_first`` and
    ``month_first`` are the values that allow one reading only; ``date_order`` is null without
    such columns, and ``conflict`` if both readings are needed.
    """
    counts = F.col("slashed") == F.col("filled")
    totals = summaries.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(counts, F.col("only_dmy"))), F.lit(0)).alias("day_first"),
        F.coalesce(F.sum(F.when(counts, F.col("only_mdy"))), F.lit(0)).alias("month_first"),
        F.bool_or(counts).alias("dated"))
    order = F.when(~F.col("dated"), None).when((F.col("day_first") > 0) & (F.col("month_first") > 0), CONFLICT).when(
        F.col("month_first") > 0, MONTH_FIRST).otherwise(DAY_FIRST)
    return totals.select(*keys, "day_first", "month_first", order.alias("date_order"))


def column_types(columns: DataFrame, summaries: DataFrame, keys: list[str], text_columns: list[str]) -> DataFrame:
    """The narrowest type that holds all values of each column, in its file's date order.

    ``columns`` has ``keys``, ``position`` and ``column_name``. Types are tried in the order
    bigint, double, boolean, date, timestamp, string. Columns named in ``text_columns``, in any
    case, stay strings; a column without values is a double.
    """
    orders = date_orders(summaries, keys).select(*keys, "date_order")
    known = columns.join(summaries, [*keys, "position"], "left").join(orders, keys, "left")
    filled, order = F.coalesce("filled", F.lit(0)), F.col("date_order")
    reading = F.when(F.col("ymd") == filled, "ymd").when((F.col("dmy") == filled) & (order == DAY_FIRST), "dmy").when(
        (F.col("mdy") == filled) & (order == MONTH_FIRST), "mdy")
    kind = F.when(F.lower("column_name").isin(*text_columns), "string").when(filled == 0, "double").when(
        F.col("whole") == filled, "bigint").when(F.col("number") == filled, "double").when(
        F.col("truth") == filled, "boolean").when(reading.isNull(), "string").when(
        F.col("clock") == 0, "date").otherwise("timestamp")

    def day(end: str) -> Column:
        chosen = F.coalesce(*(F.when(F.col("reading") == part, F.col(f"{part}_{end}")) for part in ("ymd", "dmy", "mdy")))
        return F.when(F.col("column_type").isin("date", "timestamp"), chosen).alias(f"{end}_day")

    return known.withColumn("reading", reading).withColumn("column_type", kind).select(
        *keys, "position", "column_name", "column_type", filled.alias("filled"), day("first"), day("last"), "date_order")


def typed_text(value: Column, column_type: Column, date_order: Column) -> Column:
    """A text value in the plain form of its column's type, with dates read in their file's order.

    Numbers and truth values are written as Spark writes them, dates as ``yyyy-mm-dd`` and
    timestamps as microseconds since 1970.
    """
    slashed = F.when(date_order == MONTH_FIRST, date_part(value, "M/d/yyyy", DMY_PATTERN)).otherwise(
        date_part(value, "d/M/yyyy", DMY_PATTERN))
    day = F.coalesce(date_part(value, "yyyy-M-d", YMD_PATTERN), slashed)
    clock = F.split(F.regexp_extract(value, r"^\S+\s+(\S+)\z", 1), ":")
    moment = F.try_make_timestamp(F.year(day), F.month(day), F.day(day), *(
        F.coalesce(F.get(clock, i).try_cast("int"), F.lit(0)) for i in range(3)))
    plain = F.when(column_type == "string", value)
    for name in ("bigint", "double", "boolean"):
        plain = plain.when(column_type == name, value.cast(name).cast("string"))
    return plain.when(column_type == "date", day.cast("string")).when(
        column_type == "timestamp", F.unix_micros(moment).cast("string"))
