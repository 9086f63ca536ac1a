"""Row cleaning that applies to any table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalize_nulls(df: DataFrame) -> DataFrame:
    """Turn NaN into a real null in every floating-point column; nothing else changes.

    Spark treats NaN as a value (it equals itself, sorts last and poisons sums),
    while a missing measurement should be null. Infinities are kept.
    """
    out = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        out.append(c.alias(field.name))
    return df.select(*out)
