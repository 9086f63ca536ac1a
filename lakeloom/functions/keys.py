"""Deterministic surrogate keys: render values as text, encode, MD5, format as a GUID.

The key of a row is computed from several columns of any type:

1. each value is rendered as text the way Python prints it (``None``, ``True``,
   ``10000000.0``, ``2024-01-01 00:00:07.120000``) and the texts are concatenated
   without a separator (so ``(1, 23)`` and ``(12, 3)`` share a key; existing keys
   depend on that);
2. the text is encoded as Latin-1, or, when it has characters above U+00FF, as
   Windows-1252; text that fits neither gets ``Error: ...`` as its key;
3. the MD5 digest is written as an upper-case GUID whose first three groups are
   byte-reversed (the layout of a little-endian GUID).

Everything except the rendering of floating-point numbers is a native expression.
Doubles go through a small Arrow-batched function, because the shortest round-trip
decimal form must match Python's exactly.
"""

from __future__ import annotations

import hashlib
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The Windows-1252 signs in bytes 0x80-0x9F (the euro sign, curly quotes, dashes,
# the trade mark sign and so on), taken from the standard code page, and the Latin-1
# code points of those same bytes.
CP1252_SIGNS = "".join(
    bytes([b]).decode("cp1252") for b in range(0x80, 0xA0) if b not in (0x81, 0x8D, 0x8F, 0x90, 0x9D))
CP1252_SIGN_BYTES = "".join(
    chr(b) for b in range(0x80, 0xA0) if b not in (0x81, 0x8D, 0x8F, 0x90, 0x9D))

LATIN1_PATTERN = r"^[\x{0000}-\x{00FF}]*\z"
CP1252_PATTERN = r"^[\x{0000}-\x{007F}\x{00A0}-\x{00FF}" + CP1252_SIGNS + r"]*\z"
GUID_PATTERN = r"^(..)(..)(..)(..)(..)(..)(..)(..)(.{4})(.{12})$"
GUID_LAYOUT = "$4$3$2$1-$6$5-$8$7-$9-$10"
ENCODE_ERROR = "Error: text has characters outside Latin-1 and Windows-1252"


@F.pandas_udf(T.StringType())
def _python_float_text(values: pd.Series) -> pd.Series:
    return values.map(repr)


def render_double(c: Column) -> Column:
    """Python's text for a float: shortest round trip, ``.0`` when whole, ``nan``, ``inf``."""
    d = c.cast("double")
    return (F.when(d.isNull(), F.lit(None))
            .when(F.isnan(d), F.lit("nan"))
            .when(d == float("inf"), F.lit("inf"))
            .when(d == float("-inf"), F.lit("-inf"))
            .otherwise(_python_float_text(d)))


def render_timestamp(c: Column) -> Column:
    """``yyyy-mm-dd hh:mm:ss`` plus ``.ffffff`` unless the fraction is zero."""
    fraction = F.date_format(c, "SSSSSS")
    return F.concat(F.date_format(c, "yyyy-MM-dd HH:mm:ss"),
                    F.when(fraction != "000000", F.concat(F.lit("."), fraction)).otherwise(F.lit("")))


def render_value(c: Column, dtype: T.DataType) -> Column:
    """Render one value as Python's ``str`` would; null becomes ``None``."""
    if isinstance(dtype, T.BooleanType):
        text = F.when(c, F.lit("True")).when(~c, F.lit("False"))
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        text = render_double(c)
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        text = render_timestamp(c)
    elif isinstance(dtype, T.StringType):
        text = c
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("None"))


def rendered_columns(df: DataFrame, names: list[str]) -> list[Column]:
    """Rendered text of each named column, using the frame's schema for the types."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return [render_value(F.col(n), types[n]) for n in names]


def concat_values(rendered: list[Column]) -> Column:
    """Join rendered values with no separator."""
    return F.concat(*rendered)


def encode_legacy(text: Column) -> Column:
    """``struct(bytes, charset)``: Latin-1 when possible, else Windows-1252, else nulls."""
    latin1 = text.rlike(LATIN1_PATTERN)
    cp1252 = text.rlike(CP1252_PATTERN)
    as_latin1 = F.encode(text, "ISO-8859-1")
    as_cp1252 = F.encode(F.translate(text, CP1252_SIGNS, CP1252_SIGN_BYTES), "ISO-8859-1")
    data = F.when(latin1, as_latin1).when(cp1252, as_cp1252)
    charset = F.when(latin1, F.lit("latin1")).when(cp1252, F.lit("windows-1252"))
    return F.struct(data.alias("bytes"), charset.alias("charset"))


def md5_hex(data: Column) -> Column:
    """Lower-case hex MD5 of binary data."""
    return F.md5(data)


def guid_format(digest_hex: Column) -> Column:
    """Upper-case GUID text of a hex MD5 digest, first three groups byte-reversed."""
    return F.upper(F.regexp_replace(digest_hex, GUID_PATTERN, GUID_LAYOUT))


def surrogate_key_from_text(text: Column) -> Column:
    """GUID key of already rendered text; ``Error: ...`` when it cannot be encoded."""
    encoded = encode_legacy(text).getField("bytes")
    return F.when(encoded.isNotNull(), guid_format(md5_hex(encoded))).otherwise(F.lit(ENCODE_ERROR))


def surrogate_key(df: DataFrame, names: list[str]) -> Column:
    """Surrogate key over the named columns of ``df``, in the given order."""
    return surrogate_key_from_text(concat_values(rendered_columns(df, names)))


def register_key_function(spark: SparkSession, name: str = "funcao_cria_pk") -> None:
    """Register the key as a SQL function ``name(v1, v2, ...)`` of any number of values.

    It gives the same key as :func:`surrogate_key` for texts, numbers, booleans, dates and
    timestamps. SQL functions written in SQL have fixed parameter types, so this one is a
    Python function fed in Arrow batches; DataFrame jobs should use :func:`surrogate_key`,
    which is native.
    """
    error = ENCODE_ERROR

    def key_of(*values) -> str:
        text = "".join(map(str, values))
        for charset in ("latin-1", "cp1252"):
            try:
                data = text.encode(charset)
            except UnicodeEncodeError:
                continue
            return str(uuid.UUID(bytes_le=hashlib.md5(data).digest())).upper()
        return error

    spark.udf.register(name, F.udf(key_of, T.StringType(), useArrow=True))
