"""Surrogate keys: rendering, legacy encoding, MD5 and GUID layout, also from SQL."""

import datetime
import hashlib
import math
import uuid

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeloom.functions import keys as K

# Vectors: rendered text and the key expected for it.
VECTORS = [
    ("", "D98C1DD4-008F-04B2-E980-0998ECF8427E"),
    ("abc", "98500190-D23C-B04F-D696-3F7D28E17F72"),
    ("123", "62B92C20-59AC-5B07-964B-07152D234B70"),
    ("None", "F897DF6A-CF3A-5364-D4A6-A4B1070F3754"),
    ("1None", "8789A3D4-574B-229A-7B4B-7615D9D43E2B"),
    ("True", "46CF27F8-622F-8D84-F37C-5E1E94A4DA74"),
    ("10000000.0", "1F289FCA-E165-6DB4-C511-73987D0E868F"),
    ("2024-01-01 00:00:07.120000", "C19AF190-3952-C424-D6E6-987549750392"),
    ("São Paulo", "5251C27F-D993-959E-B174-5E81D6ABBDF4"),
    ("€10", "1008ED23-DDF1-4FFF-1C14-6D2354E770CB"),
]


def python_key(text: str) -> str:
    """The key computed with Python's codecs, hashlib and uuid, for comparison."""
    try:
        data = text.encode("latin1")
    except UnicodeEncodeError:
        try:
            data = text.encode("windows-1252")
        except UnicodeEncodeError:
            return K.ENCODE_ERROR
    return str(uuid.UUID(bytes_le=hashlib.md5(data).digest())).upper()


def test_vectors(spark):
    df = spark.createDataFrame([(t,) for t, _ in VECTORS], "t string")
    got = {r["t"]: r["k"] for r in df.select("t", K.surrogate_key_from_text(F.col("t")).alias("k")).collect()}
    assert got == dict(VECTORS)
    for text, key in VECTORS:
        assert python_key(text) == key


def test_text_in_neither_charset_is_marked(spark):
    df = spark.createDataFrame([("日本",), ("€\u0080",)], "t string")
    keys = [r["k"] for r in df.select(K.surrogate_key_from_text(F.col("t")).alias("k")).collect()]
    assert all(k.startswith("Error: ") for k in keys)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(min_codepoint=0, max_codepoint=0x2200), max_size=12),
                min_size=1, max_size=20))
def test_matches_python_codecs(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r["t"], r["k"]) for r in df.select("t", K.surrogate_key_from_text(F.col("t")).alias("k")).collect()]
    for text, key in got:
        assert key == python_key(text), repr(text)


def test_rendering_follows_python_str(spark):
    rows = [(1, "a", True, 1e7, datetime.date(2024, 1, 2), datetime.datetime(2024, 1, 1, 0, 0, 7, 120000)),
            (2, None, False, -0.0, None, datetime.datetime(2024, 1, 1)),
            (3, "x", None, float("nan"), datetime.date(1999, 12, 31), None),
            (4, "y", True, 0.1 + 0.2, None, None),
            (5, "z", True, None, None, None),
            (6, "w", False, float("inf"), None, None)]
    schema = "i bigint, s string, b boolean, d double, dt date, ts timestamp_ntz"
    df = spark.createDataFrame(rows, schema)
    got = {r["i"]: r["text"] for r in df.select(
        "i", K.concat_values(K.rendered_columns(df, ["i", "s", "b", "d", "dt", "ts"])).alias("text")).collect()}
    for row in rows:
        expected = "".join("nan" if isinstance(v, float) and math.isnan(v) else str(v) for v in row)
        assert got[row[0]] == expected


def test_sql_function_equals_dataframe_key(spark):
    df = spark.createDataFrame([("0123", "São", datetime.date(2000, 1, 2)), ("9", None, None),
                                ("€", "x", None), ("日", "y", None)], "cpf string, nome string, nascimento date")
    K.register_key_function(spark, "funcao_cria_pk")
    df.createOrReplaceTempView("people_for_key_test")
    sql = [r["k"] for r in spark.sql(
        "SELECT funcao_cria_pk(cpf, nome, nascimento) AS k FROM people_for_key_test ORDER BY cpf").collect()]
    frame = [r["k"] for r in df.select(K.surrogate_key(df, ["cpf", "nome", "nascimento"]).alias("k"))
             .orderBy(F.col("cpf")).collect()]
    assert sql == frame
    one = spark.sql("SELECT funcao_cria_pk('a', 'bc') AS k, funcao_cria_pk('abc') AS j").first()
    assert one["k"] == one["j"] == "98500190-D23C-B04F-D696-3F7D28E17F72"


def test_sql_function_gives_the_same_key_for_every_type(spark):
    rows = spark.sql("""
        SELECT * FROM VALUES
          ('a', 1, 10L, 1.50BD, true, 1e7D, DATE'2024-01-02', TIMESTAMP'2024-01-02 03:04:05.120000'),
          ('\u20ac', -1, NULL, 0.00BD, false, double('nan'), NULL, TIMESTAMP'2024-01-02 00:00:00'),
          ('\u4e2d', NULL, 0L, NULL, NULL, 0.1D, DATE'0999-01-02', TIMESTAMP_NTZ'2024-07-02 12:00:00'),
          (NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL) AS t(a, b, c, d, e, f, g, h)""")
    K.register_key_function(spark, "funcao_cria_pk")
    many = (rows.columns * 3)[:20]
    for names in [[c] for c in rows.columns] + [rows.columns, many]:
        both = rows.select(K.surrogate_key(rows, names).alias("native"),
                           F.expr(f"funcao_cria_pk({', '.join(names)})").alias("in_sql")).collect()
        assert [r["native"] for r in both] == [r["in_sql"] for r in both], names
