"""Text at the edges: line ends, very long fields and bodies that only begin as JSON."""

from pyspark.sql import functions as F

from lakeloom.functions import dates, keys
from lakeloom.sources.sales_files import parse_fields


def values(spark, texts, *functions):
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    return [tuple(row)[1:] for row in rows.select("id", *(function(F.col("text")) for function in functions)).orderBy("id").collect()]


def test_very_long_quoted_field(spark):
    long = "a,b" * 40_000
    assert values(spark, [f'1,"{long}""x",2', '"","a""b",', 'a,"b",c'], parse_fields) == [
        (["1", long + '"x', "2"],), (["", 'a"b', ""],), (["a", "b", "c"],)]


def test_a_final_line_break_is_no_part_of_a_date(spark):
    assert values(spark, ["2024-03-05\n", "05/03/2024\n", "2024-03-05"], lambda c: dates.parse_date_multi(c).isNotNull(),
                  lambda c: dates.coerce_timestamp(c).isNotNull()) == [(False, False), (False, False), (True, True)]


def test_text_ending_in_a_line_separator_has_no_key(spark):
    assert values(spark, ["abc\u2028"], keys.surrogate_key_from_text) == [(keys.ENCODE_ERROR,)]
