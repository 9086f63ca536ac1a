"""Pseudonyms keep the format, link equal values and can be undone with the key.

All personal data and secrets in this file are made up for the tests.
"""

import datetime
import re

from pyspark.sql import functions as F

from lakeloom.llm import pii

KEY = "test key"


def changed(spark, *texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [row.text for row in pii.pseudonymise(rows, KEY).orderBy("doc_id").collect()]


def luhn(number):
    digits = [int(sign) for sign in re.sub(r"\D", "", number)][::-1]
    return sum(digits[0::2] + [sum(divmod(2 * digit, 10)) for digit in digits[1::2]]) % 10 == 0


def test_values_keep_their_format_and_stay_linked(spark):
    before = ["Card 4111 1111 1111 1111, or 4111111111111111.", "call +1 (968) 555-9369 now", "(968) 555-9369",
              "mail bosbt.42@mail8.example.com!", "born 2001-02-28 or 28/02/2001", "from 70.123.182.155", "id 123-45-6789",
              'token = "0641917ea4e9feb9cda8"']
    after = changed(spark, *before)
    assert all(one != other for one, other in zip(before, after))
    spaced, plain = re.findall(r"\d{4} \d{4} \d{4} \d{4}|\d{16}", after[0])
    assert luhn(plain) and spaced.replace(" ", "") == plain
    assert re.fullmatch(r"call \+1 \(\d{3}\) \d{3}-\d{4} now", after[1]) and after[2] in after[1]
    assert re.fullmatch(r"mail [a-z]{5}\.\d\d@mail8\.example\.com!", after[3])
    first, second = re.findall(r"[\d/-]{10}", after[4])
    assert datetime.date.fromisoformat(first) == datetime.datetime.strptime(second, "%d/%m/%Y").date()
    assert all(int(part) < 256 for part in after[5].split()[1].split("."))
    assert re.fullmatch(r"id (?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", after[6])
    assert re.fullmatch(r'token = "[0-9a-z]{20}"', after[7])
    assert changed(spark, *before) == after


def test_cards_beside_other_digits(spark):
    card = "4111 1111 1111 1111"
    around = ["{} 12/27", "{} 123", "{} 12/27 123", "12/27 {}", "0127 {}", "7 {}", "{} 2nd", "Ann,{},x", "1001,{},12/27"]
    plain = changed(spark, card)[0]
    assert plain != card and luhn(plain)
    assert changed(spark, *(form.format(card) for form in around)) == [form.format(plain) for form in around]
    joined = [form.format(card.replace(" ", "")) for form in around]
    assert changed(spark, *joined) == [form.format(plain.replace(" ", "")) for form in around]
    other = ["3782 822463 10005 1234", "6011 1111 1111 1117 123", "4111-1111-1111-1111 5500 0000 0000 0004"]
    after = changed(spark, *other)
    assert luhn(after[0][:17]) and after[0][:17] != other[0][:17] and after[0][17:] == " 1234"
    assert luhn(after[1][:19]) and after[1][:19] != other[1][:19] and after[1][19:] == " 123"
    assert luhn(after[2][:19]) and luhn(after[2][20:]) and after[2][20:] != other[2][20:]


def test_a_day_has_one_pseudonym_in_every_form(spark):
    after = changed(spark, "2001-02-28T10:00", "2001-02-28", "13/25/1985")
    assert after[0] == after[1] + "T10:00" and after[1] != "2001-02-28" and after[2] == "13/25/1985"
    days = [datetime.date(1985, 1, 1) + datetime.timedelta(place) for place in range(365)]
    plain = [datetime.date.fromisoformat(text) for text in changed(spark, *(f"{day:%Y-%m-%d}" for day in days))]
    assert len(set(plain)) == len(days) and sum(one == other for one, other in zip(plain, days)) < 5
    for form in ("%d/%m/%Y", "%d.%m.%Y"):
        assert changed(spark, *(day.strftime(form) for day in days)) == [day.strftime(form) for day in plain]
    late = [(day, other) for day, other in zip(days, plain) if day.day > 12]
    assert changed(spark, *(f"{day:%m/%d/%Y}" for day, _ in late)) == [f"{other:%m/%d/%Y}" for _, other in late]


def test_endless_domain(spark):
    text = "a@b" + ".c" * 300_000
    after = changed(spark, text)[0]
    assert after != text and after[1:] == text[1:]


def test_other_text_stays(spark):
    texts = [None, "", "Licensed under CC BY-NC 4.0.", "4111 1111 1111 1112", "2001-02-30", "999.1.1.1", "1 2 3 4",
             "ünï 漢字 😀", "a" * 200_000, "@ @x x@", "000-12-3456"]
    assert changed(spark, *texts) == texts


def test_neighbouring_values_and_long_texts(spark):
    text = "x@y.org, x@y.org;" + " filler" * 50_000 + " x@y.org"
    after = changed(spark, text)[0]
    assert len(after) == len(text) and len(set(re.findall(r"\w@y\.org", after))) == 1


def test_permutations_are_one_to_one_and_reversible(spark):
    key = F.lit(KEY)
    numbers = spark.range(17 * 30).withColumn("to", pii.permute_number(F.col("id"), (17, 30), key))
    rows = numbers.withColumn("back", pii.permute_number(F.col("to"), (17, 30), key, forward=False)).collect()
    assert {row["to"] for row in rows} == set(range(510)) and all(row.back == row.id for row in rows)
    signs = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("text")).withColumn(
        "to", pii.permute_signs(F.col("text"), key))
    rows = signs.withColumn("back", pii.permute_signs(F.col("to"), key, forward=False)).collect()
    assert len({row["to"] for row in rows}) == 1000 and all(row.back == row.text for row in rows)


def test_all_columns_and_rows_are_kept_without_python(spark):
    rows = spark.createDataFrame([(1, "x@y.org", "a"), (1, "x@y.org", "a")], "doc_id long, text string, x string")
    after = pii.pseudonymise(rows, KEY)
    assert after.columns == rows.columns and after.count() == 2
    assert "Python" not in after._jdf.queryExecution().toString()
    assert pii.pseudonymise(rows.limit(0), KEY).count() == 0
