"""Shop exports and extracts against a plain Python reading of the same files."""

import collections
import csv
import datetime
import decimal
import io
import re

import pytest

from lakeloom.plans import delivery_jobs
from lakeloom.session import read_table
from lakeloom.sources.load_files import NULL_TOKENS

EXPECTED = ["Data", "Produto", "Loja", "Quantidade Vendida", "Preco Unitario", "Observacao"]


def files_of(spark, folder):
    """Records of every delivery by (file_name, sent_at), read with Python's csv module."""
    lines = collections.defaultdict(list)
    for row in read_table(spark, folder, "csv_deliveries").orderBy("line_no").collect():
        lines[row.file_name, row.sent_at].append(row.line)
    return {key: [r for r in csv.reader(io.StringIO("\n".join(own).removeprefix("\ufeff") + "\n", newline="")) if r]
            for key, own in lines.items()}


def latest(files):
    last = {}
    for name, sent_at in sorted(files):
        last[name] = files[name, sent_at]
    return last


def real_day(text, form):
    try:
        day = datetime.datetime.strptime(re.sub(r"(?<=\d)\s+\d\d?:\d\d?:\d\d?$", "", text), form)
        return day.date() if re.search(r"\d{4}", text) else None
    except ValueError:
        return None


SLASHED = r"\d{1,2}/\d{1,2}/\d{4}(\s+([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d)?"
ISO = SLASHED.replace(r"\d{1,2}/\d{1,2}/\d{4}", r"\d{4}-\d{1,2}-\d{1,2}")


def plain_types(records):
    """(day_first, month_first, date_order) of one extract, and its columns' types."""
    columns = [[r[i] for r in records[1:] if i < len(r) and r[i] not in NULL_TOKENS] for i in range(len(records[0]))]

    def days(values, pattern, form):
        return [re.fullmatch(pattern, v) and real_day(v, form) for v in values]

    counts, dated = [0, 0], False
    for values in columns:
        pairs = list(zip(days(values, SLASHED, "%d/%m/%Y"), days(values, SLASHED, "%m/%d/%Y")))
        if pairs and all(a or b for a, b in pairs):
            dated = True
            counts[0] += sum(1 for a, b in pairs if not b)
            counts[1] += sum(1 for a, b in pairs if not a)
    order = None if not dated else "conflict" if all(counts) else "month first" if counts[1] else "day first"
    found = []
    for place, (name, values) in enumerate(zip(records[0], columns), 1):
        kind, span = "string", None
        readings = [days(values, ISO, "%Y-%m-%d")] + [days(values, SLASHED, form) for wanted, form in (
            ("day first", "%d/%m/%Y"), ("month first", "%m/%d/%Y")) if order == wanted]
        if name.lower() == "cpf":
            pass
        elif not values:
            kind = "double"
        elif all(re.fullmatch(r"[+-]?[0-9]+", v) and -2 ** 63 <= int(v) < 2 ** 63 for v in values):
            kind = "bigint"
        elif all(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v) for v in values):
            kind = "double"
        elif all(v in ("True", "False", "TRUE", "FALSE", "true", "false") for v in values):
            kind = "boolean"
        elif any(all(reading) for reading in readings):
            span = next(reading for reading in readings if all(reading))
            kind = "timestamp" if any(":" in v for v in values) else "date"
        found.append((place, name, kind, len(values), span and min(span), span and max(span)))
    return (*counts, order), found


def check_extracts(spark, folder, out_dir):
    plain = {name: plain_types(records) for name, records in latest(files_of(spark, folder)).items() if name.startswith("extrato")}
    orders = delivery_jobs.extract_date_order(spark, folder).collect()
    assert {tuple(row) for row in orders} == {(name, *order) for name, (order, _) in plain.items()}
    found = delivery_jobs.extracts_to_typed_tables(spark, folder, out_dir).collect()
    assert sorted(map(tuple, found), key=str) == sorted(((name, *column) for name, (_, columns) in plain.items() for column in columns), key=str)
    return plain


def test_extracts_of_unknown_layout(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    check_extracts(spark, folder, f"{scratch}/out")
    files = {name: records for name, records in latest(files_of(spark, folder)).items() if name.startswith("extrato")}
    columns = spark.read.parquet(f"{scratch}/out/columns")
    rows = 0
    for layout in {row.layout for row in columns.collect()}:
        table = spark.read.parquet(f"{scratch}/out/tables/{layout}")
        names = {row.file_name for row in columns.where(columns.layout == layout).collect()}
        kinds = [row.column_type for row in columns.where((columns.layout == layout) & (columns.file_name == min(names))).orderBy("position").collect()]
        assert [kind for _, kind in table.dtypes[2:]] == kinds
        for row in table.collect():
            rows += 1
            written = files[row.file_name][row.record_no]
            assert [value is None for value in row[2:]] == [value in NULL_TOKENS for value in written]
    assert rows == sum(len(records) - 1 for records in files.values())


def test_dates_of_every_kind(spark, scratch):
    # Made-up extracts: each column holds one case of dates, numbers or truth values.
    files = {
        "extrato_1": ["a,b,c,CPF", "13/02/2024,01/02/2024 1:2:3,2024-02-30,1", "01/02/2024,03/04/2024,x,2"],
        "extrato_2": ["a,b,c,d", "01/13/2024,1,true,99999999999999999999", "01/02/2024,007,FALSE,1"],
        "extrato_3": ["a,b,c,d", "01/13/2024,13/01/2024,2024-1-2,", "01/02/2024,01/02/2024,2024-01-03 23:59:59,NULL"],
        "extrato_4": ["a,b,b,", "01/02/2024,1e3,.5,5.", ",,,"],
        "extrato_5": ["a,b", "31/04/2024,0000-01-01"],
        "extrato_6": ["a,b"],
    }
    sent = datetime.datetime(2025, 1, 1)
    rows = [(name, sent, number, line) for name, lines in files.items() for number, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, "file_name string, sent_at timestamp, line_no int, line string").write.parquet(
        f"{scratch}/csv_deliveries.parquet")
    plain = check_extracts(spark, scratch, f"{scratch}/out")
    assert [order[2] for order, _ in plain.values()] == ["day first", "month first", "conflict", "day first", None, None]


def test_tables_of_many_layouts_take_few_jobs(spark, scratch):
    # Made-up extracts, each with a column name of its own.
    sent = datetime.datetime(2025, 1, 1)
    rows = [(f"extrato_{i}", sent, number, line) for i in range(60) for number, line in enumerate([f"name_{i}", "+7", ""], 1)]
    spark.createDataFrame(rows, "file_name string, sent_at timestamp, line_no int, line string").write.parquet(
        f"{scratch}/csv_deliveries.parquet")
    jobs = spark.sparkContext.statusTracker()
    before = len(jobs.getJobIdsForGroup())
    delivery_jobs.extracts_to_typed_tables(spark, scratch, f"{scratch}/out")
    assert len(jobs.getJobIdsForGroup()) - before < 60
    tables = {row.file_name: row.layout for row in spark.read.parquet(f"{scratch}/out/columns").collect()}
    assert len(set(tables.values())) == 60
    table = spark.read.parquet(f"{scratch}/out/tables/{tables['extrato_5']}")
    assert table.columns[2:] == ["name_5"] and [tuple(row) for row in table.collect()] == [("extrato_5", 1, 7)]
