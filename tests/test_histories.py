"""Order histories, schema changes, reused replies and dollar revenue against plain Python."""

import collections
import datetime
import json
import math
import re

from pyspark.sql import functions as F

from lakeloom.operators.history import HistoryStore
from lakeloom.operators.migration import export_ddl_type
from lakeloom.operators.reply_cache import KEPT_SCHEMA, answer_requests
from lakeloom.operators.schema_changes import alter_statements, schema_changes
from lakeloom.plans import migration_jobs, sales_jobs
from lakeloom.session import read_table

VERSION = "id long, at timestamp, present boolean, value double"


def day(number):
    return datetime.datetime(2025, 1, 1) + datetime.timedelta(days=number)


def plain_periods(rows):
    periods, versions = [], collections.defaultdict(dict)
    for key, at, present, *values in rows:
        versions[key][at] = tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in values) if present else None
    for key, known in versions.items():
        last = None
        for at in sorted(known):
            if known[at] != last:
                if last is not None:
                    periods[-1][-1] = at
                if known[at] is not None:
                    periods.append([key, *known[at], at, None])
                last = known[at]
    return sorted(map(tuple, periods), key=str)


def found_periods(rows):
    return sorted((tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row) for row in rows), key=str)


def test_one_sync_or_many_give_the_same_history(spark, scratch):
    nan = float("nan")
    rows = [(1, day(0), True, 1.0), (1, day(1), True, 1.0), (1, day(2), False, 1.0), (1, day(3), False, None), (1, day(4), True, 1.0),
            (2, day(1), True, nan), (2, day(3), True, nan), (2, day(5), True, None), (3, day(2), False, 5.0), (4, day(6), True, 2.0)]
    for name, cuts in (("one", [9]), ("three", [2, 4, 9]), ("daily", range(9))):
        store, before = HistoryStore(spark, f"{scratch}/{name}", {"value": "double"}), -1
        for cut in cuts:
            new = [row for row in rows if day(before) <= row[1] <= day(cut)]  # the last day is delivered twice
            store.sync(spark.createDataFrame(new + new[:1], VERSION))
            before = cut
        assert found_periods(store.history().collect()) == plain_periods(rows)
        assert sorted(row.id for row in store.current().collect()) == [1, 2, 4]


def test_orders_of_the_sample(spark, data_root):
    def number(text, kind):
        try:
            return kind(text.strip(" "))
        except (ValueError, AttributeError):
            return None

    rows = {(r.id, r._fivetran_synced, not r._fivetran_deleted, number(r.ativo, int), r.nome, number(r.total, float))
            for r in read_table(spark, f"{data_root}/sf0.01", "raw_pedidos_changes").collect()}
    found = migration_jobs.synced_orders_history(spark, f"{data_root}/sf0.01").collect()
    assert found_periods(found) == plain_periods(rows)


def apply_statements(columns, statements):
    """Run ``ALTER`` text on a {name: type} table the way the database would."""
    columns = dict(columns)
    for text in statements:
        if rename := re.fullmatch(r"EXEC sp_rename N'.*\.\[(.*)\]', N'(.*)', 'COLUMN';", text):
            old, new = rename.groups()
            assert new not in columns
            columns[new] = columns.pop(old)
        else:
            action, name, kind = re.fullmatch(r"ALTER TABLE \S+ (DROP COLUMN|ALTER COLUMN|ADD) \[(.*?)\] ?(.*);", text).groups()
            assert (name in columns) == (action != "ADD")
            columns[name] = kind
            if action == "DROP COLUMN":
                del columns[name]
    return columns


def check_statements(history, changes):
    tables = collections.defaultdict(dict)
    for row in history.withColumn("ddl", export_ddl_type(F.col("column_name"), F.col("data_type"))).collect():
        tables[row.table_name, row.taken_on][row.column_name] = row.ddl
    statements = collections.defaultdict(list)
    for row in alter_statements(changes).orderBy("step").collect():
        statements[row.table_name, row.taken_on].append(row.statement)
    checked = 0
    for (name, taken_on), columns in sorted(tables.items()):
        later = sorted(on for other, on in tables if other == name and on > taken_on)
        if later:
            assert apply_statements(columns, statements[name, later[0]]) == tables[name, later[0]]
            checked += 1
    return checked


def test_statements_turn_old_columns_into_new_ones(spark, data_root, scratch):
    history = read_table(spark, f"{data_root}/sf0.01", "lake_column_history")
    assert check_statements(history, migration_jobs.target_schema_changes(spark, f"{data_root}/sf0.01", f"{scratch}/out")) > 10
    rows = [("t", day(0), i, name, kind) for i, (name, kind) in enumerate([("a", "string"), ("b", "double"), ("gone", "int"), ("vlr", "int")])]
    rows += [("t", day(1), i, name, kind) for i, name, kind in [(0, "b", "string"), (1, "a", "double"), (3, "nr", "string"), (4, "gone", "date")]]
    swapped = spark.createDataFrame(rows, "table_name string, taken_on timestamp, column_id long, column_name string, data_type string")
    changes = schema_changes(swapped)
    assert check_statements(swapped, changes) == 1
    assert {(r.column_id, r.change, r.narrows) for r in changes.collect()} == {
        (0, "rename", False), (1, "rename", False), (2, "drop", False), (3, "rename+retype", False), (4, "add", False)}


def test_a_service_is_called_once_per_period(spark, scratch):
    rows = [(i, url, day(i)) for i, url in enumerate(["a", "a", "b", "a", "b", "a", "a", "a", "a"])] + [(20, None, day(1))]
    requests = spark.createDataFrame(rows, "request_id long, url string, requested_at timestamp")

    def call(request):
        with open(f"{scratch}/calls", "a") as out:
            out.write(f"{request.url}{request.request_id} ")
        return {"status": 200 if request.url == "a" else 503, "body": "ok"}

    answers = {row.request_id: row.source_request_id for row in answer_requests(requests, spark.createDataFrame([], KEPT_SCHEMA), call).collect()}
    assert answers == {0: 0, 1: 0, 3: 0, 5: 0, 6: 0, 7: 7, 8: 7, 2: 2, 4: 4}
    assert sorted(open(f"{scratch}/calls").read().split()) == ["a0", "a7", "b2", "b4"]


def test_revenue_at_the_quote_of_the_day(spark, data_root):
    folder = f"{data_root}/sf0.01"
    quotes = {}
    for row in read_table(spark, folder, "quote_log").collect():
        try:
            quote = float(json.loads(row.body)["USDBRL"]["bid"]) if row.status == 200 else 0
        except (ValueError, KeyError, TypeError):
            continue
        if quote > 0:
            on = row.fetched_at.date()
            quotes[on] = max(quotes.get(on, (row.fetched_at, 0)), (row.fetched_at, quote))
    expected = collections.defaultdict(lambda: [0.0, 0])
    for row in sales_jobs._dated_rows(spark, folder).select("store", "sale_date", "revenue").collect():
        if row.store is not None and row.sale_date is not None:
            known = [on for on in quotes if on <= row.sale_date]
            expected[row.store][0 if known else 1] += (float(row.revenue or 0) / quotes[max(known)][1] if known else (row.revenue or 0))
    found = {row.store: (row.revenue_usd, row.unconverted) for row in sales_jobs.store_revenue_in_dollars(spark, folder).collect()}
    assert found.keys() == expected.keys()
    assert all(math.isclose(found[s][0], expected[s][0], rel_tol=1e-9, abs_tol=1e-6) and found[s][1] == expected[s][1] for s in found)
