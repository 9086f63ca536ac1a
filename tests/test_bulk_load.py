"""Chunked loads: one transaction per chunk, one retry, rejects, and no double inserts."""

import functools
import glob
import os
import sqlite3
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from lakeloom.operators.bulk_load import DbTarget, chunked_load, load_one_chunk, sqlite_target

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA = "file_name string, row_no bigint, coluna_1 string, coluna_2 string, coluna_3 string, cpf string"


def rows_frame(spark, n, bad_last=False, file_name="carga.csv"):
    data = [(file_name, i + 1, "2024-03-05", "alta", str(i), f"{i:011d}") for i in range(n)]
    if bad_last and n:
        data[-1] = (file_name, n, "2024-03-05", "alta", "x", "00000000001")
    return spark.createDataFrame(data, SCHEMA)


def flaky_connect(path, marker):
    """A connection whose first insert of the row with COLUNA_3 = '0' fails once (made-up fault)."""
    conn = sqlite3.connect(path, timeout=120, isolation_level="IMMEDIATE")

    class Cursor:
        def __init__(self, inner):
            self.inner = inner

        def executemany(self, sql, values):
            if any(v[2] == "0" for v in values) and not os.path.exists(marker):
                open(marker, "w").close()
                raise sqlite3.OperationalError("connection reset (made-up fault for the test)")
            return self.inner.executemany(sql, values)

        def __getattr__(self, name):
            return getattr(self.inner, name)

    class Conn:
        def cursor(self):
            return Cursor(conn.cursor())

        def __getattr__(self, name):
            return getattr(conn, name)

    return Conn()


def no_connection():
    raise sqlite3.OperationalError("unable to open database (made-up outage for the test)")


def target_rows(path):
    con = sqlite3.connect(path)
    try:
        return con.execute("SELECT count(*) FROM TBL_EXEMPLO").fetchone()[0]
    finally:
        con.close()


def run(spark, scratch, rows, target):
    return chunked_load(rows, target, ["coluna_1", "coluna_2", "coluna_3"], f"{scratch}/work",
                        reject_columns=["coluna_1", "coluna_2", "coluna_3", "cpf"])


@pytest.mark.parametrize("n,chunks", [(0, []), (99, [99]), (199, [199]), (251, [126, 125])])
def test_clean_loads(spark, scratch, n, chunks):
    target = sqlite_target(f"{scratch}/t.db")
    result = run(spark, scratch, rows_frame(spark, n), target)
    assert sorted((r["chunk_no"], r["rows"]) for r in result.chunks.collect()) == list(enumerate(chunks))
    assert target_rows(f"{scratch}/t.db") == n
    assert result.reject_dir is None


def test_transient_failure_is_retried(spark, scratch):
    base = sqlite_target(f"{scratch}/t.db")
    target = DbTarget(functools.partial(flaky_connect, f"{scratch}/t.db", f"{scratch}/marker"),
                      base.table, base.columns, errors=(sqlite3.Error,))
    result = run(spark, scratch, rows_frame(spark, 251), target)
    chunks = {r["chunk_no"]: r for r in result.chunks.collect()}
    assert chunks[0]["committed_first"] is False and chunks[0]["retry_committed"] is True
    assert target_rows(f"{scratch}/t.db") == 251
    assert result.reject_dir is None


def test_bad_row_rejects_its_chunk(spark, scratch):
    target = sqlite_target(f"{scratch}/t.db")
    result = run(spark, scratch, rows_frame(spark, 251, bad_last=True), target)
    assert target_rows(f"{scratch}/t.db") == 126
    loaded = result.rows.groupBy("loaded").count().collect()
    assert {r["loaded"]: r["count"] for r in loaded} == {True: 126, False: 125}
    files = glob.glob(f"{result.reject_dir}/file_name=carga.csv/*.csv")
    lines = [line for f in files for line in open(f, encoding="utf-8").read().splitlines()]
    assert sum(1 for line in lines if line.startswith("row_no")) == len(files)
    assert len(lines) - len(files) == 125
    assert result.rejects.where(F.col("error").isNull()).count() == 0


def test_no_connection_rejects_everything(spark, scratch):
    sqlite_target(f"{scratch}/t.db")
    target = DbTarget(no_connection, "TBL_EXEMPLO", ("COLUNA_1", "COLUNA_2", "COLUNA_3"), errors=(sqlite3.Error,))
    result = run(spark, scratch, rows_frame(spark, 251), target)
    assert result.rows.where("loaded").count() == 0
    assert result.rejects.count() == 251
    assert target_rows(f"{scratch}/t.db") == 0


def test_rerun_inserts_nothing_twice(spark, scratch):
    target = sqlite_target(f"{scratch}/t.db")
    rows = rows_frame(spark, 420)
    run(spark, scratch + "/a", rows, target)
    again = run(spark, scratch + "/b", rows, target)
    assert target_rows(f"{scratch}/t.db") == 420
    assert again.rows.where("loaded").count() == 420


def test_reject_reasons_add_up(spark, scratch):
    from lakeloom.plans.load_jobs import reconcile, reject_reasons
    target = sqlite_target(f"{scratch}/t.db")
    rows = rows_frame(spark, 251, bad_last=True).unionByName(rows_frame(spark, 120, file_name="outro.csv"))
    result = run(spark, scratch, rows, target)
    reasons = reject_reasons(result).collect()
    assert [(r["file_name"], r["chunks"], r["rows"]) for r in reasons] == [("carga.csv", 1, 125)]
    assert "CHECK" in reasons[0]["error"] or "constraint" in reasons[0]["error"].lower()
    totals = {r["file_name"]: (r["loaded_rows"], r["rejected_rows"]) for r in reconcile(result).collect()}
    assert totals == {"carga.csv": (126, 125), "outro.csv": (120, 0)}


def test_target_rejects_impossible_dates(scratch):
    target = sqlite_target(f"{scratch}/t.db")
    for text, ok in [("2024-02-29", True), ("2025-02-29", False), ("2024-02-30", False), ("0000-01-01", False),
                     ("2024-13-01", False), ("05/03/2024", False), (None, True)]:
        result = load_one_chunk(target, "f", hash(text) % 1000, [(text, "x", "1")])
        assert result["committed"] is ok, text


def test_new_rows_under_a_loaded_name_are_inserted(spark, scratch):
    target = sqlite_target(f"{scratch}/again.db")
    first = [("2024-01-01", "a", "1"), ("2024-01-02", "b", "2")]
    for rows, already in ((first, False), (first[::-1], True), ([("2024-01-03", "c", "3")], False)):
        result = load_one_chunk(target, "f.csv", 1, rows)
        assert result["committed"] and result["already"] == already
    assert sqlite3.connect(f"{scratch}/again.db").execute("SELECT count(*) FROM TBL_EXEMPLO").fetchone() == (3,)


def test_only_plain_whole_numbers_are_loaded(spark, scratch):
    target = sqlite_target(f"{scratch}/whole.db")
    for text, fine in (("12", True), ("12.0", False), (" 12 ", False), ("1e3", False), ("-7", True), ("12\n", False)):
        assert load_one_chunk(target, text, 1, [("2024-01-01", "a", text)])["committed"] == fine
