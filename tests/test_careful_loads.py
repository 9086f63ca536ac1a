"""Loads in which a bad row costs only itself, and loads with a single commit."""

import dataclasses
import functools
import glob
import random
import sqlite3
import sys

import pytest
from pyspark import cloudpickle
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakeloom.operators.atomic_load import StagedWriter, append_as_one
from lakeloom.operators.bulk_load import connect_sqlite, read_target, sqlite_target
from lakeloom.operators.row_isolation import isolate, isolating_load
from lakeloom.plans import load_jobs

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_isolation_finds_single_and_conflicting_rows():
    def rejected(rows):
        return "bad" if any(row < 0 for row in rows) else "twice" if len(set(rows)) < len(rows) else None

    rng = random.Random(2)
    for _ in range(200):
        rows = [rng.choice([-1, *range(20)]) for _ in range(rng.randrange(1, 25))]
        accepted, refused = isolate(rows, rejected)
        assert sorted(accepted + [row for row, _ in refused]) == sorted(rows)
        assert sorted(accepted) == sorted(set(rows) - {-1})


def table_rows(path, columns="COLUNA_1, COLUNA_2, COLUNA_3"):
    with sqlite3.connect(path) as connection:
        return sorted(connection.execute(f"SELECT {columns} FROM TBL_EXEMPLO").fetchall(), key=repr)


def made_up_rows(spark, bad):
    """Three files of 350 rows; the rows in ``bad`` hold text that the table refuses."""
    rows = [(f"f{i % 3}", i // 3 + 1, "x" if i in bad and i % 2 else "2024-01-02", "a", "1.5" if i in bad and not i % 2 else str(i))
            for i in range(1050)]
    return spark.createDataFrame(rows, "file_name string, row_no long, coluna_1 string, coluna_2 string, coluna_3 string")


def lost_now_and_then(path):
    """A connection that is lost in a fifth of all uses (made-up fault)."""
    if random.random() < 0.2:
        raise sqlite3.OperationalError("connection lost")
    return connect_sqlite(path)


@pytest.mark.parametrize("connect", [connect_sqlite, lost_now_and_then])
def test_only_bad_rows_stay_out_and_a_second_run_changes_nothing(spark, scratch, connect):
    bad = {5, 6, 7, 300, 301, 1049}
    target = dataclasses.replace(sqlite_target(f"{scratch}/t.db"), connect=functools.partial(connect, f"{scratch}/t.db"))
    rows = made_up_rows(spark, bad)
    expected = {(f"f{i % 3}", i // 3 + 1) for i in bad}
    for run in range(2):
        refused = isolating_load(rows, target, load_jobs.SENT_COLUMNS, f"{scratch}/run{run}").collect()
        assert {(row.file_name, row.row_no) for row in refused} == expected and len(refused) == len(bad)
        assert all(row.error for row in refused)
        assert [row[2] for row in table_rows(f"{scratch}/t.db")] == sorted((i for i in range(1050) if i not in bad), key=str)
    assert len(glob.glob(f"{scratch}/run0/rejects/file_name=*/*.csv")) >= 3


def test_nothing_refused_leaves_no_reject_file(spark, scratch):
    refused = isolating_load(made_up_rows(spark, set()), sqlite_target(f"{scratch}/t.db"), load_jobs.SENT_COLUMNS, f"{scratch}/run")
    assert refused.count() == 0 and not glob.glob(f"{scratch}/run/rejects")


class StoppedWriter(StagedWriter):
    """Stops the job when all rows are staged, and has no time to tidy up (made-up fault)."""

    def commit(self, messages):
        raise RuntimeError("stopped before the commit")

    def abort(self, messages):
        pass


def test_readers_see_the_whole_load_or_nothing(spark, scratch):
    path = f"{scratch}/t.db"
    target = sqlite_target(path)
    rows = made_up_rows(spark, set()).select(*load_jobs.SENT_COLUMNS).repartition(5)
    with pytest.raises(PySparkException):
        append_as_one(rows, target, StoppedWriter)
    assert table_rows(path) == [] and read_target(spark, target).count() == 0
    for _ in range(2):
        append_as_one(rows, target)
        assert [row[2] for row in table_rows(path)] == sorted(range(1050), key=str)
    with sqlite3.connect(path) as connection:
        assert connection.execute("SELECT count(*) FROM TBL_EXEMPLO_STAGING").fetchone()[0] == 0


def test_a_row_that_the_table_refuses_stops_the_whole_load(spark, scratch):
    target = dataclasses.replace(sqlite_target(f"{scratch}/t.db"), max_writers=None)
    with pytest.raises(PySparkException):
        append_as_one(made_up_rows(spark, {8}).select(*load_jobs.SENT_COLUMNS).repartition(3), target)
    assert table_rows(f"{scratch}/t.db") == []
    append_as_one(made_up_rows(spark, {8}).where(F.col("coluna_3") != "1.5").select(*load_jobs.SENT_COLUMNS).repartition(3), target)
    assert len(table_rows(f"{scratch}/t.db")) == 1049


def test_one_writer_does_not_clean_all_rows(spark, scratch):
    made_up_rows(spark, {8, 9}).withColumn("cpf", F.lit("1")).repartition(3).write.parquet(f"{scratch}/load_rows.parquet")
    target = sqlite_target(f"{scratch}/t.db", source_column="ARQUIVO")
    refused = load_jobs.load_as_one(spark, scratch, target, f"{scratch}/run")
    assert sorted(row.row_no for row in refused.collect()) == [3, 4] and len(table_rows(f"{scratch}/t.db")) == 1048
    cleaned = {path.split("/part-")[1][:5] for path in glob.glob(f"{scratch}/run/cleaned/*/part-*")}
    assert len(cleaned) == 3


def test_refused_rows_of_a_chunk_are_found_by_index(scratch):
    sqlite_target(f"{scratch}/t.db")
    with sqlite3.connect(f"{scratch}/t.db") as connection:
        plan = connection.execute("EXPLAIN QUERY PLAN SELECT row_no, error FROM load_refusals WHERE load_id = 'a' "
                                  "AND file_name = 'b' AND chunk_no = 1 AND digest = 'c'").fetchall()
    assert "USING INDEX" in plan[0][3]


def test_every_core_has_a_database_to_write_to(spark, monkeypatch):
    monkeypatch.setattr(load_jobs, "TARGET_FILES", 1)
    assert load_jobs.default_target(spark, "wide_target").files == spark.sparkContext.defaultParallelism
