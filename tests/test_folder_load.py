"""Real CSV files loaded into a target of several databases, and the history of load runs."""

import glob
import sqlite3

from lakeloom.operators.bulk_load import chunked_load, sqlite_target
from lakeloom.plans.load_jobs import LOAD_COLUMNS, SENT_COLUMNS, load_csv_folder, run_passes
from lakeloom.sources.load_files import read_text_csv
from tests.test_bulk_load import rows_frame

HEADER = ",".join(LOAD_COLUMNS)


def write_files(folder):
    """Two load files made up for the test: one clean, one with a bad id in its second chunk."""
    import os
    os.makedirs(folder)
    with open(f"{folder}/a.csv", "w", encoding="utf-8") as out:
        out.write(HEADER + '\n05/03/2024," two\nlines, ""quoted"" ",1,007\nNULL,,2,\n')
    with open(f"{folder}/b.csv", "w", encoding="utf-8") as out:
        out.write(HEADER + "\n" + "".join(f"2024-01-02,x{i},{i if i != 150 else '1.5'},{i}\n" for i in range(200)))


def test_folder_reaches_the_target(spark, scratch):
    write_files(f"{scratch}/in")
    rows = load_csv_folder(spark, f"{scratch}/in", work_path=f"{scratch}/work").collect()
    found = sorted(((str(r[0]), r[1], r[2]) for r in rows), key=lambda r: (r[2], str(r[1])))
    assert len(found) == 102
    assert ("2024-03-05", ' two\nlines, "quoted" ', 1) in found and ("None", None, 2) in found
    assert {r[1] for r in found if r[1] and r[1].startswith("x")} == {f"x{i}" for i in range(100)}
    rejects = [f for f in glob.glob(f"{scratch}/work/rejects/*/*.csv")]
    assert rejects and all("file_name=b.csv" in f for f in rejects)


def test_rows_keep_file_order_when_files_are_split(spark, scratch):
    write_files(f"{scratch}/in")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        rows = read_text_csv(spark, f"{scratch}/in/b.csv")
        assert rows.rdd.getNumPartitions() > 3
        numbered = sorted((r["row_no"], r["cpf"]) for r in rows.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert [cpf for _, cpf in numbered] == [str(i) for i in range(200)]
    assert len({no for no, _ in numbered}) == 200


def test_several_files_take_chunks_and_later_runs_only_try_what_is_left(spark, scratch):
    import os
    os.makedirs(f"{scratch}/db")
    target = sqlite_target(f"{scratch}/db", files=4)
    rows = rows_frame(spark, 1000, bad_last=True)
    history = []
    for run in range(2):
        result = chunked_load(rows, target, SENT_COLUMNS, f"{scratch}/run{run}", reject_columns=LOAD_COLUMNS)
        history.append(sorted(tuple(r)[1:] for r in run_passes(result).collect()))
    assert history == [[(1, 10, 9, 1), (2, 1, 0, 1)], [(1, 1, 0, 1), (2, 1, 0, 1)]]
    counts = [sqlite3.connect(f).execute("SELECT count(*) FROM TBL_EXEMPLO").fetchone()[0]
              for f in sorted(glob.glob(f"{scratch}/db/*.db"))]
    assert sum(counts) == 900 and sum(1 for c in counts if c) > 1
