"""Chunked bulk load into a SQL table, one transaction per chunk, one retry, reject files.

The load works the way a careful batch loader does, as a Spark job:

1. rows are cleaned in the JVM and split into contiguous chunks per load file
   (:mod:`lakeloom.operators.chunks`); the chunked rows are written once to the
   shared folder so every later pass reads the same chunks;
2. pass 1 sends every chunk to the database in its own transaction. Chunks are
   hash-partitioned by ``(load, chunk)`` and sorted, so a chunk never spans tasks
   and no task holds a whole load; each task walks its chunks with
   ``mapInPandas``, inserting each with ``executemany`` and committing, or rolling
   back and reporting the error;
3. pass 2 retries, once and whole, exactly the chunks that failed pass 1;
4. rows of chunks that failed twice are written, cleaned values and error text,
   as a CSV data set with a header per load; a load without rejects gets no file.

Every pass is written to the shared folder before the next one reads it, so no
database call is repeated by a recomputation. A *ledger* table in the target
records each committed chunk, with a digest of its rows, inside the same transaction
as the rows; a chunk found in the ledger with the same rows is reported as committed
and not inserted again. That makes task retries, lost executors and restarts of a stopped job safe: the target holds
the rows of each committed chunk exactly once.
"""

from __future__ import annotations

import functools
import hashlib
import re
import sqlite3
import uuid
from dataclasses import dataclass, field, replace
from typing import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators.chunks import DEFAULT_CHUNK_SIZE, assign_chunks

CHUNK_RESULT_SCHEMA = ("file_name string, chunk_no int, rows int, committed boolean, "
                       "already boolean, error string")


@dataclass(frozen=True)
class DbTarget:
    """A SQL table reached through a DB-API connection factory.

    ``connect`` must be picklable (a module-level function or ``functools.partial``)
    because it runs on the executors; statements use ``?`` parameters (sqlite, ODBC).
    ``max_writers`` caps how many tasks write at once (``None``: one per shuffle
    partition); a single-writer database such as one sqlite file works best with 1.
    With ``files`` set, the table is spread over that many databases and ``connect`` takes the
    number of one: every chunk belongs to one of them and each has its own writer.
    ``run_id`` names a load run in the ledger; chunks committed by other runs are ``already`` there.
    """
    connect: Callable[[], object]
    table: str
    columns: tuple[str, ...]
    ledger: str = "load_ledger"
    refusals: str = "load_refusals"  # single rows that the table refused
    load_id: str = "default"
    errors: tuple[type, ...] = field(default=(Exception,))
    max_writers: int | None = None
    files: int | None = None
    run_id: str = ""
    whole_numbers: tuple[str, ...] = ()  # columns whose texts must be plain whole numbers

    def insert_sql(self) -> str:
        cols = ", ".join(self.columns)
        marks = ", ".join("?" for _ in self.columns)
        return f"INSERT INTO {self.table} ({cols}) VALUES ({marks})"


def connect_sqlite(path: str, file_no: int | None = None) -> sqlite3.Connection:
    """Open a sqlite file, or file ``file_no`` of a folder; write transactions start immediately."""
    name = path if file_no is None else f"{path}/part-{file_no:05d}.db"
    return sqlite3.connect(name, timeout=120, isolation_level="IMMEDIATE")


def _create_sqlite_tables(path: str, table: str, source_column: str | None) -> None:
    con = sqlite3.connect(path, timeout=120)
    with con:
        con.execute(
            f"CREATE TABLE IF NOT EXISTS {table} (" + (f"{source_column} TEXT, " if source_column else "") +
            "COLUNA_1 TEXT CHECK (COLUNA_1 IS NULL OR coalesce(COLUNA_1 >= '0001-01-01' "
            "AND date(julianday(COLUNA_1)) = COLUNA_1, 0)), "
            "COLUNA_2 TEXT, "
            "COLUNA_3 INTEGER NOT NULL CHECK (typeof(COLUNA_3) = 'integer'))")
        con.execute("CREATE TABLE IF NOT EXISTS load_refusals (load_id TEXT, file_name TEXT, chunk_no INTEGER, "
                    "digest TEXT, row_no INTEGER, error TEXT)")
        con.execute("CREATE INDEX IF NOT EXISTS load_refusals_by_chunk ON load_refusals "
                    "(load_id, file_name, chunk_no, digest)")
        con.execute("CREATE TABLE IF NOT EXISTS load_ledger (load_id TEXT, file_name TEXT, chunk_no INTEGER, "
                    "rows INTEGER, digest TEXT, run_id TEXT, PRIMARY KEY (load_id, file_name, chunk_no, digest))")
    con.close()


def sqlite_target(path: str, table: str = "TBL_EXEMPLO", load_id: str = "default",
                  files: int | None = None, source_column: str | None = None) -> DbTarget:
    """A sqlite target with the loader's table (COLUNA_1 date, COLUNA_2 text,
    COLUNA_3 bigint not null) and its ledger, created if missing.

    COLUNA_1 accepts only ``yyyy-mm-dd`` dates and COLUNA_3 only integers, so a row
    holding other text violates a constraint and fails its chunk. One sqlite file takes one
    writer; with ``files``, ``path`` is a folder of that many files, written side by side.
    ``source_column`` names a further text column, placed first, for the file that a row is from.
    """
    for file_path in [path] if files is None else [f"{path}/part-{i:05d}.db" for i in range(files)]:
        _create_sqlite_tables(file_path, table, source_column)
    return DbTarget(connect=functools.partial(connect_sqlite, path),
                    table=table, load_id=load_id,
                    columns=(*([source_column] if source_column else []), "COLUNA_1", "COLUNA_2", "COLUNA_3"),
                    errors=(sqlite3.Error,), max_writers=1, files=files, whole_numbers=("COLUNA_3",))


def read_target(spark: SparkSession, target: DbTarget) -> DataFrame:
    """The target table's rows, every column as text; one task reads each of its files."""
    files = target.files or 1

    def read(batches):
        for pdf in batches:
            for file_no in pdf["id"]:
                conn = target.connect() if target.files is None else target.connect(int(file_no))
                try:
                    cursor = conn.cursor()
                    cursor.execute(f"SELECT {', '.join(target.columns)} FROM {target.table}")
                    while rows := cursor.fetchmany(10_000):
                        yield pd.DataFrame([[None if v is None else str(v) for v in row] for row in rows],
                                           columns=list(target.columns))
                finally:
                    conn.close()

    return spark.range(0, files, numPartitions=files).mapInPandas(
        read, ", ".join(f"{c} string" for c in target.columns))


def chunk_digest(values: list) -> str:
    """A digest of a chunk's rows, whatever their order; new rows under an old name differ."""
    rows = sorted(repr(tuple(row)) for row in values)
    return hashlib.sha256("\n".join(rows).encode("utf-8", "backslashreplace")).hexdigest()


def check_whole_numbers(target: DbTarget, values: list) -> None:
    """Databases turn texts such as ``12.0`` or `` 12 `` into numbers; the load does not."""
    for name in target.whole_numbers:
        place = target.columns.index(name)
        if any(isinstance(row[place], str) and not re.fullmatch(r"[+-]?[0-9]+", row[place]) for row in values):
            raise target.errors[0](f"{name} holds text that is not a whole number")


def _ledger_entry(cursor, target: DbTarget, file_name: str, chunk_no: int, digest: str) -> dict | None:
    """What a chunk's result says when the ledger holds it, else None."""
    cursor.execute(f"SELECT run_id FROM {target.ledger} WHERE load_id = ? AND file_name = ? AND chunk_no = ? "
                   "AND digest = ?", (target.load_id, file_name, chunk_no, digest))
    found = cursor.fetchone()
    return None if found is None else {
        "committed": True, "already": not target.run_id or found[0] != target.run_id, "error": None}


class Connection:
    """One task's connection to the target, opened on first use and dropped after an error."""

    def __init__(self, target: DbTarget):
        self.target, self.conn, self.file_no = target, None, 0

    def get(self):
        if self.conn is None:
            self.conn = self.target.connect() if self.target.files is None else self.target.connect(self.file_no)
        return self.conn

    def use_file(self, file_no: int) -> None:
        """Turn to the database that holds the next chunk."""
        if file_no != self.file_no:
            self.drop()
            self.file_no = file_no

    def drop(self) -> None:
        if self.conn is not None:
            try:
                self.conn.close()
            except self.target.errors:
                pass
        self.conn = None


def load_one_chunk(target: DbTarget, file_name: str, chunk_no: int, values: list[list],
                   connection: Connection | None = None) -> dict:
    """Insert one chunk in one transaction; never raises a database error.

    A failed connect counts as a failed chunk. After any error the transaction is
    rolled back and the connection dropped; the ledger is checked again in case
    another attempt of the same task committed the chunk meanwhile.
    """
    connection = connection or Connection(target)
    result = {"file_name": file_name, "chunk_no": chunk_no, "rows": len(values),
              "committed": False, "already": False, "error": None}
    digest = chunk_digest(values)
    try:
        conn = connection.get()
        cur = conn.cursor()
        known = _ledger_entry(cur, target, file_name, chunk_no, digest)
        if known:
            result.update(known)
        else:
            cur.executemany(target.insert_sql(), values)
            check_whole_numbers(target, values)
            cur.execute(f"INSERT INTO {target.ledger} (load_id, file_name, chunk_no, rows, digest, run_id) "
                        "VALUES (?, ?, ?, ?, ?, ?)",
                        (target.load_id, file_name, chunk_no, len(values), digest, target.run_id))
            conn.commit()
            result["committed"] = True
    except target.errors as exc:
        result["error"] = (str(exc).splitlines() or [type(exc).__name__])[0]
        if connection.conn is not None:
            try:
                connection.conn.rollback()
                result.update(_ledger_entry(connection.conn.cursor(), target, file_name, chunk_no, digest) or {})
            except target.errors:
                pass
        connection.drop()
    return result


RESULT_BATCH = 1000  # chunk results sent back at once


def chunks_in_order(batches, value_columns: list[str], key: str):
    """Walk sorted rows chunk by chunk: ``(load, chunk_no, file_no)`` and the chunk's records.

    A chunk may span Arrow batches.
    """
    current, rows = None, []
    for pdf in batches:
        columns = []
        for name in value_columns:
            values = pdf[name].tolist()
            columns.append([None if v != v else v for v in values] if pdf[name].dtype.kind == "f" else values)
        ids = zip(pdf[key].tolist(), pdf["chunk_no"].tolist(), pdf["_file_no"].tolist())
        for chunk_id, record in zip(ids, zip(*columns)):
            if chunk_id != current:
                if current is not None:
                    yield current, rows
                current, rows = chunk_id, []
            rows.append(record)
    if current is not None:
        yield current, rows


def _partition_loader(target: DbTarget, value_columns: list[str], key: str, load_chunk: Callable):
    """Load the chunks of one sorted partition, in order, over one connection."""
    def load(batches):
        connection, results = Connection(target), []
        try:
            for (name, chunk_no, file_no), rows in chunks_in_order(batches, value_columns, key):
                connection.use_file(int(file_no))
                results.append(load_chunk(target, name, int(chunk_no), rows, connection))
                if len(results) == RESULT_BATCH:
                    yield pd.DataFrame(results)
                    results = []
            if results:
                yield pd.DataFrame(results)
        finally:
            connection.drop()
    return load


def load_pass(chunked: DataFrame, target: DbTarget, value_columns: list[str],
              key: str = "file_name", order: str = "row_no", load_chunk: Callable = load_one_chunk,
              schema: str = CHUNK_RESULT_SCHEMA) -> DataFrame:
    """One load pass: one result row per chunk (lazy; write it before reading twice).

    Chunks are hash-partitioned over at most ``target.max_writers`` tasks, or one for each of
    the target's files, and sorted, so each task sends its chunks one after another over one
    connection. A chunk's file depends only on its load and number, in every pass and run.
    """
    writers = target.files or target.max_writers or int(
        chunked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunk = [F.col(key), F.col("chunk_no").cast("int")]
    file_no = F.pmod(F.hash(*chunk), F.lit(target.files or 1))
    needed = chunked.select(*dict.fromkeys([key, "chunk_no", order, *value_columns]), file_no.alias("_file_no"))
    ordered = needed.repartition(writers, *chunk).sortWithinPartitions("_file_no", key, "chunk_no", order)
    return ordered.mapInPandas(_partition_loader(target, value_columns, key, load_chunk), schema)


@dataclass
class LoadResult:
    """Materialised outcome of a chunked load."""
    chunks: DataFrame       # file_name, chunk_no, rows, already (by an earlier run), committed_first, retried, retry_committed, committed, error
    rows: DataFrame         # every input row with chunk_no, chunk_rows and loaded
    rejects: DataFrame      # rows of chunks that failed twice, with error
    reject_dir: str | None  # CSV data set of the rejects, partitioned by load; None when nothing failed


def _materialise(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def chunked_load(rows: DataFrame, target: DbTarget, value_columns: list[str], work_path: str,
                 key: str = "file_name", order: str = "row_no", chunk_size: int = DEFAULT_CHUNK_SIZE,
                 retry: bool = True, reject_columns: list[str] | None = None) -> LoadResult:
    """Load cleaned ``rows`` into ``target`` chunk by chunk, with one retry and rejects.

    ``value_columns`` are the columns sent, in the target's column order.
    ``reject_columns`` are written to the reject files (default: every input column).
    All intermediates go under ``work_path`` (a fresh folder in shared storage).
    """
    target = replace(target, run_id=target.run_id or uuid.uuid4().hex)
    chunked = _materialise(assign_chunks(rows, key, order, chunk_size), f"{work_path}/chunked")
    first = _materialise(load_pass(chunked, target, value_columns, key, order), f"{work_path}/pass1")
    failed = first.where(~F.col("committed")).select(key, "chunk_no")
    if retry:
        to_retry = chunked.join(failed, [key, "chunk_no"], "left_semi")
        second = _materialise(load_pass(to_retry, target, value_columns, key, order), f"{work_path}/pass2")
    else:
        second = first.limit(0)
    chunks = first.alias("a").join(second.alias("b"), [key, "chunk_no"], "left").select(
        key, "chunk_no", F.col("a.rows").alias("rows"),
        F.col("a.already").alias("already"),
        F.col("a.committed").alias("committed_first"),
        F.col("b.chunk_no").isNotNull().alias("retried"),
        F.col("b.committed").alias("retry_committed"),
        (F.col("a.committed") | F.coalesce(F.col("b.committed"), F.lit(False))).alias("committed"),
        F.when(~F.col("a.committed") & ~F.coalesce(F.col("b.committed"), F.lit(False)),
               F.coalesce(F.col("b.error"), F.col("a.error"))).alias("error"),
    )
    chunks = _materialise(chunks, f"{work_path}/chunks")
    with_status = chunked.join(chunks.select(key, "chunk_no", "committed", "error"), [key, "chunk_no"])
    out_rows = with_status.withColumn("loaded", F.col("committed")).drop("committed", "error")
    reject_columns = reject_columns or [c for c in rows.columns if c not in (key, order)]
    rejects = with_status.where(~F.col("committed")).select(key, order, "chunk_no", *reject_columns, "error")
    reject_dir = write_rejects(rejects, f"{work_path}/rejects", key)
    return LoadResult(chunks=chunks, rows=out_rows, rejects=rejects, reject_dir=reject_dir)


def write_rejects(rejects: DataFrame, reject_dir: str, key: str = "file_name") -> str | None:
    """Write rejected rows as CSV, one folder per load; nothing is written when there are none."""
    if rejects.isEmpty():
        return None
    # Chunks are spread over tasks, and every part file has a header.
    (rejects.drop("error").repartition(key, "chunk_no").write.mode("errorifexists")
     .partitionBy(key).option("header", "true").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(reject_dir))
    return reject_dir
