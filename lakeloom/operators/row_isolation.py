"""Chunked load in which a bad row costs only itself.

A chunk is first sent whole. If the database rejects it, halves of it are tried until the rows
that fail are found; all others are then inserted in one transaction, together with the
chunk's ledger entry and the list of its refused rows. A load that is stopped and run again
therefore inserts nothing twice and reports the same refused rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.operators.bulk_load import (CHUNK_RESULT_SCHEMA, Connection, DbTarget, check_whole_numbers, chunk_digest,
                                          load_one_chunk, load_pass, write_rejects)
from lakeloom.operators.chunks import DEFAULT_CHUNK_SIZE, assign_chunks

RESULT_SCHEMA = f"{CHUNK_RESULT_SCHEMA}, refused array<struct<row_no: long, error: string>>"
TRIES = 5  # of one insert over new connections before its chunk is left for the next pass


def isolate(rows: list, rejected: Callable[[list], str | None]) -> tuple[list, list[tuple]]:
    """Split rows into those that can be inserted together and those that can't, with the reason.

    ``rejected`` tries rows and returns the error or None. Rows are tried beside all rows
    accepted so far, so two rows that only conflict with each other are told apart too.
    """
    accepted, refused, waiting = [], [], [rows]
    while waiting:
        part = waiting.pop()
        error = rejected(accepted + part)
        if error is None:
            accepted += part
        elif len(part) == 1:
            refused.append((part[0], error))
        else:
            half = len(part) // 2
            waiting += [part[half:], part[:half]]
    return accepted, refused


def _is_passing(error: Exception) -> bool:
    """True for faults of the connection or the server, which say nothing about the rows."""
    return any(kind.__name__ in ("OperationalError", "InterfaceError") for kind in type(error).__mro__)


def undo(connection: Connection) -> None:
    """Take back an insert that the table refused; a connection that can't do so is dropped."""
    try:
        connection.get().rollback()
    except connection.target.errors:
        connection.drop()


def load_chunk_without_bad_rows(target: DbTarget, file_name: str, chunk_no: int, rows: list[tuple],
                                connection: Connection) -> dict:
    """Insert what the table accepts of one chunk. Each row's first value is its row number."""
    values = [row[1:] for row in rows]
    result = load_one_chunk(target, file_name, chunk_no, values, connection) | {"refused": []}
    entry = (target.load_id, file_name, chunk_no, chunk_digest(values))

    def rejected(part: list[tuple]) -> str | None:
        for attempt in range(TRIES):
            try:
                connection.get().cursor().executemany(target.insert_sql(), [row[1:] for row in part])
                check_whole_numbers(target, [row[1:] for row in part])
                connection.get().rollback()
                return None
            except target.errors as error:
                if not _is_passing(error):
                    undo(connection)
                    return (str(error).splitlines() or [type(error).__name__])[0]
                connection.drop()
                if attempt == TRIES - 1:
                    raise

    try:
        if not result["committed"]:
            accepted, refused = isolate(rows, rejected)
            cursor = connection.get().cursor()
            if accepted:
                cursor.executemany(target.insert_sql(), [row[1:] for row in accepted])
            if refused:
                cursor.executemany(f"INSERT INTO {target.refusals} (load_id, file_name, chunk_no, digest, row_no, error) "
                                   "VALUES (?, ?, ?, ?, ?, ?)", [(*entry, row[0], error) for row, error in refused])
            cursor.execute(f"INSERT INTO {target.ledger} (load_id, file_name, chunk_no, digest, rows, run_id) "
                           "VALUES (?, ?, ?, ?, ?, ?)", (*entry, len(accepted), target.run_id))
            connection.get().commit()
            result |= {"committed": True, "error": None}
        cursor = connection.get().cursor()
        cursor.execute(f"SELECT row_no, error FROM {target.refusals} WHERE load_id = ? AND file_name = ? "
                       "AND chunk_no = ? AND digest = ?", entry)
        result["refused"] = [{"row_no": int(row_no), "error": error} for row_no, error in cursor.fetchall()]
    except target.errors as error:
        connection.drop()
        # Whether the chunk is in the table is settled by the ledger in the next pass.
        result |= {"committed": False, "error": (str(error).splitlines() or [type(error).__name__])[0]}
    return result


def isolating_load(rows: DataFrame, target: DbTarget, value_columns: list[str], work_path: str,
                   key: str = "file_name", order: str = "row_no", chunk_size: int = DEFAULT_CHUNK_SIZE,
                   reject_columns: list[str] | None = None) -> DataFrame:
    """Load ``rows`` chunk by chunk and return the refused ones with ``chunk_no`` and ``error``.

    ``order`` must be a whole number that is unique within a load. A chunk that fails for
    another reason than its rows, such as a lost connection, is tried again once after the
    first pass; if it still fails, all of its rows are returned. Refused rows are also written
    as CSV under ``<work_path>/rejects``, one folder per load.
    """
    spark = rows.sparkSession
    target = replace(target, run_id=target.run_id or uuid.uuid4().hex)
    assign_chunks(rows, key, order, chunk_size).write.parquet(f"{work_path}/chunked")
    chunked = waiting = spark.read.parquet(f"{work_path}/chunked")
    passes = []
    for number in (1, 2):
        load_pass(waiting, target, [order, *value_columns], key, order, load_chunk_without_bad_rows,
                  RESULT_SCHEMA).write.parquet(f"{work_path}/pass{number}")
        passes.append(spark.read.parquet(f"{work_path}/pass{number}"))
        waiting = chunked.join(passes[-1].where("NOT committed"), [key, "chunk_no"], "left_semi")

    refused = passes[0].unionByName(passes[1]).where("committed").select(
        key, "chunk_no", F.explode("refused").alias("row")).select(key, "chunk_no", F.col("row.row_no").alias(order), "row.error")
    failed = passes[1].where("NOT committed").select(key, "chunk_no", "error")
    columns = [key, order, "chunk_no", *(reject_columns or value_columns), "error"]
    rejects = chunked.join(refused, [key, "chunk_no", order]).select(*columns).unionByName(
        chunked.join(failed, [key, "chunk_no"]).select(*columns))
    rejects.write.parquet(f"{work_path}/refused_rows")
    rejects = spark.read.parquet(f"{work_path}/refused_rows")
    write_rejects(rejects, f"{work_path}/rejects", key)
    return rejects
