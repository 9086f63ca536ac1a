"""Append a DataFrame to a SQL table in one commit, as a Spark data source.

Every task writes its rows to a staging table under a name of its own. Once all tasks are done,
one transaction moves the rows of the successful tasks into the table, inside the database.
Readers see the whole load or nothing of it; rows of repeated, failed or stopped tasks never
reach the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from lakeloom.operators.bulk_load import DbTarget


@dataclass
class StagedPart(WriterCommitMessage):
    """The rows that one task has staged."""

    part: str
    rows: int


def staging_table(target: DbTarget) -> str:
    return f"{target.table}_STAGING"


def prepare_staging(target: DbTarget) -> None:
    """Create the staging table and the list of its finished parts, and clear earlier runs' remains."""
    connection = target.connect()
    try:
        cursor = connection.cursor()
        columns = ", ".join(f"{column} TEXT" for column in target.columns)
        cursor.execute(f"CREATE TABLE IF NOT EXISTS {staging_table(target)} (load_id TEXT, part TEXT, {columns})")
        cursor.execute(f"CREATE TABLE IF NOT EXISTS {staging_table(target)}_PARTS (load_id TEXT, part TEXT)")
        _clear_staging(cursor, target)
        connection.commit()
    finally:
        connection.close()


def _clear_staging(cursor, target: DbTarget) -> None:
    for table in (staging_table(target), f"{staging_table(target)}_PARTS"):
        cursor.execute(f"DELETE FROM {table} WHERE load_id = ?", (target.load_id,))


class StagedWriter(DataSourceArrowWriter):
    """Stages rows from tasks and publishes them together."""

    def __init__(self, target: DbTarget):
        self.target = target

    def write(self, iterator: Iterator[pa.RecordBatch]) -> StagedPart:
        """Stage one task's rows, a batch at a time so that other tasks can write in between."""
        target, part, count = self.target, uuid.uuid4().hex, 0
        names = ", ".join(("load_id", "part", *target.columns))
        marks = ", ".join("?" for _ in range(len(target.columns) + 2))
        connection = target.connect()
        try:
            for batch in iterator:
                rows = zip(*(column.to_pylist() for column in batch.columns))
                connection.cursor().executemany(f"INSERT INTO {staging_table(target)} ({names}) VALUES ({marks})",
                                                [(target.load_id, part, *row) for row in rows])
                connection.commit()
                count += batch.num_rows
        finally:
            connection.close()
        return StagedPart(part, count)

    def commit(self, messages: list[StagedPart | None]) -> None:
        """Move all staged rows into the table in one transaction, unless this load is already there."""
        target, connection = self.target, self.target.connect()
        parts = [message for message in messages if message is not None]
        try:
            cursor = connection.cursor()
            cursor.executemany(f"INSERT INTO {staging_table(target)}_PARTS (load_id, part) VALUES (?, ?)",
                               [(target.load_id, part.part) for part in parts])
            cursor.execute(f"SELECT count(*) FROM {target.ledger} WHERE load_id = ?", (target.load_id,))
            if not cursor.fetchone()[0]:
                columns = ", ".join(target.columns)
                cursor.execute(
                    f"INSERT INTO {target.table} ({columns}) SELECT {columns} FROM {staging_table(target)} "
                    f"WHERE load_id = ? AND part IN (SELECT part FROM {staging_table(target)}_PARTS WHERE load_id = ?)",
                    (target.load_id, target.load_id))
                cursor.execute(f"INSERT INTO {target.ledger} (load_id, file_name, chunk_no, rows, digest, run_id) "
                               "VALUES (?, '', 0, ?, '', ?)", (target.load_id, sum(part.rows for part in parts), target.run_id))
            _clear_staging(cursor, target)
            connection.commit()
        finally:
            connection.close()

    def abort(self, messages: list[StagedPart | None]) -> None:
        """Take back what was staged."""
        connection = self.target.connect()
        try:
            _clear_staging(connection.cursor(), self.target)
            connection.commit()
        finally:
            connection.close()


def append_as_one(rows: DataFrame, target: DbTarget, writer: type[StagedWriter] = StagedWriter) -> None:
    """Append ``rows``, whose columns match the target's by place, in one commit.

    ``target.load_id`` names the load: run again after a stop it starts afresh, and run again
    after its commit it changes nothing. Only one run of a load may be active at a time. The
    target must be a single database.
    """
    if target.files is not None:
        raise ValueError("a single commit needs a target of one database")
    target = replace(target, run_id=target.run_id or uuid.uuid4().hex)
    prepare_staging(target)
    source_name = f"staged_{uuid.uuid4().hex}"

    class StagedTable(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def writer(self, schema, overwrite: bool) -> StagedWriter:
            return writer(target)

    rows.sparkSession.dataSource.register(StagedTable)
    if target.max_writers:
        rows = rows.coalesce(target.max_writers)
    rows.write.format(source_name).mode("append").save()
