"""Write many small tables, each with columns of its own, in one Spark job.

A Spark write has one schema, so tables of different schemas would need one job each. Here rows
of all tables are sorted by table and spread over tasks by range, and each task writes one
parquet file for every table that it meets. A large table is spread over many tasks.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(),
               "date": pa.date32(), "timestamp": pa.timestamp("us", "UTC")}


def column_names(columns: list[dict]) -> list[str]:
    """Names for a table's columns; one without a name, or with an earlier one's, is told apart by its position."""
    used, names = {"file_name", "record_no"}, []
    for column in columns:
        name = column.get("column_name") or f"column_{column['position']}"
        name = name if name.lower() not in used else f"{name}_{column['position']}"
        used.add(name.lower())
        names.append(name)
    return names


def typed_table(rows: pa.RecordBatch, columns: list[dict]) -> pa.Table:
    """Rows of one table (``file_name``, ``record_no``, ``values``) with a typed column for each value."""
    values = rows.column("values").flatten()
    arrays = [rows.column("file_name"), rows.column("record_no")]
    for place, column in enumerate(columns):
        texts = values.take(pa.array(range(place, len(values), len(columns)), pa.int64()))
        whole = texts.cast(pa.int64()) if column["column_type"] == "timestamp" else texts
        arrays.append(whole.cast(ARROW_TYPES[column["column_type"]]))
    return pa.table(arrays, names=["file_name", "record_no", *column_names(columns)])


def _layout_runs(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    """The parts of a sorted batch that belong to one table each."""
    start = 0
    for run in batch.column("layout").value_counts().to_pylist():
        yield run["values"], batch.slice(start, run["counts"])
        start += run["counts"]


def write_tables(rows: DataFrame, folder: str) -> DataFrame:
    """Write every row to the table ``<folder>/<layout>``; lists the files when it is run.

    ``rows`` has ``layout``, ``file_name``, ``record_no``, ``columns`` (JSON, the same for all rows of
    a layout: ``position``, ``column_name``, ``column_type``) and ``values``, a text for each column. A file's
    name depends only on its table and task, and it appears when it is whole, so a repeated task
    replaces its own files.
    """
    root = re.sub("^file:/+", "/", folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = fs.FileSystem.from_uri(root)
        context = TaskContext.get()
        name, attempt = f"part-{context.partitionId():05d}.parquet", context.taskAttemptId()
        layout = writer = None
        written = []

        def finish() -> None:
            if writer is not None:
                writer.close()
                files.move(f"{base}/{layout}/_{attempt}-{name}", f"{base}/{layout}/{name}")

        for batch in batches:
            for next_layout, part in _layout_runs(batch):
                if next_layout != layout:
                    finish()
                    layout, columns = next_layout, json.loads(part.column("columns")[0].as_py())
                    written.append({"layout": layout, "file": name, "rows": 0})
                    files.create_dir(f"{base}/{layout}", recursive=True)
                    writer = None
                table = typed_table(part, columns)
                if writer is None:
                    writer = pq.ParquetWriter(f"{base}/{layout}/_{attempt}-{name}", table.schema, filesystem=files)
                writer.write_table(table)
                written[-1]["rows"] += len(table)
        finish()
        if written:
            yield pa.RecordBatch.from_pylist(written)

    by_table = rows.repartitionByRange("layout", "file_name", "record_no").sortWithinPartitions(
        "layout", "file_name", "record_no")
    return by_table.mapInArrow(write, "layout string, file string, rows long")
