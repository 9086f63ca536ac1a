"""Load-file jobs over the ``load_rows`` table (rows of CSV files, all text, as read).

The cleaning jobs are pure column expressions. The load jobs insert into a SQL
target through :mod:`lakeloom.operators.bulk_load`; without an explicit target they
create a sqlite file in the shared folder, which stands in for the SQL Server table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.dates import coerce_timestamp as coerce_ts
from lakeloom.functions.dates import date_or_text, parse_date_multi as parse_date
from lakeloom.operators.atomic_load import StagedWriter, append_as_one
from lakeloom.operators.bulk_load import (DbTarget, LoadResult, chunked_load, read_target, sqlite_target,
                                          write_rejects)
from lakeloom.operators.chunks import assign_chunks
from lakeloom.operators.partitioning import spread
from lakeloom.operators.row_isolation import isolating_load
from lakeloom.session import new_shared_path, read_table
from lakeloom.sources.load_files import WHOLE_NUMBER, read_text_csv, stringify, text_scan, typed_scan, without_tokens

LOAD_COLUMNS = ["coluna_1", "coluna_2", "coluna_3", "cpf"]
SENT_COLUMNS = ["coluna_1", "coluna_2", "coluna_3"]
TARGET_FILES = 8  # least number of databases that a load without a target of its own writes side by side


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "load_rows"))


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns to be loaded, in order, values unchanged."""
    return _rows(spark, data_dir).select("file_name", "row_no", "coluna_1", "coluna_2", "coluna_3")


def csv_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column as text, null tokens as nulls."""
    return text_scan(_rows(spark, data_dir), LOAD_COLUMNS).select("file_name", "row_no", *LOAD_COLUMNS)


def csv_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """cpf pinned to text; coluna_3 typed per file (bigint when all whole numbers)."""
    typed = typed_scan(_rows(spark, data_dir), pinned=["cpf"], infer=["coluna_3"])
    return typed.select("file_name", "row_no", "cpf", "coluna_3_text")


def parse_date_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """coluna_1 parsed day-first, with the ISO date or the original text beside it."""
    rows = _rows(spark, data_dir)
    return rows.select("file_name", "row_no", parse_date(F.col("coluna_1")).alias("as_date"),
                       date_or_text(F.col("coluna_1")).alias("as_text"))


def coerce_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """coluna_1 parsed by the explicit month-first format list."""
    return _rows(spark, data_dir).select("file_name", "row_no", coerce_ts(F.col("coluna_1")).alias("ts"))


def stringify_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """coluna_2 as text, 'nan' when missing."""
    return _rows(spark, data_dir).select("file_name", "row_no", stringify(F.col("coluna_2")).alias("coluna_2"))


def date_parse_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: coluna_1 values that parse, stay text, or are missing."""
    rows = _rows(spark, data_dir)
    present = without_tokens(F.col("coluna_1"))
    parsed = parse_date(present).isNotNull()
    return rows.groupBy("file_name").agg(
        F.count(F.when(parsed, 1)).alias("parsed"),
        F.count(F.when(present.isNotNull() & ~parsed, 1)).alias("unparsed"),
        F.count(F.when(present.isNull(), 1)).alias("missing"))


def load_chunk_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk number and chunk size of every row (chunk size 100)."""
    return assign_chunks(_rows(spark, data_dir)).select("file_name", "row_no", "chunk_no", "chunk_rows")


def cleaned_text_rows(rows: DataFrame) -> DataFrame:
    """Text-load cleaning: tokens to null, coluna_1 as its ISO date when it parses."""
    clean = text_scan(rows, LOAD_COLUMNS)
    return clean.withColumn("coluna_1", date_or_text(F.col("coluna_1")))


def cleaned_typed_rows(rows: DataFrame) -> DataFrame:
    """Typed-load cleaning: cpf text, coluna_1 a timestamp or null, coluna_2 'nan' when missing."""
    clean = text_scan(rows, LOAD_COLUMNS)
    ts = coerce_ts(F.col("coluna_1"))
    # The target column is a date: the timestamp is sent as the date it falls on.
    return clean.withColumn("coluna_1", F.date_format(ts, "yyyy-MM-dd")).withColumn(
        "coluna_2", stringify(F.col("coluna_2")))


def default_target(spark: SparkSession, label: str) -> DbTarget:
    """A fresh target of several sqlite files in the shared folder (a file system all tasks see)."""
    path = new_shared_path(spark, label)
    if "://" in path and not path.startswith("file:"):
        raise ValueError("pass a DbTarget: the shared folder is not a local file system")
    local = path.removeprefix("file:")
    os.makedirs(local, exist_ok=True)
    return sqlite_target(local, files=max(TARGET_FILES, spark.sparkContext.defaultParallelism))


def run_text_load(spark: SparkSession, data_dir: str, target: DbTarget | None = None,
                  work_path: str | None = None, retry: bool = True) -> LoadResult:
    """Clean ``load_rows`` as text and load every file in chunks with one retry."""
    target = target or default_target(spark, "text_load_target")
    work_path = work_path or new_shared_path(spark, "text_load")
    rows = cleaned_text_rows(_rows(spark, data_dir))
    return chunked_load(rows, target, SENT_COLUMNS, work_path, retry=retry,
                        reject_columns=LOAD_COLUMNS)


def run_typed_load(spark: SparkSession, data_dir: str, target: DbTarget | None = None,
                   work_path: str | None = None) -> LoadResult:
    """Clean ``load_rows`` with typed rules and load every file in chunks with one retry."""
    target = target or default_target(spark, "typed_load_target")
    work_path = work_path or new_shared_path(spark, "typed_load")
    rows = cleaned_typed_rows(_rows(spark, data_dir))
    return chunked_load(rows, target, SENT_COLUMNS, work_path,
                        reject_columns=LOAD_COLUMNS)


def load_outcome(result: LoadResult) -> DataFrame:
    """One row per input row: its chunk and whether that chunk committed."""
    return result.rows.select("file_name", "row_no", "chunk_no", "loaded")


def text_csv_load(spark: SparkSession, data_dir: str, target: DbTarget | None = None) -> DataFrame:
    """Text load of every file; returns each row's chunk and load status."""
    return load_outcome(run_text_load(spark, data_dir, target))


def typed_csv_load(spark: SparkSession, data_dir: str, target: DbTarget | None = None) -> DataFrame:
    """Typed load of every file; returns each row's chunk and load status."""
    return load_outcome(run_typed_load(spark, data_dir, target))


def load_table_append(spark: SparkSession, data_dir: str, target: DbTarget | None = None) -> DataFrame:
    """A single load pass: one row per chunk with its commit status."""
    result = run_text_load(spark, data_dir, target, retry=False)
    return result.chunks.select("file_name", "chunk_no", "rows", F.col("committed_first").alias("committed"))


def load_retry(spark: SparkSession, data_dir: str, target: DbTarget | None = None) -> DataFrame:
    """Chunks that failed the first pass and whether their single retry committed."""
    result = run_text_load(spark, data_dir, target)
    return result.chunks.where(F.col("retried")).select(
        "file_name", "chunk_no", "rows", F.col("retry_committed"))


def union_failed_chunks(spark: SparkSession, data_dir: str, target: DbTarget | None = None) -> DataFrame:
    """Rows of every chunk that failed the first pass."""
    result = run_text_load(spark, data_dir, target)
    failed = result.chunks.where(~F.col("committed_first")).select("file_name", "chunk_no")
    return result.rows.join(failed, ["file_name", "chunk_no"], "left_semi").select("file_name", "row_no", "chunk_no")


def load_dead_letter(spark: SparkSession, data_dir: str, target: DbTarget | None = None) -> DataFrame:
    """Rows of rejected chunks with cleaned values and the database error."""
    result = run_text_load(spark, data_dir, target)
    return result.rejects.select("file_name", "row_no", "chunk_no", *LOAD_COLUMNS, "error")


def load_isolating_bad_rows(spark: SparkSession, data_dir: str, target: DbTarget | None = None,
                            work_path: str | None = None) -> DataFrame:
    """Load every file so that a bad row costs only itself; returns the refused rows."""
    target = target or default_target(spark, "isolating_target")
    work_path = work_path or new_shared_path(spark, "isolating_load")
    refused = isolating_load(cleaned_text_rows(_rows(spark, data_dir)), target, SENT_COLUMNS, work_path,
                             reject_columns=LOAD_COLUMNS)
    return refused.select("file_name", "row_no", "chunk_no", *LOAD_COLUMNS, "error")


def acceptable() -> Column:
    """Whether the load table takes a cleaned row; never null."""
    whole = F.col("coluna_3").rlike(WHOLE_NUMBER) & F.col("coluna_3").try_cast("bigint").isNotNull()
    dated = F.col("coluna_1").isNull() | parse_date(F.col("coluna_1")).isNotNull()
    return F.coalesce(whole & dated, F.lit(False))


def load_as_one(spark: SparkSession, data_dir: str, target: DbTarget, work_path: str,
                writer: type[StagedWriter] = StagedWriter) -> DataFrame:
    """Load all files with a single commit; rows that the table would refuse are set aside.

    The target's first column takes the name of a row's file. Returns the refused rows, which
    are also written as CSV under ``<work_path>/rejects``. Rows are cleaned and judged once, by
    many tasks, so that the few that write to the target only send them.
    """
    cleaned_text_rows(_rows(spark, data_dir)).withColumn("accepted", acceptable()).write.partitionBy(
        "accepted").parquet(f"{work_path}/cleaned")
    cleaned = spark.read.parquet(f"{work_path}/cleaned")
    accepted, refused = (cleaned.where(F.col("accepted") == fits).drop("accepted") for fits in (True, False))
    write_rejects(refused.withColumn("error", F.lit(None).cast("string")).withColumn("chunk_no", F.lit(0)),
                  f"{work_path}/rejects")
    append_as_one(accepted.select("file_name", *SENT_COLUMNS), target, writer)
    return refused


def load_reconciliation(spark: SparkSession, data_dir: str, target: DbTarget | None = None) -> DataFrame:
    """Per file: input rows, chunks, loaded and rejected rows and rejected chunks."""
    result = run_text_load(spark, data_dir, target)
    return reconcile(result)


def load_row_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load file: how its rows are numbered, with missing and repeated row numbers.

    Chunks follow the row numbers, so a file with gaps or repeats is worth a look
    before it is loaded. One partial/final aggregate per file.
    """
    rows = read_table(spark, data_dir, "load_rows")
    per_file = rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"), F.min("row_no").alias("first_row"), F.max("row_no").alias("last_row"),
        F.countDistinct("row_no").alias("distinct_rows"))
    return per_file.select(
        "file_name", "rows", "first_row", "last_row",
        (F.col("last_row") - F.col("first_row") + 1 - F.col("distinct_rows")).alias("missing_rows"),
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"))


def load_reject_reasons(spark: SparkSession, data_dir: str, target: DbTarget | None = None) -> DataFrame:
    """Per load file and database error: how many chunks and rows were rejected.

    Tells the team what to fix in the source files (bad dates, missing ids)
    before the next load, without opening the reject files.
    """
    result = run_text_load(spark, data_dir, target)
    return reject_reasons(result)


def reject_reasons(result: LoadResult) -> DataFrame:
    """Rejected chunks and rows of a load, grouped by file and error text."""
    return result.chunks.where(~F.col("committed")).groupBy("file_name", "error").agg(
        F.count(F.lit(1)).alias("chunks"), F.sum("rows").cast("bigint").alias("rows"))


def load_csv_folder(spark: SparkSession, folder: str, target: DbTarget | None = None,
                    work_path: str | None = None, multi_line: bool = True) -> DataFrame:
    """Load every CSV file of a folder into the target and return the target's rows, typed.

    Files have a header naming ``coluna_1`` to ``coluna_3`` and ``cpf``. They are cleaned, cut
    into chunks in file order and loaded with one retry; rejected rows go to one CSV data set
    per file under ``<work_path>/rejects``. Set ``multi_line`` to false for large files whose
    fields hold no line breaks, so that several tasks read one file.
    """
    target = target or default_target(spark, "csv_folder_target")
    work_path = work_path or new_shared_path(spark, "csv_folder_load")
    rows = cleaned_text_rows(read_text_csv(spark, folder, multi_line=multi_line))
    chunked_load(rows, target, SENT_COLUMNS, work_path, reject_columns=LOAD_COLUMNS)
    return read_target(spark, target).select(
        F.col("COLUNA_1").cast("date").alias("coluna_1"), F.col("COLUNA_2").alias("coluna_2"),
        F.col("COLUNA_3").cast("bigint").alias("coluna_3"))


def load_run_history(spark: SparkSession, data_dir: str, target: DbTarget | None = None,
                     history_dir: str | None = None, runs: int = 2) -> DataFrame:
    """Load every file ``runs`` times with one ledger and report what each run and pass did.

    A run tries only the chunks that no earlier run committed. Each run adds its own rows to
    the history and leaves the earlier ones alone.
    """
    target = target or default_target(spark, "run_history_target")
    history_dir = history_dir or new_shared_path(spark, "load_runs")
    for run_no in range(1, runs + 1):
        run_passes(run_text_load(spark, data_dir, target)).write.mode("errorifexists").parquet(
            f"{history_dir}/run_no={run_no}")
    history = spark.read.parquet(history_dir)
    return history.select("file_name", F.col("run_no").cast("int").alias("run_no"), "pass_no",
                          "tried", "committed", "rejected")


def run_passes(result: LoadResult) -> DataFrame:
    """Chunks tried, committed and rejected by each pass of one load run, per file.

    The first pass always has a row; the retry has one only when it had chunks to try.
    """
    def passed(pass_no: int, tried: Column, committed: Column) -> Column:
        return F.struct(F.lit(pass_no).alias("pass_no"), F.count_if(tried).cast("int").alias("tried"),
                        F.count_if(tried & committed).cast("int").alias("committed"),
                        F.count_if(tried & ~committed).cast("int").alias("rejected"))

    passes = result.chunks.groupBy("file_name").agg(F.array(
        passed(1, ~F.col("already"), F.col("committed_first")),
        passed(2, F.col("retried"), F.coalesce("retry_committed", F.lit(False)))).alias("passes"))
    return passes.select("file_name", F.inline("passes")).where((F.col("pass_no") == 1) | (F.col("tried") > 0))


def reconcile(result: LoadResult) -> DataFrame:
    """Per-load counts that prove nothing was lost or doubled."""
    rows = result.rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count(F.when(F.col("loaded"), 1)).alias("loaded_rows"),
        F.count(F.when(~F.col("loaded"), 1)).alias("rejected_rows"))
    chunks = result.chunks.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("int").alias("chunks"),
        F.count(F.when(~F.col("committed"), 1)).cast("int").alias("rejected_chunks"))
    return rows.join(chunks, "file_name").select(
        "file_name", "input_rows", "chunks", "loaded_rows", "rejected_rows", "rejected_chunks")


# --- Reference SQL (DuckDB) -------------------------------------------------------

NULL_TOKENS_SQL = ("'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
                   "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'")

PROJECT_COLUMNS_SQL = "SELECT file_name, row_no, coluna_1, coluna_2, coluna_3 FROM load_rows"

CSV_TEXT_SCAN_SQL = f"""
SELECT file_name, row_no,
  CASE WHEN coluna_1 IN ({NULL_TOKENS_SQL}) THEN NULL ELSE coluna_1 END AS coluna_1,
  CASE WHEN coluna_2 IN ({NULL_TOKENS_SQL}) THEN NULL ELSE coluna_2 END AS coluna_2,
  CASE WHEN coluna_3 IN ({NULL_TOKENS_SQL}) THEN NULL ELSE coluna_3 END AS coluna_3,
  CASE WHEN cpf IN ({NULL_TOKENS_SQL}) THEN NULL ELSE cpf END AS cpf
FROM load_rows"""

CSV_TYPED_SCAN_SQL = f"""
WITH t AS (
  SELECT file_name, row_no, CASE WHEN cpf IN ({NULL_TOKENS_SQL}) THEN NULL ELSE cpf END AS cpf,
         CASE WHEN coluna_3 IN ({NULL_TOKENS_SQL}) THEN NULL ELSE coluna_3 END AS c3
  FROM load_rows
), f AS (
  SELECT file_name, coalesce(bool_and(regexp_full_match(c3, '[+-]?[0-9]+') AND TRY_CAST(c3 AS BIGINT) IS NOT NULL)
                             FILTER (WHERE c3 IS NOT NULL), true) AS whole
  FROM t GROUP BY file_name
)
SELECT file_name, row_no, cpf,
       CASE WHEN whole THEN CAST(TRY_CAST(c3 AS BIGINT) AS VARCHAR) ELSE c3 END AS coluna_3_text
FROM t JOIN f USING (file_name)"""

# Day-first dates: Y-M-D or D/M/Y with four-digit year >= 1, optional whitespace + valid time.
DATE_PARSE_SQL = r"""
WITH m AS (
  SELECT *, regexp_extract(coluna_1, '^(\d{4})-(\d{1,2})-(\d{1,2})(?:\s+(\d{1,2}):(\d{1,2}):(\d{1,2}))?$',
                           ['y', 'm', 'd', 'hh', 'mi', 'ss']) AS a,
            regexp_extract(coluna_1, '^(\d{1,2})/(\d{1,2})/(\d{4})(?:\s+(\d{1,2}):(\d{1,2}):(\d{1,2}))?$',
                           ['d', 'm', 'y', 'hh', 'mi', 'ss']) AS b
  FROM load_rows
), p AS (
  SELECT *, CASE WHEN a.y <> '' AND TRY_CAST(a.y AS INT) >= 1
                      AND (a.hh = '' OR (TRY_CAST(a.hh AS INT) <= 23 AND TRY_CAST(a.mi AS INT) <= 59 AND TRY_CAST(a.ss AS INT) <= 59))
                 THEN TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(a.y AS INT), TRY_CAST(a.m AS INT), TRY_CAST(a.d AS INT)) AS DATE) END AS da,
            CASE WHEN b.y <> '' AND TRY_CAST(b.y AS INT) >= 1
                      AND (b.hh = '' OR (TRY_CAST(b.hh AS INT) <= 23 AND TRY_CAST(b.mi AS INT) <= 59 AND TRY_CAST(b.ss AS INT) <= 59))
                 THEN TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(b.y AS INT), TRY_CAST(b.m AS INT), TRY_CAST(b.d AS INT)) AS DATE) END AS db
  FROM m
)
"""

PARSE_DATE_MULTI_SQL = DATE_PARSE_SQL + """
SELECT file_name, row_no, coalesce(da, db) AS as_date,
       CASE WHEN coalesce(da, db) IS NOT NULL THEN strftime(coalesce(da, db), '%Y-%m-%d') ELSE coluna_1 END AS as_text
FROM p"""

DATE_PARSE_QUALITY_SQL = DATE_PARSE_SQL + f"""
SELECT file_name,
       count(*) FILTER (WHERE coalesce(da, db) IS NOT NULL) AS parsed,
       count(*) FILTER (WHERE coalesce(da, db) IS NULL AND coluna_1 IS NOT NULL AND coluna_1 NOT IN ({NULL_TOKENS_SQL})) AS unparsed,
       count(*) FILTER (WHERE coluna_1 IS NULL OR coluna_1 IN ({NULL_TOKENS_SQL})) AS missing
FROM p GROUP BY file_name"""

STRINGIFY_COLUMN_SQL = f"""
SELECT file_name, row_no, CASE WHEN coluna_2 IS NULL OR coluna_2 IN ({NULL_TOKENS_SQL}) THEN 'nan' ELSE coluna_2 END AS coluna_2
FROM load_rows"""

LOAD_CHUNK_ASSIGN_SQL = """
WITH r AS (
  SELECT file_name, row_no, row_number() OVER (PARTITION BY file_name ORDER BY row_no) - 1 AS i,
         count(*) OVER (PARTITION BY file_name) AS n
  FROM load_rows
), k AS (SELECT *, greatest(1, n // 100) AS k FROM r),
q AS (SELECT *, n // k AS q, n % k AS rr FROM k)
SELECT file_name, row_no,
       CAST(CASE WHEN i < rr * (q + 1) THEN i // (q + 1) ELSE rr + (i - rr * (q + 1)) // q END AS INTEGER) AS chunk_no,
       CAST(CASE WHEN (CASE WHEN i < rr * (q + 1) THEN i // (q + 1) ELSE rr + (i - rr * (q + 1)) // q END) < rr
                 THEN q + 1 ELSE q END AS INTEGER) AS chunk_rows
FROM q"""

# A chunk commits when none of its rows breaks the target: coluna_3 must be a whole
# number and coluna_1, when present, a day-first date. Failures come from the rows,
# so the retry fails the same chunks again.
TEXT_LOAD_SQL = DATE_PARSE_SQL.replace("FROM load_rows", f"""FROM (
  SELECT file_name, row_no,
         CASE WHEN coluna_1 IN ({NULL_TOKENS_SQL}) THEN NULL ELSE coluna_1 END AS coluna_1,
         CASE WHEN coluna_2 IN ({NULL_TOKENS_SQL}) THEN NULL ELSE coluna_2 END AS coluna_2,
         CASE WHEN coluna_3 IN ({NULL_TOKENS_SQL}) THEN NULL ELSE coluna_3 END AS coluna_3,
         CASE WHEN cpf IN ({NULL_TOKENS_SQL}) THEN NULL ELSE cpf END AS cpf
  FROM load_rows)""", 1) + """
, c AS (
  SELECT p.*, ch.chunk_no,
         (coluna_3 IS NULL OR NOT regexp_full_match(coluna_3, '[+-]?[0-9]+') OR TRY_CAST(coluna_3 AS BIGINT) IS NULL
          OR (coluna_1 IS NOT NULL AND coalesce(da, db) IS NULL)) AS bad
  FROM p JOIN (""" + LOAD_CHUNK_ASSIGN_SQL + """) ch USING (file_name, row_no)
), chunks AS (
  SELECT file_name, chunk_no, count(*) AS rows, NOT bool_or(bad) AS committed FROM c GROUP BY file_name, chunk_no
)
"""

TEXT_CSV_LOAD_SQL = TEXT_LOAD_SQL + """
SELECT c.file_name, c.row_no, c.chunk_no, chunks.committed AS loaded FROM c JOIN chunks USING (file_name, chunk_no)"""

LOAD_TABLE_APPEND_SQL = TEXT_LOAD_SQL + """
SELECT file_name, chunk_no, CAST(rows AS INTEGER) AS rows, committed FROM chunks"""

LOAD_RETRY_SQL = TEXT_LOAD_SQL + """
SELECT file_name, chunk_no, CAST(rows AS INTEGER) AS rows, false AS retry_committed FROM chunks WHERE NOT committed"""

UNION_FAILED_CHUNKS_SQL = TEXT_LOAD_SQL + """
SELECT c.file_name, c.row_no, c.chunk_no FROM c JOIN chunks USING (file_name, chunk_no) WHERE NOT chunks.committed"""

LOAD_RECONCILIATION_SQL = TEXT_LOAD_SQL + """
SELECT c.file_name, count(*) AS input_rows, CAST(count(DISTINCT c.chunk_no) AS INTEGER) AS chunks,
       count(*) FILTER (WHERE chunks.committed) AS loaded_rows, count(*) FILTER (WHERE NOT chunks.committed) AS rejected_rows,
       CAST(count(DISTINCT c.chunk_no) FILTER (WHERE NOT chunks.committed) AS INTEGER) AS rejected_chunks
FROM c JOIN chunks USING (file_name, chunk_no) GROUP BY c.file_name"""

# Month-first timestamps: ISO date with optional 'T'/space time, or M/D/Y with optional time.
COERCE_TIMESTAMP_SQL = r"""
WITH m AS (
  SELECT *, regexp_extract(coluna_1, '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{1,2}):(\d{1,2}))?$',
                           ['y', 'm', 'd', 'hh', 'mi', 'ss']) AS a,
            regexp_extract(coluna_1, '^(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{1,2}):(\d{1,2}))?$',
                           ['m', 'd', 'y', 'hh', 'mi', 'ss']) AS b
  FROM load_rows
), t AS (
  SELECT *, CASE WHEN a.y <> '' AND TRY_CAST(a.y AS INT) >= 1 AND (a.hh = '' OR (TRY_CAST(a.hh AS INT) <= 23
                      AND TRY_CAST(a.mi AS INT) <= 59 AND TRY_CAST(a.ss AS INT) <= 59))
                 THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d', TRY_CAST(a.y AS INT), TRY_CAST(a.m AS INT),
                      TRY_CAST(a.d AS INT), coalesce(TRY_CAST(a.hh AS INT), 0), coalesce(TRY_CAST(a.mi AS INT), 0),
                      coalesce(TRY_CAST(a.ss AS INT), 0)) AS TIMESTAMP) END AS ta,
            CASE WHEN b.y <> '' AND TRY_CAST(b.y AS INT) >= 1 AND (b.hh = '' OR (TRY_CAST(b.hh AS INT) <= 23
                      AND TRY_CAST(b.mi AS INT) <= 59 AND TRY_CAST(b.ss AS INT) <= 59))
                 THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d', TRY_CAST(b.y AS INT), TRY_CAST(b.m AS INT),
                      TRY_CAST(b.d AS INT), coalesce(TRY_CAST(b.hh AS INT), 0), coalesce(TRY_CAST(b.mi AS INT), 0),
                      coalesce(TRY_CAST(b.ss AS INT), 0)) AS TIMESTAMP) END AS tb
  FROM m
)
SELECT file_name, row_no, coalesce(ta, tb) AS ts FROM t"""

# The typed load fails a chunk only for a COLUNA_3 that is not a whole number.
TYPED_CSV_LOAD_SQL = f"""
WITH c AS (
  SELECT l.file_name, l.row_no, ch.chunk_no,
         (coluna_3 IS NULL OR coluna_3 IN ({NULL_TOKENS_SQL}) OR NOT regexp_full_match(coluna_3, '[+-]?[0-9]+')
          OR TRY_CAST(coluna_3 AS BIGINT) IS NULL) AS bad
  FROM load_rows l JOIN ({LOAD_CHUNK_ASSIGN_SQL}) ch USING (file_name, row_no)
), chunks AS (SELECT file_name, chunk_no, NOT bool_or(bad) AS committed FROM c GROUP BY file_name, chunk_no)
SELECT c.file_name, c.row_no, c.chunk_no, chunks.committed AS loaded FROM c JOIN chunks USING (file_name, chunk_no)"""

# Rows of the chunks rejected by the text load, with cleaned values (the database
# error text is left out: it is whatever the database says).
LOAD_DEAD_LETTER_ROWS_SQL = TEXT_LOAD_SQL + """
SELECT c.file_name, c.row_no, c.chunk_no,
       CASE WHEN coalesce(da, db) IS NOT NULL THEN strftime(coalesce(da, db), '%Y-%m-%d') ELSE coluna_1 END AS coluna_1,
       coluna_2, coluna_3, cpf
FROM c JOIN chunks USING (file_name, chunk_no) WHERE NOT chunks.committed"""

LOAD_ROW_NUMBERING_SQL = """
SELECT file_name, count(*) AS rows, min(row_no) AS first_row, max(row_no) AS last_row,
       max(row_no) - min(row_no) + 1 - count(DISTINCT row_no) AS missing_rows,
       count(*) - count(DISTINCT row_no) AS repeated_rows
FROM load_rows GROUP BY file_name"""
