"""Workbook jobs over the ``workbooks`` table (one row per stored .xlsx file)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators.partitioning import spread
from lakeloom.session import new_shared_path, read_table
from lakeloom.sources import workbooks as X


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "workbooks"))


def xlsx_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of every sheet as cell texts, formulas as their text."""
    return X.sheet_rows(_files(spark, data_dir), formulas=True)


def xlsx_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """First sheet of every workbook as a table in long form."""
    return X.table_from_first_sheet(_files(spark, data_dir))


def workbook_sheet_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sheet with its size, or the error that stopped it."""
    return X.sheet_inventory(_files(spark, data_dir)).select("path", "sheet", "sheet_no", "rows", "columns", "ok")


def csv_name(book: Column, sheet: Column) -> Column:
    """``<book>-<sheet>.csv``."""
    return F.concat(X.book_name(book), F.lit("-"), sheet, F.lit(".csv"))


def csv_lines(rows: DataFrame) -> DataFrame:
    """``(path, sheet, csv_name, line_no, line)`` for every row of every readable sheet."""
    return rows.where(F.col("error").isNull() & (F.col("row_no") > 0)).select(
        F.col("book").alias("path"), "sheet", csv_name(F.col("book"), F.col("sheet")).alias("csv_name"),
        F.col("row_no").alias("line_no"), X.csv_line(F.col("cells")).alias("line"))


def parsed_once(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Every sheet row of every workbook, written to ``<out_dir>/rows`` and read from there."""
    X.sheet_rows(_files(spark, data_dir), formulas=True, mark_empty=True).write.mode("errorifexists").parquet(
        f"{out_dir}/rows")
    return spark.read.parquet(f"{out_dir}/rows")


def write_csv_files(rows: DataFrame, out_dir: str) -> None:
    """Write one CSV data set per readable sheet, CRLF line ends.

    Its folder is ``book=<path>/csv_name=<book>-<sheet>.csv``, so books of the same name in
    different folders stay apart. Lines are range-partitioned: a large sheet spreads over
    several tasks whose part files, in name order, hold its lines in order. A sheet without
    rows gets an empty file.
    """
    (csv_lines(rows).select(F.col("path").alias("book"), "csv_name", "line_no", "line")
     .repartitionByRange("book", "csv_name", "line_no").sortWithinPartitions("book", "csv_name", "line_no")
     .select("book", "csv_name", "line").write.mode("errorifexists").partitionBy("book", "csv_name")
     .option("lineSep", "\r\n").text(out_dir))
    # Spark writes no file without a line, so the few empty ones are made here.
    jvm = rows.sparkSession._jvm
    names = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    hadoop = rows.sparkSession._jsc.hadoopConfiguration()
    empty = rows.where(F.col("row_no") == 0).select("book", csv_name(F.col("book"), F.col("sheet")).alias("csv_name"))
    for row in empty.toLocalIterator():
        folder = "/".join(names.getPartitionPathString(key, row[key]) for key in ("book", "csv_name"))
        path = jvm.org.apache.hadoop.fs.Path(f"{out_dir}/{folder}/part-00000.txt")
        path.getFileSystem(hadoop).create(path).close()


def failures(rows: DataFrame) -> DataFrame:
    """Sheets and books that could not be read, with their error."""
    return rows.where(F.col("error").isNotNull()).select(F.col("book").alias("path"), "sheet", "sheet_no", "error")


def xlsx_to_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every readable sheet as '<book>-<sheet>.csv' and return the written lines.

    Sheets and books that cannot be read are reported in ``<out_dir>/failures``.
    """
    out_dir = out_dir or new_shared_path(spark, "xlsx_csv")
    rows = parsed_once(spark, data_dir, out_dir)
    write_csv_files(rows, f"{out_dir}/csv")
    failures(rows).write.mode("errorifexists").parquet(f"{out_dir}/failures")
    return csv_lines(rows).select("csv_name", "line_no", "line")


def workbook_folder_to_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Convert every sheet to CSV and report each sheet's line count or error."""
    out_dir = out_dir or new_shared_path(spark, "workbook_csv")
    rows = parsed_once(spark, data_dir, out_dir)
    write_csv_files(rows, f"{out_dir}/csv")
    sheets = rows.groupBy("book", "sheet_no", "sheet").agg(
        F.max("row_no").alias("lines"), F.max("error").alias("error"))
    return sheets.select(F.col("book").alias("path"), "sheet",
                         csv_name(F.col("book"), F.col("sheet")).alias("csv_name"), "lines", "error")
