"""Jobs over CSV files as delivered (``csv_deliveries``): shop exports and extracts."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators.column_types import column_summaries, column_types, date_orders, typed_text
from lakeloom.operators.heavy_hitters import best_of_periods, summarise
from lakeloom.operators.table_files import write_tables
from lakeloom.session import new_shared_path, read_table
from lakeloom.sources.deliveries import (DELIVERY, export_rows, extract_cells, extract_columns, extract_lines,
                                         extract_records, latest_deliveries, matched_headers, sales_deliveries)
from lakeloom.sources.headers import MATCHED

TEXT_COLUMNS = ["cpf"]  # identifiers whose leading zeros matter


def export_header_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the headers of every delivered export fit the expected columns."""
    return matched_headers(sales_deliveries(read_table(spark, data_dir, "csv_deliveries")))


def shop_exports_to_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the latest delivery of every shop export as one clean table and return it.

    The table goes to ``<out_dir>/sales``; headers that found no column, or no clear one, are
    listed in ``<out_dir>/unmatched_headers``.
    """
    out_dir = out_dir or new_shared_path(spark, "shop_exports")
    lines = latest_deliveries(sales_deliveries(read_table(spark, data_dir, "csv_deliveries")))
    matched_headers(lines).where(F.col("outcome") != MATCHED).write.mode("errorifexists").parquet(
        f"{out_dir}/unmatched_headers")
    export_rows(lines).drop("sent_at").write.mode("errorifexists").parquet(f"{out_dir}/sales")
    return spark.read.parquet(f"{out_dir}/sales")


def best_sellers_by_period(spark: SparkSession, data_dir: str, summary_dir: str | None = None) -> DataFrame:
    """The ten best-selling products of every month, quarter and year, and overall."""
    summary_dir = summary_dir or new_shared_path(spark, "sales_summaries")
    add_sales_summaries(read_table(spark, data_dir, "csv_deliveries"), summary_dir)
    return best_sellers_from(sales_summaries(spark, summary_dir))


def sales_summaries(spark: SparkSession, summary_dir: str) -> DataFrame:
    """The stored summaries: units of each file's best-selling products per month.

    A delivery without any sale has one row without a product.
    """
    return spark.read.schema("file_name string, sent_at timestamp, month date, product string, units long").parquet(
        f"{summary_dir}/*")


def add_sales_summaries(lines: DataFrame, summary_dir: str) -> None:
    """Summarise the deliveries that ``summary_dir`` doesn't hold yet; stored ones aren't read again."""
    spark = lines.sparkSession
    exports = sales_deliveries(lines)
    try:
        exports = exports.join(sales_summaries(spark, summary_dir).select(*DELIVERY).distinct(), DELIVERY, "left_anti")
    except AnalysisException:
        pass  # nothing is stored yet
    sold = export_rows(exports).where(
        F.col("data").isNotNull() & F.col("produto").isNotNull() & (F.col("quantidade_vendida") > 0)).select(
        *DELIVERY, F.trunc("data", "month").alias("month"), F.col("produto").alias("product"),
        F.col("quantidade_vendida").alias("units"))
    summaries = summarise(sold, [*DELIVERY, "month"], "product", "units")
    exports.select(*DELIVERY).distinct().join(summaries, DELIVERY, "left").write.parquet(f"{summary_dir}/{uuid.uuid4().hex}")


def best_sellers_from(summaries: DataFrame) -> DataFrame:
    """Answer every period from the summaries of each file's latest delivery."""
    latest = latest_deliveries(summaries).where(F.col("product").isNotNull())
    return best_of_periods(latest, "month", "product", "units")


def extract_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each extract writes its dates day first or month first, or holds both."""
    records = extract_records(extract_lines(read_table(spark, data_dir, "csv_deliveries")))
    columns = extract_columns(records)
    summaries = column_summaries(extract_cells(records), ["file_name"]).join(columns, ["file_name", "position"], "left_semi")
    files = columns.select("file_name").distinct()
    return files.join(date_orders(summaries, ["file_name"]), "file_name", "left").fillna(0, ["day_first", "month_first"])


def extracts_to_typed_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Find every column's type in every extract and write the extracts as typed tables.

    Extracts with the same columns, types and date order share a table,
    ``<out_dir>/tables/<layout>``, with ``file_name`` and ``record_no`` beside their columns.
    Returns the extracts' columns; ``<out_dir>/columns`` also names their tables.
    """
    out_dir = out_dir or new_shared_path(spark, "extracts")
    extract_records(extract_lines(read_table(spark, data_dir, "csv_deliveries"))).write.parquet(f"{out_dir}/records")
    records = spark.read.parquet(f"{out_dir}/records")
    columns = extract_columns(records)
    summaries = column_summaries(extract_cells(records), ["file_name"]).join(columns, ["file_name", "position"], "left_semi")
    typed = column_types(columns, summaries, ["file_name"], TEXT_COLUMNS)
    column = F.struct("position", "column_name", "column_type", "date_order")
    layouts = typed.groupBy("file_name").agg(F.sha1(F.to_json(F.array_sort(F.collect_list(column)))).alias("layout"))
    typed.join(layouts, "file_name").write.parquet(f"{out_dir}/columns")
    found = spark.read.parquet(f"{out_dir}/columns")
    write_typed_tables(records.where(F.col("record_no") > 0), found, out_dir)
    return found.select("file_name", "position", "column_name", "column_type", "filled", "first_day", "last_day")


def write_typed_tables(records: DataFrame, columns: DataFrame, out_dir: str) -> None:
    """Write the records of each layout as one table, all tables in one job.

    ``<out_dir>/table_files`` lists the files written.
    """
    column = F.struct("position", "column_name", "column_type", "date_order")
    layouts = columns.groupBy("file_name", "layout").agg(F.array_sort(F.collect_list(column)).alias("columns"))
    values = F.transform("columns", lambda one: typed_text(
        F.get("fields", one.position - 1), one.column_type, one.date_order))
    typed = records.join(layouts, "file_name").select(
        "layout", "file_name", "record_no", F.to_json("columns").alias("columns"), values.alias("values"))
    write_tables(typed, f"{out_dir}/tables").write.parquet(f"{out_dir}/table_files")
