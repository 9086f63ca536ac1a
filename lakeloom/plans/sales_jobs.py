"""Sales jobs over the ``sales_lines`` table (one row per line of an exported file).

Each job selects the files whose name contains ``Vendas``, aligns every file to its
own header by column name, and computes one report. The SQL constants below state
the same results for DuckDB over the same tables and are used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.operators import sales
from lakeloom.functions.dates import parse_date_multi
from lakeloom.functions.keys import ENCODE_ERROR, surrogate_key_from_text
from lakeloom.functions.web import is_json_object, json_field
from lakeloom.plans.key_jobs import ENCODED_HEX_SQL, guid_sql
from lakeloom.session import new_shared_path, read_table
from lakeloom.sources.sales_files import (SALES_COLUMNS, file_inventory, sales_rows_from_lines,
                                          typed_sales_rows)


def _text_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_rows_from_lines(read_table(spark, data_dir, "sales_lines"))


def _typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_sales_rows(_text_rows(spark, data_dir))


def csv_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected files stacked by header name, with numbers typed."""
    rows = _text_rows(spark, data_dir)
    return rows.select(
        "file_name", F.col("line_no").cast("int").alias("line_no"), "produto", "loja",
        F.col("quantidade_vendida").try_cast("bigint").alias("quantidade_vendida"),
        F.col("preco_unitario").try_cast("decimal(18,2)").alias("preco_unitario"),
        "observacao")


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected files stacked by header name, every column as text."""
    return _text_rows(spark, data_dir).withColumn("line_no", F.col("line_no").cast("int"))


def line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sales line with its revenue."""
    return _typed_rows(spark, data_dir).select(
        "file_name", F.col("line_no").cast("int").alias("line_no"), "quantity", "unit_price", "revenue")


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity, unit price and revenue summed per store."""
    return sales.store_totals(_typed_rows(spark, data_dir))


def quantity_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per product, ranked from the best seller."""
    return sales.quantity_by_product(_typed_rows(spark, data_dir))


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per product, ranked from the highest."""
    return sales.revenue_by_product(_typed_rows(spark, data_dir))


def revenue_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per store in store-name order."""
    return sales.revenue_by_store(_typed_rows(spark, data_dir))


def _dated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "sales_dated_lines")
    rows = typed_sales_rows(sales_rows_from_lines(lines, columns={**SALES_COLUMNS, "Data": "data"}))
    return rows.withColumn("sale_date", parse_date_multi(F.col("data")))


def revenue_by_store_and_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per store and month, from the exports that carry a sale date."""
    return sales.revenue_by_store_and_month(_dated_rows(spark, data_dir))


def dollar_quotes(replies: DataFrame) -> DataFrame:
    """Reais per dollar as last known on each day with a usable reply (``day``, ``quote``)."""
    text = json_field(F.col("body"), "$.USDBRL.bid")
    quotes = replies.where((F.col("status") == 200) & is_json_object(F.col("body"))).select(
        "fetched_at", F.btrim(text).try_cast("double").alias("quote")).where(
        (F.col("quote") > 0) & (F.col("quote") < float("inf")))
    return quotes.groupBy(F.to_date("fetched_at").alias("day")).agg(
        F.max_by("quote", F.struct("fetched_at", "quote")).alias("quote"))


def store_revenue_in_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per store in US dollars, each sale at the last quote known on its day.

    Sales are first added up per store and day. The calendar, with one row per day, carries the
    last quote forward.
    """
    daily = _dated_rows(spark, data_dir).where(F.col("store").isNotNull() & F.col("sale_date").isNotNull()).groupBy(
        "store", F.col("sale_date").alias("day")).agg(F.sum("revenue").alias("revenue"))
    quotes = dollar_quotes(read_table(spark, data_dir, "quote_log"))
    days = daily.select("day").distinct().join(quotes, "day", "full")
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = days.select("day", F.last("quote", ignorenulls=True).over(so_far).alias("quote"))
    return daily.join(known, "day").groupBy("store").agg(
        F.coalesce(F.sum(F.col("revenue").cast("double") / F.col("quote")), F.lit(0.0)).alias("revenue_usd"),
        F.coalesce(F.sum(F.when(F.col("quote").isNull(), F.col("revenue"))), F.lit(0)).cast("decimal(38,2)").alias("unconverted"))


def sales_fact_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The sales fact table: one row per complete line of the dated exports.

    Products and stores are named by their surrogate keys. Lines without a date, product,
    store, quantity or price go to ``<out_dir>/quarantine``; the facts go to
    ``<out_dir>/facts``, and both add up to the data lines.
    """
    out_dir = out_dir or new_shared_path(spark, "sales_facts")
    rows = _dated_rows(spark, data_dir)
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in
                                        ("sale_date", "product", "store", "quantity", "unit_price")]))
    rows.withColumn("missing", missing).where(F.size("missing") > 0).write.mode("errorifexists").parquet(
        f"{out_dir}/quarantine")
    rows.where(F.size(missing) == 0).select(
        "file_name", F.col("line_no").cast("int").alias("line_no"), "sale_date",
        surrogate_key_from_text(F.col("product")).alias("product_sk"),
        surrogate_key_from_text(F.col("store")).alias("store_sk"), "quantity", "revenue",
    ).write.mode("errorifexists").parquet(f"{out_dir}/facts")
    return spark.read.parquet(f"{out_dir}/facts")


def sort_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products ordered by revenue, highest first, rows in position order."""
    return sales.revenue_by_product(_typed_rows(spark, data_dir)).orderBy("position")


def sort_by_group_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores with their units, in ascending store order."""
    return sales.quantity_by_store(_typed_rows(spark, data_dir)).orderBy("position")


def revenue_by_product_and_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue per (store, product)."""
    return sales.revenue_by_product_and_store(_typed_rows(spark, data_dir))


def best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best product by units, by revenue, and best store by revenue."""
    return sales.best_sellers(_typed_rows(spark, data_dir))


def sales_folder_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the three reports, each as a table ``<out_dir>/<report>``, and return them stacked."""
    out_dir = out_dir or new_shared_path(spark, "sales_report")
    written = []
    for name, report in sales.sales_reports(_typed_rows(spark, data_dir)).items():
        report.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
        written.append(f"{out_dir}/{name}")
    return spark.read.parquet(*written)


def sales_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file of the folder, whether it is read, its header and data-line count."""
    return file_inventory(read_table(spark, data_dir, "sales_lines"))


def product_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product with its surrogate key and the first file naming it."""
    rows = _text_rows(spark, data_dir).where(F.col("produto").isNotNull())
    products = rows.groupBy(F.col("produto").alias("product")).agg(
        F.min("file_name").alias("first_file"))
    return products.select("product", surrogate_key_from_text(F.col("product")).alias("sk"), "first_file")


def store_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores written in more than one way (letter case, surrounding spaces).

    A data-quality report: every exact store text whose case-folded, trimmed form
    is shared with another text, with its line count and revenue, so the team can
    decide which spelling to keep before the store reports are trusted.
    """
    return sales.store_variants(_typed_rows(spark, data_dir))


def sales_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines of selected files that repeat the line just before them.

    Exports sometimes hold the same sale twice in a row; the reports count both,
    and this list shows where it happens. Found with an equi-join of each line to
    the previous line number of the same file (no per-file window).
    """
    lines = read_table(spark, data_dir, "sales_lines").where(F.col("file_name").contains("Vendas"))
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != "")).select("file_name", "line_no", "line")
    previous = data.select("file_name", (F.col("line_no") + 1).alias("line_no"), F.col("line").alias("prev"))
    return data.join(previous, ["file_name", "line_no"]).where(F.col("line") == F.col("prev")).select(
        "file_name", F.col("line_no").cast("int").alias("line_no"), "line")


# --- Reference SQL (DuckDB) -------------------------------------------------------

_PRODUCT_HEX = ENCODED_HEX_SQL.format(s="product")

# Sales rows: files named with 'Vendas', each line split into CSV fields (quoted
# fields unquoted, doubled quotes undone), fields picked by the file's header names.
SALES_ROWS_SQL = r"""
WITH chosen AS (
  SELECT file_name, line_no, line FROM sales_lines WHERE contains(file_name, 'Vendas')
), parsed AS (
  SELECT file_name, line_no,
         list_transform(regexp_extract_all(line, '("(?:[^"]|"")*"|[^,]*)(,|$)', 1),
           lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
  FROM chosen WHERE line_no = 1 OR line <> ''
), hdr AS (
  SELECT file_name, fields AS header FROM parsed WHERE line_no = 1
), text_rows AS (
  SELECT p.file_name, CAST(p.line_no AS INTEGER) AS line_no,
         nullif(p.fields[list_position(h.header, 'Produto')], '') AS produto,
         nullif(p.fields[list_position(h.header, 'Loja')], '') AS loja,
         nullif(p.fields[list_position(h.header, 'Quantidade Vendida')], '') AS quantidade_vendida,
         nullif(p.fields[list_position(h.header, 'Preco Unitario')], '') AS preco_unitario,
         nullif(p.fields[list_position(h.header, 'Observacao')], '') AS observacao
  FROM parsed p JOIN hdr h USING (file_name) WHERE p.line_no > 1
), typed AS (
  SELECT file_name, line_no, produto AS product, loja AS store,
         TRY_CAST(quantidade_vendida AS BIGINT) AS quantity,
         TRY_CAST(preco_unitario AS DECIMAL(18,2)) AS unit_price,
         CAST(CAST(TRY_CAST(quantidade_vendida AS BIGINT) AS DECIMAL(20,0))
              * TRY_CAST(preco_unitario AS DECIMAL(18,2)) AS DECIMAL(38,2)) AS revenue
  FROM text_rows
)
"""

UNION_BY_NAME_SQL = SALES_ROWS_SQL + "SELECT * FROM text_rows"

CSV_FOLDER_SCAN_SQL = SALES_ROWS_SQL + """
SELECT file_name, line_no, produto, loja, TRY_CAST(quantidade_vendida AS BIGINT) AS quantidade_vendida,
       TRY_CAST(preco_unitario AS DECIMAL(18,2)) AS preco_unitario, observacao FROM text_rows"""

LINE_REVENUE_SQL = SALES_ROWS_SQL + "SELECT file_name, line_no, quantity, unit_price, revenue FROM typed"

GROUP_SUM_SQL = SALES_ROWS_SQL + """
SELECT store, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(unit_price), 0) AS DECIMAL(38,2)) AS unit_price,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS revenue
FROM typed WHERE store IS NOT NULL GROUP BY store"""

QUANTITY_BY_PRODUCT_SQL = SALES_ROWS_SQL + """
SELECT product, quantity, CAST(row_number() OVER (ORDER BY quantity DESC, product) AS INTEGER) AS position
FROM (SELECT product, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
      FROM typed WHERE product IS NOT NULL GROUP BY product)"""

REVENUE_BY_PRODUCT_SQL = SALES_ROWS_SQL + """
SELECT product, revenue, CAST(row_number() OVER (ORDER BY revenue DESC, product) AS INTEGER) AS position
FROM (SELECT product, CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS revenue
      FROM typed WHERE product IS NOT NULL GROUP BY product)"""

REVENUE_BY_STORE_SQL = SALES_ROWS_SQL + """
SELECT store, revenue, CAST(row_number() OVER (ORDER BY store) AS INTEGER) AS position
FROM (SELECT store, CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS revenue
      FROM typed WHERE store IS NOT NULL GROUP BY store)"""

QUANTITY_BY_STORE_SQL = SALES_ROWS_SQL + """
SELECT store, quantity, CAST(row_number() OVER (ORDER BY store) AS INTEGER) AS position
FROM (SELECT store, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
      FROM typed WHERE store IS NOT NULL GROUP BY store)"""

REVENUE_BY_PRODUCT_AND_STORE_SQL = SALES_ROWS_SQL + """
SELECT store, product, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS revenue
FROM typed WHERE store IS NOT NULL AND product IS NOT NULL GROUP BY store, product"""

BEST_SELLERS_SQL = SALES_ROWS_SQL + """
, p AS (SELECT product AS key, coalesce(sum(quantity), 0) AS q, coalesce(sum(revenue), 0) AS r
        FROM typed WHERE product IS NOT NULL GROUP BY product)
, s AS (SELECT store AS key, coalesce(sum(revenue), 0) AS r FROM typed WHERE store IS NOT NULL GROUP BY store)
SELECT 'top_quantity_product' AS question, key, CAST(q AS DECIMAL(38,2)) AS value
  FROM (SELECT * FROM p ORDER BY q DESC, key LIMIT 1)
UNION ALL
SELECT 'top_revenue_product', key, CAST(r AS DECIMAL(38,2)) FROM (SELECT * FROM p ORDER BY r DESC, key LIMIT 1)
UNION ALL
SELECT 'top_revenue_store', key, CAST(r AS DECIMAL(38,2)) FROM (SELECT * FROM s ORDER BY r DESC, key LIMIT 1)"""

SALES_FOLDER_REPORT_SQL = SALES_ROWS_SQL + """
, p AS (SELECT product AS key, CAST(coalesce(sum(quantity), 0) AS DECIMAL(38,2)) AS q,
               CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS r
        FROM typed WHERE product IS NOT NULL GROUP BY product)
, s AS (SELECT store AS key, CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS r
        FROM typed WHERE store IS NOT NULL GROUP BY store)
SELECT 'quantity_by_product' AS report, key, q AS value,
       CAST(row_number() OVER (ORDER BY q DESC, key) AS INTEGER) AS position FROM p
UNION ALL
SELECT 'revenue_by_product', key, r, CAST(row_number() OVER (ORDER BY r DESC, key) AS INTEGER) FROM p
UNION ALL
SELECT 'revenue_by_store', key, r, CAST(row_number() OVER (ORDER BY key) AS INTEGER) FROM s"""

SALES_FILE_INVENTORY_SQL = """
SELECT file_name, contains(file_name, 'Vendas') AS selected,
       max(CASE WHEN line_no = 1 THEN line END) AS header,
       CAST(count(CASE WHEN line_no > 1 AND line <> '' THEN 1 END) AS BIGINT) AS data_lines
FROM sales_lines GROUP BY file_name"""

SALES_STREAM_REPORT_SQL = SALES_ROWS_SQL + """
SELECT 'quantity_by_product' AS report, product AS key, CAST(coalesce(sum(quantity), 0) AS DECIMAL(38,2)) AS value
FROM typed WHERE product IS NOT NULL GROUP BY product
UNION ALL
SELECT 'revenue_by_store', store, CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2))
FROM typed WHERE store IS NOT NULL GROUP BY store"""

STORE_NAME_VARIANTS_SQL = SALES_ROWS_SQL + """
, s AS (SELECT store, count(*) AS lines, CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS revenue
        FROM typed WHERE store IS NOT NULL GROUP BY store)
, k AS (SELECT *, lower(trim(store, ' ')) AS store_key FROM s)
SELECT store_key, store AS variant, lines, revenue FROM k
WHERE store_key IN (SELECT store_key FROM k GROUP BY store_key HAVING count(*) > 1)"""

SALES_REPEATED_LINES_SQL = """
SELECT file_name, CAST(line_no AS INTEGER) AS line_no, line FROM (
  SELECT *, lag(line) OVER (PARTITION BY file_name ORDER BY line_no) AS prev,
            lag(line_no) OVER (PARTITION BY file_name ORDER BY line_no) AS prev_no
  FROM sales_lines WHERE contains(file_name, 'Vendas') AND line_no > 1 AND line <> '')
WHERE line = prev AND prev_no = line_no - 1"""

PRODUCT_DIMENSION_KEYS_SQL = SALES_ROWS_SQL + f"""
, p AS (SELECT produto AS product, min(file_name) AS first_file FROM text_rows WHERE produto IS NOT NULL GROUP BY produto)
SELECT product, CASE WHEN ({_PRODUCT_HEX}) IS NULL THEN '{ENCODE_ERROR}'
                     ELSE {guid_sql(f"md5(unhex({_PRODUCT_HEX}))")} END AS sk, first_file FROM p"""
