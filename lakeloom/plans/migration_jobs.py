"""Schema-migration jobs over the inbound column catalogue and the lake listing.

Inbound jobs read ``column_catalog`` (SQL Server tables to bring in); outbound jobs
read ``lake_columns`` (the listing of lakehouse tables and their columns, one row
per column, with the open error of tables that could not be read).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators import migration as M
from lakeloom.operators.column_types import DECIMAL
from lakeloom.operators.history import HistoryStore
from lakeloom.operators.schema_changes import alter_statements, schema_changes
from lakeloom.session import new_shared_path, read_table
from lakeloom.sources.workbooks import first_sheet_table, sheet_rows


# Raw tables that the spreadsheet catalogue describes.
INGESTED_TABLES = ("file_raw_pedidos", "cadastro", "lookup_requests")


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "column_catalog")


def _listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lake_columns")


def ingest_type_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spark type name of every catalogue column."""
    return M.with_ingest_rules(_catalog(spark, data_dir)).select(
        "table_name", "column_name", "ordinal", "column_type", "spark_type")


def ingest_column_expr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select expression of every catalogue column."""
    return M.with_ingest_rules(_catalog(spark, data_dir)).select(
        "table_name", "column_name", "ordinal", "expr")


def ingest_task_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task name of every source table."""
    return _catalog(spark, data_dir).select("table_name").distinct().select(
        "table_name", M.task_name(F.col("table_name")).alias("task_name"))


def select_list_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The select list of every source table."""
    return M.select_lists(_catalog(spark, data_dir))


def task_manifest_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load manifest: one row per task name."""
    return M.task_manifest(_catalog(spark, data_dir))


def inbound_migration_manifest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the task manifest and write it as a table (to ``out_dir`` or a fresh shared path)."""
    out_dir = out_dir or new_shared_path(spark, "inbound_manifest")
    M.task_manifest(_catalog(spark, data_dir)).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def ingest_dropped_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns each source table loses because their type is not mapped."""
    return M.dropped_columns(_catalog(spark, data_dir))


def catalog_type_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every source type name and its mapping."""
    return M.type_coverage(_catalog(spark, data_dir))


def _raw_pedidos(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = _catalog(spark, data_dir)
    return M.apply_select_list(read_table(spark, data_dir, "file_raw_pedidos"), catalog, "FILE_RAW_PEDIDOS")


def ingest_cast_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """The FILE_RAW_PEDIDOS select list applied to its raw synced table."""
    return _raw_pedidos(spark, data_dir)


def ingest_raw_pedidos(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed ``pedidos`` lakehouse table from its raw synced copy."""
    out_dir = out_dir or new_shared_path(spark, "pedidos")
    _raw_pedidos(spark, data_dir).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def catalog_columns_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lake column catalogue, temporary views skipped, unreadable tables as error rows."""
    return M.catalog_columns(_listing(spark, data_dir))


def qualified_table_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-quoted three-part name of every listed table."""
    return _listing(spark, data_dir).select("table_name").distinct().select(
        "table_name", M.qualified_name(F.col("table_name")).alias("qualified_name"))


def export_cast_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export cast target of every lake column."""
    return M.column_rules(_listing(spark, data_dir)).select("table_name", "ordinal", "column_name", "cast_type")


def export_ddl_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """T-SQL column type of every lake column."""
    return M.column_rules(_listing(spark, data_dir)).select("table_name", "ordinal", "column_name", "ddl_type")


def export_target_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL Server target name of every non-temporary lake table."""
    return M.lake_tables(_listing(spark, data_dir)).select("table_name").distinct().select(
        "table_name", M.target_name(F.col("table_name")).alias("nome_ddl"))


def export_select_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast list and export SELECT of every lake table with columns."""
    return M.export_sql(_listing(spark, data_dir)).select("table_name", "colunas", "select_sql")


def export_ddl_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """CREATE TABLE and guarded DROP TABLE text of every lake table with columns."""
    return M.export_sql(_listing(spark, data_dir)).select("table_name", "create_sql", "drop_sql")


def export_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One status row per lake table with all generated SQL."""
    return M.export_report(_listing(spark, data_dir))


def outbound_migration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outbound report: list tables, skip temporary views, keep going past errors."""
    return M.export_report(_listing(spark, data_dir))


def export_cast_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """``tbl_exemplo_pedidos`` with every column cast to its export type."""
    table = read_table(spark, data_dir, "tbl_exemplo_pedidos")
    return table.select(*M.export_cast_columns(table))


def export_fidelity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of ``tbl_exemplo_pedidos`` that its export would empty, cut or see refused."""
    return M.export_fidelity(read_table(spark, data_dir, "tbl_exemplo_pedidos"))


def workbook_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The column catalogue kept in the first sheets of ``catalog_workbooks``.

    Every workbook is parsed once, into ``<out_dir>/sheets``; those that cannot be read are
    reported in ``<out_dir>/failures`` and add nothing.
    """
    out_dir = out_dir or new_shared_path(spark, "workbook_catalog")
    files = read_table(spark, data_dir, "catalog_workbooks")
    sheet_rows(files, formulas=False, first_sheet_only=True).write.mode("errorifexists").parquet(f"{out_dir}/sheets")
    rows = spark.read.parquet(f"{out_dir}/sheets")
    rows.where(F.col("error").isNotNull()).select("book", "sheet", "error").write.mode("errorifexists").parquet(
        f"{out_dir}/failures")
    columns = {"table_name": "string", "column_name": "string", "column_type": "string", "ordinal": "int"}
    return first_sheet_table(rows, columns).where(F.col("table_name").isNotNull()).select(*columns)


def workbook_catalog_to_select_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The select list of every table in the catalogue kept in spreadsheets."""
    return M.select_lists(workbook_catalog(spark, data_dir))


def target_schema_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Columns that changed between listings of lake tables; the ``ALTER`` text goes to ``out_dir``."""
    out_dir = out_dir or new_shared_path(spark, "schema_changes")
    changes = schema_changes(read_table(spark, data_dir, "lake_column_history"))
    alter_statements(changes).write.mode("errorifexists").parquet(out_dir)
    return changes


def synced_orders_history(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Every period in which an order existed with the same values, from synced source changes.

    Adds the changes to the history kept in ``store_dir``, whose open periods are the current
    orders.
    """
    changes = read_table(spark, data_dir, "raw_pedidos_changes")
    total = F.btrim("total")
    versions = changes.select(
        "id", F.col("_fivetran_synced").alias("at"), (~F.coalesce("_fivetran_deleted", F.lit(False))).alias("present"),
        F.btrim("ativo").try_cast("int").alias("ativo"), "nome",
        F.when(total.rlike(DECIMAL) | total.rlike("(?i)^(nan|[+-]?inf(inity)?)$"), total.try_cast("double")).alias("total"))
    store = HistoryStore(spark, store_dir or new_shared_path(spark, "orders_history"),
                         {"ativo": "int", "nome": "string", "total": "double"})
    store.sync(versions)
    return store.history()


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries on which the spreadsheet catalogue and the source database's differ."""
    return M.catalog_drift(workbook_catalog(spark, data_dir), _catalog(spark, data_dir))


def ingest_catalog_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a typed table for each raw table that the spreadsheet catalogue lists.

    Tables go to ``<out_dir>/<task name in lower case>``. Returns each written column with its
    type, the table's rows and how many of them have a value there.
    """
    out_dir = out_dir or new_shared_path(spark, "ingested")
    raw_tables = {name: read_table(spark, data_dir, name) for name in INGESTED_TABLES}
    catalog = workbook_catalog(spark, data_dir).where(F.lower("table_name").isin(*raw_tables))
    listed = catalog.select("table_name", M.task_name(F.col("table_name")).alias("task")).distinct().collect()
    filled = None
    for table_name, task in sorted(listed):
        path = f"{out_dir}/{task.lower()}"
        M.apply_select_list(raw_tables[table_name.lower()], catalog, table_name).write.mode("errorifexists").parquet(path)
        counts = column_counts(spark.read.parquet(path), table_name)
        filled = counts if filled is None else filled.unionByName(counts)
    if filled is None:
        return spark.createDataFrame([], "table_name string, column_name string, column_type string, "
                                         "rows bigint, filled bigint")
    return filled


def column_counts(table: DataFrame, table_name: str) -> DataFrame:
    """Type, rows and non-null values of every column of a table, in one pass."""
    counts = table.agg(F.array(*[
        F.struct(F.lit(table_name).alias("table_name"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("column_type"), F.count(F.lit(1)).alias("rows"),
                 F.count(F.col(f"`{f.name}`")).alias("filled")) for f in table.schema.fields]).alias("columns"))
    return counts.select(F.inline("columns"))


# --- Reference SQL (DuckDB) -------------------------------------------------------

# Catalogue rows with their Spark type and select expression.
INGEST_RULES_SQL = """
WITH typed AS (
  SELECT *, CASE column_type WHEN 'int' THEN 'int' WHEN 'bit' THEN 'int' WHEN 'bigint' THEN 'bigint'
              WHEN 'nvarchar' THEN 'string' WHEN 'varchar' THEN 'string'
              WHEN 'datetime' THEN 'timestamp' WHEN 'float' THEN 'double' END AS spark_type
  FROM column_catalog
), ruled AS (
  SELECT *, CASE WHEN spark_type IN ('int', 'bigint') THEN column_name
                 WHEN column_name = 'ORIGEM' THEN '''SHAREPOINT_CUBO'' as ORIGEM'
                 WHEN column_name = 'DT_CARGA' AND spark_type = 'string' THEN 'cast(_fivetran_synced as string) as DT_CARGA'
                 WHEN column_name = 'DT_CARGA' AND spark_type = 'timestamp' THEN '_fivetran_synced as DT_CARGA'
                 ELSE 'cast(' || column_name || ' as ' || spark_type || ') as ' || column_name END AS expr
  FROM typed
), lists AS (
  SELECT table_name, coalesce(string_agg(expr, ', ' ORDER BY ordinal), '') AS select_list
  FROM ruled GROUP BY table_name
)
"""

INGEST_TYPE_MAP_SQL = INGEST_RULES_SQL + \
    "SELECT table_name, column_name, ordinal, column_type, spark_type FROM ruled"

INGEST_COLUMN_EXPR_SQL = INGEST_RULES_SQL + "SELECT table_name, column_name, ordinal, expr FROM ruled"

INGEST_TASK_NAME_SQL = "SELECT DISTINCT table_name, replace(table_name, 'FILE_RAW_', '') AS task_name FROM column_catalog"

SELECT_LIST_BY_TABLE_SQL = INGEST_RULES_SQL + "SELECT table_name, select_list FROM lists"

TASK_MANIFEST_SQL = INGEST_RULES_SQL + """
SELECT task_name, lower(task_name) AS uc_table, lower(arg_min(table_name, table_name)) AS target_table,
       'sharepoint' AS sistema, arg_min(select_list, table_name) AS columns
FROM (SELECT *, replace(table_name, 'FILE_RAW_', '') AS task_name FROM lists) GROUP BY task_name"""

INGEST_DROPPED_COLUMNS_SQL = INGEST_RULES_SQL + """
SELECT table_name,
       coalesce(list(column_name ORDER BY ordinal) FILTER (WHERE expr IS NULL), []) AS dropped,
       CAST(count(expr) AS INTEGER) AS kept
FROM ruled GROUP BY table_name"""

CATALOG_TYPE_COVERAGE_SQL = INGEST_RULES_SQL + """
SELECT column_type, any_value(spark_type) AS spark_type, count(*) AS rows, count(DISTINCT table_name) AS tables
FROM typed GROUP BY column_type"""

INGEST_CAST_APPLY_SQL = """
SELECT id AS ID, TRY_CAST(trim(ativo) AS INTEGER) AS ATIVO, nome AS NOME,
       TRY_CAST(trim(total) AS DOUBLE) AS TOTAL, 'SHAREPOINT_CUBO' AS ORIGEM, _fivetran_synced AS DT_CARGA
FROM file_raw_pedidos"""

LAKE_NAMES_SQL = """
WITH t AS (
  SELECT *, '`exemplo_lakehouse`.`exemplo_1`.`' || replace(table_name, '`', '``') || '`' AS qualified_name,
         '[CATALOGO_EXEMPLO].[' || replace(upper(table_name), 'TBL_EXEMPLO_', 'EXEMPLO_') || ']' AS nome_ddl,
         lower(regexp_extract(data_type, '^\\s*([A-Za-z_]+)', 1)) AS base
  FROM lake_columns
), c AS (
  SELECT *, CASE WHEN starts_with(upper(column_name), 'DT_') THEN 'DATE'
                 WHEN base IN ('string', 'boolean', 'binary') THEN 'STRING'
                 WHEN base IN ('int', 'integer', 'smallint', 'tinyint', 'decimal', 'double') THEN 'INT'
                 WHEN base = 'bigint' THEN 'BIGINT' WHEN base = 'float' THEN 'DOUBLE'
                 WHEN base IN ('date', 'timestamp', 'timestamp_ntz') THEN 'DATE' ELSE 'STRING' END AS cast_type,
            CASE WHEN starts_with(upper(column_name), 'CD_') OR starts_with(upper(column_name), 'NR_')
                      OR starts_with(upper(column_name), 'IE_') THEN 'INT'
                 WHEN starts_with(upper(column_name), 'DT_') THEN 'DATE'
                 WHEN regexp_matches(upper(column_name), 'VALOR|VLR|VAL|PRECO|PERCENTUAL|TAXA|CUSTO') THEN 'FLOAT'
                 WHEN base IN ('date', 'timestamp', 'timestamp_ntz') THEN 'DATE'
                 WHEN base IN ('string', 'boolean', 'binary') THEN 'VARCHAR(8000)'
                 WHEN base IN ('decimal', 'double', 'float') THEN 'FLOAT' ELSE 'VARCHAR(8000)' END AS ddl_type,
            CASE WHEN regexp_matches(column_name, '^[A-Za-z0-9_]+$') THEN column_name
                 ELSE '`' || replace(column_name, '`', '``') || '`' END AS ident
  FROM t WHERE NOT is_temporary AND column_name IS NOT NULL AND open_error IS NULL
), s AS (
  SELECT table_name, any_value(qualified_name) AS qualified_name, any_value(nome_ddl) AS nome_ddl,
         string_agg('CAST(' || ident || ' AS ' || cast_type || ') AS ' || ident, ', ' ORDER BY ordinal) AS colunas,
         string_agg('[' || replace(column_name, ']', ']]') || '] ' || ddl_type, ',' || chr(10) || '  ' ORDER BY ordinal) AS ddl_items
  FROM c GROUP BY table_name
), sql AS (
  SELECT table_name, colunas, 'SELECT ' || colunas || ' FROM ' || qualified_name || ' ;' AS select_sql, nome_ddl,
         'CREATE TABLE ' || nome_ddl || ' (' || chr(10) || '  ' || ddl_items || chr(10) || ');' AS create_sql,
         'IF OBJECT_ID(''' || replace(nome_ddl, '''', '''''') || ''', ''U'') IS NOT NULL DROP TABLE ' || nome_ddl || ';' AS drop_sql
  FROM s
)
"""

CATALOG_COLUMNS_SCAN_SQL = LAKE_NAMES_SQL + """
SELECT table_name, qualified_name,
       CASE WHEN open_error IS NULL THEN ordinal END AS ordinal,
       CASE WHEN open_error IS NULL THEN column_name END AS column_name,
       CASE WHEN open_error IS NULL THEN data_type END AS data_type,
       split_part(open_error, chr(10), 1) AS error
FROM t WHERE NOT is_temporary"""

QUALIFIED_TABLE_NAME_SQL = LAKE_NAMES_SQL + "SELECT DISTINCT table_name, qualified_name FROM t"

EXPORT_CAST_TYPE_SQL = LAKE_NAMES_SQL + "SELECT table_name, ordinal, column_name, cast_type FROM c"

EXPORT_DDL_TYPE_SQL = LAKE_NAMES_SQL + "SELECT table_name, ordinal, column_name, ddl_type FROM c"

EXPORT_TARGET_NAME_SQL = LAKE_NAMES_SQL + "SELECT DISTINCT table_name, nome_ddl FROM t WHERE NOT is_temporary"

EXPORT_SELECT_SQL_SQL = LAKE_NAMES_SQL + "SELECT table_name, colunas, select_sql FROM sql"

EXPORT_DDL_SQL_SQL = LAKE_NAMES_SQL + "SELECT table_name, create_sql, drop_sql FROM sql"

EXPORT_REPORT_SQL = LAKE_NAMES_SQL + """
, tabs AS (
  SELECT table_name, any_value(qualified_name) AS qualified_name, any_value(nome_ddl) AS nome_ddl,
         max(split_part(open_error, chr(10), 1)) AS error
  FROM t WHERE NOT is_temporary GROUP BY table_name
)
SELECT tabs.qualified_name AS tabela, CASE WHEN error IS NULL THEN 'OK' ELSE 'ERROR' END AS status,
       coalesce(error, '') AS erro,
       CASE WHEN error IS NULL THEN coalesce(sql.select_sql, '') ELSE '' END AS select_sql,
       CASE WHEN error IS NULL THEN coalesce(sql.colunas, '') ELSE '' END AS colunas,
       tabs.nome_ddl AS nome_ddl,
       CASE WHEN error IS NULL THEN coalesce(sql.create_sql, '') ELSE '' END AS create_sql,
       CASE WHEN error IS NULL THEN coalesce(sql.drop_sql, '') ELSE '' END AS drop_sql
FROM tabs LEFT JOIN sql USING (table_name)"""

EXPORT_CAST_APPLY_SQL = """
SELECT cd_pedido, nr_valor,
       CASE WHEN regexp_matches(dt_validade, '^\\d{4}-\\d{2}-\\d{2}$') THEN TRY_CAST(dt_validade AS DATE) END AS dt_validade,
       TRY_CAST(trunc(vlr_total) AS INTEGER) AS vlr_total, intervalo, CAST(peso AS DOUBLE) AS peso, itens,
       CAST(criado AS DATE) AS criado, CASE WHEN ativo THEN 'true' WHEN NOT ativo THEN 'false' END AS ativo,
       CASE WHEN tags IS NOT NULL THEN '[' || array_to_string(tags, ', ') || ']' END AS tags
FROM tbl_exemplo_pedidos"""


EXPORT_FIDELITY_SQL = """
WITH t AS (
  SELECT *, CASE WHEN regexp_matches(dt_validade, '^\\d{4}-\\d{2}-\\d{2}$') THEN TRY_CAST(dt_validade AS DATE) END AS validade,
         TRY_CAST(trunc(vlr_total) AS INTEGER) AS vlr
  FROM tbl_exemplo_pedidos
)
SELECT 'cd_pedido' AS column_name, 'INT' AS ddl_type, count(cd_pedido) AS filled, 0 AS emptied, 0 AS changed,
       count(*) FILTER (WHERE abs(cd_pedido) > 2147483647) AS refused FROM t
UNION ALL SELECT 'nr_valor', 'INT', count(nr_valor), 0, 0,
       count(*) FILTER (WHERE nr_valor IS NOT NULL AND (NOT regexp_full_match(trim(nr_valor), '[+-]?\\d+')
                                                        OR TRY_CAST(trim(nr_valor) AS INTEGER) IS NULL)) FROM t
UNION ALL SELECT 'dt_validade', 'DATE', count(dt_validade), count(dt_validade) - count(validade), 0, 0 FROM t
UNION ALL SELECT 'vlr_total', 'FLOAT', count(vlr_total), count(vlr_total) - count(vlr),
       count(*) FILTER (WHERE vlr <> vlr_total), 0 FROM t
UNION ALL SELECT 'intervalo', 'FLOAT', count(intervalo), 0, 0,
       count(*) FILTER (WHERE intervalo IS NOT NULL AND TRY_CAST(trim(intervalo) AS DOUBLE) IS NULL) FROM t
UNION ALL SELECT 'peso', 'FLOAT', count(peso), 0, 0, count(*) FILTER (WHERE NOT isfinite(peso)) FROM t
UNION ALL SELECT 'itens', 'VARCHAR(8000)', count(itens), 0, 0, 0 FROM t
UNION ALL SELECT 'criado', 'DATE', count(criado), 0, count(*) FILTER (WHERE criado <> date_trunc('day', criado)), 0 FROM t
UNION ALL SELECT 'ativo', 'VARCHAR(8000)', count(ativo), 0, 0, 0 FROM t
UNION ALL SELECT 'tags', 'VARCHAR(8000)', count(tags), 0, 0,
       count(*) FILTER (WHERE length('[' || array_to_string(tags, ', ') || ']') > 8000) FROM t"""
