"""Schema migration between SQL Server and the lakehouse, driven by column catalogues.

Both directions work on a *column catalogue*: a DataFrame with one row per column
of every table. The rules are column expressions, so one job covers any number of
tables and the generated SQL is an ordinary aggregate per table.

Inbound (SQL Server -> lakehouse): catalogue ``(table_name, column_name,
column_type, ordinal)`` with T-SQL type names. Each column gets a Spark type and a
select expression; per table they form the select list, and the task manifest
says where each raw table lands.

Outbound (lakehouse -> SQL Server): catalogue ``(table_name, is_temporary, ordinal,
column_name, data_type, open_error)`` with Spark type text. Each column gets an
export cast and a T-SQL column type; per table they form the export ``SELECT``,
``CREATE TABLE`` and a guarded ``DROP TABLE``, reported with a status per table.
The generated SQL is text only and is never executed here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# T-SQL type name -> Spark type name (exact, case-sensitive); other names map to null.
INGEST_TYPE_MAP = {
    "int": "int",
    "bit": "int",
    "bigint": "bigint",
    "nvarchar": "string",
    "varchar": "string",
    "datetime": "timestamp",
    "float": "double",
}

RAW_PREFIX = "FILE_RAW_"
ORIGIN_COLUMN = "ORIGEM"
ORIGIN_VALUE = "SHAREPOINT_CUBO"
LOAD_DATE_COLUMN = "DT_CARGA"
SYNC_COLUMN = "_fivetran_synced"
SOURCE_SYSTEM = "sharepoint"

LAKE_CATALOG = "exemplo_lakehouse"
LAKE_SCHEMA = "exemplo_1"
TARGET_CATALOG = "CATALOGO_EXEMPLO"
LAKE_TABLE_PREFIX = "TBL_EXEMPLO_"
TARGET_TABLE_PREFIX = "EXEMPLO_"

# Export casts by Spark base type (parameters such as (18,2) ignored); other -> STRING.
EXPORT_CAST_MAP = {
    "string": "STRING", "boolean": "STRING", "binary": "STRING",
    "int": "INT", "integer": "INT", "smallint": "INT", "tinyint": "INT",
    "decimal": "INT", "double": "INT",
    "bigint": "BIGINT",
    "float": "DOUBLE",
    "date": "DATE", "timestamp": "DATE", "timestamp_ntz": "DATE",
}
# Name prefixes and words that decide the T-SQL column type before the data type does.
DDL_INT_PREFIXES = ["CD_", "NR_", "IE_"]
DDL_DATE_PREFIX = "DT_"
DDL_VALUE_WORDS = ["VALOR", "VLR", "VAL", "PRECO", "PERCENTUAL", "TAXA", "CUSTO"]
DDL_TEXT = "VARCHAR(8000)"


def _map_lookup(mapping: dict[str, str], key: Column) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.when(key.isNotNull(), F.try_element_at(F.create_map(*pairs), key))


# --- inbound ----------------------------------------------------------------------

def ingest_type(column_type: Column, type_map: dict[str, str] | None = None) -> Column:
    """Spark type name of a T-SQL type name, null when it is not mapped."""
    return _map_lookup(type_map or INGEST_TYPE_MAP, column_type)


def ingest_expr(column_name: Column, spark_type: Column, cast: str = "cast",
                written_name: Column | None = None) -> Column:
    """Select expression of one source column; first matching rule wins, null drops it.

    ``cast`` is the SQL function that converts values and ``written_name`` the column's name
    as it stands in the expression (default: unquoted).
    """
    written = column_name if written_name is None else written_name
    return (F.when(spark_type.isin("int", "bigint"), written)
            .when(spark_type == "varbinary", F.concat(F.lit("'' as "), written))
            .when(column_name == ORIGIN_COLUMN, F.lit(f"'{ORIGIN_VALUE}' as {ORIGIN_COLUMN}"))
            .when((column_name == LOAD_DATE_COLUMN) & (spark_type == "string"),
                  F.lit(f"{cast}({SYNC_COLUMN} as string) as {LOAD_DATE_COLUMN}"))
            .when((column_name == LOAD_DATE_COLUMN) & (spark_type == "timestamp"),
                  F.lit(f"{SYNC_COLUMN} as {LOAD_DATE_COLUMN}"))
            .otherwise(F.concat(F.lit(f"{cast}("), written, F.lit(" as "), spark_type,
                                F.lit(") as "), written)))


def task_name(table_name: Column) -> Column:
    """Table name with every raw-file prefix removed (case-sensitive)."""
    return F.replace(table_name, F.lit(RAW_PREFIX), F.lit(""))


def with_ingest_rules(catalog: DataFrame, type_map: dict[str, str] | None = None) -> DataFrame:
    """Add ``spark_type`` and ``expr`` to every catalogue row."""
    typed = catalog.withColumn("spark_type", ingest_type(F.col("column_type"), type_map))
    return typed.withColumn("expr", ingest_expr(F.col("column_name"), F.col("spark_type")))


def select_lists(catalog: DataFrame, type_map: dict[str, str] | None = None) -> DataFrame:
    """One row per table: its non-null expressions joined by ``', '`` in ordinal order."""
    ruled = with_ingest_rules(catalog, type_map)
    return ruled.groupBy("table_name").agg(
        F.coalesce(F.expr("listagg(expr, ', ') WITHIN GROUP (ORDER BY ordinal)"), F.lit("")).alias("select_list"))


def task_manifest(catalog: DataFrame, type_map: dict[str, str] | None = None) -> DataFrame:
    """One row per task: lake table, raw target table, source system and select list.

    When several source tables give the same task name, the lowest table name wins.
    """
    lists = select_lists(catalog, type_map).withColumn("task_name", task_name(F.col("table_name")))
    first = lists.groupBy("task_name").agg(
        F.min_by(F.struct("table_name", "select_list"), F.col("table_name")).alias("t"))
    return first.select(
        "task_name",
        F.lower("task_name").alias("uc_table"),
        F.lower(F.col("t.table_name")).alias("target_table"),
        F.lit(SOURCE_SYSTEM).alias("sistema"),
        F.col("t.select_list").alias("columns"),
    )


def dropped_columns(catalog: DataFrame, type_map: dict[str, str] | None = None) -> DataFrame:
    """Per table, the columns left out of the select list (ordinal order) and the kept count."""
    ruled = with_ingest_rules(catalog, type_map)
    agg = ruled.groupBy("table_name").agg(
        F.collect_list(F.when(F.col("expr").isNull(),
                              F.struct("ordinal", "column_name"))).alias("d"),
        F.count("expr").cast("int").alias("kept"))
    return agg.select("table_name",
                      F.transform(F.array_sort("d"), lambda s: s.getField("column_name")).alias("dropped"),
                      "kept")


def type_coverage(catalog: DataFrame, type_map: dict[str, str] | None = None) -> DataFrame:
    """How often each source type name occurs, what it maps to, in how many tables."""
    return catalog.groupBy("column_type").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("table_name").alias("tables")
    ).select("column_type", ingest_type(F.col("column_type"), type_map).alias("spark_type"),
             "rows", "tables")


def ingest_columns(catalog: DataFrame, type_map: dict[str, str] | None = None) -> DataFrame:
    """The written columns of every table: name, type and an expression that never fails.

    ``expr`` is the select-list expression with ``try_cast`` and quoted names, so text that
    does not convert becomes null. Repeated catalogue rows give one column; columns without
    an expression are left out. Constants are strings.
    """
    name = F.col("column_name")
    typed = catalog.withColumn("spark_type", ingest_type(F.col("column_type"), type_map))
    ruled = typed.withColumn("expr", ingest_expr(name, F.col("spark_type"), "try_cast", back_quote(name)))
    return ruled.where(F.col("expr").isNotNull()).select(
        "table_name", "ordinal", "column_name",
        F.coalesce("spark_type", F.lit("string")).alias("spark_type"), "expr").distinct()


def apply_select_list(raw: DataFrame, catalog: DataFrame, table_name: str,
                      type_map: dict[str, str] | None = None) -> DataFrame:
    """Apply one catalogue table's select list to its raw table, each column in its mapped type.

    Only the table's column rules (schema metadata, one row per column) are brought
    to the driver; the data itself stays in the executors.
    """
    rules = ingest_columns(catalog.where(F.col("table_name") == table_name), type_map)
    return raw.select(*[F.expr(r["expr"]).try_cast(r["spark_type"]).alias(r["column_name"])
                        for r in rules.orderBy("ordinal").collect()])


def catalog_drift(kept_by_hand: DataFrame, source: DataFrame) -> DataFrame:
    """Entries ``(table_name, column_name, column_type)`` found in one catalogue only.

    ``side`` is ``workbook`` or ``catalog``. Texts compare exactly, null types equal each
    other, and a changed type gives a row on either side.
    """
    entry = ["table_name", "column_name", "column_type"]
    both = kept_by_hand.select(*entry, F.lit(1).alias("side")).unionByName(
        source.select(*entry, F.lit(2).alias("side")))
    return both.groupBy(*entry).agg(F.min("side").alias("first"), F.max("side").alias("last")).where(
        F.col("first") == F.col("last")).select(
        *entry, F.when(F.col("first") == 1, "workbook").otherwise("catalog").alias("side"))


# --- outbound ---------------------------------------------------------------------

def back_quote(name: Column) -> Column:
    """Back-quoted identifier with embedded back-quotes doubled."""
    return F.concat(F.lit("`"), F.replace(name, F.lit("`"), F.lit("``")), F.lit("`"))


def qualified_name(table_name: Column, catalog: str = LAKE_CATALOG, schema: str = LAKE_SCHEMA) -> Column:
    """`catalog`.`schema`.`table` with back-quotes doubled."""
    return F.concat(back_quote(F.lit(catalog)), F.lit("."), back_quote(F.lit(schema)), F.lit("."),
                    back_quote(table_name))


def base_type(data_type: Column) -> Column:
    """Spark type text without parameters: ``decimal(18,2)`` -> ``decimal``."""
    return F.lower(F.regexp_extract(data_type, r"^\s*([A-Za-z_]+)", 1))


def export_cast_type(column_name: Column, data_type: Column) -> Column:
    """Export cast target: ``DT_`` names become DATE, else by the data type."""
    by_type = F.coalesce(_map_lookup(EXPORT_CAST_MAP, base_type(data_type)), F.lit("STRING"))
    return F.when(F.upper(column_name).startswith(DDL_DATE_PREFIX), F.lit("DATE")).otherwise(by_type)


def export_ddl_type(column_name: Column, data_type: Column) -> Column:
    """T-SQL column type by seven ordered rules: name prefixes, value words, then type."""
    upper = F.upper(column_name)
    t = base_type(data_type)
    int_prefix = None
    for p in DDL_INT_PREFIXES:
        cond = upper.startswith(p)
        int_prefix = cond if int_prefix is None else int_prefix | cond
    value_word = None
    for w in DDL_VALUE_WORDS:
        cond = upper.contains(w)
        value_word = cond if value_word is None else value_word | cond
    return (F.when(int_prefix, F.lit("INT"))
            .when(upper.startswith(DDL_DATE_PREFIX), F.lit("DATE"))
            .when(value_word, F.lit("FLOAT"))
            .when(t.isin("date", "timestamp", "timestamp_ntz"), F.lit("DATE"))
            .when(t.isin("string", "boolean", "binary"), F.lit(DDL_TEXT))
            .when(t.isin("decimal", "double", "float"), F.lit("FLOAT"))
            .otherwise(F.lit(DDL_TEXT)))


def target_name(table_name: Column) -> Column:
    """SQL Server target name: upper-case, lake prefix swapped, in the target catalogue."""
    swapped = F.replace(F.upper(table_name), F.lit(LAKE_TABLE_PREFIX), F.lit(TARGET_TABLE_PREFIX))
    return F.concat(F.lit(f"[{TARGET_CATALOG}].["), swapped, F.lit("]"))


def sql_identifier(name: Column) -> Column:
    """Column name for the export SELECT: bare when letters, digits and ``_``, else back-quoted."""
    return F.when(name.rlike(r"^[A-Za-z0-9_]+$"), name).otherwise(back_quote(name))


def lake_tables(listing: DataFrame) -> DataFrame:
    """Non-temporary entries of the lake listing."""
    return listing.where(~F.col("is_temporary"))


def catalog_columns(listing: DataFrame) -> DataFrame:
    """The lake column catalogue: one row per column, or one error row per unreadable table."""
    tables = lake_tables(listing)
    error = F.split(F.col("open_error"), "\n", 2).getItem(0)
    failed = F.col("open_error").isNotNull()
    return tables.select(
        "table_name",
        qualified_name(F.col("table_name")).alias("qualified_name"),
        F.when(~failed, F.col("ordinal")).alias("ordinal"),
        F.when(~failed, F.col("column_name")).alias("column_name"),
        F.when(~failed, F.col("data_type")).alias("data_type"),
        F.when(failed, error).alias("error"),
    )


def column_rules(listing: DataFrame) -> DataFrame:
    """Cast and DDL type of every column row of the non-temporary tables."""
    cols = lake_tables(listing).where(F.col("column_name").isNotNull() & F.col("open_error").isNull())
    return cols.select(
        "table_name", "ordinal", "column_name", "data_type",
        export_cast_type(F.col("column_name"), F.col("data_type")).alias("cast_type"),
        export_ddl_type(F.col("column_name"), F.col("data_type")).alias("ddl_type"),
    )


def export_sql(listing: DataFrame) -> DataFrame:
    """Per table with columns: the cast list, export SELECT, CREATE TABLE and DROP text."""
    rules = column_rules(listing).select(
        "table_name", "ordinal",
        F.concat(F.lit("CAST("), sql_identifier(F.col("column_name")), F.lit(" AS "), F.col("cast_type"),
                 F.lit(") AS "), sql_identifier(F.col("column_name"))).alias("cast_item"),
        F.concat(F.lit("["), F.replace(F.col("column_name"), F.lit("]"), F.lit("]]")), F.lit("] "),
                 F.col("ddl_type")).alias("ddl_item"),
    )
    per_table = rules.groupBy("table_name").agg(
        F.expr("listagg(cast_item, ', ') WITHIN GROUP (ORDER BY ordinal)").alias("colunas"),
        F.expr("listagg(ddl_item, ',\n  ') WITHIN GROUP (ORDER BY ordinal)").alias("ddl_items"),
    )
    name = target_name(F.col("table_name"))
    return per_table.select(
        "table_name",
        "colunas",
        F.concat(F.lit("SELECT "), F.col("colunas"), F.lit(" FROM "), qualified_name(F.col("table_name")),
                 F.lit(" ;")).alias("select_sql"),
        name.alias("nome_ddl"),
        F.concat(F.lit("CREATE TABLE "), name, F.lit(" (\n  "), F.col("ddl_items"), F.lit("\n);")).alias("create_sql"),
        F.concat(F.lit("IF OBJECT_ID('"), F.replace(name, F.lit("'"), F.lit("''")), F.lit("', 'U') IS NOT NULL DROP TABLE "),
                 name, F.lit(";")).alias("drop_sql"),
    )


def export_report(listing: DataFrame) -> DataFrame:
    """Exactly one report row per non-temporary table, OK or ERROR.

    OK rows carry the generated SQL (all '' for a table without columns); ERROR
    rows carry the first line of the open error, their own target name and ''.
    """
    tables = lake_tables(listing).groupBy("table_name").agg(
        F.max(F.split(F.col("open_error"), "\n", 2).getItem(0)).alias("error"))
    sql = export_sql(listing)
    joined = tables.join(sql, "table_name", "left")
    ok = F.col("error").isNull()
    empty = F.lit("")

    def field(c: str) -> Column:
        return F.when(ok, F.coalesce(F.col(c), empty)).otherwise(empty)

    return joined.select(
        qualified_name(F.col("table_name")).alias("tabela"),
        F.when(ok, F.lit("OK")).otherwise(F.lit("ERROR")).alias("status"),
        F.coalesce(F.col("error"), empty).alias("erro"),
        field("select_sql").alias("select_sql"),
        field("colunas").alias("colunas"),
        target_name(F.col("table_name")).alias("nome_ddl"),
        field("create_sql").alias("create_sql"),
        field("drop_sql").alias("drop_sql"),
    )


def export_cast_columns(df: DataFrame) -> list[Column]:
    """Columns of ``df`` cast to their export types by the name and type rules.

    Casts never fail: values that do not fit become null. A ``DT_`` column that is
    not already temporal is read as ``yyyy-mm-dd`` text.
    """
    out = []
    for field in df.schema.fields:
        c, name, dt = F.col(f"`{field.name}`"), field.name, field.dataType
        type_text = dt.simpleString()
        base = type_text.split("(")[0].split("<")[0]
        if name.upper().startswith(DDL_DATE_PREFIX):
            target = "DATE"
        else:
            target = EXPORT_CAST_MAP.get(base, "STRING")
        if target == "DATE" and not isinstance(dt, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            text = c.cast("string")
            value = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
        elif target == "DATE":
            value = c.cast("date")
        elif target == "STRING":
            value = c.cast("string")
        else:
            value = c.try_cast({"INT": "int", "BIGINT": "bigint", "DOUBLE": "double"}[target])
        out.append(value.alias(name))
    return out


SQL_INT_RANGE = (-2**31, 2**31 - 1)
SQL_TEXT_LENGTH = 8000
NUMBER_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def _held_by(value: Column, dtype: T.DataType, ddl_type: str) -> Column:
    """Whether a SQL column of ``ddl_type`` takes a non-null value of Spark type ``dtype``."""
    if ddl_type == DDL_TEXT:
        return F.length(value.cast("string")) <= SQL_TEXT_LENGTH
    if ddl_type == "DATE":
        return F.lit(True) if isinstance(dtype, T.DateType) else F.trim(value.cast("string")).try_cast("date").isNotNull()
    if isinstance(dtype, T.DateType):
        return F.lit(False)
    text = F.trim(value.cast("string"))
    if ddl_type == "FLOAT":
        return text.rlike(NUMBER_TEXT) & (F.abs(text.try_cast("double")) < float("inf"))
    if isinstance(dtype, T.StringType):
        whole = F.when(text.rlike(r"^[+-]?\d+\z"), text.try_cast("bigint"))
    else:
        whole = F.when(value == F.floor(value), value.try_cast("bigint"))
    return F.coalesce(whole.between(*SQL_INT_RANGE), F.lit(False))


def export_fidelity(df: DataFrame) -> DataFrame:
    """What the export does to the values of each column of ``df``, in one pass.

    ``filled``: values before the cast; ``emptied``: those the cast makes null; ``changed``:
    those that stay but lose a fraction or a time of day; ``refused``: cast values that the
    created SQL column does not take.
    """
    ddl_types = df.sparkSession.range(1).select(*[
        export_ddl_type(F.lit(f.name), F.lit(f.dataType.simpleString())).alias(f"t{i}")
        for i, f in enumerate(df.schema.fields)]).first()
    casts = export_cast_columns(df)
    cast_types = [f.dataType for f in df.select(*casts).schema.fields]
    pairs = df.select(*[F.col(f"`{f.name}`").alias(f"b{i}") for i, f in enumerate(df.schema.fields)],
                      *[c.alias(f"a{i}") for i, c in enumerate(casts)])
    counts = []
    for i, field in enumerate(df.schema.fields):
        before, after = F.col(f"b{i}"), F.col(f"a{i}")
        loses_part = (isinstance(field.dataType, (T.DecimalType, T.DoubleType)) and isinstance(cast_types[i], T.IntegerType)) \
            or isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType))
        changed = after.cast(field.dataType) != before if loses_part else F.lit(False)
        counts.append(F.struct(
            F.lit(field.name).alias("column_name"), F.lit(ddl_types[i]).alias("ddl_type"),
            F.count(before).alias("filled"),
            F.count_if(before.isNotNull() & after.isNull()).alias("emptied"),
            F.count_if(changed).alias("changed"),
            F.count_if(after.isNotNull() & ~_held_by(after, cast_types[i], ddl_types[i])).alias("refused")))
    return pairs.agg(F.array(*counts).alias("columns")).select(F.inline("columns"))
