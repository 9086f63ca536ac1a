"""Schema-migration rules on small catalogues with the awkward cases."""

from pyspark.sql import functions as F

from lakeloom.operators import migration as M

CATALOG = [
    ("FILE_RAW_PEDIDOS", "ID", "bigint", 1), ("FILE_RAW_PEDIDOS", "ATIVO", "bit", 2),
    ("FILE_RAW_PEDIDOS", "NOME", "nvarchar", 3), ("FILE_RAW_PEDIDOS", "TOTAL", "float", 4),
    ("FILE_RAW_PEDIDOS", "FOTO", "varbinary", 5), ("FILE_RAW_PEDIDOS", "ORIGEM", "varchar", 6),
    ("FILE_RAW_PEDIDOS", "DT_CARGA", "datetime", 7),
    ("FILE_RAW_X", "DT_CARGA", "varchar", 1), ("FILE_RAW_X", "ORIGEM", "int", 2), ("FILE_RAW_X", "N", "INT", 3),
    ("FILE_RAW_ONLY_ODD", "A", "money", 1), ("FILE_RAW_ONLY_ODD", "B", None, 2),
    ("file_raw_Y", "A", "int", 1), ("FILE_RAW_FILE_RAW_Y", "A", "int", 1), ("Y", "B", "int", 1),
]


def catalog(spark):
    return spark.createDataFrame(CATALOG, "table_name string, column_name string, column_type string, ordinal int")


def test_rules_and_select_lists(spark):
    ruled = {(r["table_name"], r["column_name"]): (r["spark_type"], r["expr"])
             for r in M.with_ingest_rules(catalog(spark)).collect()}
    assert ruled[("FILE_RAW_PEDIDOS", "ATIVO")] == ("int", "ATIVO")
    assert ruled[("FILE_RAW_PEDIDOS", "NOME")] == ("string", "cast(NOME as string) as NOME")
    assert ruled[("FILE_RAW_PEDIDOS", "FOTO")] == (None, None)
    assert ruled[("FILE_RAW_PEDIDOS", "ORIGEM")][1] == "'SHAREPOINT_CUBO' as ORIGEM"
    assert ruled[("FILE_RAW_PEDIDOS", "DT_CARGA")][1] == "_fivetran_synced as DT_CARGA"
    assert ruled[("FILE_RAW_X", "DT_CARGA")][1] == "cast(_fivetran_synced as string) as DT_CARGA"
    assert ruled[("FILE_RAW_X", "ORIGEM")][1] == "ORIGEM"
    assert ruled[("FILE_RAW_X", "N")] == (None, None)
    lists = {r["table_name"]: r["select_list"] for r in M.select_lists(catalog(spark)).collect()}
    assert lists["FILE_RAW_PEDIDOS"] == ("ID, ATIVO, cast(NOME as string) as NOME, cast(TOTAL as double) as TOTAL, "
                                         "'SHAREPOINT_CUBO' as ORIGEM, _fivetran_synced as DT_CARGA")
    assert lists["FILE_RAW_ONLY_ODD"] == ""


def test_manifest_lowest_table_wins(spark):
    manifest = {r["task_name"]: r for r in M.task_manifest(catalog(spark)).collect()}
    pedidos = manifest["PEDIDOS"]
    assert (pedidos["uc_table"], pedidos["target_table"], pedidos["sistema"]) == ("pedidos", "file_raw_pedidos",
                                                                                 "sharepoint")
    assert manifest["Y"]["target_table"] == "file_raw_file_raw_y"
    assert "file_raw_Y" in manifest


def test_dropped_columns(spark):
    dropped = {r["table_name"]: (r["dropped"], r["kept"]) for r in M.dropped_columns(catalog(spark)).collect()}
    assert dropped["FILE_RAW_PEDIDOS"] == (["FOTO"], 6)
    assert dropped["FILE_RAW_ONLY_ODD"] == (["A", "B"], 0)


LISTING = [
    ("bad_first", False, None, None, None, "Table not found\nstack line"),
    ("tbl_exemplo_pedidos", False, 1, "cd_pedido", "bigint", None),
    ("tbl_exemplo_pedidos", False, 2, "dt_validade", "string", None),
    ("tbl_exemplo_pedidos", False, 3, "vlr_total", "decimal(18,2)", None),
    ("tbl_exemplo_pedidos", False, 4, "intervalo", "string", None),
    ("tbl_exemplo_pedidos", False, 5, "itens", "int", None),
    ("tbl_exemplo_pedidos", False, 6, "x`y", "array<string>", None),
    ("TBL_Exemplo_empty", False, None, None, None, None),
    ("a_temp_view", True, 1, "a", "int", None),
]


def listing(spark):
    return spark.createDataFrame(LISTING, "table_name string, is_temporary boolean, ordinal int, "
                                          "column_name string, data_type string, open_error string")


def test_export_sql_text(spark):
    sql = {r["table_name"]: r for r in M.export_sql(listing(spark)).collect()}
    ped = sql["tbl_exemplo_pedidos"]
    assert ped["select_sql"] == (
        "SELECT CAST(cd_pedido AS BIGINT) AS cd_pedido, CAST(dt_validade AS DATE) AS dt_validade, "
        "CAST(vlr_total AS INT) AS vlr_total, CAST(intervalo AS STRING) AS intervalo, CAST(itens AS INT) AS itens, "
        "CAST(`x``y` AS STRING) AS `x``y` FROM `exemplo_lakehouse`.`exemplo_1`.`tbl_exemplo_pedidos` ;")
    assert ped["create_sql"] == ("CREATE TABLE [CATALOGO_EXEMPLO].[EXEMPLO_PEDIDOS] (\n  [cd_pedido] INT,\n  "
                                 "[dt_validade] DATE,\n  [vlr_total] FLOAT,\n  [intervalo] FLOAT,\n  "
                                 "[itens] VARCHAR(8000),\n  [x`y] VARCHAR(8000)\n);")
    assert ped["drop_sql"] == ("IF OBJECT_ID('[CATALOGO_EXEMPLO].[EXEMPLO_PEDIDOS]', 'U') IS NOT NULL "
                               "DROP TABLE [CATALOGO_EXEMPLO].[EXEMPLO_PEDIDOS];")


def test_report_one_row_per_table(spark):
    report = {r["tabela"]: r for r in M.export_report(listing(spark)).collect()}
    assert len(report) == 3
    bad = report["`exemplo_lakehouse`.`exemplo_1`.`bad_first`"]
    assert (bad["status"], bad["erro"], bad["select_sql"], bad["nome_ddl"]) == (
        "ERROR", "Table not found", "", "[CATALOGO_EXEMPLO].[BAD_FIRST]")
    empty = report["`exemplo_lakehouse`.`exemplo_1`.`TBL_Exemplo_empty`"]
    assert (empty["status"], empty["create_sql"], empty["nome_ddl"]) == ("OK", "", "[CATALOGO_EXEMPLO].[EXEMPLO_EMPTY]")


def test_export_casts_never_fail(spark):
    df = spark.createDataFrame([(1, "2024-01-31", 2.9, 3_000_000_000.0, "x"), (2, "31/01/2024", -2.9, None, None)],
                               "cd_pedido bigint, dt_validade string, vlr double, vlr_total double, nr_valor string")
    df = df.withColumn("vlr_total", F.col("vlr_total").cast("decimal(18,2)"))
    out = {r["cd_pedido"]: r for r in df.select(*M.export_cast_columns(df)).collect()}
    assert str(out[1]["dt_validade"]) == "2024-01-31" and out[2]["dt_validade"] is None
    assert out[1]["vlr"] == 2 and out[2]["vlr"] == -2
    assert out[1]["vlr_total"] is None
