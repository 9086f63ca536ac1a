"""Select lists applied to several tables, catalogue drift and export losses, on rows made up here."""

import datetime
from decimal import Decimal

from lakeloom.operators import migration as M
from lakeloom.plans import migration_jobs

CATALOG = "table_name string, column_name string, column_type string, ordinal int"


def test_two_tables_get_their_own_lists(spark):
    catalog = spark.createDataFrame([
        ("FILE_RAW_A", "ID", "bigint", 1), ("FILE_RAW_A", "Nome Todo", "nvarchar", 2), ("FILE_RAW_A", "FOTO", "image", 3),
        ("FILE_RAW_A", "ID", "bigint", 1), ("FILE_RAW_B", "VALOR", "float", 2), ("FILE_RAW_B", "ORIGEM", None, 3),
        ("FILE_RAW_B", "ATIVO", "bit", 1)], CATALOG)
    first = spark.createDataFrame([("7", "Ana"), (" 8 ", None), ("8.5", "x")], "id string, `nome todo` string")
    second = spark.createDataFrame([("1e3", True), ("abc", None)], "valor string, ativo boolean")
    applied = M.apply_select_list(first, catalog, "FILE_RAW_A")
    assert applied.dtypes == [("ID", "bigint"), ("Nome Todo", "string")]
    assert [tuple(r) for r in applied.collect()] == [(7, "Ana"), (8, None), (None, "x")]
    applied = M.apply_select_list(second, catalog, "FILE_RAW_B")
    assert applied.dtypes == [("ATIVO", "int"), ("VALOR", "double"), ("ORIGEM", "string")]
    assert [tuple(r) for r in applied.collect()] == [(1, 1000.0, "SHAREPOINT_CUBO"), (None, None, "SHAREPOINT_CUBO")]


def test_drift_lists_entries_of_one_side(spark):
    by_hand = spark.createDataFrame([("T", "A", "int", 1), ("T", "A", "int", 1), ("T", "B", None, 2), ("T", "C", "bit", 3)], CATALOG)
    source = spark.createDataFrame([("T", "A", "int", 9), ("T", "B", None, 2), ("T", "C", "BIT", 3)], CATALOG)
    assert {tuple(r) for r in M.catalog_drift(by_hand, source).collect()} == {
        ("T", "C", "bit", "workbook"), ("T", "C", "BIT", "catalog")}


def test_export_losses(spark):
    table = spark.createDataFrame(
        [("12", "2024-02-30", Decimal("10.50"), "x" * 8001, datetime.datetime(2024, 1, 1, 7)),
         (" 13 ", "2024-02-29", Decimal("99999999999.00"), "x" * 8000, datetime.datetime(2024, 1, 1)),
         ("3000000000", None, Decimal("7.00"), None, None)],
        "nr_item string, dt_fim string, vlr decimal(18,2), obs string, criado timestamp")
    losses = {r["column_name"]: tuple(r)[1:] for r in M.export_fidelity(table).collect()}
    assert losses == {"nr_item": ("INT", 3, 0, 0, 1), "dt_fim": ("DATE", 2, 1, 0, 0), "vlr": ("FLOAT", 3, 1, 1, 0),
                      "obs": ("VARCHAR(8000)", 2, 0, 0, 1), "criado": ("DATE", 2, 0, 1, 0)}


def test_catalogue_workbooks_write_typed_tables(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    rows = migration_jobs.ingest_catalog_tables(spark, folder, f"{scratch}/out").collect()
    assert {r["table_name"] for r in rows} == {"FILE_RAW_PEDIDOS", "CADASTRO", "LOOKUP_REQUESTS"}
    typed = spark.read.parquet(f"{scratch}/out/pedidos")
    expected = migration_jobs.ingest_cast_apply(spark, folder)
    assert typed.exceptAll(expected).isEmpty() and expected.exceptAll(typed).isEmpty()
    assert {r["rows"] for r in rows if r["table_name"] == "FILE_RAW_PEDIDOS"} == {typed.count()}
