"""Sales exports: files chosen by name, aligned by header, reports with ties and nulls."""

import csv
import io
import os
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeloom.operators import sales
from lakeloom.sources.sales_files import (parse_fields, read_sales_folder, sales_rows_from_lines,
                                          typed_sales_rows)

NORTE = ["Produto,Loja,Quantidade Vendida,Preco Unitario", "Mesa,Norte,2,100.00", "Cadeira,Norte,4,25.50",
         ",Norte,1,10.00", "Abajur,Norte,,40.00"]
SUL = ["Loja,Preco Unitario,Produto,Quantidade Vendida", "Sul,100.00,Mesa,1", "Sul,100.00,Mesa,1"]
OTHER = ["Produto,Loja,Quantidade Vendida,Preco Unitario", "Mesa,Norte,1000,1.00"]


def _lines(spark):
    rows = []
    for name, lines in [("Vendas - Norte.csv", NORTE), ("Vendas - Sul.csv", SUL),
                        ("Devolucoes.csv", OTHER), ("vendas.csv", OTHER)]:
        rows += [(name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def _check_reports(rows):
    qty = {r["product"]: (r["quantity"], r["position"]) for r in sales.quantity_by_product(rows).collect()}
    assert qty == {"Cadeira": (4, 1), "Mesa": (4, 2), "Abajur": (0, 3)}
    rev = {r["product"]: (r["revenue"], r["position"]) for r in sales.revenue_by_product(rows).collect()}
    assert rev == {"Mesa": (Decimal("400.00"), 1), "Cadeira": (Decimal("102.00"), 2), "Abajur": (Decimal("0.00"), 3)}
    store = sorted((r["position"], r["store"], r["revenue"]) for r in sales.revenue_by_store(rows).collect())
    assert store == [(1, "Norte", Decimal("312.00")), (2, "Sul", Decimal("200.00"))]


def test_reports_from_lines_table(spark):
    _check_reports(typed_sales_rows(sales_rows_from_lines(_lines(spark))))


def test_reports_from_real_folder(spark, scratch):
    for name, lines in [("Vendas - Norte.csv", NORTE), ("Vendas - Sul.csv", SUL),
                        ("Devolucoes.csv", OTHER), ("vendas.csv", OTHER)]:
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    rows = read_sales_folder(spark, scratch)
    assert rows.count() == 6
    _check_reports(typed_sales_rows(rows))


def test_quoting_spaces_and_extra_column(spark):
    lines = spark.createDataFrame([
        ("Vendas 1.csv", 1, "Produto,Loja,Quantidade Vendida,Preco Unitario,Observacao"),
        ("Vendas 1.csv", 2, '"Papel A4, 500 fls",Centro ,3,1.50,"diz ""oi"""'),
        ("Vendas 1.csv", 3, ""),
        ("Vendas 1.csv", 4, 'Caneta,centro,-2,2.00,'),
    ], "file_name string, line_no int, line string")
    rows = {r["line_no"]: r for r in sales_rows_from_lines(lines).collect()}
    assert set(rows) == {2, 4}
    assert rows[2]["produto"] == "Papel A4, 500 fls"
    assert rows[2]["loja"] == "Centro "
    assert rows[2]["observacao"] == 'diz "oi"'
    assert rows[4]["observacao"] is None
    typed = {r["line_no"]: r for r in typed_sales_rows(sales_rows_from_lines(lines)).collect()}
    assert typed[4]["revenue"] == Decimal("-4.00")


def test_best_sellers_tie_goes_to_smallest_key(spark):
    rows = spark.createDataFrame([("b", "S", 5, Decimal("1.00")), ("a", "S", 5, Decimal("1.00")),
                                  (None, "T", 9, Decimal("9.00"))],
                                 "product string, store string, quantity bigint, unit_price decimal(18,2)")
    rows = rows.withColumn("revenue", (F.col("quantity") * F.col("unit_price")).cast("decimal(38,2)"))
    got = {r["question"]: (r["key"], r["value"]) for r in sales.best_sellers(rows).collect()}
    assert got["top_quantity_product"] == ("a", Decimal("5.00"))
    assert got["top_revenue_store"] == ("T", Decimal("81.00"))


@settings(max_examples=20, deadline=None)
@given(st.lists(st.lists(st.text(alphabet='ab ,"é\'', max_size=6), min_size=1, max_size=5), min_size=1, max_size=15))
def test_field_split_round_trips_python_csv(spark, records):
    lines = []
    for fields in records:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(fields)
        lines.append(buf.getvalue())
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r["i"]: r["f"] for r in df.select("i", parse_fields(F.col("line")).alias("f")).collect()}
    for i, fields in enumerate(records):
        expected = next(csv.reader([lines[i]])) if lines[i] else [""]
        assert got[i] == expected, lines[i]


def test_text_csv_folder_keeps_untrimmed_text(spark, scratch):
    from lakeloom.sources.load_files import read_text_csv
    with open(os.path.join(scratch, "carga.csv"), "w", encoding="utf-8") as fh:
        fh.write('coluna_1,coluna_2,coluna_3,cpf\n2024-01-01, NULL ,1,00123\nNA,"x,y",,nan\n')
    rows = sorted(read_text_csv(spark, scratch).collect(), key=lambda r: r["coluna_3"] or "")
    assert [(r.file_name, r.coluna_1, r.coluna_2, r.coluna_3, r.cpf) for r in rows] == [
        ("carga.csv", None, "x,y", None, None), ("carga.csv", "2024-01-01", " NULL ", "1", "00123")]
    assert rows[1].row_no < rows[0].row_no


def test_reports_are_tables_of_their_own_in_order(spark, data_root, scratch):
    from lakeloom.plans import sales_jobs
    stacked = sales_jobs.sales_folder_report(spark, f"{data_root}/sf0.001", f"{scratch}/out")
    tables = [spark.read.parquet(f"{scratch}/out/{name}") for name in ("quantity_by_product", "revenue_by_product", "revenue_by_store")]
    assert sum(table.count() for table in tables) == stacked.count()
    ranked = sales_jobs.sort_by_measure(spark, f"{data_root}/sf0.001").collect()
    assert ranked == sorted(ranked, key=lambda row: (-row.revenue, row["product"].encode()))
    assert [row.position for row in ranked] == list(range(1, len(ranked) + 1))
