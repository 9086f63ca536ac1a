"""The merged customer register and the sales facts, against a plain reading in Python."""

import csv
from collections import defaultdict
from decimal import Decimal

from lakeloom.plans import key_jobs, sales_jobs
from lakeloom.session import read_table
from tests.test_sales_months import month_of


def test_each_person_keeps_the_latest_registration(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    keys = {r["id_cadastro"]: r["sk"] for r in key_jobs.surrogate_key(spark, folder).collect()}
    people, without_key = defaultdict(list), set()
    for row in read_table(spark, folder, "cadastro").collect():
        if keys[row.id_cadastro].startswith("Error"):
            without_key.add(row.id_cadastro)
        else:
            people[keys[row.id_cadastro]].append((row.atualizado_em, row.id_cadastro))
    merged = key_jobs.register_merge(spark, folder, f"{scratch}/quarantine").collect()
    assert {r["sk"]: (r["atualizado_em"], r["id_cadastro"], r["registrations"]) for r in merged} == {
        sk: (*max(rows), len(rows)) for sk, rows in people.items()}
    assert len(merged) == len(people) and any(r["registrations"] > 1 for r in merged)
    assert {r["id_cadastro"] for r in spark.read.parquet(f"{scratch}/quarantine").collect()} == without_key


def test_facts_and_quarantine_add_up(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    files = defaultdict(list)
    for row in read_table(spark, folder, "sales_dated_lines").where("file_name like '%Vendas%'").collect():
        files[row.file_name].append((row.line_no, row.line))
    expected, lines = {}, 0
    for name, numbered in files.items():
        header, *data = [(no, next(csv.reader([line]), [])) for no, line in sorted(numbered) if line]
        lines += len(data)
        for no, fields in data:
            sale = dict(zip(header[1], fields))
            needed = [sale["Produto"], sale["Loja"], sale["Quantidade Vendida"], sale["Preco Unitario"]]
            if all(needed) and month_of(sale["Data"]):
                expected[name, no] = int(needed[2]) * Decimal(needed[3])
    facts = sales_jobs.sales_fact_table(spark, folder, f"{scratch}/sales").collect()
    assert {(r["file_name"], r["line_no"]): r["revenue"] for r in facts} == expected
    assert len(facts) + spark.read.parquet(f"{scratch}/sales/quarantine").count() == lines
