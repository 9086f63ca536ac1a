"""CSV records over many blocks and splits, against Python's own reader."""

import csv
import io
import os
import random
from lakeloom.sources.sales_files import read_sales_folder


def plain_records(text):
    return [row for row in csv.reader(io.StringIO(text, newline="")) if row]


def spans_to_the_end(text):
    """True if the last field's quote is still open, so that a further line would belong to it."""
    return plain_records(text + "\nend,mark\n")[-1] != ["end", "mark"]


def test_a_file_cut_into_many_splits(spark, scratch):
    rng = random.Random(9)
    rows = [(f"Produto {i}", rng.choice(["Loja, Sul", "Loja\nNorte", 'A "B"\n\nC', "Centro"]), str(rng.randrange(9)), "1.50")
            for i in range(800)]
    for name, end in (("Vendas 1.csv", "\n"), ("Vendas 2.csv", "\r\n")):
        with open(os.path.join(scratch, name), "w", newline="", encoding="utf-8") as out:
            writer = csv.writer(out, lineterminator=end)
            writer.writerow(["Produto", "Loja", "Quantidade Vendida", "Preco Unitario"])
            writer.writerows(rows)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
        sales = read_sales_folder(spark, scratch)
        assert spark.read.text(scratch).rdd.getNumPartitions() > 40
        found = sorted((row.produto, row.loja, row.quantidade_vendida, row.preco_unitario) for row in sales.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == sorted(rows * 2)
