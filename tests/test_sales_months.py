"""Monthly revenue against a plain reading of the same files with Python's csv module."""

import csv
import re
from collections import defaultdict
from datetime import date
from decimal import Decimal

from lakeloom.plans import sales_jobs
from lakeloom.session import read_table

DATE = re.compile(r"(?:(\d{4})-(\d{1,2})-(\d{1,2})|(\d{1,2})/(\d{1,2})/(\d{4}))(?:\s+([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d)?")


def month_of(text):
    found = DATE.fullmatch(text)
    if not found:
        return None
    year, month, day = (found[1], found[2], found[3]) if found[1] else (found[6], found[5], found[4])
    try:
        return date(int(year), int(month), int(day)).strftime("%Y-%m")
    except ValueError:
        return None


def test_months_equal_a_plain_reading(spark, data_root):
    folder = f"{data_root}/sf0.01"
    files = defaultdict(list)
    for row in read_table(spark, folder, "sales_dated_lines").where("file_name like '%Vendas%'").collect():
        files[row.file_name].append((row.line_no, row.line))
    expected = defaultdict(Decimal)
    for lines in files.values():
        for row in csv.DictReader(line for _, line in sorted(lines) if line):
            month = month_of(row["Data"] or "")
            if month and row["Loja"]:
                quantity, price = row["Quantidade Vendida"], row["Preco Unitario"]
                expected[row["Loja"], month] += int(quantity) * Decimal(price) if quantity and price else 0
    found = sales_jobs.revenue_by_store_and_month(spark, folder).collect()
    assert len(found) > 10 and {(row.store, row.month): row.revenue for row in found} == expected
