"""Corrected exports in the stream, and best sellers from summaries."""

import collections
import datetime

import numpy as np
from pyspark.sql import functions as F

from lakeloom.operators.heavy_hitters import best_of_periods, summarise
from lakeloom.plans import delivery_jobs
from lakeloom.session import read_table

HEADER = "Data,Produto,Loja,Quantidade Vendida,Preco Unitario"


def land(spark, folder, name, day, *lines):
    """One delivery of a made-up export."""
    sent = datetime.datetime(2025, 1, day)
    rows = [(name, sent, number, line) for number, line in enumerate((HEADER, *lines), 1)]
    spark.createDataFrame(rows, "file_name string, sent_at timestamp, line_no int, line string").coalesce(1).write.mode("append").parquet(folder)


def test_totals_from_summaries_stay_within_their_bound(spark):
    rng = np.random.default_rng(4)
    rows = [(f"f{rng.integers(9)}", datetime.date(2025, int(rng.integers(1, 13)), 1), f"p{int(rng.zipf(1.3)) % 400}", int(rng.integers(1, 9)))
            for _ in range(20000)]
    sales = spark.createDataFrame(rows, "file_name string, month date, product string, units long")
    size = 20
    found = best_of_periods(summarise(sales, ["file_name", "month"], "product", "units", size), "month", "product", "units").collect()
    exact = collections.defaultdict(collections.Counter)
    for _, month, product, units in rows:
        for period in (f"{month:%Y-%m}", f"2025-Q{(month.month + 2) // 3}", "2025", "all"):
            exact[period][product] += units
    assert {row.period for row in found} == exact.keys()
    for period, totals in exact.items():
        error = sum(totals.values()) / (size + 1)
        listed = {row.product: row.units for row in found if row.period == period}
        assert len(listed) == 10 and all(0 <= totals[product] - units <= error for product, units in listed.items())
        assert max(units for product, units in totals.items() if product not in listed) <= min(map(totals.get, listed)) + 2 * error


def test_best_sellers_of_the_sample(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    lines = read_table(spark, folder, "csv_deliveries")
    exact = collections.defaultdict(collections.Counter)
    for row in delivery_jobs.shop_exports_to_table(spark, folder).collect():
        if row.data and row.produto is not None and (row.quantidade_vendida or 0) > 0:
            for period in (f"{row.data:%Y-%m}", f"{row.data:%Y}-Q{(row.data.month + 2) // 3}", f"{row.data:%Y}", "all"):
                exact[period][row.produto] += row.quantidade_vendida
    expected = {(period, place, product, units) for period, totals in exact.items()
                for place, (product, units) in enumerate(sorted(totals.items(), key=lambda i: (-i[1], i[0].encode()))[:10], 1)}
    assert {tuple(row) for row in delivery_jobs.best_sellers_by_period(spark, folder).collect()} == expected
    # Summarised in two parts, the second of which adds only what is new.
    for part in (lines.where(F.day("sent_at") < 15), lines):
        delivery_jobs.add_sales_summaries(part, f"{scratch}/summaries")
    assert {tuple(row) for row in delivery_jobs.best_sellers_from(delivery_jobs.sales_summaries(spark, f"{scratch}/summaries")).collect()} == expected
