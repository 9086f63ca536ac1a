"""Sales reports over aligned, typed sales rows.

Every report is one partial/final aggregation (the partial step runs before the
shuffle, so a product holding a large share of the lines costs only one small
row per task). Null keys are dropped, nulls are skipped, and a group whose values
are all null sums to 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.operators.ranking import with_position
from lakeloom.session import shared_dir


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0))


def group_sum(rows: DataFrame, key: str, measures: list[str]) -> DataFrame:
    """Sum every measure by one key; null keys are left out."""
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(
        *[_sum0(m).alias(m) for m in measures])


PRODUCT_SET, STORE_SET = 1, 2


def key_totals(rows: DataFrame) -> DataFrame:
    """Units and revenue per product and per store from one pass over the rows.

    A single grouping-sets aggregation over ``(product)`` and ``(store)``; ``_set``
    tells the halves apart (``PRODUCT_SET`` / ``STORE_SET``).
    """
    return rows.groupingSets([["product"], ["store"]], "product", "store").agg(
        F.grouping_id().alias("_set"), _sum0("quantity").alias("quantity"), _sum0("revenue").alias("revenue"))


def is_product(totals_set: Column, product: Column) -> Column:
    return (totals_set == PRODUCT_SET) & product.isNotNull()


def is_store(totals_set: Column, store: Column) -> Column:
    return (totals_set == STORE_SET) & store.isNotNull()


def split_totals(totals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The product half and the store half of :func:`key_totals`, null keys removed."""
    products = totals.where(is_product(F.col("_set"), F.col("product"))).select("product", "quantity", "revenue")
    stores = totals.where(is_store(F.col("_set"), F.col("store"))).select("store", "quantity", "revenue")
    return products, stores


def store_totals(rows: DataFrame) -> DataFrame:
    """Per store: summed quantity, unit price (as the source sums it) and revenue."""
    sums = group_sum(rows, "store", ["quantity", "unit_price", "revenue"])
    return sums.select(
        "store",
        F.col("quantity").cast("bigint").alias("quantity"),
        F.col("unit_price").cast("decimal(38,2)").alias("unit_price"),
        F.col("revenue").cast("decimal(38,2)").alias("revenue"),
    )


def quantity_by_product(rows: DataFrame) -> DataFrame:
    """Units per product, with position 1 for the most units (ties: product ascending)."""
    sums = group_sum(rows, "product", ["quantity"]).select(
        "product", F.col("quantity").cast("bigint").alias("quantity"))
    return with_position(sums, [F.col("quantity").desc(), F.col("product").asc()])


def revenue_by_product(rows: DataFrame) -> DataFrame:
    """Revenue per product, with position 1 for the highest (ties: product ascending)."""
    sums = group_sum(rows, "product", ["revenue"]).select(
        "product", F.col("revenue").cast("decimal(38,2)").alias("revenue"))
    return with_position(sums, [F.col("revenue").desc(), F.col("product").asc()])


def revenue_by_store(rows: DataFrame) -> DataFrame:
    """Revenue per store in store-name order (the data behind the store chart)."""
    sums = group_sum(rows, "store", ["revenue"]).select(
        "store", F.col("revenue").cast("decimal(38,2)").alias("revenue"))
    return with_position(sums, [F.col("store").asc()])


def quantity_by_store(rows: DataFrame) -> DataFrame:
    """Units per store in store-name order."""
    sums = group_sum(rows, "store", ["quantity"]).select(
        "store", F.col("quantity").cast("bigint").alias("quantity"))
    return with_position(sums, [F.col("store").asc()])


def revenue_by_product_and_store(rows: DataFrame) -> DataFrame:
    """Units and revenue for every (store, product) pair seen in the rows."""
    return rows.where(F.col("product").isNotNull() & F.col("store").isNotNull()).groupBy(
        "store", "product").agg(
        _sum0("quantity").cast("bigint").alias("quantity"),
        _sum0("revenue").cast("decimal(38,2)").alias("revenue"))


def revenue_by_store_and_month(rows: DataFrame) -> DataFrame:
    """Revenue per store and calendar month (``yyyy-mm``) of the ``sale_date`` column.

    Rows without a store or a date are left out.
    """
    return rows.where(F.col("store").isNotNull() & F.col("sale_date").isNotNull()).groupBy(
        "store", F.date_format("sale_date", "yyyy-MM").alias("month")).agg(
        _sum0("revenue").cast("decimal(38,2)").alias("revenue"))


def sales_reports(rows: DataFrame) -> dict[str, DataFrame]:
    """The three reports by name, each as ``(report, key, value, position)``.

    Product and store sums come from one grouping-sets pass, checkpointed (one row
    per key) for the three rankings.
    """
    shared_dir(rows.sparkSession)  # names the folder that checkpoint() writes to
    totals = key_totals(rows).checkpoint()
    products, stores = split_totals(totals)
    qty = with_position(
        products.select(F.lit("quantity_by_product").alias("report"), F.col("product").alias("key"),
                        F.col("quantity").cast("decimal(38,2)").alias("value")),
        [F.col("value").desc(), F.col("key").asc()])
    rev = with_position(
        products.select(F.lit("revenue_by_product").alias("report"), F.col("product").alias("key"),
                        F.col("revenue").cast("decimal(38,2)").alias("value")),
        [F.col("value").desc(), F.col("key").asc()])
    by_store = with_position(
        stores.select(F.lit("revenue_by_store").alias("report"), F.col("store").alias("key"),
                      F.col("revenue").cast("decimal(38,2)").alias("value")),
        [F.col("key").asc()])
    return {"quantity_by_product": qty, "revenue_by_product": rev, "revenue_by_store": by_store}


def best_sellers(rows: DataFrame) -> DataFrame:
    """Answer the three sales questions, one row each: top product by units and by
    revenue, and top store by revenue.

    One pass: the grouping-sets totals feed a single global aggregate holding the
    three winners (largest value, ties to the smallest key); every task keeps only
    its own best candidates before the final merge.
    """
    totals = key_totals(rows)
    product = is_product(F.col("_set"), F.col("product"))
    store = is_store(F.col("_set"), F.col("store"))

    def best(question: str, keep: Column, key: str, value: str) -> Column:
        answer = F.struct(F.lit(question).alias("question"), F.col(key).alias("key"),
                          F.col(value).cast("decimal(38,2)").alias("value"))
        order = F.when(keep, F.struct((-F.col(value)).alias("v"), F.col(key).alias("k")))
        return F.min_by(F.when(keep, answer), order)

    winners = totals.agg(F.array(best("top_quantity_product", product, "product", "quantity"),
                                 best("top_revenue_product", product, "product", "revenue"),
                                 best("top_revenue_store", store, "store", "revenue")).alias("a"))
    return winners.select(F.explode("a").alias("w")).where(F.col("w").isNotNull()).select(
        "w.question", "w.key", "w.value")


def store_variants(rows: DataFrame) -> DataFrame:
    """Exact store texts that share a trimmed, lower-case form with another text.

    Aggregates per exact store first (one row per distinct text), then groups the
    variants of each folded name; the per-name groups are as small as the number
    of spellings.
    """
    per_store = rows.where(F.col("store").isNotNull()).groupBy("store").agg(
        F.count(F.lit(1)).alias("lines"), _sum0("revenue").cast("decimal(38,2)").alias("revenue"))
    keyed = per_store.withColumn("store_key", F.lower(F.trim(F.col("store"))))
    shared = keyed.groupBy("store_key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return keyed.join(shared, "store_key", "left_semi").select(
        "store_key", F.col("store").alias("variant"), "lines", "revenue")
