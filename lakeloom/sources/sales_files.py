"""Sales export files: select them by name, read each with its own header, stack by name.

Sales exports are CSV files whose header may list the columns in any order, and
some files carry an extra column. Stacking them by position would silently swap
values, so every file's data lines are aligned to its own header by column name.

Two inputs are supported:

* a *lines table* – one row per physical line, ``(file_name, line_no, line)``, as
  produced when raw files are ingested line by line;
* a *folder* of real CSV files, read as text lines by Spark.

Both end in the same aligned, all-text frame, and :func:`typed_sales_rows` turns
it into numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators.partitioning import spread
from lakeloom.sources.csv_records import csv_records, record_fields

# Header names used by the sales exports, and the output column each one fills.
SALES_COLUMNS = {
    "Produto": "produto",
    "Loja": "loja",
    "Quantidade Vendida": "quantidade_vendida",
    "Preco Unitario": "preco_unitario",
    "Observacao": "observacao",
}


def selected_by_name(name: Column, token: str) -> Column:
    """A file is read when its name contains ``token`` (case-sensitive substring)."""
    return name.contains(token)


# One CSV field per match: a quoted field (doubled quotes inside) or a run of non-commas,
# starting at the line start or right after a comma. The possessive parts keep the matcher's
# stack flat, however long a quoted field is.
FIELD_PATTERN = r'(?<=^|,)("[^"]*+(?:""[^"]*+)*+"|[^,]*)'


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def parse_fields(line: Column) -> Column:
    """Split one CSV line into its fields (``array<string>``), quotes removed.

    Lines without a quote character take the plain ``split`` fast path.
    """
    quoted = F.transform(F.regexp_extract_all(line, F.lit(FIELD_PATTERN), 1), _unquote)
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ",", -1))


def align_by_header(data: DataFrame, headers: DataFrame, columns: dict[str, str],
                    keep: list[str]) -> DataFrame:
    """Pick each named column from ``fields`` by its position in the file's header.

    ``data`` has ``file_name``, ``fields`` and the ``keep`` columns; ``headers`` has one
    row per file with ``file_name`` and ``header`` (array of names). The join is a
    plain equi-join on ``file_name``: adaptive execution broadcasts the header side
    when its measured size is small and otherwise splits skewed files.
    """
    joined = data.join(headers, "file_name", "inner")
    picked = []
    for header_name, out_name in columns.items():
        position = F.array_position(F.col("header"), F.lit(header_name))
        value = F.get(F.col("fields"), (position - 1).cast("int"))
        # An empty field means "no value", whether it was quoted or not.
        picked.append(F.when(value != "", value).alias(out_name))
    return joined.select(*[F.col(c) for c in keep], *picked)


def sales_rows_from_lines(lines: DataFrame, token: str = "Vendas",
                          columns: dict[str, str] | None = None) -> DataFrame:
    """Stack the selected files of a lines table by header name, as text.

    Output: ``file_name``, ``line_no`` and one text column per entry of ``columns``
    (null where a file lacks the column or the field is empty). One row per non-empty
    data line; repeated lines are kept.
    """
    columns = columns or SALES_COLUMNS
    chosen = lines.select("file_name", "line_no", "line").where(selected_by_name(F.col("file_name"), token))
    # One header per file (repeated copies of line 1 collapse): a small table read
    # straight from the scan.
    headers = chosen.where(F.col("line_no") == 1).select("file_name", "line").distinct() \
        .select("file_name", parse_fields(F.col("line")).alias("header"))
    # Data lines are the bulk: spread a single-split input over the cores before parsing.
    data = spread(chosen.where((F.col("line_no") > 1) & (F.col("line") != ""))).select(
        "file_name", "line_no", parse_fields(F.col("line")).alias("fields"))
    return align_by_header(data, headers, columns, ["file_name", "line_no"])


def typed_sales_rows(text_rows: DataFrame) -> DataFrame:
    """Give the aligned sales rows their types and the line revenue.

    ``quantity`` is a bigint, ``unit_price`` a decimal(18,2); text that is not a number
    becomes null. ``revenue`` = quantity x unit price, null when either is null,
    negative for negative quantities, with no discount or tax.
    """
    quantity = F.col("quantidade_vendida").try_cast("bigint")
    price = F.col("preco_unitario").try_cast("decimal(18,2)")
    extra = [c for c in text_rows.columns if c not in SALES_COLUMNS.values()]
    return text_rows.select(
        *extra,
        F.col("produto").alias("product"),
        F.col("loja").alias("store"),
        quantity.alias("quantity"),
        price.alias("unit_price"),
    ).withColumn("revenue", line_revenue(F.col("quantity"), F.col("unit_price")))


def line_revenue(quantity: Column, unit_price: Column) -> Column:
    """Revenue of one line: quantity x unit price, as decimal(38,2)."""
    return (quantity.cast("decimal(20,0)") * unit_price).cast("decimal(38,2)")


def file_inventory(lines: DataFrame, token: str = "Vendas") -> DataFrame:
    """One row per file of a lines table: whether it is read, its header, its data lines."""
    return lines.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header"),
        F.count(F.when((F.col("line_no") > 1) & (F.col("line") != ""), True)).alias("data_lines"),
    ).select(
        "file_name",
        selected_by_name(F.col("file_name"), token).alias("selected"),
        "header",
        F.col("data_lines").cast("bigint").alias("data_lines"),
    )


def read_sales_folder(spark: SparkSession, folder: str, token: str = "Vendas",
                      columns: dict[str, str] | None = None) -> DataFrame:
    """Read every CSV file in ``folder`` whose name contains ``token``, aligned by header.

    Standard quoting; quoted fields may hold line breaks, and a large file is still read by
    many tasks, one for each of its splits. Files whose name does not match are never opened
    (``pathGlobFilter``); hidden files (``_``/``.`` prefix) are skipped, as Spark does for any
    folder. ``file_name`` is the file's full path.
    """
    columns = columns or SALES_COLUMNS
    glob = "*" + "".join(f"[{ch}]" if ch in "[]*?{}\\" else ch for ch in token) + "*"
    lines = spark.read.option("pathGlobFilter", glob).option("lineSep", "\n").text(folder).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"))
    records = csv_records(lines, ["file_name"], "row_id", F.col("split_start")).select(
        "file_name", "record_no", record_fields(F.col("record")).alias("fields"))
    headers = records.where(F.col("record_no") == 0).select("file_name", F.col("fields").alias("header"))
    return align_by_header(records.where(F.col("record_no") > 0), headers, columns, ["file_name"])
