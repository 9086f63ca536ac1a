"""Load files: all-text rows with null tokens, and per-file type inference.

Load files are read with every column as text. A field that equals one of the
null tokens (whole field, case and spaces significant) is missing. Type inference
then works per file, as a spreadsheet-style reader would: a column is numeric in
a file only when every present value of that file is a whole number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Texts that mean "no value" in the load files.
NULL_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
               "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
               "nan", "null"]

WHOLE_NUMBER = r"^[+-]?\d+\z"


def without_tokens(c: Column, tokens: list[str] | None = None) -> Column:
    """The value, or null when it equals a null token."""
    return F.when(~c.isin(*(tokens if tokens is not None else NULL_TOKENS)), c)


def text_scan(rows: DataFrame, columns: list[str], tokens: list[str] | None = None) -> DataFrame:
    """Turn token fields of ``columns`` into nulls; other columns pass unchanged."""
    return rows.select(*[without_tokens(F.col(c), tokens).alias(c) if c in columns else F.col(c)
                         for c in rows.columns])


def stringify(c: Column, missing_text: str = "nan", tokens: list[str] | None = None) -> Column:
    """Force a value to text, writing a missing value (null or token) as ``missing_text``."""
    return F.coalesce(without_tokens(c.cast("string"), tokens), F.lit(missing_text))


def whole_number_files(rows: DataFrame, column: str, key: str = "file_name") -> DataFrame:
    """Per file, whether every present value of ``column`` is a whole number (fits a bigint)."""
    value = F.col(column)
    whole = value.rlike(WHOLE_NUMBER) & value.try_cast("bigint").isNotNull()
    return rows.groupBy(key).agg(F.coalesce(F.bool_and(F.when(value.isNotNull(), whole)), F.lit(True))
                                 .alias(f"{column}_is_whole"))


def typed_scan(rows: DataFrame, pinned: list[str], infer: list[str], key: str = "file_name",
               tokens: list[str] | None = None) -> DataFrame:
    """Text scan with per-file integer inference for ``infer`` columns.

    Pinned columns stay text exactly as written. For each inferred column, the
    output has ``<col>`` as a bigint when the whole file holds whole numbers (null
    otherwise) and ``<col>_text``: the bigint's text, or the original text when the
    file is not all whole numbers. The per-file verdicts are one row per file.
    """
    clean = text_scan(rows, pinned + infer, tokens)
    out = clean
    for column in infer:
        verdict = whole_number_files(clean, column, key)
        out = out.join(verdict, key, "left")
        whole = F.col(f"{column}_is_whole")
        as_int = F.when(whole, F.col(column).try_cast("bigint"))
        out = out.withColumn(f"{column}_text", F.when(whole, as_int.cast("string")).otherwise(F.col(column))) \
                 .withColumn(column, as_int).drop(f"{column}_is_whole")
    return out


def read_text_csv(spark: SparkSession, path: str, tokens: list[str] | None = None,
                  multi_line: bool = False) -> DataFrame:
    """Read CSV files with a header, every column as text, tokens as nulls.

    Adds ``file_name`` and ``row_no``, which rises in file order but has gaps. Spaces are kept;
    standard quoting with doubled quotes. All files must have the same header, or the read
    fails. With ``multi_line``, quoted fields may hold line breaks and one task reads a file.
    """
    df = (spark.read.option("header", "true").option("inferSchema", "false").option("enforceSchema", "false")
          .option("escape", '"').option("nullValue", "\u0000never\u0000").option("emptyValue", "")
          .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
          .option("multiLine", multi_line).csv(path))
    data_cols = df.columns
    # A row's number within its task is below the task's bytes, so adding the start of its
    # file block keeps the order across the blocks of a file.
    row_in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    df = df.select(F.col("_metadata.file_name").alias("file_name"),
                   (F.col("_metadata.file_block_start") + row_in_task).alias("row_no"), *data_cols)
    return text_scan(df, data_cols, tokens)
