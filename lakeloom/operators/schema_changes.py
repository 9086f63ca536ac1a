"""Bring SQL Server tables in line with lakehouse tables whose columns have changed.

Two listings of a table are compared by column id, which stays with a renamed or moved column.
The differences become statements in an order that always runs, also when columns swap names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.operators.migration import DDL_TEXT, export_ddl_type, target_name


def schema_changes(history: DataFrame) -> DataFrame:
    """Columns that differ between each listing of a table and the one before it.

    ``history`` has ``table_name``, ``taken_on``, ``column_id``, ``column_name`` and
    ``data_type``. ``narrows`` marks type changes that may not keep every value.
    """
    columns = history.select("table_name", "taken_on", "column_id", F.col("column_name").alias("name"),
                             export_ddl_type(F.col("column_name"), F.col("data_type")).alias("type")).distinct()
    in_time = Window.partitionBy("table_name").orderBy("taken_on")
    listings = columns.select("table_name", "taken_on").distinct().withColumn(
        "next_on", F.lead("taken_on").over(in_time)).withColumn("is_first", F.row_number().over(in_time) == 1)
    old = columns.join(listings.where(F.col("next_on").isNotNull()), ["table_name", "taken_on"]).select(
        "table_name", F.col("next_on").alias("taken_on"), "column_id", F.col("name").alias("old_name"), F.col("type").alias("old_type"))
    new = columns.join(listings.where(~F.col("is_first")), ["table_name", "taken_on"]).select(
        "table_name", "taken_on", "column_id", F.col("name").alias("new_name"), F.col("type").alias("new_type"))
    both = old.join(new, ["table_name", "taken_on", "column_id"], "full")
    renamed, retyped = F.col("old_name") != F.col("new_name"), F.col("old_type") != F.col("new_type")
    change = (F.when(F.col("old_name").isNull(), "add").when(F.col("new_name").isNull(), "drop")
              .when(renamed & retyped, "rename+retype").when(renamed, "rename").when(retyped, "retype"))
    widens = (F.col("new_type") == DDL_TEXT) | ((F.col("old_type") == "INT") & (F.col("new_type") == "FLOAT"))
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "table_name", "taken_on", "column_id", "change", "old_name", "new_name", "old_type", "new_type",
        F.coalesce(retyped & ~widens, F.lit(False)).alias("narrows"))


def _bracketed(name: Column) -> Column:
    return F.concat(F.lit("["), F.replace(name, F.lit("]"), F.lit("]]")), F.lit("]"))


def _quoted(text: Column) -> Column:
    return F.concat(F.lit("N'"), F.replace(text, F.lit("'"), F.lit("''")), F.lit("'"))


def alter_statements(changes: DataFrame) -> DataFrame:
    """The statements for each table and day: ``step`` (from 1), ``statement`` and ``review``.

    Dropped columns go first and new ones come last. Renamed columns first get a name that no
    other column has, so any exchange of names works. ``review`` marks statements that narrow
    a type.
    """
    table = target_name(F.col("table_name"))
    passing = F.concat(F.lit("renaming_"), F.col("column_id"))

    def rename(old: Column, new: Column) -> Column:
        return F.concat(F.lit("EXEC sp_rename "), _quoted(F.concat(table, F.lit("."), _bracketed(old))), F.lit(", "),
                        _quoted(new), F.lit(", 'COLUMN';"))

    def alter(action: str, column: Column, kind: Column | None = None) -> Column:
        return F.concat(F.lit("ALTER TABLE "), table, F.lit(f" {action} "), _bracketed(column),
                        *([F.lit(" "), kind] if kind is not None else []), F.lit(";"))

    new, old, change = F.col("new_name"), F.col("old_name"), F.col("change")
    steps = [(change == "drop", alter("DROP COLUMN", old), False),
             (change.startswith("rename"), rename(old, passing), False),
             (change.startswith("rename"), rename(passing, new), False),
             (change.endswith("retype"), alter("ALTER COLUMN", new, F.col("new_type")), F.col("narrows")),
             (change == "add", alter("ADD", new, F.col("new_type")), False)]
    made = F.array_compact(F.array(*(F.when(wanted, F.struct(
        F.lit(phase).alias("phase"), statement.alias("statement"), (F.lit(review) if isinstance(review, bool) else review).alias("review")))
        for phase, (wanted, statement, review) in enumerate(steps))))
    order = Window.partitionBy("table_name", "taken_on").orderBy("phase", "column_id")
    return changes.select("table_name", "taken_on", "column_id", F.explode(made).alias("made")).select(
        "table_name", "taken_on", "column_id", "made.*").select(
        "table_name", "taken_on", F.row_number().over(order).alias("step"), "statement", "review")
