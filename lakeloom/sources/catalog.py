"""Column listing of a live lakehouse schema, in the shape the migration operators read.

Listing tables and reading their schemas is catalogue metadata handled on the
driver: one ``SHOW TABLES`` and one schema lookup per table, no data is read. A
table that cannot be opened becomes one row carrying the error text, so a broken
table never stops the listing; temporary views are listed and marked.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

LISTING_SCHEMA = ("table_name string, is_temporary boolean, ordinal int, column_name string, "
                  "data_type string, open_error string")


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def lake_listing(spark: SparkSession, catalog: str, schema: str) -> DataFrame:
    """``(table_name, is_temporary, ordinal, column_name, data_type, open_error)`` per column."""
    rows = []
    for table in spark.sql(f"SHOW TABLES IN {_quote(catalog)}.{_quote(schema)}").collect():
        name, temporary = table["tableName"], bool(table["isTemporary"])
        full = _quote(name) if temporary else f"{_quote(catalog)}.{_quote(schema)}.{_quote(name)}"
        try:
            fields = spark.table(full).schema.fields
        except AnalysisException as exc:
            rows.append((name, temporary, None, None, None, str(exc)))
            continue
        if not fields:
            rows.append((name, temporary, None, None, None, None))
        rows += [(name, temporary, i, f.name, f.dataType.simpleString(), None) for i, f in enumerate(fields, 1)]
    return spark.createDataFrame(rows, LISTING_SCHEMA)
