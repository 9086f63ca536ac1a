"""A live schema listing feeds the export report like a stored listing does."""

from lakeloom.operators.migration import export_report
from lakeloom.sources.catalog import lake_listing


def test_listing_of_live_schema(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS listing_test")
    spark.createDataFrame([(1, "2024-01-01", 2.5)], "cd_x bigint, dt_y string, vlr double") \
        .write.mode("errorifexists").option("path", f"{scratch}/t").saveAsTable("listing_test.tbl_exemplo_x")
    spark.createDataFrame([(1,)], "a int").createOrReplaceTempView("listing_temp_view")
    rows = lake_listing(spark, "spark_catalog", "listing_test").collect()
    table_rows = [r for r in rows if r["table_name"] == "tbl_exemplo_x"]
    assert [(r["ordinal"], r["column_name"], r["data_type"]) for r in table_rows] == [
        (1, "cd_x", "bigint"), (2, "dt_y", "string"), (3, "vlr", "double")]
    assert any(r["table_name"] == "listing_temp_view" and r["is_temporary"] for r in rows)
    report = export_report(lake_listing(spark, "spark_catalog", "listing_test")).collect()
    assert [r["nome_ddl"] for r in report] == ["[CATALOGO_EXEMPLO].[EXEMPLO_X]"]
    spark.sql("DROP TABLE listing_test.tbl_exemplo_x")
