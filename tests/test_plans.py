"""Physical plans: native expressions, pushed-down scans, no single-task steps over rows."""

import pytest

from lakeloom.plans import load_jobs, migration_jobs, sales_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [sales_jobs.group_sum, sales_jobs.revenue_by_product_and_store,
                                 sales_jobs.line_revenue, load_jobs.parse_date_multi, load_jobs.csv_text_scan,
                                  migration_jobs.export_report,
                                 migration_jobs.select_list_by_table])
def test_no_python_in_native_jobs(spark, data_root, job):
    text = plan_text(job(spark, f"{data_root}/sf0.01"))
    assert not any(node in text for node in PYTHON_NODES), text


@pytest.mark.parametrize("job", [sales_jobs.revenue_by_product, sales_jobs.sort_by_group_key,
                                 load_jobs.load_chunk_assign, sales_jobs.group_sum])
def test_no_single_partition_exchange(spark, data_root, job):
    df = job(spark, f"{data_root}/sf0.01")
    df.collect()
    assert "SinglePartition" not in plan_text(df)


def formatted(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_sales_scan_is_pruned_and_filtered(spark, data_root):
    text = formatted(spark, sales_jobs.group_sum(spark, f"{data_root}/sf0.01"))
    assert "StringContains(file_name,Vendas)" in text
    assert "ReadSchema: struct<file_name:string,line_no:int,line:string>" in text
