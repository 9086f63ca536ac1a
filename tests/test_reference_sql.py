"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import os

import pytest

from lakeloom.plans import load_jobs
from tests.support import diff, duck_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dead_letter_rows_match_reference_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    rejects = load_jobs.load_dead_letter(spark, data_dir)
    assert rejects.where("error IS NULL").count() == 0
    columns, got = spark_rows(rejects.drop("error"))
    expected = duck_rows(load_jobs.LOAD_DEAD_LETTER_ROWS_SQL, data_dir, columns)
    assert got == expected, diff(got, expected)
