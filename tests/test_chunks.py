"""Chunk numbers match a contiguous near-equal split, larger chunks first."""

import numpy as np
import pytest

from lakeloom.operators.chunks import assign_chunks


def expected_chunks(n: int, size: int = 100) -> list[int]:
    if n == 0:
        return []
    parts = np.array_split(np.arange(n), max(1, n // size))
    return [i for i, part in enumerate(parts) for _ in part]


@pytest.mark.parametrize("n", [0, 1, 99, 100, 199, 200, 251, 1001])
def test_chunk_sizes(spark, n):
    rows = spark.createDataFrame([("f", i * 3 + 7) for i in range(n)], "file_name string, row_no bigint")
    got = sorted((r["row_no"], r["chunk_no"], r["chunk_rows"]) for r in assign_chunks(rows, block=64).collect())
    expected = expected_chunks(n)
    assert [c for _, c, _ in got] == expected
    sizes = np.bincount(expected) if expected else []
    assert [rows_ for _, _, rows_ in got] == [int(sizes[c]) for c in expected]


def test_independent_of_partitioning(spark):
    data = [(f"f{i % 3}", i) for i in range(1500)]
    a = assign_chunks(spark.createDataFrame(data, "file_name string, row_no bigint").repartition(1))
    b = assign_chunks(spark.createDataFrame(data, "file_name string, row_no bigint").repartition(17), block=50)
    assert sorted(a.collect()) == sorted(b.collect())
