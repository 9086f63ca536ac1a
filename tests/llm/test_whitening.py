import numpy as np

from lakeloom.llm import whitening


def vectors_table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, steps string")


def test_whitening_matches_a_full_eigendecomposition(spark):
    rng = np.random.default_rng(5)
    values = rng.standard_normal((900, 60)) @ np.diag(np.linspace(0.3, 2, 60)) @ np.linalg.qr(rng.standard_normal((60, 60)))[0]
    rows = [(i, row.tolist(), "x") for i, row in enumerate(values)]
    rows += [(1000 + i, values[0].tolist(), "x") for i in range(400)]  # copies count once
    grid = whitening.on_grid(vectors_table(spark, rows).repartition(4))
    model = whitening.fit_whitening(grid)
    steps = np.floor(64 * values).astype(np.int64) + 1_000_000
    covariance = np.cov(steps.T, bias=True)
    expected, directions = np.linalg.eigh(covariance)
    assert model.n == 900 and (model.sums == steps.sum(axis=0)).all()
    assert np.allclose(model.eigenvalues, expected[::-1][:16], rtol=1e-12)
    assert np.abs(np.abs((model.components * directions[:, ::-1][:, :16]).sum(axis=0)) - 1).max() < 1e-12
    assert abs(model.variance / np.trace(covariance) - 1) < 1e-12 and model.identity_error < 1e-9
    found = whitening.whiten(grid, model).collect()
    assert len(found) == 1300
    wanted = (steps - steps.mean(axis=0)) @ model.components / np.sqrt(model.eigenvalues)
    got = {row.vec_id: row.whitened for row in found}
    assert np.allclose([got[i] for i in range(900)], wanted, atol=1e-8) and got[1000] == got[0]


def test_close_eigenvalues_and_flat_directions():
    for values in (np.r_[np.full(20, 3.0), np.linspace(2.99, 0.1, 80)], np.r_[5.0, 4.0, np.zeros(98)], np.zeros(100)):
        turn = np.linalg.qr(np.random.default_rng(1).standard_normal((100, 100)))[0]
        matrix = turn * values @ turn.T
        found, vectors = whitening.leading_eigenpairs(lambda block: matrix @ block, 100, 16)
        kept = min(16, int((values > 0).sum()))
        assert len(found) == kept and np.allclose(found, values[:kept], atol=1e-11)
        assert np.allclose(matrix @ vectors, vectors * found, atol=1e-10)


def test_odd_vectors_are_left_out(spark):
    rows = [(1, [0.0, 1.0], None), (2, [1.0, 0.0], None), (3, None, None), (4, [None, 1.0], None), (5, [float("nan"), 1.0], None),
            (6, [float("inf"), 1.0], None), (7, [1.0], None), (8, [0.0, 0.0], None), (9, [1e300, 0.0], None), (8, [0.0, 0.0], None)]
    grid = whitening.on_grid(vectors_table(spark, rows))
    model = whitening.fit_whitening(grid)
    assert sorted(row.vec_id for row in whitening.whiten(grid, model).collect()) == [1, 2, 8, 8]
    assert model.n == 3 and len(model.eigenvalues) == 2
    same = whitening.on_grid(vectors_table(spark, rows[:1] * 3))
    assert [row.whitened for row in whitening.whiten(same, whitening.fit_whitening(same)).collect()] == [[]] * 3
    empty = whitening.on_grid(vectors_table(spark, rows).limit(0))
    assert whitening.whiten(empty, whitening.fit_whitening(empty)).count() == 0
