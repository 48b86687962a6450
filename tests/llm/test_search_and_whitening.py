"""Nearest vectors and whitening against numpy over all rows."""

import numpy as np
import pytest

from ledgerline.llm import nearest_vectors, whitening

NAN, INF = float("nan"), float("inf")
ODD = [(900, None), (920, []), (940, [NAN] * 16), (960, [None] * 16), (980, [INF] + [0.0] * 15)]
COLUMNS = "vec_id long, embedding array<double>, cell string, score int"


def frame(spark, rows):
    """Vectors with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], "k", 1) for i, v in rows], COLUMNS)


@pytest.mark.parametrize("norms", [1.0, 0.1])
def test_search(spark, monkeypatch, norms):
    monkeypatch.setattr(nearest_vectors, "CELL_VECTORS", 8)
    monkeypatch.setattr(nearest_vectors, "BLOCK", 50)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(800, 16))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors *= rng.uniform(norms, 1, (800, 1))
    vectors[300:600] = vectors[300]  # a large group of equal vectors
    rows = [*enumerate(vectors), *ODD, (1000, np.zeros(16)), (1001, [1.0, 2.0]), (1020, [2.0, 1.0]), (0, vectors[0])]
    everything = frame(spark, rows)
    found = nearest_vectors.search(everything, everything.filter("vec_id % 20 = 0")).toPandas().sort_values(["query_id", "rank"])
    scores = (vectors[::20, None] * vectors[None]).sum(2)
    assert set(found["query_id"]) == {*range(0, 800, 20), 1020}
    met = 0
    for query, part in found.groupby("query_id"):
        if query == 1020:
            assert part[["rank", "vec_id", "score"]].values.tolist() == [[1, 1001, 4]]
            continue
        own = scores[query // 20].copy()
        own[query] = -np.inf
        best = np.lexsort((np.arange(800), -own))[:20]
        assert part["rank"].tolist() == list(range(1, 21)) and (part["score"].to_numpy() == own[part["vec_id"]]).all()
        assert part["vec_id"].tolist() == sorted(part["vec_id"], key=lambda i: (-own[i], i))
        met += len({*best} & {*part["vec_id"]})
        if norms == 1 and 300 <= query < 600:  # all the nearest are equal vectors
            assert part["vec_id"].tolist() == best.tolist()
    assert met >= 0.9 * 20 * 40


def test_whitening(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 20)) * np.linspace(1, 3, 20)
    vectors[100:200] = vectors[100]
    found = whitening.whiten(frame(spark, [*enumerate(vectors), *ODD, (5, vectors[5]), (1001, [1.0, 2.0]), (1002, [2.0, 4.0])])).toPandas()
    short = found.loc[found["vec_id"] > 1000, ["vec_id", "component", "n", "explained"]].round(9)
    assert sorted(short.values.tolist()) == [[1001, 1, 2, 1], [1002, 1, 2, 1]]
    assert len(found) == 301 * 16 + 2 and found["identity_error"].max() < 1e-9
    x = np.floor(64 * vectors).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    part = found[found["vec_id"] < 300].drop_duplicates(["vec_id", "component"])
    white = part.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs(white), np.abs((x - sums / n) @ axes[:, :16] / np.sqrt(values[:16])), atol=1e-8)
    assert set(part["n"]) == {n}
    by_row = part.groupby("vec_id")["deviation"].agg(["min", "max"])
    assert (by_row["min"] == ((n * x - sums) ** 2).sum(1)).all() and (by_row["min"] == by_row["max"]).all()
    assert np.allclose(part.groupby("component")["explained"].first(), values[:16] / values.sum(), rtol=1e-9)


def test_spectrum_slicing():
    rng = np.random.default_rng(4)
    for _ in range(100):
        matrix = rng.integers(-2, 3, (rng.integers(1, 9),) * 2).astype(float)
        matrix += matrix.T
        shift = rng.normal()
        assert whitening.count_above(matrix, shift) == (np.linalg.eigvalsh(matrix) > shift).sum()
    for matrix in (np.eye(20), np.diag([3.0, 3, 3, 1, 1, 0, 0]), np.zeros((3, 3)), np.cov(rng.normal(size=(30, 90)))):
        values, axes = whitening.leading_eigenpairs(matrix, 16)
        known = np.linalg.eigvalsh(matrix)[::-1]
        assert len(values) == min(16, (known > 1e-9).sum()) and np.allclose(values, known[: len(values)])
        assert np.allclose(axes @ matrix, values[:, None] * axes) and np.allclose(axes @ axes.T, np.eye(len(values)))


def test_no_vectors(spark):
    none = frame(spark, ODD)
    for rows in (none, none.limit(0), frame(spark, [(1, [1.0, 2.0])])):
        assert whitening.whiten(rows).count() == 0 and nearest_vectors.search(rows, rows).count() == 0
