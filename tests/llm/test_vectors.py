"""The operators on embeddings against brute force, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from urbanlens.llm import hard_negatives, lattice

SCHEMA = "vec_id long, embedding array<float>, label int"


def made_up_vectors(n=700, size=64, seed=3):
    """Random directions, close and exact copies of some, then odd rows."""
    rnd = np.random.default_rng(seed)
    base = rnd.normal(size=(n, size))
    for i in range(0, n, 3):
        base[i] = base[i % 30] + rnd.normal(size=size) * rnd.choice([0, 0.1, 0.14])
    base = (base / np.linalg.norm(base, axis=1, keepdims=True)).astype(np.float32)
    rows = [(i, base[i].tolist(), int(rnd.integers(0, 3))) for i in range(n)]
    odd = [None, [], [0.0] * size, [float("nan")] * size, [1.0, None], [float("inf")], [0.5] * (size + 3), [3e4] * size]
    return rows + [(n + i, v, 1) for i, v in enumerate(odd)] + [(n + 50, rows[0][1], None)]


def usable(vector):
    return vector is not None and all(x is not None and np.isfinite(x) for x in vector)


@pytest.mark.parametrize("block", [1 << 14, 200])
def test_hard_negatives(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rows = made_up_vectors()
    table = spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("clash")).withColumn("vector", F.lit(1))
    got = {tuple(r) for r in hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()}
    held = {i: ([int(np.floor(256 * x)) for x in v], label) for i, v, label in rows if usable(v) and label is not None}
    want = set()
    for a in (i for i in held if i % 10 == 0):
        scores = sorted((-sum(x * y for x, y in zip(held[a][0], held[i][0])), i) for i in held if i != a)
        for p, positive in [s for s in scores if held[s[1]][1] == held[a][1]][:5]:
            found = [(n, i) for n, i in scores if held[i][1] != held[a][1] and 50 * -p <= 100 * -n <= 95 * -p][:3]
            want |= {(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(found, 1)}
    assert len(want) > 500 and got == want


def test_hard_negatives_of_repeated_and_missing_rows(spark):
    mine = lambda rows: hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 1).collect()
    rows = [(1, [1.0, 0.0], 0), (2, [1.0, 0.0], 0), (3, [0.9, 0.0], 1), (3, [0.9, 0.0], 1), (None, [0.9, 0.0], 1)]
    assert [tuple(r) for r in mine(rows)] == [(1, 2, 1, 3, 65536, 256 * 230)]
    assert mine([]) == []


def linked(rows, cosine=0.98):
    """Links per row and the smallest id of its component, by comparing all pairs."""
    size = max(len(v) for _, v, _ in rows if v)
    good = [usable(v) and any(v) and label is not None for _, v, label in rows]
    table = np.array([[*v, *[0] * (size - len(v))] if g else [0] * size for (_, v, _), g in zip(rows, good)], np.float32).astype(float)
    norm = np.linalg.norm(table, axis=1)
    same = np.array([r[2] for r in rows])[:, None] == np.array([r[2] for r in rows])
    link = (table @ table.T >= cosine * np.maximum(np.outer(norm, norm), 1e-30)) & same & ~np.eye(len(rows), dtype=bool)
    root = list(range(len(rows)))
    for _ in rows:
        root = [min([root[i], *(root[j] for j in np.flatnonzero(link[i]))]) for i in range(len(rows))]
    return link.sum(1).tolist(), [rows[i][0] for i in root]


@pytest.mark.parametrize("block", [1000, 7])
def test_near_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(lattice, "BLOCK", block)
    rows = made_up_vectors(400)
    rows += [(1000 + i, rows[i % 2][1], rows[i % 2][2]) for i in range(40)]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("vector", F.lit("clash")).withColumn("keys", F.lit(1))
    got = {r.vec_id: (r.n_links, r.component_id) for r in lattice.link_near_vectors(table).collect()}
    counts, roots = linked(rows)
    assert sum(c > 0 for c in counts) > 80 and len(set(counts)) > 5
    assert got == {r[0]: (c, root) for r, c, root in zip(rows, counts, roots)}


def test_near_vectors_of_odd_tables(spark):
    classes = lambda rows: sorted(map(tuple, lattice.link_near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert classes([]) == []
    assert classes([(1, [1e30, 0.0], 0), (1, [1e30, 0.0], 0), (None, [1.0, 0.0], 0), (2, [1e-30, -0.0], 0), (3, [1.0], 0)]) == [
        (1, 3, 1), (1, 3, 1), (2, 3, 1), (3, 3, 1), (None, 0, None)]


def test_lattice_points_are_the_nearest():
    x = np.random.default_rng(4).normal(size=(300, 8)) * 2
    point = lattice.nearest_point(x)
    steps = lattice.neighbours()
    assert len(np.unique(steps, axis=0)) == 240 and np.allclose((steps**2).sum(1), 2)
    near = ((x[:, None] - point[:, None] - steps) ** 2).sum(2).min(1)
    assert (near >= ((x - point) ** 2).sum(1) - 1e-9).all()
