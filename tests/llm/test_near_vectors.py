import math

import numpy as np

from tablecraft.llm import near_vectors

SCHEMA = "vec_id long, embedding array<double>, label int"


def turned(rng, v, cosine):
    """A vector at a given cosine to ``v``."""
    side = rng.normal(size=v.shape)
    side -= side @ v / (v @ v) * v
    return cosine * v / np.linalg.norm(v) + math.sqrt(1 - cosine**2) * side / np.linalg.norm(side)


def brute(rows, least=0.93):
    """Links by comparing all vectors of a label."""
    ids = [i for i, _, _ in rows]
    units = np.array([v for _, v, _ in rows])
    units /= np.linalg.norm(units, axis=1)[:, None]
    labels = np.array([label for *_, label in rows])
    near = (units @ units.T >= least) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    component = np.array(ids)
    while True:
        least_near = np.where(near, component, 1 << 60).min(1)
        lower = np.minimum(component, least_near)
        if (lower == component).all():
            return {i: (int(n), int(c)) for i, n, c in zip(ids, near.sum(1), component)}
        component = lower


def marked(spark, rows, schema=SCHEMA):
    return near_vectors.mark_near_vectors(spark.createDataFrame(rows, schema)).collect()


def test_links_against_all_pairs(spark):
    # single vectors, pairs around the bound, a tight crowd, a loose one whose members are not all linked, and equal vectors
    rng = np.random.default_rng(4)
    vectors = [rng.normal(size=64) for _ in range(900)]
    vectors += [turned(rng, vectors[k], c) for k, c in enumerate(np.linspace(0.90, 0.999, 300))]
    vectors += [turned(rng, vectors[400], 0.995) for _ in range(150)]
    vectors += [turned(rng, vectors[401], 0.965) for _ in range(60)]
    vectors += [3 * vectors[402] if k % 2 else vectors[402] for k in range(40)]
    rows = [(int(i), [float(x) for x in vectors[k]], int(k) % 2 if k < 200 else 0) for k, i in enumerate(rng.permutation(len(vectors)))]
    right = brute(rows)
    found = {r.vec_id: (r.n_links, r.component_id) for r in marked(spark, rows)}
    assert found.keys() == right.keys()
    assert all(found[i][0] <= right[i][0] for i in right)
    assert sum(n for n, _ in found.values()) >= 0.98 * sum(n for n, _ in right.values())
    linked = [i for i in right if right[i][0]]
    assert sum(found[i] == right[i] for i in linked) >= 0.95 * len(linked)


def test_groups_at_an_open_angle(spark):
    # two crowds whose members are only partly near each other
    rng = np.random.default_rng(9)
    a = rng.normal(size=16)
    b = turned(rng, a, 0.93)
    rows = [(k, [float(x) for x in turned(rng, (a, b)[k % 2], 0.998)], 1) for k in range(60)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in marked(spark, rows)}
    right = brute(rows)
    assert 0 < sum(n for n, _ in right.values()) - 2 * 30 * 29 < 2 * 900
    assert all(found[i][0] <= right[i][0] for i in right)
    assert sum(n for n, _ in found.values()) >= 0.95 * sum(n for n, _ in right.values())


def test_first_vector_at_the_rim_of_a_group(spark):
    rng = np.random.default_rng(2)
    a = rng.normal(size=8)
    rows = [(0, [float(x) for x in turned(rng, a, 0.94)], 1)] + [(k, [float(x) for x in turned(rng, a, 0.995)], 1) for k in range(1, 40)]
    right = brute(rows)
    assert 0 < right[0][0] < 39
    assert {r.vec_id: (r.n_links, r.component_id) for r in marked(spark, rows)} == right


def test_odd_rows(spark):
    assert marked(spark, []) == []
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [1.0, inf]]
    rows = [(k, v, 1) for k, v in enumerate(odd)] + [(10, [1.0, 2.0], None), (11, [1.0, 2.0], None), (None, [1.0, 2.0], 1)]
    assert all(r.n_links == 0 and r.component_id == r.vec_id and r.kept for r in marked(spark, rows))
    same = [(21, [1.0, 2.0], 1), (20, [2.0, 4.0], 1), (22, [1e300, 2e300], 1), (22, [1e300, 2e300], 1), (23, [1.0, 2.0, 0.0], 1), (24, [1.0, 2.0], 2)]
    found = sorted(map(tuple, marked(spark, same)))
    assert found == [(20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False), (22, 2, 20, False), (23, 0, 23, True), (24, 0, 24, True)]


def test_other_columns(spark):
    rows = [(k, [1.0, float(k % 2)], 1, "x", 5) for k in range(4)]
    found = marked(spark, rows, f"{SCHEMA}, `a.b` string, id int")
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [(0, 1, 0), (1, 1, 1), (2, 1, 0), (3, 1, 1)]
