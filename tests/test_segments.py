import numpy as np
import pytest

from tablecraft.plans import bank

SCHEMA = "age int, balance int, duration int, campaign int, previous int, y string"


def scaled(rows):
    points = np.array([r[:5] for r in rows if None not in r[:5]], dtype=float)
    deviation = points.std(axis=0)
    return (points - points.mean(axis=0)) / np.where(deviation == 0, 1, deviation)


def plain_cost(points, start, k=5):
    """Squared distances after plain k-means in NumPy from one random start."""
    rng = np.random.default_rng(start)
    centres = [points[rng.integers(len(points))]]
    while len(centres) < k:
        near = ((points[:, None] - np.array(centres)) ** 2).sum(2).min(1)
        centres.append(points[rng.choice(len(points), p=near / near.sum())])
    centres = np.array(centres)
    for _ in range(100):
        own = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
        centres = np.array([points[own == j].mean(0) if (own == j).any() else centres[j] for j in range(k)])
    return ((points - centres[own]) ** 2).sum()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_segments_are_close_to_the_best_known(spark, request, which):
    rows = bank.run_customer_segments(spark, request.getfixturevalue(which)).collect()
    assert all((r.segment is None) == (None in tuple(r)[:5]) for r in rows)
    points, own = scaled(rows), np.array([r.segment for r in rows if r.segment])
    assert set(own) == {1, 2, 3, 4, 5}
    centres = np.array([points[own == j].mean(0) for j in range(1, 6)])
    distances = ((points[:, None] - centres) ** 2).sum(2)
    assert (distances.argmin(1) + 1 != own).mean() <= 0.01
    assert distances[range(len(own)), own - 1].sum() <= 1.02 * min(plain_cost(points, start) for start in range(30))


def test_few_customers(spark):
    # made-up customers: five different ones, of whom one is repeated, and one of unknown age
    rows = [(20 + k, 0, k * k, 1, 0, "no") for k in range(5)] + [(20, 0, 0, 1, 0, "yes"), (None, 0, 0, 1, 0, "yes")]
    segmented = bank.segment_customers(spark.createDataFrame(rows, SCHEMA))
    found = {(r.age, r.segment) for r in segmented.collect()}
    assert len(found) == 6 and len({s for _, s in found}) == 6 and (None, None) in found
    report = {r.segment: r for r in bank.segment_report(segmented).collect()}
    shared = next(s for age, s in found if age == 20)
    assert (report[shared].customers, report[shared].avg_age, report[shared].subscription_rate) == (2, 20.0, 0.5)
    for few in (rows[:2], rows[:1] * 3, rows[-1:], []):
        got = bank.segment_customers(spark.createDataFrame(few, SCHEMA)).collect()
        assert len(got) == len(few) and len({r.segment for r in got}) == len(set(few))
