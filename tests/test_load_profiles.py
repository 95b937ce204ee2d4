"""Contracts grouped by the shape of their day."""

import numpy as np

from gridledger import jobs
from gridledger.operators import load_profiles


def test_contracts_with_the_same_shape_share_a_group_whatever_their_level(spark):
    # Made-up contracts: half of them use most at night, half by day, on very different levels.
    rows = [
        (f"C{c}", "", hour, float((1 + c) * (3 if (hour < 12) == (c % 2 == 0) else 1))) for c in range(12) for hour in range(24)
    ] + [("few", "", 1, 1.0), ("C0", "", 3, 1e6), ("C0", "2024", 3, 5.0)]
    frame = spark.createDataFrame(rows, "contract_id string, deleted_at string, hour int, kwh double")
    found = {r["contract_id"]: r for r in load_profiles.load_profile_groups(frame, groups=2, starts=2).collect()}
    assert set(found) == {f"C{c}" for c in range(12)}
    assert len({r["grupo"] for r in found.values()}) == 2 and max(r["distancia"] for r in found.values()) < 1e-9
    assert all(found[f"C{c}"]["grupo"] == found[f"C{c % 2}"]["grupo"] for c in range(12))
    assert load_profiles.load_profile_groups(frame.limit(0)).count() == 0


def lowest_cost(x, groups, starts):
    """The lowest sum of squared distances that plain k-means reaches."""
    draw, costs = np.random.default_rng(0), []
    for _ in range(starts):
        centres = x[draw.choice(len(x), groups, replace=False)]
        for _ in range(40):
            near = ((x[:, None] - centres) ** 2).sum(-1).argmin(1)
            centres = np.array([x[near == g].mean(0) if (near == g).any() else centres[g] for g in range(groups)])
        costs.append(((x - centres[near]) ** 2).sum())
    return min(costs)


def test_grouping_is_close_to_the_best_known_and_repeatable(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    first, again = (sorted(map(tuple, jobs.load_profile_groups(spark, folder).collect())) for _ in range(2))
    assert [r[:2] for r in first] == [r[:2] for r in again]
    profiles = load_profiles.load_profiles(jobs.read_table(spark, folder, "consumptions")).collect()
    best = lowest_cost(np.array([r["profile"] for r in profiles]), 6, 60)
    assert sum(r[2] ** 2 for r in first) <= 1.15 * best
