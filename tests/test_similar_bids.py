"""Comparables of open bids against a comparison of all pairs. The positions are made up
for the tests."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from bidlens.operators import similar
from bidlens.plans import queries as q

SCHEMA = "bid string, position array<double>"


def found_by_bid(rows, bid, rank, distance):
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r[bid], r[rank])):
        assert r[rank] == len(found[r[bid]]) + 1
        found[r[bid]].append(r[distance])
    return found


@pytest.mark.parametrize("slack", [1.0, 1.1])
@pytest.mark.parametrize("block", [7, 10_000])
def test_nearest_bids_match_all_pairs(spark, tmp_path, monkeypatch, slack, block):
    monkeypatch.setattr(similar, "BLOCK", block)
    random = np.random.default_rng(3)
    decided = np.concatenate((random.normal(0, 1, (200, 3)), random.normal(6, 0.1, (80, 3)), np.ones((60, 3))))
    opened = np.concatenate((random.normal(1, 3, (40, 3)), np.ones((3, 3))))
    found = similar.similar_bids(
        spark.createDataFrame([(f"o{i}", p.tolist()) for i, p in enumerate(opened)], SCHEMA),
        spark.createDataFrame([(f"d{i}", p.tolist()) for i, p in enumerate(decided)], SCHEMA),
        3, str(tmp_path / "work"), slack=slack, cell=20,
    ).collect()
    assert len({(r["bid"], r["other"]) for r in found}) == len(found) == 5 * len(opened)
    for r in found:
        apart = np.linalg.norm(opened[int(r["bid"][1:])] - decided[int(r["other"][1:])])
        assert r["distance"] == pytest.approx(apart, abs=1e-9)
    for bid, got in found_by_bid(found, "bid", "rank", "distance").items():
        least = np.sort(np.linalg.norm(decided - opened[int(bid[1:])], axis=1))[:5]
        assert (np.array(got) <= slack * least + 1e-9).all()


@pytest.mark.parametrize("decided", [0, 3])
def test_few_decided_bids_are_all_listed(spark, tmp_path, decided):
    opened = spark.createDataFrame([("a", [0.0, 0.0]), ("b", [1.0, 5.0])], SCHEMA)
    others = spark.createDataFrame([(f"d{i}", [float(i), 0.0]) for i in range(decided)], SCHEMA)
    found = similar.similar_bids(opened, others, 2, str(tmp_path / "work"), cell=1)
    assert found.count() == 2 * decided


@pytest.mark.parametrize("source", ["sf0001", "odd_dir"])
def test_open_bids_get_decided_ones(spark, source, request):
    folder = request.getfixturevalue(source)
    rows = q.similar_bids(spark, folder).collect()
    outcome = {r["BidNumber"]: r["won"] for r in q.win_probability(spark, folder).collect()}
    prior = {r["BidNumber"]: r["Prior_Incentive"] for r in q.bid_revenue_ratios(spark, folder).collect()}
    decided = sum(won is not None for won in outcome.values())
    by_bid = found_by_bid(rows, "BidNumber", "rank_in_bid", "distance")
    assert by_bid and all(len(d) == min(5, decided) and d == sorted(d) for d in by_bid.values())
    for r in rows:
        assert r["won"] == outcome[r["Similar_Bid"]] is not None
        assert r["Prior_Incentive"] == pytest.approx(prior[r["Similar_Bid"]])
