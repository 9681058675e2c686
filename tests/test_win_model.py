"""The win model against a plain optimiser, and the chosen incentives against a fine
search. All bids here are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from bidlens.operators import recommend, win_model
from bidlens.operators.win_model import OFFERED, WinModel
from bidlens.plans import queries as q


def made_up_bids(spark, n=400):
    random = np.random.default_rng(5)
    x = random.normal(3, 2, (n, 2))
    won = (random.random(n) < 1 / (1 + np.exp(-(x[:, 0] - 3 - 0.5 * x[:, 1])))).astype(int)
    rows = [(float(a), float(b), 7.0, int(w)) for (a, b), w in zip(x, won)]
    rows = [(None if i % 9 == 0 else a, b, c, w) for i, (a, b, c, w) in enumerate(rows)]
    return rows + [(1.0, 2.0, 7.0, None), (None, float("nan"), None, None)]


def newton(rows):
    """The same minimum by Newton steps over all rows at once."""
    decided = np.array([[np.nan if v is None else v for v in r] for r in rows if r[3] is not None], float)
    mean, deviation = np.nanmean(decided[:, :3], 0), np.nanstd(decided[:, :3], 0)
    deviation[deviation == 0] = np.inf
    values = np.array([[np.nan if v is None else v for v in r[:3]] for r in rows], float)
    x = np.column_stack((np.ones(len(rows)), np.nan_to_num((values - mean) / deviation)))
    fit, y = x[[r[3] is not None for r in rows]], decided[:, 3]
    penalty = 2 * win_model.PENALTY * np.diag([0, 1, 1, 1])
    weights = np.zeros(4)
    for _ in range(50):
        p = 1 / (1 + np.exp(-fit @ weights))
        slope = fit.T @ (p - y) / len(y) + penalty @ weights
        weights -= np.linalg.solve((fit * (p * (1 - p))[:, None]).T @ fit / len(y) + penalty, slope)
    return 1 / (1 + np.exp(-x @ weights))


def test_probabilities_match_a_plain_optimiser(spark):
    rows = made_up_bids(spark)
    bids = spark.createDataFrame(rows, "a double, b double, same double, won int").coalesce(1)
    model = win_model.fit(bids, ("a", "b", "same"))
    got = [r[0] for r in bids.select(model.probability()).collect()]
    assert np.allclose(got, newton(rows), rtol=1e-5)


@pytest.mark.parametrize("outcomes,expected", [([1, 1, None], 1.0), ([0, 0], 0.0), ([None, None], None), ([], None)])
def test_without_different_outcomes_there_is_nothing_to_learn(spark, outcomes, expected):
    bids = spark.createDataFrame([(float(i), w) for i, w in enumerate(outcomes)], "a double, won int")
    model = win_model.fit(bids, ("a",))
    assert [r[0] for r in bids.select(model.probability()).collect()] == [expected] * len(outcomes)


@pytest.mark.parametrize("source", ["sf0001", "odd_dir"])
def test_mean_probability_of_decided_bids_is_the_share_won(spark, source, request):
    folder = request.getfixturevalue(source)
    got = q.win_probability(spark, folder).toPandas()
    decided = got[got.won.notna()]
    assert got.BidNumber.is_unique and got.win_probability.between(0, 1).all()
    assert decided.win_probability.mean() == pytest.approx(decided.won.mean(), rel=1e-4)
    assert set(got.BidNumber) == {r[0] for r in q.bid_rollup(spark, folder).select("BidNumber").collect()}


@pytest.mark.parametrize("weight", [-3.0, 0.5, 6.0])
def test_recommended_incentive_has_the_greatest_margin(spark, weight):
    model = WinModel((OFFERED,), [0.3], [0.1], [weight / 4], 0.4, True)
    products = [
        ("a", "P", 0.1, 0.6, None, 1000.0, 200.0),
        ("b", "P", 0.9, 0.2, 0.5, 1000.0, 700.0),
        ("c", "P", -0.5, 1.8, None, 50.0, 0.0),
        ("d", "P", 0.4, 0.4, 0.2, 1000.0, 5000.0),
        ("e", "P", None, 0.4, 0.2, 1000.0, 5.0),
        ("f", "P", 0.1, 0.4, 0.2, None, 5.0),
    ]
    schema = "BidNumber string, Product string, TargetLow_Inc double, TargetHigh_Inc double, Off_Inc_Cap double, "
    df = spark.createDataFrame(products, schema + "List_Rev_Freight_wkly double, Marginal_Cost_wkly double")
    df = df.selectExpr("*", "named_struct('Offered_Incentive', 0.2D) as bid")
    got = {r["BidNumber"]: r for r in recommend.recommend_incentives(df, model).collect()}
    assert len(got) == len(products)
    for bid, _, low, high, cap, revenue, cost in products:
        row = got[bid]
        if low is None or revenue is None:
            assert tuple(row)[2:] == (None,) * 5
            continue
        low, high = (max(0.0, min(x, 1.0 if cap is None else cap)) for x in sorted((low, high)))
        incentive = np.linspace(low, high, 20_001)
        chance = 1 / (1 + np.exp(-(0.4 + weight / 4 * (incentive - 0.3) / 0.1)))
        best = (chance * (revenue * (1 - incentive) - cost)).max()
        assert (row["Target_Low"], row["Target_High"]) == (pytest.approx(low), pytest.approx(high))
        assert low <= row["Incentive_Freight"] <= high
        assert best - row["expected_margin"] <= 0.001 * revenue


def test_recommendations_reach_the_write_back(spark, sf0001, tmp_path):
    prices = q.recommend_incentives(spark, sf0001, str(tmp_path / "out"))
    lines = spark.read.parquet(str(tmp_path / "out/response.parquet"))
    assert lines.columns == spark.read.parquet(f"{sf0001}/response.parquet").columns
    priced = {r[0] for r in prices.where("Incentive_Freight is not null").select("BidNumber").collect()}
    assert priced and {r[0] for r in lines.select("NVP_BID_NR").distinct().collect()} == priced
    assert prices.where("Incentive_Freight < Target_Low or Incentive_Freight > Target_High").isEmpty()


def test_other_features_are_scored_once_for_each_product(spark, capsys):
    model = WinModel(("Pct_FedEx", OFFERED), [0.5, 0.3], [0.2, 0.1], [1.5, 0.5], 0.4, True)
    df = spark.range(1).selectExpr(
        "'a' as BidNumber", "'P' as Product", "0.1D as TargetLow_Inc", "0.6D as TargetHigh_Inc", "1.0D as Off_Inc_Cap",
        "1000D as List_Rev_Freight_wkly", "200D as Marginal_Cost_wkly",
        "named_struct('Pct_FedEx', rand(1), 'Offered_Incentive', 0.2D) as bid",
    )
    prices = recommend.recommend_incentives(df, model)
    prices.explain()
    assert capsys.readouterr().out.count("bid#") < 10
    (row,) = prices.collect()
    score = 0.4 + 1.5 * (df.first()["bid"]["Pct_FedEx"] - 0.5) / 0.2 + 0.5 * (row["Incentive_Freight"] - 0.3) / 0.1
    assert row["win_probability"] == pytest.approx(1 / (1 + np.exp(-score)))
