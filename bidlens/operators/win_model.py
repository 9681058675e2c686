"""How likely a bid is to be won, learnt from the bids that are decided.

A logistic model over the bid features. Spark sums the gradient over all decided bids in
every step of the fit; only the coefficients, one for each feature, reach the driver. The
fitted model is a column expression, so probabilities are computed inside the plan that
uses them, also for an incentive that is still to be chosen.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.functions import nan_to_null
from bidlens.operators.bids import MIX_CLASSES
from bidlens.settings import PRICED_CELL_TYPE
from bidlens.sources.schemas import BID

#: Bid features that the model looks at.
WIN_FEATURES = (
    "Pct_FedEx",
    "Product_Concentration",
    *[name for name, _ in MIX_CLASSES],
    "Prior_Incentive",
    "Pct_New_Vol",
    "Gross_OR_Ratio",
    "Pct_Rev_Freight",
)

#: Weight of the squared coefficients in what the fit minimises.
PENALTY = 0.005

OFFERED = "Offered_Incentive"


def outcomes(clean_bids: DataFrame) -> DataFrame:
    """(BidNumber, won): 1 for a bid won in any of its header rows, else 0 for one
    lost in any, else NULL."""
    won = F.max(F.when(F.col("Win_Flag_Updated").isin("0", "1"), F.col("Win_Flag_Updated").cast("int")))
    return clean_bids.groupBy("BidNumber").agg(won.alias("won"))


def offered_incentives(cells: DataFrame) -> DataFrame:
    """(BidNumber, Offered_Incentive): the mean recommended incentive of each bid's priced cells."""
    priced = cells.where(F.col("NCV_DTR_DAT_TYP_CD") == PRICED_CELL_TYPE)
    return priced.groupBy(F.col(BID).alias("BidNumber")).agg(F.avg(nan_to_null("RCM_NCV_QY")).alias(OFFERED))


@dataclass
class WinModel:
    """Coefficients of the scaled features. Without decided bids ``outcome`` is NULL
    and without different outcomes it is the only one; else it is not used."""

    features: tuple[str, ...]
    means: list[float]
    deviations: list[float]
    weights: list[float]
    intercept: float
    fitted: bool
    outcome: float | None = None

    def scaled(self, values: dict[str, Column] | None = None) -> list[Column]:
        """The features with mean 0 and deviation 1 over the decided bids; a missing
        value or a feature that is the same everywhere is 0. ``values`` replaces columns."""
        columns = []
        for name, mean, deviation in zip(self.features, self.means, self.deviations):
            value = (values or {}).get(name, F.col(name))
            scaled = (value - F.lit(mean)) / F.lit(deviation) if deviation else F.lit(0.0)
            columns.append(F.coalesce(nan_to_null(scaled), F.lit(0.0)))
        return columns

    def score(self, values: dict[str, Column] | None = None, names=None, start: Column | None = None) -> Column:
        """What the features add up to, or only those of ``names``, on top of ``start``
        (by default the intercept)."""
        score = F.lit(self.intercept) if start is None else start
        for name, weight, value in zip(self.features, self.weights, self.scaled(values)):
            if names is None or name in names:
                score = score + F.lit(weight) * value
        return score

    def probability(self, values: dict[str, Column] | None = None, score: Column | None = None) -> Column:
        """The probability for the features, or for a ``score`` made of them before."""
        if not self.fitted:
            return F.lit(self.outcome).cast("double")
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-(self.score(values) if score is None else score)))


def measure(bids: DataFrame, features: tuple[str, ...] = WIN_FEATURES) -> tuple[WinModel, bool]:
    """A model that knows the scale of each feature but has no coefficients, and
    whether the decided bids have different outcomes to learn from."""
    decided = bids.where("won is not null")
    columns = [nan_to_null(name) for name in features]
    summary = decided.agg(
        F.min("won"), F.max("won"), *[f(c) for c in columns for f in (F.avg, F.stddev_pop, F.min, F.max)]
    ).first()
    lost, won, *measured = summary
    means = [x or 0.0 for x in measured[::4]]
    deviations = [d if low != high else 0.0 for d, low, high in zip(measured[1::4], measured[2::4], measured[3::4])]
    model = WinModel(features, means, deviations, [], 0.0, False)
    if lost == won:
        model.outcome = None if won is None else float(won)
    return model, lost != won


def fit(bids: DataFrame, features: tuple[str, ...] = WIN_FEATURES) -> WinModel:
    """The model that minimises the mean log loss over the bids with an outcome
    ``won`` plus ``PENALTY`` times the squared coefficients. ``bids`` is read once
    for each step and should be a stored table."""
    model, outcomes_differ = measure(bids, features)
    if not outcomes_differ:
        return model
    decided = bids.where("won is not null")
    points = decided.select(array_to_vector(F.array(*model.scaled())).alias("x"), F.col("won").cast("double").alias("y"))
    solver = LogisticRegression(
        featuresCol="x", labelCol="y", regParam=2 * PENALTY, standardization=False, tol=1e-12, maxIter=500
    )
    found = solver.fit(points)
    model.weights, model.intercept, model.fitted = list(found.coefficients), float(found.intercept), True
    if not all(map(math.isfinite, [*model.weights, model.intercept])):
        raise ArithmeticError("The win model didn't converge")
    return model
