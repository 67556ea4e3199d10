"""Predict the probability that a unit fails inspection from its measures alone.

The model is a logistic regression on each measure's robust z-score and its absolute value, so
both low and high readings can increase the risk. Centre and scale come from exact medians of
all training facts, which are robust to outliers. The z-scores are grouped into narrow bins, and
the regression is fitted on the bins, weighted by their fact counts.
"""

from collections.abc import Collection
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from linegauge.functions.columns import alias_expressions
from linegauge.operators.quantiles import exact_percentiles
from linegauge.runtime import materialize
from linegauge.schemas import MEASURES

# Converts the median absolute deviation (MAD) to a standard deviation for normally distributed data.
_MAD_SCALE_FACTOR = 1.4826
# Z-scores are soft-clipped to this limit so that a few outliers cannot distort the fit.
_MAX_DEVIATIONS = 6.0
_BINS_PER_DEVIATION = 4
# Weak L2 regularisation, with the weight of this many facts. Keeps coefficients finite on small datasets.
_PRIOR_FACTS = 10.0
# Partial sums are merged in task completion order. Rounding the weights masks the resulting floating-point noise.
_WEIGHT_DECIMALS = 6


def _compute_medians(facts: DataFrame, exprs: list[str]) -> list[float]:
    """Return the median of each expression, or 1 if it has no non-null values."""
    exploded_df = facts.selectExpr(f"posexplode(array({', '.join(exprs)}))")
    medians = exact_percentiles(exploded_df, col("col"), Fraction(1, 2), col("pos"))
    return [medians.get(index, 1.0) for index in range(len(exprs))]


def _robust_zscore_exprs(facts: DataFrame) -> dict[str, str]:
    """Return a SQL expression for each measure's soft-clipped robust z-score.

    Readings equal to the median are excluded from the MAD, since downtime is mostly zero.
    """
    medians = _compute_medians(facts, [f"double({measure})" for measure in MEASURES])
    deviations = [
        f"(double({measure}) - {median!r}D)"
        for measure, median in zip(MEASURES, medians)
    ]
    mads = _compute_medians(
        facts, [f"nullif(abs{deviation}, 0)" for deviation in deviations]
    )
    return {
        measure: f"({_MAX_DEVIATIONS}D * tanh({deviation} / {_MAX_DEVIATIONS * _MAD_SCALE_FACTOR * mad!r}D))"
        for measure, deviation, mad in zip(MEASURES, deviations, mads)
    }


def _feature_exprs(exprs: Collection[str]) -> list[str]:
    return [*exprs, *(f"abs({expr})" for expr in exprs)]


@dataclass(frozen=True)
class RiskModel:
    """Fitted logistic regression for defect risk.

    `departures` maps each measure to its robust z-score SQL. `weights` holds the coefficients of
    the z-scores, followed by those of their absolute values.
    """

    departures: dict[str, str]
    intercept: float
    weights: list[float]

    def risk(self) -> Column:
        features = _feature_exprs(self.departures.values())
        weighted_terms = (
            f"{weight!r}D * {feature}"
            for weight, feature in zip(self.weights, features)
        )
        return F.expr(
            f"1 / (1 + exp(-({self.intercept!r}D + {' + '.join(weighted_terms)})))"
        )


def fit_risk_model(facts: DataFrame) -> RiskModel | None:
    """Fit the risk model. Returns None unless the facts include both defective and non-defective units."""
    zscore_exprs = _robust_zscore_exprs(facts)
    bin_exprs = {
        name: f"rint({expr} * {_BINS_PER_DEVIATION}) / {_BINS_PER_DEVIATION}"
        for name, expr in zscore_exprs.items()
    }
    bin_counts = facts.groupBy(
        *alias_expressions(**bin_exprs, label="double(defect_flag)")
    ).count()
    with materialize(
        bin_counts, mixed="min(label) < max(label)", facts="sum(count)"
    ) as training_data:
        if not training_data.metrics["mixed"]:
            return None
        features = array_to_vector(array(*map(F.expr, _feature_exprs(MEASURES))))
        estimator = LogisticRegression(
            weightCol="count",
            regParam=_PRIOR_FACTS / training_data.metrics["facts"],
            tol=1e-4,
        )
        model = estimator.fit(training_data.frame.withColumn("features", features))
    intercept, *weights = (
        round(float(value), _WEIGHT_DECIMALS)
        for value in (model.intercept, *model.coefficients)
    )
    return RiskModel(zscore_exprs, intercept, weights)


def with_risk(facts: DataFrame, model: RiskModel | None) -> DataFrame:
    """Add a `risk` score from 0 to 1, or null if there is no model."""
    return facts.withColumn("risk", model.risk() if model else lit(None).cast("double"))
