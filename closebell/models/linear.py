"""Linear models trained with MLlib and scored as column expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.sources.parquet import materialize

_REGULARISATION = 1e-3
_FEATURE_STEP = 0.05
_NUM_SCORE_BINS = 10_000


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    def value(self) -> Column:
        terms = (f"{weight!r}D * {name}" for name, weight in self.weights.items())
        return F.expr(" + ".join([f"{self.intercept!r}D", *terms]))

    def probability(self) -> Column:
        return 1 / (1 + F.exp(-self.value()))


def fit_logistic(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LinearModel:
    """Fit a logistic regression that predicts the log odds of a boolean label."""
    estimator = LogisticRegression(regParam=_REGULARISATION, tol=1e-4)
    return _fit(
        estimator,
        _bin_examples(examples, feature_cols, label_col, label_col),
        feature_cols,
    )


def fit_least_squares(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LinearModel:
    """Fit a least-squares regression that predicts a numeric label."""
    estimator = LinearRegression(regParam=_REGULARISATION, solver="normal")
    return _fit(
        estimator, _bin_examples(examples, feature_cols, label_col), feature_cols
    )


def _bin_examples(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str, *extra_keys: str
) -> DataFrame:
    """Bin examples by feature values, returning one weighted row per bin with its mean label.

    All features are bounded, which caps the cost of a training iteration regardless of input size.
    """
    bin_exprs = (
        f"rint({name} / {_FEATURE_STEP}D) * {_FEATURE_STEP}D AS {name}"
        for name in feature_cols
    )
    return materialize(
        examples.groupBy(*map(F.expr, bin_exprs), *extra_keys).agg(
            F.expr(f"avg(double({label_col})) AS label"),
            F.expr("double(count(*)) AS weight"),
        )
    )


def _fit(
    estimator: LogisticRegression | LinearRegression,
    bins: DataFrame,
    feature_cols: Sequence[str],
) -> LinearModel:
    # Add two low-weight rows with labels 0 and 1 as a prior, so the fit is defined even when the
    # training set is empty or every example has the same label.
    prior = bins.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        f"array_repeat(0D, {len(feature_cols)}) AS features",
        "double(id) AS label",
        "0.01D AS weight",
    )
    training = bins.selectExpr(
        f"array({', '.join(feature_cols)}) AS features", "label", "weight"
    )
    fitted = estimator.setWeightCol("weight").fit(
        training.unionByName(prior).withColumn("features", array_to_vector("features"))
    )
    weights = fitted.coefficients.toArray().tolist()
    return LinearModel(fitted.intercept, dict(zip(feature_cols, weights)))


def area_under_roc(
    predictions: DataFrame, score_col: str, label_col: str
) -> float | None:
    """Compute ROC AUC for scores in [0, 1] against a boolean label.

    Uses a fixed-size histogram of the scores. Returns None unless both classes are present.
    """
    histogram = (
        predictions.where(F.isnotnull(label_col))
        .groupBy(F.expr(f"int({score_col} * {_NUM_SCORE_BINS})"))
        .agg(F.count_if(label_col), F.expr(f"count_if(NOT {label_col})"))
    )
    positives = negatives = concordant_pairs = 0
    for _, bin_positives, bin_negatives in sorted(histogram.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives += bin_positives
        negatives += bin_negatives
    return (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
