"""Predict the probability of a late arrival at the time a flight leaves the gate."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from aerolake.functions.flights import IS_LATE, IS_OPERATED, flag
from aerolake.functions.sql import all_not_null, double_literal, alias_exprs
from aerolake.sources.scratch import materialize

# Beyond these limits the outcome is almost certain, so clipping loses nothing. Rounding to whole
# minutes and hundreds of miles groups all flights into a few thousand bins.
_FEATURES = {
    "minutes_late": "rint(least(greatest(departure_delay, -30), 90))",
    "minutes_very_late": "rint(least(greatest(departure_delay - 15, 0), 75))",
    "hundred_miles": "rint(least(greatest(distance, 0), 5000) / 100)",
}


def label_flights(flights: DataFrame) -> DataFrame:
    """Return operated flights with non-null delays and distance, adding a 0/1 ``is_late`` label."""
    is_complete = all_not_null(["arrival_delay", "departure_delay", "distance"])
    complete_df = flights.filter(f"{IS_OPERATED} AND {is_complete}")
    return complete_df.selectExpr("*", f"{flag(IS_LATE)} AS is_late")


def train_late_arrival(labelled_df: DataFrame) -> str:
    """Fit a logistic regression on departure delay and distance; return SQL for its probability.

    Flights are counted per bin in one pass, and the solver iterates on the count-weighted bins.
    """
    bins = labelled_df.groupBy(*alias_exprs(**_FEATURES), "is_late").count()
    bins = materialize(bins, "late-arrival-cells")
    labels = [row.is_late for row in bins.select("is_late").distinct().collect()]
    if len(labels) < 2:
        return double_literal(labels[0] if labels else 0.5)

    estimator = LogisticRegression(
        labelCol="is_late", weightCol="count", regParam=1e-5, tol=1e-4
    )
    model = estimator.fit(
        bins.withColumn("features", array_to_vector(array(*_FEATURES)))
    )
    terms = (
        f"{double_literal(coef)} * {feature}"
        for coef, feature in zip(
            model.coefficients.toArray(), _FEATURES.values(), strict=True
        )
    )
    return f"1 / (1 + exp(-({double_literal(model.intercept)} + {' + '.join(terms)})))"
