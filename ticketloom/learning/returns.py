"""Predict the probability that a customer raises another ticket soon."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.columns import floor_div
from ticketloom.functions.times import DAY, WEEK, micros, micros_between
from ticketloom.operators.customers import filter_known_customers
from ticketloom.operators.enrichment import filter_timestamped_tickets
from ticketloom.workspace import materialize

# Features are based on a customer's number of active days in each of these lookback windows.
_LOOKBACK_DAYS = (7, 14, 28, 84)


def score_returns(
    tickets: DataFrame, cutoff: datetime, horizon: timedelta = 2 * WEEK
) -> DataFrame:
    """Score the probability of another ticket within `horizon` for each customer seen before `cutoff`.

    A logistic regression is trained on features as of `cutoff - horizon`, with labels from the following horizon.
    It is then applied to features as of `cutoff`, so later tickets cannot leak into the scores. The actual
    outcome is returned in `came_back`.
    """
    day_offset = F.col("day")
    label_start_offset = -horizon.days

    def build_activity_features(end_offset: int) -> Column:
        return F.array(
            *(
                F.log1p(
                    F.count_if(
                        day_offset.between(end_offset - lookback, end_offset - 1)
                    )
                )
                for lookback in _LOOKBACK_DAYS
            )
        )

    features_df = materialize(
        filter_timestamped_tickets(filter_known_customers(tickets))
        .groupBy(
            "customer_id",
            floor_div(micros_between(F.lit(cutoff), "created_time"), micros(DAY)).alias(
                "day"
            ),
        )
        .count()
        .groupBy("customer_id")
        .agg(
            F.sum(F.when(day_offset < 0, F.col("count"))).alias("n_before"),
            F.bool_or(day_offset.between(0, horizon.days - 1)).alias("came_back"),
            build_activity_features(0).alias("activity"),
            F.when(
                F.min(day_offset) < label_start_offset,
                build_activity_features(label_start_offset),
            ).alias("past_activity"),
            F.bool_or(day_offset.between(label_start_offset, -1)).alias("past_return"),
        )
        .filter(F.col("n_before") > 0),
        "customer-activity",
    )
    intercept, weights = _fit_logistic_regression(
        features_df.filter(F.col("past_activity").isNotNull())
    )
    log_odds = sum(
        (F.col("activity")[i] * weight for i, weight in enumerate(weights)),
        F.lit(intercept),
    )
    return features_df.select(
        "customer_id",
        "n_before",
        "came_back",
        (1 / (1 + F.exp(-log_odds))).alias("return_score"),
    )


def _fit_logistic_regression(training_df: DataFrame) -> tuple[float, list[float]]:
    """Fit a logistic regression and return its intercept and weights.

    The lookback windows allow about 100,000 distinct examples, regardless of the number of customers. Aggregating
    and sorting them in a single partition makes the model independent of input partitioning and order. Two
    zero-activity placeholders, one per class, keep the fit well defined when examples are few or all identical.
    """
    placeholders_df = training_df.sparkSession.range(2, numPartitions=1).select(
        F.lit([0.0] * len(_LOOKBACK_DAYS)).alias("past_activity"),
        (F.col("id") == 1).alias("past_return"),
    )
    weighted_df = (
        training_df.select(*placeholders_df.columns)
        .unionByName(placeholders_df)
        .groupBy(*placeholders_df.columns)
        .count()
        .repartition(1)
        .sortWithinPartitions(*placeholders_df.columns)
        .withColumns(
            {
                "features": array_to_vector("past_activity"),
                "label": F.col("past_return").cast("int"),
            }
        )
    )
    model = LogisticRegression(
        weightCol="count", regParam=0.01, maxIter=25, tol=1e-4
    ).fit(weighted_df)
    return model.intercept, model.coefficients.toArray().tolist()
