"""Predict a ticket's request type or priority from its request text."""

from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.functions.columns import map_lookup
from ticketloom.functions.text import distinct_terms
from ticketloom.model import (
    PRIORITIES,
    REQUEST_TYPES,
    ROUTING,
    SLA_HOURS,
    TICKET_FIELDS,
)
from ticketloom.operators.enrichment import filter_timestamped_tickets
from ticketloom.workspace import cached

# Terms are hashed into this many buckets, so the model size is independent of the vocabulary size.
_NUM_FEATURES = 1 << 16
# Most buckets are empty, and the default smoothing of 1 would let them outweigh a small training set.
_SMOOTHING = 0.01


@dataclass(frozen=True)
class Label:
    """A target `field` predicted from the request text and the additional feature columns named in `clues`."""

    field: str
    classes: tuple[str, ...]
    clues: tuple[str, ...] = ()

    def is_known(self) -> Column:
        """Return whether the field exactly matches one of the classes. The result is never null."""
        return F.ifnull(F.col(self.field).isin(*self.classes), F.lit(False))

    def words(self) -> Column:
        """Return the request's distinct terms, plus a `name=value` token for each column in `clues`."""
        feature_tokens = F.array(
            *(F.concat_ws("=", F.lit(name), name) for name in self.clues)
        )
        return F.concat(distinct_terms("request", min_length=2), feature_tokens)


REQUEST_TYPE = Label("request_type", REQUEST_TYPES)
PRIORITY = Label("priority", PRIORITIES, clues=("request_type",))


@dataclass(frozen=True)
class Classifier:
    """A bag-of-words Naive Bayes classifier. Training takes a single pass, and prediction needs no shuffle."""

    label: Label
    model: NaiveBayesModel

    @classmethod
    def learn(cls, label: Label, tickets: DataFrame) -> Self:
        """Train on the distinct tickets that have a non-empty request and a known label."""
        examples_df = (
            filter_nonempty_requests(tickets)
            .filter(label.is_known())
            .select(*TICKET_FIELDS)
            .distinct()
        )
        class_index = (
            F.array_position(F.lit(list(label.classes)), F.col(label.field)) - 1
        )
        labelled_df = examples_df.select(
            class_index.alias("label"), label.words().alias("_words")
        )
        # Add one empty example per class to keep class indices stable when some or all classes have no examples.
        placeholders_df = tickets.sparkSession.range(
            len(label.classes), numPartitions=1
        ).select(
            F.col("id").alias("label"), F.array().cast("array<string>").alias("_words")
        )
        estimator = NaiveBayes(
            featuresCol="_slots",
            smoothing=_SMOOTHING,
            probabilityCol="",
            rawPredictionCol="",
        )
        with cached(
            _hash_words(labelled_df.unionByName(placeholders_df))
        ) as training_df:
            return cls(label, estimator.fit(training_df))

    @classmethod
    def load(cls, spark: SparkSession, label: Label, folder: str) -> Self:
        """Load the saved classifier for `label` from `folder`."""
        return cls(
            label, NaiveBayesModel.read().session(spark).load(f"{folder}/{label.field}")
        )

    def save(self, folder: str) -> None:
        """Write the model to `<folder>/<field>`, which must not exist yet."""
        self.model.save(f"{folder}/{self.label.field}")

    def predict(self, tickets: DataFrame, output_column: str) -> DataFrame:
        """Add the predicted class as `output_column` to batch or streaming tickets with non-empty requests."""
        scored_df = self.model.transform(
            _hash_words(tickets.withColumn("_words", self.label.words()))
        )
        predicted_class = F.lit(list(self.label.classes))[
            F.col("prediction").cast("int")
        ]
        return scored_df.select(*tickets.columns, predicted_class.alias(output_column))


def filter_nonempty_requests(tickets: DataFrame) -> DataFrame:
    """Return the tickets whose request is neither null nor empty."""
    return tickets.filter(F.col("request") != "")


def train(tickets: DataFrame, folder: str) -> None:
    """Train the request type and priority classifiers on all `tickets`, and save both to a new folder."""
    for label in (REQUEST_TYPE, PRIORITY):
        Classifier.learn(label, tickets).save(folder)


def suggest_types(tickets: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on request text before `cutoff`, and suggest a request type and team for the held-out tickets."""
    predictions_df = _predict_held_out(tickets, cutoff, REQUEST_TYPE, "predicted_type")
    return predictions_df.withColumn(
        "suggested_team", map_lookup(ROUTING, "predicted_type")
    )


def suggest_priorities(tickets: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on request text and type before `cutoff`, and suggest a priority and SLA for the held-out tickets."""
    predictions_df = _predict_held_out(tickets, cutoff, PRIORITY, "predicted_priority")
    return predictions_df.withColumn(
        "suggested_sla_hours", map_lookup(SLA_HOURS, "predicted_priority")
    )


def _predict_held_out(
    tickets: DataFrame, cutoff: datetime, label: Label, output_column: str
) -> DataFrame:
    """Split distinct tickets with a request and timestamp into training and holdout sets, and score the holdout."""
    eligible_df = filter_timestamped_tickets(filter_nonempty_requests(tickets))
    is_training_row = label.is_known() & (F.col("created_time") < F.lit(cutoff))
    holdout_df = eligible_df.filter(~is_training_row).select(*TICKET_FIELDS).distinct()
    return Classifier.learn(label, eligible_df.filter(is_training_row)).predict(
        holdout_df, output_column
    )


def _hash_words(df: DataFrame) -> DataFrame:
    return (
        HashingTF(inputCol="_words", outputCol="_slots", numFeatures=_NUM_FEATURES)
        .transform(df)
        .drop("_words")
    )
