"""Suggestions for tickets that would otherwise default to the helpdesk or the longest SLA."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ticketloom.functions.columns import first_match, map_lookup
from ticketloom.functions.text import tidy_code
from ticketloom.learning.labels import (
    PRIORITY,
    REQUEST_TYPE,
    Classifier,
    filter_nonempty_requests,
)
from ticketloom.model import (
    POSITION_FIELDS,
    POSITION_SCHEMA,
    ROUTING,
    SLA_HOURS,
    TICKET_FIELDS,
    TICKET_SCHEMA,
)
from ticketloom.operators.records import decode
from ticketloom.sinks.files import FileSink
from ticketloom.streaming.base import StreamJob

_SCHEMA = (
    f"{POSITION_SCHEMA}, {TICKET_SCHEMA}, suggested_type string, type_source string, suggested_priority string, "
    "priority_source string, suggested_team string, suggested_sla_hours int"
)


class Triage(StreamJob):
    """Suggest a team and an SLA for each ticket that has request text but an unknown request type or priority.

    Each field is kept if valid, normalized if that yields a known value, and otherwise predicted by
    the classifiers that `train` saved at `models_path`. Without `models_path` the job is read-only.
    """

    def __init__(
        self, spark: SparkSession, root: str, models_path: str | None = None
    ) -> None:
        super().__init__(spark, root)
        self.models_path = models_path
        self.suggestions = FileSink(spark, f"{self.root}/suggestions", _SCHEMA)

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        if self.models_path is None:
            raise ValueError("The job needs trained classifiers to run.")
        type_clf, priority_clf = (
            Classifier.load(self.spark, label, self.models_path)
            for label in (REQUEST_TYPE, PRIORITY)
        )
        suggestions = (
            filter_nonempty_requests(decode(stream))
            .filter(~REQUEST_TYPE.is_known() | ~PRIORITY.is_known())
            .select(*POSITION_FIELDS, *TICKET_FIELDS)
            .transform(_with_suggestion, type_clf, "suggested_type", "type_source")
            .transform(
                _with_suggestion, priority_clf, "suggested_priority", "priority_source"
            )
            .withColumn("suggested_team", map_lookup(ROUTING, "suggested_type"))
            .withColumn(
                "suggested_sla_hours", map_lookup(SLA_HOURS, "suggested_priority")
            )
        )
        return [self.suggestions.writer(suggestions, self.checkpoint)]

    def read(self) -> DataFrame:
        return self.suggestions.read()


def _with_suggestion(
    tickets: DataFrame, classifier: Classifier, value: str, source: str
) -> DataFrame:
    """Add columns for the suggested `value` of the classifier's field and its `source`: sender, repair or model."""
    label = classifier.label
    normalized = tidy_code(label.field)
    is_known_class = normalized.isin(*label.classes)
    return classifier.predict(tickets, value).withColumns(
        {
            value: F.when(is_known_class, normalized).otherwise(F.col(value)),
            source: first_match(
                {"sender": label.is_known(), "repair": is_known_class},
                otherwise="model",
            ),
        }
    )
