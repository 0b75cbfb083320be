"""Progress logging for streaming queries, with one line per micro-batch."""

import logging

from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

_log = logging.getLogger(__name__)


class ProgressLogger(StreamingQueryListener):
    """Log query start and termination, and the row count and duration of each batch.

    Register it with `spark.streams.addListener`. For a Kafka source it also logs the maximum offset lag.
    """

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        _log.info("Query %s started.", event.id)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        offset_lag = progress.sources[0].metrics.get("maxOffsetsBehindLatest")
        _log.info(
            "Query %s, batch %d: read %d rows in %.1f s%s.",
            progress.id,
            progress.batchId,
            progress.numInputRows,
            progress.batchDuration / 1000,
            (
                ""
                if offset_lag is None
                else f", with up to {offset_lag} messages waiting in a partition"
            ),
        )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.exception:
            _log.error("Query %s failed.", event.id)
        else:
            _log.info("Query %s stopped.", event.id)
