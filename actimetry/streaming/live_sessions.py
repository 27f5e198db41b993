"""Sessions of play, kept up to date while events arrive.

The stored sessions equal those that
:func:`actimetry.plans.game_events.player_sessions` finds in all messages so far, in
whatever order they came: a late event extends a session, joins two, or
becomes one of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from actimetry.plans.game_events import event_spans, merge_spans, message_events, session_columns
from actimetry.streaming.versions import VersionedTable, merge_batch

SESSIONS = "Host string, first timestamp, last timestamp, event_count long, action_count long"


def start_live_sessions(
    log: DataFrame, path: str, checkpoint: str, gap_minutes: int = 30, buckets: int = 64, available_now: bool = True
) -> StreamingQuery:
    """Keep the sessions of every player at ``path`` up to date with the streaming envelope ``log``.

    Players are dealt to ``buckets``; a micro-batch rewrites the buckets of the
    players in it. A stopped query resumes from ``checkpoint``.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        table = VersionedTable(batch.sparkSession, path, SESSIONS)
        spans = event_spans(message_events(batch), gap_minutes)
        merge_batch(table, spans, batch_id, "Host", lambda rows: merge_spans(rows, gap_minutes), buckets)

    writer = log.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_live_sessions(spark: SparkSession, path: str) -> DataFrame:
    """The sessions as they are now."""
    return session_columns(VersionedTable(spark, path, SESSIONS).read())
