"""Listening sessions from the play stream, each reported once as soon as it is certainly over.

Time is told by arrivals alone: an event counts if it arrives at most
``max_delay`` hours after it was played and not before, so once the latest
arrival is more than that past a session's last play and silence, no counted
event can join it.  A client's clock, however wrong, moves nobody's sessions.

A micro-batch takes over three small tables from the batch before: the plays
of open sessions, the ids whose copies could still count, and the latest
arrival.  Each batch writes its own, so their size follows the plays of the
last hours, not the length of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegraph.operators.events import dedup_events, listening_sessions
from tastegraph.schemas import PLAY_EVENTS
from tastegraph.streaming.sinks import BatchLog
from tastegraph.streaming.sources import read_event_stream, run_available

EVENTS = PLAY_EVENTS.simpleString()[len("struct<") : -1].replace(":", " ")
SESSIONS = "user_id string, session_start timestamp, session_end timestamp, n_plays bigint, n_songs bigint"
IDS = "event_id bigint, keep_until timestamp"


def _hours(n: int):
    return F.expr(f"INTERVAL {n} HOURS")


def run_live_sessions(
    spark: SparkSession,
    landing: str,
    work: str,
    max_files: int | None = None,
    gap_minutes: int = 30,
    max_delay: int = 2,
) -> DataFrame:
    """Report finished sessions of the events landed so far; return them with those still open.

    The reports are kept in ``work/finished_sessions``, one folder per
    micro-batch, and never change.  Events without a user, with a clock from
    the future or arriving too late are written to ``work/set_aside``.  A stop
    at any point is repaired by the replay of its batch, which reads what the
    batch before it left and writes the same rows again.
    """
    finished, aside = BatchLog(f"{work}/finished_sessions"), BatchLog(f"{work}/set_aside")
    plays_log, ids, clock = (BatchLog(f"{work}/{name}") for name in ("plays", "known_ids", "latest_arrival"))

    def open_plays(s: SparkSession, batch_id: int) -> DataFrame:
        """The plays that a batch saw, less those of the sessions it reported."""
        plays = plays_log.batch(s, batch_id, EVENTS)
        told = finished.batch(s, batch_id, SESSIONS).select(F.col("user_id").alias("listener"), "session_start", "session_end")
        inside = (F.col("user_id") == F.col("listener")) & F.col("played_at").between(F.col("session_start"), F.col("session_end"))
        return plays.join(told, inside, "left_anti")

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        left = lambda log, schema: log.batch(s, batch_id - 1, schema)

        def store(log: BatchLog, rows: DataFrame, schema: str) -> DataFrame:
            rows.write.mode("overwrite").parquet(f"{log.folder}/batch={batch_id}")
            return log.batch(s, batch_id, schema)

        arrivals = batch.select(F.max("received_at").alias("at")).unionByName(left(clock, "at timestamp"))
        now = store(clock, arrivals.agg(F.max("at").alias("at")), "at timestamp").first()["at"]
        fresh = dedup_events(batch.where(F.col("event_id").isNotNull())).join(left(ids, IDS), "event_id", "left_anti")
        # A copy that arrives later than this is too late to count, so its id need not be known any more.
        keep_until = F.greatest("played_at", "received_at") + _hours(max_delay)
        known = left(ids, IDS).unionByName(fresh.select("event_id", keep_until.alias("keep_until")))
        store(ids, known.where(F.col("keep_until") >= F.lit(now)), IDS)

        in_time = F.col("received_at").between(F.col("played_at"), F.col("played_at") + _hours(max_delay))
        counts = F.coalesce(F.col("user_id").isNotNull() & in_time, F.lit(False))
        store(aside, fresh.where(~counts), EVENTS)

        plays = store(plays_log, open_plays(s, batch_id - 1).unionByName(fresh.where(counts)), EVENTS)
        over = F.col("session_end") + F.expr(f"INTERVAL {gap_minutes} MINUTES") + _hours(max_delay) < F.lit(now)
        store(finished, listening_sessions(plays, gap_minutes).where(over), SESSIONS)

    writer = (
        read_event_stream(spark, landing, max_files)
        .writeStream.option("checkpointLocation", f"{work}/checkpoints/live_sessions")
        .foreachBatch(process)
    )
    run_available(writer)
    still_open = listening_sessions(open_plays(spark, clock.last(spark)), gap_minutes)
    return finished.read(spark, SESSIONS).drop("batch").unionByName(still_open)
