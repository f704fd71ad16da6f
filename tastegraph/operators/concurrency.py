"""How many listening sessions are open at the same moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegraph.operators.events import LISTENING_SESSIONS_SQL

HOUR, MINUTE = 3_600_000_000, 60_000_000


def concurrent_listeners(sessions: DataFrame, open_minutes: int = 30) -> DataFrame:
    """Per UTC hour, the sessions open in it, the most at one moment, and the first such moment.

    A session is open from ``session_start`` until ``open_minutes`` after
    ``session_end``, both included.  The sweep over all starts and ends runs
    minute by minute: hours and then minutes are summed first, so each minute
    knows how many sessions it takes over, and none waits for another.  Only
    the sums of the hours, one row each, pass through a single task.
    """
    edge = lambda at, opened, closed: F.struct(at.alias("at"), F.lit(opened).alias("opened"), F.lit(closed).alias("closed"))
    close = F.unix_micros("session_end") + open_minutes * MINUTE
    edges = sessions.select(F.inline(F.array(edge(F.unix_micros("session_start"), 1, 0), edge(close, 0, 1))))
    moments = edges.groupBy("at").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    start_of = lambda size: F.col("at") - F.pmod(F.col("at"), F.lit(size))
    moments = moments.select("*", start_of(HOUR).alias("hour"), start_of(MINUTE).alias("minute"))

    opened, closed = F.sum("opened").alias("opened"), F.sum("closed").alias("closed")
    earlier = lambda order: order.rowsBetween(Window.unboundedPreceding, -1)
    taken_over = lambda order: F.coalesce(F.sum(F.col("opened") - F.col("closed")).over(earlier(order)), F.lit(0))
    minutes = moments.groupBy("hour", "minute").agg(opened, closed)
    at_once = F.sum(F.when(F.col("at") == F.col("hour"), F.col("opened")).otherwise(0)).alias("at_once")
    hours = moments.groupBy("hour").agg(opened, closed, at_once)
    by_hour = Window.orderBy("hour")
    hours = hours.select("*", taken_over(by_hour).alias("before"), F.lead("hour").over(by_hour).alias("next_hour"))

    in_hour = Window.partitionBy("hour").orderBy("minute")
    minutes = minutes.select("hour", "minute", taken_over(in_hour).alias("in_hour")).join(hours.select("hour", "before"), "hour")
    minutes = minutes.select("minute", (F.col("before") + F.col("in_hour")).alias("before"))
    in_minute = Window.partitionBy("minute").orderBy("at")
    # A session is still open at the moment it closes, so closings count from the next moment on.
    now_open = F.col("before") + taken_over(in_minute) + F.col("opened")
    sweep = moments.join(minutes, "minute").select("hour", "opened", F.struct(now_open.alias("n"), (-F.col("at")).alias("earliest")).alias("top"))
    tops = sweep.where(F.col("opened") > 0).groupBy("hour").agg(F.max("top").alias("top"))

    first = F.struct((F.col("before") + F.col("at_once")).alias("n"), (-F.col("hour")).alias("earliest"))
    busy = hours.join(tops, "hour", "left").select("hour", (F.col("before") + F.col("opened")).alias("n"), F.greatest("top", first).alias("top"))
    # Hours in which nothing starts or ends, but sessions last.
    left = F.col("before") + F.col("opened") - F.col("closed")
    quiet = hours.where((left > 0) & (F.col("next_hour") > F.col("hour") + HOUR)).select(
        left.alias("n"), F.explode(F.sequence(F.col("hour") + HOUR, F.col("next_hour") - HOUR, F.lit(HOUR))).alias("hour")
    )
    quiet = quiet.select("hour", "n", F.struct("n", (-F.col("hour")).alias("earliest")).alias("top"))
    return busy.unionByName(quiet).select(
        F.timestamp_micros("hour").alias("hour_start"),
        F.col("n").cast("bigint").alias("n_sessions"),
        F.col("top.n").cast("bigint").alias("peak"),
        F.timestamp_micros(-F.col("top.earliest")).alias("peak_at"),
    )


# SQL statement of the hourly peaks, over a view ``play_events``.
CONCURRENT_LISTENERS_SQL = """
WITH o AS (SELECT session_start AS a, session_end + INTERVAL 30 MINUTES AS b FROM (""" + LISTENING_SESSIONS_SQL + """)),
h AS (SELECT a, b, unnest(generate_series(date_trunc('hour', a), date_trunc('hour', b), INTERVAL 1 HOUR)) AS hour_start FROM o),
n AS (SELECT hour_start, count(*) AS n_sessions FROM h GROUP BY 1),
m AS (SELECT DISTINCT hour_start, greatest(a, hour_start) AS moment FROM h),
c AS (SELECT m.hour_start, moment, count(*) AS open FROM m
      JOIN h ON h.hour_start = m.hour_start AND a <= moment AND moment <= b GROUP BY 1, 2)
SELECT hour_start, any_value(n_sessions) AS n_sessions, max(open) AS peak, arg_max(moment, (open, -epoch_us(moment))) AS peak_at
FROM c JOIN n USING (hour_start) GROUP BY hour_start
"""
