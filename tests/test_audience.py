"""Audience estimates from stored summaries against exact counts."""

import duckdb

from tastegraph import jobs
from tastegraph.operators.events import UNIQUE_EVENTS_SQL

EXACT = """
WITH a AS (SELECT song_id, arg_min(artist_id, track_id) AS artist_id FROM songs GROUP BY 1),
l AS (SELECT DISTINCT artist_id, CAST(date_trunc('week', timezone('UTC', played_at)) AS DATE) AS week, user_id
      FROM (""" + UNIQUE_EVENTS_SQL + """) JOIN a USING (song_id) WHERE user_id IS NOT NULL),
f AS (SELECT artist_id, user_id, min(week) AS first FROM l GROUP BY 1, 2),
w AS (SELECT artist_id, week, count(*) AS now, count(*) FILTER (first < week) AS back, count(*) FILTER (first = week) AS new
      FROM l JOIN f USING (artist_id, user_id) GROUP BY 1, 2)
SELECT artist_id, week, now, back, new, sum(new) OVER (PARTITION BY artist_id ORDER BY week) AS reach FROM w
"""


def test_estimates_are_close(spark, data_root):
    folder = f"{data_root}/sf0.01"
    con = duckdb.connect()
    for name in ("play_events", "songs"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    exact = {(r[0], r[1]): r[2:] for r in con.sql(EXACT).fetchall()}
    rows = jobs.audience_overlap(spark, folder).collect()
    assert {(r.artist_id, r.week) for r in rows} == set(exact) and len(rows) == len(exact)
    far = 0
    for r in rows:
        known = exact[r.artist_id, r.week]
        apart = max(abs(a - b) for a, b in zip((r.listeners_est, r.returning_est, r.new_est, r.reach_est), known, strict=True))
        assert apart <= max(5, 0.15 * known[3])
        far += apart > max(5, 0.05 * known[3])
    assert far <= 0.05 * len(rows)
