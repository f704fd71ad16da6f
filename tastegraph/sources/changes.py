"""What changed between two loads of a table, as a feed that others can replay.

Tables are compared as collections of rows, in which a row can occur several
times; NULL equals NULL.  Nothing needs a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNT = "n_rows"


def _net(parts: list[tuple[DataFrame, object]], columns: list[str]) -> DataFrame:
    """Each distinct row with the sum of its weights over all parts, rows that cancel out left away."""
    rows = None
    for df, weight in parts:
        weighted = df.select(*columns, weight.cast("bigint").alias(COUNT))
        rows = weighted if rows is None else rows.unionByName(weighted)
    return rows.groupBy(*columns).agg(F.sum(COUNT).alias(COUNT)).where(F.col(COUNT) != 0)


def change_feed(before: DataFrame, after: DataFrame) -> DataFrame:
    """The inserts and deletes that turn ``before`` into ``after``: its columns, ``change`` and ``n_rows``.

    A changed value is a delete and an insert.  One grouped sum over both
    tables, combined in every map task, so repeated rows cost nothing.
    """
    net = _net([(after, F.lit(1)), (before, F.lit(-1))], before.columns)
    change = F.when(F.col(COUNT) > 0, "insert").otherwise("delete")
    return net.select(*before.columns, change.alias("change"), F.abs(COUNT).alias(COUNT))


def replay(table: DataFrame, feed: DataFrame) -> DataFrame:
    """``table`` after all changes of ``feed``, repeated rows included.

    Raises when the feed deletes rows that the table doesn't hold.
    """
    signed = F.when(F.col("change") == "insert", F.col(COUNT)).otherwise(-F.col(COUNT))
    left = _net([(table, F.lit(1)), (feed, signed)], table.columns)
    missing = F.raise_error(F.lit("the feed deletes a row that the table does not hold"))
    copies = F.when(F.col(COUNT) > 0, F.sequence(F.lit(1).cast("bigint"), F.col(COUNT))).otherwise(missing.cast("array<bigint>"))
    return left.select(*table.columns, F.explode(copies).alias("copy")).drop("copy")


# SQL statement of the feed between ``taste_previous`` and ``taste``.
TASTE_CHANGE_FEED_SQL = """
SELECT user_id, song_id, play_count, CASE WHEN sum(w) > 0 THEN 'insert' ELSE 'delete' END AS change,
       CAST(abs(sum(w)) AS BIGINT) AS n_rows
FROM (SELECT *, 1 AS w FROM taste UNION ALL SELECT *, -1 FROM taste_previous) GROUP BY 1, 2, 3 HAVING sum(w) <> 0
"""
