"""Co-listened song pairs: the counts every item-to-item model is built from.

A user with ``n`` songs contributes ``n * (n - 1)`` directed pairs, so the
pair table is the quadratic heart of the whole library.  It is built as:

1. one row per (user, song) with the user's row counts for that song, so
   repeated rows are merged before the quadratic step;
2. each user's rows become lists of song numbers, written once; from here on no
   step carries user ids, which are most of the bytes of a listening row;
3. each song of a user is sent to its task together with the list of the
   user's more popular songs: a pair costs a few bytes there instead of a row,
   and a hit's task is not flooded by all histories;
4. the lists are unfolded and counted where they arrive, so every *unordered*
   pair is shuffled at most once after counting, to get its second name, and
   mirrored into both directions only at the end.

Heavy listeners are split into blocks.  The songs of a user whose history holds
more than ``block_size`` of them are cut into several lists, and each list
meets the others in a task of its own.  So no task forms all pairs of a heavy
listener, whatever share of the rows one user holds.

:func:`joined_pairs` gives the single pairs with their user instead.  There
songs are hashed into blocks and the key is (user, block_i, block_j) with ``block_i <= block_j``, so that each
block pair meets in its own join task.  :func:`candidate_counts` gives the
counts by driver song, for models that keep only a few candidates of each.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastegraph.sources.stage import written

DEFAULT_BLOCK_SIZE = 2048


def user_song_counts(taste: DataFrame, keep_null_users: bool = False) -> DataFrame:
    """One row per (user, song) with a song: ``n_rows`` and ``n_counted`` (rows with a play count).

    Rows without a user are dropped unless ``keep_null_users``; they then form
    one NULL-user row per song, which per-song row counts still need.
    """
    kept = F.col("song_id").isNotNull()
    if not keep_null_users:
        kept = kept & F.col("user_id").isNotNull()
    return (
        taste.where(kept)
        .groupBy("user_id", "song_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count("play_count").alias("n_counted"),
        )
    )


def song_stats(user_songs: DataFrame) -> DataFrame:
    """Per song: ``listeners`` (distinct non-NULL users) and ``counted_rows``.

    ``counted_rows`` is the number of the song's rows with a play count, rows
    without a user included when ``user_songs`` kept them.  Built on the
    (user, song) counts, so no distinct-count expansion is needed.
    """
    return user_songs.groupBy("song_id").agg(
        F.count("user_id").alias("listeners"),
        F.sum("n_counted").alias("counted_rows"),
    )


def _with_own_block(user_songs: DataFrame, block_size: int) -> DataFrame:
    """Attach ``n_blocks``, into how many blocks the user's songs are cut, and ``blk``, the song's own block.

    Only users above ``block_size`` songs are looked up; the lookup table has
    at most ``rows / block_size`` entries, and adaptive execution broadcasts
    it when it is small or splits the join when it is large.
    """
    heavy = (
        user_songs.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > block_size)
        .select("user_id", F.ceil(F.col("n") / F.lit(block_size)).cast("int").alias("n_blocks"))
    )
    with_n = user_songs.join(heavy, "user_id", "left").withColumn(
        "n_blocks", F.coalesce("n_blocks", F.lit(1))
    )
    blk = F.when(F.col("n_blocks") == 1, F.lit(0)).otherwise(
        F.pmod(F.xxhash64("song_id"), F.col("n_blocks")).cast("int")
    )
    return with_n.withColumn("blk", blk)


def _with_blocks(user_songs: DataFrame, block_size: int) -> DataFrame:
    """Attach ``blk`` (the song's block) and one row per block pair it belongs to."""
    with_blk = _with_own_block(user_songs, block_size)
    # A song of block b sits in block pairs (b, j) for j >= b and (i, b) for i < b.
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other")
    return with_blk.select("*", other).select(
        *[c for c in with_blk.columns if c != "n_blocks"],
        F.least("blk", "other").alias("bi"),
        F.greatest("blk", "other").alias("bj"),
    )


def joined_pairs(user_songs: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Every unordered pair of a user's songs once, as aliases ``l`` and ``r`` of its two rows.

    ``user_songs`` has one row per (user, song), with any further columns;
    ``l.song_id < r.song_id`` in binary order.
    """
    blocked = _with_blocks(user_songs, block_size)
    cond = (
        (F.col("l.user_id") == F.col("r.user_id"))
        & (F.col("l.bi") == F.col("r.bi"))
        & (F.col("l.bj") == F.col("r.bj"))
        & (F.col("l.song_id") < F.col("r.song_id"))
        & ((F.col("l.bi") == F.col("l.bj")) | (F.col("l.blk") != F.col("r.blk")))
    )
    return blocked.alias("l").join(blocked.alias("r"), cond)


#: Parts over which the listeners of one song are spread when its statistics are joined to them.
SONG_SALTS = 16
#: Joined pairs that one task counts, so that its counts fit in memory.
PAIRS_PER_TASK = 4_000_000


def numbered_songs(user_songs: DataFrame, song_filter: Column | None, order: Sequence[Column | str]) -> DataFrame:
    """:func:`song_stats` with ``number``: songs counted from 0 in ``order``.

    Written once, as the numbers must be the same wherever they are used.
    """
    stats = song_stats(user_songs)
    if song_filter is not None:
        stats = stats.where(song_filter)
    ordered = stats.orderBy(*order).withColumn("at", F.monotonically_increasing_id())
    ordered = written(ordered, "songs-in-order")
    # The id holds the task's number above 33 bits for the row within the task.
    task = F.shiftright("at", 33).cast("int")
    sizes = ordered.groupBy(task.alias("task")).count().orderBy("task").collect()
    starts = dict(zip([r["task"] for r in sizes], accumulate((r["count"] for r in sizes), initial=0)))
    first = F.get(F.lit([starts.get(i, 0) for i in range(max(starts, default=0) + 1)]).cast("array<long>"), task)
    number = (first + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))).cast("int")
    return ordered.withColumn("number", number).drop("at")


def with_song_numbers(user_songs: DataFrame, songs: DataFrame) -> DataFrame:
    """The rows of known users, with the ``number`` of their song from :func:`numbered_songs` instead of its id."""
    # A popular song's listeners are spread over salts, each with its own copy of the song's number.
    salt = F.pmod(F.xxhash64("user_id"), F.lit(SONG_SALTS)).cast("int")
    copies = songs.select("song_id", "number", F.explode(F.sequence(F.lit(0), F.lit(SONG_SALTS - 1))).alias("salt"))
    known = user_songs.where(F.col("user_id").isNotNull()).withColumn("salt", salt)
    return known.join(copies, ["song_id", "salt"]).select("user_id", "number", "n_rows", "n_counted")


def _histories(user_songs: DataFrame, songs: DataFrame, block_size: int) -> DataFrame:
    """One row per known user: ``n_songs`` and ``lists`` of their songs' numbers, written once.

    A list holds at most ``block_size`` songs with equal row counts, so that
    these stand once beside it.
    """
    alike = with_song_numbers(user_songs, songs).repartition("user_id").groupBy("user_id", "n_rows", "n_counted").agg(F.collect_list("number").alias("numbers"))
    start = F.explode(F.sequence(F.lit(1), F.size("numbers"), F.lit(block_size))).alias("start")
    part = F.struct("n_rows", "n_counted", F.slice("numbers", F.col("start"), F.lit(block_size)).alias("numbers"))
    lists = alike.select("*", start).select("user_id", part.alias("list"))
    n_songs = F.sum(F.size("list.numbers")).alias("n_songs")
    return written(lists.groupBy("user_id").agg(n_songs, F.collect_list("list").alias("lists")).drop("user_id"), "histories")


def _counting_tasks(histories: DataFrame) -> int:
    """Tasks that count the unordered pairs of all users."""
    n = F.col("n_songs").cast("double")
    joined = histories.agg(F.sum(n * (n - 1) / 2)).first()[0] or 0
    cores = histories.sparkSession.sparkContext.defaultParallelism
    return max(ceil(joined / PAIRS_PER_TASK), min(cores, ceil(joined / 100_000)), 1)


def _met_lists(histories: DataFrame, block_size: int, n_tasks: int) -> DataFrame:
    """Each list of a user as ``own`` beside every list of theirs, itself included, as ``other``."""
    with_own = lambda users: users.select("lists", F.explode("lists").alias("own"))
    is_heavy = F.col("n_songs") > block_size
    heavy = with_own(histories.where(is_heavy)).repartition(n_tasks, "own")
    return with_own(histories.where(~is_heavy)).unionByName(heavy).select("own", F.explode("lists").alias("other"))


def unordered_pairs(
    taste: DataFrame,
    *,
    with_song_stats: bool = False,
    block_size: int = DEFAULT_BLOCK_SIZE,
    song_filter: Column | None = None,
) -> DataFrame:
    """One row per co-listened song pair ``song_lo < song_hi`` (binary order).

    Columns: ``song_lo, song_hi, n_users`` (distinct shared listeners),
    ``rows_lo_hi`` (joined row pairs whose ``song_hi`` row has a play count)
    and ``rows_hi_lo`` (the converse).  With ``with_song_stats`` each side also
    carries its ``listeners`` and ``counted_rows``, so models that need them
    never join the quadratic pair table back to per-song tables.
    ``song_filter``, a condition on those two columns, drops songs before any
    pair is formed (support pruning).
    """
    us_all = user_song_counts(taste, keep_null_users=True)
    songs = numbered_songs(us_all, song_filter, [F.desc("listeners"), "song_id"])
    histories = _histories(us_all, songs, block_size)
    n_tasks = _counting_tasks(histories)
    counts = (
        _met_lists(histories, block_size, n_tasks)
        .select(F.explode("own.numbers").alias("rare"), "own", "other")
        .select(
            "rare",
            F.filter("other.numbers", lambda n: n < F.col("rare")).alias("common"),
            (F.col("own.n_rows") * F.col("other.n_counted")).alias("rare_common"),
            (F.col("own.n_counted") * F.col("other.n_rows")).alias("common_rare"),
        )
        .where(F.size("common") > 0)
        .repartition(n_tasks, "rare")
        .select("rare", F.explode("common").alias("common"), "rare_common", "common_rare")
        .groupBy("rare", "common")
        .agg(
            F.count(F.lit(1)).alias("n_users"),
            F.sum("rare_common").alias("rare_common"),
            F.sum("common_rare").alias("common_rare"),
        )
    )
    return _named_pairs(counts, songs, with_song_stats)


def _named_pairs(counts: DataFrame, songs: DataFrame, with_song_stats: bool) -> DataFrame:
    """The pair table of :func:`unordered_pairs` from counts of numbered songs."""
    stats = {"listeners": "listeners", "counted": "counted_rows"} if with_song_stats else {}
    named = {
        side: songs.select(F.col("number").alias(side), F.struct("song_id", *stats.values()).alias(f"{side}_song"))
        for side in ("rare", "common")
    }
    # The counts lie by the rarer song already; sorting them by it packs its name better in the next shuffle.
    both = counts.join(named["rare"].hint("merge"), "rare").join(named["common"], "common")
    in_order = F.col("rare_song.song_id") < F.col("common_song.song_id")

    def sides(name: str, first: str, second: str) -> list[Column]:
        lo, hi = name.split()
        return [
            F.when(in_order, F.col(first)).otherwise(F.col(second)).alias(lo),
            F.when(in_order, F.col(second)).otherwise(F.col(first)).alias(hi),
        ]

    columns = sides("song_lo song_hi", "rare_song.song_id", "common_song.song_id")
    columns += ["n_users", *sides("rows_lo_hi rows_hi_lo", "rare_common", "common_rare")]
    for name, stat in stats.items():
        columns += sides(f"{name}_lo {name}_hi", f"rare_song.{stat}", f"common_song.{stat}")
    return both.select(*columns)


#: Listeners from which a song is a hit, whose pairs with other songs are counted in the tasks of those.
HIT_LISTENERS = 20_000


def candidate_counts(
    taste: DataFrame,
    order: Sequence[Column | str] = ("song_id",),
    *,
    block_size: int = DEFAULT_BLOCK_SIZE,
    song_filter: Column | None = None,
    hit_listeners: int = HIT_LISTENERS,
    best: int | None = None,
    others: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Every directed pair by the numbers of its songs, and the songs with their numbers.

    Pairs have ``driver, also, n_users, co_count`` (joined row pairs whose
    ``also`` row has a play count) and the driver's ``listeners`` and
    ``counted_rows``.  Songs are numbered in ``order``, so that candidates can
    be ranked by number; :func:`named_candidates` gives the names back.

    All candidates of a driver are counted in one task.  What is filtered or
    ranked per driver right after this never leaves that task, unlike the
    pairs of :func:`unordered_pairs`.  Only the candidates of hits lie in the
    tasks of these candidates, as one task can't hold nearly all histories.

    ``best`` leaves out what is neither among a driver's first candidates by
    ``co_count`` and number, nor meets the condition ``others``; the
    candidates of hits all stay.
    """
    us_all = user_song_counts(taste, keep_null_users=True)
    songs = numbered_songs(us_all, song_filter, order)
    # The numbers of hits are odd.
    is_hit = F.col("listeners") >= hit_listeners
    songs = songs.withColumn("number", F.col("number") * 2 + is_hit.cast("int"))
    odd = lambda number: number.bitwiseAND(F.lit(1)) == 1
    histories = _histories(us_all, songs, block_size)
    n_tasks = 2 * _counting_tasks(histories)
    met = _met_lists(histories, block_size, n_tasks).withColumn("hits", F.filter("other.numbers", odd))
    figures = songs.select(F.col("number").alias("driver"), "listeners", "counted_rows")

    def counted(lists: DataFrame, song: str, unfolded: str) -> DataFrame:
        """Pairs counted in the task of ``song``, which has a list of songs ``unfolded`` beside it."""
        return (
            lists.repartition(n_tasks, song)
            .sortWithinPartitions(song)
            .withColumn(unfolded, F.explode(unfolded))
            .where(F.col("driver") != F.col("also"))
            .groupBy("driver", "also")
            .agg(F.count(F.lit(1)).alias("n_users"), F.sum("co_count").alias("co_count"))
        )

    of_driver = met.select(F.explode("own.numbers").alias("driver"), "own", "other", "hits").select(
        "driver",
        F.when(odd(F.col("driver")), F.col("hits")).otherwise(F.col("other.numbers")).alias("also"),
        (F.col("own.n_rows") * F.col("other.n_counted")).alias("co_count"),
    )
    # The counts lie by driver already, so only the songs are shuffled to them.
    by_driver = counted(of_driver, "driver", "also").join(figures.hint("shuffle_hash"), "driver")
    if best is not None:
        place = F.row_number().over(Window.partitionBy("driver").orderBy(F.desc("co_count"), "also"))
        by_driver = by_driver.withColumn("place", place).where((F.col("place") <= best) | others).drop("place")
    of_also = (
        met.where(F.size("hits") > 0)
        .select(F.explode("own.numbers").alias("also"), F.col("hits").alias("driver"), (F.col("other.n_rows") * F.col("own.n_counted")).alias("co_count"))
        .where(~odd(F.col("also")))
    )
    of_hits = counted(of_also, "also", "driver").join(F.broadcast(figures.where(odd(F.col("driver")))), "driver")
    return by_driver.unionByName(of_hits), songs


def named_candidates(counts: DataFrame, songs: DataFrame) -> DataFrame:
    """Rows of :func:`candidate_counts` with ``driver_id``, ``also_id`` and the candidate's ``also_listeners``."""
    driver = songs.select(F.col("number").alias("driver"), F.col("song_id").alias("driver_id"))
    also = songs.select(F.col("number").alias("also"), F.col("song_id").alias("also_id"), F.col("listeners").alias("also_listeners"))
    return counts.join(also, "also").join(driver, "driver").drop("driver", "also")


def directed_pairs(pairs: DataFrame, value: dict[str, tuple[str, str]]) -> DataFrame:
    """Mirror unordered pairs into ``driver_id, also_id`` rows, both directions.

    ``value`` maps each output column to its source column for the
    (lo -> hi) and (hi -> lo) directions.  One pass over the pair table emits
    both rows; nothing is scanned twice.
    """
    def side(d: str, a: str, idx: int):
        fields = [F.col(d).alias("driver_id"), F.col(a).alias("also_id")]
        fields += [F.col(src[idx]).alias(name) for name, src in value.items()]
        return F.struct(*fields)

    both = F.array(side("song_lo", "song_hi", 0), side("song_hi", "song_lo", 1))
    return pairs.select(F.inline(both))


def cooccurrence_rows(taste: DataFrame, min_count: int = 1, **kw) -> DataFrame:
    """Shared-listener count as joined row pairs, one row per directed pair.

    ``co_count(d, a)`` counts pairs of rows of one user with songs ``d`` and
    ``a``, the ``a`` row having a play count.  Repeated rows multiply, and
    the count is not symmetric when play counts are NULL.
    """
    pairs = unordered_pairs(taste, **kw)
    return directed_pairs(pairs, {"co_count": ("rows_lo_hi", "rows_hi_lo")}).where(
        F.col("co_count") >= min_count
    )


def cooccurrence_users(taste: DataFrame, min_count: int = 1, **kw) -> DataFrame:
    """Distinct users who listened to both songs, one row per directed pair; symmetric."""
    pairs = unordered_pairs(taste, **kw)
    out = directed_pairs(pairs, {"co_count": ("n_users", "n_users")})
    return out.where(F.col("co_count") >= min_count) if min_count > 1 else out


# SQL statement: the plain self-join the blocked plan must agree with.
COOCCURRENCE_ROWS_SQL = """
SELECT x.song_id AS driver_id, y.song_id AS also_id, count(y.play_count) AS co_count
FROM taste x JOIN taste y ON x.user_id = y.user_id
WHERE x.song_id <> y.song_id
GROUP BY 1, 2 HAVING count(y.play_count) >= 1
"""
COOCCURRENCE_USERS_SQL = """
SELECT x.song_id AS driver_id, y.song_id AS also_id, count(DISTINCT x.user_id) AS co_count
FROM taste x JOIN taste y ON x.user_id = y.user_id
WHERE x.song_id <> y.song_id
GROUP BY 1, 2
"""
