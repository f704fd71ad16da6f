"""Hard negatives: rows of another label that score just below an anchor's positives.

Search runs over an inverted multi-index.  Each half of the vectors has a
codebook of its own, and a pair of codewords is a cell.  For an anchor, the
sorted half scores of both codebooks, each with its radius added, are merged
by a heap that yields cells by falling bound.  Cells are visited in rounds of
growing size until the bound of the next cell shows that no window of scores
can still change.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.functions.ranking import top_k
from tastegraph.llm.stages import written
from tastegraph.llm.whitening import usable

#: Rows from which the codebooks are learned, the largest codebook, and the rows a cell should hold below that size.
SAMPLE, CODEWORDS, CELL_ROWS = 4096, 256, 512
#: Rows and anchors that one task compares at once.
DATA_BLOCK, ANCHOR_BLOCK = 8192, 1024
#: Rows that the first round visits for an anchor, and how much more each further one does.
FIRST_ROWS, GROWTH = 4096, 4
WINDOW = "array<struct<key:long,low:double,high:double>>"


@dataclass
class MultiIndex:
    """``rows`` with their ``cell``, the two codebooks, and what every cell holds at most and within which radii."""

    rows: DataFrame
    codebooks: tuple[np.ndarray, np.ndarray]
    counts: np.ndarray
    radii: np.ndarray


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def codebook(points: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """At most ``size`` centres of ``points`` by Lloyd's iteration from evenly chosen rows."""
    centres = np.unique(points[np.linspace(0, len(points) - 1, size).astype(int)], axis=0)
    for _ in range(rounds):
        owner = _nearest(points, centres)
        filled = np.unique(owner)
        centres = np.stack([points[owner == i].mean(axis=0) for i in filled])
    return centres


def build_index(rows: DataFrame) -> MultiIndex:
    """Index ``vec_id, vector, label`` rows of equal width, every one of them."""
    rows = written(rows, "index-input")
    size = min(CODEWORDS, max(1, round((rows.count() / CELL_ROWS) ** 0.5)))
    sample = rows.select("vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
    sample = np.array([r.vector for r in sample]) if sample else np.zeros((1, 1))
    half = sample.shape[1] // 2
    books = codebook(sample[:, :half], size), codebook(sample[:, half:], size)

    @F.arrow_udf("struct<cell:int,first:double,second:double>")
    def place(vectors: pa.Array) -> pa.Array:
        points = _matrix(vectors)
        parts = points[:, :half], points[:, half:]
        words = [_nearest(part, book) for part, book in zip(parts, books, strict=True)]
        apart = [np.linalg.norm(part - book[word], axis=1) for part, book, word in zip(parts, books, words, strict=True)]
        cell = words[0] * len(books[1]) + words[1]
        return pa.StructArray.from_arrays([pa.array(cell, pa.int32()), *map(pa.array, apart)], ["cell", "first", "second"])

    placed = written(rows.withColumn("at", place("vector")).select(*rows.columns, "at.*"), "index-rows")
    counts, radii = np.zeros(len(books[0]) * len(books[1]), int), np.zeros((2, len(books[0]) * len(books[1])))
    for r in placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("first").alias("a"), F.max("second").alias("b")).collect():
        counts[r.cell], radii[:, r.cell] = r.n, (r.a, r.b)
    return MultiIndex(placed.drop("first", "second"), books, counts, radii)


def cells_by_bound(first: np.ndarray, second: np.ndarray):
    """Pairs ``(bound, i, j)`` by falling ``first[i] + second[j]``, from a heap that holds only the border."""
    a, b = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
    border, known = [(-(first[a[0]] + second[b[0]]), 0, 0)], {(0, 0)}
    while border:
        bound, x, y = heapq.heappop(border)
        yield -bound, int(a[x]), int(b[y])
        for step in ((x + 1, y), (x, y + 1)):
            if step[0] < len(a) and step[1] < len(b) and step not in known:
                known.add(step)
                heapq.heappush(border, (-(first[a[step[0]]] + second[b[step[1]]]), *step))


def next_cells(index: MultiIndex, vector: np.ndarray, windows: list[tuple[float, float]], passed: int, n_rows: int):
    """Cells to visit after the first ``passed`` ones, until they hold ``n_rows``; how many are passed then; the bound of all others.

    A cell whose scores all lie outside every window is passed by unvisited.
    """
    half = index.codebooks[0].shape[1]
    parts, width = (vector[:half], vector[half:]), len(index.codebooks[1])
    norms = [np.linalg.norm(part) for part in parts]
    scores = [book @ part for book, part in zip(index.codebooks, parts, strict=True)]
    widest = index.radii[0].reshape(-1, width).max(axis=1), index.radii[1].reshape(-1, width).max(axis=0)
    slack = 1e-6 + 1e-9 * norms[0] * norms[1]
    halves = [s + norm * radius for s, norm, radius in zip(scores, norms, widest, strict=True)]
    cells, held = [], 0
    for place, (bound, i, j) in enumerate(cells_by_bound(*halves)):
        if place < passed:
            continue
        if held >= n_rows or all(bound + slack < low for low, _ in windows):
            return cells, place, bound + slack
        cell = i * width + j
        middle, spread = scores[0][i] + scores[1][j], norms @ index.radii[:, cell] + slack
        if index.counts[cell] and any(middle + spread >= low and middle - spread <= high for low, high in windows):
            cells.append(cell)
            held += int(index.counts[cell])
    return cells, len(index.counts), -np.inf


def _best_in_windows(anchors: dict, data: dict, k: int, same_label: bool) -> dict[str, np.ndarray]:
    """The ``k`` best allowed rows of ``data`` in each window of each anchor; rows come by rising id."""
    scores = anchors["vector"] @ data["vector"].T
    allowed = (anchors["label"][:, None] == data["label"]) == same_label
    scores[~allowed | (anchors["id"][:, None] == data["id"])] = -np.inf
    order = np.argsort(-scores, axis=1, kind="stable")
    scores = np.take_along_axis(scores, order, 1)
    found = []
    for w in range(max(map(len, anchors["windows"]), default=0)):
        own = np.array([i for i, windows in enumerate(anchors["windows"]) if len(windows) > w])
        key, low, high = (np.array([anchors["windows"][i][w][name] for i in own]) for name in ("key", "low", "high"))
        places = (scores[own] > high[:, None]).sum(axis=1)[:, None] + np.arange(k)
        inside = places < scores.shape[1]
        places = np.minimum(places, scores.shape[1] - 1)
        best = np.take_along_axis(scores[own], places, 1)
        inside &= (best >= low[:, None]) & np.isfinite(best)
        ids = data["id"][np.take_along_axis(order[own], places, 1)]
        spread = lambda values: np.broadcast_to(values[:, None], best.shape)[inside]
        found.append((spread(anchors["id"][own]), spread(key), ids[inside], best[inside]))
    names = ("anchor_id", "key", "vec_id", "score")
    return {name: np.concatenate(column) for name, column in zip(names, zip(*found, strict=True), strict=True)}


def _visit(index: MultiIndex, visits: DataFrame, k: int, same_label: bool) -> DataFrame:
    """Compare anchors with the rows of the cells they visit: ``anchor_id, key, vec_id, score``.

    Cells are cut into blocks of rows, and the anchors of a cell into blocks
    as well, so that neither a crowded cell nor a sought one fills a task.
    """
    spark = visits.sparkSession
    asked = {r.cell: r.n for r in visits.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).collect()}  # at most one row a cell
    sizes = [(cell, -(-int(index.counts[cell]) // DATA_BLOCK), -(-n // ANCHOR_BLOCK)) for cell, n in asked.items()]
    sizes = F.broadcast(spark.createDataFrame(sizes, "cell int, parts int, chunks int"))
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    one_of = lambda key, n: F.pmod(F.xxhash64(key), F.col(n)).cast("int")
    anchors = visits.join(sizes, "cell").withColumn("part", all_of("parts")).withColumn("chunk", one_of("anchor_id", "chunks"))
    data = index.rows.join(sizes, "cell").withColumn("chunk", all_of("chunks")).withColumn("part", one_of("vec_id", "parts"))
    kinds = {"anchor_id": pa.int64(), "key": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}

    def meet(some: pa.Table, others: pa.Table) -> pa.Table:
        if not some.num_rows or not others.num_rows:
            return pa.table({name: pa.array([], kind) for name, kind in kinds.items()})
        others = others.sort_by("vec_id")
        data = {"id": others["vec_id"].to_numpy(), "label": others["label"].to_numpy(), "vector": _matrix(others["vector"])}
        found = []
        for start in range(0, some.num_rows, 128):
            part = some.slice(start, 128)
            anchors = {"id": part["anchor_id"].to_numpy(), "label": part["label"].to_numpy(), "vector": _matrix(part["vector"]), "windows": part["windows"].to_pylist()}
            found.append(pa.table(_best_in_windows(anchors, data, k, same_label), schema=pa.schema(kinds)))
        return pa.concat_tables(found)

    key = ["cell", "part", "chunk"]
    anchors = anchors.select("anchor_id", "vector", "label", "windows", *key)
    return anchors.groupBy(key).cogroup(data.select("vec_id", "vector", "label", *key).groupBy(key)).applyInArrow(
        meet, "anchor_id long, key long, vec_id long, score double"
    )


def search(index: MultiIndex, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows in every window of every anchor: ``anchor_id, key, rank, vec_id, score``.

    ``anchors`` has ``anchor_id, vector, label`` and ``windows``, each with a
    key and inclusive limits of the score.  Only rows of the anchor's label
    count, or only those of others; ties go to the smaller id.
    """

    @F.arrow_udf("struct<cells:array<int>,passed:int,bound:double>")
    def plan(vectors: pa.Array, windows: pa.Array, passed: pa.Array, n_rows: pa.Array) -> pa.Array:
        limits = [[(w["low"], w["high"]) for w in some] for some in windows.to_pylist()]
        rows = zip(_matrix(vectors), limits, passed.to_pylist(), n_rows.to_pylist(), strict=True)
        steps = [dict(zip(("cells", "passed", "bound"), next_cells(index_parts, *row), strict=True)) for row in rows]
        return pa.array(steps, pa.struct([("cells", pa.list_(pa.int32())), ("passed", pa.int32()), ("bound", pa.float64())]))

    index_parts = MultiIndex(None, index.codebooks, index.counts, index.radii)  # the table itself stays on the driver's side
    pending, n_rows, found = anchors.withColumn("passed", F.lit(0)), FIRST_ROWS, None
    while True:
        step = plan("vector", "windows", "passed", F.lit(n_rows)).alias("step")
        planned = written(pending.select("anchor_id", "vector", "label", "windows", step).select("*", "step.*").drop("step"), "planned-visits")
        hits = _visit(index, planned.withColumn("cell", F.explode("cells")).drop("cells", "passed", "bound"), k, same_label)
        hits = hits if found is None else found.drop("rank").unionByName(hits)
        found = written(top_k(hits, ["anchor_id", "key"], [F.desc("score"), F.asc("vec_id")], k), "best-in-windows")
        full = found.where(F.col("rank") == k).groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("key", "score"))).alias("worst"))
        # A full window is only open above its worst result.
        worst = lambda w: F.coalesce(F.try_element_at("worst", w["key"]), w["low"])
        raised = F.transform("windows", lambda w: F.struct(w["key"].alias("key"), F.greatest(w["low"], worst(w)).alias("low"), w["high"].alias("high")))
        pending = planned.drop("cells").join(full, "anchor_id", "left").withColumn("windows", raised).drop("worst")
        left = F.col("passed") < len(index.counts)
        pending = written(pending.where(left & F.exists("windows", lambda w: w["low"] <= F.col("bound"))), "open-anchors")
        if pending.isEmpty():
            return found.select("anchor_id", "key", "rank", "vec_id", "score")
        n_rows = min(n_rows * GROWTH, 1 << 30)


def hard_negatives(
    vectors: DataFrame, n_positives: int = 5, k: int = 10, low_percent: int = 30, high_percent: int = 90
) -> DataFrame:
    """For every anchor and each of its best positives, the ``k`` best rows of other labels whose score suits.

    ``vectors`` has ``vec_id, vector`` (array of double), an integer
    ``label`` and ``is_anchor``.  Positives are the best other rows of the
    anchor's label; a negative suits if its inner product with the anchor is
    between ``low_percent`` and ``high_percent`` of the positive's.  Returns
    ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.

    Rows without an id, a label or a usable vector take no part; of rows that
    repeat an id one is used, and shorter vectors are filled up with zeros.
    Anchors without positives, and positives without suitable rows, return
    nothing.  Other columns are left out.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector")))
    one = F.min(F.struct("vector", "label", "is_anchor")).alias("one")
    rows = written(rows.groupBy("vec_id").agg(one).select("vec_id", "one.*"), "labelled-vectors")
    width = rows.agg(F.max(F.size("vector"))).first()[0]
    if width is None:
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double")
    padded = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))
    rows = rows.select("vec_id", padded.alias("vector"), F.col("label").cast("long").alias("label"), "is_anchor")
    index = build_index(rows.drop("is_anchor"))
    anchors = rows.where("is_anchor").select(F.col("vec_id").alias("anchor_id"), "vector", "label")
    anything = F.array(F.struct(F.lit(0).alias("key"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    positives = search(index, anchors.withColumn("windows", anything.cast(WINDOW)), n_positives, same_label=True)
    limit = lambda percent: F.col("score") * percent / 100
    window = F.struct(F.col("vec_id").alias("key"), limit(low_percent).alias("low"), limit(high_percent).alias("high"))
    windows = positives.groupBy("anchor_id").agg(F.collect_list(window).alias("windows"))
    found = search(index, anchors.join(windows, "anchor_id"), k, same_label=False)
    scores = positives.select("anchor_id", F.col("vec_id").alias("key"), F.col("score").alias("positive_score"))
    return found.join(scores, ["anchor_id", "key"]).select(
        "anchor_id",
        F.col("key").alias("positive_id"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
