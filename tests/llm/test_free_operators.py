"""Exact search, chat trees, pieces, token files, fingerprints and page text on small made-up rows."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastegraph.llm import chat, fuzzyhash, pieces, tokenfiles, vectors, webtext


def test_search_equals_brute_force(spark):
    random = np.random.default_rng(1)
    points = random.integers(-6, 6, (700, 5)).astype(float)
    points[200:320] = points[0]
    rows = [(i, p.tolist(), i % 9 == 0) for i, p in enumerate(points)]
    odd = [(900, None, True), (901, [1.0, None], True), (902, [math.nan] * 5, False), (903, [math.inf] * 5, False), (0, rows[0][1], True)]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>, is_query boolean")
    found = {}
    for r in vectors.top_k_search(table, 7).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for i in range(0, 700, 9):
        ranked = sorted((-(points[i] @ p), j) for j, p in enumerate(points) if j != i)[:7]
        assert found.pop(i) == [(j, -s) for s, j in ranked]
    assert not found
    assert vectors.top_k_search(table.limit(0)).count() == 0


def test_cover_trees_keep_their_distances():
    random = np.random.default_rng(3)
    centres = random.normal(0, 20, (30, 4))
    points = np.vstack([centres[random.integers(0, 30, 2000)] + random.normal(0, 1, (2000, 4)), np.ones((300, 4))])
    pending, levels = [vectors.cover_tree(points)], 0
    assert sorted(pending[0].rows) == list(range(2300))
    while pending:
        node = pending.pop()
        assert np.linalg.norm(points[node.rows] - node.centre, axis=1).max() <= node.radius
        if node.children:
            assert sorted(np.concatenate([c.rows for c in node.children])) == sorted(node.rows)
        middles = np.unique([c.centre for c in node.children], axis=0) if node.children else []
        if len(middles) > 1:
            gaps = np.linalg.norm(middles[:, None] - middles[None], axis=2)[np.triu_indices(len(middles), 1)]
            assert gaps.min() > max(c.radius for c in node.children)
            levels += 1
        pending += node.children
    assert levels > 5


def test_trees_become_conversations_that_read_back(spark):
    tricky = "<|end|>\n<\\|turn:user|> a < b \\| <"  # made up: markers inside a text
    rows = [
        (1, 1, None, "user", tricky, 0.0), (1, 2, 1, "assistant", tricky, 1.0), (1, 3, 1, "assistant", "worse", 0.5),
        (1, 4, 2, "us|er%7C", None, None), (2, 7, 99, None, "alone", 2.0), (2, 7, 99, None, "alone", 2.0), (None, 1, None, "user", "x", 0.0),
    ]
    rows += [(3, i, i - 1, "assistant", str(i), 0.0) for i in range(1, 41)]
    table = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    done = chat.format_trees(table).withColumns(
        {"turns": chat.read_turns(F.col("conversation")), "loss": chat.read_loss_texts(F.col("conversation"), F.col("loss_spans"))}
    )
    read = {r.tree_id: r for r in done.collect()}
    assert [tuple(t) for t in read[1].turns] == [("user", tricky), ("assistant", tricky), ("us|er%7C", "")]
    assert read[1].loss == [tricky] and [tuple(t) for t in read[2].turns] == [("", "alone")]
    assert read[3].loss == [str(i) for i in range(1, 41)] and len(read) == 3
    both = chat.format_trees(table.where("tree_id = 1"), branches=5).orderBy("rank").collect()
    assert [(r.leaf, r.rank, r.n_turns) for r in both] == [(4, 1, 3), (3, 2, 2)]
    circle = spark.createDataFrame([(1, 1, 2), (1, 2, 1), (1, 3, 1)], "tree_id long, message_id long, parent_id long")
    with pytest.raises(ValueError):
        chat.branch_paths(circle)
    assert chat.format_trees(table.limit(0)).count() == 0


def test_segmentation_has_the_best_score():
    scores = {"▁": -2.0, "a": -1.5, "b": -1.6, "ab": -2.5, "▁a": -2.2, "ba": -2.4, "aba": -4.6, "▁ab": -3.9}
    words = pieces.Vocabulary({p: (300 + i, s) for i, (p, s) in enumerate(scores.items())}, list(range(256)))

    def best(text):
        return max((scores.get(text[:n], -math.inf) + best(text[n:]) for n in range(1, len(text) + 1)), default=0.0)

    for text in ("ab", "abab", "baab abba", "a  b"):
        got = sum(words.scores[i] for i in words.encode([text])[0])
        assert got == pytest.approx(best("▁" + text.replace(" ", "▁")))


def test_rare_characters_after_the_last_prefix_stay_themselves():
    texts = ["▁", "a", "b", "ab", "c", "d", "e"]
    words = pieces.Vocabulary({p: (300 + i, -1.0 - i / 8) for i, p in enumerate(texts)}, list(range(256)))
    for text in ("ab", "ac", "ad", "ae", "aeab"):
        ids = words.encode([text])[0]
        assert b"".join(words.bytes[i] for i in ids).decode() == f" {text}"
        assert all(words.segment(part) == found for part, found in words.known.items())


def test_any_text_survives_encoding(spark):
    words = pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["Hello world", "", None, " two  spaces \n\n", "▁ marker ▁▁", "漢字😀\x00ß", "x" * 5000, "tab\tnew\r\n"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = pieces.decode(pieces.encode(docs, words), words).orderBy("doc_id").collect()
    assert [r.decoded for r in rows] == texts
    assert rows[1].piece_ids == [] and rows[2].piece_ids is None
    checked = pieces.encode_checked(docs, words).orderBy("doc_id").collect()
    assert all(r.restored for r in checked) and [r.piece_ids for r in checked] == [r.piece_ids for r in rows]
    assert pieces.encode_checked(docs.limit(0), words).count() == 0
    assert all(words.segment(part) == ids for part, ids in list(words.known.items())[:500])


def test_documents_are_counted_across_blocks(spark):
    files = {"a": [5, 6, 9, 9, 7, 7, 7, 7, 7, 9, 1], "b": [9], "c": [], "d": [1, 2, 3, 4, 5, 6, 7, 8]}
    blocks = [(f, i // 2, np.array(ids[i : i + 2], "<u2").tobytes()) for f, ids in files.items() for i in range(0, len(ids) or 1, 2)]
    table = spark.createDataFrame([*blocks, ("d", 99, None)], "file string, block long, tokens binary")
    found = sorted(tuple(r) for r in tokenfiles.document_lengths(table, 9).collect())
    assert found == [("a", 0, 0, 2), ("a", 1, 3, 0), ("a", 2, 4, 5), ("a", 3, 10, 1), ("b", 0, 0, 0), ("d", 0, 0, 8)]


def test_raw_token_files_are_read_in_blocks(spark, scratch):
    ids = np.array([3, 4, 9] * 50 + [8], "<u2")
    ids.tofile(f"{scratch}/tokens.bin")
    found = tokenfiles.document_lengths(tokenfiles.read_token_files(spark, scratch, 14), 9).collect()
    assert sorted(r.n_tokens for r in found) == [1] + [2] * 50


def test_token_files_are_never_read_whole(spark, scratch):
    np.array([3, 4, 9] * 500, "<u2").tofile(f"{scratch}/more tokens.bin")
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", "100")
    try:
        blocks = tokenfiles.read_token_files(spark, scratch, 14)
        assert sorted(r.n_tokens for r in tokenfiles.document_lengths(blocks, 9).collect()) == [2] * 500
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")


def test_fingerprints_follow_edits(spark):
    random = np.random.default_rng(2)
    text = " ".join("".join(random.choice(list("abcdefgh"), 6)) for _ in range(900))
    other = " ".join("".join(random.choice(list("abcdefgh"), 6)) for _ in range(900))
    pairs = [(text, text), (text, text[:3000] + " new words " + text[3000:]), (text, text[:3000] + other[:3000]), (text, other), ("", None), ("a", "b" * 99999)]
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i long, a string, b string")
    marked = fuzzyhash.fingerprint(fuzzyhash.fingerprint(table, "a", "fa"), "b", "fb")
    same, edited, half, unlike, empty, odd = (
        r[0] for r in marked.orderBy("i").select(fuzzyhash.likeness(F.col("fa"), F.col("fb"))).collect()
    )
    assert same == 1 and edited > 0.9 and 0.35 < half < 0.7 and unlike < 0.25 and empty == 1 and 0 <= odd <= 1


def test_repeated_passages_keep_a_telling_fingerprint(spark):
    random = np.random.default_rng(6)
    one, two = (" ".join("".join(random.choice(list("abcdefgh"), 6)) for _ in range(40)) + "\n" for _ in range(2))
    pairs = [(one * 300, one * 150 + "some new words " + one * 150), (one * 300, two * 300), (one * 300, one * 150 + two * 150)]
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i long, a string, b string")
    marked = fuzzyhash.fingerprint(fuzzyhash.fingerprint(table, "a", "fa"), "b", "fb").orderBy("i")
    edited, unlike, half = (r[0] for r in marked.select(fuzzyhash.likeness(F.col("fa"), F.col("fb"))).collect())
    assert edited > 0.8 and unlike < 0.25 and 0.35 < half < 0.7
    assert all(16 <= len(r.fa.split(":")[1]) <= 64 for r in marked.collect())


PAGE = """<html><head><title>T</title></head><body><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div>
<div class="main"><aside>Side</aside><div class="post p{n}"><h1>Head &amp; line</h1><p>One <b>bo</b>ld&nbsp;word {text}<p>Two<br>lines
<form>Sign up <input></form><ul><li>Item</ul><div id="comments"><p>First comment</p></div></div></div><script>var a = "<p>";</script>
<footer>Foot</footer></body></html>"""


def test_pages_give_their_article(spark):
    text = "long text " * 30
    rows = [(n, "http://H.org:80/x", PAGE.format(n=n, text=text)) for n in range(4)]
    rows += [(8, "http://h.org/odd", "<p>just this"), (9, None, None), (10, "nonsense", ""), (11, "http://h.org/", "no tags &lt; here")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in webtext.main_texts(pages).collect()}
    assert found[0] == found[3] == f"Head & line One bold word {text}Two lines Item"
    assert (found[8], found[9], found[10], found[11]) == ("just this", "", "", "no tags < here")
    assert [r.path for r in webtext.host_paths(pages).where("host = 'h.org' and won").collect()] == [">html>body>div.main>div.p#.post"]


def test_headings_leads_and_other_templates_keep_their_text():
    body = "<p>" + "long text " * 30 + "</p>"
    page = f"<body><article><h1><a href='/'>Head</a></h1><p>Lead</p><div class=body>{body}</div></article></body>"
    assert webtext.extract(page, None).startswith("Head Lead long text")
    listed = "<article><h1>Head</h1><p>Lead</p><ul>" + "<li>one more item" * 40 + "</ul></article>"
    assert webtext.extract(listed, None).startswith("Head Lead one more item")
    other = f"<body><div class=box>Short box</div><section>{body}</section></body>"
    assert webtext.extract(other, [">body>div.box"]) == ("long text " * 30).strip()


def test_wrappers_named_after_their_surroundings_keep_the_article():
    inner = "<h1>Head</h1><p>" + "long text " * 30 + "</p>"
    around = "<div class=sidebar>Side</div><select><option>Pick</select><div id=comments><p>" + "I agree " * 90 + "</div>"
    want = " ".join(("Head " + "long text " * 30).split())
    for start in ("<div class='content with-sidebar'>", "<div class=no-sidebar>", "<div class=has-header>", "<form id=page>", "<div class=search-page>"):
        end = "</form>" if "form" in start else "</div>"
        for article in (inner, f"<article>{inner}</article>"):
            assert webtext.extract(f"<body>{start}{article}{around}{end}</body>", None) == want, start
