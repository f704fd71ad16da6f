"""Results over a whole small corpus against plain Python versions of what they state."""

import os
import re

import duckdb
import pytest

from tastegraph.llm import jobs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def table(folder, name, columns):
    return duckdb.sql(f"SELECT {columns} FROM '{os.path.join(folder, name)}.parquet'").fetchall()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_licence_phrases(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = {r.doc_id: r for r in jobs.licence_scan(spark, folder).collect()}
    texts = table(folder, "documents", "doc_id, text")
    assert len(found) == len(texts)
    for doc_id, text in texts:
        words = WORD.findall(lower(text))
        places = [
            (i, label)
            for phrase, label in PHRASES.items()
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        starts, labels, row = [i for i, _ in places], {label for _, label in places}, found[doc_id]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((min(starts), max(starts)) if starts else (None, None))
        assert row.base_labels == ",".join(sorted(labels)) and labels <= set(row.labels.split(","))


def test_source_targets_and_what_the_mix_takes(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = {i: (source, len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))) for i, source, text in table(folder, "documents", "doc_id, source, text")}
    sizes = {}
    for source, size in docs.values():
        sizes[source] = sizes.get(source, 0) + size
    weights = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    targets, left = {}, float(sum(sizes.values()))
    while open_ := [s for s in sizes if s not in targets]:
        share = left / sum(weights[s] for s in open_)
        full = [s for s in open_ if share * weights[s] > 3 * sizes[s]]
        targets |= {s: 3.0 * sizes[s] for s in full} if full else {s: share * weights[s] for s in open_}
        left -= sum(targets[s] for s in full)
    rows = jobs.source_mix(spark, folder).collect()
    assert len(rows) == len(docs)
    taken = dict.fromkeys(sizes, 0)
    for r in rows:
        source, size = docs[r.doc_id]
        assert (r.size, r.source_size) == (size, sizes[source]) and r.target == pytest.approx(targets[source])
        assert 0 <= r.taken <= 3 * size
        taken[source] += r.taken
    longest = max(size for _, size in docs.values())
    assert all(abs(taken[s] - targets[s]) <= longest for s in sizes)


def test_quality_of_documents_it_has_not_learned_from(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = dict(table(folder, "labels", "doc_id, quality"))
    judged = [r for r in jobs.quality_scores(spark, folder).collect() if r.held_out and labels.get(r.doc_id) is not None]
    right = sum(r.predicted == labels[r.doc_id] for r in judged)
    assert len(judged) > 50 and right >= 0.9 * len(judged)
