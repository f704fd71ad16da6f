"""Licences, mixing, quality and near-duplicates on small made-up rows."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tastegraph.llm import licences, mixing, quality, simhash

ODD = [(1, None, None), (2, "", "a"), (3, "  \n\t ", "a"), (4, "word", "b"), (4, "word", "b"), (5, "ß É 漢字 " * 9000, "b")]


def test_licences_are_found_and_the_contained_ones_suppressed(documents):
    texts = [
        (10, "Licensed under the Apache License, Version 2.0. x MIT\nLicense", "a"),
        (11, "GNU General-Public License. cc by; CC-BY cc  by", "a"),
        (12, "SPDX-License-Identifier: GPL-3.0-only", "a"),
        (13, "anapache license x mit licenses", "a"),
    ]
    rows = {r.doc_id: r for r in licences.licence_report(documents(ODD + texts)).collect()}
    first = rows[10]
    assert (first.n_words, first.n_base, first.first_word, first.last_word) == (11, 2, 3, 9)
    assert (first.base_labels, first.labels, first.score) == ("apache,mit", "apache,apache-2.0,mit", 0.95)
    assert (rows[11].n_base, rows[11].base_labels, rows[11].last_word) == (4, "cc-by,gpl", 8)
    assert (rows[12].n_base, rows[12].labels, rows[12].score) == (0, "gpl-3.0", 1.0)
    assert (rows[13].n_base, rows[13].first_word, rows[13].labels) == (0, None, "")
    assert (rows[1].n_words, rows[2].n_words, rows[5].n_words) == (0, 0, 27000)
    assert licences.licence_report(documents([])).count() == 0


def spellings(pattern):
    """Every text that a rule's pattern matches; an open run of letters is left out or one letter long."""
    at = 0

    def either():
        nonlocal at
        done, begun = [], [""]
        while at < len(pattern) and pattern[at] != ")":
            if pattern[at] == "|":
                done, begun, at = done + begun, [""], at + 1
                continue
            if pattern.startswith("(?:", at):
                at += 3
                some = either()
                at += 1
            elif pattern[at] == "[":
                end = pattern.index("]", at)
                some = [c for c in map(chr, range(128)) if re.fullmatch(pattern[at : end + 1], c)]
                at = end + 1
            else:
                some, at = [pattern[at]], at + 1
            if pattern[at : at + 1] in ("?", "*"):
                some, at = ["", *some], at + 1
            begun = [start + more for start in begun for more in some]
        return done + begun

    return either()


def test_every_rule_has_its_keyword_in_what_it_matches():
    table = licences.rules()
    assert len(table) > 200
    assert all(set(rule) == {"key", "pattern", "form", "label", "priority", "score"} for rule in table)
    for rule in table:
        for text in spellings(rule["pattern"]):
            assert rule["key"] in f" {text} ", (rule, text)
            spaced = text.replace(" ", "-\n")
            assert any(word in spaced and re.search(near, spaced) for word, near in licences.GATES.items()), (rule, text)


def test_licences_are_found_under_each_of_their_names(documents):
    texts = {
        "distributed under MPL 2.0": "mpl-2.0",
        "available under Apache 2.0": "apache-2.0",
        "Released under MIT": "mit",
        "the Expat License": "mit",
        "Simplified BSD": "bsd-2-clause",
        "Modified BSD License": "bsd-3-clause",
        "Internet Systems Consortium license": "isc",
        "GNU Library General Public License version 2": "lgpl-2.0",
        "MIT-No-Attribution": "mit-0",
        "photo: CC BY-SA 4.0": "cc-by,cc-by-sa",
        "photo: CC0": "cc0",
        "a GPLv3 program": "gpl-3.0",
        "a GPL-3.0-only or LGPL 2.1 program": "gpl-3.0,lgpl-2.1",
        "at MIT, BSD sockets": "",
        # Sentences of well-known licence texts, without the licence's name.
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files": "mit",
        "Redistribution and use in source and binary forms, with or without modification, are permitted. Neither the name of X "
        "nor the names of its contributors may be used to endorse or promote products": "bsd,bsd-3-clause",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "under the terms of the GNU General Public License as published by\nthe Free Software Foundation; either version 2 of it": "gpl,gpl-2.0",
    }
    rows = licences.licence_report(documents([(i, text, "a") for i, text in enumerate(texts)])).collect()
    assert {list(texts)[r.doc_id]: r.labels for r in rows} == texts


def test_targets_stop_at_the_cap_and_the_excess_is_shared(spark):
    sizes = spark.createDataFrame([("a", 10, 1.0), ("b", 1000, 2.0), ("c", 20, 3.0), (None, 470, 1.0)], "source string, source_size long, weight double")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert targets["a"] == 30 and targets["c"] == 60
    assert targets["b"] == pytest.approx(2 * targets[None]) and sum(targets.values()) == pytest.approx(1500)


def test_the_mix_comes_near_its_targets_and_repeats_itself(documents):
    draw = random.Random(3)
    rows = [(i, "w " * draw.randint(0, 60), draw.choice(["a", "a", "a", "b", None])) for i in range(100, 900)]
    docs = documents(ODD + rows)
    mixed = mixing.mix(docs).collect()
    assert len(mixed) == len(ODD) + len(rows)
    for source in ("a", "b", None):
        own = [r for r in mixed if r.source == source]
        largest = max(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= largest / 2
        assert all(r.taken <= 3 * r.size for r in own) and own[0].source_size == sum(r.size for r in own)
    again = {r.doc_id: r.copies for r in mixing.mix(docs.repartition(7)).collect()}
    assert again == {r.doc_id: r.copies for r in mixed}
    repeated = mixing.mixed_documents(docs)
    assert repeated.columns == docs.columns
    wanted = Counter()
    for r in mixed:
        wanted[r.doc_id] += r.copies
    assert Counter(r.doc_id for r in repeated.collect()) == +wanted
    assert mixing.mix(documents([])).count() == 0


def test_the_rules_learn_what_marks_bad_texts(documents, spark):
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("etaoinshr") for _ in range(draw.randint(2, 8)))
    good = [(i, " ".join(word() for _ in range(80)), "a") for i in range(300)]
    bad = [(i, " ".join(word() + draw.choice(["***", "$$$"]) for _ in range(80)), "a") for i in range(300, 400)]
    docs = documents(good + bad)
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(0, 400, 2)] + [(1, None)], "doc_id long, quality int")
    model = quality.fit(docs, labels)
    scored = {r.doc_id: r for r in quality.classify(docs, model).collect()}
    assert sum(scored[i].predicted == int(i < 300) for i in range(1, 400, 2)) >= 195
    odd = quality.classify(documents(ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    assert quality.good_documents(docs, model).columns == docs.columns
    empty = quality.fit(docs, labels.limit(0))
    assert empty.rules == () and quality.classify(docs, empty).first().score == 0.5


def test_near_duplicates_equal_brute_force(documents):
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = list(ODD)
    for group in range(12):
        words = [draw.choice(vocabulary) for _ in range(150)]
        for copy in range(6):
            edited = list(words)
            for _ in range(copy):
                edited[draw.randrange(150)] = draw.choice(vocabulary)
            rows.append((100 + group * 10 + copy, " ".join(edited), "a"))
    docs = documents(rows)
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert sorted(found) == sorted({i for i, _, _ in rows})
    prints = {i: int(r.fingerprint, 16) for i, r in found.items()}
    parent = {i: i for i in prints}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    assert {i: r.component_id for i, r in found.items()} == {i: root(i) for i in prints}
    assert found[1].fingerprint == "0" * 16 and found[3].component_id == 1
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in found.values()})
    assert simhash.near_duplicates(documents([])).count() == 0


def test_different_texts_under_one_id_or_none_are_all_kept(documents):
    draw = random.Random(7)
    texts = [" ".join(f"w{draw.randrange(500)}" for _ in range(60)) for _ in range(9)]
    rows = [(None, text, "a") for text in texts[:5]] + [(7, text, "a") for text in texts[5:8]] + [(8, texts[8], "a")]
    copies = [(None, texts[0], "b"), (None, texts[8], "b"), (7, texts[5], "b"), (9, texts[6], "b"), (None, "", "a"), (None, None, "a")]
    kept = simhash.without_near_duplicates(documents(rows + copies)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept if r.text) == sorted((i or 0, text) for i, text, _ in rows)
    assert len(kept) == len(rows) + 1


def test_crowded_buckets_give_the_same_groups(spark):
    base = 0x0123456789ABCDEF
    fps = spark.createDataFrame([(base ^ (1 << a) ^ (1 << b),) for a in range(0, 40, 3) for b in range(1, 40, 5) if a != b], "fp long")
    from tastegraph.operators.graph import component_roots

    compared, whole = (component_roots(simhash.links(fps, 4, crowd)).collect() for crowd in (4096, 2))
    assert sorted(compared) == sorted(whole)


@pytest.mark.parametrize("max_bits", [1, 2, 3, 4, 5])
def test_links_join_exactly_what_is_close(spark, max_bits):
    from tastegraph.operators.graph import component_roots

    draw = random.Random(max_bits)
    flip = lambda fp, n: fp ^ sum(1 << b for b in draw.sample(range(63), n))
    prints = {draw.getrandbits(63) for _ in range(8)}
    for _ in range(50):
        prints.add(flip(draw.choice(sorted(prints)), draw.randint(1, 6)))
    parent = {fp: fp for fp in prints}

    def root(fp):
        return fp if parent[fp] == fp else root(parent[fp])

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= max_bits:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    expected = {(fp, root(fp)) for fp in prints}
    fps = spark.createDataFrame([(fp,) for fp in prints], "fp long")
    for crowd in (4096, 1):
        found = {r.node: r.component for r in component_roots(simhash.links(fps, max_bits, crowd)).collect()}
        assert {(fp, found.get(fp, fp)) for fp in prints} == expected


def test_better_documents_are_taken_first(documents):
    # One source of 400 good and 400 bad documents may take half of all words, the other has none of its own.
    docs = documents([(i, "one two three", "a") for i in range(800)] + [(None, f"w{i} two three", "b") for i in range(800)])
    score = F.when(F.col("doc_id") % 2 == 0, 0.9).when(F.col("doc_id") % 4 == 1, 0.01)
    weights = docs.sparkSession.createDataFrame([("a", 1.0), ("b", 3.0)], "source string, weight double")
    mixed = mixing.mix(docs, weights, quality=score)
    good, bad = (mixed.where(f"source = 'a' and doc_id % 2 = {odd}").agg(F.sum("copies")).first()[0] for odd in (0, 1))
    assert good > 350 and good + bad == 400
    assert mixed.where("source = 'b'").agg(F.sum("copies")).first()[0] == 1200
    whole = mixing.mixed_documents(docs, weights, quality=score)
    assert whole.columns == docs.columns and whole.count() == 1600
