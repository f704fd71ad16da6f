"""Counts of words, symbols and repetition against a plain version, and the verdict on clear cases."""

import random
import re
from collections import Counter

import numpy as np

from tastegraph.llm import compression

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = SPACED.findall(text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    inside = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(8)}
    lines = [line for line in (text or "").split("\n") if SPACED.search(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


def made_up_texts():
    pick = random.Random(7)
    texts = [None, "", " \n\n ", "eins zwei\x1cdrei \x0b vier", "a b c d e f g h", "a b c d e f g h " * 2, "x " * 40]
    for size in (5, 30, 300, 3000):
        texts += ["".join(pick.choice(["ab", "ü", "$", "*#", " ", " ", "\n", "\t"]) for _ in range(size)) for _ in range(6)]
        texts += [" ".join(pick.choice("ab") for _ in range(size))]
    return texts + texts[-3:]


def test_counts_equal_a_plain_version(documents):
    texts = made_up_texts()
    docs = documents([(i, text, "s") for i, text in enumerate(texts)] + [(None, "no id", "s"), (0, "same id", None)])
    rows = compression.report(docs.withColumnRenamed("size", "n_words")).collect()
    assert len(rows) == len(texts) + 2
    found = {r.doc_id: r for r in rows if r.doc_id}
    for i, text in enumerate(texts[1:], 1):
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(text), i
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.kept and r.base_failed)
    assert compression.report(docs.limit(0)).count() == 0


def test_slices_do_not_change_counts(documents, monkeypatch):
    docs = documents([(i, text, "s") for i, text in enumerate(made_up_texts())])
    whole = {tuple(r) for r in compression.report(docs).collect()}
    monkeypatch.setattr(compression, "SLICE_BYTES", 64)
    assert {tuple(r) for r in compression.report(docs).collect()} == whole


def test_windows_of_other_widths():
    words = np.array([1, 2, 1, 2, 9, 1, 2])
    assert compression.repeated_words(words, np.zeros(7, int), 1, 2).tolist() == [6]
    assert compression.repeated_words(words, np.array([0, 0, 1, 1, 1, 2, 2]), 4, 2).tolist() == [0, 0, 0, 0]
    assert compression.repeated_words(np.zeros(0, int), np.zeros(0, int), 2).tolist() == [0, 0]


def prose(n, seed):
    """Made up for the test: words of varied frequency without any meaning."""
    pick = random.Random(seed)
    stems = ["".join(pick.choice("etaoinshrdlu") for _ in range(pick.randint(2, 9))) for _ in range(900)]
    return " ".join(stems[min(int(pick.paretovariate(0.6)), 899)] for _ in range(n))


def test_repetitive_and_random_texts_are_rejected(documents):
    pick = random.Random(3)
    coded = lambda n: "".join(pick.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/") for _ in range(n))
    lines = [f"{i} visitors came and all of them left again\n" for i in range(400)]  # no window recurs, but little is said
    texts = {
        1: prose(60, 1), 2: prose(700, 2), 3: prose(12000, 3),
        4: "".join(lines),
        5: " ".join(coded(60) for _ in range(300)),
        6: prose(2000, 4) + " ".join(coded(50) for _ in range(400)),
        7: "word " * 500,
    }
    docs = documents([(i, text, "s") for i, text in texts.items()])
    kept = {r.doc_id for r in compression.report(docs).where("kept").collect()}
    assert kept == {1, 2, 3}
    same = compression.kept_documents(docs)
    assert same.columns == docs.columns and {r.doc_id for r in same.collect()} == kept
