"""The corpus pipeline, stage by stage, on a small corpus and on odd rows."""

import os

import pytest

import corpus_pipeline
from tastegraph.llm import jobs, pieces, simhash
from tastegraph.tables import read_table

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def corpus(spark, data_root):
    """The folder and, per stage, what went in and what came out of it."""
    folder = os.path.join(data_root, "sf0.001")
    docs, steps = read_table(spark, folder, "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, folder).cache()
        steps[name] = docs, after
        docs = after
    return folder, steps


def test_stages_before_the_last_keep_the_columns(corpus):
    *earlier, last = corpus[1].values()
    assert all(after.schema.names == before.schema.names for before, after in earlier)
    assert last[1].columns == ["doc_id", "source", "piece_ids"]


def test_rejected_documents_go_and_all_others_stay(spark, corpus):
    folder, steps = corpus
    before, after = steps["quality classifier"]
    good = jobs.quality_scores(spark, folder).where("predicted = 1")
    assert sorted(after.collect()) == sorted(before.join(good, "doc_id", "left_semi").collect())
    assert 0 < after.count() < before.count()


def test_one_document_of_each_group_stays(corpus):
    before, after = corpus[1]["SimHash near-dedup"]
    groups = simhash.near_duplicates(before, shingle_size=4, max_bits=4)
    assert sorted(r.doc_id for r in after.collect()) == sorted(r[0] for r in groups.select("component_id").distinct().collect())


def test_the_mix_repeats_documents_but_changes_none(corpus):
    before, after = corpus[1]["source mixing"]
    assert {tuple(r) for r in after.collect()} <= {tuple(r) for r in before.collect()}
    copies = [r["count"] for r in after.groupBy("doc_id").count().collect()]
    assert copies and max(copies) <= 3


def test_piece_ids_restore_the_texts(corpus):
    before, after = corpus[1]["piece encoding"]
    decoded = pieces.decode(after, pieces.read_vocabulary())
    assert sorted((r.doc_id, r.decoded) for r in decoded.collect()) == sorted((r.doc_id, r.text) for r in before.collect())


def test_run_applies_all_stages(spark, corpus):
    folder, steps = corpus
    ran = corpus_pipeline.run(spark, folder)
    assert sorted(r.doc_id for r in ran.collect()) == sorted(r.doc_id for r in steps["piece encoding"][1].collect())


@pytest.mark.parametrize("rows", [[], [(None, None, None), (None, "", "a"), (7, "one word " * 20_000, "a"), (7, "other words", None), (7, "other words", None)]])
@pytest.mark.parametrize("name", STAGES)
def test_odd_rows_pass_every_stage(spark, data_root, documents, name, rows):
    docs = documents(rows)
    after = STAGES[name](spark, docs, os.path.join(data_root, "sf0.001"))
    assert after.count() <= 3 * len(rows)
    assert name == "piece encoding" or after.columns == docs.columns


def test_near_duplicate_groups_are_never_broadcast(spark):
    """The tables joined there grow with the corpus, and a broadcast passes them through the driver."""
    docs = spark.createDataFrame([(i, f"a text of some words {i % 3} and more") for i in range(9)], "doc_id long, text string")
    groups = simhash.near_duplicates(docs)
    plan = groups._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert groups.select("doc_id").distinct().count() == 9
