"""Jobs run with other values than the usual ones, from Python and from the command line."""

import pytest
from pyspark.sql import functions as F

from tastegraph import __main__ as command_line
from tastegraph import jobs


@pytest.fixture(scope="module")
def log(spark, tmp_path_factory):
    """A made-up log: 30 listeners of up to 12 songs, two of them held out."""
    folder = tmp_path_factory.mktemp("log")
    rows = [(f"u{u}", f"S{(u * k + k) % 12:02d}", 1 + k) for u in range(30) for k in range(1, 9)]
    spark.createDataFrame(rows, "user_id string, song_id string, play_count int").write.parquet(f"{folder}/taste.parquet")
    spark.createDataFrame([("u3",), ("u7",)], "user_id string").write.parquet(f"{folder}/test_panel.parquet")
    return str(folder)


def test_longer_lists_begin_with_the_shorter_ones(spark, log):
    for job in (jobs.cf_top10, jobs.nb_top10, jobs.ar_top10_mined, jobs.popularity_top10):
        short, usual = job(spark, log, k=3), job(spark, log)
        assert sorted(short.collect()) == sorted(usual.where("rank <= 3").collect())


def test_a_higher_factor_keeps_the_pairs_above_it(spark, log):
    usual, strict = jobs.nb_scores(spark, log).count(), jobs.nb_scores(spark, log, factor=0.5)
    limits = jobs.driver_thresholds(spark, log, factor=0.5).withColumnRenamed("item_id", "driver_id")
    above = strict.join(limits, "driver_id").where(F.col("co_count") > F.col("threshold"))
    assert 0 < strict.count() == above.count() < usual


def test_rules_respect_the_given_minimums(spark, log):
    rules = jobs.association_rules(spark, log, min_support=0.2, min_confidence=0.5)
    kept = jobs.association_rules(spark, log).where("support >= 0.2 and confidence >= 0.5")
    assert sorted(rules.collect()) == sorted(kept.collect()) and rules.count() > 0


def test_evaluations_use_the_given_model(spark, log):
    usual, short = jobs.evaluate_nb(spark, log), jobs.evaluate_nb(spark, log, k=2)
    assert sorted(short.collect()) == sorted(usual.where("rank <= 2").collect())
    assert jobs.evaluate_ar(spark, log, min_confidence=1.1).count() == 0


def test_command_line_sets_values(spark, log, scratch):
    assert command_line.main(["nb_top10", log, f"{scratch}/out", "--set", "k=2", "--set", "factor=0.3"]) == 0
    assert sorted(spark.read.parquet(f"{scratch}/out").collect()) == sorted(jobs.nb_top10(spark, log, k=2, factor=0.3).collect())


@pytest.mark.parametrize("setting", ["length=3", "k=many", "k"])
def test_command_line_refuses_unknown_values(log, scratch, setting, capsys):
    with pytest.raises(SystemExit):
        command_line.main(["cf_top10", log, f"{scratch}/out", "--set", setting])
    assert "k" in capsys.readouterr().err


def test_listing_names_the_values(capsys):
    command_line.main(["--list"])
    assert "--set k=10 factor=0.1" in capsys.readouterr().out
