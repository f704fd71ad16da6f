"""The user split job: sample test users and write both sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.operators import split
from tastegraph.sources.stage import StageStore
from tastegraph.sources.text_files import export_holdout


def train_test_split(
    taste: DataFrame,
    store: StageStore,
    export_dir: str,
    fraction: float = 0.001,
    max_users: int = 1000,
    seed: int = 42,
) -> DataFrame:
    """Sample users, write the user list, test set and training set, export the test set.

    Stages are dropped and refilled when they exist.  Returns the tagged
    rows read back from the two written sides.
    """
    users, tagged = split.train_test_split(taste, fraction, max_users, seed)
    store.save(users, "sample_users", "overwrite")
    test = store.save(tagged.where(F.col("side") == "test"), "test_set", "overwrite")
    train = store.save(tagged.where(F.col("side") == "train"), "training_set", "overwrite")
    store.save(export_holdout(test, export_dir, mode="overwrite"), "test_set_left_out", "overwrite")
    return test.unionByName(train)
