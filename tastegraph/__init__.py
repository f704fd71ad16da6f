"""tastegraph: item-to-item song recommendation analytics on Apache Spark.

From a log of (user, song, play_count) listening triplets the library counts
co-listened song pairs, builds three top-k recommendation models (shared
listeners, a conditional score and pairwise association rules), splits
users into held-out and training sets, and measures each model against the
held-out half of every test user's history.  Everything is expressed as
DataFrame transformations so that Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"
