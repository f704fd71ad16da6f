"""Structured Streaming jobs over the play-event stream.

Events land as Parquet files in a folder; each job reads the folder as a
file stream, keeps its progress and operator state in a checkpoint folder,
and writes to a sink that a restart can never double-count:

* Spark's file sink (exactly-once through its metadata log) for append
  outputs, and
* a batch log (:mod:`tastegraph.streaming.sinks`) for running results: each
  micro-batch replaces only its own folder, so a replayed batch rewrites
  the same rows.

``run_available`` drives a query over everything that has landed and stops,
so the same job serves scheduled catch-up runs and restarts.
"""
