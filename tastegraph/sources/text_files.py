"""Comma-separated exports and imports: held-out rows, rules and evaluation rows.

Exports are headerless and unquoted, the form the downstream readers expect:
a value holding the delimiter, a quote or a line break could not be read
back, so such rows are set aside and reported instead of being written.
Leading and trailing blanks are written as they are (Spark trims them on
write unless told not to).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegraph.schemas import RULES, TASTE

_CSV_WRITE = {
    "header": "false",
    "sep": ",",
    "quote": "",
    "escape": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
}
_CSV_READ = {
    "header": "false",
    "sep": ",",
    "quote": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def _unsafe(col: str, extra: str = "") -> Column:
    return F.col(col).isNull() | F.col(col).rlike("[,\"\\r\\n" + extra + "]") | (F.col(col) == "")


def split_exportable(df: DataFrame, id_cols: list[str], extra: str = "") -> tuple[DataFrame, DataFrame]:
    """(rows that survive a comma-separated round trip, rows left out)."""
    bad = None
    for c in id_cols:
        bad = _unsafe(c, extra) if bad is None else (bad | _unsafe(c, extra))
    return df.where(~bad), df.where(bad)


def write_csv(df: DataFrame, path: str, mode: str = "error", single_file: bool = False) -> None:
    """Headerless, unquoted comma-separated parts under ``path``.

    ``single_file`` writes one part: one task writes all rows, after the steps
    before it ran in parallel, so it is meant for spreadsheet-sized results only.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode(mode).options(**_CSV_WRITE).csv(path)


def read_holdout_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the comma-separated test set (user, song, play count) with its fixed schema."""
    return spark.read.schema(TASTE).options(**_CSV_READ).csv(path)


def export_holdout(rows: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Write held-out triplets as CSV; return the rows left out (NULL or unsafe ids)."""
    good, left_out = split_exportable(rows.select("user_id", "song_id", "play_count"), ["user_id", "song_id"], "\\t")
    write_csv(good, path, mode)
    return left_out


def read_rules_csv(spark: SparkSession, path: str, narrow: bool = False) -> DataFrame:
    """Read exported rules: two ids and three measures (see :func:`scan_rules`)."""
    return scan_rules(spark.read.schema(RULES).options(**_CSV_READ).csv(path), narrow)


def scan_rules(rules: DataFrame, narrow: bool = False) -> DataFrame:
    """Rules as a typed table, every row kept; ``narrow`` rounds the measures to 32-bit floats."""
    measure = "float" if narrow else "double"
    return rules.select(
        F.col("prerule").cast("string").alias("prerule"),
        F.col("postrule").cast("string").alias("postrule"),
        *[F.col(m).cast(measure).alias(m) for m in ("support", "confidence", "lift")],
    )


def export_rules(rules: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Write rules as CSV whose measures read back to the same doubles.

    Doubles are written in Java's shortest round-trip form; NULL is an empty
    field.  Returns the rules left out because an id holds a comma, a quote
    or a line break.
    """
    good, left_out = split_exportable(rules.select(*RULES.fieldNames()), ["prerule", "postrule"])
    write_csv(good, path, mode)
    return left_out


def export_evaluation(rows: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False) -> DataFrame:
    """Write flagged recommendations as CSV; return the rows left out because one of their ids is unsafe."""
    ids = [c for c in ("user_id", "item_id", "also_id", "song_id") if c in rows.columns]
    good, left_out = split_exportable(rows, ids)
    write_csv(good, path, mode, single_file)
    return left_out


def read_evaluation_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read exported evaluation rows back with the schema they were written with."""
    return spark.read.schema(schema).options(**_CSV_READ).csv(path)


# SQL statements of what the round trips give back, over ``rule_imports``, ``taste`` and ``test_panel``.
EXPORT_RULES_CSV_SQL = """
SELECT prerule, postrule, support, confidence, lift FROM rule_imports
WHERE NOT regexp_matches(prerule, '[,"\\r\\n]') AND NOT regexp_matches(postrule, '[,"\\r\\n]')
  AND prerule <> '' AND postrule <> ''
"""
EXPORT_HOLDOUT_CSV_SQL = """
SELECT user_id, song_id, play_count FROM taste
WHERE user_id IN (SELECT user_id FROM test_panel) AND song_id IS NOT NULL AND song_id <> ''
  AND NOT regexp_matches(user_id, '[,"\\r\\n\\t]') AND NOT regexp_matches(song_id, '[,"\\r\\n\\t]')
"""
SCAN_RULES_IMPORT_SQL = "SELECT prerule, postrule, support, confidence, lift FROM rule_imports"
