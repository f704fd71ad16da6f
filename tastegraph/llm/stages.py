"""Written intermediate tables and column helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastegraph.sources.stage import written

__all__ = ["bound", "lower_ascii", "plain_line", "single_spaced", "written"]

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it was."""
    return F.translate(text, UPPER, UPPER.lower())


def plain_line(text: Column) -> Column:
    """``text`` with A-Z lower-cased and ASCII white space turned into spaces, one for one."""
    return F.translate(text, UPPER + "\t\n\x0b\f\r", UPPER.lower() + " " * 5)


def single_spaced(line: Column) -> Column:
    """``line`` without outer spaces and with inner runs of spaces made one; only lines that need it are rewritten."""
    return F.trim(F.when(F.contains(line, F.lit("  ")), F.regexp_replace(line, " {2,}", " ")).otherwise(line))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it.

    Neither the merging of projections nor the pushing down of a filter can
    then repeat a costly ``value``.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))
