"""Evaluate costly per-row expressions exactly once.

Spark's optimizer pushes a filter below the projection that computes its
inputs and substitutes the projected expressions into the condition, so a
parse (JSON decoding, splitting, regular expressions) that a later filter
tests is evaluated again inside the filter, once per reference.  Wrapping the
projected columns in a one-element ``inline`` generator keeps them as real
columns: filters on them cannot move below the generator, and each expression
runs once per row.  The generator adds no shuffle and keeps the stage in one
code-generated pipeline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, *cols: Column) -> DataFrame:
    """``df.select(*cols)``, with every column computed once per row."""
    return df.select(F.inline(F.array(F.struct(*cols))))
