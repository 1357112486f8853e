"""Labelling batches with their period and stacking them by column name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def tag_period(df: DataFrame, label: str, column: str = "quarter") -> DataFrame:
    """Add a constant period label column."""
    return df.withColumn(column, F.lit(label))


def union_batches(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name, keeping duplicates; a column a frame lacks is NULL on
    its rows. When one frame has a column as text and another as a non-text type, the
    column becomes text on every side, so stacking never fails on a type conflict."""
    if not frames:
        raise ValueError("nothing to stack")
    textual: set[str] = set()
    kinds: dict[str, set[bool]] = {}
    for frame in frames:
        for f in frame.schema.fields:
            kinds.setdefault(f.name, set()).add(isinstance(f.dataType, T.StringType))
    textual = {name for name, k in kinds.items() if k == {True, False}}
    aligned = [
        frame.select(*[F.col(f"`{c}`").cast("string").alias(c) if c in textual else F.col(f"`{c}`") for c in frame.columns])
        for frame in frames
    ]
    out = aligned[0]
    for frame in aligned[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out
