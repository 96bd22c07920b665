"""Keep one row per key with a total, deterministic tie-break."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_greatest(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], near: str | None = None) -> DataFrame:
    """One row per ``keys`` (NULLs match NULLs): the row greatest in ``order``.

    Each ordering column sorts descending with NULLs last, so a value beats a
    NULL. The result does not depend on row order or partitioning as long as
    ``order`` plus ``keys`` distinguishes differing rows; identical rows are
    interchangeable.

    Planned as one hash shuffle on the key followed by a sort. The rows are dealt
    by key first, so that Spark doesn't also sort each input split to drop copies
    early: a split can be a whole row group of a large file.

    With ``near``, one of the keys, rows are dealt by ranges of that key instead, so those close
    in it stay together and a write by day needs no second shuffle. This reads ``df`` twice.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    w = Window.partitionBy(*keys).orderBy(*[c.desc_nulls_last() for c in cols])
    rank = "__keep_rank"
    dealt = df.repartitionByRange(near, *[k for k in keys if k != near]) if near else df.repartition(*keys)
    return dealt.withColumn(rank, F.row_number().over(w)).where(F.col(rank) == 1).drop(rank)


def remaining_columns(all_columns: Sequence[str], exclude: Sequence[str]) -> list[str]:
    """Columns of ``all_columns`` not in ``exclude``, in their original order."""
    skip = set(exclude)
    return [c for c in all_columns if c not in skip]
