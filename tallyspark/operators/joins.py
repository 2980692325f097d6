"""Join helpers that keep plans safe at scale.

* ``left_join_null_safe_keys`` keeps NULL-keyed left rows out of the shuffle:
  they can never match, and when many rows share a NULL key they would all
  land in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def left_join_null_safe_keys(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
) -> DataFrame:
    """Left outer equi-join in which left rows with a NULL key skip the shuffle.

    Equal to ``left.join(right, on, "left")``: a NULL key never matches, so
    those rows come back once with NULL right-side columns.
    """
    keys = [on] if isinstance(on, str) else list(on)
    has_null: Column = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    matched = left.where(~has_null).join(right, keys, "left")
    right_only = [c for c in right.columns if c not in keys]
    unmatched = left.where(has_null).select(
        *left.columns,
        *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in right_only],
    )
    return matched.unionByName(unmatched)
