"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on `keys` where NULL matches NULL, as when NULL ids form one group.

    The right side's keys are renamed first, so frames derived from each other
    join without ambiguous references. The result keeps the left side's keys.
    """
    keys = list(keys)
    renamed = right.select(*[F.col(k).alias(f"_rk{i}") for i, k in enumerate(keys)],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for i, k in enumerate(keys):
        c = F.col(k).eqNullSafe(F.col(f"_rk{i}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_rk{i}" for i in range(len(keys))])
