"""Newest version of each key, as an aggregation rather than a window.

A window partitioned by the key sends every row of a key to one task, so a hot
key (for example all offers without an id) would land on a single executor.
Taking the maximum of a struct whose leading fields are the ordering columns is
an ordinary aggregate: each map task reduces its rows per key before the
shuffle, so a key holding a third of all rows still moves one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest `order` tuple (all columns kept).

    NULL keys form one group. Rows equal in every ordering column should be
    identical lines; otherwise the one with the greater remaining columns wins,
    which keeps the result deterministic.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c) for c in rest])
    newest = df.groupBy(*keys).agg(F.max(packed).alias("_r"))
    return newest.select(
        *keys,
        *[F.col(f"_r._o{i}").alias(c) for i, c in enumerate(order)],
        *[F.col(f"_r.{c}").alias(c) for c in rest],
    ).select(*df.columns)
