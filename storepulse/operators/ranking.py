"""Top-k, per-group top-n and arg-max, all with explicit tie-breaks.

Each ranking orders by a score and then by a key, so results never depend on
arrival or hash order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order``.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: every task keeps
    only its own best ``k`` rows, so the final merge sees ``k`` rows per task.
    """
    return df.orderBy(*order).limit(k)


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """At most ``n`` rows per group, numbered 1..n in ``order``.

    ``row_number() <= n`` is planned with a ``WindowGroupLimit`` that trims each
    group before the sort, so a large group costs n rows per task, not its size.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def one_per_value(df: DataFrame, value: str, key: str) -> DataFrame:
    """One row per distinct ``value``: the smallest ``key`` having it.

    A grouped ``min`` instead of an unpartitioned window, so the work stays
    spread over the cluster.
    """
    return df.groupBy(value).agg(F.min(key).alias(key))


def argmax_per_group(df: DataFrame, group: Sequence[str], item: str, score: str,
                     item_alias: str | None = None) -> DataFrame:
    """Per group, the ``item`` with the highest ``score`` (ties: smallest item).

    Returns the group columns, the winning item and its score.
    """
    best = F.min_by(F.col(item), F.struct(-F.col(score), F.col(item)))
    return df.groupBy(*group).agg(best.alias(item_alias or item), F.max(score).alias(score))
