"""Removing exact duplicate rows without an extra shuffle before a join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def distinct_copies(df: DataFrame, identity: Sequence[str],
                    cluster_by: Sequence[str] | None = None) -> DataFrame:
    """Keep one row of each group of copies.

    ``identity`` are columns on which equal rows are known to be full copies
    (for instance a line id), so de-duplicating on them equals ``distinct()``
    while hashing far fewer bytes. When ``cluster_by`` is given the rows are
    first hash-partitioned on it: the de-duplication is then satisfied by that
    partitioning and a following join or aggregation on ``cluster_by`` reuses
    it, so the table is shuffled once instead of twice.
    """
    keys = list(identity)
    if cluster_by:
        columns = list(dict.fromkeys([*cluster_by, *keys]))
        return df.repartition(*cluster_by).dropDuplicates(columns)
    return df.dropDuplicates(keys)
