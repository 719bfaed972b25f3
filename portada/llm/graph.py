"""Comparing all members of large groups in blocks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_cells(members: DataFrame, group: str, row: str, size: int) -> DataFrame:
    """Deal groups into cells so that each two members of a group meet in one cell.

    A group is cut by hash into blocks of about ``size`` members; cell (``i``, ``j``) holds blocks
    ``i`` and ``j``.  Adds ``i``, ``j`` and ``block``, the member's own block.  Groups of one
    member are left out.
    """
    counts = members.groupBy(group).agg(F.ceil(F.count("*") / size).cast("int").alias("_blocks"),
                                        F.count("*").alias("_n")).where("_n > 1").drop("_n")
    return (members.join(counts, group)
            .withColumn("block", F.pmod(F.xxhash64(row), "_blocks").cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumns({"i": F.least("block", "_other"), "j": F.greatest("block", "_other")})
            .drop("_blocks", "_other"))


def local_roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest of ``count`` local nodes that each reaches over the links ``a``-``b``."""
    roots = np.arange(count)
    while len(a):
        low = np.minimum(roots[a], roots[b])
        new = roots.copy()
        np.minimum.at(new, roots[a], low)
        np.minimum.at(new, roots[b], low)
        new = new[new]
        if (new == roots).all():
            break
        roots = new
    return roots
