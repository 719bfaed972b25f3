"""Near-equal vectors through a pivot-permutation index.

Each vector is described by its nearest reference points (pivots), nearest first, as seen from the
middle of all vectors, which may all lie in one direction.  Vectors at a
small angle see the same pivots first, so an inverted list per pivot retrieves candidates; those
that share enough pivots are verified by their cosine.  Equal vectors are one entry with a number of
copies, and a pair is handled only in the list of the first pivot it shares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portada.llm.graph import in_cells, local_roots
from portada.operators.components import components
from portada.session import checkpoint_root

COSINE = 0.98
NEAREST = 14
SHARED = 4
BLOCK = 1024
#: Pivots grow with the square root of the entries, so lists do too; they are sent to every task.
MOST_PIVOTS = 16_384
#: The largest cosine of two pivots.  Among pivots that lie closer together, the nearest ones are
#: decided by the small differences of near-equal vectors, which then would share too few.
APART = 0.5


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """A column of equally long vectors as rows of length one, in double precision."""
    values = np.asarray(vectors.values.slice(vectors.offsets[0].as_py()), np.float64)
    rows = values[:vectors.offsets[-1].as_py() - vectors.offsets[0].as_py()]
    rows = rows.reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def directions(vectors: np.ndarray, middle: np.ndarray) -> np.ndarray:
    """Where vectors lie as seen from ``middle``, as rows of length one; zeros for the middle."""
    rows = vectors - middle
    sizes = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, sizes, out=np.zeros_like(rows), where=sizes > 1e-9)


def spread(vectors: np.ndarray) -> np.ndarray:
    """The vectors without those that lie close to an earlier one that stays."""
    free = np.ones(len(vectors), bool)
    for i in range(len(vectors)):
        if free[i]:
            free[i + 1:] &= vectors[i + 1:] @ vectors[i] <= APART
    return vectors[free]


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each vector the numbers of its nearest pivots, nearest first."""
    near = vectors @ pivots.T
    count = min(NEAREST, len(pivots))
    top = np.argpartition(-near, count - 1, axis=1)[:, :count]
    order = np.argsort(-np.take_along_axis(near, top, 1), axis=1, kind="stable")
    return np.take_along_axis(top, order, 1)


def _links(cell: pa.Table) -> pa.Table:
    """Linked entries of one cell of a pivot's list: their links and local roots."""
    rows, copies = cell.column("row").to_numpy(), cell.column("copies").to_numpy()
    block, pivot = cell.column("block").to_numpy(), cell.column("pivot")[0].as_py()
    vectors = unit_rows(cell.column("vector").combine_chunks())
    near = np.array(cell.column("pivots").to_pylist())
    numbers, places = np.unique(near, return_inverse=True)
    seen = np.zeros((len(rows), len(numbers)), np.float32)
    seen[np.arange(len(rows))[:, None], places.reshape(near.shape)] = 1
    before = seen[:, numbers < pivot]
    enough = min(SHARED, near.shape[1])
    left = np.arange(len(rows))
    right = left
    if cell.column("i")[0] != cell.column("j")[0]:
        left, right = np.flatnonzero(block == block.min()), np.flatnonzero(block != block.min())
    a, b = [], []
    for start in range(0, len(left), 256):
        own = left[start:start + 256]
        hit = (seen[own] @ seen[right].T >= enough) & (before[own] @ before[right].T == 0)
        hit &= vectors[own] @ vectors[right].T >= COSINE
        x, y = np.nonzero(hit)
        x, y = own[x], right[y]
        later = x < y if right is left else np.ones(len(x), bool)
        a.append(x[later])
        b.append(y[later])
    a, b = np.concatenate(a), np.concatenate(b)
    links = (np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows)))
    roots = local_roots(len(rows), a, b)
    linked = links > 0
    return pa.table({"row": rows[linked], "links": links[linked].astype(np.int64),
                     "root": rows[roots[linked]]})


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label") -> DataFrame:
    """Link vectors of one label whose cosine is 0.98 or more.

    Returns per input row ``id``, ``n_links`` (other rows linked directly), ``component_id`` (the
    smallest id that links reach, its own included) and ``kept`` (it is that row).  Rows with a null
    label, or whose vector is null, empty, zero or holds null or non-finite components, link with
    nothing; vectors of different lengths never link.  The index keeps every vector.
    """
    checkpoint_root(vectors.sparkSession)
    vector = F.col("vector")
    usable = (F.col("label").isNotNull() & vector.isNotNull()
              & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
              & F.exists(vector, lambda x: x != 0))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    entries = rows.where("usable").groupBy("label", "vector").agg(
        F.count("*").alias("copies"), F.min("id").alias("first"))
    entries = entries.select(F.monotonically_increasing_id().alias("row"), "*").checkpoint()

    sizes = entries.groupBy(F.size("vector").alias("size")).count().collect()
    pivots = {}
    for size, count in sizes:
        wanted = min(MOST_PIVOTS, 64 + int(count**0.5))
        chosen = (entries.where(F.size("vector") == size).orderBy(F.xxhash64("vector"), "row")
                  .select("vector").limit(wanted).toArrow().column("vector"))
        chosen = unit_rows(chosen.combine_chunks())
        middle = chosen.mean(0) if len(chosen) > 1 else np.zeros(size)
        pivots[size] = middle, spread(directions(chosen, middle))
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size_of = np.diff(batch.column("vector").offsets.to_numpy())
            for size in np.unique(size_of):
                part = batch.filter(pa.array(size_of == size))
                middle, own = shared.value[int(size)]
                near = nearest_pivots(directions(unit_rows(part.column("vector")), middle), own)
                yield part.append_column("pivots", pa.array(near.tolist(), pa.list_(pa.int64())))

    schema = entries.drop("first").withColumn("pivots", F.array(F.lit(0).cast("long"))).schema
    indexed = entries.drop("first").mapInArrow(lists, schema)
    # Two sorted lists of n numbers that share s of them share one of their first n - s + 1.
    lists_of = F.slice(F.array_sort("pivots"), 1, F.greatest(F.size("pivots") - SHARED + 1,
                                                           F.lit(1)))
    posted = indexed.withColumn("pivot", F.explode(lists_of)).withColumn(
        "list", F.struct("label", F.size("vector").alias("size"), "pivot"))
    links = (in_cells(posted, "list", "row", BLOCK).groupBy("list", "i", "j")
             .applyInArrow(_links, "row long, links long, root long").checkpoint())

    roots = components(links.select(F.col("row").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("row").agg(F.sum("links").alias("links"))
    entries = (entries.join(counts, "row", "left")
               .join(roots.withColumnRenamed("node", "row"), "row", "left")
               .withColumn("root", F.coalesce("root", "row"))
               .withColumn("n_links", F.col("copies") - 1 + F.coalesce("links", F.lit(0))))
    firsts = entries.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = entries.join(firsts, "root").select("label", "vector", "n_links", "component_id",
                                                  F.lit(True).alias("usable"))
    found = rows.join(classes, ["usable", "label", "vector"], "left")
    component = F.when(F.col("usable"), F.col("component_id")).otherwise(F.col("id"))
    return found.select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                        component.alias("component_id"),
                        F.coalesce(component == F.col("id"), F.lit(False)).alias("kept"))
