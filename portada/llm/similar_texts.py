"""Texts that share most of their word shingles: a Jaccard join with Bayesian pruning.

1. Texts with equal shingle sets become one entry with a number of copies.
2. Entries whose MinHash values agree in a band form a list (a pair at the threshold shares no list
   with probability 5e-5).  A list that lies within another one is left out.
3. Within a list, blocks of entries meet pairwise.  Their MinHash values are compared a few at a
   time; a pair is dropped once the posterior probability that its similarity reaches the threshold
   is below a tolerance.  The pairs that remain are verified on their shingle sets, and count in the
   first list that they share.

Pairs never leave the task that compares them: it returns each entry's number of links and one link
towards its local component.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portada.llm.graph import in_cells, local_roots
from portada.llm.hashing import mix, shingle_sets, text_slices
from portada.operators.components import components
from portada.session import checkpoint_root

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TOLERANCE = 1e-6
BANDS, BAND_ROWS = 25, 5
BLOCK = 256

_SEEDS = mix(np.arange(1, 2 * BANDS * BAND_ROWS + 1, dtype=np.uint64))
_ADD = (_SEEDS[::2] >> np.uint64(32)).astype(np.uint32)
_TIMES = (_SEEDS[1::2] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The MinHash signature of a set of 64-bit shingle hashes."""
    least = np.full(len(_ADD), 2**32 - 1, np.uint32)
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(low), 512):
        values = low[i:i + 512, None] ^ _ADD
        values *= _TIMES
        values ^= values >> np.uint32(15)
        values *= np.uint32(0x2C1B3C6D)
        np.minimum(least, values.min(0), out=least)
    return least


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, bounds in text_slices(batch.column("text")):
            keys, bands = [], []
            for shingles in shingle_sets(data, bounds, SHINGLE_WORDS):
                if not len(shingles):
                    keys.append(None)
                    bands.append(None)
                    continue
                keys.append(int(mix(shingles.sum(keepdims=True)).astype(np.int64)[0]))
                parts = min_hashes(shingles).reshape(BANDS, BAND_ROWS).astype(np.uint64)
                key = np.arange(BANDS, dtype=np.uint64)
                for k in range(BAND_ROWS):
                    key = mix(key * np.uint64(31) + parts[:, k])
                bands.append(key.astype(np.int64))
            n = len(keys)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").slice(row, n), batch.column("id").slice(row, n),
                 pa.array(keys, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                ["row", "id", "key", "bands"])


def fewest_matches(seen: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """The fewest equal values among ``seen`` MinHash values with which a pair stays.

    With a uniform prior, the similarity after ``m`` of ``n`` matches follows a beta distribution,
    whose upper tail is the chance of at most ``m`` successes in ``n + 1`` trials.
    """
    n, tail = seen + 1, 0.0
    for m in range(seen + 1):
        tail += comb(n, m) * threshold**m * (1 - threshold)**(n - m)
        if tail >= tolerance:
            return m
    return seen


_STEPS = [(n, fewest_matches(n)) for n in range(BAND_ROWS * 3, BANDS * BAND_ROWS + 1, 22)]


def _similar(one: int, others: np.ndarray, signatures: np.ndarray, sets: list[np.ndarray],
             sizes: np.ndarray) -> np.ndarray:
    """Those of ``others`` whose shingle sets are similar enough to the set of ``one``."""
    low, high = THRESHOLD * sizes[one], sizes[one] / THRESHOLD
    others = others[(sizes[others] >= low) & (sizes[others] <= high)]
    same, done = np.zeros(len(others), np.int32), 0
    for upto, fewest in _STEPS:
        same += (signatures[others, done:upto] == signatures[one, done:upto]).sum(1, np.int32)
        stay = same >= fewest
        others, same, done = others[stay], same[stay], upto
    if not len(others):
        return others
    all_shingles = np.concatenate([sets[k] for k in others])
    own = sets[one]
    places = np.minimum(np.searchsorted(own, all_shingles), len(own) - 1)
    ends = np.cumsum(sizes[others])
    shared = np.add.reduceat(own[places] == all_shingles, ends - sizes[others], dtype=np.int64)
    return others[shared >= THRESHOLD * (sizes[one] + sizes[others] - shared) - 1e-9]


def _compare(cell: pa.Table) -> pa.Table:
    """Links among the entries of one cell: per entry their number and its local root."""
    rows = cell.column("row").to_numpy()
    copies = cell.column("copies").to_numpy()
    block = cell.column("block").to_numpy()
    sets = [s for _, data, bounds in text_slices(cell.column("text").combine_chunks())
            for s in shingle_sets(data, bounds, SHINGLE_WORDS)]
    signatures = np.array([min_hashes(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    links, a, b = np.zeros(len(rows), np.int64), [], []
    # For each entry which lists before this one it is in too.
    lists = cell.column("lists").combine_chunks()
    numbers = lists.flatten().to_numpy()
    earlier = numbers < cell.column("list")[0].as_py()
    numbers, places = np.unique(numbers[earlier], return_inverse=True)
    before = np.zeros((len(rows), len(numbers)), np.float32)
    before[np.repeat(np.arange(len(rows)), np.diff(lists.offsets))[earlier], places] = 1
    within = cell.column("i")[0] == cell.column("j")[0]
    for one in range(len(rows)):
        if within:
            others = np.arange(one + 1, len(rows))
        elif block[one] == block.min():
            others = np.flatnonzero(block != block[one])
        else:
            continue
        found = _similar(one, others, signatures, sets, sizes)
        found = found[before[found] @ before[one] == 0]
        links[one] += copies[found].sum()
        links[found] += copies[one]
        a.append(np.full(len(found), one))
        b.append(found)
    roots = local_roots(len(rows), np.concatenate(a), np.concatenate(b))
    linked = links > 0
    return pa.table({"row": rows[linked], "links": links[linked], "root": rows[roots[linked]]})


def shared_lists(posted: DataFrame) -> DataFrame:
    """The memberships (``row``, ``list``) of lists that hold more than one row and lie within no
    other list.

    A list is taken to lie within another if that is the largest list of each of its rows.  Each two
    rows that share a list share one that stays.
    """
    sizes = posted.groupBy("list").agg(F.count("*").alias("n")).where("n > 1")
    posted = posted.join(sizes, "list").checkpoint()
    largest = posted.groupBy("row").agg(F.max(F.struct("n", "list")).alias("top"))
    posted = posted.join(largest.select("row", "top.list").withColumnRenamed("list", "top"), "row")
    outer = (posted.groupBy("list").agg(F.min("top").alias("least"), F.max("top").alias("most"))
             .where("least <> most OR least = list").select("list"))
    return posted.select("row", "list").join(outer, "list")


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Link texts whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

    Returns one row per input row: ``id``, ``class_id`` (the smallest id that links reach, its own
    included), ``n_links`` (other rows linked directly) and ``kept``, true for one row of each
    class, that with the smallest id.  A text of fewer than five words is one shingle; rows without
    a word link with nothing, so do all rows with null texts.  Rows may repeat and ids may be null;
    a class without any id has a null ``class_id``.  ``docs`` must be readable again in the same
    order, as stored tables are.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(_entries, f"row long, id {id_type}, key long, bands array<long>") \
        .checkpoint()
    first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "row"))
    entries = found.where("key IS NOT NULL").groupBy("key").agg(
        F.min("row").alias("row"), F.count("*").alias("copies"), first.alias("first"),
        F.any_value("bands").alias("bands")).checkpoint()

    members = in_cells(shared_lists(entries.select("row", F.explode("bands").alias("list"))),
                       "list", "row", BLOCK)
    wanted = members.groupBy("row").agg(F.array_sort(F.collect_set("list")).alias("lists"),
                                        F.collect_list(F.struct("list", "i", "j", "block")).alias("cells"))
    links = (rows.select("row", "text").join(wanted.join(entries.select("row", "copies"), "row"), "row")
             .select("row", "copies", "lists", "text", F.inline("cells"))
             .groupBy("list", "i", "j").applyInArrow(_compare, "row long, links long, root long")
             .checkpoint())

    roots = components(links.select(F.col("row").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("row").agg(F.sum("links").alias("links"))
    entries = (entries.join(counts, "row", "left")
               .join(roots.withColumnRenamed("node", "row"), "row", "left")
               .select("key", "first", F.coalesce("root", "row").alias("root"),
                       (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    firsts = entries.groupBy("root").agg(F.min("first").alias("first"))
    classes = entries.drop("first").join(firsts, "root").drop("root")
    return (found.select("row", "id", "key").join(classes, "key", "left")
            .select("id", F.when(F.col("key").isNull(), F.col("id"))
                    .otherwise(F.col("first.id")).alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    (F.col("key").isNull() | (F.col("first.row") == F.col("row"))).alias("kept"),
                    "row"))
