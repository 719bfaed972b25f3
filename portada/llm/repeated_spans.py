"""Removing long byte strings that occur more than once in a corpus, with a sparse suffix array.

Sorting every suffix of a large corpus is out of reach, and most suffixes repeat nothing.  So:

1. In each stretch of a text the eight bytes with the smallest hash are its anchor.  Equal strings
   have their anchor at the same place, so the hash of the text just after the anchor (the core) is
   the same too.  Stretches whose core occurs once are done.
2. Stretches that are equal as a whole, with all strings that start in them, repeat as a whole.
3. The rest, stretches that share a core but differ further out, meet by core.  One text of each
   kind is cut out, and the suffixes that start in them are sorted to find the strings that repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portada.llm.graph import in_cells
from portada.llm.hashing import SpanHashes, mix, text_slices
from portada.llm.suffixes import repeated
from portada.session import fresh_work_dir

LENGTH = 400
GRAM = 8
PIECE = 1 << 20
BLOCK = 4096
TASK_BYTES = 8 << 20


def stretches(data: np.ndarray, ends: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of starts of strings of ``length`` bytes with a common anchor.

    ``ends`` gives for each byte where its text ends.  Each run has its first start ``first``, the
    number of starts ``n``, and hashes of its ``core`` and of all bytes that its strings cover.
    """
    stretch = length // 2
    starts = np.flatnonzero(np.arange(len(data)) + length <= ends)
    if not len(starts):
        return {k: np.zeros(0, np.int64) for k in ("first", "n", "core", "whole")}
    grams = np.ndarray(len(data) - GRAM + 1, "<u8", data.tobytes(), strides=(1,))
    keys = (mix(grams) & ~np.uint64(2**24 - 1)) | np.arange(len(grams), dtype=np.uint64)
    # The least of every stretch neighbours, from running minima of blocks of that size.
    blocks = np.full((-(-len(keys) // stretch) + 1) * stretch, 2**64 - 1, np.uint64)
    blocks[:len(keys)] = keys
    blocks = blocks.reshape(-1, stretch)
    after = np.minimum.accumulate(blocks, 1).ravel()
    before = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    anchors = np.minimum(before[starts], after[starts + stretch - 1])
    anchors = (anchors & np.uint64(2**24 - 1)).astype(np.int64)

    new = np.r_[True, (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)]
    at = np.flatnonzero(new)
    first, anchor, n = starts[at], anchors[at], np.diff(np.r_[at, len(starts)])
    hashes = SpanHashes(data)
    shape = ((anchor - first) * length + n).astype(np.uint64)
    return {"first": first, "n": n,
            "core": hashes.of(anchor, anchor + length - stretch + 1).astype(np.int64),
            "whole": mix(hashes.of(first, first + n - 1 + length) + shape).astype(np.int64)}


def _stretches(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.column("row").to_numpy()
        for row, data, bounds in text_slices(batch.column("text"), PIECE):
            # A text of any length is read in pieces that overlap by one string.
            for piece in range(0, max(len(data), 1), PIECE):
                part = data[piece:piece + PIECE + length - 1]
                inside = np.clip(bounds - piece, 0, len(part))
                found = stretches(part, np.repeat(inside[1:], np.diff(inside)), length)
                text = np.searchsorted(bounds, found["first"] + piece, "right") - 1
                found["first"] = found["first"] + piece - bounds[text]
                yield pa.RecordBatch.from_pydict({"row": rows[row + text], **found})


def _cut(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the wanted stretches out of their texts."""
    for batch in batches:
        texts, wanted = pc.cast(batch.column("text"), pa.large_binary()), batch.column("wanted")
        out: list[dict] = []
        for text, own in zip(texts, wanted):
            data = text.as_py()
            for w in own.as_py():
                w["data"] = data[w["first"]:w["first"] + w["n"] - 1 + length]
                out.append(w)
            if len(out) > 20_000:
                yield pa.RecordBatch.from_pylist(out, _CUT)
                out = []
        yield pa.RecordBatch.from_pylist(out, _CUT)


_CUT = pa.schema([("core", pa.int64()), ("whole", pa.int64()), ("copies", pa.int64()),
                  ("n", pa.int64()), ("i", pa.int32()), ("j", pa.int32()), ("data", pa.binary())])


def _repeats(length: int, bucket: pa.Table) -> pa.Table:
    """Where the strings that repeat lie in each stretch of a bucket."""
    core, whole = bucket.column("core").to_numpy(), bucket.column("whole").to_numpy()
    _, own = np.unique(np.stack([core, whole], 1), axis=0, return_index=True)
    bucket = bucket.take(own)
    core, whole = core[own], whole[own]
    texts = bucket.column("data").to_pylist()
    sizes = np.array([len(t) for t in texts])
    begin = np.cumsum(sizes) - sizes
    n = bucket.column("n").to_numpy()
    kind = np.repeat(np.arange(len(n)), n)
    offset = np.arange(len(kind)) - np.repeat(np.cumsum(n) - n, n)
    data = np.frombuffer(b"".join(texts), np.uint8)
    found = repeated(data, begin[kind] + offset, length)
    found |= (bucket.column("copies").to_numpy() > 1)[kind]
    kind, offset = kind[found], offset[found]
    new = np.r_[True, (kind[1:] != kind[:-1]) | (offset[1:] != offset[:-1] + 1)][:len(kind)]
    last = np.r_[new[1:], True][:len(kind)]
    return pa.table({"core": core[kind[new]], "whole": whole[kind[new]], "from": offset[new],
                     "to": offset[last] + length})


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, counts, kept = [], [], [], []
        texts = pc.cast(pc.fill_null(batch.column("text"), ""), pa.large_binary())
        for text, spans in zip(texts, batch.column("spans")):
            data, runs = text.as_py(), []
            for span in sorted(spans.as_py() or [], key=lambda s: s["from"]):
                if runs and span["from"] <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], span["to"])
                else:
                    runs.append([span["from"], span["to"]])
            edges = [0, *(p for run in runs for p in run), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            sizes.append(len(data))
            removed.append(len(data) - len(kept[-1]))
            counts.append(len(runs))
        yield pa.RecordBatch.from_arrays(
            [batch.column("rest"), *(pa.array(x, pa.int64()) for x in (sizes, removed, counts)),
             pa.array(kept, pa.binary())], ["rest", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also starts anywhere else.

    ``length`` is a multiple of eight, 64 or more.

    Texts are UTF-8 bytes; strings lie within one text, may overlap, and are judged on the input.
    All copies go, the first included.  Keeps all other columns and adds ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs removed) and ``kept`` (the remaining bytes; a cut may fall within a
    character).  Columns of these names are replaced.  Null texts count as empty, and shorter texts
    lose nothing.  ``docs`` must be readable again in the same order, as stored tables are.
    """
    if length < 64 or length % 8:
        raise ValueError("length must be a multiple of eight, 64 or more")
    spark = docs.sparkSession
    names = ["n_bytes", "n_removed", "n_spans", "kept"]
    docs = docs.drop(*names)
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"),
                        F.struct(*[c for c in docs.columns if c != text_col]).alias("rest"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    runs = texts.select("row", "text").mapInArrow(
        partial(_stretches, length), "row long, first long, n long, core long, whole long")
    cores = runs.groupBy("core").agg(F.count("*").alias("_n"), F.min("whole").alias("_least"),
                                     F.max("whole").alias("_most")).where("_n > 1")
    # Joined as a stored table, so that Spark can split a core that very many stretches share.
    path = fresh_work_dir(spark, "cores")
    cores.write.parquet(path)
    cores = spark.read.parquet(path)
    path = fresh_work_dir(spark, "stretches")
    (runs.join(cores, "core").withColumn("same", F.col("_least") == F.col("_most"))
     .drop("_n", "_least", "_most").write.parquet(path))
    runs = spark.read.parquet(path)

    unlike = runs.where("NOT same")
    kinds = unlike.groupBy("core", "whole").agg(F.count("*").alias("copies"),
                                                F.min_by(F.struct("row", "first"), "row").alias("at"),
                                                F.any_value("n").alias("n"))
    wanted = in_cells(kinds, "core", "whole", BLOCK).groupBy(F.col("at.row").alias("row")).agg(
        F.collect_list(F.struct("core", "whole", "copies", F.col("at.first").alias("first"), "n",
                                "i", "j")).alias("wanted"))
    cut = texts.join(wanted, "row").mapInArrow(
        partial(_cut, length), "core long, whole long, copies long, n long, i int, j int, data binary")
    buckets = F.pmod(F.xxhash64("core", "i", "j"), F.lit(1 + size // TASK_BYTES))
    repeats = cut.groupBy(buckets.alias("bucket")).applyInArrow(
        lambda bucket: _repeats(length, bucket),
        "core long, whole long, `from` long, `to` long")

    found = runs.where("same").select(
        "row", F.col("first").alias("from"), (F.col("first") + F.col("n") - 1 + length).alias("to"))
    found = found.union(unlike.join(repeats, ["core", "whole"]).select(
        "row", (F.col("first") + F.col("from")).alias("from"),
        (F.col("first") + F.col("to")).alias("to")))
    spans = found.groupBy("row").agg(F.collect_list(F.struct("from", "to")).alias("spans"))
    rest = texts.schema["rest"].dataType.simpleString()
    return texts.join(spans, "row", "left").mapInArrow(
        _remove, f"rest {rest}, n_bytes long, n_removed long, n_spans long, kept binary"
    ).select("rest.*", *names)
