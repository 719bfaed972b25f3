"""An interpolated modified Kneser-Ney model of word triples or pairs, counted in Spark.

Words are known by 64-bit hashes and numbered in hash order; pairs and triples by hashes of their
words' numbers.  Under triples, a pair counts once for each word found before it.  Tasks count
what they read and send sorted arrays, dealt into shards by hash, so that no word, however common,
fills one task.  Each shard is merged and stored as sorted arrays in the shared work folder; workers
map these files into memory to score texts.  The model grows with the corpus.
"""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portada.llm.hashing import (
    LOWER, SpanHashes, distinct, mix, sort_order, text_slices, word_spans,
)
from portada.session import fresh_work_dir

SHARD_BYTES = 16 << 20
FLUSH_TOKENS = 3_000_000
RANGE = 1 << 17
END = np.uint64(0x5D1F3C0B9A7E2468)
_BLOB = "shard long, keys binary, counts binary"
_TOTALS = pa.schema([("pairs", pa.int64()), *((name, pa.list_(pa.int64()))
                                              for name in ("follows", "few", "shards"))])


def _uri(path: str) -> str:
    return path if "://" in path else "file://" + path.removeprefix("file:")


def put_file(path: str, *arrays: np.ndarray) -> None:
    """Store arrays after one another; the file appears under its name once it is whole, so a task
    that runs again or twice does no harm."""
    store, path = fs.FileSystem.from_uri(_uri(path))
    store.create_dir(path.rpartition("/")[0], recursive=True)
    part = f"{path}.{uuid4().hex}"
    with store.open_output_stream(part) as out:
        for array in arrays:
            out.write(array.tobytes())
    store.move(part, path)


def put_rows(path: str, keys: np.ndarray, *rows: np.ndarray) -> None:
    """Store sorted hashes with their counts, the total first.  Most occur once; those need no
    counts, as their total and their number of single followers are 1 and the others 0."""
    more = rows[0] > 1
    put_file(path, np.array([more.sum(), len(keys) - more.sum()], np.uint64),
             *_short_keys(keys[more]), *_short_keys(keys[~more]),
             *(row[more].astype(np.float32) for row in rows))


def _lead_bits(count: int) -> int:
    """How many leading bits of ``count`` sorted hashes are stored once for all that share them."""
    return max(1, int(count).bit_length() - 4)


def _short_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the hashes with each lead begin, and the 32 bits that follow the lead.

    About 16 hashes share a lead, so an unknown hash is taken for a stored one once in 2**28 times.
    """
    bits = _lead_bits(len(keys))
    leads = np.arange((1 << bits) + 1, dtype=np.uint64)
    starts = np.searchsorted(keys >> np.uint64(64 - bits), leads)
    return starts.astype(np.uint32), (keys >> np.uint64(32 - bits)).astype(np.uint32)


class StoredRows:
    """What ``put_rows`` stored, found by hash."""

    def __init__(self, data: np.ndarray, width: int):
        more, once = data[:16].view(np.uint64).tolist()
        place, self.keys = 16, []
        for count in (more, once):
            starts = place + 4 * ((1 << _lead_bits(count)) + 1)
            self.keys.append((data[place:starts].view(np.uint32),
                              data[starts:starts + 4 * count].view(np.uint32)))
            place = starts + 4 * count
        self.once = once
        self.counts = data[place:].view(np.float32).reshape(width, more)

    def _places(self, which: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``hashes`` are stored, and where."""
        starts, rest = self.keys[which]
        bits = _lead_bits(len(rest))
        lead = (hashes >> np.uint64(64 - bits)).astype(np.int64)
        wanted = (hashes >> np.uint64(32 - bits)).astype(np.uint32)
        low, end = starts[lead].astype(np.int32), starts[lead + 1].astype(np.int32)
        # Move on by halving steps while the values passed are still less than the one wanted.
        step = 1 << int((end - low).max(initial=0)).bit_length() >> 1
        while step:
            ahead = low + np.int32(step - 1)
            less = (rest.take(ahead, mode="clip") < wanted) & (ahead < end)
            low += less.astype(np.int32) * np.int32(step)
            step >>= 1
        own = np.flatnonzero(low < end)
        own = own[rest[low[own]] == wanted[own]]
        return own, low[own]

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """The counts of each hash, zeros where it is absent."""
        found = np.zeros((len(self.counts), len(hashes)))
        own, places = self._places(0, hashes)
        found[:, own] = self.counts[:, places]
        left = np.flatnonzero(found[0] == 0)
        found[:2, left[self._places(1, hashes[left])[0]]] = 1
        return found


def map_file(path: str) -> np.ndarray:
    """The bytes of a stored file, mapped into memory; files of a remote store are copied first."""
    store, path = fs.FileSystem.from_uri(_uri(path))
    if isinstance(store, fs.LocalFileSystem):
        return np.asarray(np.memmap(path, np.uint8, "r"))
    with tempfile.TemporaryFile() as copy, store.open_input_stream(path) as source:
        shutil.copyfileobj(source, copy)
        copy.flush()
        return np.asarray(np.memmap(copy, np.uint8, "r"))


def pack(values: np.ndarray) -> bytes:
    """64-bit values, compressed with their bytes regrouped by significance."""
    data = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpack(data: bytes, kind: type = np.uint64) -> np.ndarray:
    data = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(kind).ravel()


def tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of consecutive texts, each text closed by an end token, and
    how many tokens each text has."""
    data = LOWER[data]
    starts, ends, counts = word_spans(data, bounds)
    return np.insert(SpanHashes(data).of(starts, ends), np.cumsum(counts), END), counts + 1


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal keys as one, in order, with the sum of their counts."""
    order = sort_order(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _dealt(shards: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Keys, or runs of words as columns, with their counts: one row for each shard.

    In the order of their first words, runs compress better.
    """
    order = np.arange(len(shards))
    for part in (*(keys[-2::-1] if keys.ndim > 1 else ()), shards):
        order = order[sort_order(part[order])]
    shards, keys, counts = shards[order], keys[..., order], counts[order].astype(np.int64)
    edges = np.flatnonzero(np.r_[True, shards[1:] != shards[:-1], True][:len(shards) + 1])
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        yield pa.RecordBatch.from_pydict({"shard": [int(shards[a])],
                                          "keys": [pack(keys[..., a:b].ravel())],
                                          "counts": [pack(counts[a:b])]})


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The tokens of whole texts, a few million at a time."""
    held: list[np.ndarray] = []
    for batch in batches:
        for _, data, bounds in text_slices(batch.column("text")):
            held.append(tokens(data, bounds)[0])
            if sum(map(len, held)) >= FLUSH_TOKENS:
                yield np.concatenate(held)
                held = []
    if held:
        yield np.concatenate(held)


def _merged_runs(shard: pa.Table, words: int) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """A shard's number, its runs of ``words`` words as columns, in the order of their hashes, these
    hashes, and how often each run occurs."""
    runs = np.concatenate([unpack(k.as_py()).reshape(words, -1) for k in shard.column("keys")], 1)
    counts = np.concatenate([unpack(c.as_py(), np.int64) for c in shard.column("counts")])
    hashes, at, back, _ = distinct(_run_hash(*runs))
    return (shard.column("shard")[0].as_py(), runs[:, at], hashes,
            np.bincount(back, counts).astype(np.int64))


@dataclass(frozen=True)
class Model:
    """Where a model is stored, and its totals."""

    path: str
    bits: int
    pair_shards: int
    word_ends: tuple[int, ...] = ()
    n_tokens: int = 0
    n_pairs: int = 0
    pair_discounts: tuple[float, ...] = (0.0, 0.5, 1.0, 1.5)
    word_discounts: tuple[float, ...] = (0.0, 0.5, 1.0, 1.5)
    word_rest: float = 1.0
    #: Shards that hold any pair.
    stored_pairs: frozenset[int] = frozenset()
    order: int = 2
    triple_discounts: tuple[float, ...] = (0.0, 0.5, 1.0, 1.5)
    #: Shards that hold any triple.
    stored_triples: frozenset[int] = frozenset()

    @property
    def n_words(self) -> int:
        return self.word_ends[-1] if self.word_ends else 0


class Reader:
    """Looks words and pairs up in a model's files; each file is mapped when first needed."""

    def __init__(self, model: Model):
        self.model = model
        self.files: dict[str, np.ndarray] = {}
        self.tables: dict[str, StoredRows] = {}

    def _file(self, name: str) -> np.ndarray:
        if name not in self.files:
            self.files[name] = map_file(f"{self.model.path}/{name}")
        return self.files[name]

    def _find(self, name: str, keys: np.ndarray, kind: type) -> tuple[np.ndarray, np.ndarray]:
        """Places of sorted keys in a stored table, and their counts, 0 where they are absent."""
        data = self._file(name)
        size = len(data) // (8 + np.dtype(kind).itemsize)
        stored, counts = data[:8 * size].view(np.uint64), data[8 * size:].view(kind)
        at = np.minimum(np.searchsorted(stored, keys), size - 1)
        return at, np.where(stored[at] == keys, counts[at], 0)

    def words(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and counts of sorted word hashes; unknown words share the number after the
        last."""
        ids = np.full(len(hashes), self.model.n_words, np.int64)
        counts = np.zeros(len(hashes), np.int64)
        shards = _word_shards(hashes, self.model.bits)
        for shard in np.unique(shards).tolist():
            begin = self.model.word_ends[shard - 1] if shard else 0
            if self.model.word_ends[shard] > begin:
                own = slice(*np.searchsorted(shards, [shard, shard + 1]))
                at, counts[own] = self._find(f"words-{shard}", hashes[own], np.int64)
                ids[own] = np.where(counts[own] > 0, begin + at, ids[own])
        return ids, counts

    def pairs(self, hashes: np.ndarray) -> np.ndarray:
        """How often each pair occurs in the training texts, or how many words come before it."""
        found = np.zeros(len(hashes))
        for shard, own in self._by_shard(hashes, self.model.stored_pairs):
            found[own] = self._rows(f"pairs-{shard}", 1).of(hashes[own])[0]
        return found

    def triples(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """For each pair's hash and next word: how often the triple occurs, and how often the pair
        comes first in any, with how many words once, twice and more often."""
        found = np.zeros((5, len(words)))
        for shard, own in self._by_shard(contexts, self.model.stored_triples):
            found[0, own] = self._rows(f"triples-{shard}", 1).of(mix(contexts[own] + words[own]))[0]
            found[1:, own] = self._rows(f"contexts-{shard}", 4).of(contexts[own])
        return found

    def _by_shard(self, hashes: np.ndarray, stored: frozenset[int]
                  ) -> Iterator[tuple[int, np.ndarray]]:
        shards = _pair_shards(hashes, self.model.pair_shards)
        order = sort_order(hashes)
        order = order[sort_order(shards[order])]
        edges = np.flatnonzero(np.r_[True, np.diff(shards[order]) > 0, True][:len(order) + 1])
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if (shard := int(shards[order[a]])) in stored:
                yield shard, order[a:b]

    def _rows(self, name: str, width: int) -> StoredRows:
        if name not in self.tables:
            self.tables[name] = StoredRows(self._file(name), width)
        return self.tables[name]

    def statistics(self, ids: np.ndarray) -> np.ndarray:
        """For sorted word numbers: how often they come first in a pair, with how many words once,
        twice and more often, and how many words they follow."""
        found = np.zeros((5, len(ids)))
        places = np.flatnonzero(ids < self.model.n_words)
        known = ids[places]
        for part in np.unique(known // RANGE).tolist():
            own = slice(*np.searchsorted(known, [part * RANGE, (part + 1) * RANGE]))
            table = self._file(f"statistics-{part}").view(np.float32).reshape(5, -1)
            found[:, places[own]] = table[:, known[own] - part * RANGE]
        return found

    def score(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count and the log10 probability of each token, given those before it."""
        model = self.model
        hashes, _, at, _ = distinct(found)
        ids, counts = self.words(hashes)
        first, once, twice, more, follows = self.statistics(ids)
        d, u = np.array(model.pair_discounts), np.array(model.word_discounts)
        word = (np.maximum(follows - u[np.minimum(follows, 3).astype(int)], 0)
                / max(model.n_pairs, 1) + model.word_rest / (model.n_words + 1))
        rest = np.where(first > 0, (d[1] * once + d[2] * twice + d[3] * more)
                        / np.maximum(first, 1), 1.0)
        before = np.r_[np.searchsorted(hashes, END), at[:-1]]
        keys, _, back, _ = distinct(_run_hash(ids[before], ids[at]))
        pairs = self.pairs(keys)
        pairs = np.maximum(pairs - d[np.minimum(pairs, 3).astype(int)], 0)[back]
        chance = pairs / np.maximum(first[before], 1) + rest[before] * word[at]
        if model.order > 2:
            contexts = _run_hash(*_contexts(ids[at], ids[np.searchsorted(hashes, END)]))
            count, total, once, twice, more = self.triples(contexts, ids[at].astype(np.uint64))
            d = np.array(model.triple_discounts)
            rest = np.where(total > 0, (d[1] * once + d[2] * twice + d[3] * more)
                            / np.maximum(total, 1), 1.0)
            count = np.maximum(count - d[np.minimum(count, 3).astype(int)], 0)
            chance = count / np.maximum(total, 1) + rest * chance
        return counts[at], np.log10(chance)


@lru_cache(maxsize=1)
def reader(model: Model) -> Reader:
    """One reader per worker and model."""
    return Reader(model)


def _run_hash(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """The hash of a run of words, from their numbers."""
    found = mix(first.astype(np.uint64) + np.uint64(1))
    for word in others:
        found = mix(found + word.astype(np.uint64))
    return found


def _contexts(ids: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The two words before each token; before a text stand only ends."""
    before = np.r_[end, ids[:-1]]
    return np.where(before == end, end, np.r_[end, before[:-1]]), before


def _word_shards(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def _pair_shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    return (mix(hashes) % np.uint64(shards)).astype(np.int64)


def discounts(n1: float, n2: float, n3: float, n4: float) -> tuple[float, ...]:
    """What is taken from counts of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    y = n1 / max(n1 + 2 * n2, 1)
    steps = [k - (k + 1) * y * b / max(a, 1) for k, (a, b) in
             enumerate([(n1, n2), (n2, n3), (n3, n4)], 1)]
    return (0.0, *(float(min(max(x, 0.1), k - 0.1)) for k, x in enumerate(steps, 1)))


def fit(texts: DataFrame, text_col: str = "text", order: int = 3) -> Model:
    """Count a model over all ``texts`` and store it in the shared work folder.

    ``order`` is the length of the longest runs of words that it counts, 2 or 3.
    """
    if order not in (2, 3):
        raise ValueError("order must be 2 or 3")
    texts = texts.select(F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + size // SHARD_BYTES
    empty = Model(fresh_work_dir(texts.sparkSession, "model"), max(1, int(shards).bit_length()),
                  int(shards))

    def count_words(batches):
        for found in _gathered(batches):
            words, counts = np.unique(found, return_counts=True)
            yield from _dealt(_word_shards(words, empty.bits), words, counts)

    def store_words(shard: pa.Table) -> pa.Table:
        number = shard.column("shard")[0].as_py()
        words, counts = _summed(
            np.concatenate([unpack(k.as_py()) for k in shard.column("keys")]),
            np.concatenate([unpack(c.as_py(), np.int64) for c in shard.column("counts")]))
        put_file(f"{empty.path}/words-{number}", words, counts)
        return pa.table({"shard": [number], "n": [len(words)], "tokens": [int(counts.sum())]})

    stored = (texts.mapInArrow(count_words, _BLOB).groupBy("shard")
              .applyInArrow(store_words, "shard long, n long, tokens long").collect())
    sizes = dict((r["shard"], r["n"]) for r in stored)
    ends = np.cumsum([sizes.get(k, 0) for k in range(1 << empty.bits)]).tolist()
    words = Model(empty.path, empty.bits, empty.pair_shards, tuple(ends),
                  sum(r["tokens"] for r in stored))

    def count_runs(batches):
        for found in _gathered(batches):
            hashes, _, at, _ = distinct(found)
            ids = reader(words).words(hashes)[0]
            runs = np.array([*_contexts(ids[at], ids[np.searchsorted(hashes, END)]),
                             ids[at]]).astype(np.uint64)[-order:]
            _, at, _, counts = distinct(_run_hash(*runs))
            runs = runs[:, at]
            yield from _dealt(_pair_shards(_run_hash(*runs[:2]), words.pair_shards), runs, counts)

    def store_triples(shard: pa.Table) -> pa.Table:
        number, runs, hashes, counts = _merged_runs(shard, 3)
        put_rows(f"{words.path}/triples-{number}", hashes, counts)
        pairs, _, at, _ = distinct(_run_hash(*runs[:2]))
        put_rows(f"{words.path}/contexts-{number}", pairs, *(
            np.bincount(at, w, len(pairs)) for w in (counts, counts == 1, counts == 2, counts > 2)))
        # Only ends stand before a text, so pairs that begin one keep their full counts.
        begins = (runs[0] == end_id) & (runs[1] == end_id)
        _, at, back, _ = distinct(_run_hash(*runs[1:]))
        counts = np.bincount(back, np.where(begins, counts, 1))
        pairs = runs[1:, at]
        return pa.Table.from_batches(list(
            _dealt(_pair_shards(_run_hash(*pairs), words.pair_shards), pairs, counts)))

    def triple_facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch.column("id").to_pylist():
                try:
                    data = map_file(f"{words.path}/triples-{number}")
                except FileNotFoundError:
                    continue
                rows = StoredRows(data, 1)
                few = np.bincount(np.minimum(rows.counts[0], 5).astype(int), minlength=6)[1:5]
                few[0] += rows.once
                yield pa.RecordBatch.from_pydict({"shard": [number], "few": [few.tolist()]})

    def store_pairs(shard: pa.Table) -> pa.Table:
        number, pairs, hashes, counts = _merged_runs(shard, 2)
        put_rows(f"{words.path}/pairs-{number}", hashes, counts)
        ids, at = np.unique(pairs.astype(np.int64).ravel(), return_inverse=True)
        a, b = at[:len(counts)], at[len(counts):]
        table = np.array([ids, *(np.bincount(a, w, len(ids)).astype(np.int64) for w in (
            counts, counts == 1, counts == 2, counts > 2)), np.bincount(b, minlength=len(ids))])
        edges = np.searchsorted(ids, np.arange(0, words.n_words + RANGE, RANGE))
        few = np.bincount(np.minimum(counts, 5), minlength=6)[1:5]
        rows = [(k, pack(table[:, x:y].ravel())) for k, (x, y) in enumerate(zip(edges, edges[1:]))
                if y > x]
        # Facts about the whole shard go with its first row.
        return pa.table({"shard": [k for k, _ in rows], "keys": [b for _, b in rows],
                         "counts": [b"" if i else pack(np.r_[few, number])
                                    for i in range(len(rows))]})

    def store_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, facts = np.zeros((5, RANGE)), []
        for batch in batches:
            number = batch.column("shard")[0].as_py()
            for blob in batch.column("keys"):
                ids, *values = unpack(blob.as_py(), np.int64).reshape(6, -1)
                table[:, ids - number * RANGE] += values
            facts += [unpack(c.as_py(), np.int64) for c in batch.column("counts") if len(c.as_py())]
        put_file(f"{words.path}/statistics-{number}", table.astype(np.float32))
        *few, shards = np.array(facts, np.int64).reshape(-1, 5).T
        follows = np.bincount(np.minimum(table[4], 5).astype(int), minlength=6)[1:]
        yield pa.record_batch([[int(table[4].sum())], [follows.tolist()],
                               [[int(f.sum()) for f in few]], [shards.tolist()]], schema=_TOTALS)

    end_id = int(Reader(words).words(np.array([END]))[0][0])
    pairs = texts.mapInArrow(count_runs, _BLOB)
    if order > 2:
        pairs = pairs.groupBy("shard").applyInArrow(store_triples, _BLOB)
    parts = (pairs.groupBy("shard").applyInArrow(store_pairs, _BLOB)
             .groupBy("shard").applyInArrow(store_statistics,
                                            "pairs long, follows array<long>, few array<long>, "
                                            "shards array<long>")
             .collect())
    if not parts:
        return words
    n_pairs = sum(r["pairs"] for r in parts)
    few = np.sum([r["few"] for r in parts], 0)
    follows = np.sum([r["follows"] for r in parts], 0)
    taken = discounts(*follows[:4])
    rest = taken[1] * follows[0] + taken[2] * follows[1] + taken[3] * follows[2:].sum()
    model = Model(words.path, words.bits, words.pair_shards, words.word_ends, words.n_tokens,
                  n_pairs, discounts(*few), taken, float(rest / n_pairs),
                  frozenset(k for r in parts for k in r["shards"]))
    if order == 2:
        return model
    facts = (texts.sparkSession.range(words.pair_shards)
             .mapInArrow(triple_facts, "shard long, few array<long>").collect())
    return replace(model, order=3, stored_triples=frozenset(r["shard"] for r in facts),
                   triple_discounts=discounts(*np.sum([r["few"] for r in facts], 0).tolist()))


_SCORES = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]


def score_texts(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text"
                ) -> DataFrame:
    """Score every whole text; null texts count as empty.

    Returns ``id_col``, ``n_tokens`` (words and one end), ``n_known`` (tokens of the training
    texts), ``train_tokens``, ``base_score`` (log10 probability by single words, each count raised
    by a half) and ``score`` (log10 probability under the model).
    """
    total = model.n_tokens + 0.5 * (model.n_words + 1)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_slices(batch.column("text"), 4 << 20):
                found, sizes = tokens(data, bounds)
                counts, logs = reader(model).score(found)
                first = np.cumsum(sizes) - sizes
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(row, len(sizes)), *map(pa.array, (
                        sizes.astype(np.int64), np.add.reduceat(counts > 0, first, dtype=np.int64),
                        np.full(len(sizes), model.n_tokens),
                        np.add.reduceat(np.log10((counts + 0.5) / total), first),
                        np.add.reduceat(logs, first)))], ["id", *_SCORES])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scored, f"id {kind}, n_tokens long, n_known long, train_tokens long, "
                                   "base_score double, score double").withColumnRenamed("id", id_col)


def held_out(key: Column, folds: int = 5) -> Column:
    """True for the fold that training leaves out, chosen by a checksum of the key as text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % folds == 1
