"""A small convolutional network over the bytes of a text that judges its quality.

Learned filters look at overlapping chunks of bytes, each chunk starting ``STEP`` bytes after the one
before.  A text is described by the strongest response of every filter anywhere in it, and these are
combined into one probability.  Scoring reads every byte of a text, however long.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portada.llm.hashing import text_slices

STEP = 4
STEPS_IN_CHUNK = 5
BYTE_SIZE = 6
FILTERS = 24
BLOCKS_AT_ONCE = 1 << 14

SAMPLE_ROWS = 3000
SAMPLE_TEXT_BYTES = 1 << 15
EPOCHS = 12
BATCH = 64
RATE = 0.01
DECAY = 1e-4


@dataclass
class QualityNet:
    """Byte vectors, filters by place in the chunk, and how the responses are combined."""

    vectors: np.ndarray
    filters: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def arrays(self) -> list[np.ndarray]:
        return [self.vectors, self.filters, self.offsets, self.weights, self.bias]


def blocks_of(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts cut into blocks of ``STEP`` bytes, with zeros before, between and after them.

    Returns the bytes and each text's first chunk, named by its first block, with the end last.
    Every chunk holds bytes of one text only.
    """
    around = STEPS_IN_CHUNK - 1
    first = np.r_[0, np.cumsum(-(-np.diff(bounds) // STEP) + around)]
    padded = np.zeros((first[-1] + around) * STEP, np.uint8)
    for start, end, block in zip(bounds[:-1].tolist(), bounds[1:].tolist(), first.tolist()):
        place = (block + around) * STEP
        padded[place:place + end - start] = data[start:end]
    return padded, first


def strongest(net: QualityNet, padded: np.ndarray, first: np.ndarray, where: bool = False
              ) -> tuple[np.ndarray, np.ndarray | None]:
    """The strongest response of each filter in each text and, if wanted, the chunk that gave it."""
    best = np.full((len(first) - 1, FILTERS), -np.inf, np.float32)
    chunk = np.zeros(best.shape, np.int64) if where else None
    for start in range(0, int(first[-1]), BLOCKS_AT_ONCE):
        end = min(start + BLOCKS_AT_ONCE, int(first[-1]))
        part = net.vectors[padded[start * STEP:(end + STEPS_IN_CHUNK - 1) * STEP]]
        part = part.reshape(-1, STEP * BYTE_SIZE)
        found = part[:end - start] @ net.filters[0]
        for k in range(1, STEPS_IN_CHUNK):
            found += part[k:k + end - start] @ net.filters[k]
        texts = np.arange(np.searchsorted(first, start, "right") - 1, np.searchsorted(first, end))
        cuts = np.maximum(first[texts] - start, 0)
        if where:
            for text, a, b in zip(texts, cuts, np.r_[cuts[1:], end - start]):
                at = found[a:b].argmax(0)
                own = found[a + at, np.arange(FILTERS)]
                chunk[text] = np.where(own > best[text], start + a + at, chunk[text])
                best[text] = np.maximum(best[text], own)
        else:
            best[texts] = np.maximum(best[texts], np.maximum.reduceat(found, cuts))
    return best, chunk


def probabilities(net: QualityNet, best: np.ndarray) -> np.ndarray:
    """How probably a text is good, from the strongest responses in it."""
    return 1 / (1 + np.exp(-(np.maximum(best + net.offsets, 0) @ net.weights + net.bias[0])))


def _gradients(net: QualityNet, padded: np.ndarray, first: np.ndarray, good: np.ndarray
               ) -> list[np.ndarray]:
    """The gradient of the mean log loss for each array of the network."""
    best, chunk = strongest(net, padded, first, True)
    hidden = np.maximum(best + net.offsets, 0)
    error = ((probabilities(net, best) - good) / len(good)).astype(np.float32)
    back = error[:, None] * net.weights * (hidden > 0)
    size = STEP * STEPS_IN_CHUNK
    chars = padded[chunk[..., None] * STEP + np.arange(size)]
    filters = net.filters.reshape(size, BYTE_SIZE, FILTERS)
    own = np.einsum("tf,tfpv->pvf", back, net.vectors[chars], optimize=True)
    vectors = np.zeros_like(net.vectors)
    np.add.at(vectors, chars, back[..., None, None] * filters.transpose(2, 0, 1))
    return [vectors, own.reshape(net.filters.shape), back.sum(0), error @ hidden,
            error.sum(keepdims=True)]


def train(texts: list[bytes], good: np.ndarray, epochs: int = EPOCHS, seed: int = 0) -> QualityNet:
    """Fit a network by Adam; the same texts in the same order give the same network."""
    random = np.random.default_rng(seed)
    shapes = [(256, BYTE_SIZE), (STEPS_IN_CHUNK, STEP * BYTE_SIZE, FILTERS), (FILTERS,), (FILTERS,)]
    scales = [0.5, 0.2, 0.0, 0.2]
    share = (good.sum() + 0.5) / (len(good) + 1)
    net = QualityNet(*[(random.standard_normal(s) * k).astype(np.float32)
                       for s, k in zip(shapes, scales)],
                     np.array([np.log(share / (1 - share))], np.float32))
    if not good.any() or good.all():
        net.weights[:] = 0
        return net
    means = [np.zeros_like(a) for a in net.arrays()]
    squares = [np.zeros_like(a) for a in net.arrays()]
    steps, step = epochs * -(-len(texts) // BATCH), 0
    for _ in range(epochs):
        order = random.permutation(len(texts))
        for i in range(0, len(texts), BATCH):
            own = order[i:i + BATCH]
            bounds = np.r_[0, np.cumsum([len(texts[k]) for k in own])]
            padded, first = blocks_of(np.frombuffer(b"".join(texts[k] for k in own), np.uint8), bounds)
            step += 1
            rate = RATE * (1 - step / (steps + 1))
            for array, mean, square, slope in zip(net.arrays(), means, squares,
                                                  _gradients(net, padded, first, good[own])):
                slope = slope + DECAY * array
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope * slope - square)
                array -= (rate * mean / (1 - 0.9**step)
                          / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                quality_col: str = "quality", sample_rows: int = SAMPLE_ROWS,
                sample_text_bytes: int = SAMPLE_TEXT_BYTES) -> QualityNet:
    """Learn from at most ``sample_rows`` labelled texts, chosen by a hash of their ids.

    Labels of 0 are bad, others good; null labels and ids are left out, and so are texts of more
    than ``sample_text_bytes`` bytes, which bounds what the driver gathers.  Null texts count as
    empty.  Without both kinds every text gets the share of good ones as its score.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = labels.select(F.col(id_col).alias("id"), F.col(quality_col).alias("quality")).dropna()
    size = docs.where(F.octet_length(text) <= sample_text_bytes).select(F.col(id_col).alias("id"))
    # The sample is chosen on ids; only its texts are read.
    sample = (known.join(size, "id").distinct().orderBy(F.xxhash64("id"), "id", "quality")
              .limit(sample_rows))
    rows = (docs.select(F.col(id_col).alias("id"), text.alias("text"))
            .where(F.octet_length("text") <= sample_text_bytes)
            .join(F.broadcast(sample), "id").collect())
    rows.sort(key=lambda r: (r["id"], r["text"], r["quality"]))
    return train([r["text"].encode() for r in rows], np.array([r["quality"] != 0 for r in rows], bool))


def score_quality(docs: DataFrame, net: QualityNet, text_col: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1: how probably a text is good.  Null texts count as empty.

    Keeps all other columns; a column named ``score`` is replaced.
    """
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0)] + [
            probabilities(net, strongest(net, *blocks_of(data, bounds))[0])
            for _, data, bounds in text_slices(texts)]).astype(np.float64))

    return docs.drop("score").withColumn("score", score(F.col(text_col).cast("string")))
