"""Quality of whole documents, judged by a small convolutional network over their bytes.

Learned filters slide over overlapping chunks that cover a text from its first to its last byte. The
responses are max-pooled over sections and over the whole text, and combine into one probability. The network is trained with numpy on a bounded sample of labelled documents and scores
all documents inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from meterlake.llm.parts import slices, spread, texts_of

#: Bytes that a filter sees at once, and how far apart chunks begin.
WIDTH, STRIDE = 8, 4

#: Chunks in a section (about 256 bytes), and sections whose responses are held at a time.
SECTION, BLOCK = 64, 256


@dataclass
class ByteNet:
    """Weights: a response for each place and byte of every filter, a hidden layer, and the output."""

    filters: np.ndarray  # (WIDTH, 256, filters)
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, rng: np.random.Generator, filters: int = 32, hidden: int = 16) -> ByteNet:
        weights = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        return cls(weights(WIDTH, 256, filters, scale=0.1), weights(2 * filters, hidden, scale=filters**-0.5),
                   np.zeros(hidden, np.float32), weights(hidden, scale=hidden**-0.5), np.zeros(1, np.float32))

    def weights(self) -> list[np.ndarray]:
        return [self.filters, self.hidden, self.hidden_bias, self.out, self.bias]

    def pool(self, texts: pa.Array, where: bool = False) -> tuple[np.ndarray, np.ndarray | None, np.ndarray]:
        """For each text, every filter's strongest response in the whole text and in the section where that is weakest.

        The second shows stretches that lack the variety of ordinary prose. Also gives, if asked for, where the
        chunks of these responses start, and the texts' bytes.
        """
        data, begin, length = _bytes(texts)
        chunks = 1 + (length - WIDTH + STRIDE - 1) // STRIDE
        sections = np.maximum(1, chunks // SECTION)
        text = np.repeat(np.arange(len(texts)), sections)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(sections) - sections, sections)
        size = np.where(nth == sections[text] - 1, chunks[text] - nth * SECTION, SECTION)  # the last takes the remainder
        count = self.filters.shape[2]
        top, low = np.full((len(texts), count), -np.inf, np.float32), np.full((len(texts), count), np.inf, np.float32)
        at = np.zeros((len(texts), 2 * count), np.int64) if where else None
        for a in range(0, len(text), BLOCK):
            own, n = text[a : a + BLOCK], size[a : a + BLOCK]
            chunk = spread(nth[a : a + BLOCK] * SECTION, n)
            of = np.repeat(own, n)
            start = begin[of] + np.minimum(chunk * STRIDE, length[of] - WIDTH)  # the last chunk ends with the text
            response = self.filters[0][data[start]]
            for place in range(1, WIDTH):
                response += self.filters[place][data[start + place]]
            heads = np.cumsum(n) - n
            best = np.maximum.reduceat(response, heads)
            if where:
                for r, value, b, k in zip(own, best, heads, n):
                    place = start[b + response[b : b + k].argmax(0)]
                    at[r] = np.where(np.concatenate([value > top[r], value < low[r]]), np.tile(place, 2), at[r])
                    top[r], low[r] = np.maximum(top[r], value), np.minimum(low[r], value)
            else:
                first = np.flatnonzero(np.diff(own, prepend=-1))
                rows = own[first]
                top[rows] = np.maximum(top[rows], np.maximum.reduceat(best, first))
                low[rows] = np.minimum(low[rows], np.minimum.reduceat(best, first))
        return np.hstack([top, low]), at, data

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is good."""
        seen = np.maximum(np.tanh(self.pool(texts)[0]) @ self.hidden + self.hidden_bias, 0)
        return 1 / (1 + np.exp(-(seen @ self.out + self.bias).astype(float)))

    def train(self, texts: pa.Array, good: np.ndarray, steps: int, rng: np.random.Generator, batch: int = 32, rate: float = 4e-3) -> None:
        """Fit by Adam on the log loss; the gradient of a filter reaches the one chunk where it responded most."""
        first, second = ([np.zeros_like(w) for w in self.weights()] for _ in range(2))
        step = 0
        while step < steps:
            order = rng.permutation(len(texts))
            for a in range(0, len(order), batch):
                rows, step = order[a : a + batch], step + 1
                raw, at, data = self.pool(texts.take(pa.array(rows)), where=True)
                pooled = np.tanh(raw)
                seen = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
                error = ((1 / (1 + np.exp(-(seen @ self.out + self.bias))) - good[rows]) / len(rows)).astype(np.float32)
                back = np.outer(error, self.out) * (seen > 0)
                to_filter = (back @ self.hidden.T) * (1 - pooled**2)
                filters = np.zeros_like(self.filters)
                for place in range(WIDTH):
                    np.add.at(filters[place], (data[at + place], np.arange(at.shape[1])[None, :] % filters.shape[2]), to_filter)
                speed = rate * (1 - step / (steps + 1))
                grads = [filters, pooled.T @ back, back.sum(0), seen.T @ error, error.sum(keepdims=True)]
                for w, g, m, v in zip(self.weights(), grads, first, second):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w -= speed * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes in one array, where each text begins and its length; short texts are padded with spaces."""
    texts = pc.utf8_rpad(texts, WIDTH)
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8), ends[:-1], np.diff(ends)


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 6000, longest: int = 32768, steps: int = 900, seed: int = 7) -> ByteNet | None:
    """Train on at most ``sample`` labelled documents of at most ``longest`` bytes; None where there are none.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad); rows with a null are left out. The sample is the
    rows that come first by a hash of their id, so it is the same on every run. It is the only thing collected.
    """
    chosen = (labels.where("doc_id is not null and quality is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id", F.lit(seed)), "quality").limit(sample))
    rows = (texts_of(docs).where(F.octet_length("text") <= longest).join(F.broadcast(chosen), "doc_id")
            .orderBy(F.xxhash64("doc_id", F.lit(seed)), "text", "quality").limit(sample).select("text", "quality").toArrow())
    if not len(rows):
        return None
    rng = np.random.default_rng(seed)
    net = ByteNet.fresh(rng)
    net.train(rows["text"].combine_chunks(), rows["quality"].to_numpy().astype(np.float32), steps, rng)
    return net


def score_quality(docs: DataFrame, net: ByteNet | None) -> DataFrame:
    """``docs`` with ``quality_score``, the probability that the whole text is good; a column of that name is replaced.

    A null text is scored as empty. Without a trained network nothing can be judged bad, and every score is 1.
    """
    docs = docs.drop("quality_score")
    if net is None:
        return docs.withColumn("quality_score", F.lit(1.0))
    schema = StructType([*docs.schema.fields, StructField("quality_score", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = pc.fill_null(part["text"].combine_chunks().cast(pa.string()), "")
            yield from part.append_column("quality_score", pa.array(net.score(texts))).combine_chunks().to_batches()

    return docs.mapInArrow(score, schema)
