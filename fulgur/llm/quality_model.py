"""Quality classifier: logistic regression on hashed word n-grams, trained online.

Words, their endings and pairs of words are hashed into a fixed number of weights. A text's features
are the counts of these, scaled to a vector of length one, so its score is a sparse dot product and
doesn't depend on its length. Training follows the regularised leader (``fulgur.llm.models``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fulgur.llm.models import BITS, BUCKETS, add_gradient, labelled_sample, train_on_shards, weights_of
from fulgur.llm.words import SPACES, WordHasher, ngrams, text_chunks
from fulgur.session import ensure_importable

RATE, L1, PASSES = 1.0, 0.01, 3
MOST_TEXTS = 12_000
#: Feature number of every pair of equal words.
DOUBLED = np.uint64(2)


def _features(data: np.ndarray, offsets: np.ndarray, hasher: WordHasher) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct feature numbers and their values; every text has feature 0, the bias.

    A word's last two bytes are a feature too: endings and trailing marks recur in new words. All
    pairs of a word with itself are one feature, so stuttering shows whichever word it repeats.
    """
    words = hasher.words(data, offsets)
    if len(words.start):
        last = data[words.end - 1].astype(np.uint64)
        before = np.where(words.end - words.start > 1, data[np.maximum(words.end - 2, 0)], 0).astype(np.uint64)
        tails = (last << np.uint64(8) | before) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITS)
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        if a == b:
            yield np.zeros(1, dtype=np.int64), np.ones(1)
            continue
        h = words.hash[a:b]
        pairs = np.where(h[1:] == h[:-1], DOUBLED, ngrams(h, 2) >> np.uint64(64 - BITS))
        numbers = np.concatenate([h >> np.uint64(64 - BITS), pairs, tails[a:b]])
        found, counts = np.unique(np.maximum(numbers, np.uint64(1)).astype(np.int64), return_counts=True)
        yield np.append(0, found), np.append(1.0, counts / np.sqrt(np.square(counts, dtype=np.float64).sum()))


def _hasher() -> WordHasher:
    return WordHasher(SPACES, lower=False)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = _hasher()
    for batch in batches:
        for i, j, data, offsets in text_chunks(batch.column(1)):
            found, values = zip(*_features(data, offsets, hasher), strict=True)
            ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(i, j - i),
                    batch.column(2).slice(i, j - i),
                    pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found).astype(np.int32))),
                    pa.ListArray.from_arrays(ends, pa.array(np.concatenate(values).astype(np.float32))),
                ],
                ["id", "label", "features", "amounts"],
            )


def follow_leader(table: pa.Table, state: np.ndarray) -> np.ndarray:
    """One online pass over a shard's texts."""
    z, n = state
    features = table.column("features").combine_chunks()
    starts, numbers, amounts = features.offsets.to_numpy(), features.values.to_numpy(), table.column("amounts").combine_chunks().values.to_numpy()
    for label, a, b in zip(table.column("label").to_pylist(), starts[:-1], starts[1:], strict=True):
        f, x = numbers[a:b], amounts[a:b]
        w = weights_of(z[f], n[f], RATE, L1)
        p = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30)))
        add_gradient(z, n, f, (p - label) * x, w, RATE)
    return state


def train_quality_model(
    docs: DataFrame, labels: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", most_texts: int = MOST_TEXTS
) -> np.ndarray:
    """Weights learnt from at most ``most_texts`` labelled texts; all zero (score 0.5) without any."""
    ensure_importable(docs.sparkSession)
    sample = labelled_sample(docs, labels, id_col, text_col, label_col, learn, most_texts).select("id", "text", "label")
    id_type = sample.schema["id"].dataType.simpleString()
    encoded = sample.mapInArrow(_encode, f"id {id_type}, label int, features array<int>, amounts array<float>")
    state = train_on_shards(encoded, np.zeros((2, BUCKETS)), PASSES, follow_leader, "quality_features")
    return weights_of(*state, RATE, L1).astype(np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, score``: each whole text's probability of good quality.

    One row per input row. Null and empty texts are scored by the bias alone.
    """
    ensure_importable(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, w = _hasher(), shared.value
        for batch in batches:
            for i, j, data, offsets in text_chunks(batch.column(1)):
                sums = np.array([w[f] @ x for f, x in _features(data, offsets, hasher)])
                p = 1 / (1 + np.exp(-np.clip(sums, -30, 30)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, j - i), pa.array(p)], ["id", "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col), F.col(text_col)).mapInArrow(score, f"id {id_type}, score double")
    return rows.withColumnRenamed("id", id_col)
