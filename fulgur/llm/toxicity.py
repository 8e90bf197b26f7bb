"""Toxicity by multiple-instance learning: labels for texts, scores for sentences.

A text is toxic if at least one of its sentences is. Each sentence gets a probability from its
hashed words, and the text's probability is their noisy-or, ``1 - prod(1 - p)``. Its gradient
reaches mostly the sentences that explain the label, so training on whole texts also teaches the
model where the offence is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fulgur.llm.models import BITS, BUCKETS, BETA, add_gradient, labelled_sample, train_on_shards, weights_of
from fulgur.llm.words import NOT_ALPHANUMERIC, WordHasher, mix, text_chunks
from fulgur.session import ensure_importable

#: A sentence ends at one of these bytes.
ENDS = np.isin(np.arange(256), list(b".!?\n"))
RATE, L1, PASSES, BATCH = 1.0, 0.05, 6, 16
START_BIAS = -6.0
#: Leading bytes of a longer word that form its stem.
STEM = 4
MOST_TEXTS = 16_000
#: Sentences at or above this probability are reported as offending.
OFFENDING = 0.5


def _sentences(data: np.ndarray, offsets: np.ndarray, hasher: WordHasher):
    """Number and sentence of every feature, in order, and the sentences' starts.

    A word is a feature, and so is the stem of a longer one. Feature 0 is the bias.
    """
    words = hasher.words(data, offsets)
    whole = words.hash >> np.uint64(64 - BITS)
    long = np.flatnonzero(words.end - words.start > STEM)
    stems = np.zeros(len(long), dtype=np.uint64)
    for k in range(STEM):
        stems = stems << np.uint64(8) | hasher.fold[data[words.start[long] + k]].astype(np.uint64)
    numbers = np.append(whole, mix(stems) >> np.uint64(64 - BITS))
    numbers = np.maximum(numbers, np.uint64(1)).astype(np.int64)
    owner = np.append(np.arange(len(whole)), long)
    order = np.argsort(owner, kind="stable")
    numbers, owner = numbers[order], owner[order]
    starts = np.union1d(offsets[:-1], np.flatnonzero(ENDS[data]) + 1)
    starts = starts[starts < max(len(data), 1)] if len(data) else np.zeros(1, dtype=np.int64)
    return numbers, np.searchsorted(starts, words.start[owner], side="right") - 1, starts


def _probabilities(numbers: np.ndarray, sentence: np.ndarray, count: int, w: np.ndarray) -> np.ndarray:
    sums = np.bincount(sentence, weights=w[numbers], minlength=count) + w[0]
    return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(NOT_ALPHANUMERIC)
    for batch in batches:
        for i, j, data, offsets in text_chunks(batch.column(1)):
            numbers, sentence, starts = _sentences(data, offsets, hasher)
            ends = pa.array(np.searchsorted(sentence, np.searchsorted(starts, offsets)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(i, j - i),
                    batch.column(2).slice(i, j - i),
                    pa.ListArray.from_arrays(ends, pa.array(numbers.astype(np.int32))),
                    pa.ListArray.from_arrays(ends, pa.array(sentence.astype(np.int32))),
                ],
                ["id", "label", "words", "sentences"],
            )


def learn_from_texts(table: pa.Table, model: np.ndarray) -> np.ndarray:
    """One pass of noisy-or gradient steps over a shard's texts."""
    z, n = model
    words, places = table.column("words").combine_chunks(), table.column("sentences").combine_chunks()
    ends, numbers, sentences = words.offsets.to_numpy(), words.values.to_numpy(), places.values.to_numpy()
    labels = table.column("label").to_numpy()
    for low in range(0, len(labels), BATCH):
        high = min(low + BATCH, len(labels))
        a, b = ends[low], ends[high]
        if a == b:
            continue
        text = np.repeat(np.arange(high - low), np.diff(ends[low : high + 1]))
        f = numbers[a:b]
        _, first, s = np.unique(text.astype(np.int64) << 32 | sentences[a:b], return_index=True, return_inverse=True)
        of = text[first]
        at, place = np.unique(np.append(f, 0), return_inverse=True)
        w = weights_of(z[at], n[at], RATE, L1)
        sums = np.bincount(s, weights=w[place[:-1]], minlength=len(first)) + w[place[-1]]
        p = 1 / (1 + np.exp(-np.clip(sums, -30, 30)))
        clean = np.exp(np.bincount(of, weights=np.log1p(-np.minimum(p, 1 - 1e-12)), minlength=high - low))
        toxic = np.maximum(1 - clean, 1e-9)
        # Gradient of the log loss by a sentence's score: p for a clean text, -p * clean / toxic for a toxic one.
        slope = np.where(labels[low:high] == 1, -clean / toxic, 1.0)[of] * p
        g = np.bincount(np.append(place[:-1], np.full(len(first), place[-1])), weights=np.append(slope[s], slope))
        add_gradient(z, n, at, g, w, RATE)
    return model


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", most_texts: int = MOST_TEXTS
) -> np.ndarray:
    """Sentence weights learnt from at most ``most_texts`` labelled texts."""
    ensure_importable(docs.sparkSession)
    sample = labelled_sample(docs, labels, id_col, text_col, label_col, learn, most_texts).select("id", "text", "label")
    id_type = sample.schema["id"].dataType.simpleString()
    encoded = sample.mapInArrow(_encode, f"id {id_type}, label int, words array<int>, sentences array<int>")
    start = np.zeros((2, BUCKETS))
    start[0, 0] = -START_BIAS * BETA / RATE
    state = train_on_shards(encoded, start, PASSES, learn_from_texts, "toxicity_words")
    return weights_of(*state, RATE, L1).astype(np.float32)


def score_toxicity(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, score, offending``: each whole text's noisy-or, and its offending sentences.

    One row per input row. ``offending`` has the sentences of at least ``OFFENDING`` probability, in
    the text's order. Null and empty texts count as one sentence without words.
    """
    ensure_importable(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, w = WordHasher(NOT_ALPHANUMERIC), shared.value
        for batch in batches:
            for i, j, data, offsets in text_chunks(batch.column(1)):
                numbers, sentence, starts = _sentences(data, offsets, hasher)
                p = _probabilities(numbers, sentence, len(starts), w)
                # Sentences without words are gaps between sentences and say nothing.
                spoken = np.bincount(sentence, minlength=len(starts)) > 0
                logs = np.append(0.0, np.cumsum(np.where(spoken, np.log1p(-np.minimum(p, 1 - 1e-12)), 0.0)))
                first = np.searchsorted(starts, offsets)
                scores = 1 - np.exp(logs[first[1:]] - logs[first[:-1]])
                stops = np.append(starts[1:], len(data))
                found: list[list[str]] = [[] for _ in range(j - i)]
                for k in np.flatnonzero(spoken & (p >= OFFENDING)):
                    text = int(np.searchsorted(offsets, starts[k], side="right")) - 1
                    found[text].append(data[starts[k] : stops[k]].tobytes().decode("utf-8", "replace").strip())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), pa.array(np.clip(scores, 0, 1)), pa.array(found, pa.list_(pa.string()))],
                    ["id", "score", "offending"],
                )

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col), F.col(text_col)).mapInArrow(score, f"id {id_type}, score double, offending array<string>")
    return rows.withColumnRenamed("id", id_col)
