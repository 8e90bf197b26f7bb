"""Language identification that weighs all evidence about a text.

The text itself speaks through the likelihood of its letter triples in each language. The declared
language of the markup counts by how often such declarations agree with the texts of this corpus.
Where a text comes from gives the prior: the languages of its host, smoothed towards those of the
address suffix, and these towards the whole corpus. All counts are grouped aggregations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fulgur.llm.words import text_chunks
from fulgur.session import ensure_importable, materialize

BITS = 16
MOST_TEXTS = 8_000
#: Neighbouring triples overlap, so each counts as a third of an independent observation.
TRIPLE_WEIGHT = 1 / 3
SMOOTHING = 0.5
#: Weight, in texts, of the next coarser level in a smoothed prior.
PRIOR_TEXTS = 10.0
UNKNOWN = "und"

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[0x41:0x5B] += 0x20
_FOLD[[b for b in range(0x80) if not chr(b).isalpha()]] = 0x20


def _triples(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed letter triples of all texts, and where each text's triples start."""
    letters = _FOLD[data]
    if len(letters) < 3:
        return np.empty(0, dtype=np.int64), np.zeros(len(offsets), dtype=np.int64)
    code = (letters[:-2] * np.uint32(65536) + letters[1:-1] * np.uint32(256) + letters[2:]) * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)
    inside = np.ones(len(code), dtype=bool)
    for back in (1, 2):
        edges = offsets[1:-1] - back
        inside[edges[(edges >= 0) & (edges < len(code))]] = False
    inside &= (letters[1:-1] != 0x20) | (letters[:-2] != 0x20)
    places = np.flatnonzero(inside)
    return code[places].astype(np.int64), np.searchsorted(places, offsets)


def learn_triples(texts: DataFrame, most_texts: int = MOST_TEXTS) -> dict[str, np.ndarray]:
    """Log-likelihood of every hashed letter triple by language.

    ``texts`` has ``text, language``; at most ``most_texts`` of them are used, the first in a hash order.
    """
    ensure_importable(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = batch.column(1).to_pylist()
            for i, _, data, offsets in text_chunks(batch.column(0)):
                codes, first = _triples(data, offsets)
                for k, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
                    total = totals.setdefault(languages[i + k], np.zeros(1 << BITS, dtype=np.int64))
                    np.add.at(total, codes[a:b], 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(totals), pa.string()), pa.array([t.tobytes() for t in totals.values()], pa.binary())], ["language", "counts"]
        )

    known = texts.filter("text IS NOT NULL AND language IS NOT NULL").select("text", "language", F.xxhash64("text").alias("h"))
    cut = known.select("h").orderBy("h").limit(most_texts).agg(F.max("h")).first()[0]
    counts: dict[str, np.ndarray] = {}
    if cut is not None:
        for row in known.filter(F.col("h") <= cut).select("text", "language").mapInArrow(count, "language string, counts binary").toLocalIterator():
            counts[row["language"]] = counts.get(row["language"], 0) + np.frombuffer(row["counts"], dtype=np.int64)
    return {k: np.log((v + SMOOTHING) / (v.sum() + SMOOTHING * len(v))).astype(np.float32) for k, v in sorted(counts.items())}


def identify_language(evidence: DataFrame, triples: dict[str, np.ndarray]) -> DataFrame:
    """The most probable language of each text.

    ``evidence`` has ``id, text, declared, host, suffix``. Returns one row per input row: ``id, language,
    confidence`` (its posterior) and ``text_language`` (by the text alone). A text without letters is
    "und" with confidence 0. Missing or unknown declarations say nothing; a missing host or suffix
    is a group of its own. Repeated rows each count as a text.
    """
    ensure_importable(evidence.sparkSession)
    names = list(triples)
    id_type = evidence.schema["id"].dataType.simpleString()
    if not names:
        none = F.lit(UNKNOWN)
        return evidence.select("id", none.alias("language"), F.lit(0.0).alias("confidence"), none.alias("text_language"))
    shared = evidence.sparkSession.sparkContext.broadcast(np.stack([triples[n] for n in names]))

    def likelihoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in text_chunks(batch.column(1)):
                codes, first = _triples(data, offsets)
                sums = np.zeros((j - i, len(names)))
                for k, table in enumerate(shared.value):
                    total = np.append(0.0, np.cumsum(table[codes], dtype=np.float64))
                    sums[:, k] = (total[first[1:]] - total[first[:-1]]) * TRIPLE_WEIGHT
                others = [c.slice(i, j - i) for k, c in enumerate(batch.columns) if k != 1]
                logs = pa.FixedSizeListArray.from_arrays(pa.array(sums.ravel()), len(names)).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*others, logs, pa.array(np.diff(first) > 0)], ["id", "declared", "host", "suffix", "logs", "spoken"])

    read = evidence.select("id", "text", F.lower(F.substring_index(F.trim("declared"), "-", 1)).alias("declared"), "host", "suffix").mapInArrow(
        likelihoods, f"id {id_type}, declared string, host string, suffix string, logs array<double>, spoken boolean"
    )
    best = (F.array_position("logs", F.array_max("logs")) - 1).cast("int")
    known = F.array_position(F.array(*map(F.lit, names)), F.col("declared"))
    scored = materialize(read.withColumn("best", F.when(F.col("spoken"), best)).withColumn("said", F.when(known > 0, known.cast("int") - 1)), "text_likelihoods")

    each = [F.sum((F.col("best") == k).cast("double")).alias(f"n{k}") for k in range(len(names))]
    counts = F.array(*[F.coalesce(F.col(f"n{k}"), F.lit(0.0)) for k in range(len(names))])
    overall = scored.agg(*each).select(counts.alias("c")).first()["c"]
    everyone = sum(overall) + len(names)
    corpus = F.array(*[F.lit((c + 1) / everyone) for c in overall])
    spoken = {r["best"]: r["c"] for r in scored.filter("best IS NOT NULL AND said IS NOT NULL").groupBy("best").agg(*[F.sum((F.col("said") == k).cast("double")).alias(f"n{k}") for k in range(len(names))]).select("best", counts.alias("c")).collect()}
    declared = [[np.log((spoken.get(a, [0.0] * len(names))[b] + (5.0 if a == b else 0.5)) / (sum(spoken.get(a, [])) + 5.0 + 0.5 * (len(names) - 1))) for a in range(len(names))] for b in range(len(names))]

    def smoothed(own: Column, wider: Column) -> Column:
        size = F.aggregate(own, F.lit(0.0), lambda t, c: t + c)
        return F.zip_with(own, wider, lambda c, p: (c + PRIOR_TEXTS * p) / (size + PRIOR_TEXTS))

    by_host = scored.groupBy("suffix", "host").agg(*each)
    by_suffix = by_host.groupBy("suffix").agg(*[F.sum(f"n{k}").alias(f"n{k}") for k in range(len(names))])
    suffixes = by_suffix.select(F.col("suffix").alias("s"), smoothed(counts, corpus).alias("wide"))
    hosts = by_host.withColumn("own", counts).join(suffixes, F.col("suffix").eqNullSafe(F.col("s"))).select("s", F.col("host").alias("h"), smoothed(F.col("own"), F.col("wide")).alias("prior"))
    table = F.array(*[F.array(*[F.lit(float(x)) for x in row]) for row in declared])
    said = F.coalesce(F.get(table, F.col("said")), F.array(*[F.lit(0.0)] * len(names)))
    joined = scored.join(hosts, F.col("suffix").eqNullSafe(F.col("s")) & F.col("host").eqNullSafe(F.col("h")))
    total = F.zip_with(F.zip_with("logs", said, lambda a, b: a + b), F.col("prior"), lambda a, p: a + F.log(p))
    fused = joined.withColumn("total", total).withColumn("top", F.array_max("total"))
    mass = F.aggregate("total", F.lit(0.0), lambda t, x: t + F.exp(x - F.col("top")))
    labels = F.array(*map(F.lit, names))
    return fused.select(
        "id",
        F.when(F.col("spoken"), F.get(labels, (F.array_position("total", F.col("top")) - 1).cast("int"))).otherwise(UNKNOWN).alias("language"),
        F.when(F.col("spoken"), 1 / mass).otherwise(0.0).alias("confidence"),
        F.coalesce(F.get(labels, F.col("best")), F.lit(UNKNOWN)).alias("text_language"),
    )


def page_evidence(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id, text, declared, host, suffix`` of raw web pages."""
    html = F.col(html_col)
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<[^>]*>|&\w+;", " ")
    host = F.lower(F.regexp_extract(F.col(url_col), r"(?i)^(?:https?://)?([^/?#:]+)", 1))
    declared = F.regexp_extract(html, r"""(?i)<html\b[^>]*\blang\s*=\s*["']?([A-Za-z]+)""", 1)
    return pages.select(F.col(id_col).alias("id"), text.alias("text"), declared.alias("declared"), host.alias("host"), F.substring_index(host, ".", -1).alias("suffix"))


def document_evidence(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``id, text, declared, host, suffix`` of plain texts, whose source takes the place of a host."""
    none = F.lit(None).cast("string")
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("declared"), F.col(source_col).alias("host"), none.alias("suffix"))
