"""Corpus operators against brute-force versions, on small rows made up for these tests."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fulgur.llm import curriculum, decontamination, language, line_dedup, near_duplicates, quality_model, quality_rules, toxicity
from fulgur.llm.revisits import canonical_url, resolve_revisits
from fulgur.llm.token_files import token_counts

SPACE = r"[^\x20\x09-\x0D]+"


def made_up_texts(n=120, seed=3):
    """Random words with repeated passages, edited copies, and odd rows."""
    rng = random.Random(seed)
    words = ["river", "Stone", "of", "the", "leaf", "été", "Und", "run", "x9", "a"] + [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 25, 60, 200]))) for _ in range(n)]
    for i in range(0, n, 4):
        copy = texts[i].split(" ")
        for _ in range(rng.choice([0, 1, 2, 4])):
            copy[rng.randrange(len(copy))] = "edited"
        texts.append(" ".join(copy))
    texts += [None, "", " \n\t", "one", "one", "the same\nthe same\n\nend", "r s t u v w x y z " * 9, "long " * 30_000]
    return texts


def frame(spark, texts, columns="doc_id long, text string, lang string, source string, position int"):
    return spark.createDataFrame([(i, t, "en", f"s{i % 5}" if i % 7 else None, 1) for i, t in enumerate(texts)], columns)


@pytest.fixture(scope="module")
def docs(spark):
    return frame(spark, made_up_texts()).cache()


def test_near_duplicates_match_all_pairs(spark, docs):
    rows = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs, width=4).collect()}
    sets = {}
    for i, text in enumerate(made_up_texts()):
        w = re.findall(SPACE, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        k = min(4, len(w))
        sets[i] = {tuple(w[j : j + k]) for j in range(len(w) - k + 1)} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    assert {i: r["component_id"] for i, r in rows.items()} == root
    assert {i: r["n_shingles"] for i, r in rows.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r["kept"] == (i == root[i]) for i, r in rows.items())


def test_text_statistics_match_counting(docs):
    found = {r["doc_id"]: r for r in quality_rules.judge_quality(docs).collect()}
    for i, text in enumerate(made_up_texts()):
        w = re.findall(SPACE, text or "")
        windows = Counter(tuple(w[j : j + 8]) for j in range(len(w) - 7))
        covered = {k for j in range(len(w) - 7) if windows[tuple(w[j : j + 8])] > 1 for k in range(j, j + 8)}
        lines = [x for x in (text or "").split("\n") if re.search(SPACE, x)]
        expected = (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered))
        r = found[i]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == expected
        assert r["base_failed"] == (len(w) < 20 or 100 * len(covered) > 30 * len(w))
        assert not (r["kept"] and r["base_failed"])


def test_one_defect_outvotes_silent_rules(spark):
    rng = random.Random(6)
    plain = [" ".join(rng.choices(["river", "stone", "leaf", "under", "walks", "été"], k=60)) + f" end{i}." for i in range(200)]
    # Made-up junk: symbols glued to words in one half, cells of a table in the other.
    junk = [t.replace(" ", "%%% ") if i % 2 else t.replace(" ", " | ") for i, t in enumerate(plain[:30])]
    shouted = [t.upper().replace(" ", "!! ") for t in plain[30:40]]
    got = {r["doc_id"]: r["kept"] for r in quality_rules.judge_quality(frame(spark, plain + junk + shouted)).collect()}
    assert all(got[i] for i in range(200))
    assert not any(got[i] for i in range(200, 240))


def test_contamination_matches_window_search(spark, docs):
    texts = made_up_texts()
    items = [(1, texts[2]), (2, "The of"), (3, None), (4, "  "), (5, " ".join((texts[5] or "").split()[:12])), (5, texts[6])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    windows = {}
    for item, text in items:
        w = words(text)
        k = min(10, len(w))
        for j in range(len(w) - k + 1 if w else 0):
            windows.setdefault(tuple(w[j : j + k]), set()).add(str(item))
    found = {r["doc_id"]: r for r in decontamination.contamination(docs, benchmark).collect()}
    for i, text in enumerate(texts):
        w, hit, ids = words(text), set(), set()
        for k in {len(x) for x in windows}:
            for j in range(len(w) - k + 1):
                if got := windows.get(tuple(w[j : j + k])):
                    hit.update(range(j, j + k))
                    ids |= got
        assert (found[i]["n_words"], found[i]["n_hit"], found[i]["item_ids"]) == (len(w), len(hit), sorted(ids))


def test_mix_meets_every_target(docs):
    rows = curriculum.assign_positions(docs).collect()
    size, taken, target = Counter(), Counter(), {}
    for r in rows:
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert r["taken"] <= 2 * r["size"]
        assert all(0 <= c["position"] <= 1 for c in r["copies"])
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1e-6 * sum(size.values())
    assert all(abs(taken[s] - target[s]) < 1 and target[s] <= 2 * size[s] + 1e-6 for s in size)
    order = curriculum.training_order(docs.drop("position")).collect()
    assert [r["position"] for r in order] == sorted(r["position"] for r in order)
    assert sum(r["words"] for r in order) == sum(taken.values())


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_banded_distance_matches_the_full_table():
    rng = random.Random(1)
    for _ in range(4000):
        a, b = ("".join(rng.choices("ab", k=rng.randrange(9))) for _ in range(2))
        for distance in (1, 2, 3):
            assert line_dedup.within(a, b, distance) == (edits(a, b) <= distance), (a, b, distance)


def test_lines_are_told_apart_by_their_pieces_only_beyond_the_distance():
    rng = random.Random(2)
    told = 0
    for _ in range(300):
        a = "".join(rng.choices("abcdef ", k=rng.choice((40, 90, 160))))
        line = list(a)
        for _ in range(rng.randrange(len(a) // 6)):
            at = rng.randrange(len(line))
            line[at : at + 1] = rng.choice(["", "x", "xy"])
        b, distance = "".join(line), len(a) // 20
        actual = edits(a, b)
        assert line_dedup.within(a, b, distance) == (actual <= distance)
        if line_dedup.too_far(a, b, distance):
            told += 1
            assert actual > distance
    assert told > 30


@pytest.mark.parametrize("distance", [1, 2])
def test_repeated_lines_match_all_pairs(spark, distance):
    rng = random.Random(5)
    base = ["".join(rng.choices("abcdef ", k=12)) + "." for _ in range(12)]
    lines = []
    for _ in range(90):
        line = list(rng.choice(base))
        for _ in range(rng.randrange(4)):
            line[rng.randrange(len(line))] = rng.choice("xyz")
        lines.append("".join(line).strip())
    texts = ["\n".join(lines[i : i + 3]) for i in range(0, 90, 3)] + [None, "", "short"]
    found = line_dedup.repeated_lines(frame(spark, texts), distance=distance, least_chars=8)
    seen, expected = [], set()
    for i, text in enumerate(texts[:30]):
        for k, line in enumerate(text.split("\n")):
            first = line not in seen
            if not first or any(edits(line, s) <= distance for s in seen):
                expected.add((i, k))
            seen.append(line)
    assert {(r["doc_id"], r["number"]) for r in found.collect()} == expected


def test_longer_lines_may_differ_by_more(spark):
    rng = random.Random(6)
    rows = []
    for n in (40, 59, 60, 100, 140, 200, 230, 300) * 2:
        base = "".join(rng.choices("abcdefgh ", k=n - 1)) + "."
        for most in (0, n // 20, n // 20, n // 20 + 1, n // 20 + 2):
            line = list(base)
            # Edits spread evenly leave the shortest runs unchanged.
            for k in range(most):
                line[(k + 1) * n // (most + 1) - 1] = rng.choice(["", "x"])
            rows.append((n, "".join(line)))
    expected = set()
    for i, (_, line) in enumerate(rows):
        earlier = [x for _, x in rows[i // 5 * 5 : i]]
        if line in earlier or any(min(len(line), len(x)) >= 40 and edits(line, x) <= min(len(line), len(x)) // 20 for x in earlier):
            expected.add(i)
    found = line_dedup.repeated_lines(frame(spark, [line for _, line in rows]))
    assert len(expected) > 16
    assert {r["doc_id"] for r in found.collect()} == expected


def test_documents_keep_their_own_lines(spark):
    shared = "\n".join(f"Clause {i} of a made-up licence that many documents carry at their end." for i in "abcdefgh")
    texts = [f"First text.\n{shared}", f"A short text of its own.\n{shared}", shared, None, ""]
    left = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(frame(spark, texts), percent=0, distance=0).collect()}
    assert left == {0: texts[0], 1: "A short text of its own.", 3: None, 4: ""}


def test_short_lines_repeat_equal_ones_and_stay(spark):
    docs = frame(spark, ["Contents\n\nOne", "Contents\n\n \nTwo", "Contentz"])
    assert [(r["doc_id"], r["number"], r["like_id"]) for r in line_dedup.repeated_lines(docs).collect()] == [(1, 0, 0)]
    assert sorted(r["text"] for r in line_dedup.drop_repeated_lines(docs).collect()) == ["Contents\n\n \nTwo", "Contents\n\nOne", "Contentz"]


def test_runs_of_lines_are_dealt_in_few_bytes():
    rng = np.random.default_rng(3)
    lines = ["".join(rng.choice(list("abcdefgh "), 200)) for _ in range(2_000)]
    batch = pa.record_batch([pa.array(rng.integers(-(1 << 63), (1 << 63) - 1, len(lines))), pa.array(lines)], ["line", "line_text"])
    none = np.packbits(np.zeros(1 << 22, dtype=bool))
    packed = [k for part in line_dedup._keys(iter([batch]), 1, 5, 12, none, 2) for k in part.column(1).to_pylist()]
    assert len(packed) == 4
    assert sum(len(pa.compress(k, "lz4", asbytes=True)) for k in packed) < 13 * sum(map(len, packed)) / 16


def test_token_files_round_trip(spark, tmp_path):
    rng = random.Random(2)
    lengths = [0, 5, 0, 70_000, 1, *[rng.randrange(400) for _ in range(300)]]
    tokens = [t for n in lengths for t in [*[7] * n, 50256]][:-1]
    (tmp_path / "a.bin").write_bytes(b"".join(t.to_bytes(2, "little") for t in tokens))
    (tmp_path / "empty.bin").write_bytes(b"")
    rows = token_counts(spark, str(tmp_path), 50256).orderBy("number").collect()
    assert [r["n_tokens"] for r in rows] == lengths
    assert [r["number"] for r in rows] == list(range(len(lengths)))


def test_token_blocks_are_stitched_without_their_ends(spark, tmp_path):
    (tmp_path / "a.bin").write_bytes(bytes([1, 0, 7, 0, 2, 0]))

    def windows(plan):
        below = [plan.children().apply(i) for i in range(plan.children().size())]
        return [plan] * (plan.nodeName() == "Window") + [w for p in below for w in windows(p)]

    found = windows(token_counts(spark, str(tmp_path), 7)._jdf.queryExecution().optimizedPlan())
    assert found and all("array" not in w.schema().simpleString() for w in found)


def test_revisits_take_the_latest_earlier_response(spark):
    h = {"etag": "a", "x": "stored", "date": "1"}
    rows = [
        (1, "response", "http://A.example/p", "2024-01-01 00:00:00", h, "old"),
        (2, "response", "https://a.example/p/", "2024-01-03 00:00:00", h, "new"),
        (3, "revisit", "https://a.example:443/p#top", "2024-01-03 05:00:00", {"etag": "a", "date": "2", "x": "no"}, None),
        (4, "revisit", "https://a.example/p", "2024-01-02 00:00:00", {"etag": "b"}, None),
        (5, "revisit", "https://a.example/p", "2023-01-02 00:00:00", None, None),
        (6, "revisit", None, "2024-02-02 00:00:00", {"etag": "a"}, None),
        (7, "revisit", "https://a.example/p", "2024-01-03 00:00:00", {"etag": "a"}, None),
    ]
    records = spark.createDataFrame(rows, "record_id long, kind string, url string, fetched string, headers map<string,string>, body string")
    got = {r["record_id"]: r for r in resolve_revisits(records.withColumn("fetched", F.to_timestamp("fetched"))).collect()}
    assert {k: (r["outcome"], r["response_id"], r["body"]) for k, r in got.items()} == {
        3: ("resolved", 2, "new"), 4: ("changed", 1, None), 5: ("missing", None, None), 6: ("missing", None, None), 7: ("resolved", 1, "old"),
    }
    assert got[3]["headers"] == {"etag": "a", "date": "2", "x": "stored"}
    assert spark.range(1).select(canonical_url(F.lit("HTTP://Ex.org:80/A/?q#f"))).first()[0] == "ex.org/A/?q"


def test_classifiers_learn_and_hold_out(spark):
    rng = random.Random(4)
    calm = [f"calm{i}" for i in range(80)]
    texts = [". ".join(" ".join(rng.choices(calm, k=8)) for _ in range(5)) for _ in range(500)]
    bad = {i for i in range(500) if i % 3 == 0}
    texts = [t.replace(". ", ". vilest " if rng.random() < 0.5 else ". you vilest ", 1) if i in bad else t for i, t in enumerate(texts)]
    rows = frame(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i in bad), int(i not in bad)) for i in range(500)], "doc_id long, toxic int, quality int")
    learn = F.col("id") % 2 == 0
    toxic = toxicity.score_toxicity(rows, toxicity.train_toxicity_model(rows, labels, learn)).collect()
    assert len(toxic) == 502 and all(0 <= r["score"] <= 1 for r in toxic)
    odd = [r for r in toxic if r["doc_id"] < 500 and r["doc_id"] % 2]
    assert sum((r["score"] >= 0.7) == (r["doc_id"] in bad) for r in odd) >= 0.95 * len(odd)
    assert all("vilest" in s for r in odd if r["doc_id"] in bad for s in r["offending"])
    marked = frame(spark, [t.replace(" ", "*** ") if i in bad else t for i, t in enumerate(texts)])
    good = quality_model.score_quality(marked, quality_model.train_quality_model(marked, labels, learn)).collect()
    odd = [r for r in good if r["doc_id"] % 2]
    assert sum((r["score"] >= 0.5) == (r["doc_id"] not in bad) for r in odd) >= 0.95 * len(odd)


def test_quality_model_sees_stuttering_in_new_words(spark):
    rng = random.Random(8)
    # Made-up words, so that no stuttered word of the held-out half was seen in training.
    texts = [[f"{rng.choice('abcdefgh')}{rng.randrange(10**6)}x" for _ in range(40)] for _ in range(300)]
    texts = [" ".join(w if i % 3 else [x for x in w[:8] for _ in range(5)]) for i, w in enumerate(texts)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    docs = frame(spark, texts)
    scored = quality_model.score_quality(docs, quality_model.train_quality_model(docs, labels, F.col("id") % 2 == 0))
    odd = [r for r in scored.collect() if r["doc_id"] % 2]
    assert sum((r["score"] >= 0.5) == (r["doc_id"] % 3 > 0) for r in odd) >= 0.95 * len(odd)


def test_language_follows_text_then_markup(spark):
    en, de = "the river and the stone with that", "der fluss und das haus mit dem stein"
    docs = spark.createDataFrame([(en, "en")] * 20 + [(de, "de")] * 20, "text string, language string")
    triples = language.learn_triples(docs)
    rows = [(1, de, "en", "h", "org"), (2, "the and the", None, None, None), (3, None, "de", "h", "org"), (4, "q", "de-AT", "h", "org"), (5, "", "zz", "h", "org")]
    evidence = spark.createDataFrame(rows, "id long, text string, declared string, host string, suffix string")
    got = {r["id"]: r["language"] for r in language.identify_language(evidence, triples).collect()}
    assert got[1] == "de" and got[2] == "en" and got[3] == got[5] == "und"


def test_empty_tables(spark):
    none = frame(spark, ["x"]).filter("doc_id < 0")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert quality_rules.judge_quality(none).count() == 0
    assert decontamination.contamination(none, benchmark).count() == 0
    assert curriculum.assign_positions(none).count() == 0
    assert line_dedup.repeated_lines(none).count() == 0
    assert language.identify_language(language.document_evidence(none), {}).count() == 0
    assert toxicity.score_toxicity(none, toxicity.train_toxicity_model(none, labels, F.lit(True))).count() == 0
