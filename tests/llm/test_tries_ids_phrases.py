"""Conversation tries, token files and phrases against brute-force versions, on rows made up for these tests."""

import hashlib
import json
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from fulgur.llm import prefix_trie as trie_module
from fulgur.llm.addressable_ids import PARTING, IdFile, column_encoder, pack_file, read_id_files, text_encoder, write_id_files
from fulgur.llm.collocations import collocations
from fulgur.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth int"


def made_up_turns():
    """Conversations over few different turns, so that many share their beginnings."""
    rng = random.Random(5)
    texts = ["hello there", "", None, "a b\tc", "why?"]
    rows = []
    for conv in range(150):
        for turn in range(rng.choice([1, 2, 3, 6])):
            text = rng.choice(texts) if rng.random() < 0.8 else f"only {conv} {turn}"
            rows.append((conv * 7, turn if turn else None, rng.choice(["user", None]), text, 9))
    return [*rows, (None, 1, "user", "nobody's", 9)]


def brute_force_trie(rows, extra):
    paths = defaultdict(list, {c: [] for c in extra})
    for conv, turn, role, text, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], -1 if r[1] is None else r[1])):
        paths[conv].append((role or "", text or ""))
    members = defaultdict(list)
    for conv, path in sorted(paths.items()):
        for d in range(len(path) + 1):
            members[tuple(path[:d])].append(conv)
    parents = {node[:-1] for node in members if node}
    found = []
    for node, convs in members.items():
        under = [m for m in members if m[: len(node)] == node]
        saved = sum((len(members[m]) - 1) * len(re.findall(trie_module.WORD, m[-1][1])) for m in under if m)
        ends = ",".join(str(c) for c in convs if len(paths[c]) == len(node))
        found.append((
            convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), sum(len(m) == len(node) + 1 for m in under),
            sum(m not in parents for m in under), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return found


@pytest.mark.parametrize("block", [1 << 16, 64])
def test_trie_matches_brute_force_also_with_a_crowded_sketch(spark, monkeypatch, block):
    monkeypatch.setattr(trie_module, "BLOCK", block)
    if block == 64:
        monkeypatch.setattr(trie_module, "MOST_CELLS", 64)
    rows = made_up_turns()
    extra = [3, 10_000]
    found = prefix_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in extra], "conv_id long"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(brute_force_trie(rows, extra), key=str)


def test_no_conversations_have_no_trie(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).collect() == []


def test_any_ids_are_read_back():
    rng = np.random.default_rng(1)
    ids = np.concatenate([rng.integers(0, 300, 9_000), rng.integers(0, 1 << 32, 500), np.zeros(700, int)]).astype(np.uint32)
    rng.shuffle(ids)
    file = IdFile(pa.BufferReader(pack_file(ids, pa.record_batch([[None, 7], [10, len(ids)]], ["id", "end"]))))
    assert len(file) == len(ids) and file.documents().to_pydict() == {"id": [None, 7], "end": [10, len(ids)]}
    assert (file.read(0, len(ids)) == ids).all()
    for a, b in rng.integers(0, len(ids) + 1, (300, 2)):
        assert (file.read(min(a, b), max(a, b)) == ids[min(a, b) : max(a, b)]).all()
    assert all(file.read(i, i + 1)[0] == ids[i] for i in range(0, len(ids), 37))
    with pytest.raises(IndexError):
        file.read(5, len(ids) + 1)


@pytest.fixture(scope="module")
def tokenizer_file(tmp_path_factory):
    """A byte-level tokenizer of single bytes and a few merges, made up for these tests."""
    from tokenizers.pre_tokenizers import ByteLevel

    vocabulary = {c: i for i, c in enumerate([*sorted(ByteLevel.alphabet()), "th", "the", "Ġa"])}
    model = {"type": "BPE", "vocab": vocabulary, "merges": ["t h", "th e", "Ġ a"]}
    level = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
    path = tmp_path_factory.mktemp("tokenizer") / "bytes.json"
    path.write_text(json.dumps({"version": "1.0", "added_tokens": [], "pre_tokenizer": level, "decoder": level, "model": model}))
    return str(path)


def test_documents_are_found_in_token_files(spark, tokenizer_file, monkeypatch):
    monkeypatch.setattr("fulgur.llm.addressable_ids.FILE_TOKENS", 500)
    texts = [None, "", "the other\n a été", "the a " * 200_000, *[f"row {i} the 中文" * (i % 9) for i in range(80)], "same", "same"]
    ids = [None, *range(len(texts) - 3), 5, 5]
    rows = list(zip(ids, texts, ["x"] * len(ids), strict=True))
    files = write_id_files(spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5), tokenizer_file, 2)
    found = read_id_files(files).orderBy("start").collect()
    encode = text_encoder(tokenizer_file)
    expected = Counter()
    for i, text in zip(ids, texts, strict=True):
        tokens = np.append(encode(text or ""), 2)
        expected[i, len(tokens), zlib.crc32(tokens.astype("<u4").tobytes())] += 1
    assert Counter((r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in found) == expected
    assert [-1 if r["doc_id"] is None else r["doc_id"] for r in found] == sorted(-1 if i is None else i for i in ids)
    assert [r["start"] for r in found] == [sum(r["n_tokens"] for r in found[:k]) for k in range(len(found))]
    assert read_id_files(write_id_files(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file, 2)).collect() == []


def test_long_texts_are_encoded_whole(tokenizer_file):
    from tokenizers import Tokenizer

    text = "it's the a  the\n the 12 the " * 30_000
    assert text_encoder(tokenizer_file)(text).tolist() == Tokenizer.from_file(tokenizer_file).encode(text).ids


def test_words_encoded_apart_equal_texts_encoded_whole(tokenizer_file, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr("fulgur.llm.addressable_ids.KEPT_CHARS", 50)
    whole, encode = Tokenizer.from_file(tokenizer_file), text_encoder(tokenizer_file)
    texts = [
        "", " ", "  two  blanks here ", "it's don't 'tis 's", "a\u00a0b \u3000c\x1c d\x85 e", "end<|endoftext|> of <|endoftext|>text", "१२ हिन्दी में पाठ, 中文 字 x_1 _y",
        "tabs\tand\r\n lines \n next", "a,b; c: d! e? f. g", "e\u0301 e\u0301 x \u0301 y", "🙂 🙂a b🙂 c", "1 2 34 5a a5 \u00b2 x",
    ]
    for text in texts * 2:
        assert encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_a_column_is_encoded_like_its_texts(tokenizer_file, monkeypatch):
    from tokenizers import Tokenizer

    whole, encode = Tokenizer.from_file(tokenizer_file), column_encoder(tokenizer_file)
    texts = [None, "", "the a the a", f"a {PARTING} b{PARTING}", "zero\0 byte", "two\n\n lines\n\n\nthe\n a", " \n", "the"] * 3
    for kept in (1, 30, 1 << 20):
        monkeypatch.setattr("fulgur.llm.addressable_ids.KEPT_CHARS", kept)
        found = [ids.tolist() for ids in encode(pa.array(texts).slice(1))]
        assert found == [whole.encode(t or "", add_special_tokens=False).ids for t in texts[1:]]


def brute_force_phrases(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        scored = []
        for p, a in f.items():
            longer = [q for q in f if len(q) > len(p) and f[q] >= least and any(q[i : i + len(p)] == p for i in range(len(q)))] if a >= least and len(p) > 1 else []
            if a >= least and len(p) > 1 and not any(100 * f[q] >= 50 * a for q in longer):
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return found


def test_phrases_match_brute_force(spark):
    rng = random.Random(4)
    words = ["New", "york", "city", "É", "é", "x y", "of", "the", "a-b", "中"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", "\n"]) for _ in range(90)) for _ in range(40)]
    rows = [(rng.choice(["en", None, "de"]), t, "clash") for t in [*texts, None, "", " . ", "New york city " * 40]]
    docs = spark.createDataFrame(rows, "lang string, text string, n string")
    expected = brute_force_phrases([r[:2] for r in rows], 10, 30)
    assert len(expected) > 60
    assert sorted(map(tuple, collocations(docs, top=30).collect())) == sorted(expected)
    assert collocations(docs.limit(0)).collect() == []
