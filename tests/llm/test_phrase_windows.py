"""Phrase windows on texts made up for these tests."""

import numpy as np
import pyarrow as pa

from fulgur.llm import collocations
from fulgur.llm.words import WordHasher


def test_few_texts_are_held_as_windows_at_once():
    texts = [f"made up text {i} " * 100 for i in range(4_000)]
    batch = pa.record_batch([["en"] * len(texts), texts], ["grp", "text"])
    sizes = [found.data.nbytes for _, found in collocations._windows(batch, 3, WordHasher(b" "))]
    assert max(sizes) <= 1 << 20
    assert sum(sizes) == sum(map(len, texts))


def test_sorted_hashes_are_restored():
    for hashes in ([], [7], [0, 0, 5, 1 << 31, (1 << 32) - 1, (1 << 32) - 1]):
        assert collocations._unpack(collocations._pack(np.array(hashes, dtype=np.uint32))).tolist() == hashes
