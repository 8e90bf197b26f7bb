"""Token files in which any token can be read without decoding those before it.

Ids are cut into chunks of eight bits. Level 0 holds the lowest chunk of every id, level 1 the next
chunk of those ids that have more, and so on. A bitmap per level marks the ids that continue, and a
directory holds the number of marks before every block of the bitmap. So the place of an id's next chunk
is one directory entry plus the marks of one partial block, and frequent small ids take one byte.

A file holds whole documents::

    magic, number of levels, then for each level the numbers of its ids and of its bytes in all
    per level: chunks, bitmap (lowest bit first), directory (8 bytes an entry)
    the documents' ids and ends, as an Arrow stream
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fulgur.session import ensure_importable, materialize, scratch_path

MAGIC = b"IDLEVELS"
#: Bytes of a bitmap block, each with one directory entry.
BLOCK = 64
#: A file ends with the document that brings it to this many tokens.
FILE_TOKENS = 4 << 20
#: Characters of text whose distinct words are kept with their tokens.
KEPT_CHARS = 16 << 20
#: Words that are tokenised together.
WORDS_AT_ONCE = 1_000
#: Stands between words that are tokenised together.
PARTING = "<|\ue000parting\ue000|>"

_MARKS = np.array([bin(b).count("1") for b in range(256)], dtype=np.uint8)
#: Byte-level tokenizers always part a text where white space begins.
_BLANK_BEGINS = r"([^\s\x0b\x1c-\x1f\x{85}\pZ])([ \n])"


def pack_levels(ids: np.ndarray) -> list[tuple[int, bytes]]:
    """Number of ids and bytes of each level."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest > 0xFF
        bitmap = np.packbits(more, bitorder="little")
        marks = np.add.reduceat(_MARKS[bitmap].astype(np.int64), np.arange(0, len(bitmap), BLOCK)) if len(bitmap) else np.zeros(0, dtype=np.int64)
        directory = np.cumsum(marks) - marks
        levels.append((len(rest), (rest & 0xFF).astype(np.uint8).tobytes() + bitmap.tobytes() + directory.astype("<i8").tobytes()))
        if not more.any():
            return levels
        rest = rest[more] >> 8


def pack_file(ids: np.ndarray, documents: pa.RecordBatch) -> bytes:
    """A whole file of ``ids``; ``documents`` has the columns ``id`` and ``end``."""
    levels = pack_levels(ids)
    sizes = np.array([len(levels), *[x for n, body in levels for x in (n, len(body))]], dtype="<i8")
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, documents.schema) as stream:
        stream.write_batch(documents)
    return b"".join([MAGIC, sizes.tobytes(), *[body for _, body in levels], sink.getvalue()])


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path)) if ":" in path else (fs.LocalFileSystem(), path)


class IdFile:
    """Reads ids from an open file, fetching only the bytes that hold them."""

    def __init__(self, file):
        self.file = file
        if self._bytes(0, 8) != MAGIC:
            raise ValueError("not a file of levelled token ids")
        count = int(np.frombuffer(self._bytes(8, 8), "<i8")[0])
        sizes = np.frombuffer(self._bytes(16, 16 * count), "<i8").reshape(count, 2)
        self.counts = [int(n) for n in sizes[:, 0]]
        self.starts = [int(x) for x in 16 + 16 * count + np.concatenate([[0], np.cumsum(sizes[:, 1])])]

    def _bytes(self, at: int, size: int) -> bytes:
        self.file.seek(at)
        return self.file.read(size)

    def __len__(self) -> int:
        return self.counts[0]

    def documents(self) -> pa.Table:
        """``id`` and ``end`` of the file's documents, in order."""
        self.file.seek(self.starts[-1])
        return pa.ipc.open_stream(self.file.read()).read_all()

    def read(self, start: int, stop: int, level: int = 0) -> np.ndarray:
        """The ids from ``start`` up to ``stop``."""
        count, base = self.counts[level], self.starts[level]
        if not 0 <= start <= stop <= count:
            raise IndexError(f"ids {start} to {stop} of {count}")
        ids = np.frombuffer(self._bytes(base + start, stop - start), np.uint8).astype(np.uint32)
        if level + 1 == len(self.counts) or start == stop:
            return ids
        block = start // 8 // BLOCK
        bits = np.frombuffer(self._bytes(base + count + block * BLOCK, (stop + 7) // 8 - block * BLOCK), np.uint8)
        marks = np.unpackbits(bits, bitorder="little")
        skipped = start - block * BLOCK * 8
        directory = base + count + (count + 7) // 8
        before = int(np.frombuffer(self._bytes(directory + 8 * block, 8), "<i8")[0]) + int(marks[:skipped].sum())
        more = marks[skipped : skipped + stop - start].astype(bool)
        ids[more] |= self.read(before, before + int(more.sum()), level + 1) << 8
        return ids


def column_encoder(tokenizer_file: str) -> Callable[[pa.Array], Iterator[np.ndarray]]:
    """Encodes a column of texts by a byte-level tokenizer file, without special tokens of its own.

    Texts are cut where tokens always part, and each distinct word of many texts is tokenised once. Nulls
    count as empty.
    """
    tokenizer, parted = Tokenizer.from_file(tokenizer_file), Tokenizer.from_file(tokenizer_file)
    parted.add_special_tokens([PARTING])
    parting = parted.token_to_id(PARTING)

    def encode_each(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and how many each has."""
        ids, sizes = [np.zeros(0, dtype=np.uint32)], [np.zeros(0, dtype=np.int64)]
        for low in range(0, len(words), WORDS_AT_ONCE):
            some = words[low : low + WORDS_AT_ONCE]
            joined = PARTING.join(some)
            if joined.count(PARTING) == len(some) - 1:
                found = np.array(parted.encode_batch_fast([joined], add_special_tokens=False)[0].ids, dtype=np.uint32)
                ends = np.flatnonzero(found == parting)
                sizes.append(np.diff(ends, prepend=-1, append=len(found)) - 1)
                ids.append(np.delete(found, ends))
            else:
                each = [e.ids for e in tokenizer.encode_batch_fast(some, add_special_tokens=False)]
                sizes.append(np.array([len(x) for x in each]))
                ids += [np.array(x, dtype=np.uint32) for x in each]
        return np.concatenate(ids), np.concatenate(sizes)

    def encode_some(texts: pa.Array) -> Iterator[np.ndarray]:
        # Texts that hold the mark for cuts themselves are encoded whole.
        marked = pc.match_substring(texts, "\0")
        whole = iter(tokenizer.encode_batch_fast(texts.filter(marked).to_pylist(), add_special_tokens=False))
        cut = pc.split_pattern(pc.replace_substring_regex(pc.if_else(marked, "", texts), _BLANK_BEGINS, "\\1\0\\2"), "\0")
        words = cut.flatten().dictionary_encode()
        ids, sizes = encode_each(words.dictionary.to_pylist())
        word = words.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[word])])
        found = ids[np.repeat((np.cumsum(sizes) - sizes)[word] - ends[:-1], sizes[word]) + np.arange(ends[-1])]
        bounds = ends[cut.offsets.to_numpy() - cut.offsets[0].as_py()].tolist()
        for i, as_whole in enumerate(marked.to_pylist()):
            yield np.array(next(whole).ids, dtype=np.uint32) if as_whole else found[bounds[i] : bounds[i + 1]]

    def encode(texts: pa.Array) -> Iterator[np.ndarray]:
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        ends = np.cumsum(pc.utf8_length(texts).to_numpy())
        low = 0
        while low < len(texts):
            high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + KEPT_CHARS, side="right")))
            yield from encode_some(texts.slice(low, high - low))
            low = high

    return encode


def text_encoder(tokenizer_file: str) -> Callable[[str], np.ndarray]:
    """Encodes one text as ``column_encoder`` does a column of them."""
    encode = column_encoder(tokenizer_file)
    return lambda text: next(encode(pa.array([text])))


def write_id_files(docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenises all texts into files; returns ``path, part, number, n_tokens`` of each file.

    Documents lie in ascending order of id (null first), then of a hash of the text, each followed by
    ``end_id``; null texts count as empty. Files lie in the order of ``part, number``. The returned table
    is the list of valid files: a task that is run again writes new files, and only those of the run that
    counts are listed.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    folder = scratch_path(spark, "id_files")
    encode = column_encoder(tokenizer_file)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives a task one core.
        part, number = TaskContext.get().partitionId(), 0
        tokens, ids, ends, n = [], [], [], 0

        def flush() -> pa.RecordBatch:
            path = f"{folder}/{part:06d}-{number:06d}-{uuid.uuid4().hex[:8]}.ids"
            store, name = _open(path)
            store.create_dir(name.rsplit("/", 1)[0], recursive=True)
            with store.open_output_stream(name) as file:
                file.write(pack_file(np.concatenate(tokens), pa.record_batch([pa.array(ids, kind), pa.array(ends, pa.int64())], ["id", "end"])))
            return pa.record_batch([[path], pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([n], pa.int64())], ["path", "part", "number", "n_tokens"])

        for batch in batches:
            kind = batch.column(0).type
            for i, encoded in enumerate(encode(batch.column(1))):
                tokens += [encoded, np.array([end_id], dtype=np.uint32)]
                n += len(tokens[-2]) + 1
                ids.append(batch.column(0)[i].as_py())
                ends.append(n)
                if n >= FILE_TOKENS:
                    yield flush()
                    number += 1
                    tokens, ids, ends, n = [], [], [], 0
        if ids:
            yield flush()

    ordered = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).orderBy("id", F.xxhash64("text"))
    return materialize(ordered.mapInArrow(write, "path string, part int, number int, n_tokens long"), "id_file_list")


def read_id_files(files: DataFrame, id_type: str = "long", id_col: str = "doc_id") -> DataFrame:
    """``<id_col>, start, n_tokens, ids_crc32`` of every document in the listed files.

    ``start`` counts the ids of all documents before it. The checksum is that of the document's ids as
    four-byte integers, lowest byte first.
    """
    ensure_importable(files.sparkSession)
    # Running sums over a part's files and over the parts: neither grows with the documents.
    within = Window.partitionBy("part").orderBy("number")
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    placed = files.withColumn("inside", F.sum("n_tokens").over(within) - F.col("n_tokens")).join(before, "part")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                store, name = _open(path)
                with store.open_input_file(name) as file:
                    source = IdFile(file)
                    documents = source.documents()
                    ends = documents.column("end").to_numpy()
                    starts = np.concatenate([[0], ends[:-1]])
                    sums = [zlib.crc32(source.read(a, b).astype("<u4").tobytes()) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                columns = [documents.column("id").combine_chunks(), pa.array(starts + first), pa.array(ends - starts), pa.array(sums, pa.int64())]
                yield pa.record_batch(columns, [id_col, "start", "n_tokens", "ids_crc32"])

    dealt = placed.select("path", (F.col("before") + F.col("inside")).alias("first")).repartition("path")
    return dealt.mapInArrow(read, f"`{id_col}` {id_type}, start long, n_tokens long, ids_crc32 long")
