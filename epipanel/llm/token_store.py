"""Token ids of a corpus in compressed shard files that can be searched.

Each shard holds the ids of consecutive documents as a wavelet matrix: one
plane of bits for each binary digit of the ids, highest first, the ids being
stably sorted by each digit before the next.  With counts of set bits, a shard
answers "which token is at i", "how often does t occur before i" and "where is
the k-th t" without unpacking the sequence.

A file is a JSON header line, the document index, then the planes; index and
planes are Zstandard frames.
"""

from __future__ import annotations

import json
import re
import string
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_run_dir
from .batches import loaded, map_batches, one_per_task, read_file, slices, work_table, write_file
from .bpe import Remembered, byte_letters, packed

SHARD_TOKENS = 8_000_000
MAGIC = "token-shard-1"
SPACE_LETTER = byte_letters(" ")


def digit_moves(digit: np.ndarray, block: int = 1 << 14) -> Iterator[tuple[slice, np.ndarray, slice, np.ndarray, slice]]:
    """How a stable sort by one digit moves values, in blocks that fit the processor's cache.

    Each block comes with the places of its zeros inside it, where they lie
    after the sort, and the same for its ones.
    """
    zero, one = 0, len(digit) - int(np.count_nonzero(digit))
    for start in range(0, len(digit), block):
        part = digit[start:start + block]
        zeros, ones = np.flatnonzero(~part), np.flatnonzero(part)
        yield slice(start, start + block), zeros, slice(zero, zero + len(zeros)), ones, slice(one, one + len(ones))
        zero, one = zero + len(zeros), one + len(ones)


class WaveletMatrix:
    """A sequence of non-negative integers as planes of bits with rank and select."""

    def __init__(self, planes: list[np.ndarray], size: int):
        self.planes, self.size = planes, size
        padded = [np.pad(p, (0, -len(p) % 8)).view("<u8") for p in planes]
        self.before = [np.concatenate(([0], np.cumsum(np.bitwise_count(p), dtype=np.int64))) for p in padded]
        self.zeros = [size - int(b[-1]) for b in self.before]

    @staticmethod
    def planes_of(values: np.ndarray, bits: int) -> Iterator[np.ndarray]:
        """Packed bits of each plane, highest digit first."""
        for level in range(bits - 1, -1, -1):
            if level < 8:
                values = values.astype(np.uint8, copy=False)  # higher digits are done
            digit = values & values.dtype.type(1 << level) != 0
            yield np.packbits(digit, bitorder="little")
            if level:
                ordered = np.empty_like(values)
                for block, zeros, to_zeros, ones, to_ones in digit_moves(digit):
                    ordered[to_zeros], ordered[to_ones] = values[block].take(zeros), values[block].take(ones)
                values = ordered

    def ones(self, level: int, end: int) -> int:
        """Set bits of a plane before position ``end``."""
        word, rest = divmod(end, 64)
        tail = int.from_bytes(self.planes[level][8 * word: 8 * word + 8].tobytes(), "little") & ((1 << rest) - 1)
        return int(self.before[level][word]) + tail.bit_count()

    def access(self, i: int) -> int:
        """The value at position ``i``."""
        value = 0
        for level, plane in enumerate(self.planes):
            digit = int(plane[i >> 3]) >> (i & 7) & 1
            ones = self.ones(level, i)
            i = self.zeros[level] + ones if digit else i - ones
            value = value << 1 | digit
        return value

    def bounds(self, value: int, end: int) -> tuple[int, int]:
        """Where the copies of ``value`` before ``end`` lie after the last sort."""
        start = 0
        if value >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            a, b = self.ones(level, start), self.ones(level, end)
            if value >> (len(self.planes) - 1 - level) & 1:
                start, end = self.zeros[level] + a, self.zeros[level] + b
            else:
                start, end = start - a, end - b
        return start, end

    def rank(self, value: int, end: int | None = None) -> int:
        """How often ``value`` occurs before position ``end`` (default: at all)."""
        start, stop = self.bounds(value, self.size if end is None else end)
        return stop - start

    def select(self, value: int, k: int) -> int:
        """Position of the ``k``-th copy of ``value``, counted from 0."""
        start, stop = self.bounds(value, self.size)
        if not 0 <= k < stop - start:
            raise IndexError(f"{value} occurs {stop - start} times")
        at = start + k
        for level in range(len(self.planes) - 1, -1, -1):
            digit = value >> (len(self.planes) - 1 - level) & 1
            wanted = at - self.zeros[level] + 1 if digit else at + 1
            low, high = 0, self.size  # the smallest end with that many equal bits before it
            while low < high:
                mid = (low + high) // 2
                ones = self.ones(level, mid)
                low, high = (low, mid) if (ones if digit else mid - ones) >= wanted else (mid + 1, high)
            at = low - 1
        return at

    def values(self) -> np.ndarray:
        """The whole sequence, rebuilt from the lowest plane up."""
        values = np.zeros(self.size, np.uint8)
        for level in range(len(self.planes) - 1, -1, -1):
            digit = np.unpackbits(self.planes[level], count=self.size, bitorder="little").view(bool)
            weight = 1 << (len(self.planes) - 1 - level)
            values = values.astype(np.promote_types(values.dtype, np.min_scalar_type(weight)), copy=False)
            values[self.zeros[level]:] |= values.dtype.type(weight)
            above = np.empty_like(values)
            for block, zeros, from_zeros, ones, from_ones in digit_moves(digit):
                above[block][zeros], above[block][ones] = values[from_zeros], values[from_ones]
            values = above
        return values


def pack_shard(keys: list[int | None], lengths: list[int], ids: np.ndarray) -> Iterator[bytes]:
    """The bytes of a shard file: ``lengths`` cut ``ids`` into the documents ``keys``."""
    compress = zstandard.ZstdCompressor(level=1).compress
    bits = max(1, int(ids.max(initial=0)).bit_length())
    index = compress(json.dumps([keys, lengths]).encode())
    planes = [compress(plane.tobytes()) for plane in WaveletMatrix.planes_of(ids, bits)]
    header = {"format": MAGIC, "tokens": len(ids), "index": len(index), "planes": [len(p) for p in planes]}
    yield json.dumps(header).encode() + b"\n"
    yield index
    yield from planes


def open_shard(path: str) -> tuple[list[int | None], list[int], WaveletMatrix]:
    """Document keys, their token counts, and the searchable ids of a shard file."""
    data = memoryview(read_file(path))
    start = bytes(data[:100_000]).index(b"\n") + 1
    header = json.loads(bytes(data[:start]))
    if header.get("format") != MAGIC:
        raise ValueError(f"{path} is no token shard")
    frames = []
    for size in (header["index"], *header["planes"]):
        frames.append(zstandard.ZstdDecompressor().decompress(data[start:start + size]))
        start += size
    keys, lengths = json.loads(frames[0])
    return keys, lengths, WaveletMatrix([np.frombuffer(f, np.uint8) for f in frames[1:]], header["tokens"])


class PieceEncoder:
    """A byte-level tokenizer of the ``tokenizers`` library that remembers frequent pieces.

    Byte-level files cut text before each space that a visible character
    follows, so the pieces between such spaces encode independently.
    """

    SPACE_RUN = re.compile(r" (?=\s|$)")

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.tokenize = self.library.model.tokenize
        with open(path, encoding="utf-8") as source:
            spec = json.load(source)
        cutter = spec["pre_tokenizer"] or {}
        self.divisible = (
            cutter.get("type") == "ByteLevel" and cutter["use_regex"] and not cutter["add_prefix_space"] and not spec["normalizer"]
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in spec["added_tokens"]))
        self.pieces = Remembered(self.encode_piece, 400_000)
        self.first_words = Remembered(self.word, 50_000)
        self.marks = Remembered(self.whole, 50_000)

    def whole(self, text: str) -> bytes:
        """Packed ids of a text, by the library alone."""
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode_piece(self, piece: str) -> bytes:
        """Packed ids of a piece and the space before it, put together from smaller pieces where words end."""
        if piece.isalpha():
            return self.word(" " + piece)
        letters = piece.rstrip(string.punctuation)
        if letters.isalpha():
            return self.pieces[letters] + self.marks[piece[len(letters):]]
        before, line_end, after = piece.partition("\n")
        if before and after.rstrip(string.punctuation).isalpha() and not before[-1].isspace():
            return self.pieces[before] + self.marks[line_end] + self.encode_first(after)
        return self.whole(" " + piece)

    def encode_first(self, piece: str) -> bytes:
        """Packed ids of a piece without a space before it."""
        letters = piece.rstrip(string.punctuation)
        if letters.isalpha():
            return self.first_words[letters] + self.marks[piece[len(letters):]]
        return self.whole(piece)

    def word(self, word: str) -> bytes:
        """Packed ids of letters with or without a space before them, which are never cut."""
        written = word if word.isascii() else byte_letters(word)
        return packed([token.id for token in self.tokenize(written.replace(" ", SPACE_LETTER))])

    def encode(self, text: str | None) -> bytes:
        """Little-endian unsigned 32-bit ids of a whole text; null counts as empty."""
        if not text:
            return b""
        if not self.divisible:
            return self.whole(text)
        if not self.SPACE_RUN.search(text):
            first, *rest = text.split(" ")
            return self.encode_first(first) + b"".join(map(self.pieces.__getitem__, rest))
        runs = [""]
        for piece in text.split(" "):
            if piece and not piece[0].isspace():
                runs.append(piece)
            else:
                runs[-1] += " " + piece
        # The first piece has no space before it, and each later one has its own.
        head = runs[0][1:] if runs[0] else None
        if head is None:
            return self.encode_first(runs[1]) + b"".join(map(self.pieces.__getitem__, runs[2:]))
        return self.whole(head) + b"".join(map(self.pieces.__getitem__, runs[1:]))


MANIFEST = "part int, shard int, path string, documents bigint, tokens bigint"


def write_shards(spark: SparkSession, docs: DataFrame, tokenizer_path: str, end_id: int = 0,
                 key: str = "doc_id", text: str = "text", shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Encode every whole text and write shard files in ascending ``key`` order.

    Each document's ids end with ``end_id``; a null or empty text has only
    that.  Rows with a null key come first, repeated keys are kept.  Returns
    the written manifest: ``part``, ``shard`` (both in key order), ``path``,
    ``documents``, ``tokens`` and ``start``, the ids in all shards before it.
    A task that runs twice writes other files; only those of the run that
    counts are in the manifest.
    """
    folder = f"{new_run_dir(spark, 'token-shards')}/files"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, part, shard = loaded(PieceEncoder, tokenizer_path).encode, TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        keys, packed, size = [], [], 0

        def close() -> pa.RecordBatch:
            path = f"{folder}/{part:06d}-{shard:04d}-{uuid.uuid4().hex[:12]}.tokens"
            ids = np.frombuffer(b"".join(packed), "<u4")
            write_file(path, pack_shard(keys, [len(p) // 4 for p in packed], ids.astype(np.uint16) if ids.max() < 1 << 16 else ids))
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "shard": pa.array([shard], pa.int32()), "path": [path],
                "documents": [len(keys)], "tokens": [len(ids)]})

        for batch in batches:
            for rows in slices(batch):
                for one, content in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
                    keys.append(one)
                    packed.append(encode(content) + end)
                    size += len(packed[-1]) // 4
                    if size >= shard_tokens:
                        yield close()
                        keys, packed, size, shard = [], [], 0, shard + 1
        if keys:
            yield close()

    ordered = docs.select(F.col(key).cast("long").alias("key"), text).repartitionByRange("key").sortWithinPartitions("key")
    manifest = work_table(spark, map_batches(ordered, write, MANIFEST), "token-manifest")
    parts = manifest.groupBy("part").agg(F.sum("tokens").alias("in_part"))
    earlier = F.sum("in_part").over(Window.orderBy("part")) - F.col("in_part")  # one row for each partition
    in_part = F.sum("tokens").over(Window.partitionBy("part").orderBy("shard")) - F.col("tokens")
    return (manifest.withColumn("in_part_before", in_part).join(parts.select("part", earlier.alias("before")), "part")
            .select("part", "shard", "path", "documents", "tokens", (F.col("before") + F.col("in_part_before")).alias("start")))


def read_shards(manifest: DataFrame, key: str = "doc_id") -> DataFrame:
    """Every document of the shard files: ``key``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` is binary,
    little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                keys, lengths, matrix = open_shard(path)
                ids = matrix.values().astype("<u4")
                ends = np.cumsum(lengths)
                for low in range(0, len(keys), 1000):
                    spans = [(int(e) - n, int(e)) for n, e in zip(lengths[low:low + 1000], ends[low:low + 1000])]
                    yield pa.RecordBatch.from_pydict({
                        key: pa.array(keys[low:low + 1000], pa.int64()), "start": [start + a for a, _ in spans],
                        "n_tokens": [b - a for a, b in spans], "ids": pa.array([ids[a:b].tobytes() for a, b in spans], pa.binary())})

    files = one_per_task(manifest.select("path", "start"))
    return map_batches(files, read, f"`{key}` bigint, start bigint, n_tokens bigint, ids binary")


