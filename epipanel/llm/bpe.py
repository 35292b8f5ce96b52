"""Byte-pair encoding and decoding of whole texts with a tokenizer file.

The tokenizer file (``tokenizers`` JSON) states how text is normalised and cut
into words; those two steps use the library's own components.  Merging is done
here: a priority queue holds the merge ranks of adjacent symbols in a doubly
linked list, the lowest rank (leftmost on ties) merges first, and entries
whose symbols have changed since are skipped.  Decoding looks up each id's
string and joins them.

White space never belongs to a token of the supported files, so a text is
encoded piece by piece between white space, and frequent pieces are remembered.
"""

from __future__ import annotations

import heapq
import json
import re
import struct
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame

from .batches import loaded, map_rows

# Unicode white space; str.split also cuts at the separators U+001C to U+001F.
NOT_WHITE = re.compile("[^\t-\r \u0085   -     　]+")
CONTROL_SEPARATORS = re.compile("[\x1c-\x1f]")


# Below this letter, NFC changes nothing and lower-casing needs no context.
FIRST_UNCOMMON = "\u0250"


@lru_cache(maxsize=1)
def byte_table() -> dict[int, str]:
    """Byte-level files write each byte as a visible letter: itself, or the next free one from U+0100."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(256 + hidden.index(b)) if b in hidden else chr(b) for b in range(256)}


def byte_letters(word: str) -> str:
    """A word's UTF-8 bytes as the letters that byte-level vocabularies use."""
    return word.encode().decode("latin-1").translate(byte_table())


def plain_word_pattern(spec: dict):
    """The file's word pattern, if words of common letters can be cut without the library.

    That holds for lower-cased NFC text whose words are the matches of one
    pattern, in byte letters.  The library handles every other file, and text
    with less common letters.
    """
    steps = [(s["type"], s.get("behavior"), s.get("use_regex")) for s in (spec["pre_tokenizer"] or {}).get("pretokenizers", ())]
    cleaning = [s["type"] for s in (spec["normalizer"] or {}).get("normalizers", ())]
    if steps != [("Split", "Removed", None), ("ByteLevel", None, False)] or cleaning != ["NFC", "Replace", "Lowercase"]:
        return None
    return regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Remembered(dict):
    """A dictionary that computes missing values and keeps those in recent use.

    When it holds ``limit`` values it sets them aside; those asked for again
    come back, and the others go when it is full once more.
    """

    def __init__(self, compute, limit: int = 100_000):
        super().__init__()
        self.compute = compute
        self.limit = limit
        self.aside: dict = {}

    def __missing__(self, key):
        value = self.aside.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.limit:
            self.aside = dict(self)
            self.clear()
        self[key] = value
        return value


class WordBpe:
    """Encoder and decoder for one tokenizer file whose words exclude white space."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as source:
            spec = json.load(source)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("continuing_subword_prefix") or model.get("byte_fallback") or spec["decoder"]:
            raise ValueError("only BPE files without prefixes, byte fallback and decoder are supported")
        self.strings = token_strings(path)
        library = Tokenizer.from_file(path)
        self.normalizer, self.cutter = library.normalizer, library.pre_tokenizer
        self.plain_words = plain_word_pattern(spec)
        self.suffix = model.get("end_of_word_suffix") or ""
        self.vocabulary = model["vocab"]
        self.merges = {}
        for rank, (left, right) in enumerate(model["merges"]):
            self.merges[self.vocabulary[left], self.vocabulary[right]] = (rank, self.vocabulary[left + right])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ordered = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, ordered)) + ")") if ordered else None
        self.words = Remembered(self.encode_word)
        self.pieces = Remembered(self.encode_piece)

    def encode_word(self, word: str) -> bytes:
        """Merge one word's symbols by rank until no known pair is left; returns packed ids."""
        symbols = [*word[:-1], word[-1] + self.suffix]
        ids = [self.vocabulary[s] for s in symbols if s in self.vocabulary]
        size = len(ids)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        queue = []

        def offer(left: int) -> None:
            right = after[left]
            if right < size and (merge := self.merges.get((ids[left], ids[right]))):
                heapq.heappush(queue, (merge[0], left, ids[left], ids[right], merge[1]))

        for i in range(size - 1):
            offer(i)
        while queue:
            _, left, left_id, right_id, merged = heapq.heappop(queue)
            right = after[left]
            if ids[left] != left_id or right >= size or ids[right] != right_id:
                continue
            ids[left], ids[right] = merged, -1
            after[left] = after[right]
            if after[right] < size:
                before[after[right]] = left
            offer(left)
            if before[left] >= 0:
                offer(before[left])
        return packed([i for i in ids if i >= 0])

    def encode_piece(self, piece: str) -> bytes:
        """Ids of a piece without white space, as little-endian unsigned 32-bit integers."""
        ids: list[bytes] = []
        for part in self.special_pattern.split(piece) if self.special_pattern else [piece]:
            if part in self.special:
                ids.append(packed([self.special[part]]))
            elif part and self.plain_words and max(part) < FIRST_UNCOMMON:
                for word in self.plain_words.findall(part.lower()):
                    ids.append(self.words[word if word.isascii() and word.isprintable() else byte_letters(word)])
            elif part:
                text = self.normalizer.normalize_str(part) if self.normalizer else part
                for word, _ in self.cutter.pre_tokenize_str(text):
                    ids.append(self.words[word])
        return b"".join(ids)

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a whole text; null and empty texts have none."""
        if not text:
            return b""
        pieces = NOT_WHITE.findall(text) if CONTROL_SEPARATORS.search(text) else text.split()
        return b"".join(map(self.pieces.__getitem__, pieces))


def token_strings(path: str) -> dict[int, str]:
    """The string of each id of a tokenizer file, special tokens included."""
    with open(path, encoding="utf-8") as source:
        spec = json.load(source)
    return {i: text for text, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}


def decode(ids: bytes | None, strings: dict[int, str]) -> str:
    """The strings of packed ids, joined by spaces as for files without a decoder."""
    return " ".join(map(strings.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def encode_texts(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text", with_decoded: bool = False) -> DataFrame:
    """``key`` and ``ids`` of every whole text, and with ``with_decoded`` the text that the ids decode to.

    ``ids`` is binary: little-endian unsigned 32-bit token ids.  A null, empty
    or blank text has no ids (an empty value).  Every input row gives one
    row, repeated keys included; other columns are ignored.
    """
    key_type = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {key_type}, ids binary" + ", decoded string" * with_decoded
    return map_rows(docs.select(key, text), lambda: _encoder(tokenizer_path, with_decoded), schema)


def _encoder(path: str, with_decoded: bool):
    tokenizer = loaded(WordBpe, path)
    encode, strings = tokenizer.encode, tokenizer.strings
    if with_decoded:
        return lambda key, text: (key, ids := encode(text), decode(ids, strings))
    return lambda key, text: (key, encode(text))


def decode_ids(encoded: DataFrame, tokenizer_path: str, key: str = "doc_id") -> DataFrame:
    """``key``, ``ids`` and the ``decoded`` text of every encoded row; no ids give an empty text."""
    key_type = encoded.schema[key].dataType.simpleString()
    return map_rows(encoded.select(key, "ids"), lambda: _decoder(tokenizer_path), f"`{key}` {key_type}, ids binary, decoded string")


def _decoder(path: str):
    strings = loaded(token_strings, path)
    return lambda key, ids: (key, ids, decode(ids, strings))
