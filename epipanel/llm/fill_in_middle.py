"""Rearrange texts so that a model learns to fill in their middle.

A text is cut in two places, and the parts are written in another order with a
marker before each: prefix, suffix, middle (``psm``) or suffix, prefix, middle
(``spm``).  Other texts stay as they are (``plain``).  All draws come from a
hash of the document's key, so every run gives the same result.

Cuts are drawn in words or in characters, but texts are stored as UTF-8 bytes.
An index of the exceptions converts between the two: it lists only characters
of several bytes, with the bytes they have beyond the first.  Between them,
and so in all ASCII text, places differ by a constant.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from .batches import map_batches, slices

MARKERS = ("<P>", "<S>", "<M>")
WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True


class WideCharacters:
    """Places and excess bytes of the characters of several bytes in UTF-8 data."""

    def __init__(self, data: np.ndarray):
        self.at = np.flatnonzero(data >= 0xC0)
        first = data[self.at]
        self.excess = np.concatenate([[0], np.cumsum(1 + (first >= 0xE0) + (first >= 0xF0), dtype=np.int64)])
        self.at_characters = self.at - self.excess[:-1]

    def to_characters(self, places: np.ndarray) -> np.ndarray:
        """How many characters come before each byte place; places lie between characters."""
        return places - self.excess[np.searchsorted(self.at, places)]

    def to_bytes(self, places: np.ndarray) -> np.ndarray:
        """How many bytes come before each character place."""
        return places + self.excess[np.searchsorted(self.at_characters, places)]


def word_ends(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Byte places where a word ends, for texts that lie one after the other in ``data``.

    A word is a run of other characters than ASCII white space, with the white
    space before it; white space at the end of a text is a word of its own.
    """
    white = WHITE[data]
    ends = ~white
    ends[:-1] &= white[1:]
    ends[starts[1:][np.diff(starts) > 0] - 1] = True
    return np.flatnonzero(ends) + 1


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 data of a string column, and where each text starts in it, with the end of the last; null is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    size = int(starts[-1] - starts[0])
    return np.frombuffer(data, np.uint8, size, int(starts[0])) if size else np.empty(0, np.uint8), starts - starts[0]


def rearrange(texts: pa.Array, forms: list[str], draws: np.ndarray, unit: str) -> list[pa.Array]:
    """Units in each text, characters of prefix and middle, and the texts in their new order.

    ``draws`` has two whole numbers for each text; their remainders by the
    number of units and one are the cuts.
    """
    data, starts = text_bytes(texts)
    wide = WideCharacters(data)
    ends = word_ends(data, starts) if unit == "word" else None
    before = wide.to_characters(starts) if ends is None else np.searchsorted(ends, starts, side="right")
    units = np.diff(before)
    cuts = np.sort(draws % (units + 1)[:, None], axis=1) + before[:-1, None]
    if ends is None:
        cuts = wide.to_bytes(cuts)
    else:
        cuts = np.where(cuts == before[:-1, None], starts[:-1, None], np.concatenate([[0], ends])[cuts])
    lengths = np.diff(wide.to_characters(np.column_stack([starts[:-1], cuts])), axis=1)

    p, s, m = (marker.encode() for marker in MARKERS)
    whole, pieces, sizes = memoryview(data), [], []
    for form, start, low, high, stop in zip(forms, starts[:-1].tolist(), *cuts.T.tolist(), starts[1:].tolist()):
        if form == "plain":
            pieces.append(whole[start:stop])
            sizes.append(stop - start)
            continue
        prefix, middle, suffix = whole[start:low], whole[low:high], whole[high:stop]
        pieces += [p, prefix, s, suffix, m, middle] if form == "psm" else [s, suffix, p, prefix, m, middle]
        sizes.append(stop - start + len(p) + len(s) + len(m))
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    output = pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(b"".join(pieces)))
    plain = np.array([form == "plain" for form in forms])
    return [pa.array(units, pa.int64()), *(pa.array(column, pa.int64(), mask=plain) for column in lengths.T), output.cast(pa.string())]


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", unit: str = "word", seed: int = 42,
                   percent: int = 50, percent_suffix_first: int = 80) -> DataFrame:
    """``key``, ``units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every row.

    ``percent`` of the texts are rearranged, ``percent_suffix_first`` of these
    as ``spm``.  ``unit`` is ``word`` or ``character``: where cuts can fall.
    ``units`` is the number of these in the text.  ``prefix_chars`` and
    ``middle_chars`` are null for ``plain`` rows.

    A null text counts as empty.  Empty texts and those that hold a marker
    stay plain.  Rows with equal keys get equal draws, and a null key is drawn
    as an empty one.  Other columns are ignored.
    """
    if unit not in ("word", "character"):
        raise ValueError(f"unit must be word or character, not {unit}")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    content = F.coalesce(F.col(text), F.lit(""))
    marked = F.lit(False)
    for marker in MARKERS:
        marked |= content.contains(marker)
    form = F.when((content == "") | marked | (draw[2] % 100 >= percent), "plain").when(draw[3] % 100 < percent_suffix_first, "spm").otherwise("psm")
    key_type = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {key_type}, units bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                keys, texts, forms, low, high = part.columns
                draws = np.column_stack([low.to_numpy(), high.to_numpy()])
                units, *rest = rearrange(texts, forms.to_pylist(), draws, unit)
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip([keys, units, forms, *rest], arrow_schema)], schema=arrow_schema)

    return map_batches(docs.select(F.col(key), F.col(text), form, *draw[:2]), run, schema)


def original_text(output: Column | str, form: Column | str) -> Column:
    """The text that ``fill_in_middle`` rearranged, from its output and form."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "|".join(MARKERS))
    order = F.when(form == "psm", F.array(F.lit(1), F.lit(3), F.lit(2))).otherwise(F.array(F.lit(2), F.lit(3), F.lit(1)))
    return F.when(form == "plain", output).otherwise(F.concat(*(F.get(parts, order[i]) for i in range(3))))
