"""Language identification by naive Bayes over hashed character n-grams.

Training counts, for each language, how often each n-gram (one to three
characters, hashed to a fixed number of buckets) occurs in labelled texts.
Their smoothed log-probabilities form one matrix, which is broadcast: its size
depends only on the number of languages and buckets.  Texts are scored in
batches as sparse rows of n-gram buckets against that matrix.

The best of the known languages may still not be a text's own.  So training
also notes how likely the n-grams of labelled texts are in their language, and
a text whose n-grams are far less likely fits none.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from .batches import map_batches, slices, work_table

BUCKETS = 1 << 15
TRAINING_TEXTS = 2000  # of each language
WIDTH_OF_ONE = 10.0  # one text says nothing about how much texts differ, n texts leave an n-th of that open
FIT_WIDTH = 1.5  # times the distance within which 99 % of the labelled texts lie
SHORT_TEXT = 200  # n-grams
UNKNOWN = "und"
STEPS = 16
BATCH_BYTES = 1 << 20


class LanguageModel(NamedTuple):
    """Languages and the log-probability of each n-gram bucket (a row) in each language (a column).

    ``usual`` is the mean log-probability of an n-gram in texts of each
    language, and ``width`` how far below it long texts still fit.
    """

    languages: list[str]
    log_prior: np.ndarray
    log_likelihood: np.ndarray
    usual: np.ndarray
    width: np.ndarray


def buckets_of(texts: list[str], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """N-gram buckets of all texts in a row, and where each text's begin and end.

    Each text is lower-cased and set between blanks, so that it has n-grams
    even when it is one character long.
    """
    padded = [f"  {text.lower()} " for text in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
    pairs = codes[2:] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA6B)
    triples = pairs + codes[:-2] * np.uint32(0xC2B2AE35)
    grams = np.empty((len(triples), 2), np.uint32)
    shift = 32 - int(buckets).bit_length() + 1
    for column, values in enumerate((pairs ^ np.uint32(0x27D4EB2F), triples)):
        values ^= values >> np.uint32(15)
        values *= np.uint32(0x2C1B3C6D)
        grams[:, column] = values >> np.uint32(shift)
    lengths = np.array([len(p) for p in padded])
    ends = np.cumsum(lengths) - 2
    return grams, np.stack((ends - lengths + 2, ends), axis=1)


def has_letter(text: str | None) -> bool:
    """Whether any character is a letter."""
    return bool(text) and any(map(str.isalpha, text))


def train(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang", max_texts: int = TRAINING_TEXTS,
          buckets: int = BUCKETS) -> LanguageModel:
    """Fit the model on about ``max_texts`` whole texts of each language at most, picked by a hash of their key.

    Rows without label or letters are left out; no rows at all give a model
    without languages.  Rare languages are learned however many texts the
    others have, and all labels count for how frequent a language is.  What
    returns to the driver is one count vector for each language and training
    task and two numbers for each training text, whatever the size of the input.
    """
    spark = labelled.sparkSession
    rows = labelled.where(F.col(label).isNotNull() & F.col(text).isNotNull()).select(
        F.col(text).alias("text"), F.col(label).cast("string").alias("language"), F.coalesce(F.col(key).cast("string"), F.col(text)).alias("key"))
    frequency = {row.language: row.texts for row in rows.groupBy("language").agg(F.count("*").alias("texts")).toLocalIterator()}
    if not frequency:
        return no_languages(buckets)
    shares = spark.createDataFrame([(name, max_texts / texts) for name, texts in frequency.items()], "language string, share double")
    drawn = F.pmod(F.xxhash64("key"), F.lit(1_000_003)) < F.col("share") * 1_000_003
    picked = rows.join(F.broadcast(shares), "language").where(drawn).select("text", "language")
    picked = work_table(spark, picked, "training-texts").coalesce(STEPS)  # few texts, drawn in as many tasks as the table has

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, BATCH_BYTES):
                for content, language in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    if has_letter(content):
                        found = np.bincount(buckets_of([content], buckets)[0].ravel(), minlength=buckets)
                        totals[language] = totals.get(language, 0) + found
        yield pa.RecordBatch.from_pydict({
            "language": pa.array(list(totals), pa.string()),
            "grams": pa.array([t.astype("<i8").tobytes() for t in totals.values()], pa.binary())})

    totals: dict[str, np.ndarray] = {}
    for row in map_batches(picked, count, "language string, grams binary").toLocalIterator():
        totals[row.language] = totals.get(row.language, 0) + np.frombuffer(row.grams, "<i8")
    languages = sorted(totals)
    if not languages:
        return no_languages(buckets)
    counts = np.stack([totals[name] for name in languages], axis=1) + 0.5
    prior = np.array([frequency[name] for name in languages], float)
    likelihood = np.log(counts / counts.sum(axis=0)).astype(np.float32)
    return LanguageModel(languages, np.log(prior / prior.sum()), likelihood, *usual_fit(picked, languages, counts))


def no_languages(buckets: int) -> LanguageModel:
    """A model that knows no language."""
    return LanguageModel([], np.zeros(0), np.zeros((buckets, 0), np.float32), np.zeros(0), np.zeros(0))


def usual_fit(texts: DataFrame, languages: list[str], counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``usual`` and ``width`` of each language, from its training texts.

    Each text is judged by the counts of the others, as a new one would be.
    The farthest hundredth is left out, so a few wrong labels don't matter.  The fewer texts there are, the wider the range.
    """
    shared = texts.sparkSession.sparkContext.broadcast((languages, counts, counts.sum(axis=0)))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, known, sums = shared.value
        for batch in batches:
            for part in slices(batch, BATCH_BYTES):
                rows = []
                for content, language in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    if has_letter(content):
                        own = names.index(language)
                        used, times = np.unique(buckets_of([content], len(known))[0], return_counts=True)
                        size = int(times.sum())
                        rows.append((own, size, float(times @ np.log((known[used, own] - times) / (sums[own] - size)) / size)))
                yield pa.RecordBatch.from_pydict(dict(zip(("language", "size", "fit"), map(pa.array, zip(*rows)))) if rows else {
                    "language": pa.array([], pa.int64()), "size": pa.array([], pa.int64()), "fit": pa.array([], pa.float64())})

    found = np.array([tuple(row) for row in map_batches(texts, judge, "language bigint, size bigint, fit double").toLocalIterator()]).reshape(-1, 3)
    usual, width = np.zeros(len(languages)), np.full(len(languages), np.inf)
    for i in range(len(languages)):
        _, size, fit = found[found[:, 0] == i].T
        if len(fit):
            usual[i] = np.median(fit)
            width[i] = FIT_WIDTH * np.quantile((usual[i] - fit) / tolerance(size), 0.99) + WIDTH_OF_ONE / len(fit)
    return usual, width


def tolerance(size: np.ndarray | int) -> np.ndarray | float:
    """How much more the fit of a text with ``size`` n-grams varies than that of a long one."""
    return np.sqrt(1 + SHORT_TEXT / size)


def classify(texts: list[str | None], model: LanguageModel) -> list[tuple[str, float, bool]]:
    """Most likely language of each text, its posterior probability, and whether the text fits it."""
    result = [(UNKNOWN, 0.0, False)] * len(texts)
    known = [i for i, text in enumerate(texts) if model.languages and has_letter(text)]
    if known:
        grams, bounds = buckets_of([texts[i] for i in known], len(model.log_likelihood))
        for i, (start, end) in zip(known, bounds.tolist()):
            used, times = np.unique(grams[start:end], return_counts=True) if end - start > len(model.log_likelihood) else (grams[start:end].ravel(), None)
            logs = model.log_likelihood.take(used, axis=0)
            fit = times @ logs if times is not None else logs.sum(axis=0, dtype=np.float64)
            scores = fit + model.log_prior
            best, size = int(scores.argmax()), 2 * (end - start)
            fits = bool(fit[best] / size >= model.usual[best] - model.width[best] * tolerance(size))
            result[i] = model.languages[best], float(1 / np.exp(scores - scores[best]).sum()), fits
    return result


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", keep_text: bool = True) -> DataFrame:
    """All columns of ``docs``, with ``lang_pred``, ``score`` and ``fits`` of the whole text.

    ``score`` compares the known languages with each other; ``fits`` says
    whether the text is like labelled ones of ``lang_pred`` at all.  A null
    text, or one without any letter, is ``und`` with score 0 and doesn't fit; so
    is every text if the model knows no language.  Ties go to the language that
    sorts first.  Columns named like the three results are replaced, and
    ``keep_text=False`` leaves the text out.
    """
    kept = [c for c in docs.columns if c not in (text, "lang_pred", "score", "fits")] + [text] * keep_text
    schema = docs.select(*kept).withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0), "fits": F.lit(True)}).schema
    arrow_schema = to_arrow_schema(schema)
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = LanguageModel(*shared.value)
        for batch in batches:
            for part in slices(batch, BATCH_BYTES):
                found = classify(part.column(part.num_columns - 1).to_pylist(), known)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:len(kept)], *map(pa.array, zip(*found))], schema=arrow_schema)

    return map_batches(docs.select(*kept, *[text] * (not keep_text)), run, schema)
