"""Prepare the stored ``documents`` for language-model training.

Each stage takes what the one before it kept, and its result is written to the
shared work folder and read again.  All stages but the last return the columns
of ``documents``; the last returns token ids and the text they decode to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.llm import bpe, contamination, language, near_copies, private_data
from epipanel.llm.batches import work_table
from epipanel.llm.columns import broadcast_if_small
from epipanel.llm.queries import tokenizer_file
from epipanel.sources.tables import read_table

LEAST_LANGUAGE_SCORE = 0.5


def among(docs: DataFrame, texts: DataFrame) -> Column:
    """Whether a document has the id (null is an id too) and the text of a row of ``texts``, which has the text's hash."""
    return docs["doc_id"].eqNullSafe(texts["doc_id"]) & (F.xxhash64(docs["text"]) == texts["version"])


def without(spark: SparkSession, docs: DataFrame, rejected: DataFrame, label: str) -> DataFrame:
    """The documents that are not among the rejected ones; others with the same id stay."""
    texts = broadcast_if_small(work_table(spark, rejected.select("doc_id", "version").distinct(), label))
    return docs.join(texts, among(docs, texts), "left_anti")


def without_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One of the rows that are equal in id and text; only such rows are shuffled."""
    repeated = docs.groupBy("doc_id", F.xxhash64("text").alias("version")).count().where("count > 1")
    repeated = broadcast_if_small(work_table(spark, repeated, "repeated-rows"))
    alone = docs.join(repeated, among(docs, repeated), "left_anti")
    return alone.union(docs.join(repeated, among(docs, repeated), "left_semi").dropDuplicates(["doc_id", "text"]))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language the labels know, and correct ``lang`` to it.

    Texts without letters go, and so do those no language fits; if no document
    is labelled, nothing can be judged and all stay.
    """
    model = language.train(docs)
    if not model.languages:
        return docs
    found = language.identify_languages(docs, model)
    known = found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE) & F.col("fits"))
    return known.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Null and empty texts are no copies of each other and stay; of rows that
    are equal in id and text one stays.
    """
    return without_repeats(spark, without(spark, docs, near_copies.surplus_copies(spark, docs), "near-copies"))


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark items make up a twentieth or more; null and empty texts stay."""
    found = contamination.find_overlap(spark, docs, read_table(spark, sf_dir, "benchmark"))
    return without(spark, docs, found.where(contamination.is_contaminated(F.col("n_words"), F.col("n_hit"))), "contaminated")


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind; a null text stays null."""
    masked = private_data.mask_private_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document (packed), their number, and the text they decode to; a null text has no ids and decodes to an empty one."""
    decoded = bpe.encode_texts(docs, tokenizer_file("word_bpe_49k.json"), with_decoded=True)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.col("decoded").alias("text"))


STAGES = [
    ("language", identify_language),
    ("near copies", remove_near_copies),
    ("benchmark text", remove_benchmark_text),
    ("private data", mask_private_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = work_table(spark, stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)
