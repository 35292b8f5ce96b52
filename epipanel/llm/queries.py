"""The operators applied to the stored tables ``documents``, ``pages`` and ``benchmark``.

Each function takes the session and the folder of the tables, and derives the
columns it returns from the operator's own output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import (
    bpe,
    contamination,
    fill_in_middle,
    fingerprints,
    language,
    licence_scan,
    merkle_manifest,
    near_copies,
    private_data,
    token_store,
    url_screen,
    web_archive,
)
from .url_screen import Rule

HOST_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file of ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def private_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of the base kinds, their digest, and all spans as text."""
    found = private_data.find_private_data(read_table(spark, tables_dir, "documents"))
    counts = [private_data.span_count("spans", kind).alias(f"n_{kind}") for kind in private_data.BASE_KINDS]
    base = private_data.spans_text("spans", private_data.BASE_KINDS)
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), private_data.spans_text("spans").alias("spans"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to an archive and read back."""
    manifest = web_archive.write_archives(spark, read_table(spark, tables_dir, "pages"))
    return web_archive.read_archives(manifest).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def screened_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return url_screen.screen_urls(read_table(spark, tables_dir, "pages"), HOST_RULES)


def edit_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and its edited copy, and how alike they are."""
    found = fingerprints.compare_with_edits(spark, read_table(spark, tables_dir, "documents"))
    own, edited, following = map(F.col, ("fingerprint", "edited_fingerprint", "next_fingerprint"))
    return found.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), fingerprints.as_text(own).alias("fingerprint"),
        fingerprints.as_text(edited).alias("edited_fingerprint"), fingerprints.likeness(own, edited).alias("near_edited"),
        fingerprints.likeness(own, following).alias("near_next"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all documents, by shingles of four words."""
    return near_copies.group_near_copies(spark, read_table(spark, tables_dir, "documents"), shingle_words=4)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by a model of two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.train(docs.where(~held_out))
    found = language.identify_languages(docs.select("doc_id", "text"), model, keep_text=False)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def stored_tokens(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document's place and ids in the token store, as read back from its files."""
    docs = read_table(spark, tables_dir, "documents")
    manifest = token_store.write_shards(spark, docs, tokenizer_path or tokenizer_file("byte_bpe_50k.json"))
    return token_store.read_shards(manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats items of the benchmark."""
    found = contamination.find_overlap(spark, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(items, 256).alias("items_sha256"),
                        contamination.is_contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"))


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document encoded and decoded: number of ids, and digests of ids and decoded text."""
    path = tokenizer_path or tokenizer_file("word_bpe_49k.json")
    decoded = bpe.encode_texts(read_table(spark, tables_dir, "documents"), path, with_decoded=True)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document states: places of the phrases, labels, and the largest share of a notice.

    A phrase is a notice that stands there in full, so its score is 1.
    """
    found = licence_scan.scan_licences(read_table(spark, tables_dir, "documents"))
    starts, stated = F.col("phrases.start"), F.array_distinct("phrases.label")
    labels = F.array_union(stated, "notices.label")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), F.array_join(F.array_sort(stated), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"))


def middles_to_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged for filling in its middle: cuts, and digests of the output and of the text restored from it."""
    found = fill_in_middle.fill_in_middle(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(fill_in_middle.original_text("output", "form"), 256).alias("restored_sha256"))


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A proof for every document under one root, checked against a copy in which every other text lost its line breaks."""
    docs = read_table(spark, tables_dir, "documents")
    altered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    fields = ("doc_id", "source", "lang", "n_chars")
    records = docs.select("doc_id", "source", merkle_manifest.record_digest(*fields, "text").alias("leaf"),
                          merkle_manifest.record_digest(*fields, altered).alias("altered_leaf"))
    proven = merkle_manifest.build_manifest(spark, records, "source", ["doc_id"])
    siblings = F.array_join(F.transform("witness", lambda step: F.concat(step["left"], step["right"])), "")
    folded = proven.withColumn("folded_root", merkle_manifest.fold("altered_leaf", "witness"))
    return folded.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
