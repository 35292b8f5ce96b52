"""Find benchmark text in training documents by winnowed fingerprints.

Every run of ``WINDOW`` words of an item counts, and an item with fewer words
counts as a whole.  Both sides are winnowed: of the hashed word ``GRAM``-grams
of each such window the smallest is kept, so a document that repeats a window
is sure to share a fingerprint.  The documents that do are read again, and
their hits are extended to all the words inside repeated windows.

A window may stand in very many items, so a window only points to the set of
its items.  Each distinct set is listed once.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import work_table
from .columns import bind, broadcast_if_small, positions

WINDOW = 13
GRAM = 6
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_hashes(text: Column) -> Column:
    """Hashed words: runs of letters without A-Z turned to a-z, digits and all non-ASCII characters."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.transform(F.filter(F.split(lower, SEPARATORS), lambda w: w != ""), lambda w: F.xxhash64(w))


def grams(words: Column, size: int) -> Column:
    """Hash of each run of ``size`` words, in order."""
    return F.transform(positions(F.size(words) - (size - 1)), lambda i: F.xxhash64(F.lit(size), F.slice(words, i, size)))


def winnowed(words: Column) -> Column:
    """The smallest gram hash of each window, without repeats; none for fewer words than a window has."""
    span = WINDOW - GRAM + 1
    smallest = bind(grams(words, GRAM), lambda g: F.transform(
        positions(F.size(g) - (span - 1)), lambda i: F.array_min(F.slice(g, i, span))))
    return F.array_distinct(smallest)


def covered(spans: Column) -> Column:
    """How many words lie in at least one of the spans (``start``, ``stop`` exclusive)."""
    start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("reach"))
    return F.aggregate(
        F.array_sort(spans), start,
        lambda done, s: F.struct(
            (done["total"] + F.greatest(F.lit(0), s["stop"] - F.greatest(s["start"], done["reach"]))).alias("total"),
            F.greatest(done["reach"], s["stop"]).alias("reach")),
        lambda done: done["total"].cast("long"))


def is_contaminated(n_words: Column, n_hit: Column, share: int = 20) -> Column:
    """Whether repeated words make up at least one in ``share`` of the text."""
    return (n_hit > 0) & (n_hit * share >= n_words)


def distinct_item_sets(spark: SparkSession, item_windows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``gram`` and ``item_set`` of every window, and the ``items`` of each set.

    ``item_windows`` has distinct pairs of ``item`` and ``gram``.  Windows have
    the same set if the number of their items and two sums of item hashes agree;
    a set is named after its smallest window.
    """
    hashes = [F.sum(F.xxhash64(F.lit(seed), "item").cast("decimal(20,0)")) for seed in (1, 2)]
    signed = item_windows.groupBy("gram").agg(F.xxhash64(F.count("*"), *hashes).alias("low"), F.xxhash64(F.lit(1), *hashes).alias("high"))
    signed = work_table(spark, signed, "window-signatures")
    names = signed.groupBy("low", "high").agg(F.min("gram").alias("item_set"))
    set_of_window = work_table(spark, signed.join(names, ["low", "high"]).select("gram", "item_set"), "window-sets")
    named = set_of_window.where("gram = item_set").select("gram").join(item_windows, "gram")
    return set_of_window, work_table(spark, named.groupBy(F.col("gram").alias("item_set")).agg(F.collect_list("item").alias("items")), "item-sets")


def find_overlap(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                 item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``n_hit`` (words inside repeated windows) and ``items`` of every document.

    ``items`` lists the keys of the items that share a window, without
    repeats.  ``version`` is the ``xxhash64`` of the text.  Texts that are null
    or hold no word have no words and no hits, on either side; rows that
    repeat a key are judged by their own text.
    """
    items = benchmark.select(F.col(item_key).alias("item"), word_hashes(F.col(item_text)).alias("words")).where(F.size("words") > 0)
    items = work_table(spark, items, "benchmark-words")
    length = F.least(F.size("words"), F.lit(WINDOW))
    sizes = sorted(r[0] for r in items.select(length).distinct().collect())  # WINDOW values at most
    short = [size for size in sizes if size < WINDOW]

    def prints(words: Column, whole: Column) -> Column:
        """Fingerprints of windows, and of runs as long as the short items (``whole``: only if true)."""
        runs = [F.when(whole | (F.size(words) == size), grams(words, size)).otherwise(F.array().cast("array<bigint>")) for size in short]
        return F.array_distinct(F.concat(winnowed(words), *runs)) if runs else winnowed(words)

    item_prints = items.select(F.explode(prints(F.col("words"), F.lit(False))).alias("print")).distinct()
    item_prints = broadcast_if_small(work_table(spark, item_prints, "benchmark-prints"))

    content = F.col(text)
    rows = docs.select(F.col(key).alias("doc"), F.xxhash64(content).alias("version"), content.alias("text"))
    described = rows.select("doc", "version", bind(word_hashes(F.col("text")), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), prints(words, F.lit(True)).alias("prints"))).alias("found"))
    described = work_table(spark, described.select("doc", "version", "found.*"), "document-prints")
    hits = described.select("doc", "version", F.explode("prints").alias("print")).join(item_prints, "print")
    candidates = broadcast_if_small(work_table(spark, hits.select("doc", "version").distinct(), "overlap-candidates"))

    def windows(words: Column) -> Column:
        """Start, end and hash of every window that an item can have."""
        def of_size(size: int) -> Column:
            return F.transform(grams(words, size), lambda g, i: F.struct(i.alias("start"), (i + size).alias("stop"), g.alias("gram")))

        return F.flatten(F.array(*map(of_size, sizes or [WINDOW])))

    own = F.filter(windows(F.col("words")), lambda w: w["stop"] - w["start"] == length)
    item_windows = items.select("item", F.explode(F.array_distinct(F.transform(own, lambda w: w["gram"]))).alias("gram")).distinct()
    item_windows = work_table(spark, item_windows, "benchmark-windows")
    set_of_window, item_sets = distinct_item_sets(spark, item_windows)
    same = rows["doc"].eqNullSafe(candidates["doc"]) & (rows["version"] == candidates["version"])
    repeated = rows.join(candidates, same, "left_semi").select(
        "doc", "version", F.explode(bind(word_hashes(F.col("text")), windows)).alias("window"))
    repeated = repeated.select("doc", "version", "window.*").join(broadcast_if_small(set_of_window), "gram")
    extended = repeated.groupBy("doc", "version").agg(
        covered(F.collect_set(F.struct("start", "stop"))).alias("n_hit"), F.collect_set("item_set").alias("item_sets"))
    extended = work_table(spark, extended, "benchmark-hits")
    named = extended.select("doc", "version", "n_hit", F.explode("item_sets").alias("item_set")).join(item_sets, "item_set")
    extended = named.groupBy("doc", "version").agg(
        F.first("n_hit").alias("n_hit"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    same = described["doc"].eqNullSafe(extended["doc"]) & (described["version"] == extended["version"])
    no_items = F.array().cast(extended.schema["items"].dataType)
    return described.join(extended, same, "left").select(
        described["doc"].alias(key), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", no_items).alias("items"),
        described["version"])
