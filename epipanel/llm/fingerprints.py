"""Order-independent document fingerprints that can be added and subtracted.

A text is the multiset of its paragraphs (lines).  Each paragraph is hashed to
a wide vector of +1 and -1, and the fingerprint is the sum of these vectors,
each lane modulo a power of two.  So moving paragraphs changes nothing, the
fingerprint of a union is the sum of the fingerprints, and inserting or
deleting a paragraph adds or subtracts its vector.  The squared length of the
difference of two fingerprints estimates how many paragraphs they don't share.

Three lanes of 20 bits are packed in each integer, with a free bit above each
that takes the carry before it is cleared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .batches import work_table

LANE_BITS = 20
STRIDE = LANE_BITS + 1
SHIFTS = range(0, 3 * STRIDE, STRIDE)
LANE_MASK = (1 << LANE_BITS) - 1
ALL_LANES = sum(LANE_MASK << s for s in SHIFTS)
LOWEST_BITS = sum(1 << s for s in SHIFTS)
SEEDS = (1, 2)
ALL_BITS = range(STRIDE)
NO_KEY = -(1 << 63)


def vector_of(paragraph: Column) -> Column:
    """A paragraph's packed vector: each bit of its hashes makes one lane +1 or -1."""
    words = []
    for seed in SEEDS:
        digest = F.xxhash64(F.lit(seed), paragraph)
        for bit in ALL_BITS:
            bits = F.shiftrightunsigned(digest, bit).bitwiseAND(F.lit(LOWEST_BITS))
            words.append(F.lit(ALL_LANES).bitwiseXOR(bits * F.lit(LANE_MASK - 1)))
    return F.array(*words)


def add(left: Column, right: Column) -> Column:
    """The fingerprint of both multisets together."""
    return F.zip_with(left, right, lambda a, b: (a + b).bitwiseAND(F.lit(ALL_LANES)))


def subtract(left: Column, right: Column) -> Column:
    """The fingerprint of ``left`` without the paragraphs of ``right``."""
    carries = ALL_LANES + LOWEST_BITS  # a power of two above each lane, so that no lane borrows
    return F.zip_with(left, right, lambda a, b: (a + (F.lit(carries) - b)).bitwiseAND(F.lit(ALL_LANES)))


def fingerprint(text: Column) -> Column:
    """The packed fingerprint of a text; that of a null or empty text is all zeros."""
    paragraphs = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda p: p != "")
    zero = F.array(*[F.lit(0).cast("long")] * (len(SEEDS) * STRIDE))
    return F.aggregate(paragraphs, zero, lambda total, p: add(total, vector_of(p)))


def lanes(packed: Column) -> Column:
    """The signed lanes of a packed fingerprint."""
    def lane(word: Column, shift: int) -> Column:
        value = F.shiftrightunsigned(word, shift).bitwiseAND(F.lit(LANE_MASK))
        return F.when(value > LANE_MASK // 2, value - (LANE_MASK + 1)).otherwise(value)

    return F.flatten(F.transform(packed, lambda word: F.array(*[lane(word, s) for s in SHIFTS])))


def squared_length(packed: Column) -> Column:
    """Sum of the squared lanes, about the number of distinct paragraphs times the number of lanes."""
    return F.aggregate(lanes(packed), F.lit(0.0), lambda total, x: total + x * x)


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of common paragraphs, 0 to 1; 1 for equal fingerprints."""
    apart, size = squared_length(subtract(left, right)), squared_length(left) + squared_length(right)
    return F.when(left == right, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), 1 - apart / F.greatest(size, F.lit(1.0))))


def as_text(packed: Column) -> Column:
    """A fingerprint as a string of hexadecimal digits."""
    return F.array_join(F.transform(packed, lambda word: F.lpad(F.hex(word), 16, "0")), "")


def successors(spark: SparkSession, keys: DataFrame) -> DataFrame:
    """``key`` and ``next`` of distinct keys in ascending order; the first follows the last.

    The keys are sorted in ranges.  Only the first key of each range, one row
    for each partition, meets in one task.
    """
    ranges = work_table(spark, keys.repartitionByRange("key").select("key", F.spark_partition_id().alias("part")), "key-ranges")
    firsts = ranges.groupBy("part").agg(F.min("key").alias("first"))
    following = F.coalesce(F.lead("first").over(Window.orderBy("part")), F.min("first").over(Window.partitionBy()))
    in_range = F.lead("key").over(Window.partitionBy("part").orderBy("key"))
    return (ranges.withColumn("in_range", in_range).join(firsts.select("part", following.alias("following")), "part")
            .select("key", F.coalesce("in_range", "following").alias("next")))


def compare_with_edits(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text, and an edited copy that ends with the start of the next document.

    The edited copy has the last half of the code points (rounded down)
    replaced by the first as many, or all, of the next document by ascending
    ``key``; the first document follows the last.  Returns ``key``,
    ``n_chars``, ``edited`` (the text), ``fingerprint``,
    ``edited_fingerprint`` and ``next_fingerprint`` (packed).  A null text is
    an empty one, and a null key comes first.  Rows that share a key all take
    the same next document; of several rows with the next key, the one whose
    text has the smallest hash is taken.
    """
    # Both joins below take the texts by key, so they are shuffled once.
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    sizes = rows.groupBy("key").agg(F.max(half).alias("most"))
    pairs = successors(spark, sizes.select("key")).join(sizes, "key").select(F.col("key").alias("receiver"), F.col("next").alias("key"), "most")
    givers = rows.join(pairs, "key").select(
        F.col("receiver").alias("key"), F.substring("text", F.lit(1), F.col("most")).alias("head"), F.xxhash64("text").alias("order"),
        fingerprint(F.col("text")).alias("next_fingerprint"))
    first = Window.partitionBy("key").orderBy("order")
    heads = givers.withColumn("copy", F.row_number().over(first)).where("copy = 1").select("key", "head", "next_fingerprint")
    kept = F.substring("text", F.lit(1), F.length("text") - half)
    edited = rows.join(heads, "key").select(
        F.nullif("key", F.lit(NO_KEY)).alias(key), "text", F.length("text").cast("long").alias("n_chars"),
        F.concat(kept, F.substring("head", F.lit(1), half)).alias("edited"), "next_fingerprint")
    return edited.select(key, "n_chars", "edited", fingerprint(F.col("text")).alias("fingerprint"),
                         fingerprint(F.col("edited")).alias("edited_fingerprint"), "next_fingerprint")
