"""Group near copies of documents by the similarity of their word shingles.

A text's set of word shingles is reduced to a fixed number of coordinates by
fast similarity sketching: rounds of hashing throw every shingle into a bin,
each bin keeps the smallest value of the first round that reaches it, and a
second series of rounds visits every bin in turn, so none stays empty.  Two
texts agree in a coordinate with the probability of their Jaccard similarity.
Texts that agree in a band of coordinates meet.  Two bits of each coordinate
then tell which of them can be near copies at all, so pages that only have a
template in common part again before any text moves.  A link counts once it is
confirmed on the full sets.

Texts with equal sets are one node, however many copies there are.  Large
groups that meet are cut into blocks, and these meet in pairs, each pair by
itself.  A meeting returns a spanning forest of the links it found, never all
pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import groups, map_batches, map_rows, work_table
from .columns import broadcast_if_small
from .components import connected_components

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
COORDINATES = 288
BAND_ROWS = 6
COMPARED = 256  # coordinates of which two bits are compared
LEAST_DEVIATIONS = 6  # standard deviations by which near copies may agree in fewer of them than expected
SKETCHES_IN_BLOCK = 8192
TEXTS_IN_BLOCK = 256
SHINGLES_IN_BLOCK = 1 << 20
LINKS_IN_BATCH = 10_000

SEEDS = np.random.default_rng(7).integers(1, 1 << 63, 2 * COORDINATES, np.uint64)
FACTORS = SEEDS | np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words between ASCII white space, A-Z lower-cased."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words; of the whole sequence if it is shorter."""
    size = min(size, len(words))
    if not size:
        return words
    count = len(words) - size + 1
    return mix(sum(words[i:i + count] * FACTORS[i] for i in range(size)) + np.uint64(size))


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct shingles of a text."""
    return np.unique(run_hashes(word_hashes(text), size))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The coordinates of a set that isn't empty."""
    coordinates = np.full(COORDINATES, np.iinfo(np.uint64).max)
    done, step = 0, max(1, min(COORDINATES, 600 // len(shingles)))
    while done < 2 * COORDINATES:
        rounds = np.arange(done, min(done + step, 2 * COORDINATES), dtype=np.uint64)
        hashed = mix(shingles[None, :] ^ SEEDS[rounds][:, None])
        bins = hashed % np.uint64(COORDINATES)
        in_turn = rounds >= COORDINATES
        bins[in_turn] = (rounds[in_turn] - np.uint64(COORDINATES))[:, None]
        np.minimum.at(coordinates, bins.ravel().astype(np.intp), (hashed >> np.uint64(10) | rounds[:, None] << np.uint64(54)).ravel())
        done += step
        if coordinates.max() < np.iinfo(np.uint64).max:
            break
    return coordinates


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of coordinates."""
    bands = coordinates.reshape(-1, BAND_ROWS)
    return mix((mix(bands) * FACTORS[:BAND_ROWS]).sum(axis=1, dtype=np.uint64) + np.arange(len(bands), dtype=np.uint64)).view(np.int64)


def low_bits(coordinates: np.ndarray) -> bytes:
    """The lowest bits of the compared coordinates, then their second lowest."""
    compared = coordinates[:COMPARED]
    return np.packbits([compared & np.uint64(1), compared >> np.uint64(1) & np.uint64(1)]).tobytes()


def describe(key: int | None, version: int | None, text: str | None, size: int) -> tuple:
    """Key, version, set size, node, bands and low bits of a text; the last three are null for an empty set."""
    shingles = shingle_set(text, size)
    if not len(shingles):
        return key, version, 0, None, None, None
    node = xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)
    coordinates = sketch(shingles)
    return key, version, len(shingles), node, band_keys(coordinates).tolist(), low_bits(coordinates)


def most_apart(percent: int) -> int:
    """In how many compared coordinates two sets of at least that similarity can differ in their low bits.

    A coordinate that differs still has equal low bits in one of four cases.
    """
    apart = 0.75 * (1 - percent / 100)
    return int(COMPARED * apart + LEAST_DEVIATIONS * (COMPARED * apart * (1 - apart)) ** 0.5)


def alike_links(bits: list[bytes], most: int) -> list[tuple[int, int]]:
    """Links between sketches that differ in at most ``most`` coordinates, enough to connect all that such links connect."""
    planes = np.frombuffer(b"".join(bits), np.uint64).reshape(len(bits), 2, -1)
    waiting, links = np.arange(len(bits)), []
    while len(waiting) > 1:
        queue, waiting = [int(waiting[0])], waiting[1:]
        while queue and len(waiting):
            one = queue.pop()
            apart = planes[waiting] ^ planes[one]
            near = np.bitwise_count(apart[:, 0] | apart[:, 1]).sum(axis=1) <= most
            found, waiting = waiting[near].tolist(), waiting[~near]
            queue += found
            links += [(one, other) for other in found]
    return links


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between sets of at least that similarity, enough to connect all that any chain of links connects."""
    _, shared, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    common = times[shared] > 1
    shared, owner = shared[common], owner[common]
    starts = np.searchsorted(owner, np.arange(len(sets) + 1))
    is_open, marked, links = np.ones(len(sets), bool), np.zeros(len(times), bool), []
    for first in range(len(sets)):
        queue = [first] if is_open[first] else []
        is_open[first] = False
        while queue:
            one = queue.pop()
            own = shared[starts[one]:starts[one + 1]]
            marked[own] = True
            both = np.bincount(owner[marked[shared]], minlength=len(sets))
            marked[own] = False
            near = np.flatnonzero(is_open & (100 * both >= percent * (sizes + sizes[one] - both)))
            is_open[near] = False
            queue += near.tolist()
            links += [(one, other) for other in near.tolist()]
    return links


def meetings(members: DataFrame, group: str) -> DataFrame:
    """Members of each group dealt out so that every two of them meet in some (``group``, ``low``, ``high``).

    ``members`` has ``node`` and the number of ``blocks`` its group is cut
    into.  A block meets each other one; a lone block meets itself.
    """
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: (b != F.col("block")) | (F.col("blocks") == 1))
    dealt = members.withColumn("block", block).withColumn("with", F.explode(others))
    dealt = dealt.withColumns({"low": F.least("block", "with"), "high": F.greatest("block", "with")}).drop("blocks", "block", "with")
    return dealt.repartition(group, "low", "high").sortWithinPartitions(group, "low", "high")


def links_within(dealt: DataFrame, group: str, value: str, find: Callable[[list], list[tuple[int, int]]]) -> DataFrame:
    """``node`` and ``other`` of the links that ``find`` sees between the values of the nodes in each meeting."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple[int, int]]:
            for _, rows in groups(batches, 3):
                by_node = dict(rows)  # repeated rows have the same node
                nodes = list(by_node)
                yield from ((nodes[a], nodes[b]) for a, b in find(list(by_node.values())))

        links = found()
        while some := list(islice(links, LINKS_IN_BATCH)):
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*some)], ["node", "other"])

    return map_batches(dealt.select(group, "low", "high", "node", value), link, "node bigint, other bigint")


def candidate_clusters(spark: SparkSession, nodes: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``root`` of all nodes that share a band with another one and have a sketch like its own."""
    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("nodes")).where("nodes > 1")
    shared = shared.select("band", F.ceil(F.col("nodes") / SKETCHES_IN_BLOCK).cast("int").alias("blocks"))
    shared = broadcast_if_small(work_table(spark, shared, "shared-bands"))
    members = banded.join(shared, "band").join(nodes.select("node", "bits"), "node")
    most = most_apart(percent)
    return connected_components(spark, links_within(meetings(members, "band"), "band", "bits", lambda bits: alike_links(bits, most)))


def confirmed_links(docs: DataFrame, nodes: DataFrame, clusters: DataFrame, size: int, percent: int) -> DataFrame:
    """``node`` and ``other`` of confirmed links that connect all near copies in each cluster.

    ``docs`` has ``doc``, ``version`` and ``text``.
    """
    spark = docs.sparkSession
    members = work_table(spark, clusters.join(nodes.select("node", "doc", "version", "n_shingles"), "node"), "cluster-members")
    blocks = F.greatest(F.count("*") / TEXTS_IN_BLOCK, F.sum("n_shingles") / SHINGLES_IN_BLOCK)
    blocks = work_table(spark, members.groupBy("root").agg(F.ceil(blocks).cast("int").alias("blocks")), "cluster-sizes")
    members = broadcast_if_small(work_table(spark, members.join(blocks, "root").drop("n_shingles"), "sized-members"))
    same = docs["doc"].eqNullSafe(members["doc"]) & (docs["version"] == members["version"])
    texts = docs.join(members, same).select("root", "blocks", "node", "text")
    return links_within(meetings(texts, "root"), "root", "text",
                        lambda found: spanning_links([shingle_set(text, size) for text in found], percent))


def _placed(spark: SparkSession, docs: DataFrame, key: str, text: str, shingle_words: int, similarity_percent: int) -> DataFrame:
    """``doc``, ``version`` (hash of the text), ``n_shingles`` and ``root`` of every row; equal roots are one group, null is none."""
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.xxhash64(F.col(text)).alias("version"), F.col(text).alias("text"))
    described = map_rows(rows, lambda: lambda doc, version, content: describe(doc, version, content, shingle_words),
                         "doc bigint, version bigint, n_shingles bigint, node bigint, bands array<bigint>, bits binary")
    described = work_table(spark, described, "document-sketches")
    nodes = work_table(spark, described.where("node is not null").dropDuplicates(["node"]), "distinct-sketches")
    clusters = work_table(spark, candidate_clusters(spark, nodes, similarity_percent), "near-clusters")
    links = confirmed_links(rows, nodes, clusters, shingle_words, similarity_percent)
    roots = work_table(spark, connected_components(spark, links), "near-roots")
    placed = described.select("doc", "version", "n_shingles", "node").join(roots, "node", "left")
    return work_table(spark, placed.select("doc", "version", "n_shingles", F.coalesce("root", "node").alias("root")), "near-placed")


def surplus_copies(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                   similarity_percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``key`` and ``version`` (``xxhash64`` of the text) of all texts but one in each group of near copies.

    The one with the smallest key stays, null being the largest, and of
    several with that key the one with the smallest hash.  Texts without words
    are in no group.  Rows that are equal in key and text are one here.
    """
    placed = _placed(spark, docs, key, text, shingle_words, similarity_percent).where("root is not null")
    own = F.struct(F.col("doc").isNull().alias("without_key"), "doc", "version")
    first = work_table(spark, placed.groupBy("root").agg(F.min(own).alias("first")), "near-first")
    surplus = placed.join(first, "root").where(~own.eqNullSafe(F.col("first")))
    return surplus.select(F.col("doc").alias(key), "version").distinct()


def group_near_copies(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                      similarity_percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Documents are linked if their shingle sets have at least the given Jaccard
    similarity; ``component_id`` is the smallest key that a chain of links
    reaches, and ``kept`` marks the document with that key.  A text with fewer
    words than a shingle has one shingle, all of it; a null text or one without
    words has none, is linked with nothing and kept.  Rows that repeat a key
    are each judged by their own text.  A null key is never the smallest unless
    all are null.
    """
    placed = _placed(spark, docs, key, text, shingle_words, similarity_percent)
    first = work_table(spark, placed.where("root is not null").groupBy("root").agg(F.min("doc").alias("first")), "near-first")
    component = F.when(F.col("root").isNull(), F.col("doc")).otherwise(F.col("first"))
    return placed.join(first, "root", "left").select(
        F.col("doc").alias(key), "n_shingles", component.alias("component_id"), F.col("doc").eqNullSafe(component).alias("kept"))
