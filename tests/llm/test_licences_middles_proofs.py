"""Licence scans, rearranged texts and Merkle proofs against brute force and round trips.

All texts and names here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest

from epipanel.llm import fill_in_middle, licence_scan, merkle_manifest, queries

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, units string, leaf string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
PIECES = ["word", " ", "\n", "é", "日本", "😀", "the MIT License", "Apache  license", "general public license", "<", "P>", " ", "mit", "-", "\t x"]
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}


def ascii_lower(text: str) -> str:
    return text.translate({c: c + 32 for c in range(65, 91)})


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def language(key: int) -> str | None:
    return None if key % 5 else "en"


def size(text: str | None) -> int | None:
    return None if text is None else len(text)


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None, str | None]]:
    """Key, text and source: random texts, odd ones, a very long one, and a source with a third of the rows and more."""
    rng = random.Random(3)
    made = ["".join(rng.choices(PIECES, k=rng.randint(0, 30))) for _ in range(2500)]
    made += [None, "", " ", "\n\n", "x", "has <P> inside", "<S>", "a <M>", "é" * 50, "long text é\n" * 200_000]
    sources = [rng.choice(["hot", "hot", "é", "a", None, f"own {i}"]) for i in range(len(made))]
    return [(i * 7 - 50, text, source) for i, (text, source) in enumerate(zip(made, sources))]


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("texts"))
    rows = [(key, text, language(key), source, size(text), "clash", "clash") for key, text, source in texts]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_licence_columns_equal_a_search_for_each_phrase(spark, tables, texts):
    found = {r.doc_id: r for r in queries.document_licences(spark, tables).collect()}
    assert len(found) == len(texts)
    for key, text, _ in texts:
        words = WORD.findall(ascii_lower(text or ""))
        places = [(i, label) for label, phrase in PHRASES.items() for i in range(len(words)) if words[i:i + phrase.count(" ") + 1] == phrase.split()]
        row, starts, labels = found[key], [p[0] for p in places], {p[1] for p in places}
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)))
        assert labels <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_the_automaton_gives_the_longest_common_run():
    rng = random.Random(1)
    for _ in range(500):
        notices = [[rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(0, 9))] for _ in range(rng.randint(1, 4))]
        runs = licence_scan.SuffixAutomaton(notices)
        known = defaultdict(set)
        for number, words in enumerate(notices):
            for stop in range(len(words) + 1):
                for start in range(stop):
                    known[tuple(words[start:stop])].add((number, stop))
        for run, places in known.items():
            state = 0
            for word in run:
                state = runs.following[state][word]
            assert set(runs.places(state)) == places


def test_changed_and_cut_notices_are_found():
    scanner = licence_scan.LicenceScanner(licence_scan.NOTICES, licence_scan.PHRASES)
    permission = licence_scan.words_of(licence_scan.NOTICES[1][1])

    def labels(words):
        return [(label, start, stop) for label, start, stop, _ in scanner.chains(scanner.read(words)[1])]

    before = [b"other", b"words"] * 5
    assert labels(before + permission + before) == [("mit", 10, 10 + len(permission))]
    assert labels(permission + permission) == [("mit", 0, len(permission)), ("mit", len(permission), 2 * len(permission))]
    changed = [b"new" if i % 12 == 11 else word for i, word in enumerate(permission)]
    assert labels(changed) == [("mit", 0, len(changed))]
    assert labels(permission[:len(permission) * 8 // 10]) == [("mit", 0, len(permission) * 8 // 10)]
    assert labels(permission[:len(permission) // 2]) == []


def test_middles_equal_the_rule_and_texts_are_restored(spark, tables, texts):
    found = {r.doc_id: r for r in queries.middles_to_fill(spark, tables).collect()}
    assert len(found) == len(texts) and {r.form for r in found.values()} == {"plain", "psm", "spm"}
    for key, text, _ in texts:
        text = text or ""
        units = [m.end() for m in UNIT.finditer(text)]
        digest = sha(f"42:{key}")
        draws = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
        low, high = (([0] + units)[cut] for cut in sorted(draw % (len(units) + 1) for draw in draws[:2]))
        prefix, middle, suffix = text[:low], text[low:high], text[high:]
        plain = not text or any(m in text for m in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= 50
        form = "plain" if plain else "spm" if draws[3] % 100 < 80 else "psm"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        lengths = (None, None) if plain else (len(prefix), len(middle))
        row = found[key]
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output_sha256, row.restored_sha256) == (
            len(units), form, *lengths, sha(output), sha(text)), key


def test_cuts_in_characters(spark):
    rows = [(i, "aé日😀" * (i % 6) + "b") for i in range(200)]
    found = fill_in_middle.fill_in_middle(spark.createDataFrame(rows, "k int, t string"), "k", "t", unit="character", percent=100)
    found = found.withColumn("restored", fill_in_middle.original_text("output", "form")).collect()
    assert {r.k: (r.units, r.restored) for r in found} == {k: (len(t), t) for k, t in rows}
    for row in found:
        low, high = sorted(int(sha(f"42:{row.k}")[i:i + 8], 16) % (row.units + 1) for i in (0, 8))
        assert (row.prefix_chars, row.middle_chars) == (low, high - low)


def test_proofs_equal_a_tree_built_at_once(spark, tables, texts):
    def digest(key, source, text, chars):
        values = (key, source, language(key), chars, text)
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    def grow(nodes):
        """Root, and the digests before and after each leaf and its ancestors."""
        steps, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
        while len(nodes) > 1:
            for i, below in enumerate(members):
                run = i // 3 * 3
                for leaf in below:
                    steps[leaf].append(("".join(nodes[run:i]), "".join(nodes[i + 1:run + 3])))
            nodes = [sha("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
            members = [sum(members[i:i + 3], []) for i in range(0, len(members), 3)]
        return nodes[0], steps

    by_source = defaultdict(list)
    for key, text, source in sorted(texts, key=lambda row: row[0]):
        by_source[source].append((key, text))
    order = sorted(by_source, key=lambda source: (source is not None, (source or "").encode()))
    trees = [grow([digest(key, source, text, size(text)) for key, text in by_source[source]]) for source in order]
    root, above = grow([subroot for subroot, _ in trees])
    found = {r.doc_id: r for r in queries.document_proofs(spark, tables).collect()}
    assert len(found) == len(texts)
    for source, (subroot, witnesses), upper in zip(order, trees, above):
        for (key, text), lower in zip(by_source[source], witnesses):
            changed = text.replace("\n", "") if text and zlib.crc32(str(key).encode()) % 2 == 0 else text
            folded, siblings = digest(key, source, changed, size(text)), ""
            for left, right in lower + upper:
                folded, siblings = sha(left + folded + right), siblings + left + right
            row = found[key]
            assert (row.leaf, row.subroot, row.root) == (digest(key, source, text, size(text)), subroot, root)
            assert (row.proof_sha256, row.folded_root, row.verified) == (sha(siblings), folded, changed == text)


def test_repeated_rows_and_null_keys_are_leaves_too(spark):
    rows = [(None, None, "x")] * 5 + [(1, "s", "y")] * 800 + [(2, "s", None)]
    records = spark.createDataFrame(rows, "k int, witness_of string, body string")
    records = records.withColumn("digest", merkle_manifest.record_digest("k", "witness_of", "body"))
    found = merkle_manifest.build_manifest(spark, records, "witness_of", ["k"], "digest")
    assert found.columns == ["k", "witness_of", "body", "digest", "subroot", "root", "witness"]
    assert found.count() == len(rows) and found.where(merkle_manifest.fold("digest", "witness") != found.root).isEmpty()
    assert found.select("root").distinct().count() == 1


def test_empty_tables_give_no_rows(spark, tables, tmp_path):
    spark.read.parquet(f"{tables}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    for query in (queries.document_licences, queries.middles_to_fill, queries.document_proofs):
        assert query(spark, str(tmp_path)).count() == 0


def test_text_with_null_key_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "released under the MIT license"), (1, None), (1, None)], "doc_id bigint, text string")
    found = licence_scan.scan_licences(docs).collect()
    assert sorted((r.doc_id or 0, r.n_words, len(r.phrases), len(r.notices)) for r in found) == [(0, 5, 1, 1), (1, 0, 0, 0), (1, 0, 0, 0)]
    moved = fill_in_middle.fill_in_middle(docs).collect()
    assert sorted((r.doc_id or 0, r.units) for r in moved) == [(0, 5), (1, 0), (1, 0)]
