"""The corpus operators against brute force, exact round trips and held-out accuracy.

All texts, names, numbers and secrets here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from epipanel.llm import (
    batches,
    bpe,
    contamination,
    fingerprints,
    language,
    near_copies,
    private_data,
    queries,
    token_store,
    url_screen,
    web_archive,
)
from epipanel.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, Lang string"
ODD_TEXTS = [None, "", " ", "a", "é ́x", "a  b\n\n c ", "don't STOP!! <|endoftext|>x", "of " * 300, "İΑΣ 日本 12.5"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, text, None) for i, text in enumerate(ODD_TEXTS)] + [(3, "a", "en"), (3, "other text", "en"), (None, "no key", None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def words(rng: random.Random, count: int, size: int = 4000) -> list[str]:
    return [f"w{rng.randrange(size)}" for _ in range(count)]


def ascii_lower(text: str) -> str:
    return text.translate({c: c + 32 for c in range(65, 91)})


def test_base_kinds_equal_their_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}

    def valid(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in found.split(".")),
                "card": lambda: 14 <= len(digits) <= 19 and private_data.luhn(digits), "phone": lambda: 10 <= len(digits) <= 15}[kind]()

    rng = random.Random(5)
    pieces = ["@", ".", "1", "25", "+", "-", " ", "(", "a", "b.c", "x@y", "4111111111111111", "1.2.3.4", "é", "+1 202 555 01"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 14)))
        want = sorted(((k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, text) if valid(k, m[0])),
                      key=lambda s: (s[1], private_data.KINDS.index(s[0])))
        assert [s for s in private_data.find_spans(text) if s[0] in private_data.BASE_KINDS] == want, text


def test_private_data_is_masked(spark):
    docs = spark.createDataFrame([(1, 'mail a.b@c.org, password="hunter2hunter2", account 12345678', "en"), (2, None, None)], SCHEMA)
    masked = {r.doc_id: r.text for r in private_data.mask_private_data(docs).collect()}
    assert masked == {1: 'mail [EMAIL], password="[SECRET]", account [ACCOUNT]', 2: None}


def test_bpe_equals_the_library(spark, odd_docs):
    from tokenizers import Tokenizer

    path = queries.tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    encoded = bpe.encode_texts(odd_docs, path, with_decoded=True)
    rows = encoded.collect()
    want = [library.encode(r.text or "", add_special_tokens=False).ids for r in odd_docs.collect()]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == want
    assert [r.decoded for r in rows] == [library.decode(ids, skip_special_tokens=False) for ids in want]
    assert [r.decoded for r in bpe.decode_ids(encoded, path).collect()] == [r.decoded for r in rows]


def test_token_store_round_trip(spark, odd_docs, no_docs):
    from tokenizers import Tokenizer

    path = queries.tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    manifest = token_store.write_shards(spark, odd_docs, path, shard_tokens=50)
    rows = sorted(token_store.read_shards(manifest).collect(), key=lambda r: r.start)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows[:-1])]).tolist()
    keys = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert keys == sorted(keys)
    want = sorted((str(r.doc_id), [*library.encode(r.text or "", add_special_tokens=False).ids, 0]) for r in odd_docs.collect())
    assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in rows) == want
    assert token_store.read_shards(token_store.write_shards(spark, no_docs, path)).count() == 0


def test_words_at_line_starts_are_remembered_without_their_marks():
    encoder = token_store.PieceEncoder(queries.tokenizer_file("byte_bpe_50k.json"))
    text = "Alpha, beta.\nGamma. delta"
    assert encoder.encode(text) == encoder.whole(text)
    assert {"Alpha", "Gamma"} <= encoder.first_words.keys()


def test_hashing_words_keeps_what_a_process_has_loaded():
    kept = batches.loaded(list, "abc")
    assert len(near_copies.word_hashes("One two one")) == 3
    assert batches.loaded(list, "abc") is kept


@pytest.mark.parametrize("size,top", [(1, 1), (64, 2), (3000, 50_257)])
def test_wavelet_matrix_searches(size, top):
    values = np.random.default_rng(size).integers(0, top, size).astype(np.uint32)
    matrix = token_store.WaveletMatrix(list(token_store.WaveletMatrix.planes_of(values, max(1, int(values.max()).bit_length()))), size)
    assert (matrix.values() == values).all()
    for i in range(0, size, max(1, size // 40)):
        value = int(values[i])
        before = int((values[:i] == value).sum())
        assert (matrix.access(i), matrix.rank(value, i), matrix.select(value, before)) == (value, before, i)
    assert matrix.rank(1 << 20) == 0


def test_archives_round_trip(spark):
    page = "<p>" + "text " * 50
    rows = [(5, "http://a/\n", page), (2, None, page), (9, "u", page), (4, "u", "short"), (3, "u", "short"), (7, "u", None), (None, "u", page), (8, "u", "é" * 60)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    read = web_archive.read_archives(web_archive.write_archives(spark, pages), payloads=True).collect()
    found = {r.page_id: r for r in read}
    assert len(read) == len(rows)
    assert {k: r.refers_to for k, r in found.items() if r.record_type == "revisit"} == {5: 2, 9: 2}
    for key, _, html in rows:
        payload = (html or "").encode()
        assert (found[key].payload_bytes, found[key].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert found[key].payload == (None if found[key].record_type == "revisit" else payload)


def test_url_rules_and_terms():
    screen = url_screen.UrlScreen(queries.HOST_RULES, url_screen.STRICT_TERMS, url_screen.SOFT_TERMS, 2)
    cases = {
        "http://WWW.example.com/en/1?x": ("com", "allow"), "http://a.example.com/en/1": ("example.com/en/", "block"), "http://b.com": (None, "allow"),
        "https://x.net/es/#t": ("net/es/", "block"), "http://porn.org/": (None, "block"), "http://sussex.org/poker": (None, "allow"),
        "http://poker.org/casino": (None, "block"), "no scheme": (None, "allow"), None: (None, "allow")}
    for url, (rule, verdict) in cases.items():
        found = screen.judge(url)
        assert found[3] == verdict and (found[2] is None) == (rule is None), url
    assert url_screen.host_and_path("http://ÀB.C?x/y") == ("Àb.c", "")


def test_language_held_out_accuracy(spark, medium_dir):
    found = queries.document_languages(spark, medium_dir).join(
        spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out and lang_pred != 'und'")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97


def test_language_of_odd_texts(spark, odd_docs, no_docs):
    model = language.train(odd_docs, label="Lang")
    assert model.languages == ["en"]
    found = {r.text: r.lang_pred for r in language.identify_languages(odd_docs, model).collect()}
    assert found[None] == found[""] == found[" "] == "und" and found["a"] == "en"
    assert language.train(no_docs, label="Lang").languages == []


def test_rare_languages_are_learned(spark):
    rows = [(i, f"the house and the garden {i}", "en") for i in range(600)] + [(1000 + i, f"das haus und der garten {i}", "de") for i in range(2)]
    model = language.train(spark.createDataFrame(rows, SCHEMA), label="Lang", max_texts=10)
    assert model.languages == ["de", "en"]
    assert np.allclose(np.exp(model.log_prior), [2 / 602, 600 / 602])


def test_texts_of_unknown_languages_go(spark, medium_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    foreign = ["Все люди рождаются свободными и равными в своем достоинстве и правах. " * 3, "人人生而自由,在尊严和权利上一律平等。" * 5,
               "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. " * 3]
    more = spark.createDataFrame([(-1 - i, text, None, None, None) for i, text in enumerate(foreign)], docs.schema)
    kept = {r.doc_id for r in corpus_pipeline.identify_language(spark, docs.union(more), medium_dir).select("doc_id").collect()}
    labelled = {r.doc_id for r in docs.where("text rlike '[a-z]{3}'").select("doc_id").collect()}
    assert not kept & {-1, -2, -3}
    assert len(labelled - kept) <= len(labelled) / 200


def test_fingerprints_add_up(spark):
    docs = spark.createDataFrame([("a\nb\nc\nc", "c\na", "b\nc")], "whole string, part string, rest string")
    whole, part, rest = (fingerprints.fingerprint(F.col(c)) for c in docs.columns)
    row = docs.select(fingerprints.add(part, rest) == whole, fingerprints.subtract(whole, part) == rest,
                      fingerprints.likeness(whole, whole), part == rest).first()
    assert tuple(row) == (True, True, 1.0, False)


def test_edits_take_the_next_document(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(9, "abcde", "x"), (-4, "12345678", "x"), (70, None, "x"), (12, "é", "x")], SCHEMA)
    found = {r.doc_id: (r.n_chars, r.edited) for r in fingerprints.compare_with_edits(spark, docs).collect()}
    assert found == {-4: (8, "1234abcd"), 9: (5, "abcé"), 12: (1, "é"), 70: (0, "")}
    assert fingerprints.compare_with_edits(spark, odd_docs).count() == odd_docs.count()
    assert fingerprints.compare_with_edits(spark, no_docs).count() == 0


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (500, 501), (501, 500)]
    found = dict(map(tuple, connected_components(spark, spark.createDataFrame(edges, "node bigint, other bigint")).collect()))
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100), 500: 500, 501: 500}


def test_near_copies_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "TEXTS_IN_BLOCK", 8)  # so that one group of copies fills several blocks
    monkeypatch.setattr(near_copies, "SKETCHES_IN_BLOCK", 8)
    rng, texts = random.Random(3), [None, "", "one two", "one TWO"]
    base = words(rng, 120)
    for changes in [*range(12), *range(12)] * 2:
        copy = list(base)
        for at in rng.sample(range(120), changes // 2):
            copy[at] = f"new{rng.random()}"
        texts.append(" ".join(copy))
    texts += [" ".join(words(rng, 50)) for _ in range(30)] + texts[-3:]
    docs = spark.createDataFrame([(1000 - i, text, None) for i, text in enumerate(texts)], SCHEMA)

    def shingles(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))
        return {tuple(found[i:i + 4]) for i in range(max(1, len(found) - 3))} if found else set()

    sets = {1000 - i: shingles(text) for i, text in enumerate(texts)}
    group = {key: key for key in sets}
    for one in sets:
        for other in sets:
            if sets[one] and 100 * len(sets[one] & sets[other]) >= 80 * len(sets[one] | sets[other]) and group[one] != group[other]:
                low, high = sorted((group[one], group[other]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = near_copies.group_near_copies(spark, docs, shingle_words=4).collect()
    assert {tuple(r) for r in found} == {(key, len(s), group[key], group[key] == key) for key, s in sets.items()}


@pytest.mark.parametrize("common", [100, 120])
def test_texts_with_a_common_template_are_no_candidates(spark, common):
    rng = random.Random(8)
    template = words(rng, common)
    texts = [" ".join(template + words(rng, 100)) for _ in range(1500)]  # a similarity of 0.33 and 0.38
    described = [near_copies.describe(i, 0, text, 5) for i, text in enumerate(texts)]
    nodes = spark.createDataFrame(described, "doc bigint, version bigint, n_shingles bigint, node bigint, bands array<bigint>, bits binary")
    assert near_copies.candidate_clusters(spark, nodes, 80).count() < 15


def test_surplus_copies_are_rows_and_not_keys(spark):
    text = " ".join(words(random.Random(2), 60))
    rows = [(1, text), (1, "quite another text with the same key"), (2, text + " x"), (None, text + " y"), (3, ""), (3, None), (1, text)]
    surplus = near_copies.surplus_copies(spark, spark.createDataFrame(rows, "doc_id bigint, text string"))
    hashes = {r.version: r.text for r in spark.createDataFrame(rows, "doc_id bigint, text string").select("text", F.xxhash64("text").alias("version")).collect()}
    found = {(r.doc_id, hashes[r.version]) for r in surplus.collect()}
    assert found == {(2, text + " x"), (None, text + " y")}


def test_items_with_a_common_window_are_listed_once(spark):
    template = " ".join(words(random.Random(6), 20))
    items = spark.range(3000).select(F.col("id").alias("item_id"), F.concat(F.lit(template + " own"), F.col("id").cast("string")).alias("text"))
    sets = contamination.distinct_item_sets(spark, items.select(F.col("item_id").alias("item"), F.explode(
        contamination.grams(contamination.word_hashes(F.col("text")), 13)).alias("gram")))
    assert [df.count() for df in sets] == [8 + 3000, 1 + 3000]
    docs = spark.createDataFrame([(1, template), (2, "nothing")], "doc_id bigint, text string")
    assert {(r.doc_id, r.n_hit, len(r["items"])) for r in contamination.find_overlap(spark, docs, items).collect()} == {(1, 20, 3000), (2, 0, 0)}


def test_overlap_equals_all_windows(spark, odd_docs):
    rng = random.Random(4)
    items = [(1, " ".join(words(rng, 30))), (2, " ".join(words(rng, 13))), (3, "Tiny item"), (4, None), (5, "..."), (6, " ".join(words(rng, 9)))]
    texts = [None, "a tiny, ITEM b", items[0][1], " ".join(words(rng, 40) + items[0][1].split()[5:19] + words(rng, 9)),
             " ".join(items[1][1].split()[:12]), items[5][1] + " x " + items[1][1], " ".join(words(rng, 200))]

    def cut(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))

    want = {}
    for key, text in enumerate(texts):
        own, hit, names = cut(text), set(), set()
        for name, item in items:
            run = cut(item)
            size = min(13, len(run))
            windows = {tuple(run[i:i + size]) for i in range(len(run) - size + 1)} if run else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    names.add(name)
        want[key] = (len(own), len(hit), sorted(names))
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, sorted(r.items)) for r in contamination.find_overlap(spark, docs, benchmark).collect()}
    assert found == want
    assert contamination.find_overlap(spark, odd_docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_pipeline_keeps_one_clean_copy(spark, medium_dir):
    import corpus_pipeline

    table = spark.read.parquet(f"{medium_dir}/documents.parquet")
    text = " ".join(words(random.Random(8), 60))
    rows = [(1, text + " me@mail.org", "en", "s", 1), (2, text + " me@mail.org", "en", "s", 1), (3, "12 34", "en", "s", 1), (4, None, None, None, None),
            (5, spark.read.parquet(f"{medium_dir}/benchmark.parquet").first().text, "en", "s", 1)]
    docs = spark.createDataFrame(rows, table.schema)
    kept = [[1, 2, 5], [1, 5], [1], [1], [1]]
    for (_, stage), want in zip(corpus_pipeline.STAGES, kept):
        docs = stage(spark, docs, medium_dir)
        assert sorted(r.doc_id for r in docs.collect()) == want
    assert "me@mail.org" not in docs.first().text
