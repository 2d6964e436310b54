"""The corpus operators against brute force, exact round trips and held-out accuracy.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from runlens.llm import (exact_copies, mixing, near_copies, near_vectors, packing, quality, token_counts,
                         token_files, url_filter)
from runlens.llm.components import components
from runlens.llm.encoding import Encoder, tokenizer_path

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"
ODD = ["", None, " ", "a  b", "one", "One two\tthree\r\n four", "don't <|endoftext|> stop", "İ Σας ΣΑΣ é\x1c x",
       "x" * 5000, "日本語 テキスト 😀", "same text here", "same  text\nhere", "same text here", "word " * 3000]


def made_up(n: int, seed: int = 1) -> list[str]:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(800)]
    return [" ".join(rng.choices(words, k=rng.randint(5, 120))) + "." for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents, some near copies of others, with odd texts and a column that operators use inside."""
    texts = made_up(60)
    for i in range(0, 20):
        words = texts[i].split()
        words[len(words) // 2] = "changed"
        texts.append(" ".join(words))
    rows = [(i, t, None if i % 9 == 0 else f"s{i % 4}", "x") for i, t in enumerate(ODD + texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string").repartition(3)


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def ids(name: str, text: str) -> list[int]:
    return Encoder(tokenizer_path(name)).library.encode(text, add_special_tokens=False).ids


def crc(values: list[int]) -> int:
    return zlib.crc32(np.array(values, "<u4").tobytes())


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_remembered_words_give_the_tokenizers_ids(name):
    encoder = Encoder(tokenizer_path(name))
    given = [t or "" for t in ODD] + made_up(50, 2)
    got = [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(given)]
    assert got == [encoder.library.encode(t, add_special_tokens=False).ids for t in given]


def test_counts_in_overlapping_chunks_are_exact(docs, texts, empty):
    path = tokenizer_path(BYTES)
    for chunk, overlap in ((200_000, 1000), (50, 5), (300, 40)):
        got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, path, chunk, overlap).collect()}
        assert got == {i: (len(t.encode()), len(ids(BYTES, t))) for i, t in texts.items()}
    assert token_counts.count_tokens(empty, path).count() == 0


def test_token_files_round_trip(spark, docs, texts, empty, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "a"), tokenizer_path(WORDS), 2)
    start = 0
    for row in sorted(token_files.read_token_files(spark, str(tmp_path / "a")).collect()):
        want = ids(WORDS, texts[row.doc_id]) + [2]
        assert (row.start, row.n_tokens, row.ids) == (start, len(want), want)
        start += len(want)
    sums = token_files.with_checksums(token_files.read_token_files(spark, str(tmp_path / "a")))
    assert {r.doc_id: r.ids_crc32 for r in sums.collect()} == {i: crc(ids(WORDS, t) + [2]) for i, t in texts.items()}
    token_files.write_token_files(empty, str(tmp_path / "b"), tokenizer_path(WORDS), 2)
    assert token_files.read_token_files(spark, str(tmp_path / "b")).count() == 0


def test_packing_places_each_id_once(docs, texts, empty):
    pieces = packing.pack(docs, tokenizer_path(BYTES), 1, capacity=256, with_ids=True).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
        assert p.ids_crc32 == crc(p.ids)
    for doc, text in texts.items():
        assert [i for p in sorted(by_doc[doc], key=lambda p: p.start) for i in p.ids] == ids(BYTES, text) + [1]
    for sequence in by_sequence.values():
        sequence.sort(key=lambda p: p.offset)
        ends = np.cumsum([0] + [p.length for p in sequence])
        assert [p.offset for p in sequence] == ends[:-1].tolist() and ends[-1] <= 256
    assert len(by_sequence) * 256 <= 1.1 * sum(p.length for p in pieces) + 3 * 256
    assert packing.pack(empty, tokenizer_path(BYTES), 1).count() == 0


def test_exact_copies(docs, texts, empty):
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t) for i, t in texts.items()}
    groups = defaultdict(list)
    for i, t in plain.items():
        groups[t].append(i)
    for r in exact_copies.find_copies(docs).collect():
        same = groups[plain[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(same), len(same), r.doc_id == min(same))
        assert r.text_sha256 == hashlib.sha256(plain[r.doc_id].encode()).hexdigest()
    assert exact_copies.find_copies(empty).count() == 0


def test_near_copies(docs, texts, empty):
    def shingles(text):
        words = text.encode().lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, group = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for _ in texts:
        for a in sets:
            for b in sets:
                if group[a] != group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[g] == g for g in group.values()):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.find_near_copies(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in texts}
    assert len({g for _, g in got.values()}) < len(got) - 10
    assert near_copies.find_near_copies(empty).count() == 0


def test_components(spark):
    links = [(i, i + 1) for i in range(20, 40)] + [(7, 3), (3, 5), (5, 7), (9, 9)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 20 for i in range(20, 41)}, 3: 3, 5: 3, 7: 3}


def test_mix_reaches_its_targets(spark, docs, empty):
    rows = [(i, "w " * (i % 7 + 1), [None, "a", "b", "c", "d"][i % 5] if i % 3 else "a", "x") for i in range(3000)]
    many = spark.createDataFrame(rows, docs.schema)
    plan = mixing.plan_mix(many).collect()
    taken, target = Counter(), {}
    source = {i: s for i, _, s, _ in rows}
    for r in plan:
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert r.taken <= 2 * r.size
    assert abs(sum(target.values()) - 1.5 * sum(r.size for r in plan)) < 1e-6 * sum(target.values())
    assert all(abs(taken[s] - target[s]) <= 7 for s in target)
    assert Counter(r.doc_id for r in mixing.mix(many).collect()) == {r.doc_id: r.copies for r in plan if r.copies}
    assert mixing.mix(docs).columns == docs.columns
    assert mixing.plan_mix(empty).count() == 0 and mixing.mix(empty).count() == 0


def test_quality_is_learnt_from_good_examples_alone(spark, empty):
    good = made_up(600, 3)
    bad = [" ".join(w + "***" for w in t.split()) for t in made_up(100, 4)] + [t.upper() + "!!" for t in made_up(100, 5)]
    docs = spark.createDataFrame(list(enumerate(good + bad + ["", None])), "doc_id long, text string")
    model = quality.train(docs, docs.where("doc_id < 200"), docs.where("doc_id % 2 = 0"))
    assert 0.5 < model.prior < 0.9
    scores = {r.doc_id: r.score for r in quality.score(docs, model).collect()}
    assert len(scores) == 802 and all(0 <= s <= 1 for s in scores.values())
    right = [(scores[i] >= 0.7) == (i < 600) for i in range(200, 800)]
    assert sum(right) > 0.97 * len(right)
    named = docs.selectExpr("text", "'x' AS score", "doc_id")
    kept = quality.keep_good(named, model, 0.7)
    assert kept.columns == named.columns and {r.score for r in kept.collect()} == {"x"}
    assert {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s >= 0.7}
    assert quality.keep_good(named.limit(0), model, 0.7).count() == 0
    untrained = quality.train(empty, empty, empty)
    assert {r.score > 0.7 for r in quality.score(docs, untrained).collect()} == {True}


def test_near_vectors(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 16))
    x[300:] = x[:100] + rng.normal(size=(100, 16)) * 0.15
    x[10:20] = x[10]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16),
                                                         (903, []), (904, [1.0, 2.0]), (905, [None] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in near_vectors.find_near_vectors(vectors).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    assert [got[i].n_links for i in range(400)] == links.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 906))
    assert {got[i].component_id for i in range(10, 20)} == {10}
    assert near_vectors.find_near_vectors(vectors.limit(0)).count() == 0


def test_url_features(spark):
    urls = spark.createDataFrame([(1, "https://a.b.example/x/page1.html?q=1&r=2")], "page_id long, url string")
    row = url_filter.with_parts(urls).withColumn("_url", urls.url).withColumns(url_filter._features()).first()
    assert (row._labels, row._depth, row._parameters, row._file, row._secure) == (2, 2, 2, 1, 1)


def test_url_filter(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "com/": "allow"}
    urls = ["http://A.example.net/en/1?x", "https://b.net/de/", None, "no url", "http://net", "http://c.org/de/9#a"]
    urls += [f"http://h{i}.{'net' if i % 2 else 'com'}/{'9' * (i % 2 * 8)}p" for i in range(60)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: tuple(r)[1:] for r in url_filter.judge(pages, rules, trees=3).collect()}
    assert got[0] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert got[1] == ("b.net", "/de/", "net/", "block")
    assert got[2][:3] == got[3][:3] == ("", "", None) and got[4][:3] == ("net", "", None)
    assert got[5][:3] == ("c.org", "/de/9", None)
    assert {v[3] for v in got.values()} == {"allow", "block"}
    assert {r.verdict for r in url_filter.judge(pages, {}).collect()} == {"allow"}
    assert url_filter.judge(pages.limit(0), rules).count() == 0


def test_url_filter_learns_a_rare_verdict(spark):
    urls = [f"http://h{i}.com/p{i}" for i in range(400)] + ["http://a.net/1", "http://a.net/2", "http://b.net/3"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    judged = url_filter.judge(pages, {"com/": "allow", "a.net/": "block"}, sample=20, trees=3)
    assert [r.verdict for r in judged.where("page_id >= 400").orderBy("page_id").collect()] == ["block"] * 3


def test_copies_are_dropped_by_row(spark):
    a, b, c, d = [t for t in made_up(40, seed=8) if len(t.split()) > 60][:4]
    near = a.replace(a.split()[30], "changed", 1)
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (4, near), (4, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    exact = corpus_pipeline.without_copies(spark, docs, "")
    assert sorted(map(tuple, exact.collect())) == sorted([(1, a), (2, b), (3, c), (4, near), (4, d)])
    assert sorted(map(tuple, corpus_pipeline.without_near_copies(spark, exact, "").collect())) == sorted(
        [(1, a), (2, b), (3, c), (4, d)])


def test_documents_keep_their_own_columns(spark):
    """Columns named like those that the stages work with, as made-up values."""
    text = next(t for t in made_up(40, seed=8) if len(t.split()) > 60)
    names = ("text_sha256", "row", "_row", "document", "kept", "component_id", "size", "_key")
    rows = [(1, text, *names), (2, text, *names), (3, text.replace(text.split()[9], "changed", 1), *names), (4, None, *names)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))
    exact = corpus_pipeline.without_copies(spark, docs, "")
    assert exact.columns == docs.columns and sorted(map(tuple, exact.collect())) == [rows[0], rows[2], rows[3]]
    near = corpus_pipeline.without_near_copies(spark, exact, "")
    assert near.columns == docs.columns and sorted(map(tuple, near.collect())) == [rows[0], rows[3]]


def test_each_source_has_its_target(spark):
    """Targets against water-filling done by hand: what a full source leaves goes to the others by weight."""
    sizes = {None: 400, "a": 10, "b": 100, "c": 300, "é": 50}
    docs = spark.createDataFrame([(i, "w", s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))],
                                 "doc_id long, text string, source string")
    weight = dict(zip(sorted(s for s in sizes if s) + [None], (3, 1, 2, 3, 1)))
    want, left, open_ = {}, 1.5 * sum(sizes.values()), set(sizes)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level > 2 * sizes[s]}
        for s in full or open_:
            want[s] = 2 * sizes[s] if full else weight[s] * level
        open_ -= full or open_
        left = 1.5 * sum(sizes.values()) - sum(want.values())
    source = {r.doc_id: r.source for r in docs.collect()}
    got = {source[r.doc_id]: r.target for r in mixing.plan_mix(docs).collect()}
    assert got == pytest.approx(want)


def test_near_vectors_in_many_cells_and_blocks(spark, monkeypatch):
    """Links and groups against brute force where pairs meet across borders of cells and between blocks."""
    monkeypatch.setattr(near_vectors, "PER_CELL", 120)
    monkeypatch.setattr(near_vectors, "BLOCK", 70)
    rng = np.random.default_rng(6)
    x = rng.normal(size=(1500, 12))
    x[700:] = x[rng.integers(0, 60, 800)] + rng.normal(size=(800, 12)) * rng.uniform(0, 0.4, (800, 1))
    vectors = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(rng.permutation(1500), x)],
                                    "vec_id long, embedding array<double>").repartition(4)
    rows = {r.vec_id: r.embedding for r in vectors.collect()}
    unit = np.array([rows[i] for i in range(1500)])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    least = np.arange(1500)
    while (after := np.where(linked, least[None], 1500).min(1)).tolist() != least.tolist():
        least = after
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.find_near_vectors(vectors).collect()}
    links = linked.sum(1) - 1
    found = sum(n for n, _ in got.values())
    assert links.sum() > 10_000 and 0.99 * links.sum() <= found <= links.sum()
    assert all(n <= links[i] and least[i] <= c for i, (n, c) in got.items())
    assert sum(c == least[i] for i, (_, c) in got.items()) > 1480
