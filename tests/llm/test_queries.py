"""The production parameters of the jobs: which rows are held out, the URL rules, limits and thresholds.

All texts, pages and labels here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import zlib

import pytest

from runlens.llm import queries


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """A folder with documents, of which every other one is junk, their labels, and pages."""
    folder, rng = tmp_path_factory.mktemp("tables"), random.Random(7)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(500)]
    texts = [" ".join(rng.choices(words, k=60)) + "." for _ in range(800)]
    docs = [(i, t if i % 2 else "### " + t.upper().replace(" ", "!! "), "en", "s") for i, t in enumerate(texts)]
    docs += [(800, "a " * 512, "en", "s"), (801, "a " * 511 + "a", "en", "s"), (802, None, None, None)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    # Labels of held-out rows are wrong on purpose: nothing may be learnt from them.
    labels = [(i, i % 2 if zlib.crc32(str(i).encode()) % 4 != 2 else 1 - i % 2, 0) for i in range(800)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    urls = ["https://A.b.NET/x?y", "http://example.net/en/1", "http://www.example.net/english", "http://example.com/de/", "http://org/fr/",
            "http://a.org/fr", "http://notexample.com/de/", "http://example.com/en/de/", "ftp://x.net", None, "example.net/en/"]
    spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string").write.parquet(
        f"{folder}/pages.parquet")
    return str(folder)


def test_labels_of_held_out_documents_are_not_learnt(spark, root):
    rows = queries.document_quality(spark, root).where("doc_id < 800").collect()
    assert {r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows} == {True}
    assert {r.predicted == (r.score >= 0.7) for r in rows} == {True}
    right = [r.predicted == r.doc_id % 2 for r in rows if r.held_out]
    assert sum(right) > 0.95 * len(right)


def test_longest_url_rule_wins(spark, root):
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in queries.url_verdicts(spark, root).collect()}
    assert got[0] == ("a.b.net", "/x", "net/", "block")
    assert got[1] == ("example.net", "/en/1", "example.net/en/", "allow")
    assert got[2] == ("www.example.net", "/english", "net/", "block")
    assert got[3] == ("example.com", "/de/", "example.com/de/", "block")
    assert got[4] == ("org", "/fr/", "org/fr/", "allow")
    assert [got[i][2] for i in (5, 6, 7)] == [None] * 3
    assert got[8][:3] == ("x.net", "", None)  # an empty path doesn't begin with the rule's
    assert got[9][:3] == got[10][:3] == ("", "", None)


def test_documents_over_the_limit(spark, root):
    counts = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in queries.document_token_counts(spark, root).where("doc_id >= 800").collect()}
    assert counts == {800: (1024, 513, True), 801: (1023, 512, False), 802: (0, 0, False)}


def test_sequences_and_token_files_agree_on_every_document(spark, root):
    assert "TOKENIZER_DIR" in os.environ
    pieces = queries.packed_sequences(spark, root).groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).collect()
    assert len(pieces) == 803 and all(r[1] == r[2] for r in pieces)
    index = sorted((r.doc_id, r.start, r.n_tokens) for r in queries.token_file_index(spark, root).collect())
    assert len(index) == 803 and all(a[1] + a[2] == b[1] for a, b in zip(index, index[1:]))
