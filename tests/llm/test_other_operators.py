"""Embedding, URL list and web archive operators, on small made-up rows."""

import gzip
import json
import zlib
from datetime import datetime

import numpy as np
import pytest

from retainlift.llm import components
from retainlift.llm.components import connected_components
from retainlift.llm.embedding_dedup import near_duplicate_vectors
from retainlift.llm.hash_forest import nearest_neighbours
from retainlift.llm.url_filters import filter_captures
from retainlift.llm.warc_derivatives import build_derivatives, derived_records, digest, plain_text


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(4)
    rows = []
    for group in range(40):
        base = rng.normal(size=16)
        rows += [(base + rng.normal(size=16) * s, group % 3) for s in (0, 0, 0.1, 0.2, 0.3)]
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(rows)]
    rows += [rows[-1], (900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1),
             (904, rows[0][1], None), (905, [1.0], 1), (None, rows[0][1], 1)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label long").repartition(3)


def usable(vectors):
    rows = {r.vec_id: r for r in vectors.collect() if r.vec_id is not None and r.vec_id < 900}
    ids = sorted(rows)
    x = np.array([rows[i].embedding for i in ids])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return ids, x @ x.T, np.array([rows[i].label for i in ids])


def test_near_duplicate_vectors_match_all_pairs(vectors):
    ids, cosines, labels = usable(vectors)
    links = (cosines >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(links, False)
    found = near_duplicate_vectors(vectors, 0.93).collect()
    assert len(found) == vectors.count()
    n_links = {r.vec_id: r.n_links for r in found}
    assert [n_links[i] for i in ids] == links.sum(axis=1).tolist()
    low = np.arange(len(ids))
    for _ in ids:
        low = np.minimum(low, np.where(links, low, len(ids)).min(axis=1))
    assert {r.vec_id: r.component_id for r in found if r.vec_id in set(ids)} == {i: ids[k] for i, k in zip(ids, low)}
    assert all(r.n_links == 0 and r.kept for r in found if r.vec_id is None or r.vec_id >= 900)


def test_pairs_right_at_the_least_cosine_are_found(spark):
    rng = np.random.default_rng(6)
    a, b = np.linalg.qr(rng.normal(size=(8000, 16, 2)))[0].transpose(2, 0, 1)
    pairs = np.stack([a, 0.9301 * a + np.sqrt(1 - 0.9301 ** 2) * b], axis=1).reshape(-1, 16)
    held = spark.createDataFrame([(i, v, i // 2) for i, v in enumerate(pairs.tolist())],
                                 "vec_id long, embedding array<double>, label long")
    assert near_duplicate_vectors(held, 0.93).where("n_links <> 1").count() == 0


def test_neighbours_match_brute_force(vectors):
    ids, cosines, _ = usable(vectors)
    held = vectors.where("vec_id < 900")
    found = nearest_neighbours(held, held.where("vec_id % 10 = 0"), neighbours=3).collect()
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found}
    for q in range(0, len(ids), 10):
        order = sorted((-round(c, 12), i) for i, c in zip(ids, cosines[q]) if i != ids[q])[:3]
        assert [got[ids[q], k + 1][0] for k in range(3)] == [i for _, i in order]
        assert [got[ids[q], k + 1][1] for k in range(3)] == pytest.approx([-c for c, _ in order])
    assert nearest_neighbours(held.limit(0), held.limit(0)).count() == 0


def test_equal_vectors_rank_by_id(spark):
    rng = np.random.default_rng(8)
    rows = [(i, v.tolist()) for i, v in enumerate(np.tile(rng.normal(size=(30, 67)), (9, 1)))]
    held = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {(r.query_id, r["rank"]): r.vec_id for r in nearest_neighbours(held, held, neighbours=5).collect()}
    for query in range(270):
        copies = [i for i in range(query % 30, 270, 30) if i != query]
        assert [found[query, rank] for rank in range(1, 6)] == copies[:5]


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 160)] + [(200, 200), (None, 3), (7, 2)]
    found = connected_components(spark.createDataFrame(links, "u long, v long")).collect()
    assert sorted((r.node, r.component_id) for r in found) == [(i, 0) for i in range(31)] + [(i, 100) for i in range(100, 160)]


def test_components_need_few_passes(spark, monkeypatch):
    passes = []
    monkeypatch.setattr(components, "stored", lambda df, name, stored=components.stored: passes.append(name) or stored(df, name))
    chain = np.random.default_rng(3).permutation(2000)
    links = spark.createDataFrame([(int(a), int(b)) for a, b in zip(chain, chain[1:])], "u long, v long").repartition(7)
    assert {r.component_id for r in connected_components(links).collect()} == {0}
    assert len(passes) == 2


@pytest.mark.parametrize("few", [0, 10 ** 6])
def test_components_that_no_task_sees_whole(spark, monkeypatch, few):
    monkeypatch.setattr(components, "LINKS_AT_ONCE", 40)
    monkeypatch.setattr(components, "FEW_LINKS", few)
    links = [(i, i + 3) for i in range(0, 150)] + [(500, i) for i in range(501, 560)]
    found = connected_components(spark.createDataFrame(links, "u long, v long").repartition(7)).collect()
    assert sorted((r.node, r.component_id) for r in found) == [(i, i % 3) for i in range(153)] + [(i, 500) for i in range(500, 560)]


def test_captures_meet_the_list_of_their_day(spark):
    day = lambda d: datetime(2025, 1, d)
    entries = spark.createDataFrame(
        [("bad", "Example.com.", day(5), "add"), ("bad", "example.com", day(10), "remove"),
         ("bad", "example.com", day(20), "add"), ("ads", "www.example.com", day(1), "add"),
         ("ads", "same.org", day(3), "add"), ("ads", "same.org", day(3), "remove"), ("ads", None, day(3), "add")],
        "list_name string, domain string, changed_at timestamp, action string")
    url = "https://user@WWW.example.com:80/a?b"
    captures = spark.createDataFrame(
        [(1, url, day(4), "x"), (2, url, day(5), "x"), (3, url, day(10), "x"), (4, url, day(25), "x"), (4, url, day(25), "x"),
         (5, "http://notexample.com/", day(6), "x"), (6, None, day(6), "x"), (7, url, None, "x"), (8, "http://same.org", day(9), "x")],
        "page_id long, url string, fetched_at timestamp, list_name string")
    found = sorted((r.page_id, r.lists, r.blocked) for r in filter_captures(captures, entries).collect())
    assert found == [(1, ["ads"], True), (2, ["ads", "bad"], True), (3, ["ads"], True), (4, ["ads", "bad"], True),
                     (4, ["ads", "bad"], True), (5, [], False), (6, [], False), (7, [], False), (8, [], False)]


def test_derived_records_name_their_source(spark):
    body = ("<html><head><title>A &amp; B</title></head><body><!-- no --><script>var x='<p>';</script>"
            "<p>Größe <b>1</b> &lt; 2</p><a class=x href='/c?d&amp;e'>go</a></body></html>").encode("latin-1")
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX: 1\r\nX: 2\r\n\r\n"
    rows = [("<urn:uuid:1>", "http://a/", "2025-01-01T00:00:00Z", head + body), ("<urn:uuid:2>", None, None, None),
            ("<urn:uuid:3>", "http://a/i", None, b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89PNG")]
    found = {(r.refers_to, r.warc_type): r for r in build_derivatives(spark.createDataFrame(
        rows, "record_id string, target_uri string, warc_date string, block binary")).collect()}
    assert len(found) == 6 and len({r.record_id for r in found.values()}) == 6
    text, metadata = found["<urn:uuid:1>", "conversion"], json.loads(found["<urn:uuid:1>", "metadata"].block)
    assert text.block == "Größe 1 < 2\ngo"
    assert text.source_digest == digest(body) and text.block_digest == digest(text.block.encode())
    assert (metadata["title"], metadata["links"], metadata["headers"]["x"]) == ("A & B", ["/c?d&e"], "1, 2")
    assert found["<urn:uuid:3>", "conversion"].block == "" and found["<urn:uuid:2>", "conversion"].content_length == 0


@pytest.mark.parametrize("page, text", [
    ("<html><head><title>T</title><meta charset=utf-8><body><p>one</p>two", "one\ntwo"),
    ("<head><title>T</title><style>p {}</style><p>one</p>two", "one\ntwo"),
    ("<head><title>T</title></head><noscript>no</noscript>one<noscript>two<template>three", "onetwothree"),
    ("<p>one<script>var x = '<p>two'", "one"), ("one<!-- <p>two", "one")])
def test_text_after_elements_left_open_is_kept(page, text):
    assert plain_text(page).replace(" ", "") == text


def test_chunks_and_compression_are_undone():
    page = b"<title>T</title><a href=/x>go</a> " + b"on " * 50
    raw = zlib.compressobj(wbits=-15)
    packed = gzip.compress(page)
    chunked = b"".join(b"%x;a=b\r\n%s\r\n" % (len(c), c) for c in (packed[:20], packed[20:])) + b"0\r\n\r\n"
    for codings, body in [("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", chunked),
                          ("Content-Encoding: deflate", zlib.compress(page)),
                          ("Content-Encoding: deflate", raw.compress(page) + raw.flush()),
                          ("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", page)]:
        response = f"HTTP/1.1 200 OK\r\n{codings}\r\n\r\n".encode() + body
        metadata, text = derived_records("<urn:uuid:1>", "http://a/", "2025-01-01T00:00:00Z", response)
        assert text["block"] == "go " + " ".join(["on"] * 50) and text["source_digest"] == digest(body)
        assert (json.loads(metadata["block"])["title"], json.loads(metadata["block"])["links"]) == ("T", ["/x"])
    unknown = b"HTTP/1.1 200 OK\r\nContent-Encoding: br\r\n\r\n\x0b\x02\x80"
    assert list(derived_records("<urn:uuid:1>", "http://a/", None, unknown))[1]["block"] == ""
