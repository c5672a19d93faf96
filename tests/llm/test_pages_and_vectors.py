"""Web archive, URL filter, neighbour search and pipeline. All pages, vectors and texts are made up for the tests."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarterline.llm import nearest, url_filter, warc


def test_archive_gives_back_every_payload_and_well_formed_records(spark, scratch):
    pages = [(3, "http://a/", "same"), (1, "http://b/", "same"), (1, "http://b/", "same"), (None, "http://c\r\n/", "same"), (5, None, None), (6, "http://d/", ""),
             (7, "http://e/", "é\r\n\r\n")]
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/archive")
    assert spark.read.parquet(f"{scratch}/archive/payloads").count() == 3
    records = warc.read_archive(spark, f"{scratch}/archive").withColumn("digest", warc.base32_sha1(F.col("payload"))).collect()
    assert sorted(bytes(r.payload) for r in records) == sorted((p[2] or "").encode() for p in pages)
    for r in records:
        head, _, rest = bytes(r.record).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        assert rest == (b"" if fields["WARC-Type"] == "revisit" else bytes(r.payload)) + b"\r\n\r\n"
        assert int(fields["Content-Length"]) == len(rest) - 4
        assert r.digest == base64.b32encode(hashlib.sha1(bytes(r.payload)).digest()).decode()
    same = [r for r in records if bytes(r.payload) == b"same"]
    assert sorted((r.page_id or 0, r.refers_to) for r in same if r.refers_to) == [(0, 1), (1, 1), (3, 1)]


def test_longest_rule_decides_and_the_model_carries_on(spark):
    urls = ["http://x.net/a", "http://m.Example.NET/en/1?q", "http://notexample.net/en/", "http://example.com/de/1", "http://a.org/fr/", "http://x.net", None,
            "mailto:x", "http://net/#a"]
    many = [f"http://{h}{i}.test/{p}{i}" for i in range(40) for h, p in (("casino", "win"), ("school", "read"))]
    labelled = spark.createDataFrame([(f"{h}{i}.test", f"/{p}{i}", int(h == "casino")) for i in range(100, 160) for h, p in (("casino", "win"), ("school", "read"))],
                                     "host string, path string, blocked int")
    got = url_filter.filter_urls(spark.createDataFrame(list(enumerate(urls + many)), "page_id long, url string"), labelled).orderBy("page_id").collect()
    assert [r.rule for r in got[:9]] == ["net/", "example.net/en/", "net/", "example.com/de/", "org/fr/", None, None, None, "net/"]
    assert (got[1].host, got[1].path, got[6].host, got[7].path) == ("m.example.net", "/en/1", "", "")
    assert [r.verdict for r in got[9:]] == ["block", "allow"] * 40


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(600, 8)).astype(np.float32)
    vectors[100:200] = vectors[0]  # a vector that repeats often
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (950, [0.0] * 8), (1000, [float("nan")] * 8), (1050, [1.0])]
    got = nearest.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0).collect()
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 600, 50):
        scores = (units @ units[q]).round(12)
        scores[q] = -2
        best = np.lexsort((np.arange(600), -scores))[:5].tolist()
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        assert [m[0] for m in mine] == [1, 2, 3, 4, 5]
        hits += len({m[1] for m in mine} & set(best))
    assert hits >= 0.95 * 60 and {r.query_id for r in got} == set(range(0, 600, 50))


def test_each_length_of_vector_is_searched_on_its_own(spark, monkeypatch):
    monkeypatch.setattr(nearest, "ONE_LEAF", 30)
    rng = np.random.default_rng(8)
    lengths = [8] * 90 + [3] * 40 + [5] * 20 + [2] * 2 + [7]
    vectors = {i: rng.normal(size=n) for i, n in enumerate(lengths)}
    rows = spark.createDataFrame([(i, v.tolist(), 1, "x") for i, v in vectors.items()] * 2, "vec_id long, embedding array<double>, leaf int, length string")
    got = {(r.query_id, r.rank): r.vec_id for r in nearest.nearest_neighbours(rows, F.col("vec_id") % 2 == 0).collect()}
    want = {}
    for q in range(0, len(lengths), 2):
        others = [i for i, v in vectors.items() if i != q and len(v) == len(vectors[q])]
        others.sort(key=lambda i: -vectors[i] @ vectors[q] / np.linalg.norm(vectors[i]))
        want |= {(q, rank): i for rank, i in enumerate(others[:5], 1)}
    assert got == want


def test_visits_are_raised_until_neighbours_are_found(spark):
    vectors = np.random.default_rng(6).normal(size=(8000, 32))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = nearest.nearest_neighbours(rows, F.col("vec_id") % 50 == 0, visits=20).collect()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = units[::50] @ units.T
    scores[np.arange(160), np.arange(0, 8000, 50)] = -2
    true = {(50 * i, int(j)) for i, best in enumerate(np.argsort(-scores)[:, :5]) for j in best}
    assert len(true & {(r.query_id, r.vec_id) for r in got}) >= 0.93 * len(true)


def test_pipeline_drops_near_copies_from_a_similarity_of_four_fifths_on(spark):
    def made(name, kept):
        """A text of 200 shingles, and a copy that shares the first ``kept`` of them."""
        words = [f"{name}{i}" for i in range(204)]
        return [" ".join(words), " ".join(words[:kept + 4] + [f"new{w}" for w in words[kept + 4:]])]

    texts = made("a", 180) + made("b", 176)  # 180 of 220 shingles are 0.82, 176 of 224 are 0.79
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == [0, 2, 3]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_pipeline_keeps_one_of_each_group(spark, request, folder):
    base = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = corpus_pipeline.staged(stage(spark, docs, base), "test")
        assert kept.columns == docs.columns
        if name == "exact_dedup":
            assert kept.count() == docs.select(F.coalesce("text", F.lit(""))).distinct().count()
        docs = kept
    assert corpus_pipeline.pack(spark, docs, base).filter("piece = 0").count() == docs.count()
