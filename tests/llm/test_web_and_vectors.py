"""Url verdicts, archives and nearest neighbours against hand-worked and brute-force results."""

from __future__ import annotations

import hashlib
from base64 import b32encode

import numpy as np
from pyspark.sql import functions as F

from crmfunnel.llm.neighbours import nearest
from crmfunnel.llm.storage import fresh_folder
from crmfunnel.llm.url_reputation import RULES, host_reputation, judge_urls
from crmfunnel.llm.warc import read_archives, write_archives


def test_rules_and_paths(spark):
    urls = {
        "http://A.Example.NET/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "https://b.net/de": ("b.net", "/de", "net/", "block"),
        "https://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "https://example.com/de/1": ("example.com", "/de/1", "example.com/de/", "block"),
        "https://x.org/fr/?a=://net/": ("x.org", "/fr/", "org/fr/", "allow"),
        "https://x.net": ("x.net", "", None, "allow"),
        "x.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("mine"))
    outcomes = spark.createDataFrame([], "url string, bad int")
    rows = judge_urls(pages, host_reputation(outcomes), RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == list(urls.values())


def test_hosts_are_shrunk_towards_their_domain(spark):
    # Made-up outcomes: one bad host with many pages, one with a single page, and good neighbours.
    rows = [("http://spam.a.com/", 1)] * 200 + [("http://new.b.com/", 1)] + [("http://ok.b.com/", 0)] * 300
    rows += [("http://x.c.co.uk/", 0)] * 10 + [(None, None)]
    hosts = {r.host: r for r in host_reputation(spark.createDataFrame(rows, "url string, bad int")).collect()}
    total = (201 + 1) / (511 + 2)
    suffix = (201 + 20 * total) / (501 + 20)
    domain = (1 + 20 * suffix) / (301 + 20)
    assert np.isclose(hosts["new.b.com"].rate, (1 + 20 * domain) / 21)
    assert hosts["spam.a.com"].lower_bound > 0.5 > hosts["new.b.com"].lower_bound
    pages = spark.createDataFrame([(1, "http://spam.a.com/1"), (2, "http://new.b.com/1")], "page_id long, url string")
    reputation = host_reputation(spark.createDataFrame(rows, "url string, bad int"))
    assert {r.page_id: r.verdict for r in judge_urls(pages, reputation, []).collect()} == {1: "block", 2: "allow"}


def test_archives_round_trip(spark):
    # Made-up pages: shared, unique, empty and null payloads, line breaks like those of the format, odd urls and ids.
    shared = "<p>é\r\n\r\nWARC/1.1\r\n</p>"
    rows = [(k, f"http://x/{k}", shared) for k in range(40)]
    rows += [(50, None, "alone\r\n\r\n"), (51, "http://a\r\nb", ""), (52, "u", None), (None, "u", shared), (None, None, "orphan")]
    rows += [(60, "u", "twice"), (60, "u", "twice")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("original", F.lit("mine"))
    for least, kept in ((0, {39, 50, 52, 60, None}), (10**6, {None, *range(40), 50, 51, 52, 60})):
        path = fresh_folder(spark, "test-archives")
        write_archives(pages.repartition(5), path, least_bytes=least, records_per_file=7)
        found = read_archives(spark, path).collect()
        assert len(found) == len(rows)
        assert {r.page_id for r in found if r.record_type == "response"} == kept
        payloads = {(p, (h or "").encode()) for p, _, h in rows}
        digests = {(p, len(h), b32encode(hashlib.sha1(h).digest()).decode()) for p, h in payloads}
        assert {(r.page_id, r.payload_bytes, r.payload_digest) for r in found} == digests
        assert {(r.page_id, bytes(r.payload)) for r in found if r.record_type == "response"} <= payloads
        assert all((r.refers_to is None) == (r.record_type == "response") for r in found)
    empty = fresh_folder(spark, "test-archives")
    write_archives(pages.limit(0), empty)
    assert read_archives(spark, empty).count() == 0


def test_long_pages_fill_one_archive(spark):
    # Made-up pages of about 1 MB, full of the bytes that separate records.
    pages = spark.range(300).selectExpr("id AS page_id", "'u' AS url", "concat(id, repeat('\r\n\r\r\n\r\n\n<p>', 100000)) AS html")
    path = fresh_folder(spark, "test-archives")
    write_archives(pages.coalesce(1), path)
    found = read_archives(spark, path)
    assert len(spark.read.text(path).inputFiles()) == 1
    sizes = found.select("page_id", F.length("payload").alias("n")).collect()
    assert {(r.page_id, r.n) for r in sizes} == {(k, 1_100_000 + len(str(k))) for k in range(300)}


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    points = np.round(rng.normal(size=(3_000, 12)), 1).astype(np.float32)
    points[1_000:1_040] = points[0]  # more ties than places
    rows = [(k, p.tolist()) for k, p in enumerate(points)]
    odd = [(9_000, None), (9_100, [0.0] * 12), (9_200, [float("nan")] * 12), (9_300, [1.0, None] * 6), (9_400, [1.0, 2.0]), (None, [1.0] * 12)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(5)
    found = {}
    for r in nearest(vectors, vectors.filter("vec_id % 100 = 0"), block=7).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert set(found) == set(range(0, 3_000, 100))
    exact = points.astype(float)
    for query, ranks in found.items():
        distances = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        order = [k for k in np.lexsort((np.arange(3_000), distances)) if k != query][:10]
        assert [ranks[k + 1][0] for k in range(10)] == order
        assert np.allclose([ranks[k + 1][1] for k in range(10)], distances[order], rtol=1e-14)
    assert nearest(vectors, vectors.limit(0)).count() == 0
