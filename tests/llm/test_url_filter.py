"""Page verdicts against a plain rule search, and exactness of the cascade."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from paysift.llm import queries, url_filter


def plain_verdict(url, rules):
    host = path = ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fits = [r for r in rules if (host == (h := r.split("/")[0]) or host.endswith("." + h)) and path.startswith(r[len(h) :])]
    rule = max(fits, key=len, default=None)
    return host, path, rule, rules.get(rule, "allow")


URLS = [None, "", "no scheme.net/x", "http://a.NET/x", "http://net/", "http://a.net", "https://x.example.net/en/1?q=/#z", "http://example.net/EN/", "http://example.com/de/", "http://badexample.com/de/x"]
URLS += ["http://a.org/fr/x://b.net/", "HTTP://É.ORG/fr/", "http://a.org/fr", "http://example.com/de?x", "x://y.net:80/", "http://..net//", "http://a.net/\nnew", "http://u.example.net/en/" + "a/" * 5000]


def test_verdicts_match_a_plain_search(spark, sf_dir):
    urls = URLS + [r.url for r in spark.read.parquet(f"{sf_dir}/pages.parquet").collect()]
    pages = spark.createDataFrame(list(enumerate(urls)), "verdict long, url string")
    rows = url_filter.judge_urls(pages, "url", queries.PAGE_RULES).select("row.verdict", "host", "path", "rule", F.col("verdict").alias("v")).collect()
    assert len(rows) == len(urls)
    for r in rows:
        assert tuple(r[1:]) == plain_verdict(urls[r[0]], queries.PAGE_RULES), urls[r[0]]


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([("http://a.net/",)], "url string")
    assert [r.verdict for r in url_filter.judge_urls(pages, "url", {}).collect()] == ["allow"]
    assert url_filter.judge_urls(pages.limit(0), "url", queries.PAGE_RULES).count() == 0


def test_cascade_is_exact_over_its_universe(spark):
    rng = random.Random(8)
    keys = [f"k{rng.random()}" for _ in range(40_000)]
    frame = lambda x: spark.createDataFrame([(k,) for k in x], "key string")
    cascade = url_filter.build_cascade(frame(keys[:3000]), frame(keys))
    assert len(cascade.levels) > 1
    hashed = frame(keys).select("key", F.xxhash64("key").alias("a"), F.xxhash64("key", F.lit("second")).alias("b")).toPandas()
    listed = cascade.contains(hashed["a"].to_numpy(), hashed["b"].to_numpy())
    assert set(np.array(hashed["key"])[listed]) == set(keys[:3000])


def test_cascade_grows_with_the_list_not_with_the_corpus(spark):
    listed = spark.range(200).select(F.concat(F.lit("k"), "id").alias("key"))
    bits = []
    for corpus in (10_000, 1_000_000):
        cascade = url_filter.build_cascade(listed, spark.range(corpus).select(F.concat(F.lit("k"), "id").alias("key")))
        bits.append(sum(8 * len(level.bits) for level in cascade.levels))
    # A hundred times the keys take some seven more hashes for each listed key.
    assert bits[1] - bits[0] < 200 * 12


def test_a_level_of_several_parts(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "PART_BYTES", 16)
    keys = spark.range(5000).select(F.col("id").cast("string").alias("key"))
    cascade = url_filter.build_cascade(keys.where("key like '%7'"), keys)
    hashed = keys.select("key", F.xxhash64("key").alias("a"), F.xxhash64("key", F.lit("second")).alias("b")).toPandas()
    listed = cascade.contains(hashed["a"].to_numpy(), hashed["b"].to_numpy())
    assert list(listed) == [k.endswith("7") for k in hashed["key"]]
