"""Quality counts against a plain Python version, and verdicts on hosts."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from paysift.llm import host_rules, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_match_plain_python(spark, corpus_dir, odd_docs):
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    for r in queries.quality_verdicts(spark, corpus_dir).collect():
        n_words, *_, n_repeat = want = plain_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (n_words < 10 or 100 * n_repeat > 20 * n_words)
        assert not (r.base_failed and r.kept)


def test_counts_on_random_repeats(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 40))) + rng.choice(["", "\nx\n x\nx"]) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    for r in host_rules.count_text(docs).select("row.id", *host_rules.COUNTS).collect():
        assert tuple(r[1:]) == plain_counts(texts[r.id]), texts[r.id]


def test_hosts_that_mostly_fail_are_rejected_whole(spark):
    good = " ".join(f"w{i}" for i in range(30))
    rows = [("bad", good if i % 10 == 0 else "short") for i in range(200)]
    rows += [(f"h{k}", "short" if i == 0 else good) for k in range(20) for i in range(50)]
    rows += [("new", "short")]
    docs = spark.createDataFrame(rows, "host string, text string")
    kept = {(r.host, r.good): r.kept for r in host_rules.judge(docs, "host").select("row.host", (F.col("n_words") > 9).alias("good"), "kept").distinct().collect()}
    assert kept[("bad", True)] is False
    assert all(kept[(f"h{k}", True)] for k in range(20))


def test_one_bad_text_does_not_condemn_a_small_host(spark):
    good = " ".join(f"w{i}" for i in range(30))
    rows = [("small", "short"), ("small", good)] + [(f"h{k}", good if i else "short") for k in range(10) for i in range(20)]
    docs = spark.createDataFrame(rows, "host string, text string")
    judged = host_rules.judge(docs, "host").where("row.host = 'small' and not base_failed")
    assert [r.kept for r in judged.collect()] == [True]


def test_hosts_are_not_rejected_for_what_all_hosts_have_in_common(spark):
    good = " ".join(f"w{i}" for i in range(30))
    alike = [(f"h{k}", "short" if i < 35 else good) for k in range(20) for i in range(50)]
    clean = [("clean", good)] * 3
    worse = [("worse", "short" if i < 190 else good) for i in range(200)]
    for rows, rejected in ((alike + clean, set()), (alike[:50], set()), (alike + clean + worse, {"worse"})):
        judged = host_rules.judge(spark.createDataFrame(rows, "host string, text string"), "host")
        assert {r.host for r in judged.where("not base_failed and not kept").select("row.host").distinct().collect()} == rejected


def test_empty_table(spark, empty_dir):
    assert queries.quality_verdicts(spark, empty_dir).count() == 0
