"""Ranked documents equal those of scoring every document for every query."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest

from keyhaven.llm import jobs, lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain(docs, queries, top=10):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    counted = [(i, c, c.total()) for i, c in counted if c]
    n, total, holders = len(counted), sum(c[2] for c in counted), Counter(t for _, c, _ in counted for t in c)
    items = defaultdict(set)
    for item, text in queries:
        items[item].update(terms(text))
    made = []
    for item, own in items.items():
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) for t in own}
        scored = []
        for i, counts, size in counted:
            m = 100 - 90 + 90 * size * n // total
            score = sum(weights[t] * (10 ** 9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in own if t in counts)
            scored += [(-score, i is None, i)] if score else []
        made += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scored)[:top], 1)]
    return sorted(made, key=str)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_job_equals_scoring_everything(spark, folder, request):
    tables = request.getfixturevalue(folder)
    docs, items = (spark.read.parquet(os.path.join(tables, f"{t}.parquet")).collect() for t in ("documents", "benchmark"))
    made = [tuple(r) for r in jobs.documents_like_benchmark(spark, tables).collect()]
    assert len(made) >= 10
    assert sorted(made, key=str) == plain([(r.doc_id, r.text) for r in docs], [(r.item_id, r.text) for r in items])


@pytest.mark.parametrize("cells", [1, 50, 1 << 20])
def test_small_blocks_ties_and_odd_rows(spark, monkeypatch, cells):
    monkeypatch.setattr(lexical_search, "_CELLS", cells)
    draw = random.Random(5)
    words = ["a", "B", "über", "x1", "don't", "…", "ÄÄ", "rare", "word", "--", "the", "the", "the", "the"]
    docs = [(i, " ".join(draw.choices(words, k=draw.randint(1, 40)))) for i in range(150)]
    docs += [(500 + i, "the same rare word") for i in range(60)] + [(7, "the same rare word")] * 3
    docs += [(None, "rare rare"), (900, None), (901, ""), (902, "-- ."), (903, "long Word " * 150_000)]
    queries = [("q1", "rare the WORD"), ("q2", "Über alles"), ("q2", "x1"), ("q3", "unknown"), ("q4", None), (None, "ää a"), ("q5", "the")]
    made = lexical_search.search(
        spark.createDataFrame([(i, t, "s") for i, t in docs], "doc_id int, text string, score string").repartition(5),
        spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id string, text string, m int"), top=8, block_bytes=200)
    assert sorted(map(tuple, made.collect()), key=str) == plain(docs, queries, top=8)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "some")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), queries).collect() == []
    assert lexical_search.search(docs, queries.limit(0)).collect() == []
    assert len(lexical_search.search(docs, queries).collect()) == 1
