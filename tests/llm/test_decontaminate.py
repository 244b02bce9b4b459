"""Benchmark windows in documents, against a plain search."""

import re

import pytest

from keyhaven.llm import decontaminate


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_scan(text, items, window=13):
    own, hit, found = words(text), set(), set()
    for item, other in items:
        other = words(other)
        n = min(window, len(other))
        for i in range(len(other) - n + 1) if other else ():
            for j in range(len(own) - n + 1):
                if own[j:j + n] == other[i:i + n]:
                    hit |= set(range(j, j + n))
                    found.add(str(item if item is not None else ""))
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [8 << 20, 200])
def test_scan_equals_a_plain_search(spark, block_bytes):
    a = " ".join(f"w{i}" for i in range(30))
    items = [(1, a), (2, "Short Item"), (10, a.replace("w29", "z")), (3, ""), (4, None), (None, "é ü-x"), (5, "w3 " * 14)]
    texts = [a, a.upper().replace(" ", "--"), "x " + a[:60] + " y", "a short, item! here", None, "", "no hit at all",
             "É ü x", "é ü x", "w3 " * 40, "short", " ".join([a] * 50), "Short item " * 3000]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.row.doc_id: r for r in decontaminate.scan(docs, bench, block_bytes=block_bytes).collect()}
    for i, text in enumerate(texts):
        f = got[i].found
        assert (f.n_words, f.n_hit, f["items"]) == plain_scan(text, items), text
        assert sum(s.length for s in f.spans) == f.n_hit
        assert got[i].row.found == "s"


def test_only_contaminated_rows_go(spark):
    passage = " ".join(f"b{i}" for i in range(13))
    docs = spark.createDataFrame([(1, passage + " x" * 247), (2, passage + " x" * 248), (3, None), (4, "clean")],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = decontaminate.drop_contaminated(docs, bench)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4]  # 13 of 260 words are 5 %
    assert decontaminate.drop_contaminated(docs, bench.limit(0)).count() == 4
    assert decontaminate.drop_contaminated(docs.limit(0), bench).count() == 0
