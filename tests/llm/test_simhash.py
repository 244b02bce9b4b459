"""SimHash components against a brute-force comparison of all pairs."""

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from keyhaven.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict) -> dict:
    """Smallest id reachable over fingerprints at most three bits apart."""
    low = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and low[b] < low[a]:
                    low[a], changed = low[b], True
    return low


def test_components_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(25):
        base = list(rng.choice(words, 120))
        for change in range(4):
            texts.append(" ".join(base[:120 - change] + ["x"] * change))
    texts += [None, "", " \t\n", "One", "one", "one two", "One\x0btwo", "one two three", "é è é è", "w1 " * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("bits", F.lit("clash"))
    want = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    low = plain_components(want)
    for bucket_rows in (512, 2):  # lists of more than two entries are posted again, down to the last level
        got = simhash.near_duplicates(docs, bucket_rows=bucket_rows).collect()
        assert {r.doc_id: int(r.fingerprint, 16) for r in got} == want
        assert {r.doc_id: r.component_id for r in got} == low
    assert len(set(low.values())) < len(texts)


@pytest.mark.parametrize("bucket_rows", [4, 512])
def test_links_connect_chains_of_close_fingerprints(spark, bucket_rows):
    rng = np.random.default_rng(1)
    prints = []
    for start in rng.integers(0, 1 << 63, 12):
        at = int(start)
        for _ in range(25):
            prints.append(at)
            for b in rng.integers(0, 64, 3):
                at ^= 1 << int(b)
    prints = dict(enumerate(dict.fromkeys(prints)))
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in prints.items()]
    got = simhash.components(spark.createDataFrame(rows, "doc_id long, bits long"), bucket_rows).collect()
    of = {r.bits: r.component_id for r in got}
    assert {i: of[b] for i, b in rows} == plain_components(prints)


def test_one_row_of_each_component_stays(spark):
    text = "a b c d e f g h i j k l m n"
    rows = [(3, text, "s"), (1, text.upper(), "s"), (1, text.upper(), "s"), (None, text, "t"), (7, "quite another text", None),
            (None, None, "u"), (None, "", "v")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, root string")).collect()
    assert sorted((r.doc_id, r.root) for r in kept if r.doc_id) == [(1, "s"), (7, None)]
    assert len(kept) == 3  # the two empty texts without an id are one component


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(empty).collect() == []
    assert simhash.drop_near_duplicates(empty).collect() == []
