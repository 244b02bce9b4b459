"""Repeated passages against a plain count of all windows; blocks are small, so that many are compared."""

from collections import Counter

import numpy as np
import pytest

from keyhaven.llm import substrings, suffixes


def plain_cut(texts, length):
    """Each text without the items that lie in a repeated window, and how many went."""
    seen = Counter(tuple(t[i:i + length]) for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        gone = set()
        for i in range(len(text) - length + 1):
            if seen[tuple(text[i:i + length])] > 1:
                gone.update(range(i, i + length))
        yield [x for i, x in enumerate(text) if i not in gone], sorted(gone)


def corpus(rng):
    words = [f"w{i}é" for i in range(3000)]
    prose = lambda n: list(rng.choice(words, n))
    shared, texts = prose(120), []
    for i in range(30):
        own = prose(int(rng.integers(0, 150)))
        if i % 3 == 0:
            low = int(rng.integers(0, 70))
            own[len(own) // 2:len(own) // 2] = shared[low:low + int(rng.integers(20, 110))]
        texts.append(" ".join(own))
    texts += [texts[4], texts[4], texts[5] + " more", " \n".join(prose(40) * 3), "a" * 900, "ab" * 450, "", None, "short",
              "\t x  y\n" * 60, "b" * 399, "b" * 399, "c" * 400, "c" * 400, "d " * 35, "d " * 36]
    return texts


@pytest.mark.parametrize(("block_bytes", "threshold"), [(300, 400), (16 << 20, 400), (300, 256), (2000, 25), (2000, 99)])
def test_cuts_equal_a_plain_count(spark, block_bytes, threshold):
    texts = corpus(np.random.default_rng(block_bytes))
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, kept string").repartition(3)
    got = {r.row.doc_id: r for r in suffixes.remove_repeats(docs, threshold, block_bytes).collect()}
    for i, (kept, gone) in enumerate(plain_cut([(t or "").encode() for t in texts], threshold)):
        assert bytes(got[i].kept) == bytes(kept), i
        assert sum(b - a for a, b in zip(got[i].starts, got[i].ends, strict=True)) == len(gone)
        assert len(got[i].starts) == sum(g - 1 not in gone for g in gone)
        assert got[i].row.kept == "s"

    got = {r.row.doc_id: r for r in substrings.remove_repeats(docs, block_bytes=block_bytes).collect()}
    for i, (kept, gone) in enumerate(plain_cut([(t or "").split() for t in texts], 35)):
        assert (got[i].kept, got[i].n_removed, got[i].n_words) == (" ".join(kept), len(gone), len((texts[i] or "").split())), i
        inside = {w for f in got[i].factors for w in range(f.start, f.start + f.length)}
        assert sorted(inside) == gone


def test_no_rows_and_no_long_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    for remove in (suffixes.remove_repeats, substrings.remove_repeats):
        assert remove(docs.limit(0)).count() == 0
        assert sorted(str(r.row.doc_id) for r in remove(docs).collect()) == ["1", "None"]
