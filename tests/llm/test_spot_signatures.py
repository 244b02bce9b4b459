"""Edited texts and fingerprints, against a plain pass over the sorted documents."""

import numpy as np
import pytest

from keyhaven.llm import spot_signatures as spot


@pytest.mark.parametrize("slices", [1, 7, 60])
def test_every_document_meets_its_successor(spark, slices):
    rng = np.random.default_rng(4)
    vocabulary = ["the", "of", "und", "la", *(f"wörd{i}" for i in range(500))]
    ids = [int(i) for i in rng.permutation(90) * 7 - 100]
    texts = [" ".join(rng.choice(vocabulary, rng.integers(0, 200))) for _ in ids]
    texts[3:8] = [None, "", "🙂é", "x", "%%% --"]
    ids[20], ids[21], ids[30] = ids[22], ids[22], None
    rows = list(zip(ids, texts, strict=True))
    made = spot.compare_with_edits(spark.createDataFrame([(i, t, "o") for i, t in rows], "doc_id long, text string, data string"), slices)
    ordered = sorted(((i, t or "") for i, t in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode()))
    want = []
    for (i, text), (_, other) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        k = len(text) // 4
        edited = text[:len(text) - k] + other[:k]
        a, b, c = (set(spot.signatures(x.encode()).tolist()) for x in (text, edited, other))
        alike = lambda x, y: len(x & y) / len(x | y) if x | y else 1.0
        want.append((str(i), len(text), edited, round(alike(a, b), 9), round(alike(a, c), 9)))
    got = [(str(r.doc_id), r.n_chars, r.edited, round(r.near_edited, 9), round(r.near_next, 9)) for r in made.collect()]
    assert sorted(got) == sorted(want)


def test_likeness_follows_the_edit():
    rng = np.random.default_rng(9)
    prose = lambda: " ".join(rng.choice(["the", "of", "and", *(f"w{i}" for i in range(900))], 400))
    one, two = prose(), prose()
    edited = one[:len(one) * 3 // 4] + two[:len(one) // 4]
    a, b, c = (spot.signatures(t.encode()) for t in (one, edited, two))
    assert spot.likeness(a, b) > 0.5 > 0.1 > spot.likeness(a, c)
    assert spot.likeness(a, b[:10], at_least=0.5) == 0.0
    assert len(spot.signatures(b"menu")) == 1 and len(spot.signatures(b"")) == 0


def test_one_document_is_its_own_successor(spark):
    docs = spark.createDataFrame([(1, "abcdefgh")], "doc_id long, text string")
    assert [r.edited for r in spot.compare_with_edits(docs).collect()] == ["abcdefab"]
    assert spot.compare_with_edits(docs.limit(0)).count() == 0


@pytest.mark.parametrize("at_least", [0.3, 0.5, 0.8])
def test_similar_documents_are_found_anywhere(spark, at_least):
    rng = np.random.default_rng(5)
    prose = lambda n: list(rng.choice(["the", "of", "and", *(f"w{i}" for i in range(300))], n))
    texts = [prose(n) for n in rng.integers(1, 200, 40)]
    texts += [t[:int(len(t) * share)] + prose(9) for t in texts[:30] for share in (0.5, 0.8, 1)]
    texts = [" ".join(t) for t in [*texts, *texts[:5], *texts[:5], [], []]]
    ids = rng.permutation(len(texts)).tolist()
    made = spot.similar_documents(spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id long, text string"), at_least)
    first, want = {}, {}
    for i, text in sorted(zip(ids, texts, strict=True)):
        prints = spot.signatures(text.encode())
        if (leader := first.setdefault(prints.tobytes(), (i, prints))[0]) != i:
            want[leader, i] = 1.0
    for i, a in first.values():
        for j, b in first.values():
            if i < j and (alike := spot.likeness(a, b)) >= at_least:
                want[i, j] = alike
    rows = made.collect()
    assert len(rows) == len(want) > 20
    assert {(min(r.left, r.right), max(r.left, r.right)): r.likeness for r in rows} == pytest.approx(want)
