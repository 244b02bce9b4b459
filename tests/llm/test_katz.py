"""Katz scores against a plain model in dictionaries, and the sum of all probabilities."""

import math
import time
import weakref
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keyhaven.llm import katz
from keyhaven.llm.keys import ask, unpack


class Plain:
    """The same model, word by word."""

    def __init__(self, texts):
        self.one, self.two = Counter(), Counter()
        for words in texts:
            self.one.update(words)
            self.two.update(zip(["\n", *words], words, strict=False))
        self.n = sum(self.one.values())
        of = lambda c: katz.discounts([sum(v == r for v in c.values()) for r in range(1, 7)])
        self.keep_one, self.keep_two = of(self.one), of(self.two)
        kept = sum(self.kept(self.keep_one, c) for c in self.one.values())
        self.total = self.n if self.n - kept > 0 else self.n + 1
        self.unknown = (self.total - kept) / self.total
        self.follow = {}
        for (h, w), c in self.two.items():
            self.follow.setdefault(h, []).append((w, c))

    def kept(self, keep, c):
        return c * keep[min(c, 6)]

    def word(self, w):
        return self.kept(self.keep_one, self.one[w]) / self.total if w in self.one else self.unknown

    def after(self, h, w):
        if h not in self.follow:
            return self.word(w)
        kept = sum(self.kept(self.keep_two, c) for _, c in self.follow[h])
        total = self.one[h] if self.one[h] - kept > 1e-6 else kept + 1
        if (h, w) in self.two:
            return self.kept(self.keep_two, self.two[h, w]) / total
        return (1 - kept / total) / (1 - sum(self.word(v) for v, _ in self.follow[h])) * self.word(w)


def tokens(text):
    return (text or "").encode().lower().decode().split() + ["\n"]


@pytest.mark.parametrize("seed, size", [(0, 60), (1, 3)])
def test_scores_equal_a_plain_model(spark, seed, size):
    rng = np.random.default_rng(seed)
    words = [f"W{i}" for i in range(60)]
    weight = 1 / np.arange(1, 61)
    texts = [" ".join(rng.choice(words, rng.integers(1, 90), p=weight / weight.sum())) for _ in range(size)]
    texts += [None, "", " \t ", "new é words É", " w1\x0bW2  w1 ", "w0 " * 3000]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    got = katz.score(docs.repartition(3), F.col("doc_id") % 4 != 0, slices=5).collect()
    plain = Plain([tokens(t) for i, t in enumerate(texts) if i % 4])
    assert {r.train_tokens for r in got} == {plain.n}
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    for r in got:
        own = tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known) == (len(own), sum(w in plain.one for w in own)), own
        base = sum(math.log10((plain.one[w] + 0.1) / (plain.n + 0.1 * (len(plain.one) + 1))) for w in own)
        assert r.base_score == pytest.approx(base)
        assert r.score == pytest.approx(sum(math.log10(plain.after(h, w)) for h, w in zip(["\n", *own], own, strict=False)))
    for h in ["\n", "w0", "w40", "never seen"]:  # everything that can follow a word, unknown words as one
        assert sum(plain.after(h, w) for w in [*plain.one, "never seen"]) == pytest.approx(1)


def test_no_rows_and_no_training(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    assert katz.score(docs.limit(0), F.lit(True)).collect() == []
    got = katz.score(docs, F.lit(False)).collect()
    assert {(r.n_known, r.train_tokens) for r in got} == {(0, 0)} and all(math.isfinite(r.score) for r in got)


def test_copied_passages_leave_the_discounts_proper():
    """A made-up corpus with fewer kinds of words for each higher count, and a passage that it holds four times."""
    kinds = [round(20_000 / r ** 3) for r in range(1, 7)]
    words = [f"w{r}.{i}" for r, n in enumerate(kinds, 1) for i in range(n) for _ in range(r)]
    words += [f"copied{i}" for i in range(500)] * 4
    times = Counter(Counter(words).values())
    assert 4 * times[4] > 3 * times[3]  # the plain ratio would raise the count instead of discounting it
    want = [((r / (r + 1)) ** 2 - 1 / 36) / (1 - 1 / 36) for r in range(1, 6)]
    assert katz.discounts([times[r] for r in range(1, 7)]) == pytest.approx([0, *want, 1], abs=0.05)


def test_totals_exceed_32_bits(spark):
    rows = [r for block in (1, 2) for r in ask(np.array([7], np.uint64), [np.array([3_000_000_000], np.uint32)], 1, 1, block)]
    made = katz._totals(spark.createDataFrame(rows, katz._ASKED), np.uint32, first=True).collect()
    assert [unpack(bytes(r.answers[0]), np.int64).tolist() for r in made] == [[6_000_000_000]] * 2
    assert sum(r.stats[-1] for r in made if r.stats) == 6_000_000_000


def test_asked_keys_leave_the_disk(spark, monkeypatch):
    disk, asked, saved = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager(), set(), katz.saved

    def shuffled() -> set[str]:
        found = disk.getAllFiles()
        return {name for name in (found.apply(i).getName() for i in range(found.size())) if name.endswith(".data")}

    def watched(frame):
        with ThreadPoolExecutor(1) as pool:
            made = pool.submit(saved, frame)
            while not made.done():
                asked.update(shuffled() - before)
        return made.result()

    before = shuffled()
    monkeypatch.setattr(katz, "saved", watched)
    docs = spark.createDataFrame([(i, f"a b c{i % 7} d{i}") for i in range(50)], "doc_id long, text string")
    scores = katz.score(docs, F.lit(True), slices=3)
    end = time.monotonic() + 20
    while shuffled() & asked and time.monotonic() < end:
        time.sleep(0.2)
    assert asked and not shuffled() & asked
    assert scores.count() == 50


def test_one_block_is_in_memory_at_a_time(monkeypatch):
    alive = weakref.WeakSet()

    class Block:
        def __init__(self, batch, at):
            alive.add(self)

    def step(block, row):
        yield row["block"].as_py(), len(alive)

    monkeypatch.setattr(katz, "_Block", Block)
    batches = [pa.RecordBatch.from_pydict({"block": [1, 2]}), pa.RecordBatch.from_pydict({"block": [3]})]
    assert list(katz._each_block(step)(batches)) == [(1, 1), (2, 1), (3, 1)]
