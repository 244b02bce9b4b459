"""Packed sequences hold every token once and come close to the fewest possible."""

import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from keyhaven.llm import pack

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_tokens_equal_those_of_whole_texts(spark):
    texts = ["Hello there,\tworld's  end 123", "", None, "ÀÉ e\u0301 \u0301x", "a\u00a0b\u2003c", "x<|endoftext|>y <|startoftext|>",
             "日本語 と 12", "\n\x0b\x0c\r", "don't 'll 're", "word " * 9000, "ΑΣ ΑΣΑ", "\x00 \x1c a\x1fb\x85c", "🙂🙂 🙂", "\x01 a\x01b ,\x01",
             "Don't. it's' x'S ΑΣ, 한! e≠ <|endoftext|>. end|> ª² Ⅷ ǅ İI \u0958 _a_ a_ ٣a 5% ...!? ß ﬁ"]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    pieces = defaultdict(dict)
    for r in pack.token_pieces(docs, VOCABULARY).collect():
        assert len(r.ids) == 4 * r.length <= 4 * 4096
        assert r.start == 4096 * r.piece
        pieces[r.doc_id][r.piece] = np.frombuffer(r.ids, "<u4")
    whole = Tokenizer.from_file(VOCABULARY)
    for i, text in enumerate(texts):
        ids = np.concatenate([pieces[i][k] for k in sorted(pieces[i])]).tolist()
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [1], text


def test_words_are_forgotten_and_learned_again():
    tokens, whole = pack.WordTokenizer(VOCABULARY, memory=5), Tokenizer.from_file(VOCABULARY)
    for text in ["one two three", "two four five six", "one two seven eight nine ten eleven", "two", "six one"]:
        ids = whole.encode(text, add_special_tokens=False).ids
        made, ends = tokens.encode(pa.array([text, "", text]))
        assert made.tolist() == ids * 2 and ends.tolist() == [len(ids), len(ids), 2 * len(ids)]


@pytest.mark.parametrize("seed", range(6))
def test_plan_covers_the_histogram(seed):
    rng = np.random.default_rng(seed)
    counts = dict(Counter((rng.pareto(1.2, 4000) * 40).astype(int).clip(1, 1000).tolist()))
    free, ranks = defaultdict(lambda: 1000), defaultdict(int)
    filled = defaultdict(int)
    for length, first_rank, slots, first, offset in pack.plan(counts, 1000):
        assert ranks[length] == first_rank
        ranks[length] += slots
        for s in range(first, first + slots):
            assert filled[s] == offset
            filled[s] += length
            free[s] -= length
    assert ranks == counts
    assert min(free.values()) >= 0
    fewest = -(-sum(k * n for k, n in counts.items()) // 1000)
    assert len(filled) <= 1.01 * fewest + 1


def test_placed_pieces_fill_sequences_without_gaps(spark):
    rng = np.random.default_rng(2)
    rows = [(int(i), 0, int(n)) for i, n in enumerate(rng.integers(1, 60, 3000))]
    rows += [(5000, k, 100) for k in range(40)] + [(None, 0, 30)] * 3 + [(7, 0, rows[7][2])] * 2
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    got = pack.place(pieces, 100, chunk_rows=16).collect()
    assert Counter((r.doc_id, r.piece, r.length) for r in got) == Counter(rows)
    held = defaultdict(list)
    for r in got:
        held[r.sequence_id].append((r.offset, r.length))
    for parts in held.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 100
    assert len(held) <= sum(r[2] for r in rows) / 100 * 1.01 + 1
    assert pack.place(pieces.limit(0)).collect() == []
