"""The count at every prefix equals the tokeniser's own count of that prefix."""

import json
import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyhaven.llm import jobs, token_counts

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["'", "'s", "'re", "'ve", "'ll", "'l", "'S", " ", "  ", "   ", "\n", "\t", "\r\n", " ", " ", "a", "the", " hello",
         " internationalization", "é", "日本語", "😀", "é", "ſ", "1", "234", "Ⅷ", "!", "...", "=======", "<|endoftext|>", "<|endo", "<|",
         "|>", "\x1c", "\x85", "\x00", "౜", "aaaaaaaaaaaaaaaa"]


@pytest.fixture(scope="module")
def whole():
    return Tokenizer.from_file(VOCABULARY)


def sizes(whole, texts):
    return [len(e.ids) for e in whole.encode_batch(texts, add_special_tokens=False)]


def test_every_prefix_of_mixed_texts(whole):
    draw = random.Random(7)
    texts = ["", "'", "a  ", "  b", "<|endoftext|>", *("".join(draw.choices(PARTS, k=draw.randint(1, 12))) for _ in range(800))]
    counter = token_counts.PrefixCounter(VOCABULARY, memory=500)  # small: pieces are forgotten and learned again
    for start in range(0, len(texts), 100):
        part = texts[start:start + 100]
        for text, counts in zip(part, counter.count(pa.array(part)), strict=True):
            assert counts.tolist() == sizes(whole, [text[:n] for n in range(1, len(text) + 1)]), text


def test_rows_stay_with_null_long_and_repeated_texts(spark, whole):
    texts = [None, "", "same words", "same words", "don't stop  " * 300_000, "z" * 200_000]
    docs = spark.createDataFrame([(None if i == 2 else i, t, i, "r") for i, t in enumerate(texts)],
                                 "doc_id long, text string, counts int, row string")
    made = token_counts.prefix_counts(docs, VOCABULARY).select(
        "row.counts", "row.row", "n_bytes", token_counts.tokens_of().alias("n")).orderBy("row.counts").collect()
    assert [(r.counts, r.row, r.n_bytes, r.n) for r in made] == [
        (i, "r", len((t or "").encode()), n) for i, (t, n) in enumerate(zip(texts, sizes(whole, [t or "" for t in texts]), strict=True))]


def test_budget_questions_need_no_tokeniser(spark, whole):
    text = "An internationalization of 1234 words,  don't  <|endoftext|> stop"
    docs = spark.createDataFrame([(text,), ("",)], "text string")
    counts = token_counts.prefix_counts(docs, VOCABULARY).orderBy(F.desc("n_bytes"))
    for budget in (0, 1, 3, 8, 100):
        cut, none = (r[0] for r in counts.select(token_counts.longest_prefix(budget)).collect())
        assert cut == max(n for n in range(len(text) + 1) if sizes(whole, [text[:n]])[0] <= budget) and none == 0
    for n in (-1, 0, 5, 20, 999):
        assert counts.select(token_counts.tokens_of(n_chars=F.lit(n))).first()[0] == sizes(whole, [text[:max(n, 0)]])[0]


def test_other_tokenisers_are_refused(tmp_path):
    with open(VOCABULARY, encoding="utf-8") as file:
        settings = json.load(file)
    settings["normalizer"] = {"type": "Lowercase"}
    path = tmp_path / "lower.json"
    path.write_text(json.dumps(settings), encoding="utf-8")
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.PrefixCounter(str(path))


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_job_counts_every_document(spark, whole, folder, request):
    tables = request.getfixturevalue(folder)
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet")).select("doc_id", "text").collect()
    wanted = [(r.doc_id, len((r.text or "").encode()), n, n > 1024)
              for r, n in zip(docs, sizes(whole, [r.text or "" for r in docs]), strict=True)]
    made = [tuple(r) for r in jobs.token_counts_of_documents(spark, tables).collect()]
    assert sorted(made, key=str) == sorted(wanted, key=str)
