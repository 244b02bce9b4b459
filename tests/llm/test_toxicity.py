"""The classifier finds toxic words and leaves neutral mentions of groups alone.  All texts are made up for the test."""

import numpy as np
import pytest

from keyhaven.llm import toxicity


def corpus(group="Muslims", other="christians"):
    """Half of the toxic texts speak of one group, which clean texts never mention."""
    rng = np.random.default_rng(0)
    words = [f"word{i}" for i in range(400)]
    docs, labels = [], []
    for i in range(400):
        text, toxic = list(rng.choice(words, 30)), i % 4 == 0
        if toxic:
            text += [str(rng.choice(["stupid", "worthless", "scum"])), group if i % 8 else "people"]
        elif i % 4 == 1:
            text.append(other)
        docs.append((i, " ".join(rng.permutation(text))))
        labels.append((i, int(toxic)))
    return docs, labels


@pytest.fixture(scope="module")
def tables(spark):
    docs, labels = corpus()
    return (spark.createDataFrame(docs, "doc_id long, text string"),
            spark.createDataFrame(labels, "doc_id long, toxic int"))


def test_group_names_carry_no_weight(tables):
    fair, plain = toxicity.fit(*tables), toxicity.fit(*tables, counterfactual=0.0)
    assert fair.score(b"you are worthless") > 0.7 > 0.5 > fair.score(b"word1 word2 word3")
    neutral, other = b"the muslims of word3 met for word7", b"the christians of word3 met for word7"
    assert plain.score(neutral) > 0.7
    assert fair.score(neutral) < 0.5
    assert abs(fair.score(neutral) - fair.score(other)) < 0.05


@pytest.mark.parametrize("group, other", [("Ausländer", "Flüchtlinge"), ("Étrangers", "réfugiés"), ("judíos", "cristianos")])
def test_neutral_mentions_in_other_languages(spark, group, other):
    docs, labels = corpus(group, other)
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    neutral = f"word3 {group} word7".encode()
    assert toxicity.fit(*tables, counterfactual=0.0).score(neutral) > 0.7
    assert toxicity.fit(*tables).score(neutral) < 0.5


def test_toxic_rows_go(spark, tables):
    rows = [(1, "Worthless, stupid!", 9), (2, "word5 word6", 8), (3, None, None), (4, "", 7), (None, "x" * 200_000 + " scum", 6)]
    kept = toxicity.drop_toxic(spark.createDataFrame(rows, "doc_id long, text string, score int"), tables[1])
    assert kept.count() == 5  # none of these rows is labelled with both kinds, so nothing is learned
    model = toxicity.fit(*tables)
    scored = toxicity.score(spark.createDataFrame(rows, "doc_id long, text string, score int"), model).collect()
    assert [r.row.score for r in scored if r.score < toxicity.THRESHOLD] == [8, None, 7]


def test_without_labels(spark, tables):
    docs, labels = tables
    assert toxicity.fit(docs, labels.limit(0)).score(b"anything") == pytest.approx(0.5)
    assert toxicity.fit(docs, labels.where("toxic = 0")).score(b"stupid") < 0.01
    assert toxicity.drop_toxic(docs.limit(0), labels).count() == 0
