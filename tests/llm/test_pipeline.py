"""The whole pipeline on a few made-up documents."""

import numpy as np

import corpus_pipeline


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    rng = np.random.default_rng(1)
    words = [f"w{i}" for i in range(4000)]
    prose = lambda n=200: " ".join(rng.choice(words, n))
    texts = {i: prose() for i in range(60)}
    texts |= {i: prose() + " you worthless scum" for i in range(60, 90)}
    texts[100], texts[101] = texts[0], texts[1] + " tail"
    passage, item = prose(150), prose(40)
    texts[110], texts[111] = prose() + " " + passage + " é", prose() + " " + passage
    short = " ".join(rng.choice(words, 55))
    texts[112], texts[113] = prose() + " " + short, prose() + " " + short + " " + prose(9)
    texts[120] = item + " " + prose(100)
    texts[130] = None
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, int(60 <= i < 90)) for i in range(90)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        if name != "packing":
            assert out.columns == docs.columns
        out.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        kept[name] = {r.doc_id: r for r in docs.collect()}
    clean = set(range(60))
    assert set(kept["toxicity"]) == clean | {100, 101, 110, 111, 112, 113, 120, 130}
    assert set(kept["near_duplicates"]) - {101} == clean | {110, 111, 112, 113, 120, 130}
    cut = kept["repeated_strings"]
    assert all(passage not in cut[i].text and cut[i].n_chars == len(cut[i].text) > 400 for i in (110, 111))
    assert len(short) < 400 and all(short not in cut[i].text and len(cut[i].text) > 400 for i in (112, 113))
    assert cut[2].text == texts[2]
    assert set(cut) - set(kept["benchmark"]) == {120}
    assert set(kept["packing"]) == set(kept["benchmark"])


def test_runs_over_tables(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.count() > 100 and "sequence_id" in packed.columns
