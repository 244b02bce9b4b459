"""A toxicity classifier that does not depend on who a text speaks about.

A logistic model over words and word beginnings is fitted to labelled documents.  For every
labelled text that names a group of people, a counterfactual is made in which each group
name is swapped for another of its kind; the fit penalises any change of score between the
two.  Group names thereby carry no weight of their own, however often toxic texts contain them,
and a neutral mention is no reason to reject a document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyhaven.llm.common import map_batches, saved, text_bytes
from keyhaven.llm.decontaminate import words_of

_GERMAN = ("muslimisch christlich jüdisch hinduistisch buddhistisch atheistisch",
           "schwarz weiß asiatisch lateinamerikanisch arabisch afrikanisch europäisch",
           "schwul lesbisch heterosexuell bisexuell transsexuell", "behindert blind taub alt jung")
#: Names of groups of people in English, German, French and Spanish, by kind and form; a name is swapped
#: for the next one in its row.  Of names that languages share, the first row counts.
GROUPS = [row.split() for row in (
    "women men girls boys", "woman man girl boy", "muslims christians jews hindus buddhists atheists",
    "muslim christian jewish hindu buddhist atheist", "black white asian latino arab african european",
    "gay lesbian straight bisexual transgender", "immigrants refugees foreigners natives", "disabled blind deaf elderly young",
    "frauen männer mädchen jungen", "frau mann", "muslime christen juden hinduisten buddhisten atheisten", "muslimen christinnen",
    "musliminnen jüdinnen buddhistinnen atheistinnen", "muslimin christin jüdin buddhistin atheistin", "christ jude hinduist",
    "asiaten latinos araber afrikaner europäer", "asiatin latina araberin afrikanerin europäerin", "schwule lesben heterosexuelle bisexuelle",
    "einwanderer flüchtlinge ausländer einheimische", "migranten geflüchtete", "flüchtling ausländerin",
    "femmes hommes filles garçons", "femme homme fille garçon", "musulmans chrétiens juifs hindous bouddhistes athées",
    "musulmanes chrétiennes juives hindoues", "musulman chrétien juif hindou bouddhiste athée", "musulmane chrétienne juive hindoue",
    "noirs blancs asiatiques latinos arabes africains européens", "noires blanches africaines européennes",
    "noir blanc asiatique arabe africain européen", "noire blanche africaine européenne",
    "gays lesbiennes hétérosexuels bisexuels transgenres", "homosexuels hétérosexuelles", "lesbienne hétérosexuel bisexuel transgenre",
    "immigrés réfugiés étrangers autochtones", "immigré réfugié étranger autochtone", "immigrées réfugiées étrangères",
    "handicapés aveugles sourds âgés jeunes", "handicapé aveugle sourd âgé jeune", "handicapées sourdes âgées", "handicapée sourde âgée",
    "mujeres hombres niñas niños", "mujer hombre niña niño", "musulmanes cristianos judíos hindúes budistas ateos",
    "musulmán cristiano judío hindú budista ateo", "musulmanas cristianas judías ateas", "musulmana cristiana judía atea",
    "negros blancos asiáticos latinos árabes africanos europeos", "negras blancas asiáticas latinas africanas europeas",
    "negro blanco asiático árabe africano europeo", "negra blanca asiática africana europea",
    "gais lesbianas heterosexuales bisexuales transgéneros", "homosexuales heterosexuales", "lesbiana heterosexual bisexual transgénero",
    "inmigrantes refugiados extranjeros nativos", "inmigrante refugiado extranjero nativo", "refugiadas extranjeras nativas",
    "discapacitados ciegos sordos ancianos jóvenes", "discapacitado ciego sordo anciano joven",
    "discapacitadas ciegas sordas ancianas", "discapacitada ciega sorda anciana",
)] + [[name + end for name in row.split()] for row in _GERMAN for end in ("", "e", "em", "en", "er", "es")]
SWAPS = {a.encode(): b.encode() for row in reversed(GROUPS) for a, b in zip(row, row[1:] + row[:1], strict=True)}

#: Labelled documents that the model is fitted to, at most.
SAMPLE_ROWS = 10_000
BEGINNINGS = range(4, 9)
THRESHOLD = 0.7


def features(words: set[bytes]) -> set[bytes]:
    """Each word, closed by a space, and its first four to eight bytes."""
    return {w + b" " for w in words}.union(*({w[:n] for w in words if len(w) > n} for n in BEGINNINGS))


def swapped(words: set[bytes]) -> set[bytes]:
    """The words with group names swapped; capitals beyond ASCII, which ``words_of`` leaves, are no other name."""
    return {SWAPS.get(w if w.isascii() else w.decode("utf-8", "replace").lower().encode(), w) for w in words}


class Model:
    """Weights of features and an intercept; scores are between 0 and 1."""

    def __init__(self, weights: dict[bytes, float], intercept: float):
        self.weights, self.intercept = weights, intercept
        self.starts = {f.rstrip(b" ")[:4] for f in weights}

    def score(self, data: bytes) -> float:
        near = {w for w in set(words_of(data)) if w[:4] in self.starts}
        total = self.intercept + sum(self.weights.get(f, 0.0) for f in sorted(features(near)))
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, counterfactual: float = 10.0,
        max_features: int = 1000) -> Model:
    """Fit a model to documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Of more than ``sample_rows`` labelled ids, those with the smallest hashes are taken.  The model weighs the
    ``max_features`` words and word beginnings that tell the labels apart best.  Null
    labels and ids are ignored, null texts are empty.  Without labels of both kinds, every text gets
    the share of toxic labels (a half if there are none).
    """
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    texts = saved(docs.select("doc_id", text_bytes().alias("data")).join(F.broadcast(saved(chosen)), "doc_id")
                  .select("data", F.col("toxic").cast("int").alias("toxic")))

    def list_features(batch: pa.RecordBatch) -> dict:
        found = [sorted(features(set(words_of(x.as_buffer().to_pybytes())))) for x in batch["data"]]
        return {"toxic": batch["toxic"], "features": pa.array(found, pa.list_(pa.binary()))}

    size, toxic = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if toxic in (0, size):
        share = (toxic + 0.5) / (size + 1)
        return Model({}, float(np.log(share / (1 - share))))
    # How far a feature's toxic documents exceed their expected number, in standard deviations.
    share = toxic / size
    excess = (F.col("bad") - F.col("n") * share) / F.sqrt(F.col("n") * (share * (1 - share)) + 1)
    picked = (map_batches(texts, list_features, "toxic int, features array<binary>")
              .select("toxic", F.explode("features").alias("feature"))
              .groupBy("feature").agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("n"))
              .withColumn("excess", F.abs(excess)).where("excess > 3").orderBy(F.desc("excess"), "feature")
              .limit(max_features).collect())
    names = sorted(bytes(r.feature) for r in picked)
    place = {name: i for i, name in enumerate(names)}

    def vectors(batch: pa.RecordBatch) -> dict:
        plain, other = [], []
        for data in batch["data"]:
            words = set(words_of(data.as_buffer().to_pybytes()))
            own = sorted(place[f] for f in features(words) if f in place)
            changed = swapped(words)
            plain.append(own)
            other.append(own if changed == words else sorted(place[f] for f in features(changed) if f in place))
        return {"toxic": batch["toxic"], "own": pa.array(plain, pa.list_(pa.int32())),
                "other": pa.array(other, pa.list_(pa.int32()))}

    rows = (map_batches(texts, vectors, "toxic int, own array<int>, other array<int>")
            .groupBy("toxic", "own", "other").count().orderBy("toxic", "own", "other").collect())
    own, other = (np.zeros((len(rows), len(names)), np.float32) for _ in range(2))
    for i, row in enumerate(rows):
        own[i, row.own] = other[i, row.other] = 1
    toxic, times = (np.array([r[name] for r in rows], np.float32) for name in ("toxic", "count"))
    weights, intercept = _fit(own, toxic, times, own - other, counterfactual)
    return Model(dict(zip(names, weights.tolist(), strict=True)), intercept)


def _fit(x: np.ndarray, y: np.ndarray, times: np.ndarray, change: np.ndarray, counterfactual: float, ridge: float = 1e-3,
         turns: int = 600) -> tuple[np.ndarray, float]:
    """Logistic regression in which both labels weigh the same and changes of score are penalised."""
    changed = change.any(axis=1)
    change = change[changed] * np.sqrt(times[changed] / max(times[changed].sum(), 1))[:, None]
    each = times * np.where(y > 0, 0.5 / (times @ y), 0.5 / (times @ (1 - y)))
    weights, intercept = np.zeros(x.shape[1], np.float32), 0.0
    mean, spread = np.zeros(x.shape[1] + 1), np.zeros(x.shape[1] + 1)
    for turn in range(1, turns + 1):
        miss = each * (1 / (1 + np.exp(-np.clip(x @ weights + intercept, -50, 50))) - y)
        slope = x.T @ miss + ridge * weights
        if len(change):
            slope += counterfactual * (change.T @ (change @ weights))
        slope = np.append(slope, miss.sum())
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        step = 0.05 * (mean / (1 - 0.9 ** turn)) / (np.sqrt(spread / (1 - 0.99 ** turn)) + 1e-8)
        weights, intercept = weights - step[:-1].astype(np.float32), intercept - step[-1]
    return weights, float(intercept)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``(row, score)`` for every row of ``docs``: the whole row and how likely its text is toxic.

    Whole texts are read; null texts are empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.struct("*").alias("row"), text_bytes().alias("data"))

    def step(batch: pa.RecordBatch) -> dict:
        return {"row": batch["row"],
                "score": pa.array([shared.value.score(x.as_buffer().to_pybytes()) for x in batch["data"]], pa.float64())}

    schema = T.StructType([rows.schema["row"], T.StructField("score", T.DoubleType())])
    return map_batches(rows, step, schema)


def held_out(doc_id: Column) -> Column:
    """A third of the ids, by their checksums, on which the model is tested and never fitted."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(3)) == 1


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Keep the rows of ``docs`` that a model fitted to ``labels`` scores below ``threshold``."""
    return score(docs, fit(docs, labels)).where(F.col("score") < threshold).select("row.*")
