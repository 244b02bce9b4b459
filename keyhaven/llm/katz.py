"""Language-model scores from word bigrams with Katz backoff.

A word's probability after another is its Good-Turing discounted share of what followed that
word in training.  What the discounts free goes to the words that never followed it, in
proportion to their own probabilities: the backoff weight is set so that all probabilities
after any word sum to one.  Words by themselves are discounted the same way, and the mass that
this frees is the probability of an unknown word.

Texts are held in blocks of documents that each fit a task.  A block knows its distinct words and
bigrams, and asks for their totals by key: the keys are partitioned by their range, each partition sums one
range over all blocks, and answers every block in the order of its own keys.  So a key costs its
bytes once for each block and never once for each occurrence, and the most frequent word is no more
work than any other.  Words that only one block holds need no second question, for the sums that
their backoff weights take.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyhaven.llm.common import frees_shuffles, saved
from keyhaven.llm.keys import ask, cut_batch, given_back, key_ranges, one_list, pack, pack_keys, unpack, unpack_keys

#: Bytes of text in a block; a longer text is a block of its own.
BLOCK_BYTES = 16 << 20
#: Bytes of text that are split into words at a time.
SPLIT_BYTES = 1 << 20
#: Counts up to this one are discounted.
DISCOUNTED = 5
_END = np.uint64(xxhash.xxh64_intdigest(b"\n"))  # no word contains white space
_MIX = np.uint64(0x9E3779B97F4A7C15)
_PART = 1 << 18


def _split(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many tokens each text has, the distinct words of all in order, and each token's word."""
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    found = split.flatten().dictionary_encode()
    words = np.array([xxhash.xxh64_intdigest(w) if w else 0 for w in found.dictionary.to_pylist()], np.uint64)
    of = words[found.indices.to_numpy()]
    lengths = pc.list_value_length(split).to_numpy().astype(np.int64)
    doc_ends = np.cumsum(lengths)
    of = np.insert(of, doc_ends, _END)
    real = np.insert(np.repeat(True, doc_ends[-1]), doc_ends, True) & (of != 0)  # an empty text splits into ""
    empty = np.add.reduceat(~real, np.concatenate([[0], (doc_ends + np.arange(1, len(lengths) + 1))[:-1]]))
    words, tokens = np.unique(of[real], return_inverse=True)
    return lengths + 1 - empty, words, tokens.astype(np.uint32)


def _blocks(docs: DataFrame, trains: Column) -> DataFrame:
    """Documents in blocks: their ids, lengths and roles, the distinct words, and each token's word."""
    id_type = docs.schema["doc_id"].dataType
    schema = T.StructType([
        T.StructField("block", T.LongType()), T.StructField("doc_ids", T.ArrayType(id_type)),
        *T.StructType.fromDDL("lengths array<long>, trains array<boolean>, words binary, tokens binary")])

    def run(batches):
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 32
        for batch in given_back(batches):
            for part in cut_batch(batch, "text", BLOCK_BYTES):
                lengths, own, tokens = zip(*(_split(x["text"]) for x in cut_batch(part, "text", SPLIT_BYTES)), strict=True)
                words = np.unique(np.concatenate(own))
                tokens = np.concatenate([np.searchsorted(words, w).astype(np.uint32)[t] for w, t in zip(own, tokens, strict=True)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), one_list(part["doc_id"]), one_list(pa.array(np.concatenate(lengths))),
                     one_list(part["trains"]), pa.array([pack_keys(words)]),
                     pa.array([pack(tokens)])], names=schema.fieldNames())
                block += 1

    return docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                       F.coalesce(trains, F.lit(False)).alias("trains")).mapInArrow(run, schema)


class _Block:
    """The tokens of a block with their words and bigrams."""

    def __init__(self, row: pa.RecordBatch, at: int):
        self.block = row["block"][at].as_py()
        self.lengths = row["lengths"][at].values.to_numpy()
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.trains = np.repeat(row["trains"][at].values.to_numpy(zero_copy_only=False), self.lengths)
        self.words = unpack_keys(row["words"][at].as_py())
        self.word = unpack(row["tokens"][at].as_py(), np.uint32)
        before = np.roll(self.word, 1)
        before[self.starts] = np.searchsorted(self.words, _END)  # a text begins after an end
        # A token's bigram is the places of its two words in one number, which sorts without an index.
        self._bigram = before.astype(np.uint64)
        self._bigram <<= np.uint64(32)
        self._bigram |= self.word
        self._bigrams = _distinct(self._bigram)
        before, word = self._bigrams >> np.uint64(32), self._bigrams & np.uint64(0xFFFFFFFF)
        pairs = self.words[before]
        pairs = (pairs ^ pairs >> np.uint64(31)) * _MIX + self.words[word]
        self._order = np.argsort(pairs)
        self.pairs = pairs[self._order]
        self.pair_before, self.pair_word = (x[self._order].astype(np.uint32) for x in (before, word))

    def training_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """How often each word and each bigram occurs in training texts."""
        of_word = np.bincount(self.word[self.trains], minlength=len(self.words))
        seen = np.sort(self._bigram[self.trains])
        of_pair = np.searchsorted(seen, self._bigrams, "right") - np.searchsorted(seen, self._bigrams)
        return of_word.astype(np.uint32), of_pair[self._order].astype(np.uint32)

    def by_token(self, of_pair: np.ndarray) -> np.ndarray:
        """Each token's value from those of the bigrams."""
        values = np.empty_like(of_pair)
        values[self._order] = of_pair
        found = np.empty(len(self._bigram), of_pair.dtype)
        for low in range(0, len(found), _PART):
            own, of = np.unique(self._bigram[low:low + _PART], return_inverse=True)
            found[low:low + _PART] = values[np.searchsorted(self._bigrams, own)][of]
        return found


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])]


def _each_block(step: Callable[[_Block, dict[str, pa.Scalar]], Iterator[pa.RecordBatch]]) -> Callable:
    """Run ``step`` on the block in every row, with no other block in memory meanwhile."""
    def run(batches):
        for batch in given_back(batches):
            for i in range(batch.num_rows):
                yield from step(_Block(batch, i), {name: batch[name][i] for name in batch.schema.names})

    return run


_ASKED = "slice int, kind int, block long, keys binary, values array<binary>"


def _totals(asked: DataFrame, dtype, first: bool) -> DataFrame:
    """Sum every key's values over all blocks and answer each block in the order of its keys.

    Whole numbers are summed to 64 bits, for a word can be more frequent in the corpus than in any block.

    With ``first``, the second answer is the block's part in the key: 2 if no other block holds it,
    1 for one of the blocks that hold it with a value above zero, else 0.  ``stats`` has, of every
    key range, the number of keys with a total of 1, 2, ... and then those with any and their sum.
    """
    schema = T.StructType.fromDDL("slice int, kind int, block long, answers array<binary>, stats array<long>")

    def total(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        keys = [unpack_keys(r["keys"]) for r in rows]
        sizes = np.cumsum([0, *map(len, keys)])
        known, of = np.unique(np.concatenate(keys), return_inverse=True)
        sums, answers, owner = [], [], None
        for i in range(len(rows[0]["values"])):
            value = np.concatenate([unpack(r["values"][i], dtype) for r in rows])
            sums.append(np.bincount(of, value, len(known)).astype(np.promote_types(dtype, np.int64)))
            answers.append(sums[-1][of])
        stats = []
        if first:
            here = np.flatnonzero(value)
            owner = np.zeros(len(of), np.uint8)
            owner[here[np.unique(of[here], return_index=True)[1]]] = 1
            owner[(np.bincount(of) == 1)[of]] = 2
            counts = sums[0][sums[0] > 0]
            stats = [*np.bincount(np.minimum(counts, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:-1].tolist(),
                     len(counts), int(counts.sum())]
        made = [{"slice": r["slice"], "kind": r["kind"], "block": r["block"],
                 "answers": [pack(a[low:high]) for a in [*answers, *([owner] if first else [])]],
                 "stats": stats if not low else []} for r, low, high in zip(rows, sizes[:-1], sizes[1:], strict=True)]
        return pa.Table.from_pylist(made, arrow)

    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)
    return asked.groupBy("slice", "kind").applyInArrow(total, schema)


def _by_block(totals: DataFrame, name: str) -> DataFrame:
    """Each block's answers, in the order of kinds and key ranges."""
    return totals.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("kind", "slice", "answers"))).alias(name))


def _read(answers: pa.Scalar, kind: int, at: int, dtype) -> np.ndarray:
    found = [unpack(a["answers"][at].as_py(), dtype) for a in answers if a["kind"].as_py() == kind]
    return np.concatenate(found) if found else np.zeros(0, dtype)


def discounts(stats: list[int]) -> np.ndarray:
    """What counts 0, 1, ... keep of themselves; the last entry is for all larger counts.

    ``stats`` has the number of kinds seen once, twice and so on.  A passage that a corpus holds
    four times raises the number of kinds seen four times, so the ratios that Good-Turing takes are those of
    a line through the logarithms of all these numbers, each weighing as much as it has kinds.  Only lines that
    fall by more than one give proper discounts, so small samples get the nearest such line; where
    there is no line to draw, it falls by two, as word counts do in long texts.
    """
    n = np.array(stats[:DISCOUNTED + 1], float)
    r = np.arange(1, DISCOUNTED + 1)
    x, y = np.log(np.arange(1, DISCOUNTED + 2)), np.log(np.maximum(n, 1))
    with np.errstate(all="ignore"):
        x = x - n @ x / n.sum()
        slope = min(np.nan_to_num(n * x @ y / (n * x @ x), nan=-2.0), -1.01)
    spill = (DISCOUNTED + 1) ** (slope + 1)
    kept = (((r + 1) / r) ** (slope + 1) - spill) / (1 - spill)
    return np.concatenate([[0], kept, [1]])


def score(docs: DataFrame, trains: Column, slices: int | None = None) -> DataFrame:
    """Score every document with a model of those for which ``trains`` is true.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by single words, each count raised by 0.1)
    and ``score`` (the model's log10 probability).  Words are lower-cased (A-Z) and told apart
    by 64-bit hashes.  A null text is empty; rows with equal ids are scored each; with no
    training documents every token is unknown.
    """
    blocks = saved(_blocks(docs, trains))
    slices = slices or key_ranges(blocks.agg(F.sum(F.length("tokens") + F.length("words"))).first()[0])

    def counts_of(b: _Block, _):
        for kind, keys, count in zip((1, 2), (b.words, b.pairs), b.training_counts(), strict=True):
            yield pa.RecordBatch.from_pylist(ask(keys, [count], slices, kind, b.block), asked_schema)

    from pyspark.sql.pandas.types import to_arrow_schema

    asked_type = T.StructType.fromDDL(_ASKED)
    asked_schema = to_arrow_schema(asked_type)
    # The keys that are asked for take more disk than all answers.
    counts = saved(frees_shuffles(_totals(blocks.mapInArrow(_each_block(counts_of), asked_type), np.uint32, first=True)))
    stats = {1: [0] * (DISCOUNTED + 3), 2: [0] * (DISCOUNTED + 3)}
    for r in counts.select("kind", F.posexplode("stats")).groupBy("kind", "pos").agg(F.sum("col").alias("n")).collect():
        stats[r.kind][r.pos] = r.n
    model = _Model(stats)
    blocks = blocks.join(_by_block(counts, "answers"), "block")

    def backoff_of(b: _Block, row: dict[str, pa.Scalar]):
        *_, kept, taken, shared = model.own_sums(b, row["answers"])
        yield pa.RecordBatch.from_pylist(
            ask(b.words[shared], [kept[shared], taken[shared]], slices, 3, b.block), asked_schema)

    sums = _totals(blocks.mapInArrow(_each_block(backoff_of), asked_type), np.float64, first=False)
    blocks = blocks.join(_by_block(sums, "sums"), "block", "left").withColumn(
        "answers", F.when(F.col("sums").isNull(), F.col("answers")).otherwise(F.concat("answers", "sums"))).drop("sums")
    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(
        "n_tokens long, n_known long, train_tokens long, base_score double, score double")])

    def result(b: _Block, row: dict[str, pa.Scalar]):
        of_word, of_pair, kept, taken, shared = model.own_sums(b, row["answers"])
        kept[shared], taken[shared] = (_read(row["answers"], 3, k, np.float64) for k in (0, 1))
        seen, weight = model.after(of_word, kept, taken)
        log_pair = np.where(of_pair > 0, np.log10(np.maximum(model.kept(2, of_pair), 1e-300)) - seen[b.pair_before],
                            weight[b.pair_before] + np.log10(model.word(of_word))[b.pair_word])
        by_text = lambda values: np.add.reduceat(values, b.starts)
        yield pa.RecordBatch.from_arrays(
            [row["doc_ids"].values, pa.array(b.lengths), pa.array(by_text((of_word > 0)[b.word].astype(np.int64))),
             pa.array(np.full(len(b.lengths), model.tokens)), pa.array(by_text(model.base(of_word)[b.word])),
             pa.array(by_text(b.by_token(log_pair)))], names=schema.fieldNames())

    return blocks.mapInArrow(_each_block(result), schema)


class _Model:
    """Probabilities from totals: of words by themselves, and of words after words."""

    def __init__(self, stats: dict[int, list[int]]):
        self.tokens, self.vocabulary = stats[1][-1], stats[1][-2]
        self.keeps = {kind: discounts(n) for kind, n in stats.items()}
        seen = sum(n * r * self.keeps[1][r] for r, n in enumerate(stats[1][:DISCOUNTED], 1))
        rest = self.tokens - sum(n * r for r, n in enumerate(stats[1][:DISCOUNTED], 1))
        free = self.tokens - seen - rest
        self.total = self.tokens if free > 0 else self.tokens + 1  # something is always left for unknown words
        self.unknown = (self.total - seen - rest) / self.total

    def kept(self, kind: int, count: np.ndarray) -> np.ndarray:
        """Discounted counts."""
        return count * self.keeps[kind][np.minimum(count, DISCOUNTED + 1)]

    def word(self, count: np.ndarray) -> np.ndarray:
        """Probability of a word by its count; all unknown words share one."""
        return np.where(count > 0, self.kept(1, count) / self.total, self.unknown)

    def own_sums(self, b: _Block, answers: pa.Scalar) -> tuple[np.ndarray, ...]:
        """Totals of a block's words and bigrams, and what the block adds to the sums that ``after`` takes.

        The last array is true for words that other blocks hold too; of all others the sums are whole.
        """
        of_word, of_pair = (_read(answers, kind, 0, np.int64) for kind in (1, 2))
        own = (_read(answers, 2, 1, np.uint8) > 0) & (of_pair > 0)
        kept = np.bincount(b.pair_before[own], self.kept(2, of_pair[own]), len(b.words))
        taken = np.bincount(b.pair_before[own], self.word(of_word)[b.pair_word[own]], len(b.words))
        return of_word, of_pair, kept, taken, (_read(answers, 1, 1, np.uint8) < 2) & (of_word > 0)

    def base(self, count: np.ndarray) -> np.ndarray:
        return np.log10((count + 0.1) / (self.tokens + 0.1 * (self.vocabulary + 1)))

    def after(self, count: np.ndarray, kept: np.ndarray, taken: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 of what divides the discounted counts after each word, and of its backoff weight.

        ``kept`` sums the discounted counts of what followed the word, ``taken`` the
        probabilities of those words by themselves.  If no count was discounted, the divisor
        grows by one, so that other words stay possible.
        """
        total = np.where(count - kept > 1e-6, count, kept + 1)
        weight = np.where(count > 0, (1 - kept / total) / np.maximum(1 - taken, 1e-12), 1.0)
        return np.log10(total), np.log10(weight)
