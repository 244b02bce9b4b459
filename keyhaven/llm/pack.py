"""Pack tokenised documents into as few fixed-length sequences as possible.

The plan is made over lengths, not documents: a histogram has at most one row per length,
whatever the size of the corpus.  Best fit over its counts gives ranges of equal sequences,
each with a slot of some length at some offset.  Every piece of a document then finds its
slot by its rank among the pieces of the same length.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from functools import cache
from itertools import pairwise
from string import punctuation
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyhaven.llm.common import map_batches, saved
from keyhaven.llm.keys import cut_batch, given_back

MAX_TOKENS = 4096
END_ID = 1
#: Bytes of text that a task tokenises at a time; a longer text is taken alone.
PART_BYTES = 4 << 20


class WordTokenizer:
    """Token ids of texts for vocabularies that drop white space and case, and that keep letters,
    punctuation and white-separated words apart and mark the ends of words with ``</w>``.

    The distinct words of a batch are looked up, and the ids of the texts are gathered from theirs.
    A word of letters is known without its case and the punctuation after it.  New words are
    tokenised together.  Words are remembered in two generations of about ``memory`` words:
    when the younger is full it becomes the older, and words still in use move over.
    """

    #: Stands between words with other characters that are tokenised together.
    MARK = "\x01"

    def __init__(self, path: str, memory: int = 300_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer, self.memory = Tokenizer.from_file(path), memory
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}
        (self.mark_id,) = self._ids(self.MARK)

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row as unsigned 32-bit integers, and where each text ends."""
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        known = self._look_up(words.dictionary.to_pylist())
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        ids, of = np.frombuffer(b"".join(known), "<u4"), words.indices.to_numpy()
        starts, length = (np.cumsum(sizes) - sizes)[of], sizes[of]
        ends = np.concatenate([[0], np.cumsum(length)])
        gather = np.arange(ends[-1]) + np.repeat(starts - ends[:-1], length)
        return ids[gather], ends[np.cumsum(pc.list_value_length(split).to_numpy())]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _look_up(self, words: list[str]) -> list[bytes]:
        parts = [_letters_and_tail(w) for w in words]
        needed = {p for both in parts for p in both}
        new = needed.difference(self.young)
        if len(self.young) + len(new) > self.memory:
            self.old, self.young, new = self.young, {}, needed
        self.young.update((w, self.old[w]) for w in new if w in self.old)
        new = [w for w in new if w not in self.old]
        letters = [w for w in new if _is_letters(w)]
        others = list(set(new).difference(letters))
        for at in range(0, len(letters), 4096):
            self._learn(letters[at:at + 4096], " ")
        self._learn([w for w in others if self.MARK not in w], f" {self.MARK} ")
        self.young.update((w, self._ids(w).tobytes()) for w in others if self.MARK in w)
        known = self.young
        return [known[word] + known[tail] if tail else known[word] for word, tail in parts]

    def _learn(self, words: list[str], between: str) -> None:
        """Tokenise words together: a word of letters has one end, others end before the mark."""
        ids = self._ids(between.join(words))
        marked = between != " "
        ends = np.flatnonzero(ids == self.mark_id) if marked else np.flatnonzero(self.ends_word[ids]) + 1
        start = 0
        for word, end in zip(words, [*ends.tolist(), len(ids)], strict=False):
            self.young[word] = ids[start:end].tobytes()
            start = end + marked


def _is_letters(word: str) -> bool:
    """Whether a word stays one run of letters; some turn into a letter and an accent when normalised."""
    return word.isalpha() if word.isascii() else normalize("NFC", word).lower().isalpha()


def _letters_and_tail(word: str) -> tuple[str, str]:
    """A word of letters and the ASCII punctuation after it, or else the whole word and nothing."""
    letters = word.rstrip(punctuation)
    if not _is_letters(letters):
        return word, ""
    return letters.lower() if letters.isascii() else letters, word[len(letters):]


@cache
def _word_tokenizer(path: str) -> WordTokenizer:
    """A Python worker keeps its tokenizer, and the words it knows, from task to task."""
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, max_tokens: int = MAX_TOKENS, end_id: int = END_ID) -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: each document's tokens and ``end_id``, cut to ``max_tokens``.

    ``ids`` holds little-endian unsigned 32-bit integers.  Only longer documents are cut;
    ``start`` is the number of the document's tokens before the piece.  A null text is empty
    and yields the end token alone.
    """
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), *T.StructType.fromDDL(
        "piece int, start long, length long, ids binary")])

    def run(batches):
        tokens = _word_tokenizer(tokenizer_path)
        for batch in given_back(batches):
            for part in cut_batch(batch, "text", PART_BYTES):
                yield _pieces(tokens, part, max_tokens, end_id, schema.fieldNames())

    return docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).mapInArrow(run, schema)


def _pieces(tokens: WordTokenizer, docs: pa.RecordBatch, max_tokens: int, end_id: int, names: list[str]) -> pa.RecordBatch:
    ids, ends = tokens.encode(docs["text"])
    of, piece, start, made = [], [], [], []
    for i, (low, high) in enumerate(pairwise([0, *ends.tolist()])):
        data = ids[low:high].tobytes() + np.array([end_id], "<u4").tobytes()
        for k, begin in enumerate(range(0, len(data), 4 * max_tokens)):
            of.append(i), piece.append(k), start.append(begin // 4)
            made.append(data[begin:begin + 4 * max_tokens])
    return pa.RecordBatch.from_arrays(
        [docs["doc_id"].take(pa.array(of, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
         pa.array([len(x) // 4 for x in made], pa.int64()), pa.array(made, pa.binary())], names=names)


def plan(counts: dict[int, int], max_tokens: int = MAX_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Best fit, longest first, over a histogram of lengths.

    Returns rows ``(length, first_rank, slots, first_sequence, offset)``: the pieces of that
    length with ranks ``first_rank`` and up take that offset in as many consecutive sequences.
    """
    room: dict[int, list[tuple[int, int]]] = {0: []}  # free tokens: ranges of sequences (first, how many)
    levels: list[int] = []  # free tokens with open sequences, ascending
    slots, sequences = [], 0

    def keep(free: int, first: int, n: int) -> None:
        if free:
            if not room.get(free):
                insort(levels, free)
            room.setdefault(free, []).append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(levels, length)
            if at < len(levels):
                free = levels[at]
                first, n = room[free].pop()
                if not room[free]:
                    levels.pop(at)
                used = min(n, left)
                if used < n:
                    keep(free, first + used, n - used)
            else:
                free, first = max_tokens, sequences
                used = -(-left // (max_tokens // length))
                sequences += used
            slots.append((length, rank, used, first, max_tokens - free))
            keep(free - length, first, used)
            rank, left = rank + used, left - used
    return slots


def place(pieces: DataFrame, max_tokens: int = MAX_TOKENS, chunk_rows: int = 256) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (long) to pieces that have ``doc_id``, ``piece`` and ``length``.

    Sequences are filled without gaps from offset 0.  Pieces of one length are ranked in
    chunks of about ``chunk_rows``, so a very common length is no single task's work.
    ``pieces`` is read more than once: pass rows that are stored, not computed anew.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most max_tokens rows
    slots = np.array(sorted(plan(counts, max_tokens)), np.int64).reshape(-1, 5)
    slots = spark.sparkContext.broadcast(slots)
    chunks = spark.createDataFrame([(n, -(-c // chunk_rows)) for n, c in counts.items()], "length long, chunks long")

    rows = pieces.select("length", F.struct("*").alias("row"), F.xxhash64("doc_id", "piece").alias("key"))
    dealt = (rows.join(F.broadcast(chunks), "length")
             .withColumn("chunk", F.pmod("key", F.col("chunks"))).drop("chunks"))
    earlier = Window.partitionBy("length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = saved(dealt.groupBy("length", "chunk").count()
                    .select("length", "chunk", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")))
    order = Window.partitionBy("length", "chunk").orderBy("key", "row")
    ranked = (dealt.withColumn("nth", F.row_number().over(order)).join(offsets, ["length", "chunk"])
              .select("length", (F.col("before") + F.col("nth") - 1).alias("rank"), "row"))

    def step(batch: pa.RecordBatch) -> dict:
        length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
        known = slots.value
        at = np.searchsorted(known[:, 0] * (1 << 40) + known[:, 1], length * (1 << 40) + rank, "right") - 1
        return {"row": batch["row"], "sequence_id": pa.array(known[at, 3] + rank - known[at, 1]),
                "offset": pa.array(known[at, 4])}

    schema = T.StructType([T.StructField("row", ranked.schema["row"].dataType),
                           *T.StructType.fromDDL("sequence_id long, offset long")])
    return map_batches(ranked, step, schema).select("row.*", "sequence_id", "offset")


def pack(docs: DataFrame, tokenizer_path: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """The place of every document's tokens: its pieces, with a checksum of their ids, in sequences."""
    pieces = token_pieces(docs, tokenizer_path, max_tokens)
    return place(saved(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))), max_tokens)
