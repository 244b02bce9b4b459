"""Count the tokens of every prefix of a text, by dynamic programming.

A text's tokens end in exactly one token that the tokeniser would leave beside the last token of what
comes before it.  So the last token of each prefix, and with it the count, follows from shorter prefixes,
and no prefix is encoded by itself.  Stored counts answer how many tokens a cut text has, and where to cut
it for a budget, without the tokeniser.

The tokeniser works on pieces of text (a word with the space before it, a run of digits, ...).  The counts of a
distinct piece are made once and added to those of the text before it.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyhaven.llm.keys import cut_batch, given_back

#: Bytes of text that a task counts at a time; a longer text is taken alone.
PART_BYTES = 2 << 20
#: Kinds of characters: pieces are runs of one kind.
_SPACE, _LETTER, _NUMBER, _OTHER = 1, 2, 3, 4
#: What may follow an apostrophe as a piece with it, by its first letter.
_ENDINGS = {"s": "", "t": "", "m": "", "d": "", "r": "e", "v": "e", "l": "l"}


class PrefixCounter:
    """Token counts of all prefixes of texts, as a byte-level BPE tokeniser file gives them.

    ``memory`` bounds the number of pieces whose counts are remembered.
    """

    def __init__(self, path: str, memory: int = 500_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from ahocorasick import Automaton
        from tokenizers import Tokenizer, pre_tokenizers

        with open(path, encoding="utf-8") as file:
            text = file.read()
        settings = json.loads(text)
        splitter, added = settings["pre_tokenizer"] or {}, settings["added_tokens"]
        if (settings["model"]["type"] != "BPE" or settings["normalizer"] or splitter.get("type") != "ByteLevel"
                or splitter["add_prefix_space"] or not splitter["use_regex"]
                or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added)):
            raise ValueError(f"{path} is no plain byte-level BPE tokeniser")
        tokenizer = Tokenizer.from_str(text)
        self.model, self.splitter, self.memory = tokenizer.model, tokenizer.pre_tokenizer, memory
        self.symbols = _symbols_of_bytes(pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False))
        self.tokens = Automaton()
        for token in settings["model"]["vocab"]:
            self.tokens.add_word(token, token)
        self.tokens.make_automaton()
        self.stays = lru_cache(1 << 18)(self._stays)
        self.special = [t["content"] for t in sorted(added, key=lambda t: -len(t["content"]))]
        self.kinds = np.zeros(0x110000, np.uint8)
        self.known: dict[str, bytes] = {}

    def count(self, texts: pa.StringArray) -> list[np.ndarray]:
        """For each text, the number of tokens of its first character, first two characters, and so on."""
        made = self._plain(texts)
        for special in self.special:
            for i in np.flatnonzero(pc.match_substring(texts, special).to_numpy(zero_copy_only=False)):
                made[i] = self._with_special(texts[i].as_py())
        return made

    def _with_special(self, text: str) -> np.ndarray:
        """Special strings are one token each, but ordinary text as long as their last character is missing."""
        parts = re.split(f"({'|'.join(map(re.escape, self.special))})", text)
        counts = self._plain(pa.array([a + b[:-1] for a, b in zip(parts[::2], [*parts[1::2], ""], strict=True)]))
        made, total = [], 0
        for part, special, own in zip(parts[::2], [*parts[1::2], ""], counts, strict=True):
            made.append(total + own)
            if special:
                total += (int(own[len(part) - 1]) if part else 0) + 1
                made.append([total])
        return np.concatenate(made).astype(np.int32)

    def _plain(self, texts: pa.StringArray) -> list[np.ndarray]:
        data = b"".join(t.as_buffer() for t in texts)
        chars = np.frombuffer(data.decode().encode("utf-32-le"), "<u4")
        offsets = np.cumsum(np.concatenate([[0], 1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF).astype(np.int64)]))
        ends = np.searchsorted(offsets, np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)))
        if not len(chars):
            return [np.zeros(0, np.int32) for _ in texts]
        opens = np.zeros(len(chars) + 1, bool)
        opens[0] = opens[ends] = True
        starts, runs = self._pieces(chars, opens)

        def look_up(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            edges = np.stack([offsets[low], offsets[high]], 1).ravel()
            pieces = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(data))
            return self._look_up(pieces.take(pa.array(np.arange(0, len(edges), 2))))

        sizes = np.diff(starts, append=len(chars))
        counts, first, last = look_up(starts, starts + sizes)
        total = np.concatenate([[0], np.cumsum(counts[last])])
        piece = np.searchsorted(starts, np.concatenate([[0], ends[:-1]]))  # the piece that each text begins with
        before = total[:-1] - np.repeat(total[piece], np.diff(piece, append=len(starts)))
        made = counts[np.arange(len(chars)) + np.repeat(first - starts, sizes)] + np.repeat(before, sizes)
        if len(runs):  # white space is one piece as long as nothing follows it
            whole, _, end = look_up(runs[:, 0], runs[:, 1])
            made[runs[:, 1] - 1] = before[np.searchsorted(starts, runs[:, 0])] + whole[end]
        return np.split(made.astype(np.int32), ends[:-1])

    def _pieces(self, chars: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where pieces start; and the runs of several white characters that something follows.

        Of such a run the last character is kept apart, and a plain space joins what follows.
        """
        kinds = self._kinds(chars)
        start = opens.copy()
        start[1:-1] |= kinds[1:] != kinds[:-1]
        run = np.flatnonzero(start)
        white = np.flatnonzero((kinds[run[:-1]] == _SPACE) & ~opens[run[1:]])
        runs = np.stack([run[white], run[white + 1]], 1)
        start[runs[:, 1] - 1] = True
        start[runs[:, 1]] = chars[runs[:, 1] - 1] != ord(" ")
        quote = np.flatnonzero((chars[:-1] == ord("'")) & start[:-2] & ~opens[1:-1])
        for letter, rest in _ENDINGS.items():
            at = quote[chars[quote + 1] == ord(letter)]
            if rest:
                at = at[at + 2 < len(chars)]
                at = at[(chars[at + 2] == ord(rest)) & ~opens[at + 2]]
            start[at + 1] = False
            start[at + 2 + len(rest)] = True
        return np.flatnonzero(start[:-1]), runs[runs[:, 1] - runs[:, 0] > 1]

    def _kinds(self, chars: np.ndarray) -> np.ndarray:
        """The kinds of characters, as the tokeniser's own tables have them."""
        kinds = self.kinds[chars]
        if not kinds.all():
            for char in np.unique(chars[kinds == 0]).tolist():
                joins = (k for k, beside in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!"))
                         if len(self.splitter.pre_tokenize_str(beside + chr(char))) == 1)
                self.kinds[char] = next(joins, _SPACE)
            kinds = self.kinds[chars]
        return kinds

    def _look_up(self, pieces: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The counts of distinct pieces in a row, and where those of each piece begin and end."""
        if len(self.known) > self.memory:
            self.known.clear()
        pieces = pieces.dictionary_encode()
        found = []
        for piece in pieces.dictionary.to_pylist():
            counts = self.known.get(piece)
            if counts is None:
                counts = self._piece(piece)
                if len(piece) < 64:
                    self.known[piece] = counts
            found.append(counts)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ends, of = np.cumsum(sizes), pieces.indices.to_numpy()
        return np.frombuffer(b"".join(found), np.int32), (ends - sizes)[of], ends[of] - 1

    def _piece(self, piece: str) -> bytes:
        """Token counts of the prefixes of one piece, from those of shorter prefixes."""
        symbols = piece.encode().decode("latin-1").translate(self.symbols)
        stays, last, counts, done = self.stays, [""], [0], 0
        for end, token in self.tokens.iter(symbols):  # all tokens that end at a place, place by place
            if end == done:
                start = end + 1 - len(token)
                if stays(last[start], token):
                    last.append(token)
                    counts.append(counts[start] + 1)
                    done += 1
        if len(piece) == 3 and piece[0] == "'" and piece[1] in _ENDINGS:
            counts[2] = 2  # an apostrophe and half an ending are two pieces
        if len(symbols) > len(piece):
            ends = np.cumsum([0, *(len(c.encode()) for c in piece)])
            counts = np.array(counts, np.int32)[ends].tolist()
        return array("i", counts[1:]).tobytes()

    def _stays(self, before: str, token: str) -> bool:
        """Whether the tokeniser leaves ``token`` as it is after ``before``."""
        made = self.model.tokenize(before + token)
        return len(made) == (2 if before else 1) and made[-1].value == token


def _symbols_of_bytes(splitter) -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary."""
    made = {}
    for char in map(chr, (*range(0x100), *range(0x100, 0xD800, 64), *range(0xE000, 0x110000, 64))):
        made.update(zip(char.encode(), splitter.pre_tokenize_str(char)[0][0], strict=True))
    return made


@cache
def _counter(path: str) -> PrefixCounter:
    """A Python worker keeps its counter, and the pieces it knows, from task to task."""
    return PrefixCounter(path)


def prefix_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``(row, n_bytes, counts)``: the other columns of ``docs``, the text's size in UTF-8, and its token counts.

    Element ``n`` of ``counts`` (from 1) is the exact number of tokens of the text's first ``n``
    characters, encoded without added tokens; special strings inside texts are one token.  Counts
    can fall where a longer prefix needs fewer tokens.  Null and empty texts have no counts; every row stays,
    repeated ones too.  ``tokenizer_path`` names a byte-level BPE file that all executors can read.
    """
    others = [F.col(c) for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*others).alias("row"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    schema = T.StructType([rows.schema["row"], *T.StructType.fromDDL("n_bytes long, counts array<int>")])

    def run(batches):
        counter = _counter(tokenizer_path)
        for batch in given_back(batches):
            for part in cut_batch(batch, "text", PART_BYTES):
                counts = counter.count(part["text"])
                ends = np.cumsum([0, *map(len, counts)])
                yield pa.RecordBatch.from_arrays(
                    [part["row"], pc.binary_length(part["text"]).cast(pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(counts)))],
                    names=schema.fieldNames())

    return rows.mapInArrow(run, schema)


def tokens_of(counts: str = "counts", n_chars: Column | None = None) -> Column:
    """Tokens of a text's first ``n_chars`` characters, or of all of it."""
    size = F.size(counts)
    at = size if n_chars is None else F.greatest(F.least(n_chars, size), F.lit(0))
    return F.when(at > 0, F.get(counts, at - 1)).otherwise(0).cast("long")


def longest_prefix(max_tokens: int, counts: str = "counts") -> Column:
    """How many characters the longest prefix of at most ``max_tokens`` tokens has."""
    fits = F.transform(counts, lambda n, i: F.when(n <= max_tokens, i + 1).otherwise(0))
    return F.coalesce(F.array_max(fits), F.lit(0))
