"""Find benchmark passages in training documents.

The benchmark's windows of consecutive normalised words are hashed, sorted and broadcast;
every document is scanned once in the task that reads it, so its text is never shuffled.
Hash hits are verified word by word before they count.  A benchmark that is too large for
one broadcast is handled in blocks of bounded size, each scanned against all documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyhaven.llm.common import map_batches, saved, text_bytes

WINDOW = 13
#: Bytes of benchmark text in one broadcast block; its windows take a small multiple of that.
BLOCK_BYTES = 8 << 20

_LETTERS = b"0123456789abcdefghijklmnopqrstuvwxyz"
#: Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
_WORD_BYTES = bytes(b if b > 127 or b in _LETTERS else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
_STEP = np.uint64(0x9E3779B97F4A7C15)

FOUND = "n_words long, n_hit long, spans array<struct<start:int,length:int>>, items array<string>"


def words_of(data: bytes) -> list[bytes]:
    """Lower-cased runs of letters and digits; every character beyond ASCII counts as a letter."""
    return data.translate(_WORD_BYTES).split()


def _window_hashes(ids: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(ids) - length + 1, np.uint64)
    for i in range(length):
        hashes = hashes * _STEP + ids[i:i + len(hashes)]
    return hashes


class WindowIndex:
    """The windows of a block of benchmark items, by their hashes."""

    def __init__(self, items: list[tuple[str, bytes]], window: int = WINDOW):
        self.vocabulary: dict[bytes, int] = {}
        found: dict[int, dict[tuple, set[str]]] = {}
        for item, data in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(data)]
            length = min(window, len(ids))
            for i in range(len(ids) - length + 1) if ids else ():
                found.setdefault(length, {}).setdefault(tuple(ids[i:i + length]), set()).add(item)
        self.by_length = []
        for length, windows in found.items():
            ids = np.array(list(windows), np.uint64).reshape(-1, length)
            hashes = np.concatenate([_window_hashes(row, length) for row in ids])
            order = np.argsort(hashes, kind="stable")
            items_of = list(windows.values())
            self.by_length.append((length, hashes[order], ids[order], [sorted(items_of[i]) for i in order]))

    def scan(self, data: bytes) -> tuple[int, np.ndarray, set[str]]:
        """The number of words, a mask of the words inside any window, and the items found."""
        words = words_of(data)
        ids = np.fromiter(map(self.vocabulary.get, words, [0] * len(words)), np.uint64, len(words))
        hit, items = np.zeros(len(words), bool), set()
        known = np.concatenate([[0], np.cumsum(ids > 0)])
        for length, hashes, windows, items_of in self.by_length:
            if len(words) < length or not (known[length:] - known[:-length] == length).any():
                continue
            own = _window_hashes(ids, length)
            low, high = np.searchsorted(hashes, own, "left"), np.searchsorted(hashes, own, "right")
            for start in np.flatnonzero(high > low):
                for at in range(low[start], high[start]):
                    if (windows[at] == ids[start:start + length]).all():
                        hit[start:start + length] = True
                        items.update(items_of[at])
        return len(words), hit, items


def _spans(hit: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]])))
    return [{"start": int(a), "length": int(b - a)} for a, b in zip(edges[::2], edges[1::2], strict=True)]


def scan(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(row, found)`` for every row of ``docs``: the whole row, and the benchmark words found in its text.

    ``found`` has ``n_words``, ``n_hit``, ``spans`` (start and length in words) and ``items``
    (the ids, as text, of benchmark items with a window in the document).  An item of fewer
    than ``window`` words is one window; an item without words is in no document.  Null texts
    have no words; a null item id is the id "".
    """
    spark = docs.sparkSession
    texts = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                             text_bytes().alias("data"))
    size = texts.agg(F.sum(F.length("data") + 64)).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    row_type = docs.select(F.struct("*").alias("row")).schema["row"].dataType
    found = T.StructType.fromDDL(FOUND)
    schema = T.StructType([T.StructField("row", row_type), T.StructField("data", T.BinaryType()),
                           T.StructField("found", found)])
    rows = docs.select(F.struct("*").alias("row"), text_bytes().alias("data"), F.lit(None).cast(found).alias("found"))
    for block in range(blocks):
        own = texts.where(F.pmod(F.xxhash64("item", "data"), F.lit(blocks)) == block).toLocalIterator()
        index = spark.sparkContext.broadcast(WindowIndex([(r.item, bytes(r.data)) for r in own], window))

        def step(batch: pa.RecordBatch, index=index) -> dict:
            made = []
            for data, before in zip(batch["data"], batch["found"], strict=True):
                n_words, hit, items = index.value.scan(data.as_buffer().to_pybytes())
                if before.is_valid:
                    for span in before["spans"].as_py():
                        hit[span["start"]:span["start"] + span["length"]] = True
                    items.update(before["items"].as_py())
                made.append({"n_words": n_words, "n_hit": int(hit.sum()), "spans": _spans(hit), "items": sorted(items)})
            return {"row": batch["row"], "data": batch["data"], "found": pa.array(made, found_type)}

        found_type = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()),
                                ("spans", pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))),
                                ("items", pa.list_(pa.string()))])
        rows = map_batches(rows, step, schema)
        if block < blocks - 1:
            rows = saved(rows)  # one index at a time in a worker's memory
    return rows.select("row", "found")


def contaminated(min_share: float = 0.05):
    """Whether the words found make up at least ``min_share`` of a document."""
    return (F.col("found.n_hit") > 0) & (F.col("found.n_hit") >= F.lit(min_share) * F.col("found.n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Keep the rows of ``docs`` of which less than ``min_share`` of the words come from the benchmark."""
    return scan(docs, benchmark).where(~contaminated(min_share)).select("row.*")
