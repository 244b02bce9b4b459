"""Keys that blocks of documents exchange, compressed and cut by key range."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CODEC = "zstd"
#: Bytes of compressed blocks for each key range: what a task unpacks at a time does not grow with the corpus.
RANGE_BYTES = 4 << 20


def key_ranges(block_bytes: int | None) -> int:
    """How many ranges the keys of blocks of this size together are cut into."""
    return max(1, -(-(block_bytes or 0) // RANGE_BYTES))


def given_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches, with unused memory given back to the system after each: a worker outlives its tasks."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def cut_batch(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``size`` bytes of text each; a longer text is alone or last."""
    ends = np.cumsum(pc.binary_length(batch[column]).to_numpy())
    cuts = np.searchsorted(ends, np.arange(size, ends[-1], size)) + 1 if len(ends) else []
    for low, high in pairwise(sorted({0, *cuts, batch.num_rows})):
        yield batch.slice(low, high - low)


def one_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def pack(values: np.ndarray) -> bytes:
    """Compress an array, the bytes of equal weight together."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return len(values).to_bytes(8, "little") + bytes(pa.compress(planes.tobytes(), _CODEC, asbytes=True))


def unpack(data: bytes, dtype) -> np.ndarray:
    count, size = int.from_bytes(data[:8], "little"), np.dtype(dtype).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], count * size, _CODEC, asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, -1).T).reshape(-1).view(dtype)


def pack_keys(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def ask(keys: np.ndarray, values: list[np.ndarray], slices: int, kind: int, block: int) -> list[dict]:
    """Rows that carry a block's sorted keys and their values to the partitions of the key ranges."""
    bounds = [np.uint64(i * (1 << 64) // slices) for i in range(1, slices)]
    cuts = [0, *np.searchsorted(keys, bounds).tolist(), len(keys)]
    return [{"slice": i, "kind": kind, "block": block, "keys": pack_keys(keys[a:b]),
             "values": [pack(v[a:b]) for v in values]} for i, (a, b) in enumerate(pairwise(cuts)) if b > a]
