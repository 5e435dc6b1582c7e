"""Arrow helpers shared by the operators that read whole texts inside Spark tasks.

Texts arrive as Arrow batches. The helpers cut a batch into slices of a bounded
number of bytes, split texts into words and hash the words, all on whole columns
rather than one text at a time.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that a task works on at once; a longer text forms a slice of its own.
SLICE_BYTES = 4 << 20

#: Makes word hashes the same in every process.
_HASH_KEY = "0123456789123456"

#: Gives the memory that a process has freed back to the system, where the C library can.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about :data:`SLICE_BYTES` of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
        # Workers live on between tasks; what a batch took goes back to the system.
        pa.default_memory_pool().release_unused()
        if _trim:
            _trim(0)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts``, runs of anything but ASCII white space, and each text's number of words."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, rows = pc.list_flatten(lists), pc.list_parent_indices(lists)
    full = pc.greater(pc.binary_length(words), 0)
    words, rows = words.filter(full), rows.filter(full)
    return words, np.bincount(rows.to_numpy(zero_copy_only=False), minlength=len(texts))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every process."""
    if not len(strings):
        return np.zeros(0, np.uint64)
    coded = strings.dictionary_encode()
    known = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), hash_key=_HASH_KEY, categorize=False)
    return known[coded.indices.to_numpy(zero_copy_only=False)]


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that sums and high bits of the results are well spread."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
