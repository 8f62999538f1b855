"""Run a function over whole texts in Arrow batches, one slice of bounded size at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType
from xxhash import xxh3_64_intdigest

# Text bytes worked on at once; a longer single text is worked on alone.
SLICE_BYTES = 1 << 20
# Distinct words a task remembers before it starts afresh.
REMEMBERED_WORDS = 100_000


def release_memory() -> None:
    """Return freed memory to the system; its own pool returns Python's and numpy's share."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts add up to about ``SLICE_BYTES``."""
    if not batch.num_rows:
        return
    # The worker may have run another task before, whose tables and models are free by now.
    release_memory()
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    run = (np.cumsum(sizes.astype(np.int64)) - 1) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(run, prepend=-2))
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)
        release_memory()  # idle workers must not hold on to memory


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The texts as UTF-8 bytes, empty for NULL."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def with_results(docs: DataFrame, column: str, fields: list[StructField],
                 make: Callable[[], Callable[[list[bytes]], list[pa.Array]]]) -> DataFrame:
    """``docs`` with new columns computed from whole texts; they replace columns of the same name.

    ``make`` is called once per task and returns the function that turns a list of
    texts into one Arrow array per field.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in docs.columns if c.lower() not in new or c == column]
    source = docs.select(*[docs[c] for c in kept])
    shown = [c for c in kept if c.lower() not in new]

    def run(batches):
        work = make()
        for batch in batches:
            for part in slices(batch, column):
                results = work(texts_of(part, column))
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in shown], *results],
                                                 names=[*shown, *[f.name for f in fields]])

    return source.mapInArrow(run, StructType([*[source.schema[c] for c in shown], *fields]))


class WordHashes(dict):
    """64-bit hash of each word, computed once per distinct word.

    ``normalise`` maps a word to the form that is hashed; words it maps to nothing hash to 0.
    """

    def __init__(self, normalise: Callable[[bytes], bytes] | None = None):
        super().__init__()
        self.normalise = normalise

    def __missing__(self, word: bytes) -> int:
        form = self.normalise(word) if self.normalise else word
        value = xxh3_64_intdigest(form) or 1 if form else 0
        self[word] = value
        return value

    def of(self, words: list[list[bytes]]) -> np.ndarray:
        """Hashes of all words, document after document."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, chain.from_iterable(words)), np.uint64, sum(map(len, words)))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class RunningHash:
    """Hashes of word windows of any width, from one running sum over the words."""

    def __init__(self, hashes: np.ndarray, base: int = 0x9E3779B97F4A7C17):
        inverse = pow(base, -1, 1 << 64)
        n = len(hashes)
        power = np.full(n + 1, base, np.uint64)
        self.back = np.full(n + 1, inverse, np.uint64)
        power[0] = self.back[0] = 1
        np.cumprod(power, out=power)
        np.cumprod(self.back, out=self.back)
        self.total = np.zeros(n + 1, np.uint64)
        np.cumsum(hashes * power[:n], out=self.total[1:])

    def windows(self, starts: np.ndarray, width) -> np.ndarray:
        return mixed((self.total[starts + width] - self.total[starts]) * self.back[starts])


def offsets_of(lengths) -> np.ndarray:
    """Start of each run, and the end of the last."""
    return np.concatenate([[0], np.cumsum(np.asarray(lengths, np.int64))]).astype(np.int64)


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...`` (``counts[i]`` numbers) for every i, end to end."""
    counts = np.asarray(counts, np.int64)
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(np.asarray(starts, np.int64) - (ends - counts), counts)
