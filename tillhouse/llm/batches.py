"""Helpers for running Python text processing on executors in size-bounded Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillhouse.llm.corpus import valid_utf8_text

# Intermediate arrays are tens of times larger than the input. A longer text gets its own slice.
SLICE_BYTES = 3 * 2**20
# Size limit for a worker's cached words. Their token IDs take about twice as much memory on top.
MEMO_BYTES = 24 * 2**20

ID_LISTS = pa.list_(pa.int32())


class WorkerSingleton[T]:
    """An object, such as a compiled model, built once per Python worker and reused across tasks."""

    def __init__(self, spark: SparkSession, build: Callable[[], T]) -> None:
        self._cell = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get(self) -> T:
        """Return this worker's instance, building it on first use."""
        state = self._cell.value
        if "built" not in state:
            state["built"] = cloudpickle.loads(state["build"])()
        return state["built"]


def read_tokenizer_file(path: str) -> bytes:
    """Read a vocabulary file. Relative paths are resolved against `$TOKENIZER_DIR`, if set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly into slices of up to about `size` bytes or list items in the last column."""
    for batch in batches:
        values = batch.columns[-1]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        end_offsets = np.cumsum(
            length_fn(values).fill_null(0).to_numpy() + 1, dtype=np.int64
        )
        if len(end_offsets):
            split_points = np.linspace(0, end_offsets[-1], end_offsets[-1] // size + 2)
            for start, stop in pairwise(
                np.unique(np.searchsorted(end_offsets, split_points, side="right"))
            ):
                yield batch.slice(start, stop - start)
        # Workers are reused across tasks and would otherwise retain their peak memory indefinitely.
        pa.default_memory_pool().release_unused()


def map_last_column(
    df: DataFrame, func: Callable[[pa.Array], Sequence[Any]], output_ddl: str
) -> DataFrame:
    """Replace the last column with the `output_ddl` columns that `func` computes from its slices.

    The last column must not contain nulls.
    """
    schema = StructType(
        [*df.schema.fields[:-1], *StructType.fromDDL(output_ddl).fields]
    )
    column_names = schema.names

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            *passthrough_columns, values = batch.columns
            yield pa.record_batch([*passthrough_columns, *func(values)], column_names)

    return df.mapInArrow(map_batches, schema)


def map_texts(
    docs_df: DataFrame, func: Callable[[pa.Array], Sequence[Any]], output_ddl: str
) -> DataFrame:
    """Apply `func` to Arrow arrays of text, returning `doc_id` and the `output_ddl` columns."""
    return map_last_column(
        docs_df.select("doc_id", valid_utf8_text().alias("text")), func, output_ddl
    )


def vectorize_row_function(
    func: Callable[[Any], tuple], output_ddl: str
) -> Callable[[pa.Array], list[pa.Array]]:
    """Wrap a function that maps one value to an `output_ddl` row so it operates on Arrow arrays."""
    arrow_types = [
        to_arrow_type(field.dataType) for field in StructType.fromDDL(output_ddl)
    ]

    def vectorized(values: pa.Array) -> list[pa.Array]:
        columns = zip(*map(func, values.to_pylist()))
        return [
            pa.array(column, arrow_type)
            for column, arrow_type in zip(columns, arrow_types)
        ]

    return vectorized


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.binary())
    _, offsets_buffer, data = texts.buffers()
    bounds = np.frombuffer(offsets_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_bytes_and_offsets(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array of the slices of `data` between consecutive `bounds`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


class WordTokenCache:
    """Tokenizes texts word by word, calling `encode` only on cache misses.

    The cache holds up to `MEMO_BYTES` of words. When full, it evicts those with the fewest recent
    hits (LFU with aging), so it adapts as the corpus changes language or source.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.ListArray]) -> None:
        self._encode = encode
        self._words = pa.chunked_array([], pa.binary())
        self._ids = pa.chunked_array([], ID_LISTS)
        self._uses = np.zeros(0, np.int32)

    def _remember(self, words: pa.Array, ids: pa.ListArray) -> None:
        if words.nbytes > MEMO_BYTES // 2:
            return
        while len(self._uses) and self._words.nbytes + words.nbytes > MEMO_BYTES:
            has_hits = self._uses > 0
            self._words = self._words.filter(has_hits)
            self._ids = self._ids.filter(has_hits)
            self._uses = self._uses[has_hits] // 2
        self._words = pa.chunked_array([*self._words.chunks, words])
        self._ids = pa.chunked_array([*self._ids.chunks, ids])
        self._uses = np.pad(self._uses, (0, len(words)))

    def _ids_of_distinct(self, words: pa.Array) -> pa.ListArray:
        word_indices = pc.index_in(self._words, words)
        is_hit = word_indices.is_valid()
        self._uses += is_hit.to_numpy()
        hit_indices = word_indices.drop_null().to_numpy()
        id_chunks = self._ids.filter(is_hit).chunks
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        if len(miss_indices):
            new_words = words.take(miss_indices)
            id_chunks.append(self._encode(new_words))
            self._remember(new_words, id_chunks[-1])
        input_order = pc.inverse_permutation(
            np.concatenate([hit_indices, miss_indices])
        )
        return pa.chunked_array(id_chunks, ID_LISTS).combine_chunks().take(input_order)

    def ids_of(
        self, texts: pa.Array, find_boundaries: Callable[[np.ndarray], np.ndarray]
    ) -> pa.ListArray:
        """Return each text's token IDs. `find_boundaries` gives byte offsets no token can span."""
        data, offsets = to_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[find_boundaries(data)] = is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = from_bytes_and_offsets(data, bounds).dictionary_encode()
        ids = self._ids_of_distinct(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(bounds.searchsorted(offsets)), ids.values
        )
