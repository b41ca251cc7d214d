"""Word tokenization, as a column expression and for Arrow batches within a task.

Words are delimited by ASCII whitespace. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, regexp_count

from aftertaste.llm.arrays import change_mask, run_offsets, concat_ranges, run_sums
from aftertaste.workspace import session_settings

# Bytes of text a task processes at a time, to bound memory use. Individual texts are never split.
SLICE_BYTES = 2 * 1024**2


def word_count(text: Column | str) -> Column:
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long")


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded words for a batch of texts, so each distinct word is processed once."""

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        return cls.of_pieces(pc.ascii_split_whitespace(texts.fill_null("")))

    @classmethod
    def of_pieces(cls, token_lists: pa.ListArray) -> Tokens:
        """Build from one list of strings per text, dropping empty strings."""
        encoded = token_lists.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        counts = token_lists.value_lengths().to_numpy()
        is_nonempty = pc.binary_length(encoded.dictionary).to_numpy() > 0
        if is_nonempty.all():
            return cls(encoded.dictionary, ids, counts.astype(np.int64))
        empty_id = int(np.argmin(is_nonempty))
        keep_mask = ids != empty_id
        ids = ids[keep_mask]
        return cls(
            encoded.dictionary.filter(is_nonempty),
            ids - (ids > empty_id),
            run_sums(keep_mask, counts),
        )

    def refined(self, split_fn: Callable[[pa.Array], pa.ListArray]) -> Tokens:
        """Split each word into subtokens using ``split_fn``."""
        subtokens = self.of_pieces(split_fn(self.vocabulary))
        counts = subtokens.counts[self.ids]
        ids = subtokens.ids[
            concat_ranges(run_offsets(subtokens.counts)[self.ids], counts)
        ]
        return Tokens(subtokens.vocabulary, ids, run_sums(counts, self.counts))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` (one per vocabulary entry) over the words of each text."""
        return run_sums(values[self.ids], self.counts)


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into row slices of about ``target_bytes``, keeping each text intact."""
    byte_offsets = run_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    slice_starts = np.flatnonzero(change_mask(byte_offsets // target_bytes)).tolist()
    return map(slice, slice_starts, [*slice_starts[1:], len(texts)])


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits Arrow batches to about twice ``SLICE_BYTES``.

    Spark's default is up to 64 MB per batch, and both the JVM and Python hold several copies of it.
    """
    settings = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * SLICE_BYTES)}
    return session_settings(spark, settings)


def make_text_udf(
    compute_fn: Callable[[pa.Array], dict[str, np.ndarray | pa.Array]],
    schema: str,
    once: bool = False,
) -> Callable[[Column | str], Column]:
    """Wrap ``compute_fn`` in an Arrow UDF that maps texts to structs with the given ``schema``.

    Predicate pushdown inlines a selected column's expression into filters. Each copy rereads all
    texts in an extra Python worker that the executor keeps alive. ``once`` prevents this by marking
    the UDF nondeterministic, but the column must then be selected before it is used in an aggregate
    or a join condition.
    """

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [compute_fn(texts[row_slice]) for row_slice in text_slices(texts)]
        return pa.concat_arrays(
            [pa.record_batch(result).to_struct_array() for result in results]
        )

    udf = arrow_udf(process_batch, schema)
    return udf.asNondeterministic() if once else udf
