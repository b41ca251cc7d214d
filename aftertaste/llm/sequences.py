"""Tokenize documents and pack the tokens into training sequences."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    collect_list,
    flatten,
    inline,
    isnull,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from tokenizers import Tokenizer

from aftertaste.llm.packing import PackingConstraints, pack_documents
from aftertaste.operators.joins import lookup_join
from aftertaste.workspace import materialize, temporary_tables


def token_ids(
    text: Column | str, tokenizer_file: str, end_token: str | None = None
) -> Column:
    """Encode the full text as token ids using a JSON file from the ``tokenizers`` library.

    ``end_token`` is appended to each text with at least one token; null and empty texts have none.
    Special tokens inside a text are encoded as plain text. Executors do not need the file.
    """
    driver_tokenizer = Tokenizer.from_file(str(tokenizer_file))
    driver_tokenizer.no_truncation()
    driver_tokenizer.no_padding()
    suffix_ids = [] if end_token is None else [driver_tokenizer.token_to_id(end_token)]
    if None in suffix_ids:
        raise ValueError(f"{tokenizer_file} has no token {end_token!r}")
    tokenizer_json = driver_tokenizer.to_str()

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        for batch in batches:
            texts = (scalar.as_py() or "" for scalar in batch)
            encoded = (
                tokenizer.encode(value, add_special_tokens=False).ids for value in texts
            )
            yield pa.array(
                (ids and ids + suffix_ids for ids in encoded), pa.list_(pa.int32())
            )

    return arrow_udf(encode, "array<int>")(text)


def pack_tokens(
    documents: DataFrame,
    tokens: Column,
    constraints: PackingConstraints = PackingConstraints(),
    cluster: Column | None = None,
) -> DataFrame:
    """Pack the ``tokens`` arrays of ``documents`` (doc_id, text, source) into sequences.

    Returns one row per :func:`pack_documents` bin, with its ``tokens`` and, for attention masks and
    lineage, its ``pieces`` (offset, length, doc_id, start). Sequences are not padded. Duplicate
    rows are all packed, ids may be duplicated or null, and documents without tokens are dropped.
    """
    cluster = xxhash64("text") if cluster is None else cluster
    encoded = documents.select(
        "doc_id", "source", cluster.alias("cluster"), tokens.alias("tokens")
    )
    with temporary_tables(documents.sparkSession) as store:
        # Use a hash of id and tokens as a surrogate key to distinguish texts that share an id.
        key = xxhash64(isnull("doc_id"), "doc_id", "tokens")
        encoded = store(encoded.withColumns({"key": key, "size": array_size("tokens")}))
        encoded = encoded.filter("size > 0")
        sizes = encoded.selectExpr("key AS doc_id", "source", "cluster", "size")
        assignments = pack_documents(sizes, constraints, col("size"), col("cluster"))
        assignments = store(
            assignments.selectExpr(
                "doc_id AS key", "start", "length", "bin_id", "offset"
            )
        )
        chunks = store(_chunk_tokens(encoded, constraints.capacity).distinct())
        return materialize(
            _assemble_sequences(lookup_join(assignments, chunks, ["key", "start"]))
        )


def _chunk_tokens(encoded: DataFrame, capacity: int) -> DataFrame:
    def slice_chunk(start: Column) -> Column:
        tokens = F.slice("tokens", (start + 1).cast("int"), capacity)
        return struct(start.alias("start"), tokens.alias("tokens"))

    starts = sequence(lit(0).cast("long"), col("size") - 1, lit(capacity))
    return encoded.select("key", "doc_id", inline(transform(starts, slice_chunk)))


def _assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Concatenate each bin's chunks by offset. Group size is bounded by the sequence capacity."""
    piece = struct("offset", "length", "doc_id", "start").alias("piece")
    parts = sort_array(collect_list(struct(piece, "tokens"))).alias("parts")
    tokens = flatten("parts.tokens").alias("tokens")
    pieces = col("parts.piece").alias("pieces")
    return assigned_chunks.groupBy("bin_id").agg(parts).select("bin_id", tokens, pieces)
