"""Build the full vocabulary of a corpus as a table, and encode texts as blocks of word ids.

Words are lowercased (ASCII only), and an end token is appended to each text. The vocabulary is
never truncated or broadcast. Each block's distinct words are hash-partitioned into one row per
shard (a "parcel"). A word is shuffled once per block, so frequent words do not skew their shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
)

from aftertaste.llm.arrays import (
    change_mask,
    lexicographic_argsort,
    to_list_array,
    run_offsets,
    pack,
    unpack,
)
from aftertaste.llm.tokens import Tokens, hash_strings, text_slices
from aftertaste.llm.trigram_trie import Unigrams
from aftertaste.operators.ordering import number_rows
from aftertaste.workspace import Store

# Words never contain whitespace, so this token cannot collide with one.
_END_TOKEN = "\n"

_HASH_BITS = 32
_TEXT_FIELDS = (
    "doc_ids array<long>, trains array<boolean>, lengths array<long>, tokens binary"
)


@dataclass(frozen=True)
class Vocabulary:
    """The training ``words``, each with a count (``uses``) and an ``id`` by descending count."""

    words: DataFrame
    unigrams: Unigrams


@dataclass(frozen=True)
class WordBlocks:
    """Materialized blocks of texts whose tokens are indices into a block-local ``words`` list."""

    blocks: DataFrame
    shard_words: int

    def count(self, store: Store) -> Vocabulary:
        """Count the words in the training texts and return the vocabulary."""
        sharded = self._parcels(self._shards(0)).groupBy("shard")
        words = store(
            sharded.applyInArrow(_sum_word_counts, "word string, uses long, hash long")
        )
        words = number_rows(words, [desc("uses"), "hash", "word"], "id")
        words = words.withColumn("id", col("id") - 1)
        end_id = F.min(when(col("word") == _END_TOKEN, col("id"))).alias("end_id")
        # Safe to collect: distinct counts sum to at most the token total, so there are few of them.
        hist = words.groupBy("uses").agg(F.count("*").alias("words"), end_id).toArrow()
        hist = hist.sort_by([("uses", "descending")])
        counts = np.append(hist["uses"].to_numpy(), 0)
        end_id = pc.min(hist["end_id"]).as_py() or 0
        return Vocabulary(
            words, Unigrams(run_offsets(hist["words"].to_numpy()), counts, end_id)
        )

    def encode(self, vocabulary: Vocabulary) -> DataFrame:
        """Return the blocks with their tokens remapped to ``vocabulary`` ids."""
        unknown_id = vocabulary.unigrams.words
        shards = self._shards(unknown_id)
        shard = shiftright(col("hash") * shards, _HASH_BITS).alias("shard")
        vocab_by_shard = vocabulary.words.select(shard, "word", "id").groupBy("shard")
        lookups_by_shard = self._parcels(shards).drop("uses").groupBy("shard")
        word_ids = lookups_by_shard.cogroup(vocab_by_shard).applyInArrow(
            lambda parcels, vocab_shard: _look_up_word_ids(
                parcels, vocab_shard, unknown_id
            ),
            "block long, shard long, ids binary",
        )
        blocks = self.blocks.drop("words", "uses", "size").groupBy("block")
        cogrouped = blocks.cogroup(word_ids.groupBy("block"))
        return cogrouped.applyInArrow(_remap_token_ids, f"{_TEXT_FIELDS}, block long")

    def _shards(self, vocab_size: int) -> int:
        total_block_words = self.blocks.select(F.sum("size")).head()[0] or 0
        return (total_block_words + vocab_size) // self.shard_words + 1

    def _parcels(self, shards: int) -> DataFrame:
        schema = "block long, shard long, words array<string>, uses array<int>"
        words = self.blocks.select("block", "words", "uses")
        return words.mapInArrow(partial(_partition_words, shards), schema)


def split_into_blocks(
    documents: DataFrame,
    is_training: Column,
    block_bytes: int,
    shard_words: int,
    store: Store,
) -> WordBlocks:
    """Tokenize texts into blocks of about ``block_bytes``, keeping each text in a single block.

    ``is_training`` marks the texts that count towards the vocabulary.
    """
    is_training = coalesce(is_training, lit(False)).alias("trains")
    texts = documents.select(col("doc_id").cast("long"), "text", is_training)
    schema = f"{_TEXT_FIELDS}, words array<string>, uses array<int>, size long"
    blocks = texts.mapInArrow(partial(_tokenize_blocks, block_bytes), schema)
    blocks = store(blocks.withColumn("block", monotonically_increasing_id()))
    return WordBlocks(blocks, shard_words)


def _tokenize_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in (batch[rows] for rows in text_slices(batch["text"], block_bytes)):
            tokens = Tokens.of(pc.ascii_lower(texts["text"]))
            words = pa.concat_arrays(
                [tokens.vocabulary, pa.array([_END_TOKEN], tokens.vocabulary.type)]
            )
            # Sort words by hash so that each shard is a contiguous range for any shard count.
            order = lexicographic_argsort(_hash_words(words))
            ranks = np.empty(len(words), np.int32)
            ranks[order] = np.arange(len(words))
            ids = ranks[
                np.insert(tokens.ids, run_offsets(tokens.counts)[1:], len(words) - 1)
            ]
            lengths = tokens.counts + 1
            training_mask = np.repeat(
                texts["trains"].to_numpy(zero_copy_only=False), lengths
            )
            word_counts = np.bincount(ids[training_mask], minlength=len(words)).astype(
                np.int32
            )
            block = {
                "doc_ids": to_list_array(texts["doc_id"], [len(texts)]),
                "trains": to_list_array(texts["trains"], [len(texts)]),
                "lengths": to_list_array(lengths, [len(texts)]),
                "tokens": [pack(ids)],
                "words": to_list_array(words.take(order), [len(words)]),
                "uses": to_list_array(word_counts, [len(words)]),
                "size": [len(words)],
            }
            yield pa.record_batch(block)


def _hash_words(words: pa.Array) -> np.ndarray:
    return (hash_strings(words) >> (64 - _HASH_BITS)).astype(np.int64)


def _partition_words(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (row for batch in batches for row in batch.to_struct_array()):
        shard_ids = _hash_words(block["words"].values) * shards >> _HASH_BITS
        starts = np.flatnonzero(change_mask(shard_ids))
        counts = np.diff(starts, append=len(shard_ids))
        columns = {
            name: to_list_array(block[name].values, counts)
            for name in ("words", "uses")
        }
        block_ids = pa.repeat(block["block"], len(starts))
        yield pa.record_batch(
            {"block": block_ids, "shard": shard_ids[starts], **columns}
        )


def _sum_word_counts(parcels: pa.Table) -> pa.Table:
    words = pa.table(
        {name: pc.list_flatten(parcels[name]) for name in ("words", "uses")}
    )
    words = words.filter(pc.greater(words["uses"], 0))
    sums = words.group_by("words", use_threads=False).aggregate([("uses", "sum")])
    words = sums["words"].combine_chunks()
    return pa.table(
        {"word": words, "uses": sums["uses_sum"], "hash": _hash_words(words)}
    )


def _look_up_word_ids(
    parcels: pa.Table, vocab_shard: pa.Table, unknown_id: int
) -> pa.Table:
    word_lists = parcels["words"].combine_chunks()
    indices = pc.index_in(word_lists.flatten(), vocab_shard["word"].combine_chunks())
    ids = vocab_shard["id"].take(indices).fill_null(unknown_id).to_numpy()
    offsets = run_offsets(word_lists.value_lengths().to_numpy())
    packed = [pack(ids[start:stop]) for start, stop in zip(offsets, offsets[1:])]
    return parcels.select(["block", "shard"]).append_column(
        "ids", pa.array(packed, pa.binary())
    )


def _remap_token_ids(block: pa.Table, answers: pa.Table) -> pa.Table:
    ids = np.concatenate(
        [unpack(packed.as_py())[0] for packed in answers.sort_by("shard")["ids"]]
    )
    tokens = pack(ids[unpack(block["tokens"][0].as_py())[0]])
    return block.set_column(
        block.column_names.index("tokens"), "tokens", pa.array([tokens])
    )
