"""Text scoring with an unpruned, sharded trigram language model.

The model is a directory of compact, size-bounded Elias-Fano tries, and the shard count grows with
the corpus. Trigrams are hash-partitioned by their last two words, which distributes frequent words
across all shards. To reduce skew, frequent bigrams are salted with the trigram's first word.

For both training and scoring, each block of texts deduplicates its trigrams and shuffles them as
one compressed payload per shard. No process ever loads the whole model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, lit, pmod, xxhash64

from aftertaste.folders import HadoopDirectory
from aftertaste.llm.arrays import (
    change_mask,
    lexicographic_argsort,
    pack,
    run_sums,
    splitmix64,
    unpack,
)
from aftertaste.llm.trigram_trie import (
    FrequentBigrams,
    Smoothing,
    TrigramTrie,
    write_trie,
)
from aftertaste.llm.vocabulary import Vocabulary, split_into_blocks
from aftertaste.workspace import (
    materialize,
    create_scratch_folder,
    session_settings,
    temporary_tables,
)

# Every step materializes its output, so its shuffle files can be deleted before the next step.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Scores are quantized to positive integers for the shuffle: (score + floor) * steps, rounded.
_SCORE_STEPS = 1024
_SCORE_FLOOR = 48

# A bigram is salted if it would fill this fraction of a shard. The list of salted bigrams is sent
# to every task, so it is capped to the most frequent. Every other bigram maps to a single shard.
_FREQUENT_SHARE = 0.1
_MAX_FREQUENT_BIGRAMS = 2**20


@dataclass(frozen=True)
class ModelSettings:
    """``smoothing`` is the strength of the prior. ``shard_tokens`` (training tokens per shard) and
    ``block_bytes`` (text size per block) bound per-task memory.
    """

    smoothing: float = 8.0
    shard_tokens: int = 1_000_000
    block_bytes: int = 8 * 1024**2


@dataclass(frozen=True)
class _ShardLayout:
    folder: str
    count: int
    smoothing: Smoothing

    def uri(self, shard: int) -> str:
        return f"{self.folder}/shard-{shard:08}.trie"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted trigram model and its input ``corpus``, encoded as blocks of word IDs."""

    vocabulary: Vocabulary
    shards: _ShardLayout
    corpus: DataFrame
    settings: ModelSettings

    def score(self, documents: DataFrame | None = None) -> DataFrame:
        """Score ``documents`` (doc_id, text), defaulting to the model's full input corpus.

        Output columns are ``doc_id``, ``trained`` (whether it was used for training), ``n_tokens``
        (including the end-of-text token), ``n_known`` (tokens seen in training), the model's
        ``train_tokens``, and the log10 probabilities ``base_score`` (unigram) and ``score``
        (trigram).

        A null or empty text consists of just the end-of-text token. Each input row produces one
        output row, regardless of its ID. Both scores are 0 if the training set was empty.
        """
        spark = self.corpus.sparkSession
        with session_settings(spark, _SHUFFLE_CLEANUP_CONF), temporary_tables(
            spark
        ) as store:
            blocks = self.corpus
            if documents is not None:
                size_limits = self.settings.block_bytes, self.settings.shard_tokens
                tokenized = split_into_blocks(
                    documents, lit(False), *size_limits, store
                )
                blocks = store(tokenized.encode(self.vocabulary))
            shard_scores = store(self._answers(blocks)).groupBy("block")
            shards = self.shards
            fields = "doc_id long, trained boolean, n_tokens long, n_known long, train_tokens long"
            scores = (
                blocks.groupBy("block")
                .cogroup(shard_scores)
                .applyInArrow(
                    lambda block, payloads: _score_block(shards, block, payloads),
                    f"{fields}, base_score double, score double",
                )
            )
            return materialize(scores)

    def _answers(self, blocks: DataFrame) -> DataFrame:
        # Split a shard's lookups across tasks when the input is much larger than the training set.
        shards = self.shards
        n_tokens = (
            blocks.select(explode("lengths").alias("n")).select(F.sum("n")).head()[0]
            or 0
        )
        n_readers = n_tokens // (2 * shards.count * self.settings.shard_tokens) + 1
        payloads = _parcels(blocks, shards, for_training=False)
        payloads = payloads.withColumn(
            "reader", pmod(xxhash64("block"), lit(n_readers))
        )
        return payloads.groupBy("shard", "reader").applyInArrow(
            lambda queries: _query_shard(shards, queries),
            "block long, shard long, scores binary",
        )


def fit_language_model(
    documents: DataFrame,
    is_train: Column | None = None,
    settings: ModelSettings = ModelSettings(),
) -> LanguageModel:
    """Fit a trigram model on the ``documents`` (doc_id, text) matching ``is_train`` (default: all).

    The model is stored in the shared scratch directory for the lifetime of the application. Input
    rows are not deduplicated.
    """
    spark = documents.sparkSession
    is_train = lit(True) if is_train is None else is_train
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        with temporary_tables(spark) as store:
            size_limits = settings.block_bytes, settings.shard_tokens
            tokenized = split_into_blocks(documents, is_train, *size_limits, store)
            vocabulary = tokenized.count(store)
            corpus = materialize(tokenized.encode(vocabulary))
        shards = _ShardLayout(
            HadoopDirectory(spark, create_scratch_folder(spark)).uri,
            vocabulary.unigrams.tokens // settings.shard_tokens + 1,
            Smoothing(
                vocabulary.unigrams,
                _find_frequent_bigrams(corpus, settings),
                settings.smoothing,
            ),
        )
        # Add an empty payload per shard so its file is written even if it receives no trigrams.
        empty_payload = lit(pack(*np.zeros((4, 0), int))).alias("trigrams")
        empty_rows = spark.range(shards.count).select(
            F.col("id").alias("shard"), empty_payload
        )
        payloads = (
            _parcels(corpus, shards, for_training=True)
            .drop("block")
            .unionByName(empty_rows)
        )
        payloads = payloads.groupBy("shard")
        materialize(
            payloads.applyInArrow(
                lambda group: _build_shard(shards, group), "shard long"
            )
        )
    return LanguageModel(vocabulary, shards, corpus, settings)


def _find_frequent_bigrams(
    corpus: DataFrame, settings: ModelSettings
) -> FrequentBigrams:
    """Find heavy-hitter candidates from per-block counts, then count them across all blocks."""
    min_count = _FREQUENT_SHARE * settings.shard_tokens
    min_block_count = min_count / 2 / max(corpus.count(), 1)
    estimates = _count_bigrams(
        corpus, lambda _, counts: counts > max(min_block_count, 1)
    )
    estimates = estimates.filter(F.col("uses") >= min_count / 2).orderBy(
        desc("uses"), "key"
    )
    keys = np.sort(estimates.limit(_MAX_FREQUENT_BIGRAMS).toArrow()["key"].to_numpy())
    candidates = FrequentBigrams(keys, np.ones(len(keys), np.int64))
    if not len(keys):
        return candidates
    counts = _count_bigrams(
        corpus, lambda bigrams, _: candidates.count(bigrams) > 0
    ).toArrow()
    return FrequentBigrams(keys, counts.sort_by("key")["uses"].to_numpy())


def _count_bigrams(
    corpus: DataFrame, predicate: Callable[..., np.ndarray]
) -> DataFrame:
    """Sum the training bigram counts, filtering each block with ``predicate(keys, counts)``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens in _iter_block_tokens(batches, for_training=True):
            keys = np.sort(FrequentBigrams.key(np.roll(tokens, 1), tokens))
            starts = np.flatnonzero(change_mask(keys))
            keys, counts = keys[starts], np.diff(starts, append=len(keys))
            mask = predicate(keys, counts)
            yield pa.record_batch({"key": keys[mask], "uses": counts[mask]})

    partial_counts = corpus.mapInArrow(count_partition, "key long, uses long")
    return partial_counts.groupBy("key").agg(F.sum("uses").alias("uses"))


def _iter_block_tokens(
    batches: Iterator[pa.RecordBatch], for_training: bool
) -> Iterator[tuple[pa.Scalar, np.ndarray]]:
    """Yield (block ID, tokens) for each non-empty block."""
    for block in (row for batch in batches for row in batch.to_struct_array()):
        tokens = unpack(block["tokens"].as_py())[0]
        if for_training:
            is_train = block["trains"].values.to_numpy(zero_copy_only=False)
            tokens = tokens[np.repeat(is_train, block["lengths"].values.to_numpy())]
        if len(tokens):
            yield block["block"], tokens


class _Trigrams:
    """The distinct trigrams of concatenated texts, sorted by shard, word and preceding words.

    The first word of a text has only the end-of-text token as context, so context never crosses
    a document boundary.
    """

    def __init__(self, tokens: np.ndarray, shards: _ShardLayout):
        end_id = shards.smoothing.unigrams.end_id
        lag1 = np.roll(tokens, 1)
        lag2 = np.where(lag1 == end_id, lag1, np.roll(tokens, 2))
        keys = FrequentBigrams.key(lag1, tokens)
        hot_key_idx = np.flatnonzero(shards.smoothing.frequent.count(keys))
        keys[hot_key_idx] ^= splitmix64(lag2[hot_key_idx]).view(np.int64)
        shard_ids = (splitmix64(keys) % shards.count).astype(np.uint32)
        self._order = lexicographic_argsort(shard_ids, tokens, lag1, lag2)
        columns = [column[self._order] for column in (tokens, lag1, lag2)]
        starts = np.flatnonzero(change_mask(*columns))
        self.columns = [column[starts] for column in columns]
        self.uses = np.diff(starts, append=len(tokens))
        self.shard = shard_ids[self._order[starts]].astype(np.int64)

    def per_token(self, values: np.ndarray) -> np.ndarray:
        """Expand one value per distinct trigram to one per token, in the original token order."""
        token_values = np.empty(len(self._order), values.dtype)
        token_values[self._order] = np.repeat(values, self.uses)
        return token_values


def _parcels(blocks: DataFrame, shards: _ShardLayout, for_training: bool) -> DataFrame:
    partition_fn = partial(_partition_trigrams, shards, for_training)
    return blocks.mapInArrow(partition_fn, "block long, shard long, trigrams binary")


def _partition_trigrams(
    shards: _ShardLayout, for_training: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_id, tokens in _iter_block_tokens(batches, for_training):
        trigrams = _Trigrams(tokens, shards)
        columns = (
            [*trigrams.columns, trigrams.uses] if for_training else trigrams.columns
        )
        starts = np.flatnonzero(change_mask(trigrams.shard))
        payloads = [
            pack(*part) for part in zip(*(np.split(col, starts[1:]) for col in columns))
        ]
        key_columns = {
            "block": pa.repeat(block_id, len(starts)),
            "shard": trigrams.shard[starts],
        }
        yield pa.record_batch({**key_columns, "trigrams": payloads})


def _build_shard(shards: _ShardLayout, payloads: pa.Table) -> pa.Table:
    trigrams = np.hstack([unpack(payload.as_py()) for payload in payloads["trigrams"]])
    write_trie(shards.uri(payloads["shard"][0].as_py()), shards.smoothing, trigrams)
    return payloads.select(["shard"])[:1]


def _query_shard(shards: _ShardLayout, payloads: pa.Table) -> pa.Table:
    trie = TrigramTrie(shards.uri(payloads["shard"][0].as_py()), shards.smoothing)
    scores = (trie.scores(*unpack(payload.as_py())) for payload in payloads["trigrams"])
    packed_scores = [
        pack(np.rint((values + _SCORE_FLOOR) * _SCORE_STEPS)) for values in scores
    ]
    return payloads.select(["block", "shard"]).append_column(
        "scores", pa.array(packed_scores)
    )


def _score_block(
    shards: _ShardLayout, block: pa.Table, shard_scores: pa.Table
) -> pa.Table:
    unigrams = shards.smoothing.unigrams
    tokens = unpack(block["tokens"][0].as_py())[0]
    lengths = block["lengths"][0].values.to_numpy()
    quantized = np.hstack(
        [unpack(x.as_py())[0] for x in shard_scores.sort_by("shard")["scores"]]
    )
    quantized = run_sums(_Trigrams(tokens, shards).per_token(quantized), lengths)
    counts = unigrams.count(tokens)
    scores = {
        "doc_id": block["doc_ids"][0].values,
        "trained": block["trains"][0].values,
        "n_tokens": lengths,
        "n_known": run_sums(counts > 0, lengths),
        "train_tokens": np.full(len(lengths), unigrams.tokens),
        "base_score": run_sums(np.log10(unigrams.probability(counts)), lengths),
        "score": np.minimum(quantized / _SCORE_STEPS - _SCORE_FLOOR * lengths, 0),
    }
    return pa.table(scores)
