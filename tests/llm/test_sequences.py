"""Round-trip tests for packed token sequences. All texts are synthetic."""

import os
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import split
from tokenizers import Tokenizer

from aftertaste.llm.packing import PackingConstraints
from aftertaste.llm.sequences import pack_tokens, token_ids
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text

END = "<|endoftext|>"


@pytest.fixture(scope="module")
def tokenizer_file():
    return str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")


def collect_validated_pieces(sequences_df, capacity):
    for sequence in sequences_df.collect():
        assert (
            sum(piece.length for piece in sequence.pieces)
            == len(sequence.tokens)
            <= capacity
        )
        for offset, length, doc_id, start in sequence.pieces:
            yield doc_id, start, tuple(sequence.tokens[offset : offset + length])


def test_packed_sequences_decode_to_original_texts(spark, tokenizer_file):
    rng = random.Random(8)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    texts = [
        *EDGE_CASE_TEXTS,
        f"not the {END}",
        *(random_text(rng, rng.randint(1, 300)) for _ in range(40)),
    ]
    tokens = token_ids("text", tokenizer_file, END)
    sequences_df = pack_tokens(
        documents(spark, enumerate(texts)), tokens, PackingConstraints(capacity=256)
    )
    token_ids_by_doc = [[] for _ in texts]
    for doc_id, _, ids in sorted(collect_validated_pieces(sequences_df, 256)):
        token_ids_by_doc[doc_id] += ids
    for text, ids in zip(texts, token_ids_by_doc):
        assert tokenizer.decode(ids, skip_special_tokens=False) == (
            text + END if text else ""
        )
        assert ids.count(tokenizer.token_to_id(END)) == bool(text)


def test_packing_preserves_duplicate_rows_and_ids(spark, large_data_plans):
    rows = [*[(1, "a b c d e")] * 3, (1, "f g"), (None, "h"), (None, "i"), (2, None)]
    sequences_df = pack_tokens(
        documents(spark, rows), split("text", " "), PackingConstraints(capacity=4)
    )
    assert Counter(collect_validated_pieces(sequences_df, 4)) == {
        (1, 0, tuple("abcd")): 3,
        (1, 4, tuple("e")): 3,
        (1, 0, tuple("fg")): 1,
        (None, 0, tuple("h")): 1,
        (None, 0, tuple("i")): 1,
    }


def test_empty_input_produces_no_sequences(spark, tokenizer_file):
    assert (
        pack_tokens(documents(spark, []), token_ids("text", tokenizer_file)).collect()
        == []
    )


def test_rejects_unknown_end_token(tokenizer_file):
    with pytest.raises(ValueError, match="has no token"):
        token_ids("text", tokenizer_file, "<|finis|>")
