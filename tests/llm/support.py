"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "Ünï cödé\xa0joined\u2003too 寿司 👍🏽\x00nul \x1c\x85",
    " two\r\nlines \n\n \n \ntwo\r\n",
    "x" * 70_000,
    "again " * 30_000,
]

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "document",
    "size",
    "hash",
    "score",
    "signals",
    "stratum",
    "kept",
    "copies",
    "budget",
    "col",
    "source_key",
    "sketch",
    "bucket",
    "shard",
    "cluster",
    "toxic",
    "trains",
    "a.b",
)


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples, filling missing trailing values with null."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def documents(spark, rows):
    """Create a documents DataFrame with extra columns that collide with internal column names."""
    extra_columns = [f"'extra' AS `{name}`" for name in CLASHING_COLUMNS]
    return make_df(spark, DOCUMENTS_SCHEMA, rows).selectExpr("*", *extra_columns)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text):
    return words((text or "").encode().lower().decode())


def random_text(
    rng: random.Random,
    num_words,
    syllables=("ka", "lo", "mi", "ne", "ru", "sa", "ti", "vo"),
):
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text, num_edits):
    tokens = text.split(" ")
    for i in rng.sample(range(len(tokens)), num_edits):
        tokens[i] = f"edit{rng.randrange(3)}"
    return " ".join(tokens)
