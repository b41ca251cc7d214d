"""Test the pipeline on synthetic documents with known defects, and every job on empty tables."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from aftertaste.llm import jobs
from aftertaste.llm.__main__ import JOBS
from tests.llm.support import (
    CLASHING_COLUMNS,
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    random_text,
)


@pytest.fixture(scope="module")
def no_rows(tmp_path_factory, sample_dir):
    folder = tmp_path_factory.mktemp("no_rows")
    for name in ("documents", "labels", "pages", "embeddings"):
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), folder / f"{name}.parquet")
    return str(folder)


def test_each_stage_removes_expected_documents(spark, tmp_path, monkeypatch):
    rng = random.Random(12)
    clean_texts = [random_text(rng, rng.randint(100, 300)) for _ in range(200)]
    texts_by_category = {
        "clean": clean_texts,
        "toxicity": [
            " dimwit ".join(random_text(rng, 30) for _ in range(4)) for _ in range(30)
        ],
        "quality_rules": [
            *EDGE_CASE_TEXTS,
            *(random_text(rng, 50).replace(" ", " | ") for _ in range(20)),
        ],
        "near_duplicates": [
            *clean_texts[:5],
            *(apply_random_edits(rng, text, 1) for text in clean_texts[:20]),
        ],
    }
    categories = [
        category for category, texts in texts_by_category.items() for _ in texts
    ]
    columns = {
        "doc_id": list(range(len(categories))),
        "text": [text for texts in texts_by_category.values() for text in texts],
        "lang": [None] * len(categories),
        "source": rng.choices(["a", "b", None], k=len(categories)),
    }
    table = pa.table(columns, DOCUMENTS_SCHEMA)
    for name in CLASHING_COLUMNS:
        table = table.append_column(name, table["doc_id"])
    pq.write_table(table, tmp_path / "documents.parquet")
    labels = [
        {
            "doc_id": doc_id,
            "quality": int(category != "quality_rules"),
            "toxic": int(category == "toxicity"),
        }
        for doc_id, category in enumerate(categories)
        if doc_id % 3
    ]
    pq.write_table(
        pa.Table.from_pylist(labels, LABELS_SCHEMA), tmp_path / "labels.parquet"
    )

    stage_inputs = []

    def spy_on(stage):
        def wrapper(spark, docs, sf_dir):
            assert docs.columns == table.column_names
            stage_inputs.append(
                Counter(row.doc_id for row in docs.select("doc_id").collect())
            )
            return stage(spark, docs, sf_dir)

        return wrapper

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    chunks = corpus_pipeline.run(spark, str(tmp_path)).collect()

    for (name, _), before, after in zip(stages[:3], stage_inputs, stage_inputs[1:]):
        assert set(before - after) == {
            doc_id for doc_id, category in enumerate(categories) if category == name
        }
    assert Counter(chunk.doc_id for chunk in chunks) == stage_inputs[4]
    num_words = sum(len(text.split()) for text in clean_texts)
    assert sum(chunk.length for chunk in chunks) == pytest.approx(
        1.5 * num_words, rel=0.01
    )
    assert len({(chunk.doc_id, chunk.bin_id) for chunk in chunks}) == len(chunks)
    assert len({chunk.bin_id for chunk in chunks}) <= 1.5 * num_words / 2048 + 3


@pytest.mark.parametrize("job", [*JOBS.values(), corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, no_rows, job):
    assert job(spark, no_rows).collect() == []


def test_cli_registers_all_jobs():
    assert len(JOBS) == 10 and JOBS["source_mix"] is jobs.source_mix
