"""Test the corpus jobs against reference SQL, using sample tables plus synthetic edge cases."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from aftertaste.llm import jobs, jobs_sql
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import assert_rows_equal

SQL_BY_JOB = {
    jobs.source_mix: jobs_sql.SOURCE_TARGETS,
    jobs.near_duplicate_groups: jobs_sql.NEAR_DUPLICATE_GROUPS,
    jobs.url_verdicts: jobs_sql.URL_RULE_MATCHES,
    jobs.web_archive: jobs_sql.ARCHIVED_PAYLOADS,
    jobs.quality_verdicts: jobs_sql.QUALITY_COUNTS,
    jobs.language_model_scores: jobs_sql.UNIGRAM_SCORES,
}

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://net",
    "http://net/",
    "http://kennet/",
    "HTTP://A.Example.NET/en/x?y=/de/#z",
    "http://example.net/EN/",
    "http://myexample.net/en/",
    "http://example.net:80/en/",
    "http://example.com?to=http://example.com/de/",
    "http://example.com#/de/",
    "http://example.com/de",
    "http://ÉCOLE.org/fr/é\n/99999999999999999999",
    "a\nb://example.com/de//",
    "?x://example.org/fr/",
    "http://example.net.\n/en/",
]


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory, sample_dir):
    texts = list(enumerate(2 * EDGE_CASE_TEXTS, -2 * len(EDGE_CASE_TEXTS)))
    sources = (None, "", "É", "null")
    edge_case_rows = {
        "documents": [
            {"doc_id": i, "text": text, "source": sources[i % 4]} for i, text in texts
        ],
        "pages": [
            {"page_id": i, "html": text, "url": url}
            for (i, text), url in zip(texts, EDGE_CASE_URLS)
        ],
        "labels": [{"doc_id": -1}],
    }
    folder = tmp_path_factory.mktemp("corpus")
    for name, rows in edge_case_rows.items():
        sample = pq.read_table(f"{sample_dir}/{name}.parquet")
        table = pa.concat_tables([sample, pa.Table.from_pylist(rows, sample.schema)])
        pq.write_table(table, folder / f"{name}.parquet")
    return folder


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, corpus_dir, job):
    with duckdb.connect() as conn:
        for table_path in corpus_dir.iterdir():
            conn.read_parquet(str(table_path)).create_view(table_path.stem)
        expected = conn.sql(SQL_BY_JOB[job])
        columns = expected.columns
        rows = expected.fetchall()
    assert_rows_equal(job(spark, str(corpus_dir)).select(*columns), rows)
