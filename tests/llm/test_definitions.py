"""Compare the built-in corpus jobs with their reference SQL, using the corpus plus synthetic edge-case rows."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quadmill.llm import queries, queries_sql
from quadmill.llm.tables import CORPUS_SCHEMAS
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, lowercase_words
from tests.support import assert_same_table


@pytest.fixture(scope="module")
def folder(small_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("corpus")
    texts = enumerate(EDGE_CASE_TEXTS * 2, 1)
    edge_case_rows = [
        {"doc_id": -n, "page_id": -n, "text": text, "url": text, "html": text}
        for n, text in texts
    ]
    for name in CORPUS_SCHEMAS:
        base_table = pq.read_table(f"{small_dir}/{name}.parquet")
        extra_table = pa.Table.from_pylist(
            edge_case_rows if name in ("documents", "pages") else [], base_table.schema
        )
        pq.write_table(
            pa.concat_tables([base_table, extra_table]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.mark.parametrize(
    ("job", "definition"),
    [
        (queries.quality_verdicts, "TEXT_COUNTS"),
        (queries.url_verdicts, "URL_VERDICTS"),
        (queries.near_duplicates, "NEAR_DUPLICATES"),
        (queries.archived_pages, "ARCHIVED_PAGES"),
    ],
)
def test_job_matches_reference_sql(spark, folder, job, definition):
    connection = duckdb.connect()
    for name in CORPUS_SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    expected = connection.sql(getattr(queries_sql, definition)).to_arrow_table()
    assert_same_table(
        job(spark, folder).select(*expected.column_names).toArrow(), expected
    )


def test_language_models_fit_only_on_training_split(spark, folder):
    tokens_by_doc = {
        row.doc_id: [*lowercase_words(row.text), None]
        for row in queries.read_documents(spark, folder).collect()
    }
    held_out_ids = {
        doc_id for doc_id in tokens_by_doc if zlib.crc32(b"%d" % doc_id) % 5 == 1
    }
    counts = Counter(
        token
        for doc_id in tokens_by_doc.keys() - held_out_ids
        for token in tokens_by_doc[doc_id]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    actual = collect_by_id(queries.language_model_scores(spark, folder))
    assert actual.keys() == tokens_by_doc.keys()
    for doc_id, tokens in tokens_by_doc.items():
        unigram_score = pytest.approx(
            sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens)
        )
        assert actual[doc_id][1:6] == (
            doc_id in held_out_ids,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            unigram_score,
        )
        assert -math.inf < actual[doc_id].score < 0
