from __future__ import annotations

import zlib

import corpus_pipeline
from quadmill.llm.tables import CORPUS_SCHEMAS
from tests.llm.support import EDGE_CASE_TEXTS, prose
from tests.support import table


def write_corpus(spark, data_dir, **tables) -> str:
    for name, schema in CORPUS_SCHEMAS.items():
        table(spark, tables.get(name, []), schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_drops_exactly_the_expected_documents(spark, tmp_path):
    # The insult and the benchmark item are synthetic.
    benchmark_item = prose(5000, 40)
    clean_texts = dict(enumerate(map(prose, range(150))))
    dropped_by_stage = {
        "toxicity": {n: f"{prose(n)} grobnik" for n in range(200, 240)},
        "quality": dict(
            enumerate(
                [
                    *(prose(n).replace(" ", " | ") for n in range(300, 320)),
                    *EDGE_CASE_TEXTS,
                ],
                300,
            )
        ),
        "near_duplicates": {400: clean_texts[1], 401: clean_texts[2] + " again"},
        "decontamination": {500: f"{prose(500)} {benchmark_item}"},
    }
    texts = clean_texts | {
        doc_id: text
        for group in dropped_by_stage.values()
        for doc_id, text in group.items()
    }
    labels = [
        (
            doc_id,
            int(doc_id in clean_texts),
            int(doc_id in dropped_by_stage["toxicity"]),
        )
        for doc_id in texts
        if doc_id % 10
    ]
    # Flip the toxicity labels of held-out documents to check that they do not leak into training.
    labels = [
        (doc_id, quality, 1 - toxic if zlib.crc32(b"%d" % doc_id) % 4 == 2 else toxic)
        for doc_id, quality, toxic in labels
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=list(texts.items()),
        labels=labels,
        benchmark=[(1, benchmark_item)],
    )

    docs = spark.read.parquet(f"{data_dir}/documents.parquet").selectExpr(
        "*", "'x' AS score", "'y' AS kept"
    )
    input_dtypes = docs.dtypes
    remaining_ids = set(texts)
    for name, run_stage in corpus_pipeline.STAGES:
        run_stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        remaining_ids -= set(dropped_by_stage.get(name, ()))
        assert {row.doc_id for row in docs.select("doc_id").collect()} == remaining_ids
        assert docs.dtypes == input_dtypes or name == "packing"
    assert remaining_ids == set(clean_texts)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).count() == 0
