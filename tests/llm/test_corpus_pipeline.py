"""Test the corpus pipeline, where each stage processes the previous stage's output."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from meterhouse.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    document_table,
    make_documents,
    reference_revealing_terms,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

BENCHMARK_ITEM = prose(500, 30)

# Synthetic documents: 40 clean ones, then one for each filtering or redaction stage.
TEXTS = [
    prose(0, 3000),
    *(prose(seed, 120) for seed in range(1, 40)),
    "buy now " * 60,
    prose(0, 3000) + " again",
    f"{prose(42)} {BENCHMARK_ITEM.upper()}",
    f"{prose(43)} and it is for Quixby jo@mail.example",
]
JUNK, NEAR_COPY, LEAK, PRIVATE = range(40, 44)


@pytest.fixture
def folder(tmp_path) -> str:
    pq.write_table(document_table(TEXTS), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_affects_only_its_target_documents(spark, folder):
    documents = df = spark.read.parquet(f"{folder}/documents.parquet")
    snapshots = [collect_by_id(df)]
    for name, stage in corpus_pipeline.STAGES:
        df = materialize(stage(spark, df, folder), name)
        assert df.dtypes == documents.dtypes
        snapshots.append(collect_by_id(df))

    *changed_ids, unsampled_ids = (
        {doc_id for doc_id, row in before.items() if after.get(doc_id) != row}
        for before, after in zip(snapshots, snapshots[1:])
    )
    assert changed_ids == [{JUNK}, {NEAR_COPY}, {LEAK}, {PRIVATE}]
    masked_row = snapshots[4][PRIVATE]
    revealing = reference_revealing_terms([row.text for row in snapshots[3].values()])
    replacements = {
        t: "[REMOVED]" if f"{t[:3]}*" in revealing else f"{t[:3]}*" for t in revealing
    }
    expected_prefix = " ".join(
        replacements.get(word, word) for word in prose(43).split()
    )
    assert masked_row.text == f"{expected_prefix} and it is for [REMOVED] [EMAIL]"
    assert masked_row.n_chars == len(masked_row.text)
    assert (
        unsampled_ids and snapshots[5] and snapshots[5].items() <= snapshots[4].items()
    )
    assert_same_rows(corpus_pipeline.run(spark, folder), df)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_in_isolation(spark, folder, name):
    df = make_documents(
        spark, EDGE_CASE_TEXTS * 2, [None, *range(1, len(EDGE_CASE_TEXTS))] * 2
    )
    df = df.union(spark.createDataFrame([(None,) * 5], df.schema))
    result = dict(corpus_pipeline.STAGES)[name](
        spark, with_conflicting_columns(df), folder
    )
    assert set(result.drop("n_chars").collect()) <= set(
        with_conflicting_columns(df).drop("n_chars").collect()
    )


def test_empty_corpus_returns_no_rows(spark, folder):
    pq.write_table(document_table([]), f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
