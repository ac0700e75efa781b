"""Tests for the compiled quality rules, using a Python reference and one failing text per rule."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq

from meterhouse import crosscheck
from meterhouse.llm import queries
from meterhouse.llm.quality_rules import (
    THRESHOLDS,
    Threshold,
    evaluate_quality_rules,
    filter_by_quality,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    prose,
    run_corpus_sql,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

FAILING_TEXT_BY_RULE = {
    "n_words": prose(1, 49),
    "mean_word_length": prose(2) + " " + "x" * 1000,
    "symbol_ratio": prose(3).replace(" ", " | ", 20),
    "capital_ratio": re.sub(r"\w{5,}", lambda match: match[0].upper(), prose(4)),
    "stop_word_ratio": " ".join(
        word for word in prose(5, 150).split() if len(word) > 4
    ),
    "repeat_word_ratio": f"{prose(6, 40)} {prose(6, 40)}",
    "dup_line_ratio": prose(7) + "\nmenu" * 4,
    "bullet_line_ratio": "".join(f"- {prose(seed, 20)}\n" for seed in range(5)),
    "ellipsis_line_ratio": "".join(f"{prose(seed, 20)}... \r\n" for seed in range(5)),
}


def counts(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(0)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices("ab  \n#é", k=size)) for size in range(200)
    ]
    rows = collect_by_id(
        evaluate_quality_rules(with_conflicting_columns(make_documents(spark, texts)))
    )
    assert [rows[i][1:6] for i in range(len(texts))] == [
        counts(text or "") for text in texts
    ]


def test_each_rule_rejects_only_its_failing_document(spark):
    assert list(FAILING_TEXT_BY_RULE) == [rule.measure for rule in THRESHOLDS]
    evaluated_df = evaluate_quality_rules(
        make_documents(spark, [*FAILING_TEXT_BY_RULE.values(), prose(1, 50)])
    )
    results = evaluated_df.orderBy("doc_id").select("failed_rules", "kept").collect()
    assert results == [*(([rule], False) for rule in FAILING_TEXT_BY_RULE), ([], True)]


def test_thresholds_are_inclusive_and_configurable(spark):
    documents_df = make_documents(spark, ["a", "a b", "a b c", "a b c d", None])
    filtered_df = filter_by_quality(documents_df, [Threshold("n_words", 2, 3)])
    assert sorted(collect_by_id(filtered_df)) == [1, 2]
    assert filter_by_quality(documents_df, []).count() == 5


def test_filter_preserves_duplicates_null_ids_and_conflicting_columns(spark):
    df = make_documents(
        spark, [prose(1), prose(1), prose(2), None, ""], [1, 1, None, 2, 3]
    )
    df = with_conflicting_columns(df)
    assert_same_rows(filter_by_quality(df), df.where("length(text) > 0"))
    assert filter_by_quality(make_documents(spark, [])).collect() == []


def test_filter_tokenises_once_in_jvm_without_shuffle(spark, sample_dir, capsys):
    filter_by_quality(spark.read.parquet(f"{sample_dir}/documents.parquet")).explain()
    plan = capsys.readouterr().out
    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count(r"[^\x20\x09-\x0D]+, 0)") == 1


def test_quality_rules_query_matches_reference_sql_and_labels(spark, sample_dir):
    result = queries.quality_rules(spark, sample_dir).toArrow()
    expected = run_corpus_sql(sample_dir, crosscheck.sql("text_counts"))
    assert_same_rows(result.select(expected.column_names), expected)
    labelled_pdf = result.to_pandas().merge(
        pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    )
    assert not labelled_pdf[labelled_pdf.base_failed].kept.any()
    base_passed_pdf = labelled_pdf[~labelled_pdf.base_failed]
    assert (base_passed_pdf.kept == (base_passed_pdf.quality == 1)).mean() > 0.99
