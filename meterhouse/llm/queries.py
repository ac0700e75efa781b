"""Queries that apply each operator to a corpus, a directory of the following Parquet tables.

`documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic),
`pages` (page_id, url, html) and `benchmark` (item_id, text).
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from meterhouse.llm.columns import assign_fold
from meterhouse.llm.decontamination import measure_contamination
from meterhouse.llm.identifiers import DETECTORS
from meterhouse.llm.katz_scoring import score_documents
from meterhouse.llm.katz_training import train_katz
from meterhouse.llm.mixing import calibrate, default_margins
from meterhouse.llm.quality_classifier import score_quality, train_quality_classifier
from meterhouse.llm.quality_rules import evaluate_quality_rules
from meterhouse.llm.sanitisation import find_personal_data, masking_edits
from meterhouse.llm.simhash import near_duplicate_groups
from meterhouse.llm.site_templates import extract_main_text
from meterhouse.llm.tables import scratch_table
from meterhouse.llm.token_trees import Vocabulary, apply_edits, build_trees
from meterhouse.llm.toxicity import score_toxicity, train_toxicity_classifier
from meterhouse.llm.word_ids import encode
from meterhouse.sources.archive import Archive


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens before and after masking its identifiers."""
    documents = Archive(spark, data_dir).read("documents")
    vocabulary = Vocabulary.read(spark)
    trees = scratch_table(build_trees(documents, vocabulary), "token-trees")
    return apply_edits(trees, masking_edits(documents), vocabulary).selectExpr(
        "doc_id",
        "n_tokens_before AS n_tokens",
        "n_edits",
        "n_tokens AS n_tokens_masked",
        "n_encoded_chars AS n_reencoded_chars",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    return extract_main_text(Archive(spark, data_dir).read("pages")).select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_templates",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and rule results.

    `base_failed` flags documents that are too short or too repetitive.
    """
    evaluated = evaluate_quality_rules(Archive(spark, data_dir).read("documents"))
    return evaluated.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", lit(["n_words", "repeat_word_ratio"])).alias(
            "base_failed"
        ),
        "kept",
        concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(Archive(spark, data_dir).read("documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap and a digest of the matching item ids."""
    corpus = Archive(spark, data_dir)
    return measure_contamination(
        corpus.read("documents"), corpus.read("benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier, holding out a fifth of the ids, and score every document."""
    corpus = Archive(spark, data_dir)
    held_out = assign_fold(5).eqNullSafe(0)
    return _train_and_classify(
        corpus, "quality", held_out, train_quality_classifier, score_quality, 0.3
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier, holding out a third of the ids, and score every document."""
    corpus = Archive(spark, data_dir)
    held_out = assign_fold(3).eqNullSafe(1)
    return _train_and_classify(
        corpus, "toxic", held_out, train_toxicity_classifier, score_toxicity, 0.7
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and outcome.

    The sample targets a more balanced mixture containing half of the tokens.
    """
    return calibrate(Archive(spark, data_dir).read("documents"), default_margins())


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz model trained on 6/7 of the ids."""
    held_out = assign_fold(7).eqNullSafe(2)
    corpus = encode(Archive(spark, data_dir).read("documents"), learn=~held_out)
    model = train_katz(corpus)
    return score_documents(corpus, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.words.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the personal data in each document.

    Returns identifier counts by kind, a digest of the identifier spans, and all spans as a string.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return concat_ws(",", parts)

    return find_personal_data(Archive(spark, data_dir).read("documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in DETECTORS
        ),
        sha2(format_spans(filter_spans(*DETECTORS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def _train_and_classify(
    corpus: Archive,
    label_col: str,
    held_out: Column,
    train: Callable,
    score: Callable,
    threshold: float,
) -> DataFrame:
    documents = corpus.read("documents").select("doc_id", "text")
    labels = (
        corpus.read("labels")
        .filter(~held_out)
        .select("doc_id", col(label_col).alias("label"))
    )
    return score(documents, train(documents, labels)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    )
