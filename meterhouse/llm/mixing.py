"""Sample a corpus to target token shares by iterative proportional fitting (Deming and Stephan).

Tokens are summed per cell (a combination of source, language and topic). Raking that table to each
margin in turn yields per-cell sampling probabilities that satisfy all targets simultaneously.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    concat,
    greatest,
    lit,
    pmod,
    regexp_count,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from meterhouse.llm.columns import (
    WORD_PATTERN,
    document_key,
    text_or_empty,
    extract_words,
)
from meterhouse.llm.raking import Margin, plan_in_memory, plan_in_tables
from meterhouse.llm.tables import scratch_table, skew_safe_join

# Above this limit, cells are neither collected nor broadcast. The probabilities are unaffected.
MAX_BROADCAST_CELLS = 200_000

TOKEN_SHARE = 0.5
TOPICS = 8


def keyword_topic(text: Column, n_topics: int = TOPICS) -> Column:
    """Derive a proxy topic for unlabelled corpora by bucketing the MinHash of a text's long words.

    The more long words two texts share, the more likely they are to get the same topic. Texts with
    no long words get a null topic.
    """
    hashes = transform(extract_words(text, r"\p{L}{7,}"), lambda word: xxhash64(word))
    return concat(lit("topic"), pmod(array_min(hashes), lit(n_topics)).cast("string"))


def default_margins() -> list[Margin]:
    """Return the source, language and keyword topic margins, each with square-root smoothing."""
    topic = Margin("topic", keyword_topic(text_or_empty()))
    return [Margin("source", col("source")), Margin("lang", col("lang")), topic]


def calibrate(
    documents: DataFrame,
    margins: Sequence[Margin],
    token_share: float = TOKEN_SHARE,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each row's `doc_id`, categories, `n_tokens`, `probability` and `selected` flag.

    The expected sample size is `token_share` of all tokens. Token counts come from `tokens` and
    default to word counts. Sampling is without replacement: a category too small for its target is
    included in full and the others cover the shortfall. Conflicting targets are met on a
    best-effort basis, with the first margin taking priority.

    Selection uses a hash of id, text and `seed`, so it is deterministic across retries and
    repartitioning, and duplicate rows get the same result. Null and empty texts have no tokens, and
    a cell with no tokens has probability 0. Other columns are ignored. Empty input gives an empty
    result.
    """
    flagged = _draw_sample(documents, margins, token_share, tokens, seed)
    return flagged.select("row.doc_id", "cell.*", "n_tokens", "probability", "selected")


def sample_mixture(
    documents: DataFrame,
    margins: Sequence[Margin],
    token_share: float = TOKEN_SHARE,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the rows selected by `calibrate`, with all input columns unchanged."""
    return (
        _draw_sample(documents, margins, token_share, tokens, seed)
        .filter("selected")
        .select("row.*")
    )


def _draw_sample(
    documents: DataFrame,
    margins: Sequence[Margin],
    token_share: float,
    tokens: Column | None,
    seed: int,
) -> DataFrame:
    if not 0 < token_share <= 1:
        raise ValueError("the share of tokens to sample must be above 0 and at most 1")
    names = [margin.name.lower() for margin in margins]
    if not names or len(set(names)) < len(names):
        raise ValueError(
            "a mixture needs at least one margin, and each needs a name of its own"
        )
    tokens = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN)) if tokens is None else tokens
    )
    categories = (
        margin.category.cast("string").alias(margin.name) for margin in margins
    )
    rows = documents.select(
        struct("*").alias("row"),
        struct(*categories).alias("cell"),
        greatest(tokens.cast("long"), lit(0)).alias("n_tokens"),
        (shiftrightunsigned(xxhash64(document_key(), lit(seed)), 11) / 2.0**53).alias(
            "lot"
        ),
    )
    cells = scratch_table(
        rows.groupBy("cell").agg(F.sum("n_tokens").alias("tokens")), "cells"
    )
    if cells.count() <= MAX_BROADCAST_CELLS:
        sampling_plan = plan_in_memory(cells, margins, token_share)
        joined = rows.join(broadcast(sampling_plan), "cell", "left")
    else:
        sampling_plan = plan_in_tables(cells, margins, token_share)
        joined = skew_safe_join(rows, sampling_plan, ["cell"], col("lot"), "left")
    return joined.withColumn("selected", col("lot") < col("probability"))
