"""Rule-based quality filtering: a table of thresholds, compiled into one Spark projection."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_count,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from meterhouse.llm.columns import WORD_PATTERN, let, text_or_empty, extract_words
from meterhouse.llm.grams import ngram_hashes, hash_part, unpack_index, pack_indexes


@dataclass(frozen=True)
class Threshold:
    """Inclusive bounds that a document's measure (a count or one of `RATIOS`) must satisfy."""

    measure: str
    lowest: float = -inf
    highest: float = inf


THRESHOLDS = (
    Threshold("n_words", lowest=50),
    Threshold("mean_word_length", lowest=2.5, highest=12),
    Threshold("symbol_ratio", highest=0.1),
    Threshold("capital_ratio", highest=0.4),
    Threshold("stop_word_ratio", lowest=0.03),
    Threshold("repeat_word_ratio", highest=0.5),
    Threshold("dup_line_ratio", highest=0.5),
    Threshold("bullet_line_ratio", highest=0.9),
    Threshold("ellipsis_line_ratio", highest=0.3),
)

# Each ratio's numerator and denominator.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by at this have from are or not
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch
    de la le et les des en un du une que est pour qui dans par pas au sur avec à il
    de la que el en y los se del las un por con no una su para es al lo como
    """.split())

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3


def evaluate_quality_rules(
    documents: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's `doc_id`, counts, `failed_rules` (out-of-range measures) and `kept` flag.

    Each row's full text is evaluated independently, without a shuffle, so duplicate rows get the
    same result and null ids are preserved. Null text is treated as empty: all its counts and ratios
    are 0. Columns other than `doc_id` and `text` are ignored. Empty input gives an empty result.
    """
    failed = _failed_rules(thresholds)
    return documents.select("doc_id", _text_counts(stop_words)).select(
        "*", failed.alias("failed_rules"), (size(failed) == 0).alias("kept")
    )


def filter_by_quality(
    documents: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality_rules`, with all input columns unchanged."""
    with_counts = documents.select(struct("*").alias("row"), _text_counts(stop_words))
    return with_counts.filter(size(_failed_rules(thresholds)) == 0).select("row.*")


def _failed_rules(thresholds: Sequence[Threshold]) -> Column:
    def resolve_measure(measure: str) -> Column:
        return (
            zeroifnull(try_divide(*RATIOS[measure]))
            if measure in RATIOS
            else col(measure)
        )

    failures = [
        when(
            ~resolve_measure(rule.measure).between(rule.lowest, rule.highest),
            rule.measure,
        )
        for rule in thresholds
    ]
    return array_compact(array(*failures).cast("array<string>"))


def _text_counts(stop_words: Collection[str]) -> Column:
    """Compute all counts in one Spark generator, so a later filter does not re-tokenise the text."""
    text = text_or_empty()
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_counts(tokenised: Column) -> Column:
        words = tokenised["words"]
        lines = tokenised["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(stop_word_forms))
            ),
            "n_lines": size(lines),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(r"^\s*+[-*•]\s"))
            ),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    tokenised = struct(extract_words(text).alias("words"), lines.alias("lines"))
    return inline(transform(array(tokenised), compute_counts))


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams, sorting to make duplicates adjacent."""

    def build_ngram(index: Column) -> Column:
        phrase = concat_ws(
            " ", *(words[index + offset] for offset in range(REPEAT_WINDOW))
        )
        return struct(phrase.alias("phrase"), index.alias("start"))

    def count_covered_words(sorted_ngrams: Column) -> Column:
        starts = _adjacent_duplicates(sorted_ngrams, lambda ngram: ngram["phrase"])[
            "start"
        ]
        positions = transform(
            starts, lambda start: sequence(start, start + (REPEAT_WINDOW - 1))
        )
        return size(array_distinct(flatten(positions)))

    # Integers sort much faster than strings, so only build strings for n-grams whose hash repeats.
    hashes = sort_array(pack_indexes(ngram_hashes(words, REPEAT_WINDOW)))
    candidates = let(
        hashes, lambda sorted_hashes: _adjacent_duplicates(sorted_hashes, hash_part)
    )
    ngrams = transform(
        candidates, lambda candidate: build_ngram(unpack_index(candidate))
    )
    return let(sort_array(ngrams), count_covered_words)


def _adjacent_duplicates(
    sorted_items: Column, key: Callable[[Column], Column]
) -> Column:
    def is_duplicate(item: Column, i: Column) -> Column:
        return key(item).isin(
            key(get(sorted_items, i - 1)), key(get(sorted_items, i + 1))
        )

    return F.filter(sorted_items, is_duplicate)
