"""Detect benchmark contamination in training documents using winnowing (Schleimer et al., 2003).

In each window of words, only the k-gram with the minimum hash is kept as a fingerprint. Identical
windows select the same k-gram, so joining documents to the benchmark on fingerprint finds every
shared window using about a quarter of the k-grams. Each fingerprint match is then expanded into
candidate windows, which are verified by exact comparison. Uses only built-in Spark SQL functions.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    flatten,
    greatest,
    inline,
    least,
    left,
    lit,
    posexplode,
    regexp_count,
    regexp_extract,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zeroifnull,
)

from meterhouse.llm.columns import (
    document_key,
    let,
    sequence_from_one,
    text_or_empty,
    extract_words,
)
from meterhouse.llm.grams import (
    ngram_hashes,
    unpack_index,
    rolling_reduce,
    pack_indexes,
)
from meterhouse.llm.tables import broadcast_if_small, scratch_table, skew_safe_join
from meterhouse.operators.frames import union_all

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5

# Words consist of ASCII letters, digits and any non-ASCII characters. Separators are listed
# individually so that Java tests them with a single bitmap, rather than one call per range.
_SEPARATORS = "".join(
    f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
WORD_PATTERN = f"[^{_SEPARATORS}]+"


def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `item_ids` and `contaminated` for each input row.

    A window is `window_words` consecutive words of a benchmark item (`item_id`, `text`), or the
    whole item if it is shorter. Matching ignores ASCII case. `n_hit` counts the document's words
    covered by any matching window, and `item_ids` lists the matched items as sorted strings. A
    document is contaminated if it has matches covering at least `min_hit_percent` of its words.

    Null and empty texts have no words and match nothing. Duplicate documents and null ids each
    produce a row. Duplicate items count once; items with a null id match but are not listed.
    Other columns are ignored. If the benchmark is empty, no document is contaminated.
    """
    overlaps = _overlap_stats(documents, benchmark, window_words)
    word_counts = documents.select(
        document_key().alias("key"), _word_count().alias("n_words")
    )
    return word_counts.join(
        broadcast_if_small(overlaps.drop("n_words")), "key", "left"
    ).select(
        "key.doc_id",
        "n_words",
        zeroifnull("n_hit").alias("n_hit"),
        coalesce("item_ids", array().cast("array<string>")).alias("item_ids"),
        coalesce(_is_contaminated(min_hit_percent), lit(False)).alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop the rows that `measure_contamination` flags, preserving all input columns."""
    flagged = _overlap_stats(documents, benchmark, window_words).filter(
        _is_contaminated(min_hit_percent)
    )
    keyed_docs = documents.select(struct("*").alias("row"), document_key().alias("key"))
    return keyed_docs.join(broadcast_if_small(flagged), "key", "left_anti").select(
        "row.*"
    )


def find_shared_passages(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the maximal runs of words matched by `measure_contamination`, for review or removal.

    Each row has `doc_id`, `start` and `end` (code points, end exclusive), `n_words`, the verbatim
    `passage`, and the matched `item_ids`. Overlapping or adjacent windows are merged into one
    passage. Duplicate documents are reported once, and documents without matches produce no rows.
    Nulls, other columns and empty tables are handled as in `measure_contamination`.
    """
    hit_words = _find_window_matches(documents, benchmark, window_words).select(
        "key", explode(_window_positions()).alias("position"), "item_id"
    )
    hit_words = hit_words.groupBy("key", "position").agg(
        collect_set("item_id").alias("item_ids")
    )
    hit_words = scratch_table(hit_words, "hit-words")
    keys = broadcast_if_small(
        scratch_table(hit_words.select("key").distinct(), "quoting-documents")
    )
    matched_docs = documents.select(document_key().alias("key"), "text").join(
        keys, "key", "left_semi"
    )

    rank = row_number().over(Window.partitionBy("key").orderBy("position"))
    runs = _words_with_offsets(matched_docs.distinct()).join(
        hit_words, ["key", "position"]
    )
    runs = runs.withColumn("run", col("position") - rank).groupBy("key", "run")
    pieces = sort_array(collect_list(struct("position", "piece")))["piece"]
    return runs.agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        count("*").alias("n_words"),
        left(concat_ws("", pieces), F.max("end") - F.min("start")).alias("passage"),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
    ).select("key.doc_id", "start", "end", "n_words", "passage", "item_ids")


def winnow(words: Column, span: int) -> Column:
    """Return fingerprints with positions. Texts sharing a run of `span` words share a fingerprint."""
    ngram_size = (span + 1) // 2

    def select_fingerprints(hashes: Column) -> Column:
        def to_fingerprint(packed_min: Column) -> Column:
            index = unpack_index(packed_min)
            return struct(
                hashes[index].alias("fingerprint"), (index + 1).alias("position")
            )

        minima = rolling_reduce(
            pack_indexes(hashes), span - ngram_size + 1, lambda a, b: least(a, b)
        )
        return transform(array_distinct(minima), to_fingerprint)

    return let(ngram_hashes(words, ngram_size), select_fingerprints)


def _overlap_stats(
    documents: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return `key`, `n_words`, `n_hit` and `item_ids` for each document with a matching window."""
    hit_positions = array_distinct(flatten(collect_set(_window_positions())))
    matches = _find_window_matches(documents, benchmark, window_words)
    overlaps = matches.groupBy("key").agg(
        F.max("n_words").cast("long").alias("n_words"),
        size(hit_positions).cast("long").alias("n_hit"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    return scratch_table(overlaps, "benchmark-overlaps")


def _find_window_matches(
    documents: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return the document `key`, `item_id`, `start` and `length` of each window match."""
    if window_words < 1:
        raise ValueError("a window has at least one word")
    windows = scratch_table(
        _benchmark_windows(benchmark, window_words), "benchmark-windows"
    )
    spans = sorted(row.span for row in windows.select("span").distinct().collect())
    candidates = _find_candidate_spans(documents, windows, spans or [window_words])

    def extract_phrases(words: Column) -> Column:
        def add_phrase(candidate: Column) -> Column:
            phrase = concat_ws(
                " ", F.slice(words, candidate["start"], candidate["length"])
            )
            return candidate.withField("phrase", phrase).withField(
                "n_words", size(words)
            )

        return transform("places", add_phrase)

    keyed_docs = documents.select(document_key().alias("key"), "text")
    candidate_phrases = keyed_docs.join(broadcast_if_small(candidates), "key").select(
        "key", inline(let(_normalised_words(), extract_phrases))
    )
    return skew_safe_join(
        candidate_phrases, windows, ["phrase", "length"], struct("key", "start")
    )


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's windows as `phrase` and `length`, with the `span` used to winnow them.

    Documents are winnowed once per distinct span, so short items are bucketed into shared spans
    and looked up by their first 1, 2, 4, 8, ... words.
    """

    def build_windows(words: Column) -> Column:
        starts = sequence_from_one(greatest(size(words) - (window_words - 1), lit(1)))
        return transform(starts, lambda start: F.slice(words, start, window_words))

    length = size("words")
    spans = [window_words, *(1 << power for power in range(window_words.bit_length()))]
    return (
        benchmark.select(
            "item_id", explode(let(_normalised_words(), build_windows)).alias("words")
        )
        .filter(length > 0)
        .select(
            col("item_id").cast("string").alias("item_id"),
            concat_ws(" ", "words").alias("phrase"),
            length.alias("length"),
            greatest(*(when(length >= span, span) for span in spans)).alias("span"),
        )
        .distinct()
    )


def _find_candidate_spans(
    documents: DataFrame, windows: DataFrame, spans: list[int]
) -> DataFrame:
    """Return candidate windows as `places` (start, length) per document with a fingerprint match.

    A fingerprint stores its offsets within windows, but not which windows it came from. A phrase
    shared by thousands of items therefore costs no more per document than a unique one.
    """

    def fingerprint_windows(span: int) -> DataFrame:
        fingerprints = let(
            F.slice(split("phrase", " "), 1, span), lambda words: winnow(words, span)
        )
        return windows.filter(col("span") == span).select(
            "length", inline(fingerprints)
        )

    benchmark_fingerprints = (
        union_all([fingerprint_windows(span) for span in spans])
        .groupBy("fingerprint")
        .agg(
            collect_set(struct(col("position").alias("offset"), "length")).alias(
                "around"
            )
        )
    )
    winnowed = let(
        _normalised_words(),
        lambda words: concat(*(winnow(words, span) for span in spans)),
    )
    keyed_docs = documents.select(document_key().alias("key"), "text")
    hits = skew_safe_join(
        keyed_docs.select("key", inline(winnowed)),
        scratch_table(benchmark_fingerprints, "benchmark-fingerprints"),
        ["fingerprint"],
        struct("key", "position"),
    )
    candidates = (
        hits.select("key", "position", inline("around"))
        .withColumn("start", col("position") - col("offset") + 1)
        .filter("start >= 1")
        .groupBy("key")
        .agg(collect_set(struct("start", "length")).alias("places"))
    )
    return scratch_table(candidates, "fingerprint-hits")


def _words_with_offsets(texts: DataFrame) -> DataFrame:
    """Return each word's `position`, `start`, `end` and `piece` (word plus trailing separators)."""
    pieces = texts.select(
        "key",
        F.length("text").alias("n_chars"),
        extract_words(col("text"), f"{WORD_PATTERN}[{_SEPARATORS}]*").alias("pieces"),
    ).select("key", "n_chars", posexplode("pieces").alias("index", "piece"))
    suffix_length = F.sum(F.length("piece")).over(
        Window.partitionBy("key").orderBy(desc("index"))
    )
    with_start = pieces.withColumn("start", col("n_chars") - suffix_length)
    end = col("start") + F.length(regexp_extract("piece", WORD_PATTERN, 0))
    return with_start.withColumns({"position": col("index") + 1, "end": end})


def _window_positions() -> Column:
    return sequence("start", col("start") + col("length") - 1)


def _normalised_words() -> Column:
    return extract_words(
        translate(text_or_empty(), ascii_uppercase, ascii_lowercase), WORD_PATTERN
    )


def _word_count() -> Column:
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def _is_contaminated(min_hit_percent: int) -> Column:
    return 100 * col("n_hit") >= min_hit_percent * col("n_words")
