"""Quality rules that compare each document with a reference distribution for its language.

A reference has two histograms: character classes and the language's most frequent words. A
document fails if either of its own histograms is too far from the reference by Jensen-Shannon
distance. The rules are pure SQL expressions, so evaluating a document requires no shuffle.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtally.functions.text import bind
from showtally.llm.words import WORD_PATTERN
from showtally.operators.joins import join_lookup
from showtally.operators.ranking import first_n_per_group
from showtally.operators.tasks import ensure_min_parallelism
from showtally.workspace import materialize

REPEAT_WINDOW = 5

_START_OFFSET_MASK = 2**31 - 1
_SYMBOLS = "#*$%&|<>"

# Character classes: lowercase or caseless letters; uppercase letters; digits and prose punctuation.
# All other characters in a word fall into a final catch-all class.
_LOWERCASE_LETTERS = r"a-z\p{Ll}\p{Lo}\p{Lm}\p{M}"
_OTHER_CLASSES = (r"\p{Lu}\p{Lt}", r"""\p{N}.,;:'"()\p{Pd}\p{Pi}\p{Pf}。、，""")
_CLASS_COUNT = len(_OTHER_CLASSES) + 2

# Listing the letters explicitly lets the regex engine match the class with one table lookup.
_PLAIN_ASCII_PATTERN = f"[ {string.ascii_lowercase}]+"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a document. Distances range from 0 (identical histograms) to 1."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_character_distance: float = 0.22
    max_word_distance: float = 0.28
    # Shorter documents skip the corresponding histogram comparison.
    min_characters_to_compare: int = 200
    min_words_to_compare: int = 50


def language_references(
    docs: DataFrame, vocabulary_size: int = 16, min_words: int = 2000
) -> DataFrame:
    """Compute the reference ``class_shares``, ``vocabulary`` and ``word_shares`` for each ``lang``.

    The vocabulary lists the most frequent words; the last word share covers all other words.
    Documents with a null language are excluded, as are those with more than one symbol or
    exclamation mark per ten words, so that junk does not bias the reference. A language with fewer
    than ``min_words`` remaining words gets no reference.
    """
    docs_df = ensure_min_parallelism(docs.select("lang", "text")).where(
        F.col("lang").isNotNull()
    )
    text = F.col("text")
    docs_df = _with_columns_evaluated_once(
        docs_df,
        words=_words(_normalize_and_pad_whitespace(text)),
        symbols=_count(text, _SYMBOLS + "!"),
    )
    prose_df = docs_df.where(10 * F.col("symbols") <= F.size("words"))
    # Characters are classified once per distinct word instead of once per occurrence.
    word_counts_df = materialize(
        prose_df.select("lang", F.explode("words").alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    classified_df = _with_columns_evaluated_once(
        word_counts_df, unusual=_strip_lowercase_and_spaces(F.col("word"))
    )
    classified_df = _with_columns_evaluated_once(
        classified_df, classes=_char_class_counts(F.length("word"), F.col("unusual"))
    )
    class_totals = [
        F.sum(F.col("classes")[i] * F.col("count")) for i in range(_CLASS_COUNT)
    ]
    total_chars = F.sum(F.length("word") * F.col("count"))
    language_stats_df = classified_df.groupBy("lang").agg(
        F.sum("count").alias("words"),
        F.array(*(total / total_chars for total in class_totals)).alias("class_shares"),
    )

    lowercase_df = word_counts_df.where(
        F.col("word").rlike(rf"\A[{_LOWERCASE_LETTERS}]+\z")
    )
    top_words_df = first_n_per_group(
        lowercase_df, [F.desc("count"), "word"], vocabulary_size, ["lang"]
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("row_num", "word", "count")))
    vocabulary_df = top_words_df.groupBy("lang").agg(
        ranked_words.alias("ranked"), F.sum("count").alias("covered")
    )
    histogram = F.array_append(F.col("ranked.count"), F.col("words") - F.col("covered"))
    return (
        language_stats_df.where(F.col("words") >= min_words)
        .join(vocabulary_df, "lang", "left")
        .select(
            "lang",
            "class_shares",
            F.col("ranked.word").alias("vocabulary"),
            F.transform(histogram, lambda count: count / F.col("words")).alias(
                "word_shares"
            ),
        )
    )


def evaluate_documents(
    docs: DataFrame,
    references: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each row's ``doc_id``, counts, ``base_failed``, ``kept``, distances and ``reason``.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that
    duplicate an earlier line) and ``n_repeat_words`` (words in 5-grams that occur more than once).
    The base rules reject a text that has too few words or too many repeated words; a null text has
    no words. A distance is null, and its rule is skipped, if the text is too short or its language
    is null or has no reference. Duplicate rows and null ids are evaluated like any other row, extra
    columns are ignored, and an empty input gives an empty result.
    """
    evaluated_df = _apply_quality_rules(
        docs.select("doc_id", "text", "lang"), references, thresholds
    )
    return evaluated_df.select("row.doc_id", *evaluated_df.columns[1:])


def filter_by_quality_rules(
    docs: DataFrame,
    references: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_documents``, with all their columns."""
    return (
        _apply_quality_rules(docs, references, thresholds).where("kept").select("row.*")
    )


def _apply_quality_rules(
    docs: DataFrame, references: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    df = ensure_min_parallelism(docs).select(F.struct("*").alias("row"), "lang")
    df = join_lookup(df, references, "lang", "left")
    text = F.coalesce("row.text", F.lit(""))
    padded_text, words, non_lowercase, window_keys = map(
        F.col, ("spaced", "words", "unusual", "keys")
    )
    df = _with_columns_evaluated_once(df, spaced=_normalize_and_pad_whitespace(text))
    df = _with_columns_evaluated_once(
        df, words=_words(padded_text), unusual=_strip_lowercase_and_spaces(padded_text)
    )
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    df = _with_columns_evaluated_once(df, keys=F.sort_array(bind(hashes, _window_keys)))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": _count(non_lowercase, _SYMBOLS),
        "n_dup_lines": _count_duplicate_lines(text),
        "n_repeat_words": _count_repeated_words(words, window_keys),
    }
    df = _with_columns_evaluated_once(
        df,
        **{name: count.cast("long") for name, count in counts.items()},
        word_counts=_vocabulary_word_counts(
            padded_text, F.size(words), F.col("vocabulary")
        ),
    )
    df = _with_columns_evaluated_once(
        df, class_counts=_char_class_counts(F.col("word_chars"), non_lowercase)
    )
    df = _with_columns_evaluated_once(
        df,
        character_distance=F.when(
            F.col("word_chars") >= max(thresholds.min_characters_to_compare, 1),
            jensen_shannon_distance(
                *map(F.col, ("class_counts", "word_chars", "class_shares"))
            ),
        ),
        word_distance=F.when(
            F.col("n_words") >= max(thresholds.min_words_to_compare, 1),
            jensen_shannon_distance(
                *map(F.col, ("word_counts", "n_words", "word_shares"))
            ),
        ),
    )
    is_too_short = F.col("n_words") < thresholds.min_words
    is_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > thresholds.max_repeat_percent * F.col("n_words")
    reason = (
        F.when(is_too_short, "too_short")
        .when(is_repetitive, "repetitive")
        .when(
            F.col("character_distance") > thresholds.max_character_distance,
            "unusual_characters",
        )
        .when(F.col("word_distance") > thresholds.max_word_distance, "unusual_words")
    )
    return df.select(
        "row",
        *counts,
        (is_too_short | is_repetitive).alias("base_failed"),
        reason.isNull().alias("kept"),
        "character_distance",
        "word_distance",
        reason.alias("reason"),
    )


def jensen_shannon_distance(
    counts: Column, total: Column, reference_probs: Column
) -> Column:
    """Return the base-2 distance between a histogram of ``total`` samples and a reference.

    A sample drawn from the reference itself diverges by about (bins - 1) / (8 * total) nats. This
    sampling bias is subtracted so that one threshold works for both short and long documents.
    """

    def bin_divergence(count: Column, reference_prob: Column) -> Column:
        observed_prob = count / total
        mixture_prob = (observed_prob + reference_prob) / 2
        return (
            sum(
                F.when(p > 0, p * F.ln(p / mixture_prob)).otherwise(0)
                for p in (observed_prob, reference_prob)
            )
            / 2
        )

    divergence = F.aggregate(
        F.zip_with(counts, reference_probs, bin_divergence),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    sampling_bias = (F.size(reference_probs) - 1) / (8 * total)
    corrected_divergence = F.greatest(divergence - sampling_bias, F.lit(0.0))
    return F.when(
        reference_probs.isNotNull(), F.sqrt(corrected_divergence / math.log(2))
    )


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator expression so that each is evaluated exactly once.

    The optimizer would inline a plain projection into every downstream filter and lambda using it.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.withColumn("_values", values).select(
        *df.columns, F.inline(F.array("_values"))
    )


def _normalize_and_pad_whitespace(text: Column) -> Column:
    """Replace each ASCII whitespace character with a space and pad both ends with a space."""
    return F.concat(F.lit(" "), F.regexp_replace(text, r"[\x09-\x0D]", " "), F.lit(" "))


def _words(padded_text: Column) -> Column:
    return F.array_remove(F.split(padded_text, " "), "")


def _count(text: Column, char_class: str) -> Column:
    return F.regexp_count(text, F.lit(f"[{char_class}]"))


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def _window_keys(hashes: Column) -> Column:
    """Return a key per word window: its hash in the high bits, its start offset in the low bits."""

    def build_key(start: Column) -> Column:
        window_hash = hashes[start]
        for shift in range(1, REPEAT_WINDOW):
            window_hash = window_hash.bitwiseXOR(
                F.shiftleft(hashes[start + shift], shift)
            )
        return window_hash.bitwiseAND(~_START_OFFSET_MASK) + start

    last_start = F.size(hashes) - REPEAT_WINDOW
    return F.transform(
        F.when(last_start >= 0, F.sequence(F.lit(0), last_start)), build_key
    )


def _count_repeated_words(words: Column, sorted_keys: Column) -> Column:
    """Count the words in repeated windows, comparing text only where adjacent keys share a hash."""

    def pair_if_same_hash(key: Column, next_key: Column) -> Column:
        return F.when(
            key.bitwiseOR(_START_OFFSET_MASK) >= next_key, F.array(key, next_key)
        )

    def keep_duplicates(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_window, next_window = (
                F.get(sorted_windows, index + step)["window"] for step in (-1, 1)
            )
            return entry["window"].isin(prev_window, next_window)

        return F.filter(sorted_windows, is_duplicate)

    def key_to_window(key: Column) -> Column:
        start = key.bitwiseAND(_START_OFFSET_MASK).cast("int")
        window = F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return F.struct(window.alias("window"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(starts, count_new_words), F.lit(0), lambda acc, x: acc + x
        )

    same_hash_pairs = F.array_compact(
        F.zip_with(
            sorted_keys, F.slice(sorted_keys, 2, F.size(sorted_keys)), pair_if_same_hash
        )
    )
    candidates = F.transform(
        F.array_distinct(F.flatten(same_hash_pairs)), key_to_window
    )
    duplicates = bind(F.sort_array(candidates), keep_duplicates)
    return F.coalesce(
        bind(F.sort_array(duplicates["start"]), count_covered_words), F.lit(0)
    )


def _strip_lowercase_and_spaces(text: Column) -> Column:
    """Remove spaces and lowercase or caseless letters so that later scans have less text to read."""
    return F.regexp_replace(
        F.regexp_replace(text, _PLAIN_ASCII_PATTERN, ""), f"[{_LOWERCASE_LETTERS}]+", ""
    )


def _char_class_counts(total_chars: Column, non_lowercase: Column) -> Column:
    class_counts = [_count(non_lowercase, char_class) for char_class in _OTHER_CLASSES]
    return F.array(
        total_chars - F.length(non_lowercase),
        *class_counts,
        F.length(non_lowercase) - sum(class_counts),
    )


def _vocabulary_word_counts(
    padded_text: Column, total_words: Column, vocabulary: Column
) -> Column:
    """Return the count of each vocabulary word, followed by the out-of-vocabulary count."""

    def build_histogram(matches: Column) -> Column:
        word_counts = F.transform(
            vocabulary, lambda w: F.size(matches) - F.size(F.array_remove(matches, w))
        )
        return F.array_append(word_counts, total_words - F.size(matches))

    vocabulary_pattern = F.concat(
        F.lit(r" (\Q"), F.array_join(vocabulary, r"\E|\Q"), F.lit(r"\E)(?= )")
    )
    return bind(
        F.regexp_extract_all(padded_text, vocabulary_pattern, 1), build_histogram
    )
