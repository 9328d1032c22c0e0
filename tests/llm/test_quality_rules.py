import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from showtally.llm import quality_rules
from showtally.llm.quality_rules import (
    evaluate_documents,
    filter_by_quality_rules,
    language_references,
)
from tests.llm.corpus import (
    COMMON_WORDS,
    generate_low_quality_text,
    text,
    with_conflicting_columns,
    words_of,
)
from tests.support import make_df, get_executed_plan, tuples

SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def references(spark):
    rng = random.Random(0)
    rows = [(0, text(rng, 400, lang), lang) for lang in COMMON_WORDS for _ in range(40)]
    rows += [
        (0, generate_low_quality_text(rng, 4000, kind), "en")
        for kind in ("symbols", "shouting", "listing")
    ]
    rows += [(0, "too little text", "fr"), (0, text(rng, 3000), None), (0, None, "en")]
    return language_references(make_df(spark, SCHEMA, rows))


def expected_base_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_references_list_most_frequent_words_and_ignore_low_quality_text(references):
    references_by_lang = {row.lang: row for row in references.collect()}
    assert references_by_lang.keys() == COMMON_WORDS.keys()
    for lang, row in references_by_lang.items():
        assert (
            row.vocabulary[:2] == COMMON_WORDS[lang][:2] and row.class_shares[-1] == 0
        )
        assert sum(row.word_shares) == pytest.approx(1) == sum(row.class_shares)


def test_base_counts_match_python_reference_on_edge_case_texts(spark, references):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "a\n", "\n", " \n", "😀", "<#", "\r", "\xa0", "\x0b"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)]
    text_at_repetition_threshold = (
        "a b c d e " + " ".join(map(str, range(40))) + " a b c d e"
    )
    texts += [None, "", "a " * 6, text_at_repetition_threshold, text(rng, 60_000) * 2]
    rows = [(n, body, rng.choice(["en", None, "xx"])) for n, body in enumerate(texts)]
    rows += [rows[0], (None, "no id", "en")]
    docs_df = with_conflicting_columns(
        make_df(spark, SCHEMA, rows), "kept", "n_words", "vocabulary"
    )
    evaluated_df = evaluate_documents(docs_df, references)
    actual = Counter(tuples(evaluated_df, *evaluated_df.columns[:7]))
    assert actual == Counter(
        (doc_id, *expected_base_counts(body)) for doc_id, body, _ in rows
    )
    assert evaluated_df.where("base_failed AND kept OR kept IS NULL").isEmpty()


def test_filters_outlier_documents_unless_exempt(spark, references):
    rng = random.Random(2)
    cases = [(text(rng, size), "en", None) for size in (12, 50, 60, 100, 300, 3000) * 8]
    cases += [
        (generate_low_quality_text(rng, 300, "symbols"), "en", "unusual_characters"),
        (generate_low_quality_text(rng, 300, "shouting"), "en", "unusual_characters"),
        (text(rng, 300, "de"), "en", "unusual_words"),
        (text(rng, 300, "de"), "de", None),
        (generate_low_quality_text(rng, 12, "symbols"), "en", None),
        (text(rng, 40, "de"), "en", None),
        (text(rng, 300), "fr", None),
        (text(rng, 300), None, None),
        (text(rng, 9), "en", "too_short"),
        (text(rng, 50) * 3, "en", "repetitive"),
    ]
    docs_df = make_df(
        spark, SCHEMA, [(n, body, lang) for n, (body, lang, _) in enumerate(cases)]
    )
    reasons = tuples(evaluate_documents(docs_df, references), "doc_id", "reason")
    assert reasons == [(n, reason) for n, (*_, reason) in enumerate(cases)]

    docs_df = with_conflicting_columns(docs_df, "kept", "reason")
    filtered_df = filter_by_quality_rules(docs_df, references)
    assert filtered_df.columns == docs_df.columns
    assert tuples(filtered_df, "doc_id", "kept") == [
        (n, "clash") for n, reason in reasons if not reason
    ]
    plan = get_executed_plan(filtered_df).partition("== Initial Plan ==")[0]
    assert plan.count("array_remove(split(") == 1
    assert "Python" not in plan and "hashpartitioning" not in plan


def test_jensen_shannon_distance_corrects_for_sampling_bias(spark):
    def entropy(probabilities):
        return -sum(p * math.log2(p) for p in probabilities if p)

    divergence = (
        entropy([0.4, 0.35, 0.25]) - (entropy([0.8, 0.2]) + entropy([0.5, 0.5])) / 2
    )
    arguments = F.lit([800, 200, 0]), F.lit(1000), F.lit([0.0, 0.5, 0.5])
    distance = (
        spark.range(1)
        .select(quality_rules.jensen_shannon_distance(*arguments))
        .first()[0]
    )
    assert distance == pytest.approx(math.sqrt(divergence - 2 / 8000 / math.log(2)))


def test_empty_input_returns_empty_result(spark):
    docs_df = make_df(spark, SCHEMA, [])
    assert evaluate_documents(docs_df, language_references(docs_df)).isEmpty()
