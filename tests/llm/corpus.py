"""Helpers for generating test documents. All text is synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.llm.words import WORD_PATTERN
from tests.support import make_df

COMMON_WORDS = {
    "en": "the of and to a in is that it for was on with as be by".split(),
    "de": "der die und in den von zu das sich mit des auf für ist im nicht".split(),
}
_SYLLABLES = "an ble ch de ea er ha in ké lo mi nd on pa re sh st ti ung wa".split()


def generate_prose(rng: random.Random, num_words: int, lang: str = "en") -> list[str]:
    """Generate random words, about a third of them stop words, with sentence casing and periods."""
    common_words = COMMON_WORDS[lang]
    words, at_sentence_boundary = [], True
    for _ in range(num_words):
        if rng.random() < 1 / 3:
            word = rng.choices(
                common_words, [1 / (rank + 1) for rank in range(len(common_words))]
            )[0]
        else:
            word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = word.capitalize() if at_sentence_boundary else word
        at_sentence_boundary = rng.random() < 0.08
        words.append(word + "." * at_sentence_boundary)
    return words


def text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    return " ".join(generate_prose(rng, num_words, lang))


def generate_low_quality_text(rng: random.Random, num_words: int, kind: str) -> str:
    """Generate text with one of four quality defects, selected by ``kind``."""
    words = generate_prose(rng, num_words)
    return {
        "symbols": " ".join(word + rng.choice("#$%&*") * 3 for word in words),
        "shouting": " ".join(word.upper() + "!!" for word in words),
        "listing": " | ".join(word for word in words if len(word) > 4),
        "stutter": " ".join(word for word in words[: num_words // 3] for _ in range(3)),
    }[kind]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edited = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited[index] = f"x{rng.getrandbits(40)}"
    return edited


def words_of(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def documents(spark: SparkSession, rows) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal or output columns."""
    return df.withColumns(
        {name: F.lit("clash") for name in ("row", "rows", "words", *names)}
    )
