"""Licence detection by digest lookup on normalised text.

Text is normalised to remove differences that do not affect the licence, loosely following the SPDX
matching guidelines. The digests of the full text and of each line are then joined to the digests of
known licences and notices. Matching is exact, so a licence with a modified clause does not match.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.functions.text import bind
from showtally.llm.licence_texts import iter_known_texts
from showtally.operators.joins import join_lookup
from showtally.operators.tasks import ensure_min_parallelism

# Licence kinds, ordered from least to most restrictive.
LICENCE_KINDS = ("permissive", "copyleft", "restricted")

# Maps each spelling variant to its canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authorisation": "authorization",
    "authorised": "authorized",
    "centre": "center",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "licencing": "licensing",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "organisation": "organization",
    "per cent": "percent",
    "programme": "program",
    "recognise": "recognize",
    "share alike": "sharealike",
    "sub license": "sublicense",
    "sublicence": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}

# In a copyright notice, "copyright" is directly followed by a symbol, a year or a year placeholder.
# This distinguishes it from a line of licence text that happens to start with the same word.
_COPYRIGHT_LINE_PATTERN = (
    r"^[^\p{L}\p{N}]{0,20}?"
    r"(?:copyright[\s:]*(?:\(c\)|©|\d{4}|[\[<{]y)|©|\(c\)\s*\d{4})(?!.*licen[cs]ed under).{0,200}$"
)
_LIST_MARKER_PATTERN = r"^[^\p{L}\p{N}]*+(?:\d{1,2}|[a-z])[.)]\s"
_SEPARATOR_PATTERN = r"[^a-z\p{L}\p{N}]+"
_ALL_RIGHTS_RESERVED = "all rights reserved"


def normalize_lines(text: Column) -> Column:
    """Split text into lines of lower-case words, removing copyright lines and list markers."""

    def clean_line(line: Column) -> Column:
        line = F.regexp_replace(
            F.regexp_replace(line, _LIST_MARKER_PATTERN, ""), "&+", " and "
        )
        return F.trim(F.regexp_replace(line, _SEPARATOR_PATTERN, " "))

    def normalize_line(line: Column) -> Column:
        # "All rights reserved" is the only part of a copyright line relevant to the licence.
        rights_notice = F.when(
            line.contains(_ALL_RIGHTS_RESERVED), _ALL_RIGHTS_RESERVED
        ).otherwise("")
        return F.when(line.rlike(_COPYRIGHT_LINE_PATTERN), rights_notice).otherwise(
            clean_line(line)
        )

    return F.array_remove(
        F.transform(F.split(F.lower(text), r"[\r\n]"), normalize_line), ""
    )


def _digest(text: Column) -> Column:
    def normalize_spelling(text: Column) -> Column:
        replaced = text
        for variant, canonical in EQUIVALENT_SPELLINGS.items():
            replaced = F.replace(replaced, F.lit(variant), F.lit(canonical))
        # A single regex check at word starts lets most texts skip all the replacements.
        has_variant = F.concat(F.lit(" "), text).rlike(
            f" (?:{'|'.join(EQUIVALENT_SPELLINGS)})"
        )
        return F.when(has_variant, replaced).otherwise(text)

    return F.unhex(F.sha2(bind(text, normalize_spelling), 256))


def _licence_body(lines: Column) -> Column:
    """Concatenate the lines, dropping "all rights reserved" unless it is the only content.

    Above a licence, that phrase is part of the copyright notice rather than the licence terms.
    """
    body = F.nullif(
        F.array_join(F.array_remove(lines, _ALL_RIGHTS_RESERVED), " "), F.lit("")
    )
    return F.coalesce(body, F.array_join(lines, " "))


def load_standard_licences(spark: SparkSession) -> DataFrame:
    """Return the built-in ``licence``, ``kind`` and ``text`` rows. Add rows to recognise more."""
    return spark.createDataFrame(
        pa.table(list(zip(*iter_known_texts())), ["licence", "kind", "text"])
    )


def scan_licences(docs: DataFrame, known_licences: DataFrame) -> DataFrame:
    """Return sorted ``licences``, their strictest ``kind`` and ``is_licence_text`` per ``doc_id``.

    ``is_licence_text`` is true when the full text matches, rather than just a line. Unmatched
    documents, including null or empty ones, get no licences and a null kind. Rows with the same id,
    including null, are treated as one document and their matches are combined. A text registered
    under several licence names returns all of them. Extra columns are ignored, and empty input
    returns an empty result.
    """
    known_licences = known_licences.select(
        "*", bind(normalize_lines(F.col("text")), _licence_body).alias("_words")
    )
    known_licences = known_licences.where(F.col("_words") != "")
    strictness = F.array_position(F.lit(list(LICENCE_KINDS)), F.col("kind"))
    known_digests = known_licences.groupBy(
        _digest(F.col("_words")).alias("digest")
    ).agg(
        F.collect_set("licence").alias("names"), F.max(strictness).alias("strictness")
    )

    def prepend_full_text(lines: Column) -> Column:
        return F.array_prepend(lines, _licence_body(lines))

    lines = normalize_lines(F.coalesce("text", F.lit("")))
    texts = ensure_min_parallelism(docs.select("doc_id", "text"))
    segments = texts.select(
        "doc_id", F.posexplode(bind(lines, prepend_full_text)).alias("line", "words")
    )
    segments = segments.select(
        "doc_id", "line", _digest(F.col("words")).alias("digest")
    )
    is_full_text = F.col("line") == 0
    is_match = F.col("names").isNotNull()
    matches = join_lookup(segments, known_digests, "digest", "left").where(
        is_full_text | is_match
    )

    def aggregate_matches(agg_func, column: str) -> Column:
        """Aggregate over full-text matches if there are any, otherwise over line matches."""
        full_text_agg = agg_func(F.when(is_full_text, F.col(column)))
        return F.when(is_licence_text, full_text_agg).otherwise(agg_func(column))

    is_licence_text = F.bool_or(is_full_text & is_match)
    names = aggregate_matches(F.collect_set, "names")
    max_strictness = aggregate_matches(F.max, "strictness")
    return matches.groupBy("doc_id").agg(
        F.sort_array(F.array_distinct(F.flatten(names))).alias("licences"),
        F.get(F.lit(list(LICENCE_KINDS)), max_strictness.cast("int") - 1).alias("kind"),
        is_licence_text.alias("is_licence_text"),
    )
