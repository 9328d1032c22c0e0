"""Parse raw model replies into typed tables.

A reply should be one JSON object, but may be wrapped in prose, truncated or wrongly typed. Its
object is the text from the first ``{`` to the last ``}``, if that is valid JSON. Malformed replies
never fail a job. Replayed rows are exact duplicates; they are dropped last, once projection has
narrowed the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtally.functions.json_values import (
    get_array_length,
    get_array_field,
    get_string_array_field,
    get_string_field,
    with_json_object,
)

ANALYST, BUILDER, QA = "analyst", "builder", "qa"

# Ids reflect arrival order rather than event time, so they only break ties between equal timestamps.
REPLY_ORDER = ("replied_at", "reply_id")

# Error messages recorded for unparsable replies.
SPEC_PARSE_ERROR = "Could not parse analyst response"
BUILD_PARSE_ERROR = "Could not parse builder response"
BUILD_NO_JSON_ERROR = "No JSON found in builder response"

# Maps each severity to the JSON array field that holds its findings in a review.
FINDING_FIELDS_BY_SEVERITY = {
    "critical": "critical",
    "warning": "warnings",
    "suggestion": "suggestions",
}


def parse_replies(replies: DataFrame, agent: str | None = None) -> DataFrame:
    """Add the brace-delimited ``span`` and parsed ``object``, optionally filtering to one agent."""
    return with_json_object(
        replies.where(F.col("agent") == agent) if agent else replies, "reply"
    )


def label_parse_status(replies: DataFrame) -> DataFrame:
    """Label each reply as ``ok``, ``recovered``, ``malformed`` or ``no_json``."""
    is_json_only = F.btrim("reply", F.lit(" \t\n\r")) == F.col("span")
    status = (
        F.when(F.col("span").isNull(), "no_json")
        .when(~_is_parsed(), "malformed")
        .when(is_json_only, "ok")
        .otherwise("recovered")
    )
    return parse_replies(
        replies.select("reply_id", "agent", "reply").distinct()
    ).select(
        "reply_id",
        "agent",
        status.alias("parse_status"),
        F.when(_is_parsed(), F.col("span")).alias("json_text"),
        "reply",
    )


def spec_columns() -> list[Column]:
    """Return column expressions for the fields of a job specification."""
    return [
        _string_column("type").alias("spec_type"),
        _string_column("pipeline_name").alias("job_name"),
        get_string_array_field("object", "input_tables").alias("input_tables"),
        *map(
            _string_column,
            ("output_table", "schedule", "logic", "language", "existing_file"),
        ),
        get_string_array_field("object", "assumptions").alias("assumptions"),
        _string_column("explanation"),
    ]


def job_specs(replies: DataFrame) -> DataFrame:
    """Return one specification per analyst reply. Unparsable replies keep their raw text."""
    return (
        parse_replies(replies, ANALYST)
        .select(
            "reply_id",
            "request_id",
            *spec_columns(),
            F.when(~_is_parsed(), SPEC_PARSE_ERROR).alias("error"),
            F.when(~_is_parsed(), F.col("reply")).alias("raw"),
        )
        .distinct()
    )


def build_status() -> Column:
    """Return the status reported by the builder, or ``error`` if the reply is unparsable."""
    return _parsed_or_default(_string_column("status"), "error")


def build_results(replies: DataFrame) -> DataFrame:
    """Return one result per builder reply. Unparsable replies become error records."""
    files = get_string_array_field("object", "files_created")
    parse_error = F.when(F.col("span").isNull(), BUILD_NO_JSON_ERROR).otherwise(
        BUILD_PARSE_ERROR
    )
    return (
        parse_replies(replies, BUILDER)
        .select(
            "reply_id",
            "request_id",
            "fix_round",
            build_status().alias("status"),
            _parsed_or_default(_string_column("pipeline_name"), "").alias("job_name"),
            _parsed_or_default(files, F.array()).alias("files_created"),
            _parsed_or_default(_string_column("summary"), "").alias("summary"),
            _parsed_or_default(_string_column("error"), parse_error).alias("error"),
        )
        .distinct()
    )


def verdict() -> Column:
    """Return the review verdict. Any critical finding fails it, regardless of its stated status."""
    has_critical = get_array_length("object", "critical") > 0
    return _parsed_or_default(F.when(has_critical, "fail").otherwise("pass"), "error")


def finding_counts() -> list[Column]:
    """Return one column per severity with the review's finding count."""
    return [
        get_array_length("object", name).alias(f"{severity}_count")
        for severity, name in FINDING_FIELDS_BY_SEVERITY.items()
    ]


def review_verdicts(replies: DataFrame) -> DataFrame:
    """Return one row per review with its derived verdict and its stated status."""
    stated_status = _parsed_or_default(_string_column("overall_status"), "error")
    return (
        parse_replies(replies, QA)
        .select(
            "reply_id",
            "request_id",
            "fix_round",
            _string_column("pipeline_name").alias("job_name"),
            verdict().alias("verdict"),
            stated_status.alias("stated_status"),
            stated_status.eqNullSafe(verdict()).alias("agrees"),
            *finding_counts(),
            _parsed_or_default(_string_column("summary"), F.col("reply")).alias(
                "summary"
            ),
        )
        .distinct()
    )


def extract_string_fields(item: Column, *names: str) -> list[Column]:
    """Extract the named fields of an array element, using "" for missing or non-string values."""
    return [
        F.coalesce(get_string_field(item, name), F.lit("")).alias(name)
        for name in names
    ]


def explode_findings(replies: DataFrame, *columns: str) -> DataFrame:
    """Return one row per review finding, with ``reply_id``, ``severity`` and ``finding_index``.

    ``columns`` selects additional output from the reply's own columns, ``job_name``, ``file``,
    ``issue`` and ``suggestion``.
    """
    findings_by_severity = F.map_from_arrays(
        F.lit(list(FINDING_FIELDS_BY_SEVERITY)),
        F.array(
            *(
                get_array_field("object", name)
                for name in FINDING_FIELDS_BY_SEVERITY.values()
            )
        ),
    )
    return (
        parse_replies(replies, QA)
        .withColumn("job_name", _string_column("pipeline_name"))
        .select("*", F.explode(findings_by_severity).alias("severity", "listed"))
        .select("*", F.posexplode("listed").alias("finding_index", "finding"))
        .select(
            "*", *extract_string_fields(F.col("finding"), "file", "issue", "suggestion")
        )
        .select("reply_id", "severity", "finding_index", *columns)
        .distinct()
    )


def _is_parsed() -> Column:
    return F.col("object").isNotNull()


def _parsed_or_default(value: Column, default: Column | str) -> Column:
    return F.when(_is_parsed(), value).otherwise(default)


def _string_column(name: str) -> Column:
    return get_string_field("object", name).alias(name)
