"""Request progress through the specification, build, review and fix stages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtally.assistant.replies import (
    ANALYST,
    BUILDER,
    QA,
    REPLY_ORDER,
    build_status,
    explode_findings,
    extract_string_fields,
    parse_replies,
    verdict,
)
from showtally.functions.json_values import (
    get_array_field,
    get_string_array_field,
    get_string_field,
)
from showtally.functions.text import normalize_ascii
from showtally.operators.aggregates import latest_per_key
from showtally.operators.ordered import with_preceding_max
from showtally.operators.ranking import first_n_per_group
from showtally.workspace import materialize


def get_request_outcomes(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Return each request's status from the latest reply of each agent, even if unparsable."""
    agent = F.col("agent")
    outcome = (
        F.when(agent == ANALYST, get_string_field("object", "pipeline_name"))
        .when(agent == BUILDER, build_status())
        .when(agent == QA, verdict())
    )

    def latest_outcome(agent_name: str) -> Column:
        return F.max(
            F.when(agent == agent_name, F.struct("fix_round", *REPLY_ORDER, "says"))
        )["says"]

    per_request = (
        parse_replies(replies)
        .select("request_id", "agent", "fix_round", *REPLY_ORDER, outcome.alias("says"))
        .distinct()
        .groupBy("request_id")
        .agg(
            latest_outcome(ANALYST).alias("job_name"),
            latest_outcome(BUILDER).alias("build_status"),
            latest_outcome(QA).alias("verdict"),
            F.count("*").alias("reply_count"),
            F.max("fix_round").alias("fix_rounds"),
            F.max("replied_at").alias("last_reply_at"),
        )
    )
    return (
        requests.select("request_id").join(per_request, "request_id", "left").fillna(0)
    )


def compute_fix_progress(replies: DataFrame) -> DataFrame:
    """Count the resolved, remaining and introduced critical findings for each fix round.

    Findings are keyed by file and issue. Each round's latest parsable review is compared with
    that of the nearest earlier round that has one.
    """
    critical_findings = F.transform(
        get_array_field("object", "critical"),
        lambda item: F.struct(*extract_string_fields(item, "file", "issue")),
    )
    keys = ["request_id", "fix_round"]
    reviews = (
        parse_replies(replies, QA)
        .where(F.col("object").isNotNull())
        .select(
            *keys,
            *REPLY_ORDER,
            F.coalesce(critical_findings, F.array()).alias("faults"),
        )
    )
    latest_reviews = materialize(latest_per_key(reviews, keys, REPLY_ORDER))
    with_previous = with_preceding_max(
        latest_reviews,
        "request_id",
        ["fix_round"],
        F.struct("fix_round", "faults"),
        "previous",
    )
    return with_previous.where(F.col("previous").isNotNull()).select(
        *keys,
        F.col("previous.fix_round").alias("previous_round"),
        F.array_size(F.array_except("previous.faults", "faults")).alias("resolved"),
        F.array_size(F.array_intersect("previous.faults", "faults")).alias("remaining"),
        F.array_size(F.array_except("faults", "previous.faults")).alias("introduced"),
    )


def verify_claimed_files(replies: DataFrame, saves: DataFrame) -> DataFrame:
    """Match each file a build claims to its latest save as of the reply, and report its status.

    This as-of join unions claims with saves and sorts them per filename, which avoids a
    many-to-many join on filenames that are saved and claimed very often.
    """
    filenames = F.array_compact(get_string_array_field("object", "files_created"))
    claims = parse_replies(replies, BUILDER).select(
        F.explode(filenames).alias("filename"),
        F.col("replied_at").alias("at"),
        "reply_id",
        "request_id",
    )
    version = F.struct(
        "saved_at", "save_id", "request_id", (F.col("content") == "").alias("empty")
    )
    versions = saves.select(
        "filename", F.col("saved_at").alias("at"), "save_id", version.alias("version")
    )
    timeline = materialize(claims.unionByName(versions, allowMissingColumns=True))

    # Saves have a null reply_id, so they sort before claims with the same timestamp.
    order_by = ["at", "reply_id", "save_id"]
    matched = with_preceding_max(
        timeline, "filename", order_by, F.col("version"), "found"
    )
    status = (
        F.when(F.col("found").isNull(), "missing")
        .when(F.col("found.empty"), "empty")
        .when(F.col("found.request_id") == F.col("request_id"), "saved")
        .otherwise("other_request")
    )
    return matched.where(F.col("reply_id").isNotNull()).select(
        "reply_id", "filename", "found.save_id", status.alias("status")
    )


def find_recurring_issues(replies: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the top issues per severity by request count, normalizing case and whitespace."""
    issues = explode_findings(replies, "request_id", "issue").withColumn(
        "issue", normalize_ascii("issue")
    )
    issue_counts = (
        issues.groupBy("severity", "issue")
        .agg(
            F.count_distinct("request_id").alias("request_count"),
            F.count("*").alias("finding_count"),
        )
        .where(F.col("issue") != "")
    )
    order_by = [F.desc("request_count"), F.desc("finding_count"), "issue"]
    return first_n_per_group(issue_counts, order_by, top_n, by=["severity"]).select(
        "severity", "row_num", "issue", "request_count", "finding_count"
    )
