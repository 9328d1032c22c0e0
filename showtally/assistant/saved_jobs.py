"""List saved job files and validate their latest versions against the job specifications."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtally.assistant.agents import JOB_FILE_SUFFIXES, extract_job_name
from showtally.assistant.replies import (
    ANALYST,
    REPLY_ORDER,
    parse_replies,
    spec_columns,
)
from showtally.assistant.syntax import find_unparsable_files
from showtally.functions.text import bind, is_blank
from showtally.operators.aggregates import latest_per_key
from showtally.operators.ranking import rank_position
from showtally.retrieval.index import get_latest_saves
from showtally.sources.file_tree import folder_for_filename


def build_file_listing(saves: DataFrame) -> DataFrame:
    """List the saved files with their save counts, ranked by filename within each folder."""
    files = saves.groupBy(
        folder_for_filename(F.col("filename")).alias("folder"), "filename"
    ).agg(F.count("*").alias("save_count"), F.max("saved_at").alias("last_saved_at"))
    return rank_position(files, None, ["filename"], by=["folder"])


def validate_jobs(replies: DataFrame, saves: DataFrame) -> DataFrame:
    """Run static checks on each job's files against its latest specification, without an LLM.

    Each row gives the violated ``rule`` and the file, table or schedule that it applies to.
    A job has at most one current file per suffix, so its files can be collected into one row.
    """
    specs = parse_replies(replies, ANALYST).select(*spec_columns(), *REPLY_ORDER)
    latest_specs = latest_per_key(
        specs.where(F.col("job_name").isNotNull()), ["job_name"], REPLY_ORDER
    )
    files = (
        get_latest_saves(saves.where(extract_job_name(F.col("filename")).isNotNull()))
        .groupBy(extract_job_name(F.col("filename")).alias("job_name"))
        .agg(F.collect_list(F.struct("filename", "content")).alias("files"))
    )
    jobs = latest_specs.join(files, "job_name", "left")
    jobs = jobs.withColumn("files", F.coalesce("files", F.array()))
    jobs = jobs.withColumn("unparsable", find_unparsable_files("files"))
    findings = bind(F.array_join("files.content", "\n"), _check_rules)
    return jobs.select("job_name", F.inline(findings))


def _check_rules(all_text: Column) -> Column:
    expected_files = F.array(
        *(F.concat("job_name", F.lit(suffix)) for suffix in JOB_FILE_SUFFIXES)
    )
    blank_files = F.filter("files", lambda file: is_blank(file["content"]))
    select_star_files = F.filter(
        "files", lambda file: file["content"].rlike(r"(?i)select[ \t\r\n]+\*")
    )
    identifiers = F.regexp_extract_all(all_text, F.lit(r"\w+(?:\.\w+)*+"), 0)
    missing_schedule = F.when(~all_text.contains(F.col("schedule")), F.col("schedule"))
    return F.concat(
        _rule_violations(
            "critical", "missing_file", F.array_except(expected_files, "files.filename")
        ),
        _rule_violations("critical", "blank_file", blank_files["filename"]),
        _rule_violations("critical", "syntax_error", F.col("unparsable")),
        _rule_violations(
            "critical",
            "output_not_named",
            F.array_except(F.array("output_table"), identifiers),
        ),
        _rule_violations(
            "warning", "input_not_named", F.array_except("input_tables", identifiers)
        ),
        _rule_violations("warning", "schedule_not_named", F.array(missing_schedule)),
        _rule_violations(
            "suggestion", "selects_all_columns", select_star_files["filename"]
        ),
    )


def _rule_violations(severity: str, rule: str, subjects: Column) -> Column:
    labels = F.lit(severity).alias("severity"), F.lit(rule).alias("rule")
    non_null_subjects = F.coalesce(F.array_compact(subjects), F.array())
    return F.transform(
        non_null_subjects, lambda subject: F.struct(*labels, subject.alias("subject"))
    )
