"""Entry points that run the assistant's jobs on a directory of input tables.

``folder`` is a job's output location and defaults to a new folder in the shared workspace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from showtally.assistant import changes, lineage, progress, replies, saved_jobs
from showtally.sinks.whole import replace_table
from showtally.sources.schemas import REPLIES, REQUESTS, SAVED_FILES
from showtally.sources.tables import load
from showtally.workspace import unique_run_folder


def extract_json_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each reply with its parse status and extract its JSON object."""
    return replies.label_parse_status(load(spark, data_dir, REPLIES))


def load_job_specs(spark: SparkSession, data_dir: str, folder: str = "") -> DataFrame:
    """Write the analyst's replies to a typed table of job specifications."""
    specs = replies.job_specs(load(spark, data_dir, REPLIES))
    folder = folder or unique_run_folder(spark, "job_specs")
    return replace_table(specs, folder)


def load_build_results(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Write the builder's replies to a typed table of build results."""
    results = replies.build_results(load(spark, data_dir, REPLIES))
    folder = folder or unique_run_folder(spark, "build_results")
    return replace_table(results, folder)


def load_review_verdicts(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Write the reviews to a table of verdicts and finding counts."""
    verdicts = replies.review_verdicts(load(spark, data_dir, REPLIES))
    folder = folder or unique_run_folder(spark, "review_verdicts")
    return replace_table(verdicts, folder)


def flatten_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per finding, with its severity, file, issue and suggestion."""
    columns = ("request_id", "job_name", "file", "issue", "suggestion")
    return replies.explode_findings(load(spark, data_dir, REPLIES), *columns)


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current status of each request."""
    return progress.get_request_outcomes(
        load(spark, data_dir, REQUESTS), load(spark, data_dir, REPLIES)
    )


def fix_round_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the resolved, remaining and introduced critical findings for each fix round."""
    return progress.compute_fix_progress(load(spark, data_dir, REPLIES))


def audit_claimed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each file that a build claims to have created was actually saved."""
    saves = load(spark, data_dir, SAVED_FILES)
    return progress.verify_claimed_files(load(spark, data_dir, REPLIES), saves)


def list_saved_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the saved files with their save counts, ranked by filename within each folder."""
    return saved_jobs.build_file_listing(load(spark, data_dir, SAVED_FILES))


def audit_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines each save kept, added and removed relative to the file's previous version."""
    return changes.compute_file_changes(load(spark, data_dir, SAVED_FILES))


def inspect_saved_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report current job files that are missing, blank, unparsable or inconsistent with the spec."""
    saves = load(spark, data_dir, SAVED_FILES)
    return saved_jobs.validate_jobs(load(spark, data_dir, REPLIES), saves)


def recurring_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 review issues per severity, ranked by request count."""
    return progress.find_recurring_issues(load(spark, data_dir, REPLIES))


def table_lineage_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct and transitive downstream tables of each table in the job specs."""
    return lineage.compute_transitive_closure(load(spark, data_dir, REPLIES))


def table_refresh_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each table in the job specs a refresh wave, flagging those blocked by a cycle."""
    return lineage.compute_refresh_order(load(spark, data_dir, REPLIES))
