"""Generate reviewed job files from a batch of natural-language requests.

The caller supplies the agents. Each step is a single pass over the pending requests, and its
responses are materialized before the next step reads them to avoid repeating model calls. These
invariants hold regardless of agent output:

- An existing job is modified only by a request that names it, and only through search-and-replace
  edits, so any text that an edit does not match is preserved.
- Each job is modified by at most one request per batch.
- Files are stored only if they parse and the review confirms that the request is met with no
  critical issues.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.assistant import replies
from showtally.assistant.agents import Agents, extract_job_name
from showtally.assistant.syntax import find_unparsable_files
from showtally.functions.json_values import (
    is_field_true,
    get_array_field,
    get_string_array_field,
    with_json_object,
)
from showtally.functions.text import is_blank
from showtally.operators.aggregates import latest_per_key, union_all
from showtally.operators.joins import join_lookup
from showtally.retrieval.index import KnowledgeIndex
from showtally.sinks.upsert import HASH_BUCKETS, UpsertTable, hash_bucket_expr
from showtally.workspace import materialize

APPLIED = "applied"
FAILED = "failed"
UNRESOLVED = "unresolved"
CONFLICT = "conflict"

_FAULTS_SCHEMA = "array<struct<file: string, issue: string, suggestion: string>>"
_FILES_SCHEMA = "array<struct<filename: string, content: string>>"


def job_files(
    spark: SparkSession, path: str, buckets: int = HASH_BUCKETS
) -> UpsertTable:
    """Open the table holding each job file's current version and originating request ID."""
    schema = "filename string, content string, request_id bigint"
    return UpsertTable(spark, path, schema, hash_bucket_expr("filename", buckets))


def handle_requests(
    requests: DataFrame,
    agents: Agents,
    index: KnowledgeIndex,
    files_table: UpsertTable,
    max_fixes: int = 2,
) -> DataFrame:
    """Retrieve context, generate specs, then build and review the requested jobs.

    Builds that fail review are retried up to ``max_fixes`` times.

    Returns each request's ``status`` and ``reason``. Only ``applied`` requests have their
    ``files_changed`` upserted into ``files_table`` and indexed. An ``unresolved`` request needs
    clarification from its author, and one in ``conflict`` can be resubmitted in a later batch.
    """
    if max_fixes < 0:
        raise ValueError(f"max_fixes must not be negative, not {max_fixes}")
    stored_files = files_table.read().withColumn(
        "job_name", extract_job_name(F.col("filename"))
    )
    jobs = materialize(_get_known_jobs(stored_files, index))
    specs = materialize(
        _admit(_generate_specs(_with_context(requests, index, jobs), agents), jobs)
    )

    files_by_job = stored_files.groupBy("job_name").agg(
        F.sort_array(F.collect_list(F.struct("filename", "content"))).alias("before")
    )
    original_files = F.coalesce("before", F.array().cast(_FILES_SCHEMA))
    pending = (
        specs.where(F.col("status").isNull())
        .join(files_by_job, "job_name", "left")
        .select(
            "request_id",
            "request_text",
            "job_name",
            "spec",
            original_files.alias("before"),
        )
        .withColumns(
            {"files": F.col("before"), "faults": F.array().cast(_FAULTS_SCHEMA)}
        )
    )
    attempts = []
    while len(attempts) <= max_fixes and not (attempts and pending.isEmpty()):
        attempt = _review_builds(_build_jobs(pending, agents), agents)
        attempts.append(attempt.withColumn("fix_rounds", F.lit(len(attempts))))
        pending = attempt.where("problem IS NULL AND size(faults) > 0").select(
            *pending.columns
        )

    passed = F.col("problem").isNull() & (F.size("faults") == 0)
    results = latest_per_key(
        union_all(attempts), ["request_id"], ["fix_rounds"]
    ).select(
        "request_id",
        "job_name",
        F.when(passed, APPLIED).otherwise(FAILED).alias("status"),
        F.when(
            ~passed, F.coalesce("problem", F.array_join("faults.issue", "; "))
        ).alias("reason"),
        "fix_rounds",
        F.when(passed, F.array_except("files", "before")).alias("changed"),
    )
    results = materialize(results)
    changed_files = results.select(F.inline("changed"), "request_id")
    index.replace_files(changed_files)
    files_table.upsert(changed_files, ["filename"])

    rejected = specs.where(F.col("status").isNotNull()).select(*results.columns[:4])
    results = results.withColumn("files_changed", F.col("changed.filename")).drop(
        "changed"
    )
    return results.unionByName(rejected, allowMissingColumns=True)


def _get_known_jobs(stored_files: DataFrame, index: KnowledgeIndex) -> DataFrame:
    """Return every stored or indexed job, with the count and request IDs of its stored files."""
    indexed_jobs = index.read().select(
        extract_job_name(F.col("filename")).alias("job_name")
    )
    combined = stored_files.unionByName(indexed_jobs, allowMissingColumns=True).dropna(
        subset="job_name"
    )
    return combined.groupBy("job_name").agg(
        F.count("filename").alias("stored_files"),
        F.collect_set("request_id").alias("made_for"),
    )


def _with_context(
    requests: DataFrame, index: KnowledgeIndex, jobs: DataFrame
) -> DataFrame:
    """Add similar chunks and the jobs that each request references by job name or filename."""
    queries = requests.selectExpr(
        "request_id AS query_id", "request_text AS query_text"
    )
    context = index.answer(queries).selectExpr("query_id AS request_id", "context")
    tokens = F.regexp_extract_all(F.lower("request_text"), F.lit(r"\w+(?:\.\w+)?"), 0)
    names = F.array_distinct(
        F.transform(tokens, lambda token: F.coalesce(extract_job_name(token), token))
    )
    job_lookup = jobs.groupBy(F.lower("job_name").alias("name")).agg(
        F.collect_list("job_name").alias("jobs")
    )
    named_jobs = (
        join_lookup(
            requests.select("request_id", F.explode(names).alias("name")),
            job_lookup,
            "name",
        )
        .groupBy("request_id")
        .agg(F.sort_array(F.flatten(F.collect_list("jobs"))).alias("named_jobs"))
    )
    enriched = requests.join(context, "request_id").join(
        named_jobs, "request_id", "left"
    )
    return enriched.withColumn("named_jobs", F.coalesce("named_jobs", F.array()))


def _generate_specs(requests: DataFrame, agents: Agents) -> DataFrame:
    reply = agents.analyse(F.struct("request_text", "context", "named_jobs"))
    specs = _with_parsed_reply(requests, reply).select(
        "request_id",
        "requested_at",
        "request_text",
        "named_jobs",
        F.struct(*replies.spec_columns()).alias("spec"),
        get_string_array_field("object", "questions").alias("questions"),
    )
    return materialize(specs.withColumn("job_name", F.col("spec.job_name")))


def _admit(specs: DataFrame, jobs: DataFrame) -> DataFrame:
    """Validate requests, setting ``status`` and ``reason`` on those rejected before the build."""

    def reject_if(condition: Column, status: str, reason: Column | str) -> Column:
        return F.when(condition, _literal_struct(status=status, reason=reason))

    spec_type = F.col("spec.spec_type")
    job_name = F.col("job_name")
    is_update = spec_type == "existing"
    is_named = F.array_contains("named_jobs", job_name)
    is_valid_spec = spec_type.isin("new", "existing") & job_name.rlike(r"\A\w+\z")
    validation_error = F.coalesce(
        reject_if(is_blank(F.col("request_text")), UNRESOLVED, "the request is blank"),
        reject_if(
            F.array_size("questions") > 0, UNRESOLVED, F.array_join("questions", " ")
        ),
        reject_if(
            ~is_valid_spec.eqNullSafe(True),
            UNRESOLVED,
            "there is no usable specification",
        ),
        reject_if(
            F.array_contains("made_for", F.col("request_id")),
            CONFLICT,
            "already applied",
        ),
        reject_if(
            ~is_update & F.col("stored_files").isNotNull(),
            CONFLICT,
            "the name is taken",
        ),
        reject_if(is_update & ~is_named, UNRESOLVED, "name the job to change"),
        reject_if(
            is_update & (F.col("stored_files") == 0),
            UNRESOLVED,
            "its files are not stored",
        ),
    )
    validated = join_lookup(specs, jobs, "job_name", "left").withColumn(
        "refusal", validation_error
    )
    earliest_id = F.min_by("request_id", F.struct("requested_at", "request_id")).alias(
        "earliest"
    )
    earliest_per_job = (
        validated.where(F.col("refusal").isNull()).groupBy("job_name").agg(earliest_id)
    )
    conflict_reason = F.format_string("request %s concerns the same job", "earliest")
    rejection = F.coalesce(
        "refusal",
        reject_if(F.expr("earliest != request_id"), CONFLICT, conflict_reason),
    )
    return join_lookup(validated, earliest_per_job, "job_name", "left").select(
        *specs.columns,
        rejection["status"].alias("status"),
        rejection["reason"].alias("reason"),
    )


def _build_jobs(jobs: DataFrame, agents: Agents) -> DataFrame:
    """Apply the build agent's changes to ``files`` and record any build error in ``problem``."""
    builds = _with_parsed_reply(
        jobs, agents.build(F.struct("spec", "files", "faults"))
    ).select(
        *jobs.columns,
        replies.build_status().alias("build_status"),
        _extract_records("files", "filename", "content").alias("created"),
        _extract_records("edits", "filename", "old", "new").alias("edits"),
    )
    updated_files = F.concat(F.transform("files", _apply_edits), "created")
    builds = materialize(builds).withColumn("after", updated_files)
    filenames = F.col("after.filename")
    has_unrelated_file = F.exists(
        filenames, lambda name: ~extract_job_name(name).eqNullSafe(F.col("job_name"))
    )
    edits_unknown_file = F.size(F.array_except("edits.filename", "files.filename")) > 0
    has_failed_edit = F.exists("after", lambda file: file["content"].isNull())
    build_error = (
        F.when(
            ~F.col("build_status").eqNullSafe("success"), "the build did not succeed"
        )
        .when(
            has_unrelated_file | edits_unknown_file,
            "the build touches files that are not the job's",
        )
        .when(
            F.size(F.array_distinct(filenames)) < F.size(filenames),
            "the build replaces a whole file",
        )
        .when(has_failed_edit, "an edit does not match exactly one place")
        .when(F.col("after") == F.col("before"), "the build changes nothing")
    )
    updated_jobs = builds.withColumns({"problem": build_error, "files": F.col("after")})
    return updated_jobs.select(*jobs.columns, "problem")


def _apply_edits(file: Column) -> Column:
    """Apply a file's edits in order, returning null content unless each matches exactly once."""

    def apply_edit(content: Column, edit: Column) -> Column:
        first_pos = F.position(edit["old"], content)
        second_pos = F.position(edit["old"], content, first_pos + 1)
        is_unique_match = (edit["old"] != "") & (first_pos > 0) & (second_pos == 0)
        return F.when(is_unique_match, F.replace(content, edit["old"], edit["new"]))

    file_edits = F.filter("edits", lambda edit: edit["filename"] == file["filename"])
    return file.withField(
        "content", F.aggregate(file_edits, file["content"], apply_edit)
    )


def _review_builds(builds: DataFrame, agents: Agents) -> DataFrame:
    """Review each build that has no ``problem`` and overwrite ``faults`` with the findings."""

    def make_fault(file: Column | str, issue: str) -> Column:
        return _literal_struct(file=file, issue=issue, suggestion="")

    valid_builds = builds.where(F.col("problem").isNull()).withColumn(
        "broken", find_unparsable_files("files")
    )
    unmet_fault = F.when(
        ~is_field_true("object", "meets_request"),
        make_fault("", "the request is not met"),
    )
    faults = F.concat(
        _extract_records("critical", "file", "issue", "suggestion"),
        F.transform(
            "broken", lambda name: make_fault(name, "a file has a syntax error")
        ),
        F.array_compact(F.array(unmet_fault)),
    )
    reviewed = _with_parsed_reply(
        valid_builds, agents.review(F.struct("request_text", "spec", "files"))
    )
    reviewed = reviewed.withColumn("faults", faults).select(*builds.columns)
    return materialize(reviewed.unionByName(builds.where(F.col("problem").isNotNull())))


def _literal_struct(**fields: Column | str) -> Column:
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def _with_parsed_reply(df: DataFrame, reply: Column) -> DataFrame:
    return with_json_object(df.withColumn("reply", reply), "reply")


def _extract_records(array_field: str, *fields: str) -> Column:
    items = F.coalesce(get_array_field("object", array_field), F.array())
    return F.transform(
        items, lambda item: F.struct(*replies.extract_string_fields(item, *fields))
    )
