"""The assistant's three agent roles and their LLM-backed implementation.

Each role maps a column of tasks to a column of reply texts, so Spark runs it for all requests at
once. The replies are parsed the same way as logged replies, and may also be malformed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import Protocol

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# A job consists of four files, each named with the job name plus one of these suffixes.
JOB_FILE_SUFFIXES = (".sql", "_dag.py", "_config.yml", "_notebook.py")

_JSON_RESPONSE_INSTRUCTION = "Answer with one JSON object and nothing else."

ANALYST_INSTRUCTIONS = f"""\
Specify the report job that request_text asks for. context quotes similar files from the knowledge
base, and named_jobs lists the known jobs that the request names. {_JSON_RESPONSE_INSTRUCTION}
Its string members are type (new or existing), pipeline_name (snake case), output_table, schedule
(cron), logic, language, existing_file and explanation; input_tables and assumptions are lists.
If the request is unclear, do not guess, but put what must be asked in the list questions."""

BUILDER_INSTRUCTIONS = f"""\
Make files, which holds the job's whole current files, do what spec asks, and mend the problems
listed in faults. A job has four files, named by the job and {", ".join(JOB_FILE_SUFFIXES)}. {_JSON_RESPONSE_INSTRUCTION}
Its members are status (success or error); files, a list of objects with filename and content for
files that do not exist yet; and edits, a list of objects with filename, old and new, each of which
replaces text that occurs exactly once in an existing file."""

REVIEW_INSTRUCTIONS = f"""\
Check files against request_text and spec for syntax, logic and cost. {_JSON_RESPONSE_INSTRUCTION}
Its member meets_request is true only if the files do all that was asked. Its lists critical (must
be fixed), warnings and suggestions hold objects with file, issue and suggestion."""


def extract_job_name(filename: Column) -> Column:
    """Extract the job name from a filename, or return null if it does not match the job pattern."""
    pattern = rf"\A(\w+?)(?:{'|'.join(map(re.escape, JOB_FILE_SUFFIXES))})\z"
    return F.nullif(F.regexp_extract(filename, pattern, 1), F.lit(""))


class Agents(Protocol):
    """Interface for the three roles. The prompts above define each role's input and output."""

    def analyse(self, task: Column) -> Column: ...

    def build(self, task: Column) -> Column: ...

    def review(self, task: Column) -> Column: ...


class ModelAgents:
    """Implements all three roles with ``complete``, which maps a batch of prompts to replies.

    ``complete`` runs on the executors and is called again if a Spark task is retried.
    """

    def __init__(self, complete: Callable[[list[str]], Sequence[str | None]]) -> None:
        @F.pandas_udf("string")
        def complete_batch(prompts: pd.Series) -> pd.Series:
            return pd.Series(complete(prompts.tolist()), dtype=object)

        self._ask = complete_batch.asNondeterministic()

    def analyse(self, task: Column) -> Column:
        return self._reply(ANALYST_INSTRUCTIONS, task)

    def build(self, task: Column) -> Column:
        return self._reply(BUILDER_INSTRUCTIONS, task)

    def review(self, task: Column) -> Column:
        return self._reply(REVIEW_INSTRUCTIONS, task)

    def _reply(self, instructions: str, task: Column) -> Column:
        return self._ask(F.concat(F.lit(f"{instructions}\n\n"), F.to_json(task)))
