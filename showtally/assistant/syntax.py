"""Syntax checks for a job's Python and YAML files. Files are parsed but never executed."""

from __future__ import annotations

import ast
import logging
import warnings
from importlib.util import find_spec

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from showtally.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

log = logging.getLogger(__name__)


def find_unparsable_files(files: Column | str) -> Column:
    """Return the filenames with syntax errors from an array of ``filename``/``content`` structs.

    YAML is checked only if PyYAML is installed on the driver, and the executors then need it too.
    """
    validators = {".py": _is_valid_python, ".yml": _is_valid_yaml}
    if not find_spec("yaml"):
        log.warning("PyYAML is not installed, so YAML files are not checked")
        del validators[".yml"]

    def has_syntax_error(filename: str, content: str) -> bool:
        return not all(
            is_valid(content)
            for suffix, is_valid in validators.items()
            if filename.endswith(suffix)
        )

    @F.arrow_udf("array<string>")
    def find_invalid_filenames(batch: pa.Array) -> pa.Array:
        filenames = [
            [f["filename"] for f in row.as_py() or [] if has_syntax_error(**f)]
            for row in batch
        ]
        return pa.array(filenames, pa.list_(pa.string()))

    return find_invalid_filenames(files)


def _is_valid_python(content: str) -> bool:
    try:
        with warnings.catch_warnings(action="ignore"):
            ast.parse(content.removeprefix("\ufeff"))
    except (SyntaxError, ValueError, RecursionError, MemoryError):
        return False
    return True


def _is_valid_yaml(content: str) -> bool:
    import yaml

    try:
        list(yaml.parse(content, getattr(yaml, "CSafeLoader", yaml.SafeLoader)))
    except yaml.YAMLError:
        return False
    return True
