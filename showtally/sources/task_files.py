"""Filesystem access from Python tasks running on executors."""

from __future__ import annotations

import re

from pyarrow import fs

from showtally.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow filesystem and path for a ``Folder.uri``."""
    return fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", uri))
