"""Line-level diff statistics between consecutive saves of a file."""

from __future__ import annotations

import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtally.operators.ordered import with_preceding_max
from showtally.operators.tasks import register_pickle_by_value
from showtally.retrieval.index import SAVE_ORDER

register_pickle_by_value(__name__)

_LINES_PER_CHUNK = 8192


def compute_file_changes(saves: DataFrame) -> DataFrame:
    """Return each save with the file's previous save id and counts of lines kept, added and removed.

    Only ids are sorted, so the contents of a frequently saved file do not end up in one partition.
    """
    save_keys = saves.select("filename", "request_id", *SAVE_ORDER)
    with_previous = with_preceding_max(
        save_keys, "filename", SAVE_ORDER, F.struct(*SAVE_ORDER), "previous"
    )
    contents = saves.select("save_id", "content")
    # Join each file's first save to itself, since null join keys would skew them all into one task.
    pairs = (
        with_previous.withColumn(
            "earlier_id", F.coalesce("previous.save_id", "save_id")
        )
        .join(contents.toDF("earlier_id", "earlier"), "earlier_id")
        .withColumn("earlier", F.when(F.col("previous").isNotNull(), F.col("earlier")))
        .join(contents, "save_id")
    )
    diff_udf = F.arrow_udf(
        _count_line_changes, "lines_kept int, lines_added int, lines_removed int"
    )
    previous_id = F.col("previous.save_id").alias("previous_save_id")
    diffs = pairs.withColumn("lines", diff_udf("earlier", "content"))
    return diffs.select("save_id", "filename", "request_id", previous_id, "lines.*")


def _count_line_changes(earlier: pa.Array, later: pa.Array) -> pa.Array:
    counts = []
    for versions in zip(earlier, later):
        old, new = (_split_lines(version.as_py() or "") for version in versions)
        lines_kept = common_subsequence_length(old, new)
        counts.append((lines_kept, len(new) - lines_kept, len(old) - lines_kept))
    field_names = ("lines_kept", "lines_added", "lines_removed")
    return pa.array(counts, pa.struct([(name, pa.int32()) for name in field_names]))


def _split_lines(content: str) -> list[str]:
    lines = re.split(r"\r?\n", content)
    return lines if lines[-1] else lines[:-1]


def common_subsequence_length(
    old: list[str], new: list[str], chunk_size: int = _LINES_PER_CHUNK
) -> int:
    """Return the length of the longest common subsequence (LCS) of two lists of lines.

    Uses the bit-parallel algorithm of Crochemore et al. on one chunk of ``old`` at a time. Only one
    carry bit per line of ``new`` passes between chunks, so memory stays linear in the input size.
    """
    prefix_len = _common_prefix_length(old, new)
    old = old[prefix_len:][::-1]
    new = new[prefix_len:][::-1]
    suffix_len = _common_prefix_length(old, new)
    old, new = old[suffix_len:], new[suffix_len:]

    length = prefix_len + suffix_len
    carries = [0] * len(new)
    for start in range(0, len(old), chunk_size):
        chunk = old[start : start + chunk_size]
        match_masks = defaultdict(int)
        for position, line in enumerate(chunk):
            match_masks[line] |= 1 << position
        unmatched = full_mask = (1 << len(chunk)) - 1
        for row, line in enumerate(new):
            matches = unmatched & match_masks.get(line, 0)
            total = unmatched + matches + carries[row]
            carries[row], unmatched = (
                total >> len(chunk),
                (total | unmatched - matches) & full_mask,
            )
        length += len(chunk) - unmatched.bit_count()
    return length


def _common_prefix_length(old: list[str], new: list[str]) -> int:
    mismatches = (
        i
        for i, (old_line, new_line) in enumerate(zip(old, new))
        if old_line != new_line
    )
    return next(mismatches, min(len(old), len(new)))
