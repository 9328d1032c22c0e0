"""Hot key detection and salting to spread skewed data over multiple tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtally.settings import HOT_KEY_ROWS, SHUFFLE_PARTITIONS
from showtally.workspace import materialize

SALT_COLUMN = "_salt"

_ROWS_PER_SALT = 128
_SAMPLE_FRACTION = 1 / 64
_MIN_SAMPLE_HITS = 4


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the most frequent ``key`` values, including null, with at least ``HOT_KEY_ROWS`` rows.

    The list is capped at the number of shuffle partitions. A value excluded by the cap has fewer
    rows than an average task, so it needs no skew handling.
    """
    return _most_frequent_keys(df, key, HOT_KEY_ROWS.of(df.sparkSession))


def likely_hot_keys(df: DataFrame, key: str) -> list:
    """Estimate :func:`find_hot_keys` from a sample, to route rows with high-cardinality keys."""
    return _most_frequent_keys(
        df.sample(_SAMPLE_FRACTION, seed=0), key, _MIN_SAMPLE_HITS
    )


def _most_frequent_keys(df: DataFrame, key: str, min_rows: int) -> list:
    key_counts = df.groupBy(key).agg(F.count("*").alias("_rows"))
    frequent_keys = key_counts.where(F.col("_rows") >= min_rows).orderBy(
        F.desc("_rows"), key
    )
    return [
        row[key]
        for row in frequent_keys.limit(SHUFFLE_PARTITIONS.of(df.sparkSession)).collect()
    ]


def split_on_keys(df: DataFrame, key: str, values: list) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (unmatched, matched) rows by a null-safe test of ``key`` in ``values``."""
    is_match = F.coalesce(
        F.col(key).isin([value for value in values if value is not None]),
        F.lit(None in values),
    )
    return df.where(~is_match), df.where(is_match)


def salt_frequent_keys(
    facts: DataFrame, lookup: DataFrame, key_counts: DataFrame, key: str, salt_by: str
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COLUMN`` to both tables so they can be joined on it and ``key`` without skew.

    ``key_counts`` holds the fact count per key in ``rows``. Facts with the most frequent keys are
    salted by a hash of ``salt_by``, and the matching lookup rows are replicated for every salt.
    The list of those keys is broadcast and capped at the number of shuffle partitions.
    """
    frequent_keys, row_salt, all_salts = _shares(key_counts, key, salt_by)
    exploded_salts = F.explode(all_salts).alias(SALT_COLUMN)
    return (
        facts.join(frequent_keys, key, "left").select(
            *facts.columns, row_salt.alias(SALT_COLUMN)
        ),
        lookup.join(frequent_keys, key, "left").select(*lookup.columns, exploded_salts),
    )


def salt_combined_rows(
    df: DataFrame, is_lookup_row: Column, key_counts: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Like :func:`salt_frequent_keys`, for one DataFrame that holds both fact and lookup rows."""
    frequent_keys, row_salt, all_salts = _shares(key_counts, key, salt_by)
    salts = F.when(is_lookup_row, all_salts).otherwise(F.array(row_salt))
    return df.join(frequent_keys, key, "left").select(
        *df.columns, F.explode(salts).alias(SALT_COLUMN)
    )


def _shares(
    key_counts: DataFrame, key: str, salt_by: str
) -> tuple[DataFrame, Column, Column]:
    """Return the frequent keys, plus expressions for a joined row's salt and its key's salts."""
    num_partitions = SHUFFLE_PARTITIONS.of(key_counts.sparkSession)
    salts_per_key = F.least(
        F.ceil(F.col("rows") / _ROWS_PER_SALT), F.lit(num_partitions)
    ).cast("int")
    frequent_keys = key_counts.where(F.col("rows") > _ROWS_PER_SALT).orderBy(
        F.desc("rows"), key
    )
    frequent_keys = F.broadcast(
        frequent_keys.limit(num_partitions).select(key, salts_per_key.alias("_shares"))
    )
    num_salts = F.coalesce("_shares", F.lit(1))
    return (
        frequent_keys,
        F.pmod(F.hash(salt_by), num_salts),
        F.sequence(F.lit(0), num_salts - 1),
    )


def join_summary(
    facts: DataFrame, summary: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join facts to their per-key aggregate using a salted join.

    ``summary`` must have one row per key, with that key's fact count in ``rows``.
    """
    summary = materialize(summary)
    facts, salted_summary = salt_frequent_keys(
        facts, summary.drop("rows"), summary, key, salt_by
    )
    return facts.join(salted_summary, [key, SALT_COLUMN], how).drop(SALT_COLUMN)
