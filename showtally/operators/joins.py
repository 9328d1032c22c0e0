"""Joins between fact and dimension tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtally.functions.dates import days_in_period
from showtally.operators.sizes import fits_broadcast
from showtally.operators.skew import find_hot_keys, split_on_keys
from showtally.parameters import Period
from showtally.workspace import materialize


def enrich_inner(
    df: DataFrame, dimension: DataFrame, key: str, columns: Sequence[Column | str]
) -> DataFrame:
    """Inner join dimension columns, producing one row per match and dropping unmatched rows."""
    return _enrich(df, dimension.select(key, *columns), key, "inner")


def enrich_left(
    df: DataFrame, dimension: DataFrame, key: str, columns: Sequence[Column | str]
) -> DataFrame:
    """Left join dimension columns, producing one row per match and nulls for unmatched rows."""
    return _enrich(df, dimension.select(key, *columns), key, "left")


def _enrich(df: DataFrame, dimension: DataFrame, key: str, how: str) -> DataFrame:
    return df.join(dimension, key, how).select(*df.columns, *dimension.columns[1:])


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured row count and byte size are within the limits."""
    return F.broadcast(df) if fits_broadcast(df) else df


def join_lookup(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed fact table to a narrow lookup table with one row per key.

    The lookup is materialized once and broadcast if its measured size is small enough.
    """
    lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), key, how)
    return join_large_lookup(facts, lookup, key, how)


def join_large_lookup(
    facts: DataFrame, lookup: DataFrame, key: str, how: str
) -> DataFrame:
    """Use a broadcast join for the hot keys and a shuffle join for the non-skewed remainder.

    Adaptive query execution cannot split a skewed join when the other side is an aggregate, which
    is usually the case for a table with one row per key.
    """
    hot_keys = find_hot_keys(facts, key)
    if not hot_keys:
        return facts.join(lookup, key, how)
    non_hot_facts, hot_facts = split_on_keys(facts, key, hot_keys)
    hot_lookup = F.broadcast(lookup.where(F.col(key).isin(hot_keys)))
    return non_hot_facts.join(lookup, key, how).unionByName(
        hot_facts.join(hot_lookup, key, how)
    )


def restrict_to_cohort(totals: DataFrame, cohort: DataFrame, key: str) -> DataFrame:
    """Keep the totals whose key is in ``cohort``. Duplicate cohort rows do not cause fan-out.

    Uses an inner join on distinct keys because Spark would push a semi join below the aggregation,
    sending all rows of a hot key to one task.
    """
    return totals.join(cohort.select(key).distinct(), key).select(*totals.columns)


def fill_missing_days(
    counts: DataFrame, period: Period, column: str = "run_date"
) -> DataFrame:
    """Join daily counts to a date spine for ``period``, filling missing days with zeros."""
    date_spine = counts.sparkSession.range(1, numPartitions=1).select(
        F.explode(days_in_period(period)).alias(column)
    )
    return date_spine.join(counts, column, "left").fillna(0)


def attach_parameters(df: DataFrame, parameters: Mapping[str, object]) -> DataFrame:
    """Add run parameters to every row as literal columns, so no join is needed."""
    return df.withColumns({name: F.lit(value) for name, value in parameters.items()})
