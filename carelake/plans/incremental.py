"""Recomputing a keyed mart only for the keys that new rows touch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _null_safe_on(left: DataFrame, right: DataFrame, key: str, right_key: str):
    return left[key].eqNullSafe(right[right_key])


def refresh_changed_keys(old: DataFrame, facts: DataFrame, new_rows: DataFrame, key: str,
                         build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Keep ``old`` rows of untouched keys and rebuild touched keys from their whole history.

    ``facts`` holds all fact rows (old and new); ``new_rows`` the arrivals.
    A null key counts as one key.  Because a late row can change its
    neighbours (a gap, a visit number), touched keys are rebuilt from every
    fact row of the key, not from the new rows alone.
    """
    touched = new_rows.select(F.col(key).alias("_tk")).distinct()
    kept = old.join(touched, _null_safe_on(old, touched, key, "_tk"), "left_anti")
    history = facts.join(touched, _null_safe_on(facts, touched, key, "_tk"), "left_semi")
    return kept.unionByName(build(history))
