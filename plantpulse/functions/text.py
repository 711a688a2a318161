"""Dirty text keys.

Plant, type, tag, sub-type and status arrive in mixed case and with trailing
spaces.  They are matched, partitioned and grouped on a normalised key, and a
group shows the smallest raw spelling found in it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm(col: str | Column) -> Column:
    """Case-insensitive key without trailing spaces; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


def key_name(name: str) -> str:
    return f"_k_{name}"


def with_keys(df, *names: str):
    """Add a normalised key column ``_k_<name>`` for each named text column."""
    return df.withColumns({key_name(n): norm(n) for n in names})


def spelling(name: str) -> Column:
    """The smallest raw spelling of a grouped text column, under its own name."""
    return F.min(name).alias(name)


def is_word(col: str | Column, word: str) -> Column:
    """``col`` equals ``word`` ignoring case and trailing spaces (NULL never does)."""
    return norm(col) == F.lit(word.lower())


def spelled_groups(df, keys: list[str], spelled: list[str], partial: dict, final: dict):
    """Aggregate per normalised ``keys`` and show the smallest raw spelling of
    each ``spelled`` column.

    ``partial`` aggregates run per keys and raw spellings with a hash
    aggregate (combined map-side; strings are only grouping keys there);
    ``final`` aggregates combine them per keys, next to the ``min`` over the
    spellings, which is sort-based but now sees only the spelling variants.
    Use mergeable aggregates: counts and sums add up, minima and maxima nest.
    """
    first = df.groupBy(*keys, *spelled).agg(*[c.alias(n) for n, c in partial.items()])
    return first.groupBy(*keys).agg(*[spelling(c) for c in spelled],
                                    *[c.alias(n) for n, c in final.items()])
