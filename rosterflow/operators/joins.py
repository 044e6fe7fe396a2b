"""Joins and key differences.

No join here is hinted: the lookups are small in practice, and Spark's size
estimate (``spark.sql.autoBroadcastJoinThreshold``) together with adaptive
execution's runtime statistics decides whether to broadcast them, falling
back to a sort-merge join when a side is large. Where a side is aggregated
first, the join sees one row per key rather than one per record, so a hot key
cannot skew it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RIGHT_KEY = "__right_key"


def attach_by_key(df: DataFrame, other: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Inner equi-join, dropping the right key.

    NULL keys match nothing; a key held by n rows on each side gives n x n
    rows. Works for self-joins: the right key is renamed before joining.
    """
    right = other.withColumnRenamed(right_key, _RIGHT_KEY)
    return df.join(right, F.col(left_key) == F.col(_RIGHT_KEY), "inner").drop(_RIGHT_KEY)


def orphan_keys(
    child: DataFrame,
    column: str,
    parent: DataFrame,
    parent_column: str,
    count_as: str | None = None,
) -> DataFrame:
    """Distinct child keys absent from the parent; NULL equals only NULL.

    With ``count_as``, each orphan key also carries the number of child rows
    holding it. The child is aggregated per key before the anti join, so the
    join input is one row per distinct key.
    """
    if count_as is None:
        keys = child.select(column).distinct()
    else:
        keys = child.groupBy(column).agg(F.count(F.lit(1)).alias(count_as))
    parent_keys = parent.select(F.col(parent_column).alias(_RIGHT_KEY)).distinct()
    return keys.join(
        parent_keys, F.col(column).eqNullSafe(F.col(_RIGHT_KEY)), "left_anti"
    )


def count_by_lookup(
    facts: DataFrame,
    fact_key: str,
    lookup: DataFrame,
    lookup_key: str,
    name: str,
    keep_unmatched_lookup: bool = False,
) -> DataFrame:
    """Lookup rows with the number of fact rows holding their key.

    Facts are counted per key first (partial aggregation absorbs a hot key),
    then the small per-key result is joined to the lookup. With
    ``keep_unmatched_lookup`` every lookup row stays, with 0 when no fact
    holds its key; otherwise only matched lookup rows appear. Fact keys that
    the lookup lacks are not counted anywhere.
    """
    counts = facts.groupBy(F.col(fact_key).alias(_RIGHT_KEY)).agg(
        F.count(F.lit(1)).alias(name)
    )
    how = "left" if keep_unmatched_lookup else "inner"
    joined = lookup.join(counts, F.col(lookup_key) == F.col(_RIGHT_KEY), how)
    return joined.select(
        *[F.col(c) for c in lookup.columns],
        F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name),
    )
