"""Status taxonomy and catalogue lookups.

The taxonomy is a caller table mapping each status to a group (backlog,
analysis, dev, review, qa, release, hold, closed).  It is small and checked
before it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklens.functions.joins import bounded_broadcast


def map_statuses(df: DataFrame, taxonomy: DataFrame, status: str = "status") -> DataFrame:
    """Add ``status_group``; a status missing from the taxonomy gets null. Matching is exact."""
    groups = bounded_broadcast(
        taxonomy.select(F.col("status").alias("_tx_status"), "status_group").dropDuplicates(["_tx_status"])
    )
    return df.join(groups, df[status] == groups["_tx_status"], "left").drop("_tx_status")


def statuses_of_group(taxonomy: DataFrame, group: str) -> DataFrame:
    """The statuses of one group; an unknown group is an error, not an empty result."""
    members = taxonomy.where(F.col("status_group") == group).select("status").distinct()
    if members.limit(1).count() == 0:
        raise ValueError(f"unknown status group {group!r}")
    return members


def filter_status_group(
    df: DataFrame, taxonomy: DataFrame | None = None, group: str | None = None, statuses: list[str] | None = None
) -> DataFrame:
    """Keep rows whose status belongs to ``group`` in the taxonomy, or to an explicit ``statuses`` list."""
    if statuses is not None:
        return df.where(F.col("status").isin(list(statuses)))
    if taxonomy is None or group is None:
        raise ValueError("give either statuses or a taxonomy and a group")
    kept = df.join(bounded_broadcast(statuses_of_group(taxonomy, group)), "status", "left_semi")
    return kept.select(*df.columns)


def invert_mapping(
    mapping: DataFrame, key: str = "status", value: str = "status_group", alias: str = "statuses"
) -> DataFrame:
    """Per ``value``, the sorted distinct list of its keys (code-point order)."""
    return mapping.groupBy(value).agg(F.sort_array(F.collect_set(key)).alias(alias))


def developer_ids(accounts: DataFrame) -> DataFrame:
    """Keys of active accounts that are neither add-ons (``addon`` anywhere) nor imported (``ID`` prefix).

    Both tests ignore case; the account type is not consulted.
    """
    k = F.lower(F.col("user_key"))
    return accounts.where(F.col("active") & ~k.contains("addon") & ~k.startswith("id")).select("user_key")


def distinct_values(df: DataFrame, col: str, alias: str | None = None) -> DataFrame:
    """Distinct values of one column, null included as one row when present."""
    return df.select(F.col(col).alias(alias or col)).distinct()
