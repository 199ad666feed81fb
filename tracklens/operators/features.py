"""Feature engineering for the duration and developer models.

Training rows are built from timelines, comments and links with pre-aggregated
joins (one row per issue on each side before joining, so nothing fans out).
Caller tables (rules, accounts) are broadcast after a size check; vocabularies
derived from the data are joined normally and left to adaptive execution, which
broadcasts them at run time once their measured size is known to be small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklens.functions.joins import bounded_broadcast
from tracklens.functions.ranking import group_rank
from tracklens.session import materialize

# Statuses counted as development work for the training rows.
DEV_STATUSES = ("In Progress", "Review Fixes", "QA Fixes")

# Fixed ordinal codes: priority from least to most urgent, and the issue types.
PRIORITY_CODES = {"Trivial": 0, "Minor": 1, "Major": 2, "Critical": 3, "Blocker": 4}
TYPE_CODES = {
    "Bug": 0,
    "Bug (Sub-task)": 1,
    "Epic": 2,
    "Improvement (Sub-task)": 3,
    "Internal Improvement": 4,
    "New Feature or Improvement": 5,
    "Prototype": 6,
    "Sub-task": 7,
}


def _dev_segments(timelines: DataFrame, statuses: tuple[str, ...]) -> DataFrame:
    return timelines.where(F.col("status").isin(list(statuses)))


def ticket_features(issues: DataFrame, timelines: DataFrame, comments: DataFrame, links: DataFrame,
                    dev_statuses: tuple[str, ...] = DEV_STATUSES, agg: str = "avg", min_hours: float = 2,
                    max_days: float = 10, keep_empty: bool = False) -> DataFrame:
    """One row per (issue with a resolution date, component, label) with counts, cycling and development time.

    Per issue over its development segments: cycling is ``segments / distinct
    statuses - 1``; hours and days are the mean (``agg='sum'``: the total)
    segment length, rounded half away from zero.  Rows need ``hours >=
    min_hours`` and ``days < max_days`` (on the rounded values).  Issues
    without components or labels give no rows unless ``keep_empty``.
    """
    measure = F.avg("seconds") if agg == "avg" else F.sum("seconds")
    dev = _dev_segments(timelines, dev_statuses).groupBy("key").agg(
        (F.count(F.lit(1)) / F.count_distinct("status") - 1).alias("cycling"),
        F.round(measure / 3600.0, 0).alias("hours"),
        F.round(measure / 86400.0, 0).alias("days"),
    ).where((F.col("hours") >= min_hours) & (F.col("days") < max_days))
    n_comments = comments.groupBy(F.col("issue_key").alias("key")).agg(
        F.count_distinct("comment_id").cast("int").alias("comments")
    )
    n_links = links.groupBy(F.col("key_from").alias("key")).agg(F.count(F.lit(1)).cast("int").alias("links"))
    base = issues.where(F.col("resolved_at").isNotNull()).select(
        "key", "issue_type", "priority", "components", "labels",
        F.size("components").cast("int").alias("n_components"), F.size("labels").cast("int").alias("n_labels"),
    )
    rows = (
        base.join(dev, "key")
        .join(n_comments, "key", "left")
        .join(n_links, "key", "left")
        .fillna(0, ["comments", "links"])
    )
    explode = F.explode_outer if keep_empty else F.explode
    rows = rows.withColumn("component", explode("components")).withColumn("label", explode("labels"))
    return rows.select(
        "key", "issue_type", "priority", "component", "label", "n_components", "n_labels", "comments", "links",
        F.col("cycling").cast("double").alias("cycling"), F.col("hours").cast("double").alias("hours"),
        F.col("days").cast("double").alias("days"),
    )


def developer_features(issues: DataFrame, timelines: DataFrame, accounts: DataFrame, comments: DataFrame,
                       changes: DataFrame, dev_statuses: tuple[str, ...] = DEV_STATUSES) -> DataFrame:
    """One row per (issue, active developer, label): that developer's comments, changes and summed days.

    Per (issue, developer) over development segments the developer held:
    cycling is ``segments / distinct statuses - 1`` and days the summed
    segment length, rounded half away from zero.
    """
    dev = (
        _dev_segments(timelines, dev_statuses)
        .where(F.col("assignee").isNotNull())
        .groupBy("key", F.col("assignee").alias("developer"))
        .agg(
            (F.count(F.lit(1)) / F.count_distinct("status") - 1).alias("cycling"),
            F.round(F.sum("seconds") / 86400.0, 0).alias("days"),
        )
    )
    active = bounded_broadcast(
        accounts.where(F.col("active")).select(F.col("user_key").alias("developer")).distinct()
    )
    dev = dev.join(active, "developer", "left_semi")
    said = comments.groupBy(F.col("issue_key").alias("key"), F.col("author").alias("developer")).agg(
        F.count_distinct("comment_id").cast("int").alias("comments")
    )
    did = changes.groupBy(F.col("issue_key").alias("key"), F.col("author").alias("developer")).agg(
        F.count(F.lit(1)).cast("int").alias("changes")
    )
    rows = (
        dev.join(said, ["key", "developer"], "left")
        .join(did, ["key", "developer"], "left")
        .fillna(0, ["comments", "changes"])
        .join(issues.select("key", "issue_type", "priority", "labels"), "key")
    )
    return rows.select(
        "key", "developer", "issue_type", "priority", F.explode("labels").alias("label"), "comments", "changes",
        F.size("labels").cast("int").alias("n_labels"), F.col("cycling").cast("double").alias("cycling"),
        F.col("days").cast("double").alias("days"),
    )


def value_rules_of(rules: DataFrame, kind: str) -> DataFrame:
    """One rule per value of a kind (rules repeated for a value are copies)."""
    return rules.where(F.col("kind") == kind).select("value", "canonical", "omit").dropDuplicates(["value"])


def merge_and_omit(df: DataFrame, col: str, rules: DataFrame) -> DataFrame:
    """Drop rows whose value is omitted, replace merged values by their canonical value, pass the rest.

    Matching is exact; null values pass through.  ``rules`` has ``value``,
    ``canonical`` and ``omit`` columns for one kind of value.
    """
    small = bounded_broadcast(rules.select(F.col("value").alias("_rv"), F.col("canonical").alias("_rc"),
                                           F.col("omit").alias("_ro")))
    joined = df.join(small, F.col(col) == F.col("_rv"), "left")
    kept = joined.where(~F.coalesce(F.col("_ro"), F.lit(False)))
    return kept.withColumn(col, F.coalesce(F.col("_rc"), F.col(col))).select(*df.columns)


def code_map(codes: dict[str, int]) -> Column:
    return F.create_map(*[x for k, v in codes.items() for x in (F.lit(k), F.lit(v))])


def ordinal_encode(df: DataFrame, col: str, codes: dict[str, int], alias: str) -> DataFrame:
    """Add ``alias`` holding the fixed code of ``col``; unknown values and nulls give null."""
    value = F.when(F.col(col).isNotNull(), F.try_element_at(code_map(codes), F.col(col)))
    return df.withColumn(alias, value.cast("int"))


def vocabulary(df: DataFrame, col: str) -> list[str]:
    """Sorted distinct non-null values of a column: the names of the features that a model gets."""
    return sorted(r[0] for r in df.where(F.col(col).isNotNull()).select(col).distinct().collect())


def enumerate_values(df: DataFrame, col: str) -> DataFrame:
    """Dense 0-based codes of the distinct non-null values, in code-point order.

    The distinct values form a bounded vocabulary, so one ordering window over
    them is cheap.
    """
    values = df.where(F.col(col).isNotNull()).select(F.col(col).alias("value")).distinct()
    return values.withColumn("code", (F.row_number().over(Window.orderBy("value")) - 1).cast("int"))


def encode_with(df: DataFrame, col: str, codes: DataFrame, alias: str) -> DataFrame:
    """Add ``alias`` with the code of ``col`` from an ``(value, code)`` table."""
    small = codes.select(F.col("value").alias("_ev"), F.col("code").alias(alias))
    return df.join(small, F.col(col) == F.col("_ev"), "left").drop("_ev")


def one_hot_min_support(df: DataFrame, col: str, min_entries: int = 50) -> DataFrame:
    """Values seen in at least ``min_entries`` rows (exploded rows, not issues), with their support."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("support"))
        .where(F.col("support") >= min_entries)
    )


def present_in_every_row(df: DataFrame, keys: list[str], col: str, vocab: DataFrame, alias: str) -> DataFrame:
    """Per key, the sorted vocabulary values present in every one of the key's rows.

    This is what a 0/1 indicator collapses to under ``min``: an issue with two
    different frequent labels gets neither.
    """
    rows = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    hits = (
        df.join(vocab.select(F.col("value").alias(col)), col, "left_semi")
        .groupBy(*keys, col)
        .agg(F.count(F.lit(1)).alias("_hits"))
    )
    full = hits.join(rows, keys).where(F.col("_hits") == F.col("_rows"))
    per_key = full.groupBy(*keys).agg(F.sort_array(F.collect_set(col)).alias(alias))
    return rows.join(per_key, keys, "left").select(
        *keys, F.coalesce(F.col(alias), F.array().cast("array<string>")).alias(alias)
    )


def present_in_any_row(df: DataFrame, keys: list[str], col: str, vocab: DataFrame, alias: str) -> DataFrame:
    """Per key, the sorted vocabulary values present in at least one row (indicators collapsed by ``max``)."""
    rows = df.select(*keys).distinct()
    hits = df.join(vocab.select(F.col("value").alias(col)), col, "left_semi")
    per_key = hits.groupBy(*keys).agg(F.sort_array(F.collect_set(col)).alias(alias))
    return rows.join(per_key, keys, "left").select(
        *keys, F.coalesce(F.col(alias), F.array().cast("array<string>")).alias(alias)
    )


def clean_ticket_rows(features: DataFrame, rules: DataFrame) -> DataFrame:
    """Ticket training rows with label and component rules applied and fixed priority and type codes."""
    clean = merge_and_omit(features, "label", value_rules_of(rules, "label"))
    clean = merge_and_omit(clean, "component", value_rules_of(rules, "component"))
    clean = ordinal_encode(clean, "priority", PRIORITY_CODES, "priority_code")
    return ordinal_encode(clean, "issue_type", TYPE_CODES, "type_code")


def encode_clean_tickets(clean: DataFrame, label_vocab: DataFrame, component_vocab: DataFrame,
                         collapse: str = "min") -> DataFrame:
    """One encoded row per ticket from cleaned rows and the indicator vocabularies.

    Counts, cycling and days are averaged over the ticket's rows; codes and
    hours take the minimum.  ``labels_on`` / ``components_on`` list the
    vocabulary values whose indicator is 1 after collapsing (``min``: present
    in every row; ``max``: present in any row).
    """
    per_key = clean.groupBy("key").agg(
        F.min("type_code").alias("type_code"),
        F.min("priority_code").alias("priority_code"),
        *[F.avg(F.col(c).cast("double")).alias(c) for c in ("n_components", "n_labels", "comments", "links",
                                                              "cycling", "days")],
        F.min("hours").alias("hours"),
    )
    gather = present_in_every_row if collapse == "min" else present_in_any_row
    labels = gather(clean, ["key"], "label", label_vocab, "labels_on")
    comps = gather(clean, ["key"], "component", component_vocab, "components_on")
    return per_key.join(labels, "key").join(comps, "key").select(
        "key", "type_code", "priority_code", "n_components", "n_labels", "comments", "links", "cycling", "days",
        "hours", "labels_on", "components_on",
    )


def encode_tickets(features: DataFrame, rules: DataFrame, min_entries: int = 50, collapse: str = "min") -> DataFrame:
    """One encoded row per ticket: codes, frequent label and component indicators, mean counts and hours.

    Labels and components are cleaned with the value rules first; values seen
    in at least ``min_entries`` cleaned rows get an indicator.
    """
    clean = materialize(clean_ticket_rows(features, rules))
    return encode_clean_tickets(
        clean, one_hot_min_support(clean, "label", min_entries), one_hot_min_support(clean, "component", min_entries),
        collapse,
    )


def frequent_classes(df: DataFrame, col: str, min_rows: int = 200) -> DataFrame:
    """Rows whose class has strictly more than ``min_rows`` rows, with ``class_rows``."""
    sizes = df.groupBy(col).agg(F.count(F.lit(1)).alias("class_rows")).where(F.col("class_rows") > min_rows)
    return df.join(sizes, col)


def collapse_developer_rows(features: DataFrame, rules: DataFrame, min_entries: int = 50) -> DataFrame:
    """Developer rows cleaned and collapsed to one row per (issue, developer)."""
    clean = materialize(merge_and_omit(features, "label", value_rules_of(rules, "label")))
    keys = ["key", "developer"]
    per_pair = clean.groupBy(*keys).agg(
        *[F.avg(F.col(c).cast("double")).alias(c) for c in ("comments", "changes", "n_labels", "cycling", "days")],
        F.min("issue_type").alias("issue_type"),
        F.min("priority").alias("priority"),
    )
    labels = present_in_every_row(clean, keys, "label", one_hot_min_support(clean, "label", min_entries),
                                  "labels_on")
    return per_pair.join(labels, keys)


def frequent_developer_pairs(features: DataFrame, rules: DataFrame, min_entries: int = 50, min_rows: int = 200) -> DataFrame:
    """One row per (issue, developer) of frequent developers, with names instead of codes."""
    return materialize(frequent_classes(collapse_developer_rows(features, rules, min_entries), "developer", min_rows))


def encode_developers(features: DataFrame, rules: DataFrame, min_entries: int = 50, min_rows: int = 200) -> DataFrame:
    """One encoded row per (issue, developer) of frequent developers, with dense alphabetical codes."""
    pairs = frequent_developer_pairs(features, rules, min_entries, min_rows)
    coded = encode_with(pairs, "issue_type", enumerate_values(pairs, "issue_type"), "type_code")
    coded = encode_with(coded, "priority", enumerate_values(pairs, "priority"), "priority_code")
    coded = encode_with(coded, "developer", enumerate_values(pairs, "developer"), "developer_code")
    return coded.select(
        "key", "developer_code", "type_code", "priority_code", "comments", "changes", "n_labels", "cycling", "days",
        "labels_on",
    )


# Development-time caps of the training variants, in days (None: no cap).
VARIANT_CAPS = (("all", None), ("1q", 91), ("1m", 30), ("10d", 10), ("1d", 1))


def dataset_variants(encoded: DataFrame, caps: tuple = VARIANT_CAPS,
                     unknown_at_planning: tuple[str, ...] = ("comments", "cycling")) -> DataFrame:
    """Training sets per day cap, each with (``full``) and without the planning-time-unknown columns.

    A row belongs to a capped variant when ``days < cap``.  Each row is tagged
    by exploding the small literal list of variants, so no join is needed.
    """
    variants = F.array(*[
        F.struct(F.lit(name).alias("variant"), F.lit(cap).cast("double").alias("cap"), F.lit(full).alias("full"))
        for name, cap in caps for full in (True, False)
    ])
    tagged = encoded.withColumn("_v", F.explode(variants)).where(
        F.col("_v.cap").isNull() | (F.col("days") < F.col("_v.cap"))
    )
    blanked = {c: F.when(F.col("_v.full"), F.col(c)) for c in unknown_at_planning}
    return tagged.withColumns(blanked).withColumns(
        {"variant": F.col("_v.variant"), "full": F.col("_v.full")}
    ).drop("_v")


def holdout_split(df: DataFrame, key: str = "key", test: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split`` ('train' or 'test') as a function of (seed, key) alone."""
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1_000_000)) / 1_000_000.0)
    return df.withColumn("split", F.when(u < test, "test").otherwise("train"))


def stratified_split(df: DataFrame, label: str, keys: list[str], test: float = 0.2, seed: int = 42) -> DataFrame:
    """Per class of ``label`` with ``n`` rows, exactly ``round(test * n)`` rows go to test.

    Rows are ordered within their class by a hash of (seed, keys, class), so
    the choice does not depend on row order or partitioning, and a class with
    most of the rows is ranked by many tasks.
    """
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(k) for k in keys], F.col(label)))
    ranked = materialize(group_rank(hashed, "_h", [label], keys, alias="_r"))
    sizes = ranked.groupBy(F.col(label).alias("_class")).agg(F.round(F.count(F.lit(1)) * test, 0).alias("_quota"))
    placed = ranked.join(bounded_broadcast(sizes), F.col(label).eqNullSafe(F.col("_class")))
    return placed.withColumn("split", F.when(F.col("_r") <= F.col("_quota"), "test").otherwise("train")).select(
        *df.columns, "split")
