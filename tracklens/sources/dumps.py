"""Raw tracker dumps: explicit schemas, JSON read/write and normalisation.

An export job lands one record per issue snapshot, change-history entry,
comment and account.  Pages overlap and re-scrapes repeat records, so every
loader deduplicates on the record's id, keeping the latest scrape.  Dedup is an
aggregation (``max_by``) rather than a ranking window: it combines map-side, so
a record repeated many times never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklens.functions.times import Interval, access_time, plain_date, utc_time
from tracklens.sources.json_arrays import holds_array, read_json_arrays

_NAME = T.StructType([T.StructField("name", T.StringType())])
_KEY = T.StructType([T.StructField("key", T.StringType())])
_ISSUE_REF = T.StructType([T.StructField("id", T.StringType()), T.StructField("key", T.StringType())])

LINK_SCHEMA = T.StructType(
    [
        T.StructField(
            "type",
            T.StructType(
                [
                    T.StructField("name", T.StringType()),
                    T.StructField("inward", T.StringType()),
                    T.StructField("outward", T.StringType()),
                ]
            ),
        ),
        T.StructField("inwardIssue", _ISSUE_REF),
        T.StructField("outwardIssue", _ISSUE_REF),
    ]
)

ISSUE_FIELDS_SCHEMA = T.StructType(
    [
        T.StructField("created", T.StringType()),
        T.StructField("updated", T.StringType()),
        T.StructField("resolutiondate", T.StringType()),
        T.StructField("duedate", T.StringType()),
        T.StructField("issuetype", _NAME),
        T.StructField("priority", _NAME),
        T.StructField("status", _NAME),
        T.StructField("resolution", _NAME),
        T.StructField("reporter", _KEY),
        T.StructField("assignee", _KEY),
        T.StructField("watches", T.StructType([T.StructField("watchCount", T.IntegerType())])),
        T.StructField("labels", T.ArrayType(T.StringType())),
        T.StructField("components", T.ArrayType(_NAME)),
        T.StructField("customfield_10004", T.DoubleType()),
        T.StructField("issuelinks", T.ArrayType(LINK_SCHEMA)),
        T.StructField("summary", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

ISSUE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("expand", T.StringType()),
        T.StructField("self", T.StringType()),
        T.StructField("api_date_accessed", T.StringType()),
        T.StructField("fields", ISSUE_FIELDS_SCHEMA),
    ]
)

CHANGE_ITEM_SCHEMA = T.StructType(
    [
        T.StructField("field", T.StringType()),
        T.StructField("from", T.StringType()),
        T.StructField("fromString", T.StringType()),
        T.StructField("to", T.StringType()),
        T.StructField("toString", T.StringType()),
    ]
)

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("issue_id", T.StringType()),
        T.StructField("issue_key", T.StringType()),
        T.StructField("history_id", T.StringType()),
        T.StructField("author", _KEY),
        T.StructField("created", T.StringType()),
        T.StructField("items", T.ArrayType(CHANGE_ITEM_SCHEMA)),
        T.StructField("api_date_accessed", T.StringType()),
    ]
)

COMMENT_SCHEMA = T.StructType(
    [
        T.StructField("issue_id", T.StringType()),
        T.StructField("issue_key", T.StringType()),
        T.StructField("comment_id", T.StringType()),
        T.StructField("author", _KEY),
        T.StructField("body", T.StringType()),
        T.StructField("created", T.StringType()),
        T.StructField("updated", T.StringType()),
        T.StructField("api_date_accessed", T.StringType()),
    ]
)

ACCOUNT_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("account_type", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("email_address", T.StringType()),
        T.StructField("user_key", T.StringType()),
    ]
)

RAW_SCHEMAS = {
    "issues": ISSUE_SCHEMA,
    "change_events": CHANGE_SCHEMA,
    "issue_comments": COMMENT_SCHEMA,
    "accounts": ACCOUNT_SCHEMA,
}


# --------------------------------------------------------------------------- reading


def read_dump(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a landed dump with an explicit schema.

    ``fmt='json'`` reads gzipped or plain JSON; both JSON Lines and files holding
    one JSON array are accepted (an array is split into one row per element).
    Parquet fields, nested ones too, are matched by name whatever their order
    in the files; those that the schema lacks are not read.
    """
    if fmt == "json":
        if holds_array(spark, path):
            return read_json_arrays(spark, path, schema)
        return spark.read.schema(schema).json(path)
    return spark.read.schema(schema).parquet(path)


def write_json_dump(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write records as gzipped JSON Lines; nulls inside nested lists are kept."""
    (
        df.write.mode(mode)
        .option("compression", "gzip")
        .option("ignoreNullFields", "false")
        .json(path)
    )


# --------------------------------------------------------------------------- normalisation


def latest_snapshot(df: DataFrame, key: str, accessed: str, columns: list[str]) -> DataFrame:
    """One row per ``key``: the columns of the row with the latest ``accessed`` value.

    Rows equal in (key, accessed) are copies, so taking each column with its
    own ``max_by`` picks them from the same snapshot.  Separate aggregates let
    Catalyst drop the ones a report does not use, so the scan reads only the
    nested fields that are needed.
    """
    aggs = [
        F.max(accessed).alias(c) if c == accessed else F.max_by(F.col(c), F.col(accessed)).alias(c)
        for c in columns
    ]
    return df.groupBy(key).agg(*aggs)


ISSUE_COLUMNS = [
    "key",
    "created",
    "resolved_at",
    "due_date",
    "issue_type",
    "priority",
    "status",
    "resolution",
    "reporter",
    "assignee",
    "watchers",
    "labels",
    "components",
    "story_points",
    "accessed",
]


def normalise_issues(raw: DataFrame, extra: dict | None = None) -> DataFrame:
    """One row per issue id, latest snapshot, with UTC times and flat attributes.

    ``extra`` maps output names to additional column expressions over the raw
    record (for example the local-clock times some reports use).
    """
    f = "fields"
    cols = {
        "id": F.col("id"),
        "key": F.col("key"),
        "created": utc_time(F.col(f"{f}.created")),
        "resolved_at": utc_time(F.col(f"{f}.resolutiondate")),
        "due_date": plain_date(F.col(f"{f}.duedate")),
        "issue_type": F.col(f"{f}.issuetype.name"),
        "priority": F.col(f"{f}.priority.name"),
        "status": F.col(f"{f}.status.name"),
        "resolution": F.col(f"{f}.resolution.name"),
        "reporter": F.col(f"{f}.reporter.key"),
        "assignee": F.col(f"{f}.assignee.key"),
        "watchers": F.col(f"{f}.watches.watchCount"),
        "labels": F.coalesce(F.col(f"{f}.labels"), F.array().cast("array<string>")),
        "components": F.coalesce(
            F.transform(F.col(f"{f}.components"), lambda c: c["name"]), F.array().cast("array<string>")
        ),
        "story_points": F.col(f"{f}.customfield_10004"),
        "accessed": access_time(F.col("api_date_accessed")),
    }
    for name, expr in (extra or {}).items():
        cols[name] = expr
    flat = raw.select(*[e.alias(n) for n, e in cols.items()])
    return latest_snapshot(flat, "id", "accessed", [c for c in cols if c != "id"])


def unique_histories(raw: DataFrame, items: F.Column | None = None) -> DataFrame:
    """One row per history id (repeats and re-scrapes count once).

    ``items`` optionally replaces the item list before the shuffle, e.g. to keep
    only status and assignee items with their original positions.
    """
    items_col = items if items is not None else F.transform(
        F.col("items"), lambda x, i: F.struct(i.alias("item_pos"), x.alias("item"))
    )
    slim = raw.select(
        "history_id",
        "issue_id",
        "issue_key",
        F.col("author.key").alias("author"),
        "created",
        items_col.alias("items"),
        access_time(F.col("api_date_accessed")).alias("accessed"),
    )
    return latest_snapshot(slim, "history_id", "accessed", ["issue_id", "issue_key", "author", "created", "items"])


def flatten_items(histories: DataFrame) -> DataFrame:
    """One row per item of unique histories, which have the columns that ``unique_histories`` returns."""
    changed_at = utc_time(F.col("created"))
    return histories.select(
        "history_id",
        "issue_id",
        "issue_key",
        "author",
        changed_at.alias("changed_at"),
        F.col("history_id").try_cast("bigint").alias("history_num"),
        F.explode("items").alias("it"),
    ).select(
        "history_id",
        F.col("it.item_pos").cast("int").alias("item_pos"),
        "issue_id",
        "issue_key",
        "author",
        "changed_at",
        "history_num",
        F.col("it.item.field").alias("field"),
        F.col("it.item.from").alias("from_value"),
        F.col("it.item.fromString").alias("from_string"),
        F.col("it.item.to").alias("to_value"),
        F.col("it.item.toString").alias("to_string"),
    )


CHANGE_ORDER = ["changed_at", "history_num", "item_pos"]


def normalise_changes(raw: DataFrame, with_seq: bool = True) -> DataFrame:
    """One row per changed field of each unique history, with UTC time and calendar parts.

    ``seq`` numbers an issue's rows 1.. in (changed_at, numeric history id,
    item position) order and breaks ties between equal times.
    """
    rows = flatten_items(unique_histories(raw))
    rows = rows.withColumns(
        {
            "year": F.year("changed_at"),
            "quarter": F.quarter("changed_at"),
            "month": F.month("changed_at"),
            "week": F.weekofyear("changed_at"),
        }
    )
    cols = [
        "history_id",
        "item_pos",
        "issue_id",
        "issue_key",
        "author",
        "changed_at",
        "year",
        "quarter",
        "month",
        "week",
        "field",
        "from_value",
        "from_string",
        "to_value",
        "to_string",
    ]
    if not with_seq:
        return rows.select(*cols)
    w = Window.partitionBy("issue_key").orderBy(*CHANGE_ORDER)
    return rows.withColumn("seq", F.row_number().over(w).cast("bigint")).select(*cols, "seq")


def workflow_histories(raw: DataFrame, fields: tuple[str, ...] = ("status", "assignee")) -> tuple[DataFrame, Column]:
    """The histories that change one of the given fields, and their items of these fields with the original positions."""
    wanted = F.array(*[F.lit(f) for f in fields])
    items = F.filter(
        F.transform(F.col("items"), lambda x, i: F.struct(i.alias("item_pos"), x.alias("item"))),
        lambda s: F.array_contains(wanted, s["item"]["field"]),
    )
    return raw.where(F.exists("items", lambda x: F.array_contains(wanted, x["field"]))), items


def workflow_changes(raw: DataFrame, fields: tuple[str, ...] = ("status", "assignee")) -> DataFrame:
    """Unique change rows of the given fields only, with an ordering key.

    Items of other fields (ranks, descriptions) are dropped before the dedup
    shuffle, which keeps that shuffle small; original item positions are kept,
    so the order equals that of the full change table.
    """
    return flatten_items(unique_histories(*workflow_histories(raw, fields)))


def change_rows(raw: DataFrame, iv: Interval | None = None, fields: tuple[str, ...] | None = None,
                texts: bool = True) -> DataFrame:
    """Unique change rows with a time in ``iv`` and of the given fields (none: all).

    Times are text with an offset of less than a day, so comparing the text
    with the dates a day outside the interval drops no row of it; that filter
    reaches the scan, and copies of a history share its time.  Without
    ``texts`` the old and new values are null and never leave the scan.
    """
    near = raw
    if iv is not None:
        first = (iv.start - dt.timedelta(days=1)).date().isoformat()
        last = (iv.end + dt.timedelta(days=2)).date().isoformat()
        near = raw.where((F.col("created") >= first) & (F.col("created") < last))

    def slim(x: Column) -> Column:
        values = {v: x[v] if texts else F.lit(None).cast("string") for v in ("from", "fromString", "to", "toString")}
        return F.struct(x["field"].alias("field"), *[c.alias(v) for v, c in values.items()])

    items = F.transform("items", lambda x, i: F.struct(i.alias("item_pos"), slim(x).alias("item")))
    if fields is not None:
        wanted = F.array(*[F.lit(f) for f in fields])
        near = near.where(F.exists("items", lambda x: F.array_contains(wanted, x["field"])))
        items = F.filter(items, lambda s: F.array_contains(wanted, s["item"]["field"]))
    rows = flatten_items(unique_histories(near, items))
    return rows.where(iv.contains("changed_at")) if iv is not None else rows


def normalise_comments(raw: DataFrame) -> DataFrame:
    """One row per comment id (latest scrape) with UTC created and updated times."""
    flat = raw.select(
        "comment_id",
        "issue_id",
        "issue_key",
        F.col("author.key").alias("author"),
        "body",
        utc_time("created").alias("created"),
        utc_time("updated").alias("updated"),
        access_time("api_date_accessed").alias("accessed"),
    )
    return latest_snapshot(
        flat, "comment_id", "accessed", ["issue_id", "issue_key", "author", "body", "created", "updated", "accessed"]
    )


def normalise_accounts(raw: DataFrame) -> DataFrame:
    """The user dimension: one row per account, values unchanged."""
    return raw.select(
        "account_id",
        "active",
        "account_type",
        "display_name",
        F.col("email_address").alias("email"),
        "user_key",
    )


def issue_links(raw_issues: DataFrame, key_prefix: str = "PRJ-") -> DataFrame:
    """Directed, typed link edges of the latest issue snapshots.

    A link is inward when it names an inward issue, else outward; the relation
    text and target come from that side.  Only targets whose key starts with
    ``key_prefix`` are kept; identical links on one issue repeat.
    """
    latest = latest_snapshot(
        raw_issues.select(
            "id", "key", F.col("fields.issuelinks").alias("links"), access_time("api_date_accessed").alias("accessed")
        ),
        "id",
        "accessed",
        ["key", "links"],
    )
    edges = latest.select(F.col("id").alias("id_from"), F.col("key").alias("key_from"), F.explode("links").alias("l"))
    inward = F.col("l.inwardIssue").isNotNull()
    out = edges.select(
        "id_from",
        "key_from",
        F.col("l.type.name").alias("link_type"),
        F.when(inward, F.lit("inward")).otherwise(F.lit("outward")).alias("relation_type"),
        F.when(inward, F.col("l.type.inward")).otherwise(F.col("l.type.outward")).alias("relation"),
        F.when(inward, F.col("l.inwardIssue.id")).otherwise(F.col("l.outwardIssue.id")).alias("id_to"),
        F.when(inward, F.col("l.inwardIssue.key")).otherwise(F.col("l.outwardIssue.key")).alias("key_to"),
    )
    return out.where(F.col("key_to").startswith(key_prefix))
