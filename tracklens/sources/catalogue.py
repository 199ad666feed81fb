"""Selecting issue fields by friendly name through a field catalogue.

A tracker names its fields twice: an id used in the dump (``issuetype``,
``customfield_10004``) and a display name (``Issue Type``, ``Story Points``).
Reports ask for display names; the catalogue ``(name, key)`` resolves them.
Output columns are the display names in lower case with spaces as ``_``.
User fields yield the account key, named-value fields their name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklens.functions.joins import bounded_broadcast


def column_name(name: str) -> str:
    return name.strip().lower().replace(" ", "_")


def _value(field: T.StructField, path: str) -> Column:
    dt = field.dataType
    if isinstance(dt, T.StructType):
        names = [f.name for f in dt.fields]
        if "key" in names:
            return F.col(f"{path}.key")
        if "name" in names:
            return F.col(f"{path}.name")
        if len(names) == 1:
            return F.col(f"{path}.{names[0]}")
    if isinstance(dt, T.ArrayType) and isinstance(dt.elementType, T.StructType):
        inner = [f.name for f in dt.elementType.fields]
        if "name" in inner:
            return F.transform(F.col(path), lambda e: e["name"])
    return F.col(path)


def project_fields(issues: DataFrame, catalogue: DataFrame, names: list[str],
                   keep: tuple[str, ...] = ("id", "key")) -> DataFrame:
    """Select ``names`` (display names, matched case-insensitively) from the ``fields`` struct.

    The catalogue is a small caller table; only the requested entries are
    collected.  Entries that the dump lacks are passed over, of several fields
    with one name the first by id is taken, and an unknown name is an error.
    """
    wanted, present = [n.lower() for n in names], issues.schema["fields"].dataType.names
    entries = catalogue.where(F.lower("name").isin(wanted) & F.col("key").isin(present)).select("name", "key").collect()
    found = {r["name"].lower(): r["key"] for r in sorted(entries, key=lambda r: r["key"], reverse=True)}
    missing = [n for n in names if n.lower() not in found]
    if missing:
        raise ValueError(f"unknown fields: {missing}")
    fields = {f.name: f for f in issues.schema["fields"].dataType.fields}
    cols = [_value(fields[found[n.lower()]], f"fields.{found[n.lower()]}").alias(column_name(n)) for n in names]
    return issues.select(*keep, *cols)


def _is_filled(value: Column, kind: T.DataType) -> Column:
    """Whether a value says something: null, empty text and empty lists don't, a struct does if any of its fields does."""
    if isinstance(kind, T.StructType):
        inner = [_is_filled(value[f.name], f.dataType) for f in kind.fields]
        return reduce(Column.__or__, inner, F.lit(False))
    if isinstance(kind, (T.ArrayType, T.MapType)):
        return F.coalesce(F.size(value) > 0, F.lit(False))
    if isinstance(kind, T.StringType):
        return F.coalesce(value != "", F.lit(False))
    return value.isNotNull()


def field_usage(issues: DataFrame, changes: DataFrame, catalogue: DataFrame) -> DataFrame:
    """For each field of ``catalogue (key, name)``, how many issues fill it and how often it changed.

    ``issues`` are raw snapshots with all their fields, the latest per ``id``
    counts; ``changes`` are change rows (``issue_key, field``), whose field is an
    id or a display name in any case.  All fields are counted in one pass, and
    only a flag per field leaves the scan.  Returns ``field_id, name, in_dump,
    filled`` (null for fields that the dump lacks), ``changes, changed_issues``.
    """
    fields = issues.schema["fields"].dataType.fields
    flags = F.array(*[_is_filled(F.col(f"fields.`{f.name}`"), f.dataType) for f in fields])
    latest = issues.groupBy("id").agg(F.max_by(flags, "api_date_accessed").alias("flags"))
    counts = latest.agg(*[F.count_if(F.col("flags")[i]).alias(f"n{i}") for i in range(len(fields))])
    filled = counts.select(F.inline(F.array(*[F.struct(F.lit(f.name).alias("field_id"), F.col(f"n{i}").alias("filled")) for i, f in enumerate(fields)])))
    known = catalogue.select(F.col("key").alias("field_id"), "name")
    spelled = known.select("field_id", F.explode(F.array_distinct(F.array(F.lower("field_id"), F.lower("name")))).alias("spelling"))
    touched = changes.groupBy(F.lower("field").alias("spelling"), "issue_key").agg(F.count("*").alias("n"))
    changed = touched.join(bounded_broadcast(spelled), "spelling").groupBy("field_id").agg(
        F.sum("n").alias("changes"), F.count_distinct("issue_key").alias("changed_issues"))
    return known.join(filled, "field_id", "left").join(changed, "field_id", "left").select(
        "field_id", "name", F.col("field_id").isin([f.name for f in fields]).alias("in_dump"), "filled",
        F.coalesce("changes", F.lit(0)).alias("changes"), F.coalesce("changed_issues", F.lit(0)).alias("changed_issues"))
