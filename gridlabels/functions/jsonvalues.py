"""Reading irregular JSON bodies as Spark VARIANT values.

Bodies are parsed once with ``try_parse_json``; unreadable text gives null.
A JSON null inside a document is a *variant* null, distinct from a missing key
(SQL null), which is what key-presence tests rely on.  Bodies with duplicate
keys need the session setting that ``use_utc`` makes; bare NaN is unreadable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse(col: str | Column) -> Column:
    """The text as one JSON value; null if it is not valid or goes on after the value.

    The parser stops after the first value, so the text is read as the first of two
    list elements: anything that follows it breaks the list.
    """
    values = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), _c(col), F.lit(",0]"))), "$", "array<variant>")
    # a filter over one list, so that the text is parsed once and not for the test as well
    return F.get(F.get(F.filter(F.array(values), lambda v: F.size(v) == 2), 0), 0)


def get(v: str | Column, path: str, type_: str = "variant") -> Column:
    return F.try_variant_get(_c(v), path, type_)


def kind(v: str | Column) -> Column:
    """'OBJECT<…>', 'ARRAY<…>', 'STRING', 'BOOLEAN', 'BIGINT', … or 'VOID' for null."""
    return F.schema_of_variant(_c(v))


def is_object(v: str | Column) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def is_string(v: str | Column) -> Column:
    return F.coalesce(kind(v) == "STRING", F.lit(False))


def has_key(v: str | Column, key: str) -> Column:
    """The object has ``key`` (whatever its value, JSON null included)."""
    return get(v, f"$.{key}").isNotNull()


def present(v: str | Column) -> Column:
    """Neither missing nor JSON null."""
    c = _c(v)
    return c.isNotNull() & ~F.is_variant_null(c)


def json_null_to_sql(v: str | Column) -> Column:
    c = _c(v)
    return F.when(present(c), c)


def as_list(v: str | Column, path: str = "$") -> Column:
    """The value at ``path`` as array<variant> when it is a JSON list, else null."""
    return get(v, path, "array<variant>")


def as_map(v: str | Column, path: str = "$") -> Column:
    """The value at ``path`` as map<string,variant> when it is an object, else null."""
    return get(v, path, "map<string,variant>")


def is_true(v: str | Column) -> Column:
    """JSON boolean true (the string 'true' does not count)."""
    c = _c(v)
    return F.coalesce((kind(c) == "BOOLEAN") & F.try_variant_get(c, "$", "boolean"), F.lit(False))


def truthy(v: str | Column) -> Column:
    """Truth value of a JSON value: false, null, 0, '', [] and {} are false."""
    c = _c(v)
    k = kind(c)
    return F.coalesce(
        F.when(~present(c), F.lit(False))
        .when(k == "BOOLEAN", F.try_variant_get(c, "$", "boolean"))
        .when(k == "STRING", F.length(F.try_variant_get(c, "$", "string")) > 0)
        .when(k.startswith("ARRAY"), F.size(as_list(c)) > 0)
        .when(k.startswith("OBJECT"), F.size(as_map(c)) > 0)
        .otherwise(F.try_variant_get(c, "$", "double") != 0),
        F.lit(False))


def text_of(v: str | Column) -> Column:
    """A scalar JSON value as text (strings unquoted, numbers as written); null stays null."""
    c = json_null_to_sql(v)
    return F.when(is_string(c), F.try_variant_get(c, "$", "string")).otherwise(F.to_json(c))
