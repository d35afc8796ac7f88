"""Lenient JSON access on Variant columns.

Payloads arrive as JSON text. They are parsed once with ``try_parse_json``
(unreadable text becomes NULL) and read with ``try_variant_get``, which casts
numeric strings such as ``"7"`` to numbers and gives NULL for missing or
uncastable values instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse(text: ColumnOrName) -> Column:
    """JSON text to Variant; NULL when the text is NULL or not JSON.

    Spark's parser stops after the first value, whatever follows. So the text is
    parsed as the first of two elements, the second being its own hash. Text
    that does not end with its first value moves or hides the second one."""
    mark = F.xxhash64(_c(text))
    pair = F.try_parse_json(F.concat(F.lit("["), _c(text), F.lit(","), mark.cast("string"), F.lit("]")))
    checked = F.transform(F.array(pair), lambda v: F.when(
        F.try_variant_get(v, "$[1]", "bigint") == mark, F.try_variant_get(v, "$[0]", "variant")))
    return F.get(checked, F.lit(0))


def with_parsed(df, text_col: str, out_col: str = "v"):
    """Add ``out_col`` = the Variant parse of ``text_col``, computed once.

    The parse is produced by a one-element ``explode``, which the optimizer
    neither inlines into each expression that reads it nor pushes below an
    earlier repartition, so a document is parsed exactly once and in the
    tasks that follow the repartition."""
    return df.select("*", F.explode(F.array(parse(text_col))).alias(out_col))


def looks_like_object(text: ColumnOrName) -> Column:
    """Cheap syntactic test that JSON text has an object at its root."""
    return _c(text).rlike(r"^\s*\{")


def looks_like_array(text: ColumnOrName) -> Column:
    """Cheap syntactic test that JSON text has an array at its root."""
    return _c(text).rlike(r"^\s*\[")


def node(v: ColumnOrName, path: str = "$") -> Column:
    """The Variant value at a path (NULL when missing)."""
    return F.try_variant_get(_c(v), path, "variant")


def kind(v: ColumnOrName, path: str = "$") -> Column:
    """Type name of the value at a path: OBJECT..., ARRAY..., STRING, BIGINT, ..."""
    return F.schema_of_variant(node(v, path))


def get_str(v: ColumnOrName, path: str = "$") -> Column:
    """Scalar text at a path. Objects and arrays give NULL, not their JSON."""
    x = node(v, path)
    t = F.schema_of_variant(x)
    return F.when(~t.startswith("OBJECT") & ~t.startswith("ARRAY"),
                  F.try_variant_get(x, "$", "string"))


def get_int(v: ColumnOrName, path: str = "$") -> Column:
    """Integer at a path; numeric strings are cast, anything else is NULL."""
    return F.try_variant_get(_c(v), path, "int")


def get_long(v: ColumnOrName, path: str = "$") -> Column:
    return F.try_variant_get(_c(v), path, "bigint")


def get_double(v: ColumnOrName, path: str = "$") -> Column:
    return F.try_variant_get(_c(v), path, "double")


def get_bool01(v: ColumnOrName, path: str = "$") -> Column:
    """Boolean from JSON true/false or the numbers 1/0; anything else is NULL."""
    x = node(v, path)
    t = F.schema_of_variant(x)
    num = F.try_variant_get(x, "$", "double")
    is_num = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    return (F.when(t == "BOOLEAN", F.try_variant_get(x, "$", "boolean"))
            .when(is_num & (num == 1), F.lit(True))
            .when(is_num & (num == 0), F.lit(False)))


def get_array(v: ColumnOrName, path: str = "$") -> Column:
    """Array of Variant elements at a path; NULL when absent or not an array."""
    return F.try_variant_get(_c(v), path, "array<variant>")


def get_array_or_empty(v: ColumnOrName, path: str = "$") -> Column:
    """Like get_array, but a missing array becomes empty so explode keeps going."""
    return F.coalesce(get_array(v, path), F.array().cast("array<variant>"))
