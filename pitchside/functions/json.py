"""JSON helpers.

Two representations meet here.  Landed bodies are parsed once into a VARIANT and fields are
read from it with ``try_variant_get``; that keeps the distinction between an absent key
(SQL NULL) and an explicit JSON null (a variant null), which decides between the ``'[]'``
and ``'null'`` defaults of the raw tables.  Raw tables store nested values as JSON text,
which the staging models read with ``from_json`` over a minimal schema whose leaves are
strings, then cast: under ANSI mode a non-integer text fails the query instead of silently
becoming NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_text(col: str | Column, ddl: str) -> Column:
    """Parse JSON text with a DDL schema; the text ``null`` and missing paths give NULL fields."""
    return F.from_json(col if isinstance(col, Column) else F.col(col), ddl)


def variant_field(v: str | Column, path: str, dtype: str = "string") -> Column:
    """Scalar at ``path`` of a variant, cast to ``dtype``; NULL when absent, JSON null, an object or an array."""
    v = v if isinstance(v, Column) else F.col(v)
    value = F.try_variant_get(v, path, dtype)
    if dtype != "string":
        return value
    # Text that starts with a bracket may be a container written out; only then is its type looked up.
    container = F.schema_of_variant(F.try_variant_get(v, path, "variant")).rlike("^(OBJECT|ARRAY)")
    return F.when(~F.coalesce(value.startswith("{") | value.startswith("["), F.lit(False)) | ~container, value)


def variant_json(v: str | Column, path: str) -> Column:
    """JSON text of the subtree at ``path``: ``'null'`` for an explicit null, SQL NULL when absent."""
    return F.to_json(F.try_variant_get(v if isinstance(v, Column) else F.col(v), path, "variant"))


def json_text(v: str | Column, path: str, default: str) -> Column:
    """JSON text of the subtree at ``path``, or ``default`` (``'null'`` or ``'[]'``) when absent."""
    return F.coalesce(variant_json(v, path), F.lit(default))


def canonical_json(text: str | Column) -> Column:
    """Canonical text of a JSON value (keys sorted, spacing removed) so parsed values compare equal."""
    return F.to_json(F.try_parse_json(text if isinstance(text, Column) else F.col(text)))
