"""Record encodings: JSON objects and delimited text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_json_object(fields: list[str]) -> Column:
    """One JSON object per row with ``fields`` as keys, in order.

    Numbers stay JSON numbers, strings are escaped per JSON (tabs and
    spaces preserved), and null fields are left out of the object.
    """
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})


def join_fields(cols: list[Column], sep: str = ",", null_text: str = "null") -> Column:
    """Join values as text with ``sep``, writing nulls as ``null_text``."""
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit(null_text)) for c in cols])
