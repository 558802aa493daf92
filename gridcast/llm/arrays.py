"""Small lookup arrays inside plans."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_array(values: Iterable, kind: str) -> Column:
    """An array of numbers that Spark turns into one constant when it plans the query, however
    many there are; `kind` is their type."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")
