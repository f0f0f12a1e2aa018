"""An evaluation fence between two steps of a plan.

Catalyst may inline a projection into every later expression that uses its
columns, and push filters below it. For cheap columns that is a win; for
expensive ones (JSON parsing, regular expressions, long rule chains) it
re-evaluates the same work several times per row and produces very large
generated code. Wrapping each row in a one-element generator stops both
rewrites, so later steps read values computed once. The generator adds no
shuffle and no extra pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def fence(df: DataFrame) -> DataFrame:
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
