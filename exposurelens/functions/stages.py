"""Computing expensive columns once per row.

Catalyst may inline a projected column into every expression that reads it,
and into filters it pushes down, which is right for cheap expressions and
costly for a document parse, a long rule chain or a nested struct read many
times. A one-element ``inline`` is a generator: its fields are computed once
per row and read downstream as plain attributes. It adds no shuffle and no
extra pass; the rows stay in the task that produced them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def materialized(df: DataFrame, *cols: Column) -> DataFrame:
    """``df`` with ``cols`` added, each evaluated exactly once per row."""
    return df.select("*", F.inline(F.array(F.struct(*cols))))
