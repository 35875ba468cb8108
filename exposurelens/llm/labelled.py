"""A bounded part of the labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: At most about this many labelled documents are used to fit one classifier.
LEARN_DOCUMENTS = 40_000


def labelled_part(docs: DataFrame, labels: DataFrame, label: str, documents: int = LEARN_DOCUMENTS) -> DataFrame:
    """The rows of ``docs`` that ``labels`` covers, with ``label`` and a ``half`` (0 or 1).

    About ``documents`` of them are chosen by a hash of doc_id. Their ids are few enough to
    broadcast, so no text is shuffled. Labels of a repeated id count once, the highest.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
             .groupBy("doc_id").agg(F.max(label).alias(label)))
    share = min(1.0, documents / max(1, known.count()))
    key = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = known.where(key < int(share * 1_000_000)).withColumn("half", key % 2)
    return docs.join(F.broadcast(chosen), "doc_id")
