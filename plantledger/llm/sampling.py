"""Samples of texts that fit in memory, also where most rows are copies of a few texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantledger.session import materialize

_STEPS = 1 << 30


def _drawn(rows: DataFrame, key: Column, most: int, group: Column) -> Column:
    """Whether a row's text is one of about ``most`` different ones of its group, told by its hash ``key``."""
    held = rows.groupBy(group.alias("value")).agg(F.approx_count_distinct(key, 0.02).alias("n")).collect()
    limit = F.lit(0)
    for value, count in held:
        limit = F.when(group == value, F.lit(int(min(1.0, most / max(1, count)) * _STEPS))).otherwise(limit)
    return F.pmod(key, F.lit(_STEPS)) < limit


def draw_texts(rows: DataFrame, text: str, most: int) -> DataFrame:
    """The distinct rows of about ``most`` different texts, or of all if there are fewer.

    Texts are drawn by their hash, so the same rows give the same sample.
    """
    return rows.where(_drawn(rows, F.xxhash64(text), most, F.lit(0))).distinct().sortWithinPartitions(text)


def draw_labelled(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str, most: int,
                  each_label: bool = False) -> DataFrame:
    """(text, label) of about ``most`` different labelled texts, or of as many of each label.

    ``labels`` has an id and a small number of label values. Only ids and hashes are joined
    with it; of the texts, just the drawn ones leave their task. Nulls are never drawn.
    """
    keyed = docs.where(F.col(text).isNotNull()).select(doc_id, F.xxhash64(text).alias("text_key"))
    known = materialize(keyed.join(labels.where(F.col(label).isNotNull()), doc_id), docs.sparkSession, "labelled-keys")
    drawn = (known.where(_drawn(known, F.col("text_key"), most, F.col(label) if each_label else F.lit(0)))
             .groupBy("text_key", label).agg(F.min(doc_id).alias(doc_id)))
    return (docs.select(doc_id, text).join(F.broadcast(drawn), doc_id).where(F.xxhash64(text) == F.col("text_key"))
            .select(text, label).distinct().sortWithinPartitions(text))
