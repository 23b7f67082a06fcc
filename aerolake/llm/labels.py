"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.text import known_text


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, per_class: int) -> tuple[pa.Array, np.ndarray]:
    """Texts and 0/1 labels of at most ``per_class`` labelled rows of each class.

    ``usable`` is a condition on ``doc_id``. Rows are taken in the order of a
    hash of their id, so the sample is the same on every run. Ids labelled
    twice count once, by their greater label; NULL labels and ids are left out.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & usable) \
        .groupBy("doc_id").agg(F.max(label).alias("_label"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = known.where("_label = 0").orderBy(*order).limit(per_class) \
        .unionAll(known.where("_label <> 0").orderBy(*order).limit(per_class))
    found = docs.select("doc_id", known_text("text").alias("_text")) \
        .join(F.broadcast(chosen), "doc_id").orderBy(*order, "_text").limit(2 * per_class).toArrow()
    texts = found["_text"].combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    return texts, (found["_label"].to_numpy() != 0).astype(np.float64)
