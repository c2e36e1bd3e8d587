"""Toxicity scoring with a recurrent network trained on a sample and run on every text window."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    octet_length,
    shiftrightunsigned,
    when,
    xxhash64,
)

from skylattice.llm.corpus import spread
from skylattice.llm.storage import store
from skylattice.llm.toxicity_model import ToxicityModel, TrainingConfig


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 5_000,
    sample_bytes: int = 12 * 2**20,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on a sample of ``docs``, using the ``toxic`` column of ``labels`` as target.

    The sample has at most ``sample_rows`` untruncated texts and ``sample_bytes`` bytes in total.
    Sampling is hash-based and stratified to balance the classes as far as possible. Rows with a
    null id, text or label are ignored. Conflicting labels for an id or text resolve to toxic, and
    texts are deduplicated. If either class is missing (e.g. on empty input), the model scores every
    text as 0.
    """
    doc_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("toxic")
    )
    doc_labels = (
        doc_labels.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    doc_labels = store(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id"),
        toxic=F.sum("toxic"),
    )
    n_toxic = doc_labels.stats["toxic"] or 0
    # Scaling a uniform value by the class size gives the row's expected rank within its class.
    uniform = shiftrightunsigned(xxhash64(lit(config.seed), "doc_id"), 11) / 2.0**53
    rank = uniform * when(col("toxic") == 1, n_toxic).otherwise(
        doc_labels.rows - n_toxic
    )
    sampled_labels = (
        doc_labels.frame.withColumn("rank", rank).orderBy("rank").limit(sample_rows)
    )
    texts = docs.select("doc_id", "text").filter(octet_length("text") <= sample_bytes)
    texts = texts.join(broadcast(sampled_labels), "doc_id").groupBy("text")
    texts = store(
        texts.agg(F.max("toxic").alias("toxic"), F.min("rank").alias("rank"))
    ).frame
    sample = _take_within_budget(texts, sample_rows, sample_bytes)
    return ToxicityModel.fit(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy(), config
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add ``output_col`` with the maximum toxicity score (0 to 1) over all windows of each text.

    The score depends only on the text, and is 0 if the text is null or has no words. Each text is
    scored in full by a single worker, regardless of its length.
    """
    score_udf = arrow_udf(lambda texts: pa.array(model.score(texts)), "double")
    return spread(docs).withColumn(output_col, score_udf("text"))


def _take_within_budget(texts: DataFrame, max_rows: int, byte_budget: int) -> pa.Table:
    """Collect the first ``max_rows`` texts by rank, skipping any over the remaining byte budget."""
    hashed = texts.withColumns(
        {"name": xxhash64("text"), "bytes": octet_length("text")}
    )
    selected_hashes = []
    for text_hash, size in (
        hashed.orderBy("rank", "name").select("name", "bytes").take(max_rows)
    ):
        if size <= byte_budget:
            selected_hashes.append(text_hash)
            byte_budget -= size
    selected = texts.sparkSession.createDataFrame(
        pa.table({"name": np.array(selected_hashes, np.int64)})
    )
    return hashed.join(broadcast(selected), "name").toArrow().sort_by("name")
