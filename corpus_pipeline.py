"""Build packed training sequences from raw documents: filter, deduplicate twice, mix and pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All but the last preserve their input columns. Null and
empty texts pass every filter, rows with null or duplicate ids are treated as ordinary documents,
and empty input produces empty output. Very long texts are evaluated in full and split only during
packing. Until then, extra columns pass through regardless of their names. See the operators in
``skylattice.llm`` for details.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from skylattice.llm.corpus import unique_column_name
from skylattice.llm.jaccard import NearDuplicates
from skylattice.llm.lines import remove_common_lines
from skylattice.llm.mixing import mix_sources
from skylattice.llm.packing import assemble_sequences, pack_chunks
from skylattice.llm.queries import (
    LINE_RULE,
    RECIPE,
    SEQUENCE_TOKENS,
    TOXIC_SCORE,
    read,
    tokenize_and_chunk,
)
from skylattice.llm.storage import store_and_cleanup
from skylattice.llm.toxicity import fit_toxicity, score_toxicity
from skylattice.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    model = fit_toxicity(docs, read(spark, sf_dir, "labels"))
    score_col = unique_column_name(docs, "toxicity")
    return (
        score_toxicity(docs, model, score_col)
        .filter(col(score_col) < TOXIC_SCORE)
        .drop(score_col)
    )


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop boilerplate lines and recompute ``n_chars`` where the text has changed."""
    cleaned = remove_common_lines(_wrap_rows(docs, "doc_id", "text"), LINE_RULE)
    updated_doc = col("doc").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", length("text").cast(dict(docs.dtypes)["n_chars"])
        )
    doc = when(col("n_dropped") > 0, updated_doc).otherwise(col("doc"))
    return cleaned.select(doc.alias("doc")).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return NearDuplicates(docs, words=5, similarity=0.8).kept()


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample sources to their target weights; repeated rows keep their ids."""
    return mix_sources(_wrap_rows(docs, "doc_id", "text", "source"), RECIPE).select(
        "doc.*"
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the mixed documents and assign each chunk of ``ids`` a position in a sequence."""
    return pack_chunks(tokenize_and_chunk(docs), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_common_lines),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each as Parquet to the shared scratch directory.

    Once a stage is written, its input and intermediate tables are released.
    """
    docs = read(spark, sf_dir, "documents")
    previous = None
    for _, stage in STAGES:
        result = store_and_cleanup(partial(stage, spark, docs, sf_dir))
        if previous is not None:
            previous.discard()
        docs, previous = result.frame, result
    return docs


def main() -> None:
    """Convert the documents in a data directory into a new Parquet table of training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args()
    packed = run(build_session("corpus-pipeline"), args.data_dir)
    assemble_sequences(packed).write.parquet(args.output)


def _wrap_rows(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select ``required_cols`` plus the full row as a ``doc`` struct.

    Nesting the row avoids name collisions with an operator's output columns.
    """
    return docs.select(*required_cols, struct("*").alias("doc"))


if __name__ == "__main__":
    main()
