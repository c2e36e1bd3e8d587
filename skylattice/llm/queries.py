"""Queries that run each operator on a full table in a data directory with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit, lower, sha2

from skylattice.llm.clustering import cluster_vectors
from skylattice.llm.copies import ExactDuplicates
from skylattice.llm.embeddings import EmbeddingDuplicates
from skylattice.llm.infilling import InfillingConfig, fill_in_middle, restored
from skylattice.llm.jaccard import NearDuplicates
from skylattice.llm.lines import CommonLineThresholds, remove_common_lines
from skylattice.llm.mixing import MixingConfig, build_mixing_plan
from skylattice.llm.packing import chunk_documents, pack_chunks
from skylattice.llm.search import quantize, find_top_matches
from skylattice.llm.storage import store_table
from skylattice.llm.substrings import remove_repeated_passages
from skylattice.llm.suffix_tree import SuffixTreeModel
from skylattice.llm.toxicity import fit_toxicity, score_toxicity
from skylattice.llm.warc_reader import read_warc
from skylattice.llm.warc_writer import PAGE_ID_FIELD, base32_sha1, write_warc
from skylattice.plans.joins import lookup_join
from skylattice.sources.folders import new_scratch_path
from skylattice.sources.tables import table_path

RECIPE = MixingConfig(weights=(5, 2, 1), budget=1.0, max_repeats=3)
LINE_RULE = CommonLineThresholds(min_length=20, min_documents=3)
INFILLING = InfillingConfig(unit="line", percent=100, spm_percent=50, seed=7)
TOXIC_SCORE = 0.7
SEQUENCE_TOKENS = 1024
END_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    plan = build_mixing_plan(read(spark, data_dir, "documents"), RECIPE)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 35-word spans and summarize each document's remaining text."""
    deduped = remove_repeated_passages(
        _read_texts(spark, data_dir), window=35, single_spaces=True
    )
    return deduped.select("doc_id", "n_words", "n_removed", _kept_sha256())


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk a training sequence and offset."""
    return pack_chunks(
        tokenize_and_chunk(_read_texts(spark, data_dir)).drop("ids"), SEQUENCE_TOKENS
    )


def tokenize_and_chunk(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Chunk ``docs`` with the standard tokenizer; each chunk includes ``ids`` and ``ids_crc32``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = chunk_documents(docs, tokenizer_path, SEQUENCE_TOKENS, END_ID)
    return chunks.withColumn("ids_crc32", crc32("ids"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on 80% of the documents."""
    docs = _read_texts(spark, data_dir).withColumn("held_out", _is_holdout(5))
    model = SuffixTreeModel(docs.filter("NOT held_out"))
    scored = model.score(docs).withColumn(
        "train_tokens", lit(model.tokens).cast("long")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = _read_texts(spark, data_dir)
    model = fit_toxicity(docs, read(spark, data_dir, "labels").filter(~_is_holdout(3)))
    predicted = (col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    scored = score_toxicity(docs, model, "score")
    return scored.select("doc_id", _is_holdout(3).alias("held_out"), "score", predicted)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines found in three or more documents and summarize the remaining text."""
    cleaned = remove_common_lines(_read_texts(spark, data_dir), LINE_RULE)
    return cleaned.select("doc_id", "n_lines", "n_dropped", _kept_sha256())


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with 4-word shingle Jaccard similarity >= 0.85."""
    components = NearDuplicates(
        _read_texts(spark, data_dir), words=4, similarity=0.85
    ).components()
    return components.select("doc_id", "n_shingles", "component_id", "component_size")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    report = ExactDuplicates(_read_texts(spark, data_dir)).report()
    return report.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five inner-product matches for each embedding whose id is divisible by 50."""
    vectors = quantize(read(spark, data_dir, "embeddings"), scale=256)
    return find_top_matches(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back, and summarize each record's resolved payload."""
    archive_dir = new_scratch_path(spark, "archives")
    write_warc(read(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=0)
    records = store_table(
        read_warc(spark, archive_dir).selectExpr(
            f"bigint(fields['{PAGE_ID_FIELD.lower()}']) AS page_id",
            "fields['warc-type'] AS record_type",
            "coalesce(fields['warc-refers-to'], fields['warc-record-id']) AS response",
            "bigint(length(payload)) AS payload_bytes",
            "sha1(payload) AS sha1",
        )
    )
    responses = records.view(records.frame.filter("record_type = 'response'"))
    revisits = lookup_join(
        records.frame.filter("record_type = 'revisit'").drop("payload_bytes", "sha1"),
        responses.select("response", "payload_bytes", "sha1", "page_id AS refers_to"),
        ["response"],
    )
    resolved = revisits.unionByName(responses.frame, allowMissingColumns=True)
    digest = base32_sha1(col("sha1")).alias("payload_digest")
    return resolved.select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def centroid_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to one of 16 clusters using three iterations of integer k-means."""
    vectors = quantize(read(spark, data_dir, "embeddings"), scale=64)
    result = cluster_vectors(vectors, clusters=16, dimensions=64, rounds=3, seed=1)
    clusters = result.clusters.selectExpr(
        "cluster",
        "inertia AS cluster_inertia",
        "sha2(array_join(cast(centroid AS array<string>), ','), 256) AS centroid_sha256",
    )
    inertia = lit(result.inertia).cast("long").alias("inertia")
    return result.assignments.join(broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", inertia, "centroid_sha256"
    )


def infilled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with hashes to verify the round trip."""
    fim_docs = fill_in_middle(_read_texts(spark, data_dir), INFILLING)
    return fim_docs.select(
        *("doc_id", "n", "form", "prefix_chars", "middle_chars"),
        sha2("text", 256).alias("output_sha256"),
        sha2(restored(col("text"), col("form"), INFILLING), 256).alias(
            "restored_sha256"
        ),
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of embeddings with cosine similarity >= 0.98 within each label."""
    return EmbeddingDuplicates(
        read(spark, data_dir, "embeddings"), similarity=0.98
    ).report()


def _is_holdout(num_folds: int) -> Column:
    """Return whether a row is in the holdout fold, one of ``num_folds``; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(1)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "documents").select("doc_id", "text")


def _kept_sha256() -> Column:
    return sha2("text", 256).alias("kept_sha256")
