"""Spark configuration and data directory fixtures for the corpus tests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from skylattice.llm.parcels import BUCKET_TEXT_BYTES
from skylattice.plans.sizing import settings
from tests.llm.samples import SCHEMAS, build_edge_case_tables
from tests.support import create_arrow_table


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "4"}):
        yield


@pytest.fixture
def as_if_large(spark, as_if_large):
    """Extend the base fixture: several buckets per task, no auto-broadcast, tiny Arrow batches."""
    overrides = {
        BUCKET_TEXT_BYTES: "600",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(scope="session")
def odd_corpus_dir(spark, tmp_path_factory):
    return _write_tables(
        tmp_path_factory.mktemp("odd-corpus"), build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tmp_path_factory):
    return _write_tables(
        tmp_path_factory.mktemp("empty-corpus"), dict.fromkeys(SCHEMAS, ())
    )


def _write_tables(output_dir, tables) -> str:
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(rows, SCHEMAS[name]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
