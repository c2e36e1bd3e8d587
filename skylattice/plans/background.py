"""Concurrent execution of iterative algorithms."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from skylattice.plans.checkpoints import save_table
from skylattice.plans.graph import Graph


@contextmanager
def alongside(
    graph: Graph, algorithm: Callable[[Graph], DataFrame]
) -> Iterator[Future[DataFrame]]:
    """Run ``algorithm(graph)`` in a background thread while the ``with`` block executes.

    Each workload uses executors left idle between the other's stages. Iterative algorithms modify
    their session config, so the background algorithm gets its own session.
    """
    saved = save_table(graph.edges)
    edges = (
        _clone_session(graph.spark)
        .read.schema(graph.edges.schema)
        .parquet(*saved.folders)
    )
    target = inheritable_thread_target(graph.spark)(algorithm)
    with ThreadPoolExecutor(max_workers=1) as pool:
        yield pool.submit(
            copy_context().run, target, Graph(replace(saved, frame=edges), graph.by)
        )


def _clone_session(spark: SparkSession) -> SparkSession:
    """Clone the session, keeping runtime config (e.g. storage options) unlike ``newSession``."""
    return SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
