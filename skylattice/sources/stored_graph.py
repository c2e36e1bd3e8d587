"""A graph persisted as a vertex table and an edge table that are updated atomically."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylattice.sources.versioned import VersionedTable

_EDGES_SCHEMA = (
    "src string, dst string, distance double, last_flight_id bigint, records bigint"
)


class StoredGraph:
    """A snapshot of the graph in ``graph_dir`` as of this object's creation or its last write.

    Each update writes the airports and then the edges under the same version. The edge table
    determines the current version, so readers never see a partial update, even if the writer fails.
    """

    def __init__(self, spark: SparkSession, graph_dir: str):
        self._airports = VersionedTable(
            spark, f"{graph_dir}/vertices", "airport string"
        )
        self._edges = VersionedTable(
            spark, f"{graph_dir}/edges", _EDGES_SCHEMA, ["src", "dst"]
        )
        self._next = self._edges.next_version()

    def exists(self) -> bool:
        """Return whether a graph has been committed at this location."""
        return self._next > 0

    def airports(self) -> DataFrame:
        """Return one row per ``airport``."""
        return self._airports.read(self._next)

    def edges(self) -> DataFrame:
        """Return the routes. ``last_flight_id`` and ``records`` summarize the flight history."""
        return self._edges.read(self._next)

    def replace(self, airports: DataFrame, edges: DataFrame) -> None:
        """Overwrite the graph with ``airports`` and ``edges``."""
        version = self._airports.next_version()
        self._airports.replace(airports, version)
        self._edges.replace(edges, version)
        self._next = version + 1

    def extend(self, airports: DataFrame, edges: DataFrame) -> None:
        """Insert any new ``airports``, which must be distinct, and upsert ``edges``."""
        version = self._airports.next_version()
        new_airports = airports.join(self.airports(), "airport", "left_anti")
        if version == self._next:
            self._airports.commit(new_airports, version)
        else:
            # An interrupted write committed airports but no edges; supersede it with a snapshot.
            self._airports.replace(self.airports().unionByName(new_airports), version)
        self._edges.commit(edges, version)
        self._next = version + 1
