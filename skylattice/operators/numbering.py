"""Integer encoding of airport codes, for algorithms that shuffle many rows per airport."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skylattice.plans.checkpoints import SavedFrame, save
from skylattice.plans.graph import Graph
from skylattice.plans.joins import lookup_join
from skylattice.plans.ordering import with_row_number


class IndexedGraph:
    """A copy of a graph with integer node IDs assigned in airport code order.

    Consecutive 32-bit IDs let Spark look up edges by index and pack a pair of airports
    into one join key; bigints are used only if the airport count could overflow an int.
    """

    def __init__(self, graph: Graph):
        max_nodes = 2 * graph.table.rows
        with graph.sized():
            codes = graph.nodes().select(col("node").alias("code")).distinct()
            ids = with_row_number(codes, "id", [], ["code"], max_nodes)
            id_type = "int" if max_nodes < 2**31 else "bigint"
            self.ids = save(ids.withColumn("id", col("id").cast(id_type)))
            self.graph = Graph(self.encode(graph.edges, "src", "dst"), graph.by)

    def all_sources(self) -> SavedFrame:
        """Return every node ID as a ``source``."""
        return self.ids.select("id AS source")

    def encode(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the codes in ``columns`` with IDs; unknown codes become null."""
        return self._translate(df, columns, "code", "id")

    def decode(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the IDs in ``columns`` with codes."""
        return self._translate(df, columns, "id", "code")

    def per_airport(self, node_values: DataFrame) -> DataFrame:
        """Left join every ``airport`` to ``node_values`` on ``node``, filling nulls with zero."""
        airports = self.ids.frame.selectExpr("code AS airport", "id AS node")
        return airports.join(node_values, "node", "left").drop("node").fillna(0)

    def _translate(
        self, df: DataFrame, columns: tuple[str, ...], from_col: str, to_col: str
    ) -> DataFrame:
        for column in columns:
            lookup = self.ids.select(f"{from_col} AS {column}", f"{to_col} AS _new")
            df = lookup_join(df, lookup, [column], "left")
            df = df.drop(column).withColumnRenamed("_new", column)
        return df
