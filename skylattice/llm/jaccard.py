"""Cluster near-duplicates by exact Jaccard similarity of word shingles, with a grouped prefix join.

Documents with identical shingle sets collapse into one *set*, and sets with the same prefix and
size into one *group*, each identified by its smallest row. Groups that share a prefix shingle go
through length and position filters as a whole; only then are they expanded to their members for
verification (Bouros, Ge and Mamoulis, "Spatio-textual similarity joins", 2012). A bitmap filter
prunes member pairs before their sets are fetched (Sandes, Teodoro and Melo, "Bitmap filter", 2020).

Large clusters of near-duplicates are never expanded into all pairs. Each group is first compared
only with the most central group of each of its shingles, which connects most of a cluster in linear
time. Candidates that are still in different connected components are checked next, so the final
components match those of the full join.
"""

from __future__ import annotations

from collections.abc import Iterable
from fractions import Fraction
from functools import partial
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    posexplode,
    size,
    struct,
)

from skylattice.llm.corpus import Corpus, unique_column_name
from skylattice.llm.shingles import BITMAP_WORDS, build_shingle_profiles
from skylattice.llm.storage import StoredTable, store, store_and_cleanup, store_table
from skylattice.operators.components import weak_components
from skylattice.plans.checkpoints import SavedFrame
from skylattice.plans.joins import find_hot_keys, lookup_join, salted_join
from skylattice.plans.sizing import broadcast_limit, task_rows, tasks_for

# A component with at least this many sets is large: pairs within it are skipped before filtering.
_LARGE_GROUP_SETS = 16
_GROUP_COLUMNS = ("prefix_key", "size", "shared", "prefix")
_SHAPE_COLUMNS = ("crowd", "size", "rest")
_MEMBER_COLUMNS = ("node", "label", "shared", "bitmap")
_INTERMEDIATE_BROADCAST_BYTES = 16 * 2**20


class NearDuplicates:
    """Connected components of ``docs``, linked by Jaccard similarity of at least ``similarity``.

    A document's shingles are its distinct n-grams of ``words`` words, with A-Z lower-cased; a
    shorter text is a single shingle. A null text or one without words has no shingles and matches
    nothing. Every row is a separate document regardless of id, so duplicate rows match each other.
    Empty input gives empty output. A very long text is processed whole on one worker, and memory
    use grows with its length.
    """

    def __init__(self, docs: DataFrame, words: int = 5, similarity: float = 0.8):
        if words < 1 or not 0 < similarity <= 1:
            raise ValueError("Needed are words >= 1 and 0 < similarity <= 1")
        threshold = Fraction(similarity).limit_denominator(10**6)
        self._corpus = Corpus.of(docs)
        self._findings = store_and_cleanup(
            partial(_findings, self._corpus, words, threshold)
        )

    def components(self) -> DataFrame:
        """Return the rows with ``n_shingles``, ``component_size`` and ``component_id`` added.

        The id is the smallest ``doc_id`` in the component; it is null only if all of them are.
        """

        def build_columns(result: Column) -> dict[str, Column]:
            return {
                "n_shingles": result["size"],
                "component_id": coalesce(result["component_id"], "doc_id"),
                "component_size": coalesce(result["component_size"], lit(1)),
            }

        return self._corpus.extend(self._findings, build_columns)

    def kept(self) -> DataFrame:
        """Deduplicate by keeping the row with the smallest id in each component, nulls last."""
        flag_col = unique_column_name(self._corpus.docs, "_first")
        flagged = self._corpus.extend(
            self._findings, lambda result: {flag_col: result["is_first"]}
        )
        return flagged.filter(coalesce(flag_col, lit(True))).drop(flag_col)


class _IntermediateTable(StoredTable):
    """One of the join's many narrow intermediate tables; broadcasting it avoids two shuffles."""

    @property
    def small(self) -> bool:
        return self.bytes <= min(
            _INTERMEDIATE_BROADCAST_BYTES, broadcast_limit(self.spark)
        )


def _store_intermediate(df: DataFrame, **stats: Column) -> _IntermediateTable:
    stored = store(df, **stats)
    return _IntermediateTable(stored.frame, stored.rows, stored.bytes, stored.stats)


def _findings(corpus: Corpus, words: int, similarity: Fraction) -> DataFrame:
    """Return each ``row`` with its ``size`` and, if it could have a match, its component columns."""
    profiles = store_table(build_shingle_profiles(corpus, words, similarity)).frame
    labels = _PrefixJoin(profiles.filter("set_key IS NOT NULL"), similarity).labels()
    labelled = _store_intermediate(labels.join(corpus.select("doc_id"), "row"))
    component_stats = labelled.frame.groupBy("label").agg(
        expr("min(struct(isnull(doc_id) AS nameless, doc_id, row)) AS first"),
        count("*").alias("component_size"),
    )
    components = lookup_join(
        labelled.frame,
        _store_intermediate(component_stats),
        ["label"],
        most=labelled.rows,
    ).selectExpr(
        "row",
        "first.doc_id AS component_id",
        "component_size",
        "row = first.row AS is_first",
    )
    return profiles.select("row", "size").join(
        labelled.view(components).hinted, "row", "left"
    )


class _PrefixJoin:
    """Prefix-filtered similarity join over the ``profiles`` that share enough shingles to match."""

    def __init__(self, profiles: DataFrame, similarity: Fraction):
        self._profiles = profiles
        self._similarity = similarity

    def labels(self) -> DataFrame:
        """Return ``(row, label)``, where rows in the same connected component share a label."""
        rows = self._profiles.withColumn("shared", size("shared"))
        sets = rows.groupBy(*_GROUP_COLUMNS, "set_key", "bitmap").agg(
            F.min("row").alias("node"), count("*").alias("copies")
        )
        sets = _store_intermediate(sets, most=expr("coalesce(max(copies), 0)"))
        groups = sets.frame.groupBy(*_GROUP_COLUMNS).agg(
            F.min("node").alias("leader"), count("*").alias("sets")
        )
        groups = _store_intermediate(groups, most=expr("coalesce(max(sets), 0)"))
        postings = self._postings(groups)

        multi_set_groups = groups.view(
            groups.frame.filter("sets > 1").select("prefix_key", "leader")
        )
        members = lookup_join(
            sets.frame, multi_set_groups, ["prefix_key"], most=groups.stats["most"]
        )
        centre_pairs = postings.frame.filter(self._may_link("", "centre_")).select(
            "leader", "centre"
        )
        edges = self._verified(
            _distinct_pairs(centre_pairs.union(members.select("node", "leader")))
        )
        labelled = _with_component_labels(sets, edges)
        cross_component_pairs = self._bridges(postings, labelled)
        if any(pairs.stats["links"] for pairs in cross_component_pairs):
            edges = edges.plus(
                [pairs.select(*edges.frame.columns) for pairs in cross_component_pairs]
            )
            labelled = _with_component_labels(sets, edges)
        labels = labelled.select("set_key", "label")
        max_copies = sets.stats["most"]
        return lookup_join(
            rows.select("row", "set_key"), labels, ["set_key"], most=max_copies
        ).drop("set_key")

    def _postings(self, groups: StoredTable) -> StoredTable:
        """Return one row per group and prefix shingle, for shingles in more than one set's prefix.

        ``rest`` counts the set's shingles from this one onwards. A shingle's centre is the group
        with the fewest rarer shingles before it, which in a cluster is closest to the shared text.
        """
        postings = groups.frame.select(
            "*", posexplode("prefix").alias("place", "shingle")
        )
        postings = postings.selectExpr(
            "shingle", "prefix_key", "leader", "size", "shared - place AS rest", "sets"
        )
        centres = postings.groupBy("shingle").agg(
            F.sum("sets").alias("sets"),
            expr(
                "min(struct(size - rest AS rarer, -size AS lack, size, rest, leader)) AS best"
            ),
        )
        centres = centres.filter("sets > 1").selectExpr(
            "shingle",
            "best.leader centre",
            "best.size centre_size",
            "best.rest centre_rest",
        )
        return _store_intermediate(
            lookup_join(
                postings.drop("sets"),
                _store_intermediate(centres),
                ["shingle"],
                most=groups.rows,
            )
        )

    def _bridges(self, postings: StoredTable, sets: StoredTable) -> list[StoredTable]:
        """Return verified pairs, including at least one edge between any two components that match.

        The highest-scoring candidate between two components is verified first. Their remaining
        candidates are verified only if it fails.
        """
        members = lookup_join(sets.frame, postings, ["prefix_key"], most=sets.rows)
        members = _store_intermediate(
            members.select("shingle", *_SHAPE_COLUMNS, *_MEMBER_COLUMNS)
        ).frame
        multi_label_shingles = members.groupBy("shingle").agg(
            expr("min(label) < max(label) AS disputed")
        )
        multi_label_shingles = _store_intermediate(
            multi_label_shingles.filter("disputed").select("shingle")
        )
        if not multi_label_shingles.rows:
            return []
        candidates = self._candidates(
            _store_intermediate(
                lookup_join(members, multi_label_shingles, ["shingle"], most=sets.rows)
            )
        )
        top_candidates = candidates.groupBy("between").agg(
            expr("max(struct(promise, src, dst)) AS best")
        )
        first_pass = self._verified(
            _store_intermediate(
                top_candidates.select("between", "best.src", "best.dst")
            )
        )
        if first_pass.stats["links"] == first_pass.rows:
            return [first_pass]
        failed = first_pass.view(
            first_pass.frame.filter("NOT linked").select("between")
        )
        remaining = lookup_join(candidates, failed, ["between"], "left_semi").select(
            "src", "dst"
        )
        return [first_pass, self._verified(_distinct_pairs(remaining))]

    def _candidates(self, sets: StoredTable) -> DataFrame:
        """Return the cross-component pairs of sets that pass all filters, scored in ``promise``.

        Groups with the same ``crowd``, size and position for a shingle are filtered together. The
        side outside a large component is expanded first, and is compared with the other side's
        members by bitmap only.
        """
        signatures = _store_intermediate(
            sets.frame.select("shingle", *_SHAPE_COLUMNS).distinct()
        )
        pairs = _tiled_join(
            _rename_for_side(signatures, "a_").frame,
            _rename_for_side(signatures, "b_"),
            ["shingle"],
        )
        pairs = pairs.filter("a_crowd = '' OR a_crowd < b_crowd")
        pairs = _store_intermediate(pairs.filter(self._may_link("a_", "b_")))
        left_keys, right_keys = (
            _named(prefix, ["shingle", *_SHAPE_COLUMNS]) for prefix in ("a_", "b_")
        )
        left_members = lookup_join(
            _rename_for_side(sets, "a_").frame, pairs, left_keys, most=sets.rows
        )
        member_pairs = _tiled_join(
            left_members, _rename_for_side(sets, "b_"), right_keys
        )
        hamming_sql = " + ".join(
            f"bit_count(a_bitmap[{n}] ^ b_bitmap[{n}])" for n in range(BITMAP_WORDS)
        )
        max_overlap = expr(f"(a_shared + b_shared - ({hamming_sql})) DIV 2")
        candidates = member_pairs.filter("a_label != b_label").filter(
            self._suffices(max_overlap, "a_", "b_")
        )
        return candidates.select(
            struct("a_label", "b_label").alias("between"),
            col("a_node").alias("src"),
            col("b_node").alias("dst"),
            (max_overlap / (col("a_size") + col("b_size"))).alias("promise"),
        )

    def _verified(self, pairs: StoredTable) -> StoredTable:
        """Flag distinct set pairs ``(src, dst, ...)`` as ``linked`` if they meet the threshold."""
        endpoints = pairs.frame.select("*", explode(array("src", "dst")).alias("row"))
        sets = self._profiles.select("row", "size", "shared")
        if pairs.small:
            pair_sets = sets.join(broadcast(endpoints), "row")
        else:
            pair_sets = salted_join(
                endpoints, sets, _find_skewed_keys(endpoints, ["row"]), ["row"]
            )
        pair_sets = pair_sets.groupBy(*pairs.frame.columns).agg(
            F.min("size").alias("a_size"),
            F.max("size").alias("b_size"),
            collect_list("shared").alias("sets"),
        )
        is_match = self._suffices(
            expr("size(array_intersect(sets[0], sets[1]))"), "a_", "b_"
        )
        flagged = pair_sets.select(*pairs.frame.columns, is_match.alias("linked"))
        return _store_intermediate(flagged, links=count_if("linked"))

    def _may_link(self, left_prefix: str, right_prefix: str) -> Column:
        """Check whether two sets can meet the threshold if this is their first shared shingle."""
        return self._suffices(
            least(f"{left_prefix}rest", f"{right_prefix}rest"),
            left_prefix,
            right_prefix,
        )

    def _suffices(self, overlap: Column, left_prefix: str, right_prefix: str) -> Column:
        numerator, denominator = self._similarity.as_integer_ratio()
        total_size = col(f"{left_prefix}size") + col(f"{right_prefix}size")
        return (
            overlap.cast("long") * (denominator + numerator) >= total_size * numerator
        )


def _distinct_pairs(edges: DataFrame) -> StoredTable:
    pairs = edges.toDF("a", "b").selectExpr(
        "least(a, b) AS src", "greatest(a, b) AS dst"
    )
    return _store_intermediate(pairs.filter("src < dst").distinct())


def _with_component_labels(sets: StoredTable, verified: SavedFrame) -> StoredTable:
    """Add each set's component ``label``; ``crowd`` repeats it if the component is large, else ''."""
    edges = verified.frame.filter("linked").select("src", "dst")
    # Materialise the edges as a table to reset the size estimates inflated by upstream joins.
    edges = store_table(edges.coalesce(tasks_for(sets.spark, verified.rows)))
    labels = weak_components(edges.frame).membership().toDF("node", "found", "sets")
    return _store_intermediate(
        sets.frame.join(sets.view(labels).hinted, "node", "left").selectExpr(
            *("set_key", "prefix_key", "node", "shared", "bitmap"),
            "coalesce(found, node) AS label",
            f"if(sets >= {_LARGE_GROUP_SETS}, string(found), '') AS crowd",
        )
    )


def _tiled_join(left: DataFrame, right: StoredTable, keys: list[str]) -> DataFrame:
    """Join on ``keys``, spreading keys that are skewed on both sides across many tasks."""
    if right.small:
        return left.join(right.hinted, keys)
    return salted_join(left, right.frame, _find_skewed_keys(left, keys), keys)


def _find_skewed_keys(df: DataFrame, keys: list[str]) -> SavedFrame:
    return find_hot_keys(df, keys, isqrt(task_rows(df.sparkSession)))


def _named(prefix: str, names: Iterable[str]) -> list[str]:
    return [name if name == "shingle" else prefix + name for name in names]


def _rename_for_side(table: StoredTable, prefix: str) -> StoredTable:
    return table.view(table.frame.toDF(*_named(prefix, table.frame.columns)))
