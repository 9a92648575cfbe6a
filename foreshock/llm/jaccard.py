"""Exact Jaccard similarity self-join on word shingles, with prefix filtering under multiple global orderings.

Identical sets are deduplicated, and likely near-duplicates are grouped into *blocks* of bounded size. Candidate block
pairs come from an equi-join on the prefixes of the first ordering, the rarest shingles. Each task then takes one or two
blocks, applies the filters of all orderings and verifies the remaining pairs. It emits a spanning forest and a link
count per set, never the pairs themselves.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from foreshock.llm.batches import Batches, Ragged, map_batches, sizes_to_offsets
from foreshock.llm.corpus import stored
from foreshock.llm.prefix_filters import PREFIX_SCHEMA, PrefixFilters
from foreshock.llm.shingles import SET_KEY_COLUMNS, Shingled
from foreshock.llm.union_find import UnionFind, find_component_roots
from foreshock.operators.joins import SkewSafeLookup, salted_join

BLOCK_SETS, BLOCK_SHINGLES = 1024, 2**19
# When more connected blocks than this share a shingle, it is cheaper to first find which are in the same component.
HOT_SHINGLE_BLOCK_THRESHOLD = 8

_COMPARISON_COLUMNS = ["node", "n_shingles", "copies", "shingles", "in_prefixes"]
_MEMBER_SCHEMA = (
    "node long, n_shingles long, copies long, shingles binary, in_prefixes binary, "
    "block long, connected long, needed long, root long, links long, probes array<long>"
)


def find_jaccard_components(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    count_links: bool = True,
    num_orderings: int = 3,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Find connected components, linking documents whose shingle sets have at least ``percent`` Jaccard similarity.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the component.
    With ``count_links``, ``n_links`` is the number of other rows directly linked to the row. Counting is quadratic in
    the number of distinct texts in a near-duplicate cluster; without it, blocks known to be connected are not compared.

    Text is split on whitespace and ASCII-lowercased. A text with fewer than ``shingle_words`` words is a single shingle.
    Null or blank texts have no shingles or links, and long texts are not truncated. The threshold is inclusive, and
    duplicate rows are linked. Rows with the same id but different texts are treated separately. ``component_id`` is
    null only if every id in the component is null. Empty input returns no rows, and other columns are ignored.
    """
    shingled = Shingled.of(documents, shingle_words)
    block_join = _BlockJoin(
        PrefixFilters(percent, num_orderings), count_links, block_sets
    )
    prefixed = stored(
        shingled.map_shared(
            block_join.filters.with_prefixes, from_arrow_schema(PREFIX_SCHEMA)
        ),
        "prefixes",
    )
    edges = block_join.findings(prefixed)

    roots = find_component_roots(edges.where("node != root").select("node", "root"))
    sets = shingled.sets.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    components = sets.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), F.sum("copies").alias("rows")
    )
    linked = SkewSafeLookup(
        stored(components.where("rows > 1").drop("rows"), "components"), ["root"]
    ).join(sets)
    singleton_defaults = {"component_id": F.col("doc_id")}
    if count_links:
        linked = linked.join(
            edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        linked = linked.withColumn(
            "n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1
        )
        singleton_defaults["n_links"] = F.lit(0)
    set_lookup = SkewSafeLookup(
        stored(linked.select(*SET_KEY_COLUMNS, *singleton_defaults), "linked-sets"),
        SET_KEY_COLUMNS,
    )
    result_columns = [
        F.coalesce(name, default).alias(name)
        for name, default in singleton_defaults.items()
    ]
    return set_lookup.join(shingled.documents, "left").select(
        "doc_id", "n_shingles", *result_columns
    )


@dataclass(frozen=True)
class _BlockJoin:
    """Blocked similarity join that emits edges from ``node`` to ``root``, with a partial ``links`` count for the node."""

    filters: PrefixFilters
    count_links: bool
    block_sets: int

    def findings(self, prefixed: DataFrame) -> DataFrame:
        # Range partitioning spreads an arbitrarily large family across tasks.
        by_family = prefixed.repartitionByRange("family", "node").sortWithinPartitions(
            "family", "node"
        )
        members = stored(
            map_batches(by_family, self._form_blocks, _MEMBER_SCHEMA), "blocks"
        )
        edges = members.select("node", "root", "links")
        blocks = members.where(F.size("probes") > 0).select(
            "block", "connected", "needed", "probes"
        )
        if self.count_links or (star_pairs := _build_star_pairs(blocks)) is None:
            blocks = blocks.withColumn("side", F.col("block"))
        else:
            star_edges = self._compare(star_pairs, members)
            edges = edges.unionByName(star_edges)
            block_components = find_component_roots(
                star_edges.select("node", "root")
            ).toDF("block", "side")
            blocks = blocks.join(block_components, "block", "left").withColumn(
                "side", F.coalesce("side", "block")
            )
        return edges.unionByName(
            self._compare(_find_candidate_block_pairs(blocks), members)
        )

    def _form_blocks(self, batches: Batches) -> Batches:
        """Split families into blocks and compare the sets within each block.

        Unless links are counted, a component holding the majority of a block becomes its own block, with its root as
        the block id and its size in ``connected``. The first member of each block stores the ``probes`` of all members.
        """
        for batch in filter(len, batches):
            nodes = batch["node"].to_numpy()
            min_overlap = batch["needed"].to_numpy().copy()
            block_ids, component_sizes, roots, link_counts = np.zeros(
                (4, len(batch)), np.int64
            )
            set_probes = Ragged.of_bytes(batch["probes"], np.int64)
            block_probes = [set_probes.values[:0]] * len(batch)
            for rows in self._cuts(batch):
                roots[rows] = nodes[rows]
                if len(rows) > 1:
                    forest = UnionFind(nodes[rows].view(np.uint64))
                    link_counts[rows] = self.filters.link(
                        batch.slice(rows[0], len(rows)), rows, forest, self.count_links
                    )
                    edges = forest.edges()
                    roots[rows[np.searchsorted(nodes[rows], edges["node"])]] = edges[
                        "root"
                    ]
                in_majority = roots[rows] == np.sort(roots[rows])[len(rows) // 2]
                in_majority &= not self.count_links and 2 * in_majority.sum() > len(
                    rows
                )
                component_sizes[rows[in_majority]] = in_majority.sum()
                for block_rows in filter(len, (rows[in_majority], rows[~in_majority])):
                    block_ids[block_rows], min_overlap[block_rows] = (
                        roots[block_rows[0]],
                        min_overlap[block_rows].min(),
                    )
                    block_probes[block_rows[0]] = np.unique(
                        np.concatenate([set_probes[row] for row in block_rows])
                    )
            probe_lists = Ragged(
                np.concatenate(block_probes),
                sizes_to_offsets(np.array(list(map(len, block_probes)))),
            ).to_lists()
            new_columns = {
                "block": block_ids,
                "connected": component_sizes,
                "needed": min_overlap,
                "root": roots,
                "links": link_counts,
            }
            yield pa.record_batch(
                {name: batch[name] for name in _COMPARISON_COLUMNS}
                | new_columns
                | {"probes": probe_lists}
            )

    def _cuts(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield each block's row indices. A block has one family and fits the size limits unless one set exceeds them."""
        families = batch["family"].to_pylist()
        start = 0
        shingle_count = 0
        for row, size in enumerate(batch["n_shingles"].to_pylist()):
            is_full = (
                row - start == self.block_sets or shingle_count + size > BLOCK_SHINGLES
            )
            if row > start and (is_full or families[row] != families[start]):
                yield np.arange(start, row)
                start, shingle_count = row, 0
            shingle_count += size
        yield np.arange(start, len(batch))

    def _compare(self, pairs: DataFrame, members: DataFrame) -> DataFrame:
        """Return the edges and link counts between blocks ``one`` and ``other`` of each pair."""

        def compare_block_pair(pair_members: pa.Table) -> pa.Table:
            (sets,) = pair_members.combine_chunks().to_batches()
            forest = UnionFind(sets["root"].to_numpy().view(np.uint64))
            link_counts = (
                self.filters.link(
                    sets, sets["block"].to_numpy(), forest, self.count_links
                )
                * self.count_links
            )
            edges = forest.edges()
            count_rows = pa.table(
                {"node": sets["node"], "root": sets["node"], "links": link_counts}
            ).filter(link_counts > 0)
            return pa.concat_tables(
                [pa.table(edges | {"links": np.zeros_like(edges["node"])}), count_rows]
            )

        pair_blocks = stored(pairs, "block-pairs").withColumn(
            "block", F.explode(F.array("one", "other"))
        )
        sets = salted_join(
            pair_blocks,
            members.select("block", "root", *_COMPARISON_COLUMNS),
            ["block"],
            rows_per_piece=64,
        )
        return stored(
            sets.groupBy("one", "other").applyInArrow(
                compare_block_pair, "node long, root long, links long"
            ),
            "links",
        )


def _explode_postings(blocks: DataFrame) -> DataFrame:
    return blocks.withColumn("shingle", F.explode("probes")).drop("probes")


def _build_star_pairs(blocks: DataFrame) -> DataFrame | None:
    """Pair each connected block on a hot shingle with that shingle's largest one. Return None if no shingle is hot."""
    postings = _explode_postings(blocks.where("connected > 0"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("blocks"),
        F.max_by("block", F.struct("connected", "block")).alias("other"),
    )
    hot_shingles = stored(
        shingle_stats.where(F.col("blocks") > HOT_SHINGLE_BLOCK_THRESHOLD).drop(
            "blocks"
        ),
        "hubs",
    )
    if hot_shingles.isEmpty():
        return None
    star_pairs = (
        SkewSafeLookup(hot_shingles, ["shingle"])
        .join(postings)
        .select(F.col("block").alias("one"), "other")
    )
    return star_pairs.where("one != other").distinct()


def _find_candidate_block_pairs(blocks: DataFrame) -> DataFrame:
    """Return block pairs that share enough probes, excluding pairs in the same component (``side``).

    Blocks are first joined to the other components on each shingle and only then to those components' blocks, so
    pairs within a component are never generated.
    """
    postings = _explode_postings(blocks).select("shingle", "side", "block", "needed")
    other_postings = postings.toDF("shingle", "other_side", "other", "other_needed")
    shingle_components = other_postings.select("shingle", "other_side").distinct()
    cross_component_postings = salted_join(
        postings, shingle_components, ["shingle"]
    ).where("side < other_side")
    shared_probes = salted_join(
        other_postings, cross_component_postings, ["shingle", "other_side"]
    )
    pairs = shared_probes.groupBy(
        F.col("block").alias("one"),
        "other",
        F.least("needed", "other_needed").alias("needed"),
    )
    return pairs.count().where("count >= needed").select("one", "other")
