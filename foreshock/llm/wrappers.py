"""Main text extraction from web pages by wrapper induction.

The DOM trees of a host's pages are aligned by simple tree matching (Yang, 1991) into one wrapper of *slots*. Text that
most pages share in the same slot is template text, and a slot of mostly links is navigation. Ads and comments also vary
between pages, so the main content is the zone of the remaining slots that holds most of the host's text. Markup informs
that choice by weighting the slots.

Pages are parsed without a shuffle. A host's distinct trees are aligned in cohorts, and the cohort wrappers are merged
recursively until one remains. Votes are aggregated per host, and every page is classified using those totals.
"""

import json
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, batched, compress, groupby, islice, takewhile
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from foreshock.llm.batches import Batches, split_batches, map_batches, map_chunks
from foreshock.llm.corpus import stored
from foreshock.llm.page_tree import BOILERPLATE_ZONE, Block, Node, Page, parse_page
from foreshock.operators.joins import SkewSafeLookup

# Minimum (count, fraction) of distinct pages that must share a text for it to be constant. The thresholds are higher
# inside a declared article, where a few pages may legitimately share a paragraph.
CONSTANT_ANYWHERE = (2, 0.5)
CONSTANT_IN_ARTICLE = (5, 0.8)
# A page with a smaller fraction of new text is a duplicate or revision, and would make its article look constant.
MIN_NOVELTY = 0.1
MAX_LINK_DENSITY = 0.5
# Per-character weight of a suspected boilerplate zone, outside and inside an article element, relative to the default
# zone; and the default zone's bonus in characters, which stops a lone ad from being classified as the article.
ZONE_WEIGHTS = {False: 0.1, True: 0.5}
SUSPICION_CHARS = 20

_HOST_PATTERN = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]+)"
_AFFIX_CHARS = 24
_PAGE_BATCH_SIZE = 256
# ``text`` has one line per block and the lists one entry per block. Only candidate content blocks have a digest and two
# ``edges`` (prefix and suffix hashes).
_PARSED_SCHEMA = pa.schema(
    {
        "tree": pa.string(),
        "tree_id": pa.int64(),
        "text": pa.string(),
        "declares_article": pa.bool_(),
    }
    | {"in_article": pa.list_(pa.bool_())}
    | dict.fromkeys(
        ["nodes", "zones", "chars", "link_chars", "digests", "edges"],
        pa.list_(pa.int64()),
    )
)
_EXTRACTION_COLUMNS = ["text", "declares_article", "nodes", "in_article", "zones"]
_ALIGNED_SCHEMA = pa.schema(
    dict.fromkeys(["host", "tree", "slots"], pa.string())
    | dict.fromkeys(["cohort", "tree_id", "pages"], pa.int64())
)
_SUM_COLUMNS = ["count", "link_chars", "blocks"]
_SLOT_COUNTS_SCHEMA = pa.schema(
    {"host": pa.string()} | dict.fromkeys(["slot", "digest", *_SUM_COLUMNS], pa.int64())
)


def extract_main_text(pages: DataFrame, cohort_pages: int = 48) -> DataFrame:
    """Return one row per input row with ``page_id``, ``url``, the main ``text`` of ``html`` and its ``n_chars``.

    The text is the content blocks in document order, one per line. Null or empty html yields empty text. A page whose
    url is null or has no host, or that is its host's only page, has no constant text, and its slots are classified from
    that page alone. Duplicate rows and null ids are preserved; other columns are ignored. Duplicate pages count once
    per host. About ``cohort_pages`` distinct trees are aligned at a time, and ties between matchings go to the earlier
    slots. Long or deeply nested pages are not truncated, and empty input yields empty output.
    """
    host = F.lower(F.regexp_extract("url", _HOST_PATTERN, 1))
    pages_df = pages.select("page_id", "url", "html", F.xxhash64("html").alias("page"))
    # Give each page without a host its own synthetic one. Real hostnames never contain "#", so they cannot collide.
    pages_df = pages_df.withColumn(
        "host", F.when(host != "", host).otherwise(F.format_string("#%d", "page"))
    )
    schema = f"{pages_df.drop('html').schema.toDDL()}, {_to_ddl(_PARSED_SCHEMA)}"
    parsed = stored(
        map_chunks(pages_df, _parse_pages, schema, by="html"),
        "parsed-pages",
        compression="zstd",
    )

    trees = parsed.groupBy("host", "tree_id", "tree").agg(
        F.count_distinct("page").alias("pages")
    )
    slots = _assign_host_slots(stored(trees, "page-trees"), max(cohort_pages, 2))
    templates = _build_templates(_aggregate_host_totals(parsed, slots), slots)

    texts = parsed.select("page_id", "url", "host", "tree_id", *_EXTRACTION_COLUMNS)
    joined = SkewSafeLookup(templates, ["host", "tree_id"]).join(texts, "left")
    extracted = map_chunks(
        joined,
        _strip_template,
        f"{pages_df.select('page_id', 'url').schema.toDDL()}, text string",
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


@dataclass(eq=False)
class Slot:
    """A node in the wrapper tree."""

    label: str
    children: list["Slot"] = field(default_factory=list)


def find_candidate_content_blocks(page: Page) -> set[int]:
    """Return the indices of blocks that may be content.

    Only these blocks distinguish a new page from a duplicate with different ads.
    """
    has_article = any(block.in_article and not block.zone for block in page.blocks)
    blocks = enumerate(page.blocks)
    return {
        index
        for index, block in blocks
        if block.zone != BOILERPLATE_ZONE and (block.in_article or not has_article)
    }


def main_blocks(
    varying: Sequence[tuple[Block, float]], declares_article: bool
) -> list[Block]:
    """Select the article from a page's non-template blocks, each paired with the mean block length of its slot.

    Boilerplate and suspected boilerplate zones are dropped, unless the host has almost no text in the default zone. In
    that case the suspected zone that holds its text is treated as the article, regardless of its name.
    """
    weights = Counter()
    for block, mean_chars in varying:
        if block.zone != BOILERPLATE_ZONE:
            weights[block.zone] += mean_chars * (
                ZONE_WEIGHTS[block.in_article] if block.zone else 1
            )
    weights[0] += SUSPICION_CHARS * (10 if declares_article else 1)
    main_zone = max(sorted(weights), key=weights.get)
    content_blocks = [block for block, _ in varying if block.zone in (0, main_zone)]
    return [block for block in content_blocks if block.in_article] or content_blocks


def match_trees(slot: Slot, node: Node, cache: dict) -> tuple[int, dict[int, int]]:
    """Return the size and child pairs of the maximum matching that preserves labels, ancestry and order.

    The pairs map node child indices to slot child indices. Pages can nest beyond Python's recursion limit, so each pair
    of trees stays on an explicit stack until its children have been matched.
    """
    if slot.label != node.label:
        return 0, {}
    stack = [(slot, node, False)]
    while stack:
        slot, node, children_matched = stack.pop()
        key = _get_structure_id(slot, cache), _get_structure_id(node, cache)
        if key in cache:
            continue
        pairs, offset, slots, nodes = _match_common_ends(slot, node, cache)
        if children_matched:
            if slots and nodes:
                pairs |= {
                    offset + column: offset + row
                    for row, column in _find_optimal_alignment(slots, nodes, cache)
                }
            sizes = (
                match_trees(slot.children[row], node.children[column], cache)[0]
                for column, row in pairs.items()
            )
            cache[key] = 1 + sum(sizes), pairs
        else:
            unique_slots, unique_nodes = (
                {_get_structure_id(child, cache): child for child in side}.values()
                for side in (slots, nodes)
            )
            stack.append((slot, node, True))
            stack += [
                (slot.children[row], node.children[column], False)
                for column, row in pairs.items()
            ]
            stack += [
                (left, right, False)
                for left in unique_slots
                for right in unique_nodes
                if left.label == right.label
            ]
    return cache[key]


def _match_common_ends(
    slot: Slot, node: Node, cache: dict
) -> tuple[dict[int, int], int, list[Slot], list[Node]]:
    """Pair the identical subtrees in the common prefix and suffix of the children, which is always optimal.

    Return the pairs, the index at which the remaining children start, and the remaining children of each side.
    """
    slot_ids, node_ids = (
        [_get_structure_id(child, cache) for child in parent.children]
        for parent in (slot, node)
    )
    head = _common_prefix_length(slot_ids, node_ids)
    tail = _common_prefix_length(slot_ids[head:][::-1], node_ids[head:][::-1])
    pairs = {index: index for index in range(head)}
    pairs |= {
        len(node_ids) - offset: len(slot_ids) - offset for offset in range(1, tail + 1)
    }
    return (
        pairs,
        head,
        slot.children[head : len(slot_ids) - tail],
        node.children[head : len(node_ids) - tail],
    )


def _get_structure_id(tree: Node | Slot, cache: dict) -> int:
    """Return an id shared by all trees with the same shape and labels."""
    if tree not in cache:
        for subtree in reversed(list(_iter_preorder(tree))):
            signature = (subtree.label, *(cache[child] for child in subtree.children))
            cache[subtree] = cache.setdefault(signature, len(cache))
    return cache[tree]


def _common_prefix_length(left: list[int], right: list[int]) -> int:
    return sum(takewhile(bool, (a == b for a, b in zip(left, right))))


def _find_optimal_alignment(
    slots: list[Slot], nodes: list[Node], cache: dict
) -> Iterator[tuple[int, int]]:
    """Yield the (slot index, node index) pairs of the maximum-weight order-preserving matching, in reverse order.

    Only the first row of each band of the DP table is stored. The traceback recomputes the bands one at a time.
    """
    _, first_indices, node_groups = np.unique(
        [_get_structure_id(node, cache) for node in nodes],
        return_index=True,
        return_inverse=True,
    )
    by_label = {}
    for group, start in enumerate(first_indices):
        by_label.setdefault(nodes[start].label, []).append((group, nodes[start]))

    def compute_row(prev_row: np.ndarray, slot: Slot) -> np.ndarray:
        sizes = np.zeros(len(first_indices), np.int32)
        row = prev_row.copy()
        for group, node in by_label.get(slot.label, ()):
            sizes[group] = match_trees(slot, node, cache)[0]
        np.maximum(prev_row[1:], prev_row[:-1] + sizes[node_groups], out=row[1:])
        return np.maximum.accumulate(row)

    band_size, column = isqrt(len(slots)), len(nodes)
    rows = accumulate(slots, compute_row, initial=np.zeros(len(nodes) + 1, np.int32))
    for start, first_row in reversed(
        list(islice(enumerate(rows), 0, len(slots), band_size))
    ):
        scores = list(
            accumulate(slots[start : start + band_size], compute_row, initial=first_row)
        )
        row = len(scores) - 1
        while row and column:
            if scores[row][column] == scores[row - 1][column]:
                row -= 1
            elif scores[row][column] == scores[row][column - 1]:
                column -= 1
            else:
                row, column = row - 1, column - 1
                yield start + row, column


def _align_to_wrapper(
    slot: Slot, node: Node, cache: dict
) -> Iterator[tuple[int, Slot]]:
    """Yield each block index under ``node`` with its slot, inserting new slots for unmatched children.

    A new slot is placed after the last matched one.
    """
    stack = [(slot, node)]
    while stack:
        slot, node = stack.pop()
        yield from ((block_index, slot) for block_index in node.blocks)
        _, pairs = match_trees(slot, node, cache)
        original_slots = list(slot.children)
        last_match = -1
        child_pairs = []
        for index, child in enumerate(node.children):
            if index in pairs:
                last_match = pairs[index]
                child_slot = original_slots[last_match]
            else:
                child_slot = Slot(child.label)
                slot.children.insert(
                    last_match + 1 + len(slot.children) - len(original_slots),
                    child_slot,
                )
            child_pairs.append((child_slot, child))
        stack += reversed(child_pairs)


def _get_prefix_and_suffix(text: str) -> tuple[str, str]:
    """Return the prefix and suffix of a block's text. An edited block usually retains at least one of them."""
    return text[:_AFFIX_CHARS], text[-_AFFIX_CHARS:]


def _digest(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) - 2**63


def _to_ddl(schema: pa.Schema) -> str:
    return from_arrow_schema(schema).toDDL()


def _iter_preorder(tree: Node | Slot) -> Iterator[Node | Slot]:
    """Traverse the tree in preorder, the order in which nodes and slots are indexed."""
    stack = [tree]
    while stack:
        yield (node := stack.pop())
        stack += reversed(node.children)


def _serialize_tree(tree: Node | Slot) -> list[str | int]:
    """Return each node's label and child count in preorder. The list is flat regardless of the tree's depth."""
    return [
        item
        for node in _iter_preorder(tree)
        for item in (node.label, len(node.children))
    ]


def _deserialize_tree(serialized: list[str | int]) -> Node:
    stack = []
    for num_children, label in batched(reversed(serialized), 2):
        stack.append(Node(label, [stack.pop() for _ in range(num_children)]))
    return stack.pop()


def _parse_pages(chunk: pa.RecordBatch) -> dict:
    def parse_to_record(html: str | None) -> dict:
        root, blocks, declares_article = page = parse_page(html)
        tree = json.dumps(_serialize_tree(root))
        block_nodes = {
            index: (node_id, node.label)
            for node_id, node in enumerate(_iter_preorder(root))
            for index in node.blocks
        }
        entries = [(*block_nodes[index], block) for index, block in enumerate(blocks)]
        texts = [block.text for block in blocks]
        candidates = find_candidate_content_blocks(page)
        return {
            "tree": tree,
            "tree_id": _digest(tree),
            "text": "\n".join(texts),
            "declares_article": declares_article,
            "in_article": [block.in_article for *_, block in entries],
            "zones": [block.zone for *_, block in entries],
            "nodes": [node_id for node_id, *_ in entries],
            "chars": [len(text) for text in texts],
            # Ignore links in an h1, so that a linked heading is not classified as navigation.
            "link_chars": [
                0 if label.startswith("h1.") else block.link_chars
                for _, label, block in entries
            ],
            "digests": [
                _digest(text) if index in candidates else None
                for index, text in enumerate(texts)
            ],
            "edges": [
                _digest(affix)
                for index in sorted(candidates)
                for affix in _get_prefix_and_suffix(texts[index])
            ],
        }

    parsed = pa.RecordBatch.from_pylist(
        [parse_to_record(html) for html in chunk["html"].to_pylist()], _PARSED_SCHEMA
    )
    return {
        name: batch[name]
        for batch in (chunk.drop_columns("html"), parsed)
        for name in batch.schema.names
    }


def _assign_host_slots(trees: DataFrame, cohort_size: int) -> DataFrame:
    """Map the nodes of each ``host`` and ``tree_id`` to ``slots`` in the host's merged wrapper, as a JSON list."""
    large_hosts = trees.groupBy("host").count().where(F.col("count") > cohort_size)
    cohort_counts = stored(
        large_hosts.select(
            "host", F.ceil(F.col("count") / cohort_size).alias("cohorts")
        ),
        "large-hosts",
    )
    cohort = F.pmod(F.xxhash64("tree_id"), F.coalesce("cohorts", F.lit(1)))
    partitioned = (
        SkewSafeLookup(cohort_counts, ["host"])
        .join(trees, "left")
        .withColumn("cohort", cohort)
        .repartition("host", "cohort")
    )
    # Align the most frequent trees first, before an outlier adds slots that could misalign them.
    ordered = partitioned.sortWithinPartitions(
        "host", "cohort", F.desc("pages"), F.length("tree"), "tree_id"
    )
    aligned = stored(
        map_batches(ordered, _induce_wrappers, _to_ddl(_ALIGNED_SCHEMA)),
        "aligned-trees",
    )
    members = aligned.where(F.col("tree").isNull())
    if cohort_counts.isEmpty():
        return members.select("host", "tree_id", "slots")
    wrappers = aligned.where(F.col("tree").isNotNull()).selectExpr(
        "host", "cohort AS tree_id", "tree", "pages"
    )
    slots = F.from_json("slots", "array<long>")
    parent_slots = _assign_host_slots(wrappers, cohort_size).select(
        "host", F.col("tree_id").alias("cohort"), slots.alias("above")
    )
    remapped = F.to_json(F.transform(slots, lambda slot: F.col("above")[slot]))
    merged = (
        F.when(F.col("above").isNull(), F.col("slots"))
        .otherwise(remapped)
        .alias("slots")
    )
    return stored(
        members.join(parent_slots, ["host", "cohort"], "left").select(
            "host", "tree_id", merged
        ),
        "host-slots",
    )


def _induce_wrappers(batches: Batches) -> Batches:
    """Yield each tree's ``slots`` in its cohort's wrapper, plus the wrapper's ``tree`` for multi-cohort hosts."""
    rows = (
        row for chunk in split_batches(batches, "tree") for row in chunk.to_pylist()
    )
    for (host, cohort, num_cohorts), members in groupby(
        rows, lambda row: (row["host"], row["cohort"], row["cohorts"])
    ):
        wrapper, num_pages, tree_slots = Slot(""), 0, {}
        for member in members:
            root = _deserialize_tree(json.loads(member["tree"]))
            for node_id, node in enumerate(_iter_preorder(root)):
                node.blocks.append(node_id)
            tree_slots[member["tree_id"]] = [
                slot for _, slot in _align_to_wrapper(wrapper, root, {})
            ]
            num_pages += member["pages"]
        slot_ids = {slot: index for index, slot in enumerate(_iter_preorder(wrapper))}
        records = [
            {
                "tree_id": tree_id,
                "slots": json.dumps([slot_ids[slot] for slot in tree_slots[tree_id]]),
            }
            for tree_id in tree_slots
        ]
        if num_cohorts:
            records.append(
                {"tree": json.dumps(_serialize_tree(wrapper)), "pages": num_pages}
            )
        yield pa.RecordBatch.from_pylist(
            [row | {"host": host, "cohort": cohort} for row in records], _ALIGNED_SCHEMA
        )


def _aggregate_host_totals(parsed: DataFrame, slots: DataFrame) -> DataFrame:
    """Aggregate slot statistics over the distinct pages of each ``host``.

    ``count`` is the number of votes for the text ``digest`` in ``slot``. With a null digest it is the character count
    of the slot's ``blocks``, and with a null slot the number of voting pages. Novelty is computed across the whole
    host, with pages ordered by hash; otherwise revisions of one article would cause it to be treated as template text.
    """
    affixes = parsed.select("host", "page", F.explode("edges").alias("edge"))
    first_seen = affixes.groupBy("host", "edge").agg(F.min("page").alias("page"))
    new_affixes = first_seen.groupBy("host", "page").agg(
        F.collect_list("edge").alias("new_edges")
    )
    blocks = parsed.select(
        "host", "page", "tree_id", "nodes", "chars", "link_chars", "digests", "edges"
    )
    deduplicated = (
        SkewSafeLookup(slots, ["host", "tree_id"])
        .join(blocks)
        .dropDuplicates(["host", "page"])
    )
    counts = map_batches(
        deduplicated.join(new_affixes, ["host", "page"], "left"),
        _count_slot_stats,
        _to_ddl(_SLOT_COUNTS_SCHEMA),
    )
    totals = counts.groupBy("host", "slot", "digest").agg(
        *[F.sum(name).alias(name) for name in _SUM_COLUMNS]
    )
    return stored(
        totals.where(
            F.col("digest").isNull() | (F.col("count") >= CONSTANT_ANYWHERE[0])
        ),
        "host-totals",
    )


def _count_slot_stats(batches: Batches) -> Batches:
    pages = (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )
    for page_batch in batched(pages, _PAGE_BATCH_SIZE):
        counts, link_chars, block_counts = Counter(), Counter(), Counter()
        for page in page_batch:
            host = page["host"]
            node_slots = json.loads(page["slots"])
            new_affixes = set(page["new_edges"] or ())
            sizes, votes = [], set()
            for node, chars, block_link_chars, digest in zip(
                *map(page.get, ("nodes", "chars", "link_chars", "digests"))
            ):
                slot_key = host, node_slots[node], None
                counts[slot_key] += chars
                link_chars[slot_key] += block_link_chars
                block_counts[slot_key] += 1
                if digest is not None:
                    sizes.append(chars)
                    votes.add((host, node_slots[node], digest))
            is_new = map(new_affixes.issuperset, batched(page["edges"], 2))
            if sum(compress(sizes, is_new)) > MIN_NOVELTY * sum(sizes):
                counts.update([(host, None, None), *votes])
        if rows := [
            (*key, count, link_chars[key], block_counts[key])
            for key, count in counts.items()
        ]:
            yield pa.record_batch(
                [list(column) for column in zip(*rows, strict=True)],
                schema=_SLOT_COUNTS_SCHEMA,
            )


def _build_templates(totals: DataFrame, slots: DataFrame) -> DataFrame:
    """Build the per-node extraction rules for each ``host`` and ``tree_id``, as the JSON list ``template``.

    Each rule has a ``node`` and either the ``digest`` of a constant text, with a flag for whether it also applies
    ``in_article``, or the slot's mean block length ``usual_chars``. Navigation slots have no ``usual_chars``.
    """

    def is_constant(pages: int, min_fraction: float) -> Column:
        return F.col("count") >= F.greatest(
            F.lit(pages), min_fraction * F.col("voters")
        )

    voter_counts = totals.where(F.col("slot").isNull()).select(
        "host", F.col("count").alias("voters")
    )
    texts = SkewSafeLookup(voter_counts, ["host"]).join(
        totals.where(F.col("digest").isNotNull())
    )
    constants = texts.where(is_constant(*CONSTANT_ANYWHERE)).withColumn(
        "in_article", is_constant(*CONSTANT_IN_ARTICLE)
    )
    text_slots = totals.where(
        (F.col("blocks") > 0)
        & (F.col("link_chars") <= MAX_LINK_DENSITY * F.col("count"))
    )
    sizes = text_slots.withColumn(
        "usual_chars", F.ceil(F.col("count") / F.col("blocks"))
    )
    rules = stored(
        constants.unionByName(sizes, allowMissingColumns=True).drop(
            "voters", *_SUM_COLUMNS
        ),
        "host-templates",
    )
    nodes = slots.select(
        "host",
        "tree_id",
        F.posexplode(F.from_json("slots", "array<long>")).alias("node", "slot"),
    )
    template = F.to_json(
        F.collect_list(F.struct("node", "digest", "in_article", "usual_chars"))
    ).alias("template")
    return stored(
        SkewSafeLookup(rules, ["host", "slot"])
        .join(nodes)
        .groupBy("host", "tree_id")
        .agg(template),
        "templates",
    )


def _strip_template(chunk: pa.RecordBatch) -> dict:
    def extract_content(page: dict) -> str:
        rules = json.loads(page["template"] or "[]")
        mean_chars = {
            rule["node"]: rule["usual_chars"] for rule in rules if "usual_chars" in rule
        }
        constants = (rule for rule in rules if "digest" in rule)
        excluded = {
            (rule["node"], rule["digest"], in_article)
            for rule in constants
            for in_article in (False, rule["in_article"])
        }
        blocks = zip(
            page["nodes"],
            page["in_article"],
            page["zones"],
            page["text"].splitlines(),
            strict=True,
        )
        varying = [
            (Block(line, 0, in_article, zone), mean_chars[node])
            for node, in_article, zone, line in blocks
            if node in mean_chars
            and not (excluded and (node, _digest(line), in_article) in excluded)
        ]
        return "\n".join(
            block.text for block in main_blocks(varying, page["declares_article"])
        )

    texts = list(
        map(
            extract_content,
            chunk.select([*_EXTRACTION_COLUMNS, "template"]).to_pylist(),
        )
    )
    return {
        "page_id": chunk["page_id"],
        "url": chunk["url"],
        "text": pa.array(texts, pa.string()),
    }
