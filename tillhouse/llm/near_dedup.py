"""Near-duplicate detection using an exact Jaccard self-join on word shingles, backed by prefix trees.

1. Shingles are ordered globally, rarest first. Two similar sets must share several of their leading shingles
   (their *prefixes*), so only prefix shingles are shuffled, then pruned by size, position and count filters.
2. Texts that share a prefix shingle are assigned to the *block* of their smallest key. Near duplicates share most
   of their prefix, but co-occur in only a few blocks. A pair belongs to the block that owns its first common shingle.
3. Each block is split into *parts* of bounded size. A task indexes one part in a prefix tree, probes it with
   another, and returns a spanning forest of the matches instead of every pair.
4. Grouping needs fewer comparisons than counting links. A large block is first probed against just one of its parts.
   After that, only the texts that are still outside the block's largest group are compared with the rest.

Exact duplicates are collapsed before the join. Texts are identified by a 128-bit hash and shingles by a 59-bit hash.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions import exprs
from tillhouse.llm.frames import (
    Columns,
    broadcast_if_small,
    sample_frequent_hashes,
    columns_except,
    pack_columns,
    text_or_empty,
    with_batch_computed_columns,
)
from tillhouse.llm.prefix_tree import find_similar_pairs
from tillhouse.llm.texts import (
    NgramHasher,
    HashIndex,
    TextBuffer,
    slice_by_size,
    byte_sizes,
    unpack_list_array,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
)
from tillhouse.operators.balance import skew_join
from tillhouse.operators.components import non_root_members, local_connected_components
from tillhouse.session import shuffle_partitions
from tillhouse.sources.scratch import materialize

SAMPLE_SHARE = 0.03
# Target part size in shingles. Each text adds a fixed overhead of TEXT_WEIGHT to its shingle count.
PART_WEIGHT = 1 << 19
TEXT_WEIGHT = 4096

# A token packs a shingle's frequency level above its hash bits, so sorting tokens numerically gives the global order.
_HASH_BITS = 59
# Extra prefix length beyond what guarantees one common token. Each extra token guarantees one more in common.
_SPARE_TOKENS = 2
_TOKENS_PER_SPARE = 32
_LEADER_AGG = "min(struct(doc_id IS NULL AS no_id, doc_id, identity)) AS leader"


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    percent: int = 80,
    count_links: bool = False,
) -> DataFrame:
    """Return one row per document, dropping `text` and adding `n_shingles` and its group's `component_id`.

    A document's shingles are its distinct `shingle_words`-word n-grams after ASCII lowercasing; a shorter document is
    a single shingle. Two documents are linked if their Jaccard similarity is at least `percent` percent. `component_id`
    is the smallest `doc_id` in the connected component. With `count_links`, `n_links` is the number of other rows
    linked to each row; this takes time quadratic in the size of the largest group of distinct near duplicates.

    Null, empty and blank texts have no shingles and no links. Texts are never truncated. Duplicate rows link to each
    other, and a row with a null id can join a group but never supplies its id. Other columns pass through unless
    their names collide with the added columns. Empty input returns an empty result.
    """
    result_columns = [
        "n_shingles",
        "component_id",
        *(["n_links"] if count_links else []),
    ]
    rows = _with_text_hash(docs, columns_except(docs, ["text", *result_columns]))
    texts = _group_distinct_texts(rows, shingle_words, percent, count_links)

    def count_shingles(batch: pa.Array) -> Columns:
        return {"n_shingles": np.diff(_shingle_sets(batch, shingle_words)[1])}

    with_counts = with_batch_computed_columns(
        rows, col("text"), count_shingles, "n_shingles bigint"
    )
    labeled = skew_join(with_counts, texts, "identity").withColumn(
        "component_id", col("leader.doc_id")
    )
    return labeled.withColumn(
        "n_links", expr("if(n_shingles = 0, 0, links + copies - 1)")
    ).select("row.*", *result_columns)


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return the row with the smallest id (nulls last) from each `near_duplicate_groups` group, unchanged.

    Duplicate rows are reduced to one. Each document without words forms its own group.
    """
    rows = _with_text_hash(docs, docs.columns)
    texts = _group_distinct_texts(rows, shingle_words, percent, count_links=False)
    duplicates = materialize(
        texts.filter("copies > 1 OR leader.identity != identity").select(
            "identity", "leader"
        )
    )
    joined = rows.join(broadcast_if_small(duplicates, "96"), "identity", "left")
    row_number = F.row_number().over(
        Window.partitionBy("identity").orderBy(xxhash64(col("row").cast("string")))
    )
    leader_rows = joined.filter(
        "leader.identity = identity AND leader.doc_id <=> doc_id"
    ).withColumn("turn", row_number)
    return (
        joined.filter("leader IS NULL")
        .select("row.*")
        .union(leader_rows.filter("turn = 1").select("row.*"))
    )


def _with_text_hash(docs: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
    """Add the 128-bit text hash as `identity`, and its first half as `key`, which is sufficient for partitioning.

    Texts without words are hashed with their `doc_id`, so they do not count as duplicates of each other.
    """
    rows = docs.select(
        pack_columns(passthrough_columns), "doc_id", text_or_empty().alias("text")
    )
    blank_salt = when(~col("text").rlike(r"[^\x20\x09-\x0D]"), col("doc_id"))
    key, check = (
        xxhash64(lit(name), "text", blank_salt).alias(name) for name in ("key", "check")
    )
    return rows.select("*", key).withColumn("identity", struct("key", check))


def _group_distinct_texts(
    rows: DataFrame, shingle_words: int, percent: int, count_links: bool
) -> DataFrame:
    """Return each distinct text's row count (`copies`), group `leader` and, if requested, `links` to other rows."""
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "a shingle needs a word, and the similarity a percentage above 0"
        )
    frequent = sample_frequent_hashes(
        rows, lambda batch: _shingle_sets(batch, shingle_words)[0], SAMPLE_SHARE
    )
    join = _Join(
        shingle_words, percent, rows.sparkSession.sparkContext.broadcast(frequent)
    )
    candidates = _candidates(rows, _prefix_entries(rows, join))
    members = candidates.selectExpr("node", "weight", "inline(blocks)")
    nodes = candidates.select("node", "identity", "leader")
    if count_links:
        edges = materialize(
            _find_similar_pairs(_split_blocks(members, stored="true"), candidates, join)
        )
        nodes = nodes.join(
            edges.groupBy("node").agg(F.sum("links").alias("links")), "node"
        )
        nodes = _with_groups(nodes, non_root_members(edges, "node", "root"))
    else:
        nodes = _with_groups(
            nodes.withColumn("links", lit(0)),
            _find_connected_components(members, candidates, join),
        )

    leaders = nodes.groupBy("group_id").agg(F.min("leader").alias("group_leader"))
    linked = skew_join(nodes, leaders, "group_id").select(
        "identity", "group_leader", "links"
    )
    texts = (
        rows.groupBy("identity")
        .agg(*exprs("count(*) AS copies", _LEADER_AGG))
        .join(linked, "identity", "left")
    )
    return texts.withColumn("leader", coalesce("group_leader", "leader")).fillna(
        0, "links"
    )


def _prefix_entries(rows: DataFrame, join: "_Join") -> DataFrame:
    """Return the prefix tokens on which each text could match another text."""
    prefixes = rows.select("key", "text").mapInArrow(
        join.prefixes, "token bigint, key bigint, size int, reach int"
    )
    # Frequent tokens bypass this filter to keep window partitions small. Entries of identical texts are adjacent.
    is_frequent = f"token >= {1 << _HASH_BITS}"
    by_size = f"PARTITION BY token, if({is_frequent}, key, 0) ORDER BY size, key"
    within_size_bound = f"max(reach) OVER ({by_size} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= size"
    is_viable = f"""(lead(key) OVER ({by_size}) != key AND lead(size) OVER ({by_size}) <= reach)
        OR (lag(key) OVER ({by_size}) IS DISTINCT FROM key AND ({is_frequent} OR {within_size_bound})) AS viable"""
    # Count filter: unrelated texts can share a shingle by chance, more often in a large corpus, but rarely share many.
    min_overlap = f"(size * {join.percent:d}L + 99) DIV 100"
    min_tokens = f"least({min_overlap}, {_SPARE_TOKENS + 1} + {min_overlap} DIV {_TOKENS_PER_SPARE})"
    has_min_tokens = f"count(*) OVER (PARTITION BY key) >= {min_tokens} AS enough"
    entries = (
        prefixes.selectExpr("*", is_viable)
        .filter("viable")
        .selectExpr("*", has_min_tokens)
        .filter("enough")
    )
    return materialize(entries.select(*prefixes.columns))


def _candidates(rows: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the distinct texts that could have a match, each with a `node` id and its assigned `blocks`."""
    bounds = exprs(
        "min(key) AS block",
        "max(key) AS last",
        "min(size) AS least_size",
        "max(reach) AS most_reach",
    )
    shared_tokens = entries.groupBy("token").agg(*bounds).filter("block < last")
    assigned = skew_join(entries, shared_tokens, "token").filter(
        "size <= most_reach AND reach >= least_size"
    )
    block_aggs = exprs("collect_set(token) AS owned", "max(size) AS size")
    text_aggs = exprs(
        "collect_list(struct(block, owned)) AS blocks",
        f"max(size) + {TEXT_WEIGHT} AS weight",
    )
    blocks = (
        assigned.repartition("key")
        .groupBy("key", "block")
        .agg(*block_aggs)
        .groupBy("key")
        .agg(*text_aggs)
    )
    blocks = materialize(blocks, replacing=entries)

    candidate_rows = rows.join(
        broadcast_if_small(blocks.select("key"), "16"), "key", "semi"
    )
    texts = candidate_rows.groupBy("key", "identity").agg(
        *exprs("count(*) AS copies", _LEADER_AGG, "first(text) AS text")
    )
    return materialize(
        texts.join(blocks, "key").withColumn("node", monotonically_increasing_id()),
        replacing=blocks,
    )


def _find_connected_components(
    members: DataFrame, candidates: DataFrame, join: "_Join"
) -> DataFrame:
    """Return the similarity graph's `non_root_members`, skipping comparisons of texts known to share a group."""
    part_counts = materialize(
        members.groupBy("block").agg(
            expr(f"ceil(sum(weight) / {PART_WEIGHT}) AS parts")
        )
    )
    assigned = skew_join(members, part_counts, "block").selectExpr(
        "*", "pmod(xxhash64(node), parts) AS part"
    )
    groups = non_root_members(
        _find_similar_pairs(assigned.withColumn("trees", lit(1)), candidates, join),
        "node",
        "root",
    )
    if part_counts.filter("parts > 1").isEmpty():
        return groups

    remaining = _with_groups(
        assigned.filter("parts > 1 AND part > 0").select(*members.columns), groups
    )
    group_weights = remaining.groupBy("block", "group_id").agg(
        F.sum("weight").alias("weight")
    )
    largest = group_weights.groupBy("block").agg(
        expr("max(struct(weight, group_id)).group_id AS largest")
    )
    edges = _find_similar_pairs(
        _split_blocks(
            skew_join(remaining, largest, "block"), stored="group_id != largest"
        ),
        candidates,
        join,
    )
    return non_root_members(groups.union(edges.drop("links")), "node", "group_id")


def _with_groups(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    return nodes.join(groups, "node", "left").withColumn(
        "group_id", coalesce("group_id", "node")
    )


def _split_blocks(members: DataFrame, stored: str) -> DataFrame:
    """Assign each member a `part` of its block. Those matching the `stored` predicate fill the first `trees` parts."""
    tree_parts, probe_parts = (
        f"ceil(sum(if({cond}, weight, 0)) / {PART_WEIGHT})"
        for cond in (stored, f"NOT ({stored})")
    )
    counts = members.groupBy("block").agg(
        *exprs(f"{tree_parts} AS trees", f"{tree_parts} + {probe_parts} AS parts")
    )
    part = f"if({stored}, pmod(hash(node), trees), trees + pmod(hash(node), parts - trees)) AS part"
    return skew_join(members, counts.filter("trees > 0"), "block").selectExpr("*", part)


def _find_similar_pairs(
    members: DataFrame, candidates: DataFrame, join: "_Join"
) -> DataFrame:
    """Index each of a block's first `trees` parts in a prefix tree, and probe it with itself and every later part."""
    n_tasks = shuffle_partitions(members.sparkSession)
    tiles = members.selectExpr(
        "*", "explode(sequence(0L, if(part < trees, parts, trees) - 1)) AS other"
    ).selectExpr(
        "node",
        "owned",
        "part",
        "block",
        "least(part, other) AS tree",
        "greatest(part, other) AS batch",
        # Assign a block's part pairs to tasks round-robin, since hashing them would cause skew.
        f"int(pmod(hash(block) + tree * parts + batch, {n_tasks})) AS task",
    )
    tiles_with_text = skew_join(
        tiles, candidates.select("node", "copies", "text"), "node"
    )
    grouped = tiles_with_text.repartitionById(n_tasks, "task").groupBy(
        "task", "block", "tree", "batch"
    )
    return grouped.applyInArrow(
        lambda tile: join.link(tile), "node bigint, root bigint, links bigint"
    )


@dataclass(frozen=True)
class _Join:
    """Join steps that run in Python workers. `frequent` holds a sample's most frequent shingles and their counts."""

    shingle_words: int
    percent: int
    frequent: Broadcast

    @cached_property
    def _levels(self) -> tuple[HashIndex, np.ndarray]:
        hashes, counts = self.frequent.value
        return HashIndex(hashes), np.clip(np.log2(counts).astype(np.int64), 1, 15)

    def prefixes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit a row per prefix token. `reach` is the largest set size that can match with it as an early common token."""
        for batch in batches:
            first_indices = np.unique(batch["key"].to_numpy(), return_index=True)[1]
            for chunk in slice_by_size(byte_sizes(batch["text"])[first_indices]):
                distinct = batch.take(first_indices[chunk])
                tokens, offsets = _shingle_sets(
                    distinct["text"], self.shingle_words, self._levels
                )
                sizes = np.diff(offsets)
                n_extra = _SPARE_TOKENS + sizes // _TOKENS_PER_SPARE
                lengths = np.minimum(
                    sizes, sizes * (100 - self.percent) // 100 + 1 + n_extra
                )
                indices = concat_ranges(offsets[:-1], lengths)
                sizes = sizes.repeat(lengths)
                max_sizes = ((offsets[1:] + n_extra).repeat(lengths) - indices) * (
                    100 + self.percent
                ) // self.percent - sizes
                keys = distinct["key"].to_numpy().repeat(lengths)
                max_sizes = np.minimum(max_sizes, (1 << 31) - 1)
                yield pa.record_batch(
                    {
                        "token": tokens[indices],
                        "key": keys,
                        "size": sizes.astype(np.int32),
                        "reach": max_sizes.astype(np.int32),
                    }
                )

    def link(self, tile: pa.Table) -> pa.Table:
        """Return each matched text in this pair of parts, with its component `root` and matching row count (`links`)."""
        tokens, offsets = _shingle_sets(
            tile["text"].combine_chunks(), self.shingle_words, self._levels
        )
        stored = tile["part"].to_numpy() == tile["tree"].to_numpy()
        pairs = find_similar_pairs(
            tokens,
            offsets,
            stored,
            unpack_list_array(tile["owned"].combine_chunks())[0],
            self.percent,
        )
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        links = np.bincount(
            pairs.ravel(), copies[pairs[::-1].ravel()], len(tile)
        ).astype(np.int64)
        roots = nodes[local_connected_components(pairs, len(tile))]
        return pa.table({"node": nodes, "root": roots, "links": links}).filter(
            links > 0
        )


def _shingle_sets(
    batch: pa.Array,
    shingle_words: int,
    frequency_levels: tuple[HashIndex, np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct tokens in one flat array, along with the per-text offsets."""
    texts = TextBuffer(pc.ascii_lower(batch))
    words = texts.words()
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    hashes = NgramHasher(texts.hashes(words)).hashes(
        concat_ranges(words.offsets[:-1], counts), widths.repeat(counts)
    )
    tokens = hashes & (1 << _HASH_BITS) - 1
    offsets = sizes_to_offsets(counts)
    if frequency_levels:
        found, level_indices = frequency_levels[0].find(tokens)
        tokens[found] |= frequency_levels[1][level_indices] << _HASH_BITS
    for text_tokens in np.split(tokens, offsets[1:-1]):
        text_tokens.sort()
    distinct_mask = run_start_mask(tokens, np.arange(len(counts)).repeat(counts))
    return tokens[distinct_mask], sizes_to_offsets(distinct_mask)[offsets]
