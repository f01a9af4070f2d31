"""Exact Jaccard similarity join on word shingles using prefix trees.

1. Deduplicate documents with identical shingle sets before the join.
2. Filter candidates by their smallest hashes, several of which similar sets must share. Most sets
   share almost none with any other set, so a single count prunes them.
3. Count the remaining sets' shingles and order them globally, rarest first. Similar sets then
   share a shingle within a short prefix.
4. Partition the sets into bounded-size blocks, grouping similar sets together. Pair blocks whose
   prefixes share a shingle, then build a trie from one block and probe it with the other.
5. For each block pair, emit one edge per matched set instead of every matching pair. Connected
   components merge the results across block pairs.

Shingles are compared by hash.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    hint_shuffle_join,
    key_columns,
    select_keyed_texts,
    unique_column_name,
    join_results,
)
from jobtide.llm.prefix_tree import PrefixTree
from jobtide.llm.word_arrays import (
    HashedWords,
    build_keyed_batch,
    is_run_start,
    split_batches,
    make_range_hasher,
    expand_ranges,
)
from jobtide.operators.components import connected_components
from jobtide.operators.frames import null_safe_join
from jobtide.session import wide_task_count
from jobtide.sources.storage import Store, materialize, scratch_tables

_SKETCH_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, size long, digest binary, least array<long>, must_share long"
)
_BLOCK_SETS = 512
_TYPICAL_SET_SIZE = 512
_RARITY_SHIFT = 57


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    block_sets: int = _BLOCK_SETS,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the connected component.

    Two documents are linked if their shingle sets, after ASCII lowercasing, have a Jaccard
    similarity of at least ``threshold``. Text shorter than ``shingle_words`` words is one shingle.
    Null or blank text has no shingles or links. Every row is a document, even if its ID is
    duplicated. Null IDs never label a component, so ``component_id`` is null if all its IDs are.

    ``count_links`` also adds ``n_links``, the number of other rows linked to each row. This
    compares all near-duplicates pairwise, in parallel; otherwise most are compared with only one
    block. Each block holds about ``block_sets`` sets, or fewer if the sets are large.
    """
    clusters = _compute_clusters(
        select_keyed_texts(docs), shingle_words, threshold, count_links, block_sets
    )
    count_cols = ["n_links"] if count_links else []
    return join_results(
        docs, clusters.select(*DOC_KEY, "n_shingles", "component_id", *count_cols)
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate cluster.

    Null IDs sort last, and ties are broken by row content. Identical rows are deduplicated.
    """
    clusters = _compute_clusters(
        select_keyed_texts(docs), shingle_words, threshold, False, _BLOCK_SETS
    )
    count_col = unique_column_name(docs, "rows")
    canonical = clusters.filter("leads").select(
        *DOC_KEY, F.col("rows").alias(count_col)
    )
    unique_keys = canonical.filter(F.col(count_col) == 1)
    tied_keys = canonical.filter(F.col(count_col) > 1)
    unique_docs = join_results(docs, unique_keys, how="inner").drop(count_col)
    if tied_keys.isEmpty():
        return unique_docs
    row = F.struct("*")
    ties = (
        join_results(docs, tied_keys, how="inner")
        .drop(count_col)
        .groupBy(*key_columns().values())
    )
    return unique_docs.union(
        ties.agg(F.min_by(row, row.cast("string")).alias("row")).select("row.*")
    )


def _compute_clusters(
    texts: DataFrame,
    shingle_words: int,
    threshold: float,
    count_links: bool,
    block_sets: int,
) -> DataFrame:
    """Return results per document key, with a row count (``rows``) and canonical flag (``leads``)."""
    limit = Fraction(threshold).limit_denominator(10**6)
    if shingle_words < 1 or not 0 < limit <= 1:
        raise ValueError("shingle_words must be at least 1 and threshold lie in (0, 1]")
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *DOC_KEY)
    with scratch_tables(texts.sparkSession) as store:
        sketch_fn = partial(_compute_sketches, shingle_words=shingle_words, limit=limit)
        sketches = texts.mapInArrow(sketch_fn, _SKETCH_SCHEMA)
        sketches = store(sketches.withColumn("set_id", F.monotonically_increasing_id()))
        set_aggs = F.min("set_id").alias("set_id"), F.count("*").alias("copies")
        by_digest = sketches.filter("size > 0").groupBy("digest")
        sets = store(by_digest.agg(*set_aggs, F.min(sort_key).alias("first")))
        candidates = _filter_candidates(sketches).join(
            sets.select("set_id", "copies"), "set_id"
        )
        ordered = _order_tokens_by_frequency(
            texts, store(candidates), shingle_words, limit, store
        )
        find_edges = _find_all_edges if count_links else _find_spanning_edges
        components = _assign_components(
            sets, find_edges(ordered, limit, block_sets, store)
        )
        keys = sketches.groupBy(*DOC_KEY, "size", "digest").agg(
            F.count("*").alias("rows")
        )
        canonical_key = F.coalesce("first", sort_key)
        results = keys.join(components, "digest", "left").select(
            *DOC_KEY,
            "rows",
            F.col("size").alias("n_shingles"),
            canonical_key["doc_id"].alias("component_id"),
            F.zeroifnull("n_links").alias("n_links"),
            (canonical_key == sort_key).alias("leads"),
        )
        return materialize(results)


def _shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = HashedWords(pc.ascii_lower(texts))
    lengths = np.minimum(words.counts, shingle_words)
    counts = np.where(words.counts > 0, words.counts - lengths + 1, 0)
    starts = expand_ranges(words.starts, counts)
    hashes = make_range_hasher(words.hashes)(
        starts, starts + np.repeat(lengths, counts)
    ).view(np.int64)
    sorted_hashes = map(np.sort, np.split(hashes, np.cumsum(counts)[:-1]))
    return [shingles[is_run_start(shingles)] for shingles in sorted_hashes]


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], shingle_words: int, limit: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield each set's size, digest, bottom-k sketch and the sketch overlap required for a match.

    The threshold bounds how many of a set's shingles a match can lack. If both sketches include a
    margin beyond that bound, both contain the smallest shared hashes, up to the smaller margin.
    """

    def get_margin(sizes: np.ndarray) -> np.ndarray:
        return 4 + sizes // 25

    for batch in split_batches(batches):
        sets = _shingle_sets(batch["text"], shingle_words)
        sizes = np.array([len(shingles) for shingles in sets], np.int64)
        min_overlap = -(-sizes * limit.numerator // limit.denominator)
        sketch_sizes = sizes - min_overlap + get_margin(sizes)
        yield build_keyed_batch(
            batch,
            size=sizes,
            digest=pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
            ),
            least=pa.array(
                [s[:n] for s, n in zip(sets, sketch_sizes)], pa.list_(pa.int64())
            ),
            must_share=np.minimum(get_margin(min_overlap), min_overlap),
        )


def _filter_candidates(sketches: DataFrame) -> DataFrame:
    set_hash = F.xxhash64("digest").alias("owner")
    exploded = sketches.select("set_id", set_hash, F.explode("least").alias("shingle"))
    shared_flags = exploded.groupBy("shingle").agg(
        (F.min("owner") < F.max("owner")).alias("several")
    )
    shared = null_safe_join(
        exploded, shared_flags.filter("several").select("shingle"), ["shingle"], "semi"
    )
    with_counts = sketches.join(shared.groupBy("set_id").count(), "set_id")
    return with_counts.filter(F.col("count") >= F.col("must_share")).select(
        "set_id", "size", *DOC_KEY
    )


def _order_tokens_by_frequency(
    texts: DataFrame,
    candidates: DataFrame,
    shingle_words: int,
    limit: Fraction,
    store: Store,
) -> DataFrame:
    """Return each set's shared shingles as sorted ``tokens``, with a blocking key, ``group``.

    A token packs a shingle's log2 count into the high bits and its hash into the low bits. The
    blocking key is the first token in the set's median frequency bucket. This skips both rare
    edits and common boilerplate, so similar sets tend to get the same key.
    """

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = pa.array(
                _shingle_sets(batch["text"], shingle_words), pa.list_(pa.int64())
            )
            yield pa.record_batch({"set_id": batch["set_id"], "shingles": sets})

    candidate_texts = null_safe_join(texts, hint_shuffle_join(candidates), DOC_KEY)
    candidate_texts = candidate_texts.select("set_id", "text").dropDuplicates(
        ["set_id"]
    )
    with scratch_tables(texts.sparkSession) as store_temp:
        full_sets = store_temp(
            candidate_texts.mapInArrow(
                compute_shingles, "set_id long, shingles array<long>"
            )
        )
        shingles = full_sets.select("set_id", F.explode("shingles").alias("shingle"))
        counts = shingles.groupBy("shingle").count().filter(F.col("count") > 1)
        frequency_bucket = F.shiftleft(F.floor(F.log2("count")), _RARITY_SHIFT)
        token = frequency_bucket + F.col("shingle").bitwiseAND(2**_RARITY_SHIFT - 1)
        ordered = (
            null_safe_join(shingles, counts, ["shingle"])
            .groupBy("set_id")
            .agg(F.sort_array(F.collect_list(token)).alias("tokens"))
            .join(candidates.select("set_id", "size", "copies"), "set_id")
        )
        shared_count = F.size("tokens").cast("long")
        median_token = F.col("tokens")[F.shiftright(F.size("tokens"), 1)]
        median_bucket = median_token.bitwiseAND(-(2**_RARITY_SHIFT))
        blocking_key = F.filter("tokens", lambda token: token >= median_bucket)[0]
        eligible = ordered.filter(
            limit.denominator * shared_count >= limit.numerator * F.col("size")
        )
        return store(eligible.withColumn("group", blocking_key))


def _find_all_edges(
    sets: DataFrame, limit: Fraction, block_sets: int, store: Store
) -> DataFrame:
    blocked = store(_assign_blocks(sets, block_sets))
    return store(
        _join_block_pairs(blocked, _find_candidate_groups(blocked, limit), limit)
    )


def _find_spanning_edges(
    sets: DataFrame, limit: Fraction, block_sets: int, store: Store
) -> DataFrame:
    """Find enough edges to preserve the connected components, in linear time for near-duplicates.

    First compare all sets with the first block of each candidate group. Then regroup the sets in
    the remaining blocks by the components found so far. These groups get negative keys and need no
    internal comparisons.
    """
    blocked = store(_assign_blocks(sets, block_sets))
    blocks_to_probe = F.when(F.col("block") > 0, 1).otherwise(F.col("other_blocks"))
    candidate_groups = _find_candidate_groups(blocked, limit).withColumn(
        "other_blocks", blocks_to_probe
    )
    edges = store(_join_block_pairs(blocked, candidate_groups, limit))
    remaining = blocked.filter("block > 0")
    if remaining.isEmpty():
        return edges
    labelled = remaining.join(
        connected_components(edges), F.col("set_id") == F.col("node"), "left"
    )
    regrouped = labelled.withColumn(
        "group", F.coalesce(-1 - F.col("component"), "group")
    )
    remaining = store(_assign_blocks(regrouped.select(sets.columns), block_sets))
    candidate_groups = _find_candidate_groups(remaining, limit).filter(
        "group >= 0 OR group != other_group"
    )
    return edges.union(store(_join_block_pairs(remaining, candidate_groups, limit)))


def _assign_blocks(sets: DataFrame, block_sets: int) -> DataFrame:
    weight = F.greatest(F.size("tokens") / _TYPICAL_SET_SIZE, F.lit(1))
    block_counts = sets.groupBy("group").agg(
        F.ceil(F.sum(weight) / block_sets).alias("blocks")
    )
    block = F.pmod(F.xxhash64("set_id"), "blocks")
    return null_safe_join(sets, block_counts, ["group"]).withColumn("block", block)


def _find_candidate_groups(sets: DataFrame, limit: Fraction) -> DataFrame:
    """Use prefix filtering to find the groups that may hold a match for each set, including its own.

    Matching sets must have enough tokens from their first shared token onward to meet the
    threshold, so that token is in both prefixes.
    """

    def meets_threshold(overlap: Column, union: Column) -> Column:
        return limit.denominator * overlap >= limit.numerator * union

    tokens = sets.withColumn("shared", F.size("tokens").cast("long")).select(
        "set_id", "size", "group", "block", "blocks", "shared", F.posexplode("tokens")
    )
    prefixes = (
        tokens.withColumns(
            {"token": F.col("col"), "left": F.col("shared") - F.col("pos")}
        )
        .filter(meets_threshold(F.col("left"), F.col("size")))
        .drop("shared", "pos", "col")
    )
    prefix_index = prefixes.groupBy("token", F.col("group").alias("other_group")).agg(
        F.max("blocks").alias("other_blocks"),
        F.max("left").alias("most_left"),
        F.min("size").alias("least_size"),
        F.count("*").alias("holders"),
    )
    max_overlap = F.least("left", "most_left")
    return (
        prefixes.join(prefix_index, "token")
        .filter("group != other_group OR holders > 1")
        .filter(
            meets_threshold(
                max_overlap, F.col("size") + F.col("least_size") - max_overlap
            )
        )
        .select("set_id", "group", "block", "other_group", "other_blocks")
        .distinct()
    )


def _join_block_pairs(
    sets: DataFrame, candidate_groups: DataFrame, limit: Fraction
) -> DataFrame:
    other_block = F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1))
    candidates = sets.drop("group", "block").join(candidate_groups, "set_id")
    block_key = F.struct("group", "block")
    other_key = F.struct(
        F.col("other_group").alias("group"), F.col("other_block").alias("block")
    )
    replicated = candidates.withColumn("other_block", other_block).select(
        F.least(block_key, other_key).alias("stored"),
        F.greatest(block_key, other_key).alias("probing"),
        (block_key <= other_key).alias("is_stored"),
        (block_key >= other_key).alias("is_probe"),
        "set_id",
        "size",
        "copies",
        "tokens",
    )
    block_pairs = replicated.repartition(
        wide_task_count(sets.sparkSession), "stored", "probing"
    )
    return block_pairs.groupBy("stored", "probing").applyInArrow(
        lambda block_pair: _find_block_pair_edges(block_pair, limit),
        "one long, other long, links long",
    )


def _find_block_pair_edges(block_pair: pa.Table, limit: Fraction) -> pa.Table:
    """Return each matched set (``one``), its component root (``other``) and its linked row count."""
    ids, sizes, copies, tokens = (
        block_pair[name].to_numpy() for name in ("set_id", "size", "copies", "tokens")
    )
    build_idx, probe_idx = (
        np.flatnonzero(block_pair[name].to_numpy())
        for name in ("is_stored", "is_probe")
    )
    component = np.arange(len(ids))
    link_counts = np.zeros(len(ids), np.int64)
    if len(build_idx) and len(probe_idx):
        is_self_join = build_idx[0] == probe_idx[0]
        tree = PrefixTree(tokens[build_idx], sizes[build_idx])
        for build_pos, probe_positions in tree.similar(
            tokens[probe_idx], sizes[probe_idx], limit
        ):
            node = build_idx[build_pos]
            neighbors = probe_idx[probe_positions]
            if is_self_join:
                neighbors = neighbors[neighbors > node]
            link_counts[node] += copies[neighbors].sum()
            link_counts[neighbors] += copies[node]
            merge_mask = np.zeros(len(ids), bool)
            merge_mask[component[neighbors]] = True
            component[merge_mask[component]] = component[node]
    has_links = link_counts > 0
    return pa.table(
        {
            "one": ids[has_links],
            "other": ids[component[has_links]],
            "links": link_counts[has_links],
        }
    )


def _assign_components(sets: DataFrame, edges: DataFrame) -> DataFrame:
    labels = connected_components(edges).withColumnRenamed("node", "set_id")
    link_counts = edges.groupBy(F.col("one").alias("set_id")).agg(
        F.sum("links").alias("links")
    )
    labelled = sets.join(labels, "set_id", "left").join(link_counts, "set_id", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "set_id"))
    canonical_keys = labelled.groupBy("component").agg(F.min("first").alias("first"))
    n_links = (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links")
    with_canonical = null_safe_join(
        labelled.drop("first"), canonical_keys, ["component"]
    )
    return with_canonical.select("digest", "first", n_links)
