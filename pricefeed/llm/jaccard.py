"""Cluster documents by the Jaccard similarity of their word shingles, using an exact size-aware similarity join.

With shingles sorted by ascending frequency, two similar sets share two shingles within short prefixes. This
overlap join is split by set size as in Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical
Guarantees" (2018): small sets enumerate the two-element subsets of their prefix as join keys, while large
sets scan the posting lists of their prefix and count overlaps. A cost model chooses the size boundary.

No step materializes all pairs in a cluster. Identical sets are deduplicated first. Each set is then verified against
one hub, the most central set in its posting lists, which resolves dense clusters of any size. Posting lists with sets
not yet known to be connected are scanned in bounded-size tiles, which emit only edges that merge two components.
When counting links, tiles verify every candidate pair, connected or not, and also emit a total per set.
That work is quadratic in the number of distinct near-duplicates in a cluster, but tasks emit no additional pairs.

Text is tokenized on ASCII whitespace, with A-Z lowercased. A text with fewer words than the shingle length
yields a single shingle containing all its words. Shingles are compared by 64-bit hashes.

Edge cases: a null or blank text has an empty set and no links. A row with a null id has no links and a null
component. Rows with the same id share a component, and duplicate rows are preserved and link to each other.
Long texts are not truncated, other columns are ignored or passed through, and empty input yields no rows.
"""

import hashlib
import math
from collections.abc import Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from pricefeed.llm.arrays import (
    GOLDEN_GAMMA,
    differs_from_previous,
    flatten_lists,
    flatten_text_bytes,
    list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    mix64,
    hash_spans,
)
from pricefeed.llm.frames import collapse_duplicate_texts, explode_by_count
from pricefeed.llm.memory import release_memory_and_return
from pricefeed.llm.repeat_counts import CountLookup, map_with_repeat_counts
from pricefeed.operators.graphs import connected_components
from pricefeed.operators.sizing import prepare_lookup_table, prepare_for_skew_join
from pricefeed.workspace import materialize, materialize_result

# Prefixes are sized to guarantee this many common shingles. Also the size of the enumerated subsets.
PREFIX_OVERLAP = 2

# Approximate cost of shuffling one subset as a row, measured in in-memory posting list scan steps.
SUBSET_COST = 100
# Maximum ratio of subsets to shingles, which keeps the subset shuffle linear in the input size.
MOST_SUBSETS_PER_SHINGLE = 2

# A tile holds two stripes of about this many shingles, including a fixed overhead per set.
SHINGLES_PER_STRIPE = 1 << 20
SHINGLES_PER_SET = 256

SET_SCHEMA = "doc_id long, count long, size long, digest binary, shared array<long>, prefix long, rarest long, scan_cost long"
MATCH_SCHEMA = "node long, others array<long>, number long, partners long"


def jaccard_classes(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    size_boundary: int | None = None,
    stripe_shingles: int = SHINGLES_PER_STRIPE,
    count_links: bool = True,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id` (the minimum id reachable via similar pairs).

    If `count_links` is set, also return `n_links`, the number of other rows similar to the document.
    `threshold` must exceed 0.5 and is interpreted as an exact decimal. Sets with at most `size_boundary`
    shingles are treated as small; the boundary defaults to the one with the lowest estimated cost.
    """
    ratio = Fraction(str(threshold))
    if not Fraction(1, 2) < ratio <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must lie in (0.5, 1], and a shingle needs at least one word."
        )

    def build() -> DataFrame:
        texts = collapse_duplicate_texts(
            documents.select(F.col("doc_id").cast("long"), "text")
        )
        build_sets = partial(
            _build_ordered_sets, shingle_words=shingle_words, ratio=ratio
        )
        sets = map_with_repeat_counts(
            texts,
            lambda rows: build_shingle_sets(rows, shingle_words)[0],
            build_sets,
            SET_SCHEMA,
        )
        sets = materialize(sets, "sets")
        candidate_sets = sets.filter(
            F.col("digest").isNotNull() & F.col("doc_id").isNotNull()
        )
        agg_exprs = F.min("doc_id").alias("doc_id"), F.sum("count").alias("weight")
        canonical_ids = prepare_for_skew_join(
            candidate_sets.groupBy("digest").agg(*agg_exprs)
        )
        duplicate_edges = candidate_sets.join(
            canonical_ids.toDF("digest", "other", "weight"), "digest"
        ).select("doc_id", "other")
        distinct_sets = (
            candidate_sets.drop("count")
            .join(canonical_ids, ["digest", "doc_id"])
            .dropDuplicates(["digest", "doc_id"])
        )
        distinct_sets = materialize(
            distinct_sets.withColumn("number", F.monotonically_increasing_id()),
            "distinct-sets",
        )
        edges, partners = _find_similarity_edges(
            distinct_sets, ratio, size_boundary, stripe_shingles, count_links
        )
        components = connected_components(edges.union(duplicate_edges)).toDF(
            "doc_id", "component"
        )
        output_cols = F.col("size").alias("n_shingles"), F.coalesce(
            "component", "doc_id"
        ).alias("component_id")
        if count_links:
            sets = _with_link_counts(sets, distinct_sets, partners)
            output_cols = (*output_cols, "n_links")
        return explode_by_count(
            sets.join(components, "doc_id", "left").select(
                "doc_id", *output_cols, "count"
            )
        )

    return materialize_result(documents.sparkSession, "jaccard-classes", build)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the minimum id per component, breaking ties by minimum text. Keep all rows with a null id."""
    components = jaccard_classes(
        documents, shingle_words, threshold, count_links=False
    ).filter(F.col("doc_id").isNotNull())
    id_counts = components.groupBy(
        "doc_id", (F.col("doc_id") == F.col("component_id")).alias("is_first")
    ).count()
    duplicate_ids = prepare_lookup_table(
        id_counts.filter(~F.col("is_first") | (F.col("count") > 1)).drop("count"),
        "thinned-ids",
    )
    packed = documents.select("doc_id", F.struct("*").alias("document"))
    tied_groups = packed.join(
        duplicate_ids.filter("is_first"), "doc_id", "left_semi"
    ).groupBy("doc_id")
    canonical_docs = tied_groups.agg(
        F.min_by("document", F.struct("document.text")).alias("document")
    )
    return (
        packed.join(duplicate_ids, "doc_id", "left_anti")
        .union(canonical_docs)
        .select("document.*")
    )


def _with_link_counts(
    sets: DataFrame, distinct_sets: DataFrame, partners: DataFrame
) -> DataFrame:
    """Add `n_links`, the number of other rows with an identical or similar shingle set."""
    partial_counts = partners.union(distinct_sets.select("number", "weight"))
    totals = partial_counts.groupBy("number").agg(F.sum("partners").alias("alike"))
    match_counts = distinct_sets.join(totals, "number").select("digest", "alike")
    pruned_sets = sets.filter(F.col("digest").isNull()).withColumn(
        "alike", F.col("count")
    )
    n_links = F.when(
        F.col("doc_id").isNotNull() & (F.col("size") > 0), F.col("alike") - 1
    ).otherwise(0)
    candidate_sets = sets.filter(F.col("digest").isNotNull()).join(
        match_counts, "digest", "left"
    )
    return candidate_sets.unionByName(pruned_sets).withColumn("n_links", n_links)


def build_shingle_sets(
    rows: pa.Table, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes, concatenated into one array, and the size of each set."""
    data, text_offsets = flatten_text_bytes(rows["text"])
    data = np.insert(data, text_offsets, ord(" "))
    data |= (data - ord("A") < 26) * np.uint8(ord("a") - ord("A"))
    is_space = (data == ord(" ")) | (data - ord("\t") <= ord("\r") - ord("\t"))
    starts, stops = (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
    n_words = np.diff(
        np.searchsorted(starts, text_offsets + np.arange(len(text_offsets)))
    )

    # Zero-pad each text so that a short text still yields one full-length shingle.
    padded = np.insert(
        hash_spans(data, starts, stops - starts),
        np.repeat(np.cumsum(n_words), shingle_words),
        0,
    )
    windows = padded[: len(padded) - shingle_words]
    for shift in range(1, shingle_words):
        windows = windows * GOLDEN_GAMMA + padded[shift : shift + len(windows)]
    counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
    shingles = mix64(
        windows[concat_ranges(lengths_to_offsets(n_words + shingle_words)[:-1], counts)]
    )
    offsets = lengths_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = differs_from_previous(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], np.diff(lengths_to_offsets(is_first)[offsets])


def _build_ordered_sets(
    rows: pa.Table, count: CountLookup, shingle_words: int, ratio: Fraction
) -> pa.Table:
    """Build frequency-ordered sets. Sets with too many unique shingles to match are pruned, keeping only their size.

    `shared` lists the shingles that also occur in other sets, rarest first. Its first `prefix` are in the prefix.
    """
    shingles, sizes = build_shingle_sets(rows, shingle_words)
    frequencies = count(shingles)
    offsets = lengths_to_offsets(sizes)
    set_indices = lengths_to_parent_indices(sizes)
    n_shared = np.diff(lengths_to_offsets(frequencies > 1)[offsets])
    min_overlap = -(-sizes * ratio.numerator // ratio.denominator)
    candidate_mask = (n_shared >= min_overlap) & (sizes > 0)
    n_shared *= candidate_mask
    shared_indices = np.flatnonzero(candidate_mask[set_indices] & (frequencies > 1))
    shared_indices = shared_indices[
        np.lexsort((frequencies[shared_indices], set_indices[shared_indices]))
    ]
    prefix_lengths = np.clip(n_shared - min_overlap + PREFIX_OVERLAP, 0, n_shared)
    starts = lengths_to_offsets(n_shared)[:-1]
    cumulative_freqs = lengths_to_offsets(frequencies[shared_indices])
    digests = [
        (
            hashlib.blake2b(
                shingles[offsets[i] : offsets[i + 1]], digest_size=16
            ).digest()
            if is_candidate
            else None
        )
        for i, is_candidate in enumerate(candidate_mask)
    ]
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "count": rows["count"],
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "shared": list_array(shingles[shared_indices].view(np.int64), n_shared),
            "prefix": prefix_lengths,
            "rarest": np.where(
                n_shared == sizes,
                cumulative_freqs[starts + candidate_mask] - cumulative_freqs[starts],
                1,
            ),
            "scan_cost": cumulative_freqs[starts + prefix_lengths]
            - cumulative_freqs[starts],
        }
    )


def choose_size_boundary(size_buckets: Sequence[Row]) -> int:
    """Return the maximum size of a small set, given both strategies' costs per size bucket in ascending order."""
    best_boundary, best_saving, saving = 0, 0.0, 0.0
    for bucket in size_buckets:
        if bucket.subsets > MOST_SUBSETS_PER_SHINGLE * bucket.shingles:
            break
        saving += bucket.scan_steps + SUBSET_COST * (bucket.postings - bucket.subsets)
        if saving > best_saving:
            best_boundary = bucket.largest
            best_saving = saving
    return best_boundary


def _aggregate_size_buckets(sets: DataFrame) -> list[Row]:
    """Collect statistics per logarithmic size bucket, with four buckets for each doubling in size."""
    totals = sets.groupBy(F.floor(4 * F.log2("size")).alias("size_class")).agg(
        F.max("size").alias("largest"),
        F.count("*").alias("sets"),
        F.sum("size").alias("shingles"),
        F.sum("prefix").alias("postings"),
        F.sum(F.col("prefix") * (F.col("prefix") - 1) / 2).alias("subsets"),
        F.sum(F.col("scan_cost").cast("double")).alias("scan_steps"),
    )
    return sorted(totals.collect())


def _with_index_keys(sets: DataFrame, size_boundary: int, ratio: Fraction) -> DataFrame:
    """Add each set's inverted index `keys`: `n_subsets` subset hashes if it is small, followed by single shingles.

    A small set that is big enough to match a large set gets both kinds of key.
    """
    prefix = F.slice("shared", 1, F.col("prefix").cast("int"))

    def hash_subsets_ending_at(second: Column, index: Column) -> Column:
        return F.transform(
            F.slice("shared", 1, index), lambda first: F.xxhash64(first, second)
        )

    subset_keys = F.when(
        F.col("size") <= size_boundary,
        F.flatten(F.transform(prefix, hash_subsets_ending_at)),
    ).otherwise(F.array())
    shingle_keys = F.when(
        F.col("size") >= math.ceil(ratio * (size_boundary + 1)), prefix
    ).otherwise(F.array())
    keyed = sets.withColumn("subsets", subset_keys)
    return keyed.withColumns(
        {"keys": F.concat("subsets", shingle_keys), "n_subsets": F.size("subsets")}
    )


def _find_similarity_edges(
    sets: DataFrame,
    ratio: Fraction,
    size_boundary: int | None,
    stripe_shingles: int,
    count_links: bool,
) -> tuple[DataFrame, DataFrame | None]:
    """Return enough edges (`node`, `other`) between similar sets to connect every similar pair.

    If `count_links` is set, also return `partners`, the total weight of similar sets, per tile and set `number`.
    """
    size_buckets = _aggregate_size_buckets(sets)
    sets = _with_index_keys(
        sets,
        choose_size_boundary(size_buckets) if size_boundary is None else size_boundary,
        ratio,
    )
    postings = sets.select("doc_id", "number", "rarest", F.explode("keys").alias("key"))
    key_stats = postings.groupBy("key").agg(
        F.max(F.struct("rarest", "doc_id")).alias("hub"), F.count("*").alias("length")
    )
    shared_postings = postings.join(
        prepare_for_skew_join(key_stats.filter(F.col("length") > 1)), "key"
    )
    postings = materialize(
        shared_postings.select("key", "doc_id", "number", "hub"), "postings"
    )
    hub_edges = materialize(_find_hub_edges(sets, postings, ratio), "hub-links")

    total_load = sum(
        bucket.shingles + SHINGLES_PER_SET * bucket.sets for bucket in size_buckets
    )
    parallelism = sets.sparkSession.sparkContext.defaultParallelism
    n_stripes = max(
        math.isqrt(2 * parallelism), math.ceil(total_load / stripe_shingles)
    )
    routes = _route_to_stripes(
        postings, hub_edges, n_stripes, "number" if count_links else "label"
    )
    replicated_sets = sets.join(routes, "doc_id").withColumn(
        "visited", F.explode("stripes")
    )
    tiles = replicated_sets.select(
        F.least("stripe", "visited").alias("low"),
        F.greatest("stripe", "visited").alias("high"),
        *(
            "stripe",
            "doc_id",
            "number",
            "weight",
            "label",
            "size",
            "shared",
            "keys",
            "n_subsets",
        ),
    )
    matches = tiles.groupBy("low", "high").applyInArrow(
        lambda tile: release_memory_and_return(_scan_tile(tile, ratio, count_links)),
        MATCH_SCHEMA,
    )
    matches = materialize(matches, "tile-findings") if count_links else matches
    edges = hub_edges.unionByName(
        matches.select("node", F.explode("others").alias("other"))
    )
    return edges, matches.select("number", "partners") if count_links else None


def _find_hub_edges(sets: DataFrame, postings: DataFrame, ratio: Fraction) -> DataFrame:
    """Verify each set against its hub: the set in its posting lists whose rarest shingle is the most frequent."""
    hubs = postings.groupBy(F.col("doc_id").alias("node")).agg(
        F.max("hub").doc_id.alias("other")
    )
    shingle_sets = sets.select("doc_id", "size", "shared")
    pairs = (
        hubs.filter(F.col("node") != F.col("other"))
        .join(shingle_sets.toDF("node", "size", "shared"), "node")
        .join(shingle_sets.toDF("other", "other_size", "other_shared"), "other")
    )
    overlap = F.size(F.array_intersect("shared", "other_shared")).cast("long")
    return pairs.filter(
        _are_similar(overlap, F.col("size") + F.col("other_size"), ratio)
    ).select("node", "other")


def _are_similar(
    overlap: Column | np.ndarray, size_sum: Column | np.ndarray, ratio: Fraction
) -> Column | np.ndarray:
    return overlap * (ratio.numerator + ratio.denominator) >= size_sum * ratio.numerator


def _route_to_stripes(
    postings: DataFrame, hub_edges: DataFrame, n_stripes: int, group_col: str
) -> DataFrame:
    """Return each set's `stripe`, hub `label` and the `stripes` where its posting lists have a different `group_col`."""
    labelled = postings.join(
        hub_edges.toDF("doc_id", "label"), "doc_id", "left"
    ).select(
        "key",
        "doc_id",
        "number",
        F.coalesce("label", "doc_id").alias("label"),
        F.pmod(F.xxhash64("doc_id"), F.lit(n_stripes)).alias("stripe"),
    )
    unresolved_keys = (
        labelled.groupBy("key", "stripe")
        .agg(F.min(group_col).alias("least"), F.max(group_col).alias("greatest"))
        .groupBy("key")
        .agg(F.collect_list(F.struct("stripe", "least", "greatest")).alias("parts"))
        .filter(F.array_min("parts.least") != F.array_max("parts.greatest"))
    )
    target_parts = F.filter(
        "parts",
        lambda part: (part.least != F.col(group_col))
        | (part.greatest != F.col(group_col)),
    )
    routes = labelled.join(prepare_for_skew_join(unresolved_keys), "key").withColumn(
        "foreign", F.sort_array(target_parts.stripe)
    )
    stripes = F.array_distinct(F.flatten(F.collect_set("foreign")))
    return routes.groupBy("doc_id", "stripe").agg(
        F.min("label").alias("label"), stripes.alias("stripes")
    )


def _scan_tile(tile: pa.Table, ratio: Fraction, count_links: bool) -> pa.Table:
    """Probe the high stripe's posting lists with each set in the low stripe, verifying each candidate pair once.

    Pairs already in the same component are verified only if `count_links` is set.
    """
    ids, sizes, stripes, n_subsets = (
        tile[name].to_numpy() for name in ("doc_id", "size", "stripe", "n_subsets")
    )
    labels = tile["label"].to_numpy().copy()
    keys, n_keys = flatten_lists(tile["keys"])
    shared, n_shared = flatten_lists(tile["shared"])
    key_offsets = lengths_to_offsets(n_keys)
    shared_offsets = lengths_to_offsets(n_shared)
    key_set_indices = lengths_to_parent_indices(n_keys)
    shingles = pa.array(shared).dictionary_encode().indices.to_numpy()
    in_probe = np.zeros(len(shingles), bool)

    index_positions = np.flatnonzero(
        stripes[key_set_indices] == tile["high"][0].as_py()
    )
    index_positions = index_positions[np.argsort(keys[index_positions])]
    postings = key_set_indices[index_positions]
    list_starts = np.searchsorted(keys[index_positions], keys)
    list_lengths = np.searchsorted(keys[index_positions], keys, "right") - list_starts
    key_overlaps = np.where(
        concat_ranges(0, n_keys) < n_subsets[key_set_indices], PREFIX_OVERLAP, 1
    )

    neighbors = [[] for _ in ids]
    weights = tile["weight"].to_numpy()
    partners = np.zeros(len(ids), np.int64)
    for probe in np.flatnonzero(stripes == tile["low"][0].as_py()):
        key_slice = slice(key_offsets[probe], key_offsets[probe + 1])
        hits = postings[concat_ranges(list_starts[key_slice], list_lengths[key_slice])]
        candidates = np.flatnonzero(
            np.bincount(
                hits, np.repeat(key_overlaps[key_slice], list_lengths[key_slice])
            )
            >= PREFIX_OVERLAP
        )
        may_match = _are_similar(
            np.minimum(n_shared[candidates], n_shared[probe]),
            sizes[candidates] + sizes[probe],
            ratio,
        )
        is_new_pair = (stripes[candidates] != stripes[probe]) | (candidates > probe)
        candidates = candidates[
            may_match
            & is_new_pair
            & (count_links | (labels[candidates] != labels[probe]))
        ]
        if not len(candidates):
            continue
        probe_shingles = shingles[shared_offsets[probe] : shared_offsets[probe + 1]]
        in_probe[probe_shingles] = True
        overlap_mask = in_probe[
            shingles[concat_ranges(shared_offsets[candidates], n_shared[candidates])]
        ]
        in_probe[probe_shingles] = False
        overlaps = np.add.reduceat(
            overlap_mask, lengths_to_offsets(n_shared[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            _are_similar(overlaps, sizes[candidates] + sizes[probe], ratio)
        ]
        partners[probe] += weights[matches].sum()
        partners[matches] += weights[probe]
        unmerged_matches = matches[labels[matches] != labels[probe]]
        labels_to_merge, first_indices = np.unique(
            labels[unmerged_matches], return_index=True
        )
        neighbors[probe] = ids[unmerged_matches[first_indices]].tolist()
        labels[np.isin(labels, labels_to_merge)] = labels[probe]
    edges = {"node": ids, "others": pa.array(neighbors, pa.list_(pa.int64()))}
    return pa.table(edges | {"number": tile["number"], "partners": partners}).filter(
        partners > 0
    )
