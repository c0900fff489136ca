"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

Buckets are neither capped nor expanded into all pairs:

1. Documents with identical shingle sets are deduplicated first, so exact duplicates add no further cost.
2. Each bucket member is verified against the bucket's minimum id only. This resolves almost every bucket,
   including very large groups of near duplicates, with one comparison per member.
3. If a bucket's remaining members still span several components, an exact prefix filter on their rarest shingles
   finds the edges between them. It cheaply prunes the many documents that share only a common passage.

Any two documents that share a bucket and meet the threshold therefore end up in the same component. Every edge is
verified on the full sets of 64-bit shingle hashes. Intermediate tables are materialized in the shared folder.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystream.llm.components import connected_components
from tallystream.llm.frames import (
    select_id_and_text,
    map_texts,
    materialize_mapped_texts,
)
from tallystream.llm.minhash import CirculantMinHash, build_shingle_sets
from tallystream.operators.lookup import lookup_join, salted_join
from tallystream.operators.reuse import materialize


def near_duplicates(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 5,
    min_percent: int = 75,
    bands: int = 40,
    band_rows: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster near duplicates and return ``key``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Two documents are linked if their shingle sets have a Jaccard similarity of at least ``min_percent``.
    ``component_id`` is the minimum key in the connected component, and that document is kept. With the defaults, the
    probability that two documents share no bucket is 2 in 100,000 at 75% similarity and 1 in 8 million at 80%.

    Texts are split on ASCII whitespace, with A-Z lowercased, and are never truncated. Null texts and texts without
    words match nothing. Rows with a null key also match nothing and are kept. Rows with the same key share their
    edges and their ``kept`` flag. Empty input produces empty output.
    """
    if shingle_words < 1 or not 1 <= min_percent <= 100:
        raise ValueError(
            f"need shingles of a word or more and 1 to 100 percent, got {shingle_words} and {min_percent}"
        )
    texts = select_id_and_text(docs, key, text)
    hasher = CirculantMinHash(bands, band_rows, seed)
    sketched = map_texts(
        texts,
        lambda batch: hasher.sketch(build_shingle_sets(batch, shingle_words)),
        "n_shingles long, digest binary, buckets array<long>",
    )
    sketches = materialize_mapped_texts(sketched, "sketches")

    duplicate_edges, unique_sketches = _deduplicate_shingle_sets(
        sketches.filter("id IS NOT NULL AND n_shingles > 0")
    )
    bucket_candidates = _build_bucket_candidates(unique_sketches)
    pairs = materialize(bucket_candidates.select("id", "other").distinct(), "pairs")
    candidate_ids = materialize(
        pairs.select(F.explode(F.array("id", "other")).alias("id")).distinct(),
        "candidates",
    )
    candidate_texts = lookup_join(texts, candidate_ids, ["id"], "semi")
    shingled = map_texts(
        candidate_texts,
        lambda batch: [build_shingle_sets(batch, shingle_words)],
        "set array<long>",
    )
    shingle_sets = materialize_mapped_texts(shingled, "sets")
    if shingle_sets.count() > candidate_ids.count():
        # Deduplicate, or two documents would be compared once for every pair of their duplicate rows.
        shingle_sets = materialize(shingle_sets.distinct(), "sets")

    components = connected_components(
        duplicate_edges.union(_filter_by_jaccard(pairs, shingle_sets, min_percent))
    )
    unresolved = _find_unresolved_candidates(bucket_candidates, components)
    if not unresolved.isEmpty():
        prefixes = _build_prefix_index(
            lookup_join(shingle_sets, unresolved, ["id"], "inner"), min_percent
        )
        # Link on each rare shingle first, so any remaining large group is merged before pairs are enumerated.
        for generate_pairs in (_pair_with_smallest_set, _find_cross_group_pairs):
            new_pairs = materialize(
                generate_pairs(_with_root(prefixes, components), min_percent), "pairs"
            )
            if not new_pairs.isEmpty():
                components = connected_components(
                    components.union(
                        _filter_by_jaccard(new_pairs, shingle_sets, min_percent)
                    )
                )

    return _with_root(sketches.select("id", "n_shingles"), components).select(
        F.col("id").alias(key),
        "n_shingles",
        F.col("root").alias("component_id"),
        F.expr("id <=> root").alias("kept"),
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return edges from each duplicate to the minimum id with the same shingle set, and the deduplicated sketches."""
    digest_stats = sketches.groupBy("digest").agg(
        F.min("id").alias("other"), F.count("*").alias("holders")
    )
    duplicate_digests = materialize(
        digest_stats.filter("holders > 1").drop("holders"), "repeated-sets"
    )
    joined = lookup_join(sketches, duplicate_digests, ["digest"])
    return joined.filter("id != other").select("id", "other"), joined.filter(
        "other IS NULL OR id = other"
    )


def _build_bucket_candidates(sketches: DataFrame) -> DataFrame:
    """Pair each ``id`` in a ``bucket`` with the bucket's minimum id, as ``other``, excluding self-pairs."""
    members = sketches.select("id", F.explode("buckets").alias("bucket"))
    id_ranges = members.groupBy("bucket").agg(
        F.min("id").alias("other"), F.max("id").alias("largest")
    )
    shared_buckets = materialize(
        id_ranges.filter("other != largest").drop("largest"), "buckets"
    )
    return materialize(
        lookup_join(members, shared_buckets, ["bucket"], "inner").filter("id != other"),
        "followers",
    )


def _filter_by_jaccard(
    pairs: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Return the (``id``, ``other``) pairs whose full shingle sets meet the Jaccard threshold."""
    pair_sets = lookup_join(
        shingle_sets,
        pairs.select(F.explode(F.array("id", "other")).alias("id")),
        ["id"],
        "semi",
    )
    joined = salted_join(
        pairs, pair_sets.toDF("other", "other_set"), ["other"], "inner"
    ).join(pair_sets, "id")
    overlap = F.size(F.array_intersect("set", "other_set")).cast("long")
    return joined.filter(
        _meets_jaccard_threshold(overlap, F.size("set"), F.size("other_set"), percent)
    ).select("id", "other")


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, percent: int
) -> Column:
    """Check ``100 * intersection >= percent * union``, rewritten in terms of the two set sizes."""
    return (100 + percent) * overlap >= percent * (size.cast("long") + other_size)


def _with_root(df: DataFrame, components: DataFrame) -> DataFrame:
    return lookup_join(df, components, ["id"]).withColumn(
        "root", F.coalesce("root", "id")
    )


def _find_unresolved_candidates(
    bucket_candidates: DataFrame, components: DataFrame
) -> DataFrame:
    """Return ``id`` and ``root`` for the candidates in buckets whose candidates span multiple components."""
    with_roots = _with_root(bucket_candidates.drop("other"), components)
    bucket_status = with_roots.groupBy("bucket").agg(
        (F.min("root") != F.max("root")).alias("is_open")
    )
    unresolved_buckets = materialize(
        bucket_status.filter("is_open").select("bucket"), "open-buckets"
    )
    return materialize(
        lookup_join(with_roots, unresolved_buckets, ["bucket"], "semi")
        .select("id", "root")
        .distinct(),
        "contested",
    )


def _build_prefix_index(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return, per ``id`` and set ``size``, each ``shingle`` that could be the rarest one shared with a near duplicate.

    Shingles that occur in only one component can't link components and are dropped. ``reach`` ranks the rest by
    descending frequency, so it is an upper bound on the overlap of any pair whose rarest shared shingle is this one.
    """
    exploded = shingle_sets.select(
        "id", "root", F.size("set").alias("size"), F.explode("set").alias("shingle")
    )
    shingle_stats = exploded.groupBy("shingle").agg(
        F.count("*").alias("uses"), (F.min("root") != F.max("root")).alias("open")
    )
    shared_shingles = materialize(
        shingle_stats.filter("open").drop("open"), "shared-shingles"
    )
    rank = (
        F.row_number()
        .over(Window.partitionBy("id", "size").orderBy(F.desc("uses"), "shingle"))
        .cast("long")
    )
    ranked = lookup_join(exploded, shared_shingles, ["shingle"], "inner").select(
        "id", "size", "shingle", rank.alias("reach")
    )
    return materialize(
        ranked.filter(100 * F.col("reach") >= percent * F.col("size").cast("long")),
        "prefixes",
    )


def _smaller_set_prefixes(prefixes: DataFrame, percent: int) -> DataFrame:
    """Return the shorter prefixes that suffice for a pair's smaller set, aliased as the ``other`` side of the join."""
    short_prefixes = prefixes.filter(
        _meets_jaccard_threshold(F.col("reach"), F.col("size"), F.col("size"), percent)
    )
    return short_prefixes.selectExpr(
        "shingle",
        "id AS other",
        "root AS other_root",
        "size AS other_size",
        "reach AS other_reach",
    )


def _is_candidate_pair(percent: int) -> Column:
    max_overlap = F.least("reach", "other_reach")
    is_eligible = (F.col("root") != F.col("other_root")) & (
        F.col("other_size") <= F.col("size")
    )
    return is_eligible & _meets_jaccard_threshold(
        max_overlap, F.col("size"), F.col("other_size"), percent
    )


def _pair_with_smallest_set(prefixes: DataFrame, percent: int) -> DataFrame:
    """For each prefix shingle, pair its documents with the smallest set that contains it."""
    candidate = F.struct("other_size", "other", "other_root", "other_reach")
    smallest = (
        _smaller_set_prefixes(prefixes, percent)
        .groupBy("shingle")
        .agg(F.min(candidate).alias("holder"))
    )
    joined = lookup_join(
        prefixes,
        materialize(smallest.select("shingle", "holder.*"), "holders"),
        ["shingle"],
        "inner",
    )
    return joined.filter(_is_candidate_pair(percent)).select("id", "other").distinct()


def _find_cross_group_pairs(prefixes: DataFrame, percent: int) -> DataFrame:
    """Return the cross-component pairs that pass the prefix filter.

    Each document is first checked against the best-case bounds of every other component. Members of the same
    component are therefore never joined with each other, however large it is.
    """
    short_prefixes = _smaller_set_prefixes(prefixes, percent)
    bounds = short_prefixes.groupBy("shingle", "other_root").agg(
        F.min("other_size").alias("other_size"),
        F.max("other_reach").alias("other_reach"),
    )
    matches = lookup_join(
        prefixes, materialize(bounds, "holders"), ["shingle"], "inner"
    ).filter(_is_candidate_pair(percent))
    component_matches = materialize(
        matches.drop("other_size", "other_reach"), "reached"
    )
    member_pairs = salted_join(
        component_matches, short_prefixes, ["shingle", "other_root"], "inner"
    )
    return (
        member_pairs.filter(_is_candidate_pair(percent))
        .select("id", "other")
        .distinct()
    )
