"""Near-duplicate document clustering using MinHash LSH with tensored banding.

Hash table keys are pairs of half-keys (Andoni and Indyk, 2006; Christiani, "Fast locality-sensitive
hashing frameworks", 2019), so the number of MinHashes grows with the square root of the number of
tables.

Buckets are never expanded into all pairs. Identical shingle sets are collapsed into one node, and
each node is verified only against its bucket's hub. If a bucket still spans several connected
components, an exact prefix filter on rare shingles finds every edge between them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    floor,
    isnull,
    max_by,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from canvass.llm.rows import join_by_key, join_one_per_key, row_key, uniform
from canvass.llm.shingles import SimilarityConfig
from canvass.plans.graphs import connected_components
from canvass.plans.joins import semi_join, match
from canvass.plans.skew import build_bloom_predicate
from canvass.plans.staging import stage


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near duplicates, adding ``n_shingles``, ``component_id`` and ``kept`` to each row.

    Clusters are the connected components of the verified pairs. ``component_id`` is the smallest
    document id in the component, nulls last, and that document is marked ``kept``. A similar pair
    is missed with probability at most ``similarity.miss_chance``. A text without words matches
    nothing and is always kept. Duplicate rows count as one document and get the same values. Long
    texts are not truncated.
    """
    groups = _build_duplicate_groups(docs, similarity, doc_id, text)
    return join_by_key(docs, row_key(doc_id, text), groups)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document kept by ``group_near_duplicates``, with the input schema."""
    kept_keys = (
        _build_duplicate_groups(docs, similarity, doc_id, text)
        .filter("kept")
        .select("key")
    )
    return join_one_per_key(docs, row_key(doc_id, text), kept_keys)


def _build_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, doc_id: str, text: str
) -> DataFrame:
    texts = docs.select(row_key(doc_id, text).alias("key"), col(text).alias("text"))
    sketched = texts.select("key", similarity.sketch("text").alias("sketch"))
    sketches = stage(sketched.select("key", "sketch.*"))
    nodes = stage(
        sketches.filter(col("size") > 0)
        .groupBy("digest")
        .agg(_min_key().alias("key"), first("halves").alias("halves"))
        .withColumn("node", monotonically_increasing_id())
    )
    labelled = _with_component(
        nodes.drop("halves"), _find_components(nodes, texts, similarity)
    )
    canonical_keys = labelled.groupBy("component").agg(_min_key().alias("keeper"))
    by_digest = match(labelled, canonical_keys, "component").select("digest", "keeper")
    canonical_key = coalesce("keeper", "key")
    return match(sketches.drop("halves").distinct(), by_digest, "digest").select(
        "key",
        col("size").alias("n_shingles"),
        canonical_key["id"].alias("component_id"),
        (canonical_key == col("key")).alias("kept"),
    )


def _min_key() -> Column:
    return F.min(struct(isnull("key.id"), "key"))["key"]


def _with_component(
    rows: DataFrame, components: DataFrame, node: str = "node"
) -> DataFrame:
    """Add each node's ``component``, defaulting to the node's own id if it has no edges."""
    labelled = match(rows, components, {node: "node"})
    return labelled.withColumn("component", coalesce("component", node))


def _find_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    star_edges = stage(_build_star_edges(_compute_lsh_buckets(nodes)))
    candidate_nodes = stage(
        semi_join(nodes.select("node", "key"), _explode_endpoints(star_edges), "node")
    )
    prefiltered = texts.filter(build_bloom_predicate(candidate_nodes, ["key"]))
    texts = stage(
        join_one_per_key(prefiltered, col("key"), candidate_nodes).drop("key"), "zstd"
    )
    edges = stage(_verify(star_edges, texts, similarity))
    components = connected_components(edges)

    unresolved_nodes = stage(_find_cross_component_nodes(star_edges, components))
    if unresolved_nodes.isEmpty():
        return components
    unresolved_texts = _with_component(
        semi_join(texts, unresolved_nodes, "node", unique=True), components
    )
    entries = stage(
        _filter_candidate_entries(_select_prefix_shingles(unresolved_texts, similarity))
    )
    # Try core nodes first: most unmatched nodes merge into a cluster through its core, which avoids
    # comparing them with its other members.
    for generate_pairs in (_pair_with_cores, _pair_across_components):
        pairs = stage(generate_pairs(_with_component(entries, components)))
        if not pairs.isEmpty():
            edges = edges.union(stage(_verify(pairs, texts, similarity)))
            components = connected_components(edges)
    return components


def _compute_lsh_buckets(nodes: DataFrame) -> DataFrame:
    """Compute each node's ``bucket`` in every hash table where a collision is possible.

    A half-key unique to one node cannot be part of a shared table key, so it is skipped. ``pull``
    scores a node by the frequency of its half-keys, so the original of many copies scores highest.
    """
    half_keys = nodes.select("node", explode("halves").alias("half"))
    shared_half_keys = half_keys.groupBy("half").count().filter(col("count") > 1)
    hub_score = F.sum("count") + uniform("node")
    remaining_half_keys = F.slice("halves", col("place") + 2, F.size("halves"))
    return (
        match(half_keys, shared_half_keys, "half", "inner")
        .groupBy("node")
        .agg(sort_array(collect_list("half")).alias("halves"), hub_score.alias("pull"))
        .select("*", posexplode("halves").alias("place", "first"))
        .withColumn("second", explode(remaining_half_keys))
        .select("node", "pull", xxhash64("first", "second").alias("bucket"))
    )


def _build_star_edges(entries: DataFrame) -> DataFrame:
    """Pair each node ``a`` with the hub ``b`` of each of its buckets."""
    hubs = (
        entries.groupBy("bucket")
        .agg(max_by("node", "pull").alias("b"), count("*").alias("members"))
        .filter(col("members") > 1)
    )
    pairs = match(
        entries.select("bucket", col("node").alias("a")), hubs, "bucket", "inner"
    )
    return pairs.filter(col("a") != col("b")).select("a", "b").distinct()


def _explode_endpoints(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array("a", "b")).alias("node"))


def _verify(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    # Force a sort-merge join: near duplicates compress so well that their stored size is too
    # misleading to decide on a broadcast.
    for side in "ab":
        side_texts = texts.withColumnRenamed("text", f"text_{side}").hint("merge")
        pairs = match(pairs, side_texts, {side: "node"})
    return pairs.filter(similarity.holds("text_a", "text_b")).select("a", "b")


def _find_cross_component_nodes(
    star_edges: DataFrame, components: DataFrame
) -> DataFrame:
    """Find nodes that may share a bucket with an unverified candidate in another component."""
    members = _with_component(star_edges, components, "a").withColumnRenamed(
        "component", "theirs"
    )
    cross_component_hubs = (
        _with_component(members, components, "b")
        .groupBy("b")
        .agg(
            (bool_or(col("theirs") != col("component")) & (count("*") > 1)).alias(
                "open"
            )
        )
        .filter("open")
    )
    return _explode_endpoints(
        semi_join(star_edges, cross_component_hubs, "b", unique=True)
    ).distinct()


def _select_prefix_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Select the shingles that could be the rarest one a node shares with a near duplicate.

    Given the rarest shared shingle, the overlap is limited to it and the node's more frequent
    shingles. This gives ``reach``, an upper bound on the size of the partner's shingle set (Xiao
    et al., "Efficient similarity joins", 2008).
    """
    shingle_sets = texts.select(
        "node", "component", similarity.shingles("text").alias("shingles")
    )
    postings = (
        stage(shingle_sets)
        .withColumn("size", F.size("shingles"))
        .select("node", "component", "size", explode("shingles").alias("shingle"))
    )
    spans_components = (F.min("component") < F.max("component")).alias("crosses")
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(count("*").alias("count"), spans_components)
        .filter("crosses")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    max_overlap = col("most_shared")
    size = col("size").cast("long")
    percent = similarity.percent
    max_partner_size = floor(max_overlap * (100 + percent) / percent) - size
    return stage(
        match(postings, shared_shingles, "shingle", "inner")
        .withColumn("most_shared", row_number().over(frequency_window).cast("long"))
        .filter(100 * max_overlap >= percent * size)
        .select("shingle", "node", "component", "size", max_partner_size.alias("reach"))
    )


def _filter_candidate_entries(entries: DataFrame) -> DataFrame:
    """Keep entries within their shingle's size bounds and add its most central node as ``core``."""
    core = max_by("node", col("reach") - col("size") + uniform("node")).alias("core")
    shingle_bounds = entries.groupBy("shingle").agg(*_partner_bounds(), core)
    return _join_compatible_partners(entries, shingle_bounds, "shingle").drop(
        "component"
    )


def _pair_with_cores(entries: DataFrame) -> DataFrame:
    cores = entries.filter(col("node") == col("core"))
    pairs = _join_compatible_partners(entries, _as_partners(cores), "shingle")
    return (
        pairs.filter(col("component") != col("theirs"))
        .selectExpr("node a", "b")
        .distinct()
    )


def _pair_across_components(entries: DataFrame) -> DataFrame:
    """Generate all cross-component pairs that share a prefix shingle and pass the size filter.

    Nodes are joined to per-component bounds before individual members, so pairs within a component
    are never generated, however large it is.
    """
    component_bounds = entries.groupBy("shingle", col("component").alias("theirs")).agg(
        *_partner_bounds()
    )
    candidates = _join_compatible_partners(entries, component_bounds, "shingle").filter(
        col("component") < col("theirs")
    )
    pairs = _join_compatible_partners(
        candidates, _as_partners(entries), "shingle", "theirs"
    )
    return pairs.selectExpr("node a", "b").distinct()


def _partner_bounds() -> list[Column]:
    """Return aggregate expressions for the loosest size bounds in a group of entries."""
    return [F.min("size").alias("their_size"), F.max("reach").alias("their_reach")]


def _as_partners(entries: DataFrame) -> DataFrame:
    renamed = ("node b", "component theirs", "size their_size", "reach their_reach")
    return entries.selectExpr("shingle", *renamed)


def _join_compatible_partners(
    entries: DataFrame, partners: DataFrame, *join_keys: str
) -> DataFrame:
    size_filter = (col("their_size") <= col("reach")) & (
        col("size") <= col("their_reach")
    )
    return (
        match(entries, partners, join_keys, "inner")
        .filter(size_filter)
        .drop("their_size", "their_reach")
    )
