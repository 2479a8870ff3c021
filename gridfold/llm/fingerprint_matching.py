"""Near-duplicate detection on SpotSigs fingerprints, using only Spark built-in functions.

1. Identical fingerprints are deduplicated so that each is matched once.
2. Any two matching sets share a bucket, keyed by a length partition and one of their rarest signatures.
3. Each bucket picks a pseudorandom leader, and each set is compared with up to two of its leaders. This resolves large
   clusters of near-duplicates in linear time.
4. In buckets that still contain several classes (connected components), sets outside the largest class are compared
   with all others, one size-bounded tile at a time.

Sets are shuffled to their buckets as compact summaries that give an upper bound on their overlap with any other set.
Only pairs that these bounds cannot prune are generated and joined to their signatures, so there are no false negatives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    max_by,
    md5,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from gridfold.llm.components import find_component_roots
from gridfold.llm.corpus import Corpus, let, stored
from gridfold.llm.hot_keys import LookupTable, with_group_totals
from gridfold.llm.spot_signatures import (
    fingerprint,
    length_partition,
    pruned_jaccard,
    spot_signatures,
)
from gridfold.runtime import materialize

SETS_PER_TILE = 128

# Number of 64-bit words in each summary's parity bitmap.
_PARITY_WORDS = 4


def match_fingerprints(
    docs: DataFrame,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_sets: int = SETS_PER_TILE,
    **chains,
) -> DataFrame:
    """Add ``class_id``, the smallest ID among documents transitively linked by Jaccard similarity >= ``threshold``.

    ``chains`` is passed to ``spot_signatures``. Null texts and texts without words match nothing, duplicate rows match
    each other, and null IDs sort last. Texts are never truncated, empty input gives empty output, and an existing
    ``class_id`` column is overwritten.
    """
    corpus = Corpus(docs, id_col, text_col)
    sets = stored(
        corpus.select(id=id_col, signatures=spot_signatures(col(text_col), **chains))
    )
    digest = when(
        size("signatures") > 0, md5(fingerprint(col("signatures")))
    ).otherwise(F.hex("row"))
    digests = materialize(sets.select("row", "id", digest.alias("digest")))
    exact_groups = materialize(
        with_group_totals(digests, "digest", "row", original=(F.min, "row"))
    )
    buckets = stored(
        _prefix_filter_buckets(
            sets.join(
                exact_groups.filter("row = original").hint("merge"), "row", "left_semi"
            ),
            threshold,
        )
    )

    leader_edges = _matches(_leader_pairs(buckets, threshold), sets, threshold)
    labeled_buckets = _with_class_id(buckets, "row", leader_edges, spread_by="bucket")
    edges = leader_edges.unionByName(
        _matches(
            _candidate_pairs(labeled_buckets, threshold, tile_sets), sets, threshold
        )
    )

    members = _with_class_id(exact_groups, "original", edges, spread_by="row")
    root_id = when(col("row") == col("class"), col("id"))
    labeled_members = with_group_totals(
        members, "class", "row", class_id=(F.min, root_id)
    )
    return corpus.attach(labeled_members.select("row", "class_id"))


def _prefix_filter_buckets(sets: DataFrame, threshold: float) -> DataFrame:
    """Bucket each set's ``summary`` by its prefix: enough of its rarest signatures that any match must share one.

    ``remaining`` counts the set's signatures from the bucket's signature onward. It is an upper bound on the overlap
    with any set that shares none of the rarer signatures (Xiao et al., 2008).
    """
    entries = sets.select(
        "row",
        size("signatures").alias("size"),
        explode("signatures").alias("signature"),
    )
    shared = with_group_totals(
        entries, "signature", "row", holders=(F.sum, lit(1))
    ).filter("holders > 1")
    rarest_first = sort_array(collect_list(struct("holders", "signature")))["signature"]
    ranked = shared.groupBy("row", "size").agg(rarest_first.alias("shared"))

    max_missing = size("shared") - floor(col("size") * threshold).cast("int")
    summary = struct(
        "row",
        "size",
        size("shared").alias("shared"),
        _parity_bitmap(col("shared")).alias("parities"),
    )
    partition = length_partition(col("summary.size"), threshold)
    return (
        ranked.filter(max_missing >= 0)
        .select(
            summary.alias("summary"),
            F.slice("shared", 1, max_missing + 1).alias("rarest"),
        )
        .select("summary", posexplode("rarest").alias("place", "signature"))
        .withColumn("partition", explode(array(partition, partition + 1)))
        .select(
            xxhash64("partition", "signature").alias("bucket"),
            "summary.row",
            "summary",
            (col("summary.shared") - col("place")).alias("remaining"),
        )
    )


def _parity_bitmap(signatures: Column) -> Column:
    """XOR one bit per signature. Hamming distance is a lower bound on symmetric difference (Sandes et al., 2020)."""

    def flip_bit(bits: Column, signature: Column) -> Column:
        bit_index = signature.bitwiseAND(63).cast("int")
        return bits.bitwiseXOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )

    def build_word(index: Column) -> Column:
        word_signatures = F.filter(
            signatures,
            lambda sig: pmod(shiftright(sig, 6), lit(_PARITY_WORDS)) == index,
        )
        return aggregate(word_signatures, lit(0).cast("long"), flip_bit)

    return transform(lit(list(range(_PARITY_WORDS))), build_word)


def _jaccard_from_overlap(overlap: Column, left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity of two sets from their summaries and a given overlap."""
    return let(overlap, lambda shared: shared / (left["size"] + right["size"] - shared))


def _jaccard_upper_bound(left: Column, right: Column) -> Column:
    """Compute an upper bound on the Jaccard similarity of two sets from the parity bitmaps in their summaries."""
    hamming = sum(
        bit_count(left["parities"][i].bitwiseXOR(right["parities"][i]))
        for i in range(_PARITY_WORDS)
    )
    return _jaccard_from_overlap(
        (left["shared"] + right["shared"] - hamming) / 2, left, right
    )


def _make_edge(left: Column, right: Column) -> Column:
    return struct(
        greatest(left, right).alias("node"), least(left, right).alias("parent")
    )


def _leader_pairs(buckets: DataFrame, threshold: float) -> DataFrame:
    """Pair each set with two of its candidate leaders: the lowest row number and the highest similarity bound.

    Buckets pick their leaders independently, so a single outlier is unlikely to lead all of a cluster's buckets.
    """
    sample_key = struct(xxhash64("row", "bucket").alias("number"), "summary")
    with_leader = with_group_totals(buckets, "bucket", "row", drawn=(F.min, sample_key))
    leader = col("drawn.summary")
    upper_bound = _jaccard_upper_bound(col("summary"), leader)
    selected = (
        with_leader.select(
            "row", leader["row"].alias("leader"), upper_bound.alias("bound")
        )
        .filter((col("leader") != col("row")) & (col("bound") >= threshold))
        .groupBy("row")
        .agg(
            F.min("leader").alias("first"),
            F.max(struct("bound", "leader"))["leader"].alias("best"),
        )
    )
    return selected.select(
        inline(
            array(*(_make_edge(col("row"), col(name)) for name in ("first", "best")))
        )
    )


def _candidate_pairs(buckets: DataFrame, threshold: float, tile_sets: int) -> DataFrame:
    """Generate pairs of sets from different classes whose similarity bounds meet the threshold.

    Tiles of a bucket's largest class have negative indices. Each remaining tile is joined with all tiles whose index
    is at most its own.
    """
    class_sizes = buckets.groupBy("bucket", "class").count()
    plans = class_sizes.groupBy("bucket").agg(
        max_by("class", "count").alias("largest"),
        ceil(F.max("count") / tile_sets).alias("inner_tiles"),
        ceil((F.sum("count") - F.max("count")) / tile_sets).alias("outer_tiles"),
    )
    with_plan = LookupTable(plans.filter("outer_tiles > 0"), "bucket").join(
        buckets, col("bucket"), "plan", spread_by="row"
    )
    inner, outer = (
        pmod(xxhash64("row"), f"plan.{name}") for name in ("inner_tiles", "outer_tiles")
    )
    tile = when(col("class") == col("plan.largest"), -1 - inner).otherwise(outer)
    tiles = materialize(
        with_plan.filter("plan IS NOT NULL")
        .groupBy("bucket", "plan.inner_tiles", tile.alias("tile"))
        .agg(collect_list(struct("summary.*", "class", "remaining")).alias("sets"))
    )

    def generate_pairs(probe: Column) -> Column:
        def is_candidate(target: Column) -> Column:
            positional_bound = _jaccard_from_overlap(
                least(probe["remaining"], target["remaining"]), probe, target
            )
            classes_differ = probe["class"] != target["class"]
            return (
                classes_differ
                & (positional_bound >= threshold)
                & (_jaccard_upper_bound(probe, target) >= threshold)
            )

        return transform(
            F.filter("sets", is_candidate),
            lambda target: _make_edge(probe["row"], target["row"]),
        )

    target_tile = explode(sequence(-col("inner_tiles"), "tile"))
    probes = tiles.filter("tile >= 0").select(
        "bucket", col("sets").alias("guests"), target_tile.alias("tile")
    )
    tile_pairs = probes.join(tiles.hint("merge"), ["bucket", "tile"])
    return tile_pairs.select(inline(flatten(transform("guests", generate_pairs))))


def _matches(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Join each candidate pair to its signature sets and keep the pairs that meet the Jaccard threshold."""
    pairs = pairs.distinct()
    for endpoint in ("node", "parent"):
        pairs = pairs.join(
            sets.select("row", "signatures")
            .toDF(endpoint, f"{endpoint}_set")
            .hint("merge"),
            endpoint,
        )
    similarity = pruned_jaccard(col("node_set"), col("parent_set"), threshold)
    return stored(pairs.filter(similarity >= threshold).select("node", "parent"))


def _with_class_id(
    rows: DataFrame, node: str, links: DataFrame, spread_by: str
) -> DataFrame:
    """Add ``class``, the smallest row number connected by ``links`` to the row in the ``node`` column."""
    with_root = find_component_roots(links).join(rows, col(node), "root", spread_by)
    return with_root.withColumn("class", coalesce("root.parent", node)).drop("root")
