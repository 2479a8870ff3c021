"""Near-duplicate detection by Jaccard similarity of word n-grams, computed as a blocked sparse matrix product.

Let A be the binary matrix with a row per document and a column per n-gram. Then A times its transpose holds the
intersection size of every document pair. Only the necessary blocks of that product are computed:

1. Columns with a single entry are pruned, as are rows left with too few entries to reach the threshold.
   Identical rows are deduplicated.
2. The remaining rows are partitioned into tiles of bounded weight, mostly colocating similar rows, and each tile is
   self-joined. A second partitioning on another key connects clusters of near duplicates that span many tiles.
3. Size and prefix filtering: linked rows have compatible sizes and share one of their rarest columns (Bayardo et al.,
   2007). A row probes every tile that has such a candidate in a larger component, so rows already in the same
   component generate no further candidates.
4. Each task emits a spanning forest of the links it found instead of every pair.

No step drops a link that would connect two components. N-grams are compared by 64-bit hashes.
"""

from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from gridfold.llm.arrays import (
    from_list_array,
    list_sums,
    splitmix64,
    lengths_to_offsets,
    parent_indices,
    slices_by_weight,
    concat_ranges,
    to_list_array,
)
from gridfold.llm.components import find_component_roots
from gridfold.llm.corpus import Corpus, stored
from gridfold.llm.count_min import with_count_estimates
from gridfold.llm.hot_keys import LookupTable, with_group_totals
from gridfold.llm.words import BATCH_BYTES, TokenizedTexts, span_hashes
from gridfold.runtime import materialize, materialize_with_metrics

# A row's weight is its entry count, but at least a fixed fraction of a tile, which also bounds the rows per tile.
TILE_ENTRIES = 1 << 18
TILE_ROWS = 1024

# Batch sizes for the multiplication: rows, dense columns, and entry pairs in the sparse columns.
_STRIP_ROWS = 512
_PANEL_COLUMNS = 1024
_MAX_PAIRS_PER_BATCH = 1 << 21
_DENSE_COLUMN_THRESHOLD = 1 / 256

_ROW_SCHEMA = "row long, size long, weight long, digest binary, rarest array<long>, entries array<long>"
_EDGE_SCHEMA = "node long, parent long, links long"


def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BATCH_BYTES,
    tile_entries: int = TILE_ENTRIES,
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    ASCII letters are lowercased, and a text shorter than ``width`` words forms a single shingle. Adds ``n_shingles``,
    ``component_id`` (the smallest id in the connected component) and ``is_representative``, which is true only for the
    first row of each component, even among duplicate rows. Null texts and texts without words are never linked.

    ``count_links`` adds ``n_links``, the number of other documents each one links to. This compares every pair in a
    cluster of distinct near duplicates, so its runtime is quadratic in the cluster size. Null ids sort last. Texts are
    never truncated, empty input gives empty output, and result columns overwrite existing columns of the same name.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs at least one word, and the threshold must be above 0 and at most 1"
        )
    corpus = Corpus(docs, id_col, text_col)
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    rows = stored(
        with_count_estimates(
            corpus.blocks(block_bytes),
            corpus.block_count(block_bytes),
            corpus.size,
            lambda block: _Shingles(block, width),
            lambda shingles, frequencies: shingles.matrix_rows(
                frequencies, min_similarity, tile_entries // TILE_ROWS
            ),
            _ROW_SCHEMA,
        )
    )
    matrix = rows.filter(col("digest").isNotNull())
    column_bounds = array_min("entries").alias("first_column"), array_max(
        "entries"
    ).alias("last_column")
    row_metadata = matrix.select("row", "size", "weight", "digest", *column_bounds)
    copies = with_group_totals(
        row_metadata, "digest", "row", original=(F.min, "row"), copies=(F.sum, lit(1))
    )
    is_original = col("row") == col("original")
    copies, metrics = materialize_with_metrics(
        copies.drop("digest"), weight=F.sum(when(is_original, col("weight")))
    )
    product = _BlockedProduct(
        matrix, min_similarity, metrics["weight"] or 0, tile_entries
    )
    links = (
        product.all_links(copies.filter(is_original))
        if count_links
        else product.forest(copies.filter(is_original))
    )

    members = _with_root(copies, "original", links).join(
        corpus.select(id=id_col), "row"
    )
    is_root = col("row") == coalesce("root", "row")
    members = with_group_totals(
        members, "root", "row", root_id=(F.min, when(is_root, col("id")))
    ).drop("id")
    result_cols = {
        "n_shingles": col("size"),
        "component_id": when(is_root, col("id")).otherwise(col("root_id")),
        "is_representative": is_root,
    }
    if count_links:
        degrees = LookupTable(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node"
        )
        members = degrees.join(members, col("original"), "degree", spread_by="row")
        result_cols["n_links"] = expr(
            "coalesce(copies - 1, 0) + coalesce(degree.links, 0)"
        )
    doc_sizes = corpus.select(id=id_col).join(rows.select("row", "size"), "row")
    all_docs = doc_sizes.join(members.drop("size"), "row", "left")
    return corpus.attach(all_docs.withColumns(result_cols).select("row", *result_cols))


def _with_root(rows: DataFrame, node_col: str, links: DataFrame) -> DataFrame:
    joined = find_component_roots(links.filter("node != parent").drop("links")).join(
        rows, col(node_col), "root", "row"
    )
    return joined.withColumn("root", coalesce("root.parent", node_col))


class _Shingles:
    """The distinct shingle hashes of each text in a block, concatenated in text order."""

    def __init__(self, block: pa.Table, width: int):
        words = TokenizedTexts(block["text"], lower_ascii=True)
        shingle_counts = np.maximum(words.counts - width + 1, words.counts > 0)
        text_indices = parent_indices(shingle_counts)
        starts = concat_ranges(words.offsets[:-1], shingle_counts)
        keys = span_hashes(
            words.hashes(),
            starts,
            np.minimum(starts + width, words.offsets[text_indices + 1]),
        )
        dedup_keys = keys + splitmix64(np.arange(len(block)))[text_indices]
        order = np.argsort(dedup_keys)
        is_distinct = np.ones(len(keys), bool)
        is_distinct[order[1:][np.diff(dedup_keys[order]) == 0]] = False
        self._rows = block["row"]
        self._sizes = list_sums(shingle_counts, is_distinct)
        self.keys = keys[is_distinct]

    def matrix_rows(
        self, frequencies: np.ndarray, min_similarity: Fraction, min_weight: int
    ) -> pa.Table:
        """Return each text's size and, if it can reach the threshold, its potentially shared columns, rarest first."""
        min_overlap = -(
            -self._sizes * min_similarity.numerator // min_similarity.denominator
        )
        counts = list_sums(self._sizes, frequencies > 1)
        counts[counts < min_overlap] = 0
        text_indices = parent_indices(self._sizes)
        shared = np.flatnonzero((frequencies > 1) & (counts > 0)[text_indices])
        entries = self.keys[
            shared[
                np.lexsort(
                    (self.keys[shared], frequencies[shared], text_indices[shared])
                )
            ]
        ].view(np.int64)

        offsets = lengths_to_offsets(counts)
        digests = [None] * len(counts)
        for i in np.flatnonzero(counts):
            row_entries = entries[offsets[i] : offsets[i + 1]]
            # A text with a unique shingle can't be an exact duplicate, so make its digest unique too.
            suffix = (
                b"" if counts[i] == self._sizes[i] else b"%d" % self._rows[i].as_py()
            )
            digests[i] = xxhash.xxh3_128_digest(row_entries.tobytes()) + suffix
        prefix_lengths = np.where(counts > 0, counts - min_overlap + 1, 0)
        columns = {
            "row": self._rows,
            "size": self._sizes,
            "weight": np.maximum(counts, min_weight),
            "digest": pa.array(digests, pa.binary()),
            "rarest": to_list_array(
                prefix_lengths, entries[concat_ranges(offsets[:-1], prefix_lengths)]
            ),
            "entries": to_list_array(counts, entries),
        }
        return pa.table(columns)


class _BlockedProduct:
    """Plans and multiplies the blocks for a matrix's distinct rows, joining in their entries only at the last step."""

    def __init__(
        self,
        matrix: DataFrame,
        min_similarity: Fraction,
        total_weight: int,
        tile_entries: int,
    ):
        self._matrix = matrix
        self._least = min_similarity
        self._tile_entries = tile_entries
        self._tiles = lit(total_weight // tile_entries + 1)

    def all_links(self, rows: DataFrame) -> DataFrame:
        """Find each link exactly once: either within a tile, or when a row probes a higher-numbered tile."""
        tiled = materialize(
            self._deal(rows, "first_column").withColumn("rank", col("tile"))
        )
        return self._multiply(tiled).union(self._multiply(self._visits(tiled)))

    def forest(self, rows: DataFrame) -> DataFrame:
        """Find enough links to produce the same connected components as the full set of links."""
        tiled = materialize(self._deal(rows, "first_column"))
        local_links = self._multiply(
            tiled.union(
                self._deal(rows, "last_column").withColumn("tile", -1 - col("tile"))
            )
        )
        components = with_group_totals(
            _with_root(tiled, "row", local_links),
            "root",
            "row",
            members=(F.sum, lit(1)),
        )
        # Rank components by size and then by root, so the rows of a large component aren't replicated to other tiles.
        rank = col("members").cast("decimal(38)") * lit(Decimal(2**64)) + col("root")
        return local_links.union(
            self._multiply(
                self._visits(
                    materialize(components.select(*tiled.columns, rank.alias("rank")))
                )
            )
        )

    def _deal(self, rows: DataFrame, key_col: str) -> DataFrame:
        """Partition rows into tiles by ``key_col``, salting each key across as many tiles as its rows fill."""
        with_key_weight = with_group_totals(
            rows, key_col, "row", crowd=(F.sum, "weight")
        )
        salt = pmod(xxhash64("row", key_col), ceil(col("crowd") / self._tile_entries))
        tile = pmod(pmod(key_col, self._tiles) + salt, self._tiles)
        return with_key_weight.select(
            "row", "size", "weight", "copies", tile.alias("tile")
        )

    def _visits(self, tiled: DataFrame) -> DataFrame:
        """Replicate each row as a probe (``is_guest``) to the other tiles that hold a candidate of higher ``rank``.

        A tile's probe rows are split into batches (``party``) of bounded weight. Each batch is paired with a copy of
        the tile's own rows, the build side.
        """
        postings = tiled.join(self._matrix.select("row", "rarest").hint("merge"), "row")
        postings = postings.withColumn("column", explode("rarest")).drop("rarest")
        bounds = (
            "min(rank) AS lowest",
            "max(rank) AS highest",
            "min(size) AS smallest",
            "max(size) AS largest",
        )
        column_window = Window.partitionBy("column")
        tile_stats = materialize(
            postings.groupBy("column", "tile")
            .agg(*map(expr, bounds))
            .withColumns(
                {
                    "bottom": F.min("lowest").over(column_window),
                    "top": F.max("highest").over(column_window),
                }
            )
            .filter("bottom < top")
        )
        targets = tile_stats.selectExpr(
            "column", "tile AS host", "highest", "smallest", "largest"
        )
        routes = (
            tile_stats.filter("lowest < top")
            .select("column", "tile", "lowest")
            .join(targets.hint("merge"), "column")
        )
        num = self._least.numerator
        den = self._least.denominator
        probe_rows = materialize(
            postings.join(
                routes.filter("host != tile AND lowest < highest").hint("merge"),
                ["column", "tile"],
            )
            .filter(
                f"rank < highest AND largest * {den} >= size * {num} AND size * {den} >= smallest * {num}"
            )
            .selectExpr("row", "size", "weight", "copies", "host AS tile")
            .distinct()
        )
        num_batches = ceil(F.sum("weight") / self._tile_entries).alias("count")
        batch_counts = LookupTable(probe_rows.groupBy("tile").agg(num_batches), "tile")
        probe_rows, build_rows = (
            batch_counts.join(df, col("tile"), "parties", "row")
            for df in (probe_rows, tiled)
        )
        probe_rows = probe_rows.selectExpr(
            "*", "pmod(xxhash64(row, tile), parties.count) AS party", "true AS is_guest"
        )
        build_rows = build_rows.selectExpr(
            "*", "explode(sequence(0, parties.count - 1)) AS party", "false AS is_guest"
        )
        return probe_rows.unionByName(build_rows.drop("rank")).drop("parties")

    def _multiply(self, rows: DataFrame) -> DataFrame:
        min_similarity = self._least
        group_cols = [name for name in ("tile", "party") if name in rows.columns]
        with_entries = rows.join(
            self._matrix.select("row", "entries").hint("merge"), "row"
        )
        return stored(
            with_entries.groupBy(group_cols).applyInArrow(
                lambda block: _compute_block_edges(block, min_similarity), _EDGE_SCHEMA
            )
        )


def _compute_block_edges(block: pa.Table, min_similarity: Fraction) -> pa.Table:
    """Compare probe rows with build rows, or self-join a tile.

    Returns each linked row with the smallest row of its component within this block, and its link count in the block.
    """
    block = block.sort_by("row")
    row_ids, sizes, copies = (
        block[name].to_numpy() for name in ("row", "size", "copies")
    )
    entries = block["entries"].combine_chunks()
    has_probes = "is_guest" in block.column_names
    left_indices = right_indices = np.argsort(sizes)
    if has_probes:
        is_probe = block["is_guest"].to_numpy()[left_indices]
        left_indices = left_indices[is_probe]
        right_indices = right_indices[~is_probe]
    num = min_similarity.numerator
    den = min_similarity.denominator
    roots = np.arange(len(block))
    link_counts = np.zeros(len(block), np.int64)
    for start in range(0, len(left_indices), _STRIP_ROWS):
        left = left_indices[start : start + _STRIP_ROWS]
        size_filter = (sizes[right_indices] * den >= sizes[left[0]] * num) & (
            sizes[left[-1]] * den >= sizes[right_indices] * num
        )
        right = right_indices[size_filter]
        overlaps = _overlap_matrix(entries.take(left), entries.take(right))
        is_linked = (
            overlaps * (num + den) >= np.add.outer(sizes[left], sizes[right]) * num
        )
        if not has_probes:
            is_linked &= np.less.outer(left, right)
        link_counts[left] += is_linked @ copies[right]
        link_counts[right] += copies[left] @ is_linked
        edges = np.nonzero(is_linked)
        roots = _union_edges(roots, left[edges[0]], right[edges[1]])
    return pa.table(
        {"node": row_ids, "parent": row_ids[roots], "links": link_counts}
    ).filter(link_counts > 0)


def _overlap_matrix(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the intersection size of every left row with every right row.

    Dense columns are multiplied in panels. Sparse columns add one for each pair of their entries.
    """
    (left_counts, left_keys), (right_counts, right_keys) = from_list_array(
        left
    ), from_list_array(right)
    left_rows = parent_indices(left_counts)
    right_rows = parent_indices(right_counts)
    keys, columns = np.unique(
        np.concatenate([left_keys, right_keys]), return_inverse=True
    )
    left_columns, right_columns = np.split(columns, [len(left_keys)])
    left_nnz, right_nnz = (
        np.bincount(side, minlength=len(keys)) for side in (left_columns, right_columns)
    )
    overlaps = np.zeros((len(left), len(right)), np.int64)

    is_dense = left_nnz * right_nnz > overlaps.size * _DENSE_COLUMN_THRESHOLD
    panel_ids, panel_offsets = np.divmod(
        np.where(is_dense, is_dense.cumsum() - 1, -1), _PANEL_COLUMNS
    )

    def build_panel(
        panel_id: int, num_rows: int, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        panel = np.zeros((num_rows, _PANEL_COLUMNS), np.float32)
        in_panel = panel_ids[columns] == panel_id
        panel[rows[in_panel], panel_offsets[columns[in_panel]]] = 1
        return panel

    for panel_id in range(panel_ids.max(initial=-1) + 1):
        right_panel = build_panel(panel_id, len(right), right_rows, right_columns)
        overlaps += (
            build_panel(panel_id, len(left), left_rows, left_columns) @ right_panel.T
        ).astype(np.int64)

    postings = right_rows[np.argsort(right_columns)]
    starts = lengths_to_offsets(right_nnz)[left_columns]
    pair_counts = np.where(is_dense, 0, right_nnz)[left_columns]
    for chunk in slices_by_weight(pair_counts, _MAX_PAIRS_PER_BATCH):
        cells = (
            np.repeat(left_rows[chunk] * len(right), pair_counts[chunk])
            + postings[concat_ranges(starts[chunk], pair_counts[chunk])]
        )
        overlaps += np.bincount(cells, minlength=overlaps.size).reshape(overlaps.shape)
    return overlaps


def _union_edges(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Add edges to a union-find forest in which every node points directly to the smallest node of its component."""
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
