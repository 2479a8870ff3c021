"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, 2008), implemented using only Spark built-in functions.

Stop words such as "the" are common in prose but rare in menus and advertisements, so they serve as anchors. A signature
is an anchor plus the chain of content words that follows it, and a text's fingerprint is the set of its signatures.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    flatten,
    floor,
    get,
    greatest,
    lit,
    log,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
)

from gridfold.llm.corpus import let

# Articles, forms of "to be" and the most common prepositions and conjunctions in English, German, French and Spanish.
ANCHORS = (
    *"a an the is are was were be of to in and that it for with".split(),
    *"der die das ein eine ist sind und von zu mit nicht".split(),
    *"le la les un une est sont de des du et que".split(),
    *"el los las una es son y en por con".split(),
)

# A word more than this many positions from the nearest anchor starts its own chain.
ANCHOR_REACH = 8

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def spot_signatures(
    text: Column, anchors: Sequence[str] = ANCHORS, chain: int = 2, distance: int = 1
) -> Column:
    """Return a text's sorted, distinct 64-bit signatures, each hashing an anchor and the next ``chain`` content words.

    A chain takes every ``distance``-th content word and is truncated at the end of the text. Case and punctuation are
    ignored. The start of the text also counts as an anchor, to distinguish short texts whose only anchor is near the
    end. Every word farther than ``ANCHOR_REACH`` from the other anchors also starts a chain, so lists and unsupported
    languages are covered and an edit only changes nearby signatures. Null text or text without words has no signatures.
    """
    if chain < 1 or distance < 1:
        raise ValueError(
            "A chain needs at least one word, at a distance of at least one"
        )

    def build_signatures(words: Column) -> Column:
        content_words = F.filter(words, lambda word: ~word.isin(*anchors))
        anchor_positions = array_compact(
            transform(words, lambda word, pos: when(word.isin(*anchors), pos))
        )

        def hash_all_chains(content_words: Column, anchor_positions: Column) -> Column:
            def hash_chain(head: Column, start: Column) -> Column:
                return xxhash64(
                    head,
                    *(
                        get(content_words, start + (step + 1) * distance - 1)
                        for step in range(chain)
                    )
                )

            def hash_gap_chains(end: Column, anchor_index: Column) -> Column:
                """Hash the chains of words beyond ``ANCHOR_REACH`` in the gap that ends at the given anchor."""
                first = coalesce(
                    get(anchor_positions, anchor_index - 1) + ANCHOR_REACH + 1, lit(0)
                )
                last = end - ANCHOR_REACH - 1
                head_positions = when(first <= last, sequence(first, last))
                return transform(
                    head_positions,
                    lambda pos: hash_chain(words[pos], pos - anchor_index + 1),
                )

            # Anchor i is preceded by i anchors, so pos - i is the index of the next content word.
            anchor_hashes = transform(
                anchor_positions, lambda pos, i: hash_chain(words[pos], pos - i)
            )
            gap_hashes = transform(
                concat(anchor_positions, array(F.size(words) + ANCHOR_REACH)),
                hash_gap_chains,
            )
            start_hash = transform(
                F.slice(words, 1, 1), lambda _: hash_chain(lit(""), lit(0))
            )
            return concat(start_hash, anchor_hashes, flatten(array_compact(gap_hashes)))

        return let(
            content_words,
            lambda content: let(
                anchor_positions, lambda positions: hash_all_chains(content, positions)
            ),
        )

    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(_WORD_PATTERN), 0)
    return sort_array(array_distinct(let(words, build_signatures)))


def fingerprint(signatures: Column) -> Column:
    """Encode a set of signatures as a string, with 16 hexadecimal digits per signature."""
    return array_join(
        transform(signatures, lambda signature: lpad(F.hex(signature), 16, "0")), ""
    )


def length_partition(size: Column, threshold: float) -> Column:
    """Bucket set sizes so that sets with Jaccard similarity >= ``threshold`` fall in the same or adjacent buckets."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    return floor(log(greatest(size, lit(1))) / math.log(1.01 / threshold))


def pruned_jaccard(left: Column, right: Column, threshold: float) -> Column:
    """Return the Jaccard similarity of two sets, or 0 if their length partitions show it is below ``threshold``.

    Two empty sets are equal, so their similarity is 1.
    """
    total_size = F.size(left) + F.size(right)
    is_pruned = (
        F.abs(
            length_partition(F.size(left), threshold)
            - length_partition(F.size(right), threshold)
        )
        > 1
    )
    similarity = let(
        F.size(array_intersect(left, right)),
        lambda overlap: overlap / (total_size - overlap),
    )
    return when(total_size == 0, 1.0).when(is_pruned, 0.0).otherwise(similarity)


def fingerprint_documents(
    docs: DataFrame, text_col: str = "text", **chains
) -> DataFrame:
    """Add ``signatures`` and ``fingerprint`` columns, both of which are empty for null or empty text.

    Identical texts, including duplicate rows, get the same fingerprint. ``chains`` is passed to ``spot_signatures``.
    Texts are never truncated, empty input returns no rows, and output columns overwrite existing ones of the same name.
    """
    with_signatures = docs.withColumn(
        "signatures", spot_signatures(col(text_col), **chains)
    )
    return with_signatures.withColumn("fingerprint", fingerprint(col("signatures")))
