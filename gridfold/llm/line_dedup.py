"""Corpus-wide deduplication of repeated runs of lines, such as menus, footers and licence notices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    isnull,
    lit,
    md5,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from gridfold.llm.corpus import Corpus, let, unique_column_name
from gridfold.llm.hot_keys import with_group_totals

_SPANS_SCHEMA = "array<struct<first:int,last:int>>"


def dedup_lines(
    docs: DataFrame, width: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Keep the first occurrence of every window of ``width`` consecutive lines, and remove all later ones.

    Lines are split on ``\\n`` and compared with surrounding whitespace trimmed. Blank lines are ignored, and removed
    only if they lie inside a removed span. Windows overlap, are computed on the original text, and may repeat within
    one document.

    Returns the documents with their remaining text, ``removed_lines`` (merged, zero-based spans from ``first`` to
    ``last``) and ``n_removed_lines``. Texts with fewer than ``width`` lines, including null and empty ones, are
    unchanged. Among duplicate rows, one keeps its lines; a text that loses all its lines is left blank. Documents are
    ordered by ascending id, nulls last. Texts are never truncated, empty input gives empty output, and result columns
    overwrite existing columns of the same name.
    """
    if width < 1:
        raise ValueError("A window needs at least one line")
    corpus = Corpus(docs, id_col, text_col)
    windows = corpus.select(window=explode(_line_windows(col(text_col), width))).select(
        "row", "window.*"
    )
    position = struct("row", "first")
    duplicates = with_group_totals(
        windows, "digest", "row", earliest=(F.min, position)
    ).filter(position != col("earliest"))

    spans_col = unique_column_name(docs, "covered")
    duplicate_spans = duplicates.groupBy("row").agg(
        _merge_windows(sort_array(collect_list(struct("first", "last")))).alias(
            spans_col
        )
    )
    spans = coalesce(spans_col, array().cast(_SPANS_SCHEMA))
    result_cols = {
        text_col: when(isnull(spans_col), col(text_col)).otherwise(
            _remove_line_spans(col(text_col), col(spans_col))
        ),
        "removed_lines": spans,
        "n_removed_lines": aggregate(
            spans, lit(0), lambda acc, span: acc + span["last"] - span["first"] + 1
        ),
    }
    return corpus.attach(duplicate_spans).withColumns(result_cols).drop(spans_col)


def _line_windows(text: Column, width: int) -> Column:
    """Return the first line number, last line number and 128-bit digest of every sliding window."""

    def index_line(line: Column, line_number: Column) -> Column:
        return struct(
            line_number.alias("number"), btrim(line, lit(" \t\v\f\r")).alias("content")
        )

    def build_window(lines: Column) -> Column:
        digest = unhex(md5(array_join(lines["content"], "\n")))
        first = lines[0]["number"]
        last = lines[width - 1]["number"]
        return struct(first.alias("first"), last.alias("last"), digest.alias("digest"))

    def build_sliding_windows(lines: Column) -> Column:
        starts = when(size(lines) >= width, sequence(lit(1), size(lines) - width + 1))
        return transform(
            starts, lambda start: build_window(F.slice(lines, start, width))
        )

    return let(
        F.filter(
            transform(split(text, "\n"), index_line), lambda line: line["content"] != ""
        ),
        build_sliding_windows,
    )


def _merge_windows(windows: Column) -> Column:
    """Merge sorted windows that overlap or are adjacent into spans."""

    def build_spans(sorted_windows: Column) -> Column:
        def has_gap_after(i: Column) -> Column:
            return coalesce(
                get(sorted_windows, i + 1)["first"]
                > get(sorted_windows, i)["last"] + 1,
                lit(True),
            )

        starts = F.filter(sorted_windows, lambda _, i: has_gap_after(i - 1))["first"]
        ends = F.filter(sorted_windows, lambda _, i: has_gap_after(i))["last"]
        return arrays_zip(starts, ends).cast(_SPANS_SCHEMA)

    return let(windows, build_spans)


def _remove_line_spans(text: Column, spans: Column) -> Column:
    """Return the text without the lines covered by the sorted ``spans``."""

    def get_remaining_lines(lines: Column) -> Column:
        starts = array_prepend(transform(spans, lambda span: span["last"] + 1), 0)
        ends = array_append(spans["first"], size(lines))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
        )

    return array_join(let(split(text, "\n"), get_remaining_lines), "\n")
