"""Exact substring deduplication: remove long repeated byte spans using suffix arrays.

A corpus has too many suffixes to sort globally, so they are first partitioned into q-gram buckets.
A *window* is the first ``min_bytes`` of a suffix and is bucketed by its minimum-hash q-gram.
Identical windows therefore share a bucket. Consecutive windows usually do too, and are shuffled
together as one *fragment*. A fragment that is alone in its bucket cannot match anything elsewhere,
which prunes most of the corpus without shuffling its bytes. Suffix arrays are built for the
remaining buckets, making duplicates adjacent. Hashes only determine a window's bucket; duplicates
are detected by comparing bytes.

Identical fragments are counted and sorted only once, so a passage shared by many documents does
not become a hot key. Buckets that are still oversized are repartitioned using longer q-grams.

A passage of short words can be substantial well before it reaches ``min_bytes``. Setting
``min_words`` runs the same search a second time over words instead of bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageloom.columns import column
from stageloom.llm.batches import map_batches, with_computed_columns
from stageloom.llm.frames import (
    bind,
    unique_column_name,
    releasing_shuffles,
    row_key,
    repartition_for_compute,
    stored,
    text_or_empty,
)
from stageloom.llm.windows import ByteWindows, Windows, WordWindows
from stageloom.session import ScratchSpace, configure

BUCKET_BYTES = 2**21

_BYTES_PER_SUFFIX_ARRAY = 2**20


def find_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
    min_words: int | None = None,
) -> DataFrame:
    """Find all bytes covered by a substring of ``min_bytes`` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes. All occurrences count, including the first and overlapping
    ones, and matches never cross documents. Adds ``n_bytes``, ``removed`` (the maximal spans, as
    ``start`` and ``stop`` offsets), ``n_removed`` and ``kept`` (the remaining bytes, concatenated).

    Setting ``min_words`` also adds ``passages`` (the maximal spans covered by repeated sequences of
    that many words, ignoring spacing) and ``n_passage_bytes``. Other columns are unaffected.

    Null text is treated as empty, and text shorter than ``min_bytes`` is left intact. Duplicate
    rows match each other. Ids may be null or duplicated. ``bucket_bytes`` limits how much text a
    task sorts per bucket and does not affect the result.
    """
    df, span_columns = _with_spans(
        docs, min_bytes, min_words, id_column, text_column, bucket_bytes
    )
    spans = F.col(span_columns[0])
    data = text_or_empty(text_column).cast("binary")
    output_columns = {
        "n_bytes": F.length(data).cast("bigint"),
        "removed": spans,
        "n_removed": _total_bytes(spans),
        "kept": _remove_spans(data, spans, whole_characters=False).cast("binary"),
    }
    if min_words is not None:
        passages = F.col(span_columns[1])
        output_columns |= {
            "passages": passages,
            "n_passage_bytes": _total_bytes(passages),
        }
    return df.withColumns(output_columns).drop(*span_columns)


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_words: int | None = None,
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from each text, keeping the same columns.

    If ``min_words`` is set, passages are removed too. Both searches run on the original input.

    Characters split by a span boundary are removed entirely, and documents reduced to whitespace
    are dropped. Texts with no repeated spans, including nulls, are unchanged.
    """
    df, span_columns = _with_spans(
        docs, min_bytes, min_words, id_column, text_column, BUCKET_BYTES
    )
    text = column(text_column)
    has_no_spans = F.size(F.concat(*span_columns)) == 0
    remaining_text = bind(
        _union_spans(F.concat(*span_columns)),
        lambda spans: _remove_spans(text.cast("binary"), spans, whole_characters=True),
    )
    deduplicated = df.withColumn(
        text_column, F.when(has_no_spans, text).otherwise(remaining_text)
    )
    return deduplicated.filter(has_no_spans | text.rlike(r"\S")).drop(*span_columns)


def _with_spans(
    docs: DataFrame,
    min_bytes: int,
    min_words: int | None,
    id_column: str,
    text_column: str,
    bucket_bytes: int,
) -> tuple[DataFrame, list[str]]:
    """Add a column of maximal repeated spans per threshold; also return the new column names."""
    searches: dict[str, Windows] = {
        unique_column_name(docs, "spans"): ByteWindows(min_bytes)
    }
    if min_words is not None:
        searches[unique_column_name(docs, "word_spans")] = WordWindows(min_words)
    spark = configure(docs.sparkSession)
    key = row_key(id_column, text_column)
    data = text_or_empty(text_column).cast("binary")
    texts = docs.select(key.alias("key"), data.alias("data"))
    key_column = unique_column_name(docs, "key")
    df = docs.withColumn(key_column, key)
    for name, windows in searches.items():
        with releasing_shuffles(spark), ScratchSpace() as scratch:
            matches = _find_repeated_windows(
                texts, windows, windows.gram_sizes, bucket_bytes, scratch
            )
            spans = F.collect_set(
                F.struct("start", (F.col("start") + F.col("size")).alias("stop"))
            )
            by_row = matches.groupBy(F.col("key").alias(key_column))
            doc_spans = stored(
                by_row.agg(bind(F.sort_array(spans), _merge_sorted_spans).alias(name)),
                "spans",
            )
        df = df.join(doc_spans, key_column, "left").withColumn(
            name, F.coalesce(name, F.array())
        )
    return df.drop(key_column), list(searches)


def _total_bytes(spans: Column) -> Column:
    return F.aggregate(
        spans, F.lit(0).cast("bigint"), lambda acc, s: acc + s["stop"] - s["start"]
    )


def _union_spans(spans: Column) -> Column:
    """Merge possibly unsorted or nested spans into maximal spans.

    Sorting starts and stops independently and zipping them preserves the covered bytes.
    """
    endpoints = [F.sort_array(spans[name]).alias(name) for name in ("start", "stop")]
    return bind(F.arrays_zip(*endpoints), _merge_sorted_spans)


def _merge_sorted_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Both starts and stops must be in ascending order."""

    def has_gap_before(index: Column) -> Column:
        has_gap = F.get(spans, index - 1)["stop"] < F.get(spans, index)["start"]
        return F.coalesce(has_gap, F.lit(True))

    return F.zip_with(
        F.filter(spans, lambda _, index: has_gap_before(index)),
        F.filter(spans, lambda _, index: has_gap_before(index + 1)),
        lambda first, last: F.struct(
            first["start"].alias("start"), last["stop"].alias("stop")
        ),
    )


def _remove_spans(data: Column, spans: Column, whole_characters: bool) -> Column:
    """Concatenate the bytes of ``data`` that fall outside ``spans``."""

    def extract_segments(data: Column) -> Column:
        def align_to_character(position: Column, step: int) -> Column:
            def advance(offset: Column, _: Column) -> Column:
                is_continuation_byte = F.substring(data, offset + 1, 1).between(
                    b"\x80", b"\xbf"
                )
                return F.when(is_continuation_byte, offset + step).otherwise(offset)

            return (
                F.aggregate(F.lit([1, 2, 3]), position, advance)
                if whole_characters
                else position
            )

        starts = F.concat(F.array(F.lit(0)), spans["stop"].cast("array<int>"))
        stops = F.concat(spans["start"].cast("array<int>"), F.array(F.length(data)))
        return F.zip_with(
            F.transform(starts, lambda start: align_to_character(start, 1)),
            F.transform(stops, lambda stop: align_to_character(stop, -1)),
            lambda start, stop: F.substring(data, start + 1, stop - start).cast(
                "string"
            ),
        )

    return F.concat_ws("", bind(data, extract_segments))


def _find_repeated_windows(
    texts: DataFrame,
    windows: Windows,
    gram_sizes: list[int],
    bucket_bytes: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Find runs of repeated windows in ``data`` per ``key``, as ``start`` and ``size`` in bytes.

    All join inputs are materialized tables, so adaptive query execution can split skewed keys.
    """
    texts = texts.filter(F.length("data") >= windows.least_bytes)
    n_rows = F.count("*")
    gram_size, *larger_gram_sizes = gram_sizes
    fragments = scratch.materialize(
        _find_candidate_fragments(texts, windows, gram_size, scratch)
    )
    distinct_fragments = scratch.materialize(
        fragments.groupBy("bucket", "data").agg(n_rows.alias("copies"))
    )
    sizes = distinct_fragments.groupBy("bucket").agg(
        n_rows.alias("n"), F.sum(F.length("data")).alias("size")
    )
    is_oversized = (
        (F.col("n") > 1)
        & (F.col("size") > bucket_bytes)
        & F.lit(bool(larger_gram_sizes))
    )
    oversized = scratch.materialize(sizes.filter(is_oversized).select("bucket"))

    digest = F.unhex(F.sha2("data", 256)).alias("kind")
    by_bucket = repartition_for_compute(
        distinct_fragments.join(oversized, "bucket", "left_anti"), "bucket"
    )
    matches = map_batches(
        by_bucket.sortWithinPartitions("bucket").select(
            "bucket", digest, "data", "copies"
        ),
        partial(_refine_buckets, windows),
        "key binary, start bigint, size bigint",
    )
    if not oversized.isEmpty():
        # Two copies of a fragment are enough to detect it as a duplicate.
        copies = F.explode(
            F.array_repeat("data", F.least("copies", F.lit(2)).cast("int"))
        )
        overflow = distinct_fragments.join(oversized, "bucket", "left_semi").select(
            digest, copies
        )
        overflow = scratch.materialize(overflow.toDF("key", "data"))
        matches = matches.union(
            _find_repeated_windows(
                overflow, windows, larger_gram_sizes, bucket_bytes, scratch
            )
        )

    matches = scratch.materialize(matches).toDF("kind", "shift", "size")
    occurrences = fragments.select("key", "start", digest).join(matches, "kind")
    return occurrences.select(
        "key", (F.col("start") + F.col("shift")).alias("start"), "size"
    )


def _find_candidate_fragments(
    texts: DataFrame, windows: Windows, gram_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Return ``key``, ``start``, ``bucket`` and ``data`` for fragments that may contain repeats."""
    schema = "cuts array<struct<bucket:bigint,start:int,size:int,recurs:boolean>>"
    assign_buckets = partial(_bucket_windows, windows, gram_size)
    bucketed = with_computed_columns(texts, F.col("data"), assign_buckets, schema)
    fragment_spans = scratch.materialize(bucketed.select("key", F.inline("cuts")))
    is_shared = (F.count("*") > 1) | F.bool_or("recurs")
    shared_buckets = (
        fragment_spans.groupBy("bucket")
        .agg(is_shared.alias("is_shared"))
        .filter("is_shared")
    )
    candidates = scratch.materialize(
        fragment_spans.join(scratch.materialize(shared_buckets), "bucket", "left_semi")
        .groupBy("key")
        .agg(F.collect_set(F.struct("bucket", "start", "size")).alias("cuts"))
    )

    def extract_fragment(span: Column) -> Column:
        data = F.substring("data", span["start"] + 1, span["size"])
        return span.dropFields("size").withField("data", data)

    return texts.join(candidates, "key").select(
        "key", F.inline(F.transform("cuts", extract_fragment))
    )


def _bucket_windows(
    windows: Windows, gram_size: int, blocks: Iterator[pa.Array]
) -> Iterator[Sequence]:
    empty_chunk = [np.empty(0, dtype) for dtype in (np.int64, np.int64, np.int64, bool)]
    for texts in blocks:
        chunks, offsets = [empty_chunk], [0]
        for text in texts.to_pylist():
            text_chunks = list(windows.fragments(text, gram_size))
            chunks += text_chunks
            offsets.append(offsets[-1] + sum(len(chunk[0]) for chunk in text_chunks))
        columns = [np.concatenate(values) for values in zip(*chunks)]
        fragments = pa.StructArray.from_arrays(
            columns, ["bucket", "start", "size", "recurs"]
        )
        yield [pa.ListArray.from_arrays(offsets, fragments)]


def _refine_buckets(
    windows: Windows, batches: Iterator[pa.RecordBatch]
) -> Iterator[Sequence]:
    """Buffer complete buckets up to a size threshold, then sort their suffixes to find repeats."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    to_sort, full_matches, size = [], [], 0
    for _, bucket in groupby(rows, key=lambda row: row[0]):
        fragments = [(digest, data, copies > 1) for _, digest, data, copies in bucket]
        full_matches += [
            (digest, 0, len(data)) for digest, data, is_dup in fragments if is_dup
        ]
        if not all(is_dup for _, _, is_dup in fragments):
            to_sort += fragments
        size += sum(len(data) for _, data, _ in fragments)
        if size >= _BYTES_PER_SUFFIX_ARRAY:
            yield _as_columns(full_matches + _find_repeated_runs(to_sort, windows))
            to_sort, full_matches, size = [], [], 0
    yield _as_columns(full_matches + _find_repeated_runs(to_sort, windows))


def _as_columns(matches: list[tuple[bytes, int, int]]) -> Sequence:
    return list(zip(*matches)) or [[], [], []]


def _find_repeated_runs(
    fragments: list[tuple[bytes, bytes, bool]], windows: Windows
) -> list[tuple]:
    return [
        (fragments[index][0], start, stop - start)
        for index, start, stop in windows.repeats([data for _, data, _ in fragments])
        if not fragments[index][2]
    ]
