"""Exact substring deduplication across a corpus, using prefix-free parsing.

1. Deduplicate identical texts, keeping the first, and number the distinct texts in corpus order.
2. Parse all texts. Equal suffixes have the same closing trigger, so a phrase whose trigger is unique in the
   corpus cannot have a duplicate. These phrases are pruned by hash, and only the remaining ones are extracted.
3. Bucket the extracted phrases by trigger. Each task builds the suffix arrays of the dictionary and the parse
   for its buckets and combines them (see `prefix_free`). This step compares actual bytes, never hashes.
4. Merge the repeated spans per document and remove them.

Oversized buckets are split into parts that are sorted separately. This resolves duplicates within each part,
which covers nearly all occurrences of a very frequent passage. The remaining suffixes are rebucketed on more of
the text around the trigger and compared in another pass, until no bucket is oversized.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tidewatch.llm.columns import digest, bind_once, make_struct, text_or_empty
from tidewatch.llm.frames import join_as_struct, materialize_and_release, flatten_struct
from tidewatch.llm.prefix_free import PrefixFreeParser, Phrases
from tidewatch.llm.workers import (
    flatten_binary_array,
    iter_batch_slices,
    splitmix64_finalize,
    distribute_package,
    rebatch_by_key,
)
from tidewatch.operators.joins import lookup
from tidewatch.operators.rows import alias_columns, all_not_null, unique_column_name
from tidewatch.session import materialize, get_shuffle_partitions

_MAX_BATCH_BYTES = 2**18
_FAN_OUT = 7

_SUFFIX_SORT_SCHEMA = pa.schema(
    {
        "doc": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "lead": pa.int32(),
        "context": pa.binary(),
    }
)


def find_repeats(
    docs: DataFrame, min_bytes: int = 100, bucket_size: int = 4096
) -> DataFrame:
    """Find all bytes covered by a substring of `min_bytes` UTF-8 bytes that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by start offset. Substrings never cross document boundaries,
    may overlap, and are matched against the original input. Adds or replaces these columns:

    - `spans`: the maximal ranges of repeated bytes, from `start` (inclusive) to `end` (exclusive)
    - `kept_bytes`: the bytes outside those spans
    - `kept_text`: `kept_bytes` as a string, without partial characters left at span boundaries

    A null text is treated as empty, but its `kept_text` is null. Rows with the same id and text count as one
    document and get the same result. Null ids sort last, and different texts with the same id are ordered by
    digest. Texts are never truncated, and empty input produces empty output. `bucket_size` limits how many
    occurrences are sorted together and does not affect the result.
    """
    repeats_col = unique_column_name("repeats", docs)
    return flatten_struct(
        _with_repeats(docs, repeats_col, PrefixFreeParser(min_bytes), bucket_size),
        repeats_col,
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, bucket_size: int = 4096
) -> DataFrame:
    """Replace `text` with the `kept_text` from `find_repeats`, dropping rows whose entire text is repeated."""
    repeats_col = unique_column_name("repeats", docs)
    annotated_df = _with_repeats(
        docs, repeats_col, PrefixFreeParser(min_bytes), bucket_size
    )
    n_bytes = F.octet_length(text_or_empty())
    is_fully_repeated = F.exists(
        F.col(repeats_col)["spans"], lambda span: span["end"] - span["start"] == n_bytes
    )
    return (
        annotated_df.where(~is_fully_repeated)
        .withColumn("text", F.col(repeats_col)["kept_text"])
        .drop(repeats_col)
    )


def _with_repeats(
    docs: DataFrame, output_col: str, parser: PrefixFreeParser, bucket_size: int
) -> DataFrame:
    if bucket_size < 2:
        raise ValueError(
            f"a bucket must hold two occurrences at least, got {bucket_size}"
        )
    distribute_package(docs.sparkSession)
    eligible_docs = docs.select("doc_id", text_or_empty().alias("text")).where(
        F.octet_length("text") >= parser.depth
    )
    texts = _deduplicate_texts(eligible_docs)
    occurrences = _extract_occurrences(
        eligible_docs,
        texts.join(_find_shared_phrases(eligible_docs, parser), "text_hash"),
        parser,
    )
    raw_spans = _find_repeated_spans(occurrences, parser, bucket_size)
    merged_spans = materialize_and_release(_merge_spans(raw_spans))
    joined_df = join_as_struct(
        docs,
        digest(text_or_empty()),
        texts.join(merged_spans, "doc", "left").select("key", "doc_id", "spans"),
        output_col,
    )

    canonical_doc = F.col(output_col)
    is_duplicate = canonical_doc.isNotNull() & ~canonical_doc["doc_id"].eqNullSafe(
        F.col("doc_id")
    )
    full_text_span = F.array(
        make_struct(start=F.lit(0), end=F.octet_length(text_or_empty()))
    )
    spans = F.when(is_duplicate, full_text_span).otherwise(
        F.coalesce(canonical_doc["spans"], F.array())
    )
    kept_text = F.when(F.size(spans) == 0, F.col("text")).otherwise(
        _remove_spans(spans, whole_characters=True)
    )
    kept_bytes = _remove_spans(spans, whole_characters=False).cast("binary")
    return joined_df.withColumn(
        output_col, make_struct(spans=spans, kept_bytes=kept_bytes, kept_text=kept_text)
    )


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return each distinct text's digest (`key`), `text_hash`, smallest `doc_id` and corpus-order id (`doc`)."""
    by_text = docs.groupBy(
        *alias_columns(key=digest(F.col("text")), text_hash=F.xxhash64("text"))
    )
    sorted_texts = by_text.agg(F.min("doc_id").alias("doc_id")).orderBy(
        F.asc_nulls_last("doc_id"), "key"
    )
    return materialize(sorted_texts.withColumn("doc", F.monotonically_increasing_id()))


def _find_shared_phrases(docs: DataFrame, parser: PrefixFreeParser) -> DataFrame:
    """Return the `phrases` with a non-unique trigger per `text_hash`, encoded as trigger start * stride + lead."""

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_parse_batch(batch, parser) for batch in batches if len(batch))

    texts = docs.select(
        *alias_columns(text_hash=F.xxhash64("text"), data=F.col("text").cast("binary"))
    )
    phrases = texts.mapInArrow(
        parse_partition, "route BIGINT, text_hash BIGINT, phrase BIGINT, shared BOOLEAN"
    )
    route_window = Window.partitionBy("route")
    is_shared = F.col("shared") | (
        F.min("text_hash").over(route_window) != F.max("text_hash").over(route_window)
    )
    by_text = (
        phrases.withColumn("shared", is_shared).where("shared").groupBy("text_hash")
    )
    return materialize_and_release(
        by_text.agg(F.sort_array(F.collect_set("phrase")).alias("phrases"))
    )


def _parse_batch(batch: pa.RecordBatch, parser: PrefixFreeParser) -> pa.RecordBatch:
    """Parse a batch's distinct texts into phrases, with a shuffle key (`route`) that groups them by trigger.

    A trigger that repeats within the batch is already known to be `shared`. One of its phrases keeps the trigger
    hash as its key so that other batches can match it. The rest are rekeyed to avoid skew from frequent triggers.
    """
    data, offsets = flatten_binary_array(batch["data"])
    chunks = []
    for row_slice in iter_batch_slices(offsets, _MAX_BATCH_BYTES):
        chunk_offsets = offsets[row_slice.start : row_slice.stop + 1]
        chunk = parser.parse(
            data[chunk_offsets[0] : chunk_offsets[-1]], chunk_offsets - chunk_offsets[0]
        )
        chunks.append(chunk._replace(text=chunk.text + row_slice.start))
    phrases = Phrases(*map(np.concatenate, zip(*chunks)))
    text_hashes = batch["text_hash"].to_numpy()
    first_copy_mask = np.isin(
        phrases.text, np.unique(text_hashes, return_index=True)[1]
    )
    phrases = Phrases(*(column[first_copy_mask] for column in phrases))

    text_hash = text_hashes[phrases.text]
    phrase = phrases.trigger_at * parser.stride + phrases.lead
    order = np.argsort(phrases.trigger_hash)
    duplicate_positions = np.flatnonzero(np.diff(phrases.trigger_hash[order]) == 0)
    left_indices = order[duplicate_positions]
    right_indices = order[duplicate_positions + 1]
    is_shared = np.zeros(len(phrase), bool)
    is_shared[left_indices] = is_shared[right_indices] = True
    shuffle_key = phrases.trigger_hash
    shuffle_key[right_indices] = splitmix64_finalize(
        (text_hash[right_indices] + phrase[right_indices]).view(np.uint64)
    )
    return pa.record_batch(
        {
            "route": shuffle_key.view(np.int64),
            "text_hash": text_hash,
            "phrase": phrase,
            "shared": is_shared,
        }
    )


def _extract_occurrences(
    docs: DataFrame, texts: DataFrame, parser: PrefixFreeParser
) -> DataFrame:
    """Extract each shared phrase's `context`: the bytes of `doc` from `start` to `depth` bytes into its last suffix."""
    distinct_texts = docs.select(
        *alias_columns(key=digest(F.col("text")), data=F.col("text").cast("binary"))
    ).dropDuplicates(["key"])
    joined_df = distinct_texts.join(texts, "key")
    lead = (F.col("phrase") % parser.stride).cast("int")
    start = (
        F.call_function("div", F.col("phrase"), F.lit(parser.stride)).cast("int") - lead
    )
    context = F.col("data").substr(start + 1, lead + parser.depth)
    occurrences = joined_df.withColumn("phrase", F.explode("phrases")).select(
        "doc", *alias_columns(start=start, lead=lead, context=context)
    )
    return materialize_and_release(_with_buckets(occurrences, parser, parser.stride))


def _with_buckets(
    occurrences: DataFrame, parser: PrefixFreeParser, band_width: int
) -> DataFrame:
    """Add a `bucket` key that co-locates equal suffixes. Each occurrence's leads must fall within a single band.

    The key hashes the bytes covered by every suffix in that band. For the widest band, this is just the trigger.
    """
    band_start = F.col("lead") - F.col("lead") % band_width
    common_bytes = F.col("context").substr(
        F.col("lead") - band_start + 1, F.lit(parser.depth - band_width + 1)
    )
    return occurrences.withColumn(
        "bucket", F.xxhash64(F.lit(band_width), band_start, common_bytes)
    )


def _find_repeated_spans(
    occurrences: DataFrame, parser: PrefixFreeParser, bucket_size: int
) -> DataFrame:
    """Return unmerged (`start`, `end`) spans that together cover the repeated bytes of each `doc`."""
    span_dfs, band_width = [], parser.stride
    while True:
        band_width = math.ceil(band_width / _FAN_OUT)
        result_df = materialize_and_release(
            _sort_bucket_suffixes(
                _split_oversized_buckets(occurrences, bucket_size), parser, band_width
            )
        )
        span_dfs.append(
            result_df.where(~all_not_null("lead")).select("doc", "start", "end")
        )
        unresolved_df = result_df.where(all_not_null("lead")).drop("end")
        if unresolved_df.isEmpty():
            return reduce(DataFrame.unionByName, span_dfs)
        occurrences = _with_buckets(unresolved_df, parser, band_width)


def _split_oversized_buckets(occurrences: DataFrame, bucket_size: int) -> DataFrame:
    """Replace `bucket` with a salted `part` of up to roughly `bucket_size` rows, flagging split buckets as `divided`."""
    part_counts = occurrences.groupBy("bucket").agg(
        F.ceil(F.count("*") / bucket_size).alias("parts")
    )
    joined_df = lookup(
        occurrences,
        materialize(part_counts.where(F.col("parts") > 1)),
        ["bucket"],
        "left",
    )
    salted_key = F.xxhash64("bucket", F.pmod(F.xxhash64("doc", "start"), "parts"))
    return joined_df.withColumns(
        {"part": salted_key, "divided": all_not_null("parts")}
    ).drop("bucket", "parts")


def _sort_bucket_suffixes(
    occurrences: DataFrame, parser: PrefixFreeParser, next_band_width: int
) -> DataFrame:
    """Sort each part's suffixes and return repeated spans (null `lead`) and unresolved occurrences to rebucket."""

    def sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "part"):
            yield from _sort_batch(batch, parser, next_band_width)

    partitioned_df = occurrences.repartition(
        get_shuffle_partitions(occurrences.sparkSession), "part"
    )
    return partitioned_df.sortWithinPartitions("part").mapInArrow(
        sort_partition, from_arrow_schema(_SUFFIX_SORT_SCHEMA)
    )


def _sort_batch(
    batch: pa.RecordBatch, parser: PrefixFreeParser, next_band_width: int
) -> Iterator[pa.RecordBatch]:
    doc, start, lead = (batch[name].to_numpy() for name in ("doc", "start", "lead"))
    data, offsets = flatten_binary_array(batch["context"])
    trigger_offset = start + lead
    position = (np.unique(doc, return_inverse=True)[1] << 32) + trigger_offset
    repeated_mask, earliest_mask = parser.sort_out_suffixes(
        data, offsets, lead, position
    )

    def compute_spans(
        rows: np.ndarray, mask: np.ndarray, band_start: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rows with selected suffixes and their byte ranges, which are contiguous as the suffixes overlap."""
        rows = rows[mask.any(axis=1)]
        mask = mask[mask.any(axis=1)]
        span_start = (
            trigger_offset[rows]
            - band_start
            - (mask.shape[1] - 1 - mask[:, ::-1].argmax(axis=1))
        )
        return (
            rows,
            span_start,
            trigger_offset[rows] - band_start - mask.argmax(axis=1) + parser.depth,
        )

    rows, span_start, span_end = compute_spans(
        np.arange(len(doc)), repeated_mask, band_start=0
    )
    yield pa.record_batch(
        [doc[rows], span_start, span_end, *[pa.nulls(len(rows))] * 2],
        _SUFFIX_SORT_SCHEMA.names,
    ).cast(_SUFFIX_SORT_SCHEMA)

    split_rows = np.flatnonzero(batch["divided"])
    for band_start in (
        range(0, parser.stride, next_band_width) if len(split_rows) else ()
    ):
        rows, span_start, span_end = compute_spans(
            split_rows,
            earliest_mask[split_rows, band_start : band_start + next_band_width],
            band_start,
        )
        shift = offsets[rows] - start[rows]
        contexts = pa.array(
            [data[a:b].tobytes() for a, b in zip(span_start + shift, span_end + shift)],
            pa.binary(),
        )
        columns = [
            doc[rows],
            span_start,
            span_end,
            trigger_offset[rows] - span_start,
            contexts,
        ]
        yield pa.record_batch(columns, _SUFFIX_SORT_SCHEMA.names).cast(
            _SUFFIX_SORT_SCHEMA
        )


def _merge_spans(raw_spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges into a `spans` array per `doc`.

    Starts and ends are sorted independently, so there is a gap wherever a start exceeds the previous end.
    """
    bounds = raw_spans.groupBy("doc").agg(
        *(F.sort_array(F.collect_list(name)).alias(name) for name in ("start", "end"))
    )
    starts, ends = F.col("start"), F.col("end")
    merged_starts = F.filter(
        starts,
        lambda start, index: F.coalesce(start > F.get(ends, index - 1), F.lit(True)),
    )
    merged_ends = F.filter(
        ends, lambda end, index: F.coalesce(end < F.get(starts, index + 1), F.lit(True))
    )
    spans = F.zip_with(
        merged_starts, merged_ends, lambda start, end: make_struct(start=start, end=end)
    )
    return bounds.select("doc", spans.alias("spans"))


def _remove_spans(spans: Column, whole_characters: bool) -> Column:
    """Return the text with `spans` removed. The result may be invalid UTF-8 unless `whole_characters` is set."""

    def concat_segments(data: Column) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            if whole_characters:
                start = _align_to_character_boundary(data, start, step=1)
                end = _align_to_character_boundary(data, end, step=-1)
            return data.substr(start + 1, end - start).cast("string")

        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(data))
        return F.concat_ws("", F.zip_with(starts, ends, extract_segment))

    return bind_once(text_or_empty().cast("binary"), concat_segments)


def _align_to_character_boundary(data: Column, offset: Column, step: int) -> Column:
    """Return the nearest UTF-8 character boundary in the direction of `step`, at most three bytes away."""
    candidates = [offset + step * distance for distance in range(3)]
    boundaries = [
        F.when(
            ~data.substr(pos + 1, F.lit(1)).between(F.lit(b"\x80"), F.lit(b"\xbf")), pos
        )
        for pos in candidates
    ]
    return F.coalesce(*boundaries, offset + 3 * step)
