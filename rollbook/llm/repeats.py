"""Remove repeated passages using a prefix-partitioned suffix tree.

The suffix tree of a corpus is too large for one machine. Suffixes are therefore partitioned by the
shortest prefix whose group fits in memory, and each group's subtree is built independently
(Mansour, Allam, Skiadopoulos and Kalnis, "ERA", VLDB 2011). Internal nodes at or beyond the minimum
repeat length identify the repeats.

Three optimisations reduce the shuffle without changing the result. Identical texts are
deduplicated. Suffixes that cannot start a repeat are filtered out. Related texts are co-located,
so that their identical suffixes are deduplicated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    xxhash64,
)

from rollbook.llm.batches import (
    SLICE_BYTES,
    Batches,
    with_arrow_columns,
    build_list_array,
    list_parts,
    map_batches,
    slice_batches,
    text_bytes,
    get_unique_column_name,
    rebatch_by_group,
)
from rollbook.llm.suffix_trees import (
    Suffixes,
    TreeShape,
    get_covered_spans,
    find_repeat_boundaries,
)
from rollbook.llm.tables import materialize_with_row_ids, materialize_lookup, text_key
from rollbook.llm.words import CASE_SENSITIVE, Words
from rollbook.operators.frames import union_all
from rollbook.operators.skew import lookup_join
from rollbook.storage.scratch import staged

_COLOCATED_TEXTS = 32
_REMOVAL_SCHEMA = (
    "n_words long, n_removed long, removed_spans array<struct<first_word: long, end_word: long>>,"
    " kept_text binary"
)


def remove_repeats(
    docs: DataFrame, min_words: int = 35, group_size: int = 500_000
) -> DataFrame:
    """Remove every passage of at least `min_words` words that occurs more than once.

    Words are split on ASCII whitespace and compared exactly. Repeats are detected on the original
    input, and all occurrences are removed, including those within a single document.

    Args:
        group_size: maximum number of suffixes per subtree. Each uses about 200 bytes in a task.

    Returns:
        The documents with `n_words`, `n_removed`, `removed_spans` (half-open word ranges) and
        `kept_text`, replacing any existing columns with these names. Remaining words keep their
        whitespace, and texts without repeats, including nulls, are unchanged. Ids are ignored:
        duplicate rows are treated like any other duplicate text, and no rows are dropped.
    """
    if min_words < 1 or group_size < 1:
        raise ValueError("min_words and group_size must be positive")
    shape = TreeShape(min_words)
    texts = docs.select(text_key(), text_bytes())
    distinct_texts = _deduplicate_texts(texts, shape)
    with staged(
        _build_suffix_leaves(texts, _find_candidate_texts(distinct_texts), shape)
    ) as leaves:
        boundaries = _collect_repeat_boundaries(
            _partition_by_prefix(leaves, _get_path_columns(shape), group_size),
            _get_path_columns(shape),
        )
        key_col = get_unique_column_name(docs, "key")
        match_col = get_unique_column_name(docs, "found")
        repeats = distinct_texts.join(boundaries, "text_id", "left")
        repeats = repeats.filter("is_copied OR borders IS NOT NULL")
        repeats = repeats.select("text_key", struct("is_copied", "borders")).toDF(
            key_col, match_col
        )
        repeats, _ = materialize_lookup(
            repeats, 4 * coalesce(size(f"{match_col}.borders"), lit(0))
        )

    def remove_spans(
        texts: pa.Array, is_duplicate: pa.Array, boundaries: pa.Array
    ) -> list:
        return _remove_repeated_spans(
            texts.to_pylist(),
            is_duplicate.to_pylist(),
            *list_parts(boundaries),
            min_words,
        )

    df = docs.withColumn(key_col, text_key()).join(repeats, key_col, "left")
    input_cols = [text_bytes(), col(match_col).is_copied, col(match_col).borders]
    df = with_arrow_columns(df, input_cols, remove_spans, _REMOVAL_SCHEMA).drop(
        key_col, match_col
    )
    return df.withColumn("kept_text", coalesce(col("kept_text").cast("string"), "text"))


def _get_path_columns(shape: TreeShape) -> list[str]:
    return [f"symbol{level}" for level in range(len(shape.symbol_lengths))]


def _deduplicate_texts(texts: DataFrame, shape: TreeShape) -> DataFrame:
    """Return `text_id`, `text_key`, `anchors` and `is_copied` for each distinct text.

    Texts too short to contain a repeat are excluded.
    """

    def compute_anchors(texts: pa.Array) -> list:
        return [build_list_array(*Suffixes(texts.to_pylist(), shape).anchors())]

    with_anchors = with_arrow_columns(
        texts, [col("text")], compute_anchors, "anchors array<long>"
    )
    grouped = with_anchors.filter(size("anchors") > 0).groupBy("text_key", "anchors")
    return materialize_with_row_ids(
        grouped.agg((count("*") > 1).alias("is_copied")), "text_id"
    )


def _find_candidate_texts(distinct_texts: DataFrame) -> DataFrame:
    """Find texts with repeated anchors. `seat` orders them by their minimum repeated anchor."""
    occurrences = distinct_texts.select("text_id", explode("anchors").alias("anchor"))
    repeated_anchors = (
        occurrences.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    candidates = lookup_join(occurrences, repeated_anchors, ["anchor"]).groupBy(
        "text_id"
    )
    candidates = candidates.agg(collect_set("anchor").alias("anchors"))
    candidates = candidates.join(
        distinct_texts.select("text_id", "text_key"), "text_id"
    )
    ordered = candidates.orderBy(array_min("anchors"), "text_id")
    ordered = ordered.withColumn("seat", monotonically_increasing_id())
    return materialize_lookup(ordered, 8 * size("anchors"))[0]


def _build_suffix_leaves(
    texts: DataFrame, candidates: DataFrame, shape: TreeShape
) -> DataFrame:
    def generate_leaves(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, 4 * SLICE_BYTES):
            suffixes = Suffixes(batch["text"].to_pylist(), shape)
            yield suffixes.leaves(
                batch["text_id"].to_numpy(), batch["anchors"].flatten().to_numpy()
            )

    candidate_texts = texts.join(candidates, "text_key").select(
        "text", "text_id", "anchors", "seat"
    )
    colocated = candidate_texts.distinct().repartition(
        floor(col("seat") / _COLOCATED_TEXTS)
    )
    symbol_fields = ", ".join(
        f"{name} long" for name in ["before", *_get_path_columns(shape), "after"]
    )
    schema = f"text_id long, start int, has_twin boolean, {symbol_fields}"
    return map_batches(colocated.sortWithinPartitions("seat"), generate_leaves, schema)


def _partition_by_prefix(
    leaves: DataFrame, path_cols: Sequence[str], group_size: int
) -> DataFrame:
    """Add the partition key `root`, a hash of the shortest prefix with at most `group_size` rows.

    `n_common` is the number of leading symbols shared by more than `group_size` suffixes. If a
    group is still oversized at full length, all its suffixes are known repeats and need not be
    co-located, so each gets its own key.
    """
    symbol_cols, groups = [*path_cols, "after"], []
    for n_common in range(len(symbol_cols)):
        prefix_hash = xxhash64(*symbol_cols[: n_common + 1])
        leaves = leaves.withColumns({"root": prefix_hash, "n_common": lit(n_common)})
        prefix_counts = leaves.groupBy("root").count()
        oversized, n_oversized = materialize_lookup(
            prefix_counts.filter(col("count") > group_size)
        )
        if not n_oversized:
            return union_all([*groups, leaves])
        groups.append(leaves.join(oversized, "root", "left_anti"))
        leaves = leaves.join(oversized, "root", "left_semi")
    singleton_cols = {
        "root": xxhash64("text_id", "start"),
        "n_common": lit(len(symbol_cols)),
    }
    return union_all([*groups, leaves.withColumns(singleton_cols)])


def _collect_repeat_boundaries(
    leaves: DataFrame, path_cols: Sequence[str]
) -> DataFrame:
    """Return the sorted repeat boundaries of each text.

    Each boundary is encoded as twice its word index, plus 1 if the repeat continues.
    """

    def find_boundaries(batches: Batches) -> Iterator[list]:
        for batch in rebatch_by_group(batches, ["root"]):
            columns = {name: np.asarray(batch[name]) for name in batch.column_names}
            metadata = (
                columns[name] for name in ("before", "after", "has_twin", "n_common")
            )
            indices, extends_right = find_repeat_boundaries(
                columns["root"], [columns[name] for name in path_cols], *metadata
            )
            yield [
                columns["text_id"][indices],
                2 * columns["start"][indices] + extends_right,
            ]

    subtrees = leaves.repartition("root").sortWithinPartitions("root")
    boundaries = map_batches(
        subtrees, find_boundaries, "text_id long, border int"
    ).groupBy("text_id")
    return boundaries.agg(sort_array(collect_list("border")).alias("borders"))


def _remove_repeated_spans(
    texts: list[bytes],
    is_duplicate: list,
    list_offsets: np.ndarray,
    boundaries: np.ndarray,
    min_words: int,
) -> list:
    words = Words(texts, CASE_SENSITIVE)
    n_removed = [0] * len(texts)
    spans = [[]] * len(texts)
    kept_texts = [None] * len(texts)
    for row, (start, end) in enumerate(pairwise(list_offsets)):
        if is_duplicate[row]:
            span_starts = np.array([0])
            span_ends = words.counts[row : row + 1]
        elif start < end:
            span_starts, span_ends = get_covered_spans(
                boundaries[start:end] >> 1, boundaries[start:end] & 1, min_words
            )
        else:
            continue
        n_removed[row] = (span_ends - span_starts).sum()
        spans[row] = list(zip(span_starts.tolist(), span_ends.tolist()))
        byte_offsets = (
            words.starts[words.bounds[row] : words.bounds[row + 1]]
            - words.text_starts[row]
        )
        byte_offsets = np.append(byte_offsets, len(texts[row]))
        kept_ranges = zip(
            [0, *byte_offsets[span_ends]], [*byte_offsets[span_starts], None]
        )
        kept_texts[row] = b"".join(
            texts[row][left:right] for left, right in kept_ranges
        )
    return [words.counts, n_removed, spans, kept_texts]
