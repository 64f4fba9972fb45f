"""Find all pairs of texts within edit distance two, without an all-pairs comparison.

Each text is split into five segments, of which two edits can affect at most two. It is indexed
under ten signatures, one for each way of masking two segments, and probes the signatures that a
match of equal or shorter length would have. Segments before the masked ones keep their offset from
the start, those after keep their offset from the end, and those in between shift by at most one.
The number of signatures is independent of text length, and there are no false negatives.

Texts with a long common substring, such as the branch names of a chain, create hot signatures.
They can differ only in the masked segments (the ``blanks`` column), so a hot signature is split
by applying the same method recursively to those segments.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    floor,
    length,
    levenshtein,
    lit,
    struct,
    substr,
    xxhash64,
)

from martwright.operators.frames import literal_array, union_all
from martwright.operators.joins import join_lookup
from martwright.sources.scratch import keeps_only_result, materialize, materialize_all

MAX_EDITS = 2
NUM_SEGMENTS = 5
# Signatures with more texts than this are split further instead of being compared pairwise.
CROWDED = 100


@keeps_only_result
def similar_texts(rows: DataFrame, block: Sequence[str], text: str) -> DataFrame:
    """Find pairs of distinct ``text`` values in the same block that are at most two edits apart.

    Returns one row per pair: the ``block`` columns, ``text``, ``other_<text>`` and ``distance``.
    """
    other_text = f"other_{text}"
    texts_df = materialize(rows.select(*block, text).distinct()).withColumns(
        {"signature": xxhash64(lit(0), *block), "blanks": col(text)}
    )
    # ``surplus`` is how many characters longer a text is than the match it probes for.
    index_df = texts_df.withColumnRenamed(text, other_text).withColumn(
        "surplus", lit(0)
    )
    probe_df = texts_df.withColumn("surplus", explode(lit(list(range(MAX_EDITS + 1)))))

    join_keys = ["signature", *block]
    candidate_dfs = []
    while True:
        index_df, probe_df = _refine_signatures(
            index_df, shifts=[0]
        ), _refine_signatures(probe_df, shifts=[-1, 0, 1])
        hot_signatures_df = materialize(_find_hot_signatures(index_df))
        cold_index_df, cold_probe_df = (
            join_lookup(df, hot_signatures_df, "signature", "left_anti").drop(
                "blanks", "surplus"
            )
            for df in (index_df, probe_df)
        )
        # Force a sort-merge join: Spark underestimates exploded rows and might broadcast them.
        candidate_dfs.append(cold_probe_df.join(cold_index_df.hint("merge"), join_keys))
        if hot_signatures_df.isEmpty():
            break
        index_df, probe_df = materialize_all(
            *(
                join_lookup(df, hot_signatures_df, "signature", "left_semi")
                for df in (index_df, probe_df)
            )
        )

    # Keep one ordering of each pair: longer text first, with ties going to the greater value.
    is_canonical_order = struct(length(text), text) > struct(
        length(other_text), other_text
    )
    return (
        union_all(candidate_dfs)
        .where(is_canonical_order)
        .select(
            *block,
            text,
            other_text,
            levenshtein(text, other_text, MAX_EDITS).alias("distance"),
        )
        .where(col("distance") > 0)
        .distinct()
    )


def _find_hot_signatures(index_df: DataFrame) -> DataFrame:
    """Return the signatures shared by more than ``CROWDED`` texts.

    Rows with at most two masked characters are ignored, since they all match each other anyway.
    """
    counts_df = (
        index_df.where(length("blanks") > MAX_EDITS).groupBy("signature").count()
    )
    return counts_df.where(col("count") > CROWDED).select("signature")


def _iter_segment_layouts(shifts: list[int]) -> Iterator[dict[str, int]]:
    """Yield each pair of masked segments with each possible shift of any segments between them."""
    for first, second in combinations(range(NUM_SEGMENTS), 2):
        for shift in shifts if second > first + 1 else [0]:
            yield {"first": first, "second": second, "shift": shift}


def _refine_signatures(rows: DataFrame, shifts: list[int]) -> DataFrame:
    """For each layout, hash three segments of ``blanks`` into ``signature`` and keep the rest."""
    layout, text = col("layout"), col("blanks")
    target_length = length(text) - col("surplus")

    def get_segment_start(segment: Column) -> Column:
        return floor(target_length * segment / NUM_SEGMENTS).cast("int")

    boundaries = [
        lit(0),
        get_segment_start(layout.first),
        get_segment_start(layout.first + 1) + layout.shift,
        get_segment_start(layout.second) + layout.shift,
        get_segment_start(layout.second + 1) + col("surplus"),
        length(text),
    ]
    parts = [
        substr(text, start + 1, end - start)
        for start, end in zip(boundaries, boundaries[1:])
    ]
    signature = xxhash64(
        "signature", target_length, layout.first, layout.second, *parts[0::2]
    )
    # Non-adjacent masked segments contain one edit each, so the second adds at most one character.
    is_feasible = (layout.second == layout.first + 1) | (
        col("surplus") - layout.shift <= 1
    )
    layouts = literal_array(
        _iter_segment_layouts(shifts), "first int, second int, shift int"
    )
    return (
        rows.withColumn("layout", explode(layouts))
        .where((target_length >= 0) & is_feasible)
        .withColumns({"signature": signature, "blanks": concat(*parts[1::2])})
        .drop("layout")
    )
