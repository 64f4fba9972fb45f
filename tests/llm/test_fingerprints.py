from itertools import pairwise

import pytest

from martwright.llm.fingerprints import (
    fingerprint,
    fingerprint_array,
    fingerprint_similarity,
    find_phrase_boundaries,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    prose,
    create_texts_df,
)
from tests.support import create_df


def extract_phrases(text: str) -> set[bytes]:
    return {
        text.encode()[start:end]
        for start, end in pairwise(find_phrase_boundaries(text.encode()))
    }


def test_each_phrase_is_the_shortest_unseen_prefix():
    assert extract_phrases("abababbaab") == {b"a", b"b", b"ab", b"abb", b"aa"}
    assert extract_phrases("éé") == {b"\xc3", b"\xa9", "é".encode()}
    assert extract_phrases("") == set()


def test_similarity_approximates_jaccard_of_phrase_sets(spark):
    base = prose("base", 900)
    pairs = [
        (base, base[:prefix_len] + prose(prefix_len, 900)[prefix_len:])
        for prefix_len in (0, 2000, 4000, 6000)
    ]
    pairs += [(base, base), ("short text", "short test"), (base, ""), (None, "")]
    pairs_df = create_df(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "id int, a string, b string",
    )
    fingerprints = fingerprint_array("a", "b")
    estimates = [
        row[1]
        for row in collect_sorted_by_id(
            pairs_df.select(
                "id", fingerprint_similarity(fingerprints[0], fingerprints[1])
            )
        )
    ]
    exact = [
        len(extract_phrases(a) & extract_phrases(b))
        / len(extract_phrases(a) | extract_phrases(b))
        for a, b in pairs[:-1]
    ]
    assert estimates[:4] == sorted(estimates[:4]) == pytest.approx(exact[:4], abs=0.1)
    assert estimates[4:] == [*exact[4:], 1.0]


def test_fingerprints_edge_cases_and_long_texts_without_truncation(spark):
    long_text = "ab" * 300_000
    texts = [*EDGE_CASE_TEXTS, "same", "same", long_text, long_text + prose("end", 300)]
    docs_df = create_texts_df(spark, texts)
    fingerprints = [
        row.text
        for row in collect_sorted_by_id(
            docs_df.withColumn("text", fingerprint("text", size=64))
        )
    ]
    assert fingerprints[:2] == ["", ""]
    assert fingerprints[-4] == fingerprints[-3] and fingerprints[-2] != fingerprints[-1]
    assert len(fingerprints[-1]) == 64 * 8
    assert docs_df.limit(0).select(fingerprint("text")).collect() == []
