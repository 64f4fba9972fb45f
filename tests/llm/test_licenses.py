from itertools import pairwise
from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import inline, lit

from martwright.llm.definitions import LICENSE_PHRASES_SQL
from martwright.llm.license_notices import LICENSE_TEMPLATES
from martwright.llm.licenses import scan_licenses
from martwright.llm.queries import license_labels
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    assert_agrees_with_sql,
    collect_sorted_by_id,
    prose,
    create_texts_df,
    write_corpus,
)
from tests.support import create_df, collect_sorted_rows


def test_license_phrases_match_reference_sql(spark, sample):
    assert_agrees_with_sql(license_labels(spark, sample), sample, LICENSE_PHRASES_SQL)


def test_labels_include_reworded_notices_and_exact_phrases(spark, tmp_path):
    reworded = (
        LICENSE_TEMPLATES["mit"][1]
        .replace("any person", "anybody")
        .replace(", ", ",\n * ")
        .upper()
    )
    expected = {
        f"{prose('long', 60_000)} {reworded}": "mit",
        "Licensed under CC BY-NC 4.0. cc_by CC  BY": "cc-by,cc-by-nc",
        "mit under the GNU General Public License. ALL rights\nreserved": "gpl,reserved",
        "reserved rights all, ccé by, general public licensed, under the Apache": "",
        **dict.fromkeys(EDGE_CASE_TEXTS, ""),
    }
    data_dir = write_corpus(tmp_path, documents=enumerate(expected))
    result_df = license_labels(spark, data_dir)
    assert_agrees_with_sql(result_df, data_dir, LICENSE_PHRASES_SQL)
    rows = collect_sorted_by_id(result_df)
    assert [row.labels for row in rows] == list(expected.values())
    assert 0.8 <= rows[0].score < 1 and [row.score for row in rows[1:5]] == [1, 1, 0, 0]


def test_candidate_filters_keep_every_block_that_meets_threshold(spark):
    rng, stride = Random(0), 6
    texts = [rng.choices("abcde", k=rng.randrange(40)) for _ in range(80)]
    templates = {f"t{size}": rng.choices("abcde", k=size) for size in range(2, 12)}
    expected = set()
    for doc_id, text in enumerate(texts):
        for label, template in templates.items():
            template_bigrams = set(pairwise(template))
            for start in range(0, len(text), stride):
                block = list(enumerate(pairwise(text)))[start : start + 2 * stride]
                match_positions = {
                    bigram: pos
                    for pos, bigram in reversed(block)
                    if bigram in template_bigrams
                }
                if 10 * len(match_positions) >= 6 * len(template_bigrams):
                    expected.add(
                        (
                            doc_id,
                            min(match_positions.values()),
                            label,
                            len(match_positions) / len(template_bigrams),
                        )
                    )
    docs_df = create_texts_df(spark, map(" ".join, texts))
    template_texts = {
        label: [" ".join(template)] for label, template in templates.items()
    }
    notices_df = scan_licenses(docs_df, template_texts, {}, 0.6, stride).select(
        "doc_id", inline("notices")
    )
    assert collect_sorted_rows(notices_df) == sorted(expected)


def test_detects_full_license_text_at_any_offset(spark):
    license_text = prose("terms", 400)
    offsets = [0, 1, 399, 400, 650]
    texts = [
        f"{prose('lead', offset)} {license_text} {prose('tail', 70)}"
        for offset in offsets
    ]
    result_df = scan_licenses(
        create_texts_df(spark, [*texts, prose("terms", 300)]), {"long": [license_text]}
    )
    max_containments = [
        max((n.containment for n in row.notices), default=0)
        for row in collect_sorted_by_id(result_df)
    ]
    assert max_containments == [1] * len(offsets) + [0]


def test_deduplicates_rows_and_handles_empty_input(spark):
    rows = [
        (1, "cc by"),
        (1, "cc by"),
        (1, "other text here"),
        (None, "cc by cc by"),
        (2, None),
    ]
    docs_df = create_df(spark, rows, TEXT_SCHEMA).withColumns(
        {"words": lit(1), "token": lit(2)}
    )
    result_df = scan_licenses(docs_df).select("doc_id", "n_words", F.size("phrases"))
    assert collect_sorted_rows(result_df) == [
        (1, 2, 1),
        (1, 3, 0),
        (2, 0, 0),
        (None, 4, 2),
    ]
    assert scan_licenses(docs_df.limit(0)).collect() == []
