import re
from collections import Counter, defaultdict
from math import ceil

import pytest
from pyspark.sql.functions import lit

from martwright.llm import line_templates
from martwright.llm.line_templates import (
    TemplateRules,
    drop_template_lines,
    recurring_templates,
)
from martwright.llm.queries import read_corpus_table, template_free_texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    collect_sorted_by_id,
    make_near_duplicates,
    prose,
    create_texts_df,
    words,
)
from tests.support import create_df, collect_sorted_rows

DAYS = ["Monday", "Friday", "Sunday"]


def page(number: int) -> str:
    """Return a synthetic page with two unique lines and three kinds of boilerplate."""
    return "\n".join(
        [
            f"Posted by {words(number, 1)[0]} on {DAYS[number % 3]} in the main forum",
            prose(("first", number), 12),
            f"Page {number} of 99",
            "",
            f"{number} {number + 1} {number + 2}",
            "Accept  all cookies",
        ]
    )


def reference_clean_texts(texts: list[str | None]) -> list[str | None]:
    """Remove template lines with an in-memory implementation of the default rules."""

    def mask_tokens(line: str) -> tuple[str, ...]:
        tokens = re.findall(r"\S+", line, re.ASCII)
        masked = [
            "<*>" if re.search("[0-9@]|://", token) else token for token in tokens
        ]
        return tuple(masked if 2 * masked.count("<*>") <= len(masked) else tokens)

    def get_field_keys(tokens: tuple[str, ...]) -> list[tuple]:
        return [(len(tokens), tokens[:2], *field) for field in enumerate(tokens)]

    def get_min_documents(line: str) -> int:
        return 2 if len(mask_tokens(line)) > 50 else 5

    def infer_template(line: str) -> tuple[str, ...] | None:
        counts = [support[field] for field in get_field_keys(mask_tokens(line))]
        line_support = (
            counts and sorted(counts, reverse=True)[ceil(len(counts) * 7 / 10) - 1]
        )
        if line_support and line_support >= 5:
            return tuple(
                token if 2 * n > line_support else "<*>"
                for token, n in zip(mask_tokens(line), counts)
            )
        return mask_tokens(line) if len(counts) > 50 else None

    support = Counter()
    texts_by_template = defaultdict(dict)
    for text in filter(None, texts):
        for tokens in set(map(mask_tokens, text.split("\n"))):
            support.update(get_field_keys(tokens))
    for text in filter(None, texts):
        for template in filter(None, map(infer_template, text.split("\n"))):
            texts_by_template[template][text] = None

    def should_keep(text: str, line: str) -> bool:
        matching_texts = texts_by_template[infer_template(line)]
        return (
            len(matching_texts) < get_min_documents(line)
            or next(iter(matching_texts)) == text
        )

    return [
        text and "\n".join(x for x in text.split("\n") if should_keep(text, x))
        for text in texts
    ]


def test_variable_fields_become_wildcards(spark):
    templates_df = recurring_templates(create_texts_df(spark, map(page, range(18))))
    assert collect_sorted_rows(templates_df) == [
        ("Accept all cookies", 18, 0),
        ("Page <*> of <*>", 18, 0),
        ("Posted by <*> on <*> in the main forum", 18, 0),
    ]


def test_cleaned_texts_match_reference_implementation(spark, sample):
    texts = [row.text for row in collect_sorted_by_id(read_corpus_table(spark, sample))]
    rows = collect_sorted_by_id(template_free_texts(spark, sample))
    assert [row.text for row in rows] == reference_clean_texts(texts) != texts
    assert all(row.n_chars == len(row.text) for row in rows)
    assert all(
        bool(row.n_lines_dropped) == (row.text != text)
        for row, text in zip(rows, texts)
    )


def test_hot_key_path_matches_reference_implementation(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(
        line_templates, "hot_keys", lambda df, key: df.select(key).distinct()
    )
    cookie_banner = "Accept all cookies"
    texts = [
        *map(page, range(18)),
        *EDGE_CASE_TEXTS,
        page(0),
        *[prose("copied", 20)] * 9,
    ]
    texts += [
        cookie_banner,
        f"{cookie_banner}\n",
        f"own\n{cookie_banner}\r\n{cookie_banner}",
    ]
    texts += [f"{cookie_banner}\n" * 5000 + "own"]
    cleaned_rows = collect_sorted_by_id(
        drop_template_lines(create_texts_df(spark, texts))
    )
    assert [row.text for row in cleaned_rows] == reference_clean_texts(texts)


@pytest.mark.parametrize("crowded", [False, True])
def test_long_line_in_two_distinct_texts_is_a_template(spark, monkeypatch, crowded):
    monkeypatch.setattr(
        line_templates,
        "hot_keys",
        lambda df, key: df.select(key).distinct().where(lit(crowded)),
    )
    long_line, short_line, duplicate_text = (
        " ".join(words(size, size)) for size in (51, 50, 60)
    )
    texts = [
        f"one\n{long_line}",
        f"{long_line}\ntwo",
        *(f"{unique_line}\n{short_line}" for unique_line in "abcd"),
        *[duplicate_text] * 3,
    ]
    texts.append(long_line.rpartition(" ")[0] + " edited")
    docs_df = create_texts_df(spark, texts)
    assert [row.text for row in collect_sorted_by_id(drop_template_lines(docs_df))] == [
        texts[0],
        "two",
        *texts[2:],
    ]
    assert collect_sorted_rows(recurring_templates(docs_df)) == [(long_line, 2, 0)]


def test_preserves_null_ids_duplicate_ids_and_extra_columns(spark):
    rows = [
        (None, "menu\na"),
        (1, "menu\nb"),
        (1, "menu\nb"),
        (1, "c\nmenu"),
        (2, None),
    ]
    docs_df = create_df(spark, rows, TEXT_SCHEMA).withColumns(
        {"key": lit(7), "spans": lit(8)}
    )
    rules = TemplateRules(min_documents=3, keep_first=False)
    assert collect_sorted_rows(
        drop_template_lines(docs_df, rules, count_as="spans")
    ) == [
        (1, "b", 7, 1),
        (1, "b", 7, 1),
        (1, "c", 7, 1),
        (2, None, 7, 0),
        (None, "a", 7, 1),
    ]


def test_copies_from_preserves_near_duplicate_content_but_drops_boilerplate(
    spark, as_if_large
):
    original, near_duplicates = make_near_duplicates(12)
    footer = "Share this story with a friend"
    quoted_line = original.partition("\n")[0]
    first_text = f"{prose('first', 200)}\n{footer}"
    quoting_text = prose("quoting", 200)
    texts = [
        first_text,
        *(f"{text}\n{footer}" for text in near_duplicates),
        f"{quoted_line}\n{quoting_text}",
        *EDGE_CASE_TEXTS,
    ]
    cleaned_df = drop_template_lines(
        create_texts_df(spark, texts), TemplateRules(copies_from=0.5)
    )
    assert [row.text for row in collect_sorted_by_id(cleaned_df)] == [
        first_text,
        *near_duplicates,
        quoting_text,
        *EDGE_CASE_TEXTS,
    ]


def test_copies_from_requires_keep_first():
    with pytest.raises(ValueError, match="keep_first"):
        TemplateRules(keep_first=False, copies_from=0.5)
