"""All keys and passwords in these tests are fake."""

import re
from hashlib import sha256
from math import log
from random import Random
from string import ascii_letters, ascii_uppercase, digits

import pytest
from pyspark.sql.functions import lit

from martwright.llm.character_model import (
    ALPHABET,
    fit_character_model,
    labelled_tokens,
    log_likelihood_ratio,
)
from martwright.llm.queries import read_corpus_table, secret_spans
from martwright.llm.secret_scan import find_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    collect_sorted_by_id,
    prose,
    create_texts_df,
    write_corpus,
)
from tests.support import create_df, collect_sorted_rows

SECRET_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
)
IDENTIFIERS = """
    AbstractSingletonProxyFactoryBean get_customer_invoice_total MAXIMUM_RETRY_ATTEMPTS_ALLOWED
    internationalization src/main/resources/application how-to-bake-sourdough-bread-2021
    onActivityResultCallback XMLHttpRequestEventTarget Donaudampfschifffahrtsgesellschaft
    ------------------------ 000000000000000000000000 test_parses_version_2_headers
""".split()


def reference_secret_spans(text: str) -> list[str]:
    assignments = re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.I | re.A)
    candidates = [
        *((*match.span(), "assign", 8) for match in assignments if len(match[2]) >= 8),
        *(
            (*match.span(), "access", 16)
            for match in re.finditer("AKIA[A-Z0-9]+", text)
        ),
        *((*match.span(), "hex", 32) for match in re.finditer("[0-9a-f]+", text)),
    ]
    candidates.sort(key=lambda span: span[0])
    return [
        f"{kind}:{start}:{end}"
        for start, end, kind, min_length in candidates
        if end - start >= min_length
    ]


@pytest.fixture(scope="module")
def model(spark, sample):
    return fit_character_model(labelled_tokens(read_corpus_table(spark, sample)))


def test_known_secret_types_match_reference_regexes(spark, sample, tmp_path):
    fragments = [
        "token",
        "API_Key",
        "ſecret",
        "passwd",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
        "é",
        ".",
    ]
    fragments += ["AKIA", "MADEUP", "0123456789abcdef", "abcd", "x"]
    rng = Random(0)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=secret = abcdefgh",
        "f" * 32,
        "f" * 31,
        "AKIA" + "X" * 12,
    ]
    texts += [
        f"{prose('long', 50_000)} token='{'ab12' * 10}'",
        "secret=12345678 " * 5000,
    ]
    texts += [row.text for row in read_corpus_table(spark, sample).collect()]
    rows = collect_sorted_by_id(
        secret_spans(spark, write_corpus(tmp_path, documents=enumerate(texts)))
    )
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        expected_spans = reference_secret_spans(text or "")
        expected_counts = [
            sum(kind in span for span in expected_spans)
            for kind in ("assign", "access", "hex")
        ]
        assert [row.n_assign, row.n_access, row.n_hex] == expected_counts
        assert row.base_sha256 == sha256(",".join(expected_spans).encode()).hexdigest()
        assert re.findall(r"(?:assign|access|hex)[:\d]+", row.spans) == expected_spans


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    texts = ["😀 Token = 'abcdefgh'", "password=abcdefg", "api_key:" + "f" * 32]
    expected_spans = ["assign:2:19", "", "assign:0:40,hex:8:40"]
    rows = collect_sorted_by_id(
        secret_spans(spark, write_corpus(tmp_path, documents=enumerate(texts)))
    )
    assert [row.n_assign for row in rows] == [1, 0, 1]
    assert [row.base_sha256 for row in rows] == [
        sha256(spans.encode()).hexdigest() for spans in expected_spans
    ]
    assert rows[0].spans == expected_spans[0]


def test_detects_unseen_keys_but_not_unseen_identifiers(spark, model):
    rng = Random(1)
    alphabets = [
        ascii_letters + digits,
        ascii_uppercase + digits,
        ascii_letters + digits + "+/",
    ]
    keys = ["".join(rng.choices(alphabet, k=28)) for alphabet in alphabets * 40]
    docs_df = create_texts_df(spark, (f"é {token}." for token in keys + IDENTIFIERS))
    detections = find_secrets(docs_df, model).collect()
    assert {(row.kind, row.start, row.end) for row in detections} == {("random", 2, 30)}
    assert all(row.doc_id < len(keys) for row in detections)
    assert len(detections) >= 0.97 * len(keys)


def test_score_is_log_likelihood_ratio_of_markov_chains(spark):
    rows = [("ab", True), ("ab", True), ("aa", False), (None, True), ("zz", None)]
    samples_df = create_df(spark, rows, "token string, is_random boolean")
    smoothing_mass = 0.5 * (len(ALPHABET) + 1)
    p_random = (2.5 / (2 + smoothing_mass)) ** 2
    p_ordinary = 1.5 / (1 + smoothing_mass) * 0.5 / (1 + smoothing_mass)
    score = samples_df.select(
        log_likelihood_ratio("token", fit_character_model(samples_df))
    ).first()[0]
    assert score == pytest.approx(log(p_random / p_ordinary), abs=0.01)
    assert set(fit_character_model(samples_df.limit(0)).log_ratios) == {0}


def test_deduplicates_rows_and_handles_empty_input(spark, model, tmp_path):
    text = "secret=abcdefgh; secret=ijklmnop"
    rows = [(1, text), (1, text), (1, " " + text[:15]), (None, text[:15]), (2, None)]
    docs_df = create_df(spark, rows, TEXT_SCHEMA).withColumns(
        {"kind": lit(1), "hex": lit(2)}
    )
    secrets_df = find_secrets(docs_df, model).select("doc_id", "start", "end")
    assert collect_sorted_rows(secrets_df) == [
        (1, 7, 15),
        (1, 8, 16),
        (1, 24, 32),
        (None, 7, 15),
    ]
    assert secret_spans(spark, write_corpus(tmp_path)).collect() == []
