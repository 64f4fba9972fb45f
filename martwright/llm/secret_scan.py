"""Detect credentials in text using known patterns and a ``CharacterModel`` for random tokens.

Only built-in functions are used. Spark's regex functions return matches without their offsets, so
each text is also split on the pattern, and offsets are computed as cumulative sums of the gap and
match lengths. Only those lengths are shuffled; the secret values never leave their task.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    concat,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
)

from martwright.llm.character_model import CharacterModel, log_likelihood_ratio
from martwright.llm.documents import text_hash
from martwright.operators.frames import with_columns_evaluated_once


class SecretRule(NamedTuple):
    """A regex rule whose capture ``group`` holds the secret.

    The group must end the match, and is reported only if it has at least ``min_length`` characters.
    """

    name: str
    pattern: str
    group: int
    min_length: int


KNOWN_SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    SecretRule("hex", r"[0-9a-f]{32,}", 0, 32),
)
# Matches any long token as a candidate for the model to classify. Allows trailing Base64 padding.
RANDOM_TOKEN_RULE = SecretRule(
    "random", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}", 0, 20
)
SECRET_RULES = (*KNOWN_SECRET_RULES, RANDOM_TOKEN_RULE)

# Separator lines and other filler also look unlike identifiers, but have few distinct characters.
MIN_DISTINCT_CHARACTERS = 6


def find_secrets(
    docs: DataFrame, model: CharacterModel, min_log_ratio: float = 10.0
) -> DataFrame:
    """Return one row per secret with ``doc_id``, ``kind``, ``start``, ``end`` and ``log_ratio``.

    Offsets are zero-based code points, with ``end`` exclusive. Matches of the same kind are
    leftmost and non-overlapping; matches of different kinds may overlap. A ``random`` token needs a
    log-likelihood ratio of at least ``min_log_ratio`` nats under the model, while the known kinds
    are reported regardless of score.

    The final column, ``match_start``, is the offset of the full match: the keyword for an
    assignment, and the same as ``start`` for the other kinds.

    Null and empty texts yield no rows. Duplicate rows are deduplicated, a null id is treated like
    any other id, and an id with several distinct texts gets the secrets from all of them.
    """
    texts = docs.select("doc_id", text_hash("text").alias("text_key"), "text")
    extracted = with_columns_evaluated_once(
        texts, **{rule.name: _extract_group(rule, 0) for rule in SECRET_RULES}
    )
    matches = extracted.select(
        "doc_id", "text_key", inline_outer(concat(*map(_find_matches, SECRET_RULES)))
    ).where(col("kind").isNotNull())
    secret = col("secret")
    has_diverse_chars = (
        size(array_distinct(split(secret, ""))) >= MIN_DISTINCT_CHARACTERS
    )
    is_random = (col("log_ratio") >= min_log_ratio) & has_diverse_chars
    is_known_kind = col("kind") != RANDOM_TOKEN_RULE.name
    is_secret = (length(secret) >= col("min_length")) & (is_known_kind | is_random)
    partition_cols = ["doc_id", "text_key", "kind"]
    end_offset = F.sum("advance").over(
        Window.partitionBy(*partition_cols).orderBy("number")
    )
    return (
        with_columns_evaluated_once(
            matches, log_ratio=log_likelihood_ratio(secret, model)
        )
        .withColumns({"counts": is_secret, "length": length(secret)})
        .drop("secret", "min_length")
        .distinct()
        .withColumn("end", end_offset)
        .where("counts")
        .withColumn("start", col("end") - col("length"))
        .withColumn("match_start", col("end") - col("match_length"))
        .select("doc_id", "kind", "start", "end", "log_ratio", "match_start")
    )


def _extract_group(kind: SecretRule, group: int) -> Column:
    return regexp_extract_all("text", lit(kind.pattern), group)


def _find_matches(kind: SecretRule) -> Column:
    """Return a rule's matches, each with its end offset in code points from the previous end.

    Most texts have no matches, and skip the extra regex passes for gaps and capture groups.
    """
    full_matches = col(kind.name)
    secrets = _extract_group(kind, kind.group) if kind.group else full_matches
    parts = arrays_zip(
        F.slice(split("text", kind.pattern), 1, size(full_matches)).alias("gap"),
        full_matches.alias("whole"),
        secrets.alias("secret"),
    )
    return transform(
        when(size(full_matches) > 0, parts).otherwise(array()),
        lambda part, index: struct(
            lit(kind.name).alias("kind"),
            index.alias("number"),
            (length(part.gap) + length(part.whole)).alias("advance"),
            length(part.whole).alias("match_length"),
            part.secret.alias("secret"),
            lit(kind.min_length).alias("min_length"),
        ),
    )
