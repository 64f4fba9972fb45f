"""Tell random strings from ordinary identifiers by two Markov chains over their characters.

Each chain knows how likely one character is to follow another. The logarithm of the ratio between a
token's likelihoods under the two is positive where the random chain explains it better. Counting
and scoring use built-in functions only, and the model's size is fixed by its alphabet.
"""

import json
from math import log
from string import ascii_letters, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    initcap,
    inline,
    instr,
    lit,
    pmod,
    regexp_extract_all,
    replace,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
)

from martwright.llm.documents import bounded_sample
from martwright.operators.frames import with_columns_evaluated_once
from martwright.sources.scratch import keeps_only_result, materialize

# State 0 stands for the start of a token and for any character that is not listed here.
ALPHABET = ascii_letters + digits + "+/_.=-"
_NUM_STATES = len(ALPHABET) + 1
# What is added to every count, so that no transition is impossible.
SMOOTHING = 0.5

# Words that are common in identifiers, for corpora whose prose has few of them.
IDENTIFIER_WORDS = """
    abstract access account adapter add address api application array async attribute auth base
    buffer builder cache callback channel check class client column command component config
    connection content context controller count create current data database default delete
    description directory document element enable entity environment error event exception factory
    field file filter format from function get group handler header helper http id image index info
    initialize input instance interface internal item java key layout length library list listener
    load local manager map max message method model module name network node number object option
    output package page parameter parse password path policy position process property provider
    query read request resource response result return secret server service session set settings
    size source src state status storage stream string system table target template test text
    thread time to token transaction type update url user util validate value version view window
    with write
""".split()


class CharacterModel(NamedTuple):
    """The log-likelihood ratio of each transition, at ``state * states + next state``."""

    log_ratios: list[float]


def fit_character_model(samples: DataFrame) -> CharacterModel:
    """Train on every ``token`` with its boolean ``is_random``. Rows with a null teach nothing.

    Without any samples the chains are equal, and every token scores 0.
    """
    counts = {label: [SMOOTHING] * _NUM_STATES**2 for label in (True, False)}
    steps = samples.dropna(subset=["token", "is_random"]).select(
        "is_random", explode(_transition_indices("token")).alias("transition")
    )
    for is_random, transition, count in steps.groupBy(steps.columns).count().collect():
        counts[is_random][transition] += count

    def log_likelihoods(table: list[float]) -> list[float]:
        totals = [
            sum(table[start : start + _NUM_STATES])
            for start in range(0, len(table), _NUM_STATES)
        ]
        return [
            log(count / totals[index // _NUM_STATES])
            for index, count in enumerate(table)
        ]

    random = log_likelihoods(counts[True])
    ordinary = log_likelihoods(counts[False])
    return CharacterModel(
        [round(one - other, 3) for one, other in zip(random, ordinary)]
    )


def log_likelihood_ratio(token: Column | str, model: CharacterModel) -> Column:
    """By how many nats the whole token is likelier to be random than ordinary. Null stays null."""
    table = from_json(lit(json.dumps(model.log_ratios)), "array<double>")
    return aggregate(
        _transition_indices(token), lit(0.0), lambda nats, step: nats + table[step]
    )


@keeps_only_result
def labelled_tokens(
    docs: DataFrame, max_documents: int = 1_000, max_phrases: int = 10_000
) -> DataFrame:
    """Samples for :func:`fit_character_model`, for a corpus that comes without any.

    At most ``max_phrases`` runs of three plain words, from at most ``max_documents`` documents, are
    written as identifiers in the usual styles, and so are runs of ``PROGRAM_WORDS``. The hash of
    each run, in the usual encodings of keys, gives the random strings.
    """
    chosen = broadcast(bounded_sample(docs.select("doc_id"), "doc_id", max_documents))
    word = r"[A-Za-z][a-z]{1,23}"
    runs = regexp_extract_all(
        "text", lit(rf"(?<!\S){word} {word} {word}(?![^\s.,])"), 0
    )
    prose = docs.join(chosen, "doc_id", "left_semi").select(
        explode(runs).alias("phrase")
    )
    vocabulary = split(lit(" ".join(IDENTIFIER_WORDS)), " ")
    drawn = (vocabulary[pmod(F.hash("id", lit(n)), size(vocabulary))] for n in range(3))
    program = docs.sparkSession.range(0, 20 * len(IDENTIFIER_WORDS), numPartitions=1)
    phrases = bounded_sample(
        materialize(prose.distinct()), "phrase", max_phrases
    ).union(program.select(concat_ws(" ", *drawn)))
    samples = [
        struct(token.alias("token"), lit(is_random).alias("is_random"))
        for is_random, tokens in (
            (False, _synthetic_identifiers()),
            (True, _synthetic_keys()),
        )
        for token in tokens
    ]
    hashed = with_columns_evaluated_once(phrases, hash=sha2("phrase", 256))
    return hashed.select(inline(array(*samples)))


def _synthetic_identifiers() -> list[Column]:
    def joined(words: Column, separator: str) -> Column:
        return replace(words, lit(" "), lit(separator))

    lower = F.lower("phrase")
    upper = F.upper("phrase")
    capitalized = initcap("phrase")
    number = pmod(F.hash("phrase"), lit(40))
    return [
        *(joined(lower, separator) for separator in ("", "_", "-", ".", "/")),
        *(joined(upper, separator) for separator in ("", "_")),
        *(joined(capitalized, separator) for separator in ("", "_", "-", "/")),
        concat(joined(capitalized, ""), number.cast("string")),
        concat_ws(
            "_", joined(lower, "_"), concat(lit("v"), (number % 10).cast("string"))
        ),
        concat_ws("-", joined(lower, "-"), (number + 1990).cast("string")),
    ]


def _synthetic_keys() -> list[Column]:
    base64 = F.base64(unhex("hash"))
    plain = translate(base64, "+/=", "")
    hexadecimal = [col("hash"), F.upper("hash")]
    return [
        *hexadecimal,
        base64,
        translate(base64, "+/=", "-_"),
        F.upper(plain),
        F.lower(plain),
    ]


def _transition_indices(token: Column | str) -> Column:
    """The index of each character of the token together with the one before it."""

    def state(pair: Column, position: int) -> Column:
        return instr(lit(ALPHABET), substring(pair, position, 1))

    pairs = regexp_extract_all(concat(lit(" "), token), lit(r"(?s)(?=(..))."), 1)
    return transform(pairs, lambda pair: state(pair, 1) * _NUM_STATES + state(pair, 2))
