"""Quality filtering by weak supervision instead of all-must-pass rules.

Each rule looks at one property of a text and votes good, bad or abstains.
Expectation-maximisation over the vote patterns of the whole corpus estimates
how accurate each rule is, without labels, and a text's verdict is its
posterior probability of being good. Everything on the rows runs as Spark SQL
expressions; only the table of distinct vote patterns (at most four to the
power of the number of rules) is collected.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.session import data_path, materialize

WORD = r"[^ \t\n\x0B\f\r]+"
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

ABSTAIN, GOOD, BAD, CLEARLY_BAD = range(4)
# First belief: how often a rule votes good, bad and clearly bad on good texts and on junk.
FIRST_RATES = ((0.98, 0.0195, 0.0005), (0.6, 0.2, 0.2))
# Probability of a good text without a bad vote, with one, and with one that is clear.
LONE = (0.99, 0.8, 0.05)


def text_measures(text: Column) -> dict[str, Column]:
    """Counts over one whole text: words, their characters, symbols, repeated lines and words.

    ``n_dup_lines`` counts lines that hold a word and equal an earlier line;
    ``n_repeat_words`` counts the words that lie in a three-word window found
    at least twice in the text, the first time included.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    return {
        "_words": F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
        "word_chars": F.length(F.translate(text, SPACES, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_upper": F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "")),
        "n_marks": F.length(F.regexp_replace(text, r"[^\p{P}\p{S}]+", "")),
        "n_lines": F.size(lines),
    }


# Window starts whose three words are found again elsewhere in the text: equal
# windows are neighbours once sorted by hash. Each start covers three words.
_REPEATED_STARTS = """
filter(transform(_sorted, (w, i) -> if(
    (i > 0 and w.h = _sorted[i - 1].h) or (i + 1 < size(_sorted) and w.h = _sorted[i + 1].h), w.p, null)),
  p -> p is not null)"""


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns of :func:`text_measures`, ``n_words`` and ``n_repeat_words``."""
    df = docs.withColumns(text_measures(F.col(text)))
    df = df.withColumn("n_words", F.size("_words").cast("long"))
    df = df.withColumn("n_distinct", F.size(F.array_distinct("_words")))
    df = df.withColumn("_sorted", F.expr(
        "array_sort(if(size(_words) < 3, array(), transform(sequence(0, greatest(size(_words) - 3, 0)), "
        "i -> struct(xxhash64(_words[i], _words[i + 1], _words[i + 2]) as h, i as p))))"))
    df = df.withColumn("_starts", F.expr(f"array_sort({_REPEATED_STARTS})"))
    df = df.withColumn("n_repeat_words", F.expr(
        "cast(aggregate(_starts, struct(0 as n, -1 as upto), (a, p) -> "
        "struct(a.n + p + 2 - greatest(a.upto, p - 1) as n, p + 2 as upto), a -> a.n) as long)"))
    return df.drop("_words", "_sorted", "_starts")


def rule_votes() -> dict[str, Column]:
    """The rules over measured columns: each votes good, bad or clearly bad, or abstains in between.

    A rule looks at one property: symbols, punctuation, capitals, repeated
    phrases, repeated lines, few different words, and very short or long words.
    """
    def judge(value: Column, usual: float, limit: float, clear: float) -> Column:
        return F.when(value > clear, CLEARLY_BAD).when(value > limit, BAD).when(value <= usual, GOOD).otherwise(ABSTAIN)

    words, chars = (F.greatest(F.col(c), F.lit(1)) for c in ("n_words", "word_chars"))
    length = F.col("word_chars") / words
    return {
        "symbols": judge(F.col("n_symbols") / words, 0.01, 0.1, 0.3),
        "punctuation": judge(F.col("n_marks") / chars, 0.05, 0.08, 0.2),
        "capitals": judge(F.col("n_upper") / chars, 0.06, 0.3, 0.6),
        "repeats": judge(F.col("n_repeat_words") / words, 0.1, 0.3, 0.6),
        "lines": judge(F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)), 0.1, 0.3, 0.6),
        "variety": F.when(words < 20, ABSTAIN).otherwise(judge(1 - F.col("n_distinct") / words, 0.6, 0.8, 0.9)),
        # Scripts without spaces have long words too, so length alone is hardly ever clear.
        "word_length": F.when(length < 2, BAD).otherwise(judge(length, 8, 14, 100)),
    }


@dataclass
class VoteModel:
    """The share of good texts, and how often each rule casts each vote on good texts (0) and on junk (1).

    A lone bad vote has no other to be checked against. It keeps the first
    belief (``LONE``): a bad vote is mostly a false alarm, a clearly bad one is
    right. A text without bad votes is good.
    """

    good_share: float
    rates: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability of a good text for each row of votes."""
        rules = np.arange(votes.shape[1])
        odds = np.log(self.rates[1, rules, votes] / self.rates[0, rules, votes]).sum(1)
        learned = 1 / (1 + np.exp(np.clip(odds, -500, 500)) * (1 - self.good_share) / self.good_share)
        clear = (votes == CLEARLY_BAD).any(1)
        return np.choose(np.minimum((votes >= BAD).sum(1), 2),
                         [np.full(len(votes), LONE[0]), np.where(clear, LONE[2], LONE[1]), learned])

    def accuracies(self) -> np.ndarray:
        """How likely each rule is right when it votes, for good texts and junk alike."""
        return (self.rates[0, :, GOOD] + self.rates[1, :, BAD:].sum(1)) / 2

    def p_good(self, votes: list[Column]) -> Column:
        """:meth:`posterior` as an expression over vote columns."""
        logs = np.log(self.rates[1] / self.rates[0])
        odds = sum((F.array(*map(F.lit, own.tolist()))[vote] for own, vote in zip(logs, votes, strict=True)),
                   F.lit(math.log((1 - self.good_share) / self.good_share)))
        n_bad = sum(((vote >= BAD).cast("int") for vote in votes), F.lit(0))
        return (F.when(n_bad == 0, LONE[0]).when(n_bad > 1, 1 / (1 + F.exp(odds)))
                .when(F.greatest(*votes) == CLEARLY_BAD, LONE[2]).otherwise(LONE[1]))


def estimate_votes(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> VoteModel:
    """Expectation-maximisation over distinct rows of votes and how many texts have each.

    Learns the share of good texts and every rule's rates of votes. Abstaining
    says nothing. No rule gets to be less accurate than a guess: it votes bad
    on junk at least as often as on good texts.
    """
    model = VoteModel(0.9, np.repeat(np.array([[1, *FIRST_RATES[0]], [1, *FIRST_RATES[1]]])[:, None], votes.shape[1], 1))
    for _ in range(rounds):
        good = model.posterior(votes)
        weight = np.stack([good, 1 - good]) * counts
        cast = np.stack([weight @ (votes == v) for v in (GOOD, BAD, CLEARLY_BAD)], axis=2) + np.array(FIRST_RATES)[:, None]
        rates = cast / cast.sum(2, keepdims=True)
        guess = rates[1, :, 0] > rates[0, :, 0]
        rates[:, guess] = rates[:, guess].mean(0)
        total = weight.sum(1) + [0.9, 0.1]
        model = VoteModel(total[0] / total.sum(), np.concatenate([np.ones((2, votes.shape[1], 1)), rates], axis=2))
    return model


def quality_posterior(docs: DataFrame, text: str = "text") -> DataFrame:
    """Measures of each row and ``p_good``, the probability that the rules' votes come from a good text.

    Returns the columns of ``docs`` but the text, and those two kinds. A null
    text is an empty one. Column names of the measures must be free in
    ``docs``. The votes' weights are learned from all rows.
    """
    rules = rule_votes()
    scored = materialize(measured(docs, text).drop(text), "text-measures")
    patterns = scored.select(*(v.alias(k) for k, v in rules.items())).groupBy(*rules).count().collect()
    table = np.array(sorted(tuple(r) for r in patterns), np.int64).reshape(-1, len(rules) + 1)
    return scored.withColumn("p_good", estimate_votes(table[:, :-1], table[:, -1]).p_good(list(rules.values())))


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every row of ``documents``.

    ``base_failed`` marks texts under 50 words or with over half their words
    in repeated windows; they are never kept, whatever the votes say.
    """
    docs = spark.read.parquet(data_path(data_dir, "documents")).select("doc_id", "text")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (quality_posterior(docs).withColumn("base_failed", failed)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & (F.col("p_good") >= 0.5)).alias("kept"), "p_good"))
