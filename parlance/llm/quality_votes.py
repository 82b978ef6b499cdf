"""Quality rules as weak supervision.

Each rule votes that a document is good, votes that it is bad, or abstains.
Nobody tells which rules are right: expectation-maximisation estimates their
accuracies from how they agree over the whole corpus. A document's posterior
probability of being good then decides, instead of demanding that it pass every
rule. Everything runs as built-in functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlance.llm.columns import WORD, let, without, words

SYMBOLS = "#*$%&|<>"


def repeated_words(word_list: Column) -> Column:
    """Words inside three-word windows that occur at least twice, the first time included."""
    def count(ws: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.greatest(F.size(ws) - 3, F.lit(0))), lambda i: F.struct(
            F.xxhash64(F.get(ws, i), F.get(ws, i + 1), F.get(ws, i + 2)).alias("hash"), i.alias("at")))
        # Equal windows stand side by side once sorted.
        twice = let(F.sort_array(windows), lambda s: F.filter(s, lambda x, i: (
            (F.get(s, i - 1)["hash"] == x["hash"]) | (F.get(s, i + 1)["hash"] == x["hash"]))))
        places = F.sort_array(F.transform(twice, lambda x: x["at"]))
        zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(places, zero, lambda done, at: F.struct(
            (at + 3).alias("end"), (done["n"] + at + 3 - F.greatest(done["end"], at)).alias("n")),
            lambda done: done["n"])
    return F.when(F.size(word_list) < 4, F.lit(0)).otherwise(count(word_list)).cast("long")


def text_measures(text: Column) -> Column:
    """Counts that the rules look at, as one struct; all zero for null and empty texts."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    capitals = F.regexp_count(text, F.lit("[A-Z]")).cast("long")

    def measure(ws: Column) -> Column:
        return F.struct(
            F.size(ws).cast("long").alias("n_words"),
            F.length(F.array_join(ws, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(without(text, SYMBOLS))).cast("long").alias("n_symbols"),
            let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
            repeated_words(ws).alias("n_repeat_words"),
            F.size(F.array_distinct(ws)).cast("long").alias("n_distinct"),
            capitals.alias("n_capitals"),
            F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\p{N}\s]")).cast("long").alias("n_marks"))
    return let(words(text), measure)


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def votes(m: Column) -> dict[str, Column]:
    """Every rule's vote on the measures ``m``: 1 good, -1 bad, 0 abstains."""
    n = F.greatest(m["n_words"], F.lit(1))
    long_enough = m["n_words"] >= 50
    return {
        "symbols": _vote(m["n_symbols"] * 100 > n * 30, m["n_symbols"] * 100 < n * 5),
        "marks": _vote(m["n_marks"] * 100 > m["word_chars"] * 8, m["n_marks"] * 100 < m["word_chars"] * 5),
        "word_length": _vote((m["word_chars"] < n * 2) | (m["word_chars"] > n * 12),
                             m["word_chars"].between(n * 3, n * 9)),
        "capitals": _vote(m["n_capitals"] * 100 > m["word_chars"] * 30, m["n_capitals"] * 100 < m["word_chars"] * 10),
        "repeats": _vote(m["n_repeat_words"] * 100 > n * 30, m["n_repeat_words"] * 100 < n * 15),
        "lines": _vote(m["n_dup_lines"] * 100 > n * 3, m["n_dup_lines"] == 0),
        "vocabulary": _vote(long_enough & (m["n_distinct"] * 100 < n * 10),
                            m["n_distinct"] * 100 > F.least(n * 30, F.lit(30_000))),
    }


@dataclass(frozen=True)
class VoteModel:
    """The share of good documents and each rule's accuracy on either class.

    ``on_good`` and ``on_bad`` hold, by rule, how often a vote on a good or a bad
    document is right. They differ: a rule for one kind of flaw passes most bad
    documents, but seldom blames a good one.
    """

    good: float
    on_good: dict[str, float]
    on_bad: dict[str, float]

    def posterior(self, vote: dict[str, Column]) -> Column:
        """Probability that a document is good, given its votes."""
        odds = F.lit(log(self.good / (1 - self.good)))
        for name, right in self.on_good.items():
            caught = self.on_bad[name]
            odds = odds + (F.when(vote[name] > 0, log(right / (1 - caught)))
                           .when(vote[name] < 0, log((1 - right) / caught)).otherwise(0.0))
        return 1 / (1 + F.exp(-odds))


def _inside(share: float | None, low: float, high: float, otherwise: float) -> float:
    return otherwise if share is None else min(max(share, low), high)


def measure_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Append ``quality``, the measures that the rules look at; a column of that name is replaced."""
    kept = [docs[c] for c in docs.columns if c.lower() != "quality"]
    # A generated column can't be pulled apart by later filters and computed again.
    return docs.select(*kept, F.explode_outer(F.array(text_measures(docs[text_col]))).alias("quality"))


def fit_votes(measured: DataFrame, rounds: int = 12) -> VoteModel:
    """Estimate the accuracies from all measured documents by expectation-maximisation.

    Only the number of documents for each combination of votes is kept, at most
    three to the power of the number of rules. The starting values, with rules that
    hardly ever blame a good document, tell the good class from the bad one. From
    there a rule that misfires may fall to an accuracy of a half on good documents,
    so that it can't outvote the others. Without documents the starting values hold.
    """
    names = list(votes(F.col("m")))
    patterns = (measured.select(*[v.alias(k) for k, v in votes(F.col("quality")).items()])
                .groupBy(*names).count().coalesce(1).checkpoint())
    model = VoteModel(0.8, dict.fromkeys(names, 0.98), dict.fromkeys(names, 0.4))
    for _ in range(rounds):
        p = model.posterior({k: F.col(k) for k in names})
        weight = {"good": p * F.col("count"), "bad": (1 - p) * F.col("count")}

        def share(k: str, of: str, right: int) -> Column:
            """Of the votes that rule ``k`` gives documents of one class, how many are right."""
            return F.try_divide(F.sum(F.when(F.col(k) == right, weight[of]).otherwise(0.0)),
                                F.sum(F.when(F.col(k) != 0, weight[of]))).alias(f"{k} {of}")

        new = patterns.agg((F.sum(weight["good"]) / F.sum("count")).alias("share"),
                           *[share(k, "good", 1) for k in names], *[share(k, "bad", -1) for k in names]).first()
        model = VoteModel(_inside(new["share"], 0.5, 0.99, model.good),
                          {k: _inside(new[f"{k} good"], 0.5, 0.999, model.on_good[k]) for k in names},
                          {k: _inside(new[f"{k} bad"], 0.1, 0.98, model.on_bad[k]) for k in names})
    return model


def judge_quality(measured: DataFrame, model: VoteModel, least: float = 0.5) -> DataFrame:
    """Add ``base_failed``, ``posterior`` and ``kept`` to the measures in ``quality``.

    A document with fewer than 50 words, or with over half of them in repeated
    windows, always fails; null and empty texts do. The others are kept if their
    posterior is at least ``least``.
    """
    m = F.col("quality")
    failed = (m["n_words"] < 50) | (m["n_repeat_words"] * 100 > m["n_words"] * 50)
    posterior = model.posterior(votes(m))
    return measured.withColumn("quality", m.withField("base_failed", failed).withField("posterior", posterior)
                               .withField("kept", ~failed & (posterior >= least)))
