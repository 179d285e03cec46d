"""Mixing a corpus to target token shares of its domains, with soft domain membership.

A classifier learned from a labelled table gives every document a probability for each domain.
Each document then gets a nonnegative rate (how often it should occur), fitted by least squares so
that the expected tokens of each domain meet their targets. The fit is projected gradient descent
from rates of one: each step asks Spark for the domains' expected tokens under the current rates
(one small row) and moves all rates by the same rule, so that a rate is a plain expression of a
document's probabilities and the steps so far.

The classifier is naive Bayes over the labelled texts' most frequent words (a table of at most
VOCABULARY rows, which is broadcast). Null and empty texts have no tokens; their probabilities are
the domains' shares. Labels outside the targets are not learned from. Repeated rows are separate
documents. Only DataFrame functions are used.
"""

from __future__ import annotations

import warnings
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.common import saved

#: A word is used if it makes up at least this part (one in so many) of all labelled words,
#: which at most this many words can.
VOCABULARY = 10_000


def _words(text: str) -> Column:
    """Words of a text, cut at spaces and line ends."""
    return F.filter(F.split(F.translate(F.lower(F.coalesce(text, F.lit(""))), "\n\t\r", "   "), " ", -1), lambda w: w != "")


def fit(labelled: DataFrame, domains: list[str], text: str = "text", label: str = "domain", texts: int = 5_000) -> DataFrame:
    """word and, for each domain, the log-probability d0, d1, ... of the word; the row of the null word holds the domains' own.

    About texts different texts of each domain are used, drawn by a hash of the text. A domain
    without any can't be recognised, so that its share is out of reach: a warning names it.
    """
    rows = labelled.filter(F.col(label).isin(domains)).select(F.col(text).alias("text"), F.col(label).alias("domain"))
    part = F.pmod(F.xxhash64("text", F.lit("sample")), 1_000_000) / 1e6
    sizes = {r["domain"]: r for r in rows.groupBy("domain").agg(F.approx_count_distinct("text").alias("different"), F.count("*").alias("n")).collect()}
    if missing := set(domains) - set(sizes):
        warnings.warn(f"no labelled texts for {', '.join(sorted(missing))}: these shares can't be reached", stacklevel=2)
    chance = F.lit(0.0)
    for name, size in sizes.items():
        chance = F.when(F.col("domain") == name, texts / max(1, size["different"])).otherwise(chance)
    drawn = rows.filter(part < chance).distinct()
    counts = [F.sum(F.when(F.col("domain") == d, 1.0).otherwise(0.0)).alias(f"d{i}") for i, d in enumerate(domains)]
    seen = drawn.select("domain", F.explode(_words("text")).alias("word")).groupBy("word").agg(F.count("*").alias("n"), *counts)
    seen = saved(seen, "words")
    total = seen.agg(*(F.sum(f"d{i}").alias(f"d{i}") for i in range(len(domains))), F.sum("n").alias("n")).first()
    seen = seen.filter(F.col("n") * VOCABULARY >= (total["n"] or 0))
    own = [sizes[d]["n"] if d in sizes else 0 for d in domains]
    logs = [F.log((F.col(f"d{i}") + 0.5) / F.lit((total[i] or 0.0) + 0.5 * VOCABULARY)).alias(f"d{i}") for i in range(len(domains))]
    prior = [F.log(F.lit(own[i] + 1.0) / F.lit(sum(own) + len(domains))).alias(f"d{i}") for i in range(len(domains))]
    return seen.select("word", *logs).union(seen.sparkSession.range(1).select(F.lit(None).cast("string"), *prior))


def memberships(docs: DataFrame, model: DataFrame, domains: list[str], keys: list[str], text: str = "text") -> DataFrame:
    """keys, tokens, and p0, p1, ...: the probability of each domain, one row for each document."""
    names = [f"d{i}" for i in range(len(domains))]
    prior = model.filter("word IS NULL").first()
    rows = docs.select(F.monotonically_increasing_id().alias("_row"), *keys, _words(text).alias("words"))
    words = rows.select("_row", *keys, F.size("words").alias("tokens"), F.explode_outer("words").alias("word"))
    met = words.join(F.broadcast(model.filter("word IS NOT NULL")), "word", "left")
    logs = met.groupBy("_row", *keys, "tokens").agg(*(F.sum(n).alias(n) for n in names))
    logs = logs.select(*keys, F.col("tokens").cast("double").alias("tokens"), *((F.coalesce(n, F.lit(0.0)) + F.lit(prior[n])).alias(n) for n in names))
    top = F.greatest(*names) if len(names) > 1 else F.col(names[0])
    weights = logs.select("*", *(F.exp(F.col(n) - top).alias(f"e{i}") for i, n in enumerate(names)))
    whole = reduce(Column.__add__, (F.col(f"e{i}") for i in range(len(names))))
    return weights.select(*keys, "tokens", *((F.col(f"e{i}") / whole).alias(f"p{i}") for i in range(len(names))))


def _dot(row: list[float]) -> Column:
    return reduce(Column.__add__, (F.col(f"p{i}") * F.lit(float(x)) for i, x in enumerate(row)))


def rates(
    docs: DataFrame, labelled: DataFrame, targets: dict[str, float], keys: list[str], text: str = "text", label: str = "domain", steps: int = 40, precision: float = 1e-3
) -> DataFrame:
    """keys, tokens, the domains' probabilities (p0, p1, ... in the order of targets) and the rate.

    targets: the share of tokens that each domain should have. The corpus grows just enough that no
    domain has to lose tokens.
    """
    domains = list(targets)
    members = saved(memberships(docs, fit(labelled, domains, text, label), domains, keys, text), "memberships")

    def expected(rate: Column) -> list[float]:
        """Tokens of each domain under the rates."""
        sums = (F.sum(F.col("tokens") * F.col(f"p{i}") * rate) for i in range(len(domains)))
        return [x or 0.0 for x in members.agg(*sums).first()]

    rate = F.lit(1.0)
    now = before = expected(rate)
    share = [s / sum(targets.values()) for s in targets.values()]
    size = max((b / s for b, s in zip(before, share, strict=True) if s), default=0.0)
    goal = [s * size for s in share]
    for _ in range(steps):
        missing = [(g - n) / b if b else 0.0 for g, n, b in zip(goal, now, before, strict=True)]
        if max(map(abs, missing), default=0.0) < precision:
            break
        # Scaled by the domains' own tokens, the least squares problem has a largest curvature of one.
        rate = F.greatest(F.lit(0.0), rate + _dot(missing))
        now = expected(rate)
    return members.withColumn("rate", rate)


def mixed(docs: DataFrame, rated: DataFrame, key: str) -> DataFrame:
    """The documents, each as often as its rate says; fractions are decided by a hash of the key.

    Documents that share a key, or have none, share the largest of their rates.
    """
    chance = F.pmod(F.xxhash64(key, F.lit("mix")), 1_000_000) / 1e6
    copies = rated.select(F.col(key).alias("rated"), F.floor(F.col("rate") + chance).cast("int").alias("copies")).groupBy("rated").agg(F.max("copies").alias("copies"))
    met = docs.select(F.col(key).alias("key"), F.struct("*").alias("doc")).join(copies, F.col("key").eqNullSafe(F.col("rated"))).filter("copies > 0")
    return met.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
