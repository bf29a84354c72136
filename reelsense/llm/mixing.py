"""Mixing documents so that domains reach target shares of all tokens.

A document belongs to domains softly: a classifier learnt from labelled
documents gives it a probability for each domain, and its tokens count toward
every domain by that probability.  Projected gradient steps then find a
nonnegative rate for each document such that the expected tokens of every domain
match its target.  A document's rate is the number of times it is used on
average; rates stay as near to 1 as the targets allow.

Probabilities are kept in whole percent.  Documents with the same percentages get
the same rate, so the steps run over sums for each combination of
percentages, of which there are at most as many as ways to split 100 among the
domains, whatever the size of the corpus.
"""

from __future__ import annotations

import warnings
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.llm.text import text_or_empty, words_of
from reelsense.session import materialize
from reelsense.sources.tables import read_table

MAX_TRAINING_DOCS = 3_000
WORD_FEATURES = 1 << 10
STEPS = 40
HEADROOM = 1.02  # over the least total at which no domain shrinks, so that no document's rate falls below 1
CLOSE_ENOUGH = 1e-4  # largest relative distance from a target

# Shares of all tokens wanted for each language of the corpus.
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.13}


def _words(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("doc_id"), words_of(text_or_empty(text_col)).alias("words"))


def domain_percentages(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       max_training_docs: int = MAX_TRAINING_DOCS) -> tuple[DataFrame, list[str]]:
    """``doc_id, tokens, percent`` of every document, and the domains that ``percent`` lists.

    ``labelled`` has ``doc_id, domain``; at most ``max_training_docs`` of its rows,
    chosen by a hash of the id, are learnt from.
    """
    chosen = materialize(labelled.where("doc_id IS NOT NULL AND domain IS NOT NULL").distinct()
                         .orderBy(F.xxhash64("doc_id"), "domain").limit(max_training_docs))
    domains = sorted(row["domain"] for row in chosen.select("domain").distinct().collect())
    words = _words(docs, id_col, text_col)
    tokens = F.size("words").cast("long").alias("tokens")
    if len(domains) < 2:
        return materialize(words.select("doc_id", tokens, F.array(*[F.lit(100)] * len(domains)).cast("array<int>").alias("percent"))), domains
    sample = docs.join(F.broadcast(chosen.select(F.col("doc_id").alias("chosen_id")).distinct()),
                       F.col(id_col) == F.col("chosen_id"), "left_semi")
    examples = materialize(_words(sample, id_col, text_col).join(F.broadcast(chosen), "doc_id")).cache()
    model = Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="counts", numFeatures=WORD_FEATURES),
        Normalizer(inputCol="counts", outputCol="features"),
        StringIndexer(inputCol="domain", outputCol="label", stringOrderType="alphabetAsc"),
        LogisticRegression(maxIter=30, regParam=1e-3),
    ]).fit(examples)
    examples.unpersist()
    scored = reduce(lambda df, stage: stage.transform(df), (model.stages[0], model.stages[1], model.stages[3]), words)
    percent = F.transform(vector_to_array("probability"), lambda p: F.round(100 * p).cast("int"))
    return materialize(scored.select("doc_id", tokens, percent.alias("percent"))), domains


def _weighed(numbers: list[float]) -> Column:
    """The dot product of a document's domain probabilities with ``numbers``."""
    return reduce(lambda a, b: a + b, (F.get("percent", i) * F.lit(x / 100) for i, x in enumerate(numbers)))


def fit_rates(percentages: DataFrame, domains: list[str], weights: dict[str, float],
              total_tokens: float | None = None) -> Column:
    """The rate of a document as an expression over its ``percent``.

    ``total_tokens`` defaults to a little over the least total at which no domain has
    to give up tokens.  Domains without any token keep none; domains without a weight are
    aimed at 0.  Each step lowers the squared distances from the targets, each
    divided by the domain's present size, which allows steps of length 1.  If the
    targets are out of reach, a warning gives the distances that remain.
    """
    cells = materialize(percentages.groupBy("percent").agg(F.sum("tokens").alias("tokens"))).cache()

    def totals(rate: Column) -> list[float]:
        sums = [F.sum(F.col("tokens") * F.get("percent", i) * rate) / 100 for i in range(len(domains))]
        return [value or 0.0 for value in cells.agg(*sums).first()]

    present = totals(F.lit(1.0))
    found = {d: weights.get(d, 0.0) for d, n in zip(domains, present) if n > 0}
    share = {d: w / (sum(found.values()) or 1.0) for d, w in found.items()}
    if total_tokens is None:
        total_tokens = HEADROOM * max((n / share[d] for d, n in zip(domains, present) if share.get(d)), default=0.0)
    targets = [share.get(d, 0.0) * total_tokens for d in domains]
    rate, reached = F.lit(1.0), present
    for _ in range(STEPS):
        if all(abs(now - goal) <= CLOSE_ENOUGH * max(goal, 1.0) for now, goal in zip(reached, targets)):
            break
        excess = [(now - goal) / n if n else 0.0 for now, goal, n in zip(reached, targets, present)]
        rate = F.greatest(F.lit(0.0), rate - _weighed(excess))
        reached = totals(rate)
    missed = {d: now / goal - 1 if goal else now for d, now, goal in zip(domains, reached, targets)
              if abs(now - goal) > CLOSE_ENOUGH * max(goal, 1.0)}
    if missed:
        warnings.warn(f"no rates reach the wanted shares; relative distance of each domain: {missed}", stacklevel=2)
    cells.unpersist()
    return rate


def mixing_rates(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], id_col: str = "doc_id",
                 text_col: str = "text", total_tokens: float | None = None) -> DataFrame:
    """How often each document is used: ``doc_id, domain, tokens, rate, copies``, one row per input row.

    ``domain`` is the likeliest one.  ``copies`` is the rate rounded up or down by a
    hash of the id, so that its mean is the rate and a rerun gives the same.  Null
    and empty texts have no tokens; without any labelled document every rate is 1.
    """
    percentages, domains = domain_percentages(docs, labelled, id_col, text_col)
    rate = fit_rates(percentages, domains, weights, total_tokens) if domains else F.lit(1.0)
    names = F.array(*map(F.lit, domains)) if domains else F.array(F.lit(None).cast("string"))
    likeliest = F.get(names, (F.array_position("percent", F.array_max("percent")) - 1).cast("int"))
    chance = F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit("copies")),
                    F.lit(1 << 30)) / (1 << 30)
    return (percentages.select("doc_id", likeliest.alias("domain"), "tokens", rate.alias("rate"))
            .withColumn("copies", F.floor(F.col("rate") + chance).cast("int")))


def mix(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], id_col: str = "doc_id",
        text_col: str = "text") -> DataFrame:
    """The documents with all their columns, each as many times as its ``copies`` say."""
    copies = mixing_rates(docs, labelled, weights, id_col, text_col).groupBy("doc_id").agg(F.max("copies").alias("n"))
    packed = docs.select(F.struct("*").alias("document"), F.col(id_col).alias("id"))
    return (packed.join(copies, packed.id.eqNullSafe(copies.doc_id)).where("n > 0")
            .select("document", F.explode(F.array_repeat(F.lit(0), F.col("n")))).select("document.*"))


def reviewed_languages(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, domain``: the language of documents that reviewers have labelled."""
    return docs.select("doc_id", F.col("lang").alias("domain")).join(labels.select("doc_id"), "doc_id", "left_semi")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates at which all documents give the wanted shares of languages."""
    docs = read_table(spark, data_dir, "documents")
    return mixing_rates(docs, reviewed_languages(docs, read_table(spark, data_dir, "labels")), LANGUAGE_WEIGHTS)
