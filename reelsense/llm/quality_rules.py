"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once for every document.  The ledger stores the
measurements and one bit for each failed rule; a policy is a named and versioned set of
rules, so judging a corpus by another policy, or asking what a rule alone
removes, reads the ledger and not the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.llm.text import once, text_or_empty, without_white_space, words_of
from reelsense.sources.tables import read_table

WINDOW = 8  # words in a window for repetition


@dataclass(frozen=True)
class Rule:
    name: str
    fails: str  # SQL condition over the measurements


# A rule's bit is its place in this list; append new rules, never reorder.
RULES = (
    Rule("few_words", "n_words < 20"),
    Rule("repeated_words", "100 * n_repeat_words > 30 * n_words"),
    Rule("many_symbols", "10 * n_symbols > word_chars"),
    Rule("repeated_lines", "10 * n_dup_lines > 3 * n_lines"),
    Rule("odd_word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
)

# Versions of each policy, oldest first.  A version never changes, so a verdict can be repeated; append new ones.
POLICIES = {
    "base": (("few_words", "repeated_words"),),
    "standard": (("few_words", "repeated_words", "many_symbols", "odd_word_length"),),
    # Good texts such as verse or tables can repeat many lines, so only this policy acts on them.
    "strict": (("few_words", "repeated_words", "many_symbols", "odd_word_length", "repeated_lines"),),
}


def policy_rules(policy: str, version: int | None = None) -> tuple[str, ...]:
    """The rules of a version of a policy, counted from 1; the latest by default."""
    versions = POLICIES[policy]
    if version is not None and not 1 <= version <= len(versions):
        raise ValueError(f"policy {policy!r} has no version {version}")
    return versions[(version or len(versions)) - 1]


def policy_mask(policy: str, version: int | None = None) -> int:
    """The bits of a policy's rules."""
    return sum(1 << i for i, rule in enumerate(RULES) if rule.name in policy_rules(policy, version))


def _paired(values: Column, apart: int) -> Column:
    """Hashes of each value with the one ``apart`` places on."""
    n = F.greatest(F.size(values) - apart, F.lit(0))
    return F.zip_with(F.slice(values, F.lit(1), n), F.slice(values, F.lit(apart + 1), n),
                      lambda a, b: F.xxhash64(a, b))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measurements of every whole text: ``doc_id, n_words, word_chars, n_symbols, n_lines, n_dup_lines,
    n_repeat_words``.

    A null text has no words.  ``n_repeat_words`` counts words inside windows of
    eight words that occur twice or more in the text.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))
    # Windows are hashed by doubling: pairs, then pairs of pairs, then eights.
    hashed = once(texts, hashes=F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w)))
    hashed = once(hashed, twos=_paired(F.col("hashes"), 1))
    hashed = once(hashed, fours=_paired(F.col("twos"), 2))
    hashed = once(hashed, windows=_paired(F.col("fours"), 4), lines=F.filter(
        F.split("text", "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]")))
    unique = F.size(F.array_distinct("windows")) == F.size("windows")
    ranked = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
    hashed = once(hashed, ranked=F.when(~unique, ranked))
    same = lambda x, i: F.coalesce(F.get("ranked", i)["hash"] == x["hash"], F.lit(False))
    repeats = F.array_sort(F.transform(
        F.filter("ranked", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["start"]))
    hashed = once(hashed, repeats=repeats)
    covered = F.aggregate(
        F.zip_with("repeats", F.slice("repeats", F.lit(2), F.greatest(F.size("repeats"), F.lit(0))),
                   lambda start, following: F.coalesce(F.least(following - start, F.lit(WINDOW)), F.lit(WINDOW))),
        F.lit(0), lambda total, n: total + n)
    return hashed.select(
        "doc_id", F.size("hashes").cast("long").alias("n_words"),
        F.length(without_white_space(F.col("text"))).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measurements of every document and ``failed``, a bit for each rule that it fails."""
    bits = [F.when(F.expr(rule.fails), F.lit(1 << i)).otherwise(0) for i, rule in enumerate(RULES)]
    return measure(docs, id_col, text_col).withColumn("failed", sum(bits[1:], bits[0]).cast("long"))


def passes(policy: str, version: int | None = None) -> Column:
    """Whether a document of the ledger fails no rule of the policy."""
    return F.col("failed").bitwiseAND(policy_mask(policy, version)) == 0


def ablations(ledger: DataFrame) -> DataFrame:
    """For each rule of every policy version: documents that fail it, and those that only it removes.

    Returns ``policy, version, rule, failing, removed_by_it_alone``.  Documents are first counted by their bits, of
    which there are at most two to the number of rules.  An empty ledger gives no rows.
    """
    counts = ledger.groupBy("failed").agg(F.count(F.lit(1)).alias("docs"))
    rules = F.inline(F.array(*(
        F.struct(F.lit(policy).alias("policy"), F.lit(version).alias("version"), F.lit(rule.name).alias("rule"),
                 F.lit(1 << i).cast("long").alias("bit"), F.lit(policy_mask(policy, version)).cast("long").alias("mask"))
        for policy, versions in POLICIES.items() for version in range(1, len(versions) + 1)
        for i, rule in enumerate(RULES) if rule.name in policy_rules(policy, version))))
    docs_where = lambda condition: F.sum(F.when(condition, F.col("docs")).otherwise(0))
    return counts.select("failed", "docs", rules).groupBy("policy", "version", "rule").agg(
        docs_where(F.col("failed").bitwiseAND(F.col("bit")) != 0).alias("failing"),
        docs_where(F.col("failed").bitwiseAND(F.col("mask")) == F.col("bit")).alias("removed_by_it_alone"))


def rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each quality rule removes from ``documents``, and what would come back without it, for every policy."""
    return ablations(rule_ledger(read_table(spark, data_dir, "documents")))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document judged by the standard policy."""
    ledger = rule_ledger(read_table(spark, data_dir, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~passes("base")).alias("base_failed"), passes("standard").alias("kept"), "failed")
