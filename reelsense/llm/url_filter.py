"""URL rules looked up in a cascade of Bloom filters.

A rule names a host and a path prefix (``example.com/en/``) and fits that host,
all its subdomains and every path that starts with the prefix.  The keys a url
could match are its host suffixes combined with its path prefixes.  All keys
that occur in the corpus are known in advance, so membership can be made
exact without a join: the first filter holds the listed keys, the second the
corpus keys that the first one wrongly accepts, the third the listed keys that
the second wrongly accepts, and so on until no filter errs.

The filters take about one byte for each listed key; their size is computed
before they are built and checked against ``MAX_FILTER_BYTES``.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.llm.text import once
from reelsense.session import materialize
from reelsense.sources.tables import read_table

BITS_PER_KEY = 8
HASHES = 5  # the optimum for 8 bits a key is 8 ln 2; about 2% of foreign keys pass one filter
MAX_FILTER_BYTES = 64 << 20

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Rules for the crawl: sections in some languages are unwanted, one site's main host is excepted.
CRAWL_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)


@dataclass(frozen=True)
class BloomFilter:
    """One level: its bits as 64-bit words, small enough to sit in the query plan."""

    level: int
    words: tuple[int, ...]

    def contains(self, key: Column) -> Column:
        bits = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")  # folded to one constant
        tests = [F.getbit(F.get(bits, F.floor(p / 64).cast("int")), (p % 64).cast("int")) == 1
                 for p in _positions(key, self.level, len(self.words))]
        found = tests[0]
        for test in tests[1:]:
            found = found & test
        return found


def _positions(key: Column, level: int, n_words: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(64 * n_words)) for i in range(HASHES)]


def _bloom_filter(keys: DataFrame, n_keys: int, level: int) -> BloomFilter:
    n_words = n_keys * BITS_PER_KEY // 64 + 1
    if 8 * n_words > MAX_FILTER_BYTES:
        raise ValueError(f"{n_keys} keys need a filter of {8 * n_words} bytes; split the list by host and filter in turn")
    positions = keys.select(F.explode(F.array(*_positions(F.col("key"), level, n_words))).alias("at"))
    words = (positions.groupBy(F.floor(F.col("at") / 64).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, CAST(at % 64 AS INT))"))
                  .alias("bits")).collect())
    values = [0] * n_words
    for row in words:
        values[row["word"]] = row["bits"]
    return BloomFilter(level, tuple(values))


def build_cascade(universe: DataFrame, listed: Column) -> list[BloomFilter]:
    """Filters that separate the listed keys of ``universe`` (a table of distinct ``key``) from the others."""
    holds, errs = universe.where(listed), universe.where(~listed)
    levels: list[BloomFilter] = []
    while n_keys := holds.count():
        levels.append(_bloom_filter(holds, n_keys, len(levels)))
        holds, errs = errs.where(levels[-1].contains(F.col("key"))), holds
    return levels


def is_listed(levels: list[BloomFilter], key: Column) -> Column:
    """Exact membership for every key of the universe the cascade was built over."""
    answer = F.lit(len(levels) % 2 == 1)
    for i, level in reversed(list(enumerate(levels))):
        answer = F.when(level.contains(key), answer).otherwise(F.lit(i % 2 == 1))
    return answer


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty for null or without ``://``."""
    pattern = "(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda n: F.coalesce(F.regexp_extract(url, pattern, n), F.lit(""))
    return F.translate(part(1), UPPER, UPPER.lower()), part(2)


def _candidate_keys(path_lengths: list[int]) -> Column:
    """Every (host suffix, path prefix) key of the columns ``host`` and ``path`` that a rule could have."""
    labels = F.split("host", "\\.")
    suffixes = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    lengths = F.filter(F.array(*map(F.lit, path_lengths)), lambda n: n <= F.length("path"))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(
        lengths, lambda n: F.concat(s, F.col("path").substr(F.lit(1), n)))))


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """The verdict on every url: ``page_id, host, path, rule, verdict``.

    The longest fitting rule decides (of equally long ones, that with the
    longer host); a url that no rule fits has a null rule and is allowed.  Rows
    with a null or malformed url have an empty host and path and are allowed.
    """
    spark = pages.sparkSession
    rules = [(key, action == "block") for key, action in dict(rules).items()]
    urls = pages.select(F.col(id_col).alias("page_id"), *(c.alias(n) for c, n in zip(
        url_parts(F.col(url_col)), ("host", "path"))))
    if not rules:
        return urls.select("*", F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))
    candidates = _candidate_keys(sorted({len(key) - key.index("/") for key, _ in rules}))

    listed = spark.createDataFrame(rules, "key string, blocked boolean").withColumn("listed", F.lit(True))
    seen = urls.select(F.explode(candidates).alias("key")).select("key", F.lit(False).alias("blocked"),
                                                                  F.lit(False).alias("listed"))
    universe = materialize(seen.union(listed).groupBy("key").agg(
        F.max("blocked").alias("blocked"), F.max("listed").alias("listed")))
    on_list = build_cascade(universe, F.col("listed"))
    blocks = build_cascade(universe.where("listed"), F.col("blocked"))

    fitting = F.filter(candidates, lambda key: is_listed(on_list, key))
    longest = F.array_max(F.transform(fitting, lambda key: F.struct(
        F.length(key).alias("length"), F.instr(key, "/").alias("host_length"), key.alias("key"))))
    return (once(urls, rule=longest["key"])
            .withColumn("verdict", F.when(F.col("rule").isNotNull() & is_listed(blocks, F.col("rule")), "block")
                        .otherwise("allow")))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages the crawl rules allow."""
    return judge_urls(read_table(spark, data_dir, "pages"), CRAWL_RULES)
