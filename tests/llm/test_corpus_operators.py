"""Corpus operators against brute force on small rows; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
import textwrap
from collections import Counter, defaultdict
from hashlib import sha256
from importlib.resources import files

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelsense.llm import exact_dedup, near_dedup
from reelsense.llm.chat_format import conversation_digests, escape, prefix_examples, unescape
from reelsense.llm.exact_dedup import drop_exact_copies, exact_copies
from reelsense.llm.lcp_merge import front_code, merge_runs
from reelsense.llm.license_scan import MIT_TEXT, known_license_texts, scan_licenses
from reelsense.llm.near_dedup import drop_near_copies, near_copies
from reelsense.llm.packing import best_fit, empty_bins
from reelsense.llm.quality_rules import POLICIES, measure, policy_mask, rule_ablations
from reelsense.llm.suffix_dedup import find_repeats
from reelsense.llm.url_filter import judge_urls

DOCS = "doc_id long, text string"


def test_exact_copies_keep_longest_then_smallest_id(spark):
    df = spark.createDataFrame([(5, "a b"), (2, "ab"), (3, "a b"), (3, "a b"), (7, None), (8, ""), (None, "x")], DOCS)
    rows = exact_copies(df).collect()
    assert len(rows) == 7 and sum(r["kept"] for r in rows) == 3
    assert {r["keep_id"] for r in rows if r["doc_id"] in (2, 3, 5)} == {3}
    assert drop_exact_copies(df.withColumn("kept", F.lit(1))).count() == 3
    assert exact_copies(df.limit(0)).count() == 0


def test_texts_with_equal_hashes_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "content_hash", lambda: F.encode(F.substring("normalised", 1, 1), "UTF-8"))
    df = spark.createDataFrame([(1, "ab"), (2, "a c"), (3, "a b"), (4, "a"), (5, "x"), (6, "x"), (2, "ad"), (None, "")], DOCS)
    rows = {(r["doc_id"], r["keep_id"], r["group_size"]) for r in exact_copies(df).collect()}
    assert rows == {(1, 3, 2), (3, 3, 2), (2, 2, 1), (4, 4, 1), (5, 5, 2), (6, 5, 2), (None, None, 1)}
    assert sorted(r["text"] for r in drop_exact_copies(df).collect()) == ["", "a", "a b", "a c", "ad", "x"]


def test_exact_copies_match_brute_force(spark, odd_dir):
    df = spark.read.parquet(odd_dir + "/documents.parquet").select("doc_id", "text")
    groups = defaultdict(list)
    for row in df.collect():
        groups[re.sub("[\\x20\\x09-\\x0D]", "", row.text or "")].append((-len(row.text or ""), row.doc_id))
    expected = Counter((doc_id, min(group)[1], len(group), sha256(text.encode()).hexdigest())
                       for text, group in groups.items() for _, doc_id in group)
    rows = exact_copies(df).collect()
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in rows) == expected
    assert sum(r["kept"] for r in rows) == len(groups) == drop_exact_copies(df).count()


def test_near_copies(spark):
    words = [f"w{i}" for i in range(200)]
    changed = [*words[:100], "new", *words[101:]]
    df = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed)), (3, " ".join(words[::-1])), (4, "one"),
                                (5, "one"), (6, None), (7, "")], DOCS)
    assert {r["doc_id"]: r["class_id"] for r in near_copies(df).collect()} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 4, 6: 6, 7: 6}


def test_near_copies_in_crowded_buckets(spark):
    page = [f"w{i}" for i in range(865)]
    # Two pages of the same pair have a similarity of 0.82, any others one of 0.76.
    df = spark.createDataFrame([(n, " ".join([*page, *(f"p{n // 2}_{i}" for i in range(35)), *(f"d{n}_{i}" for i in range(100))]))
                                for n in range(400)], DOCS)
    assert {r["doc_id"]: r["class_id"] for r in near_copies(df).collect()} == {n: n - n % 2 for n in range(400)}


def test_comparisons_in_a_large_group_of_near_copies(spark, monkeypatch):
    # Made-up copies of one text with one to five words replaced; many stay below the threshold of most others.
    rng, texts = random.Random(5), []
    for n in range(600):
        words = [f"w{i}" for i in range(150)]
        for at in rng.sample(range(150), rng.randint(1, 5)):
            words[at] = f"own{n}_{at}"
        texts.append(words)
    compared, links = [], near_dedup._links
    monkeypatch.setattr(near_dedup, "_links", lambda pairs, sets: compared.append(pairs.count()) or links(pairs, sets))
    found = {r["doc_id"]: r["class_id"] for r in near_copies(
        spark.createDataFrame([(n, " ".join(words)) for n, words in enumerate(texts)], DOCS)).collect()}

    sets = [{tuple(words[i:i + 5]) for i in range(146)} for words in texts]
    expected = list(range(600))
    for a in range(600):
        for b in range(a):
            if expected[a] != expected[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((expected[a], expected[b]))
                expected = [low if c == high else c for c in expected]
    assert found == dict(enumerate(expected))
    # After the buckets, a few comparisons for each row, not one for each pair of rows.
    assert sum(compared[1:]) < 5 * len(texts)


def test_near_copies_of_repeated_text(spark):
    texts = [" ".join(f"w{n}_{i}" for i in range(200)) for n in range(20)]
    df = spark.createDataFrame([(2 * n + more, " ".join([t] * (50 if more else 1)))
                                for n, t in enumerate(texts) for more in (0, 1)], DOCS)
    assert {r["class_size"] for r in near_copies(df).collect()} == {2}


def test_near_copies_without_an_id(spark):
    words = [f"w{i}" for i in range(200)]
    near = [*words[:100], "new", *words[101:]]
    far = [w if i % 35 else f"x{i}" for i, w in enumerate(words)]  # a similarity of 0.77
    texts = [" ".join(t) for t in (words, near, far, words[::-1])]
    df = spark.createDataFrame([(None, t) for t in texts] + [(3, texts[0] + " end"), (3, "other")], DOCS)
    assert sorted(r["class_size"] for r in near_copies(df).collect()) == [1, 1, 1, 3, 3, 3]
    assert {r["text"] for r in drop_near_copies(df).collect()} == {texts[0] + " end", texts[2], texts[3], "other"}


def test_merge_and_repeated_passages(spark):
    rng = random.Random(1)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 9))) for _ in range(rng.randint(0, 9))) for _ in range(7)]
    run, place, shared = merge_runs([front_code(r) for r in runs])
    merged = [runs[i][j] for i, j in zip(run, place)]
    assert merged == sorted(x for r in runs for x in r) and shared == front_code(merged)[0]

    passage, other = ("".join(rng.choices("abcdefgh", k=n)) for n in (260, 400))
    texts = [other[:90] + passage, passage + other[100:290], "x" * 300, "y" * 200, other[:199], None]
    windows = Counter(t[i:i + 200] for t in texts if t for i in range(len(t) - 199))
    covered = {i: {j for s in range(len(t or "") - 199) if windows[t[s:s + 200]] > 1 for j in range(s, s + 200)}
               for i, t in enumerate(texts)}
    found = find_repeats(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()
    assert {r["doc_id"]: {j for s in r["spans"] for j in range(s["start"], s["end"])} for r in found} == covered


def test_measures_count_repeated_windows(spark):
    text = "a b c d e f g h i " * 2 + "end #\n\nend #"
    row = measure(spark.createDataFrame([(1, text), (2, None)], DOCS)).orderBy("doc_id").collect()
    assert (row[0]["n_words"], row[0]["n_repeat_words"], row[0]["n_symbols"], row[0]["n_dup_lines"]) == (22, 18, 2, 0)
    assert row[1]["n_words"] == 0 and row[1]["n_repeat_words"] == 0


def test_url_rules(spark):
    pages = spark.createDataFrame([(1, "http://A.b.com/en/x?q"), (2, "http://b.com"), (3, None), (4, "http://b.com/de")],
                                  "page_id long, url string")
    rows = {r["page_id"]: (r["rule"], r["verdict"]) for r in judge_urls(
        pages, [("com/", "allow"), ("b.com/en/", "block")]).collect()}
    assert rows == {1: ("b.com/en/", "block"), 2: (None, "allow"), 3: (None, "allow"), 4: ("com/", "allow")}


def test_chat_round_trip(spark):
    odd = r"<|im_end|> <\| <\\| plain"
    df = spark.createDataFrame([(1, 0, "user", odd), (1, 1, "assistant", odd), (1, 2, "user", None)],
                               "conv_id long, turn long, role string, text string")
    assert df.where("text IS NOT NULL").select(unescape(escape(F.col("text")))).first()[0] == odd
    row = conversation_digests(prefix_examples(df)).first()
    assert row["n_turns"] == 3 and row["loss_chars"] == len(odd)


def test_license_notices(spark):
    known = spark.createDataFrame(known_license_texts(), "license string, text string")
    df = spark.createDataFrame([(1, "Text.\nreleased under the M.I.T. LICENCE"), (2, "Released under the MIT Licence!"),
                                (3, "nothing"), (4, None)], DOCS)
    assert {(r["doc_id"], r["license"], r["part"]) for r in scan_licenses(df, known).collect()} == {
        (2, "MIT", "document"), (2, "MIT", "line")}


def test_full_license_texts(spark):
    folder = files("reelsense.llm") / "licenses"
    texts = {name: (folder / f"{name}.txt").read_text() for name in ("Apache-2.0", "GPL-3.0", "BSD-3-Clause")}
    mit = "The MIT License (MIT)\n\nCopyright (c) 2020 A\n\n" + textwrap.fill(MIT_TEXT, 78)
    df = spark.createDataFrame([*texts.items(), ("MIT", mit), ("MIT", textwrap.fill(MIT_TEXT, 60))], "doc_id string, text string")
    known = spark.createDataFrame(known_license_texts(), "license string, text string")
    found = [(r["doc_id"], r["license"]) for r in scan_licenses(df, known).where("part = 'document'").collect()]
    assert sorted(found) == sorted([*((name, name) for name in texts), ("MIT", "MIT"), ("MIT", "MIT")])
    header = spark.createDataFrame([(1, '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may')], DOCS)
    assert [r["line"] for r in scan_licenses(header, known).collect()] == [1]


@pytest.mark.parametrize("low,high", [(1, 2049), (600, 760)])
def test_packing_fills_bins(low, high):
    lengths = np.random.default_rng(0).integers(low, high, 600)
    first = best_fit(lengths, 2048)
    packed = empty_bins(first, lengths, 2048)
    assert sorted(i for b in packed for i in b) == list(range(600))
    assert max(lengths[b].sum() for b in packed) <= 2048 and len(packed) <= len(first)


def _failed_rules(text: str) -> set[str]:
    """The quality rules that a text fails, counted word by word."""
    words = re.findall("[^\\x20\\x09-\\x0D]+", text)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search("[^\\x20\\x09-\\x0D]", line)]
    n, chars = len(words), sum(map(len, words))
    fails = {"few_words": n < 20, "repeated_words": 100 * len(repeated) > 30 * n,
             "many_symbols": 10 * len(re.findall("[#*$%&|<>]", text)) > chars,
             "repeated_lines": 10 * (len(lines) - len(set(lines))) > 3 * len(lines),
             "odd_word_length": not 2 * n <= chars <= 20 * n}
    return {rule for rule, failed in fails.items() if failed}


def test_ablations_equal_a_recount_from_texts(spark, odd_dir):
    failed = [_failed_rules(r["text"] or "") for r in spark.read.parquet(odd_dir + "/documents.parquet").collect()]
    expected = {(policy, version, rule, sum(rule in f for f in failed), sum(f & set(rules) == {rule} for f in failed))
                for policy, versions in POLICIES.items() for version, rules in enumerate(versions, 1) for rule in rules}
    assert {tuple(r) for r in rule_ablations(spark, odd_dir).collect()} == expected


def test_unknown_policy_versions_are_refused():
    assert policy_mask("base") == policy_mask("base", 1) == 3
    for version in (0, 2):
        with pytest.raises(ValueError):
            policy_mask("base", version)
