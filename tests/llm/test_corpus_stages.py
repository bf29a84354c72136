"""Packing, mixing, the quality classifier and the pipeline's stages on odd rows and on whole tables; odd texts are made up."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from reelsense.llm.mixing import LANGUAGE_WEIGHTS, mix, mixing_rates, reviewed_languages
from reelsense.llm.packing import offers, pack, token_pieces
from reelsense.llm.quality_classifier import document_quality, keep_good, score_quality

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
BIG_ID = 9007199254740993  # not a floating-point number


def test_offers_cover_all_sums_of_one_or_two():
    sizes = np.array([5, 3, 5, 9, 3, 3])
    totals, choices = offers(sizes)
    pairs = {sizes[i] + sizes[j] for i in range(6) for j in range(i)}
    assert totals.tolist() == sorted({*sizes.tolist(), *pairs})
    for total, choice in zip(totals, choices):
        used = choice[choice >= 0]
        assert len(set(used)) == len(used) and sizes[used].sum() == total


def test_packed_pieces_hold_all_ids(spark):
    texts = {1: "a word " * 3000, BIG_ID: " " * 1_200_000, 3: "", 4: None, 5: "<|endoftext|> don't", None: "no id"}
    docs = spark.createDataFrame([(i, t) for i, t in texts.items()], "doc_id long, text string").withColumn("piece", F.lit("x"))
    rows = pack(token_pieces(docs)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(-(-len(ids) // 2048)))
        assert sum(r.length for r in pieces) == len(ids) and all(r.length == 2048 for r in pieces[1:])
        for r in pieces:
            assert zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048 and len(ends) == -(-sum(ends.values()) // 2048)
    assert pack(token_pieces(docs.limit(0))).count() == 0


def test_mixing_reaches_targets_or_says_so(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    rates = mixing_rates(docs, reviewed_languages(docs, labels), LANGUAGE_WEIGHTS)
    shares = {r.domain: r.tokens for r in rates.groupBy("domain").agg(F.sum(F.col("tokens") * F.col("rate")).alias("tokens")).collect()}
    total = sum(shares.values())
    assert all(abs(shares[lang] / total - share) < 0.03 for lang, share in LANGUAGE_WEIGHTS.items())
    same = spark.createDataFrame([(i, "one two", "ab"[i % 2], "s", 7) for i in range(10)], DOCUMENTS)
    with pytest.warns(UserWarning, match="relative distance"):
        mixing_rates(same, same.select("doc_id", F.col("lang").alias("domain")), {"a": 9, "b": 1})
    unlabelled = same.select("doc_id", F.col("lang").alias("domain")).limit(0)
    assert {r.rate for r in mixing_rates(same, unlabelled, {"a": 1}).collect()} == {1.0}
    assert mix(same, unlabelled, {"a": 1}).count() == 10 and mix(same.limit(0), unlabelled, {"a": 1}).count() == 0


def test_quality_of_held_out_documents(spark, data_root):
    scores = document_quality(spark, f"{data_root}/sf0.01").where("held_out")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").where("quality IS NOT NULL")
    right = scores.join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right >= 0.95


def test_quality_with_clashing_columns_and_few_labels(spark):
    docs = spark.createDataFrame([(1, None, "en", "s", None), (1, "x y", "en", "s", 3), (None, "z", "en", "s", 1)], DOCUMENTS)
    docs = docs.withColumn("labelled", F.lit(1)).withColumn("label", F.lit("a"))
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, quality int")
    assert [r.predicted for r in score_quality(docs, labels).collect()] == [1, 1, 1]
    assert keep_good(docs, labels.limit(0)).columns == docs.columns and keep_good(docs.limit(0), labels).count() == 0


@pytest.mark.parametrize("rows", [0, 6])
def test_stages_take_odd_and_empty_documents(spark, data_root, rows):
    odd = [(1, None, None, None, None), (2, "", "en", "s", 0), (2, "", "en", "s", 0), (3, "x " * 50_000, "de", "s", 100_000),
           (3, "other", "de", "s", 5), (None, "no id", None, "s", 5)]
    docs = spark.createDataFrame(odd[:rows], DOCUMENTS)
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, f"{data_root}/sf0.001")
        assert name == "packing" or result.columns == docs.columns
        docs = spark.createDataFrame(result.collect(), result.schema)
    assert (docs.count() > 0) == (rows > 0)
