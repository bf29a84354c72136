"""Quality classifier: a factorisation machine over words, structure and metadata.

The model has a weight for every feature and a low-rank vector whose inner
products weigh all pairs of features.  Features are hashed words, structure statistics in bins, and numeric metadata
columns in bins.  Scoring takes time linear in the features of a text, because
the pairwise sum equals half the difference between the square of the summed
vectors and the sum of their squares; MLlib's model computes it that way.

Only training is bounded: it uses at most ``MAX_TRAINING_DOCS`` labelled
documents, chosen by a hash of their id.  Every whole text is scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import FeatureHasher, HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.llm.text import once, text_or_empty, words_of
from reelsense.session import materialize
from reelsense.sources.tables import read_table

MAX_TRAINING_DOCS = 4_000
WORD_FEATURES = 1 << 11
STRUCTURE_FEATURES = 1 << 9
RANK = 4
TRAINING_TASKS = 4  # the bounded sample is small; more tasks would only add overhead to every step
ACCEPT = 0.7  # lowest score of a document that is kept

METADATA = ("n_chars",)  # identifiers, sources, languages and labels are never features
STRUCTURE = ("length", "symbols", "exclamations", "distinct_words", "repeated_lines", "word_length", "line_length")


def _log_bin(value: Column) -> Column:
    return F.floor(F.log2(F.greatest(value, F.lit(0)) + 1)).cast("string")


def _share_bin(part: Column, whole: Column) -> Column:
    """The share in steps that are finer near nothing: 0, up to 1/256, 1/128, ... 1."""
    share = part / F.greatest(whole, F.lit(1))
    return F.when(part <= 0, "none").otherwise(F.ceil(F.log2(F.greatest(share, F.lit(1 / 256)))).cast("string"))


def describe(docs: DataFrame, id_col: str, text_col: str, metadata: tuple[str, ...]) -> DataFrame:
    """``doc_id``, the words of each whole text and its binned statistics; null reads as empty or ``missing``."""
    known = [name for name in metadata if name in docs.columns]
    texts = docs.select(
        F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"),
        *(F.coalesce(_log_bin(F.col(name).cast("double")), F.lit("missing")).alias(f"meta_{name}") for name in known))
    split = once(texts, words=words_of(F.col("text")), lines=F.split("text", "\n"),
                 n_chars=F.length("text"))
    n_words, n_lines = F.size("words"), F.size("lines")
    return split.select(
        "doc_id", "words", *(f"meta_{name}" for name in known),
        _log_bin(F.col("n_chars")).alias("length"),
        _share_bin(F.regexp_count("text", F.lit("[#*$%&|<>{}=_~^]")), F.col("n_chars")).alias("symbols"),
        _share_bin(F.size(F.split("text", "!")) - 1, n_words).alias("exclamations"),
        F.floor(16 * F.size(F.array_distinct("words")) / F.greatest(n_words, F.lit(1))).cast("string").alias("distinct_words"),
        _share_bin(n_lines - F.size(F.array_distinct("lines")), n_lines).alias("repeated_lines"),
        F.floor(F.col("n_chars") / F.greatest(n_words, F.lit(1))).cast("string").alias("word_length"),
        _log_bin(F.col("n_chars") / n_lines).alias("line_length"))


def train(examples: DataFrame) -> PipelineModel:
    """Fits the model to described documents with a ``label`` of 0 or 1."""
    binned = [c for c in examples.columns if c not in ("doc_id", "words", "label")]
    stages = [
        HashingTF(inputCol="words", outputCol="counts", numFeatures=WORD_FEATURES),
        Normalizer(inputCol="counts", outputCol="word_features"),
        FeatureHasher(inputCols=binned, outputCol="structure", numFeatures=STRUCTURE_FEATURES),
        VectorAssembler(inputCols=["word_features", "structure"], outputCol="features"),
    ]
    prepared = Pipeline(stages=stages).fit(examples)
    features = materialize(prepared.transform(examples).select("features", "label").coalesce(TRAINING_TASKS)).cache()
    machine = FMClassifier(factorSize=RANK, maxIter=80, stepSize=0.05, regParam=1e-4, initStd=0.01, seed=7)
    model = machine.fit(features)
    features.unpersist()
    return PipelineModel(stages=[*prepared.stages, model])


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  metadata: tuple[str, ...] = METADATA, max_training_docs: int = MAX_TRAINING_DOCS) -> DataFrame:
    """Scores every document: ``doc_id, score, predicted``.

    ``labels`` has ``doc_id, quality`` (0 or 1; other rows are ignored).  A higher
    score means that label 1 is likelier; ``predicted`` is 1 from a score of 0.7.
    Null texts count as empty and get a score like any other.  Without labels of
    both kinds there is nothing to learn and every score is the share of
    label 1, or 1 without any labels.  Rows that repeat an id are scored each;
    columns of ``docs`` other than id, text and ``metadata`` are not read.
    """
    chosen = F.broadcast(labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
                         .select(F.col("doc_id").alias("labelled"), F.col("quality").cast("double").alias("label"))
                         .distinct().orderBy(F.xxhash64("labelled"), "label").limit(max_training_docs))
    read = [c for c in dict.fromkeys((id_col, text_col, *metadata)) if c in docs.columns]
    sample = docs.select(*read).join(chosen, F.col(id_col) == F.col("labelled"), "left_semi")
    named = describe(docs, id_col, text_col, metadata)
    examples = materialize(describe(sample, id_col, text_col, metadata).join(
        chosen, F.col("doc_id") == F.col("labelled")).drop("labelled"))
    kinds = [row["label"] for row in examples.groupBy("label").count().collect()]
    if len(kinds) < 2:
        score = F.lit(kinds[0] if kinds else 1.0)
        return named.select("doc_id", score.alias("score"), (score >= ACCEPT).cast("int").alias("predicted"))
    scored = train(examples).transform(named)
    return (scored.select("doc_id", vector_to_array("probability")[1].alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPT).cast("int")))


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The accepted documents with all their columns; of rows that share an id, all or none stay."""
    scores = score_quality(docs, labels, id_col, text_col)
    refused = scores.groupBy("doc_id").agg(F.max("predicted").alias("accepted")).where("accepted = 0")
    packed = docs.select(F.col(id_col).alias("id"), F.struct("*").alias("document"))
    return packed.join(refused, packed.id.eqNullSafe(refused.doc_id), "left_anti").select("document.*")


def is_held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by the checksum of their id, is kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels of those not held out."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out(F.col("doc_id")))
    scores = score_quality(read_table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
