"""Word tokens and TF-IDF weights as DataFrame operations.

Tokens: the text lower-cased, then every maximal run of two or more Unicode
letters, digits or '_', in order, without stop words.  idf is the smoothed
``ln((1 + N) / (1 + df)) + 1`` over the training documents; a document's
weight for a term is ``count * idf`` divided by the document's L2 norm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Spark's default English stop words (StopWordsRemover.loadDefaultStopWords("english")),
# in Spark's order, so SQL references can state the same list.
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours", "yourself",
    "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself", "it", "its", "itself",
    "they", "them", "their", "theirs", "themselves", "what", "which", "who", "whom", "this", "that",
    "these", "those", "am", "is", "are", "was", "were", "be", "been", "being", "have", "has", "had",
    "having", "do", "does", "did", "doing", "a", "an", "the", "and", "but", "if", "or", "because", "as",
    "until", "while", "of", "at", "by", "for", "with", "about", "against", "between", "into", "through",
    "during", "before", "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off",
    "over", "under", "again", "further", "then", "once", "here", "there", "when", "where", "why", "how",
    "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no", "nor", "not",
    "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will", "just", "don", "should",
    "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd", "he'd", "she'd",
    "we'd", "they'd", "i'm", "you're", "he's", "she's", "it's", "we're", "they're", "i've", "we've",
    "you've", "they've", "isn't", "aren't", "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't",
    "doesn't", "didn't", "won't", "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't",
    "cannot", "could", "here's", "how's", "let's", "ought", "that's", "there's", "what's", "when's",
    "where's", "who's", "why's", "would",
)


def tokens(text: Column, stop_words: tuple[str, ...] | list[str] = ENGLISH_STOP_WORDS) -> Column:
    """Token array of a text column; null text gives []."""
    raw = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0)
    if not stop_words:
        return raw
    stop = sorted(set(stop_words))
    # A long IN list becomes a hash-set lookup (InSet) in the optimiser.
    return F.filter(raw, lambda t: ~t.isin(*stop))


def document_frequencies(train_tokens: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """``term, df, idf`` over the training documents (every row of the input is one document)."""
    n_docs = train_tokens.agg(F.count(F.lit(1))).scalar()
    df = (train_tokens.select(F.explode(F.array_distinct(tokens_col)).alias("term"))
          .groupBy("term").agg(F.count(F.lit(1)).alias("df")))
    return df.select("term", "df", (F.log((F.lit(1) + n_docs) / (F.lit(1) + F.col("df"))) + F.lit(1.0)).alias("idf"))


def tfidf_weights(doc_tokens: DataFrame, vocabulary: DataFrame, key: str = "path",
                  tokens_col: str = "tokens") -> DataFrame:
    """``key, term, weight`` rows: count * idf over the document's L2 norm; unknown terms dropped.

    Common terms are hot join keys: Spark broadcasts the vocabulary if it is
    small, else joins by shuffle and splits skewed partitions.  The norm is a window over each document's own terms.
    """
    counts = (doc_tokens.select(key, F.explode(tokens_col).alias("term"))
              .groupBy(key, "term").agg(F.count(F.lit(1)).alias("__tf")))
    raw = counts.join(vocabulary.select("term", "idf"), "term") \
        .withColumn("__raw", F.col("__tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("__raw") * F.col("__raw")).over(Window.partitionBy(key)))
    return raw.select(key, "term", (F.col("__raw") / norm).alias("weight"))
