"""reelsense: film-review sentiment analytics on Spark.

The library turns crawled film pages and message topics into movie records,
labels every review with a TF-IDF + linear SVM classifier trained with MLlib,
scores each film from its reviews and keeps truncated-mean leaderboards by
genre, director, actor and release year.  The same DataFrame functions serve
batch jobs and Structured Streaming queries.

Layout:

* ``sources``   - readers for the raw tables, topics (batch and stream), corpus
* ``functions`` - column expressions: JSON typing, HTML text, money, URLs
* ``operators`` - DataFrame -> DataFrame steps (decode, score, aggregate, rank)
* ``sentiment`` - tokenizer, TF-IDF and the linear SVM pipeline
* ``sinks``     - topic folders, rejects tables and archives
* ``streaming`` - the streaming jobs
* ``plans``     - whole jobs, one function per job taking (spark, data_dir)
"""

__version__ = "0.1.0"
