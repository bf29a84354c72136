"""Token ids of whole texts with a byte-level BPE vocabulary.

The vocabulary files are read once on the driver and broadcast (under 3 MB), so
executors need no copy.  The faster of two libraries encodes nearly all texts; the few
with so long a run of white space that it gives up go to the other, which has the same ids.
"""

from __future__ import annotations

import base64
import os
from functools import cached_property

import numpy as np
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

from reelsense.functions.tasks import ship_with_tasks

ship_with_tasks(__name__)

VOCABULARY_FILES = ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json")
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def broadcast_vocabulary(spark: SparkSession, tokenizer_dir: str | None = None):
    """The vocabulary as ranks and as a whole tokenizer, for all tasks; the folder defaults to ``TOKENIZER_DIR``."""
    files = []
    for name in VOCABULARY_FILES:
        with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            files.append(file.read())
    return spark.sparkContext.broadcast(tuple(files))


class Encoder:
    """Encodes texts; special tokens written in a text are recognised."""

    def __init__(self, vocabulary: tuple[bytes, bytes]) -> None:
        self.vocabulary = vocabulary

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self.vocabulary[0].splitlines())}
        return tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)

    @cached_property
    def _thorough(self) -> tokenizers.Tokenizer:
        return tokenizers.Tokenizer.from_str(self.vocabulary[1].decode())

    def ids(self, text: str) -> np.ndarray:
        """All ids of a text as unsigned 32-bit integers."""
        try:
            return self._fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # its pattern matcher ran out of stack
            return np.array(self._thorough.encode(text, add_special_tokens=False).ids, np.uint32)
