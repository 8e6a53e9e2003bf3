"""Token counts without token ids.

A text is a bag of pre-tokens. Each task counts the pieces of a distinct pre-token once, joins that to
the frequencies of the pre-tokens in each text, and adds up. Texts are cut at white space, which no token
crosses; the tokenizer itself normalises and splits each pre-token further.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillwise.llm.textarrays import Chunk, add_columns, byte_class, documents

MOST_TOKENS = 2048
REMEMBERED = 500_000  # pre-tokens that a task keeps, which bounds its memory
_NOT_BLANK = byte_class((0x20, 0x20), (0x09, 0x0A), (0x0D, 0x0D), but=True)
_lexicons: dict[str, tuple[Tokenizer, dict[bytes, int]]] = {}


def _lexicon(definition: str) -> tuple[Tokenizer, dict[bytes, int]]:
    """The tokenizer and the pieces of the pre-tokens that this process has counted."""
    if definition not in _lexicons:
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        _lexicons[definition] = tokenizer, {}
    return _lexicons[definition]


def pieces(definition: str, words: list[bytes]) -> np.ndarray:
    """The number of tokens of each pre-token, without begin, end or added special tokens."""
    tokenizer, known = _lexicon(definition)
    new = [w for w in words if w not in known]
    if len(known) + len(new) > REMEMBERED:
        known.clear()
        new = words
    texts = [w.decode("utf-8", "replace") for w in new]
    known.update(zip(new, (len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False))))
    return np.fromiter(map(known.__getitem__, words), dtype=np.int64, count=len(words))


def count_tokens(df: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` of whole texts; null counts as empty. The driver reads the file,
    a definition of the ``tokenizers`` library, and sends it to the tasks."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def compute(chunk: Chunk):
        words = chunk.words(_NOT_BLANK)
        _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        raw = chunk.data.tobytes()
        distinct = [raw[a:b] for a, b in zip(words.start[first].tolist(), words.end[first].tolist())]
        counts = pieces(definition, distinct)[which]
        return np.diff(chunk.offsets), np.bincount(words.text, counts, len(chunk.offsets) - 1).astype(np.int64)

    return add_columns(df, text, "n_bytes long, n_tokens long", compute)


def document_token_counts(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """The tokens of every document, and whether they exceed a context of 2,048."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(documents(spark, folder).select("doc_id", "text"), tokenizer_file).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > MOST_TOKENS).alias("over_limit"))
