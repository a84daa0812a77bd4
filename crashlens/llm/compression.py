"""Quality rules from compression: text that zstandard shrinks far too well or hardly at all.

Repetitive text compresses to a small fraction of its size, random strings hardly at
all.  Both limits depend on length, because a short text gives the compressor little to
reuse.  The ratio is taken over the whole document and over each chunk of it, the shorter
last one included, so that a repetitive part cannot hide behind an ordinary one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.tables import free_name, read_table

# Size in bytes up to which a band holds, lowest and highest compressed share allowed.
BANDS = (
    (128, 0.00, 9.00),
    (256, 0.40, 1.30),
    (1_024, 0.36, 0.90),
    (4_096, 0.33, 0.80),
    (16_384, 0.30, 0.75),
    (float("inf"), 0.25, 0.75),
)
CHUNK_BYTES = 4_096
MAX_BAD_CHUNKS = 0.25  # share of the text's bytes
LEVEL = 3

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES = T.StructType(
    [T.StructField(name, T.LongType()) for name in _COUNTS]
    + [T.StructField(name, T.DoubleType()) for name in ("ratio", "bad_chunks")]
    + [T.StructField(name, T.BooleanType()) for name in ("base_failed", "kept")]
)


def in_band(size: int, packed: int) -> bool:
    """Whether ``size`` bytes that compress to ``packed`` lie within the limits of that size."""
    low, high = next((low, high) for most, low, high in BANDS if size <= most)
    return low * size <= packed <= high * size


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words which occurs twice or more in the text."""
    n = len(words)
    if n < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, n)
    pairs = ids[:-1] * len(numbers) + ids[1:]
    if len(numbers) >= 1 << 20:  # keeps the product below within 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(numbers) + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    again = np.zeros(n - 2, bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    covered = np.zeros(n, bool)
    for shift in range(3):
        covered[shift : n - 2 + shift] |= again
    return int(covered.sum())


def measure(text: str | None, packer: zstandard.ZstdCompressor) -> tuple:
    """The values of ``MEASURES`` for one text; NULL counts as an empty text."""
    text = text or ""
    data = text.encode()
    words = data.split()
    seen: set[str] = set()
    dup_lines = 0
    for line in text.split("\n"):
        if line in seen:
            dup_lines += 1
        elif line.strip(BLANKS):
            seen.add(line)
    n_repeat = repeated_words(words)
    base_failed = len(words) < MIN_WORDS or 100 * n_repeat > MAX_REPEATED_PERCENT * len(words)
    packed = len(packer.compress(data))
    chunks = [data[i : i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)]
    bad = sum(len(chunk) for chunk in chunks if not in_band(len(chunk), len(packer.compress(chunk))))
    bad_share = bad / len(data) if data else 0.0
    kept = not base_failed and in_band(len(data), packed) and bad_share <= MAX_BAD_CHUNKS
    return (
        len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)), dup_lines, n_repeat,
        packed / len(data) if data else None, bad_share, base_failed, kept,
    )


@F.pandas_udf(MEASURES)
def text_measures(texts: pd.Series) -> pd.DataFrame:
    packer = zstandard.ZstdCompressor(level=LEVEL)
    return pd.DataFrame([measure(t, packer) for t in texts], columns=MEASURES.names)


def judge_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """Per document its ``doc_id``, the measures, and whether it is kept.

    A text under ``MIN_WORDS`` words fails, as does one where over half of the words
    lie in repeated three-word windows; NULL and empty texts have no words and fail.
    The others are kept if their compressed share is within ``BANDS``.  Rows stand for
    themselves: repeated rows and a NULL ``doc_id`` are judged like any other.
    """
    return docs.select("doc_id", text_measures(F.col(text)).alias("m")).select("doc_id", "m.*")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that :func:`judge_documents` keeps, with all their columns."""
    name = free_name(docs, "_measures")
    return docs.withColumn(name, text_measures(F.col("text"))).where(F.col(name)["kept"]).drop(name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Words, symbols, repetition and the compression verdict of every document."""
    return judge_documents(read_table(spark, folder, "documents"))
