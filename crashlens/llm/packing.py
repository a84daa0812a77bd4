"""Packing tokenized documents into fixed windows with little padding.

Every task keeps a fixed number of windows open.  A document goes into the fullest open
window that still has room for it; when none has, the fullest window is closed and a new
one opened.  What is left open when a task ends is merged afterwards: those pieces are
laid end to end and cut at the window borders, so only the last window of a merging task
is padded.
"""

from __future__ import annotations

import os
import re
import unicodedata
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from crashlens.llm.tables import read_table, written

WINDOW_TOKENS = 2048
OPEN_WINDOWS = 64
END_OF_DOCUMENT = 1
VOCABULARY = "word_bpe_49k.json"
# Left-over windows one merging task lays end to end; each is at most WINDOW_TOKENS ids.
MERGED_WINDOWS = 4096
# Words whose ids a worker looks up before it forgets those it no longer uses; it holds
# at most twice as many.
REMEMBERED_WORDS = 250_000
ROWS_OUT = 1024

PIECES = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)
PARTS = re.compile(rb"[a-z]+|[0-9]|[^a-z0-9]+")
LATIN_END = "\u0250"
AS_BYTES = ByteLevel(add_prefix_space=False, use_regex=False)
# The byte-level spelling of every letter from U+0080 up to LATIN_END.
LATIN_AS_BYTES = {
    code: AS_BYTES.pre_tokenize_str(chr(code))[0][0] for code in range(0x80, ord(LATIN_END)) if chr(code).isalpha()
}
# Punctuation that may follow a letter without changing the ids before it.
CLOSING = b".,;:!?"
# Window numbers of the merge lie above those of the first pass.
MERGED = 1 << 62


class WordIds(dict):
    """Token ids (little-endian unsigned 32 bits) of a blank-free run of UTF-8 text.

    The tokenizer lower-cases, drops white space and never joins text across it, so the
    ids of a text are those of its runs one after the other.  Runs used since the table
    was last full are kept; the others are forgotten.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.older: dict[bytes, bytes] = {}

    def __missing__(self, run: bytes) -> bytes:
        found = self.older.pop(run, None)
        if found is None:
            # letters, digits and other characters are never joined either
            if run.isascii():
                parts = PARTS.findall(run) if b"'" not in run else [run]
            else:
                word = run.rstrip(CLOSING)
                parts = [word, run[len(word) :]] if word != run and word.decode().lower()[-1:].isalpha() else [run]
            if len(parts) > 1:
                found = b"".join(map(self.__getitem__, parts))
            else:
                found = array("I", self._encode(run)).tobytes()
        self[run] = found
        return found

    def _encode(self, run: bytes) -> list[int]:
        if run.isalpha():  # ASCII letters: one word, which needs no normalising
            return [token.id for token in self.model.tokenize(run.decode())]
        word = run.decode()
        if word.isalpha() and max(word) < LATIN_END and unicodedata.is_normalized("NFC", word) and word.islower():
            return [token.id for token in self.model.tokenize(word.translate(LATIN_AS_BYTES))]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def forget(self) -> None:
        self.clear()
        self.older = {}

    def of(self, text: str) -> bytes:
        if len(self) > REMEMBERED_WORDS:
            self.older = dict(self)
            self.clear()
        return b"".join(map(self.__getitem__, text.encode().lower().split()))


_remembered: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """One table of ids per worker process and vocabulary; its tokenizer is kept from task to task."""
    if path not in _remembered:
        _remembered[path] = WordIds(path)
    return _remembered[path]


class OpenWindows:
    """A fixed number of open windows; pieces are (doc_id, start, length, doc_tokens, ids)."""

    def __init__(self, size: int, most: int):
        self.size, self.most = size, most
        self.room: list[tuple[int, int]] = []  # (free tokens, window), fullest first
        self.pieces: dict[int, list[tuple]] = {}
        self.opened = 0

    def place(self, piece: tuple) -> tuple[int, list[tuple]] | None:
        """Put ``piece`` into the best-fitting window; returns a window that this closed."""
        length, closed = piece[2], None
        at = bisect_left(self.room, (length, -1))
        if at < len(self.room):
            free, window = self.room.pop(at)
        else:
            if len(self.room) == self.most:
                full = self.room.pop(0)[1]
                closed = full, self.pieces.pop(full)
            free, window = self.size, self.opened
            self.opened += 1
            self.pieces[window] = []
        self.pieces[window].append(piece)
        insort(self.room, (free - length, window))
        return closed


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=names)


def _placed(window: int, pieces: list[tuple], is_open: bool) -> Iterator[tuple]:
    offset = 0
    for doc_id, start, length, doc_tokens, ids in pieces:
        yield doc_id, start, length, doc_tokens, window, offset, ids, is_open
        offset += length


def _pack_task(path: str, size: int, most: int):
    names = [part.split()[0] for part in PIECES.split(", ")] + ["is_open"]
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 32
        table, windows, rows = word_ids(path), OpenWindows(size, most), []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = table.of(text) + end
                total = len(ids) // 4
                for start in range(0, total, size):
                    piece = (doc_id, start, min(size, total - start), total, ids[4 * start : 4 * (start + size)])
                    if closed := windows.place(piece):
                        rows += _placed(first + closed[0], closed[1], False)
                if len(rows) >= ROWS_OUT:
                    yield _frame(rows, names)
                    rows = []
        for window, pieces in windows.pieces.items():
            rows += _placed(first + window, pieces, True)
        table.forget()  # the worker may go on to other work
        yield _frame(rows, names)

    return pack


def _merge_task(size: int):
    names = [part.split()[0] for part in PIECES.split(", ")]

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        window, offset = MERGED + (TaskContext.get().partitionId() << 32), 0
        for batch in batches:
            rows = []
            for piece in batch[names].itertuples(index=False):
                done = 0
                while done < piece.length:
                    taken = min(size - offset, piece.length - done)
                    rows.append((piece.doc_id, piece.start + done, taken, piece.doc_tokens, window, offset,
                                 piece.ids[4 * done : 4 * (done + taken)]))
                    done, offset = done + taken, offset + taken
                    if offset == size:
                        window, offset = window + 1, 0
            yield _frame(rows, names)

    return merge


def pack_documents(
    docs: DataFrame, vocabulary: str, window_tokens: int = WINDOW_TOKENS, open_windows: int = OPEN_WINDOWS
) -> DataFrame:
    """The pieces of all ``docs`` (``doc_id``, ``text``) and where each lies in its window.

    A document is its token ids and a closing ``END_OF_DOCUMENT``; NULL and empty texts
    are that id alone.  Texts over a window's length are cut.  ``start`` counts the
    document's ids before the piece, ``offset`` the ids before it in window
    ``sequence_id``, ``ids`` holds the piece's ids as little-endian unsigned 32 bits.
    Repeated rows are packed as often as they occur.  ``vocabulary`` is a tokenizer file
    that every worker can read.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    first = written(
        texts.mapInPandas(_pack_task(vocabulary, window_tokens, open_windows), PIECES + ", is_open boolean"),
        "packed",
    )
    left = first.where("is_open").drop("is_open")
    merging = 1 + left.where("offset = 0").count() // MERGED_WINDOWS
    merged = (
        left.repartition(merging, "sequence_id").sortWithinPartitions("sequence_id", "offset")
        .mapInPandas(_merge_task(window_tokens), PIECES)
    )
    return first.where("NOT is_open").drop("is_open").union(merged)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its token ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = pack_documents(read_table(spark, folder, "documents"), vocabulary)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
