"""Document fingerprints from the terms of a middling frequency.

Terms that most documents have say little about one of them, and very rare ones are
often typing errors.  The lexicon is what lies between: terms whose inverse document
frequency is within a band.  A document's distinct lexicon terms, sorted, are hashed as
a whole and again for each of several random subsets of the lexicon.  An edit changes
the hash of the whole but leaves alone the subsets that its terms are not in.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.tables import text_or_empty

# The band, as the share of documents that have a term: idf = -ln(share).
LEAST_SHARE, MOST_SHARE = 0.001, 0.1
# With fewer lexicon terms than this, a document is fingerprinted by all of its terms.
MIN_TERMS = 3
# Random subsets of the lexicon come in families.  The first of a family keeps one term in
# four, each following one a quarter of the one before: dense ones suit short texts, sparse
# ones long texts.
FAMILIES, LEVELS = 16, 4
# The lexicon is a bit map of this many 64-bit words, whatever the size of the corpus.
MAP_WORDS = 1 << 16


def subset_masks(seed: int = 1) -> list[list[int]]:
    """Per family and level two more bits of a term's hash that have to be zero."""
    rng = random.Random(seed)
    drawn = [rng.sample(range(62), 2 * LEVELS) for _ in range(FAMILIES)]
    return [[(1 << bits[2 * i]) + (1 << bits[2 * i + 1]) for i in range(LEVELS)] for bits in drawn]


def distinct_terms(text: Column) -> Column:
    """Hashes of the distinct lower-cased letter runs and digit runs of a text.

    A text of other characters alone is one term; an empty one has none.
    """
    whole = F.lower(text_or_empty(text))
    runs = F.array_distinct(F.regexp_extract_all(whole, F.lit(r"(\p{L}+|\p{N}+)"), F.lit(1)))
    terms = _named(runs, lambda r: F.when((F.size(r) == 0) & (whole != ""), F.array(whole)).otherwise(r))
    return F.transform(terms, lambda t: F.xxhash64(t))


def _map_word(term: Column) -> Column:
    return F.shiftrightunsigned(term, 42).bitwiseAND(F.lit(MAP_WORDS - 1)).cast("int")


def _map_bit(term: Column) -> Column:
    return F.shiftrightunsigned(term, 58).cast("int")


def lexicon_map(docs: DataFrame, text: str = "text") -> str:
    """The lexicon of ``docs`` as a bit map: comma-separated 64-bit words.

    A band in shares of the documents holds at most the mean number of distinct terms a
    document divided by ``LEAST_SHARE``, so the map's error rate does not grow with the
    corpus: a term outside the band is taken for one inside with a chance of about one
    in a hundred, the same for every text.
    """
    total = docs.count()
    in_band = (
        docs.select(F.explode(distinct_terms(F.col(text))).alias("term")).groupBy("term").count()
        .where(F.col("count").between(LEAST_SHARE * total, MOST_SHARE * total))
    )
    words = (
        in_band.groupBy(_map_word(F.col("term")).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(shiftrightunsigned(term, 58) as int))")).alias("bits")).collect()
    )
    bits = {row["word"]: row["bits"] for row in words}
    return ",".join(str(bits.get(i, 0)) for i in range(MAP_WORDS))


def fingerprint(text: Column, lexicon: str) -> Column:
    """The hashes of a text: all its lexicon terms first, then each subset; NULL where it has none."""
    bit_map = F.split(F.lit(lexicon), ",").cast("array<bigint>")
    listed = lambda t: F.getbit(F.get(bit_map, _map_word(t)), _map_bit(t)) == 1
    every = distinct_terms(text)
    chosen = F.filter(every, listed)
    terms = F.array_sort(F.when(F.size(chosen) >= MIN_TERMS, chosen).otherwise(every))
    return _named(terms, lambda t: F.concat(F.array(_set_hash(t)), *[_family(t, masks) for masks in subset_masks()]))


def _named(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _family(terms: Column, masks: list[int]) -> Column:
    """Hashes of the terms in each of a family's subsets, every one drawn from the one before."""
    inside = F.filter(terms, lambda t: t.bitwiseAND(F.lit(masks[0])) == 0)
    if len(masks) == 1:
        return F.array(_set_hash(inside))
    return _named(inside, lambda t: F.concat(F.array(_set_hash(t)), _family(t, masks[1:])))


def _set_hash(terms: Column) -> Column:
    return F.when(F.size(terms) > 0, F.xxhash64(terms).bitwiseAND(F.lit(0xFFFFFFFF)))


def as_string(hashes: Column) -> Column:
    """Hexadecimal hashes with dots between them; nothing where a subset has no term."""
    return F.array_join(F.transform(hashes, lambda h: F.coalesce(F.lower(F.hex(h)), F.lit(""))), ".")


def _agreement(left: Column, right: Column) -> tuple[Column, Column]:
    """How many hashes are the same, and how many subsets have a term of either text."""
    same = F.size(F.filter(F.zip_with(left, right, lambda a, b: a == b), lambda x: x))
    either = F.size(F.filter(F.zip_with(left, right, lambda a, b: F.coalesce(a, b)), lambda x: x.isNotNull()))
    return same, either


def _of_level(level: int):
    return lambda _, place: (place > 0) & ((place - 1) % LEVELS == level)


def likeness(left: Column, right: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1; 1 if all hashes agree.

    Subsets of one density are compared at a time: the share with a term of either text
    in which both texts have the same terms.  Dense subsets hardly ever agree once a
    long text was edited, and sparse ones are empty for short texts, so the density with
    the highest share counts, among those where a third of the subsets have terms.
    """
    shares = []
    for level in range(LEVELS):
        same, either = _agreement(*(F.filter(x, _of_level(level)) for x in (left, right)))
        shares.append(F.when(either * 3 >= FAMILIES, same / either).otherwise(0.0))
    same, either = _agreement(left, right)
    return F.when(same == either, 1.0).otherwise(F.greatest(*shares))


def fingerprints(docs: DataFrame, texts: dict[str, str], text: str = "text") -> DataFrame:
    """``docs`` with a fingerprint column for each entry (name: text column) of ``texts``.

    The lexicon comes from all of column ``text``.  NULL counts as an empty text; equal
    texts have equal fingerprints.
    """
    lexicon = lexicon_map(docs, text)
    return docs.withColumns({name: fingerprint(F.col(column), lexicon) for name, column in texts.items()})
