"""Column functions against plain-Python versions on generated text."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from crashlens.functions.predicates import contains_any, lenient_int, normalize_text

# Characters that matter to the functions: digits, signs, dots, exponents, blanks, tabs,
# no-break spaces, letters with and without accents.
CODE_CHARS = st.sampled_from(list("0123456789+-.eEx TXtx\t") + ["\u00a0"])
TEXT_CHARS = st.sampled_from(list("abcXYZ0123 \t\n-/") + ["\u00a0", "é", "Ó", "ñ"])


def lenient_int_expected(value):
    if value is None:
        return None
    t = value.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]*)?", t):
        return None
    whole = int(re.match(r"[+-]?[0-9]+", t).group(0))
    return whole if -(2**31) <= whole < 2**31 else None


def normalize_expected(value):
    collapsed = re.sub(r"[\s\u00a0]+", " ", value)
    return collapsed.strip(" ").upper()


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(CODE_CHARS, max_size=14)), min_size=1, max_size=60))
def test_lenient_int_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.n for r in df.select("i", lenient_int("v").alias("n")).collect()}
    assert got == {i: lenient_int_expected(v) for i, v in enumerate(values)}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(TEXT_CHARS, max_size=20), min_size=1, max_size=60))
def test_normalize_text_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.n for r in df.select("i", normalize_text("v").alias("n")).collect()}
    assert got == {i: normalize_expected(v) for i, v in enumerate(values)}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.text("ALCOHLDRINKG al", max_size=10)),
                          st.one_of(st.none(), st.text("ALCOHLDRINKG al", max_size=10))), min_size=1, max_size=40))
def test_contains_any_matches_python(spark, rows):
    words = ["ALCOHOL", "DRINKING"]
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(rows)], "i int, a string, b string")
    got = sorted(r.i for r in df.where(contains_any(["a", "b"], words)).collect())
    want = sorted(i for i, (a, b) in enumerate(rows) if any(v is not None and w in v for v in (a, b) for w in words))
    assert got == want


@settings(max_examples=6, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 4), st.sampled_from(["a", "b", None])), max_size=25),
    st.lists(st.tuples(st.integers(1, 4), st.sampled_from(["x", None])), max_size=25),
    st.lists(st.integers(1, 5), max_size=15),
)
def test_fanout_count_matches_counting_triples(spark, left, right, third):
    from collections import Counter

    from crashlens.operators.joins import fanout_count

    # Generated rows: small crash numbers so crashes repeat, NULL keys, repeated rows.
    l_df = spark.createDataFrame(left, "CRASH_ID long, a string")
    r_df = spark.createDataFrame(right, "CRASH_ID long, b string")
    t_df = spark.createDataFrame([(c,) for c in third], "CRASH_ID long")
    got = {(r.a, r.b): r.n for r in fanout_count([(l_df, ["a"]), (r_df, ["b"]), (t_df, [])], ["CRASH_ID"], "n").collect()}
    want = Counter()
    for c1, a in left:
        for c2, b in right:
            for c3 in third:
                if c1 == c2 == c3:
                    want[(a, b)] += 1
    assert got == dict(want)


@settings(max_examples=6, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 3), st.sampled_from(["a", "b", "c", None])), max_size=30),
    st.lists(st.tuples(st.integers(1, 3), st.sampled_from(["x", "y", None])), max_size=30),
    st.integers(1, 6),
    st.integers(1, 4),
)
def test_pair_rows_matches_plain_join(spark, left, right, salts, chunk_rows):
    from collections import Counter

    from crashlens.operators.joins import pair_rows

    # Generated rows on three crash numbers, so hot crashes and copies are common.
    l_df = spark.createDataFrame(left, "CRASH_ID long, a string")
    r_df = spark.createDataFrame(right, "CRASH_ID long, b string")
    got = Counter(tuple(r) for r in pair_rows(l_df, r_df, ["CRASH_ID"], ["a"], ["b"],
                                              chunk_rows=chunk_rows, salts=salts).collect())
    want = Counter((c1, a, b) for c1, a in left for c2, b in right if c1 == c2)
    assert got == want
