"""Operators against brute-force answers, including a key holding a third of the rows."""

import contextlib
import io
import itertools
from collections import Counter

import pytest

from crashlens.functions.predicates import is_non_numeric, lenient_int, normalize_text
from crashlens.operators.joins import expand_counts, fanout_count, pair_rows, semi_join_small
from crashlens.operators.topk import rank_slice, top_k, top_per_group


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up rows: crash 7 holds a third of each side, with exact copies and NULL values.
    left = [(7, f"L{i % 5}") for i in range(300)] + [(k, None if k % 4 == 0 else f"L{k % 3}") for k in range(600)]
    right = [(7, "R1")] * 150 + [(7, None)] * 50 + [(k % 50, f"R{k % 2}") for k in range(400)]
    l_df = spark.createDataFrame(left, "CRASH_ID long, a string").repartition(5)
    r_df = spark.createDataFrame(right, "CRASH_ID long, b string").repartition(3)
    return left, right, l_df, r_df


def _brute_pairs(left, right):
    return Counter((lk, a, b) for (lk, a), (rk, b) in itertools.product(left, right) if lk == rk)


@pytest.mark.parametrize("salts", [1, 3, 32])
def test_pair_rows_equals_plain_join(spark, skewed, salts):
    left, right, l_df, r_df = skewed
    pairs = pair_rows(l_df, r_df, ["CRASH_ID"], ["a"], ["b"], chunk_rows=97, salts=salts)
    assert Counter(tuple(r) for r in pairs.collect()) == _brute_pairs(left, right)


def test_fanout_count_equals_counting_pairs(spark, skewed):
    left, right, l_df, r_df = skewed
    got = {(r.a, r.b): r.n for r in fanout_count([(l_df, ["a"]), (r_df, ["b"])], ["CRASH_ID"], "n").collect()}
    want = Counter()
    for (_, a, b), n in _brute_pairs(left, right).items():
        want[(a, b)] += n
    assert got == dict(want)


def test_expand_counts_rebuilds_multiplicities(spark):
    df = spark.createDataFrame([("x", 250), ("y", 1), (None, 3)], "v string, n long")
    got = Counter(r.v for r in expand_counts(df, "n", chunk_rows=40).collect())
    assert got == Counter({"x": 250, "y": 1, None: 3})


def test_top_k_orders_ties_by_key_nulls_last(spark):
    df = spark.createDataFrame([("b", 5), (None, 5), ("a", 5), ("c", 9), ("d", None)], "k string, m long")
    assert [tuple(r) for r in top_k(df, "m", ["k"], 4).collect()] == [("c", 9), ("a", 5), ("b", 5), (None, 5)]


def test_rank_slice_positions_not_ranks(spark):
    df = spark.createDataFrame([("a", 3), ("b", 3), ("c", 2), ("d", 2), ("e", None)], "k string, m long")
    got = [tuple(r) for r in rank_slice(df, "m", ["k"], 2, 5, position="pos").collect()]
    assert got == [("b", 3, 2), ("c", 2, 3), ("d", 2, 4), ("e", None, 5)]
    assert [r.k for r in rank_slice(df, "m", ["k"], 3, 4).collect()] == ["c", "d"]


def test_top_per_group_keeps_ties(spark):
    df = spark.createDataFrame([("g", "x", 2), ("g", "y", 2), ("g", "z", 1), (None, "w", 1)], "g string, k string, m long")
    got = sorted((tuple(r) for r in top_per_group(df, ["g"], "m", rank_col="rank").collect()), key=repr)
    assert got == sorted([("g", "x", 2, 1), ("g", "y", 2, 1), (None, "w", 1, 1)], key=repr)


def test_semi_join_small_on_a_list_from_the_same_table(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), ("c",)], "v string")
    top = top_k(df.groupBy("v").count(), "count", ["v"], 1)
    assert [r.v for r in semi_join_small(df, top, [("v", "v")]).collect()] == ["a", "a"]


def test_code_ending_in_a_dot_is_read_as_a_number_but_stays_a_name(spark):
    df = spark.createDataFrame([("98.",), ("98.0",), (" 98 ",), ("TX",), (None,)], "v string")
    got = {r.v: (r.i, r.n) for r in df.select("v", lenient_int("v").alias("i"), is_non_numeric("v").alias("n")).collect()}
    assert got == {"98.": (98, True), "98.0": (98, False), " 98 ": (98, False), "TX": (None, True), None: (None, True)}


def test_lenient_int_reads_whole_numbers_only(spark):
    values = [" 98 ", "98.0", "+7", "-3", "1e2", "0x10", ".5", "99999999999", "TX", "NA", "", None, "2147483647", "12.", "1.25"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.v: r.i for r in df.select("v", lenient_int("v").alias("i")).collect()}
    assert got == {
        " 98 ": 98, "98.0": 98, "+7": 7, "-3": -3, "1e2": None, "0x10": None, ".5": None,
        "99999999999": None, "TX": None, "NA": None, "": None, None: None, "2147483647": 2147483647,
        "12.": 12, "1.25": 1,
    }


def test_normalize_text_folds_case_and_white_space(spark):
    # Made-up charge texts with tabs, doubled blanks and an accented letter.
    values = ["  speeding\t 74 in a 55 ", "SPEEDING 74 IN A 55", "conducción  ebrio", "   "]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.n for r in df.select(normalize_text("v").alias("n")).collect()]
    assert got == ["SPEEDING 74 IN A 55", "SPEEDING 74 IN A 55", "CONDUCCIÓN EBRIO", ""]


def test_fanout_plan_has_no_cartesian_product_or_python(spark, skewed):
    _, _, l_df, r_df = skewed
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        fanout_count([(l_df, ["a"]), (r_df, ["b"])], ["CRASH_ID"], "n").explain()
    plan = out.getvalue()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
