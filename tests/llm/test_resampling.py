"""Importance draws against a plain computation with dictionaries."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from crashlens.llm import resampling

WORDS = "the cat Sat on a mat été 12 naïve X1 dog runs far away now".split()
SCHEMA = "doc_id long, text string, weight string, score string, rank string, n string, above string"


def made_up_text(seed: int, size: int) -> str:
    rng = np.random.default_rng(seed)
    return "".join(rng.choice(WORDS) + rng.choice([" ", ", ", "\n", "_"]) for _ in range(size))


def buckets_of(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = words + [" ".join(pair) for pair in zip(words, words[1:])]
    return words, Counter(zlib.crc32(run.encode()) % 10_000 for run in runs)


def drawn_by_hand(docs, target):
    s = sum((buckets_of(text)[1] for _, text in docs), Counter())
    t = sum((buckets_of(text)[1] for text in target), Counter())
    S, T = sum(s.values()), sum(t.values())
    rows = []
    for doc_id, text in docs:
        words, counts = buckets_of(text)
        n = sum(counts.values())
        total = sum(
            times * math.floor(1000 * math.log((t[b] + 1) * (S + 10_000) / ((s[b] + 1) * (T + 10_000))))
            for b, times in counts.items()
        )
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = total // n if n else 0
        rows.append([doc_id, n, weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), len(words)])
    able = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: i for i, r in enumerate(able[: 25 * len(able) // 100], 1)}
    return {r[0]: (*r[1:4], ranks.get(r[0])) for r in rows}


def test_draw_matches_a_plain_computation(spark):
    docs = [(i, made_up_text(i, 5 + i % 60)) for i in range(300)]
    docs += [(400, None), (401, ""), (402, " ,\n"), (403, made_up_text(1, 60_000)), (404, docs[30][1])]
    target = [made_up_text(900, 200), None, "cat dog cat dog"]
    table = spark.createDataFrame([(*row, "x", "x", "x", "x", "x") for row in docs], SCHEMA)
    goal = spark.createDataFrame([(text,) for text in target], "text string")
    got = {r.doc_id: tuple(r)[1:] for r in resampling.importance_draw(table, goal).collect()}
    want = drawn_by_hand(docs, target)
    assert got == want
    kept = resampling.resampled(table, goal)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {doc_id for doc_id, row in want.items() if row[3]}


def test_draw_of_odd_tables(spark):
    goal = spark.createDataFrame([], "text string")
    text = made_up_text(3, 50)
    table = spark.createDataFrame([(1, text)] * 6 + [(None, text)] * 3 + [(2, "short")], "doc_id long, text string")
    rows = resampling.importance_draw(table, goal, percent=50).collect()
    assert len(rows) == 10 and sorted(r.rank for r in rows if r.rank) == [1, 2, 3]
    assert all(r.score is None and r.rank is None for r in rows if r.doc_id is None)
    assert resampling.importance_draw(table.limit(0), goal).count() == 0


def test_bit_planes_give_exact_sums():
    rng = np.random.default_rng(5)
    gains = rng.integers(-12_000, 9_000, resampling.BUCKETS)
    buckets = [rng.integers(0, 10, n) * rng.integers(1, 900, n) for n in (0, 1, 50, 100_000)]
    sums = resampling.gain_sums(buckets, resampling.gain_planes(gains))
    assert list(sums) == [int(gains[b].sum()) for b in buckets]


@pytest.mark.parametrize("value", [0, 1, -1, -4096, 4095])
def test_gain_planes_hold_one_value(value):
    gains = np.full(resampling.BUCKETS, value)
    assert list(resampling.gain_sums([np.array([3, 3, 9_999])], resampling.gain_planes(gains))) == [3 * value]
