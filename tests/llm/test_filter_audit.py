"""The audit of filter orders against running the filters one after the other."""

import re
from itertools import permutations

import numpy as np

from crashlens.llm import filter_audit

DOCS = "doc_id long, text string, lang string, part string, failed string, good string"


def made_up_docs():
    rng = np.random.default_rng(4)
    rows = []
    for i in range(150):
        words = [f"w{rng.integers(0, 40 if i % 3 else 4000)}" for _ in range(rng.integers(60, 180))]
        text = " ".join(words) + (" #" if i % 4 == 0 else "") + (" LOUD" * 60 if i % 5 == 0 else "")
        rows.append((i, text, ["en", "fr", None][i % 3]))
    rows += [(200 + i, rows[i % 7][1], "en" if i % 2 else "de") for i in range(40)]
    return rows + [(300, None, "fr"), (301, "", "fr"), (302, " \n", None), (303, "many words " * 30_000, "en")]


def audited_by_hand(docs, labels):
    marks = {d: (q, t) for d, q, t in labels}
    seen, fails = set(), {}
    for doc_id, text, _ in sorted(docs):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[doc_id] = {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": text in seen,
        }
        seen.add(text)
    out, removed_in_all = {}, {}
    for part in {lang or "" for _, _, lang in docs}:
        for order in permutations("ABCDE"):
            left = [d for d, _, lang in docs if (lang or "") == part]
            for step, f in enumerate(order, 1):
                gone = [d for d in left if fails[d][f]]
                every = [d for d, _, lang in docs if (lang or "") == part and fails[d][f]]
                left = [d for d in left if not fails[d][f]]
                out[part, "".join(order), step] = [
                    len(left), len(gone), len(every) - len(gone), sum(sum(fails[d].values()) == 1 for d in every),
                    sum(marks.get(d, (0, 0))[0] == 1 for d in gone), sum(marks.get(d, (0, 0))[1] == 1 for d in gone)]
                removed_in_all[part, f] = removed_in_all.get((part, f), 0) + len(gone)
    return {key: (*row, removed_in_all[key[0], key[1][key[2] - 1]]) for key, row in out.items()}


def test_audit_matches_running_the_filters(spark):
    docs = made_up_docs()
    labels = [(i, i % 2, int(i % 9 == 0)) for i in range(0, 300, 3)] + [(7, None, 1)]
    table = spark.createDataFrame([(*row, "x", "x", "x") for row in docs], DOCS)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit_filters(table, marks).collect()}
    assert got == audited_by_hand(docs, labels)


def test_audit_of_repeated_rows_and_empty_tables(spark):
    table = spark.createDataFrame([(1, "x", "en")] * 3 + [(None, "x", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 0)], "doc_id long, quality int, toxic int")
    rows = filter_audit.audit_filters(table, labels).where("filter_order = 'EABCD' and step = 1").collect()
    assert [(r.kept, r.removed, r.good_lost) for r in rows] == [(1, 3, 2)]
    assert filter_audit.audit_filters(table.limit(0), labels).count() == 0


def test_neighbour_swaps_visit_every_order():
    order, seen = list("ABCDE"), {"ABCDE"}
    for at in filter_audit.neighbour_swaps(5):
        order[at : at + 2] = order[at + 1], order[at]
        seen.add("".join(order))
    assert len(seen) == 120 and len(filter_audit.neighbour_swaps(5)) == 119
