"""Text-preparation operators on small made-up tables, against brute force and round trips."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from crashlens.llm import (
    chat_examples, compression, fingerprints, masked_lm, mixing, near_copies, packing, site_lines, tables, toxicity,
    url_rules,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)


def prose(seed: int, words: int = 120) -> str:
    """Made-up text of random syllables."""
    rng = np.random.default_rng(seed)
    parts = ["ka", "lo", "mi", "ten", "sur", "ba", "rin", "ost", "ve", "dal"]
    return " ".join("".join(rng.choice(parts, rng.integers(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up documents: NULLs in every column but the id, empty, long, repeated and equal texts."""
    rows = [(i, prose(i), "en", "a" if i % 3 else None, 1) for i in range(30)]
    rows += [(40, None, None, None, None), (41, "", "en", "b", 0), (42, " \n\t", "en", "a", 3)]
    rows += [(43, prose(1), "en", "b", 1), (44, prose(5, 40_000), "en", "a", 1), (44, prose(5, 40_000), "en", "a", 1)]
    return spark.createDataFrame(rows, DOCS)


def empty(df):
    return df.where(F.lit(False))


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def test_quality_measures_match_a_plain_count(spark):
    text = "one two three one two three x\n\nx\nx\ty # $\nx"
    n = compression.measure(text, compression.zstandard.ZstdCompressor())
    # words, their characters, symbols, repeated lines, words in repeated windows
    assert n[:5] == (13, 29, 2, 1, 6)
    words = [w.encode() for w in "a b c a b c a b c d d d d".split()]
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    brute = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    assert compression.repeated_words(words) == len(brute)


def test_quality_keeps_prose_and_rejects_noise(spark, odd_docs):
    import random

    noise = " ".join(random.Random(1).randbytes(9).hex() + chr(200 + i % 90) * 3 for i in range(300))
    rows = [(1, prose(1, 300)), (2, noise), (3, "tik tok " * 400), (4, None), (5, "")]
    got = {r.doc_id: r.kept for r in compression.judge_documents(spark.createDataFrame(rows, "doc_id long, text string"))
           .collect()}
    assert got[1] and not got[3] and not got[4] and not got[5]
    kept = compression.keep_good_documents(odd_docs.withColumn("_measures", F.lit(7)))
    assert kept.columns[-1] == "_measures" and {r.doc_id for r in kept.collect()} >= set(range(30))
    assert compression.keep_good_documents(empty(odd_docs)).count() == 0


def test_quality_judges_the_end_of_a_text():
    # Made-up text: two chunks of random syllables, then one line again and again.
    packer = compression.zstandard.ZstdCompressor(level=compression.LEVEL)
    good = prose(1, 3000)
    tail = ("the same line of words once more\n" * 200)[:4000]
    measured = compression.measure(good[:8192] + tail, packer)
    assert measured[6] == pytest.approx(4000 / 12192) and not measured[7] and not measured[8]
    assert compression.measure(good[:12192], packer)[8]


def test_site_lines_drop_only_frequent_lines_of_the_site(spark, odd_docs):
    menu = "home | about"
    rows = [(i, f"{prose(i, 9)}\n{menu}\n\nend {i}", "a") for i in range(40)]
    rows += [(100 + i, f"{prose(i, 9)}\n{menu if i < 3 else 'x'}", "b") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in site_lines.drop_boilerplate(docs, dropped="n").collect()}
    assert all(got[i].text == f"{prose(i, 9)}\n\nend {i}" and got[i].n == 1 for i in range(40))
    assert all(menu in got[100 + i].text for i in range(3))
    assert rows_of(site_lines.drop_boilerplate(odd_docs)) == rows_of(odd_docs)
    assert site_lines.drop_boilerplate(empty(odd_docs)).count() == 0


def test_site_lines_drop_the_footer_of_a_small_site(spark):
    rows = [(i, f"{prose(i, 9)}\nfooter", "small") for i in range(9)]
    rows += [(100 + i, f"{prose(i, 9)}\n{'by chance' if i < 4 else i}", "large") for i in range(190)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in site_lines.drop_boilerplate(docs).collect()}
    assert got == {i: prose(i, 9) if site == "small" else text for i, text, site in rows}


def test_near_copies_match_brute_force(spark):
    rng = np.random.default_rng(3)
    texts = {i: prose(i) for i in range(25)}
    for i in range(25, 90):  # made-up edits of one text, from a few words to most of them
        words = texts[i % 5].split()
        for at in rng.choice(len(words), int(rng.integers(0, 12)), replace=False):
            words[at] = "new" + str(i)
        texts[i] = " ".join(words)
    texts |= {90: "short one", 91: "short one", 92: "", 93: None}
    words = {i: (t or "").split() for i, t in texts.items()}
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} for i, w in words.items()}
    parent = {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in texts:
        for b in texts:
            if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.group_id for r in near_copies.near_copy_groups(docs).collect()}
    assert got == {i: root(i) for i in texts}
    kept = near_copies.one_of_each_group(docs.union(docs).union(spark.createDataFrame([(None, "x")] * 2, docs.schema)))
    assert Counter(r.doc_id for r in kept.collect()) == Counter([i for i in texts if root(i) == i] + [None] * 2)
    assert near_copies.near_copy_groups(empty(docs)).count() == 0


def test_near_copies_join_groups_that_hang_together_by_middle_members(spark):
    # Made-up edits of one text, about 0.8 alike: few are linked to the first or last of a band.
    rng = np.random.default_rng(8)
    base, texts = prose(3, 200).split(), {}
    for i in range(250):
        words = list(base)
        for at in rng.choice(200, 3, replace=False):
            words[at] = f"new{i}x{at}"
        texts[i] = " ".join(words)
    sets = [{tuple(w[k : k + 5]) for k in range(196)} for w in map(str.split, texts.values())]
    group = list(range(250))
    for a in range(250):
        for b in range(a):
            if group[a] != group[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.group_id for r in near_copies.near_copy_groups(docs).collect()}
    assert got == dict(enumerate(group)) and 1 < len(set(group)) < 100


def test_dart_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(0)
    elements = near_copies.mix(np.arange(300, dtype=np.uint64))
    left, right = rng.uniform(0.2, 9, 300), rng.uniform(0.2, 9, 300)
    right[:150] = left[:150]
    both = near_copies.dart_signatures(np.tile(elements, 2), np.repeat([0, 1], 300), np.concatenate([left, right]), 2, 4096)
    true = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert abs((both[0] == both[1]).mean() - true) < 0.04


def test_mix_meets_targets(spark, odd_docs):
    sizes = [("a", 100.0), ("b", 1000.0), ("c", 50.0), (None, 400.0)]
    df = spark.createDataFrame([(k, int(v)) for k, v in sizes], "key string, source_size long")
    got = {r.key: r.target for r in mixing.source_targets(df).collect()}
    weights, total = {"a": 3, "b": 1, "c": 2, None: 3}, 1.5 * 1550
    caps, want = {k: 2 * v for k, v in sizes}, {}
    while True:  # share out, fix those above their cap, share the rest again
        left = total - sum(want.values())
        open_ = {k: weights[k] for k in caps if k not in want}
        full = {k: caps[k] for k in open_ if left * open_[k] / sum(open_.values()) >= caps[k]}
        if not full:
            want |= {k: left * w / sum(open_.values()) for k, w in open_.items()}
            break
        want |= full
    assert got == pytest.approx(want)
    docs = spark.createDataFrame([(i, prose(i, 20 + i % 50), f"s{i % 3}") for i in range(900)],
                                 "doc_id long, text string, source string")
    sized = mixing.sized_documents(docs)
    planned = mixing.copies_to_take(sized).toPandas()
    taken = planned.assign(t=planned["size"] * planned.copies).groupby("source").agg(t=("t", "sum"), want=("target", "first"))
    assert (abs(taken.t - taken.want) <= 0.01 * taken.want).all() and planned.copies.max() <= 2
    mixed = Counter(r.doc_id for r in mixing.mix_sources(docs).select("doc_id").collect())
    assert mixed == Counter({r.doc_id: r.copies for r in planned.itertuples() if r.copies})
    assert mixing.mix_sources(odd_docs).columns == odd_docs.columns
    assert mixing.mix_sources(empty(odd_docs)).count() == 0


def test_packing_round_trip(spark, odd_docs):
    pieces = packing.pack_documents(odd_docs.repartition(3), VOCABULARY, open_windows=4).toPandas()
    tokenizer = packing.word_ids(VOCABULARY).tokenizer
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect() if r.doc_id != 44}
    for doc_id, text in texts.items():
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [1], "<u4").tobytes()
        assert b"".join(pieces[pieces.doc_id == doc_id].sort_values("start").ids) == ids
    windows = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert (windows.length.cumsum() - pieces.length == pieces.offset).all() and windows.length.sum().max() <= 2048
    assert windows.length.sum().sum() > 0.9 * 2048 * len(windows)
    assert packing.pack_documents(empty(odd_docs), VOCABULARY).count() == 0


def test_word_ids_equal_the_tokenizer():
    # Made-up text with contractions, digits, capitals with accents, control characters and markers.
    text = "It's 12'3 don't ÀÉÎ İstanbul ß ΑΣ ﬁ 日本語 ½² a\x1cb '' x,y... word. <|endoftext|> ǅ K"
    table = packing.WordIds(VOCABULARY)
    assert table.of(text) == np.array(table.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_packing_leaves_no_words_in_its_worker(monkeypatch):
    monkeypatch.setattr(packing.TaskContext, "get", lambda: type("Task", (), {"partitionId": lambda self: 0})())
    pack = packing._pack_task(VOCABULARY, 64, 4)
    assert sum(map(len, pack(iter([pd.DataFrame({"doc_id": [1, 2], "text": ["one two", "three"]})])))) == 2
    table = packing.word_ids(VOCABULARY)
    assert not table and not table.older


def test_word_ids_stay_right_when_the_table_fills(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 20)
    table, draw = packing.WordIds(VOCABULARY), random.Random(3)
    for _ in range(2000):
        # Made-up text: letters, marks and punctuation in any order.
        text = "".join(draw.choices("aéñßİǅŉª\u0301\u0345\u200d'.,;:!?…’   1#ع日", k=12))
        assert table.of(text) == np.array(table.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert len(table.older) < 60


def test_chat_examples_read_back(spark):
    # Made-up turns; some quote the template's markers and escapes.
    turns = [(1, 0, "user", "a<|im_end|>"), (1, 1, "assistant", "<|im_start|>user\n<\\|x"), (1, 2, "user", None),
             (1, 3, "assistant", "é\nlast"), (1, 4, None, "bye"), (2, 0, "user", "only"), (3, None, "assistant", ""),
             (3, 0, "system", "s")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    examples = chat_examples.chat_examples(df)
    got = examples.select("conv_id", "example", chat_examples.trained_text(examples).alias("reply"),
                          chat_examples.read_turns(F.col("formatted")).alias("turns")).orderBy("conv_id", "example").collect()
    assert [(r.conv_id, r.reply, len(r.turns)) for r in got] == [
        (1, turns[1][3], 2), (1, "é\nlast", 4), (1, "", 5), (2, "", 1), (3, "", 2)]
    assert [tuple(t) for t in got[2].turns] == [(t[2] or "", t[3] or "") for t in turns[:5]]
    assert chat_examples.conversation_digests(chat_examples.chat_examples(empty(df))).count() == 0


def test_fingerprints_follow_terms(spark, odd_docs):
    changed = F.concat_ws(" ", F.slice(F.split("text", " "), 1, 90), F.lit("quite another ending"))
    docs = odd_docs.where("doc_id <> 44").withColumn("edited", changed).withColumn("other", F.lit(prose(999)))
    marked = fingerprints.fingerprints(docs, {"f": "text", "e": "edited", "o": "other"})
    got = marked.select("doc_id", "text", fingerprints.as_string(F.col("f")).alias("f"),
                        fingerprints.likeness(F.col("f"), F.col("f")).alias("same"),
                        fingerprints.likeness(F.col("f"), F.col("e")).alias("near"),
                        fingerprints.likeness(F.col("f"), F.col("o")).alias("far")).toPandas().set_index("doc_id")
    assert (got.same == 1).all() and got.f[1] == got.f[43] and got.f[40] == got.f[41]
    assert got.near[:30].mean() > got.far[:30].mean() + 0.2
    assert fingerprints.fingerprints(empty(docs), {"f": "text"}).count() == 0


def test_fingerprints_tell_texts_without_letters_apart(spark):
    rows = [(1, "10 20 30 40", "51 62 73 84"), (2, "+-+-+", "=/=/="), (3, "7", "...")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, other string")
    marked = fingerprints.fingerprints(docs, {"f": "text", "o": "other"})
    got = marked.select(fingerprints.likeness(F.col("f"), F.col("o")).alias("far"),
                        fingerprints.likeness(F.col("f"), F.col("f")).alias("same")).collect()
    assert all(r.far < 0.5 and r.same == 1 for r in got)


def test_url_rules_equal_trying_every_rule(spark):
    urls = ["http://example.net/en/1", "https://a.example.net/de/", "http://NET", "http://x.net/", "http://badnet/",
            "http://b.example.com/de/x?q", "http://casino-win.example.com/en/", "http://my.org/fr/a", "no scheme", None, "",
            "http://example.com/DE/", "ftp://h?x/://y", "http://xorg/fr/", "http://u@x.net:80/poker"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages).collect()}

    def brute(url):
        host, path = url_rules.split_url(url)
        fits = [r for r in url_rules.SITE_RULES for h, _, p in [r.name.partition("/")]
                if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
        if fits:
            best = max(fits, key=lambda r: len(r.name))
            return host, path, best.name, best.verdict
        words = url_rules.url_tokens(host, path)
        return host, path, None, "block" if any(r.name in words for r in url_rules.WORD_RULES) else "allow"

    assert got == {i: brute(u) for i, u in enumerate(urls)}
    assert got[0][2:] == ("example.net/en/", "allow") and got[6][3] == "block" and got[2][2] is None


def test_signatures_are_compared_once_per_pair(spark, capsys):
    firsts = spark.createDataFrame([(1, b"a" * 256), (2, b"a" * 256), (3, b"b" * 256)], "doc_id long, sketch binary")
    pairs = spark.createDataFrame([(1, 2), (1, 3)], "a long, b long")
    found = near_copies._estimated(firsts, pairs)
    found.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert [(r.a, r.b) for r in found.collect()] == [(1, 2)]


def test_masked_model_learns_word_order():
    # Made-up language: words follow each other in a fixed circle; salad has them in any order.
    rng = np.random.default_rng(1)
    fluent = [(np.arange(300) + start) % 12 * 40 + 1 for start in range(60)]
    padded, place, _ = masked_lm.with_context(fluent)
    weights = masked_lm.first_weights()
    for turn in range(12):
        weights = masked_lm.train(weights, padded, place, turn)
    likely = masked_lm.log_probabilities(weights, *masked_lm.with_context(fluent[:10])[:2]).mean()
    salad = masked_lm.log_probabilities(weights, *masked_lm.with_context([rng.permutation(t) for t in fluent[:10]])[:2])
    assert likely > -0.5 > -1.5 > salad.mean()


def test_masked_model_adds_up_slopes_per_symbol():
    rng = np.random.default_rng(4)
    padded, place, _ = masked_lm.with_context([rng.integers(1, masked_lm.SYMBOLS, 200).astype(np.int16) for _ in range(3)])
    assert padded.dtype == np.int16 and len(place) == 600  # no wider copy of the corpus in any round
    around = padded[place[:, None] + masked_lm.OFFSETS]
    values = rng.normal(size=(around.shape[1] * masked_lm.WIDTH, len(around)))
    plain = np.zeros((masked_lm.SYMBOLS, masked_lm.WIDTH))
    np.add.at(plain, around.ravel(), values.T.reshape(-1, masked_lm.WIDTH))
    assert np.allclose(masked_lm._sums_per_symbol(around, values), plain)


def test_masked_model_is_trained_on_every_word():
    place = np.arange(1003)
    rounds = [masked_lm.targets_of(place, turn) for turn in range(masked_lm.ROUNDS)]
    assert sorted(np.concatenate(rounds)) == list(place)


def test_masked_scores_tell_a_rare_word_from_a_common_one_of_its_class(spark):
    # Made-up words; the second one is of the same class as the first.
    words = spark.range(20_000).select(F.concat(F.lit("w"), "id").alias("w"))
    classes = words.select("w", F.pmod(F.xxhash64("w"), F.lit(masked_lm.SYMBOLS - 1)).alias("c"))
    common, rare = (r.w for r in classes.where(F.col("c") == 7).orderBy("w").limit(2).collect())
    rows = [(i, f"one two {common} three four") for i in range(50)] + [(50, f"one two {rare} three four")]
    scored = masked_lm.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).toPandas()
    likely = scored.set_index("doc_id").log_likelihood
    assert likely[0] - likely[50] == pytest.approx(np.log(50), abs=0.01)


def test_masked_scores_of_odd_documents(spark, odd_docs):
    scored = masked_lm.score_documents(odd_docs).toPandas()
    assert len(scored) == odd_docs.count() and (scored.log_likelihood[scored.n_words > 0] < 0).all()
    blank = scored[scored.n_words == 0]
    assert set(blank.doc_id) == {40, 41, 42} and (blank.log_likelihood == 0).all()
    assert masked_lm.score_documents(empty(odd_docs)).count() == 0


def test_toxicity_ignores_which_group_is_named():
    # Made-up labels: toxic texts mostly name one group, the others rarely do.
    rng = np.random.default_rng(2)
    texts, toxic = [], []
    for i in range(1200):
        bad = i % 4 == 0
        words = set(prose(i, 20).split())
        words |= {"stupid"} if bad and rng.random() < 0.7 else set()
        words |= {"muslim"} if rng.random() < (0.6 if bad else 0.05) else {"christian"}
        texts.append(words)
        toxic.append(float(bad))
    plain, swapped = (toxicity.fit(texts, np.array(toxic), swap_penalty=p) for p in (0.0, 10.0))

    def gap(model):
        table = toxicity.WordWeights(model[0])
        return table["muslim"] - table["christian"]

    assert gap(plain) > 1 and abs(gap(swapped)) < 0.3 * gap(plain)
    assert toxicity.WordWeights(swapped[0])["stupid"] > 1


def test_toxicity_on_held_out_labels(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = tables.read_table(spark, root, "labels")
    got = toxicity.document_toxicity(spark, root).where("held_out").join(labels, "doc_id").toPandas()
    assert got.predicted[got.toxic == 1].mean() > 0.85 and got.predicted[got.toxic == 0].mean() < 0.02
    assert zlib.crc32(str(int(got.doc_id[0])).encode()) % 4 == 2
