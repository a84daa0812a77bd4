"""Every text operator and the whole pipeline on empty tables, clashing names, repeated rows and long texts."""

import numpy as np
import pytest

import corpus_pipeline
from crashlens.llm import chat_examples, languages, masked_lm, near_copies, tables, toxicity, url_rules

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLASHING = ["_key", "_no_key", "_salt", "_plan", "_copy", "_measures", "_boilerplate", "toxic", "label", "group_id", "size"]


def sentences(seed: int, words: int) -> str:
    """Made-up text of random syllables in short sentences."""
    rng = np.random.default_rng(seed)
    parts = ["ka", "lo", "mi", "ten", "sur", "ba", "rin", "ost", "ve", "dal"]
    text = ["".join(rng.choice(parts, rng.integers(1, 4))) for _ in range(words)]
    return "".join(w + (".\n" if i % 11 == 10 else " ") for i, w in enumerate(text))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, sentences(i, 90 + i), "en", "ab"[i % 2] if i % 5 else None, 1) for i in range(40)]
    rows += [(50, None, None, None, None), (51, "", "en", "a", 0), (52, rows[3][1], "fr", "b", 1), (53, sentences(9, 60_000), "en", "a", 1)]
    table = spark.createDataFrame(rows + rows[:2] + rows[-1:], SCHEMA)
    return table.selectExpr("*", *[f"'x' AS {name}" for name in CLASHING])


def test_pipeline_on_odd_documents(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept, table = {}, docs
    for name, stage in corpus_pipeline.STAGES:
        after = tables.written(stage(spark, table, str(tmp_path)), name)
        if name != "packing":
            assert after.columns == docs.columns
        kept[name] = {r.doc_id for r in after.select("doc_id").collect()}
        table = after
    assert kept["quality_rules"] == kept["line_dedup"] == {*range(40), 52, 53}
    assert kept["near_dedup"] == {*range(40), 53} and kept["source_mix"] <= kept["near_dedup"] and kept["packing"] == kept["source_mix"]
    result = corpus_pipeline.run(spark, str(tmp_path))
    windows = result.groupBy("sequence_id").sum("length").collect()
    assert {r.doc_id for r in result.collect()} == kept["packing"] and max(r[1] for r in windows) <= 2048


def test_pipeline_on_an_empty_table(spark, docs, tmp_path):
    docs.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_toxicity_of_odd_documents(spark, docs):
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] * 2, "doc_id long, toxic int")
    scored = toxicity.toxicity_scores(docs, labels)
    assert scored.columns == [*docs.columns, "score"] and scored.where("score BETWEEN 0 AND 1").count() == docs.count()
    assert toxicity.toxicity_scores(docs.limit(0), labels).count() == 0
    assert {r.score for r in toxicity.toxicity_scores(docs, labels.limit(0)).collect()} == {0.0}
    assert {r.score for r in toxicity.toxicity_scores(docs, labels.where("toxic = 1")).collect()} == {1.0}


def test_other_operators_on_clashing_names(spark, docs):
    groups = near_copies.near_copy_groups(docs)
    assert {r.doc_id: r.group_id for r in groups.collect()} == {i: 3 if i == 52 else 50 if i == 51 else i for i in [*range(40), *range(50, 54)]}
    assert masked_lm.score_documents(docs).count() == docs.count()
    assert languages.predict_languages(docs, docs).count() == docs.count()


def test_urls_and_chats_that_are_empty_repeated_or_long(spark):
    pages = spark.createDataFrame([(1, "http://example.net/en/" + "a/" * 50_000)] * 3, "page_id long, url string")
    judged = url_rules.judge_urls(pages).collect()
    assert len(judged) == 3 and {r.verdict for r in judged} == {"allow"} and url_rules.judge_urls(pages.limit(0)).count() == 0
    # Made-up turns: a repeated row is a turn of its own.
    turns = [(1, 0, "user", "word " * 100_000), (1, 1, "assistant", "yes"), (1, 1, "assistant", "yes")]
    examples = chat_examples.chat_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert [len(r.turns) for r in examples.select("example", chat_examples.read_turns("formatted").alias("turns"))
            .orderBy("example").collect()] == [2, 3]
