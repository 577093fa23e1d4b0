"""The stages of the corpus pipeline, one after another. All texts are made up for the test."""

import random

import pytest

from corpus_pipeline import STAGES
from shoplens.llm.storage import written

WORDS = "the and of house river window garden morning letter winter people music table story".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, taken string"


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """The documents that each stage keeps, by number."""
    rng = random.Random(4)

    def text(n):
        return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ly", "er"]) for _ in range(n))

    question = text(40)
    copied = text(120)
    texts = {i: text(120) for i in range(12)}
    texts |= {20: copied, 21: copied, 22: f"{text(60)}\n{question}\n{text(60)}", 30: None, 31: "", 32: "12 % 3"}
    changed = copied.split(" ")
    changed[60] = "changed"
    texts[23] = " ".join(changed)
    rows = [(i, t, "en", rng.choice(["a", "b"]), len(t or ""), "clash", "clash") for i, t in texts.items()]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    docs, found = spark.createDataFrame(rows, SCHEMA), {}
    for name, stage in STAGES:
        before = docs.columns
        docs = written(stage(spark, docs, folder), f"test-{name}")
        found[name] = {r["doc_id"] for r in docs.collect()}
        assert name == "mix" or docs.columns == before
    return found


def test_each_stage_drops_what_it_is_for(stages):
    clean = set(range(12))
    assert stages["language"] == clean | {20, 21, 22, 23}
    assert stages["repeated_lines"] == clean | {20, 22, 23}
    assert stages["near_duplicates"] == clean | {20, 22}
    assert stages["benchmark"] == clean | {20}
    assert stages["mix"] and stages["mix"] <= clean | {20}
