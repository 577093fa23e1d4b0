"""Text operators against brute force and exact expectations. All texts are made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import sentencepiece
from pyspark.sql import functions as F

from shoplens.llm import (
    language_evidence,
    line_runs,
    quality_outliers,
    quoted_threads,
    shingle_join,
    source_mixing,
    substring_dedup,
    template_matches,
    token_counts,
    url_filter,
)

SCHEMA = "doc_id long, text string, lang string, source string, size string, runs string"
WORDS = [a + b for a in "ba de ki lo mu ra sen tor".split() for b in "na pe ri so tu van".split()]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def edited(rng, text, share):
    return " ".join(rng.choice(WORDS) if rng.random() < share else w for w in text.split(" "))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, repeated lines and odd texts."""
    rng = random.Random(5)
    passage = "\n".join(sentence(rng, 20) for _ in range(4))
    base = sentence(rng, 150)
    found = [None, "", " \n\t", "one", "one two", "Ärger é 日本 😀", "x" * 5000, "a b " * 3000]
    found += [edited(rng, base, rng.choice([0, 0.01, 0.03, 0.3])) for _ in range(25)]
    found += ["\n".join([sentence(rng, 30), passage, sentence(rng, 9)]) for _ in range(6)]
    found += [sentence(rng, rng.randrange(1, 200)) for _ in range(25)]
    found += [found[10], found[35], found[35].upper()]
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "en", "de"][i % 3], [None, "a", "b", "a"][i % 4], "clash", None)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def components_by_all_pairs(texts, size, percent):
    """Set size and smallest reachable text of every text."""
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        last = max(1, len(words) - size + 1)
        sets.append({tuple(words[i:i + size]) for i in range(last)} if words else set())
    group = list(range(len(texts)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80), (2, 50)])
def test_similarity_join_equals_all_pairs(docs, texts, size, percent):
    rows = shingle_join.join_similar(docs, size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows
            } == components_by_all_pairs(texts, size, percent)


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_edited_copies_far_from_their_original_still_find_each_other(spark, size, percent):
    rng = random.Random(percent)
    base = sentence(rng, 160)
    texts = [base] + [edited(rng, base, rng.uniform(0, 0.12)) for _ in range(60)]
    for _ in range(60):  # edits of edits drift away from the original in chains
        texts.append(edited(rng, rng.choice(texts), rng.uniform(0, 0.04)))
    expected = components_by_all_pairs(texts, size, percent)
    groups = Counter(component for _, component in expected.values())
    assert sum(times > 1 for times in groups.values()) > 3
    rows = shingle_join.join_similar(spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected


def test_repeated_strings_equal_a_count_of_all_strings(docs, texts):
    data, length = [(t or "").encode() for t in texts], 60
    times = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    rows = {r.doc_id: r for r in substring_dedup.drop_repeated_strings(docs, length).collect()}
    assert len(rows) == len(texts)
    for key, d in enumerate(data):
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if times[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(d, gone) if not g)
        spans = len(bytes(gone).replace(b"\0", b" ").split())
        row = rows[key]
        assert (row.n_bytes, row.n_removed, row.n_spans, row.kept_sha256) == (
            len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest())


def test_a_common_string_sends_its_name_once_and_keeps_all_places():
    keys = np.arange(1000, dtype=np.int64)
    names = np.where(keys < 900, 7, keys).astype(np.uint64)  # 900 documents share one string
    rows = substring_dedup.packed_names(keys, np.full(1000, 5, np.int32), names, buckets=8)
    asking = rows[rows["names"].notna()]
    assert sum(len(x) for x in asking["names"]) == 8 * 101
    found = pd.concat([substring_dedup._repeated_in_bucket(part)
                       for _, part in rows.groupby("bucket")])
    assert sorted(found["doc_id"]) == list(range(900))
    assert all(np.frombuffer(x, np.int32).tolist() == [5] for x in found["starts"])


def test_repeated_lines_go_from_later_documents_only(docs, texts):
    rows = {r.doc_id: r for r in line_runs.drop_repeated_runs(docs, 50).collect()}
    assert [rows[i].text for i in range(8)] == texts[:8]
    with_passage = [i for i, t in enumerate(texts) if t and t.count("\n") == 5]
    first, *later = with_passage
    assert rows[first].n_removed == 0 and rows[first].text == texts[first]
    for i in later[:5]:
        lines = texts[i].split("\n")
        assert rows[i].text in ("\n".join([lines[0], lines[5]]), "")
    assert rows[first]["size"] == "clash"


def test_repeated_lines_go_from_the_first_to_the_last(spark):
    rng = random.Random(4)
    pool = [sentence(rng, n) for n in (1, 2, 3, 5, 8, 13, 21, 34, 60, 40)]
    texts = [pool[8:], pool[8:]]
    for _ in range(60):
        start = rng.randrange(8)
        old = rng.choice(texts)[start:start + rng.randrange(1, 9)]
        texts.append(rng.choices(pool, k=rng.randrange(4)) + [sentence(rng, rng.randrange(1, 30))]
                     + old + [sentence(rng, rng.randrange(1, 30))])
    runs = [(tuple(t[i:j]), d, i) for d, t in enumerate(texts) for i in range(len(t))
            for j in range(i + 1, len(t) + 1) if len(" ".join(t[i:j]).split()) >= 50]
    first = {}
    for run, d, i in runs:
        first[run] = min(first.get(run, (d, i)), (d, i))
    gone = {(d, k) for run, d, i in runs if first[run] < (d, i) for k in range(i, i + len(run))}
    docs = spark.createDataFrame([(d, "\n".join(t)) for d, t in enumerate(texts)],
                                 "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_runs.drop_repeated_runs(docs, 50).collect()}
    assert found[1] == ""
    assert found == {d: "\n".join(line for k, line in enumerate(t) if (d, k) not in gone)
                     for d, t in enumerate(texts)}


def test_token_counts_equal_the_library(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = token_counts.count_tokens(docs, path).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in rows} == {
        i: (len((t or "").encode()), len(library.encode(t or ""))) for i, t in enumerate(texts)}
    with open(path, "rb") as file:
        merger = token_counts.PairMerger(file.read())
    rng = random.Random(3)
    for _ in range(500):
        text = "".join(rng.choice("ab ▁\n\t\réthe<s>x ") for _ in range(rng.randrange(50)))
        assert merger.count(text) == len(library.encode(text))


def test_base_counts_by_hand(spark):
    text = "a b c d\n# a b c\n\n x\nx \n x"
    row = quality_outliers.text_counts(
        spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).collect()
    assert [tuple(r) for r in row] == [(1, 11, 11, 1, 1, 6), (2, 0, 0, 0, 0, 0)]


def test_outliers_are_judged_within_their_group(spark):
    rng = random.Random(9)
    rows = [(i, sentence(rng, 120), "en", "a") for i in range(300)]
    rows += [(1000 + i, sentence(rng, 120).replace(" ", " ### "), "en", "a") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality_outliers.judge_quality(docs).where("kept").collect()}
    assert kept == set(range(300))


def test_repetition_alone_can_make_an_outlier(spark):
    rng = random.Random(10)
    rows = [(i, sentence(rng, 120), "en", "a") for i in range(300)]
    rows.append((300, sentence(rng, 64) + "\nba de ki" * 19, "en", "a"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    lost = quality_outliers.judge_quality(docs).where("not kept").collect()
    assert [(r.doc_id, r.base_failed) for r in lost] == [(300, False)]


def test_outlier_limits_change_smoothly_with_the_size_of_a_source(spark):
    rng = random.Random(11)
    usual = [(i, sentence(rng, 120), "en", "a") for i in range(400)]
    other = [(1000 + i, sentence(rng, 120).replace(" ", " # ", 20), "en", "b") for i in range(202)]
    distances = []
    for n in (2, 198, 202):
        docs = spark.createDataFrame(usual + other[:n],
                                     "doc_id long, text string, lang string, source string")
        distances.append(quality_outliers.judge_quality(docs).where("doc_id = 1000").first().distance)
    few, fewer, more = distances
    assert few > fewer > more > 0.9 * fewer


def test_mix_meets_targets_and_repeats(docs, texts):
    first = source_mixing.mix_sources(docs, F.lit(1.0)).collect()
    assert sorted(map(str, first)) == sorted(map(str, source_mixing.mix_sources(docs, F.lit(1.0))
                                                 .collect()))
    total = sum(r.size for r in first)
    assert sum({r.source: r.target for r in first}.values()) == pytest.approx(total)
    for source in ("a", "b", None):
        own = [r for r in first if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own)
        assert all(r.taken <= 3 * r.size for r in own)


def test_targets_stop_at_three_passes(spark):
    sizes = spark.createDataFrame([(1, "a", 10), (2, "b", 90), (3, "c", 5)],
                                  "_id int, source string, source_size long")
    weight = F.element_at(F.array(F.lit(1.0), F.lit(1.0), F.lit(8.0)), F.col("_id"))
    found = {r.source: r.target for r in source_mixing.source_targets(sizes, weight, 3).collect()}
    assert found == pytest.approx({"a": 30.0, "b": 60.0, "c": 15.0})


def test_templates_find_questions_with_other_values(spark):
    ask = ("{} buys {} red apples and {} green pears at the old market while {} pays for "
           "all of them with {} coins from a small purse")
    items = spark.createDataFrame([(1, ask.format("Ann", 3, 4, "Bob", 9)), (2, "too short"),
                                   (3, None)], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, "so then " + ask.format("Ann", 3, 4, "Bob", 9) + " and more"),
        (2, ask.format("Eve", 5, 7, "Tom", 8)), (3, ask.format("Eve", 5, 5, "Eve", 5)),
        (4, "nothing of the kind is asked here"), (5, None), (6, "too short")],
        "doc_id long, text string")
    found = template_matches.judge_contamination(docs, items).where("contaminated").collect()
    assert {r.doc_id: r.item_id for r in found} == {1: 1, 2: 1, 6: 2}


def test_a_changed_value_ends_a_template_match_only_there():
    item = ("The farmer sold 12 baskets of plums to Nora and then drove home along the river before "
            "dark . The next day 12 more baskets went to Nora for the same price as before")
    verbatim = item.replace("dark . The", "dark . Her")
    assert template_matches.matched_tokens(verbatim, item, 13) >= 20
    other = verbatim.replace("12", "45").replace("Nora", "Emil")
    assert template_matches.matched_tokens(other, item, 13) >= 20
    assert template_matches.matched_tokens(other.replace("Her", "The"), item, 13) == 33
    mixed = "He sold {} red plums and {} old pears to {} and {} for {} coins each at noon on {}"
    chance = mixed.format(5, 5, "Eve", "Eve", 5, "Eve")
    assert template_matches.matched_tokens(
        chance, mixed.format(3, 4, "Ann", "Bob", 9, "Friday"), 13) == 0


def test_short_items_match_as_wholes(spark):
    ask = "Which of the {} rivers near {} is longest"
    items = spark.createDataFrame([(1, ask.format(3, "Ulm")), (2, "Who won"), (3, "..."), (4, "")],
                                  "item_id long, text string")
    docs = spark.createDataFrame([
        (1, f"so then: {ask.format(3, 'Ulm')} and more of it"), (2, ask.format(5, "Rom")),
        (3, "Which of the 3 rivers near Ulm is deepest"), (4, "who cares Who won that game"),
        (5, "Who won?"), (6, "..."), (7, "")], "doc_id long, text string")
    found = template_matches.find_contaminated(docs, items).collect()
    assert {(r.doc_id, r.item_id, r.n_matched) for r in found} == {(1, 1, 9), (2, 1, 9), (5, 2, 2)}


def test_most_benchmark_questions_are_found_with_other_values(spark, small_root):
    """Every number and every capitalised word of an item gets another value, the same each time."""
    items = spark.read.parquet(os.path.join(small_root, "benchmark.parquet"))
    items = items.where("text is not null").select("item_id", "text")
    asked = {r.item_id: r.text for r in items.collect()}
    altered = [(i, re.sub(r"\b([0-9]+|[A-Z]\w*)", lambda m: str(int(m[0]) + 17) if m[0].isdigit()
                          else "Q" + m[0][::-1].lower(), text)) for i, text in asked.items()]
    docs = spark.createDataFrame([(i, f"before it {text} after it") for i, text in altered],
                                 "doc_id long, text string")
    found = template_matches.judge_contamination(docs, items).where("item_id = doc_id").count()
    assert found >= 0.9 * len(asked)


def test_questions_of_numbers_and_names(spark):
    asks = ["Evaluate 12 + 7 * 31 - 45 / 9 + 8 * 6 - 14 + 22 * 3 - 5 + 17",
            "Ann Bob Eve Tom Kim Lee Max Zoe Ida Jon Pia Uwe Eli"]
    items = spark.createDataFrame(list(enumerate(asks)), "item_id long, text string")
    docs = spark.createDataFrame([
        (1, f"so then 4 Go {asks[0]} 8 9 and more"), (2, f"X 3 Y {asks[1]} Z 5"),
        (3, "Evaluate 13 + 8 * 32 - 46 / 10 + 9 * 7 - 15 + 23 * 4 - 6 + 18"),
        (4, asks[0].replace("45", "46")), (5, "Tom Eve Bob Ann Lee Kim Zoe Max Jon Ida Uwe Pia Jo"),
        (6, "Evaluate 13 - 8 + 32 * 46 + 10 / 9 - 7 * 15 + 23 - 4 + 6 * 18"),
        (7, "1 - 2 - 3 - 4 - 5 - 6 - 7 - 8 - 9 - 10 - 11 - 12 - 13 - 14")], "doc_id long, text string")
    found = template_matches.find_contaminated(docs, items).collect()
    assert {(r.doc_id, r.item_id, r.n_matched) for r in found} == {
        (1, 0, 13), (2, 1, 13), (3, 0, 13), (4, 0, 13)}


def test_languages_weigh_declared_and_text(spark):
    rng = random.Random(2)
    words = {"en": "the and of house water light".split(), "de": "der und das haus wasser".split()}
    rows = [(i, " ".join(rng.choices(words[lang], k=30)), lang, "h")
            for i in range(100) for lang in [["en", "de"][i % 2]]]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string, host string")
    model = language_evidence.fit_languages(labelled)
    asked = spark.createDataFrame(
        [(1, "der und das wasser", None, "h"), (2, "12 34", None, None), (3, None, "en", "h"),
         (4, "the water and the light of the house", "de", "x")],
        "doc_id long, text string, lang string, host string")
    none = F.lit(None).cast("string")
    found = {r.doc_id: (r.language, r.kept) for r in language_evidence.identify_languages(
        asked, "doc_id", model, F.col("lang"), F.col("host"), none, none).collect()}
    assert found == {1: ("de", True), 2: (None, False), 3: (None, False), 4: ("en", True)}


def test_url_rules_and_model(spark):
    labelled = spark.createDataFrame(
        [(f"http://{name}{i}.com/", int(name == "casino")) for name in ("casino", "garden")
         for i in range(9)], "url string, blocked int")
    urls = {"http://A.B.net/x?y": ("a.b.net", "/x", "net/", "block"),
            "http://b.net/en/1": ("b.net", "/en/1", "b.net/en/", "allow"),
            "http://cb.net/en/1": ("cb.net", "/en/1", "net/", "block"),
            "http://casino.org/#a/b": ("casino.org", "/", None, "block"),
            "http://garden.org?q": ("garden.org", "", None, "allow")}
    pages = spark.createDataFrame([(u, "clash") for u in [*urls, None, "plain"]],
                                  "url string, host string")
    rows = url_filter.filter_urls(pages, url_filter.train_url_model(labelled),
                                  [("net/", "block"), ("b.net/en/", "allow")]).collect()
    found = {r.url: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert {u: found[u] for u in urls} == urls
    assert found[None][:3] == found["plain"][:3] == ("", "", None)


def test_replies_find_what_they_quote(spark):
    rows = [(1, 0, "u", "Where is it?\nI looked."), (1, 1, "a", "There.\n> Where is it?\n> I looked."),
            (1, 2, "u", "Thanks\n> There.\n>> Where is it?"), (1, 3, "b", "No idea\n> I looked."),
            (1, None, "u", None), (2, 0, "u", "> lost text"), (2, 0, "u", "> lost text")]
    sent = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = [(r.conv_id, r.turn, r.reply, r.parent_turn, r.root_turn, r.depth)
             for r in quoted_threads.thread_conversations(sent).collect()]
    assert sorted(found, key=str) == sorted([
        (1, 0, "Where is it?\nI looked.", None, 0, 0), (1, 1, "There.", 0, 0, 1),
        (1, 2, "Thanks", 1, 0, 2), (1, 3, "No idea", 0, 0, 1), (1, None, "", None, None, 0),
        (2, 0, "", None, 0, 0), (2, 0, "", None, 0, 0)], key=str)


def test_empty_tables_give_empty_results(spark, nothing):
    items = nothing.select(F.col("doc_id").alias("item_id"), "text")
    none = F.lit(None).cast("string")
    model = language_evidence.fit_languages(nothing)
    for result in (
            shingle_join.join_similar(nothing), substring_dedup.drop_repeated_strings(nothing),
            line_runs.drop_repeated_runs(nothing), quality_outliers.judge_quality(nothing),
            source_mixing.mix_sources(nothing, F.lit(1.0)),
            template_matches.judge_contamination(nothing, items),
            language_evidence.identify_languages(nothing, "doc_id", model, F.col("lang"),
                                                 F.col("source"), none, none)):
        assert result.count() == 0
