"""Boilerplate lines, license notices, the source mix and quality statistics on small rows."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from basketlens.llm.boilerplate import drop_boilerplate_lines
from basketlens.llm.license_scan import license_report, license_spans
from basketlens.llm.quality_classifier import fit, ngrams, score_quality
from basketlens.llm.quality_rules import keep_good_documents, learn_rules, quality_verdicts, text_statistics
from basketlens.llm.source_mix import mix_sources, mixed_documents

DOCS = "doc_id long, text string, source string"


def test_boilerplate_goes_from_its_site_only(spark):
    own = [(i, f"Menu\nstory {i}\n\n Menu ", "a") for i in range(10)] + [(10 + i, f"tale {i}\nMenu" if i == 0 else f"tale {i}", "b") for i in range(40)]
    odd = [(90, None, "a"), (91, "", "a"), (92, "Menu", "a"), (93, "Menu\nx", None), (None, "Menu\ny", "a")]
    docs = spark.createDataFrame(own + odd, DOCS).withColumn("n_lines", F.lit("old"))
    rows = drop_boilerplate_lines(docs).collect()
    assert len(rows) == len(own + odd)
    by_id = {r["doc_id"]: r for r in rows}
    assert by_id[3]["text"] == "story 3\n" and by_id[3]["n_dropped_lines"] == 2 and by_id[3]["n_lines"] == 4
    assert by_id[10]["text"] == "tale 0\nMenu"
    assert [by_id[i]["text"] for i in (90, 91, 92, 93, None)] == [None, "", "", "Menu\nx", "y"]


def test_one_copy_of_a_repeated_text_stays(spark):
    story = "\n".join(f"part {i} of a story that many pages of this site tell in full" for i in range(4))
    others = [(i, f"Menu\npage {i} has {i * 7} words of its own and {i * 11} more", "a") for i in range(60)]
    docs = spark.createDataFrame(others + [(100 + i, f"Menu\n{story}", "a") for i in range(40)] + [(None, "x\ny", "b")] * 6, DOCS)
    lines = {r["doc_id"]: r["text"] for r in drop_boilerplate_lines(docs).collect()}
    assert lines[0].startswith("Menu\n") and lines[1].startswith("page 1 ")
    assert lines[100] == story and {lines[100 + i] for i in range(1, 40)} == {""} and lines[None] == "x\ny"
    for stage in (corpus_pipeline.line_dedup, corpus_pipeline.near_duplicates, corpus_pipeline.source_mix):
        docs = stage(spark, docs.where("source = 'a'"), "")
    assert [r["doc_id"] for r in docs.collect() if story in r["text"]] == [100]


def test_menu_of_a_small_site_goes(spark):
    docs = spark.createDataFrame([(i, f"Menu\nstory {i}", "s") for i in range(4)], DOCS)
    assert sorted(r["text"] for r in drop_boilerplate_lines(docs).collect()) == ["Menu\nstory 0", "story 1", "story 2", "story 3"]


def test_few_pages_have_no_boilerplate(spark):
    docs = spark.createDataFrame([(1, "a\nb", "s"), (2, "a\nc", "s")], DOCS)
    assert sorted(r["text"] for r in drop_boilerplate_lines(docs).collect()) == ["a\nb", "a\nc"]
    assert drop_boilerplate_lines(docs.limit(0)).collect() == []


PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def phrases(text):
    """Places of phrases, found word by word."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_license_phrases_equal_a_word_by_word_search(spark):
    texts = [
        None, "", "...", "cc", "CC-BY", "cc by cc by", "cc cc by by", "x All\nrights, reserved", "all rights all rights reserved",
        "General Public License general public general public license", "general_public_license", "ééccé by", "cc by " * 3000, "the of the of",
        "This work is licensed under the GNU General Public License, version 3.", "CC BY", "CC BY",
    ]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(5, texts[5]), (None, "cc by")], "doc_id long, text string")
    rows = license_report(docs).collect()
    expected = [(i, *phrases(t)) for i, t in enumerate(texts)] + [(5, *phrases(texts[5])), (None, *phrases("cc by"))]
    got = [(r["doc_id"], r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for r in rows]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert license_report(docs.limit(0)).collect() == []


def test_changed_notices_are_found_and_other_text_is_not(spark):
    mit = ("x y z Permission is hereby granted, free of charge, to any person obtaining one copy of this software and its associated"
           " documentation files, to deal in the Software without any restriction")
    docs = spark.createDataFrame([(1, mit), (2, "permission to copy this software is granted to any person"), (3, "Licensed under CC BY-NC 4.0.")], "doc_id long, text string")
    labels = {r["doc_id"]: r["labels"] for r in license_report(docs).collect()}
    assert labels == {1: "mit", 2: "", 3: "cc-by,cc-by-nc-4.0"}
    place = license_spans(docs).where("label = 'mit'").first()
    assert (place["first_word"], place["last_word"]) == (3, 29)  # up to the last pair of words that is as in the notice


def targets(sizes, weights=(5, 2, 1), epochs=3):
    """Targets by sharing again and again until none is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    done, total = {}, float(sum(sizes.values()))
    while left := [s for s in order if s not in done]:
        share = (total - sum(done.values())) / sum(weight[s] for s in left)
        over = [s for s in left if weight[s] * share > epochs * sizes[s]]
        done.update({s: epochs * sizes[s] for s in over} if over else {s: weight[s] * share for s in left})
    return done


def test_mix_meets_each_target(spark):
    rows = [(i, " ".join(["w"] * (i % 7)), "abcde"[i % 5 if i % 3 else 0]) for i in range(300)]
    rows += [(1000, None, None), (1001, "one two\nthree", None), (1001, "one two\nthree", None), (1002, "x", "tiny"), (None, "a b", "a")]
    docs = spark.createDataFrame(rows, DOCS)
    found = mix_sources(docs).collect()
    assert len(found) == len(rows)
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    wanted, taken = targets(sizes), Counter()
    for r in found:
        taken[r["source"]] += r["taken"]
        assert 0 <= r["taken"] <= 3 * r["size"] and r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(wanted[r["source"]])
    assert all(abs(taken[s] - wanted[s]) <= 0.5 for s in sizes)
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, mix_sources(docs.repartition(7)).collect()), key=str)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        words[r["source"]] += len(r["text"].split())
    assert +words == +taken


def test_mix_of_nothing(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, " ", "b")], DOCS)
    assert [r["taken"] for r in mix_sources(docs).collect()] == [0, 0]
    assert mix_sources(docs.limit(0)).collect() == [] and mixed_documents(docs).collect() == []


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    inside = {i + j for i in range(len(words) - 2) for j in range(3) if windows[tuple(words[i : i + 3])] > 1}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_statistics_equal_a_plain_count(spark):
    texts = [None, "", "a", "a b", "a b c a b c", "é # *\n\n é # *\né # *", "x x x x", " wide space", "日本 |<>&%$ \x1c y", "ab cd ef " * 20_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    rows = {r["doc_id"]: tuple(r)[1:6] for r in text_statistics(docs, ["doc_id", "n_words"]).collect()}
    assert rows == {i: counted(t) for i, t in enumerate(texts)}


def labelled(n=600):
    """Made-up texts: bad ones have a sign after every word."""
    rng = np.random.default_rng(1)
    texts = [" ".join("".join(rng.choice(list("abcdefgh"), 5)) + ("%%" if i % 4 == 0 else "") for _ in range(60 + i % 30)) for i in range(n)]
    return texts, [int(i % 4 > 0) for i in range(n)]


def test_rules_and_classifier_tell_held_out_texts(spark):
    texts, labels = labelled()
    rows = list(enumerate(texts)) + [(-1, None), (-2, ""), (-3, "too short"), (-4, "again and again " * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame([(i, y) for i, y in enumerate(labels) if i % 5] + [(0, None), (None, 1), (10**9, 0)], "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in quality_verdicts(docs, known, ["doc_id"]).collect()}
    assert [kept[i] for i in range(len(texts))] == [y == 1 for y in labels]
    assert not any(kept[i] for i in (-1, -2, -3, -4))
    assert {r["doc_id"] for r in keep_good_documents(docs, known).collect()} == {i for i, ok in kept.items() if ok}
    scores = {r["doc_id"]: r for r in score_quality(docs, known).collect()}
    assert len(scores) == len(rows) and all(0 <= r["score"] <= 1 for r in scores.values())
    assert np.mean([scores[i]["predicted"] == labels[i] for i in range(0, len(texts), 5)]) > 0.95


def test_learning_without_labels(spark):
    docs = spark.createDataFrame([(1, "a " * 60)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r["kept"] for r in quality_verdicts(docs, none, ["doc_id"]).collect()] == [False]
    assert score_quality(docs, none).first()["score"] == pytest.approx(0.5)
    assert quality_verdicts(docs.limit(0), none, ["doc_id"]).collect() == [] and score_quality(docs.limit(0), none).collect() == []
    assert learn_rules(text_statistics(docs.withColumn("quality", F.lit(1)), ["quality"])) == []


def test_margin_ignores_repeats():
    assert ngrams(b"a b").tolist() == ngrams(b"a b").tolist() and len(ngrams(None)) > 0
    model = fit([b"good text", b"bad text"] * 20, np.array([1, 0] * 20))
    assert model.probability(ngrams(b"good text")) > model.probability(ngrams(b"bad text"))
