"""Vector search, language identification, packing and web archives."""

import bisect
import glob
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from basketlens.llm.language_id import fit, identify_languages
from basketlens.llm.nearest_vectors import nearest_vectors
from basketlens.llm.packing import WordTokenizer, pack_documents, plan_slots
from basketlens.llm.web_archive import parsed, read_archives, record, records, write_archives


def test_search_finds_the_nearest(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((1500, 16))
    vectors[100:130] = vectors[0]  # equal ones: the smaller id comes first
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5050, []), (5100, [0.0] * 16), (5150, [float("nan")] * 16), (5200, [None] * 16), (None, rows[0][1]), (5250, [float("inf")] + [1.0] * 15), (0, rows[0][1])]
    data = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_vectors(data, F.col("vec_id") % 50 == 0, block_rows=600).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    got = {}
    for r in found:
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert set(got) == set(range(0, 1500, 50))
    for q, near in got.items():
        near.sort()
        score = unit @ unit[q]
        score[q] = -2
        best = np.lexsort((np.arange(1500), -score.round(12)))[:5]
        assert [x for x, _, _ in near] == [1, 2, 3, 4, 5]
        assert all(s == pytest.approx(score[i]) for _, i, s in near)
        hits += len({i for _, i, _ in near} & set(best.tolist()))
    assert hits / (5 * len(got)) >= 0.9
    assert [i for _, i, _ in got[0]] == [100, 101, 102, 103, 104]


def test_search_among_few_or_no_vectors(spark):
    data = spark.createDataFrame([(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [0.0, 3.0])], "vec_id long, embedding array<float>")
    found = nearest_vectors(data, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 1.0), (0, 2, 2, 0.0)]
    assert nearest_vectors(data.limit(0), F.col("vec_id") == 0).collect() == []


# Made-up languages: each has its own syllables.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "er"], "cc": ["eau", "oi", "que", "é"]}


def sentence(language, n, rng):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4))) for _ in range(n))


def test_languages_of_held_out_and_mixed_texts(spark):
    rng = random.Random(3)
    rows = [(i, sentence(x, rng.randint(3, 80), rng), x) for i, x in enumerate(["aa", "bb", "cc"] * 60)]
    odd = [(900, None, "aa"), (901, "", "bb"), (902, "123 %% --", "cc"), (903, "KALO mitu", None), (None, rows[0][1], "aa"), (904, sentence("bb", 30_000, rng), None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").withColumn("score", F.lit("old"))
    found = {r["doc_id"]: r for r in identify_languages(docs, docs.where("doc_id % 3 != 1 or doc_id >= 150")).collect()}
    assert len(found) == len(rows + odd)
    assert np.mean([found[i]["lang_pred"] == x for i, _, x in rows]) > 0.95
    assert [found[i]["lang_pred"] for i in (900, 901, 902, 903, 904)] == ["und", "und", "und", "aa", "bb"]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    nothing = identify_languages(docs, docs.limit(0)).collect()
    assert {r["lang_pred"] for r in nothing} == {"und"} and identify_languages(docs.limit(0), docs).collect() == []


def test_rare_languages_are_known(spark):
    rng = random.Random(8)
    languages = ["cc" if i % 500 == 7 else "aabb"[i % 2 * 2 :][:2] for i in range(4000)]
    docs = spark.createDataFrame([(i, sentence(x, 40, rng), x) for i, x in enumerate(languages)], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r["lang_pred"] for r in identify_languages(docs, docs.where("doc_id % 1000 != 7"), most_rows=20).collect()}
    assert {found[i] for i, x in enumerate(languages) if x == "cc"} == {"cc"}
    assert np.mean([found[i] == x for i, x in enumerate(languages)]) > 0.95


def test_learned_transitions_keep_the_language():
    rng = random.Random(4)
    model = fit([sentence(x, 60, rng) for x in SYLLABLES for _ in range(30)], [x for x in SYLLABLES for _ in range(30)])
    assert all(row.argmax() == i for i, row in enumerate(model.transitions))
    language, share = model.label([sentence("aa", 60, rng) + " " + sentence("bb", 30, rng)])[0]
    assert language == "aa" and 0.55 < share < 0.78


def best_fit_one_by_one(counts, capacity):
    """Number of sequences if each piece, longest first, goes where it leaves least room."""
    free, sequences = [], 0
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            at = bisect.bisect_left(free, length)
            if at == len(free):
                free.append(capacity)
                sequences += 1
            room = free.pop(at)
            bisect.insort(free, room - length)
    return sequences


@pytest.mark.parametrize("seed", range(4))
def test_plan_places_every_piece_once(seed):
    rng = random.Random(seed)
    counts = {rng.randint(1, 100): rng.randint(1, 400) for _ in range(40)} | {7: 0}
    used, places = {}, 0
    slots = plan_slots(counts, 100).tolist()
    for nth, (length, first, each, sequence, offset) in enumerate(slots):
        last = slots[nth + 1][1] if nth + 1 < len(slots) and slots[nth + 1][0] == length else counts[length]
        for rank in range(first, last):
            i = rank - first
            used.setdefault(sequence + i // each, []).append((offset + i % each * length, length))
            places += 1
    assert places == sum(counts.values())
    for pieces in used.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 100
    assert len(used) == best_fit_one_by_one(counts, 100)


def test_packed_pieces_rebuild_each_document(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "a", "Hello, WORLD! it's", "x²3 ½ Größe İ", "ΣΑΣ текст 日本", "no<|endoftext|>", "tab\tand\x0bother\x85space", "word " * 5000, "a"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(2, "a")], "doc_id long, text string")
    rows = pack_documents(docs, path, keep_ids=True).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        if i != 2:
            assert [x for r in pieces for x in r["ids"]] == ids
            assert [r["start"] for r in pieces] == list(range(0, len(ids), 2048))
        assert all(r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) and r["length"] == len(r["ids"]) for r in pieces)
    places = sorted((r["sequence_id"], r["offset"], r["length"]) for r in rows)
    for (s1, o1, l1), (s2, o2, _) in zip(places, places[1:]):
        assert o2 == (o1 + l1 if s1 == s2 else 0)
    assert len({s for s, _, _ in places}) == -(-sum(x for _, _, x in places) // 2048)
    assert pack_documents(docs.limit(0), path).collect() == []


def test_corpus_ends_in_tokens(spark):
    rows = corpus_pipeline.packing(spark, spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string"), "").collect()
    assert len(rows) == 2 and all(zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"] for r in rows)


def test_words_are_encoded_as_in_whole_texts():
    tokenizer = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(6)
    signs = "abcXYZ'stredlvm 019.,-!ªº²½ßéÉÑŉİ­ \n\t"
    for _ in range(300):
        text = "".join(rng.choices(signs, k=40))
        assert tokenizer.encode(text).tolist() == tokenizer.whole.encode(text, add_special_tokens=False).ids


def test_archives_give_back_every_page(spark, tmp_path):
    long = "<p>" + "same " * 50
    rows = [(1, "http://a/?q=1\r\nX: y", "<html>é</html>"), (2, None, None), (3, "http://b", ""), (9, "u", long), (4, "u", long), (7, "v", long),
            (5, "s", "short"), (6, "s", "short"), (None, "n", long), (None, "n", "x" * 200), (8, "big", "z" * 3_000_000), (8, "big", "other")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    write_archives(pages, str(tmp_path / "out"), archive_bytes=1 << 20)
    found = read_archives(spark, str(tmp_path / "out")).collect()
    assert len(found) == len(rows) and all(r["problem"] is None for r in found)
    digest = lambda x: hashlib.sha256((x or "").encode()).hexdigest()
    assert sorted((r["payload_digest"], r["payload_bytes"]) for r in found) == sorted((digest(x), len((x or "").encode())) for _, _, x in rows)
    revisits = sorted((r["record_id"], r["refers_to"]) for r in found if r["record_type"] == "revisit")
    assert revisits == sorted([("urn:page:9", "urn:page:4"), ("urn:page:7", "urn:page:4"), (f"urn:page:sha256-{digest(long)}", "urn:page:4")])
    assert {r["uri"] for r in found if r["record_id"] == "urn:page:1"} == {"http://a/?q=1%0D%0AX:%20y"}
    write_archives(pages.limit(0), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).collect() == []


def test_archives_of_other_writers_are_read(spark, tmp_path):
    page = record(1, "http://a", b"abc", hashlib.sha256(b"abc").hexdigest(), 3, None, "2020-01-01T00:00:00Z")
    (tmp_path / "crawl.warc.zst").write_bytes(zstandard.compress(page) * 2)
    (tmp_path / "notes.txt").write_text("no archive")
    assert [(r["payload"], r["problem"]) for r in read_archives(spark, str(tmp_path)).collect()] == [(b"abc", None)] * 2


def test_damage_is_reported(spark, tmp_path):
    # Deliberately damaged archives.
    write_archives(spark.createDataFrame([(1, "u", "abc"), (2, "u", "def")], "page_id long, url string, html string").coalesce(1), str(tmp_path / "out"))
    (path,) = (p for p in glob.glob(str(tmp_path / "out" / "part-*")) if os.path.getsize(p))
    data = open(path, "rb").read()
    assert [r.get("problem") for r in records(memoryview(data))] == [None, None]
    assert "unreadable" in list(records(memoryview(data[:-20])))[-1]["problem"]
    whole = record(1, "u", b"abc", hashlib.sha256(b"abc").hexdigest(), 3, None, "2020-01-01T00:00:00Z")
    assert parsed(whole).get("problem") is None
    assert "digest" in parsed(whole.replace(b"\r\n\r\nabc", b"\r\n\r\nabd"))["problem"]
    assert "Content-Length" in parsed(whole + b"x")["problem"]
    assert "missing" in parsed(whole.replace(b"WARC-Date", b"Date"))["problem"]
