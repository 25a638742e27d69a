"""The Merkle manifest, token files and token alignment against plain versions on one machine."""

import glob
import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from basketlens.llm import token_alignment
from basketlens.llm.merkle_manifest import folded, merkle_manifest, proof_digest
from basketlens.llm.token_alignment import Fragment, align_tokens, alignment_report
from basketlens.llm.token_files import TokenFile, read_token_files, write_token_files

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
# Texts made up for the tests: white space of all kinds, contractions, marks, special tokens' names and signs that no vocabulary holds.
ODD_TEXTS = [
    None, "", " ", "  two  spaces   three ", "\n\n", "a\n b \n\nc\t d ", "It's we'll DON'T x'y 'quoted'", "<|endoftext|> <s> <0x0A> ", "naïve café — “déjà” …", "日本語の文章。漢字",
    "é й", "\u0000x", "🙂🙂 👩‍👩‍👧", "a b  c", "ratio 3.14, 1,000! (yes?) [no]; a_b __init__", "x▁y", "word,word word, word", "ﬁ ½ ²", "\r\nend\r\n",
]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(digests):
    """The root and each leaf's siblings, level by level."""
    proofs, nodes = [[] for _ in digests], [(x, [i]) for i, x in enumerate(digests)]
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for run in runs:
            for at, (_, leaves) in enumerate(run):
                for leaf in leaves:
                    proofs[leaf].append(tuple("".join(x for x, _ in part) for part in (run[:at], run[at + 1 :])))
        nodes = [(sha("".join(x for x, _ in run)), [leaf for _, leaves in run for leaf in leaves]) for run in runs]
    return nodes[0][0], proofs


def test_manifest_matches_plain_trees(spark):
    # One source with more than one block of leaves, others with 1, 16 and 17 leaves, and one without a name.
    sizes = {"big": 4200, "one": 1, "sixteen": 16, "Seventeen": 17, None: 3, "": 2}
    rows = [(i, s, None if i % 7 == 0 else "en", i, None if i % 11 == 0 else f"Text {i} é") for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("digest", F.lit("other")).withColumn("at", F.lit(1))
    found = merkle_manifest(docs.repartition(5), keep={"length": F.length("text")})
    found = found.select("*", folded(F.col("leaf"), F.col("proof")).alias("to"), folded(F.lit("0"), F.col("proof")).alias("wrong"), proof_digest(F.col("proof")).alias("check"))
    found = {r["doc_id"]: r for r in found.collect()}
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    order = [None, "", "Seventeen", "big", "one", "sixteen"]
    trees = {s: [r for r in rows if r[1] == s] for s in order}
    lower = {s: plain_tree([sha("".join(map(field, r))) for r in part]) for s, part in trees.items()}
    root, upper = plain_tree([lower[s][0] for s in order])
    assert len(found) == len(rows)
    for s, above in zip(order, upper):
        for r, below in zip(trees[s], lower[s][1]):
            got = found[r[0]]
            assert (got["subroot"], got["root"], got["to"]) == (lower[s][0], root, root) and got["wrong"] != root
            assert [tuple(x) for x in got["proof"]] == below + above and got["check"] == sha("".join(a + b for a, b in below + above))


def test_manifest_of_few_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a", "en", 1, "x")], SCHEMA)
    one = merkle_manifest(docs).first()
    assert one["leaf"] == one["subroot"] == one["root"] and one["proof"] == []
    assert merkle_manifest(docs.limit(0)).collect() == []
    twice = spark.createDataFrame([(1, "a", "en", 1, "x"), (1, "a", "en", 1, "x"), (1, "a", "en", 1, "y"), (None, "a", None, None, None)], SCHEMA)
    roots = {r["root"] for df in (twice, twice.orderBy(F.desc("text"))) for r in merkle_manifest(df).collect()}
    assert len(roots) == 1 and merkle_manifest(twice).count() == 4


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_files_give_back_every_document(spark, tmp_path):
    rng = random.Random(2)
    texts = [*ODD_TEXTS, *(" ".join(rng.choices(["alpha", "beta,", "GAMMA", "delta"], k=rng.randint(1, 400))) for _ in range(300))]
    ids = [None, *rng.sample(range(10_000), len(texts) - 2), 77]
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").withColumn("id", F.lit("other"))
    folder = str(tmp_path / "tokens")
    write_token_files(docs, folder, file_bytes=8_000)
    encode = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    expected = {i: [*encode.encode(t or "", add_special_tokens=False).ids, 1] for i, t in zip(ids, texts)}
    found = read_token_files(spark, folder).collect()
    assert {r["id"]: np.frombuffer(r["tokens"], "<u4").tolist() for r in found} == expected and len(found) == len(ids)
    start = 0
    for r in sorted(found, key=lambda r: (r["id"] is not None, r["id"])):
        assert (r["start"], r["n_tokens"]) == (start, len(expected[r["id"]]))
        start += r["n_tokens"]
    some = read_token_files(spark, folder, wanted=[77, -5]).collect()
    assert [(r["id"], r["start"]) for r in some] == [(r["id"], r["start"]) for r in found if r["id"] == 77]
    files = glob.glob(f"{folder}/part-*")
    assert len(files) > 3
    with open(files[0], "rb") as file:
        one = TokenFile(file)
        assert one.tokens(len(one.ids) - 1).tolist() == expected[one.ids[-1].as_py()]
    data = bytearray(open(files[0], "rb").read())
    data[12] ^= 1
    with pytest.raises(Exception):  # noticed by the decoder or by the checksum
        TokenFile(pa.BufferReader(bytes(data))).tokens(0)
    write_token_files(docs.limit(0), f"{folder}-none")
    assert read_token_files(spark, f"{folder}-none").collect() == []


def plain_alignment(text):
    """Numbers, groups and linked pairs by comparing every token with every other."""
    a_tool, b_tool = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")), SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    a_tool.encode_special_tokens = True
    a = a_tool.encode(f" {text}", add_special_tokens=False).ids if text else []
    b = b_tool.encode(text) if text else []
    b_bytes = [bytes([int(b_tool.id_to_piece(i)[3:5], 16)]) if b_tool.is_byte(i) else b_tool.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not text or b"".join(b_bytes) != f" {text}".encode():
        return (0, 0, 0, 0, ""), Counter()
    a_end, b_end = np.cumsum([len(a_tool.id_to_token(i)) for i in a]), np.cumsum([*map(len, b_bytes)])  # a sign of a byte-level token is a byte
    shared = sorted({*a_end.tolist()} & {*b_end.tolist()})
    groups, start = [], 0
    for end in shared:
        groups.append("|".join(",".join(str(i) for i, e in zip(ids, ends) if start < e <= end) for ids, ends in ((a, a_end), (b, b_end))))
        start = end
    a_from, b_from = np.append(0, a_end[:-1]), np.append(0, b_end[:-1])
    links = Counter((i, j) for i, s, e in zip(a, a_from, a_end) for j, t, f in zip(b, b_from, b_end) if s < f and t < e)
    return (len(a), len(b), len(groups), links.total(), sha(";".join(groups))), links


@pytest.mark.parametrize("chunk", [50_000, 12])
def test_alignment_matches_all_pairs(spark, chunk):
    assert len(pre_tokenizers.ByteLevel.alphabet()) == 256
    long = "The quick-brown fox isn't here, 3.5km away;nobody knows.Why?\n\n" * 4
    texts = [*ODD_TEXTS, long, long.replace(" ", ""), "same text", "same text"]
    docs = spark.createDataFrame([(None if i == 3 else i, t) for i, t in enumerate(texts)], "doc_id long, text string").withColumn("pairs", F.lit("other"))
    plain = [plain_alignment(t) for t in texts]
    counts = Counter(pair for _, links in plain for pair in links)
    highest = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    found = {r["doc_id"]: tuple(r)[1:] for r in alignment_report(docs, chunk=chunk).collect()}
    for i, (numbers, links) in enumerate(plain):
        best = sum(n for pair, n in links.items() if counts[pair] == highest[pair[0]])
        assert found[None if i == 3 else i] == (*numbers, best, sum(n * counts[pair] for pair, n in links.items())), texts[i]
    assert align_tokens(docs.limit(0)).collect() == []


def test_fragments_compose_in_any_grouping():
    rng = random.Random(6)
    for _ in range(200):
        ends = [sorted({*rng.sample(range(1, 60), rng.randint(1, 25)), 60}) for _ in "ab"]
        cuts = [sorted(rng.choices(range(61), k=3)) for _ in "ab"]
        part = lambda side, n: [(e % 9, e) for e in ends[side] if ([0, *cuts[side]][n] < e <= [*cuts[side], 60][n])]
        parts = [Fragment.of(part(0, n), part(1, n)) for n in range(4)]
        whole = Fragment.of(part(0, 0) + part(0, 1) + part(0, 2) + part(0, 3), part(1, 0) + part(1, 1) + part(1, 2) + part(1, 3)).whole()
        a, b, c, d = parts
        assert a.then(b).then(c).then(d).whole() == a.then(b.then(c.then(d))).whole() == a.then(b).then(c.then(d)).whole() == whole
        assert token_alignment.Closed.join([]) == token_alignment.Closed()
