"""Which tokens of two tokenizers cover the same bytes of a text, for carrying data from one vocabulary to another."""

from __future__ import annotations

import functools
import hashlib
import os
import pickle
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.runtime import durable, shared_folder, sized

# Characters of a text from which on it is cut and its parts are aligned by different tasks.
CHUNK = 50_000

# Fragments that one task composes at a time.
FANIN = 8

# Bytes of texts that a worker aligns at a time, each of their different words once.
BLOCK = 400_000

# Different words whose groups a worker remembers.
KNOWN_WORDS = 80_000

# Rows of the table of counts up to which every executor gets it, with 3 numbers each.
BROADCAST_PAIRS = 1_000_000

# Where the byte-level tokenizer begins anew, whatever comes before and after: before white space, and between letters or digits and other signs.
A_CUT = regex.compile(r"(?<=\S)(?=[ \n\t])|(?<=[\p{L}\p{N}])(?=[^\s\p{L}\p{N}'])|(?<=[^\s\p{L}\p{N}'])(?=[\p{L}\p{N}])")

# How the byte-level tokenizer splits texts before it joins bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A space with white space after it, also at a text's end.
SPACES = re.compile(r" (\s|$)")

Tokens = list[tuple[int, int]]  # ids, and the byte of the text where each token ends

ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"


class Closed(NamedTuple):
    """Groups of tokens that cover the same bytes: ``a1,a2|b1;a3|b2,b3;``, the linked id pairs, and the number of A's tokens."""

    text: bytes = b""
    pairs: bytes = b""
    n_a: int = 0

    @staticmethod
    def join(parts: list[Closed]) -> Closed:
        text, pairs, n_a = zip(*parts) if parts else ((), (), ())
        return Closed(b"".join(text), b"".join(pairs), sum(n_a))


class Fragment(NamedTuple):
    """A part of a text: tokens up to the first end that both tokenizers share, the groups after it, and the tokens after the last such end.

    If the part has no shared end, all of its tokens are in ``head`` and ``closed`` is None.
    """

    head: tuple[Tokens, Tokens]
    closed: Closed | None = None
    tail: tuple[Tokens, Tokens] = ([], [])

    @staticmethod
    def of(a: Tokens, b: Tokens) -> Fragment:
        groups, rest = cut_groups(a, b)
        return Fragment(groups[0], Closed.join([*map(group, groups[1:])]), rest) if groups else Fragment(rest)

    def then(self, other: Fragment) -> Fragment:
        """The fragment of both parts. This is associative, so parts can be composed in any grouping."""
        if self.closed is None:
            start = Fragment.of(self.head[0] + other.head[0], self.head[1] + other.head[1])
            return start if other.closed is None else Fragment(start.head, Closed.join([start.closed, other.closed]), other.tail)
        groups, rest = cut_groups(self.tail[0] + other.head[0], self.tail[1] + other.head[1])
        parts = [self.closed, *map(group, groups)]
        return Fragment(self.head, Closed.join(parts), rest) if other.closed is None else Fragment(self.head, Closed.join([*parts, other.closed]), other.tail)

    def whole(self) -> Closed:
        """All groups of a whole text: its start and its end are shared."""
        return Closed.join([group(self.head), self.closed or Closed()])


def cut_groups(a: Tokens, b: Tokens) -> tuple[list[tuple[Tokens, Tokens]], tuple[Tokens, Tokens]]:
    """Tokens that begin at the same byte, cut after each end that both sides share; and what follows the last one."""
    groups, i, j, i0, j0 = [], 0, 0, 0, 0
    while i < len(a) and j < len(b):
        end_a, end_b = a[i][1], b[j][1]
        i, j = i + (end_a <= end_b), j + (end_b <= end_a)
        if end_a == end_b:
            groups.append((a[i0:i], b[j0:j]))
            i0, j0 = i, j
    return groups, (a[i0:], b[j0:])


def group(tokens: tuple[Tokens, Tokens]) -> Closed:
    """One group. Its tokens' bytes overlap along a path from the first pair to the last."""
    a, b = tokens
    pairs, i, j = [], 0, 0
    while i < len(a) and j < len(b):
        pairs.append(a[i][0] << 32 | b[j][0])
        end_a, end_b = a[i][1], b[j][1]
        i, j = i + (end_a <= end_b), j + (end_b <= end_a)
    return Closed(f"{','.join(str(x) for x, _ in a)}|{','.join(str(x) for x, _ in b)};".encode(), np.array(pairs, np.int64).tobytes(), len(a))


class Aligner:
    """Tokenizes and aligns texts. Both tokenizers begin anew at a space, so it aligns each different word of many texts once."""

    def __init__(self, a_file: str, b_file: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.b = SentencePieceProcessor(model_file=b_file)
        # Byte-level vocabularies write printable Latin-1 signs as they are and the other bytes, in order, from U+0100 on.
        plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = (b for b in range(256) if b not in plain)
        byte_of = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}
        tokens = sorted((i, t) for t, i in Tokenizer.from_file(a_file).get_vocab(with_added_tokens=False).items())
        self.a_bytes = [b""] * (tokens[-1][0] + 1)
        for i, t in tokens:
            self.a_bytes[i] = bytes(byte_of[c] for c in t)
        # The same vocabulary in a faster library. Its ids ascend in the order of the merges.
        self.a = Encoding("a", pat_str=SPLIT, mergeable_ranks={self.a_bytes[i]: i for i, _ in tokens}, special_tokens={})
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        # Signs that some piece holds side by side: between any others the pieces of a text always end.
        self.joined = {p[i : i + 2] for n, p in enumerate(pieces) if not self.b.is_byte(n) for i in range(len(p) - 1)}
        # Each id in decimal, padded with zero bytes.
        digits = np.arange(max(len(self.a_bytes), len(pieces))).astype("S")
        self.digits = digits.view(np.uint8).reshape(len(digits), -1)
        self.known: dict[str, Closed | None] = {}

    def a_ids(self, text: str) -> list[int]:
        return self.a.encode_ordinary(text)

    def b_ids(self, text: str) -> list[int]:
        # After a line feed the model adds no space to the text. It takes two tokens: the space before it and itself.
        return self.b.encode("\n" + text)[2:]

    def a_tokens(self, text: str, start: int = 0) -> Tokens | None:
        return _with_ends(self.a_ids(text), self.a_bytes, text, start)

    def b_tokens(self, text: str, start: int = 0) -> Tokens | None:
        return _with_ends(self.b_ids(text), self.b_bytes, text, start)

    def b_cut(self, text: str, at: int) -> int:
        """The first place from ``at`` on where pieces always end."""
        return next((i for i in range(at, len(text)) if text[i - 1 : i + 1].replace(" ", "▁") not in self.joined), len(text))

    def groups(self, text: str) -> Closed | None:
        """The groups of one text, or None if a tokenizer doesn't give back its bytes."""
        a, b = self.a_tokens(text), self.b_tokens(text)
        return None if a is None or b is None else Closed.join([*map(group, cut_groups(a, b)[0])])

    def words(self, words: list[str]) -> list[Closed | None]:
        """The groups of each word, with a space before it."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known.clear()
            new = words
        inner = [w for w in new if w and not w[0].isspace() and not w[-1].isspace()]
        self.known.update(zip(inner, self._together(inner)))
        self.known.update((w, self.groups(" " + w)) for w in new if w not in self.known)
        return [self.known[w] for w in words]

    def _together(self, words: list[str]) -> list[Closed | None]:
        """The groups of words that neither begin nor end with white space: one text with a line feed before each, as arrays."""
        text = "".join(f"\n {w}" for w in words)
        a, b = self.a_ids(text), [10, *self.b_ids(text[1:])] if text else []
        (a_all, a_size), (b_all, b_size) = ((b"".join(p), np.fromiter(map(len, p), np.int64, len(p))) for p in (
            [self.a_bytes[i] for i in a], [b"\n"[: len(b)], *(self.b_bytes[i] for i in b[1:])]))
        if not text or a_all != text.encode() or b_all != a_all:
            return [self.groups(" " + w) for w in words]
        a, b, a_end, b_end = np.array(a), np.array(b), a_size.cumsum(), b_size.cumsum()
        ends = np.cumsum([len(w.encode()) + 2 for w in words])
        in_a, in_b, feed = np.zeros((3, len(a_all) + 1), bool)  # for each byte: whether a token of A, one of B, or a line feed ends there
        in_a[a_end] = in_b[b_end] = feed[1] = feed[ends[:-1] + 1] = True
        before = lambda marks, end: np.cumsum(marks)[end - 1]
        # Each stretch between two neighbouring ends of any tokens is where one token of A and one of B overlap.
        link = np.flatnonzero((in_a | in_b) & ~feed)
        pairs = (a[before(in_a, link)] << 32 | b[before(in_b, link)]).tobytes()
        pair_at = 8 * np.cumsum((in_a | in_b) & ~feed)[ends]
        # Group by group, A's tokens and then B's.
        end = np.concatenate([a_end, b_end])
        place = 2 * before(in_a & in_b, end) + (np.arange(len(end)) >= len(a))
        order = np.argsort(place, kind="stable")
        order = order[~feed[end[order]]]
        place = place[order]
        last = np.append(place[1:] != place[:-1], True)
        signs = np.column_stack([self.digits[np.concatenate([a, b])[order]], np.where(last, np.where(place % 2, ord(";"), ord("|")), ord(",")).astype(np.uint8)])
        written = signs != 0
        n_a, n_b = (np.diff(np.cumsum(marks & ~feed)[ends], prepend=0) for marks in (in_a, in_b))
        text, text_at = signs[written].tobytes(), written.sum(axis=1).cumsum()[np.cumsum(n_a + n_b) - 1]
        cuts = zip([0, *text_at.tolist()], text_at.tolist(), [0, *pair_at.tolist()], pair_at.tolist(), n_a.tolist())
        return [Closed(text[i:j], pairs[k:m], n) for i, j, k, m, n in cuts]

    def align(self, texts: pa.Array) -> list[Closed | None]:
        """All groups of each text with a space before it; None for null and empty texts."""
        # Runs of white space stay with the word after them.
        split = lambda x: [w[1:] for w in re.split(r"(?<=\S)(?= )", " " + x)] if SPACES.search(" " + x) else x.split(" ")
        words = pa.array([split(x) if x else [] for x in texts.to_pylist()], pa.list_(pa.large_string()))
        every = words.flatten().dictionary_encode()
        known = self.words(every.dictionary.to_pylist())
        at = np.append(0, np.cumsum(words.value_lengths().to_numpy()))
        parts, columns = [*zip(*(k or Closed() for k in known))] or [()] * 3, []
        for part in parts[:2]:
            column = pa.array(part, pa.large_binary()).take(every.indices)
            bounds = np.frombuffer(column.buffers()[1], np.int64)[at].tolist()
            data = memoryview(column.buffers()[2] or b"")
            columns.append([data[i:j] for i, j in zip(bounds, bounds[1:])])
        sums = lambda x: np.diff(np.append(0, np.cumsum(np.array(x, np.int64)[every.indices.to_numpy()]))[at]).tolist()
        failed, n_a = sums([k is None for k in known]), sums(parts[2])
        return [None if bad or not n else Closed(bytes(text), pairs, n) for text, pairs, n, bad in zip(*columns, n_a, failed)]


def _with_ends(ids: list[int], token_bytes: list[bytes], text: str, start: int) -> Tokens | None:
    parts = [token_bytes[i] for i in ids]
    if b"".join(parts) != text.encode():
        return None
    return list(zip(ids, (np.cumsum([*map(len, parts)], dtype=np.int64) + start).tolist()))


@functools.cache
def aligner(a_file: str, b_file: str) -> Aligner:
    """The worker's aligner, which it keeps from task to task."""
    return Aligner(a_file, b_file)


def _columns(found: list[Closed | None]) -> dict[str, pa.Array]:
    """The columns of ALIGNED for each text."""
    rows = []
    for x in found:
        pairs, times = np.unique(np.frombuffer(x.pairs if x else b"", np.int64), return_counts=True)
        n_groups, n_links = (x.text.count(b";"), len(x.pairs) // 8) if x else (0, 0)
        n_a = x.n_a if x else 0
        # A group with m and n tokens has m + n - 1 links.
        rows.append((n_a, n_links + n_groups - n_a, n_groups, n_links, hashlib.sha256(x.text[:-1]).hexdigest() if x else "", pairs, times))
    kinds = [pa.int64()] * 4 + [pa.string()] + [pa.list_(pa.int64())] * 2
    names = [x.split()[0] for x in ALIGNED.split(", ")]
    return {name: pa.array(column, kind) for name, column, kind in zip(names, zip(*rows) if rows else [()] * 7, kinds)}


def align_tokens(docs: DataFrame, a_file: str | None = None, b_file: str | None = None, id_col: str = "doc_id", text_col: str = "text", chunk: int = CHUNK) -> DataFrame:
    """Aligns the tokens of a byte-level BPE tokenizer (A) and a SentencePiece BPE model (B) over each whole text, with a space before it.

    Where tokens of both end at the same byte, the text is cut into groups.
    Tokens whose bytes overlap are linked. Returns for each row ``id_col``, the
    numbers of tokens ``n_a`` and ``n_b``, of groups and of links,
    ``groups_sha256`` (of ``a1,a2|b1;a3|b2,b3``: the ids in order), and the
    different linked ``pairs`` of ids (A's times 2**32 plus B's) with the
    ``times`` that each occurs. Null and empty texts have no tokens, nor have
    those whose tokens do not give back their bytes.

    Texts of more than ``chunk`` characters are cut near equal distances, for each tokenizer
    where it begins anew; tasks align the parts, and a tree of tasks composes
    them. The files default to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder
    that the environment variable TOKENIZER_DIR names; every executor must have them.
    """
    a_file = a_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    b_file = b_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    id_field = f"id {dict(docs.dtypes)[id_col]}"
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    is_long = F.coalesce(F.length("text") > chunk, F.lit(False))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = aligner(a_file, b_file)
        for batch in batches:
            block = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()) // BLOCK
            cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
            for part in (batch.slice(i, j - i) for i, j in zip(cuts, cuts[1:])):
                yield pa.RecordBatch.from_pydict({"id": part["id"], **_columns(words.align(part["text"]))})
                pa.default_memory_pool().release_unused()  # workers keep what they once took

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = aligner(a_file, b_file)
        for batch in batches:
            for row in batch.to_pylist():
                text = " " + row["text"]
                sides = []
                for next_cut in (lambda at: m.start() if (m := A_CUT.search(text, at)) else len(text), lambda at: words.b_cut(text, at)):
                    cuts = [0, *map(next_cut, range(chunk, len(text), chunk)), len(text)]
                    parts = [text[i:j] for i, j in zip(cuts, cuts[1:])]
                    sides.append((np.cumsum([0, *(len(x.encode()) for x in parts[:-1])], dtype=np.int64), parts))
                for n, (a_start, a_text, b_start, b_text) in enumerate(zip(*sides[0], *sides[1])):
                    yield pa.RecordBatch.from_pydict({
                        "nth": [row["nth"]], "id": pa.array([row["id"]], batch["id"].type), "part": [n],
                        "a_start": [a_start], "a_text": [a_text], "b_start": [b_start], "b_text": [b_text],
                    })

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = aligner(a_file, b_file)
        for batch in batches:
            for i, row in enumerate(batch.to_pylist()):
                a, b = words.a_tokens(row["a_text"], row["a_start"]), words.b_tokens(row["b_text"], row["b_start"])
                made = None if a is None or b is None else Fragment.of(a, b)
                yield pa.RecordBatch.from_pydict({x: batch[x].slice(i, 1) for x in ("nth", "id", "part")} | {"fragment": pa.array([pickle.dumps(made)], pa.binary())})

    def compose(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("part")
        found = [pickle.loads(x) for x in parts["fragment"].to_pylist()]
        made = None if None in found else functools.reduce(Fragment.then, found)
        columns = parts.slice(0, 1).select(["nth", "id", "part"])
        return columns.set_column(2, "part", pc.divide(columns["part"], FANIN)).append_column("fragment", pa.array([pickle.dumps(made)], pa.binary()))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, made in enumerate(batch["fragment"]):  # one at a time, as these texts are long
                found = pickle.loads(made.as_buffer())
                yield pa.RecordBatch.from_pydict({"id": batch["id"].slice(i, 1), **_columns([found and found.whole()])})

    short = texts.where(~is_long).mapInArrow(align, f"{id_field}, {ALIGNED}")
    parts = durable(texts.where(is_long).withColumn("nth", F.monotonically_increasing_id()).mapInArrow(
        cut, f"nth long, {id_field}, part long, a_start long, a_text string, b_start long, b_text string"))
    last = parts.agg(F.max("part")).first()[0]
    if last is None:
        return short.withColumnRenamed("id", id_col)
    schema = f"nth long, {id_field}, part long, fragment binary"
    made = parts.repartition("nth", "part").mapInArrow(fragments, schema)
    while last:
        made, last = made.groupBy("nth", F.floor(F.col("part") / FANIN).alias("_run")).applyInArrow(compose, schema), last // FANIN
    # Stored before the last step, so that no task runs two Python workers at once.
    made = durable(made)
    return short.unionByName(durable(made.mapInArrow(finish, f"{id_field}, {ALIGNED}"))).withColumnRenamed("id", id_col)


def alignment_report(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """:func:`align_tokens` with how common each text's links are in all texts.

    The count of an id pair is the number of rows that hold it linked. Returns the numbers and
    the digest of :func:`align_tokens`, ``n_best`` (links whose count is the highest of their A id,
    ties included) and ``count_sum`` (over all links). Takes the options of :func:`align_tokens`.
    """
    spark, folder = docs.sparkSession, shared_folder(docs.sparkSession, "alignment")
    align_tokens(docs, id_col=id_col, **options).write.option("compression", "zstd").parquet(folder)
    aligned = spark.read.parquet(folder)
    counts = durable(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("count")))
    first = F.shiftright("pair", 32)
    highest = counts.groupBy(first.alias("a")).agg(F.max("count").alias("highest"))
    counts = durable(counts.join(highest, first == F.col("a")).select("pair", "count", (F.col("count") == F.col("highest")).alias("best")))
    numbers = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    links = aligned.withColumn("_nth", F.monotonically_increasing_id()).select(
        "_nth", F.struct(id_col, *numbers).alias("row"), F.inline_outer(F.arrays_zip("pairs", "times")).alias("pair", "times"))
    total = lambda x: F.coalesce(F.sum(x), F.lit(0))
    found = links.join(sized(counts, BROADCAST_PAIRS), "pair", "left").groupBy("_nth").agg(
        F.any_value("row").alias("row"), total(F.when(F.col("best"), F.col("times"))).alias("n_best"), total(F.col("count") * F.col("times")).alias("count_sum"))
    return found.select("row.*", "n_best", "count_sum")
