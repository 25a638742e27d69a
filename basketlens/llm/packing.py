"""Packing tokenized documents into sequences of fixed length by best fit over counts."""

from __future__ import annotations

import bisect
import functools
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from basketlens.llm.runtime import durable, sized

# Distinct words whose ids a worker remembers.
KNOWN_WORDS = 300_000

# Texts of these signs only are cut into words here, by the tokenizer's own pattern; others by the tokenizer.
LATIN = re.compile(r"[\t-\r !-~\u00a1-\u024f]*")
LATIN_WORD = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|[a-z\u00aa\u00b5\u00ba\u00df-\u00f6\u00f8-\u024f]+|[0-9\u00b2\u00b3\u00b9\u00bc-\u00be]"
    r"|[^\s0-9a-z\u00aa\u00b2\u00b3\u00b5\u00b9\u00ba\u00bc-\u00be\u00df-\u00f6\u00f8-\u024f]+"
)


class WordTokenizer:
    """The ids of whole texts under a tokenizer with word ends, with each distinct word encoded once."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.whole, self.words = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.words.normalizer = normalizers.Sequence([])
        self.words.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        self.ends = np.zeros(self.whole.get_vocab_size(), bool)  # tokens that end a word
        for token, i in self.whole.get_vocab(with_added_tokens=False).items():
            self.ends[i] = token.endswith("</w>")
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        if "<|" in text or not LATIN.fullmatch(text):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, np.uint32)
        words = LATIN_WORD.findall(text.lower())
        new = list(set(words).difference(self.known))
        if new:
            if len(self.known) > KNOWN_WORDS:
                self.known.clear()
                new = list(set(words))
            ids = np.array(self.words.encode(" ".join(new), add_special_tokens=False).ids, np.uint32)
            ends = [0, *(4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()]
            data = ids.tobytes()
            self.known.update((w, data[i:j]) for w, i, j in zip(new, ends, ends[1:]))
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.uint32)


@functools.cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer, which keeps its words from task to task."""
    return WordTokenizer(path)


def plan_slots(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Slots for ``counts[length]`` pieces of each length in sequences of ``capacity`` tokens.

    Best fit, longest pieces first, over counts instead of pieces: sequences with
    the same content are kept as one group with a number, so the work depends on
    the number of different lengths, not of pieces. Returns rows (length, first
    rank, pieces side by side in a sequence, first sequence, offset): the pieces
    of a length, by rank, fill the sequences from the first on.
    """
    groups: dict[int, list[tuple[int, tuple | None]]] = {}  # free tokens: groups of (number, content)
    free: list[int] = []

    def put(room: int, number: int, content: tuple) -> None:
        if number:
            if room not in groups:
                groups[room] = []
                bisect.insort(free, room)
            groups[room].append((number, content))

    for length in sorted((x for x in counts if counts[x]), reverse=True):
        left = counts[length]
        while left:
            at = bisect.bisect_left(free, length)
            if at < len(free):
                room = free[at]
                number, content = groups[room].pop()
                if not groups[room]:
                    del groups[room], free[at]
            else:
                room, number, content = capacity, left, None
            each = room // length
            full = min(number, left // each)
            put(room - each * length, full, (content, length, each, capacity - room))
            left -= full * each
            number -= full
            if number and left and left < each:
                put(room - left * length, 1, (content, length, left, capacity - room))
                left, number = 0, number - 1
            if content is not None:
                put(room, number, content)
    slots, ranks, sequence = [], dict.fromkeys(counts, 0), 0
    for number, content in (x for room in sorted(groups) for x in groups[room]):
        while content is not None:
            content, length, each, offset = content
            slots.append((length, ranks[length], each, sequence, offset))
            ranks[length] += number * each
        sequence += number
    return np.array(sorted(slots), np.int64).reshape(-1, 5)


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, id_col: str, text_col: str, keep_ids: bool) -> DataFrame:
    """Each document's token ids and ``end_id``, cut into pieces of at most ``capacity`` tokens.

    ``task`` and ``nth`` number the pieces of a length: within a task from 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokenizer, task, seen = word_tokenizer(tokenizer_file), TaskContext.get().partitionId(), {}
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"].to_pylist()):
                ids = np.append(tokenizer.encode(text or ""), np.uint32(end_id))
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    nth = seen[len(part)] = seen.get(len(part), -1) + 1
                    rows.append((key, piece, start, len(part), zlib.crc32(part.astype("<u4").tobytes()), nth, part))
            columns = list(zip(*rows)) or [()] * 7
            arrays = [pa.array([x.as_py() for x in columns[0]], batch["id"].type), *(pa.array(x, pa.int64()) for x in columns[1:6]), pa.array([task] * len(rows), pa.int64())]
            if keep_ids:
                arrays.append(pa.array(columns[6], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    names = ["id", "piece", "start", "length", "ids_crc32", "nth", "task", *["ids"] * keep_ids]
    schema = f"id {dict(docs.dtypes)[id_col]}, " + ", ".join(f"{x} long" for x in names[1:7]) + ", ids array<int>" * keep_ids
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)


def pack_documents(
    docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 2048, end_id: int = 0,
    id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False,
) -> DataFrame:
    """Packs all documents into as few sequences of ``capacity`` tokens as best fit finds.

    A document is its token ids and ``end_id``; only longer ones are cut, into
    full pieces and a last one. Returns for each piece ``id_col``, ``piece``
    (from 0), ``start`` (ids before it), ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset`` (its place there, without gaps), and with
    ``keep_ids`` its ``ids``. Null and empty texts are just ``end_id``.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names; another file must cut and lower-case
    words in the same way, and every executor must have it.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = durable(tokenized_pieces(docs, tokenizer_file, capacity, end_id, id_col, text_col, keep_ids))
    counts = durable(pieces.groupBy("length", "task").agg(F.count("*").alias("n")))
    # At most ``capacity`` rows, whatever the number of documents.
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = docs.sparkSession.sparkContext.broadcast(plan_slots(histogram, capacity))
    before = W.partitionBy("length").orderBy("task").rowsBetween(W.unboundedPreceding, -1)
    firsts = durable(counts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    ranked = pieces.join(sized(firsts), ["length", "task"]).withColumn("rank", F.col("first") + F.col("nth")).drop("first", "nth", "task")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, first_ranks, each, sequences, offsets = slots.value.T
        keys = (lengths << 48) + first_ranks
        for batch in batches:
            length, rank = (batch[x].to_numpy() for x in ("length", "rank"))
            slot = np.searchsorted(keys, (length << 48) + rank, side="right") - 1
            nth = rank - first_ranks[slot]
            yield batch.drop_columns(["rank"]).append_column("sequence_id", pa.array(sequences[slot] + nth // each[slot])).append_column(
                "offset", pa.array(offsets[slot] + nth % each[slot] * length)
            )

    fields = ", ".join(f"{name} {kind}" for name, kind in ranked.dtypes if name != "rank")
    placed = ranked.mapInArrow(place, f"{fields}, sequence_id long, offset long")
    return placed.select(F.col("id").alias(id_col), F.col("piece").cast("int"), "start", "length", "ids_crc32", "sequence_id", "offset", *["ids"] * keep_ids)
