"""Files of token ids: a Zstandard frame for each document and a seek table, so that any document can be read alone.

A file holds the documents' frames, one after the other, then a skippable frame
with their ids (a compressed Arrow stream), then the seek table of the
Zstandard seekable format: for each frame its two sizes and a checksum. A frame
holds a document's token ids as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import io
import os
import struct
from collections.abc import Collection, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from basketlens.llm.packing import word_tokenizer
from basketlens.llm.runtime import durable, sized

IDS_MAGIC = b"\x50\x2a\x4d\x18"
TABLE_MAGIC = b"\x5e\x2a\x4d\x18"
END_MAGIC = b"\xb1\xea\x92\x8f"
WITH_CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str | None = None, end_id: int = 1,
    id_col: str = "doc_id", text_col: str = "text", file_bytes: int = 16 << 20,
) -> None:
    """Writes the token ids of all texts, each followed by ``end_id``, to new files in ``folder``.

    Documents are in the order of ``id_col`` (null first; rows with the same id by
    their tokens), within files and from file to file in the order of their names. Null and
    empty texts are just ``end_id``. A file holds about ``file_bytes`` compressed
    bytes, or one document if that has more. ``tokenizer_file`` is as for
    :func:`~basketlens.llm.packing.pack_documents`.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    id_type = dict(docs.dtypes)[id_col]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, compressor = word_tokenizer(tokenizer_file), zstandard.ZstdCompressor()
        for batch in batches:
            data = [np.append(tokenizer.encode(text or ""), end_id).astype("<u4").tobytes() for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "id": batch["id"], "size": pa.array(map(len, data), pa.int64()), "checksum": pa.array(map(checksum, data), pa.int64()),
                "frame": pa.array(map(compressor.compress, data), pa.binary()),
            })

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            start = 0
            for i, size in enumerate(pc.binary_length(batch["frame"]).to_pylist()):
                if held and held + size > file_bytes:
                    yield whole_file([*parts, batch.slice(start, i - start)])
                    parts, held, start = [], 0, i
                held += size
            parts.append(batch.slice(start))
        if held:
            yield whole_file(parts)

    def whole_file(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts)
        data = token_file(rows["id"].combine_chunks(), rows["frame"].to_pylist(), rows["size"].to_numpy(), rows["checksum"].to_numpy())
        return pa.RecordBatch.from_pydict({"data": pa.array([data[: -len(END_MAGIC)]], pa.binary())})

    frames = durable(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        encode, f"id {id_type}, size long, checksum long, frame binary"))
    total = frames.agg(F.sum(F.length("frame"))).first()[0] or 0
    ordered = [F.col(x) for x in ("id", "size", "checksum")]
    dealt = frames.repartitionByRange(max(1, -(-total // file_bytes)), *ordered).sortWithinPartitions(*ordered)
    # Each row is a file. The text writer puts out a string's bytes as they are and ends each row with the separator, here the format's last bytes.
    files = dealt.mapInArrow(gather, "data binary").select(F.col("data").cast("string").alias("value"))
    files.write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1").text(folder, lineSep=END_MAGIC.decode("latin-1"))


def checksum(data: bytes) -> int:
    """The seek table's checksum: the low half of XXH64."""
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def token_file(ids: pa.Array, frames: list[bytes], sizes: np.ndarray, checksums: np.ndarray) -> bytes:
    """The content of a file with a document for each of ``ids``."""
    stream = io.BytesIO()
    with pa.ipc.new_stream(stream, pa.schema([("id", ids.type)])) as writer:
        writer.write_batch(pa.RecordBatch.from_arrays([ids], names=["id"]))
    names = zstandard.ZstdCompressor().compress(stream.getvalue())
    names = IDS_MAGIC + struct.pack("<I", len(names)) + names
    entries = np.zeros(len(frames) + 1, ENTRY)
    entries["packed"] = [*map(len, frames), len(names)]
    entries["size"][:-1], entries["checksum"][:-1], entries["checksum"][-1] = sizes, checksums, checksum(b"")
    table = entries.tobytes() + struct.pack("<IB", len(entries), WITH_CHECKSUMS) + END_MAGIC
    return b"".join([*frames, names, TABLE_MAGIC, struct.pack("<I", len(table)), table])


class TokenFile:
    """One file, of which only the tables are read at first: ``ids`` of the documents, ``lengths`` in tokens."""

    def __init__(self, file: BinaryIO):
        self.file = file
        file.seek(-9, io.SEEK_END)
        count, flags, magic = struct.unpack("<IB4s", file.read(9))
        if magic != END_MAGIC or flags != WITH_CHECKSUMS:
            raise ValueError("the file does not end with a seek table with checksums")
        file.seek(-9 - count * ENTRY.itemsize, io.SEEK_END)
        entries = np.frombuffer(file.read(count * ENTRY.itemsize), ENTRY)
        self.starts = np.cumsum(entries["packed"], dtype=np.int64) - entries["packed"]
        self.entries, self.lengths = entries[:-1], entries["size"][:-1].astype(np.int64) // 4
        names = self._bytes(count - 1, int(entries["packed"][-1]))[8:]
        self.ids = pa.ipc.open_stream(zstandard.ZstdDecompressor().decompress(names)).read_all()["id"].combine_chunks()

    def _bytes(self, i: int, size: int) -> bytes:
        self.file.seek(int(self.starts[i]))
        return self.file.read(size)

    def tokens(self, i: int) -> np.ndarray:
        """The token ids of the ``i``-th document. Only its frame is read and decompressed; damage raises an error."""
        _, size, expected = self.entries[i].tolist()
        data = zstandard.ZstdDecompressor().decompress(self._bytes(i, int(self.entries["packed"][i])), max_output_size=size)
        if len(data) != size or checksum(data) != expected:
            raise ValueError(f"document {self.ids[i].as_py()} is damaged")
        return np.frombuffer(data, "<u4")


def read_token_files(spark: SparkSession, folder: str, wanted: Collection | None = None, id_type: str = "long") -> DataFrame:
    """The documents in the files of ``folder``: ``id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``tokens``.

    ``tokens`` are little-endian unsigned 32-bit integers. With ``wanted``, only the documents with
    these ids are decompressed and returned. A folder without documents gives an empty result.
    """

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, file in _files(batches):
            yield pa.RecordBatch.from_pydict({"path": [path], "tokens": pa.array([file.lengths.sum()], pa.int64())})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, file in _files(batches):
            starts = np.cumsum(file.lengths) - file.lengths
            rows = np.arange(len(file.ids)) if wanted is None else np.flatnonzero(pc.is_in(file.ids, pa.array(list(wanted), file.ids.type)))
            # About 4 MB of tokens at a time.
            for part in np.split(rows, np.flatnonzero(np.diff(np.cumsum(file.lengths[rows]) >> 20)) + 1):
                yield pa.RecordBatch.from_pydict({
                    "path": pa.array([path] * len(part), pa.string()), "id": file.ids.take(pa.array(part)), "start": starts[part], "n_tokens": file.lengths[part],
                    "tokens": pa.array([file.tokens(i).tobytes() for i in part], pa.binary()),
                })

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).where("length > 9").select("path", "content")
    totals = durable(files.mapInArrow(sizes, "path string, tokens long"))
    # One row for each file. Names count up within a task's files and from task to task; both numbers may outgrow their padding.
    number = [F.regexp_extract("path", r"part-(\d+)-.*-c(\d+)[^/]*$", i).cast("long") for i in (1, 2)]
    before = F.coalesce(F.sum("tokens").over(W.orderBy(*number).rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    firsts = durable(totals.select("path", before.alias("first")))
    found = files.mapInArrow(read, f"path string, id {id_type}, start long, n_tokens long, tokens binary")
    return found.join(sized(firsts), "path").select("id", (F.col("first") + F.col("start")).alias("start"), "n_tokens", "tokens")


def _files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, TokenFile]]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            yield path, TokenFile(pa.BufferReader(content.as_buffer()))
