"""Zstandard-compressed WARC archives: one frame per record, after a frame with the shared dictionary."""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.runtime import durable, sized

# Skippable frames: the first of a file holds the dictionary. An empty one of another kind ends each record,
# as Spark's text writer puts something after every row.
DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
SEPARATOR = b"\x50\x2a\x4d\x18\0\0\0\0"
ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"

# Bytes of an archive that the decoder gets at a time.
FEED_BYTES = 4096

READ_SCHEMA = (
    "archive string, nth long, record_id string, record_type string, uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary, problem string"
)


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
    least_bytes: int = 100, date: str = "1970-01-01T00:00:00Z", archive_bytes: int = 64 << 20, sample_pages: int = 400,
) -> None:
    """Writes a WARC record for each row of ``pages`` to new archives in ``folder``.

    Of rows with equal payloads of at least ``least_bytes`` bytes, the one with
    the smallest id becomes a ``response``, the others ``revisit`` records that
    refer to it and hold headers only. All other rows are responses. Null payloads
    are empty; of rows without an id none is preferred, and they are named by
    their digest. Each archive starts with a dictionary made from at most
    ``sample_pages`` pages and holds about ``archive_bytes`` of payload.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256)).withColumn("size", F.octet_length("payload"))
    first = durable(
        rows.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1 and first_id is not null").drop("n")
    )
    refers_to = F.when(~F.col("id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    rows = rows.join(sized(first), "digest", "left").withColumn("refers_to", refers_to)
    rows = rows.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))
    total = pages.agg(F.sum(F.octet_length(F.col(payload_col).cast("binary")))).first()[0] or 0
    sample = pages.select(F.col(payload_col).cast("binary").alias("x")).where(F.length("x") > 0).limit(sample_pages).collect()
    dictionary = _dictionary([bytes(r["x"]) for r in sample])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(dict_data=trained, write_checksum=True)
        lead = [DICTIONARY_MAGIC + struct.pack("<I", len(dictionary)) + dictionary]
        for batch in batches:
            frames = [compressor.compress(record(date=date, **row)) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_pydict({"frame": pa.array(lead + frames, pa.binary())})
            lead = []

    dealt = rows.select("id", "url", "payload", "digest", "size", "refers_to").repartition(max(1, -(-total // archive_bytes)), F.xxhash64("id", "digest"))
    # The text writer puts out a string's bytes as they are.
    dealt.mapInArrow(pack, "frame binary").select(F.col("frame").cast("string").alias("value")).write.text(folder, lineSep=SEPARATOR.decode("latin-1"))


def record(id: int | None, url: str | None, payload: bytes | None, digest: str, size: int, refers_to: int | None, date: str) -> bytes:
    """One WARC 1.1 record: the page's HTTP headers and, unless it refers to another page, its payload."""
    name = f"urn:page:{'sha256-' + digest if id is None else id}"
    uri = "".join(c if "!" <= c != "\x7f" else "".join(f"%{b:02X}" for b in c.encode("utf-8", "replace")) for c in url or name)
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode() + (payload or b"")
    headers = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{name}>", f"WARC-Date: {date}",
        f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        headers += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """A row for each record of the WARC archives in ``folder``: files named ``*.zst``, or ``part-*`` as :func:`write_archives` names them.

    ``payload_digest`` (bare hex SHA-256) and ``payload_bytes`` are those of the
    full payload, also for revisits, whose ``payload`` is null. Headers, lengths,
    checksums and digests are validated; ``problem`` says what is wrong with a
    record, else it is null. After a damaged frame the rest of its file can't be
    read and is reported as one row. An archive must fit into an executor's memory.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("archive", pa.string()), ("nth", pa.int64()), *((x, pa.string()) for x in ("record_id", "record_type", "uri", "refers_to", "payload_digest")),
                            ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("problem", pa.string())])
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows, size = [], 0
                for nth, row in enumerate(records(memoryview(content.as_buffer()))):
                    rows.append({"archive": path, "nth": nth, **row})
                    size += len(row.get("payload") or b"")
                    if size > 16 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "{part-*,*.zst}").load(folder).select("path", "content")
    return files.mapInArrow(read, READ_SCHEMA)


def records(archive: memoryview) -> Iterator[dict]:
    """Decodes an archive frame by frame."""
    at, decompressor = 0, zstandard.ZstdDecompressor()
    while at < len(archive):
        try:
            magic = bytes(archive[at : at + 4])
            if magic[1:] == DICTIONARY_MAGIC[1:] and 0x50 <= magic[0] <= 0x5F:
                end = at + 8 + struct.unpack("<I", archive[at + 4 : at + 8])[0]
                if end > len(archive):
                    raise ValueError("a frame is cut off")
                if at == 0 and magic == DICTIONARY_MAGIC:
                    data = bytes(archive[8:end])
                    if data[:4] == ZSTD_MAGIC:  # the dictionary may be compressed itself
                        data = zstandard.ZstdDecompressor().decompressobj().decompress(data)
                    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data))
                at = end
                continue
            # Fed bit by bit: the decoder copies what it is given beyond the frame's end.
            frame, parts, end = decompressor.decompressobj(), [], at
            while not frame.eof:
                if end >= len(archive):
                    raise ValueError("a frame is cut off")
                parts.append(frame.decompress(archive[end : end + FEED_BYTES]))
                end = min(end + FEED_BYTES, len(archive))
            data, at = b"".join(parts), end - len(frame.unused_data)
        except (zstandard.ZstdError, struct.error, ValueError) as error:
            yield {"problem": f"unreadable from byte {at}: {error}"}
            return
        yield parsed(data)


def parsed(data: bytes) -> dict:
    """The fields of one record, and its ``problem`` if it breaks the format or its own lengths and digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
    out = {
        "record_id": fields.get("warc-record-id", "").strip("<>") or None, "record_type": fields.get("warc-type"), "uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None, "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha256:") or None,
    }
    if not lines[0].startswith("WARC/1."):
        return out | {"problem": "it does not begin with a WARC version"}
    if missing := [x for x in ("warc-record-id", "warc-type", "warc-date", "content-length") if not fields.get(x)]:
        return out | {"problem": f"header missing: {', '.join(missing)}"}
    if not fields["content-length"].isdecimal() or len(rest) != int(fields["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        return out | {"problem": "Content-Length differs from the block's length"}
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    length = next((x.partition(b":")[2].strip() for x in http.split(b"\r\n")[1:] if x.lower().startswith(b"content-length:")), b"")
    out["payload_bytes"] = int(length) if length.isdigit() else None
    if out["record_type"] != "response":
        return out
    out["payload"] = payload
    if out["payload_bytes"] != len(payload):
        return out | {"problem": "the payload's length differs from its header"}
    if out["payload_digest"] != hashlib.sha256(payload).hexdigest():
        return out | {"problem": "the payload differs from its digest"}
    return out


def _dictionary(samples: list[bytes], size: int = 64 << 10) -> bytes:
    """A trained dictionary; of few or very small samples their beginnings, which serve as well."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(x[:1024] for x in samples)[:size] or b"<!DOCTYPE html><html>"
