"""Groups of near-duplicate documents: an exact Jaccard join on word shingles.

The join cuts the global order of shingles into fragments (vertical
partitioning): for a candidate pair the overlap is counted in each fragment
separately and then summed.

1. Every text becomes its set of distinct shingles. Texts with equal sets form
   one class, which takes part once.
2. Shingles are ordered from rare to frequent. Two sets that are similar enough
   share one of their first few shingles, so only these are compared.
3. In each shingle's list, every class is first paired with the list's first
   document, usually the original of a group of copies. Only classes that are
   then still apart are paired with each other. So a group of n near copies
   makes about n pairs, not n * n, and no link between groups is missed.
4. Linked classes are merged into connected components.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.runtime import durable, sized, window_hashes, word_hashes

# Counters for shingle frequencies, in as many slices for adding them up. They only
# set the order of shingles: any order gives the same links, a good one fewer candidates.
COUNTERS, SLICES = 1 << 22, 32
# Bits of a set's parity map. A set of over twice as many shingles has a finer map too, as this one tells nothing there.
PARITY_BITS = 1024
FRAGMENT_BITS = 3


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, similarity: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document's group of near duplicates.

    Two documents link when 100 * intersection >= ``similarity`` * union of
    their sets of lower-cased (A-Z) ``shingle_words``-word shingles. A shorter
    text counts as one shingle. Returns a row for each input row: ``id_col``,
    ``n_shingles`` and ``component_id``, the smallest id reachable by links,
    the own one included.

    Null or empty texts link with nothing. Rows without an id link with nothing
    and get no component. Rows that repeat an id are compared by their own
    texts. Shingles are compared by 64-bit hashes.
    """
    return _grouped(docs, shingle_words, similarity, id_col, text_col).select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id")


def _grouped(docs: DataFrame, shingle_words: int, similarity: int, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``text_hash``, ``n`` (shingles), ``root`` (the same for all texts of a group, null without words) and ``component_id`` of each row."""
    bare = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    rank = docs.sparkSession.sparkContext.broadcast(_frequency_classes(bare, shingle_words))
    sets = durable(bare.withColumn("text_hash", F.xxhash64("text")).mapInArrow(_prefixes(shingle_words, similarity, rank), "id long, text_hash long, n long, fp long, prefix array<long>, parity array<long>, finer array<long>"))
    able = sets.where("id is not null and n > 0")
    classes = durable(able.groupBy("fp").agg(F.min("id").alias("first_id"), *(F.first(c).alias(c) for c in ("n", "parity", "finer"))))
    # Only these two steps move a row for every shingle, so their rows are narrow.
    entries = able.select("fp", F.posexplode("prefix").alias("pos", "shingle"))
    lists = entries.groupBy("shingle").agg(F.min("fp").alias("lo"), F.max("fp").alias("hi")).where("lo < hi").select("shingle")
    members = durable(entries.join(lists, "shingle").distinct()).join(sized(classes.select("fp", "first_id", "n")), "fp")
    heads_of = members.groupBy("shingle").agg(*(F.min_by(c, "first_id").alias(f"head_{c}") for c in ("fp", "n", "pos")))
    members = durable(members.join(heads_of, "shingle"))

    def enough(n1: str, p1: str, n2: str, p2: str):
        # The most that two sets can share if this is their first common shingle.
        return F.expr(f"least({n1} - {p1}, {n2} - {p2}) * {100 + similarity} >= {similarity} * ({n1} + {n2})")

    heads = durable(
        members.where(F.expr("fp != head_fp") & enough("n", "pos", "head_n", "head_pos"))
        .select(F.least("fp", "head_fp").alias("a"), F.greatest("fp", "head_fp").alias("b")).distinct()
    )
    links = _linked(bare, classes, heads, shingle_words, similarity)
    found = connected_components(links)

    apart = members.join(sized(found.withColumnRenamed("node", "fp")), "fp", "left").select(
        "shingle", "fp", "n", "pos", F.coalesce("root", "fp").alias("root")
    )
    split = apart.groupBy("shingle").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).where("lo < hi").select("shingle")
    apart = durable(apart.join(split, "shingle"))
    x, y = (apart.select("shingle", *(F.col(c).alias(f"{c}{i}") for c in ("fp", "n", "pos", "root"))) for i in (1, 2))
    rest = durable(
        x.join(y, "shingle").where(F.expr("root1 < root2") & enough("n1", "pos1", "n2", "pos2"))
        .select(F.least("fp1", "fp2").alias("a"), F.greatest("fp1", "fp2").alias("b")).distinct()
        .join(heads, ["a", "b"], "left_anti")
    )
    more = _linked(bare, classes, rest, shingle_words, similarity)
    found = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))

    of_class = found.withColumnRenamed("node", "fp").join(classes.select("fp", "first_id"), "fp")
    named = of_class.join(of_class.groupBy("root").agg(F.min("first_id").alias("least_id")), "root").select("fp", "root", "least_id")
    labels = classes.select("fp", "first_id").join(named, "fp", "left").select("fp", F.coalesce("root", "fp").alias("root"), F.coalesce("least_id", "first_id").alias("component"))
    return (
        sets.select("id", "text_hash", "n", "fp").join(labels, "fp", "left")
        .select("id", "text_hash", "n", F.when(F.col("n") > 0, F.col("root")).alias("root"),
                F.when(F.col("n") > 0, F.when(F.col("id").isNotNull(), F.col("component"))).otherwise(F.col("id")).alias("component_id"))
    )


def keep_one_of_each_group(
    docs: DataFrame, shingle_words: int = 5, similarity: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` without near duplicates: of each group the document with the smallest id stays.

    Rows that repeat an id are told apart by their texts: one stays for each
    group that they are the first of. Rows without an id all stay. The options
    are those of :func:`near_duplicate_groups`.
    """
    groups = durable(_grouped(docs, shingle_words, similarity, id_col, text_col).select(F.col("id").alias("_id"), "text_hash", "root", "component_id"))
    marked = docs.withColumn("_hash", F.xxhash64(F.col(text_col).cast("binary")))

    def matched(rows: DataFrame, places: DataFrame, how: str) -> DataFrame:
        return rows.join(sized(places), (rows[id_col] == F.col("_id")) & (rows["_hash"] == F.col("text_hash")), how)

    kept = matched(marked, durable(groups.where("_id != component_id").select("_id", "text_hash").distinct()), "left_anti")
    firsts = groups.where("_id = component_id")
    repeated = durable(firsts.groupBy("_id").count().where("count > 1").select("_id"))
    if repeated.isEmpty():
        return kept.drop("_hash")
    firsts = durable(firsts.join(sized(repeated), "_id").select("_id", "text_hash", F.coalesce("root", "text_hash").alias("root")).distinct())
    one_of_each = durable(firsts.groupBy("_id", "root").agg(F.min("text_hash").alias("text_hash")).select("_id", "text_hash").distinct())
    return matched(kept, firsts.select("_id", "text_hash").distinct(), "left_anti").unionByName(
        matched(kept, one_of_each, "left_semi").dropDuplicates([id_col, "_hash"])
    ).drop("_hash")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``root`` (the smallest node of its component) for all nodes in ``edges`` (``a``, ``b``).

    Alternates two steps that hang each node's neighbours under the smallest of
    them, which needs about log(n) rounds, until no edge changes.
    """
    edges, seen = durable(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.join(least, "a").where("b > a and b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = durable(edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        seen = state


def _shingles(text: bytes | None, k: int) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles."""
    return np.unique(window_hashes(word_hashes((text or b"").lower().split()), k))


def _fingerprint(shingles: np.ndarray) -> int:
    """A 64-bit hash of the whole set."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes())


def _parity(shingles: np.ndarray, bits: int) -> np.ndarray:
    """A map of ``bits`` bits, each telling whether an odd number of the shingles falls on it."""
    odd = np.bincount(((shingles >> np.uint64(24)) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    """An Arrow column with one list of integers for each array."""
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(arrays) if arrays else [], pa.int64()))


def _frequency_classes(bare: DataFrame, k: int) -> np.ndarray:
    """For each counter, how far (as a power of two) its shingles are more frequent than usual."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        total = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(total, (_shingles(text.as_py(), k) & np.uint64(COUNTERS - 1)).astype(np.int64), np.uint32(1))
        if total.any():
            salt = TaskContext.get().partitionId() % 64
            yield pa.RecordBatch.from_pydict({
                "slice": pa.array(range(SLICES), pa.int32()), "salt": pa.array([salt] * SLICES, pa.int32()),
                "counts": [zlib.compress(x.tobytes(), 1) for x in np.split(total, SLICES)],
            })

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(zlib.decompress(x), np.uint32).astype(np.uint64) for x in rows["counts"])
        return rows.iloc[:1].assign(counts=[zlib.compress(np.minimum(total, 2**32 - 1).astype(np.uint32).tobytes(), 1)])

    schema = "slice int, salt int, counts binary"
    parts = bare.select("text").mapInArrow(count, schema).groupBy("slice", "salt").applyInPandas(add_up, schema)
    total = np.zeros((SLICES, COUNTERS // SLICES), np.uint32)
    for row in parts.groupBy("slice").applyInPandas(add_up, schema).collect():  # SLICES rows, whatever the input
        total[row["slice"]] = np.frombuffer(zlib.decompress(row["counts"]), np.uint32)
    usual = 2 * total.mean() + 8
    return np.ceil(np.log2(np.maximum(total.ravel() / usual, 1))).clip(0, 15).astype(np.uint8)


def _prefixes(k: int, similarity: int, rank):
    """Maps texts to set size, set fingerprint and the shingles that a similar set must share one of."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, firsts, parities, finer = [], [], [], [], []
            for text in (x.as_py() for x in batch["text"]):
                s = _shingles(text, k)
                n = len(s)
                order = (rank.value[s & np.uint64(COUNTERS - 1)].astype(np.uint64) << np.uint64(60)) | (s >> np.uint64(4))
                most = n - -(-similarity * n // 100) + 1 if n else 0
                first = np.argpartition(order, most - 1)[:most] if most < n else np.arange(n)
                sizes.append(n)
                prints.append(_fingerprint(s))
                parities.append(_parity(s, PARITY_BITS))
                bits = PARITY_BITS
                while 2 * bits < n:
                    bits *= 4
                finer.append(_parity(s, bits) if bits > PARITY_BITS else np.empty(0, np.int64))
                firsts.append(s[first[np.argsort(order[first])]].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["id"].cast(pa.int64()), batch["text_hash"], pa.array(sizes, pa.int64()), pa.array(np.array(prints, np.uint64).view(np.int64)),
                 *map(_lists, (firsts, parities, finer))],
                names=["id", "text_hash", "n", "fp", "prefix", "parity", "finer"],
            )

    return run


def _linked(bare: DataFrame, classes: DataFrame, pairs: DataFrame, k: int, similarity: int) -> DataFrame:
    """Of the candidate ``pairs`` (``a``, ``b``) those that are similar enough, by overlaps summed over fragments.

    Two sets differ at least in as many shingles as their parity maps do in bits.
    That rules out nearly all pairs that are not similar before any text is read again.
    """
    for c in "ab":
        pairs = pairs.join(classes.select(F.col("fp").alias(c), *(F.col(x).alias(x + c) for x in ("n", "first_id", "parity", "finer"))), c)

    def may_link(a: str, b: str):
        return F.expr(
            f"aggregate(zip_with({a}, {b}, (x, y) -> bit_count(x ^ y)), 0, (t, x) -> t + x) * {100 + similarity} <= {100 - similarity} * (na + nb)"
        )

    # Finer maps of different sizes can't be compared.
    pairs = pairs.where(may_link("paritya", "parityb") & (F.expr("size(finera) != size(finerb)") | may_link("finera", "finerb")))
    pairs = durable(pairs.drop("paritya", "parityb", "finera", "finerb"))
    wanted = durable(pairs.select("first_ida").union(pairs.select("first_idb")).distinct().withColumnRenamed("first_ida", "wanted_id"))
    texts = bare.join(sized(wanted), bare["id"] == F.col("wanted_id"), "left_semi")
    pieces = texts.select("text").mapInArrow(_fragments(k), "fp long, fragment int, shingles array<long>")
    # Not stored: both sides of the join below read the same shuffle.
    pieces = pieces.groupBy("fp", "fragment").agg(F.first("shingles").alias("shingles"))
    a, b = (pieces.select(F.col("fp").alias(c), "fragment", F.col("shingles").alias(f"s{c}")) for c in "ab")
    shared = (
        pairs.withColumn("fragment", F.explode(F.sequence(F.lit(0), F.lit((1 << FRAGMENT_BITS) - 1))))
        .join(a, ["a", "fragment"]).join(b, ["b", "fragment"])
        .select("a", "b", "na", "nb", F.size(F.array_intersect("sa", "sb")).alias("overlap"))
        .groupBy("a", "b", "na", "nb").agg(F.sum("overlap").alias("overlap"))
    )
    return durable(shared.where(f"100 * overlap >= {similarity} * (na + nb - overlap)").select("a", "b"))


def _fragments(k: int):
    """Maps texts to their set's fingerprint and its shingles, a row for each fragment of the order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, fragments, pieces = [], [], []
            for text in (x.as_py() for x in batch["text"]):
                s = _shingles(text, k)
                if not len(s):
                    continue
                cuts = np.searchsorted(s, np.arange(1, 1 << FRAGMENT_BITS, dtype=np.uint64) << np.uint64(64 - FRAGMENT_BITS))
                for i, piece in enumerate(np.split(s.view(np.int64), cuts)):
                    prints.append(_fingerprint(s))
                    fragments.append(i)
                    pieces.append(piece)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(prints, np.uint64).view(np.int64)), pa.array(fragments, pa.int32()), _lists(pieces)],
                names=["fp", "fragment", "shingles"],
            )

    return run
