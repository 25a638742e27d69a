"""A Merkle tree over the rows of a dataset: one digest for everything, and for each row a proof that it belongs to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from basketlens.llm.runtime import durable
from basketlens.operators.ordering import exact_rank

FANOUT = 16

# Levels of the tree that one shuffle covers: nodes are dealt in blocks of at most FANOUT ** LEVELS neighbours.
LEVELS = 3

# For each level from a row to the root: the digests of the siblings before and after it, joined.
PROOF = "array<struct<before: string, after: string>>"


def row_digest(values: list[Column]) -> Column:
    """Hex SHA-256 of ``values``, each as its length in bytes, a colon and its text, or as ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)).cast("binary"), 256)


def folded(digest: Column, proof: Column) -> Column:
    """The root that a row's ``digest`` leads to by its ``proof``: the manifest's root if the row is unchanged."""
    return F.aggregate(proof, digest, lambda x, level: _hash(level["before"], x, level["after"]))


def proof_digest(proof: Column) -> Column:
    """Hex SHA-256 of all siblings in a proof, from the row's level to the root's."""
    return _hash(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""))


def merkle_manifest(
    docs: DataFrame, columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"),
    id_col: str = "doc_id", group_col: str = "source", keep: dict[str, Column] | None = None,
) -> DataFrame:
    """The place of each row of ``docs`` in a Merkle tree over all of them.

    The leaves are digests of ``columns``. Each group (a value of ``group_col``,
    null included) has a subtree over its leaves by ``id_col``; the groups'
    roots, null first and then by code points, are the leaves of the upper tree.
    While a tree has several nodes, each run of 16 neighbours is hashed to one.

    Returns for each row ``id_col``, ``leaf``, ``proof`` (see :func:`folded`),
    ``subroot`` and ``root``, and the expressions of ``keep``. Null ids come first;
    rows with the same id are ordered by their digests, so the root does not depend
    on how rows are stored. Without rows there is no root and the result is empty.
    """
    extra = keep or {}
    leaves = docs.select(
        F.col(id_col).alias("id"), row_digest([F.col(c) for c in columns]).alias("digest"), *(v.alias(f"keep_{k}") for k, v in extra.items()),
        # Sorts null first, then by bytes.
        F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-")).alias("tree"),
    )
    kept = [f"keep_{k}" for k in extra]
    ranked = exact_rank(leaves, [F.col(c) for c in ("tree", "id", "digest", *kept)], "rank")
    trees = ranked.groupBy("tree").agg(F.min("rank").alias("first"), F.count("*").alias("size"))
    placed = durable(ranked.join(trees, "tree").withColumn("at", F.col("rank") - F.col("first")).drop("rank", "first"))
    return _with_proofs(placed, upper=True).select(
        F.col("id").alias(id_col), F.col("digest").alias("leaf"), "proof", "subroot", "root", *(F.col(f"keep_{k}").alias(k) for k in extra)
    )


def _with_proofs(nodes: DataFrame, upper: bool) -> DataFrame:
    """Adds ``proof``, ``subroot`` and ``root`` to stored ``nodes`` (``tree``, ``at`` from 0, ``size`` of the tree, ``digest``).

    With ``upper``, the roots of the trees are the leaves of one more tree.
    Each call covers LEVELS levels; the next one has a row for each block.
    """
    largest = nodes.agg(F.max("size")).first()[0] or 0
    if largest <= 1:
        if upper and nodes.select("tree").limit(2).count() > 1:
            roots = exact_rank(nodes.select("tree", "digest"), [F.col("tree")], "rank", total_out="size")
            roots = durable(roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), (F.col("rank") - 1).alias("at"), "size", "digest"))
            tops = _with_proofs(roots, upper=False).select(F.col("name").alias("tree"), "proof", "root")
            return nodes.withColumn("subroot", F.col("digest")).join(tops, "tree")
        root = F.col("digest")
        return nodes.withColumn("proof", F.array().cast(PROOF)).withColumn("subroot", root).withColumn("root", root)
    levels = next(n for n in range(1, LEVELS + 1) if n == LEVELS or FANOUT**n >= largest)
    block = FANOUT**levels
    climbed = _climb(nodes, levels)
    parents = durable(climbed.where(f"at % {block} = 0").selectExpr("tree", "block AS at", f"ceil(size / {block}) AS size", "top AS digest"))
    above = _with_proofs(parents, upper).selectExpr("tree", "at AS block", "proof AS rest", "subroot", "root")
    return climbed.join(above, ["tree", "block"]).withColumn("proof", F.concat("proof", "rest")).drop("block", "top", "rest")


def _climb(nodes: DataFrame, levels: int) -> DataFrame:
    """Adds each node's ``block``, its ``proof`` within the block and, on the block's first node, the block's digest ``top``.

    A run's parent is hashed on the row of its first child, so the nodes of
    level i lie FANOUT ** i rows apart, and fixed offsets find the siblings.
    A large tree is many blocks, so no task gets a whole one.
    """
    window = "OVER (PARTITION BY tree, block ORDER BY at)"
    rows = nodes.selectExpr("*", f"floor(at / {FANOUT**levels}) AS block", "digest AS top")
    others = range(1, FANOUT)
    for level in range(levels):
        step = FANOUT**level
        # A node's slot in its run, the run's length, and the number of nodes on this level; other rows have no node.
        rows = rows.selectExpr("*", f"CASE WHEN at % {step} = 0 THEN floor(at / {step}) % {FANOUT} END AS slot", f"ceil(size / {step}) AS count").selectExpr(
            "*", f"least({FANOUT}, count - floor(at / {step}) + slot) AS length",
            *(f"lag(top, {k * step}) {window} AS lag{k}" for k in others), *(f"lead(top, {k * step}) {window} AS lead{k}" for k in others),
        )
        before = ", ".join(f"CASE WHEN slot >= {k} THEN lag{k} END" for k in reversed(others))
        after = ", ".join(f"CASE WHEN slot + {k} < length THEN lead{k} END" for k in others)
        rows = rows.selectExpr(
            *nodes.columns, "block", "top", "slot", "count", *(f"level{i}" for i in range(level)),
            f"CASE WHEN slot IS NOT NULL AND count > 1 THEN struct(concat_ws('', {before}) AS before, concat_ws('', {after}) AS after) END AS level{level}",
        )
        # The first child's row gets the parent; a tree that is down to one node keeps it.
        parent = f"CASE WHEN slot = 0 THEN CASE WHEN count > 1 THEN sha2(CAST(concat(top, level{level}.after) AS BINARY), 256) ELSE top END END"
        rows = rows.withColumn("top", F.expr(parent)).drop("slot", "count")
    # Children share the siblings of their parent, which stand on its first child's row.
    shared = [f"last(level{i}, true) {window}" for i in range(levels)]
    return rows.selectExpr(*nodes.columns, "block", "top", f"array_compact(array({', '.join(shared)})) AS proof")


def _hash(*parts: Column | str) -> Column:
    return F.sha2(F.concat(*parts).cast("binary"), 256)
