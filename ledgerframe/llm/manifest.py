"""A Merkle manifest of a document table, with an inclusion proof for every document.

Every document is a leaf. Within each source the leaves form a hash tree, and
the roots of the sources form another one, whose root stands for the whole
table. A proof is the list of sibling digests between a leaf and that root.

Proofs are found by pointer jumping. Every node starts with a pointer to its
parent and the siblings that it has there. A join of the pointers with
themselves lets each node jump to where its ancestor points and appends the
ancestor's siblings to its own, which doubles the distance. After as many joins
as the height has binary digits, every node points to the root. The leaves,
which outnumber all other nodes, take part only in the last step, run by run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.common import written
from ledgerframe.operators.ids import assign_ids

#: Consecutive nodes that share a parent.
FANOUT = 16
#: Tree number of the tree over the sources.
TOP = -1
PATH = "array<struct<before: string, after: string>>"


def hex_digest(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def _field(value: Column) -> Column:
    """A value with its length in front, so that no two rows give the same text; ``-`` for NULL."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(text: Column) -> Column:
    """The digest of a document whose text is ``text``."""
    return hex_digest(F.concat(*[_field(F.col(c)) for c in ("doc_id", "source", "lang", "n_chars")], _field(text)))


def _joined(digests: Column) -> Column:
    """Binary digests as one hexadecimal text."""
    return F.lower(F.array_join(F.transform(digests, F.hex), ""))


def _parents(nodes: DataFrame) -> DataFrame:
    """One level up: each run of nodes of trees that still have several, with its ``members`` in order."""
    return (
        nodes.where("n > 1")
        .groupBy("tree", F.expr(f"pos div {FANOUT}").alias("pos"))
        .agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("pos", "digest"))).getField("digest").alias("members"))
        .select("tree", "pos", F.ceil(F.col("n") / FANOUT).alias("n"), "members", F.unhex(hex_digest(_joined(F.col("members")))).alias("digest"))
    )


def _levels(nodes: DataFrame, first: int) -> list[tuple[int, DataFrame]]:
    """All levels above ``nodes`` as ``(level, rows)``, numbered from ``first``."""
    out, widest = [], nodes.agg(F.max("n")).first()[0] or 1
    while widest > 1:
        nodes = written(_parents(nodes), "manifest-level")
        out.append((first + len(out), nodes))
        widest = -(-widest // FANOUT)
    return out


def _node(level: int, pos: Column, n: Column | None = None) -> Column:
    """A node's name. The only node on its level of a source's tree is a leaf of the tree over the sources."""
    here = F.struct(F.col("tree"), F.lit(level).alias("level"), pos.cast("bigint").alias("pos"))
    if n is None:
        return here
    top = F.struct(F.lit(TOP).cast("bigint").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("pos"))
    return F.when((n == 1) & (F.col("tree") != TOP), top).otherwise(here)


def _texts(path: Column) -> Column:
    """A path with the siblings of each level as hexadecimal texts."""
    return F.transform(path, lambda s: F.struct(_joined(s["before"]), _joined(s["after"]))).cast(PATH)


def _siblings(members: Column, place: Column) -> Column:
    """What stands before and after the member at ``place`` (from 0)."""
    return F.struct(
        F.slice(members, F.lit(1), place).alias("before"),
        F.slice(members, place + 2, F.greatest(F.size(members) - place - 1, F.lit(0))).alias("after"),
    )


def _pointers(level: int, parents: DataFrame, lower: int) -> DataFrame:
    """Every member of the ``parents`` on ``level``, pointing to its parent.

    ``height`` is the largest number of levels between it and a run of leaves, where sources have ``lower`` levels at most.
    """
    child = F.expr(f"pos * {FANOUT} + place")
    return parents.select("tree", "pos", "n", "members", F.posexplode("members").alias("place", "_")).select(
        _node(level - 1, child).alias("node"), _node(level, F.col("pos"), F.col("n")).alias("up"),
        F.array(_siblings(F.col("members"), F.col("place"))).alias("path"),
        F.when(F.col("tree") == TOP, F.lit(lower + level - 1)).otherwise(F.lit(level - 2)).alias("height"),
    )


def _jumped(pointers: DataFrame, root: Column, height: int) -> DataFrame:
    """Let every node point to ``root``, with the siblings of all levels in between."""
    distance = 1
    while distance < height:
        # Lower nodes are no one's ancestor at this distance.
        ancestors = pointers.where(F.col("height") >= distance).select(
            F.col("node").alias("up"), F.col("up").alias("next"), F.col("path").alias("rest")
        )
        arrived = F.col("up") == root
        pointers = written(
            pointers.where(arrived).unionByName(
                pointers.where(~arrived).join(ancestors, "up")
                .select("node", F.col("next").alias("up"), F.concat("path", "rest").alias("path"), "height")
            ),
            "manifest-pointers",
        )
        distance *= 2
    return pointers


def _leaves(docs: DataFrame, text: Column) -> DataFrame:
    """Leaf digests by source in the order of ``doc_id``, with the source's number, the place in it and its row count."""
    rows = written(docs.select(
        "source", "doc_id", F.unhex(leaf_digest(F.col("text"))).alias("digest"),
        F.unhex(F.when(~text.eqNullSafe(F.col("text")), leaf_digest(text))).alias("found"),
    ), "manifest-digests")
    numbered = written(assign_ids(rows, ["source", "doc_id", "digest"], "at", 0), "manifest-leaves")
    sources = numbered.groupBy("source").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    sources = written(assign_ids(sources.withColumnRenamed("source", "of"), ["first"], "tree", 0), "manifest-sources")
    return numbered.join(sources, F.col("source").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("at") - F.col("first")).alias("pos"), "n", "doc_id", "digest", "found"
    )


def _runs(leaves: DataFrame) -> DataFrame:
    """The leaves in runs of neighbours, each the lowest inner node; the only leaf of a source is not hashed again."""
    return (
        leaves.groupBy("tree", F.expr(f"pos div {FANOUT}").alias("pos"))
        .agg(F.max("n").alias("leaves"), F.sort_array(F.collect_list(F.struct("pos", "doc_id", "digest", "found"))).alias("docs"))
        .withColumn("digests", F.col("docs.digest"))
        .withColumn("n", F.ceil(F.col("leaves") / FANOUT))
        .withColumn("digest", F.when(F.col("leaves") == 1, F.col("digests")[0]).otherwise(F.unhex(hex_digest(_joined(F.col("digests"))))))
    )


def prove(docs: DataFrame, text: Column | None = None) -> DataFrame:
    """The manifest of ``docs`` and a check of every document against it.

    ``docs`` has ``doc_id, source, lang, n_chars, text``; other columns are
    ignored. ``text`` is the text as found at the time of the check, by default
    the column itself. A document is verified if its leaf, made with that text,
    and the siblings in its proof give the root again.

    Sources are ordered by their UTF-8 bytes and documents within a source by
    ``doc_id``, NULL first. Rows that share an id are leaves of their own, in
    the order of their digests. An empty table gives an empty result.

    Returns ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``:
    ``subroot`` is the root of the document's source, and ``proof_sha256`` the
    digest of all its siblings, from the leaf up and from left to right.
    """
    leaves = _leaves(docs, F.col("text") if text is None else text)
    runs = written(_runs(leaves), "manifest-runs")
    inner = _levels(runs.select("tree", "pos", "n", "digest"), 2)
    subroots = reduce(DataFrame.unionByName, [rows.where("n = 1").select("tree", "digest") for rows in [runs, *(rows for _, rows in inner)]])
    tops = subroots.select(
        F.lit(TOP).cast("bigint").alias("tree"), F.col("tree").alias("pos"), F.lit(subroots.count()).alias("n"), "digest"
    )
    outer = _levels(tops, 1)
    root = (outer[-1][1] if outer else tops).select(F.lower(F.hex("digest"))).first()

    none = runs.select(
        _node(1, F.col("pos")).alias("node"), _node(1, F.col("pos")).alias("up"),
        F.array(_siblings(F.col("digests"), F.lit(0))).alias("path"), F.lit(0).alias("height"),
    ).where("false")
    pointers = written(reduce(DataFrame.unionByName, [_pointers(level, rows, len(inner)) for level, rows in inner + outer], none), "manifest-pointers")
    top = F.struct(F.lit(TOP).cast("bigint").alias("tree"), F.lit(len(outer)).alias("level"), F.lit(0).cast("bigint").alias("pos"))
    pointers = _jumped(pointers, top, len(inner) + len(outer))

    ends = subroots.select(F.col("tree").alias("of"), F.lower(F.hex("digest")).alias("subroot"))
    above = F.coalesce(_texts(F.col("path")), F.array().cast(PATH))
    proofs = (
        runs.withColumn("node", _node(1, F.col("pos"), F.col("n"))).join(pointers.select("node", "path"), "node", "left")
        .join(ends, F.col("tree") == F.col("of"))
        .select("subroot", "leaves", "digests", above.alias("above"), F.posexplode("docs").alias("place", "doc"))
        .withColumn("own", _texts(F.array(_siblings(F.col("digests"), F.col("place")))))
        .select("subroot", "doc.*", F.when(F.col("leaves") > 1, F.concat("own", "above")).otherwise(F.col("above")).alias("path"))
    )
    fold = F.aggregate("path", F.lower(F.hex(F.coalesce("found", "digest"))), lambda digest, s: hex_digest(F.concat(s["before"], digest, s["after"])))
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
    return proofs.select(
        "doc_id", F.lower(F.hex("digest")).alias("leaf"), "subroot", F.lit(root[0] if root else None).cast("string").alias("root"),
        hex_digest(siblings).alias("proof_sha256"), fold.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
