"""A Merkle manifest of a dataset: one digest that any changed row changes.

Every row is a leaf.  The leaves of each group, in order, form a binary tree:
two consecutive nodes become the digest of their digests, and a last node
without a partner that of its own.  The groups' roots form a tree in the same
way.  A proof holds the siblings on a leaf's way to the root.

The nodes are kept as an append log.  A builder takes an aligned segment of
``1 << SEGMENT_LEVELS`` consecutive leaves and writes each node as soon as it
is complete, so a node follows its whole subtree.  Its place follows from the
sizes of the subtrees before it, and proofs read siblings from there.  The
roots of all segments are the leaves of the next round.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.llm.storage import saved
from reelframe.sources.tables import load

SEGMENT_LEVELS = 10

LOG = "tree long, segment long, leaves long, levels int, log string, digest string"
DIGEST_CHARS = 64


def digest(*parts: str) -> str:
    """Lower-case hex SHA-256 of the joined parts; digests count as their hex text."""
    return sha256("".join(parts).encode()).hexdigest()


def append_log(leaves: list[str], levels: int) -> list[str]:
    """All nodes of the ``levels`` above some leaves, each right after its subtree is complete."""
    log: list[str] = []
    waiting: list[tuple[int, str]] = []          # nodes without a partner yet: (level, digest)
    for leaf in leaves:
        level, node = 0, leaf
        log.append(node)
        while level < levels and waiting and waiting[-1][0] == level:
            level, node = level + 1, digest(waiting.pop()[1], node)
            log.append(node)
        waiting.append((level, node))
    level, node = waiting.pop()
    while level < levels:
        left = waiting.pop()[1] if waiting and waiting[-1][0] == level else ""
        level, node = level + 1, digest(left, node)
        log.append(node)
    return log


def log_position(level: int, index: int, leaves: int) -> int:
    """Where the log of ``leaves`` leaves holds the ``index``-th node of a level.

    2 s - ones(s) nodes are complete before leaf s, and the node ends its own subtree.
    """
    first = index << level
    below = min(leaves - first, 1 << level)
    size = sum(-(-below >> k) for k in range(level + 1))
    return 2 * first - first.bit_count() + size - 1


def siblings(log: str, leaf: int, leaves: int, levels: int) -> list[str]:
    """For each level above ``leaf``: '<' or '>' for the sibling's side and its digest, or '' without one."""
    path = []
    for level in range(levels):
        other = (leaf >> level) ^ 1
        if other << level >= leaves:
            path.append("")
        else:
            at = DIGEST_CHARS * log_position(level, other, leaves)
            path.append("<>"[other & 1] + log[at:at + DIGEST_CHARS])
    return path


def fold(leaf: str, path: list[str]) -> str:
    """The root that a leaf and the siblings on its way give."""
    for step in path:
        leaf = digest(step[1:], leaf) if step[:1] == "<" else digest(leaf, step[1:])
    return leaf


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``number``, their position from 0 when sorted by ``order``, which must tell all rows apart.

    Rows are sorted in ranges of equal size, whatever their values; the
    numbers come from the ranges' row counts.
    """
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    placed = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .select("*", F.spark_partition_id().alias("range"), place.alias("place")), "sorted")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)      # one row for each range
    counts = placed.groupBy("range").count()
    offsets = counts.select("range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    return (placed.join(offsets, "range").withColumn("number", F.col("place") + F.col("offset"))
            .drop("range", "place", "offset"))


def segment(index: str):
    return F.shiftright(index, SEGMENT_LEVELS)


def write_log(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """The log above ``nodes`` (tree, index, size of the tree, digest), by rounds from the leaves up.

    ``largest`` is the size of the largest tree; each round divides it by the size of a segment.
    """
    def build(table: pa.Table) -> pa.Table:
        rows = sorted(zip(table["index"].to_pylist(), table["digest"].to_pylist()))
        tree, size, first = table["tree"][0].as_py(), table["size"][0].as_py(), rows[0][0]
        levels = SEGMENT_LEVELS if size > 1 << SEGMENT_LEVELS else (size - 1).bit_length()
        log = append_log([d for _, d in rows], levels)
        return pa.Table.from_pylist([{"tree": tree, "segment": first >> SEGMENT_LEVELS, "leaves": len(rows),
                                      "levels": levels, "log": "".join(log), "digest": log[-1]}], schema=log_schema)

    log_schema = pa.schema([("tree", pa.int64()), ("segment", pa.int64()), ("leaves", pa.int64()),
                            ("levels", pa.int32()), ("log", pa.string()), ("digest", pa.string())])
    rounds = []
    while True:
        grouped = nodes.select("tree", "index", "size", "digest", segment("index").alias("segment")).groupBy("tree", "segment")
        rounds.append(saved(grouped.applyInArrow(build, LOG), "merkle-log"))
        largest = -(-largest >> SEGMENT_LEVELS)
        if largest <= 1:
            return rounds
        sizes = nodes.groupBy("tree").agg((F.shiftright(F.max("size") - 1, SEGMENT_LEVELS) + 1).alias("size"))
        nodes = rounds[-1].select("tree", F.col("segment").alias("index"), "digest").join(sizes, "tree")


def with_paths(nodes: DataFrame, log: DataFrame, above: DataFrame, claimed: str | None = None) -> DataFrame:
    """``nodes`` (tree, index, ...) with ``path``, the siblings up to the root, read from their segments' ``log``.

    ``above`` (tree, segment, path, ...) holds the way from each segment's
    root on; its other columns go to all nodes below.  With ``claimed``, a
    column of digests, the way is followed at once: ``proof_sha256`` (the
    digest of its siblings) and ``folded_root`` (where it leads from the
    claimed digest) take the place of ``path``.
    """
    given = [c for c in above.columns if c not in ("tree", "segment", "path")]
    logs = log.drop("digest").join(above, ["tree", "segment"])
    found_fields = "path array<string>" if claimed is None else "proof_sha256 string, folded_root string"
    fields = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema), found_fields,
                        *(f"`{c}` {above.schema[c].dataType.simpleString()}" for c in given)])

    def read(table: pa.Table, segments: pa.Table) -> pa.Table:
        found = segments.to_pylist()[0]
        mask = (1 << SEGMENT_LEVELS) - 1
        paths = [siblings(found["log"], i & mask, found["leaves"], found["levels"]) + found["path"]
                 for i in table["index"].to_pylist()]
        table = table.drop_columns(["segment"])
        if claimed is None:
            table = table.append_column("path", pa.array(paths, pa.list_(pa.string())))
        else:
            roots = [fold(leaf, path) for leaf, path in zip(table[claimed].to_pylist(), paths)]
            table = table.append_column("proof_sha256", pa.array([digest(*[step[1:] for step in p]) for p in paths]))
            table = table.append_column("folded_root", pa.array(roots))
        for name in given:
            table = table.append_column(name, pa.array([found[name]] * len(paths), segments.schema.field(name).type))
        return table

    left = nodes.withColumn("segment", segment("index")).groupBy("tree", "segment")
    return left.cogroup(logs.groupBy("tree", "segment")).applyInArrow(read, fields)


def proofs(nodes: DataFrame, rounds: list[DataFrame], above: DataFrame, claimed: str | None = None) -> DataFrame:
    """``with_paths`` of ``nodes``, by way of the segments' roots from the top round down."""
    for lower, upper in zip(rounds[-2::-1], rounds[:0:-1]):
        roots = lower.select("tree", F.col("segment").alias("index"))
        above = with_paths(roots, upper, above).withColumnRenamed("index", "segment")
    return with_paths(nodes, rounds[0], above, claimed)


def field_text(*columns) -> F.Column:
    """The columns as one text that tells apart where each ends: '-' for null, else UTF-8 bytes, ':' and the value."""
    texts = [c.cast("string") for c in columns]
    return F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def manifest(leaves: DataFrame, group: str, order: str, claimed: str | None = None) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``path``, the siblings from each leaf to the root.

    ``claimed`` names a column of digests to check against the manifest
    instead, see ``with_paths``.

    ``leaves`` needs a ``leaf`` digest.  Each ``group`` value, null first,
    has its own tree, ordered by ``order``, null first; equal rows are
    leaves of their own.  No rows give no rows.
    """
    rows = saved(leaves.withColumn("_row", F.monotonically_increasing_id()), "leaves")
    rows = saved(numbered(rows, group, order, "leaf", "_row"), "numbered")
    groups = rows.groupBy(group).agg(F.min("number").alias("_first"), F.count("*").alias("size"))
    groups = saved(numbered(groups, group).withColumnRenamed("number", "tree"), "groups")
    count, largest = groups.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()

    trees = groups.withColumnRenamed(group, "_group")
    nodes = (rows.join(trees, F.col(group).eqNullSafe(F.col("_group")))
             .withColumn("index", F.col("number") - F.col("_first")).drop("_group", "_first", "_row", "number"))
    rounds = write_log(nodes.withColumnRenamed("leaf", "digest"), largest)

    subroots = rounds[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("index"),
                                 F.lit(count).cast("long").alias("size"), "digest")
    top = write_log(subroots, count)
    root = top[-1].select("tree", "segment", F.array().cast("array<string>").alias("path"), F.col("digest").alias("root"))
    ways = proofs(subroots.select("tree", "index", F.col("digest").alias("subroot")), top, root)
    ways = ways.select(F.col("index").alias("tree"), F.lit(0).cast("long").alias("segment"), "path", "subroot", "root")
    return proofs(nodes.drop("size"), rounds, ways, claimed).drop("tree", "index")


def tamper_test(docs: DataFrame, share: int = 7) -> DataFrame:
    """The manifest of ``docs`` by language, tried with wrong lengths in about one of ``share`` documents.

    A document whose id has a CRC-32 that ``share`` divides gets ``n_chars``
    plus one, and its proof must no longer lead to the root.  A null length
    has nothing to change.  Null and repeated ids are leaves like all others.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    changed = [F.col("n_chars") + 1 if i == 3 else c for i, c in enumerate(fields)]
    chosen = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % share == 0) & F.col("n_chars").isNotNull()
    leaves = docs.select("doc_id", "lang", F.sha2(field_text(*fields), 256).alias("leaf"),
                         F.when(chosen, F.sha2(field_text(*changed), 256)).alias("changed"))
    leaves = leaves.select("doc_id", "lang", "leaf", F.coalesce("changed", "leaf").alias("claimed"))
    return manifest(leaves, "lang", "doc_id", "claimed").select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's leaf and proof in the manifest of all documents."""
    return tamper_test(load(spark, folder, "documents"))
