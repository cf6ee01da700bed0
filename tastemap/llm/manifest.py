"""A Merkle manifest of a corpus: one digest for all documents, and a proof for each of them.

Each document is a leaf.  The leaves of a source, in order of doc_id, and then the roots of all
sources, in order of their names, are hashed in runs of 16 until one digest remains.  The
proofs come from pointer jumping: every node starts with the siblings on the way to its
parent, and each self-join of the links doubles the distance to the ancestor that a node
points at and joins their siblings, until all point at the root.  Leaves are joined
last, one run at a time, as their run's siblings serve all 16 of them.

Leaves are numbered by range partitions, so a source with most documents is spread over many tasks.
Null values are hashed as "-", a null source comes first, and null and repeated doc_ids get
leaves of their own.  Other columns are ignored, and an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemap.workspace import fresh_folder

FANOUT = 16
DIGEST = 64
#: Links are broadcast if their paths are known to take no more than this.
BROADCAST_BYTES = 64 << 20

_PATH = "array<struct<left:string,right:string>>"


def document_digest(doc_id: Column, source: Column, lang: Column, n_chars: Column, text: Column) -> Column:
    """The leaf of a document: SHA-256 of its values, each preceded by its length in bytes."""
    values = [c.cast("string") for c in (doc_id, source, lang, n_chars, text)]
    told = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*told), 256)


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def number_in_groups(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Rows with `at`, their place in their group from 0, and `total`, the size of the group.

    Ranges of (group, order) are sorted in separate tasks, and a table with one row per
    range and group supplies the offsets.  Rows should be stored, as they are sampled first.
    """
    placed = _stored(
        rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
        .select("*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("place")),
        "ranges",
    )
    spans = placed.groupBy(group, "range").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    every = Window.partitionBy(group)
    before = F.sum("n").over(every.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    spans = spans.select(group, "range", (before - F.col("first")).alias("shift"), F.sum("n").over(every).alias("total"))
    return placed.join(spans, [group, "range"]).withColumn("at", F.col("place") + F.col("shift")).drop("place", "shift", "range")


def _joined(members: Column, field: str) -> Column:
    return F.concat_ws("", F.transform(members, lambda m: m[field]))


def _siblings(digests: Column, at: Column) -> Column:
    """The digests left and right of the one at a place from 0."""
    return F.struct(
        F.substring(digests, F.lit(1), at * DIGEST).alias("left"),
        F.substring(digests, at * DIGEST + DIGEST + 1, F.lit(FANOUT * DIGEST)).alias("right"),
    )


def _grow(nodes: DataFrame, level: int) -> tuple[list[DataFrame], DataFrame, int]:
    """Hash runs of nodes until every tree has one node left.

    Nodes have node (tree, level, at), digest and width, the number of nodes beside each other.
    Returns the stored parents of each level with their children, the roots, and the last level.
    """
    grown, roots = [], nodes.where("width = 1")
    widest = nodes.agg(F.max("width")).first()[0] or 0
    while widest > 1:
        level, widest = level + 1, -(-widest // FANOUT)
        place = F.struct("node.tree", F.lit(level).alias("level"), F.floor(F.col("node.at") / FANOUT).alias("at"))
        runs = nodes.where("width > 1").groupBy(place.alias("node"), F.ceil(F.col("width") / FANOUT).alias("width")).agg(
            F.sort_array(F.collect_list(F.struct(F.col("node.at").alias("at"), F.col("child"), "digest"))).alias("children")
        )
        grown.append(_stored(runs.withColumn("digest", F.sha2(_joined(F.col("children"), "digest"), 256)), "nodes"))
        nodes = grown[-1].select("node", F.col("node").alias("child"), "digest", "width")
        roots = roots.unionByName(nodes.where("width = 1"))
    return grown, roots, level


def _jump(links: DataFrame, levels: int) -> DataFrame:
    """Double the distance of every link until all point at the root."""
    count = {r["level"]: r["count"] for r in links.groupBy("node.level").count().collect()}
    distance = 1
    while distance < levels:
        # After that many steps up, only nodes above this level are pointed at.
        targets = links.where(F.col("node.level") > distance).select(
            F.col("node").alias("up"), F.col("up").alias("next"), F.col("path").alias("rest"), F.col("subroot").alias("later")
        )
        size = sum(n for level, n in count.items() if level > distance) * distance * FANOUT * DIGEST
        links = _stored(
            links.join(F.broadcast(targets) if size <= BROADCAST_BYTES else targets, "up", "left").select(
                "node", F.coalesce("next", "up").alias("up"),
                F.concat("path", F.coalesce("rest", F.array().cast(_PATH))).alias("path"), F.coalesce("subroot", "later").alias("subroot"),
            ),
            "links",
        )
        distance *= 2
    return links


def manifest(docs: DataFrame, text_now: Column | None = None) -> DataFrame:
    """Every document's leaf, the roots above it, its proof, and the root that the proof leads to now.

    `text_now` is the text as it is found when the proofs are checked; by default it hasn't changed.
    Columns: doc_id, leaf, subroot, root, proof_sha256, folded_root (from the text now), verified (equals root).
    """
    spark = docs.sparkSession
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf = document_digest(*values, F.col("text"))
    leaves = _stored(
        docs.select(
            "doc_id", F.coalesce(F.concat(F.lit("s"), "source"), F.lit("")).alias("tree"), leaf.alias("leaf"),
            F.when(~text_now.eqNullSafe(F.col("text")), document_digest(*values, text_now)).alias("changed")
            if text_now is not None else F.lit(None).cast("string").alias("changed"),
        ),
        "leaves",
    )
    members = F.sort_array(F.collect_list(F.struct("at", "doc_id", "leaf", "changed")))
    runs = _stored(
        number_in_groups(leaves, "tree", ["doc_id", "leaf"])
        .groupBy(F.struct("tree", F.lit(1).alias("level"), F.floor(F.col("at") / FANOUT).alias("at")).alias("node"), "total")
        .agg(members.alias("members")),
        "runs",
    )
    digests = _joined(F.col("members"), "leaf")
    first = runs.select(
        "node", F.col("node").alias("child"), F.when(F.col("total") == 1, digests).otherwise(F.sha2(digests, 256)).alias("digest"),
        F.ceil(F.col("total") / FANOUT).alias("width"),
    )
    inner, subroots, level = _grow(first, 1)
    named = _stored(subroots.select(F.col("node.tree").alias("source"), "child", "digest", F.lit("all").alias("tree")), "subroots")
    sources = number_in_groups(named, "tree", ["source"]).select(
        F.struct("tree", F.lit(level).alias("level"), "at").alias("node"), "child", "digest", F.col("total").alias("width")
    )
    upper, top, level = _grow(sources, level)
    root = top.first()
    root = F.lit(root["digest"] if root else None).cast("string")

    links = spark.createDataFrame([], f"node struct<tree:string,level:int,at:bigint>, up struct<tree:string,level:int,at:bigint>, path {_PATH}, subroot string")
    for depth, parents in enumerate([*inner, *upper]):
        child = parents.select("node", _joined(F.col("children"), "digest").alias("digests"), F.posexplode("children").alias("place", "child"))
        links = links.unionByName(child.select(
            F.col("child.child").alias("node"), F.col("node").alias("up"), F.array(_siblings(F.col("digests"), F.col("place"))).alias("path"),
            (F.col("child.digest") if depth == len(inner) else F.lit(None).cast("string")).alias("subroot"),
        ))
    paths = _jump(_stored(links, "links"), level - 1).where("node.level = 1")

    whole = runs.join(paths, "node", "left").select(
        "total", "subroot", F.coalesce("path", F.array().cast(_PATH)).alias("above"), digests.alias("digests"), F.posexplode("members").alias("place", "member")
    )
    own = F.when(F.col("total") > 1, F.array(_siblings(F.col("digests"), F.col("place")))).otherwise(F.array().cast(_PATH))
    proven = whole.select("member.*", "subroot", F.concat(own, "above").alias("path"))
    folded = F.aggregate("path", F.coalesce("changed", "leaf"), lambda digest, s: F.sha2(F.concat(s["left"], digest, s["right"]), 256))
    return proven.select(
        "doc_id", "leaf", F.coalesce("subroot", root).alias("subroot"), root.alias("root"),
        F.sha2(F.concat_ws("", F.transform("path", lambda s: F.concat(s["left"], s["right"]))), 256).alias("proof_sha256"),
        folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
