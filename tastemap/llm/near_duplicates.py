"""Group near-duplicate documents by circulant MinHash and exact set comparison.

A document is the set of its word shingles.  One permutation scatters the shingles
over a 32-bit circle; a second one, shifted by one more place per coordinate, gives
all signature coordinates.  Documents that agree in a whole band of coordinates may be linked.

Links are confirmed on full shingle sets.  Equal sets first collapse to their smallest
doc_id.  Then each band's documents are compared with the smallest of them, which joins
most of a group in linear work.  Finally documents that share a band but are still in
different groups are compared if their signatures allow the required similarity.  Each
task of this last step holds the sets of a bounded part of a band and reports one link for
any two groups, so a crowd of look-alikes gives no rows for its pairs.

The chance to miss a link is about one in a million at the threshold and falls quickly
above it.  Texts without words are linked with nothing.  Rows that repeat a doc_id are one
document.  Rows without doc_id are linked with nothing and kept.  All other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm.components import connected_components
from tastemap.llm.corpus import read_documents
from tastemap.llm.frequent_keys import join_counted
from tastemap.llm.text_hashing import mix, shingle_hashes
from tastemap.workspace import fresh_folder

COORDINATES = 252
MISSED = 1e-6
#: Documents of one band that are compared in one task with each other or with as many more.
TILE = 5_000
#: Shingles of the documents of one such part, on average.
TILE_SHINGLES = 2_000_000
_SETS_SCHEMA = "doc_id long, n_shingles long, content binary, bands array<long>, signature binary"
_ROWS = 256


def band_rows(percent: int) -> int:
    """The most coordinates per band that still find links at the threshold."""
    share = percent / 100
    return max(r for r in range(1, 13) if r == 1 or (1 - share**r) ** (COORDINATES // r) <= MISSED)


def signatures(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """One row of coordinates per set; sets must not be empty."""
    placed = mix(hashes).astype(np.uint32)  # the first permutation
    result = np.empty((len(begins) - 1, COORDINATES), np.uint32)
    cut = 0
    while cut < len(result):  # pieces that stay in the processor's cache
        end = max(cut + 1, int(np.searchsorted(begins, begins[cut] + 30_000, "right")) - 1)
        part, starts = placed[begins[cut] : begins[end]], begins[cut:end] - begins[cut]
        x, y = np.empty_like(part), np.empty_like(part)
        for k in range(COORDINATES):  # the second one, shifted by k places
            np.add(part, np.uint32(k), out=x)
            np.right_shift(x, np.uint32(16), out=y)
            np.bitwise_xor(x, y, out=x)
            np.multiply(x, np.uint32(0x85EBCA6B), out=x)
            np.right_shift(x, np.uint32(13), out=y)
            np.bitwise_xor(x, y, out=x)
            np.multiply(x, np.uint32(0xC2B2AE35), out=x)
            result[cut:end, k] = np.minimum.reduceat(x, starts)
        cut = end
    return result


def _shingle_sets(docs: DataFrame, width: int, rows: int) -> DataFrame:
    """Set size, content hash, band hashes and signature of every document."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(k, _ROWS) for k in range(0, whole.num_rows, _ROWS)):
                hashes, begins = shingle_hashes([(t.as_py() or "").encode() for t in batch.column(1)], width)
                sizes = np.diff(begins)
                full = np.flatnonzero(sizes)
                content, bands, signature = [None] * len(sizes), [None] * len(sizes), [None] * len(sizes)
                if len(full):
                    found = signatures(hashes, np.append(begins[full], begins[-1]))
                    sums = [np.add.reduceat(mix(hashes + np.uint64(salt)), begins[full]) for salt in (1, 2)]
                    keys = np.empty((len(full), COORDINATES // rows), np.uint64)
                    for band in range(keys.shape[1]):
                        key = np.full(len(full), band, np.uint64)
                        for k in range(band * rows, band * rows + rows):
                            key = mix(key + found[:, k])
                        keys[:, band] = key
                    for j, k in enumerate(full):
                        content[k] = sums[0][j].tobytes() + sums[1][j].tobytes()
                        bands[k], signature[k] = keys[j].astype(np.int64), found[j].astype(np.uint8).tobytes()
                yield pa.record_batch(
                    [batch.column(0), pa.array(sizes), pa.array(content, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(signature, pa.binary())],
                    names=["doc_id", "n_shingles", "content", "bands", "signature"],
                )

    return docs.select("doc_id", "text").mapInArrow(describe, _SETS_SCHEMA)


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough.

    The text of a meets those of its partners in stretches of about a thousand, so a
    document with many partners is spread over many tasks, each holding one set at a time.
    """
    counts = _stored(pairs.groupBy("a").agg(F.count("*").alias("n")), "partner-counts")
    parts = F.ceil(F.col("n") / 1000).cast("int")
    lead = counts.select("a", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), F.lit(None).cast("long").alias("b"))
    partners = join_counted(pairs, counts, "a", "n").select("a", F.pmod(F.xxhash64("b"), parts).cast("int").alias("part"), "b")
    needed = lead.unionByName(partners).withColumn("doc_id", F.coalesce("b", "a"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lead_set = None
        for whole in batches:
            for batch in (whole.slice(k, _ROWS) for k in range(0, whole.num_rows, _ROWS)):
                hashes, begins = shingle_hashes([t.as_py().encode() for t in batch.column(3)], width)
                links = []
                for k, (a, b) in enumerate(zip(batch.column(0).to_pylist(), batch.column(2).to_pylist())):
                    own = hashes[begins[k] : begins[k + 1]]
                    if b is None:
                        lead_set = own
                        continue
                    at = np.searchsorted(lead_set, own)
                    common = np.count_nonzero(lead_set[np.minimum(at, len(lead_set) - 1)] == own)
                    if 100 * common >= percent * (len(own) + len(lead_set) - common):
                        links.append((a, b))
                columns = list(zip(*links)) or [[], []]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["a", "b"])

    together = needed.join(texts, "doc_id").select("a", "part", "b", "text").repartition("a", "part").sortWithinPartitions("a", "part", F.col("b").asc_nulls_first())
    return together.mapInArrow(compare, "a long, b long")


def _similar_across_groups(rows: int, percent: int):
    """Members of a pair of tiles with a similar enough signature in another group.

    Rows are (key, near, far, band, tile, doc_id, group, signature, bands).  Members of tile `near` meet those of tile
    `far`, or each other if both are the same.  A pair counts in the first band that it shares, as told by
    the band keys: signatures keep 8 bits per coordinate and may agree in bands where the documents never meet.
    """
    share = percent / 100
    least = COORDINATES * (share - 5 * (share * (1 - share) / COORDINATES) ** 0.5)

    def similar(members: list[tuple]) -> pa.RecordBatch:
        _, near_tile, far_tile, band, *_ = members[0]
        tiles, groups = (np.array([m[k] for m in members], np.int64) for k in (4, 6))
        signature = np.frombuffer(b"".join(m[7] for m in members), np.uint8).reshape(len(members), COORDINATES)
        keys = np.frombuffer(b"".join(m[8] for m in members), np.int64).reshape(len(members), COORDINATES // rows)
        chosen = np.zeros(len(members), bool)
        for k in np.flatnonzero(tiles == near_tile):
            others = np.flatnonzero(_partners(k, groups, tiles, near_tile, far_tile))
            near = others[(signature[others] == signature[k]).sum(1) >= least]
            near = near[(keys[near] == keys[k]).argmax(1) == band]
            chosen[near] = True
            chosen[k] |= len(near) > 0
        columns = zip(*((*m[:3], *m[4:7]) for m, c in zip(members, chosen) if c))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(columns) or [[]] * 6, _CHOSEN_TYPES)], names=_CHOSEN)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members: list[tuple] = []
        for batch in batches:
            keys = batch.column(8).flatten().to_numpy().reshape(batch.num_rows, COORDINATES // rows)
            for row in zip(*(c.to_pylist() for c in batch.columns[:8]), (k.tobytes() for k in keys)):
                if members and members[0][:3] != row[:3]:
                    yield similar(members)
                    members = []
                members.append(row)
        if members:
            yield similar(members)

    return search


_CHOSEN = ["key", "near", "far", "tile", "doc_id", "group"]
_CHOSEN_TYPES = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]


def _partners(k: int, groups: np.ndarray, tiles: np.ndarray, near_tile: int, far_tile: int) -> np.ndarray:
    """Which members the k-th one still has to be compared with: those of other groups, each pair once."""
    met = (groups != groups[k]) & (tiles == far_tile)
    if near_tile == far_tile:
        met[: k + 1] = False
    return met


def _links_of_tiles(width: int, percent: int):
    """Links between the groups of a pair of tiles, confirmed on full shingle sets.

    Rows are (key, near, far, tile, doc_id, group, text).  Groups merge as soon as a link joins them, so there are
    fewer links than members.
    """

    def links(members: list[tuple]) -> Iterator[pa.RecordBatch]:
        _, near_tile, far_tile, *_ = members[0]
        tiles, ids, groups = (np.array([m[k] for m in members], np.int64) for k in (3, 4, 5))
        sizes = np.array([len(m[6]) for m in members])
        begins = np.cumsum(sizes) - sizes
        distinct, shingles = np.unique(np.concatenate([m[6] for m in members]), return_inverse=True)
        own = np.zeros(len(distinct), np.int32)
        for k in np.flatnonzero(tiles == near_tile):
            others = _partners(k, groups, tiles, near_tile, far_tile)
            if not others.any():
                continue
            mine = shingles[begins[k] : begins[k] + sizes[k]]
            own[mine] = 1
            common = np.add.reduceat(own[shingles], begins)
            own[mine] = 0
            linked = np.flatnonzero(others & (100 * common >= percent * (sizes + sizes[k] - common)))
            if len(linked):
                joined, first = np.unique(groups[linked], return_index=True)
                yield pa.record_batch([pa.array(np.full(len(joined), ids[k])), pa.array(ids[linked[first]])], names=["a", "b"])
                groups[np.isin(groups, joined)] = groups[k]

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members: list[tuple] = []
        for whole in batches:
            for batch in (whole.slice(k, _ROWS) for k in range(0, whole.num_rows, _ROWS)):
                hashes, begins = shingle_hashes([(t.as_py() or "").encode() for t in batch.column(6)], width)
                for k, row in enumerate(zip(*(c.to_pylist() for c in batch.columns[:6]))):
                    if members and members[0][:3] != row[:3]:
                        yield from links(members)
                        members = []
                    if begins[k] < begins[k + 1]:  # a repeated doc_id may have a row without words
                        members.append((*row, hashes[begins[k] : begins[k + 1]].copy()))
        if members:
            yield from links(members)

    return confirm


def _in_tiles(members: DataFrame, mixed: DataFrame) -> DataFrame:
    """Deal the members of each band that spans several groups to pairs of tiles of bounded size.

    `mixed` has the number of members `n` of each such band's key, and the sum `shingles` of their set sizes.
    """
    tiles = F.ceil(F.greatest(F.col("n") / TILE, F.least("n", F.col("shingles") / TILE_SHINGLES))).cast("int")
    dealt = join_counted(members, mixed, "key", "n").withColumn("tiles", tiles)
    dealt = dealt.withColumn("tile", F.pmod(F.xxhash64("doc_id"), F.col("tiles")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    return dealt.select(
        "key", F.least("tile", "other").alias("near"), F.greatest("tile", "other").alias("far"), "band", "tile", "doc_id", "group"
    )


def _stored(rows: DataFrame, purpose: str) -> DataFrame:
    """The rows from a stored table, so that they are computed once."""
    folder = fresh_folder(rows.sparkSession, purpose)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _links_across_groups(leaders: DataFrame, groups: DataFrame, texts: DataFrame, rows: int, width: int, percent: int) -> DataFrame:
    """Links (a, b) between documents that share a band but not a group, enough to join all linked groups."""
    grouped = leaders.join(groups, F.col("doc_id") == F.col("id"), "left").withColumn("group", F.coalesce("component", "doc_id"))
    members = _stored(grouped.select("doc_id", "group", "n_shingles", "bands"), "grouped-leaders")
    members = members.select("doc_id", "group", "n_shingles", F.posexplode("bands").alias("band", "key"))
    mixed = members.groupBy("key").agg(
        F.min("group").alias("g"), F.max("group").alias("h"), F.count("*").alias("n"), F.sum("n_shingles").alias("shingles")
    ).where("g <> h")
    tiled = _in_tiles(members, _stored(mixed.select("key", "n", "shingles"), "mixed-bands"))
    tiled = tiled.join(leaders.select("doc_id", "signature", "bands"), "doc_id")
    tiled = tiled.select("key", "near", "far", "band", "tile", "doc_id", "group", "signature", "bands")
    by_tiles = lambda members: members.repartition("key", "near", "far").sortWithinPartitions("key", "near", "far")
    schema = "key long, near int, far int, tile int, doc_id long, group long"
    chosen = _stored(by_tiles(tiled).mapInArrow(_similar_across_groups(rows, percent), schema), "similar-members")
    with_texts = chosen.join(texts, "doc_id").select(*_CHOSEN, "text")
    return by_tiles(with_texts).mapInArrow(_links_of_tiles(width, percent), "a long, b long")


def group_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id): the smallest doc_id that links lead to."""
    spark, rows = docs.sparkSession, band_rows(percent)
    folder = fresh_folder(spark, "shingle-sets")
    _shingle_sets(docs, width, rows).write.parquet(folder)
    sets = spark.read.schema(_SETS_SCHEMA).parquet(folder)

    full = sets.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = _stored(full.groupBy("content").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")), "set-classes")
    firsts = classes.select(F.col("first").alias("doc_id"))
    leaders = full.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select("doc_id", "n_shingles", "bands", "signature")
    leaders = _stored(leaders, "set-leaders")

    banded = leaders.select("doc_id", F.posexplode("bands").alias("band", "key"))
    smallest = banded.groupBy("key").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1")
    star = join_counted(banded, _stored(smallest, "band-stars"), "key", "n").where("doc_id <> a").select("a", F.col("doc_id").alias("b"))
    star = _stored(star.distinct(), "candidate-pairs")
    # Every later pair shares a band too, so the texts of these pairs are all that is compared.
    paired = star.select(F.col("a").alias("doc_id")).unionByName(star.select(F.col("b").alias("doc_id"))).distinct()
    texts = _stored(docs.select("doc_id", "text").join(paired.hint("merge"), "doc_id", "left_semi"), "candidate-texts")
    groups = connected_components(_confirmed(star, texts, width, percent))
    more = _links_across_groups(leaders, groups, texts, rows, width, percent)
    groups = connected_components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(more))

    of_class = classes.join(groups, F.col("first") == F.col("id"), "left")
    of_class = _stored(of_class.select("content", "n", F.coalesce("component", "first").alias("component_id")), "class-groups")
    grouped = join_counted(full, of_class, "content", "n").select("doc_id", "n_shingles", "component_id")
    alone = sets.where("n_shingles = 0 OR doc_id IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.unionByName(alone)


def keep_one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that are near duplicates of a smaller doc_id."""
    groups = group_near_duplicates(docs, width, percent)
    return docs.join(groups.where("component_id <> doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by 3-word shingles and a similarity of 0.85."""
    groups = group_near_duplicates(read_documents(spark, tables_dir), width=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
