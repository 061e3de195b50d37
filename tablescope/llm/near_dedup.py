"""Near-duplicate documents: SuperMinHash signatures, banding, exact checks, union-find.

Two documents are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold; documents that links connect form one group.

1. Every text becomes its set of distinct shingles and a SuperMinHash signature.
   Documents with equal sets are one class from here on, however many they are.
2. Classes that agree on a whole band of the signature are candidates. They are
   joined into loose clusters by one link per class and band, never by pairs.
3. Within each cluster the full sets decide. Clusters too large for one task are
   dealt out in blocks; see ``_link_blocks``.
4. The confirmed links give the groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.llm.graph import components
from tablescope.llm.storage import saved
from tablescope.llm.words import lower, mix, shingle_set, word_codes

#: With 32 bands of 5 values, a pair of similarity 0.8 shares a band in all but 3 cases in a million.
BANDS, ROWS = 32, 5
#: Slots of a signature: a prime, so that every stride visits all of them.
SLOTS = 163
#: Shingles that one task compares at a time (8 bytes each), and shingles signed at a time.
BLOCK_SHINGLES, CHUNK = 2_000_000, 500_000
#: Members of a large cluster that every block also gets, to tie the blocks together.
HUBS = 16


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash signatures of sets of 64-bit codes, one row of ``SLOTS`` values each.

    An element visits every slot once, in an order of its own, and offers the slot
    its visit number plus a random fraction; a slot keeps the least offer. Offers
    of later visits are larger, so a set stops once all its slots hold less than
    the visit number: large sets need one or two visits per element. An empty set
    keeps the largest value in every slot.
    """
    least = np.full(len(sets) * SLOTS, np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    codes = mix(np.concatenate([*sets, np.empty(0, np.uint64)]))
    slot = (codes % np.uint64(SLOTS)).astype(np.int64)
    stride = ((codes >> np.uint64(32)) % np.uint64(SLOTS - 1)).astype(np.int64) + 1
    for visit in range(SLOTS):
        codes = mix(codes + np.uint64(0x9E3779B97F4A7C15))
        offer = (codes >> np.uint64(32)) + np.uint64(visit << 32)
        np.minimum.at(least, owner * SLOTS + slot, offer)
        open_sets = least.reshape(-1, SLOTS).max(axis=1) >= np.uint64((visit + 1) << 32)
        going = open_sets[owner]
        if not going.any():
            break
        codes, owner, slot, stride = codes[going], owner[going], slot[going], stride[going]
        slot = (slot + stride) % SLOTS
    return least.reshape(-1, SLOTS)


def _bands(sets: list[np.ndarray]) -> np.ndarray:
    """One key per set and band; keys of different bands differ."""
    values = signatures(sets)[:, : BANDS * ROWS].reshape(len(sets), BANDS, ROWS)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sets), 1))
    for i in range(ROWS):
        keys = mix(keys + values[:, :, i])
    return keys.view(np.int64)


def _describe(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _chunks(batch, lambda text: shingle_set(word_codes(lower(text)), width)):
                ids, sets = part
                keys = _bands(sets)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids,
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS), pa.array(keys.ravel())),
                    ],
                    names=["id", "n_shingles", "digest", "bands"],
                )

    return run


def _chunks(batch: pa.RecordBatch, to_set) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Ids and sets of a batch's rows, in runs of about ``CHUNK`` shingles."""
    start, sets, size = 0, [], 0
    for i in range(batch.num_rows):
        sets.append(to_set(batch.column(1)[i].as_py()))
        size += len(sets[-1])
        if size >= CHUNK or i == batch.num_rows - 1:
            yield batch.column(0).slice(start, len(sets)), sets
            start, sets, size = i + 1, [], 0


def _similar(shared, a, b, percent: int):
    return 100 * shared >= percent * (a + b - shared)


def spanning_links(sets: list[np.ndarray], percent: int, known: list[int] | None = None) -> list[tuple[int, int]]:
    """Links between ``sets`` (by position) that connect all that similarity connects.

    A search from one set outwards: each set reached is compared with all that no
    search has reached yet, so a group of n similar sets costs about n comparisons
    and not n squared. With ``known`` (a group number per set, -1 for none yet),
    the sets of number -1 are compared with all others instead.
    """
    if len(sets) == 2:
        shared = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        return [(0, 1)] if _similar(shared, len(sets[0]), len(sets[1]), percent) else []
    sizes = np.array([len(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    marked = np.zeros(len(flat), bool)
    links: list[tuple[int, int]] = []

    def similar_to(one: int, others: np.ndarray, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        mine = flat[ends[one] - sizes[one] : ends[one]]
        marked[mine] = True
        shared = np.add.reduceat(marked[values], starts, dtype=np.int64)
        marked[mine] = False
        return _similar(shared, sizes[one], sizes[others], percent)

    if known is not None:
        everyone, starts = np.arange(len(sets)), ends - sizes
        for one in np.flatnonzero(np.asarray(known) < 0):
            links += [(int(one), int(x)) for x in everyone[similar_to(one, everyone, flat, starts)] if x != one]
        return links

    waiting = np.ones(len(sets), bool)
    rest, values, starts = np.arange(len(sets)), flat, ends - sizes
    for first in range(len(sets)):
        queue = [first] if waiting[first] else []
        waiting[first] = False
        while queue and waiting.any():
            if 2 * waiting.sum() < len(rest):  # leave out what has been reached
                keep = waiting[rest]
                values, rest = values[np.repeat(keep, sizes[rest])], rest[keep]
                starts = np.cumsum(sizes[rest]) - sizes[rest]
            one = queue.pop()
            found = rest[similar_to(one, rest, values, starts) & waiting[rest]]
            waiting[found] = False
            links += [(one, int(x)) for x in found]
            queue += found.tolist()
    return links


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Runs of rows that agree in the columns cluster and block."""
    group: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if group and (row["cluster"], row["block"]) != (group[0]["cluster"], group[0]["block"]):
                yield group
                group = []
            group.append(row)
    if group:
        yield group


def _link_groups(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            if len(group) < 2:
                continue
            ids = [row["id"] for row in group]
            known = [row["known"] for row in group] if group[0]["known"] is not None else None
            links = spanning_links([np.frombuffer(row["shingles"], np.uint64) for row in group], percent, known)
            yield pa.RecordBatch.from_arrays([pa.array([ids[x[i]] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return run


def _link_blocks(members: DataFrame, percent: int, name: str) -> DataFrame:
    """Confirmed links within every (cluster, block) of ``members``."""
    n = members.sparkSession.conf.get("spark.sql.shuffle.partitions")
    dealt = members.repartition(int(n), "cluster", "block").sortWithinPartitions("cluster", "block")
    return saved(dealt.mapInArrow(_link_groups(percent), "a long, b long"), name)


def _confirm(members: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Links on full sets that connect each cluster's similar members.

    members: id, cluster, shingles; sizes: id, cluster, n_shingles. A cluster is
    dealt out in blocks of about ``BLOCK_SHINGLES``, nearly always one. All blocks of
    a large cluster also get the same few hubs, so that their groups meet. What then
    is still outside the cluster's largest group is compared with every block, which
    finds any link that lies between two blocks.
    """
    columns = ["cluster", "block", "id", "shingles", "known"]
    total = lambda df, name: df.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias(name), F.count("*").alias("members"))
    large = total(sizes, "blocks").where("blocks > 1")
    if large.isEmpty():
        single = members.withColumns({"block": F.lit(0), "known": F.lit(None).cast("int")})
        return _link_blocks(single.select(columns), percent, "near-links")

    members = saved(members.join(large, "cluster", "left").na.fill(1, ["blocks", "members"]), "near-members")
    split = members.where("blocks > 1")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    hubs = split.where(F.pmod(F.xxhash64(F.lit("hub"), "id"), F.col("members")) < HUBS).withColumns({"own": own, "block": each("blocks")})
    first = members.withColumn("block", own).unionByName(hubs.where("block <> own").drop("own"))
    links = _link_blocks(first.withColumn("known", F.lit(None).cast("int")).select(columns), percent, "near-links")

    groups = sizes.join(large, "cluster").join(components(links), F.col("id") == F.col("node"), "left")
    groups = groups.select("cluster", "id", "n_shingles", F.coalesce("component", "id").alias("part"))
    parts = groups.groupBy("cluster", "part").count()
    main = parts.groupBy("cluster").agg(F.max_by("part", F.struct("count", "part")).alias("main"))
    outside = saved(groups.join(main, "cluster").where("part <> main"), "near-outside")
    split = split.join(total(outside, "chunks").drop("members"), "cluster")
    chunk = F.pmod(F.xxhash64(F.lit("chunk"), "id"), F.col("chunks")).cast("int")
    asked = split.join(outside.select("id"), "id", "left_semi").withColumns({"chunk": chunk, "part": each("blocks"), "known": F.lit(-1)})
    others = split.withColumns({"part": own, "chunk": each("chunks"), "known": F.lit(0)})
    second = asked.unionByName(others).withColumn("block", F.col("part") * F.col("chunks") + F.col("chunk"))
    return links.union(_link_blocks(second.select(columns), percent, "near-links"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    docs: an integer id and a text per row; other columns are ignored. Returns one
    row per input row: the id column, n_shingles (distinct runs of ``width`` words;
    a text with fewer words is one run), component_id (smallest id in its group)
    and kept (the row is its group's smallest id). Texts that are null or without
    words have 0 shingles and stay alone. Rows that repeat an id are one document to
    the grouping and come back as often as given; rows with a null id are grouped by
    equal text only, and kept unless a document with an id has that text. An empty
    table gives an empty result.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    described = saved(texts.mapInArrow(_describe(width), "id long, n_shingles long, digest binary, bands array<long>"), "near-documents")

    filled = described.where("n_shingles > 0 and id is not null")
    classes = saved(
        filled.groupBy("digest").agg(F.min(F.struct("id", "n_shingles", "bands")).alias("first")).select("digest", "first.*"), "near-classes"
    )
    keys = classes.select("id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    clusters = components(keys.join(shared, "key").where("id <> hub").select("id", "hub").distinct())
    clusters = clusters.select(F.col("node").alias("id"), F.col("component").alias("cluster"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([shingle_set(word_codes(lower(x.as_py())), width).tobytes() for x in batch.column(2)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), found], names=["id", "cluster", "shingles"])

    members = texts.join(clusters, "id").select("id", "cluster", "text").mapInArrow(sets, "id long, cluster long, shingles binary")
    sizes = classes.join(clusters, "id").select("id", "cluster", "n_shingles")
    groups = components(_confirm(members, sizes, percent))

    known = classes.join(groups, F.col("id") == F.col("node"), "left").select("digest", F.coalesce("component", "id").alias("group"))
    found = described.drop("bands").join(known, "digest", "left")
    component = F.coalesce("group", "id")
    return found.select(
        F.col("id").alias(id_column),
        "n_shingles",
        component.alias("component_id"),
        (component.eqNullSafe(F.col("id"))).alias("kept"),
    )
