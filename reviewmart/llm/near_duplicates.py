"""Near duplicates: an exact join on the Jaccard similarity of word shingles.

1. Each task sends its shingles' hashes, packed by hash range, to the task that owns the
   range, which tells how many shingles of each document any other document has too. A
   shingle that several documents of a block share is sent once, so a passage found
   everywhere costs one entry per block. A document that shares less than the threshold of
   its shingles has no link, and most documents end here.
2. Of the rest, documents with equal sets become one. Two similar sets share one of their
   rarest shingles (all but the threshold's share of each set, plus one); documents with
   such a shingle in common form groups of candidates.
3. A signature tree finds the links within a group. A group over ``BLOCK`` sets is cut into
   blocks, and each pair of blocks is a task of its own. It gets only the sets whose size and
   shingles allow a link in the other block; sets similar to the group's first one are joined
   already and are not compared with each other.
4. Linked documents form components.

Sets are compared exactly, and no step leaves out a pair that could be linked.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewmart.llm.shingles import shingle_sets, text_blocks
from reviewmart.llm.signature_tree import linked_groups
from reviewmart.llm.tables import drop_ids, keep_ids, read_table
from reviewmart.operators.graph import connected_components
from reviewmart.operators.joins import skew_safe_join
from reviewmart.session import checkpointed

#: Sets in a block; a task compares two blocks at most.
BLOCK = 2000
#: Memory for the bitmaps of all blocks together, at most, and bits for each shingle of a block.
BITMAP_BYTES, SHINGLE_BITS = 64 << 20, 16
#: Text whose shingle hashes one task holds and sorts, at most.
RANGE_BYTES = 128 << 20


def _send_hashes(n_ranges: int):
    """Per block of documents and hash range: how many hashes only one document of the block
    has, by document, and these hashes in the same order, then those that several have. A
    further row has what the block knows by itself: its ids, set sizes and how many of each
    document's hashes others here share. A block is named by its first id."""
    def send(batches):
        for ids, texts in text_blocks(batches):
            ids, sets = ids.to_numpy(), shingle_sets(texts)
            sizes = np.array([len(s) for s in sets])
            hashes, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
            order = np.argsort(hashes)
            ranked = hashes[order]
            opens = np.append(True, ranked[1:] != ranked[:-1])[:len(ranked)]
            alone = opens & np.append(opens[1:], True)[:len(ranked)]
            own = np.zeros(len(hashes), dtype=bool)
            own[order[alone]] = True
            known = np.bincount(row[~own], minlength=len(sets))
            rows = [(int(ids[0]) % n_ranges, ids.tobytes(), np.stack([sizes, known]).astype("<i8").tobytes())]
            single, several, owner = hashes[own], ranked[opens & ~alone], row[own]
            target, target_several = single % np.uint64(n_ranges), several % np.uint64(n_ranges)
            by_target, by_several = np.argsort(target, kind="stable"), np.argsort(target_several, kind="stable")
            cuts = np.searchsorted(target[by_target], np.arange(n_ranges + 1))
            cuts_several = np.searchsorted(target_several[by_several], np.arange(n_ranges + 1))
            for n in range(n_ranges):
                mine, shared = by_target[cuts[n]:cuts[n + 1]], by_several[cuts_several[n]:cuts_several[n + 1]]
                if len(mine) or len(shared):
                    short = np.concatenate([single[mine], several[shared]]) >> np.uint64(32)
                    counts = np.bincount(owner[mine], minlength=len(sets))
                    rows.append((n, counts.astype("<u4").tobytes(), short.astype("<u4").tobytes()))
            ranges, firsts, seconds = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ranges, pa.int32()), pa.array([int(ids[0])] * len(rows), pa.int64()),
                 pa.array(firsts, pa.binary()), pa.array(seconds, pa.binary()), pa.array([True] + [False] * (len(rows) - 1))],
                ["range", "block", "docs", "hashes", "known"])
    return send


def _count_shared(table: pa.Table) -> pa.Table:
    """Of one hash range: by block, how many hashes of each document another document has too.
    What a block knows by itself passes through."""
    known = table.filter(table["known"]).select(["block", "docs", "hashes"])
    table = table.filter(pc.invert(table["known"]))
    if not table.num_rows:
        return known
    counts = [np.frombuffer(c, dtype="<u4") for c in table["docs"].to_pylist()]
    hashes = [np.frombuffer(h, dtype="<u4") for h in table["hashes"].to_pylist()]
    together = np.concatenate(hashes)
    order = np.argsort(together)
    ranked = together[order]
    same = ranked[1:] == ranked[:-1]
    repeated = np.zeros(len(together), dtype=bool)
    repeated[order] = np.append(False, same) | np.append(same, False)
    found, start = [], 0
    for held, own in zip(counts, hashes):
        owner = np.repeat(np.arange(len(held)), held)
        shared = np.bincount(owner[repeated[start:start + len(owner)]], minlength=len(held))
        found.append(shared.astype("<u4").tobytes())
        start += len(own)
    counted = pa.table({"block": table["block"], "docs": pa.nulls(len(found), pa.binary()), "hashes": pa.array(found, pa.binary())})
    return pa.concat_tables([known, counted.cast(known.schema)])


def _sum_block(table: pa.Table) -> pa.Table:
    """The documents of one block with set size and shared hashes, from all ranges."""
    known = table.filter(table["docs"].is_valid())
    ids = np.frombuffer(known["docs"][0].as_py(), dtype="<i8")
    sizes, shared = np.frombuffer(known["hashes"][0].as_py(), dtype="<i8").reshape(2, -1)
    shared = shared.copy()
    for counts in table.filter(table["docs"].is_null())["hashes"].to_pylist():
        shared += np.frombuffer(counts, dtype="<u4")
    return pa.table({"id": ids, "size": sizes, "shared": shared})


def _hash_ranges(docs: DataFrame) -> int:
    """Number of hash ranges: it grows with the text, so that a range's size does not."""
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-text_bytes // RANGE_BYTES))


def shared_shingles(docs: DataFrame) -> DataFrame:
    """``(id, size, shared)`` per document of ``(id, text)``: its number of distinct shingles,
    and how many of them other documents have (a few more where short hashes coincide)."""
    sent = docs.mapInArrow(_send_hashes(_hash_ranges(docs)), "range int, block long, docs binary, hashes binary, known boolean")
    return sent.groupBy("range").applyInArrow(_count_shared, "block long, docs binary, hashes binary").groupBy("block").applyInArrow(
        _sum_block, "id long, size long, shared long")


def _sets(batches):
    for ids, texts in text_blocks(batches):
        sets = shingle_sets(texts)
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
             pa.array([hashlib.sha256(s.tobytes()).digest()[:16] for s in sets], pa.binary())],
            ["id", "shingles", "content"])


def _to_smallest(links: DataFrame) -> DataFrame:
    """Fewer ``(src, dst)`` links that join the same ids: each ``src`` and all that it is linked
    to are linked to the smallest of these. Similar sets have mostly the same partners, so most
    of these links are repeats."""
    partners = links.groupBy("src").agg(F.min("dst").alias("dst"), F.collect_set("dst").alias("partners"))
    return partners.select(F.explode(F.array_append("partners", F.col("src"))).alias("src"), "dst").where("src != dst").distinct()


def _candidate_edges(sets: DataFrame, percent: int) -> DataFrame:
    """``(src, dst)`` links that join each set with the first of those that share one of its
    rarest shingles."""
    held = sets.select("id", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    common = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders"), F.min("id").alias("first")).where("holders > 1")
    rarest = F.row_number().over(Window.partitionBy("id").orderBy("holders", "shingle"))
    n_common = F.count(F.lit(1)).over(Window.partitionBy("id"))
    # Shingles of one set alone come first in the order, so they use up places.
    places = F.floor(F.col("size") * (100 - percent) / 100) + 1 - (F.col("size") - F.col("n_common"))
    firsts = held.join(common, "shingle").select("id", "size", "first", rarest.alias("place"), n_common.alias("n_common"))
    return _to_smallest(firsts.where((F.col("place") <= places) & (F.col("id") != F.col("first"))).select(
        F.col("id").alias("src"), F.col("first").alias("dst")))


def _tree_links(percent: int):
    def links(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        sets = [np.sort(s.values.to_numpy().view(np.uint64)) for s in table["shingles"]]
        label = linked_groups(sets, percent)
        _, first, group = np.unique(label, return_index=True, return_inverse=True)
        return pa.table({"src": ids, "dst": ids[first][group]})
    return links


def _cut_blocks(most_sets: int):
    """One row per block: up to ``most_sets`` sets that follow each other in one group, all
    or none of them joined. A block is named by its first id; its sets lie end to end."""
    def block(component, joined, held):
        sizes, shingles = [len(s) for _, s in held], np.concatenate([s for _, s in held])
        return pa.RecordBatch.from_arrays(
            [pa.array([held[0][0]], pa.int64()), pa.array([component], pa.int64()), pa.array([joined]),
             pa.array([[n for n, _ in held]], pa.list_(pa.int64())), pa.array([sizes], pa.list_(pa.int64())), pa.array([shingles], pa.list_(pa.int64()))],
            ["block", "component", "joined", "ids", "sizes", "shingles"])

    def cut(batches):
        held, key = [], None
        for batch in batches:
            rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).to_pylist(), batch.column(3))
            for component, joined, number, shingles in rows:
                if held and (key != (component, joined) or len(held) == most_sets):
                    yield block(*key, held)
                    held = []
                key = component, joined
                held.append((number, shingles.values.to_numpy()))
        if held:
            yield block(*key, held)
    return cut


def _bits(shingles: np.ndarray, n_bits: int) -> np.ndarray:
    return (shingles.view(np.uint64) >> np.uint64(20)) % np.uint64(n_bits)


def _summaries(most_bits: int):
    """Per block its least and largest set size and a bitmap of all its shingles. The bitmap is
    as long as the block's distinct shingles need: all bitmaps pass through the driver, and
    blocks of near copies have few."""
    def summarise(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                sizes, shingles = (batch.column(k)[row].values.to_numpy() for k in (4, 5))
                shingles = np.unique(shingles)
                n_bits = min(most_bits, max(8, 1 << (SHINGLE_BITS * len(shingles) - 1).bit_length()))
                held = np.zeros(n_bits, dtype=bool)
                held[_bits(shingles, n_bits)] = True
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k)[row:row + 1] for k in range(3)), pa.array([sizes.min()], pa.int64()), pa.array([sizes.max()], pa.int64()),
                     pa.array([np.packbits(held).tobytes()], pa.binary())], ["block", "component", "joined", "least", "largest", "bitmap"])
    return summarise


def _may_link(sizes: np.ndarray, common: np.ndarray, least: int, largest: int, percent: int) -> np.ndarray:
    """Which sets can be similar to one of a block with sizes from ``least`` to ``largest``,
    if at most ``common`` of their shingles occur in the block."""
    smallest = np.maximum(least, -(-percent * sizes // 100))
    return (smallest <= largest) & (100 * sizes >= percent * least) & ((100 + percent) * common >= percent * (sizes + smallest))


def _pair_up(blocks: dict[int, list], percent: int):
    """For each pair of blocks of a group, the sets of either that can have a link in the other."""
    def pair(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                own, component, joined = (batch.column(k)[row].as_py() for k in range(3))
                ids, sizes, shingles = (batch.column(k)[row].values.to_numpy() for k in (3, 4, 5))
                starts, places = np.append(0, np.cumsum(sizes)[:-1]), {}
                for other, other_joined, least, largest, bitmap in blocks[component]:
                    if joined and other_joined:
                        continue
                    fits = np.ones(len(ids), dtype=bool)
                    if other != own:
                        if len(bitmap) not in places:
                            bits = _bits(shingles, 8 * len(bitmap))
                            places[len(bitmap)] = bits >> np.uint64(3), (np.uint64(7) - (bits & np.uint64(7))).astype(np.uint8)
                        byte, bit = places[len(bitmap)]
                        found = (np.frombuffer(bitmap, dtype=np.uint8)[byte] >> bit) & np.uint8(1)
                        fits = _may_link(sizes, np.add.reduceat(found, starts, dtype=np.int64), least, largest, percent)
                    if fits.any():
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([min(own, other)], pa.int64()), pa.array([max(own, other)], pa.int64()), pa.array([joined]),
                             pa.array([ids[fits]], pa.list_(pa.int64())), pa.array([sizes[fits]], pa.list_(pa.int64())),
                             pa.array([shingles[np.repeat(fits, sizes)]], pa.list_(pa.int64()))],
                            ["first", "second", "joined", "ids", "sizes", "shingles"])
    return pair


def _pair_links(percent: int):
    def links(table: pa.Table) -> pa.Table:
        ids = np.concatenate([i.values.to_numpy() for i in table["ids"]])
        if table.num_rows == 1 and table["first"][0] != table["second"][0]:  # nothing fits on the other side
            ids = ids[:0]
        if not len(ids):
            return pa.table({"src": ids, "dst": ids})
        sets = [np.sort(s.view(np.uint64)) for sizes, shingles in zip(table["sizes"], table["shingles"])
                for s in np.split(shingles.values.to_numpy(), np.cumsum(sizes.values.to_numpy())[:-1])]
        joined = np.repeat(table["joined"].to_numpy(), [len(i) for i in table["ids"]])
        label = linked_groups(sets, percent, joined)
        _, first, group = np.unique(label, return_index=True, return_inverse=True)
        return pa.table({"src": ids, "dst": ids[first][group]})
    return links


def _links_in_blocks(members: DataFrame, n_members: int, percent: int) -> DataFrame:
    """``(src, dst)`` links of groups over ``BLOCK`` sets, from ``(component, joined, id,
    shingles)``. Each set lies in one block and a task compares two blocks at most. Sets are
    ordered by their least shingle, so that similar ones mostly share a block and few blocks
    have much in common."""
    order = ["component", "joined", F.array_min("shingles"), "id"]
    ranged = members.select("component", "joined", "id", "shingles").repartitionByRange(-(-n_members // BLOCK), *order).sortWithinPartitions(*order)
    blocks = checkpointed(ranged.mapInArrow(
        _cut_blocks(BLOCK), "block long, component long, joined boolean, ids array<long>, sizes array<long>, shingles array<long>"))
    most_bits = 1 << min(22, max(10, int(np.log2(8 * BITMAP_BYTES / max(blocks.count(), 1)))))
    known = {}
    for r in blocks.mapInArrow(_summaries(most_bits), "block long, component long, joined boolean, least long, largest long, bitmap binary").collect():
        known.setdefault(r.component, []).append((r.block, r.joined, r.least, r.largest, bytes(r.bitmap)))
    pairs = blocks.mapInArrow(_pair_up(known, percent), "first long, second long, joined boolean, ids array<long>, sizes array<long>, shingles array<long>")
    return pairs.groupBy("first", "second").applyInArrow(_pair_links(percent), "src long, dst long")


def _links(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """``(src, dst)`` links that join the similar sets of every group of candidates."""
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    large = checkpointed(sizes.where(F.col("members") > BLOCK))
    n_members = large.agg(F.sum("members")).first()[0]
    if not n_members:
        return sets.join(groups, "id").groupBy("component").applyInArrow(_tree_links(percent), "src long, dst long").where("src != dst")
    hot = [r[0] for r in large.where(F.col("members") >= groups.count() / 100).select("component").collect()]
    members = sets.join(skew_safe_join(groups, large, "component", "left", hot), "id")
    within = members.where("members IS NULL").groupBy("component").applyInArrow(_tree_links(percent), "src long, dst long")

    # Only large groups need their first set; a component's id is that of its first set.
    firsts = keep_ids(sets, large.select(F.col("component").alias("id")), "id").select(
        F.col("id").alias("component"), F.col("shingles").alias("first_set"))
    split = skew_safe_join(members.where("members IS NOT NULL"), firsts, "component", "inner", hot)
    common = F.size(F.array_intersect("shingles", "first_set"))
    joined = (100 + percent) * common >= percent * (F.size("shingles") + F.size("first_set"))
    split = checkpointed(split.select("component", joined.alias("joined"), "id", "shingles"))
    to_first = split.where("joined").select(F.col("id").alias("src"), F.col("component").alias("dst"))
    return within.unionByName(_links_in_blocks(split, n_members, percent)).unionByName(to_first).where("src != dst")


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """``(id_col, n_shingles, component_id)`` per document: two documents link when their
    common shingles are at least ``percent`` hundredths of all theirs; ``component_id`` is the
    smallest id that links lead to, the document's own included.

    Ids are unique non-negative integers. A NULL or blank text has no shingles and no links.
    An empty table gives an empty result."""
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    counted = checkpointed(shared_shingles(docs))
    near = keep_ids(docs, counted.where((F.col("size") > 0) & (100 * F.col("shared") >= percent * F.col("size"))), "id")
    sets = checkpointed(near.mapInArrow(_sets, "id long, shingles array<long>, content binary"))
    copies = sets.select("id", "content").groupBy("content").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    copies = checkpointed(copies)
    distinct = checkpointed(keep_ids(sets.select("id", "shingles"), copies.select(F.col("first").alias("id")), "id"))

    edges = checkpointed(_candidate_edges(distinct, percent))
    ends = edges.select(F.col("src").alias("id")).union(edges.select("dst")).distinct()
    links = checkpointed(_to_smallest(_links(distinct, connected_components(ends, edges), percent)))
    ends = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
    components = connected_components(ends, links).select(F.col("id").alias("first"), "component")

    found = copies.join(components, "first", "left").select("content", "copies", F.coalesce("component", "first").alias("component"))
    hot = [r[0] for r in found.where(F.col("copies") >= F.lit(max(1000, sets.count() // 100))).select("content").collect()]
    labelled = skew_safe_join(sets.select("id", "content"), found.drop("copies"), "content", "inner", hot)
    return counted.join(labelled.select("id", "component"), "id", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """``docs`` with one document, that with the smallest id, of each component."""
    components = near_duplicate_components(docs, id_col, text_col, percent)
    return drop_ids(docs, components.where(F.col(id_col) != F.col("component_id")), id_col)


def document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents are near copies of each other."""
    return near_duplicate_components(read_table(spark, source_dir, "documents"))
