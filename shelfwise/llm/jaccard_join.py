"""Exact Jaccard self-join of documents, given as classes of linked documents.

One minus the Jaccard similarity of two shingle sets is a metric. Unrelated
texts all lie at distance one from each other, where no pivot tells them
apart, so the space is first cut into *regions*. Linked sets differ in few
elements. Cut into more parts than that by the elements' hashes, they have a
part in common that is the same in both, element by element. Documents with an
equal part form a region. A part holds several shingles and must hold no
others, which unrelated documents hardly ever have in common, however many
there are. Inside a region distances differ, and pivots work:

1. The region's most central document is its pivot. Every document within the
   threshold of it is linked to it, and needs no comparison with others there.
2. The rest are compared with the documents that the triangle inequality
   leaves: those whose distance to the pivot differs by the threshold at most.
   Large regions are dealt out in blocks of bounded size for this.

Documents with equal sets are one node throughout, however many there are, and
no step makes a row for each pair in a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import components
from shelfwise.llm.storage import stored
from shelfwise.llm.words import run_hashes, text_key, word_hashes

#: The numbers of differing elements that sets are cut for. Others are rounded up to the next.
DIFFERENCES = np.unique(np.ceil(1.3 ** np.arange(120)).astype(np.int64))
#: Shingles of one block of a region that a task holds in memory.
BLOCK = 2_000_000
_SIZE, _REST = np.uint64(56), np.uint64(8)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    ``docs`` needs ``doc_id`` and ``text``. A document's set holds its distinct
    runs of ``shingle`` words, A-Z in lower case; a document with fewer words
    has its whole word sequence as its only element. One without words (or with
    a null text) has an empty set and no links.

    Returns a row for each row of ``docs``: ``doc_id``; ``n_shingles``, the size
    of its set; ``component_id``, the smallest ``doc_id`` that links reach from
    it (itself included; null only where all of them are null); ``row_key``,
    the hash of its id and text; and ``class_key``, the ``row_key`` of the one
    document that stands for its class.
    """
    source = docs.select("doc_id", text_key().alias("row_key"), F.col("text").cast("binary").alias("text"))
    sets = stored(source.mapInArrow(_signatures(shingle, percent), "doc_id long, row_key long, n_shingles long, fingerprint binary, parts array<long>"), "shingle-signatures")

    filled = sets.where("n_shingles > 0")
    nodes = filled.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("head"), F.first("n_shingles").alias("n_shingles"), F.first("parts").alias("parts"))
    nodes = stored(nodes.select(F.monotonically_increasing_id().alias("node"), "fingerprint", "doc_id", F.col("head.row_key").alias("row_key"), "n_shingles", "parts"), "shingle-sets")

    links = _links(source, nodes, shingle, percent)
    classes = nodes.select("node", "fingerprint", "doc_id", "row_key").join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    heads = classes.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("head"))
    named = stored(classes.join(heads, "component").select("fingerprint", "head"), "document-classes")
    alone = F.col("head").isNull()
    return sets.join(named, "fingerprint", "left").select(
        "doc_id",
        "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("component_id"),
        "row_key",
        F.when(alone, F.col("row_key")).otherwise(F.col("head.row_key")).alias("class_key"),
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One document of each class of ``near_duplicates``: the one with the smallest ``doc_id``, with all its columns.

    Of rows that repeat both id and text, one stays. Documents without words
    all stay, since they are linked with nothing.
    """
    kept = near_duplicates(docs, shingle, percent).where("row_key = class_key").select("row_key").distinct()
    rows = docs.select(F.struct("*").alias("row"), text_key().alias("row_key"))
    return rows.join(stored(kept, "kept-documents"), "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")


def _shingles(text: bytes | None, size: int) -> np.ndarray:
    """Hashes of a text's shingles; several of one shingle are still there."""
    words = text.lower().split() if text else []
    if 0 < len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=len(words))], np.uint64)
    return run_hashes(word_hashes(words), size)


def _signatures(size: int, percent: int):
    """Size and fingerprint of each document's set, and the hashes of its parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, parts = [], [], []
            for text in batch.column("text").to_pylist():
                found = np.unique(_shingles(text, size))
                sizes.append(len(found))
                prints.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                parts.append(_parts(found, percent).view(np.int64))
            yield pa.record_batch([batch.column("doc_id"), batch.column("row_key"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(parts, pa.list_(pa.int64()))], names=["doc_id", "row_key", "n_shingles", "fingerprint", "parts"])

    return run


def _parts(found: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of parts of a sorted set. Any two linked sets that aren't equal have one in common.

    Of linked sets, the smaller one's size ``m`` bounds the elements in which
    they differ: ``m * (100 - percent) / percent``. Each set is cut for every
    bound that it can have with another one. If at most ``d`` parts differ, one
    of the ``d + 1`` largest of each set is the same in both.
    """
    n = len(found)
    low, high = ((100 - percent) * m // percent for m in (-(-percent * n // 100), n))
    if not high:
        return found[:0]
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(found, out=sums[1:])
    first, last = DIFFERENCES.searchsorted((max(low, 1), high))
    made = []
    for differing in DIFFERENCES[first : last + 1].tolist():
        for ends in _cuts(found, differing):
            at = sums[ends]
            # The size comes first in a part's hash, so the largest parts are the last in order.
            parts = (np.minimum(ends[1:] - ends[:-1], 255).astype(np.uint64) << _SIZE) | ((at[1:] - at[:-1]) >> _REST)
            parts.sort()
            largest = parts[-differing - 1 :]
            filled = largest[largest.searchsorted(1) :]
            made.append((filled ^ np.uint64(differing)) * _ODD)
            # Sets whose equal parts are all empty go on to the next cut, both of them.
            if len(filled) > differing:
                break
    return np.concatenate(made)


def _cuts(found: np.ndarray, differing: int) -> Iterator[np.ndarray]:
    """Where the parts of a sorted set end, for finer and finer cuts; the last is into single elements."""
    for count in (differing * 5 // 4 + 2, differing * 2 + 3, differing * 4 + 5):
        ends = np.full(count + 1, len(found))
        ends[:-1] = found.searchsorted(np.arange(count, dtype=np.uint64) * np.uint64(2**64 // count))
        yield ends
    yield np.arange(len(found) + 1)


def _holds(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of ``values`` are in the sorted array ``ordered``."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _links(source: DataFrame, nodes: DataFrame, size: int, percent: int) -> DataFrame:
    """Enough links between nodes to give the classes that all links would."""
    reach = 1 - percent / 100
    parts = nodes.select("node", F.explode("parts").alias("part"))
    hubs = stored(parts.groupBy("part").agg(F.min("node").alias("hub"), F.max("node").alias("other")).where("hub < other").drop("other"), "shared-parts")
    alike = stored(parts.join(hubs, "part").select("node", "hub"), "alike-in-part")
    regions = components(alike.select(F.col("node").alias("a"), F.col("hub").alias("b")))

    shared = alike.groupBy("node").agg(F.count("*").alias("n"))
    wanted = nodes.select("node", "row_key", "n_shingles").join(regions.withColumnRenamed("component", "region"), "node").join(shared, "node").withColumn("share", F.col("n") / F.col("n_shingles"))
    members = stored(source.join(wanted, "row_key").select("region", "node", "share", "text").mapInArrow(_sets(size), "region long, node long, share double, shingles binary"), "region-members")
    pivots = stored(members.groupBy("region").agg(F.max_by(F.struct("node", "shingles"), F.struct("share", "node")).alias("pivot")), "region-pivots")
    placed = members.join(pivots, "region").select("region", "node", "shingles", F.col("pivot.node").alias("pivot"), F.col("pivot.shingles").alias("pivot_shingles"))
    placed = stored(placed.mapInArrow(_distances(percent), "region long, node long, pivot long, size long, distance double, linked boolean"), "pivot-distances")

    open_regions = placed.groupBy("region").agg(
        F.min(F.when(~F.col("linked"), F.col("distance"))).alias("nearest"),
        F.ceil(F.sum(F.when(~F.col("linked"), F.col("size"))) / BLOCK).alias("probe_blocks"),
        F.ceil(F.sum("size") / BLOCK).alias("member_blocks"),
    ).where("nearest IS NOT NULL")
    left = members.select("region", "node", "shingles").join(placed.select("node", "distance", "linked"), "node").join(open_regions, "region")
    left = left.where(F.col("distance") >= F.col("nearest") - reach - 1e-9)
    probes = left.where("NOT linked").select("region", _one_of("probe_blocks").alias("i"), _each_of("member_blocks").alias("j"), "node", "distance", "linked", "shingles", F.lit(True).alias("probe"))
    others = left.select("region", _each_of("probe_blocks").alias("i"), _one_of("member_blocks").alias("j"), "node", "distance", "linked", "shingles", F.lit(False).alias("probe"))
    # Rows come in dealt by region, which would keep all blocks of a region in one task.
    found = probes.union(others).repartition("region", "i", "j").groupBy("region", "i", "j").applyInArrow(_compare(percent), "a long, b long")
    return placed.where("linked").select(F.col("node").alias("a"), F.col("pivot").alias("b")).union(found)


def _one_of(blocks: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(blocks))


def _each_of(blocks: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(_shingles(text, size)).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column(0), batch.column(1), batch.column(2), pa.array(found, pa.binary())], names=["region", "node", "share", "shingles"])

    return run


def _near(common: np.ndarray, one: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    return 100 * common >= percent * (one + other - common)


def _distances(percent: int):
    """Each member's distance to its region's pivot, and whether it is linked to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, pivot = ([np.frombuffer(x, np.uint64) for x in batch.column(c).to_pylist()] for c in ("shingles", "pivot_shingles"))
            common = np.array([_holds(p, x).sum() for x, p in zip(own, pivot, strict=True)], np.int64)
            n, m = (np.array([len(x) for x in side], np.int64) for side in (own, pivot))
            distance = 1 - common / np.maximum(n + m - common, 1)
            yield pa.record_batch([batch.column("region"), batch.column("node"), batch.column("pivot"), pa.array(n), pa.array(distance), pa.array(_near(common, n, m, percent))], names=["region", "node", "pivot", "size", "distance", "linked"])

    return run


def _compare(percent: int):
    """Links of a block's probes to its other members, leaving out those that connect nothing new.

    Only members that share one of a probe's rarest shingles are looked at, so
    what many unrelated documents hold, such as a common line, costs nothing.
    """
    reach = 1 - percent / 100 + 1e-9

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pydict()
        sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"]]
        probe, distance = np.array(rows["probe"], bool), np.array(rows["distance"])
        names, slot = np.unique(np.array(rows["node"], np.int64), return_inverse=True)
        group = np.arange(len(names))
        if any(rows["linked"]):
            tied = slot[np.array(rows["linked"], bool)]
            group[tied] = tied[0]
        members = np.flatnonzero(~probe)
        links: list[tuple[int, int]] = []
        if len(members):
            block = _Block([sets[m] for m in members], percent)
            for p in np.flatnonzero(probe):
                own = group[slot[p]]
                found = block.candidates(sets[p])
                found = found[(np.abs(distance[members[found]] - distance[p]) <= reach) & (group[slot[members[found]]] != own)]
                for other in np.unique(group[slot[members[block.near(sets[p], found)]]]):
                    links.append((int(names[slot[p]]), int(names[other])))
                    group[group == other] = own
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})

    return run


class _Block:
    """Sets that others are compared with, found by the rarest elements of each.

    In one order of all elements, two linked sets of sizes ``n`` share one of
    the first ``n - ceil(n * percent / 100) + 1`` of each.
    """

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        self.percent = percent
        self.sizes = np.array([len(x) for x in sets], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.known, flat, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        self.rank = np.empty(len(count), np.int64)
        self.rank[np.argsort(count, kind="stable")] = np.arange(len(count))
        self.flat = self.rank[flat]
        self.held = np.zeros(len(count), bool)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        order = np.lexsort((self.flat, owner))
        first = order[np.arange(len(order)) - self.starts[owner] < self._prefix(self.sizes)[owner]]
        first = first[np.argsort(self.flat[first], kind="stable")]
        self.holders = owner[first]
        self.ends = np.searchsorted(self.flat[first], np.arange(len(count) + 1))

    def _prefix(self, size: np.ndarray | int) -> np.ndarray | int:
        return size + (-self.percent * size // 100) + 1

    def _ranks(self, x: np.ndarray) -> np.ndarray:
        return self.rank[np.searchsorted(self.known, x[_holds(self.known, x)])]

    def candidates(self, x: np.ndarray) -> np.ndarray:
        """Numbers of the sets that may be linked with ``x``."""
        ranks = np.sort(self._ranks(x))
        # Elements that no set here holds are the rarest.
        ranks = ranks[: max(0, self._prefix(len(x)) - (len(x) - len(ranks)))]
        return np.unique(np.concatenate([self.holders[:0], *(self.holders[self.ends[r] : self.ends[r + 1]] for r in ranks)]))

    def near(self, x: np.ndarray, among: np.ndarray) -> np.ndarray:
        """Those of the sets ``among`` that are linked with ``x``."""
        if not len(among):
            return among
        ranks, sizes = self._ranks(x), self.sizes[among]
        starts = np.cumsum(sizes) - sizes
        self.held[ranks] = True
        common = np.add.reduceat(self.held[self.flat[np.arange(sizes.sum()) + np.repeat(self.starts[among] - starts, sizes)]], starts, dtype=np.int64)
        self.held[ranks] = False
        return among[_near(common, sizes, len(x), self.percent)]
