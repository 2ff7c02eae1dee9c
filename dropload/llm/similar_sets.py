"""Exact similarity join of texts by the Jaccard similarity of their word shingles.

A text's shingles are dealt over parts by their hash.  Two similar texts differ in
few shingles, and each of these touches one part, so most parts hold exactly the
same in both.  A text is listed under the contents of its fullest parts, as many as
the differences could spoil and one more.  Texts of a common vocabulary share many
single shingles by chance, but hardly ever the whole content of a part, so the lists
grow with the number of near copies and not with the square of the corpus.

Lists are merged under one of their sets, the leader.  All pairs of a merged list
are compared inside the tasks, each under the first leader that both sets have
in common, and leave only each set's number of partners and what it is connected
to.  A long list is cut into blocks by size; each pair of blocks that can hold
similar sets is a group of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropload.llm.tables import read_table, saved
from dropload.operators.lookup import maybe_broadcast

SHINGLE = 5
#: Least similarity in percent.
SIMILAR = 80
#: Text bytes that one hash range of the index should answer for, that are indexed at once, and that are cut into shingles at once.
RANGE_BYTES, SLICE_BYTES, CUT_BYTES = 12_000_000, 8_000_000, 500_000
#: Shingles that a part holds on average, and parts that every text has beyond that.
PART_SHINGLES, MORE_PARTS = 3, 8
#: Shingles compared in one task at a time, on average, and those that a set counts for at least.
BLOCK_SHINGLES, LEAST_WEIGHT = 1_000_000, 100
#: Keys of texts to compare that are broadcast at most; beyond that the texts are shuffled.
BROADCAST_KEYS = 1_000_000
#: Pairs of sets, and holders looked up, that are in memory at a time.
STRIP_CELLS = 4_000_000
#: Least sizes of the size classes: similar sets are in the same class or in adjacent ones.
CLASSES = [1]
while CLASSES[-1] < 2**40:
    CLASSES.append(CLASSES[-1] * 100 // SIMILAR + 1)
MIX = np.random.default_rng(1).integers(1, 2**63, SHINGLE + 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX[-1]
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The hashes of each text's distinct shingles, sorted.

    Words are parted by ASCII white space, with A-Z in lower case.  A text of
    fewer words than a shingle has one, of all its words; one without words has none.
    """
    words = [(t or "").encode().lower().split() for t in texts]
    flat = np.array([w for own in words for w in own] + [b""] * SHINGLE, dtype=object)
    hashed = pd.util.hash_array(flat, categorize=False)
    rolled = np.zeros(len(hashed) - SHINGLE + 1, np.uint64)
    for i in range(SHINGLE):
        rolled += hashed[i:len(hashed) - SHINGLE + 1 + i] * MIX[i]
    rolled, sets, at = _scrambled(rolled), [], 0
    for own in words:
        n = len(own)
        if n >= SHINGLE:
            sets.append(np.unique(rolled[at:at + n - SHINGLE + 1]))
        else:
            whole = np.append(hashed[at:at + n], np.uint64(n)) * np.append(MIX[:n], MIX[SHINGLE])
            sets.append(_scrambled(whole.sum(keepdims=True, dtype=np.uint64)) if n else np.zeros(0, np.uint64))
        at += n
    return sets


def set_names(sets: list[np.ndarray]) -> np.ndarray:
    """A number for each set, equal for equal sets."""
    return np.array([(s * MIX[0] ^ (s >> np.uint64(17))).sum(dtype=np.uint64) + np.uint64(len(s)) for s in sets], np.uint64).view(np.int64)


def signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of sorted sets, and the position of the set that each belongs to.

    Any two similar sets have one in common.  They meet in the group of their
    size class or, when their classes differ, in that of the smaller set, where
    both have the same number of parts.  Fuller parts come first.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    values = np.concatenate([*sets, np.zeros(0, np.uint64)])
    row, mixed, classes = np.repeat(np.arange(len(sets)), sizes), _scrambled(values), np.array(CLASSES)
    own_class = np.searchsorted(classes, sizes, side="right") - 1
    found, holders = [], []
    for lower in (0, 1):
        group = own_class - lower
        largest = classes[own_class] - 1 if lower else sizes * 100 // SIMILAR  # of the sets it can meet here
        needed = np.where((group >= 0) & (sizes > 0), (sizes + largest) * (100 - SIMILAR) // (100 + SIMILAR) + 1, 0)
        parts = classes[np.maximum(group, 0) + 1] // PART_SHINGLES + MORE_PARTS
        part = ((values >> np.uint64(32)) * parts[row].astype(np.uint64)) >> np.uint64(32)
        begins = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (part[1:] != part[:-1]))[:len(row)])
        if not len(begins):
            continue
        holder, filled = row[begins], part[begins]
        content = np.add.reduceat(mixed, begins)
        place = group.astype(np.uint64) * MIX[2]
        signed = _scrambled(content + filled * MIX[1] + place[holder])
        order = np.lexsort((signed, begins - np.append(begins[1:], len(row)), holder))
        times = np.bincount(holder, minlength=len(sets))
        rank = np.arange(len(order)) - (np.cumsum(times) - times)[holder]
        kept = rank < needed[holder]
        found.append(signed[order][kept])
        holders.append(holder[kept])
        for one in np.flatnonzero(needed > times):  # empty parts come last
            empty = np.setdiff1d(np.arange(parts[one], dtype=np.uint64), filled[holder == one])
            last = np.sort(_scrambled(empty * MIX[1] + place[one]))[:needed[one] - times[one]]
            found.append(last)
            holders.append(np.full(len(last), one))
    return np.concatenate([*found, np.zeros(0, np.uint64)]), np.concatenate([*holders, np.zeros(0, np.int64)])


def _slices(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about ``size`` characters in column 1 and of at most 50,000 rows."""
    lengths, start = np.cumsum([len(t.as_py() or "") for t in batch.column(1)]), 0
    while start < batch.num_rows:
        before = lengths[start - 1] if start else 0
        stop = min(max(start + 1, int(np.searchsorted(lengths, before + size))), batch.num_rows, start + 50_000)
        yield batch.slice(start, stop - start)
        start = stop


def _listed_sets(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Each distinct set of a slice: set_id (equal for equal sets), n (shingles), docs (its texts' keys) and
    signatures (those that other sets also have)."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    bits = int(np.clip(np.ceil(np.log2(max(1, size / RANGE_BYTES))), 6, 20))
    kind = docs.select(key).schema[0].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 36
        for batch in batches:
            for rows in _slices(batch, SLICE_BYTES):
                yield _packed(rows, number, bits)
                number += rows.num_rows

    def _packed(rows: pa.RecordBatch, number: int, bits: int) -> pa.RecordBatch:
        names, sizes, signed, holders, done = [], [], [], [], 0
        for few in _slices(rows, CUT_BYTES):
            sets = shingle_sets(few.column(1).to_pylist())
            values, holder = signatures(sets)
            names.append(set_names(sets))
            sizes += [len(s) for s in sets]
            signed.append(values)
            holders.append(holder + done)
            done += len(sets)
        names, signed, holders = np.concatenate(names), np.concatenate(signed), np.concatenate(holders)
        _, first, own = np.unique(names, return_index=True, return_inverse=True)
        once = first[own[holders]] == holders
        signed, holders = signed[once], own[holders[once]].astype(np.uint16)
        order = np.argsort(signed)
        signed, holders = signed[order], holders[order]
        part = (signed >> np.uint64(64 - bits)).astype(np.int64)
        low = (signed >> np.uint64(32 - bits)).astype(np.uint32)
        parts, begins = np.unique(part, return_index=True)
        ends = np.append(begins[1:], len(part))
        n = len(parts)
        texts = {"set_no": number + own, "set_id": names, "n": sizes}
        listed = pa.StructArray.from_arrays([rows.column(0), *(pa.array(v, pa.int64()) for v in texts.values())], ["doc", *texts])
        home = number % (1 << bits)  # the texts' own row goes to any range
        return pa.record_batch([
            pa.array([*parts.tolist(), home], pa.int32()), pa.array([number] * (n + 1), pa.int64()),
            pa.array([low[a:b].tobytes() for a, b in zip(begins, ends)] + [b""], pa.binary()),
            pa.array([holders[a:b].tobytes() for a, b in zip(begins, ends)] + [b""], pa.binary()),
            pa.ListArray.from_arrays(pa.array([0] * (n + 1) + [len(listed)], pa.int32()), listed),
        ], ["part", "number", "low", "holders", "texts"])

    def shared(group: pa.Table) -> pa.Table:
        low = np.frombuffer(b"".join(group["low"].to_pylist()), np.uint32)
        holders = np.concatenate([np.frombuffer(h, np.uint16).astype(np.int64) + n for h, n in zip(
            group["holders"].to_pylist(), group["number"].to_pylist())])
        order = np.argsort(low, kind="stable")
        low, holders = low[order], holders[order]
        same = low[1:] == low[:-1]
        many = np.append(same, False) | np.append(False, same) if len(low) else np.zeros(0, bool)
        signed = (group["part"][0].as_py() << 32) + low[many].astype(np.int64)
        found = pa.table({"set_no": holders[many], "signature": signed})
        texts = pa.Table.from_struct_array(pa.chunked_array([c.flatten() for c in group["texts"].chunks]))
        return pa.concat_tables([found, texts], promote_options="default").select(["set_no", "signature", "doc", "set_id", "n"])

    packed = docs.select(F.col(key), F.col(text)).mapInArrow(
        index, f"part int, number long, low binary, holders binary, texts array<struct<doc:{kind},set_no:long,set_id:long,n:long>>")
    found = packed.groupBy("part").applyInArrow(shared, f"set_no long, signature long, doc {kind}, set_id long, n long")
    return found.groupBy("set_no").agg(
        F.max("set_id").alias("set_id"), F.max("n").alias("n"),
        F.collect_list(F.when(F.col("n").isNotNull(), F.struct("doc"))).alias("docs"),
        F.collect_list("signature").alias("signatures"),
    ).select("set_id", "n", F.col("docs.doc").alias("docs"), "signatures")


def _with_shingles(docs: DataFrame, key: str, text: str, wanted: DataFrame) -> DataFrame:
    """set_id and shingles of the sets in ``wanted`` (set_id, and doc: the key of a text that has it, if not null)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for few in _slices(batch, CUT_BYTES):
                sets = shingle_sets(few.column(1).to_pylist())
                ends = np.cumsum([0, *map(len, sets)])
                shingles = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(sets).view(np.int64)))
                yield pa.record_batch([pa.array(set_names(sets)), shingles], ["set_id", "shingles"])

    texts = docs.select(F.col(key), F.col(text))
    keys = maybe_broadcast(wanted.select(F.col("doc").alias(key)), BROADCAST_KEYS)
    texts = texts.join(keys, key, "left_semi").unionByName(texts.filter(F.col(key).isNull()))
    return texts.mapInArrow(cut, "set_id long, shingles array<long>").join(wanted, "set_id", "left_semi").dropDuplicates(["set_id"])


class _Holders:
    """For sets of one side (``rows``), how many values each shares with every set of the other (``columns``)."""

    def __init__(self, rows: list[np.ndarray], columns: list[np.ndarray]):
        sizes = np.array([len(s) for s in rows])
        self.ends, self.width = np.append(0, np.cumsum(sizes)), len(columns)
        found, value = np.unique(np.concatenate([*rows, *columns]), return_inverse=True)
        self.value, theirs = value[:self.ends[-1]], value[self.ends[-1]:]
        holder = np.repeat(np.arange(self.width), [len(s) for s in columns])
        self.times = np.bincount(theirs, minlength=len(found))
        self.begins = np.cumsum(self.times) - self.times
        self.holder = holder[np.argsort(theirs, kind="stable")]
        # values that many sets hold are multiplied out, the others looked up
        self.common = self.times * 8 > self.width
        self.place = np.cumsum(self.common) - 1
        self.table = np.zeros((self.width, int(self.common.sum())), np.float32)
        many = self.common[theirs]
        self.table[holder[many], self.place[theirs[many]]] = 1
        looked_up = np.append(0, np.cumsum(np.where(self.common, 0, self.times)[self.value]))
        self.cost = np.diff(looked_up[self.ends])

    def shared(self, start: int, stop: int) -> np.ndarray:
        value = self.value[self.ends[start]:self.ends[stop]]
        row = np.repeat(np.arange(stop - start), np.diff(self.ends[start:stop + 1]))
        many = self.common[value]
        held = np.zeros((stop - start, self.table.shape[1]), np.float32)
        held[row[many], self.place[value[many]]] = 1
        rare, times = value[~many], self.times[value[~many]]
        at = np.repeat(self.begins[rare] - np.cumsum(times) + times, times) + np.arange(times.sum())
        cells = np.repeat(row[~many], times) * self.width + self.holder[at]
        return held @ self.table.T + np.bincount(cells, minlength=(stop - start) * self.width).reshape(-1, self.width)


def _partners(group: pd.DataFrame) -> pd.DataFrame:
    """:func:`_list_partners` of every merged list, or pair of blocks, in ``group``."""
    group = group.sort_values("leader", kind="stable")
    leader, ids, n, copies = (group[c].to_numpy() for c in ("leader", "set_id", "n", "copies"))
    shingles, earlier = group["shingles"].to_numpy(), group["earlier"].to_numpy()
    begins = np.flatnonzero(np.append(True, leader[1:] != leader[:-1]))
    pairs, longer = [], []
    for a, stop in zip(begins, np.append(begins[1:], len(group))):
        if stop - a > 2 or group["low"].iloc[0] != group["high"].iloc[0]:
            longer.append(_list_partners(group.iloc[a:stop]))
        elif stop - a == 2 and not np.intersect1d(earlier[a], earlier[a + 1]).size:
            both = np.intersect1d(shingles[a], shingles[a + 1], assume_unique=True).size
            if both * 100 >= (n[a] + n[a + 1] - both) * SIMILAR:
                pairs += [(ids[a], copies[a + 1], ids[a]), (ids[a + 1], copies[a], ids[a])]
    few = pd.DataFrame(np.array(pairs, np.int64).reshape(-1, 3), columns=["set_id", "partners", "other"])
    return pd.concat([few, *longer], ignore_index=True)


def _list_partners(group: pd.DataFrame) -> pd.DataFrame:
    """Each set's number of similar texts in the other block, and a set that similar pairs connect it to.

    Pairs that also meet under an earlier leader are left to that one.
    """
    group = group.sort_values("side", kind="stable")
    within = group["low"].iloc[0] == group["high"].iloc[0]
    cut = len(group) if within else int((group["side"] == 0).sum())
    rows, columns = slice(0, cut), slice(0 if within else cut, len(group))
    ids, n, copies = (group[c].to_numpy() for c in ("set_id", "n", "copies"))
    partners, joined = np.zeros(len(group), np.int64), np.arange(len(group))
    if cut and columns.start < len(group) and len(group) > 1:
        sets, earlier = ([np.asarray(s, np.int64) for s in group[c]] for c in ("shingles", "earlier"))
        overlap, met = _Holders(sets[rows], sets[columns]), _Holders(earlier[rows], earlier[columns])
        strip = np.cumsum(overlap.cost + met.cost + overlap.width) // STRIP_CELLS
        starts = np.unique(strip, return_index=True)[1]
        for start, stop in zip(starts, np.append(starts[1:], cut)):
            fresh = met.shared(start, stop) == 0
            if within:
                fresh[np.arange(stop - start), np.arange(start, stop)] = False
            if not fresh.any():
                continue
            both = overlap.shared(start, stop)
            similar = fresh & (both * 100 >= (n[start:stop, None] + n[columns] - both) * SIMILAR)
            partners[start:stop] += similar @ copies[columns]
            if not within:
                partners[columns] += copies[start:stop] @ similar
            for one in np.flatnonzero(similar.any(axis=1)):
                others = joined[columns][similar[one]]
                if (others != joined[start + one]).any():
                    joined[np.isin(joined, others)] = joined[start + one]
    some = partners > 0
    return pd.DataFrame({"set_id": ids[some], "partners": partners[some], "other": ids[joined[some]]})


def _blocks(pairs: DataFrame) -> DataFrame:
    """For each leader whose list is too long for one task: the number of blocks of each size class (a map)."""
    weight = F.greatest(F.col("n"), F.lit(LEAST_WEIGHT))
    kinds = pairs.groupBy("leader", _size_class().alias("kind")).agg(F.sum(weight).alias("weight"))
    parts = F.struct("kind", F.ceil(F.col("weight") * 2 / BLOCK_SHINGLES).cast("int").alias("parts"))
    return kinds.groupBy("leader").agg(F.sum("weight").alias("weight"), F.map_from_entries(F.collect_list(parts)).alias("blocks")).filter(
        F.col("weight") > BLOCK_SHINGLES).drop("weight")


def _size_class() -> Column:
    # similar sets are in the same size class or in adjacent ones
    return F.floor(F.log(F.col("n")) / float(np.log(101 / SIMILAR))).cast("int")


def merged_lists(sets: DataFrame) -> DataFrame:
    """The leaders that each set of ``sets`` (set_id, n and signatures) is listed under: leader, set_id and n."""
    lists = sets.select("set_id", "n", F.explode("signatures").alias("signature"))
    leaders = lists.groupBy("signature").agg(F.min("set_id").alias("leader"), F.max("set_id").alias("last")).filter("leader < last")
    return lists.join(leaders, "signature").select("leader", "set_id", "n").distinct()


def similar_partners(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """How many texts of other sets each set is similar to, in portions to be added up: set_id, partners and other.

    The pairs (set_id, other) connect exactly what the similar pairs connect.
    ``pairs`` are merged lists; ``sets`` has set_id, copies (texts with this set) and shingles.
    """
    listed = pairs.groupBy("set_id", "n").agg(F.sort_array(F.collect_list("leader")).alias("leaders")).join(sets, "set_id")
    listed = listed.select("*", F.posexplode("leaders").alias("before", "leader"))
    listed = listed.withColumn("earlier", F.slice("leaders", F.lit(1), F.col("before"))).join(
        F.broadcast(_blocks(pairs)), "leader", "left")  # one row for a million listed shingles at most
    kind = _size_class()
    number = lambda kind, part: kind.cast("long") * 2**32 + part
    facing = F.filter(F.map_keys("blocks"), lambda k: F.abs(k - kind) <= 1)
    others = F.flatten(F.transform(facing, lambda k: F.transform(
        F.sequence(F.lit(0), F.col("blocks")[k] - 1), lambda part: number(k, part))))
    own = number(kind, F.pmod(F.xxhash64("set_id"), F.col("blocks")[kind]))
    whole = F.col("blocks").isNull()
    placed = listed.withColumn("own", F.when(whole, F.lit(0).cast("long")).otherwise(own)).withColumn(
        "facing", F.explode(F.when(whole, F.array(F.lit(0).cast("long"))).otherwise(others)))
    total = pairs.agg(F.sum(F.greatest(F.col("n"), F.lit(LEAST_WEIGHT)))).first()[0] or 0
    together = F.pmod(F.xxhash64("leader"), F.lit(total * 2 // BLOCK_SHINGLES + 1))  # short lists share a task's group
    return placed.select(
        whole.alias("whole"), F.when(whole, together).otherwise(F.col("leader")).alias("place"),
        "leader", F.least("own", "facing").alias("low"), F.greatest("own", "facing").alias("high"),
        (F.col("own") > F.col("facing")).cast("int").alias("side"), "set_id", "n", "copies", "shingles", "earlier",
    ).groupBy("whole", "place", "low", "high").applyInPandas(_partners, "set_id long, partners long, other long")


def connected(links: DataFrame) -> DataFrame:
    """The least node that each node of ``links`` (a, b) can reach: columns node and root.

    Alternates two steps that hang a node's larger and smaller neighbours on
    the least one, until every component is a star.
    """
    edges = saved(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = saved(small.filter("a != b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group texts that chains of similar pairs connect.

    Two texts are similar when they share at least 80 % of all their distinct
    five-word shingles.  Returns key, n_shingles, component_id (the least key of
    the group) and n_links (the number of other rows with a similar text), one
    row for each input row.  Null texts and those without
    words have no shingles and form groups of their own; repeated rows are
    similar to each other.  Null keys are grouped but never name a group of
    others.  Other columns are ignored.
    """
    sets = saved(_listed_sets(docs, key, text))
    copies = sets.filter("n > 0").groupBy("set_id").agg(F.sum(F.size("docs")).alias("copies"))
    pairs = saved(merged_lists(sets.filter(F.size("signatures") > 0).dropDuplicates(["set_id"])))
    wanted = sets.select("set_id", F.array_min("docs").alias("doc")).join(pairs, "set_id", "left_semi").groupBy("set_id").agg(
        F.min("doc").alias("doc"))
    found = saved(similar_partners(pairs, _with_shingles(docs, key, text, saved(wanted)).join(copies, "set_id")))
    roots = connected(found.select(F.col("set_id").alias("a"), F.col("other").alias("b")))
    partners = found.groupBy("set_id").agg(F.sum("partners").alias("partners"))
    links = copies.join(partners, "set_id", "left").select(
        "set_id", (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"))
    texts = sets.filter("n > 0").select("set_id", "n", "docs").join(links, "set_id").join(
        roots, F.col("set_id") == F.col("node"), "left").select(F.coalesce("root", "set_id").alias("root"), "n", "docs", "n_links")
    names = texts.groupBy("root").agg(F.min(F.array_min("docs")).alias("component_id"))
    grouped = texts.join(names, "root").select(F.explode("docs").alias(key), F.col("n").alias("n_shingles"), "component_id", "n_links")
    single = sets.filter("n = 0").select(F.explode("docs").alias(key), F.col("n").alias("n_shingles")).withColumn(
        "component_id", F.col(key)).withColumn("n_links", F.lit(0).cast("long"))
    return grouped.unionByName(single)


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the texts that are similar to one that stays: each group keeps its row with the least key.

    Of rows that share that key one stays.  Rows with a null key stay.
    """
    groups = similar_texts(docs, key, text)
    kept = groups.filter(F.col(key) == F.col("component_id")).select(key).distinct()
    return docs.join(kept, key, "left_semi").dropDuplicates([key]).unionByName(docs.filter(F.col(key).isNull()))


def document_components(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-duplicate documents over the whole corpus."""
    return similar_texts(read_table(spark, tables, "documents"))
