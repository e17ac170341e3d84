"""Texts whose sets of word n-grams overlap, found with prefix trees.

Two texts link when the Jaccard similarity of their n-gram sets reaches a
threshold; linked texts form components.  The join is exact (up to 64-bit hash
collisions) and runs in these steps:

1. Every text becomes a set of n-gram hashes; equal sets are one class.
2. All n-grams are counted over all texts, and a table of fixed size keeps how
   frequent the most frequent n-gram of each slot is.  Any function of an n-gram
   gives a valid global order, and this one puts the n-grams of shared passages
   and license lines behind the rare ones.
3. Two linking sets must share one of their first n-grams in that order.  In a large
   corpus most texts share a rare n-gram with some unrelated one, so those that meet
   are compared by small bitmaps, which tell how much two sets differ at least.  The
   pairs that remain, connected, form clusters.
4. The sets of a cluster are sorted into a prefix tree.  One traversal carries
   the partial overlaps of earlier sets with the path so far.  A set is dropped
   when the length that remains cannot lift it to the threshold, and a path is
   left when no set remains.

A cluster of more than ``block`` classes (or of fewer, very long ones) is spread
over tasks by pairs of blocks; each returns at most one row per class, never the
pairs of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivelake.llm.components import connected_components
from drivelake.llm.words import WordHasher, combine, mix, text_batches
from drivelake.sources.storage import cut_lineage

SLOT_BITS = 24
PART_TEXTS = 4096
HELD = 1 << 23
STEP = 32
KEY_BITS = 26
LEADERS = 200


def ngram_sets(texts: list[bytes], n: int, hasher: WordHasher) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes of each text, A-Z lower-cased.

    A text of fewer than ``n`` words has one n-gram, all its words; one without
    words has none.
    """
    hashes, first = hasher.batch([t.lower() for t in texts])
    grams = combine(hashes, n)
    out = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= n:
            out.append(np.unique(grams[a:b - n + 1]))
        else:
            out.append(combine(hashes[a:b], b - a) if b > a else hashes[:0])
    return out


def set_key(grams: np.ndarray) -> int | None:
    """One signed 64-bit value for a whole set; None for the empty set."""
    if not len(grams):
        return None
    with np.errstate(over="ignore"):
        return int(mix(np.bitwise_xor.reduce(grams) * np.uint64(3)
                       + np.add.reduce(mix(grams)) + np.uint64(len(grams))).view(np.int64))


def ngram_frequencies(docs: DataFrame, n: int) -> np.ndarray:
    """Rounded logarithms of n-gram frequencies over all texts, by an n-gram's first bits.

    Tasks sort their n-grams and send the gaps between them, about three bytes
    each, to the part of the table that they fall into.  There are more parts
    for more texts; the table has ``2 ** SLOT_BITS`` bytes for any number.
    """
    part_bits = min(SLOT_BITS - 1, max(6, (docs.count() // PART_TEXTS).bit_length()))
    slots = 1 << SLOT_BITS - part_bits

    def send(grams: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        held = np.sort(np.concatenate(grams))
        parts = held >> np.uint64(64 - part_bits)
        cuts = np.flatnonzero(np.diff(parts, prepend=parts[:1] + np.uint64(1)))
        rest = (held << np.uint64(part_bits) >> np.uint64(32)).astype(np.uint32)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(parts[cuts].astype(np.int32)),
            "data": pa.array([zstandard.compress(np.diff(x, prepend=np.uint32(0)).tobytes(), 1)
                              for x in np.split(rest, cuts[1:])] if len(cuts) else [],
                             pa.binary())})

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held = WordHasher(), []
        for _, texts in text_batches(batches):
            held += ngram_sets(texts, n, hasher)
            if sum(map(len, held)) > HELD:
                yield from send(held)
                held = []
        if held:
            yield from send(held)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: dict[int, list[bytes]] = {}
        for batch in batches:
            for part, data in zip(*(c.to_pylist() for c in batch.columns)):
                sent.setdefault(part, []).append(data)
        for part, blobs in sent.items():
            grams, times = np.unique(np.concatenate([
                np.cumsum(np.frombuffer(zstandard.decompress(b), np.uint32), dtype=np.uint32)
                for b in blobs]), return_counts=True)
            table = np.zeros(slots, np.uint8)
            np.maximum.at(table, grams >> np.uint32(32 - SLOT_BITS + part_bits),
                          (4 * np.log2(times)).astype(np.uint8))
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()),
                "data": pa.array([zstandard.compress(table.tobytes(), 1)], pa.binary())})

    schema = "part int, data binary"
    out = np.zeros(1 << SLOT_BITS, np.uint8)
    for part, data in (docs.select("text").mapInArrow(collect, schema)
                       .repartition(1 << max(min(part_bits, 12), part_bits - 4), "part")
                       .mapInArrow(count, schema)
                       .collect()):
        out[part * slots:(part + 1) * slots] = np.frombuffer(zstandard.decompress(data), np.uint8)
    return out


def rarest_first(grams: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """``grams`` (sorted) in the global order: by frequency, then by hash."""
    slots = (grams >> np.uint64(64 - SLOT_BITS)).view(np.int64)
    return grams[np.argsort(frequencies[slots], kind="stable")]


def _packed(values: np.ndarray) -> bytes:
    """32-bit numbers, compressed by byte position."""
    return zstandard.compress(values.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view(np.uint32).ravel()


def bitmap(grams: np.ndarray) -> bytes:
    """The parity of how many n-grams fall on each bit; two to four bits for each n-gram.

    Two bitmaps differ in no more bits than their sets differ in n-grams.
    """
    bits = 2 << max(6, len(grams).bit_length())
    counts = np.bincount((grams & np.uint64(bits - 1)).view(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").tobytes()


def least_difference(a: int, a_bits: int, b: int, b_bits: int) -> int:
    """In how many n-grams the sets of two bitmaps differ at least."""
    if a_bits < b_bits:
        a, a_bits, b, b_bits = b, b_bits, a, a_bits
    while a_bits > b_bits:
        a_bits //= 2
        a = (a >> a_bits) ^ (a & ((1 << a_bits) - 1))
    return (a ^ b).bit_count()


def may_link(sets: Iterator[tuple[int, int, bytes]], percent: int,
             most: int = LEADERS) -> Iterator[tuple[int, int]]:
    """Connect all of ``sets (key, size, bitmap)`` that may link, directly or by others.

    Each set is compared with up to ``most`` leaders.  It follows a leader that is closer
    than half of what may separate linked sets, else it becomes one.  A set is connected
    with every leader that a set linking with it may follow.  Sets beyond the last leader
    follow the first, which from then on is connected with all.
    """
    leaders: list[tuple[int, float, int, int]] = []
    full = False
    for key, size, data in sets:
        mark, bits = int.from_bytes(data, "little"), 8 * len(data)
        apart = size * (100 - percent) / percent
        follows = False
        for leader, reach, other, other_bits in leaders:
            least = least_difference(mark, bits, other, other_bits)
            follows |= least <= reach
            if least <= reach + apart:
                yield key, leader
        if not follows and len(leaders) < most:
            leaders.append((key, apart / 2, mark, bits))
        elif not follows:
            full = True
        if full:
            yield key, leaders[0][0]


def joining(pairs: Iterator[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Those of ``pairs`` that connect what no earlier pair did: fewer than there are members."""
    above: dict[int, int] = {}

    def top(node: int) -> int:
        while (parent := above.setdefault(node, node)) != node:
            above[node] = node = above[parent]
        return node

    for a, b in pairs:
        one, other = top(a), top(b)
        if one != other:
            above[max(one, other)] = min(one, other)
            yield a, b
            if len(above) > HELD // 8:  # start anew; at worst a connection is told twice
                above.clear()


def among(keys: DataFrame) -> Callable[[str], Column]:
    """A test of hashes that holds for all values of ``keys`` and for few others.

    It needs 8 MB for any number of keys, so most rows can be told apart before a join.
    """
    slot = F.pmod(F.col("value"), F.lit(1 << KEY_BITS)) + 1
    found = np.zeros((1 << KEY_BITS >> 15, 4096), np.uint8)
    for part, data in keys.toDF("value").groupBy(F.bitmap_bucket_number(slot)).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(slot))).collect():
        found[part - 1] = np.frombuffer(data, np.uint8)
    bits = keys.sparkSession.sparkContext.broadcast(found.ravel())

    def test(values: pd.Series) -> pd.Series:
        at = values.to_numpy() & ((1 << KEY_BITS) - 1)
        return pd.Series((bits.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return F.pandas_udf(test, "boolean")


def holders_of(edge: np.ndarray, first: np.ndarray, holders: np.ndarray) -> np.ndarray:
    """The sets that hold the n-grams of ``edge``, each as often as it holds one."""
    n = first[edge + 1] - first[edge]
    return holders[np.arange(n.sum()) + np.repeat(first[edge] - np.cumsum(n) + n, n)]


def tree_links(sets: list[np.ndarray], percent: int,
               sides: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(i, others)``: the sets that link with set ``i``, each pair once.

    ``sides`` (0 or 1 for each set) asks for pairs across the sides only.  The
    sets must differ from one another.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, gram, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(held), np.int64)
    rank[np.argsort(-held, kind="stable")] = np.arange(len(held))
    gram = rank[gram]
    # the sets as sorted paths of the tree; shared n-grams lead, so paths coincide
    paths = np.split(gram[np.lexsort((gram, owner))], np.cumsum(sizes)[:-1])
    order = sorted(range(len(sets)), key=lambda i: paths[i].astype(">u4").tobytes())
    paths = [paths[i] for i in order]
    sizes, order = sizes[order], np.array(order)
    sides = None if sides is None else sides[order]
    place = np.empty(len(sets), np.int64)
    place[order] = np.arange(len(sets))
    by_gram = np.lexsort((place[owner], gram))
    holders = place[owner][by_gram]
    first = np.concatenate([[0], np.cumsum(np.sort(held)[::-1])])
    common = [0]
    for a, b in zip(paths, paths[1:]):
        m = min(len(a), len(b))
        differ = np.flatnonzero(a[:m] != b[:m])
        common.append(int(differ[0]) if len(differ) else m)
    common = np.array(common)

    # n-grams that no other set holds come last in a path and add to no overlap
    shared = np.bincount(owner, gram < (held > 1).sum(), len(sets)).astype(np.int64)[order]
    none = np.zeros(0, np.int64)
    nodes = [(0, len(sets), 0, none, none, 0)]
    while nodes:
        lo, hi, depth, live, overlap, since = nodes.pop()
        # the sets from ``since`` on share the path down to here
        live = np.append(live, np.arange(since, lo))
        overlap = np.append(overlap, np.full(lo - since, depth))
        if sides is not None and (sides[lo:hi] == sides[lo]).all():
            across = sides[live] != sides[lo]
            live, overlap = live[across], overlap[across]
        longest, least = int(shared[lo:hi].max()), int(sizes[lo:hi].min())
        end = int(common[lo + 1:hi].min()) if hi - lo > 1 else longest
        at = depth
        while len(live):
            reach = overlap + np.minimum(longest - at, shared[live] - overlap)
            spare = (100 + percent) * reach - percent * (sizes[live] + least)
            live, overlap = live[spare >= 0], overlap[spare >= 0]
            if at == end or not len(live):
                break
            # with fewer n-grams than this, the best set could not drop out
            step = max(STEP, int(spare.max()) // (100 + percent) + 1)
            edge = paths[lo][at:min(at + step, end)]
            overlap = overlap + np.bincount(holders_of(edge, first, holders),
                                            minlength=len(sets))[live]
            at += len(edge)
        if hi - lo == 1:
            if len(live):
                yield int(order[lo]), order[live]
        elif len(live) or sides is None or (sides[lo:hi] != sides[lo]).any():
            since = lo
            if len(paths[lo]) == end:  # a set that ends where the others go on
                nodes.append((lo, lo + 1, end, live, overlap, since))
                lo += 1
            cuts = [lo, *(np.flatnonzero(common[lo + 1:hi] == end) + lo + 1).tolist(), hi]
            nodes.extend((a, b, end, live, overlap, since) for a, b in zip(cuts, cuts[1:]))


def _by_unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each value of ``unit``, from rows sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        units = batch.column("unit").to_numpy()
        cuts = [0, *(np.flatnonzero(units[1:] != units[:-1]) + 1).tolist(), len(units)]
        for a, b in zip(cuts, cuts[1:]):
            if held and b > a and held[0].column("unit")[0].as_py() != units[a]:
                yield pa.Table.from_batches(held)
                held = []
            if b > a:
                held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _join_unit(rows: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of one unit's classes: their keys, a linked class each, and their links."""
    keys, copies = rows["key"].to_numpy(), rows["copies"].to_numpy()
    group, links = np.arange(len(keys)), np.zeros(len(keys), np.int64)
    sets = [s.values.to_numpy().view(np.uint64) for s in rows["grams"]]
    sides = rows["side"].to_numpy() if rows["across"][0].as_py() else None
    for i, others in tree_links(sets, percent, sides):
        links[i] += copies[others].sum()
        links[others] += copies[i]
        joined = np.unique(np.append(group[others], group[i]))
        group[np.isin(group, joined)] = joined[0]
    return keys, keys[group], links


def ngram_components(docs: DataFrame, n: int = 4, percent: int = 85,
                     block: int = 2000) -> DataFrame:
    """Link texts whose word n-gram sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per row of ``docs``: ``doc_id``, ``row_key`` (hash of id and text),
    ``n_shingles`` (size of the set), ``component_id`` (the least id reachable
    by links), ``n_links`` (rows linked with it) and ``kept`` (true for one
    ``row_key`` of each component).

    A null or wordless text has an empty set, links with nothing and is kept.
    Repeated rows link with each other.  Null ids take part, but name a
    component only if it has no other id.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    frequencies = docs.sparkSession.sparkContext.broadcast(ngram_frequencies(docs, n))
    part_bits = min(20, max(6, (docs.count() // PART_TEXTS).bit_length()))

    def send(node: int, leads: list[np.ndarray]) -> pa.RecordBatch:
        """The leading n-grams of the texts from ``node`` on, by their first bits."""
        grams = np.concatenate(leads)
        order = np.argsort(grams)
        holders = np.repeat(np.arange(len(leads)), [len(x) for x in leads])[order]
        parts = (grams[order] >> np.uint64(64 - part_bits)).astype(np.int32)
        rest = (grams[order] << np.uint64(part_bits) >> np.uint64(32)).astype(np.uint32)
        cuts = np.flatnonzero(np.diff(parts, prepend=-1))
        ends = [*cuts[1:], len(parts)]
        return pa.RecordBatch.from_pydict({
            **{c: pa.nulls(len(cuts), t) for c, t in described_as[:4]},
            "node": pa.array([node] * len(cuts), pa.int64()), "bitmap": pa.nulls(len(cuts), pa.binary()),
            "part": pa.array(parts[cuts], pa.int32()),
            "grams": pa.array([_packed(np.diff(rest[a:b], prepend=np.uint32(0)))
                               for a, b in zip(cuts, ends)], pa.binary()),
            "holders": pa.array([_packed(holders[a:b]) for a, b in zip(cuts, ends)], pa.binary())})

    described_as = [("doc_id", pa.int64()), ("row_key", pa.int64()), ("key", pa.int64()),
                    ("n_shingles", pa.int64())]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, seen = WordHasher(), set()
        node, leads = TaskContext.get().partitionId() << 40, []
        for batch, texts in text_batches(batches):
            sets = ngram_sets(texts, n, hasher)
            keys = [set_key(s) for s in sets]
            first, bitmaps = node + len(leads), []
            for key, grams in zip(keys, sets):
                new = key is not None and key not in seen
                seen.add(key)
                lead = rarest_first(grams, frequencies.value)[
                    :len(grams) + (-percent * len(grams) // 100) + 1] if new else grams[:0]
                # where no n-gram of a slot occurs twice, none is shared
                slots = (lead >> np.uint64(64 - SLOT_BITS)).view(np.int64)
                leads.append(lead[frequencies.value[slots] > 0])
                bitmaps.append(bitmap(grams) if len(leads[-1]) else None)
            size = len(sets)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_key"), pa.array(keys, pa.int64()),
                 pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(np.arange(first, first + size)), pa.array(bitmaps, pa.binary()),
                 pa.nulls(size, pa.int32()), pa.nulls(size, pa.binary()), pa.nulls(size, pa.binary())],
                ["doc_id", "row_key", "key", "n_shingles", "node", "bitmap", "part", "grams",
                 "holders"])
            if sum(map(len, leads)) > HELD:
                yield send(node, leads)
                node, leads = node + len(leads), []
        if leads:
            yield send(node, leads)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The nodes that share a leading n-gram; ``meeting`` tells one set of nodes from another."""
        sent: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            for part, node, grams, holders in zip(*(c.to_pylist() for c in batch.columns)):
                sent.setdefault(part, []).append((
                    np.cumsum(_unpacked(grams), dtype=np.uint32), node + _unpacked(holders).astype(np.int64)))
        for messages in sent.values():
            grams, nodes = (np.concatenate(x) for x in zip(*messages))
            order = np.lexsort((nodes, grams))
            grams, nodes = grams[order], nodes[order]
            cuts = np.flatnonzero(np.diff(grams.astype(np.int64), prepend=-1))
            held = np.diff(cuts, append=len(grams))
            with np.errstate(over="ignore"):
                meeting = np.add.reduceat(mix(nodes.view(np.uint64) + np.uint64(1)), cuts) if len(
                    cuts) else np.zeros(0, np.uint64)
            _, one = np.unique(meeting, return_index=True)
            chosen = np.zeros(len(cuts), bool)
            chosen[one] = True
            chosen = np.repeat(chosen & (held > 1), held)
            yield pa.RecordBatch.from_pydict({
                "meeting": pa.array(np.repeat(meeting, held)[chosen].view(np.int64)),
                "node": pa.array(nodes[chosen])})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        pairs = joining(pair for _, sets in groupby(rows, key=lambda row: row[0])
                        for pair in may_link((row[1:] for row in sets), percent))
        while some := list(islice(pairs, 100_000)):
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*some)], ["a", "b"])

    described = cut_lineage(keyed.mapInArrow(
        describe, "doc_id bigint, row_key bigint, key bigint, n_shingles bigint, node bigint, "
                  "bitmap binary, part int, grams binary, holders binary"))
    rows = described.where("part is null").select("doc_id", "row_key", "key", "n_shingles")
    meetings = (described.where("part is not null").select("part", "node", "grams", "holders")
                .repartition(1 << max(min(part_bits, 12), part_bits - 4), "part")
                .mapInArrow(meet, "meeting bigint, node bigint").distinct())
    bitmaps = described.where("bitmap is not null").select("node", "key", "n_shingles", "bitmap")
    clusters = connected_components(
        meetings.join(bitmaps, "node").select("meeting", "key", "n_shingles", "bitmap")
        .repartition("meeting").sortWithinPartitions("meeting", "key")
        .mapInArrow(compare, "a bigint, b bigint"))

    classes = rows.where("key is not null").groupBy("key").agg(
        F.min("row_key").alias("row_key"), F.count("*").alias("copies"),
        F.min("doc_id").alias("least_id"), F.min("n_shingles").alias("n_shingles"))
    clustered = clusters.withColumnRenamed("node", "key").join(classes, "key")
    blocks = clustered.groupBy("component").agg(F.ceil(F.greatest(
        F.count("*") / block, F.sum("n_shingles") / (500 * block))).cast("int").alias("blocks"))
    members = (clustered.join(blocks, "component").select(
                   "row_key", "key", "copies", "component", "blocks",
                   F.expr("cast(pmod(xxhash64(key), blocks) as int)").alias("own")))

    def find_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch, texts in text_batches(batches):
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("key", "copies", "component", "blocks", "own")),
                 pa.array([s.view(np.int64) for s in ngram_sets(texts, n, hasher)],
                          pa.list_(pa.int64()))],
                ["key", "copies", "component", "blocks", "own", "grams"])

    members = cut_lineage(members)
    clustered_texts = keyed.select("text", "row_key").where(among(members.select("row_key"))("row_key"))
    sets = clustered_texts.join(members, "row_key").mapInArrow(
        find_sets, "key bigint, copies bigint, component bigint, blocks int, own int, "
                   "grams array<bigint>")
    units = (sets.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .select("key", "copies", "grams",
                     F.xxhash64("component", F.least("own", "other"),
                                F.greatest("own", "other")).alias("unit"),
                     F.expr("own <> other").alias("crossed"),
                     F.expr("if(own < other, 0, 1)").alias("side")))

    def join_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in _by_unit(batches):
            distinct = np.unique(unit["key"].to_numpy(), return_index=True)[1]
            keys, linked, links = _join_unit(unit.take(distinct), percent)
            yield pa.RecordBatch.from_pydict({"key": keys, "linked": linked, "links": links})

    found = cut_lineage(
        units.withColumnRenamed("crossed", "across").repartition("unit")
        .sortWithinPartitions("unit")
        .mapInArrow(join_sets, "key bigint, linked bigint, links bigint"))
    joined = connected_components(found.select(F.col("key").alias("a"), F.col("linked").alias("b")))
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    named = (classes.join(joined.withColumnRenamed("node", "key"), "key", "left")
             .join(links, "key", "left")
             .withColumn("component", F.coalesce("component", "key")))
    names = named.groupBy("component").agg(
        F.min("least_id").alias("component_id"), F.min("row_key").alias("kept_key"))
    results = named.join(names, "component").select(
        "key", "component_id", "kept_key",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.join(results, "key", "left").select(
        "doc_id", "row_key", "n_shingles",
        F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(
            F.col("component_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce(F.col("row_key") == F.col("kept_key"), F.lit(True)).alias("kept"))


def one_of_each_component(docs: DataFrame, **options) -> DataFrame:
    """Keep one document of each component of :func:`ngram_components`.

    Columns stay as they are.  Documents without words all stay.
    """
    # most documents have no copy; only rows that may be one too many are shuffled
    rows = cut_lineage(ngram_components(docs, **options).where("n_links > 0").groupBy("row_key").agg(
        F.bool_or("kept").alias("kept")))
    linked = among(rows.select("row_key"))("row_key")
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_key"))
    judged = keyed.where(linked).join(rows, "row_key", "left")
    return keyed.where(~linked).select("row.*").unionByName(
        judged.where("kept").dropDuplicates(["row_key"]).select("row.*")).unionByName(
        judged.where("kept is null").select("row.*"))
