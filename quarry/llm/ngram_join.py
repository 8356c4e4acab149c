"""Find documents whose sets of word n-grams are alike, without comparing every pair.

Two sets of sizes a and b with a Jaccard similarity of t or more differ in at most
(1 - t) / (1 + t) * (a + b) members. So all possible members are dealt over more segments than
that, by hash: alike sets must agree in some segments. Sets of similar size form a band with its
own number of segments; a set is also entered in the band below if a smaller partner could be
there. A segment may allow one missing member: then it is entered whole and once without each of
its members, and counts for two. The cheapest mix is chosen for each band.

A set that meets others in fewer segments than a partner would need is dropped. The rest are
compared exactly. Of the sets in each segment, the one that meets most others is the centre, and
every set is first compared with the centre it meets most often. Sets that this leaves unconnected
to a centre are then compared with all that met the same centre, in blocks of limited size.
Documents with equal sets count as one set throughout.

That finds the groups. To count the links, all sets of a group are compared, or in a group of many
blocks all that met a common centre: alike sets share a segment, so they share its centre too. Of
several common centres the lowest one counts the pair. Tasks return sums per set, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected
from quarry.llm.filters import bit_filter, lets_through
from quarry.llm.frames import stored, with_key
from quarry.llm.words import mix, window_hashes, word_slices

WORDS = 5
PERCENT = 80
BAND = 1.5
#: For the choice of segments: the share of members that many sets have, and how many those are.
COMMON, MANY = 0.1, 1000
#: Sets compared with each other in one task at a time.
BLOCK = 2000
#: Members that the sets of a block have together, so that blocks of long texts fit in memory.
BLOCK_MEMBERS = 4_000_000
#: Fewest and most 64-bit words of a sketch. It has a bit for every two members or more, up to sets of
#: 65,536 members; larger ones are told apart less well before they are compared exactly.
SKETCH, LONGEST_SKETCH = 32, 512
#: Segments are named by 48 bits, which keeps the largest shuffle small. A chance meeting costs a
#: comparison and nothing else.
NAME_BITS = np.uint64((1 << 48) - 1)


def _most_different(size: int) -> int:
    """Most members in which a set of this size and an alike one differ."""
    partner = size * 100 // PERCENT
    return (100 - PERCENT) * (size + partner) // (100 + PERCENT)


@lru_cache(None)
def _segments(band: int) -> tuple[int, int, int, int]:
    """Lowest and highest set size of a band, its number of segments, and how many of them allow
    one missing member."""
    low, high = int(np.ceil(BAND**band)), int(np.ceil(BAND ** (band + 1))) - 1
    units = _most_different(high) + 1
    units += 1 + units // 5
    middle = (low + high) / 2

    def cost(loose: int) -> float:
        each = middle / (units - loose)
        return ((units - 2 * loose) * (1 + MANY * COMMON**each)
                + loose * (1 + each) * (1 + MANY * COMMON ** max(each - 1, 0)))

    loose = min(range(units // 2 + 1), key=cost) if units <= 64 else 0
    return low, high, units - loose, loose


def _band(size: int) -> int:
    band = int(np.log(size) / np.log(BAND))
    while _segments(band)[1] < size:
        band += 1
    while _segments(band)[0] > size:
        band -= 1
    return band


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted hashes of the distinct n-grams of each text; a shorter text is one n-gram."""
    for w in word_slices(texts, lower=True):
        grams = window_hashes(w.hashes, WORDS)
        for a, b in zip(w.rows[:-1].tolist(), w.rows[1:].tolist()):
            if b - a >= WORDS:
                yield np.unique(grams[a:b - WORDS + 1])
            else:
                yield window_hashes(w.hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64)


def _name(members: np.ndarray) -> int:
    """One 64-bit name for a set."""
    with np.errstate(over="ignore"):
        return int(mix(np.array([members.sum() + np.uint64(len(members))], np.uint64)).view(np.int64)[0])


def _entries_of(members: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Where a set is entered in a band: segment contents as hashes, what each counts for, and
    how much a partner must share at least."""
    _, _, count, loose = _segments(band)
    segment = ((members >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)
    ends = np.searchsorted(segment, np.arange(count + 1))
    scrambled = mix(members)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(scrambled)))
    content = total[ends[1:]] - total[ends[:-1]]
    sizes = np.diff(ends)
    weight = np.where(np.arange(count) < loose, 2, 1)
    need = count + loose - _most_different(len(members)) - int(weight[sizes < weight].sum())
    where, what, worth = np.arange(count), content, weight
    if loose:
        own = segment[:ends[loose]]
        where = np.concatenate((where, own))
        what = np.concatenate((what, content[own] - scrambled[:ends[loose]]))
        worth = np.concatenate((worth, np.full(len(own), 2)))
    if need > 0:  # segments without members would bring together all kinds of sets
        full = what != 0
        where, what, worth = where[full], what[full], worth[full]
    place = np.uint64(band << 32) + where.astype(np.uint64)
    return mix(what + mix(place + np.uint64(1))) & NAME_BITS, worth, max(need, 1)


def _sketch(members: np.ndarray) -> bytes:
    """Bits that members turn by their hash: two sketches differ in no more bits than the sets
    differ in members. Longer sketches can be folded to the length of shorter ones."""
    bits = min(max(SKETCH * 64, 1 << len(members).bit_length() >> 1), LONGEST_SKETCH * 64)
    turned = np.bincount((members & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(turned.astype(np.uint8)).tobytes()


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, name and sketch of each document's set."""
    for batch in batches:
        sizes, names, sketches = [], [], []
        for members in shingle_sets(batch["text"]):
            sizes.append(len(members))
            names.append(_name(members) if len(members) else None)
            sketches.append(_sketch(members))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["key"], pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), pa.array(sketches, pa.binary())],
            ["doc_id", "key", "size", "name", "sketch"])


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All entries of the sets of a task; copies within the task are entered once."""
    seen: set[int] = set()
    for batch in batches:
        rows: list[tuple] = []
        held = 0
        for members in shingle_sets(batch["text"]):
            name = _name(members) if len(members) else None
            if name is None or name in seen:
                continue
            seen.add(name)
            band = _band(len(members))
            bands = [band]
            if band and len(members) * PERCENT <= _segments(band - 1)[1] * 100:
                bands.append(band - 1)
            for b in bands:
                what, worth, need = _entries_of(members, b)
                rows.append((what, name, np.int64(b) << 32 | np.int64(need) << 2 | worth))
                held += len(what)
            if held > 1_000_000:
                yield _entry_batch(rows)
                rows, held = [], 0
        if rows:
            yield _entry_batch(rows)


def _entry_batch(rows: list[tuple]) -> pa.RecordBatch:
    sizes = [len(r[0]) for r in rows]
    return pa.RecordBatch.from_arrays([
        pa.array(np.concatenate([r[0] for r in rows]).view(np.int64)), pa.array(np.repeat([r[1] for r in rows], sizes)),
        pa.array(np.concatenate([r[2] for r in rows]))], ["segment", "name", "rule"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries, sorted by segment and name, whose segment holds another name too."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch[c].to_numpy() for c in ("segment", "name", "rule")]
        before = 0
        if last is not None:
            before = last[3]
            columns = [np.concatenate((a, b)) for a, b in zip(last[:3], columns)]
        segment, name, _ = columns
        meets = (segment[1:] == segment[:-1]) & (name[1:] != name[:-1])
        keep = np.zeros(len(segment), bool)
        keep[0] = before
        keep[1:] = meets
        keep[:-1] |= meets
        last = (*[c[-1:] for c in columns], keep[-1])
        yield pa.RecordBatch.from_arrays([pa.array(c[:-1][keep[:-1]]) for c in columns], ["segment", "name", "rule"])
    if last is not None and last[3]:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in last[:3]], ["segment", "name", "rule"])


def _differ(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).sum(-1, dtype=np.int64)


def _may_be_alike(size_a, size_b, differing) -> np.ndarray:
    return (100 + PERCENT) * differing <= (100 - PERCENT) * (size_a + size_b)


def _lengths(sketches: np.ndarray) -> np.ndarray:
    """64-bit words of each sketch."""
    return np.array([len(s) // 8 for s in sketches], np.int64)


def _folded(sketches: np.ndarray, words: int) -> np.ndarray:
    """Sketches of ``words`` words or more, all brought to that length."""
    out = np.zeros((len(sketches), words), np.uint64)
    lengths = _lengths(sketches)
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        parts = np.frombuffer(b"".join(sketches[at]), np.uint64).reshape(len(at), -1, words)
        out[at] = np.bitwise_xor.reduce(parts, axis=1)
    return out


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose sketches do not rule them out."""
    for batch in batches:
        if batch.num_rows:
            one, other = (batch[c].to_numpy(zero_copy_only=False) for c in ("sketch", "other_sketch"))
            shorter = np.minimum(_lengths(one), _lengths(other))
            differing = np.zeros(len(one), np.int64)
            for words in np.unique(shorter):
                at = np.flatnonzero(shorter == words)
                differing[at] = _differ(_folded(one[at], words), _folded(other[at], words))
            good = _may_be_alike(batch["size"].to_numpy(), batch["other_size"].to_numpy(), differing)
            yield batch.select(["name", "other", "shared"]).filter(pa.array(good))


def _likely_in_block(table: pa.Table) -> pa.Table:
    """Pairs of a block that are not connected yet and that their sketches do not rule out."""
    names, groups, sizes = (table[c].to_numpy() for c in ("name", "component", "size"))
    sketches = table["sketch"].to_numpy()
    lengths = _lengths(sketches)
    rows = {words: np.flatnonzero(lengths >= words) for words in np.unique(lengths)}
    folded = {words: _folded(sketches[at], words) for words, at in rows.items()}
    asks = table["asks"].to_numpy(zero_copy_only=False)
    targets = np.flatnonzero(~asks)
    left, right = [], []
    for i in np.flatnonzero(asks):
        near = targets[(groups[targets] != groups[i]) & _may_be_alike(sizes[i], sizes[targets], abs(sizes[targets] - sizes[i]))]
        shorter = np.minimum(lengths[near], lengths[i])
        for words in np.unique(shorter):
            at = near[shorter == words]
            own, others = (folded[words][np.searchsorted(rows[words], x)] for x in (i, at))
            at = at[_may_be_alike(sizes[i], sizes[at], _differ(own, others))]
            left.append(np.full(len(at), names[i]))
            right.append(names[at])
    both = lambda parts: pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int64), pa.int64())
    return pa.table({"name": both(left), "other": both(right)})


def _members(asked: np.ndarray):
    """Name and members of the sets whose documents the filter lets through."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            through = pa.array(lets_through(asked, batch["key"].to_numpy()))
            sets = [s for s in shingle_sets(batch["text"].filter(through)) if len(s)]
            ends = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
            flat = np.concatenate(sets).view(np.int64) if sets else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([_name(s) for s in sets], pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                ["name", "members"])
    return run


def _alike(pairs: DataFrame, names: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``name, other`` whose sets are alike, compared member by member.

    Members are worked out anew from the texts, only where a filter says so, which saves
    shuffling texts or keeping the members of all sets.
    """
    def members(side: str, column: str) -> DataFrame:
        wanted = names.join(pairs.select(F.col(side).alias("name")).distinct(), "name", "left_semi")
        return texts.select("key", "text").mapInArrow(
            _members(bit_filter(wanted.select("key"))), f"{side} long, {column} array<long>")
    common = F.size(F.array_intersect("members", "others"))
    return pairs.join(members("name", "members"), "name").join(members("other", "others"), "other").where(
        100 * common >= PERCENT * (F.size("members") + F.size("others") - common)).select("name", "other").distinct()


def _candidates(texts: DataFrame) -> DataFrame:
    """Per segment that several sets share, each of them with the one that meets most others, and
    in how many segments it does so."""
    entries = texts.select("text").mapInArrow(_entries, "segment long, name long, rule long")
    shared = stored(entries.repartition("segment").sortWithinPartitions("segment", "name").mapInArrow(
        _shared, "segment long, name long, rule long"))
    # A set is entered in one band or in two neighbouring ones, so one of an even and one of an odd number.
    band, need, worth = F.shiftright("rule", 32), F.shiftright("rule", 2).bitwiseAND((1 << 30) - 1), F.col("rule").bitwiseAND(3)
    in_band = [(F.sum(F.when(band % 2 == odd, worth)), F.max(F.when(band % 2 == odd, need))) for odd in (0, 1)]
    n = sum(F.when(found >= least, found).otherwise(0) for found, least in in_band)
    enough = shared.groupBy("name").agg(n.alias("n")).where("n > 0")
    met = shared.select("segment", "name").join(enough, "name")
    # Equal numbers are told apart by the name, so that a repeated task finds the same centre.
    rank = F.shiftleft(F.least("n", F.lit((1 << 23) - 1)), 40).bitwiseOR(F.col("name").bitwiseAND((1 << 40) - 1))
    centre = met.groupBy("segment").agg(F.max_by("name", rank).alias("other"))
    return met.join(centre, "segment").where("name != other").groupBy("name", "other").agg(F.count("*").alias("shared"))


def _in_common(lists: pa.ChunkedArray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many values each list of ``left`` has in common with each of ``right``."""
    lists = lists.combine_chunks()
    row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    _, value, times = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    several = times[value] > 1
    row, value = row[several], (np.cumsum(times > 1) - 1)[value[several]]
    order = np.argsort(value, kind="stable")
    row, value = row[order], value[order]
    common = np.zeros((len(left), len(right)), np.float32)
    step = 2048
    for first in range(0, int(value[-1]) + 1 if len(value) else 0, step):
        part = slice(*np.searchsorted(value, (first, first + step)))
        has = np.zeros((len(lists), step), np.float32)
        has[row[part], value[part] - first] = 1
        common += has[left] @ has[right].T
    return common.astype(np.int64)


def _links_in_block(table: pa.Table) -> pa.Table:
    """Number of links of each set to others of the block that share no lower centre with it."""
    names, block, i, j = (table[c].to_numpy() for c in ("name", "block", "i", "j"))
    left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
    sizes = np.diff(table["members"].combine_chunks().offsets.to_numpy())
    common = _in_common(table["members"], left, right)
    alike = 100 * common >= PERCENT * (sizes[left][:, None] + sizes[right] - common)
    alike &= _in_common(table["lower"], left, right) == 0
    if i[0] == j[0]:
        np.fill_diagonal(alike, False)
        return pa.table({"name": names, "links": alike.sum(1)})
    return pa.table({"name": np.concatenate((names[left], names[right])), "links": np.concatenate((alike.sum(1), alike.sum(0)))})


def _link_counts(met: DataFrame, groups: DataFrame, names: DataFrame, texts: DataFrame) -> DataFrame:
    """``_name`` of every set that is alike to others, and to how many (``links``)."""
    around = met.select("name", F.col("other").alias("centre")).union(met.select("other", "other").distinct())
    centres = around.groupBy("name").agg(F.sort_array(F.collect_set("centre")).alias("centres"))
    linked = stored(centres.join(groups, F.col("name") == F.col("node")).join(names.select("name", "key", "size"), "name").select(
        "name", "key", "size", "component", "centres"))
    blocks = F.least(F.count("*"), F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("size") / BLOCK_MEMBERS))).cast("int")
    # A set goes to every block of its group or to each of its centres, whichever is less.
    by_centre = linked.groupBy("component").agg((blocks > F.avg(F.size("centres"))).alias("by_centre"))
    grouped = linked.join(by_centre, "component").withColumn(
        "centres", F.when(F.col("by_centre"), F.col("centres")).otherwise(F.array("component"))).select(
        "name", "size", "component", F.posexplode("centres").alias("at", "centre"), "centres").select(
        "name", "size", "component", "centre", F.slice("centres", F.lit(1), F.col("at")).alias("lower"))
    blocks = grouped.groupBy("centre", "component").agg(F.count("*").alias("sets"), blocks.alias("blocks")).where("sets > 1").drop("sets")
    block = F.pmod(F.xxhash64("name"), F.col("blocks")).cast("int")
    places = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(
        F.least(k, "block").alias("i"), F.greatest(k, "block").alias("j")))
    placed = grouped.join(blocks, ["centre", "component"]).withColumn("block", block).select(
        "name", "centre", "component", "lower", "block", F.inline(places))
    members = texts.select("key", "text").mapInArrow(
        _members(bit_filter(linked.select("key"))), "name long, members array<long>").dropDuplicates(["name"])
    counted = placed.join(members, "name").groupBy("centre", "component", "i", "j").applyInArrow(_links_in_block, "name long, links long")
    return counted.groupBy(F.col("name").alias("_name")).agg(F.sum("links").alias("links"))


def grouped_documents(docs: DataFrame, with_links: bool = False) -> DataFrame:
    """``doc_id, key, size`` of every document's n-gram set and the ``group`` it belongs to (null
    without n-grams); ``with_links`` adds to how many different sets it is alike (``n_links``)."""
    texts = with_key(docs)
    sets = stored(texts.mapInArrow(_sets, "doc_id long, key long, size long, name long, sketch binary"))
    names = sets.where("name is not null").groupBy("name").agg(F.min("key").alias("key"))
    names = stored(sets.drop("doc_id").join(names, ["name", "key"]).dropDuplicates(["name", "key"]))
    other = names.select(F.col("name").alias("other"), F.col("size").alias("other_size"), F.col("sketch").alias("other_sketch"))
    met = stored(_candidates(texts))
    pairs = stored(met.join(names.drop("key"), "name").join(other, "other").mapInArrow(
        _likely, "name long, other long, shared long").groupBy("name").agg(F.max_by("other", "shared").alias("other")))

    links = stored(_alike(pairs, names, texts))
    groups = connected(links)

    around = met.select(F.col("other").alias("centre"), "name").union(met.select("other", "other").distinct())
    group = F.coalesce("component", "name")
    around = around.join(groups, F.col("name") == F.col("node"), "left").select("centre", "name", group.alias("component"))
    blocks = around.groupBy("centre").agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.min("component").alias("low"), F.max("component").alias("high"),
        F.max(F.when(F.col("centre") == F.col("name"), F.col("component"))).alias("own")).where("low < high")
    around = stored(around.join(blocks, "centre").select("centre", "name", "component", "own", "blocks"))
    block, every = F.pmod(F.xxhash64("name"), F.col("blocks")).cast("int"), F.sequence(F.lit(0), F.col("blocks") - 1)
    asked = F.transform(every, lambda i: F.struct(F.lit(False).alias("asks"), i.alias("i"), block.alias("j")))
    asking = F.transform(every, lambda j: F.struct(F.lit(True).alias("asks"), block.alias("i"), j.alias("j")))
    places = F.when(F.col("component") != F.col("own"), F.concat(asked, asking)).otherwise(asked)
    around = around.join(names.drop("key"), "name").select("centre", "name", "component", "size", "sketch", F.inline(places))
    more = around.groupBy("centre", "i", "j").applyInArrow(_likely_in_block, "name long, other long")
    more = stored(more.select(F.least("name", "other").alias("name"), F.greatest("name", "other").alias("other")).distinct())
    links = stored(links.union(_alike(more, names, texts)))
    groups = connected(links)

    grouped = sets.drop("sketch").join(groups, F.col("name") == F.col("node"), "left")
    columns = ["doc_id", "key", "size", group.alias("group")]
    if with_links:
        grouped = grouped.join(_link_counts(met, groups, names, texts), F.col("name") == F.col("_name"), "left")
        columns.append(F.coalesce("links", F.lit(0)).alias("n_links"))
    return grouped.select(*columns)


def similar_classes(docs: DataFrame) -> DataFrame:
    """Per document the size of its n-gram set (``n_shingles``), the smallest ``doc_id`` it is
    linked with over any number of links (``component_id``), and its number of links to different
    sets (``n_links``).

    Documents link when their sets of five-word n-grams, A-Z read as lower case, are alike to 80 %
    or more. Null and empty texts have no n-grams and stand alone. A null id never names a group
    unless all ids in it are null.
    """
    grouped = grouped_documents(docs, with_links=True)
    lowest = grouped.where("group is not null").groupBy(F.col("group").alias("_group")).agg(F.min("doc_id").alias("lowest"))
    return grouped.join(lowest, F.col("group") == F.col("_group"), "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("lowest", "doc_id").alias("component_id"), "n_links")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents, all columns, with only the one of lowest ``doc_id`` left of every group of
    alike ones. Documents without n-grams stay; rows repeated with id and text become one."""
    grouped = grouped_documents(docs)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first")
    keys = grouped.where("group is not null").groupBy("group").agg(first).select(F.col("first.key").alias("key"))
    keys = keys.union(grouped.where("group is null").select("key")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"))
    return rows.join(keys, "key").dropDuplicates(["key"]).select("row.*")
