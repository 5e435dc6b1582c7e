"""Similarity join of word n-gram sets by partitioning the universe of n-grams.

Two sets whose Jaccard similarity reaches the threshold differ in few n-grams, so when the n-grams
are hashed into more segments than that, one segment is the same in both sets. How many
differences are possible depends on size; so sets are joined in size bands, each with its own
number of segments, and a set near the edge of a band takes part in the one below too.

* A set is indexed by a subset of its segments: one more than it can have differences.
* N-grams that are frequent in the corpus have segments of their own, which come last. A set that
  has enough other n-grams isn't indexed by them, so common passages don't bring texts together.
* For the smallest sets single segments would say little. They are one segment,
  indexed together with every set that lacks one of its n-grams.

Sets that share a segment are candidates. Their texts, which take less room than their n-grams, are
brought together in blocks of a bounded size. There an index of each set's rarest n-grams finds the
pairs that can be similar, and these are verified exactly. Copies count as one set,
and a large group of near copies is first compared with a part of itself. Only what that
leaves unconnected is compared further, so no group is expanded into all its pairs.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelake.llm.arrow_text import hash_strings, mix, split_words, text_slices
from tidelake.llm.components import connected_components
from tidelake.llm.storage import new_folder, stored

WORDS = 5
#: Sets are linked when their intersection is at least this percentage of their union.
PERCENT = 80
#: An n-gram is frequent when it stands in this share of all documents. So there are at most
#: 1,000 times as many as a document has n-grams on average.
FREQUENT_SHARE = 0.001
#: The n-grams of a slice of text are counted from so many sightings on.
_LOCAL = 3
#: Differences fall on segments at random, so of many signatures similar sets share far more than
#: one: about two thirds. A set with at least ``MANY`` that shares less than one in ``LEAST_SHARED``
#: is no candidate; the chance that this loses a link is below one in a billion.
MANY, LEAST_SHARED = 64, 16
#: N-grams in a block that is compared as a whole.
BLOCK = 1 << 20
#: After so many sets of a block its largest group is known well enough.
_FIRST = 16
#: Bits of the filters that tasks get: 4 MB, whatever the input. A full filter lets everything pass.
_FILTER_BITS = 25

_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """For each text its distinct n-grams of words as ascending 64-bit hashes.

    A to Z are lower-cased. A text with fewer words is one n-gram; one without words has none.
    """
    words, counts = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    hashes = hash_strings(words)
    rolled = np.zeros(len(hashes), np.uint64)
    for k in range(WORDS):
        rolled[: max(len(hashes) - k, 0)] = rolled[: max(len(hashes) - k, 0)] * _ODD + mix(hashes[k:] + np.uint64(k))
    ends = np.cumsum(counts)
    sets = []
    for end, n in zip(ends.tolist(), counts.tolist(), strict=True):
        if n >= WORDS:
            sets.append(np.unique(mix(rolled[end - n : end - WORDS + 1])))
        else:
            short = np.full(min(n, 1), n, np.uint64)
            for k in range(end - n, end):
                short = mix(short * _ODD + hashes[k : k + 1])
            sets.append(short)
    return sets


def set_key(shingles: np.ndarray) -> int:
    """One signed 64-bit number for a whole set."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def signatures(shingles: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The hashes under which a set is indexed; ``frequent`` marks its frequent n-grams."""
    size = len(shingles)
    if size < 4:  # nothing but its copies is similar enough
        return np.zeros(0, np.uint64)
    band = size.bit_length() - 1
    found = []
    for b in (band, band - 1) if size * 4 <= 5 << band else (band,):
        tag = mix(np.array([b], np.uint64))
        if b < 2:
            continue
        if b == 2:
            mixed = mix(shingles)
            found.append(mix(np.append(mixed.sum() - mixed, mixed.sum()) + tag))
            continue
        # Two or so n-grams to a segment, but one each where sets are too small for that.
        segments = np.uint64((2 << b) * 5 // 12 if b >= 6 else 1 << 20)
        place = (shingles >> np.uint64(32)) * segments >> np.uint64(32)
        rare = ~frequent
        place = np.concatenate([place[rare], place[frequent] + segments])
        mixed = mix(np.concatenate([shingles[rare], shingles[frequent]]))
        starts = np.flatnonzero(np.diff(place, prepend=np.uint64(1 << 40)))
        sums = np.add.reduceat(mixed, starts) + place[starts] * _ODD
        found.append(mix(sums[: size // 4 + 1] + tag))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _frequent(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        sets = shingle_sets(batch.column("text"))
        values, counts = np.unique(np.concatenate(sets), return_counts=True)
        often = counts >= _LOCAL
        yield pa.record_batch([pa.array(values[often].view(np.int64)), pa.array(counts[often])], ["shingle", "n"])


def _marked(sets: list[np.ndarray], frequent: np.ndarray) -> list[np.ndarray]:
    flat = np.concatenate(sets)
    at = np.minimum(np.searchsorted(frequent, flat), max(len(frequent) - 1, 0))
    marks = frequent[at] == flat if len(frequent) else np.zeros(len(flat), bool)
    return np.split(marks, np.cumsum([len(s) for s in sets])[:-1])


def _sized(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        sets = shingle_sets(batch.column("text"))
        columns = [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([set_key(s) for s in sets], pa.int64())]
        yield pa.record_batch(columns, ["doc_id", "n_shingles", "set_key"])


def _index(batches: Iterable[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()
    for batch in text_slices(batches):
        sets = shingle_sets(batch.column("text"))
        keys, found = [], [np.zeros(0, np.uint64)]
        for shingles, often in zip(sets, _marked(sets, frequent), strict=True):
            key = set_key(shingles)
            # The copies that one task meets are indexed once.
            if key not in seen:
                seen.add(key)
                keys.append(key)
                found.append(signatures(shingles, often))
        if len(seen) > 1_000_000:
            seen.clear()
        repeated = np.repeat(np.array(keys, np.int64), [len(f) for f in found[1:]])
        yield pa.record_batch([pa.array(np.concatenate(found).view(np.int64)), pa.array(repeated)], ["signature", "set_key"])


def _bit_filter(values: DataFrame, column: str) -> np.ndarray:
    """A filter of fixed size that holds all values of a column of evenly spread 64-bit numbers."""
    word = F.shiftrightunsigned(F.col(column), 64 - _FILTER_BITS + 6).alias("word")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col(column).bitwiseAND(63).cast("int"))
    filled = np.zeros(1 << (_FILTER_BITS - 6), np.uint64)
    # At most one row for each word of the filter, fetched by a single job.
    rows = values.groupBy(word).agg(F.bit_or(bit).alias("bits")).toArrow()
    filled[rows.column("word").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return filled


def _passes(values: np.ndarray, filled: np.ndarray) -> np.ndarray:
    values = values.view(np.uint64)
    return (filled[values >> np.uint64(64 - _FILTER_BITS + 6)] >> (values & np.uint64(63))) & np.uint64(1) > 0


def _chosen(batches: Iterable[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in _passing(batches, wanted):
        for part in text_slices([batch]):
            keys = pa.array([set_key(s) for s in shingle_sets(part.column("text"))], pa.int64())
            yield pa.record_batch([part.column("doc_id"), keys, part.column("text")], ["doc_id", "set_key", "text"])


def linked_groups(sets: list[np.ndarray]) -> np.ndarray:
    """For each of ``sets``, none of them empty, the number of its group.

    Linked sets are in one group, and groups that share a set are one. Similar sets share one of
    their rarest n-grams: so many that the others are too few for a link. Only sets that do are compared.
    """
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    starts = ends - sizes
    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    owner = np.repeat(np.arange(len(sets)), sizes)
    codes = rank[codes]
    codes = codes[np.lexsort((codes, owner))]
    rarest = sizes - (PERCENT * sizes + 99) // 100 + 1
    leading = np.arange(len(codes)) - starts[owner] < rarest[owner]
    order = np.argsort(codes[leading], kind="stable")
    holders = owner[leading][order]
    begins = np.searchsorted(codes[leading][order], np.arange(len(counts) + 1))

    group, parts, largest = np.arange(len(sets)), len(sets), None
    inside = np.zeros(len(counts), bool)
    for x in range(len(sets)):
        if parts == 1:
            break
        if x == _FIRST:
            largest = np.bincount(group).argmax()
        # One group needn't look for links: every set outside it does.
        if largest is not None and group[x] == group[largest]:
            continue
        own = codes[starts[x] : ends[x]]
        others = np.unique(holders[_ranges(begins[own[: rarest[x]]], begins[own[: rarest[x]] + 1])])
        others = others[(group[others] != group[x]) & (100 * np.minimum(sizes[others], sizes[x]) >= PERCENT * np.maximum(sizes[others], sizes[x]))]
        if not len(others):
            continue
        inside[own] = True
        found = inside[codes[_ranges(starts[others], ends[others])]]
        both = np.add.reduceat(found, np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
        inside[own] = False
        linked = others[100 * both >= PERCENT * (sizes[x] + sizes[others] - both)]
        joined = np.unique(np.append(group[linked], group[x]))
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
            parts -= len(joined) - 1
    return group


def _ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` up to its ``last``, one range after the other."""
    counts = last - first
    ends = np.cumsum(counts)
    return np.arange(ends[-1]) + np.repeat(first - (ends - counts), counts)


def _compare(table: pa.Table) -> pa.Table:
    sets = [s for part in text_slices(table.select(["text"]).to_batches()) for s in shingle_sets(part.column("text"))]
    keys = table.column("set_key").to_numpy()
    _, first, inverse = np.unique(linked_groups(sets), return_index=True, return_inverse=True)
    roots = keys[first[inverse]]
    return pa.table({"a": keys[keys != roots], "b": roots[keys != roots]})


def _links(members: DataFrame, asking: DataFrame) -> DataFrame:
    """Compare all sets of each block and chunk."""
    return members.unionByName(asking).groupBy("block", "chunk").applyInArrow(_compare, "a long, b long")


def _passing(batches: Iterable[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.array(_passes(batch.column("place").to_numpy(zero_copy_only=False), wanted)))


def _only(texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``set_key`` is in ``chosen``, and a few others, without a shuffle."""
    place = F.xxhash64("set_key").alias("place")
    rows = texts.select("set_key", "block", "text", place)
    return rows.mapInArrow(functools.partial(_passing, wanted=_bit_filter(chosen.select(place), "place")), rows.schema)


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` names their group in :func:`near_copy_groups`.

    Rows without an id are kept.
    """
    named = near_copy_groups(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.where("doc_id is not null").join(named, "doc_id", "left_semi").select(*docs.columns).unionAll(docs.where("doc_id is null"))


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Documents are linked when the sets of their 5-word shingles have a Jaccard similarity of
    0.8 or more; ``component_id`` is the smallest id that links lead to. A null or empty text has no shingles
    and no links. Null ids stay null and never name a component unless it has no other.
    """
    spark, folder = docs.sparkSession, new_folder(docs.sparkSession, "near-copies")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    counted = docs.select("text").mapInArrow(_frequent, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    least = max(2.0 * _LOCAL, FREQUENT_SHARE * docs.count())
    frequent = counted.where(F.col("n") >= least).select("shingle").toPandas()["shingle"].to_numpy(np.int64)
    frequent = np.sort(frequent.view(np.uint64))
    sets = stored(docs.mapInArrow(_sized, "doc_id long, n_shingles long, set_key long"), folder, "sets")

    # Signatures of more than one set. They are shuffled once and only the shared ones are written.
    entries = docs.select("text").mapInArrow(functools.partial(_index, frequent=frequent), "signature long, set_key long")
    same = Window.partitionBy("signature")
    entries = entries.select("*", F.min("set_key").over(same).alias("first"), F.max("set_key").over(same).alias("last"))
    entries = stored(entries.where("first <> last").select("signature", "set_key", "first").distinct(), folder, "entries")

    # Sets that share signatures mostly get the same label, and so the same block.
    labels = entries.groupBy("set_key").agg(F.min("first").alias("label"), F.count("*").alias("hits"))
    owners = sets.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    # A set has a signature for every four n-grams, or more.
    enough = (F.col("n") < 4 * MANY) | (F.col("hits") * 4 * LEAST_SHARED >= F.col("n"))
    labels = stored(labels.join(owners, "set_key").where(enough).drop("hits"), folder, "labels")
    loads = labels.groupBy("label").agg(F.ceil(F.sum("n") / BLOCK).cast("long").alias("parts"), F.sum("n").alias("load"))
    bins = int((loads.agg(F.sum("load")).first()[0] or 0) // BLOCK * 2 + 12)
    part = F.when(F.col("set_key") == F.col("label"), 0).otherwise(F.pmod(F.xxhash64("set_key"), F.col("parts")))
    hub = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("label"), F.lit(bins))).otherwise(F.xxhash64("label", F.lit(0).cast("long")))
    own = F.when(F.col("parts") == 1, F.col("hub")).otherwise(F.xxhash64("label", part.cast("long")))
    placed = labels.join(loads, "label").withColumn("hub", hub).withColumn("block", own)
    placed = stored(placed.select("set_key", "doc_id", "n", "block", "hub", "parts"), folder, "blocks")

    wanted = _bit_filter(placed.select(F.xxhash64("doc_id").alias("place")), "place")
    found = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("place"))
    found = found.mapInArrow(functools.partial(_chosen, wanted=wanted), "doc_id long, set_key long, text string")
    texts = found.withColumnRenamed("doc_id", "id").join(placed, "set_key").where(F.col("id").eqNullSafe(F.col("doc_id")))
    texts = stored(texts.select("set_key", "block", "hub", "parts", "text"), folder, "texts")

    # A label of several blocks: the others are compared with its hub, in chunks that each get a copy of it.
    chunks = F.when((F.col("block") == F.col("hub")) & (F.col("parts") > 1), F.col("parts") - 1).otherwise(1)
    members = texts.select("block", F.explode(F.sequence(F.lit(1).cast("long"), chunks)).alias("chunk"), "set_key", "text")
    asking = texts.where("block <> hub").select(
        F.col("hub").alias("block"), (F.pmod(F.xxhash64("set_key"), F.col("parts") - 1) + 1).alias("chunk"), "set_key", "text")
    links = stored(_links(members, asking), folder, "first-links")
    groups = stored(connected_components(links), folder, "first-groups")

    # Signatures that sets of several blocks and several groups share.
    root = F.coalesce("root", "set_key").alias("root")
    grouped = placed.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left").select("set_key", "n", "block", "hub", root)
    rows = entries.select("signature", "set_key").join(grouped, "set_key").repartition("signature")
    ends = rows.groupBy("signature").agg(*(f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in ("block", "root")))
    mixed = ends.where("min_block <> max_block and min_root <> max_root").select("signature")
    mixed = stored(rows.join(mixed, "signature"), folder, "mixed")

    # What shares a signature with sets of another block and another group is compared with those.
    met = mixed.groupBy("signature", "block").agg(F.min("root").alias("low"), F.max("root").alias("high")).withColumnRenamed("block", "other")
    elsewhere = (F.col("other") != F.col("block")) & (F.col("other") != F.col("hub"))
    apart = (F.col("low") != F.col("root")) | (F.col("high") != F.col("root"))
    # Sets that are similar share far more than a sixteenth of the signatures that one of them has.
    enough = F.count("*") * 4 * LEAST_SHARED >= F.first("n")
    probes = mixed.join(met, "signature").where(elsewhere & apart).groupBy("set_key", "other")
    probes = stored(probes.agg(F.first("block").alias("own"), enough.alias("enough")).where("enough").select("set_key", "own", F.col("other").alias("block")), folder, "probes")
    if not probes.isEmpty():
        # If a set asks for a similar one, that one asks for it too. So one direction is enough, and the members
        # that matter are among the sets that ask.
        some = stored(_only(texts, probes).select("set_key", "block", "text"), folder, "asking")
        probes = probes.where("own < block").drop("own")
        # One row for each block.
        asked = F.broadcast(probes.groupBy("block").agg(F.ceil(F.count("*") / 2000).alias("chunks")))
        chunk = F.explode(F.sequence(F.lit(1).cast("long"), F.col("chunks"))).alias("chunk")
        members = some.join(asked, "block").select("block", chunk, "set_key", "text")
        chunk = (F.pmod(F.xxhash64("set_key"), F.col("chunks")) + 1).alias("chunk")
        asking = some.drop("block").join(probes.join(asked, "block"), "set_key").select("block", chunk, "set_key", "text")
        more = stored(_links(members, asking), folder, "more-links")
        groups = stored(connected_components(links.unionAll(more)), folder, "groups")

    keyed = sets.select("doc_id", "n_shingles", "set_key")
    of_set = owners.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left").select("set_key", "doc_id", root)
    smallest = of_set.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    components = stored(of_set.join(smallest, "root").select("set_key", "component_id"), folder, "components")
    alone = keyed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return keyed.where("n_shingles > 0").join(components, "set_key").select("doc_id", "n_shingles", "component_id").unionAll(alone)
