"""Packing of token pieces into sequences of a fixed length by cutting-stock column generation.

The lengths of all pieces form a histogram, and a pattern says how many pieces of each length
class share a sequence. A linear program over patterns covers the histogram with the fewest
sequences; new patterns come from a knapsack whose prices are the program's dual values. Only
the histogram reaches the driver. The rounded patterns become numbered slots, and every piece
takes the slot of its own number within its length class, which partition sums give without
gathering a class in one place.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelake.llm.arrow_text import text_slices
from tidelake.llm.storage import new_folder, stored
from tidelake.llm.token_ids import encode_texts

#: Length classes of a sequence: a piece counts as the next multiple of the capacity over this number.
CLASSES = 256
#: The program ends when it is within this share of the fewest sequences possible.
GAP = 1e-3


def _cut(batches: Iterable[pa.RecordBatch], tokenizer: str, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        ids, counts = encode_texts(batch.column("text"), tokenizer)
        ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
        counts = counts + 1
        pieces = -(-counts // capacity)
        doc = np.repeat(np.arange(len(counts)), pieces)
        start = (np.arange(len(doc)) - (np.cumsum(pieces) - pieces)[doc]) * capacity
        length = np.minimum(counts[doc] - start, capacity)
        ends = np.concatenate([[0], np.cumsum(length)])
        parts = pa.Array.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer((ends * 4).astype(np.int64)), pa.py_buffer(ids)])
        columns = [batch.column("doc_id").take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(counts[doc]), parts.cast(pa.binary())]
        yield pa.record_batch(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """The token ids of every document in pieces of at most ``capacity``.

    ``end_id`` ends each document; a null text is an empty one. ``start`` is the number of the
    document's ids before the piece, ``doc_tokens`` the number of all its ids, and ``ids`` the
    piece's own as little-endian unsigned 32-bit integers.
    """
    cut = functools.partial(_cut, tokenizer=tokenizer, end_id=end_id, capacity=capacity)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, "doc_id long, start long, length long, doc_tokens long, ids binary")


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The multiset of items of the highest total price that fits, by dynamic programming over room."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        best[room], last[room] = best[room - 1], -1
        fits = np.searchsorted(sizes, room, side="right")
        if fits:
            values = prices[:fits] + best[room - sizes[:fits]]
            k = int(values.argmax())
            if values[k] > best[room] + 1e-12:
                best[room], last[room] = values[k], k
    pattern, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            pattern[last[room]] += 1
            room -= sizes[last[room]]
    return best[capacity], pattern


def generate_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns, one in each row, and how often to use each, so that every demand is met.

    ``sizes`` is ascending and holds no size above ``capacity``. The uses are those of the linear
    program and need not be whole.
    """
    n = len(sizes)
    # Slightly uneven demands keep the simplex method from going round in circles.
    uneven = demand * (1 + 1e-6 * np.random.default_rng(0).random(n)) + 1e-6 * np.arange(1, n + 1) / n
    basis = np.diag(capacity // sizes).astype(float)
    cost = np.ones(n)
    inverse = np.diag(1 / (capacity // sizes))
    for _ in range(50 * n):
        uses = inverse @ uneven
        prices = cost @ inverse
        if prices.min() < -1e-9:  # too many pieces of a size cost nothing
            column, price = np.zeros(n), 0.0
            column[prices.argmin()] = -1
        else:
            value, pattern = best_pattern(prices, sizes, capacity)
            if value <= 1 + GAP:
                break
            column, price = pattern.astype(float), 1.0
        change = inverse @ column
        ratios = np.where(change > 1e-9, np.maximum(uses, 0) / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratios.argmin())
        basis[:, out], cost[out] = column, price
        row = inverse[out] / change[out]
        inverse = inverse - np.outer(change, row)
        inverse[out] = row
    patterns = cost > 0
    return basis.T[patterns].astype(np.int64), np.maximum(inverse @ demand, 0)[patterns]


def plan_sequences(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Whole numbers of patterns that together hold exactly the demand.

    Uses of the linear program are rounded down. What is left over, a few pieces for each
    pattern at most, is packed by repeatedly taking the pattern that fills a sequence best.
    """
    left, plan = demand.copy(), []
    patterns, uses = generate_patterns(sizes, demand.astype(float), capacity)
    for pattern, use in zip(patterns, np.floor(uses + 1e-6).astype(np.int64), strict=True):
        some = pattern > 0
        use = min(int(use), int((left[some] // pattern[some]).min()))
        if use:
            plan.append((pattern, use))
            left -= pattern * use
    while left.any():
        pattern, room = np.zeros_like(left), capacity
        for k in np.flatnonzero(left)[::-1]:
            pattern[k] = min(left[k], room // sizes[k])
            room -= pattern[k] * sizes[k]
        some = pattern > 0
        use = int((left[some] // pattern[some]).min())
        plan.append((pattern, use))
        left -= pattern * use
    return plan


def _slots(plan: list[tuple[np.ndarray, int]], sizes: np.ndarray) -> list[tuple]:
    """For each length class and pattern: the numbers of the pieces that go there, and to which sequences."""
    rows, first, taken = [], 0, np.zeros(len(sizes), np.int64)
    for pattern, use in plan:
        for k in np.flatnonzero(pattern):
            rows.append((int(sizes[k]), int(taken[k]), int(taken[k] + pattern[k] * use), int(pattern[k]), first))
            taken[k] += pattern[k] * use
        first += use
    return rows


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with the columns ``sequence_id`` and ``offset``.

    ``pieces`` needs ``doc_id``, ``start`` and ``length``, from 1 to ``capacity``. The pieces of
    a sequence fill it from offset 0 without gaps and hold ``capacity`` tokens together at most.
    Other columns are carried along, except that columns of the two new names are replaced. An
    empty table gives an empty table.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    unit = -(-capacity // CLASSES)
    added = pieces.select("*", F.ceil(F.col("length") / unit).cast("long").alias("_size"), F.spark_partition_id().alias("_part"))
    table = stored(added, new_folder(spark, "packing"), "pieces")

    counts = table.groupBy("_size", "_part").agg(F.count("*").alias("_count"))
    before = Window.partitionBy("_size").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("_size", "_part", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_base"))
    histogram = sorted(tuple(r) for r in counts.groupBy("_size").agg(F.sum("_count")).collect())
    sizes, demand = np.array(histogram, np.int64).reshape(-1, 2).T
    rows = _slots(plan_sequences(sizes, demand, capacity // unit), sizes) if len(sizes) else []

    slots = spark.createDataFrame(rows, "_size long, from long, to long, each long, first long")
    slots = slots.groupBy("_size").agg(F.sort_array(F.collect_list(F.struct("from", "to", "each", "first"))).alias("_slots"))
    within = Window.partitionBy("_size", "_part").orderBy("doc_id", "start")
    ranked = table.withColumn("_rank", F.row_number().over(within) - 1).join(bases, ["_size", "_part"])
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_base"))
    # At most CLASSES rows, with a slot for each pattern of the plan.
    placed = ranked.join(F.broadcast(slots), "_size").withColumn("_slot", F.filter("_slots", lambda s: F.col("_rank") < s["to"])[0])
    sequence = F.col("_slot.first") + F.floor((F.col("_rank") - F.col("_slot.from")) / F.col("_slot.each"))
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("_size"), "_rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("sequence_id", sequence.cast("long")).select(
        *pieces.columns, "sequence_id", F.coalesce(F.sum("length").over(earlier), F.lit(0)).cast("long").alias("offset"))
