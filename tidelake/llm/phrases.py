"""Phrases of two or three words that occur together more often than their parts would suggest.

Each shard of texts becomes a weighted acyclic automaton: its paths are the runs of one to three
words found in the shard, sorted, with a new state wherever a run leaves the path of the one
before it, and the weight of a path is the number of its occurrences. The automata are cut by
ranges of their prefixes, and the parts of one range are united across all shards, adding up the
weights. Phrases frequent enough then look up the counts of their own parts, which is the
composition of the parts' paths with the united automata, as joins in Spark.

Memory is bounded: a task holds the automata of one shard or of one range, and there are as many
ranges as the size of the texts calls for.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelake.llm.arrow_text import hash_strings, mix, text_slices
from tidelake.llm.storage import new_folder, stored

#: Bytes of text in a shard, and bytes of text that one range of prefixes stands for.
SHARD_BYTES = 16 << 20
RANGE_BYTES = 32 << 20
#: Words of a shard that are numbered together, so that three numbers fit into 63 bits.
BLOCK_WORDS = (1 << 21) - 4

NO_LANGUAGE = "und"

_BREAK, _SPACE = 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8)] = _BREAK
_KIND[np.frombuffer(b" \t", np.uint8)] = _SPACE
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` with A-Z lower-cased, and the number of the piece that each lies in."""
    one = pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), pc.fill_null(texts, ""))
    data = _LOWER[np.frombuffer(pc.binary_join(one, "\n")[0].as_buffer(), np.uint8)]
    kind = _KIND[data]
    inside = kind == 0
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    pieces = np.cumsum(kind == _BREAK, dtype=np.int32)[starts]
    offsets = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(ends - starts, out=offsets[1:])
    return pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])]), pieces


class CountAutomaton:
    """Runs of one to three words and their counts.

    ``words`` labels the transitions, by numbers from 1. A state after two transitions is the pair
    ``first``, ``second``; it has ``fan`` transitions in ``third``, each with its ``weight``. A 0 ends a path early.
    A path of one word carries all occurrences of the word, any other those of just this path.
    """

    def __init__(self, words: pa.Array, first: np.ndarray, second: np.ndarray, fan: np.ndarray, third: np.ndarray, weight: np.ndarray):
        self.words, self.first, self.second, self.fan, self.third, self.weight = words, first, second, fan, third, weight

    @classmethod
    def of_words(cls, words: pa.Array, pieces: np.ndarray, n_starts: int) -> CountAutomaton:
        """The automaton of the runs that start at the first ``n_starts`` words; a run never leaves its piece."""
        coded = words.dictionary_encode()
        codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64) + 1
        second, third = np.zeros_like(codes), np.zeros_like(codes)
        second[:-1] = np.where(pieces[:-1] == pieces[1:], codes[1:], 0)
        third[:-2] = np.where(pieces[:-2] == pieces[2:], codes[2:], 0)
        codes, second, third = codes[:n_starts], second[:n_starts], third[:n_starts]
        runs = (codes << 42 | second << 21 | third)[second > 0]
        return cls.of_sorted_runs(coded.dictionary, np.sort(np.concatenate([codes << 42, runs])))

    @classmethod
    def of_sorted_runs(cls, words: pa.Array, runs: np.ndarray) -> CountAutomaton:
        """Follow sorted runs, three packed numbers each; one that leaves the path of the last opens new states."""
        paths = np.flatnonzero(np.diff(runs, prepend=-1))
        weight = np.diff(paths, append=len(runs))
        keys = runs[paths]
        states = np.flatnonzero(np.diff(keys >> 21, prepend=-1))
        low = (1 << 21) - 1
        return cls(words, keys[states] >> 42, keys[states] >> 21 & low, np.diff(states, append=len(keys)), keys & low, weight)

    def parts(self, n_ranges: int) -> Iterator[tuple[int, CountAutomaton]]:
        """The automaton cut into ranges of the hashed prefix of two words; empty ones are left out."""
        hashes = np.concatenate([np.zeros(1, np.uint64), hash_strings(self.words)])
        prefix = mix(hashes[self.first] * np.uint64(3) + hashes[self.second])
        part = (prefix % np.uint64(n_ranges)).astype(np.int64)
        order, starts = np.argsort(part, kind="stable"), np.cumsum(self.fan) - self.fan
        for states in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
            if len(states):
                fan = self.fan[states]
                ends = np.cumsum(fan)
                transitions = np.repeat(starts[states] - ends + fan, fan) + np.arange(ends[-1])
                yield int(part[states[0]]), self._with_own_words(self.first[states], self.second[states], fan, self.third[transitions], self.weight[transitions])

    def _with_own_words(self, first, second, fan, third, weight) -> CountAutomaton:
        used = np.zeros(len(self.words) + 1, bool)
        for labels in (first, second, third):
            used[labels] = True
        used[0] = False
        new = np.cumsum(used)
        new[0] = 0
        return CountAutomaton(self.words.take(pa.array(np.flatnonzero(used) - 1)), new[first], new[second], fan, new[third], weight)

    @classmethod
    def union(cls, automata: list[CountAutomaton]) -> CountAutomaton:
        """One automaton with all paths of ``automata``; the weights of a path add up."""
        coded = pa.concat_arrays([a.words for a in automata]).dictionary_encode()
        codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64) + 1
        ends = np.cumsum([len(a.words) for a in automata])
        maps = [np.concatenate([[0], codes[end - len(a.words):end]]) for a, end in zip(automata, ends)]
        size = len(coded.dictionary) + 1
        prefixes = np.concatenate([m[a.first] * size + m[a.second] for a, m in zip(automata, maps)])
        prefixes, state = np.unique(prefixes, return_inverse=True)
        paths = np.repeat(state, np.concatenate([a.fan for a in automata])) * size
        paths += np.concatenate([m[a.third] for a, m in zip(automata, maps)])
        order = np.argsort(paths)
        paths = paths[order]
        starts = np.flatnonzero(np.diff(paths, prepend=-1))
        weight = np.add.reduceat(np.concatenate([a.weight for a in automata])[order], starts)
        paths = paths[starts]
        fan = np.bincount(paths // size, minlength=len(prefixes))
        return cls(coded.dictionary, prefixes // size, prefixes % size, fan, paths % size, weight)

    def counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Every run in the automaton, as three columns of word numbers, and how often it occurs."""
        # A state's own run occurs as often as all paths through it.
        through = np.add.reduceat(self.weight, np.cumsum(self.fan) - self.fan)
        longer = self.third > 0
        first, second = (np.concatenate([x, np.repeat(x, self.fan)[longer]]) for x in (self.first, self.second))
        third = np.concatenate([np.zeros_like(self.first), self.third[longer]])
        return first, second, third, np.concatenate([through, self.weight[longer]])

    def to_bytes(self) -> bytes:
        columns = {name: pa.array(getattr(self, name), pa.int64() if name == "weight" else pa.int32()) for name in ("first", "second", "fan", "third", "weight")}
        lists = {name: pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for name, c in {"words": self.words, **columns}.items()}
        row, sink = pa.RecordBatch.from_pydict(lists), pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, row.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_batch(row)
        return sink.getvalue().to_pybytes()

    @classmethod
    def from_bytes(cls, data: bytes | pa.Buffer) -> CountAutomaton:
        row = pa.ipc.open_stream(data).read_next_batch()
        words, *columns = (column.values for column in row.columns)
        return cls(words, *(c.to_numpy(zero_copy_only=False).astype(np.int64) for c in columns))


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, size = [], 0
    for rows in text_slices(batches):
        held.append(rows)
        size += rows.nbytes
        if size >= SHARD_BYTES:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _automata(n_ranges: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            for lang in pc.unique(shard["lang"]).to_pylist():
                texts = shard.filter(pc.equal(shard["lang"], lang))["text"]
                words, pieces = words_of(pa.concat_arrays(texts.chunks))
                for start in range(0, len(words), BLOCK_WORDS):
                    yield from _block(lang, words, pieces, start, n_ranges)

    return run


def _block(lang: str, words: pa.Array, pieces: np.ndarray, start: int, n_ranges: int) -> Iterator[pa.RecordBatch]:
    """The automata of the runs that start in a block of words; they may end in the two words after it."""
    around = slice(start, start + BLOCK_WORDS + 2)
    for part, automaton in CountAutomaton.of_words(words[around], pieces[around], BLOCK_WORDS).parts(n_ranges):
        yield pa.RecordBatch.from_pydict({"lang": [lang], "part": pa.array([part], pa.int32()), "automaton": pa.array([automaton.to_bytes()], pa.binary())})


def _frequent(min_count: int):
    def run(keys: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        united = CountAutomaton.union([CountAutomaton.from_bytes(a.as_buffer()) for a in table["automaton"]])
        first, second, third, count = united.counts()
        n_words = count[second == 0].sum()
        often = count >= min_count
        labels = pa.concat_arrays([pa.array([None], pa.string()), united.words])
        columns = [labels.take(pa.array(x[often])) for x in (first, second, third)]
        phrases = pc.binary_join_element_wise(*columns, " ", null_handling="skip")
        lengths = 1 + (second[often] > 0) + (third[often] > 0)
        # A row without a phrase carries the number of all words, rare ones too.
        return pa.table({
            "lang": pa.array([keys[0].as_py()] * (len(phrases) + 1), pa.string()),
            "phrase": pa.concat_arrays([phrases, pa.array([None], pa.string())]),
            "n_words": pa.array(np.append(lengths, 0), pa.int32()),
            "count": pa.array(np.append(count[often], n_words), pa.int64()),
        })

    return run


def phrase_counts(docs: DataFrame, min_count: int = 10) -> DataFrame:
    """``lang``, ``phrase``, ``n_words`` and ``count`` of every run of one to three words found ``min_count`` times or more.

    ``docs`` needs ``text`` and ``lang``. Rows without a phrase add up to the number of words of the language.
    """
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    automata = texts.mapInArrow(_automata(n_bytes // RANGE_BYTES + 1), "lang string, part int, automaton binary")
    return automata.groupBy("lang", "part").applyInArrow(_frequent(min_count), "lang string, phrase string, n_words int, count long")


def score_phrases(counts: DataFrame, covered_percent: int = 50) -> DataFrame:
    """``lang``, ``phrase``, ``a``, ``l``, ``r`` and ``score`` of the phrases in ``counts`` of two or three words.

    A phrase is cut in two where that scores lowest: the square of its count ``a`` over the product of the
    counts ``l`` and ``r`` of both parts, in millionths. A phrase inside a longer one that has at least
    ``covered_percent`` of its count is left out. Products are decimals of 38 digits, so scores are exact.
    """
    known = counts.where("phrase IS NOT NULL").select("lang", "phrase", "n_words", F.col("count").alias("a"))
    phrases = known.where("n_words > 1")
    longer = phrases.where("n_words = 3").select("lang", "a", F.explode(F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))).alias("phrase"))
    covered = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longest"))
    free = phrases.join(covered, ["lang", "phrase"], "left").where(f"longest IS NULL OR 100 * longest < {covered_percent} * a")
    cuts = free.select("lang", "phrase", "a", "n_words", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - n_words)")})
    sides = [known.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)) for side, name in (("left", "l"), ("right", "r"))]
    cuts = cuts.join(sides[0], ["lang", "left"]).join(sides[1], ["lang", "right"])
    score = F.expr("(CAST(1000000 AS DECIMAL(7, 0)) * (CAST(a AS DECIMAL(15, 0)) * CAST(a AS DECIMAL(15, 0)))) DIV (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))")
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.cast("long").alias("score"), "k", "l", "r")).alias("cut"))
    return lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def top_phrases(docs: DataFrame, limit: int = 2000, min_count: int = 10, covered_percent: int = 50) -> DataFrame:
    """The ``limit`` best phrases of every language, ranked from 1.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored. Texts are split into pieces at ``.,;:!?`` and line
    ends, and pieces into words at spaces and tabs. Documents without text add nothing, those without a language count as
    ``und``, and repeated rows count each time. Equal scores rank by count, then by phrase. No texts give no rows.
    """
    counts = stored(phrase_counts(docs, min_count), new_folder(docs.sparkSession, "phrases"), "counts")
    totals = counts.where("phrase IS NULL").groupBy("lang").agg(F.sum("count").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = score_phrases(counts, covered_percent).withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= limit)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
