"""Encoding and decoding with a SentencePiece byte-pair model, many texts at once.

The distinct words of a batch of texts are joined to one text, whose suffixes are sorted. A binary
search finds for every piece of the model the range of suffixes that begin with it, which is every
place where it stands. Each is an edge from its start to its end. The edges are sorted by where they
end in their word and relaxed from left to right, those of all words together: the piece that ends
the encoding of a prefix is the one that the model's merges leave standing next to the last piece
before it. That gives the ids the model's own merging would give.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidelake.llm.arrow_text import mix, text_slices

SPACE = "▁"
_CUT = "\U000F5EA2"
#: Words whose ids a worker process remembers, and the characters that are indexed at once.
CACHED_WORDS, INDEXED = 300_000, 1 << 20
#: The first characters of words, whose edges are relaxed for all words at once. Only very long words have more.
TOGETHER = 64
#: Places of the table in which neighbouring pieces are looked up at once: a power of two.
_PAIRS = 1 << 22
#: Instead of a piece: nothing ends here yet, a word starts here, a character written as bytes ends here.
_NONE, _START, _BYTES = -1, -2, -3


class PieceModel:
    """The pieces of a model file, with the order in which its merges make them."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        self.pieces = {model.id_to_piece(i): i for i in ids if i not in special and not model.is_byte(i)}
        self.names = {i: p for p, i in self.pieces.items()}
        self.scores = {p: model.get_score(i) for p, i in self.pieces.items()}
        self.longest = max(map(len, self.pieces))
        text = [p.encode() for p in map(model.id_to_piece, ids)]
        for value, i in self.bytes.items():
            text[i] = bytes([value])
        for i in special:
            text[i] = b""
        self.text = pa.array(text, pa.large_binary())
        self.pairs, self.standing = np.full(_PAIRS, -1, np.int64), np.zeros(_PAIRS, bool)
        self.singles = np.array([ord(p) for p in self.pieces if len(p) == 1])
        self.known: dict[str, bytes] = {}
        ordered = sorted(p for p in self.pieces)
        self.lengths = np.array([len(p) for p in ordered])
        self.numbers = np.array([self.pieces[p] for p in ordered])
        self.windows = np.array([[ord(c) for c in p.ljust(self.longest, "\0")] for p in ordered], np.int64)

    def merge(self, text: str) -> list[str]:
        """The pieces that merging leaves of ``text``: always the best pair, the first of equals."""
        parts = list(text)
        while len(parts) > 1:
            pairs = [(self.scores.get(a + b), -k) for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False))]
            best = max((p for p in pairs if p[0] is not None), default=None)
            if best is None:
                break
            k = -best[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def stand(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether merging leaves each piece of ``first`` and that of ``second`` next to each other."""
        pairs = first << 32 | second
        places = (mix(pairs.view(np.uint64)) & np.uint64(_PAIRS - 1)).view(np.int64)
        found, new = self.standing[places], self.pairs[places] != pairs
        if new.any():
            asked, back = np.unique(pairs[new], return_inverse=True)
            names = [(self.names[p >> 32], self.names[p & 0xFFFFFFFF]) for p in asked.tolist()]
            known = np.array([self.merge(a + b) == [a, b] for a, b in names])
            found[new] = known[back]
            # Of pairs that share a place one stays, with its own answer.
            places = (mix(asked.view(np.uint64)) & np.uint64(_PAIRS - 1)).view(np.int64)
            places, chosen = np.unique(places, return_index=True)
            self.pairs[places], self.standing[places] = asked[chosen], known[chosen]
        return found

    def edges(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and id of every piece in a text of code points."""
        n, width = len(codes), self.longest
        padded = np.concatenate([codes, np.zeros(2 * width, np.int64)])
        # Order of suffixes by their first characters, in each round as many more as fit into a number.
        rank, reach = np.unique(padded, return_inverse=True)[1], 1
        while reach < width:
            base = int(rank.max()) + 1
            times = max(min(-(-width // reach), 62 // base.bit_length()), 2)
            key = np.zeros(len(rank), np.int64)
            for k in range(times):
                key *= base
                key[: max(len(rank) - k * reach, 0)] += rank[k * reach :]
            reach *= times
            rank = np.unique(key, return_inverse=True)[1] if reach < width else key
        suffixes = np.argsort(rank[:n])

        def search(after: bool) -> np.ndarray:
            low, high = np.zeros(len(self.lengths), np.int64), np.full(len(self.lengths), n)
            inside = np.arange(width) < self.lengths[:, None]
            while (open_ := low < high).any():
                middle = (low + high) // 2
                text = padded[suffixes[np.minimum(middle, n - 1)][:, None] + np.arange(width)]
                differ = (text != self.windows) & inside
                at = differ.argmax(axis=1)
                rows = np.arange(len(at))
                sign = np.where(differ.any(axis=1), np.sign(text[rows, at] - self.windows[rows, at]), 0)
                up = open_ & ((sign <= 0) if after else (sign < 0))
                low, high = np.where(up, middle + 1, low), np.where(open_ & ~up, middle, high)
            return low

        first, last = search(after=False), search(after=True)
        counts = last - first
        ends = np.cumsum(counts)
        starts = suffixes[np.arange(ends[-1]) + np.repeat(first - (ends - counts), counts)]
        return starts, starts + np.repeat(self.lengths, counts), np.repeat(self.numbers, counts)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word as unsigned 32-bit integers."""
        text = "\0".join(words) + "\0"
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        ends = np.flatnonzero(codes == 0)
        begins = np.append(0, ends[:-1] + 1)
        # By position: the last piece of the encoding that ends there, and where it starts.
        last, back = np.full(len(codes) + 1, _NONE), np.full(len(codes) + 1, -1)
        last[begins] = _START
        # A character without a piece never merges.
        alone = np.flatnonzero(~np.isin(codes, self.singles) & (codes != 0))
        last[alone + 1], back[alone + 1] = _BYTES, alone

        starts, stops, pieces = self.edges(codes)
        depth = np.minimum(stops - np.repeat(begins, ends - begins + 1)[starts], TOGETHER + 1)
        order = np.argsort((depth * (len(codes) + 1) + stops) * (self.longest + 1) - (stops - starts))
        starts, stops, pieces = starts[order], stops[order], pieces[order]
        bounds = np.searchsorted(depth[order], np.arange(1, TOGETHER + 3))
        # Beyond the first characters of words, one end after the other.
        rest = bounds[-2] + np.flatnonzero(np.diff(stops[bounds[-2] :], prepend=-1))
        cuts = [*bounds[:-1].tolist(), *rest[1:].tolist(), len(stops)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            before = last[starts[a:b]]
            open_ = np.flatnonzero((before != _NONE) & (back[stops[a:b]] < 0))
            before = before[open_]
            inner = before >= 0
            fits = ~inner
            fits[inner] = self.stand(before[inner], pieces[a:b][open_[inner]])
            # The longest piece that fits comes first, and so is set last.
            chosen = a + open_[fits][::-1]
            last[stops[chosen]], back[stops[chosen]] = pieces[chosen], starts[chosen]

        used, at = np.zeros(len(codes) + 1, bool), ends[ends > begins]
        while len(at):
            used[at] = True
            at = back[at]
            at = at[back[at] >= 0]
        at = np.flatnonzero(used)
        ids, sizes = last[at], np.ones(len(at), np.int64)
        odd = np.flatnonzero(ids == _BYTES)
        if len(odd):
            single = [[self.bytes[b] for b in text[k].encode()] for k in back[at[odd]].tolist()]
            sizes[odd] = [len(x) for x in single]
            ids = np.repeat(ids, sizes)
            ids[ids == _BYTES] = np.concatenate(single)
        sums = np.append(0, np.cumsum(sizes)) * 4
        limits = sums[np.searchsorted(at, ends, side="right")].tolist()
        flat = ids.astype(np.uint32).tobytes()
        return [flat[a:b] for a, b in zip([0, *limits], limits, strict=False)]

    def ids_of(self, words: list[str]) -> list[bytes]:
        found = list(map(self.known.get, words))
        new = [k for k, ids in enumerate(found) if ids is None]
        some, size = [], 0
        for k in [*new, None]:
            if some and (k is None or size > INDEXED):
                for j, ids in zip(some, self.encode_words([words[j] for j in some]), strict=True):
                    found[j] = ids
                some, size = [], 0
            if k is not None:
                some.append(k)
                size += len(words[k]) + 1
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known = {w: ids for w, ids in zip(words, found, strict=True) if w in self.known}
        self.known.update((words[k], found[k]) for k in new[: CACHED_WORDS - len(self.known)])
        return found


@functools.cache
def load(path: str) -> PieceModel:
    return PieceModel(path)


def encode(texts: pa.Array, path: str) -> pa.Array:
    """The ids of each text as little-endian unsigned 32-bit integers. A null text has none; NUL is left out."""
    texts = pc.replace_substring(pc.fill_null(texts, ""), "\0", "")
    marked = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(SPACE, pc.replace_substring(texts, " ", SPACE), ""))
    # No piece goes on across the start of a row of spaces.
    cut = pc.replace_substring(marked, SPACE, _CUT + SPACE)
    rows = pc.match_substring(marked, SPACE * 2)
    cut = pc.replace_with_mask(cut, rows, pc.replace_substring_regex(marked.filter(rows), f"({SPACE}+)", _CUT + r"\1"))
    lists = pc.split_pattern(cut, _CUT)
    coded = pc.list_flatten(lists).dictionary_encode()
    ids = pa.array(load(path).ids_of(coded.dictionary.to_pylist()), pa.large_binary()).take(coded.indices)
    return _joined(ids, np.asarray(lists.offsets) - lists.offsets[0].as_py())


def _joined(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Neighbouring binary values from offset to offset as one value each."""
    _, ends, data = parts.buffers()
    ends = np.frombuffer(ends, np.int64)[: len(parts) + 1] if len(parts) else np.zeros(1, np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(ends[offsets].copy()), data or pa.py_buffer(b"")])


def decode(ids: pa.Array, path: str) -> pa.Array:
    """The texts of :func:`encode`'s ids."""
    counts = pc.binary_length(ids).to_numpy(zero_copy_only=False) // 4
    flat = np.frombuffer(b"".join(ids.to_pylist()), np.uint32)
    joined = _joined(load(path).text.take(pa.array(flat)), np.concatenate([[0], np.cumsum(counts)]))
    return pc.utf8_slice_codeunits(pc.replace_substring(joined.cast(pa.large_string()), SPACE, " "), 1).cast(pa.string())


def _encode(batches: Iterable[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        ids = encode(batch.column("text"), path)
        columns = [*batch.columns, ids.cast(pa.binary()), decode(ids, path)]
        yield pa.record_batch(columns, [*batch.schema.names, "ids", "decoded"])


def with_piece_ids(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with ``ids``, the ids of ``text``, and ``decoded``, the text that they give back.

    ``path`` is a SentencePiece model of the byte-pair kind that keeps texts as they are. Ids are
    little-endian unsigned 32-bit integers. Columns of the two new names are replaced.
    """
    docs = docs.drop("ids", "decoded")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(functools.partial(_encode, path=path), f"{schema}, ids binary, decoded string")
