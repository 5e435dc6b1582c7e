"""Exact duplicates: documents whose texts are the same but for white space.

A task that scans documents gives each text it meets a number, so copies are combined before the
shuffle and a text with very many copies stays small. The texts are shuffled by their length and
hash, and the tasks of these partitions insert the full byte strings into a radix trie. An end node
owns all equal texts: it holds the smallest document id, the number of copies, and the numbers
that the scanning tasks gave the text, which lead back to the documents. Hashes only bring texts
together; what is equal is decided by comparing bytes.
"""

from __future__ import annotations

import itertools
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.llm.arrow_text import text_slices
from tidelake.llm.storage import new_folder, stored

#: Bytes that the trie of one task holds before it puts subtrees aside on disk, and those of a node without its text.
TRIE_BYTES, NODE_BYTES = 128 << 20, 500
#: Characters of different texts that a scanning task remembers, and their number.
_SEEN_CHARACTERS, _SEEN = 16 << 20, 100_000


def text_hash(text: Column) -> Column:
    """Brings equal texts to the same partition."""
    return F.sha2(text, 256)


class Owner:
    """What an end node holds of the equal texts that end there."""

    __slots__ = ("numbers", "smallest", "count")

    def __init__(self):
        self.numbers, self.smallest, self.count = [], None, 0

    def add(self, numbers: list[int], doc_id: int | None, count: int) -> None:
        self.numbers += numbers
        self.count += count
        if doc_id is not None and (self.smallest is None or doc_id < self.smallest):
            self.smallest = doc_id


class Node:
    """A node of a radix trie: the bytes on the edge to it, its children by first byte, its owner."""

    __slots__ = ("edge", "children", "owner")

    def __init__(self, edge: bytes, owner: Owner | None = None):
        self.edge, self.children, self.owner = edge, {}, owner


def _shared(a: bytes, b: memoryview) -> int:
    """The length of the common prefix of two byte strings."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
    return low


class RadixTrie:
    """Compressed trie of byte strings that puts its subtrees aside on disk when it grows too large.

    Once it holds more than ``limit`` bytes, the branches below its first fork go to files of
    their own and later strings of those branches follow them. Each file is then read into a
    trie in turn, so memory stays bounded whatever the partition holds.
    """

    def __init__(self, limit: int = TRIE_BYTES, depth: int = 0):
        self.limit, self.depth, self.held = limit, depth, 0
        self.root = Node(b"")
        self.aside: dict[bytes, object] = {}

    def insert(self, text: bytes, numbers: list[int], doc_id: int | None, count: int) -> None:
        """Add ``count`` copies of ``text``, known by ``numbers``, of which ``doc_id`` is the smallest id."""
        if self.aside and (file := self._file(text)) is not None:
            _write(file, text, numbers, doc_id, count)
            return
        node, rest = self.root, memoryview(text)
        while True:
            if not rest:
                node.owner = node.owner or Owner()
                node.owner.add(numbers, doc_id, count)
                break
            child = node.children.get(rest[0])
            if child is None:
                child = node.children[rest[0]] = Node(bytes(rest))
                self.held += len(rest) + NODE_BYTES
                node, rest = child, rest[len(rest) :]
                continue
            same = _shared(child.edge, rest)
            if same < len(child.edge):
                middle = Node(child.edge[:same])
                child.edge = child.edge[same:]
                middle.children[child.edge[0]] = child
                node.children[rest[0]] = child = middle
                self.held += NODE_BYTES
            node, rest = child, rest[same:]
        if self.held > self.limit:
            self._put_aside()

    def owners(self) -> Iterator[Owner]:
        """The owner of every distinct string."""
        nodes = [self.root]
        while nodes:
            node = nodes.pop()
            if node.owner:
                yield node.owner
            nodes += node.children.values()
        for prefix, file in self.aside.items():
            below = RadixTrie(self.limit, len(prefix))
            file.seek(0)
            for row in _rows(file):
                below.insert(*row)
            file.close()
            yield from below.owners()

    def _file(self, text: bytes):
        return next((f for p, f in self.aside.items() if text.startswith(p)), None)

    def _put_aside(self) -> None:
        """Move the branches below the first fork to files, if they are more than one string."""
        node, prefix = self.root, b""
        while len(node.children) == 1 and not node.owner:
            node = next(iter(node.children.values()))
            prefix += node.edge
        for first, child in list(node.children.items()):
            if not child.children:
                continue
            file = self.aside[prefix + bytes([first])] = tempfile.TemporaryFile()
            below = [(prefix + child.edge, child)]
            while below:
                text, at = below.pop()
                if at.owner:
                    _write(file, text, at.owner.numbers, at.owner.smallest, at.owner.count)
                self.held -= len(at.edge) + NODE_BYTES
                below += [(text + x.edge, x) for x in at.children.values()]
            del node.children[first]
        self.limit = max(self.limit, 2 * self.held)


def _write(file, text: bytes, numbers: list[int], doc_id: int | None, count: int) -> None:
    file.write(f"{len(text)} {'' if doc_id is None else doc_id} {count} {','.join(map(str, numbers))}\n".encode())
    file.write(text)


def _rows(file) -> Iterator[tuple[bytes, list[int], int | None, int]]:
    while line := file.readline():
        size, doc_id, count, numbers = line[:-1].decode().split(" ")
        yield file.read(int(size)), [int(n) for n in numbers.split(",")], int(doc_id) if doc_id else None, int(count)


_SCANNED = pa.schema([("number", pa.int64()), ("doc_id", pa.int64()), ("text_sha256", pa.string()), ("copies", pa.int64()), ("text", pa.string())])


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row with its text's number for each document, and one with the text itself for each number."""
    number, seen, held = TaskContext.get().partitionId() << 33, {}, 0
    for batch in text_slices(batches):
        ids, shas, texts = (batch.column(k) for k in ("doc_id", "text_sha256", "text"))
        numbers = []
        for doc_id, sha, text in zip(ids.to_pylist(), shas.to_pylist(), texts.to_pylist(), strict=True):
            if text not in seen:
                seen[text] = sha, Owner()
                seen[text][1].numbers.append(number)
                number, held = number + 1, held + len(text)
            owner = seen[text][1]
            owner.add([], doc_id, 1)
            numbers += owner.numbers
        none = pa.nulls(len(numbers))
        yield pa.record_batch([pa.array(numbers, pa.int64()), ids, shas, none.cast(pa.int64()), none.cast(pa.string())], schema=_SCANNED)
        if held > _SEEN_CHARACTERS or len(seen) > _SEEN:
            yield _texts(seen)
            seen, held = {}, 0
    yield _texts(seen)


def _texts(seen: dict[str, tuple[str, Owner]]) -> pa.RecordBatch:
    rows = [(o.numbers[0], o.smallest, sha, o.count, text) for text, (sha, o) in seen.items()]
    return pa.record_batch([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(_SCANNED.types)], schema=_SCANNED)


def _own(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Insert a partition's texts into a trie and list for every number the owner of its text."""
    trie = RadixTrie()
    for batch in text_slices(batches):
        for number, doc_id, count, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            trie.insert(text.encode(), [number], doc_id, count)
    rows = ((n, o.smallest, o.count) for o in trie.owners() for n in o.numbers)
    while part := list(itertools.islice(rows, 50_000)):
        yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*part, strict=True)], ["number", "keep_id", "group_size"])


def _row_key(doc_id: Column, sha: Column) -> Column:
    return F.concat_ws(":", doc_id.cast("long"), sha)


def _plain(text: str) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _owned(docs: DataFrame) -> DataFrame:
    """``_row``, ``keep_id``, ``group_size`` and ``kept`` once for each different pair of id and text."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _plain("text").alias("text")).select("doc_id", text_hash(F.col("text")).alias("text_sha256"), "text")
    folder = new_folder(docs.sparkSession, "exact-copies")
    scanned = stored(rows.mapInArrow(_scan, "number long, doc_id long, text_sha256 string, copies long, text string"), folder, "scanned")
    texts = scanned.where("copies is not null").repartition(F.octet_length("text"), "text_sha256").select("number", "doc_id", "copies", "text")
    owners = stored(texts.mapInArrow(_own, "number long, keep_id long, group_size long"), folder, "owners")
    members = scanned.where("copies is null").select("number", "doc_id", _row_key(F.col("doc_id"), F.col("text_sha256")).alias("_row"))
    owned = members.join(owners, "number").withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
    return owned.groupBy("_row").agg(*(F.max(c).alias(c) for c in ("keep_id", "group_size", "kept")))


def mark_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are the same after replacing each run of ASCII white space by
    one space; a null text counts as empty. Of equal texts the row with the smallest ``doc_id``
    is kept. A null id counts as larger than any other. Rows that repeat both the id and the
    text are one document and are marked alike. Other columns stay, except that columns of the
    four new names are replaced. Texts may be of any length. An empty table gives an empty table.
    """
    added = ["keep_id", "group_size", "kept", "text_sha256"]
    docs = docs.drop(*added)
    return (
        docs.withColumn("text_sha256", text_hash(_plain("text")))
        .withColumn("_row", _row_key(F.col("doc_id"), F.col("text_sha256")))
        .join(_owned(docs), "_row")
        .select(*docs.columns, *added)
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`mark_exact_copies` keeps, repeated rows only once."""
    kept = _owned(docs).where("kept").select("_row")
    keyed = docs.withColumn("_row", _row_key(F.col("doc_id"), text_hash(_plain("text"))))
    # The rows that repeat lie in one partition after the join, so the texts aren't shuffled again.
    return keyed.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)
