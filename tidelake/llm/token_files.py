"""Corpora of token ids in flat binary files, made to be memory-mapped.

A corpus is a folder with two kinds of files that belong together in pairs, in the order of the
document ids. Every partition has one pair, or several where it is large. ``kind=ids`` holds nothing but the ids, as unsigned 16-bit or, where the
vocabulary needs it, 32-bit integers; every document ends with the id 0. ``kind=index`` holds
one record for each document: its id and the 64-bit offset of its end, counted in token ids from
the start of the file. All numbers are little-endian. The place of a file in the whole corpus is
the sum of the sizes of the files before it.

Spark's text writer writes the files, to any file system that Spark knows and with its usual
protection against lost tasks. Its line separator is the id 0 that ends a document, or the zero
bytes that end a record.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterable, Iterator
from pathlib import Path
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelake.llm.arrow_text import text_slices
from tidelake.llm.token_ids import encode_texts

#: Stands for a document without an id in the index.
NO_ID = np.iinfo(np.int64).min

#: Slices of text whose ids share a file, so that files stay small enough for a reading task.
SLICES_PER_FILE = 64

#: Kind, partition and number within the partition, as they stand in the path of a file.
_NAME = r"kind=(ids|index)/part-(\d+)[^/]*\.c(\d+)[^/]*$"


def id_type(tokenizer: str) -> np.dtype:
    """The smallest of the two integer types that holds every id of a tokenizer file."""
    from tokenizers import Tokenizer

    return np.dtype("<u2" if Tokenizer.from_file(tokenizer).get_vocab_size() <= 1 << 16 else "<u4")


def index_type(ids: np.dtype) -> np.dtype:
    """A record of the index. Its last bytes are always zero, which leaves 48 bits or more for an offset."""
    return np.dtype([("doc_id", "<i8"), ("end", "<u8")])


def _encode(batches: Iterable[pa.RecordBatch], tokenizer: str, kind: np.dtype) -> Iterator[pa.RecordBatch]:
    """The bytes of both files, slice by slice, each without the zeros that the writer adds."""
    written = 0
    for place, batch in enumerate(text_slices(batches)):
        if place % SLICES_PER_FILE == 0:
            written = 0
        ids, counts = encode_texts(batch.column("text"), tokenizer)
        ends = np.cumsum(counts)
        flat = np.insert(ids.astype(kind), ends, 0)
        index = np.empty(len(counts), index_type(kind))
        index["doc_id"] = batch.column("doc_id").fill_null(int(NO_ID)).to_numpy(zero_copy_only=False)
        index["end"] = written + ends + np.arange(1, len(ends) + 1)
        written += len(flat)
        values = [flat.tobytes()[: -kind.itemsize], index.tobytes()[: -kind.itemsize]]
        yield pa.record_batch([pa.array(["ids", "index"]), pa.array([place] * 2, pa.int64()), pa.array(values, pa.binary())], ["kind", "place", "value"])


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, partitions: int | None = None) -> None:
    """Write the token ids of every ``text`` of ``docs`` to ``folder``, in ascending order of ``doc_id``.

    ``tokenizer`` is the path of a file of the ``tokenizers`` library that every executor can
    read. Null ids come first, and a null text is an empty document. Documents that share an id
    stand next to each other in no set order. ``partitions`` sets the number of tasks that write, by
    default that of shuffle partitions. An empty table gives a corpus without documents.
    """
    kind = id_type(tokenizer)
    count = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = rows.repartitionByRange(count, F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first())
    encoded = ordered.mapInArrow(functools.partial(_encode, tokenizer=tokenizer, kind=kind), "kind string, place long, value binary")
    # The writer keeps the rows of a task in this order, since it asks for order by kind alone.
    values = encoded.sortWithinPartitions("kind", "place").select("kind", F.col("value").cast("string").alias("value"))
    values.write.partitionBy("kind").option("maxRecordsPerFile", SLICES_PER_FILE).option("lineSep", "\0" * kind.itemsize).text(folder)
    about = docs.sparkSession.createDataFrame([(json.dumps({"bytes_per_id": kind.itemsize}),)], "value string")
    about.coalesce(1).write.text(f"{folder}/about")


class TokenFile:
    """One pair of files of a corpus: the ids of its documents, mapped or held in memory."""

    def __init__(self, ids: np.ndarray, index: np.ndarray):
        self.ids, self.index = ids, index

    @classmethod
    def mapped(cls, ids: str, index: str, kind: np.dtype) -> TokenFile:
        return cls(np.memmap(ids, kind, "r"), np.memmap(index, index_type(kind), "r"))

    @classmethod
    def loaded(cls, ids: bytes, index: bytes, kind: np.dtype) -> TokenFile:
        return cls(np.frombuffer(ids, kind), np.frombuffer(index, index_type(kind)))

    def __len__(self) -> int:
        return len(self.index)

    def __getitem__(self, k: int) -> np.ndarray:
        """The ids of document ``k`` of the file, with the id 0 at its end."""
        return self.ids[int(self.index["end"][k - 1]) if k else 0 : int(self.index["end"][k])]


def _local(path: str) -> str | None:
    """The path of a file that executors can map, or None for one in another kind of store."""
    url = urlparse(path)
    return unquote(url.path) if url.scheme in ("", "file") else None


def open_token_files(folder: str) -> list[TokenFile]:
    """Map all files of a corpus in a local or mounted folder, in order."""
    root = Path(_local(folder) or folder)
    kind = np.dtype(f"<u{json.loads(next((root / 'about').glob('part-*')).read_text())['bytes_per_id']}")
    names = sorted((m[1], int(m[2]), int(m[3]), str(p)) for p in root.glob("kind=*/part-*") if (m := re.search(_NAME, p.as_posix())))
    ids, index = ([path for name, *_, path in names if name == k] for k in ("ids", "index"))
    return [TokenFile.mapped(a, b, kind) for a, b in zip(ids, index, strict=True)]


def _documents(batches: Iterable[pa.RecordBatch], kind: np.dtype) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            if row["ids"] is None:
                file = TokenFile.mapped(_local(row["ids_path"]), _local(row["index_path"]), kind)
            else:
                file = TokenFile.loaded(row["ids"], row["index"], kind)
            for first in range(0, len(file), 1000):
                some = range(first, min(first + 1000, len(file)))
                ends = file.index["end"][first : some[-1] + 1].astype(np.int64)
                counts = np.diff(ends, prepend=int(file.index["end"][first - 1]) if first else 0)
                ids = np.array(file.index["doc_id"][first : some[-1] + 1])
                columns = [pa.array(ids, mask=ids == NO_ID), pa.array(row["base"] + ends - counts), pa.array(counts), pa.array([file[k].astype("<u4").tobytes() for k in some], pa.binary())]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a corpus: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the number of ids in the corpus before the document, and ``ids`` its ids as
    little-endian unsigned 32-bit integers. Tasks map the files where the folder is local or
    mounted; from other stores Spark reads them.
    """
    kind = np.dtype(f"<u{json.loads(spark.read.text(f'{folder}/about').first()[0])['bytes_per_id']}")
    mapped = _local(folder) is not None
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    place = [F.regexp_extract("path", _NAME, k).cast("long").alias(name) for k, name in ((2, "part"), (3, "number"))]

    def files(name: str) -> DataFrame:
        content = F.lit(None).cast("binary") if mapped else F.col("content")
        chosen = found.where(F.regexp_extract("path", _NAME, 1) == name)
        return chosen.select(*place, F.col("path").alias(f"{name}_path"), F.col("length").alias(f"{name}_length"), content.alias(name))

    # One row for each file.
    sizes = files("ids").select("part", "number", "ids_length")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("part", "number", F.coalesce(F.sum("ids_length").over(before) / kind.itemsize, F.lit(0)).cast("long").alias("base"))
    parts = files("ids").join(files("index"), ["part", "number"]).join(bases, ["part", "number"]).select("ids_path", "index_path", "base", "ids", "index")
    documents = functools.partial(_documents, kind=kind)
    # Spark would read the short list of files in one task unless told how many to use.
    return parts.repartition(max(sizes.count(), 1)).mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
