"""Lines that many documents share, such as menus, notices and boilerplate, kept in one document only.

Lines are exploded and reduced to a key that ignores case and surrounding white space. Keys are
hashed to 128 bits, and the documents that hold a hash are counted. A line over the threshold goes
from every document but the first that holds it, and the lines left are put together by position.

Counts are combined before they are shuffled, so a line found everywhere is no burden, and texts
cross the network once, to meet the positions of the lines that go.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.llm.arrow_text import text_slices
from tidelake.llm.storage import new_folder, stored


def line_key(line: Column) -> Column:
    """A line without ASCII white space at its ends and with A-Z lower-cased."""
    line = F.btrim(line, F.lit(" \t\n\v\f\r"))
    ascii_only = F.octet_length(line) == F.char_length(line)
    return F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def _keyed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc``, ``position`` and the hash ``h1``, ``h2`` of every line long enough to count."""
    lines = docs.select("doc", F.posexplode(F.split("text", "\n")).alias("position", "line"))
    keys = lines.select("doc", "position", line_key(F.col("line")).alias("key")).where(F.length("key") >= min_chars)
    return keys.select("doc", "position", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in text_slices(batches):
        texts, sizes, dropped = [], [], rows["dropped"].to_pylist()
        for text, positions in zip(rows["text"].to_pylist(), dropped):
            lines = (text or "").split("\n")
            gone = set(positions or ())
            texts.append("\n".join(line for i, line in enumerate(lines) if i not in gone) if gone else text or "")
            sizes.append(len(lines))
        columns = {"doc": rows["doc"], "text": texts, "n_lines": pa.array(sizes, pa.int64()), "n_dropped": pa.array([len(d or ()) for d in dropped], pa.int64())}
        yield pa.RecordBatch.from_pydict(columns)


def drop_shared_lines(docs: DataFrame, min_documents: int = 2, min_chars: int = 10) -> DataFrame:
    """``doc_id``, ``text`` without shared lines, ``n_lines`` before and ``n_dropped`` for each row of ``docs``.

    A line is shared when ``min_documents`` documents or more hold it, up to case and white space at its ends, and
    it has ``min_chars`` characters or more. It stays, each time it occurs, in the document with the smallest
    ``doc_id``. Lines end at ``\\n``. A null or empty text is one empty line. Other columns are ignored. Rows that repeat
    a ``doc_id`` are treated alike: a line stays in all or goes from all. Rows without a ``doc_id`` come first in order,
    as one document. No rows give no rows.
    """
    # Ids are compared as structs, which order null first and match it with itself.
    docs = docs.select(F.struct("doc_id").alias("doc"), "text")
    lines = _keyed_lines(docs, min_chars)
    holders = lines.groupBy("h1", "h2", "doc").agg(F.lit(1).alias("one")) if min_documents > 2 else lines
    shared = holders.groupBy("h1", "h2").agg(F.min("doc").alias("first"), F.max("doc").alias("last"), F.count("*").alias("n"))
    shared = shared.where((F.col("first") != F.col("last")) & (F.col("n") >= min_documents)).select("h1", "h2", "first")
    shared = stored(shared, new_folder(docs.sparkSession, "shared-lines"), "shared")
    gone = lines.join(shared, ["h1", "h2"]).where(F.col("doc") != F.col("first"))
    gone = gone.groupBy("doc").agg(F.collect_set("position").alias("dropped"))
    kept = docs.join(gone, "doc", "left").mapInArrow(_without_lines, f"doc {docs.schema['doc'].dataType.simpleString()}, text string, n_lines long, n_dropped long")
    return kept.select("doc.doc_id", "text", "n_lines", "n_dropped")
