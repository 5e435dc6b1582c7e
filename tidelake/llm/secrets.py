"""Secrets in texts: credentials by their form, and other strings by their randomness.

Three patterns find assigned passwords and tokens, access keys and long hexadecimal
strings. Every other long run of key characters is a candidate: a window slides over it,
counts of the characters in the window are updated by the one that enters and the one that
leaves, and their Shannon entropy tells random keys from words. How much is random depends on
the alphabet that the candidate is written in. Known harmless forms are on an allow-list. A
candidate with a random window is a secret as a whole.
"""

from __future__ import annotations

import functools
import itertools
import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.arrow_text import text_slices

#: Pattern and least length of the secret part for each kind, in the order in which kinds are listed.
ASSIGNED = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
LEAST_ASSIGNED = 6
KINDS = ("assign", "access", "hex", "entropy")

#: Alphabets with the entropy in bits from which a window counts as random. Of random strings of
#: each alphabet, 99 in 100 have that much in every window; digits or letters of one case alone never count.
CLASSES = (
    (re.compile(r"[0-9]+"), None),
    (re.compile(r"[0-9a-f]+|[0-9A-F]+"), 2.87),
    (re.compile(r"[a-z]+|[A-Z]+|[A-Z]?[a-z]+"), None),
    (re.compile(r"[a-z0-9/_=+-]+|[A-Z0-9/_=+-]+"), 3.34),
    (re.compile(r"[A-Za-z0-9/_=+-]+"), 3.64),
)
WINDOW = 20
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: A word or several written together with capitals, a short number behind them or alone, or capitals.
_WORD = r"(?:[A-Z]?[a-z]++(?:[A-Z][a-z]++)*+[0-9]{0,4}+|[A-Z]++|[0-9]{1,4}+)"
#: Candidates that are no secrets: identifiers in the 8-4-4-4-12 form, dates and numbers with signs,
#: words joined by signs, and repeated signs.
ALLOWED = re.compile(rf"[0-9a-fA-F]{{8}}(-[0-9a-fA-F]{{4}}){{3}}-[0-9a-fA-F]{{12}}|[0-9/_=+-]+|[/_=+-]*(?:{_WORD}(?:[/_=+-]+{_WORD})*)?[/_=+-]*")
#: Two or more words joined by signs, as in paths and titles; they don't count as part of a key.
_PHRASE = re.compile(rf"(?<![A-Za-z0-9]){_WORD}(?:[/_=+-]++{_WORD}(?![A-Za-z0-9]))++")

_LOG = [0.0, *(n * math.log2(n) for n in range(1, WINDOW + 1))]


def _has_random_window(part: str) -> bool:
    least = next((bits for form, bits in CLASSES if form.fullmatch(part)), None)
    if least is None or len(part) < WINDOW:
        return False
    counts: dict[str, int] = {}
    total = 0.0
    for end, sign in enumerate(part, 1):
        n = counts.get(sign, 0)
        counts[sign] = n + 1
        total += _LOG[n + 1] - _LOG[n]
        if end >= WINDOW:
            if math.log2(WINDOW) - total / WINDOW >= least:
                return True
            gone = part[end - WINDOW]
            total += _LOG[counts[gone] - 1] - _LOG[counts[gone]]
            counts[gone] -= 1
    return False


def is_random(candidate: str) -> bool:
    """Whether ``candidate`` holds a window that is random for its alphabet, apart from harmless forms."""
    return not ALLOWED.fullmatch(candidate) and any(map(_has_random_window, _PHRASE.split(candidate)))


def _random_rests(candidate: str, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The random parts of ``candidate`` between the ordered spans in ``taken``.

    A part shorter than a window is judged together with the characters around it.
    """
    at = 0
    for start, end in [*taken, (len(candidate), len(candidate))]:
        if at < start and not ALLOWED.fullmatch(candidate, at, start):
            around = (at, start) if start - at >= WINDOW else (max(start - WINDOW, 0), at + WINDOW)
            if is_random(candidate[slice(*around)]):
                yield at, start
        at = max(at, end)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret in ``text``, by start and then by kind.

    Offsets count code points and the end is exclusive. Spans of the kind ``entropy`` never
    overlap spans of the other kinds.
    """
    spans = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    by_form, passed = sorted(spans), 0
    for m in _CANDIDATE.finditer(text):
        first, last = m.span()
        taken = [(x.start(), x.end()) for x in HEXADECIMAL.finditer(m[0])]
        spans += [(first + start, 2, first + end) for start, end in taken]
        while passed < len(by_form) and by_form[passed][2] <= first:
            passed += 1
        for start, _, end in itertools.takewhile(lambda span: span[0] < last, itertools.islice(by_form, passed, None)):
            if end > first:
                taken.append((max(start - first, 0), min(end, last) - first))
        spans += [(first + start, 3, first + end) for start, end in _random_rests(m[0], sorted(taken))]
    return [(KINDS[kind], start, end) for start, kind, end in sorted(spans)]


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        found = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_secrets(t.as_py() or "")] for t in batch.column("text")]
        yield pa.record_batch([*batch.columns, pa.array(found, _SPANS)], [*batch.schema.names, "secrets"])


def with_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``secrets``: the spans of all secrets in ``text``.

    Each span is a struct of ``kind``, ``start`` and ``end`` as in :func:`find_secrets`. A null
    or empty text has none. A column named ``secrets`` is replaced; every other column stays.
    """
    docs = docs.drop("secrets")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(_scan, f"{schema}, secrets array<struct<kind:string,start:bigint,end:bigint>>")


def masked(text: str, mask: str) -> str:
    """``text`` with each secret replaced by ``mask``; overlapping ones are replaced together."""
    parts, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _mask(batches: Iterable[pa.RecordBatch], mask: str) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        texts = [None if t is None else masked(t, mask) for t in batch.column("text").to_pylist()]
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))


def mask_secrets(docs: DataFrame, mask: str = "<secret>") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; no row is dropped and a null text stays null."""
    return docs.mapInArrow(functools.partial(_mask, mask=mask), docs.schema)
