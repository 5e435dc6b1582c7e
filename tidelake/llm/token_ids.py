"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library.

Most words of a corpus repeat, and the byte-pair tokenizers used here never join text
across the start of a run of white space, or between a letter and a single comma or full
stop. So a batch of texts is cut there, each distinct chunk is encoded once, and the
ids of a text are put together from those of its chunks. The result equals encoding each
text whole.
"""

from __future__ import annotations

import functools
import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: An added token that parts the chunks of one call to the tokenizer.
_BOUNDARY = "\U000F5EA1|boundary|\U000F5EA1"
_CUT = "\U000F5EA2"
_SPACES = r"\t-\r \x{85}\p{Z}"
#: Texts without such runs may be cut before each of these signs; others only before white space.
_RUNS = rf"[{_SPACES}]{{3}}|[^{_SPACES}\p{{L}}\p{{N}}]{{2}}"
_SIGNS = (" ", "\n", ",", ".")
#: Chunks that the tokenizer gets in one call.
_JOINED = 200
#: Chunks whose ids a worker process remembers, and the most characters of such a chunk.
CACHED_CHUNKS, CACHED_CHARS = 200_000, 40


@functools.cache
def _encoder(path: str) -> ChunkEncoder:
    return ChunkEncoder(path)


def encode_texts(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all ``texts`` in a row, and each text's number of ids; a null text has none.

    ``path`` names the tokenizer's file. No special tokens are added, and the names of
    special tokens in a text are ordinary text.
    """
    return _encoder(path).encode(texts)


def _with_cuts(texts: pa.Array, spaces: bool) -> pa.Array:
    """``texts`` with a sign at each cut; without ``spaces`` it takes the place of the white space there."""
    runs = pc.match_substring_regex(texts, _RUNS)
    cut = texts
    for sign in _SIGNS:
        cut = pc.replace_substring(cut, sign, _CUT + sign if spaces or not sign.isspace() else _CUT)
    others = pc.replace_substring_regex(texts.filter(runs), rf"([{_SPACES}]+)", rf"{_CUT}\1" if spaces else _CUT)
    return pc.replace_with_mask(cut, runs, others)


class ChunkEncoder:
    """A tokenizer with a bounded memory of the chunks it has encoded."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.plain = Tokenizer.from_file(path)
        self.plain.encode_special_tokens = True
        self.joined = Tokenizer.from_file(path)
        self.set_apart = [_CUT, _BOUNDARY, *(t.content for t in self.joined.get_added_tokens_decoder().values())]
        self.joined.add_special_tokens([_BOUNDARY])
        self.boundary = self.joined.token_to_id(_BOUNDARY)
        self.known: dict[str, bytes] = {}
        # How the tokenizer hands plain English letters to its model, with and without a space before them.
        normal = self.plain.normalizer.normalize_str if self.plain.normalizer else str
        self.lower = normal("A") == "a"
        self.space = self.plain.pre_tokenizer.pre_tokenize_str(normal(" a"))[0][0][:-1]
        self.model = self.plain.model

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = pc.fill_null(texts, "")
        if any(pc.any(pc.match_substring(texts, s)).as_py() for s in self.set_apart):
            each = [self._whole(t) for t in texts.to_pylist()]
            return np.frombuffer(b"".join(each), np.uint32), np.array([len(x) // 4 for x in each], np.int64)
        lists = pc.split_pattern(_with_cuts(texts, bool(self.space)), _CUT)
        coded = pc.list_flatten(lists).dictionary_encode()
        by_chunk = pa.array(self._ids_of(coded.dictionary.to_pylist()), pa.large_binary()).take(coded.indices)
        _, offsets, ids = by_chunk.buffers()
        if not len(by_chunk):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        chunk_ends = np.frombuffer(offsets, np.int64)[: len(by_chunk) + 1]
        text_ends = chunk_ends[np.asarray(lists.offsets) - lists.offsets[0].as_py()] // 4
        return np.frombuffer(ids, np.uint32, count=text_ends[-1]), np.diff(text_ends)

    def _whole(self, text: str) -> bytes:
        return np.array(self.plain.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()

    def _ids_of(self, chunks: list[str]) -> list[bytes]:
        found = list(map(self.known.get, chunks))
        missing, new = [k for k, ids in enumerate(found) if ids is None], []
        for k in missing:
            letters = chunks[k].removeprefix(" ")
            if letters.isascii() and letters.isalpha():
                word = (self.space if len(letters) < len(chunks[k]) else "") + (letters.lower() if self.lower else letters)
                found[k] = array("I", [t.id for t in self.model.tokenize(word)]).tobytes()
            else:
                new.append(k)
        for first in range(0, len(new), _JOINED):
            some = new[first : first + _JOINED]
            text = _BOUNDARY.join([chunks[k] for k in some])
            ids = np.array(self.joined.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            ends = [*(np.flatnonzero(ids == self.boundary) * 4).tolist(), len(ids) * 4]
            ids, start = ids.tobytes(), 0
            for k, end in zip(some, ends, strict=True):
                found[k] = ids[start:end]
                start = end + 4
        if len(self.known) + len(missing) > CACHED_CHUNKS:
            # What this batch holds is likelier to come again than what it doesn't.
            self.known = {c: ids for c, ids in zip(chunks, found, strict=True) if c in self.known}
        room = CACHED_CHUNKS - len(self.known)
        self.known.update((chunks[k], found[k]) for k in missing[:room] if len(chunks[k]) <= CACHED_CHARS)
        return found
