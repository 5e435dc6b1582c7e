"""Toxicity of texts from their worst passages.

Words and word stems get log-odds of standing in toxic rather than clean documents, shrunk by a
Dirichlet prior so that rare ones say little. Every other word costs a little, so each text is a
row of scores with a negative mean. A linear-time scan finds every passage of maximal score.
How high such scores get in clean texts of the same length follows an extreme-value
distribution, which turns them into probabilities and these into the document's score.
"""

from __future__ import annotations

import dataclasses
import functools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.arrow_text import split_words, text_slices
from tidelake.llm.storage import new_folder, stored

#: Labelled documents that the model is fitted on at most, chosen by a hash of their ids.
TRAINING_DOCUMENTS = 6_000
#: Stems are the first letters of a word, this many.
STEMS = range(4, 11)
#: A word or stem enters the model when its log-odds are so many standard errors above zero and it
#: stands in at least this share of the toxic training texts. The share bounds the model's size.
LEAST_Z, LEAST_SHARE = 4.0, 0.01
#: Weight of the prior: one sighting for each word, and so many shared out by how common words are.
PRIOR_WORDS = 1000.0
#: The score of a word that the model doesn't know.
OTHER = -0.05


@dataclasses.dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of words (length 0) and of stems by their length, and the extreme-value parameters.

    ``even`` is the probability of a text's best passage at which toxic and clean are equally likely.
    """

    odds: dict[int, dict[str, float]]
    decay: float = 1.0
    scale: float = 1.0
    even: float = 0.01

    def chance(self, score: float, n_words: int) -> float:
        """The probability that a clean text of ``n_words`` holds a passage of at least ``score``."""
        return -math.expm1(-self.scale * n_words * math.exp(-self.decay * score))


_SIGNS = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$"


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` marks with ``toxic`` 0 or 1.

    Labels without an id or a value are left out, and of several for one id the highest counts.
    At most :data:`TRAINING_DOCUMENTS` documents are used. Without toxic or without clean ones
    no word is toxic.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    some = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    # At most TRAINING_DOCUMENTS pairs of numbers. Copies of a text say no more than one of them.
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(some), "doc_id")
    texts = texts.groupBy(F.xxhash64("text").alias("text_id")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic"))
    texts = stored(texts, new_folder(docs.sparkSession, "toxicity"), "training")

    word = F.regexp_replace(F.lower("word"), _SIGNS, "")
    words = texts.select("text_id", "toxic", F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("word"))
    words = words.select("text_id", "toxic", word.alias("word")).where("word <> ''").distinct()
    parts = [F.struct(F.lit(0).alias("length"), F.col("word").alias("part"))]
    parts += [F.when(F.length("word") >= n, F.struct(F.lit(n).alias("length"), F.substring("word", 1, n).alias("part"))) for n in STEMS]
    toxic = F.col("toxic") == 1
    each = words.select("text_id", toxic.alias("toxic"), F.explode(F.array_compact(F.array(*parts))).alias("at")).select("text_id", "toxic", "at.*")
    # Several words of one text with the same stem all count.
    counts = each.groupBy("length", "part").agg(F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("good"))
    totals = words.agg(F.count_if(toxic), F.count_if(~toxic)).first()
    bad, good = (float(n) for n in totals)
    if not bad or not good:
        return ToxicityModel({})
    prior = 1 + (F.col("bad") + F.col("good")) * (PRIOR_WORDS / (bad + good))
    in_bad, in_good = F.col("bad") + prior * (bad / (bad + good)), F.col("good") + prior * (good / (bad + good))
    odds = F.log(in_bad / (bad + PRIOR_WORDS - in_bad)) - F.log(in_good / (good + PRIOR_WORDS - in_good))
    z = odds / F.sqrt(1 / in_bad + 1 / in_good)
    least = max(3.0, LEAST_SHARE * texts.where(toxic).count())
    chosen = counts.where(F.col("bad") >= least).select("length", "part", odds.alias("odds"), z.alias("z")).where(F.col("z") >= LEAST_Z)
    by_length: dict[int, dict[str, float]] = {}
    for length, part, value, _ in chosen.collect():
        by_length.setdefault(length, {})[part] = value
    model = ToxicityModel(by_length)
    best = F.coalesce(F.array_max(F.transform("toxic_passages", lambda p: p["score"])), F.lit(0.0))
    # A row of three numbers for each training document.
    rows = with_toxicity(texts, dataclasses.replace(model, even=1.0)).select("toxic", "n_words", best).collect()
    return _calibrated(model, np.array(rows, float).reshape(-1, 3))


def _calibrated(model: ToxicityModel, rows: np.ndarray) -> ToxicityModel:
    """Fit the extreme-value distribution to clean texts and find where toxic ones begin.

    ``rows`` hold the label, the number of words and the highest passage score of each text.
    """
    toxic, n_words, best = rows[:, 0] == 1, np.maximum(rows[:, 1], 1), rows[:, 2]
    high = best[~toxic & (best > 0)]
    if not len(high) or not toxic.any():
        return dataclasses.replace(model, scale=1 / n_words.sum())
    floor = high.min()
    decay = 1 / max(high.mean() - floor, 0.1)
    # So many clean texts hold a passage at all, for so many words read.
    scale = len(high) / n_words[~toxic].sum() * math.exp(decay * floor)
    model = dataclasses.replace(model, decay=decay, scale=scale)
    log_chance = np.log([max(model.chance(s, n), 1e-300) if s > 0 else 1.0 for s, n in zip(best, n_words, strict=True)])
    order = np.argsort(log_chance)
    right = np.cumsum(np.where(toxic[order], 1, -1))
    cut = int(right.argmax())
    edge = log_chance[order[cut : cut + 2]].mean()
    return dataclasses.replace(model, even=min(math.exp(edge), 0.5))


def maximal_passages(places: list[int], scores: list[float], other: float = OTHER) -> list[tuple[int, int, float]]:
    """All maximal scoring passages as ``(start, end, score)`` in words, the end exclusive.

    ``places`` are the word positions with the given positive ``scores``; every word between
    them scores ``other``, which is negative. Each passage on the stack keeps the running total
    before and after it; a new one is joined to the nearest earlier one that starts lower, if
    that gains. Each passage also remembers that earlier one, so that what was passed over once is
    never looked at again and the time is linear in the number of places.
    """
    found: list[tuple[int, int, float, float]] = []
    lower: list[int] = []
    total, at = 0.0, 0
    for place, score in zip(places, scores, strict=True):
        total += other * (place - at)
        start, end, before, after = place, place + 1, total, total + score
        total, at = after, end
        k = len(found) - 1
        while True:
            while k >= 0 and found[k][2] >= before:
                k = lower[k]
            if k < 0 or found[k][3] >= after:
                break
            (start, _, before, _), earlier = found[k], lower[k]
            del found[k:], lower[k:]
            k = earlier
        found.append((start, end, before, after))
        lower.append(k)
    return [(start, end, after - before) for start, end, before, after in found]


def _word_scores(words: pa.Array, model: ToxicityModel) -> np.ndarray:
    """The highest log-odds that the model has for each word or one of its stems, or else 0."""
    plain = pc.replace_substring_regex(pc.utf8_lower(words), _SIGNS, "")
    best = np.zeros(len(words))
    for length, odds in model.odds.items():
        known = pc.index_in(pc.utf8_slice_codeunits(plain, 0, length) if length else plain, pa.array(list(odds), pa.string()))
        values = np.append(list(odds.values()), 0.0)
        best = np.maximum(best, values[pc.fill_null(known, -1).to_numpy(zero_copy_only=False)])
    return best


_PASSAGES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def _score(batches: Iterable[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        words, counts = split_words(batch.column("text"))
        coded = words.dictionary_encode()
        scores = _word_scores(coded.dictionary, model)[coded.indices.to_numpy(zero_copy_only=False)]
        hits, ends = np.flatnonzero(scores), np.cumsum(counts)
        owner = np.searchsorted(ends, hits, side="right")
        toxicity, passages = np.full(len(counts), model.even / (model.even + 1)), [[] for _ in counts]
        for row in np.unique(owner):
            mine = hits[slice(*np.searchsorted(owner, [row, row + 1]))]
            n = int(counts[row])
            found = maximal_passages((mine - (ends[row] - n)).tolist(), scores[mine].tolist())
            chances = [model.chance(score, n) for _, _, score in found]
            toxicity[row] = model.even / (model.even + min(chances))
            passages[row] = [dict(zip(("start", "end", "score"), p, strict=True)) for p, c in zip(found, chances, strict=True) if c <= model.even]
        columns = [*batch.columns, pa.array(counts, pa.int64()), pa.array(toxicity), pa.array(passages, _PASSAGES)]
        yield pa.record_batch(columns, [*batch.schema.names, "n_words", "toxicity", "toxic_passages"])


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``n_words``, ``toxicity`` from 0 to 1, and ``toxic_passages``, the significant ones.

    A passage has ``start`` and ``end`` in words, the end exclusive, and its ``score``. Toxicity
    is 0.5 or more where a text has such a passage. Texts that are null, empty or without toxic
    words get the same low score. Columns of the three new names are replaced.
    """
    docs = docs.drop("n_words", "toxicity", "toxic_passages")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    passages = "toxic_passages array<struct<start:bigint,end:bigint,score:double>>"
    return docs.mapInArrow(functools.partial(_score, model=model), f"{schema}, n_words long, toxicity double, {passages}")
