"""The operators of this package, each applied to a folder of stored tables.

Every function takes the session and the folder, reads the whole table it works on, and
returns one row for each document, page or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm import exact_copies, licenses, line_copies, near_copies, packing, page_text, phrases, quality_rules, secrets, token_files, toxicity
from tidelake.llm import piece_ids as pieces
from tidelake.llm.storage import new_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies, and which copy stays."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return exact_copies.mark_exact_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, and where they are.

    ``base_sha256`` is a checksum of the spans found by form alone, ``spans`` lists all.
    """
    found = secrets.with_secrets(_table(spark, folder, "documents").select("doc_id", "text"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_form = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", *map(count, secrets.KINDS[:3]), F.sha2(listed(by_form), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus of token ids and read it back: place, size and checksum of every document."""
    corpus = new_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), corpus)
    return token_files.read_token_files(spark, corpus).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in training sequences of 4096 tokens: every piece, its checksum and its place."""
    return packing_report(_table(spark, folder, "documents"))


def packing_report(docs: DataFrame, capacity: int = 4096) -> DataFrame:
    """The packed pieces of ``docs`` with a checksum in place of their ids."""
    pieces = packing.token_pieces(docs, _tokenizer("word_bpe_49k.json"), end_id=2, capacity=capacity)
    pieces = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack_pieces(pieces, capacity)


def _held_out(doc_id):
    """A fifth of the documents, by a checksum of their ids; their labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The toxicity model, without the labels that are held out to measure it."""
    return toxicity.fit_toxicity(docs, labels.where(~_held_out("doc_id")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.with_toxicity(docs, toxicity_model(docs, _table(spark, folder, "labels")))
    predicted = (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    passages = F.size("toxic_passages").cast("long").alias("n_passages")
    return scored.select("doc_id", _held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"), predicted, passages)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition, distance from the language and verdict for every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    rated = quality_rules.with_quality(docs, quality_rules.language_references(docs))
    return rated.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "character_distance", "word_distance")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_copies.near_copy_groups(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    texts = page_text.with_main_text(_table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice: its document, license, span and coverage."""
    found = licenses.with_licenses(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.explode("licenses").alias("notice")).select("doc_id", "notice.*")


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document: their number, their checksum, and whether they give the text back."""
    found = pieces.with_piece_ids(_table(spark, folder, "documents").select("doc_id", "text"), _tokenizer("piece_bpe_32k.model"))
    same = F.coalesce(F.col("text"), F.lit("")) == F.col("decoded")
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"), same.alias("round_trip"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of every language whose words belong together most."""
    return phrases.top_phrases(_table(spark, folder, "documents"))


def unshared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines every document has and loses to others, and a checksum of the text that stays."""
    kept = line_copies.drop_shared_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
