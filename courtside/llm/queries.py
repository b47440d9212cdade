"""The text operators applied to whole tables, as jobs ``job(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import (kneser_ney, language_id, line_field, ngram_quality, packing, pair_index_bpe,
                           residue_negatives, secret_scan, severity, simhash, site_lines, token_alignment,
                           weighted_sampling)

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
#: Field score from which a document is predicted to be good.
GOOD_SCORE = 0.7


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A file of the tokenizer folder, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is good, from a field over its lines."""
    documents = table(spark, data_dir, "documents")
    field = line_field.fit(documents, table(spark, data_dir, "labels"))
    good = (F.col("score") >= GOOD_SCORE).cast("int")
    return line_field.score(documents, field).withColumn("predicted", good)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens, packed into sequences of at most 2,048."""
    return packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_file(WORD_TOKENIZER))


def grade_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of toxic language in each document."""
    documents = table(spark, data_dir, "documents")
    return severity.grade(documents, severity.fit(documents, table(spark, data_dir, "labels")))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from the labelled ones."""
    documents = table(spark, data_dir, "documents")
    pieces = language_id.vocabulary(tokenizer_file(PIECE_MODEL))
    languages, odds = language_id.fit(documents, pieces)
    return language_id.identify(documents, languages, pieces, odds)


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint, and how far half an edit moves it."""
    return weighted_sampling.edited_fingerprints(table(spark, data_dir, "documents"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets."""
    documents = table(spark, data_dir, "documents")
    odds = secret_scan.transition_odds(documents)
    found = secret_scan.find_secrets(documents, odds, ["doc_id"])

    def number(kind: str) -> Column:
        place = secret_scan.KINDS.index(kind)
        return F.size(F.filter("known", lambda span: span["kind"] == place)).cast("long").alias(f"n_{kind}")

    return found.select(
        "row.doc_id", number("assign"), number("access"), number("hex"),
        F.sha2(secret_scan.span_list(F.col("known")), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("spans")).alias("spans"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash and the group of near-duplicates it belongs to."""
    groups = simhash.near_duplicates(table(spark, data_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    tokenizer = tokenizer_file(WORD_TOKENIZER)
    encoded = pair_index_bpe.encode(table(spark, data_dir, "documents"), tokenizer)
    return pair_index_bpe.decode(encoded, tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's rule counts and whether it is kept."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    trusted = ngram_quality.trusted_ids(table(spark, data_dir, "labels"))
    weights = ngram_quality.slot_weights(documents, trusted)
    return ngram_quality.measure(documents, weights, ["doc_id"]).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "score")


def drop_boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the lines that its source repeats on many documents."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return site_lines.drop_boilerplate(documents).select(
        "row.doc_id", F.col("cleaned").alias("text"), "n_dropped")


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a model of four fifths of the documents."""
    documents = table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    model = kneser_ney.fit(documents.where(~held_out))
    return kneser_ney.score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def mine_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth vector, the misleading rows of other labels to train against.

    One label in seven is moved on by one, as wrongly labelled rows would be.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = table(spark, data_dir, "embeddings").select(
        "vec_id", label.alias("label"), F.col("embedding").alias("vector"))
    return residue_negatives.mine(vectors, F.col("vec_id") % 100 == 0)


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer overlap in each document."""
    return token_alignment.measure(table(spark, data_dir, "documents"), tokenizer_file(BYTE_TOKENIZER),
                                   tokenizer_file(PIECE_MODEL))
