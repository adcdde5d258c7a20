"""Queries that run each operator on the stored tables with its production settings.

Large outputs are reduced to digests, which can be used to compare two runs or two versions of a corpus.
Tokenizer files are loaded from the directory set in the `TOKENIZER_DIR` environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.llm import quality
from kerbflow.llm.columns import words_of
from kerbflow.llm.corpus import read_documents
from kerbflow.llm.exact_duplicates import find_exact_duplicate_groups
from kerbflow.llm.license_templates import COMMON_NAME_TEMPLATES
from kerbflow.llm.licenses import find_licenses
from kerbflow.llm.lines import deduplicate_lines
from kerbflow.llm.near_duplicates import find_near_duplicate_groups
from kerbflow.llm.packing import pack_chunks
from kerbflow.llm.secrets import GENERIC_RULES, find_secrets
from kerbflow.llm.sentence_pieces import encode_documents
from kerbflow.llm.sketches import SimilarityConfig
from kerbflow.llm.substrings import deduplicate_passages
from kerbflow.llm.tokens import tokenize_and_chunk

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, `base_failed` (too short or repetitive) and `kept` flag."""
    signals = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base_failed = quality.apply_formula(
        quality.RULES["too_short"]
    ) | quality.apply_formula(quality.RULES["repeated_phrases"])
    evaluated = quality.evaluate_documents(
        read_documents(spark, data_dir), report=signals
    )
    return evaluated.select(
        "doc_id", *signals, base_failed.alias("base_failed"), "kept"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a digest of the generic rule matches."""

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_spans_by_kind(*generic_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and top score, with mention counts and positions for the three most common."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    name_matches = F.filter(
        "matches",
        lambda match: match["template"].isin(
            [template.name for template in COMMON_NAME_TEMPLATES]
        ),
    )
    return find_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("long").alias("n_base"),
        F.array_min(name_matches["start"]).alias("first_word"),
        F.array_max(name_matches["start"]).alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of boilerplate lines dropped from each document and a digest of the remaining text."""
    cleaned = deduplicate_lines(read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and a digest of the decoded text."""
    encoded = encode_documents(
        read_documents(spark, data_dir),
        get_tokenizer_path(SENTENCE_PIECE_FILE),
        read_back=True,
    )
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return encoded.select(
        "doc_id", "ids", n_tokens, F.sha2("decoded", 256).alias("decoded_sha256")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in duplicate passages and a digest of the remaining words."""
    cleaned = deduplicate_passages(read_documents(spark, data_dir)).withColumn(
        "words", words_of(F.col("text"))
    )
    return cleaned.select(
        "doc_id",
        (F.size("words") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("words", " "), 256).alias("kept_sha256"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using two-word shingles."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=2, percent=80)
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum in place of its token ids."""
    chunks = tokenize_and_chunk(
        read_documents(spark, data_dir), get_tokenizer_path(BYTE_BPE_FILE)
    )
    return pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace differences."""
    return find_exact_duplicate_groups(read_documents(spark, data_dir))
