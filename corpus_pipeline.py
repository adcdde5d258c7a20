"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one, and all but the last preserve the input columns.
The first stage filters out null and empty texts as too short; later stages treat null text as empty.
Duplicate rows are retained until near-duplicate removal. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.llm.corpus import read_documents
from kerbflow.llm.lines import drop_repeated_lines
from kerbflow.llm.near_duplicates import drop_near_duplicates
from kerbflow.llm.packing import pack_chunks
from kerbflow.llm.quality import keep_good_documents
from kerbflow.llm.queries import BYTE_BPE_FILE, get_tokenizer_path
from kerbflow.llm.secrets import redact_secrets
from kerbflow.llm.sketches import SimilarityConfig
from kerbflow.llm.tokens import tokenize_and_chunk
from kerbflow.storage.scratch import leaves_only_result, materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return keep_good_documents(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents, keeping each in one, and drop documents left blank."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using 80% similarity over five-word shingles."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping the documents that contain them."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum and its position in a packed sequence."""
    chunks = tokenize_and_chunk(docs, get_tokenizer_path(BYTE_BPE_FILE)).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    packed = pack_chunks(chunks)
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `<sf_dir>/documents.parquet`, writing each one's result for the next to read."""
    return _packed_corpus(read_documents(spark, sf_dir), sf_dir)


@leaves_only_result
def _packed_corpus(docs: DataFrame, sf_dir: str) -> DataFrame:
    *cleaning_stages, (_, pack) = STAGES
    for name, stage in cleaning_stages:
        docs = materialize(stage(docs.sparkSession, docs, sf_dir), name)
    return pack(docs.sparkSession, docs, sf_dir)
