"""Helpers for reading documents and passing them through operators with their other columns preserved.

Inside an operator, all of a document's columns are nested in a single `row` struct, so the operator's
working columns can't collide with the caller's.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.sources.tables import table_path
from kerbflow.storage.files import Folder


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table. A single file may have only one row group, so it is repartitioned across cores."""
    path = table_path(data_dir, "documents")
    docs = spark.read.parquet(path)
    return (
        docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
        if Folder(spark, path).is_file()
        else docs
    )


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations table, which has one row per turn."""
    return spark.read.parquet(table_path(data_dir, "conversations"))


def nest_rows(docs: DataFrame) -> DataFrame:
    return docs.select(F.struct("*").alias("row"))


def row_id() -> Column:
    return F.col("row.doc_id").cast("long").alias("doc_id")


def row_text() -> Column:
    return F.coalesce(F.col("row.text").cast("string"), F.lit(""))


def row_join_key() -> Column:
    """Build the key for joining results back. It is never null and distinguishes texts that share an id."""
    return F.struct(row_id(), F.xxhash64(row_text()).alias("version")).alias("key")


def first_key(*order_by: Column) -> Column:
    """Return the `key` of a group's first row, sorted ascending by `order_by` and then `doc_id`, null ids last."""
    return F.min_by("key", F.struct(*order_by, F.isnull("key.doc_id"), "key"))


def select_texts_by_id(docs: DataFrame) -> DataFrame:
    return nest_rows(docs).select(row_id(), row_text().alias("text"))


def select_texts_by_key(docs: DataFrame) -> DataFrame:
    return nest_rows(docs).select(row_join_key(), row_text().alias("text"))


def select_rows_by_key(docs: DataFrame) -> DataFrame:
    return nest_rows(docs).select(row_join_key(), "row")


def join_annotations(
    rows: DataFrame, annotations: DataFrame, how: str = "left"
) -> DataFrame:
    """Join wide document rows to narrow annotations on `key`.

    The annotations grow with the corpus, so they are not broadcast. A shuffle hash join avoids sorting the texts.
    """
    return rows.join(annotations.hint("shuffle_hash"), "key", how)


def filter_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of `docs` for each `key` in `keys`."""
    return join_annotations(
        select_rows_by_key(docs).dropDuplicates(["key"]),
        keys.select("key"),
        "left_semi",
    ).select("row.*")


def unnest_with_text(rows: DataFrame, text: Column) -> DataFrame:
    """Restore the original columns with `text` replaced. Null texts stay null; `n_chars` is updated if present."""
    rewritten = rows.select("row", F.when(F.isnotnull("row.text"), text).alias("text"))
    row = F.col("row").withField("text", F.col("text"))
    row_schema = rows.schema["row"].dataType
    if "n_chars" in row_schema.names:
        row = row.withField("n_chars", F.length("text").cast("long"))
    return rewritten.select(row.alias("row")).select("row.*")
