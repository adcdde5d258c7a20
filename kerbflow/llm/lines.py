"""Remove boilerplate lines that are repeated across many documents.

Lines are exploded, normalised and hashed, and documents are counted per hash. Only the positions of the
lines to drop are joined back, so each text is shuffled once and reassembled in place.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.expressions import evaluate_once
from kerbflow.llm.columns import (
    bind,
    fingerprint,
    split_lines,
    lower_ascii,
    strip_whitespace,
)
from kerbflow.llm.corpus import (
    row_id,
    row_text,
    select_rows_by_key,
    select_texts_by_key,
    unnest_with_text,
    join_annotations,
)
from kerbflow.operators.lookups import lookup_join
from kerbflow.storage.scratch import leaves_only_result, materialize

MIN_DOCUMENTS = 3
MIN_LENGTH = 20


def deduplicate_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return each row's `doc_id`, deduplicated `text`, original line count `n_lines`, and `n_dropped`.

    Lines are compared after trimming whitespace and lowercasing ASCII letters. A line of at least `min_length`
    code points that occurs in at least `min_documents` documents is dropped from all but the one with the
    largest id, which keeps every occurrence. Rows sharing an id count as one document, as do all null ids,
    which sort first. A null or empty text is one empty line, and a text with every line dropped becomes empty.
    """
    return _with_dropped_positions(docs, min_documents, min_length).select(
        row_id(),
        _reassemble_text().alias("text"),
        F.size(split_lines(row_text())).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Remove lines as in `deduplicate_lines`, preserving the input columns and dropping rows that become blank."""
    rows = _with_dropped_positions(docs, min_documents, min_length).withColumn(
        "left", evaluate_once(_reassemble_text())
    )
    return unnest_with_text(
        rows.filter(F.isnull("dropped") | (strip_whitespace(F.col("left")) != "")),
        F.col("left"),
    )


def _with_dropped_positions(
    docs: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    return join_annotations(
        select_rows_by_key(docs),
        _dropped_lines(select_texts_by_key(docs), min_documents, min_length),
    )


@leaves_only_result
def _dropped_lines(texts: DataFrame, min_documents: int, min_length: int) -> DataFrame:
    exploded = texts.select(
        "key", F.posexplode(split_lines(F.col("text"))).alias("position", "line")
    )
    trimmed = exploded.withColumn(
        "line", evaluate_once(strip_whitespace(F.col("line")))
    ).filter(F.length("line") >= min_length)
    lines = materialize(
        trimmed.select(
            "key", "position", fingerprint(lower_ascii(F.col("line"))).alias("hash")
        )
    )

    hash_doc_pairs = lines.select("hash", "key.doc_id").distinct()
    doc_freqs = hash_doc_pairs.groupBy("hash").agg(
        F.count("*").alias("documents"), F.max("doc_id").alias("keeper")
    )
    boilerplate = materialize(
        doc_freqs.filter(F.col("documents") >= min_documents).drop("documents")
    )

    dropped = lookup_join(lines, boilerplate, ["hash"], "inner").filter(
        ~F.col("key.doc_id").eqNullSafe(F.col("keeper"))
    )
    return dropped.groupBy("key").agg(F.collect_set("position").alias("dropped"))


def _reassemble_text() -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        positions = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped")
        return F.array_join(
            F.transform(positions, lambda position: lines[position]), "\n"
        )

    return F.when(F.isnull("dropped"), row_text()).otherwise(
        bind(split_lines(row_text()), join_remaining_lines)
    )
