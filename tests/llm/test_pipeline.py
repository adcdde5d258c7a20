import struct
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.serializers import CloudPickleSerializer
from tokenizers import Tokenizer

import corpus_pipeline
from kerbflow.llm import queries
from kerbflow.llm.exact_duplicates import drop_exact_duplicates
from kerbflow.llm.lines import drop_repeated_lines
from kerbflow.llm.quality import keep_good_documents
from kerbflow.llm.secrets import redact_secrets
from kerbflow.storage.scratch import materialize, get_scratch_root
from tests.llm.support import (
    assert_documents_equal,
    assert_rows_equal,
    documents,
    edge_case_rows,
    random_text,
)
from tests.support import collect_rows


def decode_documents(chunks_df):
    tokenizer = Tokenizer.from_file(
        str(queries.get_tokenizer_path(queries.BYTE_BPE_FILE))
    )
    ids_by_doc = defaultdict(list)
    for doc_id, _, ids in sorted(
        collect_rows(chunks_df.select("doc_id", "piece", "ids"))
    ):
        ids_by_doc[doc_id] += struct.unpack(f"<{len(ids) // 4}I", ids)
    return {doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()}


def test_pipeline_applies_all_stages_and_cleans_up_intermediate_output(spark, tmp_path):
    # The footer and password are synthetic test data.
    footer = "\nSubscribe to our weekly newsletter"
    first = random_text(1, 900)
    second = random_text(2, 80)
    third = random_text(3, 80)
    rows = [
        (1, first + footer),
        (2, first + " with another ending"),
        (3, f"{second} password=made-up-for-this-test{footer}"),
        (4, third + footer),
        (5, "too short" + footer),
        (6, None),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    scratch_dir = Path(get_scratch_root(spark).removeprefix("file:"))
    existing_paths = set(scratch_dir.iterdir())
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert decode_documents(packed_df) == {
        1: first,
        3: f"{second} [SECRET]",
        4: third + footer,
    }
    assert len(set(scratch_dir.iterdir()) - existing_paths) == 1


def test_stages_handle_edge_case_rows_and_preserve_columns(spark):
    rows = edge_case_rows()
    docs_df = documents(spark, rows)
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        docs_df = materialize(stage(spark, docs_df, ""))
    expected = [
        row for row in dict.fromkeys(rows) if len(set((row[1] or "").split())) >= 50
    ]
    assert_documents_equal(docs_df, expected)
    assert pack(spark, docs_df, "").filter("piece = 0").count() == len(expected)


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "operator",
    [keep_good_documents, redact_secrets, drop_repeated_lines, drop_exact_duplicates],
)
def test_native_operators_do_not_serialize_python_code(spark, operator, monkeypatch):
    docs_df = documents(spark, [(1, random_text(1, 60))])
    monkeypatch.delattr(CloudPickleSerializer, "dumps")
    assert_documents_equal(operator(docs_df), [(1, random_text(1, 60))])


@pytest.mark.parametrize(
    "stage", corpus_pipeline.STAGES[1:], ids=lambda stage: stage[0]
)
def test_downstream_stages_handle_unfiltered_null_and_blank_rows(spark, stage):
    result_df = stage[1](
        spark, documents(spark, [(1, None), (2, ""), (None, "\n")]), ""
    )
    assert_rows_equal(result_df.select("doc_id"), [(1,), (2,), (None,)])
