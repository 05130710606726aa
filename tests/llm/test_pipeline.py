"""Test the pipeline end to end and each stage on edge cases. All texts are synthetic."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.corpus import (
    generate_toxic_text,
    assert_colliding_columns_preserved,
    generate_edge_case_rows,
    create_documents_df,
    junk,
    create_labels_df,
    prose,
    with_colliding_columns,
)
from tests.llm.test_packing import (
    group_segments,
    extract_token_ids,
    load_reference_tokenizer,
)
from tests.support import column, collect_records

SHARED_PASSAGE = prose(500, 60)
CLEAN_DOCS = {n: prose(n, 60 + n) for n in range(150)}
LOW_QUALITY_DOCS = {n: junk(n) for n in range(200, 240)}
TOXIC_DOCS = {n: generate_toxic_text(n, ["idiot", "scum"]) for n in range(300, 340)}
DUPLICATE_DOCS = {400: CLEAN_DOCS[1], 401: CLEAN_DOCS[2].replace(" ", "  ")}
SHARED_PASSAGE_DOCS = {
    500: f"{prose(501)}({SHARED_PASSAGE})",
    501: f"[{SHARED_PASSAGE}]{prose(502)}",
}


def with_metadata(df):
    return df.withColumns({"lang": lit("xx"), "n_chars": length("text").cast("long")})


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    texts = (
        CLEAN_DOCS
        | LOW_QUALITY_DOCS
        | TOXIC_DOCS
        | DUPLICATE_DOCS
        | SHARED_PASSAGE_DOCS
    )
    labels = [
        (n, int(n not in LOW_QUALITY_DOCS), int(n in TOXIC_DOCS))
        for n in texts
        if n % 4
    ]
    with_metadata(create_documents_df(spark, texts.items())).write.parquet(
        str(path / "documents.parquet")
    )
    create_labels_df(spark, labels, "quality", "toxic").write.parquet(
        str(path / "labels.parquet")
    )
    return str(path)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, folder):
    packed = group_segments(
        collect_records(corpus_pipeline.run(spark, folder)), "doc_id", "start"
    )
    expected = CLEAN_DOCS | {
        n: text.replace(SHARED_PASSAGE, "") for n, text in SHARED_PASSAGE_DOCS.items()
    }
    tokenize = load_reference_tokenizer()
    assert {n: extract_token_ids(segments) for n, segments in packed.items()} == {
        n: [*tokenize(text), 1] for n, text in expected.items()
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    input_df = with_colliding_columns(
        with_metadata(create_documents_df(spark, generate_edge_case_rows()))
    )
    result_df = stage(spark, input_df, folder)
    empty_result_df = stage(spark, input_df.limit(0), folder)
    assert (
        empty_result_df.dtypes == result_df.dtypes
        and collect_records(empty_result_df) == []
    )
    if name == "packing":
        assert set(column(result_df, "doc_id")) == {
            doc_id for doc_id, _ in generate_edge_case_rows()
        }
    else:
        rows = collect_records(result_df)
        assert result_df.dtypes == input_df.dtypes
        assert all(
            row["n_chars"] == len(row["text"])
            for row in rows
            if row["text"] is not None
        )
        assert_colliding_columns_preserved(rows)
