"""Tests for each stage of the corpus pipeline. All documents and the PII in them are synthetic."""

import pytest

import corpus_pipeline
from ordercast.llm.tables import stored
from tests.llm.corpora import (
    collect_by_id,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = prose(900, 30)
INJECTED_TEXTS = {
    100: "!! ".join(prose(100).split()).upper(),
    101: None,
    102: f"{prose(5)} The end.",
    103: f"{prose(103)} {QUESTION}",
    104: f"{prose(104)} Born on May 1, 1990, reachable at ann@example.com.",
}


def write_tables(spark, data_dir, texts):
    rows = [(doc_id, text, None, "web", text and len(text)) for doc_id, text in texts]
    with_conflicting_columns(make_df(spark, rows, DOCUMENT_SCHEMA)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_df(spark, [(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_affects_only_its_target_documents(spark, folder):
    low_quality_texts = {
        doc_id: "!! ".join(prose(doc_id).split()).upper() for doc_id in range(200, 210)
    }
    texts = (
        {doc_id: prose(doc_id) for doc_id in range(80)}
        | INJECTED_TEXTS
        | low_quality_texts
    )
    docs_df = input_df = write_tables(spark, folder, [*texts.items(), (7, texts[7])])
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for (_, stage), affected_ids in zip(
        filters, [{100, 101, *low_quality_texts}, {102}, {103}, {104}], strict=True
    ):
        docs_df = stored(stage(spark, docs_df, folder), "stage")
        output_texts = collect_by_id(docs_df, "text")
        assert docs_df.schema == input_df.schema
        assert {
            doc_id
            for doc_id, text in texts.items()
            if output_texts.get(doc_id, "gone") != text
        } == affected_ids
        texts = output_texts
    assert (
        "ann@" not in texts[104]
        and docs_df.filter("n_chars = length(text) AND quality = 'mine'").count() == 81
    )
    token_rows = tokenize(spark, docs_df, folder).collect()
    assert sorted(row.doc_id for row in token_rows) == sorted(texts)
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) > 0 for row in token_rows
    )


@pytest.mark.parametrize(
    ("name", "rows"),
    [("near_dedup", 10), ("decontamination", 11), ("pii", 11), ("bpe", 11)],
)
def test_downstream_stages_handle_unfiltered_edge_cases(spark, folder, name, rows):
    write_tables(spark, folder, [])
    assert (
        stored(
            dict(corpus_pipeline.STAGES)[name](
                spark, make_edge_case_documents(spark), folder
            ),
            "stage",
        ).count()
        == rows
    )


def test_empty_corpus_produces_no_tokens(spark, folder):
    write_tables(spark, folder, [])
    tokens_df = corpus_pipeline.run(spark, folder)
    assert tokens_df.collect() == [] and tokens_df.columns == [
        "doc_id",
        "n_tokens",
        "token_ids",
        "round_trip",
    ]
