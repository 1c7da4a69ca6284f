"""End-to-end pipeline tests, plus contract tests for every operator and stage on edge-case input."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    find_repeated_positions,
    generate_overlapping_texts,
    read_input_rows,
    words_of,
    write_table,
)
from tests.support import (
    list_parquet_files,
    make_dataframe,
    records,
    collect_sorted_tuples,
)
from tillhouse.llm.__main__ import main
from tillhouse.llm.byte_bpe import ByteVocabulary, round_trip
from tillhouse.llm.jaccard_join import link_near_duplicates
from tillhouse.llm.language import fit_language_model, identify_languages
from tillhouse.llm.quality import fit_importance_model, resample
from tillhouse.llm.substring_dedup import remove_repeated_windows
from tillhouse.llm.suffix_dedup import remove_repeated_passages
from tillhouse.llm.token_counts import UnigramModel, count_tokens
from tillhouse.llm.winnowing import fingerprint_documents

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
INTERNAL_COLUMNS = [
    "key",
    "other_5",
    "component",
    "links",
    "shortened",
    "lot",
    "group",
    "start",
    "a.b",
    "c`d",
]
RESULT_COLUMNS = [
    "n_words",
    "removed_spans",
    "component_id",
    "score",
    "log_weight",
    "selected",
    "token_ids",
]
OPERATORS = {
    "windows": remove_repeated_windows,
    "passages": remove_repeated_passages,
    "links": link_near_duplicates,
    "fingerprints": fingerprint_documents,
    "languages": lambda docs: identify_languages(docs, fit_language_model(docs)),
    "quality": lambda docs: resample(docs, fit_importance_model(docs, docs)),
    "bpe": lambda docs: round_trip(
        docs, ByteVocabulary.from_ranks({bytes([b]): b for b in range(256)})
    ),
    "counts": lambda docs: count_tokens(docs, UnigramModel({"a": -1.0})),
}


def make_edge_case_documents(spark, empty):
    """Build documents with nulls, duplicate rows and extra columns whose names collide with the operators' columns."""
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(
            EDGE_CASE_TEXTS + generate_overlapping_texts(0, 10, 150)
        )
    ]
    rows += [rows[-1], (None, "no id here", None, None, None), (None,) * 5]
    docs = make_dataframe(spark, DOCUMENTS_SCHEMA, [] if empty else rows)
    return docs.select(
        "*", *(lit("mine").alias(name) for name in INTERNAL_COLUMNS + RESULT_COLUMNS)
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("empty", [False, True])
@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_passthrough_columns(spark, name, empty):
    docs = make_edge_case_documents(spark, empty)
    result_df = OPERATORS[name](docs)
    rows = records(result_df)
    assert len(rows) == docs.count() and len(set(result_df.columns)) == len(
        result_df.columns
    )
    assert all(row[column] == "mine" for row in rows for column in INTERNAL_COLUMNS)


@pytest.mark.concurrent
@pytest.mark.parametrize("empty", [False, True])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES[:-1]))
def test_stage_preserves_input_schema(spark, tables, name, empty):
    docs = make_edge_case_documents(spark, empty)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, tables["sf0.001"])
    rows = records(result_df)
    assert result_df.dtypes == docs.dtypes and bool(rows) != empty
    assert all(
        row[column] == "mine"
        for row in rows
        for column in INTERNAL_COLUMNS + RESULT_COLUMNS
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("name", ["windows", "passages", "links"])
def test_deduplicator_resolves_columns_case_insensitively_and_preserves_case(
    spark, name
):
    docs = make_dataframe(
        spark,
        "doc_id long, text string",
        list(enumerate(generate_overlapping_texts(0, 10, 150))),
    )
    result_df = OPERATORS[name](docs.toDF("DOC_ID", "Text"))
    assert (
        result_df.columns[:2] == ["DOC_ID", "Text"]
        and len(records(result_df)) == docs.count()
    )


def test_packing_preserves_all_edge_case_rows(spark, tables):
    docs = make_edge_case_documents(spark, empty=False)
    assert (
        corpus_pipeline.pack_sequences(spark, docs, tables["sf0.001"])
        .where("start = 0")
        .count()
        == docs.count()
    )


def test_cli_runs_job(spark, tables, tmp_path):
    main(
        [
            "document_fingerprints",
            "--data",
            tables["sf0.001"],
            "--out",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(
        read_input_rows(tables["sf0.001"])
    )


def test_empty_input_produces_no_sequences(spark, tmp_path):
    write_table(tmp_path, "labels", "doc_id long, quality int, toxic int", [])
    assert corpus_pipeline.run(
        spark, write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, [])
    ).isEmpty()


def test_resume_rejects_changed_inputs(spark, tables, tmp_path, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("unchanged", lambda spark, docs, sf_dir: docs)]
    )
    data_dir = str(tmp_path / "data")
    out_dir = str(tmp_path / "out")
    for name in ("documents", "labels"):
        spark.range(3).write.parquet(f"{data_dir}/{name}.parquet")
    assert (
        corpus_pipeline.run(spark, data_dir, out_dir).count()
        == corpus_pipeline.run(spark, f"{data_dir}/", out_dir).count()
        == 3
    )

    with pytest.raises(ValueError, match="other inputs"):
        corpus_pipeline.run(spark, tables["sf0.001"], out_dir)
    spark.range(1).write.mode("append").parquet(f"{data_dir}/documents.parquet")
    with pytest.raises(ValueError, match="other inputs"):
        corpus_pipeline.run(spark, data_dir, out_dir)


def test_applies_all_stages_and_skips_completed_stages_on_rerun(
    spark, tables, tmp_path
):
    packed_pieces = collect_sorted_tuples(
        corpus_pipeline.run(spark, tables["sf0.01"], str(tmp_path))
    )
    language_filtered, quality_filtered, doc_deduped, passage_deduped = (
        {
            row["doc_id"]: row
            for row in records(spark.read.parquet(str(tmp_path / name)))
        }
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert (
        set(language_filtered)
        > set(quality_filtered)
        > set(doc_deduped)
        >= set(passage_deduped)
        == {piece[0] for piece in packed_pieces}
    )

    labels = read_input_rows(tables["sf0.01"], "labels")
    assert sum(
        (label["doc_id"] in quality_filtered) == label["quality"] for label in labels
    ) > 0.98 * len(labels)
    assert len({row["text"] for row in doc_deduped.values()}) == len(doc_deduped)
    doc_ids = sorted(doc_deduped)
    texts = [doc_deduped[doc_id]["text"] for doc_id in doc_ids]
    for doc_id, text, removed_positions in zip(
        doc_ids, texts, find_repeated_positions(texts, 50, keep_first=True), strict=True
    ):
        output_row = passage_deduped.get(doc_id, {"text": "", "n_chars": 0})
        assert words_of(output_row["text"]) == [
            word
            for pos, word in enumerate(words_of(text))
            if pos not in removed_positions
        ]
        assert output_row["n_chars"] == len(output_row["text"])

    files_before_rerun = list_parquet_files(tmp_path)
    assert (
        collect_sorted_tuples(
            corpus_pipeline.run(spark, tables["sf0.01"], str(tmp_path))
        )
        == packed_pieces
    )
    assert list_parquet_files(tmp_path) == files_before_rerun
