"""Tests that each pipeline stage drops only the documents it targets."""

import pytest

from corpus_pipeline import STAGES, keep_known_languages, run
from placeloom.llm.language_id import save_language_model
from placeloom.llm.tables import read_corpus_table
from placeloom.storage.scratch import materialize
from tests.helpers import assert_rows, frame, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, LONG_TEXT, make_numbered_documents, prose

SCHEMA = """doc_id bigint, text string, lang string,
    lang_pred int, kept int, fingerprint int, contaminated int, row int, token_ids int"""
BENCHMARK_ITEM = prose(50, 30)
CLEAN_DOCS = {i: prose(i, 80, "bb" if i % 2 else "aa") for i in range(20)}
CLEAN_DOCS |= {20: LONG_TEXT, 22: f"{prose(22, 700)} {BENCHMARK_ITEM}"}
DROPPED_BY_STAGE = {
    "language_id": {30: None, 32: "", 34: "12 + 30"},
    "exact_dedup": {40: CLEAN_DOCS[0], 42: CLEAN_DOCS[2].replace(" ", "")},
    "simhash_near_dedup": {50: CLEAN_DOCS[4].upper(), 52: f"{LONG_TEXT} one more"},
    "decontamination": {60: f"{prose(60, 100)} {BENCHMARK_ITEM.upper()}"},
}
FOREIGN_TEXTS = [
    "这是一个用来测试的句子。",
    "Это предложение написано по-русски.",
    "qzxv jjkq bdfgh",
]


def table(spark, rows):
    languages = {0: "aa", 1: "bb"}
    full_rows = [
        (doc_id, text, doc_id and languages[doc_id % 2] or None, 1, 2, 3, 4, None, 6)
        for doc_id, text in rows
    ]
    return frame(spark, full_rows, SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("planted")
    rows = [
        row
        for texts in (CLEAN_DOCS, *DROPPED_BY_STAGE.values())
        for row in texts.items()
    ]
    table(spark, rows).write.parquet(f"{path}/documents.parquet")
    benchmark_df = frame(spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string")
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_filter_drops_expected_rows_and_preserves_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs, folder))
        assert filtered_df.dtypes == docs.dtypes
        assert_rows(
            filtered_df,
            [row for row in collect_rows(docs) if row[0] not in DROPPED_BY_STAGE[name]],
        )
        docs = filtered_df


def test_pipeline_tokenizes_clean_documents(spark, folder, library_encoding):
    token_ids = {
        doc_id: library_encoding.encode_ordinary(text)
        for doc_id, text in CLEAN_DOCS.items()
    }
    assert_rows(
        run(spark, folder),
        [(doc_id, tokens, len(tokens), True) for doc_id, tokens in token_ids.items()],
    )


# Twelve texts contain a letter, but the mixed-script one matches no known language.
@pytest.mark.parametrize(("position", "kept"), list(enumerate([11, 10, 10, 17, 17])))
def test_each_stage_handles_edge_cases_and_empty_input(spark, folder, position, kept):
    _, stage = STAGES[position]
    assert len(stage(spark, table(spark, EDGE_CASE_ROWS), folder).collect()) == kept
    assert_rows(stage(spark, table(spark, []), folder), [])


def test_language_filter_drops_foreign_scripts_and_gibberish_but_keeps_held_out_texts(
    spark, sample_dir
):
    is_held_out = "doc_id % 3 = 1"
    docs = read_corpus_table(spark, sample_dir, "documents").selectExpr(
        "doc_id", "text", f"IF({is_held_out}, NULL, lang) AS lang"
    )
    foreign_df = make_numbered_documents(spark, FOREIGN_TEXTS).selectExpr(
        "-1 - doc_id AS doc_id", "text"
    )
    mixed_df = docs.unionByName(foreign_df, allowMissingColumns=True)
    filtered_df = materialize(keep_known_languages(spark, mixed_df, sample_dir))
    assert filtered_df.filter("doc_id < 0").isEmpty()
    assert (
        filtered_df.filter(is_held_out).count()
        >= 0.99 * docs.filter(is_held_out).count()
    )


def test_language_filter_uses_saved_model_for_unlabelled_corpus(
    spark, language_model, tmp_path
):
    save_language_model(spark, language_model, f"{tmp_path}/language_model.parquet")
    docs = make_numbered_documents(
        spark, [prose(70, 40), prose(71, 40, "bb"), *FOREIGN_TEXTS]
    )
    assert_rows(
        keep_known_languages(spark, docs, str(tmp_path)).select("doc_id"), [(0,), (1,)]
    )


def test_language_filter_keeps_texts_with_letters_without_labels_or_model(
    spark, folder, caplog
):
    docs = make_numbered_documents(
        spark, [prose(70, 40), FOREIGN_TEXTS[0], "12 + 30", None]
    )
    for unlabelled_df in (docs, docs.selectExpr("*", "string(NULL) AS lang")):
        caplog.clear()
        assert_rows(
            keep_known_languages(spark, unlabelled_df, folder).select("doc_id"),
            [(0,), (1,)],
        )
        assert "no language labels or model" in caplog.text
