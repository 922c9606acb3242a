"""Tests for the report queries on the sample corpus, against SQL, brute force or held-out labels."""

import zlib
from functools import cache

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
import regex

from placeloom.llm import queries
from placeloom.llm.license_rules import RULES, TOP_PRIORITY
from placeloom.llm.quality import fit_quality_model, extract_line_features
from placeloom.llm.tables import read_corpus_table
from tests.helpers import assert_rows
from tests.llm import brute_force
from tests.llm.brute_force import sha256


def column_by_id(corpus_dir: str, table_name: str, column: str) -> dict:
    rows = pq.read_table(f"{corpus_dir}/{table_name}.parquet").to_pylist()
    return {row["doc_id"]: row[column] for row in rows if row[column] is not None}


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
        (queries.exact_copies, queries.EXACT_COPIES_SQL),
        (queries.best_matches, queries.BEST_MATCHES_SQL),
    ],
    ids=["repeated_passages", "benchmark_overlap", "exact_copies", "best_matches"],
)
def test_query_matches_reference_sql(spark, corpus_dir, query, sql):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")
        result = query(spark, corpus_dir)
        expected = conn.sql(sql)
        assert result.columns == expected.columns
        assert_rows(result, expected.fetchall())


def test_license_notices(spark, corpus_dir, corpus_rows):
    result = queries.license_notices(spark, corpus_dir)
    assert_rows(
        result.drop("labels", "score"), brute_force.find_phrase_positions(corpus_rows)
    )
    rows = result.collect()
    assert {"mit", "apache-2.0", "gpl,gpl-3.0", "cc-by,cc-by-nc"} <= {
        row.labels for row in rows
    }
    for row in rows:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 <= row.score <= 1 and bool(row.score) == bool(row.labels)
    expected_matches = {
        doc_id: brute_force.find_license_matches(text, RULES)
        for doc_id, text in corpus_rows
    }
    for row in rows:
        max_priority = max(
            [0, *[rule.priority for rule in expected_matches[row.doc_id]]]
        )
        assert row.labels == ",".join(
            sorted({rule.label for rule in expected_matches[row.doc_id]})
        )
        assert row.score == min(max_priority / TOP_PRIORITY, 1)


def test_quality_scores(spark, corpus_dir, corpus_rows):
    rows = queries.quality_scores(spark, corpus_dir).collect()
    labels = column_by_id(corpus_dir, "labels", "quality")
    assert len(rows) == len(corpus_rows)
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert (
            sum(row.predicted == label for row in held_out_rows)
            >= 0.9 * len(held_out_rows)
            > 0
        )

    docs, labels_df = (
        read_corpus_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, labels_df.filter("crc32(string(doc_id)) % 5 != 0"))
    scores = {row.doc_id: row.score for row in rows}
    for doc_id, text in corpus_rows:
        features, lengths, _ = extract_line_features([(text or "").encode()])
        scaled = list((features - model.centre) / model.spread)
        inputs = [
            np.r_[1, *lines]
            for lines in zip(scaled, scaled[:1] + scaled, scaled[1:] + scaled[-1:])
        ]
        log_odds = [model.field.log_odds(line[None])[0] for line in inputs]
        marginals = brute_force.chain_marginals(log_odds, model.field.transitions)
        assert scores[doc_id] == pytest.approx(
            lengths @ marginals / max(lengths.sum(), 1), abs=1e-9
        )


def test_shard_assignments(spark, corpus_dir, corpus_rows):
    rows = queries.shard_assignments(spark, corpus_dir).collect()
    contents = [(doc_id, (text or "").encode()) for doc_id, text in corpus_rows]
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data), "rows") for doc_id, data in contents
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert sorted(40 * row.slot + row.shard for row in rows) == list(range(len(rows)))


def test_language_predictions(spark, corpus_dir, corpus_rows, language_pieces):
    rows = queries.language_predictions(spark, corpus_dir).collect()
    languages = column_by_id(corpus_dir, "documents", "lang")
    texts = dict(corpus_rows)
    assert len(rows) == len(corpus_rows)
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert (row.lang_pred != "und") == any(
            map(str.isalpha, texts[row.doc_id] or "")
        )
        assert 0 <= row.score <= 1
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in languages]
    assert (
        sum(row.lang_pred == languages[row.doc_id] for row in held_out_rows)
        >= 0.97 * len(held_out_rows)
        > 0
    )

    docs = read_corpus_table(spark, corpus_dir, "documents")
    model = queries.train_language_model(docs.filter("crc32(string(doc_id)) % 3 != 1"))
    piece_log_probs = dict(zip(language_pieces, model.log_pieces))
    score_word = cache(
        lambda word: brute_force.forward_log_probs(
            f" {word}".lower().encode(), piece_log_probs
        )
    )
    for row in rows:
        if words := regex.findall(r"\p{L}[\p{L}\p{M}]*", texts[row.doc_id] or ""):
            log_joint = model.log_priors + sum(map(score_word, words))
            assert row.lang_pred == model.languages[log_joint.argmax()]
            assert row.score == pytest.approx(
                1 / np.exp(log_joint - log_joint.max()).sum()
            )


def test_near_copies(spark, corpus_dir, corpus_rows):
    assert_rows(
        queries.near_copies(spark, corpus_dir),
        brute_force.near_duplicate_groups(corpus_rows),
    )


def test_token_digests(spark, corpus_dir, corpus_rows, library_encoding):
    expected = []
    for doc_id, text in corpus_rows:
        token_ids = library_encoding.encode_ordinary(text or "")
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(" ".join(map(str, token_ids))),
                sha256(text or ""),
            )
        )
    assert_rows(queries.token_digests(spark, corpus_dir), expected)


def test_quality_verdicts_on_held_out_documents(spark, corpus_dir, corpus_rows):
    rows = queries.quality_verdicts(spark, corpus_dir).collect()
    expected = [
        (doc_id, *brute_force.base_statistics(text)) for doc_id, text in corpus_rows
    ]
    assert sorted(row[:7] for row in rows) == sorted(expected)
    assert not any(row.kept for row in rows if row.base_failed)
    labels = column_by_id(corpus_dir, "labels", "quality")
    eligible_rows = [
        row for row in rows if not row.base_failed and row.doc_id in labels
    ]
    held_out_rows = [
        row for row in eligible_rows if zlib.crc32(str(row.doc_id).encode()) % 5 == 0
    ]
    assert (
        sum(row.kept == labels[row.doc_id] for row in held_out_rows)
        >= 0.95 * len(held_out_rows)
        > 0
    )
