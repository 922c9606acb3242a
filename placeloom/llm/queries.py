"""Ready-to-run reports, each applying one operator to an entire corpus directory.

Most return one row per document. Texts and token lists are replaced by digests so that runs can be
compared cheaply; call the operator directly for the full values. Where a result can be expressed in
SQL, a ``<QUERY>_SQL`` constant holds the DuckDB equivalent, and the tests compare the two.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from placeloom.llm import bpe
from placeloom.llm.decontamination import find_contamination
from placeloom.llm.exact_dedup import find_exact_duplicates
from placeloom.llm.frames import bytes_or_empty
from placeloom.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    load_language_model,
)
from placeloom.llm.licenses import scan_licenses
from placeloom.llm.quality import fit_quality_model, score_quality
from placeloom.llm.quality_rules import apply_quality_rules, fit_quality_rules
from placeloom.llm.search import rank_documents
from placeloom.llm.sharding import shuffle_into_shards
from placeloom.llm.simhash import find_near_duplicates
from placeloom.llm.substring_dedup import remove_repeated_passages
from placeloom.llm.tables import read_corpus_table
from placeloom.llm.vocabulary import read_pieces, vocabulary_path
from placeloom.sources.tables import table_path
from placeloom.storage.files import exists

TOKEN_VOCABULARY = "byte_bpe_50k.tiktoken"
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
GOOD_QUALITY_THRESHOLD = 0.3
NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether a row is held out from training. Rows with a null id are always held out."""
    row_fold = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return coalesce(row_fold == fold, lit(True))


def _join_with_commas(values: Column) -> Column:
    return array_join(values, ",")


def load_standard_tokenizer() -> bpe.Tokenizer:
    """Load a tokenizer from the public 50k byte-level vocabulary in ``TOKENIZER_DIR``."""
    return bpe.Tokenizer(read_pieces(vocabulary_path(TOKEN_VOCABULARY)))


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a language ID model on labelled documents using the public multilingual vocabulary."""
    return fit_language_model(docs, read_pieces(vocabulary_path(LANGUAGE_VOCABULARY)))


def load_stored_language_model(
    spark: SparkSession, data_dir: str
) -> LanguageModel | None:
    """Load ``language_model`` from the corpus directory, or return None if it does not exist."""
    path = table_path(data_dir, "language_model")
    if not exists(spark, path):
        return None
    return load_language_model(
        spark, path, read_pieces(vocabulary_path(LANGUAGE_VOCABULARY))
    )


_NORMALIZED_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses and the positions of the three most common license phrases."""
    base_detections = F.filter("detections", lambda detection: detection["pinned"])
    return scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_detections).cast("bigint").alias("n_base"),
        array_min(base_detections["first_word"]).alias("first_word"),
        array_max(base_detections["first_word"]).alias("last_word"),
        _join_with_commas(array_sort(array_distinct(base_detections["label"]))).alias(
            "base_labels"
        ),
        _join_with_commas(col("licenses")).alias("labels"),
        col("license_score").alias("score"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    docs = _read_texts(spark, data_dir)
    held_out = _is_held_out(5, 0)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    return score_quality(docs, fit_quality_model(docs, labels)).select(
        "doc_id",
        held_out.alias("held_out"),
        col("quality_score").alias("score"),
        (col("quality_score") >= GOOD_QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot in a uniform shuffle into 40 shards of equal row count."""
    records = _read_texts(spark, data_dir).select(
        "doc_id",
        (length(bytes_or_empty("text")).cast("bigint") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        crc32(bytes_or_empty("text")).alias("text_crc32"),
    )
    return shuffle_into_shards(records, NUM_SHARDS).select(
        *records.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing the word 13-grams found in an earlier document."""
    normalized_text = trim(
        regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
runs AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS run FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13),
copies AS (SELECT doc_id, place FROM runs QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run)),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place FROM copies),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with benchmark items and flag contaminated documents."""
    items = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_texts(spark, data_dir), items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(_join_with_commas(col("item_ids")), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (SELECT doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_NORMALIZED_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT DISTINCT item_id,
        unnest([words[i : i + 12] FOR i IN range(1, greatest(len(words) - 11, 2))]) AS run
    FROM items WHERE len(words) > 0),
places AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)),
matches AS (
    SELECT doc_id, place, item_id, run FROM places JOIN windows ON ahead = run
    UNION ALL
    SELECT doc_id, place, item_id, run FROM places JOIN windows ON ahead[1] = run[1]
    WHERE len(run) < 13 AND ahead[1 : len(run)] = run),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + len(run))) AS place FROM matches)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(item_ids, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)"""


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(3, 1)
    return identify_languages(
        docs, train_language_model(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained by exact deduplication, ignoring whitespace."""
    return find_exact_duplicates(_read_texts(spark, data_dir)).drop("row_key")


EXACT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    row_number() OVER best_first = 1 AS kept, sha256(content) AS text_sha256
FROM texts
WINDOW best_first AS (PARTITION BY content ORDER BY code_points DESC, doc_id NULLS LAST)"""


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash and connected component, linking at Hamming distance <= 3."""
    return find_near_duplicates(_read_texts(spark, data_dir)).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded bytes."""
    encoded = bpe.encode(
        _read_texts(spark, data_dir), load_standard_tokenizer(), round_trip=True
    )
    decimal_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(decimal_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item, ranked by BM25."""
    return rank_documents(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )


BEST_MATCHES_SQL = f"""
WITH uses AS (SELECT doc_id, unnest({_NORMALIZED_WORDS_SQL}) AS term FROM documents),
asked AS (SELECT item_id, unnest({_NORMALIZED_WORDS_SQL}) AS term FROM benchmark),
corpus AS (SELECT count(DISTINCT doc_id) AS documents, count(*) AS terms FROM uses),
counts AS (SELECT doc_id, term, count(*) AS tf FROM uses GROUP BY ALL),
norms AS (
    SELECT doc_id, 75 + 25 * count(*) * documents // terms AS norm
    FROM uses, corpus GROUP BY doc_id, documents, terms),
weights AS (
    SELECT term, floor(1000 * ln((2 * documents + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM counts, corpus GROUP BY term, documents),
scores AS (
    SELECT item_id, doc_id, sum(weight * (1000000000 * tf // (1000 * tf + 12 * norm))) AS score
    FROM asked JOIN weights USING (term) JOIN counts USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score::BIGINT AS score
FROM scores WHERE score > 0 QUALIFY rank <= 20"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics and quality filter result, holding out a fifth of the labels."""
    docs = _read_texts(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out(5, 0))
    return apply_quality_rules(docs, fit_quality_rules(docs, labels)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule_score",
    )
