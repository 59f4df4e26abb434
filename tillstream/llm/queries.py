"""Queries that run each operator with production settings on the full tables of a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_union,
    assert_true,
    col,
    crc32,
    format_string,
    sha2,
    size,
    sort_array,
    substring_index,
)

from tillstream.llm.archives import read_archives, write_archives
from tillstream.llm.context_tree import compute_code_lengths
from tillstream.llm.decontamination import find_overlap
from tillstream.llm.licenses import scan_licenses
from tillstream.llm.near_duplicates import cluster_near_duplicates
from tillstream.llm.packing import tokenize_into_pieces, pack_pieces
from tillstream.llm.quality_classifier import score_quality, train_quality_model
from tillstream.llm.quality_rules import apply_quality_rules, learn_references
from tillstream.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES, in_fold
from tillstream.llm.tokens import count_tokens, tokenizer_path
from tillstream.llm.toxic_lexicon import learn_lexicon
from tillstream.llm.toxicity import score_toxicity
from tillstream.llm.unigrams import compute_unigram_scores
from tillstream.sources.datasets import load_with_inferred_schema
from tillstream.sources.scratch import create_scratch_folder

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
SEQUENCE_TOKENS = 2048
END_ID = 0
MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5
LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Load `doc_id` and `label_col` (as `label`) from the labels table, excluding the 20% holdout."""
    return (
        load_with_inferred_schema(spark, data_dir, LABELS)
        .where(~in_fold(0, 5))
        .select("doc_id", col(label_col).alias("label"))
    )


def _select_predictions(scored_docs: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored_docs.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", predicted.alias("predicted")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's predictability under context tree and unigram models, holding out one of seven folds."""
    docs = load_with_inferred_schema(spark, data_dir, DOCUMENTS)
    held_out = in_fold(2, 7)
    unigram_scores = compute_unigram_scores(docs, ~held_out)
    tree_scores = compute_code_lengths(docs, ~held_out)
    metric_cols = [
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "coded_bytes",
        "bits_per_byte",
    ]
    scores_by_doc = unigram_scores.unionByName(
        tree_scores, allowMissingColumns=True
    ).groupBy("doc_id", "text_hash")
    return scores_by_doc.agg(*(F.max(name).alias(name) for name in metric_cols)).select(
        "doc_id", held_out.alias("held_out"), *metric_cols
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by benchmark 10-grams, and summarize the matched items."""
    overlap = find_overlap(
        load_with_inferred_schema(spark, data_dir, DOCUMENTS),
        load_with_inferred_schema(spark, data_dir, BENCHMARK),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed a 512-token context window."""
    counts = count_tokens(
        load_with_inferred_schema(spark, data_dir, DOCUMENTS), tokenizer_path(TOKENIZER)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon learned from 80% of the labels."""
    docs = load_with_inferred_schema(spark, data_dir, DOCUMENTS)
    lexicon = learn_lexicon(docs, load_training_labels(spark, data_dir, "toxic"))
    return _select_predictions(score_toxicity(docs, lexicon), MIN_TOXICITY)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages to a scratch folder and read back each record's metadata. An invalid record fails the job."""
    records = read_archives(
        write_archives(
            load_with_inferred_schema(spark, data_dir, PAGES),
            create_scratch_folder(spark),
        )
    )
    error_message = format_string("%s at offset %d: %s", "path", "offset", "problem")
    return records.where(
        assert_true(col("problem").isNull(), error_message).isNull()
    ).select(
        "page_id",
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with an additive model trained on 80% of the labels."""
    docs = load_with_inferred_schema(spark, data_dir, DOCUMENTS)
    model = train_quality_model(docs, load_training_labels(spark, data_dir, "quality"))
    return _select_predictions(score_quality(docs, model), MIN_QUALITY)


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return cluster_near_duplicates(
        load_with_inferred_schema(spark, data_dir, DOCUMENTS)
    ).select("doc_id", "class_id", "kept")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition measures, distances to the nearest language, and `kept` flag."""
    docs = load_with_inferred_schema(spark, data_dir, DOCUMENTS).select(
        "doc_id", "text", "lang"
    )
    return apply_quality_rules(docs, learn_references(docs)).drop("text", "lang")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in packed 2048-token sequences, with a checksum replacing its token ids."""
    pieces = tokenize_into_pieces(
        load_with_inferred_schema(spark, data_dir, DOCUMENTS),
        tokenizer_path(TOKENIZER),
        SEQUENCE_TOKENS,
        END_ID,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate mentions of four common licenses in each document, and list all licenses and notices the rules detect."""
    scanned_docs = scan_licenses(
        load_with_inferred_schema(spark, data_dir, DOCUMENTS), phrases=LICENSE_PHRASES
    )
    return scanned_docs.select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.first_word").cast("long").alias("first_word"),
        array_max("mentions.first_word").cast("long").alias("last_word"),
        array_join(sort_array(array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        array_join(sort_array(array_union("mentions.label", "licenses")), ",").alias(
            "labels"
        ),
        "score",
    )


QUERIES = [
    archived_pages,
    quality_scores,
    quality_verdicts,
    toxicity_scores,
    license_findings,
    language_model_scores,
    duplicate_classes,
    benchmark_overlap,
    token_counts,
    packed_pieces,
]

_LOWERED_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = rf"regexp_extract_all({_LOWERED_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_CRC32_OF_ID_SQL = """xor(4294967295, list_reduce(
    flatten([[ascii(digit) >> b & 1 FOR b IN range(8)] FOR digit IN string_split(CAST(doc_id AS VARCHAR), '')]),
    lambda crc, b: xor(crc >> 1, 3988292384 * xor(crc & 1, b)), 4294967295))"""

BENCHMARK_OVERLAP_SQL = f"""
WITH items AS (SELECT CAST(item_id AS VARCHAR) AS item, {_WORDS_SQL} AS w FROM benchmark),
phrases AS (
    SELECT item, least(len(w), 10) AS size, unnest([w[i:i + 9] FOR i IN range(1, greatest(len(w) - 8, 2))]) AS phrase
    FROM items WHERE len(w) > 0
), docs AS (SELECT doc_id, {_WORDS_SQL} AS w FROM documents),
windows AS (
    SELECT doc_id, unnest(range(len(w))) AS start, unnest([w[i + 1:i + size] FOR i IN range(len(w))]) AS phrase
    FROM docs JOIN (SELECT DISTINCT size FROM phrases) ON size <= len(w)
), hits AS (SELECT doc_id, item, unnest(range(start, start + size)) AS word FROM windows JOIN phrases USING (phrase))
SELECT doc_id, any_value(len(w)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, CAST(CAST(unhex(sha1(payload)) AS BIT) AS VARCHAR) AS bits FROM pages
), linked AS (SELECT *, nullif(min(page_id) OVER (PARTITION BY payload), page_id) AS refers_to FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[CAST('0b' || bits[i:i + 4] AS INTEGER) + 1]
                        FOR i IN range(1, 160, 5)], '') AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM linked
"""

# The next three cover only the query columns that don't depend on a model or on the rules.
WORD_MODEL_SCORES_SQL = rf"""
WITH tokens AS (
    SELECT doc_id, {_CRC32_OF_ID_SQL} % 7 = 2 AS held_out,
           unnest(list_append(regexp_extract_all({_LOWERED_SQL}, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM documents
), counts AS (SELECT token, count(*) FILTER (NOT held_out) AS c FROM tokens GROUP BY token),
model AS (SELECT *, CAST(sum(c) OVER () AS BIGINT) AS n, count(nullif(c, 0)) OVER () AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(nullif(c, 0)) AS n_known, any_value(n) AS train_tokens,
       sum(log10((c + 1) / (n + v + 1))) AS base_score
FROM tokens JOIN model USING (token) GROUP BY doc_id, held_out
"""

TEXT_MEASURES_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS t, regexp_extract_all(t, '[^\x20\x09-\x0D]+') AS w,
           [line FOR line IN string_split(t, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), repeated AS (
    SELECT doc_id, start
    FROM (SELECT doc_id, unnest(range(len(w) - 2)) AS start,
                 unnest([w[i + 1:i + 3] FOR i IN range(len(w) - 2)]) AS phrase FROM split)
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 3)) AS word FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, length(regexp_replace(t, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(t, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

LICENSE_MENTIONS_SQL = f"""
WITH phrases(phrase, label) AS (VALUES {", ".join(map(str, LICENSE_PHRASES.items()))}),
docs AS (SELECT doc_id, {_WORDS_SQL} AS w FROM documents),
places AS (
    SELECT doc_id, unnest(range(len(w))) AS start,
           unnest([array_to_string(w[i + 1:i + 4], ' ') || ' ' FOR i IN range(len(w))]) AS ahead
    FROM docs
), hits AS (SELECT doc_id, start, label FROM places JOIN phrases ON starts_with(ahead, phrase || ' '))
SELECT doc_id, any_value(len(w)) AS n_words, count(start) AS n_base, min(start) AS first_word, max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""
