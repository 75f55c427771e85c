"""Report queries that run each corpus operator on a full table and return a flat schema.

The data directory contains `documents` (doc_id, text, lang, source), `labels` (doc_id, toxic),
`pages` (page_id, url, html) and `embeddings` (vec_id, embedding).
"""

import zlib
from datetime import UTC, datetime
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    arrow_udf,
    col,
    concat,
    crc32,
    lit,
    lower,
    lpad,
    size,
    sort_array,
)

from dockstats.llm import (
    embeddings,
    language,
    licenses,
    mixing,
    packing,
    quality,
    signatures,
    simhash,
    texts,
    toxicity,
    urls,
    warc,
)
from dockstats.operators.skew import repartition_small_scan
from dockstats.session import apply_default_settings
from dockstats.sources.inputs import table_path
from dockstats.sources.scratch import create_scratch_folder

END_OF_DOCUMENT = 1
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    (urls.BLOCK, "net", "/"),
    (urls.ALLOW, "example.net", "/en/"),
    (urls.BLOCK, "example.com", "/de/"),
    (urls.ALLOW, "org", "/fr/"),
)
BASE_LICENSES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(spark, data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_documents(read_table(spark, data_dir, "documents"))


def prepare_documents(docs: DataFrame) -> DataFrame:
    """Repartition small inputs so that expensive text processing uses every core.

    Also applies `texts.BATCH_SETTINGS` to the session without overriding existing values. These
    settings affect only memory usage, never results.
    """
    apply_default_settings(docs.sparkSession, texts.BATCH_SETTINGS)
    return repartition_small_scan(docs)


def _is_in_fold(fold: int, num_folds: int) -> Column:
    """Return whether `doc_id` hashes to `fold`. Used to hold out rows for model evaluation."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def build_language_model(docs: DataFrame) -> language.LanguageModel:
    """Train a language identification model, holding out one third of the documents."""
    return language.train_language_model(docs.filter(~_is_in_fold(1, 3)))


def build_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the `labels` table, holding out one fifth of the documents."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return toxicity.train_toxicity_model(docs, labels.filter(~_is_in_fold(0, 5)))


def plan_standard_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix by `SOURCE_WEIGHTS` that targets the input's total word count.

    Each document appears at most three times.
    """
    return mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def _crc32_of_ids(ids: pa.Array) -> pa.Array:
    """Compute the CRC-32 of each list of token IDs, encoded as little-endian 32-bit integers."""
    flat_ids = ids.flatten().to_numpy().view("<u4")
    offsets = texts.lengths_to_offsets(ids.value_lengths().to_numpy())
    return pa.array(
        [zlib.crc32(flat_ids[start:end]) for start, end in pairwise(offsets)],
        pa.int64(),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and score, and the languages of its spans."""
    docs = read_documents(spark, data_dir)
    return language.identify_languages(docs, build_language_model(docs)).select(
        "doc_id",
        _is_in_fold(1, 3).alias("held_out"),
        "lang_pred",
        "score",
        size("spans").alias("n_spans"),
        array_join(array_distinct("spans.lang"), ",").alias("span_langs"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and its near-duplicate component."""
    components = simhash.find_near_duplicates(read_documents(spark, data_dir))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the 2048-token training sequences."""
    pieces = packing.pack(read_documents(spark, data_dir), END_OF_DOCUMENT)
    checksum = arrow_udf(_crc32_of_ids, "long")("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and passage count."""
    docs = read_documents(spark, data_dir)
    return toxicity.score_toxicity(docs, build_toxicity_model(docs, data_dir)).select(
        "doc_id",
        _is_in_fold(0, 5).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.9, component and whether it is kept."""
    return embeddings.find_similarity_components(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the standard mix, and its source's size and target."""
    allocations = plan_standard_mix(read_documents(spark, data_dir)).ledger()
    sampled_words = (col("size") * col("copies")).alias("taken")
    return allocations.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, deciding rule from `URL_RULES` and verdict."""
    return urls.evaluate_urls(
        read_table(spark, data_dir, "pages"), urls.create_rule_table(spark, URL_RULES)
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses. `BASE_LICENSES` phrases match regardless of context."""
    rules = [*signatures.SIGNATURES, *signatures.build_phrase_signatures(BASE_LICENSES)]
    scanned = licenses.scan_licenses(read_documents(spark, data_dir), rules)
    base_detections = F.filter(
        "detections", lambda detection: detection["kind"] == signatures.PHRASE
    )

    def format_labels(labels: Column | str) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scanned.withColumn("base", base_detections).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels(concat("base.label", "labels")).alias("labels"),
        "score",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in a scratch directory, then read back and index them."""
    pages = read_table(spark, data_dir, "pages")
    scratch_dir = create_scratch_folder(spark)
    warc.write_archives(warc.build_page_chunks(pages, datetime.now(UTC)), scratch_dir)
    id_type = pages.schema["page_id"].dataType
    return warc.build_record_index(warc.read_archives(spark, scratch_dir)).select(
        col("page_id").cast(id_type),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("refers_to").cast(id_type),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using `source` as the host."""
    evaluated = quality.evaluate_quality(read_documents(spark, data_dir), host="source")
    base_rules = lit([quality.TOO_SHORT, quality.REPETITIVE])
    return evaluated.select(
        "doc_id",
        *quality.QUALITY_METRICS,
        arrays_overlap("failures", base_rules).alias("base_failed"),
        "kept",
        array_join("failures", ",").alias("failures"),
        "host_failure_rate",
    )
