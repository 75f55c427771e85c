"""Near-duplicate document detection using SimHash (Charikar, 2002) and vantage-point trees.

Texts are read once and never shuffled to find duplicates. Exact duplicates share a fingerprint, so
a duplicate group of any size is a single point in the search.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct, xxhash64
from xxhash import xxh64_intdigest

from dockstats.llm.components import with_component_min
from dockstats.llm.texts import apply_batch_udf
from dockstats.llm.vantage import find_close_pairs
from dockstats.sources.scratch import materialize

_SHINGLE_BATCH_SIZE = 50_000


def fingerprint(text: Column | str, shingle_words: int = 4, seed: int = 42) -> Column:
    """Compute the 64-bit SimHash of a text column as a long.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the XXH64
    hash of more than half of the shingles, so ties give 0. A text shorter than `shingle_words`
    words is treated as a single shingle. Null and blank texts have fingerprint 0.
    """

    def fingerprint_batch(batch: pa.Array) -> pa.Array:
        encoded = batch.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_simhash(data, shingle_words, seed) for data in encoded], pa.int64()
        )

    return apply_batch_udf(fingerprint_batch, "long", text)


def _simhash(text: bytes, shingle_words: int, seed: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(seed))
    votes = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        batch = np.fromiter(
            hashes, ">u8", min(_SHINGLE_BATCH_SIZE, num_shingles - start)
        )
        votes += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(np.packbits(2 * votes > num_shingles).tobytes(), signed=True)


def find_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Return the `doc_id`, `fingerprint` and `component_id` of each row.

    Documents are connected when their fingerprints are within Hamming distance `max_distance`.
    Each connected component is identified by its smallest document id. Null and blank texts are
    matched normally, with fingerprint 0. Duplicate rows are preserved. Rows with a null id are
    also matched, but `component_id` is null only if every id in the component is null.
    """
    return _assign_components(docs, doc_id, text, shingle_words, max_distance).select(
        "identity.doc_id",
        col("node").alias("fingerprint"),
        col("least.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Keep only the row with the smallest id in each `find_near_duplicates` component.

    Ties on id are broken by a hash of the text. Exact duplicate rows are reduced to one.
    """
    duplicate_keys = materialize(
        _assign_components(docs, doc_id, text, shingle_words, max_distance)
        .groupBy("identity", (col("identity") == col("least")).alias("stays"))
        .count()
        .filter("NOT stays OR count > 1")
    )
    rows = docs.select(_document_sort_key(doc_id, text), struct("*").alias("row"))
    deduped = rows.join(duplicate_keys, "identity", "left_anti")
    if not (ties := duplicate_keys.filter("stays")).isEmpty():
        deduped = deduped.union(
            rows.join(ties, "identity", "left_semi").dropDuplicates(["identity"])
        )
    return deduped.select("row.*")


def _document_sort_key(doc_id: str, text: str) -> Column:
    """Build a key that identifies a document and sorts by id (nulls last), then by text hash."""
    return struct(
        isnull(doc_id).alias("nameless"),
        col(doc_id).alias("doc_id"),
        xxhash64(text).alias("checksum"),
    ).alias("identity")


def _assign_components(
    docs: DataFrame, doc_id: str, text: str, shingle_words: int, max_distance: int
) -> DataFrame:
    nodes = materialize(
        docs.select(
            _document_sort_key(doc_id, text),
            fingerprint(text, shingle_words).alias("node"),
        )
    )
    fingerprints = materialize(
        nodes.select(col("node").alias("fingerprint")).distinct()
    )
    return with_component_min(
        nodes, find_close_pairs(fingerprints, max_distance, spanning=True), "identity"
    )
