"""Pack documents into training sequences so that similar documents share a sequence.

Each document's tokens are feature-hashed into a vector, which is randomly projected to a few
dimensions and mapped to a Hilbert curve key. Documents are range-sorted by that key, concatenated
and split at sequence boundaries. Only the last sequence needs padding.

Texts are tokenised once. The sort shuffles only keys and lengths, and its result does not depend on
the number of tasks.
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    substring,
    when,
)

from dockstats.llm import texts
from dockstats.llm.groups import with_exclusive_prefix_sum
from dockstats.llm.hilbert import hilbert_keys
from dockstats.llm.sharing import share
from dockstats.llm.tokens import Encoder
from dockstats.sources.scratch import materialize

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_VECTOR_BITS = 9
# Each distinct word is looked up once per batch, so larger batches need fewer lookups overall.
_BATCH_BYTES = 2 << 20


def pack(
    docs: DataFrame,
    end_id: int,
    tokenizer_file: str | None = None,
    sequence_length: int = 2048,
    dimensions: int = 6,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece.

    A document has `doc_tokens` token IDs, ending with `end_id`. A piece's `ids` are the `length`
    tokens from index `start` of the document, placed at `offset` in the zero-based sequence
    `sequence_id`. `tokenizer_file` is a `tokenizers` library file on the submitting machine. It
    defaults to `DEFAULT_TOKENIZER` in the directory given by `TOKENIZER_DIR`.

    Null or empty text encodes to just `end_id`, and long text spans multiple sequences. Rows with
    duplicate or null document IDs are all packed, with a zero-based `copy` index. Rows are sorted
    by `copy` before the Hilbert key to avoid packing copies of a document next to each other. Ties
    on the Hilbert key are broken by document ID.
    """
    tokenizer_path = tokenizer_file or Path(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    encoder = Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    id_dtype = np.promote_types(encoder.id_type, np.min_scalar_type(end_id))
    broadcast_encoder = share(docs.sparkSession, encoder)
    projection = np.random.default_rng(seed).standard_normal(
        (1 << _VECTOR_BITS, dimensions)
    )

    def encode_batch(batch: pa.Array) -> pa.Array:
        ids, offsets = broadcast_encoder.value(batch)
        return _build_document_records(
            ids.astype(id_dtype, copy=False), offsets, end_id, projection
        )

    schema = "curve_key long, doc_tokens long, ids binary"
    record_col = texts.apply_batch_udf(encode_batch, schema, text_col, _BATCH_BYTES)
    encoded = materialize(
        docs.select(col(id_col).alias("doc_id"), record_col.alias("described"))
        .select("doc_id", "described.*")
        .withColumn("row", monotonically_increasing_id())
    )
    with_copy_index = with_exclusive_prefix_sum(
        encoded.drop("ids"),
        "copy",
        lit(1),
        ["curve_key", "doc_tokens", "row"],
        ["doc_id"],
    )
    with_position = with_exclusive_prefix_sum(
        with_copy_index, "position", col("doc_tokens"), ["copy", "curve_key", "doc_id"]
    )
    # Build the hash table from the narrow side to avoid sorting the rows that hold the token IDs.
    positions = with_position.select("row", "copy", "position").hint("shuffle_hash")
    return _split_documents(encoded.join(positions, "row"), sequence_length, id_dtype)


def sequences(pieces: DataFrame, pad_id: int, sequence_length: int = 2048) -> DataFrame:
    """Assemble each sequence's `input_ids` and the `piece_lengths` used to build attention masks.

    A partial sequence is padded to `sequence_length` unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    grouped = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").cast("int").alias("used")
    )
    pad_length = when(bit_count("used") == 1, 0).otherwise(
        sequence_length - col("used")
    )
    padding = array_repeat(lit(pad_id), pad_length)
    return grouped.select(
        "sequence_id",
        concat(flatten("pieces.ids"), padding).alias("input_ids"),
        col("pieces.length").alias("piece_lengths"),
    )


def _build_document_records(
    ids: np.ndarray, offsets: np.ndarray, end_id: int, projection: np.ndarray
) -> pa.StructArray:
    terminated_ids = np.insert(ids, offsets[1:], end_id)
    terminated_offsets = offsets + np.arange(len(offsets))
    return texts.to_struct_array(
        curve_key=compute_curve_keys(ids, offsets, projection),
        doc_tokens=np.diff(terminated_offsets),
        ids=texts.cut(
            terminated_ids.view(np.uint8), terminated_offsets * ids.itemsize
        ).cast(pa.binary()),
    )


def compute_curve_keys(
    ids: np.ndarray, offsets: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    """Compute each document's Hilbert curve key from flat token `ids` and document `offsets`."""
    num_buckets, dimensions = projection.shape
    buckets = ids.astype(np.uint32) * np.uint32(0x9E3779B1) >> (32 - _VECTOR_BITS)
    flat_indices = texts.offsets_to_parent_indices(offsets) * num_buckets + buckets
    counts = np.bincount(
        flat_indices, minlength=(len(offsets) - 1) * num_buckets
    ).reshape(-1, num_buckets)
    # The square roots of the relative frequencies form a unit vector, so the projected coordinates
    # are approximately standard normal. The logistic function then spreads them evenly on the grid.
    points = np.sqrt(counts / np.maximum(np.diff(offsets), 1)[:, None]) @ projection
    bits = min(63 // dimensions, 31)
    return hilbert_keys(((1 << bits) - 1) / (1 + np.exp(-1.7 * points)), bits)


def _split_documents(
    docs: DataFrame, sequence_length: int, id_dtype: np.dtype
) -> DataFrame:
    position = col("position")
    doc_tokens = col("doc_tokens")
    bytes_per_id = id_dtype.itemsize

    def build_piece(sequence_id: Column, ids: Column) -> Column:
        sequence_start = sequence_id * sequence_length
        start = greatest(sequence_start - position, lit(0))
        length = least(sequence_start + sequence_length - position, doc_tokens) - start
        return struct(
            start.alias("start"),
            length.alias("length"),
            sequence_id.alias("sequence_id"),
            (position + start - sequence_start).alias("offset"),
            substring(ids, start * bytes_per_id + 1, length * bytes_per_id).alias(
                "ids"
            ),
        )

    @arrow_udf("array<int>")
    def unpack_ids(packed_ids: pa.Array) -> pa.Array:
        data, offsets = texts.as_bytes(packed_ids)
        return pa.ListArray.from_arrays(
            offsets // bytes_per_id, data.view(id_dtype).astype(np.int32)
        )

    sequence_ids = expr(
        f"sequence(position DIV {sequence_length}, "
        f"(position + doc_tokens - 1) DIV {sequence_length})"
    )
    pieces = inline(texts.transform_binary(sequence_ids, "ids", build_piece))
    return docs.select("doc_id", "copy", doc_tokens, pieces).withColumn(
        "ids", unpack_ids("ids")
    )
