import os
import zlib
from collections import defaultdict
from itertools import product
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dockstats.llm import packing, queries
from dockstats.llm.hilbert import hilbert_keys
from dockstats.llm.tokens import Encoder
from dockstats.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_rows,
    stored,
    table,
    within_seconds,
)


def read_tokenizer_definition(name: str = packing.DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def make_reference_encoder(name: str = packing.DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_contiguous(pieces: list[dict], sequence_length: int) -> None:
    position = 0
    for piece in sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
    ):
        assert (piece["sequence_id"], piece["offset"]) == divmod(
            position, sequence_length
        )
        assert 0 < piece["length"] <= sequence_length - piece["offset"]
        position += piece["length"]


def test_packs_every_sample_corpus_token_exactly_once(spark, sample_dir):
    encode = make_reference_encoder()
    tokens_by_doc = {
        doc["doc_id"]: [*encode(doc["text"]), 1]
        for doc in stored(sample_dir, "documents")
    }
    pieces = collect_sorted_rows(queries.packed_pieces(spark, sample_dir))
    packed_counts = dict.fromkeys(tokens_by_doc, 0)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids, start = (
            tokens_by_doc[piece["doc_id"]],
            packed_counts[piece["doc_id"]],
        )
        assert (piece["start"], piece["doc_tokens"]) == (start, len(token_ids))
        assert piece["ids_crc32"] == zlib.crc32(
            np.array(token_ids[start:][: piece["length"]], "<u4")
        )
        packed_counts[piece["doc_id"]] += piece["length"]
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert_contiguous(pieces, 2048)


def test_splits_large_document_in_linear_time():
    text, repeats = " one two three", 700_000
    with within_seconds(40):
        packed_df = packing.pack(
            documents([(1, text * repeats)]), end_id=1, sequence_length=8
        )
        token_ids = (
            packed_df.toArrow().sort_by("start")["ids"].combine_chunks().flatten()
        )
    assert np.array_equal(token_ids, make_reference_encoder()(text) * repeats + [1])


def test_edge_case_and_duplicate_rows_round_trip_through_sequences():
    long_text = generate_text(Random(1), 30_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        *[(21, "twice")] * 2,
        (None, "<|endoftext|>"),
    ]
    packed_df = materialize(
        packing.pack(documents(rows), end_id=70_000, sequence_length=100)
    )
    pieces = collect_sorted_rows(packed_df)
    sequences = collect_sorted_rows(
        packing.sequences(packed_df, -1, sequence_length=100)
    )
    assert_contiguous(pieces, 100)

    reconstructed = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids = sequences[piece["sequence_id"]]["input_ids"][piece["offset"] :][
            : piece["length"]
        ]
        reconstructed[piece["doc_id"], piece["copy"]] += token_ids
    encode = make_reference_encoder()
    expected = {(doc_id, 0): [*encode(text), 70_000] for doc_id, text in rows}
    assert reconstructed == expected | {(21, 1): expected[21, 0]}
    unpadded_length = sum(sequences[-1]["piece_lengths"])
    assert unpadded_length.bit_count() > 1 and sequences[-1]["input_ids"][
        unpadded_length:
    ] == [-1] * (100 - unpadded_length)


def test_sequence_with_power_of_two_length_is_not_padded():
    schema_ddl = "sequence_id long, offset long, length long, ids array<int>"
    pieces_df = table(
        schema_ddl, [(0, 1, 3, [2, 3, 4]), (0, 0, 1, [1]), (1, 0, 3, [5, 6, 7])]
    )
    actual = [
        row["input_ids"]
        for row in collect_sorted_rows(
            packing.sequences(pieces_df, 0, sequence_length=6)
        )
    ]
    assert actual == [[1, 2, 3, 4], [5, 6, 7, 0, 0, 0]]


def test_documents_on_the_same_topic_are_packed_together():
    rng = Random(2)
    topics = ["cat dog hen cow", "red tan blue pink", "one two six ten"]
    rows = [(n, " ".join(rng.choices(topics[n % 3].split(), k=60))) for n in range(300)]
    pieces = collect_sorted_rows(packing.pack(documents(rows), 1).filter("start = 0"))
    pieces.sort(key=lambda piece: (piece["sequence_id"], piece["offset"]))
    # In a random order the topic would change about 200 times.
    assert np.count_nonzero(np.diff([piece["doc_id"] % 3 for piece in pieces])) < 20


def test_empty_input_returns_no_pieces():
    assert packing.pack(documents([]), 1).isEmpty()


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("name", [packing.DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_fragment_encoding_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr("dockstats.llm.tokens._MEMORY_BYTES", 10_000)
    encoder = Encoder(read_tokenizer_definition(name))
    reference_encoder = make_reference_encoder(name)
    parts = st.sampled_from(
        [*"  \n\t\x1c\u0085\u00a0\u2003\u3000aé7.’日", "'s", "'ll", "The"]
    )

    @settings(deadline=None, max_examples=300)
    @given(st.lists(st.lists(parts).map("".join) | st.text(), min_size=1))
    def assert_matches_reference(texts):
        token_ids, offsets = encoder(pa.array(texts))
        assert [
            text_tokens.tolist() for text_tokens in np.split(token_ids, offsets[1:-1])
        ] == list(map(reference_encoder, texts))

    assert_matches_reference()
