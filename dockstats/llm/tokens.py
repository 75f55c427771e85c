"""Encode text as token ids with a pretrained tokenizer, caching repeated fragments."""

import gc
import json
import os
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from dockstats.llm.texts import as_bytes, as_objects, cut

# An encoder clears its fragment cache when it reaches approximately this size.
_MEMORY_BYTES = 150_000_000
_ENTRY_BYTES = 150
_FRAGMENT_BATCH_SIZE = 512


class Encoder:
    """Caching tokenizer wrapper with identical output. Special tokens are encoded as plain text.

    A standard byte-level tokenizer always has a token boundary between a letter and a following
    non-letter, and before a space followed by a visible character. Texts are split at these
    boundaries and the encoded fragments are cached. Other tokenizers receive whole texts. A
    broadcast encoder retains its cache across tasks on the same worker.
    """

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        pre_tokenizer = json.loads(tokenizer_json).get("pre_tokenizer") or {}
        byte_level_config = {
            "type": "ByteLevel",
            "use_regex": True,
            "add_prefix_space": False,
        }
        self.id_type = np.min_scalar_type(max(tokenizer.get_vocab().values()))
        self._may_cut = (
            tokenizer.normalizer is None
            and byte_level_config.items() <= pre_tokenizer.items()
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        self._definition = tokenizer_json
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A reused worker may still hold an earlier job's encoder in a reference cycle.
        gc.collect()
        # Spark gives a task one core, so the tokenizer must not start a thread for every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit them."""
        data, text_offsets = as_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            is_letter = (data | 0x20) - ord("a") < 26
            next_byte = data[1:]
            is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (next_byte < 0x80)
            # In UTF-8, all non-ASCII whitespace starts with byte C2, E1, E2 or E3.
            next_is_visible = (
                (next_byte > 0x20) & (next_byte != 0xC2) & (next_byte - 0xE1 > 2)
            )
            is_boundary[:-2] |= (data[:-1] == 0x20) & next_is_visible
        is_boundary[text_offsets] = True
        fragment_offsets = np.flatnonzero(is_boundary)
        fragments = cut(data, fragment_offsets).dictionary_encode()
        encoded = self._encode(as_objects(fragments.dictionary.cast(pa.large_string())))
        ids, id_offsets = as_bytes(encoded.take(fragments.indices))
        text_id_offsets = id_offsets[np.searchsorted(fragment_offsets, text_offsets)]
        return ids.view(self.id_type), text_id_offsets // self.id_type.itemsize

    def _encode(self, fragments: list[str]) -> pa.Array:
        """Return each fragment's token ids as packed bytes, tokenizing only cache misses."""
        if self._known_bytes > _MEMORY_BYTES:
            self._known, self._known_bytes = {}, 0
        encoded = list(map(self._known.get, fragments))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for indices in batched(cache_misses, _FRAGMENT_BATCH_SIZE):
            batch = [fragments[i] for i in indices]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_lists = pa.array(
                [encoding.ids for encoding in encodings], pa.large_list(pa.int64())
            )
            ids = id_lists.values.to_numpy().astype(self.id_type)
            packed = cut(ids.view(np.uint8), id_lists.offsets.to_numpy() * ids.itemsize)
            for i, fragment, fragment_ids in zip(indices, batch, as_objects(packed)):
                encoded[i] = self._known[fragment] = fragment_ids
            self._known_bytes += (
                len(batch) * _ENTRY_BYTES + sum(map(len, batch)) + ids.nbytes
            )
        return pa.array(encoded, pa.large_binary())
