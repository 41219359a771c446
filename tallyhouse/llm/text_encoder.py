"""Batch text encoding with the Hugging Face ``tokenizers`` library."""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.batches import lengths_to_offsets, byte_view
from tallyhouse.llm.pieces import ID_LISTS, PieceCache


@dataclass(frozen=True)
class TextEncoder:
    """A tokenizer's JSON definition, serialized with each task so that executors do not need the tokenizer file."""

    definition: str
    is_byte_level: bool

    @classmethod
    def read(cls, path: str | Path) -> "TextEncoder":
        """Read a tokenizer file."""
        definition = Path(path).read_text(encoding="utf-8")
        return cls(definition, _is_byte_level(json.loads(definition)))

    def load(self) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """Return a function that encodes texts into a flat array of token IDs with per-text offsets.

        No special tokens, padding or truncation are applied. Special-token strings are encoded as ordinary text.
        """
        # Each task gets one core, but by default the library starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
            encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            id_lists = pa.array([encoding.ids for encoding in encodings], ID_LISTS)
            return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()

        if not self.is_byte_level:
            return lambda texts: encode(texts.to_pylist())

        # Each character of a byte-level token represents one byte.
        vocabulary = tokenizer.get_vocab()
        token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))

        def encode_pieces(pieces: list[str]) -> pa.Array:
            ids, _ = encode(_concatenate_pieces(pieces))
            _, piece_offsets = byte_view(pa.array(pieces))
            return pa.ListArray.from_arrays(
                np.searchsorted(lengths_to_offsets(token_lengths[ids]), piece_offsets),
                ids,
            )

        return PieceCache(encode_pieces).encode


def _concatenate_pieces(pieces: list[str]) -> list[str]:
    """Concatenate pieces that the pre-tokenizer will split again, to amortize the library's per-text overhead."""
    split_points = [
        i
        for i, (left, right) in enumerate(pairwise(pieces), 1)
        if right[0] != " " or left[-1].isspace()
    ]
    return [
        "".join(pieces[start:end])
        for start, end in pairwise([0, *split_points, len(pieces)])
    ]


def _is_byte_level(definition: dict) -> bool:
    """Check whether the tokenizer is plain byte-level BPE with the pre-tokenization that ``pieces`` assumes."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or definition.get("normalizer"))
        and not (
            model.get("continuing_subword_prefix")
            or model.get("end_of_word_suffix")
            or model.get("dropout")
        )
        and "merges" in model
        and all(character in model["vocab"] for character in ByteLevel.alphabet())
        and all(token["special"] for token in definition.get("added_tokens", []))
    )
