"""Tokenize texts into token IDs using a ``tokenizers`` vocabulary file."""

import json
import os
import re
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import chain, filterfalse, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Tokenizer

from shelfledger.llm.batches import TEXT, map_text_batches, lengths_to_offsets
from shelfledger.llm.word_cache import PUNCTUATION, WordCache, kept_by_worker

# A Unicode noncharacter (reserved for internal use) that delimits pieces in one tokenizer call.
_SEPARATOR = chr(0xFDD0)

# A run of Latin or Cyrillic letters. The steps below never split it or alter it based on context.
# The dotted capital I is excluded because its lowercase form ends in a combining mark.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-įı-ſЀ-џ]+")
_PLAIN_LETTERS = "".join(filter(_PLAIN_WORD.match, map(chr, range(ord("џ") + 1))))

# Tokenizer steps known not to depend on context across ``WordCache`` split boundaries.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_WORD_LOCAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Pass the folder that holds {name}, or name it in TOKENIZER_DIR."
        )
    return os.path.join(folder, name)


def map_tokens(
    docs: DataFrame,
    vocab_path: str,
    end_id: int,
    batch_fn: Callable[[pa.Array, np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``batch_fn(doc_ids, ids, offsets)`` to batches of tokenized documents.

    The tokens of document ``i`` are ``ids[offsets[i]:offsets[i + 1]]``, ending in ``end_id``; no
    other special token is added. ``vocab_path`` only needs to exist on the driver.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(vocab_path).read_text("utf-8")
    )

    def tokenize(batch: pa.RecordBatch) -> pa.RecordBatch:
        # Each Spark task gets one core, so disable tokenizer parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = kept_by_worker(TextEncoder, tokenizer_json.value)
        ids, offsets = encoder.encode_texts(batch["text"], end_id)
        return batch_fn(batch["doc_id"], ids, offsets)

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", TEXT)
    return map_text_batches(texts, tokenize, schema)


class TextEncoder:
    """Encoder that matches ``Tokenizer.encode`` exactly, several times faster on a large corpus.

    Results are cached per distinct word if the tokenizer processes words independently; otherwise
    texts are encoded whole. Normalization and pre-tokenization cost three times as much as the
    model, so plain words bypass both using a precomputed per-character translation table.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._words = None
        if _supports_word_caching(json.loads(tokenizer_json)):
            self._parting = _load_tokenizer(tokenizer_json)
            self._parting.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
            self._spelling = {
                ord(char): _preprocess_text(self._parting, char)
                for char in f" {_PLAIN_LETTERS}"
            }
            self._words = WordCache(self._encode_pieces)

    def encode_texts(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token IDs, with ``end_id`` after each text, and per-text offsets."""
        if self._words:
            return self._words.encode_texts(texts, end_id)
        ids = [[*self._encode(text), end_id] for text in texts.to_pylist()]
        return np.fromiter(chain(*ids), np.uint32), lengths_to_offsets(
            [len(seq) for seq in ids]
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return _load_tokenizer(self._definition)

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_pieces(self, pieces: Sequence[str]) -> pa.ListArray:
        non_plain_pieces = list(filterfalse(_PLAIN_WORD.fullmatch, pieces))
        ids = dict(zip(non_plain_pieces, self._encode_together(non_plain_pieces)))
        tokenize = self._parting.model.tokenize
        for piece in pieces:
            if piece not in ids:
                ids[piece] = [
                    token.id for token in tokenize(piece.translate(self._spelling))
                ]
        return pa.array([ids[piece] for piece in pieces], pa.list_(pa.uint32()))

    def _encode_together(self, pieces: list[str]) -> list[list[int]]:
        """Encode all pieces in one call, since call overhead costs as much as encoding a word."""
        text = _SEPARATOR.join([*pieces, ""])
        (encoding,) = self._parting.encode_batch_fast([text], add_special_tokens=False)
        ids = encoding.ids
        separator_id = self._parting.token_to_id(_SEPARATOR)
        ends = [i for i, token_id in enumerate(ids) if token_id == separator_id]
        if len(ends) != len(pieces):
            # A piece contains the separator, so fall back to encoding each piece separately.
            return [self._encode(piece) for piece in pieces]
        return [ids[prev_end + 1 : end] for prev_end, end in pairwise([-1, *ends])]


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _preprocess_text(tokenizer: Tokenizer, text: str) -> str:
    """Return ``text`` after normalization and pre-tokenization."""
    if tokenizer.normalizer is not None:
        text = tokenizer.normalizer.normalize_str(text)
    return "".join(part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text))


def _supports_word_caching(config: dict) -> bool:
    def get_steps(component: str, sequence_key: str) -> list[dict]:
        step = config.get(component)
        return step.get(sequence_key, [step]) if step else []

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    normalizers = get_steps("normalizer", "normalizers")
    splitter, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    keeps_spaces = splitter.get("type") == "ByteLevel"
    has_cross_boundary_tokens = any(
        any(token[flag] for flag in ("lstrip", "rstrip", "single_word"))
        or any(char in token["content"] for char in f" \n{PUNCTUATION.decode()}")
        or token["content"][:1].isalpha()
        for token in config["added_tokens"]
    )
    return (
        matches_any(splitter, _WORD_SPLITTERS)
        and all(
            matches_any(step, _WORD_LOCAL_STEPS)
            for step in normalizers + remaining_steps
        )
        and not (keeps_spaces and normalizers)
        and not has_cross_boundary_tokens
    )
