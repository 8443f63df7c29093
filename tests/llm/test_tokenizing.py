import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfledger.llm.tokenizing import TextEncoder, vocabulary_path
from shelfledger.llm.word_cache import WordCache
from tests.llm.corpus import EDGE_CASE_TEXTS, prose

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\u00a0\u2003\u3000,.'!$/\"1aZΣéİſЖ×\u0301中😀\ufdd0",
    *("  ", "\n\n", "\nThe", "'s", "<|endoftext|>"),
]


@cache
def encoders(name: str, add_prefix_space: bool) -> tuple[TextEncoder, Tokenizer]:
    config = json.loads(Path(vocabulary_path(name)).read_text("utf-8"))
    if add_prefix_space:
        config["pre_tokenizer"]["add_prefix_space"] = True
    return TextEncoder(json.dumps(config)), Tokenizer.from_str(json.dumps(config))


@pytest.mark.parametrize(
    "name, add_prefix_space",
    [
        ("byte_bpe_50k.json", False),
        ("word_bpe_49k.json", False),
        ("byte_bpe_50k.json", True),
    ],
)
@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), min_size=1
    )
)
@example(texts=EDGE_CASE_TEXTS[1:])
def test_token_ids_match_reference_tokenizer(name, add_prefix_space, texts):
    encoder, tokenizer = encoders(name, add_prefix_space)
    ids, offsets = encoder.encode_texts(pa.array(["sliced off", *texts])[1:], 7)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_european_letters_encode_correctly_at_every_word_position(name):
    encoder, tokenizer = encoders(name, False)
    text = "".join(
        f"{c} {c}{c} a{c} {c}Z, e{c}s!\n\n{c}a \nb{c}\n" for c in map(chr, range(0x530))
    )
    ids, _ = encoder.encode_texts(pa.array([text]), 7)
    assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 7]


@pytest.mark.parametrize("added", ["ello", "<a/b>", "<\nb>"])
def test_added_token_is_matched_within_word_or_across_split_boundary(added):
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    tokenizer.add_tokens([added])
    text = f"h{added} there\n\n{added}"
    ids, _ = TextEncoder(tokenizer.to_str()).encode_texts(pa.array([text]), 7)
    assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 7]


def code_points(pieces: list[str]) -> pa.ListArray:
    return pa.array([list(map(ord, piece)) for piece in pieces], pa.list_(pa.uint32()))


def test_long_texts_without_spaces_are_not_cached():
    word_cache = WordCache(code_points)
    for text in (f"{i}{'文' * 3000} one {'字' * 100} two" for i in range(9)):
        assert word_cache.encode_texts(pa.array([text]), 0)[0].tolist() == [
            *map(ord, text),
            0,
        ]
    assert word_cache._pieces.to_pylist() == [" one", " two"]


def test_cache_eviction_does_not_change_results():
    word_cache = WordCache(code_points, capacity=50)
    for text in (prose(seed % 3, 40) for seed in range(9)):
        assert word_cache.encode_texts(pa.array([text]), 0)[0].tolist() == [
            *map(ord, text),
            0,
        ]
        assert len(word_cache._pieces) <= 50 + 40
