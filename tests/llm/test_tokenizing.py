from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakehaul.llm.tokenizing import ChunkTokenizer, resolve_tokenizer_path
from tests.llm.support import prose

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXT_FRAGMENTS = [
    *"  \n\n\t\r.,!?'\"()<>|=#aZsé9Σİ語😀  　\u0085̸́\x00\x1c",
    "'ll",
    "the",
    "<|endoftext|>",
]


@cache
def tokenizers(name: str, specials_as_text: bool) -> tuple[ChunkTokenizer, Tokenizer]:
    reference = Tokenizer.from_file(resolve_tokenizer_path(name))
    reference.encode_special_tokens = specials_as_text
    return ChunkTokenizer(resolve_tokenizer_path(name), specials_as_text), reference


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@pytest.mark.parametrize("specials_as_text", [False, True])
@settings(max_examples=300)
@example(["\n\n", "."])
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_chunked_encoding_matches_full_text_encoding(name, specials_as_text, texts):
    chunked, reference = tokenizers(name, specials_as_text)
    ids, lengths = chunked.encode(pa.array(["left out", *texts])[1:], end_id=7)
    actual = [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(lengths)[:-1])
    ]
    assert actual == [
        [*reference.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]


def test_cache_overflow_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("lakehaul.llm.tokenizing._CACHE_BYTES", 3_000)
    chunked, reference = tokenizers(TOKENIZER_FILES[0], False)
    for text in map(prose, range(10)):
        assert (
            chunked.encode(pa.array([text]), 0)[0][:-1].tolist()
            == reference.encode(text, add_special_tokens=False).ids
        )


def test_skips_chunking_when_tokenizer_merges_across_words(tmp_path):
    reference = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILES[0]))
    reference.pre_tokenizer = None
    reference.save(str(tmp_path / "whole.json"))
    ids, _ = ChunkTokenizer(str(tmp_path / "whole.json"), False).encode(
        pa.array(["one, two three"]), end_id=0
    )
    assert ids.tolist() == [
        *reference.encode("one, two three", add_special_tokens=False).ids,
        0,
    ]
