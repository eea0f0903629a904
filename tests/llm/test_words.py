"""Words and subwords inside a task."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tickloom.llm import words
from tickloom.llm.subwords import SubwordEncoder, default_tokenizer_path, load_tokenizer

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u1680\u2003\u3000a1.'é€語\U0001f600\x00",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
    min_size=1,
    max_size=6,
)


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return SubwordEncoder(tokenizer)


@given(TEXTS)
@settings(max_examples=400, deadline=None)
def test_the_encoder_gives_the_tokenizers_ids(tokenizer, encoder, texts):
    ids, sizes = encoder.encode(pa.array(["skipped", *texts])[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, sizes.cumsum()[:-1])] == expected


@pytest.mark.parametrize("visible", ["0", "<|endoftext|>"])
def test_no_run_of_white_space_is_cut_wrongly_whatever_follows_it(tokenizer, visible):
    signs = ["\n", " ", "\t", "\u00a0", "'s", visible]
    texts = [
        "".join(parts) for length in range(6) for parts in product(signs, repeat=length)
    ]
    random.Random(1).shuffle(texts)
    ids, sizes = SubwordEncoder(tokenizer).encode(pa.array(texts))
    found = zip(texts, np.split(ids, sizes.cumsum()[:-1]))
    assert [
        text
        for text, own in found
        if own.tolist() != tokenizer.encode(text, add_special_tokens=False).ids
    ] == []


def test_a_tokenizer_that_changes_its_input_is_refused():
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(default_tokenizer_path().replace("byte_bpe_50k", "word_bpe_49k"))


@given(TEXTS)
@settings(deadline=None)
def test_words_are_cut_at_ascii_white_space_only(texts):
    split = words.Words.split(pa.array(texts))
    expected = [text.encode().split() for text in texts]
    assert split.sizes.tolist() == list(map(len, expected))
    assert split.flat.to_pylist() == [word.decode() for own in expected for word in own]


def test_a_full_memo_still_answers_for_every_word(monkeypatch):
    monkeypatch.setattr(words, "_MEMO_BYTES", 1)
    asked = []

    def lengths(batch):
        asked.extend(batch.to_pylist())
        return pa.array(map(len, batch.to_pylist()), pa.int64())

    memo = words.WordCache(lengths)
    for batch in (["a", "bb"], ["ccc", "a"], ["bb", "ccc"]):
        assert memo(pa.array(batch)).to_pylist() == list(map(len, batch))
    assert asked == ["a", "bb", "ccc", "ccc"]


def test_small_batches_keep_every_text_whole():
    texts = ["", "abc", "longer than a batch", "", "de", "f"]
    batches = [
        batch.to_pylist()
        for batch in words.split_batches(
            [pa.array(texts), pa.array([], pa.string())], 4
        )
    ]
    assert len(batches) > 1
    assert sum(batches, []) == texts
