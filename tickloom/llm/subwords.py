"""Byte-level BPE encoding with a cache, so that each distinct word is tokenized only once."""

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from tickloom.llm.arrays import sizes_to_offsets, from_binary, to_binary
from tickloom.llm.words import WordCache, distinct

_WORDS_PER_TEXT = 64
_TEXTS_PER_CALL = 64

_IS_SEPARATOR = np.isin(np.arange(256), list(b" \n"))
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_IS_VISIBLE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), _UNICODE_SPACE_LEAD_BYTES
)


def default_tokenizer_path() -> str:
    """Return the path of the default byte-level BPE tokenizer (50,257 tokens) in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a `tokenizers` file. Raise `ValueError` unless it is of a type that `SubwordEncoder` reproduces exactly."""
    tokenizer = Tokenizer.from_file(path or default_tokenizer_path())
    pre_tokenizer = tokenizer.pre_tokenizer
    is_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel) and pre_tokenizer.use_regex
    )
    if (
        not is_byte_level
        or pre_tokenizer.add_prefix_space
        or tokenizer.normalizer is not None
    ):
        raise ValueError(
            f"{path} is not a byte-level tokenizer that leaves its input unchanged"
        )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class SubwordEncoder:
    """Produces the same ids as `tokenizer.encode(text, add_special_tokens=False)`, several times faster.

    A text can be safely split before any space or newline followed by a visible character in the same text, unless
    that character starts a special token: no token spans such a boundary. Texts are split at these boundaries and
    the token ids of each part are cached. Broadcast the encoder so that each Python worker loads it once and
    reuses its cache across tasks.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        added_tokens = {
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        }
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, token_id in vocabulary.items():
            self._token_bytes[token_id] = len(
                token.encode() if token in added_tokens else token
            )
        self._starts_word = _IS_VISIBLE & ~np.isin(
            np.arange(256), [token.encode()[0] for token in added_tokens]
        )
        self._ids_of = WordCache(self.tokenize)

    @property
    def vocabulary_size(self) -> int:
        """The maximum token id plus one."""
        return len(self._token_bytes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the token count of each text."""
        data, sizes = from_binary(texts)
        text_offsets = sizes_to_offsets(sizes)
        is_split_point = self._safe_cuts(data, text_offsets)
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        parts, codes = distinct(to_binary(data, np.diff(split_points)))
        return concat_part_ids(
            self._ids_of(parts),
            codes,
            np.diff(np.searchsorted(split_points, text_offsets)),
        )

    def tokenize(self, parts: pa.Array) -> pa.Array:
        """Return the token ids of each part. Parts are concatenated where safe to reduce per-call overhead."""
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        data, sizes = from_binary(parts)
        byte_offsets = sizes_to_offsets(sizes)
        is_text_start = ~self._safe_cuts(data, byte_offsets)[byte_offsets]
        is_text_start[::_WORDS_PER_TEXT] = True
        texts = (
            to_binary(data, np.diff(byte_offsets[is_text_start]))
            .cast(pa.string())
            .to_pylist()
        )
        id_chunks = [np.empty(0, np.int32)]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_chunks += [np.array(encoding.ids, np.int32) for encoding in encodings]
        ids = np.concatenate(id_chunks)
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), byte_offsets
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)

    def _safe_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a `len(data) + 1` mask of safe split points: separators followed by a word in the same text."""
        is_word_start = np.append(self._starts_word.take(data), [False, False])
        is_word_start[offsets] = False
        return np.append(_IS_SEPARATOR.take(data), False) & is_word_start[1:]


def concat_part_ids(
    ids: pa.Array, codes: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate per-part token ids and return them with the token count of each text.

    `codes` maps each part to its list in `ids`, and `sizes` is the number of parts in each text.
    """
    id_lists = ids.take(codes)
    return id_lists.flatten().to_numpy(), np.diff(
        id_lists.offsets.to_numpy()[sizes_to_offsets(sizes)]
    ).astype(np.int64)
