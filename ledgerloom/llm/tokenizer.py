"""Batch text encoding with a byte-level BPE tokenizer file, producing the same token ids as the `tokenizers` library.

The library encodes less than 1 MB/s. This module splits texts at boundaries that no token can span and encodes each
distinct word once per batch: plain words with vectorized merges, and all others by falling back to the library.
"""

import json
import os
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ledgerloom.llm.batches import to_binary_array, get_offsets_and_bytes
from ledgerloom.llm.merges import apply_merges, build_merge_table

ID_TYPE = np.dtype("<u4")

# Latin and Cyrillic letters that are unchanged by Unicode normalization and lowercase to a single character.
_LETTER_RANGES = ("AZ", "az", "ÀÖ", "Øö", "øį", "Ĳſ", "Ѐџ")
_LETTERS = "".join(
    chr(code)
    for first, last in _LETTER_RANGES
    for code in range(ord(first), ord(last) + 1)
)
_PLAIN_WORD = f"^ ?[{_LETTERS}]+$"
_MAX_PLAIN_BYTES = 48
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001)))) + "\u180e"
_PUNCTUATION = b'.,;:!?"()#$%&*-'
_PROBE_TEXT = f"It's 12 o'clock,  isn't it?!\nYes.\n\nNo \u00a0 e\u0301-mail; 漢字 (x)\t y \n{' '.join(_LETTERS)} "


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def _byte_symbols() -> list[str]:
    """Return each byte's vocabulary symbol. Printable bytes map to themselves, the rest sequentially from U+0100."""
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
    ]
    return [
        chr(256 + unprintable.index(byte) if byte in unprintable else byte)
        for byte in range(256)
    ]


def _build_suffix_table(characters: str) -> np.ndarray:
    """Build a lookup table of the byte pairs that can end one of the given characters."""
    table = np.zeros((256, 256), bool)
    for encoded in map(str.encode, characters):
        table[encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1]] = True
    return table


def _build_byte_table(byte_values) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_ENDS_LETTER = _build_suffix_table(_LETTERS)
_ENDS_BLANK = _build_suffix_table(_WHITESPACE)
_IS_SPACE = _build_byte_table(b" \n")
_IS_PUNCTUATION = _build_byte_table(_PUNCTUATION)
_VISIBLE_LEAD_BYTES = _build_byte_table([*range(0x21, 0x7F), *range(0xC3, 0xE0)])


def _find_word_boundaries(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Return the byte offsets that no token spans: at text boundaries, at the start of whitespace, between a letter
    and punctuation, and after a single newline."""
    padded = np.concatenate([np.zeros(2, np.uint8), data, np.zeros(1, np.uint8)])
    positions = np.flatnonzero(data <= max(_PUNCTUATION))
    previous = padded.take(positions).astype(np.intp) << 8 | padded[1:].take(positions)
    current = data.take(positions)
    starts_space = _IS_SPACE.take(current) & ~_ENDS_BLANK.take(previous)
    positions = positions[
        starts_space | (_IS_PUNCTUATION.take(current) & _ENDS_LETTER.take(previous))
    ]
    newlines = positions[data[positions] == ord("\n")]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[positions] = is_boundary[
        newlines[_VISIBLE_LEAD_BYTES[padded[newlines + 3]]] + 1
    ] = True
    return np.flatnonzero(is_boundary)


def _tables(tokenizer_json: str) -> SimpleNamespace:
    """Load the library tokenizer and convert its vocabulary and merges to lookup arrays."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = json.loads(tokenizer_json)["model"]
    symbols = _byte_symbols()
    vocabulary = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    if "merges" not in model or not all(
        symbol in vocabulary and symbol + suffix in vocabulary for symbol in symbols
    ):
        raise ValueError("not a byte-level BPE tokenizer")
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]

    symbol_to_byte = {symbol: byte for byte, symbol in enumerate(symbols)}
    token_bytes = [b""] * (max(tokenizer.get_vocab().values()) + 1)
    for token, token_id in tokenizer.get_vocab().items():
        token_bytes[token_id] = (
            bytes(map(symbol_to_byte.get, token))
            if symbol_to_byte.keys() >= set(token)
            else token.encode()
        )

    merge_ids = [
        (vocabulary[left], vocabulary[right], vocabulary[left + right])
        for left, right in merges
    ]
    id_type = np.min_scalar_type(max(len(token_bytes), len(merges) + 1))

    def has_same_ids(first: str, second: str) -> bool:
        return tokenizer.encode(first).ids == tokenizer.encode(second).ids

    return SimpleNamespace(
        library=tokenizer,
        drops_spaces=has_same_ids(" a", "a"),
        folds_case=has_same_ids("A", "a"),
        byte_ids=np.array([vocabulary[symbol] for symbol in symbols], id_type),
        last_byte_ids=np.array(
            [vocabulary[symbol + suffix] for symbol in symbols], id_type
        ),
        merges=build_merge_table(np.array(merge_ids, id_type)),
        spellings=token_bytes,
        spelling_array=pa.array(token_bytes, pa.large_binary()),
    )


class BatchTokenizer:
    """A byte-level BPE tokenizer for use in Python workers. The file is read once on the driver and broadcast.

    No special tokens are added, but any that appear in the text are encoded to their ids. Raises ValueError if the
    tokenizer's pre-tokenization rules would make batch encoding differ from the library's output.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._tables = spark.sparkContext.broadcast(
            _tables(Path(path).read_text(encoding="utf-8"))
        )
        special_tokens = self._tables.value.library.get_added_tokens_decoder().values()
        probe = _PROBE_TEXT + " a ".join(token.content for token in special_tokens)
        offsets, ids = self.encode(pa.array([probe]))
        if ids.tolist() != self.encode_text(probe):
            raise ValueError(
                f"{path} does not split words at white space and punctuation"
            )
        self.is_lossless = self.decode(offsets, ids)[0].as_py() == probe

    @property
    def spellings(self) -> list[bytes]:
        """The bytes of each token, indexed by token id."""
        return self._tables.value.spellings

    def encode_text(self, text: str) -> list[int]:
        """Encode a single short text directly with the library tokenizer."""
        return self._tables.value.library.encode(text, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch, returning per-text offsets (ending with the total token count) and a flat array of ids."""
        offsets, data = get_offsets_and_bytes(texts)
        boundaries = _find_word_boundaries(offsets, data)
        words = to_binary_array(boundaries, data).dictionary_encode()
        word_offsets, ids = get_offsets_and_bytes(
            self._encode_words(words.dictionary.view(pa.string())).take(words.indices)
        )
        return word_offsets[
            np.searchsorted(boundaries, offsets)
        ] // ID_TYPE.itemsize, ids.view(ID_TYPE)

    def decode(self, offsets: np.ndarray, ids: np.ndarray) -> pa.Array:
        """Decode the output of `encode` back to texts. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        token_bytes = self._tables.value.spelling_array
        token_offsets, data = get_offsets_and_bytes(
            token_bytes.take(pa.array(ids, mask=ids >= len(token_bytes))).fill_null(b"")
        )
        texts = to_binary_array(token_offsets[offsets], data).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def starts_word(self, previous_id: int, token_id: int) -> bool:
        """Return whether two tokens meet at a boundary that no token can span, regardless of context."""
        token_bytes = self._tables.value.spellings
        if token_bytes[token_id][0] not in b" \n":
            return False
        previous = token_bytes[previous_id]
        return not (
            _ENDS_BLANK[previous[-2], previous[-1]]
            if len(previous) > 1
            else _ENDS_BLANK[:, previous[-1]].any()
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word and pack its token ids into a binary value."""
        tables = self._tables.value
        is_short = pc.less_equal(pc.binary_length(words), _MAX_PLAIN_BYTES)
        is_plain = pc.and_(
            is_short, pc.match_substring_regex(words, _PLAIN_WORD)
        ).to_numpy(zero_copy_only=False)
        plain_words = words.filter(is_plain)
        plain_words = pc.utf8_lower(plain_words) if tables.folds_case else plain_words
        plain_words = (
            pc.ascii_ltrim(plain_words, " ") if tables.drops_spaces else plain_words
        )
        offsets, data = get_offsets_and_bytes(plain_words)
        symbols = tables.byte_ids.take(data)
        symbols[offsets[1:] - 1] = tables.last_byte_ids[data[offsets[1:] - 1]]
        plain_indices = np.flatnonzero(is_plain)
        word_indices = []
        encoded = []
        for finished, ids in apply_merges(offsets, symbols, tables.merges):
            word_indices.append(plain_indices[finished])
            encoded.append(
                to_binary_array(
                    np.arange(len(ids) + 1) * ids.shape[1],
                    ids.astype(ID_TYPE, order="C").ravel(),
                )
            )
        fallback_ids = [
            np.array(self.encode_text(word), ID_TYPE).tobytes()
            for word in words.filter(~is_plain).to_pylist()
        ]
        order = pc.inverse_permutation(
            np.concatenate([*word_indices, np.flatnonzero(~is_plain)])
        )
        return pa.concat_arrays([*encoded, pa.array(fallback_ids, pa.binary())]).take(
            order
        )
