"""Fast ids of a word-level BPE vocabulary (lower case, white space dropped, ``</w>`` word ends).

The ids equal those of the tokenizers library. Texts of ASCII and Latin-1
letters take a fast way: their words are lower-cased and set apart by single
spaces with array operations, and the tiktoken library merges them, with the
space standing for the end of a word. All other texts go through the
tokenizers library itself.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

_SPACE, _LETTER, _DIGIT, _SYMBOL = range(4)
_CLASS = np.full(256, _SYMBOL, np.uint8)
_CLASS[[0x20, *range(0x09, 0x0E)]] = _SPACE
_CLASS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = _LETTER
_CLASS[0x30:0x3A] = _DIGIT
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
# Second bytes of the Latin-1 letters, whose first byte is 0xC3; those of capitals; and × and ÷, which are no letters.
_LATIN, _CAPITAL = np.zeros(256, bool), np.zeros(256, bool)
_LATIN[0x80:0xC0] = _CAPITAL[0x80:0x9F] = True
_LATIN[[0x97, 0xB7]] = _CAPITAL[0x97] = False
#: What an apostrophe takes with it when it begins a match.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Texts are set apart in slices of about this many bytes, which stay in a processor's cache.
SLICE_BYTES = 1 << 18


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def spaced_words(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased words, each followed by one space, and where each text's words end.

    ``data`` holds the UTF-8 bytes of texts one after another, ``ends`` their
    boundaries from 0. The texts may hold ASCII and Latin-1 letters only.
    """
    kind = _CLASS[data]
    solid = kind != _SPACE
    begins = np.empty(len(data), bool)
    begins[:1] = True
    begins[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)
    begins[ends[:-1][ends[:-1] < len(data)]] = True
    low = _LOWER[data]
    accents = np.flatnonzero(data[:-1] == 0xC3) + 1
    low[accents[_CAPITAL[data[accents]]]] += 32
    quotes = np.flatnonzero((data == 0x27) & begins)
    used = np.zeros(len(quotes), bool)
    last = ends[np.searchsorted(ends, quotes, "right")] if len(quotes) else quotes
    padded = np.concatenate([low, np.zeros(2, np.uint8)])
    for letters in _CONTRACTIONS:
        n = len(letters)
        fits = ~used & (quotes + n < last)
        for k, letter in enumerate(letters, 1):
            fits &= padded[quotes + k] == letter
        at = quotes[fits]
        begins[at + 1] = False
        after = at + n + 1
        begins[after[after < len(data)]] = True
        used |= fits
    closes = solid.copy()
    closes[:-1] &= begins[1:]
    # Each byte gives itself and, at a word's end, a space.
    both = np.empty((len(data), 2), np.uint8)
    both[:, 0], both[:, 1] = low, 0x20
    taken = np.empty((len(data), 2), bool)
    taken[:, 0], taken[:, 1] = solid, closes
    sizes = np.add.reduceat(np.concatenate([solid.view(np.uint8) + closes, np.zeros(1, np.uint8)]), ends[:-1], dtype=np.int64)
    sizes[np.diff(ends) == 0] = 0
    return both[taken], np.concatenate([[0], np.cumsum(sizes)])


class WordBpe:
    """Ids of whole texts, by the content of a tokenizer's JSON file."""

    def __init__(self, tokenizer_file: bytes):
        self._library = Tokenizer.from_str(tokenizer_file.decode())
        self._library.encode_special_tokens = True
        special = {x["content"] for x in json.loads(tokenizer_file)["added_tokens"]}
        letters = _byte_letters()
        ranks = {}
        for token, i in json.loads(tokenizer_file)["model"]["vocab"].items():
            if token in special:
                continue
            word_end = token.endswith("</w>")
            raw = bytes(letters[c] for c in (token[:-4] if word_end else token)) + b" " * word_end
            # Only the letter for a space can come twice; no word holds it.
            ranks.setdefault(raw, i)
        self._fast = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    def encode_batch(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids (unsigned 32-bit) of each text, in order; null counts as empty."""
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        out: list[np.ndarray] = []
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
            out += self._encode(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
            at = to
        return out

    def _encode(self, data: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
        wide = np.flatnonzero(data >= 0x80)
        odd_at = wide[(data[wide] != 0xC3) & ~(_LATIN[data[wide]] & (data[wide - 1] == 0xC3))]
        odd = np.searchsorted(odd_at, ends)
        words, cuts = spaced_words(data, ends)
        joined = words.tobytes()
        out = []
        for k in range(len(ends) - 1):
            if odd[k + 1] > odd[k]:
                text = data[ends[k] : ends[k + 1]].tobytes().decode()
                out.append(np.array(self._library.encode(text, add_special_tokens=False).ids, np.uint32))
            else:
                out.append(np.array(self._fast.encode_ordinary(joined[cuts[k] : cuts[k + 1]].decode()), np.uint32))
        return out
