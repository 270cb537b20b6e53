"""Byte-level BPE with the tiktoken library and a local rank file.

Long texts are cut before they are encoded, only at places where no match of the
split pattern can cross, so the ids are those of the whole text. Such places are
before white space that follows a word, and around very long runs of white
space, which would exhaust the library's pattern matcher.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Texts longer than this are encoded in parts of about this many characters.
PART_CHARS = 100_000
_SAFE_END = re.compile(r"[A-Za-z0-9.,](?=[ \n])")
#: The characters of Unicode's White_Space property.
_WHITE = " \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_GAP = re.compile(rf"[{_WHITE}]{{{PART_CHARS},}}")


def default_folder() -> str:
    """The folder of tokenizer files that TOKENIZER_DIR names."""
    return os.environ["TOKENIZER_DIR"]


class ByteBpe:
    """Encodes and decodes by the ranks in the bytes of a rank file, without special tokens."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in rank_file.splitlines() if x)}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._one_match = tiktoken.Encoding("match", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text."""
        if len(text) <= PART_CHARS:
            return self._encoding.encode_ordinary(text)
        ids, at = [], 0
        for gap in _LONG_GAP.finditer(text):
            # The last white character before a word belongs to what follows.
            end = gap.end() - (gap.end() < len(text))
            for part in parts(text[at : gap.start()]):
                ids += self._encoding.encode_ordinary(part)
            ids += self._one_match.encode_ordinary(text[gap.start() : end])
            at = end
        for part in parts(text[at:]):
            ids += self._encoding.encode_ordinary(part)
        return ids

    def decode(self, ids: list[int]) -> bytes:
        """The raw bytes that ``ids`` stand for."""
        return self._encoding.decode_bytes(ids)


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Cut a text at the first safe place past each ``size`` characters."""
    at = 0
    while len(text) - at > size:
        cut = _SAFE_END.search(text, at + size)
        if cut is None:
            break
        yield text[at : cut.end()]
        at = cut.end()
    yield text[at:]


def round_trip(text: Column, rank_file: bytes) -> Column:
    """Per text: number of ids, SHA-256 of the ids in decimal, and SHA-256 of the bytes decoded from them.

    ``rank_file`` is the file's content, so executors need no copy of it. A null
    text is encoded as an empty one.
    """

    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBpe(rank_file)
        decimal: dict[int, str] = {}
        for texts in batches:
            counts, of_ids, of_bytes = [], [], []
            for x in texts:
                ids = bpe.encode(x.as_py() or "")
                counts.append(len(ids))
                for i in set(ids).difference(decimal):
                    decimal[i] = str(i)
                of_ids.append(hashlib.sha256(" ".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                of_bytes.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
            yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())], ["n_tokens", "ids_sha256", "decoded_sha256"])

    digests.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")(text)
