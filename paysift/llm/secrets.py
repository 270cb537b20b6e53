"""Secrets in texts, with structural confirmation of encoded keys and tokens.

Three kinds are found by their form alone: ``assign`` (a password-like name
given a value), ``access`` (cloud access key ids) and ``hex`` (long hexadecimal
runs). Three more are reported only after their content has been decoded and
parsed:

* ``jwt``: a signed token whose first part decodes to a JSON object with an
  ``alg`` entry;
* ``der``: a private key in base64 or hexadecimal whose nested lengths fit and
  whose fields are those of a key;
* ``openssh``: a private key in that tool's own format, walked field by field.

A key in base64 may be wrapped: indented, with line breaks and slashes escaped
as in JSON, folded into one line, or as string literals that follow each other.

Spans count code points and exclude their end. A null or empty text has none.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FORM_KINDS = ("assign", "access", "hex")
KINDS = (*FORM_KINDS, "jwt", "der", "openssh")

_ASSIGN = re.compile(
    r"""([pP][aA][sS][sS][wW](?:[oO][rR])?[dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"""
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
# The letter of a written-out line break or tab does not belong to what follows it.
_ESCAPED = r"(?<=\\[nrt])"
_JWT = re.compile(rf"(?:(?<![A-Za-z0-9_-])|{_ESCAPED})(ey[A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
# Base64 of bytes that begin like a DER sequence, or like the OpenSSH marker.
_BASE64 = re.compile(rf"(?:(?<![A-Za-z0-9+/])|{_ESCAPED})(?:M[A-P]|b3BlbnNzaC1r)(?:[A-Za-z0-9+/]|\\+/){{22,}}")
_LINE = re.compile(r"(?:[A-Za-z0-9+/]|\\+/)+")
# What may stand between two lines; the group is the first line break, or the quotes between two string literals.
_HARD = r"""[\r\n]|\\+[nr\r\n]|["'][ \t\r\n]*(?:\+[ \t\r\n]*)?["']"""
_BREAK = re.compile(rf"(?:[ \t]|\\+t)*({_HARD})?(?:[ \t]|\\+t|{_HARD})*")
#: Usual lengths of full lines; after one, a blank can stand for the line break.
_FULL_LINES = (64, 70, 76)
_HEX_DER = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{62,}")
_OPENSSH = b"openssh-key-v1\0"


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and bodies of consecutive DER values, or None where lengths do not fit."""
    items, at = [], 0
    while at < len(data):
        header = der_header(data[at : at + 6])
        if header is None or at + sum(header) > len(data):
            return None
        items.append((data[at], data[at + header[0] : at + sum(header)]))
        at += sum(header)
    return items


def der_header(data: bytes) -> tuple[int, int] | None:
    """Bytes of a DER value's header and of its body; None if it is no such header."""
    if len(data) < 2:
        return None
    if data[1] < 0x80:
        return 2, data[1]
    n = data[1] & 0x7F
    if not 1 <= n <= 4 or len(data) < 2 + n:
        return None
    return 2 + n, int.from_bytes(data[2 : 2 + n])


def is_private_key(der: bytes) -> bool:
    """Whether a DER value has the fields of an RSA, EC or wrapped private key."""
    outer = der_items(der)
    fields = der_items(outer[0][1]) if outer and len(outer) == 1 and outer[0][0] == 0x30 else None
    if not fields or fields[0][0] != 0x02:
        return False
    tags = [tag for tag, _ in fields]
    if len(fields) >= 9 and set(tags[:9]) == {0x02}:
        return True
    if tags[1:3] == [0x30, 0x04]:
        algorithm = der_items(fields[1][1])
        return bool(algorithm) and algorithm[0][0] == 0x06
    return fields[0][1] == b"\x01" and tags[1:2] == [0x04]


def openssh_length(data: bytes) -> int | None:
    """Length of an OpenSSH private key, following its nested lengths; None if they do not fit."""
    at = len(_OPENSSH)
    for part in range(6):
        if len(data) < at + 4:
            return None
        n = int.from_bytes(data[at : at + 4])
        at += 4
        if part == 3:  # the number of keys, not a length
            if n != 1:
                return None
        else:
            at += n
    return at if at <= len(data) else None


def _base64_body(text: str, start: int, most: int | None = None) -> tuple[bytes, list[int]]:
    """Decoded bytes of ``most`` characters (all by default) from ``start`` on, through wrapped lines, and their places."""
    places: list[int] = []
    line = _LINE.match(text, start)
    while line:
        letters = (i for i in range(*line.span()) if text[i] != "\\")
        before = len(places)
        places += islice(letters, None if most is None else most - before)
        gap = _BREAK.match(text, line.end())
        if len(places) == most or not (gap[1] or len(places) - before in _FULL_LINES):
            break
        line = _LINE.match(text, gap.end())
    whole = len(places)
    letters = "".join(text[i] for i in places)
    if whole % 4 == 1:
        letters = letters[:-1]
    try:
        return base64.b64decode(letters + "=" * (-len(letters) % 4)), places
    except binascii.Error:
        return b"", places


def _encoded(text: str) -> Iterator[tuple[str, int, int]]:
    for m in _JWT.finditer(text):
        try:
            header = json.loads(base64.urlsafe_b64decode(m[1] + "=" * (-len(m[1]) % 4)))
        except (ValueError, RecursionError):
            continue
        if isinstance(header, dict) and isinstance(header.get("alg"), str):
            yield "jwt", m.start(), m.end()
    done = 0
    for m in _BASE64.finditer(text):
        if m.start() < done:
            continue
        head = base64.b64decode(m[0].replace("\\", "")[:24])
        if head.startswith(_OPENSSH):
            data, places = _base64_body(text, m.start())
            kind, size = "openssh", openssh_length(data)
        else:
            header = der_header(head)
            # Keys begin with a one-byte version; other long blobs are not decoded any further.
            if header is None or not head.startswith(b"\x02\x01", header[0]):
                continue
            kind, size = "der", sum(header)
            data, places = _base64_body(text, m.start(), -(-size * 4 // 3))
            if size > len(data) or not is_private_key(data[:size]):
                continue
        if size:
            end = places[-(-size * 4 // 3) - 1] + 1
            end += len(re.compile("={0,2}").match(text, end)[0])
            done = end
            yield kind, m.start(), end
    for m in _HEX_DER.finditer(text):
        data = bytes.fromhex(m[0][: len(m[0]) // 2 * 2])
        header = der_header(data[:6])
        if header and sum(header) <= len(data) and is_private_key(data[: sum(header)]):
            yield "der", m.start(), m.start() + 2 * sum(header)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """All (kind, start, end) of a text, by start and then in the order of ``KINDS``."""
    found = [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    found += _encoded(text)
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def secret_spans(text: Column) -> Column:
    """Array of (kind, start, end) for the secrets of each text; empty for null."""

    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for texts in batches:
            rows = [find_secrets(x.as_py() or "") for x in texts]
            yield pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in r] for r in rows], pa.list_(kind))

    spans.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(spans, "array<struct<kind: string, start: int, end: int>>")(text)


def redact(text: str | None, mask: str = "[SECRET]") -> str | None:
    """The text with every secret replaced by ``mask``; overlapping spans become one mask."""
    if text is None:
        return None
    parts, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            parts += text[at:start], mask
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns, with the secrets in column ``text`` masked."""

    def masked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([redact(x.as_py()) for x in texts], pa.string())

    masked.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return docs.withColumn(text, F.arrow_udf(masked, "string")(F.col(text)))
