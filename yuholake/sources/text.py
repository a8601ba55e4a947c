"""Byte decoding helpers used inside executor tasks.

These helpers run inside ``mapInPandas`` tasks on one file's bytes at a time;
Spark distributes the files. Spark's own CSV reader cannot decode CP932
without a session-wide legacy switch and aligns multi-file scans by position,
so the readers of files whose encoding or header varies decode them with
these helpers and parse them as streams.
"""

from __future__ import annotations

import csv
import sys
from collections.abc import Iterable, Iterator

# Byte-order marks and the encoding each one announces.
UTF16LE_BOM = b"\xff\xfe"
UTF16BE_BOM = b"\xfe\xff"
UTF8_BOM = b"\xef\xbb\xbf"
# Encoding of text without a mark: Shift-JIS as extended by Windows.
DEFAULT_ENCODING = "cp932"


def detect_encoding(data: bytes) -> str:
    """'utf-16le', 'utf-16be', 'utf-8' by byte-order mark, else 'cp932'."""
    if data.startswith(UTF16LE_BOM):
        return "utf-16le"
    if data.startswith(UTF16BE_BOM):
        return "utf-16be"
    if data.startswith(UTF8_BOM):
        return "utf-8"
    return DEFAULT_ENCODING


def stream_codec(head: bytes) -> str:
    """Codec for decoding a stream whose first bytes are ``head``.

    The UTF-16 and UTF-8-with-mark codecs consume the byte-order mark, so the
    decoded text starts with the first character of the file.
    """
    if head.startswith(UTF16LE_BOM) or head.startswith(UTF16BE_BOM):
        return "utf-16"
    if head.startswith(UTF8_BOM):
        return "utf-8-sig"
    return DEFAULT_ENCODING


def decode_bytes(data: bytes | None, encoding: str | None = None) -> tuple[str, str]:
    """Decode ``data`` to (encoding, text) with the mark removed.

    An explicit ``encoding`` overrides detection. Bytes that cannot be decoded
    become U+FFFD; empty input gives empty text.
    """
    data = data or b""
    enc = (encoding or detect_encoding(data)).lower()
    text = data.decode(enc, errors="replace")
    if text.startswith("\ufeff"):
        text = text[1:]
    return enc, text


def delimited_rows(text: Iterable[str], sep: str) -> Iterator[list[str]]:
    """Fields of every line that is not blank; ``"`` quotes, doubled inside.

    Fields may be of any length: disclosure texts exceed the parser's default limit.
    """
    csv.field_size_limit(sys.maxsize)
    return (row for row in csv.reader(text, delimiter=sep, quotechar='"', doublequote=True, strict=False) if row)


def fit_row(row: list[str], width: int) -> list[str | None]:
    """Pad a short row with nulls and drop the extra fields of a long one."""
    return (row + [None] * width)[:width]
