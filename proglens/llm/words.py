"""Words of a text as arrays of 64-bit hashes, for the operators that run inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

# Hashes kept per worker process; a full cache starts again empty.
CACHE_WORDS = 400_000

# Longest stretch of a text that is split into words at once, so that a very
# long text never becomes one long list.
PIECE_BYTES = 4_000_000


def _table(keep) -> bytes:
    return bytes(c + 32 if 65 <= c <= 90 else c if keep(c) else 32 for c in range(256))


#: Words are runs without ASCII white space, A-Z lower-cased.
SPACED = _table(lambda c: c != 32 and not 9 <= c <= 13)
#: Words are runs of ASCII letters (lower-cased), digits and non-ASCII characters.
ALNUM = _table(lambda c: 48 <= c <= 57 or 97 <= c <= 122 or c >= 128)


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHE_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _Hashes()


def split_words(text: bytes, table: bytes | None = None) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists of bounded size. Without a table, text is split at white space as it is."""
    start = 0
    while len(text) - start > PIECE_BYTES:
        end = start + PIECE_BYTES
        while end < len(text) and text[end] not in b" \t\n\r\x0b\x0c" and (table is None or table[text[end]] != 32):
            end += 1
        yield (text[start:end].translate(table) if table else text[start:end]).split()
        start = end
    yield (text[start:].translate(table) if table else text[start:]).split()


def word_hashes(text: bytes, table: bytes) -> np.ndarray:
    parts = [np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words)) for words in split_words(text, table)]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def utf8(column: pa.Array) -> Iterator[bytes]:
    """The bytes of each text of an Arrow column, one at a time; null counts as empty."""
    for value in column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()):
        yield value.as_py() or b""
