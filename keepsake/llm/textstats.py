"""Word, line and character counts of whole UTF-8 texts.

Words are runs of anything but ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return), which is how ``bytes.split`` cuts.
"""

from __future__ import annotations

import numpy as np

SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Bytes that continue a code point; every other byte begins one.
CONTINUATION = bytes(range(0x80, 0xC0))
SYMBOLS = b"#*$%&|<>"


def count_of(data: bytes, some: bytes) -> int:
    """How many bytes of ``data`` are in the set ``some``."""
    return len(data) - len(data.translate(None, some))


def word_chars(data: bytes) -> int:
    """Code points inside words."""
    return len(data.translate(None, SPACE + CONTINUATION))


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """Words covered by windows of ``window`` words that the text holds twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    code = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for i in range(window):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + code[i : i + n]
        windows ^= windows >> np.uint64(29)
    order = np.argsort(windows)
    same = np.diff(windows[order]) == 0
    if not same.any():
        return 0
    again = np.zeros(n, bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for i in range(window):
        covered[i : i + n] |= again
    return int(covered.sum())
