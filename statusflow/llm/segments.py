"""Tokenize texts through their distinct segments.

Tokenizers never join characters across certain white space, so a text's ids
are the ids of its segments in a row.  Natural text repeats most segments, and
a bounded memo encodes each one when it is first seen.
"""

from __future__ import annotations

from collections.abc import Callable

MEMO_ENTRIES = 600_000
MEMO_LENGTH = 64


class SegmentMemo(dict):
    """Values of segments, computed by ``encode`` when first looked up.

    Keeps at most ``MEMO_ENTRIES`` segments of at most ``MEMO_LENGTH`` and
    starts anew when full; what it holds never changes a result.
    """

    def __init__(self, encode: Callable):
        super().__init__()
        self.encode = encode

    def __missing__(self, segment):
        value = self.encode(segment)
        if len(segment) <= MEMO_LENGTH:
            if len(self) >= MEMO_ENTRIES:
                self.clear()
            self[segment] = value
        return value
