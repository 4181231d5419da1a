"""Places where a text can be cut without changing its tokens.

Byte-level BPE and piece vocabularies join a single blank to the word after it, and no
token reaches over such a blank from the word before. So a text cut in front of single
blanks can be encoded part by part.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

# A single blank between two words.
BORDER = re.compile(r"(?<=\S) (?=\S)")


def parts(text: str, most: int = 1_000_000) -> Iterator[str]:
    """The text in parts of about ``most`` characters, each but the first beginning with its
    blank. Text without such blanks stays in one part."""
    start = 0
    while len(text) - start > most and (border := BORDER.search(text, start + most)):
        yield text[start:border.start()]
        start = border.start()
    yield text[start:] if start else text
