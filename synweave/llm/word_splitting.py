"""Pre-tokenise texts into words for a byte-level vocabulary, matching tiktoken's Unicode version.

The ``regex`` module may recognise letters and numbers that are newer than tiktoken's Unicode
tables. tiktoken treats those as unassigned code points, so they are split the same way here.
"""

import sys
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

_LETTERS_AND_NUMBERS = r"[\p{L}\p{N}]"
_UNASSIGNED = "\uffff"


@cache
def find_tiktoken_unmatched_chars() -> str:
    """Return the letters and numbers that the ``regex`` module matches but tiktoken does not."""
    chars = "".join(
        regex.findall(_LETTERS_AND_NUMBERS, "".join(map(chr, range(sys.maxunicode))))
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "letters",
        pat_str=_LETTERS_AND_NUMBERS,
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    return "".join(
        sorted(set(chars) - set(encoding.decode(encoding.encode_ordinary(chars))))
    )


class WordSplitter:
    def __init__(self, pattern: str, newer: str):
        self._pattern = regex.compile(pattern)
        self._masks = dict.fromkeys(map(ord, newer), _UNASSIGNED)
        starts, ends = (
            [c for c in newer if ord(c) + step not in self._masks] for step in (-1, 1)
        )
        self._any_newer = f"[{''.join(map('-'.join, zip(starts, ends)))}]"

    def split(self, texts: pa.Array) -> pa.ListArray:
        if (
            self._masks
            and pc.any(pc.match_substring_regex(texts, self._any_newer)).as_py()
        ):
            words = list(map(self._split_masked, texts.to_pylist()))
        else:
            words = [
                self._pattern.findall(text, concurrent=False)
                for text in texts.to_pylist()
            ]
        return pa.array(words, pa.list_(pa.string()))

    def _split_masked(self, text: str) -> list[str]:
        matches = self._pattern.finditer(text.translate(self._masks))
        return [text[match.start() : match.end()] for match in matches]
