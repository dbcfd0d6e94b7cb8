"""Token ids of whole texts, with each distinct word encoded once per worker.

The vocabulary's byte-level encoder never lets a token cross from a word into the
space after it, nor from a letter into the punctuation or digit behind it. A text
can therefore be cut there, and equal pieces, which make up most of any corpus,
need encoding only once. Pieces are encoded by the ``tokenizers`` library itself
and remembered by 64-bit hash; a text with white space that the cuts do not cover
is passed to it whole.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

from martlake.llm.shingles import byte_sums, slice_hashes

VOCABULARY = "byte_bpe_50k.json"
_HELD = 1 << 21  # pieces a worker remembers, about 80 MB
_AT_ONCE = 800_000  # bytes cut into pieces together
# White space besides the space and the line end: ASCII controls, then the characters outside ASCII.
_OTHER_SPACES = (
    b"\t", b"\x0b", b"\x0c", b"\r", b"\xc2\x85", b"\xc2\xa0", b"\xe1\x9a\x80", b"\xe2\x81\x9f", b"\xe3\x80\x80",
)
_PUNCTUATION_SPACES = re.compile(rb"\xe2\x80[\x80-\x8a\xa8\xa9\xaf]")  # in the block of dashes and quotes


def _byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


_LETTER = _byte_class((0x41, 0x5A), (0x61, 0x7A))
_OTHER_ASCII = _byte_class((0x21, 0x40), (0x5B, 0x60), (0x7B, 0x7E))
# Second bytes of the accented Latin letters that start with 0xC3; the two signs among them are no letters.
_ACCENTED = _byte_class((0x80, 0x96), (0x98, 0xB6), (0xB8, 0xBF))


def vocabulary_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default in the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _evenly_spaced(text: bytes) -> bool:
    """Whether all white space is single spaces or line ends between words."""
    if any(space in text for space in _OTHER_SPACES) or b"\xe2\x80" in text and _PUNCTUATION_SPACES.search(text):
        return False
    return len(text.split()) == text.count(b" ") + text.count(b"\n") + 1


def _gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slices of ``values`` laid end to end, and the places where they begin and end."""
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return values[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])], ends


class TokenEncoder:
    """Encodes UTF-8 texts to ids; strings that look like special tokens are ordinary text."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._line_end = self.encode_whole("\n")[0]
        self._forget()

    def encode_whole(self, text: str) -> np.ndarray:
        """The library's own result for one text."""
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    def _forget(self) -> None:
        line_end = np.frombuffer(b"\n", dtype=np.uint8)
        # Hashes of the known pieces, ascending, and where their ids lie. The line end is known from the start.
        self._hashes = slice_hashes(byte_sums(line_end), np.array([0]), np.array([1]))
        self._starts = np.zeros(1, dtype=np.int64)
        self._lengths = np.ones(1, dtype=np.int64)
        self._ids = np.array([self._line_end], dtype=np.uint32)

    def _learn(self, hashes: np.ndarray, pieces: list[bytes]) -> None:
        """Encode new pieces in one call, parted by line ends, which are tokens of their own."""
        ids = self.encode_whole(b"\n".join(pieces).decode())
        parts = ids == self._line_end
        ends = np.append(np.flatnonzero(parts), len(ids))
        if len(ends) != len(pieces):
            raise ValueError("the vocabulary joins pieces across line ends")
        lengths = np.diff(ends, prepend=-1) - 1
        at = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, at, hashes)
        self._starts = np.insert(self._starts, at, len(self._ids) + np.cumsum(lengths) - lengths)
        self._lengths = np.insert(self._lengths, at, lengths)
        self._ids = np.concatenate([self._ids, ids[~parts]])

    def encode(self, texts: list[bytes | None]) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers; None counts as empty."""
        out: list[np.ndarray] = [None] * len(texts)
        held, size = [], 0
        for i, text in enumerate(texts):
            if not text:
                out[i] = np.zeros(0, dtype=np.uint32)
            elif len(text) >= _AT_ONCE or not _evenly_spaced(text):
                out[i] = self.encode_whole(text.decode())
            else:
                if size + len(text) >= _AT_ONCE:
                    self._encode_some(texts, held, out)
                    held, size = [], 0
                held.append(i)
                size += len(text) + 1
        if held:
            self._encode_some(texts, held, out)
        return out

    def _encode_some(self, texts: list[bytes], which: list[int], out: list[np.ndarray]) -> None:
        joined = b"\n".join([texts[i] for i in which])
        data = np.frombuffer(joined, dtype=np.uint8)
        line_end = data == 0x0A
        cut = line_end | (data == 0x20)
        cut[1:] |= line_end[:-1]
        after_letter = _LETTER[data[:-1]]
        after_letter[1:] |= (data[:-2] == 0xC3) & _ACCENTED[data[1:-1]]
        cut[1:] |= after_letter & _OTHER_ASCII[data[1:]]
        cut[0] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        hashes, first, place = np.unique(
            slice_hashes(byte_sums(data), starts, ends), return_index=True, return_inverse=True
        )
        if len(self._hashes) + len(hashes) > _HELD:
            self._forget()
        at = np.minimum(np.searchsorted(self._hashes, hashes), len(self._hashes) - 1)
        new = self._hashes[at] != hashes
        if new.any():
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist())
            self._learn(hashes[new], [joined[a:b] for a, b in spans])
        at = np.searchsorted(self._hashes, hashes)[place]
        ids, begins = _gather(self._ids, self._starts[at], self._lengths[at])
        first_byte = np.cumsum([0] + [len(texts[i]) + 1 for i in which[:-1]])
        first_piece = np.searchsorted(starts, first_byte)
        for k, i in enumerate(which):  # a line end parts two texts
            stop = begins[first_piece[k + 1] - 1] if k + 1 < len(which) else len(ids)
            out[i] = ids[begins[first_piece[k]] : stop]


@lru_cache(maxsize=1)
def encoder(path: str) -> TokenEncoder:
    """The worker process's encoder, kept between tasks."""
    return TokenEncoder(path)
