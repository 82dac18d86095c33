"""Byte-level tokens of whole texts, word by word.

A byte-level tokenizer first splits a text into pieces (words with their leading
space, numbers, punctuation, white space) and encodes each piece alone. A space
next to a visible character always starts a piece, so a text can be cut at such
spaces and the tokens of each cut part remembered.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: How the tokenizers' vocabularies expect a text to be split.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

_PIECES = regex.compile(SPLIT_PATTERN)
_MARKS = ".,;:!?#*$%&"
# Arrow's own \s knows ASCII alone.
_ANY_SPACE = r"[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_SPACE_AMONG_SPACES = rf"{_ANY_SPACE} (?:{_ANY_SPACE}|\z)"
#: Texts to encode at once.
ENCODE_BYTES = 8 << 20


class WordTokens:
    """Encodes texts by the packed ids of their words, found by ``encode_piece`` when first seen.

    Words are without the space before them. Short pieces are remembered as well, since
    words share them. Both tables are bounded: of more than ``most_words`` words those of
    the latest texts stay, of more than ``most_pieces`` pieces those used lately.
    """

    def __init__(self, encode_piece: Callable[[str], bytes], most_words: int = 1_000_000, most_pieces: int = 250_000):
        self.most_words, self.most_pieces, self._encode = most_words, most_pieces, encode_piece
        self._words, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())
        self._pieces: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def encode(self, texts: pa.Array, end: bytes = b"") -> pa.Array:
        """The packed ids of whole texts, each followed by ``end``; a null text counts as empty.

        Each different word is looked up once, so this is best given megabytes of text.
        """
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, _SPACE_AMONG_SPACES)
        words = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
        found = words.flatten().dictionary_encode()
        # A text's first word has no space before it; a text that can't be cut at spaces counts as one such word.
        heads = pc.if_else(whole, texts, pc.list_element(words, 0)).to_pylist()
        place, ids = self._look_up(found.dictionary)
        use = place[found.indices.to_numpy()]
        use[bounds[:-1]] = len(ids) + np.arange(len(heads))
        use = np.insert(use, bounds[1:], len(ids) + len(heads))
        packed = pa.concat_arrays([ids, pa.array([*map(self._pieces_of, heads), end], pa.binary())]).take(pa.array(use))
        ends = np.frombuffer(packed.buffers()[1], np.int32)[bounds + np.arange(len(bounds))]
        return pa.Array.from_buffers(pa.binary(), len(heads), [None, pa.py_buffer(ends), packed.buffers()[2]])

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Packed ids of known words, and where those of each of the given different words are."""
        at = pc.index_in(words, self._words)
        fresh = words.filter(at.is_null())
        place = pc.fill_null(at, -1).to_numpy().astype(np.int64)
        place[place < 0] = len(self._words) + np.arange(len(fresh))
        ids = pa.concat_arrays([self._ids, pa.array([*map(self._word, fresh.to_numpy(zero_copy_only=False))], pa.binary())])
        if len(ids) <= self.most_words:
            self._words, self._ids = pa.concat_arrays([self._words, fresh]), ids
        else:
            self._words, self._ids = words, ids.take(pa.array(place))
        return place, ids

    def _word(self, word: str) -> bytes:
        """The packed ids of a word with a space before it."""
        if word.isalpha():
            return self._piece(" " + word)
        core = word.rstrip(_MARKS)
        if len(core) < len(word) and core.isalpha():  # closing marks are a piece of their own
            return self._piece(" " + core) + self._piece(word[len(core):])
        return self._pieces_of(" " + word)

    def _pieces_of(self, text: str) -> bytes:
        return b"".join(map(self._piece, _PIECES.findall(text)))

    def _piece(self, piece: str) -> bytes:
        ids = self._pieces.get(piece)
        if ids is None:
            ids = self._older.get(piece)
            if ids is None:
                ids = self._encode(piece)
            if len(piece) <= 16:
                if len(self._pieces) >= self.most_pieces // 2:
                    self._older, self._pieces = self._pieces, {}
                self._pieces[piece] = ids
        return ids
