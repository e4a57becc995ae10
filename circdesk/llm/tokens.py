"""Token ids of whole texts, encoding each distinct word once.

Suits tokenizers that drop white space: the ids of a text are then the ids of
its words in a row, so a cache of words replaces most calls of the tokenizer.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
from tokenizers import Tokenizer

#: Words are forgotten once their letters exceed this, which bounds the memory of a worker.
CACHED_CHARS = 9_000_000
#: Texts are taken apart in pieces of about this many characters.
PIECE_CHARS = 1_000_000
#: Letters whose lower case depends on their neighbours or on how marks are combined.
CONTEXTUAL = re.compile("[\u0300-\u036f\u03a3\u0130]")
#: A comma or full stop that belongs to a longer run of marks. The tokenizer takes the dot off a capital I with dot.
RUN_OF_MARKS = re.compile(r"(?:[^\w ]|[_\u0130])[.,](?: |\Z)")


class WordEncoder(dict):
    """Numbers words as they are first seen and keeps their ids in one flat array."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.control = [token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.lower = self._ids("Ab, A. B") == self._ids("ab , a . b")
        self._forget()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self.clear()
        self.unseen: list[str] = []
        self.chars = 0
        self.flat = np.zeros(0, np.uint32)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.unseen.append(word)
        self.chars += len(word)
        return number

    def _encode_unseen(self) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(self.unseen, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths.sum()))
        self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.flat = np.concatenate([self.flat, flat])
        self.unseen = []

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as unsigned 32-bit integers."""
        if self.chars > CACHED_CHARS:
            self._forget()
        pieces = [(k, piece) for k, text in enumerate(texts) for piece in _pieces(text)]
        numbers = []
        for _, piece in pieces:
            words = _plain(piece, self.control).split(" ") if self.lower else piece.replace("\n", " ").split(" ")
            numbers.append(np.fromiter(map(self.__getitem__, words), np.int64, len(words)))
        if self.unseen:
            self._encode_unseen()
        out: list[list[np.ndarray]] = [[] for _ in texts]
        for (k, _), of_words in zip(pieces, numbers, strict=True):
            lengths = self.lengths[of_words]
            ends = np.cumsum(lengths)
            at = np.repeat(self.starts[of_words] - (ends - lengths), lengths)
            out[k].append(self.flat[at + np.arange(len(at))])
        return [ids[0] if len(ids) == 1 else np.concatenate(ids) for ids in out]


def _plain(text: str, control: list[str]) -> str:
    """The text with fewer different words but the same ids, for a tokenizer that ignores case.

    Control tokens are told by their case, so a text that holds one in any case stays as it is.
    So does one with letters that the tokenizer takes apart or puts together first.
    """
    text = text.replace("\n", " ")
    lower = text.lower()
    if not is_normalized("NFC", text) or any(token in lower for token in control):
        return text
    if not CONTEXTUAL.search(text):
        text = lower
    return text if RUN_OF_MARKS.search(text) else text.replace(", ", " , ").replace(". ", " . ")


def _pieces(text: str) -> Iterator[str]:
    """The text cut at spaces into pieces that are not much longer than needed."""
    start = 0
    while len(text) - start > PIECE_CHARS and (cut := text.find(" ", start + PIECE_CHARS)) >= 0:
        yield text[start:cut]
        start = cut + 1
    yield text[start:] if start else text


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """This worker's encoder for the tokenizer file at ``path``."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(path)


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
