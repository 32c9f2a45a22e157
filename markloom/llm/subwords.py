"""Exact, fast subword ids of a lower-casing word BPE with word ends.

The ``tokenizers`` library encodes such a vocabulary at under a megabyte a
second.  Words repeat, and white space never joins two of them, so each
space-separated chunk is encoded once and remembered.  New chunks go through
``tiktoken`` with the same merges: a word end becomes a trailing space, whose
merge with the last byte ranks before all others.  Chunks with characters whose
normalisation is less simple go through ``tokenizers`` itself.
"""

from __future__ import annotations

import json
import re
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The pre-tokenizer's alternatives, for lower-case ASCII and Latin-1 letters.
_PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\\s\0a-zß-öø-ÿ0-9]+|\0")
# Characters, and the start of special tokens, that are left to the library.
_OTHER = re.compile("[^\0!-~\t-\rÀ-ÖØ-öø-ÿ]|<[|]")
# Words whose ids are kept between batches, some 200 bytes each.
REMEMBERED = 100_000


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordSubwords:
    """Encodes texts to the ids of one tokenizer file, special tokens not added."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            vocab = json.load(f)["model"]["vocab"]
        letters = _byte_letters()
        ranks = {}
        for token, rank in vocab.items():
            end = token.endswith("</w>") and len(token) > 4
            ranks[bytes(letters[c] for c in (token[:-4] if end else token)) + b" " * end] = rank
        self.size = max(vocab.values()) + 3
        self._break = ranks[b"\0 "]
        self._fast = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self._path = path
        self._known: dict[str, bytes] = {"": b""}

    @cached_property
    def _exact(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self._path)

    def _learn(self, chunks: list[str]) -> None:
        for at in range(0, len(chunks), 20_000):
            part = chunks[at:at + 20_000]
            joined = "\0".join(part)
            # A null character in a chunk would be taken for the end of one.
            if _OTHER.search(joined) or joined.count("\0") >= len(part):
                other = [c for c in part if _OTHER.search(c) or "\0" in c]
                for c in other:
                    ids = self._exact.encode(c, add_special_tokens=False).ids
                    self._known[c] = np.array(ids, dtype="<u4").tobytes()
                part = list(set(part).difference(other))
                joined = "\0".join(part)
            pieces = _PIECES.findall(joined.lower() + "\0")
            ids = np.array(self._fast.encode_ordinary(" ".join(pieces) + " "), dtype="<u4")
            ends = (4 * np.flatnonzero(ids == self._break)).tolist()
            raw = ids.tobytes()
            starts = [0, *(e + 4 for e in ends)]
            self._known.update(zip(part, [raw[a:b] for a, b in zip(starts, ends)]))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the bounds of each text in it.

        Text i has ``ids[bounds[i]:bounds[i + 1]]``; a null text has none.
        """
        lists = pc.split_pattern(pc.fill_null(texts, ""), " ")
        return self.encode_words(lists.flatten().dictionary_encode(), lists.offsets.to_numpy() - lists.offsets[0].as_py())

    def encode_words(self, words: pa.DictionaryArray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for texts split at white space; text i has the words from ``first[i]`` to ``first[i + 1]``."""
        pool, sizes = self.encode_distinct(words.dictionary)
        places, bounds = spread(words, first, sizes)
        return pool[places], bounds

    def encode_distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and how many each word has."""
        if len(self._known) > REMEMBERED:
            self._known = {"": b""}
        distinct = words.to_pylist()
        self._learn([c for c in distinct if c not in self._known])
        coded = [self._known[c] for c in distinct]
        return np.frombuffer(b"".join(coded), dtype="<u4"), np.fromiter(map(len, coded), np.int64, len(coded)) // 4


@cache
def coder_of(path: str) -> WordSubwords:
    """The coder of a tokenizer file; tasks that run in one worker process share it."""
    return WordSubwords(path)


def spread(words: pa.DictionaryArray, first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each id of running text lies among the distinct words' ids, and the bounds of each text.

    Text i has the words from ``first[i]`` to ``first[i + 1]``.
    """
    starts = np.cumsum(sizes) - sizes
    at = words.indices.to_numpy(zero_copy_only=False)
    n = sizes[at]
    ends = np.concatenate([[0], np.cumsum(n)])
    return np.repeat(starts[at] - ends[:-1], n) + np.arange(ends[-1]), ends[first]
