"""Token ids of many texts, encoding each distinct piece of text once.

Running a tokenizer over every word of a corpus repeats the same work for the
words that make up most of it.  Pre-tokenizers cut a text before any merge, so
a text can be taken apart at places where they always cut, each distinct piece
encoded once per worker, and the ids joined.  Cutting, looking up and joining
are numpy operations on the bytes of many texts at once.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

import numpy as np

from campaignlens.llm.texts import IS_SPACE, LOWER, span_hashes

#: Distinct pieces remembered by one worker; about 40 bytes each.
REMEMBERED_PIECES = 2_500_000

_IS_ALNUM = np.zeros(256, dtype=bool)
_IS_ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_IS_MARK = np.zeros(256, dtype=bool)
_IS_MARK[33:127] = ~_IS_ALNUM[33:127]

#: First bytes of the UTF-8 characters that may be white space beyond ASCII.
_MAY_BE_SPACE = np.zeros(256, dtype=bool)
_MAY_BE_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = True


def cut_points(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Where pieces begin: at a text, at white space, and at marks after a letter or digit.

    White space stays with what follows it.  There is no cut after a character
    that may itself be white space, because the run then belongs together.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    space = IS_SPACE[data]
    cut = np.zeros(len(data), dtype=bool)
    cut[1:] = space[1:] & ~space[:-1]
    odd = _MAY_BE_SPACE[data]
    if odd.any():
        cut[2:] &= ~odd[:-2]
        cut[3:] &= ~odd[:-3]
    cut[1:] |= _IS_MARK[data[1:]] & _IS_ALNUM[data[:-1]]
    cut[edges[:-1][np.diff(edges) > 0]] = True
    return np.flatnonzero(cut)


class PieceEncoder:
    """Encodes texts piece by piece, remembering the ids of pieces seen before.

    ``encode_many`` gives the ids of each of a list of strings.  With
    ``ignore_case`` and ``drop_space``, pieces that differ only in A-Z or in
    leading white space share an entry; set them only for a tokenizer that
    ignores these itself.
    """

    def __init__(self, encode_many: Callable[[list[str]], Iterable[list[int]]],
                 ignore_case: bool = False, drop_space: bool = False,
                 size: int = REMEMBERED_PIECES):
        self.encode_many = encode_many
        self.ignore_case, self.drop_space, self.size = ignore_case, drop_space, size
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.uint16)

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        found = [np.array(ids, np.uint16) for ids in self.encode_many(pieces)]
        if len(self.keys) + len(keys) > self.size:
            self._forget()
        length = np.fromiter(map(len, found), np.int64, len(found))
        first = len(self.flat) + np.cumsum(length) - length
        place = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, place, keys)
        self.first = np.insert(self.first, place, first)
        self.length = np.insert(self.length, place, length)
        self.flat = np.concatenate([self.flat, *found])

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = np.searchsorted(self.keys, keys)
        known = place < len(self.keys)
        known[known] = self.keys[place[known]] == keys[known]
        return place, known

    def encode(self, data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in ``data``, and the ``n + 1`` bounds of each text in them."""
        if self.ignore_case:
            data = LOWER[data]
        starts = cut_points(data, edges)
        ends = np.append(starts[1:], len(data))
        if self.drop_space and len(starts):
            lone = IS_SPACE[data[starts]] & (ends - starts > 1)
            starts = starts + lone
        hashes = span_hashes(data, starts, ends)
        keys, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
        place, known = self._places(keys)
        if not known.all():
            pick = sample[~known]
            pieces = [data[s:e].tobytes().decode() for s, e in
                      zip(starts[pick].tolist(), ends[pick].tolist())]
            before = len(self.keys)
            self._learn(keys[~known], pieces)
            if len(self.keys) < before:
                return self.encode(data, edges)
            place, _ = self._places(keys)
        length = self.length[place][which]
        total = np.concatenate([[0], np.cumsum(length)])
        ids = self.flat[np.repeat(self.first[place][which] - total[:-1], length)
                        + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, edges)]


_encoders: dict[tuple, PieceEncoder] = {}


def library_encoder(path: str, **options: bool) -> PieceEncoder:
    """An encoder over a ``tokenizers`` JSON file; one per worker process and file.

    Strings of special tokens in a text count as ordinary text.
    """
    key = (path, *sorted(options.items()))
    if key not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        if tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError(f"{path}: more than 65,536 token ids")

        def encode_many(texts: list[str]) -> Iterable[list[int]]:
            for first in range(0, len(texts), 5000):
                for one in tokenizer.encode_batch_fast(texts[first:first + 5000],
                                                       add_special_tokens=False):
                    yield one.ids

        _encoders[key] = PieceEncoder(encode_many, **options)
    return _encoders[key]


def tokenizer_path(name: str) -> str:
    """The file ``name`` in the folder that the variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
