"""Byte-level BPE encoding and decoding from a file of token ranks.

The encoder follows from one property of byte-pair encoding: a sequence of
tokens is *the* encoding of its bytes exactly when every two neighbours are the
encoding of their own joined bytes.  So it reads a word from the left, takes
the longest token that fits with the one before it, and steps back when no
token fits.  Positions that led nowhere are remembered, which keeps the work
linear.  An Aho-Corasick automaton over the vocabulary, with bytes written as
Latin-1 characters, finds all tokens in a word in one scan, and the verdict on
each pair of neighbours is kept for the next time.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.texts import in_chunks, text_bytes
from campaignlens.llm.tokens import PieceEncoder, tokenizer_path

#: How texts are split before encoding; merges never cross these parts.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pairs of neighbours whose verdict is kept.
REMEMBERED_PAIRS = 400_000


class RankEncoder:
    """Encodes and decodes by the ranks of a ``.tiktoken`` file."""

    def __init__(self, path: str):
        import ahocorasick

        with open(path, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.bytes_of = {rank: token for token, rank in self.ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        # For each token its size, and the longest token that is a proper prefix of it (or -1).
        self.sizes = {rank: len(token) for token, rank in self.ranks.items()}
        self.shorter = {rank: next((self.ranks[token[:n]] for n in range(len(token) - 1, 0, -1)
                                    if token[:n] in self.ranks), -1)
                        for token, rank in self.ranks.items()}
        self.split = regex.compile(SPLIT_PATTERN)
        self.fits: dict[int, bool] = {}
        self.pieces = PieceEncoder(lambda texts: map(self.encode_whole, texts))

    def merge(self, word: bytes) -> list[int]:
        """Plain byte-pair merging, lowest rank first; used on pairs of tokens only."""
        parts = [word[i:i + 1] for i in range(len(word))]
        while len(parts) > 1:
            ranked = [(self.ranks.get(a + b, 1 << 60), i)
                      for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            rank, i = min(ranked)
            if rank == 1 << 60:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def compatible(self, left: int, right: int) -> bool:
        """Whether the two tokens stay as they are when their joined bytes are encoded."""
        if len(self.fits) >= REMEMBERED_PAIRS:
            self.fits.clear()
        fit = self.merge(self.bytes_of[left] + self.bytes_of[right]) == [left, right]
        self.fits[left << 32 | right] = fit
        return fit

    def encode_word(self, word: bytes) -> list[int]:
        """The ids of one part of the split pattern."""
        whole = self.ranks.get(word)
        if whole is not None:
            return [whole]
        size = len(word)
        longest = [0] * size
        for last, rank in self.automaton.iter(word.decode("latin-1")):
            # Ends come in rising order, so the last token written at a place is the longest.
            longest[last + 1 - self.sizes[rank]] = rank
        sizes, shorter, fits = self.sizes, self.shorter, self.fits
        path: list[int] = []
        dead = bytearray(size + 1)
        at, rank = 0, longest[0]
        while at < size:
            before = path[-1] if path else -1
            while rank >= 0:
                if not dead[at + sizes[rank]]:
                    if before < 0:
                        break
                    fit = fits.get(before << 32 | rank)
                    if self.compatible(before, rank) if fit is None else fit:
                        break
                rank = shorter[rank]
            if rank >= 0:
                path.append(rank)
                at += sizes[rank]
                rank = longest[at] if at < size else -1
            else:
                dead[at] = 1
                rank = path.pop()
                at -= sizes[rank]
                rank = shorter[rank]
        return path

    def encode_whole(self, text: str) -> list[int]:
        """The ids of a text, part by part of the split pattern."""
        ids: list[int] = []
        for part in self.split.findall(text):
            ids.extend(self.encode_word(part.encode()))
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


_encoders: dict[str, RankEncoder] = {}


def encoder(path: str) -> RankEncoder:
    """The encoder of a rank file; one per worker process."""
    if path not in _encoders:
        _encoders[path] = RankEncoder(path)
    return _encoders[path]


def encode(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and the token ``ids`` (array of int) of every whole text.

    A null text counts as empty and has no ids.  Repeated rows stay repeated.
    """
    def run(batches):
        coder = encoder(path)
        for part in in_chunks(batches):
            ids, bounds = coder.pieces.encode(*text_bytes(part.column("text")))
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)),
                                             pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists],
                                             names=["doc_id", "ids"])

    return _texts(docs).mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and the decoded bytes ``data`` of rows made by :func:`encode`."""
    def run(batches):
        coder = encoder(path)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                data = [coder.decode(ids or ()) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(data, pa.binary())], names=["doc_id", "data"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, data binary")


def digest(docs: DataFrame, path: str) -> DataFrame:
    """Per document its token count and digests of its ids and of their decoding.

    ``ids_sha256`` covers the decimal ids joined by commas, ``decoded_sha256``
    the bytes that the ids decode to, which are the text's own.  Encoding and
    decoding share one pass, so no ids are shuffled or stored.
    """
    def run(batches):
        coder = encoder(path)
        decimal = {rank: str(rank) for rank in coder.bytes_of}
        for part in in_chunks(batches):
            counts, ids_digests, text_digests = [], [], []
            found, bounds = coder.pieces.encode(*text_bytes(part.column("text")))
            for first, last in zip(bounds.tolist(), bounds[1:].tolist()):
                ids = found[first:last].tolist()
                counts.append(len(ids))
                joined = ",".join(map(decimal.__getitem__, ids)).encode()
                ids_digests.append(hashlib.sha256(joined).hexdigest())
                text_digests.append(hashlib.sha256(coder.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_digests),
                 pa.array(text_digests)],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _texts(docs).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))


def encode_documents(spark, tables_dir: str) -> DataFrame:
    """Encode all documents with the multilingual byte-level vocabulary, and decode them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return digest(docs, tokenizer_path("byte_bpe_multi_50k.tiktoken"))
