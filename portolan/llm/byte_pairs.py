"""Byte-level BPE: a transducer that is built while it reads, and decoding as a stream."""

from __future__ import annotations

import base64
import codecs
import functools
import hashlib
import itertools
import os
from collections.abc import Iterable, Iterator

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from portolan.llm.secrets import RANKS, SPLIT
from portolan.llm.texts import add_per_text, per_text

MAX_STATES = 1 << 19
"""States held at most; the transducer then starts afresh, which changes no result."""
MAX_PIECES = 1 << 14
"""Split pieces whose ids are remembered at most; frequent ones come early."""
MAX_PIECE = 32
CHUNK = 4096
"""Ids that are decoded at a time."""


class _State(dict):
    """Next state and emitted tokens by byte, worked out when a text first needs them."""

    __slots__ = ("transducer", "ways", "end")

    def __init__(self, transducer: Transducer, ways: tuple) -> None:
        self.transducer, self.ways = transducer, ways
        self.end = ways[-1][0]

    def __missing__(self, byte: int) -> tuple[_State, tuple[int, ...]]:
        self[byte] = found = self.transducer.step(self.ways, byte)
        return found


class Transducer:
    """Maps the bytes of a piece of text to the ids that merging by rank gives.

    A sequence of tokens is the result of merging if each two neighbours are what merging
    the bytes of the two gives.  A state therefore holds all ways in which the bytes read
    so far can go on: the tokens not yet emitted, the last token, and the bytes of a token
    that has begun.  Tokens on which all ways agree are emitted at once.  Exactly one way
    ends at each byte, and ways that no token continues die out, so the wait is bounded by
    the longest tokens.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.begun = {token[:i] for token in ranks for i in range(1, len(token))}
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.clear()

    def clear(self) -> None:
        ways = (((), None, b""),)
        self.start = _State(self, ways)
        self.states = {ways: self.start}
        self.neighbours.clear()

    def merge(self, data: bytes) -> list[bytes]:
        """Merge a few bytes by rank, lowest first."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while True:
            pairs = [(self.ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ranks]
            if not pairs:
                return parts
            _, i = min(pairs)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def may_follow(self, last: int | None, token: int) -> bool:
        if last is None:
            return True
        if (last, token) not in self.neighbours:
            pair = [self.tokens[last], self.tokens[token]]
            self.neighbours[last, token] = self.merge(b"".join(pair)) == pair
        return self.neighbours[last, token]

    def step(self, before: tuple, byte: int) -> tuple[_State, tuple[int, ...]]:
        """The state after one more byte, and the tokens emitted on the way to it."""
        ways, end = [], None
        for waiting, last, part in before:
            part += bytes((byte,))
            if part in self.begun:
                ways.append((waiting, last, part))
            # Long tokens come first, and only one can end here.
            token = self.ranks.get(part) if end is None else None
            if token is not None and self.may_follow(last, token):
                end = (*waiting, token), token, b""
        ways.append(end)
        agreed = os.path.commonprefix([waiting for waiting, _, _ in ways])
        after = tuple((waiting[len(agreed) :], last, part) for waiting, last, part in ways)
        if after not in self.states:
            self.states[after] = _State(self, after)
        return self.states[after], agreed

    def encode(self, piece: bytes) -> list[int]:
        if len(self.states) > MAX_STATES:
            self.clear()
        ids, state = [], self.start
        for byte in piece:
            state, emitted = state[byte]
            if emitted:
                ids += emitted
        ids += state.end
        return ids


class BytePairs:
    """A vocabulary given as a file of ranks: text to ids and back."""

    def __init__(self, ranks: str, split: str = SPLIT) -> None:
        with open(ranks, "rb") as lines:
            self.transducer = Transducer({base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)})
        self.split = regex.compile(split)
        self.known: dict[str, list[int]] = {}

    def encode(self, text: str) -> list[int]:
        """The ids of a text; each match of the split pattern is encoded by itself."""
        ids, known = [], self.known
        for piece in self.split.findall(text):
            found = known.get(piece)
            if found is None:
                found = self.transducer.encode(piece.encode())
                if len(known) < MAX_PIECES and len(piece) <= MAX_PIECE:
                    known[piece] = found
            ids += found
        return ids

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """The text of a stream of ids, chunk by chunk.

        A character whose bytes lie in two chunks comes with the later one.  Bytes that
        are no UTF-8 become U+FFFD.
        """
        tokens, characters = self.transducer.tokens, codecs.getincrementaldecoder("utf-8")("replace")
        for chunk in itertools.batched(ids, CHUNK):
            yield characters.decode(b"".join(map(tokens.__getitem__, chunk)))
        yield characters.decode(b"", final=True)


@functools.cache
def vocabulary(ranks: str) -> BytePairs:
    """One transducer for each file and worker, shared by all texts."""
    return BytePairs(ranks)


def encode_texts(documents: DataFrame, ranks: str, text: str = "text", into: str = "tokens") -> DataFrame:
    """Add ``into``, a struct with the ``ids`` of each text; an earlier column of that name is replaced.

    Null and empty texts have no ids.
    """
    return add_per_text(documents, lambda value: (vocabulary(ranks).encode(value),), "ids array<int>", text, into)


def token_digests(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Per document: the number of tokens, and digests of the ids and of the text they decode to."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)

    def digests(text: str) -> tuple:
        ids = vocabulary(ranks).encode(text)
        decoded = hashlib.sha256()
        for part in vocabulary(ranks).decode(ids):
            decoded.update(part.encode())
        return len(ids), hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest(), decoded.hexdigest()

    digested = per_text(digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")("text").alias("d")
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", digested).select("doc_id", "d.*")
