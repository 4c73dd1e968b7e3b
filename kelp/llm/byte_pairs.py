"""Byte-level BPE encoding and decoding in linear time.

A text is cut into pieces by a pattern and each piece is encoded on its own.
Within a piece the tokens are found without replaying its merges:

- An Aho-Corasick automaton over the vocabulary, with every byte written as
  one Latin-1 character, gives the longest token at each position.
- Starting from the longest tokens, the encoder steps back to shorter ones
  until neighbours are compatible. Two tokens are compatible if merging their
  joined bytes gives back exactly these two, that is if no merge crosses the
  boundary; the answer is remembered per pair. A sequence in which all neighbours are compatible is the one that the
  merges produce, and each prefix of a piece has only one, so a position that
  was given up once is never tried again.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import sys
import unicodedata
from collections.abc import Iterable
from functools import lru_cache

import ahocorasick
import regex
from pyspark.sql import DataFrame, SparkSession

from kelp.llm.texts import map_texts, read_table

#: How texts are cut into pieces before merging, as the vocabulary expects it.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The same cuts for texts without RARE characters, where letters are the word characters other than digits and "_".
#: The standard library's expressions, which know no ``\p{..}``, are nearly twice as fast as the ``regex`` package.
PLAIN_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"""

#: Numbers that are no decimal digits, such as fractions, and the separators that only the standard library counts as white space.
RARE = frozenset("\x1c\x1d\x1e\x1f") | {c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c) in ("Nl", "No")}

#: Remembered pieces and pairs per process; a full memory is emptied, not refused.
MEMORY = 800_000


class BytePairs:
    """Encoder and decoder for one vocabulary of byte strings and their ranks."""

    def __init__(self, ranks: dict[bytes, int], pieces: str = PIECES):
        self.ranks = ranks
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.numbers = {rank: str(rank) for rank in self.token_bytes}
        self.lengths = {rank: len(token) for token, rank in ranks.items()}
        self.pattern = regex.compile(pieces)
        self.plain = re.compile(PLAIN_PIECES) if pieces == PIECES else None
        reachable = {t: r for t, r in ranks.items() if self._merge(t) == [r]}
        self.matcher = ahocorasick.Automaton()
        for token, rank in reachable.items():
            self.matcher.add_word(token.decode("latin-1"), (rank, len(token)))
        self.matcher.make_automaton()
        self.shorter = {
            rank: next((reachable[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in reachable), None)
            for token, rank in reachable.items()
        }
        self.edges: dict[tuple[int, int], list[tuple[bytes, float]]] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}

    def _merge(self, piece: bytes, until: int = 1) -> list[int]:
        """Ranks after merging the lowest-ranked neighbours first, down to ``until`` parts; for short byte strings."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > until:
            joined = [self.ranks.get(a + b, 1 << 60) for a, b in zip(parts, parts[1:])]
            best = joined.index(min(joined))
            if joined[best] == 1 << 60:
                break
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return [self.ranks[p] for p in parts]

    def _edge(self, token: int, side: int) -> list[tuple[bytes, float]]:
        """The parts that stand at one edge while the token is being merged, each with the rank of the merge that ends it.

        ``side`` is 0 for the left edge and -1 for the right one.
        """
        found = self.edges.get((token, side))
        if found is None:
            found, part, ends = [], token, float("inf")
            while True:
                found.append((self.token_bytes[part], ends))
                if len(self.token_bytes[part]) == 1:
                    break
                ends = part
                part = self._merge(self.token_bytes[part], until=2)[side]
            self.edges[token, side] = found
        return found

    def _compatible(self, left: int, right: int) -> bool:
        """Whether no merge crosses the boundary between two tokens.

        A merge across it would have to come before those that use up its two
        parts; of equal ranks the leftmost merge comes first.
        """
        if len(self.pairs) >= MEMORY:
            self.pairs.clear()
        rank = self.ranks.get
        answer = not any(
            (across := rank(a + b)) is not None and across < a_ends and across <= b_ends
            for a, a_ends in self._edge(left, -1)
            for b, b_ends in self._edge(right, 0)
        )
        self.pairs[left, right] = answer
        return answer

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ranks of one piece."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        longest = [0] * (len(piece) + 1)
        for end, (rank, length) in self.matcher.iter(piece.decode("latin-1")):
            longest[end + 1 - length] = rank  # later ends are longer tokens
        lengths, shorter, pairs, last = self.lengths, self.shorter, self.pairs, len(piece)
        given_up = set()
        tokens: list[int] = []
        at, token = 0, longest[0]
        while at < last:
            while token is not None:
                end = at + lengths[token]
                if end not in given_up:
                    if not tokens:
                        break
                    fits = pairs.get((tokens[-1], token))
                    if self._compatible(tokens[-1], token) if fits is None else fits:
                        break
                token = shorter[token]
            if token is None:
                given_up.add(at)
                token = tokens.pop()
                at -= lengths[token]
                token = shorter[token]
            else:
                tokens.append(token)
                at = end
                token = longest[at]
        return tokens

    def encode(self, text: str) -> list[int]:
        """Ranks of a whole text; the empty text has none."""
        known, out = self.known, []
        for piece in (self.plain if self.plain and RARE.isdisjoint(text) else self.pattern).findall(text):
            tokens = known.get(piece)
            if tokens is None:
                tokens = self.encode_piece(piece.encode())
                if len(piece) <= 64:
                    if len(known) >= MEMORY:
                        known.clear()
                    known[piece] = tuple(tokens)
            out += tokens
        return out

    def decode(self, tokens: Iterable[int]) -> bytes:
        """The bytes that the tokens stand for."""
        return b"".join(map(self.token_bytes.__getitem__, tokens))


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Vocabulary of a rank file: per line a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


@lru_cache(maxsize=2)
def _codec(lines: bytes, pieces: str) -> BytePairs:
    return BytePairs(parse_ranks(lines), pieces)


def encode_texts(
    documents: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text", pieces: str = PIECES
) -> DataFrame:
    """``id_col``, ``tokens array<int>`` and ``decoded binary`` per row of ``documents``.

    ``rank_file`` is read once, where the job is started, and sent to the
    tasks (a vocabulary has a fixed size). Null and empty texts have no
    tokens; repeated rows are encoded each. Special tokens count as plain text.
    """
    with open(rank_file, "rb") as f:
        lines = f.read()

    def start():
        codec = _codec(lines, pieces)

        def work(texts):
            tokens = [codec.encode(text) for text in texts]
            return [tokens, [codec.decode(t) for t in tokens]]

        return work

    return map_texts(documents, id_col, text_col, "tokens array<int>, decoded binary", start)


def token_digests(
    documents: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text", pieces: str = PIECES
) -> DataFrame:
    """Per row the number of tokens and SHA-256 digests of ids and decoded bytes.

    The same encoding as ``encode_texts``, reduced inside the task, for audits
    that compare encodings without storing them.
    """
    with open(rank_file, "rb") as f:
        lines = f.read()

    def start():
        codec = _codec(lines, pieces)

        def work(texts):
            counts, ids, decoded = [], [], []
            for text in texts:
                tokens = codec.encode(text)
                counts.append(len(tokens))
                ids.append(hashlib.sha256(" ".join(map(codec.numbers.__getitem__, tokens)).encode()).hexdigest())
                decoded.append(hashlib.sha256(codec.decode(tokens)).hexdigest())
            return [counts, ids, decoded]

        return work

    return map_texts(documents, id_col, text_col, "n_tokens long, ids_sha256 string, decoded_sha256 string", start)


def token_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of every document, with the vocabulary in ``TOKENIZER_DIR``."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_digests(read_table(spark, source_dir, "documents"), rank_file)
