"""Byte-level BPE encoding and decoding by replaying the merges over a corpus.

Encoding text by text repeats the same merges for every occurrence of a word.
Here a block of texts is one small corpus. Its distinct words lie end to end
in one array of tokens, and an inverted index leads from each mergeable token
pair to the positions where the pair stands. The merges are applied in rank
order, each at all its positions at once, and only the neighbours of merged
positions get new index entries. The words do not interact, so every word ends
as if it had been merged alone.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm.blocks import Numbering, text_blocks

#: Splits text into the words that are encoded separately.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A space with white space before it and behind it, or the end of the text: the one kind that a word can cross.
_INNER_SPACE = re.compile(r"(?<=\s) (?=\s|\Z)")

#: A letter word with one of these behind it is two words, without asking the pattern.
_CLOSING = (".", ",")

_NONE = 1 << 30

#: Encoded pieces that a task keeps for its next block of texts.
MOST_KNOWN = 400_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The token ranks of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class MergeReplay:
    """Encodes lists of distinct words, and decodes ids, by one table of ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.words = regex.compile(WORD_PATTERN)
        self.known: dict[str, bytes] = {}
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.first = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[key] for key in self.pair_keys.tolist()], np.int32)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the token that each pair makes, ``_NONE`` where it makes none."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], np.int32(_NONE))

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words end to end, and the number of ids of each word."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer(b"".join(words), np.uint8)
        end = len(text)  # a sentinel position that pairs with nothing
        starts = np.cumsum(sizes) - sizes
        token = np.append(self.first[text], np.int32(_NONE - 1))
        after = np.append(np.arange(1, end + 1, dtype=np.int32), np.int32(end))
        before = np.append(np.arange(-1, end - 1, dtype=np.int32), np.int32(end))
        after[(starts + sizes - 1)[sizes > 0]] = end
        before[starts[sizes > 0]] = end
        rank = self._rank(token, token[after])

        index: dict[int, list[np.ndarray]] = defaultdict(list)

        def add(positions: np.ndarray) -> list[int]:
            """Enter positions in the index by the rank of their pair; returns new ranks."""
            ranks = rank[positions]
            order = np.argsort(ranks, kind="stable")
            ranks, positions = ranks[order], positions[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            fresh = []
            for a, b in zip(cuts, cuts[1:]):
                if (key := int(ranks[a])) != _NONE:
                    if key not in index:
                        fresh.append(key)
                    index[key].append(positions[a:b])
            return fresh

        queue = add(np.arange(end, dtype=np.int32)) if end else []
        heapify(queue)
        while queue:
            now = heappop(queue)
            at = np.concatenate(index.pop(now))
            at = np.sort(at[rank[at] == now])
            at = at[np.append(True, at[1:] != at[:-1])[: len(at)]]
            if not len(at):
                continue
            if (chained := after[at[:-1]] == at[1:]).any():  # "aaa": pairs overlap, the leftmost goes first
                place = np.arange(len(at))
                heads = np.maximum.accumulate(np.where(np.append(False, chained), 0, place))
                at = at[(place - heads) % 2 == 0]
            gone = after[at]
            token[at] = now
            after[at] = right = after[gone]
            before[right] = at
            before[end] = after[end] = end
            rank[gone], token[gone] = _NONE, -1
            left = before[at]
            left = left[left != end]
            rank[at] = self._rank(token[at], token[right])
            rank[left] = self._rank(token[left], token[after[left]])
            rank[end] = _NONE
            for key in add(np.concatenate([at, left])):
                heappush(queue, key)
        alive = np.append(0, np.cumsum(token[:end] >= 0))
        return token[:end][token[:end] >= 0], alive[starts + sizes] - alive[starts]

    def _pieces(self, text: str) -> list[str]:
        """The text cut at its spaces: ``"x"`` stands for ``" x"``, ``"x "`` for ``"x"``.

        Every space starts a new word unless white space surrounds it. A text
        with such a space is split into its words instead.
        """
        if _INNER_SPACE.search(text):
            return [word + " " for word in self.words.findall(text)]
        pieces = text.split(" ")
        pieces[0] += " "
        return pieces

    def encode_texts(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        fresh: set[str] = set()
        for text in texts:
            fresh.update(self._pieces(text))
        if len(self.known) > MOST_KNOWN:
            self.known.clear()
        pieces = list(fresh - self.known.keys())
        words = Numbering()
        number, split = words.__getitem__, self.words.findall
        words_of: list[int | tuple[int, ...]] = []
        for piece in pieces:
            if piece.isalpha():
                words_of.append(number(" " + piece))
            elif piece[-1:] in _CLOSING and piece[:-1].isalpha():
                words_of.append((number(" " + piece[:-1]), number(piece[-1])))
            else:
                words_of.append((*map(number, split(piece[:-1] if piece[-1:] == " " else " " + piece)),))
        ids, counts = self.encode([word.encode() for word in words])
        ids, ends = ids.astype("<u4").tobytes(), np.cumsum(counts) * 4
        of_word = [ids[a:b] for a, b in zip((ends - counts * 4).tolist(), ends.tolist())]
        for piece, own in zip(pieces, words_of):
            self.known[piece] = of_word[own] if type(own) is int else b"".join([of_word[w] for w in own])
        return [b"".join(map(self.known.__getitem__, self._pieces(text))) for text in texts]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode(
    docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text", keep: Sequence[str] = ()
) -> DataFrame:
    """Token ids of every whole text: ``id_col``, ``ids`` (array of int), and the columns in ``keep``.

    A null or empty text has an empty array. Rows are encoded one by one, in
    their order: repeated rows and null ids stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replay = None
        for rows, texts in text_blocks(batches):
            replay = replay or MergeReplay(shared.value)
            ids = [np.frombuffer(x, "<i4") for x in replay.encode_texts(texts)]
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([rows.column(0), lists, *rows.columns[1:-1]], [id_col, "ids", *keep])

    kinds = {name: docs.schema[name].dataType.simpleString() for name in (id_col, *keep)}
    schema = ", ".join([f"`{id_col}` {kinds[id_col]}", "ids array<int>", *(f"`{name}` {kinds[name]}" for name in keep)])
    return docs.select(id_col, *keep, F.col(text_col)).mapInArrow(run, schema)


def decode(encoded: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The bytes that the ids stand for: ``id_col``, ``decoded`` (binary); null ids decode to nothing."""
    shared = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            texts = [b"".join(map(shared.value.__getitem__, ids or [])) for ids in rows.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(texts, pa.binary())], [id_col, "decoded"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, ids_col).mapInArrow(run, f"`{id_col}` {kind}, decoded binary")


def round_trip_digests(
    docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encodes and decodes every whole text and returns digests of both results.

    ``n_tokens``, ``ids_sha256`` over the ids as little-endian unsigned 32-bit
    integers, ``decoded_sha256`` over the decoded bytes. Digests are taken in
    the task, so neither ids nor text leave it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replay = None
        for rows, texts in text_blocks(batches):
            replay = replay or MergeReplay(shared.value)
            ids = replay.encode_texts(texts)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0),
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in ids]),
                    pa.array([hashlib.sha256(replay.decode(x)).hexdigest() for x in ids]),
                ],
                [id_col, "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col)).mapInArrow(
        run, f"`{id_col}` {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
