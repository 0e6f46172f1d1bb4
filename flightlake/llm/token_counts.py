"""Token counts by greedy longest match, without building the tokens.

A word-piece tokenizer repeatedly takes the longest vocabulary entry that the
rest of the word starts with. The automaton here reads each byte of a word
once. It is a trie of the vocabulary in which every node also knows what to do
when the next byte leads nowhere: how many tokens are complete by then, and at
which node the unfinished rest stands. The count of a word is a sum of such
numbers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm.blocks import Numbering, sum_per_text, text_blocks


class LongestMatch:
    """Counts the greedy longest-match tokens of words.

    Entries that start with a space match at the start of a word only; the
    others continue it. A word that the vocabulary can't spell is one token.
    """

    def __init__(self, vocabulary: Iterable[bytes]) -> None:
        step: dict[int, int] = {}
        is_entry = [False]
        for entry in vocabulary:
            node = 0
            for byte in entry:
                key = node << 8 | byte
                if key not in step:
                    step[key] = len(is_entry)
                    is_entry.append(False)
                node = step[key]
            is_entry[node] = is_entry[node] or bool(entry)
        self.step = step
        #: Tokens complete when a node can't go on, and the node of the rest (-1: no such rest).
        self.popped, self.rest = [0] * len(is_entry), [-1] * len(is_entry)
        # Nodes are visited by depth, since a rest is always shorter than its node.
        level = {key: node for key, node in step.items() if key >> 8 == 0}
        below: dict[int, list[int]] = {}
        for key in step:
            below.setdefault(key >> 8, []).append(key)
        while level:
            for key, node in level.items():
                parent, byte = key >> 8, key & 255
                if is_entry[node]:
                    self.popped[node], self.rest[node] = 1, 0
                    continue
                popped, rest = self.popped[parent], self.rest[parent]
                while rest >= 0 and (rest << 8 | byte) not in step:
                    popped += self.popped[rest]
                    rest = self.rest[rest]
                if rest >= 0:
                    self.popped[node], self.rest[node] = popped, step[rest << 8 | byte]
            level = {key: step[key] for node in level.values() for key in below.get(node, ())}

    def count(self, word: bytes) -> int:
        step, popped, rest = self.step, self.popped, self.rest
        node = total = 0
        for byte in word:
            while (to := step.get(node << 8 | byte)) is None:
                total += popped[node]
                node = rest[node]
                if node < 0:
                    return 1
            node = to
        while node:
            total += popped[node]
            node = rest[node]
            if node < 0:
                return 1
        return total


def token_counts(
    docs: DataFrame, vocabulary: Iterable[bytes], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: ``id_col``, ``n_words`` and ``n_tokens`` of the whole text.

    Words are separated by ASCII white space and carry one space in front, as
    the vocabulary's word starts do. A null or empty text has no words and no
    tokens. Rows are counted one by one, repeated ones included, and other
    columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(sorted(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = None
        for rows, texts in text_blocks(batches):
            automaton = automaton or LongestMatch(shared.value)
            words = Numbering()
            codes = [words.codes(text.encode().split()) for text in texts]
            per_word = np.fromiter((automaton.count(b" " + word) for word in words), np.int64, len(words))
            n_words = np.array([len(own) for own in codes], np.int64)
            n_tokens = sum_per_text(per_word[np.concatenate(codes)], n_words)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(n_words), pa.array(n_tokens)], [id_col, "n_words", "n_tokens"]
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col)).mapInArrow(run, f"`{id_col}` {kind}, n_words bigint, n_tokens bigint")
