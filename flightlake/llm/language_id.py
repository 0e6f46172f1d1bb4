"""Language identification by cross-parsing.

A text is cut greedily into the longest phrases that occur in a language's
reference text. The closer the language, the longer the phrases and the fewer
are needed, so the language with the fewest phrases per letter wins. A suffix
automaton of the reference text finds each phrase in one pass over the letters.

Phrases end with their word. A word therefore costs the same wherever it
stands, and a block of texts parses each of its distinct words only once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm.blocks import Numbering, sum_per_text, text_blocks
from flightlake.llm.samples import held_out, labelled_sample

UNDETERMINED = "und"

_WORDS = re.compile(r"[^\W\d_]+")


def letter_words(text: str) -> list[str]:
    """The lower-case words of a text. Signs such as ½ and ² are numbers, not words."""
    return [word for word in _WORDS.findall(text.lower()) if not word.isnumeric()]


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """The transitions of the smallest automaton that accepts every substring of ``text``."""
    step: list[dict[str, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for letter in text:
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and letter not in step[at]:
            step[at][letter] = new
            at = link[at]
        if at >= 0:
            to = step[at][letter]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                twin = len(step)
                step.append(dict(step[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                while at >= 0 and step[at].get(letter) == to:
                    step[at][letter] = twin
                    at = link[at]
                link[to] = link[new] = twin
        last = new
    return step


def phrases(word: str, automaton: list[dict[str, int]]) -> int:
    """Longest-match phrases that ``word`` needs; an unknown letter is one phrase."""
    count, at = 1, automaton[0]
    for letter in word:
        to = at.get(letter)
        if to is None:
            count += at is not automaton[0]
            to = automaton[0].get(letter)
            if to is None:
                count += 1
                at = automaton[0]
                continue
        at = automaton[to]
    return count - (at is automaton[0])


def reference_texts(sample: list[tuple[object, str]], letters: int) -> dict[str, str]:
    """Per language, distinct words of its sample texts up to ``letters`` characters.

    Words that several texts share come first, since they are the language's own.
    """
    texts: dict[str, dict[str, int]] = {}
    for lang, text in sample:
        own = texts.setdefault(str(lang), {})
        for word in set(letter_words(text)):
            own[word] = own.get(word, 0) + 1
    references = {}
    for lang, words in sorted(texts.items()):
        ordered = " ".join(sorted(words, key=lambda word: (-words[word], word)))
        references[lang] = f" {ordered[:letters].rpartition(' ')[0] or ordered[:letters]} "
    return references


def fit_languages(
    docs: DataFrame,
    texts_per_language: int = 100,
    letters: int = 30_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> dict[str, str]:
    """Reference texts by language, learned from a bounded sample outside the held-out ids."""
    return reference_texts(labelled_sample(docs, texts_per_language, id_col, text_col, lang_col), letters)


def identify(
    docs: DataFrame, references: dict[str, str], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: ``held_out``, ``lang_pred`` and ``score`` from its whole text.

    ``score`` is the weight of the winning language when each additional
    phrase makes a language ``e`` times less likely. A text that is null or
    has no letter is ``und`` with score 0, as is every text if nothing was
    learned; ties go to the first language in alphabetical order. Rows are
    judged one by one, repeated ones included.
    """
    shared = docs.sparkSession.sparkContext.broadcast(references)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs = sorted(shared.value)
        automata = None
        for rows, texts in text_blocks(batches):
            automata = automata or [suffix_automaton(shared.value[lang]) for lang in langs]
            words = Numbering()
            codes = [words.codes(letter_words(text)) for text in texts]
            flat, sizes = np.concatenate(codes), np.array([len(own) for own in codes], np.int64)
            needed = np.zeros((len(langs), len(texts)))
            for k, automaton in enumerate(automata):
                per_word = np.fromiter((phrases(f" {w} ", automaton) for w in words), np.int64, len(words))
                needed[k] = sum_per_text(per_word[flat], sizes)
            if langs:
                best = needed.argmin(axis=0)
                score = 1 / np.exp(np.minimum(needed.min(axis=0) - needed, 0)).sum(axis=0)
                known = sizes > 0
            else:
                best, score, known = np.zeros(len(texts), int), np.zeros(len(texts)), sizes < 0
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1),
                 pa.array([langs[b] if k else UNDETERMINED for b, k in zip(best, known)], pa.string()),
                 pa.array(np.where(known, score, 0.0))],
                [id_col, "held_out", "lang_pred", "score"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, held_out(id_col).alias("held_out"), F.col(text_col)).mapInArrow(
        run, f"`{id_col}` {kind}, held_out boolean, lang_pred string, score double"
    )
