"""Quality rules as a cascade that asks the most telling rules first.

Rules differ in what they cost and in how many texts they reject. Each task
runs all rules on its first texts, times them, and from then on asks them in
order of rejections per second. A text rejected by one rule is not shown to
the next. The order changes the time only: a text is kept if no rule rejects
it, in any order.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm.blocks import Numbering, text_blocks

SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\v\f\r"
_CONTINUATION = bytes(range(0x80, 0xC0))
_CAPITALS = re.compile(r"[^\W\d_a-z]+")


def text_figures(text: str) -> dict[str, int]:
    """Counts that the base rules and the cascade share, over the whole text."""
    data = text.encode()
    words = data.split()
    seen: set[bytes] = set()
    repeated_lines = lines = 0
    for line in data.split(b"\n"):
        if line.strip():
            lines += 1
            repeated_lines += line in seen
            seen.add(line)
    repeat_words = 0
    if len(words) >= 4:
        numbers = Numbering()
        codes = numbers.codes(words)
        pairs = codes[:-1] * len(numbers) + codes[1:]  # at most the square of the text's words
        _, pairs = np.unique(pairs, return_inverse=True)
        _, window, times = np.unique(pairs[:-1] * len(numbers) + codes[2:], return_inverse=True, return_counts=True)
        # A word is in a repeated window that starts at it or at one of the two words before it.
        starts = np.append(times[window] > 1, [False, False])
        repeat_words = int((starts | np.append(False, starts[:-1]) | np.append([False, False], starts[:-2])).sum())
    return {
        "n_words": len(words),
        "word_chars": len(data.translate(None, _SPACES + _CONTINUATION)),
        "n_symbols": len(data) - len(data.translate(None, SYMBOLS)),
        "n_lines": lines,
        "n_dup_lines": repeated_lines,
        "n_repeat_words": repeat_words,
    }


def too_short_or_repetitive(figures: dict[str, int], min_words: int = 50) -> bool:
    """The base rule: few words, or over half of them in repeated windows."""
    return figures["n_words"] < min_words or 100 * figures["n_repeat_words"] > 50 * figures["n_words"]


def many_symbols(text: str, figures: dict[str, int]) -> bool:
    """More than one symbol for every five words: marked-up or machine-made text."""
    return 5 * figures["n_symbols"] > figures["n_words"]


def many_repeated_lines(text: str, figures: dict[str, int]) -> bool:
    """Over 60 % of the lines repeat an earlier one."""
    return 10 * figures["n_dup_lines"] > 6 * figures["n_lines"]


def odd_word_length(text: str, figures: dict[str, int]) -> bool:
    """A mean word length outside 2 to 20 characters: fragments or unbroken strings."""
    return not 2 * figures["n_words"] <= figures["word_chars"] <= 20 * figures["n_words"]


def shouting(text: str, figures: dict[str, int]) -> bool:
    """Over half of all word characters are capitals, in a script that has them."""
    if text.upper() == text.lower():
        return False
    capitals = sum(len(run) for run in _CAPITALS.findall(text) if run == run.upper() != run.lower())
    return 2 * capitals > figures["word_chars"]


_LETTERS = regex.compile(r"[\p{L}\p{M}]+")


def few_letters(text: str, figures: dict[str, int]) -> bool:
    """Under 60 % of the word characters are letters with their vowel signs: tables of numbers, codes, drawings."""
    letters = sum(map(len, _LETTERS.findall(text)))
    return 10 * letters < 6 * figures["word_chars"]


Rule = Callable[[str, dict[str, int]], bool]
RULES: tuple[Rule, ...] = (many_symbols, many_repeated_lines, odd_word_length, shouting, few_letters)


class Cascade:
    """Asks rules in order of rejections per second, as measured on ``sample`` texts."""

    def __init__(self, rules: tuple[Rule, ...] = RULES, sample: int = 200) -> None:
        self.rules, self.sample = list(rules), sample
        self.spent, self.rejected = [1e-9] * len(rules), [0.5] * len(rules)

    def rejects(self, text: str, figures: dict[str, int]) -> bool:
        if self.sample <= 0:
            return any(rule(text, figures) for rule in self.rules)
        verdicts = []
        for k, rule in enumerate(self.rules):
            began = time.perf_counter()
            verdicts.append(rule(text, figures))
            self.spent[k] += time.perf_counter() - began
            self.rejected[k] += verdicts[-1]
        self.sample -= 1
        if not self.sample:
            order = sorted(range(len(self.rules)), key=lambda k: -self.rejected[k] / self.spent[k])
            self.rules = [self.rules[k] for k in order]
        return any(verdicts)


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its counts, ``base_failed`` and ``kept``.

    A null or empty text has no words, so it fails the base rule. Texts that
    fail it never reach the cascade. Rows are judged one by one, repeated ones
    included, and other columns are left out.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cascade = Cascade()
        for rows, texts in text_blocks(batches):
            figures = [text_figures(text) for text in texts]
            failed = [too_short_or_repetitive(own) for own in figures]
            kept = [not (bad or cascade.rejects(text, own)) for text, own, bad in zip(texts, figures, failed)]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), *(pa.array([own[c] for own in figures], pa.int64()) for c in counts),
                 pa.array(failed, pa.bool_()), pa.array(kept, pa.bool_())],
                [id_col, *counts, "base_failed", "kept"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    longs = ", ".join(f"{c} bigint" for c in counts)
    return docs.select(id_col, F.col(text_col)).mapInArrow(
        run, f"`{id_col}` {kind}, {longs}, base_failed boolean, kept boolean"
    )
