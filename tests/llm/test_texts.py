"""Per-document operators against plain versions, exact round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import os
import random
import struct
from collections import Counter

import pytest
import tiktoken

from flightlake.llm import byte_pairs, language_id, quality, token_counts, toxicity
from flightlake.llm.corpus import token_ranks


@pytest.fixture(scope="module")
def ranks():
    return token_ranks(os.environ["TOKENIZER_DIR"])


def _random_texts(n: int) -> list[str]:
    rng = random.Random(3)
    texts = ["".join(rng.choices("ab c\n\té'1.  s", k=120)) for _ in range(n)]
    texts += ["".join(chr(rng.randrange(32, 0x2FFF)) for _ in range(120)) for _ in range(n)]
    return texts + ["".join(rng.choices("thereinatonges ,", k=300)) for _ in range(n)]


def test_merge_replay_equals_the_reference_tokenizer(ranks):
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    replay = byte_pairs.MergeReplay(ranks)
    texts = ["", " ", "aaaaaaaaa", "  a   b \n\n c", "it's WE'LL", "x" * 2000, *_random_texts(150)]
    for text, ids in zip(texts, replay.encode_texts(texts)):
        expected = plain.encode_ordinary(text)
        assert ids == struct.pack(f"<{len(expected)}I", *expected)
        assert replay.decode(ids) == text.encode()


def test_spaces_at_the_end_are_one_word():
    """With a vocabulary that has tokens for runs of white space."""
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["x  ", "x   ", "x \n", "x\n ", "  ", "x  y", " x \t ", *(t + end for t in _random_texts(40) for end in ("  ", "\n "))]
    for text, ids in zip(texts, byte_pairs.MergeReplay(ranks).encode_texts(texts)):
        expected = plain.encode_ordinary(text)
        assert ids == struct.pack(f"<{len(expected)}I", *expected)


def test_encoding_odd_rows(odd_docs, ranks):
    rows = byte_pairs.round_trip_digests(odd_docs, ranks).collect()
    expected = Counter((r.doc_id, hashlib.sha256((r.text or "").encode()).hexdigest()) for r in odd_docs.collect())
    assert Counter((r.doc_id, r.decoded_sha256) for r in rows) == expected
    decoded = byte_pairs.decode(byte_pairs.encode(odd_docs, ranks), ranks).collect()
    assert Counter((r.doc_id, hashlib.sha256(r.decoded).hexdigest()) for r in decoded) == expected


def _greedy(word: bytes, vocabulary: set[bytes]) -> int:
    count = 0
    while word:
        size = next((k for k in range(len(word), 0, -1) if word[:k] in vocabulary), 0)
        if not size:
            return 1
        word, count = word[size:], count + 1
    return count


def test_longest_match_counts_equal_greedy_matching():
    for seed in range(200):
        rng = random.Random(seed)
        vocabulary = {bytes(rng.choices(b" abc", k=rng.randint(1, 4))) for _ in range(rng.randint(3, 12))}
        automaton = token_counts.LongestMatch(vocabulary)
        for _ in range(40):
            word = b" " + bytes(rng.choices(b"abc", k=rng.randint(0, 9)))
            assert automaton.count(word) == _greedy(word, vocabulary)


def test_token_counts_of_odd_rows(odd_docs, ranks):
    vocabulary = set(ranks)
    found = Counter(map(tuple, token_counts.token_counts(odd_docs.where("doc_id <> 9 or doc_id is null"), ranks).collect()))
    expected = Counter()
    for row in odd_docs.collect():
        words = (row.text or "").encode().split()
        if row.doc_id != 9:
            expected[row.doc_id, len(words), sum(_greedy(b" " + word, vocabulary) for word in words)] += 1
    assert found == expected


def _repeat_words(text: str) -> int:
    words = text.encode().split()
    windows = Counter(zip(words, words[1:], words[2:]))
    return len({i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1})


def test_quality_counts_and_verdicts(odd_docs, words):
    rng = random.Random(1)
    for _ in range(200):
        text = " ".join(rng.choices(["a", "b", "c", "#d", "e\n"], k=rng.randint(0, 30)))
        figures = quality.text_figures(text)
        assert figures["n_repeat_words"] == _repeat_words(text)
        assert figures["word_chars"] == sum(map(len, text.split()))
        assert figures["n_symbols"] == text.count("#")
    prose = " ".join(rng.choices(words, k=200))
    cascade = quality.Cascade(sample=3)
    judged = {"prose": prose, "upper": prose.upper(), "marked": prose.replace(" ", "### "), "numbers": "123456 98765 " * 99}
    for _ in range(4):  # before and after the rules are put in order
        verdicts = {name: cascade.rejects(text, quality.text_figures(text)) for name, text in judged.items()}
        assert verdicts == {"prose": False, "upper": True, "marked": True, "numbers": True}
    rows = quality.quality_verdicts(odd_docs).collect()
    assert len(rows) == odd_docs.count() and all(row.base_failed and not row.kept for row in rows)


def _syllables(letters: str, seed: int, n: int) -> list[str]:
    """Made-up texts of an invented language with its own syllables."""
    rng = random.Random(seed)
    parts = ["".join(rng.choices(letters, k=3)) for _ in range(25)]
    return [" ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(60)) for _ in range(n)]


def test_languages_are_told_apart_on_held_out_texts(spark, odd_docs):
    texts = {"aa": _syllables("aeioubcdf", 1, 80), "bb": _syllables("aeioughkl", 2, 80)}
    rows = [(k, lang, text) for k, (lang, text) in enumerate((lang, t) for lang in texts for t in texts[lang])]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    references = language_id.fit_languages(docs)
    found = language_id.identify(docs, references).join(docs, "doc_id").where("held_out").collect()
    assert len(found) > 20 and all(row.lang_pred == row.lang for row in found)
    odd = {row.doc_id: row.lang_pred for row in language_id.identify(odd_docs, references).collect()}
    assert odd[1] == odd[2] == odd[3] == "und" and odd[4] != "und"
    assert {row.lang_pred for row in language_id.identify(odd_docs, {}).collect()} == {"und"}


def test_vowel_signs_count_as_letters():
    burmese, table = "မြန်မာနိုင်ငံသည် အရှေ့တောင်အာရှတွင် ရှိသည်", "12.5 | 13.7 | ab 88"
    assert not quality.few_letters(burmese, quality.text_figures(burmese))
    assert quality.few_letters(table, quality.text_figures(table))


def test_signs_are_not_letters():
    assert language_id.letter_words("½ ² ① x² Été") == ["x²", "été"]


def test_phrases_are_longest_matches():
    reference = " banana bandana "
    automaton = language_id.suffix_automaton(reference)

    def plain(word: str) -> int:
        count = 0
        while word:
            size = max((k for k in range(1, len(word) + 1) if word[:k] in reference), default=1)
            word, count = word[size:], count + 1
        return count

    rng = random.Random(5)
    for _ in range(500):
        word = "".join(rng.choices("abndx ", k=rng.randint(1, 12)))
        assert language_id.phrases(word, automaton) == plain(word)


def test_toxic_texts_are_caught_on_held_out_texts(spark, odd_docs, words):
    rng = random.Random(2)
    insults = ["zzworthless", "qqpathetic", "vvdisgusting"]  # made up for the test
    rows = []
    for k in range(600):
        text = rng.choices(words, k=150)
        if k % 3 == 0:
            for _ in range(4):
                text[rng.randrange(150)] = rng.choice(insults)
        rows.append((k, " ".join(text), int(k % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_from_labels(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    found = toxicity.score_toxicity(docs, model).join(docs, "doc_id").where("held_out").collect()
    assert sum(row.predicted == row.toxic for row in found) >= 0.95 * len(found) > 100
    kept = toxicity.drop_toxic(odd_docs, model)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()


def test_toxicity_without_labels_calls_nothing_toxic(odd_docs, spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit_from_labels(odd_docs, labels)
    assert {row.predicted for row in toxicity.score_toxicity(odd_docs, model).collect()} == {0}


def test_toxic_texts_are_caught_in_each_language(spark, words):
    """Made-up insults that share only their beginning, which ordinary words have now and then as well."""
    rng = random.Random(4)
    stems = {"a": "éxzqu", "b": "pöwül", "c": "blokk"}
    rows = []
    for k in range(900):
        language, is_toxic = "abc"[k % 3], k % 4 == 0
        text = [language + word for word in rng.choices(words, k=200)]
        for _ in range(8 if is_toxic else rng.random() < 0.1):
            text[rng.randrange(200)] = stems[language] + rng.choice(words)
        rows.append((k, " ".join(text), int(is_toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_from_labels(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    found = toxicity.score_toxicity(docs, model).join(docs, "doc_id").where("held_out").collect()
    for language in range(3):
        own = [row for row in found if row.doc_id % 3 == language]
        assert sum(row.predicted == row.toxic for row in own) >= 0.95 * len(own) > 30
