"""Recognise licences in texts by matching templates compiled to token automata."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salesward.llm.text import hash_words, text_slices

#: Names by which a text refers to a licence.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Wording of notices.  [words] may be missing; {n} stands for up to n words of any kind.
#: The whole mandatory wording of licences stands in ``license_texts`` in the same form, a file for each label.
NOTICES = {
    "mit-notice": "[is] [are] released under the [terms of the] mit license",
    "apache-2.0-notice": "licensed under the apache license version 2 0 [the license]",
    "gpl-notice": "licensed under the [terms of the] gnu general public license [as published by the free software foundation] [either] version {1}",
    "mpl-2.0-notice": "subject to the terms of the mozilla public license v 2 0",
    "cc-by-notice": "licensed under [a] [the] [creative commons] cc by {2} 4 0",
}
#: Bytes of words: digits, letters and everything beyond ASCII.
_WORD = np.zeros(256, bool)
_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _hashes(text: str) -> list[int]:
    return [h for _, _, data, offsets in text_slices(pa.array([text])) for h in hash_words(data, offsets, _WORD)[0].tolist()]


class Automaton:
    """Accepts the word sequences of one template; states are places in it."""

    def __init__(self, template: str):
        #: Per state: the word that leads on (None: any word), and states reached without a word.
        self.words: list[int | None] = []
        self.skips: list[list[int]] = []
        fixed: list[int] = []
        for optional, gap, plain in re.findall(r"\[([^\]]+)\]|\{(\d+)\}|([^\[{]+)", template):
            tokens = [None] * int(gap) if gap else _hashes(optional or plain)
            first, end = len(self.words), len(self.words) + len(tokens)
            for k, token in enumerate(tokens):
                self.words.append(token)
                self.skips.append([end] if gap or optional and not k else [])
            fixed += range(first, end) if plain else []
        self.end = len(self.words)
        #: The first two neighbouring words that no text may lack, to find where the template can stand.
        self.anchor = next(i for i, following in zip(fixed, fixed[1:]) if following == i + 1)

    def _closed(self, states: set[int]) -> set[int]:
        waiting = list(states)
        while waiting:
            state = waiting.pop()
            for following in self.skips[state] if state < self.end else []:
                if following not in states:
                    states.add(following)
                    waiting.append(following)
        return states

    def match(self, words: np.ndarray, start: int) -> int | None:
        """End of the longest accepted run of words from ``start``, or None."""
        states, end = self._closed({0}), None
        for at in range(start, len(words)):
            word = int(words[at])
            states = self._closed({s + 1 for s in states if s < self.end and self.words[s] in (None, word)})
            if self.end in states:
                end = at + 1
            if not states:
                break
        return end


@lru_cache(maxsize=1)
def _compiled() -> tuple[list, list]:
    phrases = [(label, np.array(_hashes(phrase), np.uint64)) for phrase, label in PHRASES.items()]
    files = [file for file in resources.files(__package__).joinpath("license_texts").iterdir() if file.name.endswith(".txt")]
    templates = NOTICES | {file.name.removesuffix(".txt"): file.read_text("utf-8") for file in files}
    return phrases, [(label, Automaton(template)) for label, template in templates.items()]


def _quoted(words: np.ndarray, before: np.ndarray, text: np.ndarray, automata: list) -> dict[int, set[str]]:
    """Labels of the templates that stand in each text."""
    found: dict[int, set[str]] = {}
    for label, automaton in automata:
        pair = np.array(automaton.words[automaton.anchor : automaton.anchor + 2], np.uint64)
        for at in np.flatnonzero((words[:-1] == pair[0]) & (words[1:] == pair[1])).tolist():
            row = int(text[at])
            if label in found.get(row, ()):
                continue
            starts = range(max(int(before[row]), at - automaton.anchor), at + 1)
            if any(automaton.match(words[: before[row + 1]], start) for start in starts):
                found.setdefault(row, set()).add(label)
    return found


def find_licenses(documents: DataFrame) -> DataFrame:
    """Licences named or quoted in each text: (doc_id, n_words, n_phrases, first_word, last_word, phrase_labels, labels, score).

    ``n_phrases`` counts the places where a licence is named, the words give
    the first and last of them (null without one).  ``labels`` adds the
    notices and licences whose whole mandatory wording stands in the text.  The
    score is 1 with such a template, 0.5 with names only, else 0.  Case is
    ignored.  Null and empty texts have no words; every row is searched.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases, automata = _compiled()
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column("text")):
                words, before = hash_words(data, offsets, _WORD)
                text = np.repeat(np.arange(last - first), np.diff(before))
                named: dict[int, set[str]] = {}
                places: list[np.ndarray] = [np.zeros(0, np.int64)]
                for label, phrase in phrases:
                    at = np.flatnonzero(words[: len(words) - len(phrase) + 1] == phrase[0]) if len(words) >= len(phrase) else places[0]
                    for k, word in enumerate(phrase[1:], 1):
                        at = at[words[at + k] == word]
                    at = at[text[at] == text[at + len(phrase) - 1]]
                    places.append(at)
                    for row in np.unique(text[at]).tolist():
                        named.setdefault(row, set()).add(label)
                quoted = _quoted(words, before, text, automata)
                at = np.sort(np.concatenate(places))
                counts = np.bincount(text[at], minlength=last - first)
                ends = np.cumsum(counts)
                some = np.flatnonzero(counts)
                low, high = np.full(last - first, -1), np.full(last - first, -1)
                low[some], high[some] = at[(ends - counts)[some]] - before[some], at[ends[some] - 1] - before[some]
                rows = range(last - first)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[first:last],
                        pa.array(np.diff(before), pa.int64()),
                        pa.array(counts, pa.int64()),
                        pa.array(low, pa.int64(), mask=counts == 0),
                        pa.array(high, pa.int64(), mask=counts == 0),
                        pa.array([sorted(named.get(r, ())) for r in rows], pa.list_(pa.string())),
                        pa.array([sorted(named.get(r, set()) | quoted.get(r, set())) for r in rows], pa.list_(pa.string())),
                        pa.array([1.0 if r in quoted else 0.5 if r in named else 0.0 for r in rows]),
                    ],
                    ["doc_id", "n_words", "n_phrases", "first_word", "last_word", "phrase_labels", "labels", "score"],
                )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_words long, n_phrases long, first_word long, last_word long, phrase_labels array<string>, labels array<string>, score double"
    return documents.select("doc_id", "text").mapInArrow(run, schema)
