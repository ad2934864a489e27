"""Count the tokens of whole texts with a tokenizer compiled to a finite-state transducer.

The merge rules of a SentencePiece BPE model decide each token from a bounded
stretch of text, so a deterministic transducer can count tokens byte by byte:
every transition carries the change in the number of tokens of the text read
so far.  States are compiled when a text first needs them and shared by all
texts of a worker.

Texts are cut into chunks that are read side by side.  A chunk's state map
sends the state it is entered with to the state it is left with and a count;
from the first word start on, the map is the same for every entry state.
Other chunks are read from a guessed state first.  Then all are read again
from the exit states of the chunks before them, until no exit changes; most
maps forget their entry state, so this takes two or three rounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesward.llm.text import text_slices

SPACE = "▁"
CHUNK_BYTES = 512
#: States kept at once; compilation starts afresh beyond them.
MOST_STATES = 150_000
#: Each table cell holds the next state and, in its low bits, the change in tokens plus 32; 0 is a cell not compiled yet.
_BITS, _SHIFT = 6, 32
_START, _BROKEN = 0, 1
#: Last byte of the sign that stands for a space; behind it a space may continue a run.
_SPACE_END = SPACE.encode()[-1]


class TokenTransducer:
    """Token counts of a SentencePiece BPE model with byte fallback."""

    def __init__(self, model: bytes):
        self.tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.tokenizer.get_piece_size())
        normal = [i for i in ids if not (self.tokenizer.is_control(i) or self.tokenizer.is_unknown(i) or self.tokenizer.is_byte(i) or self.tokenizer.is_unused(i))]
        self.rank = {self.tokenizer.id_to_piece(i): -self.tokenizer.get_score(i) for i in normal}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.rank):
            raise ValueError("pieces that reach past a word start are not supported")
        self.halves = {piece: self._last_merge(piece) for piece in self.rank if len(piece) > 1 and piece.strip(SPACE)}
        self.halves = {piece: halves for piece, halves in self.halves.items() if halves}
        self.pieces = {piece for piece in self.rank if len(piece) == 1} | set(self.halves)
        self.longer: dict[str, list[str]] = {}
        for piece in sorted(self.pieces, key=self.rank.get):
            for n in range(len(piece)):
                self.longer.setdefault(piece[:n], []).append(piece)
        self._learn_runs(max((len(p) for p in self.rank if not p.strip(SPACE)), default=1))
        self._reset()

    def _last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two parts that the merge rules join last to make a piece, if they make it."""
        parts, last = list(piece), None
        while len(parts) > 1:
            ranks = [self.rank.get(parts[i] + parts[i + 1], np.inf) for i in range(len(parts) - 1)]
            i = int(np.argmin(ranks)) if len(ranks) > 8 else ranks.index(min(ranks))
            if ranks[i] == np.inf:
                return None
            last = (parts[i], parts[i + 1])
            parts[i : i + 2] = ["".join(last)]
        return last

    def _fits(self, left: str, right: str) -> bool:
        """Whether two tokens can stand side by side: no merge across their border comes before those that made them."""
        a, b, limit = left, right, np.inf
        while True:
            if self.rank.get(a + b, np.inf) < limit:
                return False
            rank_a = self.rank[a] if len(a) > 1 else -1
            rank_b = self.rank[b] if len(b) > 1 else -1
            if rank_a < 0 and rank_b < 0:
                return True
            if rank_a > rank_b:
                limit, a = rank_a, self.halves[a][1]
            else:
                limit, b = rank_b + 0.5, self.halves[b][0]

    def _can_grow(self, before: str | None, begun: str) -> bool:
        """Whether some token that starts with the text begun here, and is longer, can stand behind the token before."""
        if begun not in self.longer:
            return False
        if before is None or not begun:
            return True
        known = self.grows.get((before, begun))
        if known is None:
            known = self.grows[before, begun] = any(self._fits(before, token) for token in self.longer[begun])
        return known

    def _reset(self) -> None:
        self.grows: dict[tuple[str, str], bool] = {}
        self.states: list[tuple] = []
        self.numbers: dict[tuple, int] = {}
        self.table = np.zeros((MOST_STATES + (1 << 14), 256), np.int32)  # memory is taken as rows fill
        self._number(self._run(1))
        self._number(("text", "", ((0, None, 0),)))

    def _number(self, state: tuple) -> int:
        number = self.numbers.get(state)
        if number is None:
            number = self.numbers[state] = len(self.states)
            self.states.append(state)
            if number >= len(self.table):
                self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        return number

    def _learn_runs(self, longest: int) -> None:
        """Tokens of runs of spaces; long runs repeat one token, so their counts follow a pattern that is checked here."""
        self.runs = [0, 1] + [len(self.tokenizer.encode(" " * n)) for n in range(1, 8 * longest + 1)]
        self.regular = 4 * longest
        repeats = lambda p: all(self.runs[n] == self.runs[n - p] + 1 for n in range(self.regular + p - 1, len(self.runs)))
        self.period = next((p for p in range(1, longest + 1) if repeats(p)), None)
        if self.period is None:
            raise ValueError("runs of spaces that follow no pattern are not supported")

    def _run(self, n: int) -> tuple:
        """The state behind n spaces; a long run has that of a shorter one."""
        n = min(n, self.regular + (n - self.regular) % self.period)
        return ("run", n, self.runs[n - 1] - self.runs[n])

    def _read(self, state: tuple, char: str) -> tuple[tuple, int]:
        """Next state and change in tokens for one character.

        A text state holds the last characters as far as a later token may
        reach back, and for each place where one may begin the token before
        it and the number of tokens up to there.
        """
        if char == SPACE:
            if state[0] == "run":
                return self._run(state[1] + 1), self.runs[state[1] + 1] - self.runs[state[1]]
            return self._run(1), 1
        if char not in self.pieces:
            return ("text", "", ((0, None, 0),)), len(char.encode())
        if state[0] == "run":
            tail, places = SPACE, ((0, None, state[2]), (1, SPACE, 0))
        else:
            _, tail, places = state
        text = tail + char
        for at, before, count in places:
            token = text[at:]
            if token in self.pieces and (before is None or self._fits(before, token)):
                break
        change = count + 1
        kept = [(at, before, n - change) for at, before, n in places if self._can_grow(before, text[at:])] + [(len(text), token, 0)]
        first = kept[0][0]
        return ("text", text[first:], tuple((at - first, before, n) for at, before, n in kept)), change

    def _compile(self, number: int, byte: int) -> None:
        state = self.states[number]
        base, begun = (self.states[state[1]], state[2]) if state[0] == "char" else (state, b"")
        begun += bytes([byte])
        length = 1 if begun[0] < 0x80 else 2 if begun[0] < 0xE0 else 3 if begun[0] < 0xF0 else 4
        if len(begun) < length:
            following, change = ("char", state[1] if state[0] == "char" else number, begun), 0
        else:
            following, change = self._read(base, SPACE if begun == b" " else begun.decode("utf-8", "replace"))
        self.table[number, byte] = self._number(following) << _BITS | (change + _SHIFT)

    def _follow(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read data[start:end] from each given state: the states reached and the changes in tokens."""
        order = np.argsort(starts - ends, kind="stable")
        at, state, left = starts[order], states[order].astype(np.int64), (ends - starts)[order]
        total = np.zeros(len(order), np.int64)
        cells = self.table.reshape(-1)
        active = np.searchsorted(-left, -np.arange(int(left[0]) if len(left) else 0), "left")
        for step, n in enumerate(active.tolist()):
            key = (state[:n] << 8) + data[at[:n] + step]
            cell = cells.take(key)
            if not cell.all():
                for missing in np.unique(key[cell == 0]).tolist():
                    self._compile(missing >> 8, missing & 255)
                cells = self.table.reshape(-1)
                cell = cells.take(key)
            state[:n] = cell >> _BITS
            total[:n] += cell & (1 << _BITS) - 1
        total -= _SHIFT * left
        reached, change = np.empty_like(state), np.empty_like(total)
        reached[order], change[order] = state, total
        return reached, change

    def _enter_runs(self, data: np.ndarray, texts: np.ndarray, starts: np.ndarray, entry: np.ndarray) -> None:
        """Set the entry states of chunks that begin behind spaces: they follow from the number of spaces."""
        others = np.append(-1, np.flatnonzero(data != 0x20))
        last = others[np.searchsorted(others, starts) - 1]
        opening = last < texts
        spaces = starts - np.where(opening, texts, last + 1)
        inside = np.flatnonzero((starts > texts) & (spaces > 0) & (opening | (data[last] != _SPACE_END)))
        lengths, of = np.unique((spaces + opening)[inside], return_inverse=True)
        entry[inside] = np.array([self._number(self._run(n)) for n in lengths.tolist()], entry.dtype)[of]

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Number of tokens of each text in a slice."""
        if len(self.states) > MOST_STATES:
            self._reset()
        sizes = np.diff(offsets)
        chunks = -(-sizes // CHUNK_BYTES)
        text = np.repeat(np.arange(len(sizes)), chunks)
        first = np.cumsum(chunks) - chunks
        starts = offsets[text] + (np.arange(len(text)) - first[text]) * CHUNK_BYTES
        ends = np.minimum(starts + CHUNK_BYTES, offsets[text + 1])
        entry = np.where(starts == offsets[text], _START, _BROKEN)
        self._enter_runs(data, offsets[text], starts, entry)
        word = np.zeros(len(data), bool)
        word[1:] = (data[1:] == 0x20) & (data[:-1] != 0x20) & (data[:-1] != _SPACE_END)
        words = np.append(np.flatnonzero(word), len(data))
        fixed = np.where(entry != _BROKEN, starts, np.minimum(words[np.searchsorted(words, starts)], ends))
        exits, counts = self._follow(data, fixed, ends, entry)
        waiting = np.flatnonzero(fixed > starts)
        passed = waiting[fixed[waiting] == ends[waiting]]
        exits[passed], _ = self._follow(data, starts[passed], ends[passed], entry[passed])
        before, known = np.zeros(len(text), np.int64), {}
        entry[waiting] = -1
        while len(now := waiting[entry[waiting] != exits[waiting - 1]]):
            entry[now] = exits[now - 1]
            maps = [(data[a:b].tobytes(), state) for a, b, state in zip(starts[now].tolist(), fixed[now].tolist(), entry[now].tolist())]
            new = np.array([i for i, key in enumerate(maps) if key not in known], np.int64)
            if len(new):
                found = self._follow(data, starts[now[new]], fixed[now[new]], entry[now[new]])
                known.update(zip([maps[i] for i in new.tolist()], zip(*(f.tolist() for f in found))))
            reached, before[now] = np.array([known[key] for key in maps]).T
            whole = fixed[now] == ends[now]
            exits[now[whole]] = reached[whole]
        counts += before
        return np.bincount(text, counts, len(sizes)).astype(np.int64) + (sizes > 0)


@lru_cache(maxsize=2)
def _transducer(model: bytes) -> TokenTransducer:
    return TokenTransducer(model)


def count_tokens(documents: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every text: (doc_id, n_bytes, n_tokens, over_limit).

    ``model_path`` names a SentencePiece BPE model; the counts are those of the
    library without begin, end or other added tokens.  Null and empty texts
    have 0 tokens; repeated rows are counted each; other columns are ignored.
    """
    model = Path(model_path).read_bytes()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(model)
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column("text"), 4 << 20):
                tokens = transducer.count(data, offsets)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[first:last], pa.array(np.diff(offsets)), pa.array(tokens)], ["doc_id", "n_bytes", "n_tokens"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    counted = documents.select("doc_id", "text").mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
