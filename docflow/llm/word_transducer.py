"""A word tokenizer with byte-pair merges, compiled into a deterministic finite-state transducer.

The encoding of a word's beginning is the beginning of an encoding: if the last
token of ``word[:n]`` is t, the rest is the encoding of ``word[:n - len(t)]``.
So a state needs to know the longest end of what was read that may grow into
a token, the last token at each place within it, and how many tokens lie
between them. There are finitely many such states. Each transition is annotated
with the change in the number of tokens and with the last token. The table is
filled in as letters call for it and started anew when it has grown too large.

A chunk of letters maps an entry state to an exit state. The end of a word leads
to the start state, so a chunk's map is constant but for the letters before its
first word end. All chunks run at once from there; their maps are then composed
in order by running those first letters from the exit state of the chunk
before, and a running sum over the emitted counts gives the tokens of any text.

Letters are compiled for lower-cased ASCII and Latin-1 text. White-space
delimited words with any other character, an apostrophe or ``<`` (which may begin
a contraction or a special token) go to the tokenizers library.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from docflow.llm.text_arrays import LOWER, byte_table, text_bytes, word_spans

FINAL = 256  # a word's last byte b is the letter b + 256
CHUNK = 256
STATES = 120_000

_LETTER = byte_table([*range(97, 123), *range(128, 256)])
_DIGIT = byte_table(range(48, 58))
_PLAIN = byte_table(x for x in [*range(33, 127), 0xC3, *range(0x80, 0xC0)] if x not in b"'<")


def _byte_of_character() -> dict[str, int]:
    """Vocabulary files write printable Latin-1 bytes as themselves and the others as characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(rest)}


class WordTransducer:
    """Token counts and ids of texts under the tokenizer file at ``path``, as the tokenizers library gives them."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        of = _byte_of_character()

        @lru_cache(maxsize=None)
        def spelled(token: str) -> str:
            final = token.endswith("</w>") and len(token) > 4
            letters = [of[c] for c in (token[:-4] if final else token)]
            return "".join(map(chr, letters[:-1])) + chr(letters[-1] + FINAL * final)

        self.ids = {spelled(token): number for token, number in model["vocab"].items() if not token.startswith("<|")}
        self.ranks = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self.ranks.setdefault((spelled(a), spelled(b)), rank)
        self.beginnings = {token[:k] for token in self.ids for k in range(1, len(token))}
        used = np.flatnonzero(_PLAIN & (LOWER == np.arange(256)))
        used = used[(used < 0x80) | (used >= 0x9F)]  # lower-cased Latin-1 letters end in 9F to BF
        inner = used[~_DIGIT[used]]  # a digit is a word of its own
        final = used[used != 0xC3] + FINAL
        self.column = np.full(2 * FINAL, -1, np.int64)
        self.column[np.concatenate((inner, final))] = np.arange(len(inner) + len(final))
        self.letters = [chr(x) for x in (*inner, *final)]
        self.width = len(self.letters)
        self.together = lru_cache(maxsize=1_000_000)(self._together)
        self.foreign: dict[bytes, np.ndarray] = {}
        self._clear()

    def _clear(self) -> None:
        self.states = [("", (None,), (0,))]
        self.numbers = {self.states[0]: 0}
        # Pages of these tables take memory once a state in them is compiled.
        self.next = np.zeros((2 * STATES, self.width), np.int32)  # number of the next state plus one; 0: not compiled
        self.change = np.zeros((2 * STATES, self.width), np.int8)
        self.last = np.zeros((2 * STATES, self.width), np.uint16)

    def merged(self, word: str) -> list[str]:
        """Encoding of ``word`` by merging the pair of lowest rank again and again."""
        parts = list(word)
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, 1 << 30), k) for k, pair in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 30:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _together(self, a: str | None, b: str) -> bool:
        """Whether b can follow a (or begin a word) in an encoding."""
        return self.merged((a or "") + b) == ([a, b] if a else [b])

    def _compile(self, state: int, column: int) -> None:
        """Fill in the transition of ``state`` on a letter."""
        recent, lasts, counts = self.states[state]
        read = recent + self.letters[column]
        for size in range(len(read), 0, -1):
            token = read[-size:]
            if token in self.ids and self.together(lasts[len(read) - size], token):
                break
        change = counts[len(read) - size] + 1
        following = self.states[0]
        if ord(read[-1]) < FINAL:
            grows = next((k for k in range(len(read)) if read[k:] in self.beginnings), len(read))
            following = (read[grows:], (*lasts, token)[grows:], tuple(c - change for c in counts[grows:]) + (0,))
        number = self.numbers.get(following)
        if number is None:
            number = self.numbers[following] = len(self.states)
            self.states.append(following)
            if number == len(self.next):
                self.next = np.concatenate((self.next, np.zeros_like(self.next)))
                self.change = np.concatenate((self.change, np.zeros_like(self.change)))
                self.last = np.concatenate((self.last, np.zeros_like(self.last)))
        self.next[state, column], self.change[state, column], self.last[state, column] = number + 1, change, self.ids[token]

    def _run(self, columns: np.ndarray, begins: np.ndarray, ends: np.ndarray, states: np.ndarray, change: np.ndarray, last: np.ndarray | None) -> np.ndarray:
        """Run all spans of letters side by side from ``states``, note what they emit, and return the exit states."""
        order = np.argsort(begins - ends, kind="stable")  # longest first
        begins, lengths, states = begins[order], (ends - begins)[order], states[order].astype(np.int64)
        active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
        for k, n in enumerate(active.tolist()):
            at = begins[:n] + k
            cells = states[:n] * self.width + columns[at]
            following = self.next.reshape(-1)[cells]
            if not following.all():
                for cell in np.unique(cells[following == 0]).tolist():
                    self._compile(*divmod(cell, self.width))
                following = self.next.reshape(-1)[cells]
            change[at] = self.change.reshape(-1)[cells]
            if last is not None:
                last[at] = self.last.reshape(-1)[cells]
            states[:n] = following - 1
        out = np.empty_like(states)
        out[order] = states
        return out

    def _emitted(self, columns: np.ndarray, final: np.ndarray, with_last: bool) -> tuple[np.ndarray, np.ndarray | None]:
        """Change in the number of tokens, and the last token, at each letter."""
        if len(self.states) > STATES:
            self._clear()
        change = np.zeros(len(columns), np.int8)
        last = np.zeros(len(columns), np.uint16) if with_last else None
        begins = np.arange(0, len(columns), CHUNK)
        ends = np.minimum(begins + CHUNK, len(columns))
        stops = np.flatnonzero(final) + 1
        first = np.append(stops, len(columns))[np.searchsorted(stops, begins, side="right")]  # after the first word end
        first = np.minimum(first, ends)
        if len(begins):
            first[0] = 0
        exits = self._run(columns, first, ends, np.zeros(len(begins), np.int64), change, last)
        open_ = first == ends
        open_[1:] &= ~final[np.maximum(ends - 1, 0)][1:]
        heads = np.flatnonzero(first > begins)
        while len(heads):  # a chunk waits while the one before lies within the same word and waits itself
            waiting = np.isin(heads - 1, heads) & open_[heads - 1]
            now = heads[~waiting]
            done = self._run(columns, begins[now], first[now], exits[now - 1], change, last)
            exits[now[open_[now]]] = done[open_[now]]
            heads = heads[waiting]
        return change, last

    def _by_library(self, word: bytes) -> np.ndarray:
        ids = self.foreign.get(word)
        if ids is None:
            if len(self.foreign) > 100_000:
                self.foreign.clear()
            ids = self.foreign[word] = np.array(self.library.encode(word.decode(), add_special_tokens=False).ids, np.uint32)
        return ids

    def encode(self, texts: pa.Array, with_ids: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Token counts of the texts and, if asked for, all their ids end to end (else an empty array)."""
        data, offsets = text_bytes(texts)
        data = LOWER[data]
        starts, ends, docs = word_spans(data, offsets)
        after = np.append(data[1:], 0)
        before = np.append(0, data[:-1])
        lead, follows = data == 0xC3, (data >= 0x80) & (data < 0xC0)
        odd = ~_PLAIN[data] & ~((data == 32) | ((data >= 9) & (data <= 13)))
        odd |= (lead & ((after == 0x97) | (after == 0xB7))) | (follows & (before != 0xC3))
        raised = follows & (data < 0x9F)
        data[raised] += 32  # À-Þ to à-þ
        strange = np.zeros(len(starts), bool)
        strange[np.searchsorted(starts, np.flatnonzero(odd), side="right") - 1] = True
        kept = np.zeros(len(data) + 1, np.int8)
        kept[starts[~strange]] += 1
        kept[ends[~strange]] -= 1
        places = np.flatnonzero(np.cumsum(kept[:-1], dtype=np.int8))
        letters = data[places]
        kind = np.where(_LETTER[letters], 1, 2).astype(np.int8)
        kind[_DIGIT[letters]] = 3
        final = np.ones(len(letters), bool)
        final[:-1] = (kind[1:] != kind[:-1]) | (kind[:-1] == 3) | (np.diff(places) != 1)
        cuts = np.searchsorted(places, offsets)
        inner = cuts[(cuts > 0) & (cuts <= len(places))]
        final[inner - 1] = True
        columns = self.column[letters + FINAL * final.astype(np.int64)]
        change, last = self._emitted(columns, final, with_ids)
        totals = np.append(0, np.cumsum(change, dtype=np.int64))
        counts = totals[cuts[1:]] - totals[cuts[:-1]]
        odd_words = np.flatnonzero(strange)
        raw = text_bytes(texts)[0]
        by_library = [self._by_library(raw[starts[w]:ends[w]].tobytes()) for w in odd_words.tolist()]
        sizes = np.array([len(x) for x in by_library], np.int64)
        counts = counts + np.bincount(docs[odd_words], sizes, minlength=len(counts)).astype(np.int64)
        if not with_ids:
            return counts, np.zeros(0, np.uint32)
        return counts, self._spelled_out(places, final, last, starts[odd_words], by_library, sizes)

    def _spelled_out(self, places, final, last, odd_starts, by_library, sizes) -> np.ndarray:
        """Ids in text order: from each word end back, token by token, all words at once; then the library's in their places."""
        if not hasattr(self, "lengths"):
            self.lengths = np.zeros(max(self.ids.values()) + 1, np.int64)
            for token, number in self.ids.items():
                self.lengths[number] = len(token)
        ends = np.flatnonzero(final)
        begins = np.append(0, ends[:-1] + 1)
        is_end = np.zeros(len(last), bool)
        while len(ends):
            is_end[ends] = True
            ends = ends - self.lengths[last[ends]]
            more = ends >= begins
            ends, begins = ends[more], begins[more]
        own = np.flatnonzero(is_end)
        ids = last[own].astype(np.uint32)
        if not len(by_library):
            return ids
        at = np.concatenate((places[own], np.repeat(odd_starts, sizes)))
        return np.concatenate((ids, *by_library))[np.argsort(at, kind="stable")]


@lru_cache(maxsize=1)
def word_transducer(path: str) -> WordTransducer:
    """The transducer for a tokenizer file, kept by each Python worker."""
    return WordTransducer(path)
