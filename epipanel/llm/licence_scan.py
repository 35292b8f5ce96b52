"""Find licence notices in whole texts, also where they are changed or cut short.

All notices and phrases go word by word into one suffix automaton, which knows
every run of words that any of them holds.  A text is read through it once; at
each word the automaton gives the longest run that ends there and stands in
some notice too.  Phrases are found where a run ends with one.  Runs that can't
be extended and have four words or more are chained, in the order they have in
the notice, and each chain covers a span of the text and a share of its notice.

Words are runs of ASCII letters, digits and all non-ASCII characters; A-Z and
a-z are the same.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame

from .batches import loaded, map_rows
from .licence_texts import NOTICES

PHRASES = (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))
LEAST_RUN = 4
LONGEST_GAP = 20
LEAST_SHARE = 0.7

LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in lower case; none if it is null."""
    return (text or "").encode().translate(LETTERS).split()


class SuffixAutomaton:
    """All runs of words of several texts.

    State 0 is the empty run.  Each other state stands for runs that end at
    the same places; ``longest`` is the length of the longest of them, and
    ``shorter`` the state of the runs that are too short for this one.
    """

    def __init__(self, texts: Iterable[list[bytes]]):
        self.following: list[dict[bytes, int]] = [{}]
        self.shorter, self.longest = [-1], [0]
        self.ends: list[list[tuple[int, int]]] = [[]]
        for number, words in enumerate(texts):
            state = 0
            for place, word in enumerate(words, start=1):
                state = self._extend(state, word)
                self.ends[state].append((number, place))
        self.longer = defaultdict(list)
        for state, shorter in enumerate(self.shorter[1:], start=1):
            self.longer[shorter].append(state)

    def _new(self, length: int, following: dict[bytes, int], shorter: int) -> int:
        self.following.append(following)
        self.longest.append(length)
        self.shorter.append(shorter)
        self.ends.append([])
        return len(self.longest) - 1

    def _fitting(self, state: int, word: bytes) -> int:
        """The state of the longest run of ``state`` with ``word`` added, split off if it shares a state with longer runs."""
        target, length = self.following[state][word], self.longest[state] + 1
        if self.longest[target] == length:
            return target
        split = self._new(length, dict(self.following[target]), self.shorter[target])
        self.shorter[target] = split
        while state >= 0 and self.following[state].get(word) == target:
            self.following[state][word] = split
            state = self.shorter[state]
        return split

    def _extend(self, last: int, word: bytes) -> int:
        """Add ``word`` to the text that ends in ``last``."""
        if word in self.following[last]:
            return self._fitting(last, word)
        added, state = self._new(self.longest[last] + 1, {}, 0), last
        while state >= 0 and word not in self.following[state]:
            self.following[state][word] = added
            state = self.shorter[state]
        if state >= 0:
            self.shorter[added] = self._fitting(state, word)
        return added

    def places(self, state: int) -> list[tuple[int, int]]:
        """Number of the text and end of each place where the runs of a state stand."""
        found, waiting = [], [state]
        while waiting:
            state = waiting.pop()
            found += self.ends[state]
            waiting += self.longer.get(state, ())
        return found


class LicenceScanner:
    """Notices and phrases, ready to read texts."""

    def __init__(self, notices: tuple[tuple[str, str], ...], phrases: tuple[tuple[str, str], ...]):
        self.notices = [(label, words_of(text)) for label, text in notices]
        texts = [(label, words_of(text)) for label, text in phrases]
        self.runs = SuffixAutomaton([words for _, words in self.notices + texts])
        self.phrases: dict[int, list[tuple[str, int]]] = defaultdict(list)
        for label, words in texts:
            state = 0
            for word in words:
                state = self.runs.following[state][word]
            self.phrases[state].append((label, len(words)))
        self.known: dict[int, list[tuple[int, int]]] = {}

    def read(self, words: list[bytes]) -> tuple[list[tuple[str, int, int]], list[tuple[int, int, int]]]:
        """Phrases (label, start, stop) and the states of long runs that can't be extended (state, stop, length)."""
        following, shorter, longest = self.runs.following, self.runs.shorter, self.runs.longest
        first, ending = following[0], self._endings
        phrases, long_runs = [], []
        state = length = 0
        for place, word in enumerate(words):
            if not state:
                if word in first:
                    state, length = first[word], 1
                    phrases += [(label, place + 1 - size, place + 1) for label, size in ending(state, 1)]
                continue
            if word not in following[state] and length >= LEAST_RUN:
                long_runs.append((state, place, length))
            while state and word not in following[state]:
                state = shorter[state]
                length = longest[state]
            if word in following[state]:
                state, length = following[state][word], length + 1
                phrases += [(label, place + 1 - size, place + 1) for label, size in ending(state, length)]
        if length >= LEAST_RUN:
            long_runs.append((state, len(words), length))
        return phrases, long_runs

    def _endings(self, state: int, length: int) -> list[tuple[str, int]]:
        """Phrases that the run of a state ends with."""
        found = []
        while state:
            found += [phrase for phrase in self.phrases.get(state, ()) if phrase[1] <= length]
            state = self.runs.shorter[state]
        return found

    def chains(self, long_runs: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Label, start, stop and covered share of each chain that covers enough of its notice.

        A run continues the chain that covers most of those that end shortly
        before it in both texts; where two runs overlap, words count once.
        """
        ends = defaultdict(list)
        for state, stop, length in long_runs:
            if state not in self.known:
                self.known[state] = [place for place in self.runs.places(state) if place[0] < len(self.notices)]
            for notice, end in self.known[state]:
                ends[notice].append((stop, end, length))
        found = []
        for notice, runs in ends.items():
            label, words = self.notices[notice]
            open_chains: list[tuple[int, int, int, int]] = []
            done: dict[int, tuple[int, int]] = {}
            for stop, end, length in runs:
                best = (length, stop - length)
                open_chains = [c for c in open_chains if c[0] >= stop - length - LONGEST_GAP]
                for before, before_end, covered, start in open_chains:
                    if before < stop and before_end < end and end - length - before_end <= LONGEST_GAP:
                        fresh = min(length, stop - before, end - before_end)
                        best = max(best, (covered + fresh, start), key=lambda chain: (chain[0], -chain[1]))
                open_chains.append((stop, end, *best))
                covered, start = best
                done[start] = max(done.get(start, (0, 0)), (covered, stop), key=lambda chain: (chain[0], -chain[1]))
            found += [(label, start, stop, covered / len(words)) for start, (covered, stop) in done.items()
                      if covered >= LEAST_SHARE * len(words)]
        return sorted(set(found), key=lambda span: (span[1], span[2], span[0]))


SPAN = "label:string,start:bigint,stop:bigint"


def scan_licences(docs: DataFrame, key: str = "doc_id", text: str = "text", notices: tuple[tuple[str, str], ...] = NOTICES,
                  phrases: tuple[tuple[str, str], ...] = PHRASES) -> DataFrame:
    """``key``, ``n_words``, ``phrases`` and ``notices`` of every row.

    ``phrases`` has label, start and stop of each place where a phrase stands.
    ``notices`` has the same and ``share`` for each span that covers at least
    seven tenths of a notice's words.  Places count words from 0; the stop is
    exclusive.  Both lists are in text order, and spans of different notices
    can overlap.  A null or empty text has no words and empty lists.  Every
    input row gives one row; other columns are ignored.
    """
    def prepare():
        scanner = loaded(LicenceScanner, notices, phrases)

        def scan(one, content: str | None) -> tuple:
            words = words_of(content)
            stated, long_runs = scanner.read(words)
            return (one, len(words), [{"label": label, "start": start, "stop": stop} for label, start, stop in sorted(stated, key=lambda p: p[1:])],
                    [{"label": label, "start": start, "stop": stop, "share": share} for label, start, stop, share in scanner.chains(long_runs)])

        return scan

    key_type = docs.schema[key].dataType.simpleString()
    return map_rows(docs.select(key, text), prepare,
                    f"`{key}` {key_type}, n_words bigint, phrases array<struct<{SPAN}>>, notices array<struct<{SPAN},share:double>>")
