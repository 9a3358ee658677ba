"""Word-level suffix automaton over a set of passages (Blumer et al., 1985)."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator, Sequence

import zstandard


class SuffixAutomaton:
    """Index of every word-level substring of the passages and the first document containing it.

    A state represents the substrings that share the same end positions. For each state, ``lengths``
    holds the length of its longest substring, ``links`` its suffix link, and ``first_docs`` the
    smallest id of a document containing its substrings.
    """

    def __init__(self, passages: Iterable[tuple[int, Sequence[bytes]]]) -> None:
        """Build the automaton from ``(doc_id, words)`` pairs sorted by ascending id."""
        self.moves: list[dict[bytes, int]] = [{}]
        self.lengths = [0]
        self.links = [-1]
        self.first_docs = [0]
        vocabulary: dict[bytes, bytes] = {}
        for doc_id, words in passages:
            state = 0
            for word in words:
                state = self._extend(state, vocabulary.setdefault(word, word), doc_id)

    def matching_statistics(self, words: Sequence[bytes], doc_id: int) -> Iterator[int]:
        """Yield the length of the longest match ending at each word.

        Only documents with an id smaller than ``doc_id`` are considered.
        """
        transitions = self.moves
        lengths = self.lengths
        links = self.links
        first_docs = self.first_docs
        state = match_length = 0
        for word in words:
            while True:
                target = transitions[state].get(word)
                if target and first_docs[target] < doc_id:
                    state, match_length = target, match_length + 1
                    break
                if not state:
                    break
                state = links[state]
                match_length = lengths[state]
            yield match_length

    def repeated_spans(
        self, words: Sequence[bytes], doc_id: int, min_words: int
    ) -> list[list[int]]:
        """Return the maximal ``[start, end)`` spans covered by matches of ``min_words`` or more."""
        spans: list[list[int]] = []
        for end, match_length in enumerate(self.matching_statistics(words, doc_id), 1):
            if match_length >= min_words:
                if spans and end - match_length <= spans[-1][1]:
                    spans[-1][1] = end
                else:
                    spans.append([end - match_length, end])
        return spans

    def to_bytes(self) -> bytes:
        return zstandard.compress(pickle.dumps(self), 1)

    @staticmethod
    def from_bytes(data: bytes) -> SuffixAutomaton:
        return pickle.loads(zstandard.decompress(data))

    def _extend(self, last_state: int, word: bytes, doc_id: int) -> int:
        transitions, links = self.moves, self.links
        if word in transitions[last_state]:
            return self._exact_target(last_state, word)
        new_state = self._add_state({}, self.lengths[last_state] + 1, 0, doc_id)
        state = last_state
        while state >= 0 and word not in transitions[state]:
            transitions[state][word] = new_state
            state = links[state]
        if state >= 0:
            links[new_state] = self._exact_target(state, word)
        return new_state

    def _exact_target(self, state: int, word: bytes) -> int:
        """Return the next state for ``word``, cloned unless its length is ``lengths[state] + 1``."""
        transitions, links = self.moves, self.links
        target = transitions[state][word]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._add_state(
            dict(transitions[target]), length, links[target], self.first_docs[target]
        )
        links[target] = clone
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = links[state]
        return clone

    def _add_state(
        self, transitions: dict[bytes, int], length: int, link: int, first_doc: int
    ) -> int:
        self.moves.append(transitions)
        self.lengths.append(length)
        self.links.append(link)
        self.first_docs.append(first_doc)
        return len(self.moves) - 1
