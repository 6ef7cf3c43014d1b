"""Suffix automaton (Blumer et al., 1985) for computing matching statistics against a shard of reference passages."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from typing import NamedTuple

_PASSAGE_SEPARATOR = b""


class SuffixAutomaton(NamedTuple):
    """Index of every contiguous word sequence in a shard and the end position of its first occurrence.

    State ``i`` represents the shard's first ``i`` words, so the transition to ``i + 1`` is implicit in ``words``
    and needs no extra memory. Cloned states follow the prefix states. All fields are plain lists, so the automaton
    can be broadcast.
    """

    passages: list[int]
    """Passage ids, which increase in corpus order."""
    offsets: list[int]
    """Start offset of each passage in ``words``, followed by the end offset of the last one."""
    words: list[bytes | None]
    branches: list[dict[bytes, int] | None]
    links: list[int]
    depths: list[int]
    first_ends: list[int]

    @classmethod
    def of(cls, passages: Iterable[tuple[int, bytes]]) -> SuffixAutomaton:
        """Build the automaton from ``(passage_id, text)`` pairs, in time linear in the number of words."""
        passage_ids, offsets, words = [], [0], []
        for passage_id, text in sorted(passages):
            words += [*text.split(), _PASSAGE_SEPARATOR]
            passage_ids.append(passage_id)
            offsets.append(len(words))
        prefixes = range(len(words) + 1)
        links = [-1] + [0] * len(words)
        automaton = cls(
            passage_ids,
            offsets,
            [*words, None],
            [None] * len(prefixes),
            links,
            [*prefixes],
            [*prefixes],
        )
        for position, word in enumerate(words):
            automaton._extend(position, word)
        return automaton

    def matching_statistics(
        self, text: Sequence[bytes], passage_id: int, offset: int
    ) -> list[int]:
        """Return, for each word of ``text``, the length of the longest match ending there that occurs earlier.

        ``text`` starts at word ``offset`` of passage ``passage_id``. An occurrence in the shard is earlier if it is
        in a passage with a smaller id, or if it is in the same passage and ends before the current word.
        """
        passages, offsets, words, branches, links, depths, first_ends = self
        index = bisect_left(passages, passage_id)
        in_shard = passages[index : index + 1] == [passage_id]
        limit = offsets[index] + offset * in_shard
        lengths, state, length = [], 0, 0
        for word in text:
            while True:
                target = (
                    state + 1
                    if words[state] == word
                    else branches[state] and branches[state].get(word)
                )
                if target and first_ends[target] <= limit:
                    state, length = target, length + 1
                    break
                if not state:
                    break
                state = links[state]
                length = depths[state]
            lengths.append(length)
            limit += in_shard
        return lengths

    def _extend(self, position: int, word: bytes) -> None:
        _, _, words, branches, links, depths, first_ends = self
        state, new_state = links[position], position + 1
        while state >= 0:
            transitions = branches[state]
            if target := (
                state + 1
                if words[state] == word
                else transitions and transitions.get(word)
            ):
                break
            if transitions is None:
                branches[state] = {word: new_state}
            else:
                transitions[word] = new_state
            state = links[state]
        else:
            return
        if depths[target] == depths[state] + 1:
            links[new_state] = target
            return

        clone = len(words)
        transitions = dict(branches[target] or ())
        if words[target] is not None:
            transitions[words[target]] = target + 1
        words.append(None)
        branches.append(transitions)
        links.append(links[target])
        depths.append(depths[state] + 1)
        first_ends.append(first_ends[target])
        links[target] = links[new_state] = clone
        while state >= 0 and branches[state] and branches[state].get(word) == target:
            branches[state][word] = clone
            state = links[state]
