"""Finding misspelled lexicon terms with one automaton.

The terms form a trie. A Levenshtein automaton walks it and allows one edit in
longer terms. The reachable combinations of trie node and edits are compiled
into a table, so all words of a block of texts advance through it together, a
letter at a time, and drop out as soon as no term can match any more.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEAD, START = 0, 1
# What a state says about the word read so far.
NONE, EXACT, MISSPELLED, STEM, MISSPELLED_STEM = 0, 1, 2, 3, 4


@dataclass
class TermAutomaton:
    """``letters`` gives a byte's column, ``steps`` the next state, ``says`` the match if a word ends there.

    States that say STEM accept whatever follows. Those that say MISSPELLED_STEM
    do so too, but the word may still turn out to hold a term without an edit.
    """

    letters: np.ndarray
    steps: np.ndarray
    says: np.ndarray

    def match(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The kind of match of every word, given as byte spans of ``data``."""
        found = np.zeros(len(starts), np.int8)
        alive, state, at = np.arange(len(starts)), np.full(len(starts), START), starts.copy()
        while len(alive):
            ended = at >= ends[alive]
            told = self.says[state[ended]]
            found[alive[ended][told != NONE]] = told[told != NONE]
            alive, state, at = alive[~ended], state[~ended], at[~ended]
            state = self.steps[state, self.letters[data[at]]]
            stem = self.says[state] == STEM
            found[alive[stem]] = STEM
            found[alive[self.says[state] == MISSPELLED_STEM]] = MISSPELLED_STEM
            going = (state != DEAD) & ~stem
            alive, state, at = alive[going], state[going], at[going] + 1
        return np.where(found == MISSPELLED_STEM, MISSPELLED, found)


def compile_terms(words: list[str], stems: list[str], edit_from: int = 5, edit_stems_from: int = 6) -> TermAutomaton:
    """An automaton for whole ``words`` and for ``stems`` that begin a word.

    Words of at least ``edit_from`` bytes also match with one byte inserted,
    left out or changed after the first. So do stems of at least
    ``edit_stems_from`` bytes, if their last byte follows as it should.
    """
    children: list[dict[int, int]] = [{}]
    ends: dict[int, int] = {}
    may_edit: set[int] = set()
    may_end: set[int] = set()
    for term, kind in [(w, EXACT) for w in words] + [(s, STEM) for s in stems]:
        node, long = 0, len(term.encode()) >= (edit_from if kind == EXACT else edit_stems_from)
        for k, byte in enumerate(term.encode(), 1):
            if byte not in children[node]:
                children.append({})
                children[node][byte] = len(children) - 1
            node = children[node][byte]
            if long:
                (may_end if kind == STEM and k == len(term.encode()) else may_edit).add(node)
        ends[node] = max(kind, ends.get(node, NONE))

    used = sorted({b for c in children for b in c})
    letters = np.zeros(256, np.int64)
    letters[used] = np.arange(1, len(used) + 1)

    def close(places: set[tuple[int, int]]) -> frozenset:
        """Add the places reached by leaving out a letter of the term."""
        more = {(c, 1) for node, edits in places if not edits and node in may_edit
                for c in children[node].values() if c in may_edit}
        return frozenset(places | more)

    def step(places: frozenset, byte: int | None) -> frozenset:
        out = set()
        for node, edits in places:
            if byte in children[node]:
                child = children[node][byte]
                if not edits or child in may_edit or child in may_end:
                    out.add((child, edits))
            if not edits and node in may_edit:
                out.add((node, 1))
                out |= {(c, 1) for c in children[node].values() if c in may_edit}
        return close(out)

    def say(places: frozenset) -> int:
        kinds = [(ends.get(node, NONE), edits) for node, edits in places]
        if (STEM, 0) in kinds:
            return STEM
        if (EXACT, 0) in kinds:
            return EXACT
        return MISSPELLED_STEM if (STEM, 1) in kinds else MISSPELLED if (EXACT, 1) in kinds else NONE

    numbers = {frozenset(): DEAD, frozenset({(0, 0)}): START}
    steps, says, todo = [[DEAD] * (len(used) + 1)], [NONE], [frozenset({(0, 0)})]
    for places in todo:
        says.append(say(places))
        row = []
        for byte in [None, *used]:
            to = step(places, byte)
            if to not in numbers:
                numbers[to] = len(numbers)
                todo.append(to)
            row.append(numbers[to])
        steps.append(row)
    return TermAutomaton(letters, np.array(steps), np.array(says, np.int8))
