"""A minimal acyclic transducer: words in a shared-suffix automaton, with token ids as outputs.

The states are few plain arrays, so a file of them can be mapped into memory and
shared by all tasks of a machine.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from os.path import commonprefix

import numpy as np

#: Arcs are keyed by state * LETTERS + code point.
LETTERS = 1 << 21


class Lexicon:
    """Looks words up in the arrays that ``compile_lexicon`` makes."""

    def __init__(self, arrays: Mapping[str, np.ndarray]):
        self.arcs, self.targets, self.skipped = (arrays[k] for k in ("arcs", "targets", "skipped"))
        self.final, self.bounds, self.ids = (arrays[k] for k in ("final", "bounds", "ids"))

    def find(self, words: Sequence[str]) -> list[np.ndarray | None]:
        """The ids of each word, or None for a word that isn't in the lexicon.  All words advance together."""
        words = list(words)
        if not words or not len(self.arcs):
            return [None] * len(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        begins = lengths.cumsum() - lengths
        states, numbers = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        alive = np.flatnonzero(lengths)
        step = 0
        while len(alive):
            keys = states[alive] * LETTERS + letters[begins[alive] + step]
            at = np.minimum(np.searchsorted(self.arcs, keys), len(self.arcs) - 1)
            found = self.arcs[at] == keys
            states[alive[~found]] = -1
            alive, at = alive[found], at[found]
            numbers[alive] += self.skipped[at]
            states[alive] = self.targets[at]
            step += 1
            alive = alive[lengths[alive] > step]
        known = (states >= 0) & (lengths > 0)
        known[known] = self.final[states[known]]
        return [
            self.ids[self.bounds[n] : self.bounds[n + 1]] if ok else None for n, ok in zip(numbers.tolist(), known.tolist())
        ]


def compile_lexicon(entries: Mapping[str, Sequence[int]]) -> dict[str, np.ndarray]:
    """Compile words with their ids into arrays.

    Words come in sorted order; a state is frozen once no later word can change it, and merged with
    an equal one.  Each arc holds the number of words that sort before those beyond it, so the sum
    along a word's path is its rank, which leads to its ids.
    """
    words = sorted(word for word in entries if word)
    frozen: dict[tuple, int] = {}
    sizes: list[int] = []  # words accepted from each frozen state on

    def freeze(node: list) -> int:
        key = (node[0], tuple(node[1]))
        if key not in frozen:
            frozen[key] = len(sizes)
            sizes.append(node[0] + sum(sizes[target] for _, target in node[1]))
        return frozen[key]

    path, last = [[False, []]], ""
    for word in [*words, ""]:
        shared = len(commonprefix([last, word]))
        while len(path) > shared + 1:
            state = freeze(path.pop())
            path[-1][1].append((ord(last[len(path) - 1]), state))
        path += [[False, []] for _ in word[shared:]]
        path[-1][0] = path[-1][0] or bool(word)
        last = word
    root = freeze(path[0])

    rename = {root: 0} | {state: state + 1 for state in range(root)}
    arcs, final = [], np.zeros(len(sizes) + 1, bool)
    for (accepts, children), state in frozen.items():
        final[rename[state]] = accepts
        before = int(accepts)
        for letter, target in children:
            arcs.append((rename[state] * LETTERS + letter, rename[target], before))
            before += sizes[target]
    table = np.array(sorted(arcs), np.int64).reshape(-1, 3)
    ids = [np.asarray(entries[word], np.int32) for word in words]
    return {
        "arcs": table[:, 0].copy(),
        "targets": table[:, 1].copy(),
        "skipped": table[:, 2].copy(),
        "final": final,
        "bounds": np.cumsum([0, *map(len, ids)]),
        "ids": np.concatenate([np.empty(0, np.int32), *ids]),
    }
