"""Compile byte-pair merges into a deterministic finite automaton (DFA) over tokens.

The DFA accepts exactly the token sequences that BPE produces, so every word has a unique path
(Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024). It starts as a
single state with a self-loop for each byte. Each merge ``u v`` then adds:

- a ``uv`` transition alongside every ``u`` transition, leading to the target state of ``v``;
- a copy of the target state of ``u``, without its ``v`` transition, as the new target of ``u``.

All transitions with the same label share a target, so the table stores only each token's target
and each state's missing transitions. A state without ``v`` also never gains the tokens that later
merges build by extending ``v``. Columns are ordered to keep these tokens contiguous, so each merge
excludes one column range, and a row is stored as a few ranges instead of one cell per token.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

START_STATE = 0


@dataclass(frozen=True)
class TokenAutomaton:
    """A DFA transition table, with a byte trie for matching token labels against a word."""

    # Per token: its transition label, target state and column in the table.
    labels: list[bytes]
    targets: array
    columns: array
    # Per state: offsets into ``gaps``, which holds the bounds of its excluded column ranges.
    rows: array
    gaps: array
    # Trie: maps ``node << 8 | byte`` to a child, and each node to its longest prefix token.
    children: dict[int, int]
    longest: array
    # Per token: the longest token that is a proper prefix of it, or -1.
    shorter: array
    # The length of the longest label.
    depth: int

    def encode(self, word: bytes) -> list[int]:
        """Encode a word as token ids by finding its unique path in linear time.

        Longer labels are tried first. Every prefix of the word has only one path, so the search
        never revisits a position after backtracking from it.
        """
        labels = self.labels
        targets = self.targets
        columns = self.columns
        shorter = self.shorter
        rows = self.rows
        gaps = self.gaps
        get_child = self.children.get
        path: list[int] = []
        state = START_STATE
        pos = 0
        word_length = len(word)
        while pos < word_length:
            node = 0
            for byte in word[pos : pos + self.depth]:
                if not (child := get_child(node << 8 | byte)):
                    break
                node = child
            token = self.longest[node]
            while (
                token < 0
                or bisect_right(gaps, columns[token], rows[state], rows[state + 1]) & 1
            ):
                if token < 0:
                    token = path.pop()
                    pos -= len(labels[token])
                    state = targets[path[-1]] if path else START_STATE
                token = shorter[token]
            path.append(token)
            state = targets[token]
            pos = pos + len(labels[token])
        return path


def _exclude_column_range(gaps: array, start: int, end: int) -> array:
    """Return a copy of a table row that also excludes the columns in ``[start, end)``."""
    low = bisect_left(gaps, start)
    high = bisect_right(gaps, end)
    start_bound = [] if low & 1 else [start]
    end_bound = [] if high & 1 else [end]
    return gaps[:low] + array("i", start_bound + end_bound) + gaps[high:]


def _compute_column_order(
    byte_tokens: list[int], merges: list[tuple[int, int, int]], vocab_size: int
) -> tuple[list[int], list[int]]:
    """Return each token's column and the exclusive end of its subtree's column range.

    Columns are assigned in preorder. A token's children are the merged tokens that have it as
    their left operand, latest merge first.
    """
    children = defaultdict(list)
    subtree_sizes = [1] * vocab_size
    for left, _, merged in reversed(merges):
        children[left].append(merged)
        subtree_sizes[left] += subtree_sizes[merged]
    columns = [0] * vocab_size
    stack = list(byte_tokens)
    column = 0
    while stack:
        token = stack.pop()
        columns[token], column = column, column + 1
        stack.extend(reversed(children[token]))
    return columns, [start + count for start, count in zip(columns, subtree_sizes)]


def _build_trie(
    labels: list[bytes], tokens: list[int]
) -> tuple[dict[int, int], array, array, int]:
    children: dict[int, int] = {}
    longest, shorter = [-1], [-1] * len(labels)
    for token in sorted(tokens, key=lambda token: len(labels[token])):
        node = 0
        for byte in labels[token]:
            child = children.setdefault(node << 8 | byte, len(longest))
            if child == len(longest):
                longest.append(longest[node])
            node = child
        shorter[token], longest[node] = longest[node], token
    return children, array("i", longest), array("i", shorter), max(map(len, labels))


def compile_merges(
    vocabulary: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
) -> TokenAutomaton:
    """Build the automaton from merges listed in priority order.

    As in any trained merge list, each merge must create a new token from two existing ones.
    """
    vocab_size = max(vocabulary.values()) + 1
    labels = [b""] * vocab_size
    for label, token in vocabulary.items():
        labels[token] = label
    byte_tokens = [token for label, token in vocabulary.items() if len(label) == 1]
    merge_rules = [(vocabulary[u], vocabulary[v], vocabulary[u + v]) for u, v in merges]
    valid_tokens = set(byte_tokens)
    for left, right, merged in merge_rules:
        if (
            left not in valid_tokens
            or right not in valid_tokens
            or merged in valid_tokens
        ):
            raise ValueError(
                f"the merge that makes {labels[merged]!r} is repeated or out of order"
            )
        valid_tokens.add(merged)

    columns, range_ends = _compute_column_order(byte_tokens, merge_rules, vocab_size)
    targets = [START_STATE] * vocab_size
    states = [array("i")]
    for left, right, merged in merge_rules:
        targets[merged] = targets[right]
        left_gaps = states[targets[left]]
        if bisect_right(left_gaps, columns[right]) & 1 or not valid_tokens.issuperset(
            (left, right)
        ):
            # Earlier merges never leave this pair adjacent, so the token gets no transitions.
            valid_tokens.remove(merged)
        else:
            states.append(
                _exclude_column_range(left_gaps, columns[right], range_ends[right])
            )
            targets[left] = len(states) - 1
        # From now on, a state can exclude ``left`` without excluding ``merged``.
        range_ends[left] = columns[merged]

    rows, gaps = array("i", [0]), array("i")
    for state in states:
        gaps.extend(state)
        rows.append(len(gaps))
    table = (array("i", targets), array("i", columns), rows, gaps)
    return TokenAutomaton(labels, *table, *_build_trie(labels, sorted(valid_tokens)))
