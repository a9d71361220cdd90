"""Sorting long, similar strings: quicksort by blocks first, blind tries for what is still equal."""

from __future__ import annotations

BLOCK = 8


def common(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    n = min(len(a), len(b))
    a, b = a[:n], b[:n]
    if a == b:
        return n
    return n - ((int.from_bytes(a) ^ int.from_bytes(b)).bit_length() + 7) // 8


class _Branch:
    """A trie node: where its strings first differ, and what follows each differing byte (-1: the end)."""

    __slots__ = ("depth", "below")

    def __init__(self, depth: int, below: dict):
        self.depth, self.below = depth, below


def _byte(s: bytes, at: int) -> int:
    return s[at] if at < len(s) else -1


def trie_order(strings: list[bytes], group: list[int]) -> list[int]:
    """``group`` by byte order of its strings.

    A string goes down the trie by its branching bytes only, blindly; one
    comparison with the leaf found there shows where it really belongs.
    """
    root: _Branch | list[int] = [group[0]]
    for i in group[1:]:
        s, node, path = strings[i], root, []
        while isinstance(node, _Branch):
            path.append(node)
            node = node.below.get(_byte(s, node.depth)) or next(iter(node.below.values()))
        t = strings[node[0]]
        depth = common(s, t)
        if depth == len(s) == len(t):
            node.append(i)
            continue
        above = [x for x in path if x.depth <= depth]
        if above and above[-1].depth == depth:
            above[-1].below[_byte(s, depth)] = [i]
            continue
        under = path[len(above)] if len(above) < len(path) else node
        split = _Branch(depth, {_byte(t, depth): under, _byte(s, depth): [i]})
        if above:
            above[-1].below[_byte(s, above[-1].depth)] = split
        else:
            root = split
    out, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node, _Branch):
            stack += [node.below[k] for k in sorted(node.below, reverse=True)]
        else:
            out += node
    return out


def order(strings: list[bytes], shallow: int = 64) -> list[int]:
    """Indexes of ``strings`` in byte order.

    Multikey quicksort splits three ways on one block of eight bytes at a
    time, down to ``shallow`` bytes; groups that are still equal there share
    a long prefix and go to a blind trie.
    """
    out: list[int] = []
    stack = [(list(range(len(strings))), 0)]
    while stack:
        group, depth = stack.pop()
        if len(group) < 2:
            out += group
        elif depth >= shallow:
            out += trie_order(strings, group)
        else:
            keys = [strings[i][depth:depth + BLOCK] for i in group]
            pivot = keys[len(keys) // 2]
            less = [i for i, k in zip(group, keys) if k < pivot]
            same = [i for i, k in zip(group, keys) if k == pivot]
            more = [i for i, k in zip(group, keys) if k > pivot]
            stack += [(more, depth), (same, depth + BLOCK if len(pivot) == BLOCK else shallow), (less, depth)]
    return out
