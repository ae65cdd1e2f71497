"""Build a word-level suffix tree for one group of suffixes from their lexicographic order."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple


class Node(NamedTuple):
    """An internal node representing a repeat of `depth` words. `leaves` holds the earliest leaf under each child."""

    depth: int
    leaves: list[int]


def internal_nodes(suffixes: Sequence[bytes]) -> Iterator[Node]:
    """Yield the internal nodes in post-order. Leaves are indices into `suffixes`, which must be in corpus order.

    In sorted order, each suffix diverges from the previous one at the end of their longest common prefix (LCP). The
    stack therefore only holds the rightmost path, and a node is complete once a suffix branches off above it.
    """
    paths = [suffix + b" " for suffix in suffixes]
    order = sorted(range(len(paths)), key=paths.__getitem__)
    stack = [Node(0, [])]
    for leaf, next_leaf in zip(order, [*order[1:], None]):
        depth = (
            0
            if next_leaf is None
            else _count_common_prefix_words(paths[leaf], paths[next_leaf])
        )
        earliest_leaf = leaf
        while stack[-1].depth > depth:
            node = stack.pop()
            node.leaves.append(earliest_leaf)
            earliest_leaf = min(node.leaves)
            yield node
        if stack[-1].depth < depth:
            stack.append(Node(depth, []))
        stack[-1].leaves.append(earliest_leaf)


def longest_earlier_matches(suffixes: Sequence[bytes], min_depth: int) -> list[int]:
    """Return the length in words of each suffix's longest common prefix with an earlier one, or 0 if below `min_depth`.

    This is the depth of the leaf's nearest ancestor that contains an earlier leaf.
    """
    match_lengths = [0] * len(suffixes)
    for depth, leaves in internal_nodes(suffixes):
        if depth >= min_depth:
            for leaf in sorted(leaves)[1:]:
                match_lengths[leaf] = depth
    return match_lengths


def _count_common_prefix_words(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length], "big") ^ int.from_bytes(
        right[:length], "big"
    )
    return left.count(b" ", 0, length - (diff_bits.bit_length() + 7) // 8)
