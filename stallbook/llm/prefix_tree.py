"""A compressed prefix tree over sorted token sets, for batched Jaccard similarity search."""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np

from stallbook.llm.arrays import lengths_to_offsets, segment_ids

# Each edge holds a run of tokens, capped so its overlap count fits in a uint8. Pruning bounds are checked between runs.
_MAX_RUN_LENGTH = 255
_TABLE_BYTES = 32 << 20


@dataclass(eq=False, slots=True)
class _Node:
    """A tree node. ``longest`` is the maximum suffix length below it, ``smallest`` its subtree's minimum set size."""

    run: np.ndarray
    longest: int = 0
    smallest: int = sys.maxsize
    children: dict[int, "_Node"] = field(default_factory=dict)
    members: list[tuple[int, int]] = field(default_factory=list)


class PrefixTree:
    """An index of token sets, each an ascending array of token ids below ``vocab_size``.

    A set's size may exceed its stored token count, because tokens unique to one set can be omitted.
    """

    def __init__(self, vocab_size: int):
        self._vocabulary = vocab_size
        self._root = _Node(np.empty(0, np.int64))
        self.nodes_visited = 0

    def insert(self, set_id: int, tokens: np.ndarray, size: int) -> None:
        node = self._root
        while True:
            node.longest, node.smallest = max(node.longest, len(tokens)), min(
                node.smallest, size
            )
            if not len(tokens):
                node.members.append((set_id, size))
                return
            first_token = int(tokens[0])
            child = node.children.setdefault(
                first_token, _Node(tokens[:_MAX_RUN_LENGTH])
            )
            prefix_length = _common_prefix_length(child.run, tokens)
            if prefix_length < len(child.run):
                prefix, child.run = child.run[:prefix_length], child.run[prefix_length:]
                child = _Node(
                    prefix,
                    child.longest + len(child.run),
                    child.smallest,
                    {int(child.run[0]): child},
                )
                node.children[first_token] = child
            node, tokens = child, tokens[prefix_length:]

    def similar(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, min_percent: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield set ids with the indices of the probes that have a Jaccard similarity of at least ``min_percent``."""
        step = max(_TABLE_BYTES // max(self._vocabulary, 1), 1)
        for start in range(0, len(probes), step):
            for set_id, hits in self._traverse(
                probes[start : start + step], sizes[start : start + step], min_percent
            ):
                yield set_id, hits + start

    def _traverse(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, min_percent: int
    ):
        """Traverse depth-first, accumulating each probe's overlap with the prefix shared by all sets in a subtree."""

        def meets_threshold(
            overlap: np.ndarray, summed_sizes: np.ndarray
        ) -> np.ndarray:
            return overlap * (100 + min_percent) >= summed_sizes * min_percent

        tokens = np.concatenate(probes)
        offsets = lengths_to_offsets([len(probe) for probe in probes])
        probe_ids = segment_ids(offsets)
        membership = np.zeros((self._vocabulary, len(probes)), np.uint8)
        membership[tokens, probe_ids] = 1
        sorted_keys = probe_ids * self._vocabulary + tokens

        initial_state = (
            np.arange(len(probes)),
            np.zeros(len(probes), np.int64),
            np.diff(offsets),
        )
        stack = [(child, *initial_state) for child in self._root.children.values()]
        while stack:
            node, active, overlap, remaining = stack.pop()
            max_overlap = overlap + np.minimum(remaining, len(node.run) + node.longest)
            candidates = np.flatnonzero(
                meets_threshold(max_overlap, sizes[active] + node.smallest)
            )
            if not len(candidates):
                continue
            self.nodes_visited += 1
            active = active[candidates]
            overlap = (
                overlap[candidates]
                + membership[node.run].sum(axis=0, dtype=np.uint8)[active]
            )
            for set_id, size in node.members:
                if len(hits := active[meets_threshold(overlap, sizes[active] + size)]):
                    yield set_id, hits
            if node.children:
                remaining = offsets[active + 1] - np.searchsorted(
                    sorted_keys, active * self._vocabulary + node.run[-1], "right"
                )
                stack += [
                    (child, active, overlap, remaining)
                    for child in node.children.values()
                ]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return int(mismatches[0]) if len(mismatches) else length
