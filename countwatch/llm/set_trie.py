"""Joins token sets whose overlap is large, inside one task, over a prefix tree."""

from __future__ import annotations

import numpy as np


class SetTrie:
    """A compressed prefix tree of sets, each a sequence in one order shared by all.

    Nodes are numbered so that parents come first.  A node's edge is a run of tokens; sets that
    begin alike share the nodes of their common start.  `small` and `large` bound the sizes of the
    sets below a node, which are order[low:high].
    """

    def __init__(self, sets: list[np.ndarray]):
        """sets: token numbers 0, 1, ... in ascending order, without repeats or empty sets."""
        keys = [s.astype(">u4").tobytes() for s in sets]
        order = sorted(range(len(sets)), key=keys.__getitem__)
        self.order = np.array(order, np.int64)
        self.tokens = max((int(s[-1]) for s in sets), default=-1) + 1
        parent, runs, ends = [-1], [np.zeros(0, np.int64)], [[]]
        path = [0]  # nodes from the root to the last set
        depth = [0]  # tokens up to the end of each of them
        last = runs[0]
        for k in order:
            s = sets[k]
            n = min(len(last), len(s))
            apart = np.flatnonzero(last[:n] != s[:n])
            shared = int(apart[0]) if len(apart) else n
            while depth[-1] > shared:
                node = path.pop()
                depth.pop()
                if depth[-1] < shared:
                    # The sets part inside this node's run: its start becomes a node of its own.
                    upper, keep = len(parent), shared - depth[-1]
                    parent.append(parent[node])
                    runs.append(runs[node][:keep])
                    ends.append([])
                    parent[node], runs[node] = upper, runs[node][keep:]
                    path.append(upper)
                    depth.append(shared)
            if shared < len(s):
                parent.append(path[-1])
                runs.append(s[shared:])
                ends.append([])
                path.append(len(parent) - 1)
                depth.append(len(s))
            ends[path[-1]].append(k)
            last = s
        self._flatten(parent, runs, ends, [len(s) for s in sets])
        self._marked = np.zeros(self.tokens + 1, np.int32)  # all zero between searches

    def _flatten(self, parent, runs, ends, sizes) -> None:
        children: list[list[int]] = [[] for _ in parent]
        for node in range(1, len(parent)):
            children[parent[node]].append(node)
        order = [0]
        for node in order:
            order.extend(children[node])
        number = {node: i for i, node in enumerate(order)}
        # Breadth-first numbers put the children of a node side by side.
        self.first = np.array([number[children[n][0]] if children[n] else 0 for n in order])
        self.count = np.array([len(children[n]) for n in order])
        self.parent = np.array([number[parent[n]] if n else 0 for n in order])
        self.length = np.array([len(runs[n]) for n in order])
        self.begin = np.cumsum(self.length) - self.length
        self.flat = np.concatenate([runs[n] for n in order])
        self.depth = self.length.copy()
        small = np.full(len(order), np.iinfo(np.int64).max)
        large = np.zeros(len(order), np.int64)
        self.ends = [ends[n] for n in order]
        self.has_end = np.array([bool(e) for e in self.ends])
        low, high = np.full(len(order), len(sizes)), np.zeros(len(order), np.int64)
        rank = np.empty(len(sizes), np.int64)
        rank[self.order] = np.arange(len(sizes))
        for i in range(1, len(order)):
            self.depth[i] += self.depth[self.parent[i]]
        for i in range(len(order) - 1, -1, -1):
            for k in self.ends[i]:
                small[i], large[i] = min(small[i], sizes[k]), max(large[i], sizes[k])
                low[i], high[i] = min(low[i], rank[k]), max(high[i], rank[k] + 1)
            if i:
                p = self.parent[i]
                small[p], large[p] = min(small[p], small[i]), max(large[p], large[i])
                low[p], high[p] = min(low[p], low[i]), max(high[p], high[i])
        self.small, self.large, self.low, self.high = small, large, low, high

    def similar(self, probe: np.ndarray, size: int, percent: int, wanted: np.ndarray | None = None) -> list[int]:
        """Sets with 100 * intersection >= percent * union, only among those `wanted` (true or false for each) if given.

        probe has the token numbers the tree knows in ascending order, size counts the probe's others too.  The walk goes
        level by level and carries the overlap of the shared starts.  It leaves a subtree when its set
        sizes do not fit, or when the rest of the probe or of its sets is too short to reach the
        overlap they need.
        """
        marked = self._marked
        marked[probe] = 1
        before = None if wanted is None else np.concatenate(([0], np.cumsum(wanted[self.order])))
        found: list[int] = []
        nodes, overlap = np.array([0]), np.array([0])
        while len(nodes):
            at_end = self.has_end[nodes]
            for node, both in zip(nodes[at_end].tolist(), overlap[at_end].tolist()):
                union = size + int(self.depth[node]) - both
                if 100 * both >= percent * union:
                    found += [k for k in self.ends[node] if wanted is None or wanted[k]]
            # Children of all nodes of this level.
            n = self.count[nodes]
            overlap = np.repeat(overlap, n)
            nodes = np.repeat(self.first[nodes] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            fits = (100 * self.large[nodes] >= percent * size) & (percent * self.small[nodes] <= 100 * size)
            if before is not None:
                fits &= before[self.high[nodes]] > before[self.low[nodes]]
            nodes, overlap = nodes[fits], overlap[fits]
            if not len(nodes):
                break
            run = self.length[nodes]
            stops = np.cumsum(run)
            tokens = self.flat[np.repeat(self.begin[nodes] - (stops - run), run) + np.arange(stops[-1])]
            overlap = overlap + np.add.reduceat(marked[tokens], stops - run, dtype=np.int64)
            # intersection >= percent * (both sizes) / (100 + percent)
            need = percent * (size + np.maximum(self.small[nodes], (percent * size + 99) // 100))
            rest = len(probe) - np.searchsorted(probe, tokens[stops - 1], side="right")  # probe tokens still to come
            left = np.minimum(rest, self.large[nodes] - self.depth[nodes])
            fits = (100 + percent) * (overlap + left) >= need
            nodes, overlap = nodes[fits], overlap[fits]
        marked[probe] = 0
        return found


class SetGroups:
    """Connected components of sets under a Jaccard limit, joined as links are found.

    Tokens are dealt by hash into parts, and each set keeps one byte for each part.  Two sets have at most as many
    unequal bytes as they have unequal tokens, so the bytes rule out nearly all sets before the tree is walked.
    Sets that already belong together are not compared again: a large group of near copies is compared with
    a few of its members and not pair by pair.
    """

    def __init__(self, sets: list[np.ndarray], percent: int):
        """sets: sorted distinct 64-bit token hashes, none empty."""
        tokens, counts = np.unique(np.concatenate(sets), return_counts=True) if sets else (np.zeros(0, np.uint64),) * 2
        # Frequent tokens come first, so similar sets share long starts.
        self.known, self.number = tokens, np.empty(len(tokens), np.int64)
        self.number[np.argsort(-counts.astype(np.int64), kind="stable")] = np.arange(len(tokens))
        self.percent = percent
        self.sets = [np.sort(self.number[np.searchsorted(tokens, s)]) for s in sets]
        self.trie = SetTrie(self.sets)
        self.labels = np.arange(len(sets))
        self.sizes = np.array([len(s) for s in sets], np.int64)
        # Twice as many parts as similar sets can differ in: about half of them are then equal.
        self.parts = 4 * int(self.sizes.max(initial=0)) * (100 - percent) // (100 + percent) + 8
        self.bytes = np.stack([self._part_bytes(s) for s in sets], axis=1) if sets else np.zeros((self.parts, 0), np.uint8)

    def _part_bytes(self, tokens: np.ndarray) -> np.ndarray:
        part = (tokens >> np.uint64(32)) * np.uint64(self.parts) >> np.uint64(32)
        return np.bincount(part.astype(np.int64), tokens & np.uint64(0xFF), self.parts).astype(np.int64).astype(np.uint8)

    def _near(self, parts: np.ndarray, size: int) -> np.ndarray:
        """Whether each set may be similar to one with these bytes and this size."""
        apart = np.zeros(len(self.sets), np.int64)
        for i in range(0, self.parts, 255):  # so many that a byte holds their number
            apart += (self.bytes[i:i + 255] != parts[i:i + 255, None]).view(np.uint8).sum(axis=0, dtype=np.uint8)
        return (100 + self.percent) * apart <= (100 - self.percent) * (size + self.sizes)

    def _join(self, members: list[int]) -> None:
        old = np.unique(self.labels[members])
        if len(old) > 1:
            self.labels[np.isin(self.labels, old)] = old[0]

    def link_members(self) -> None:
        """Compare all sets with each other."""
        for k, s in enumerate(self.sets):
            near = self._near(self.bytes[:, k], len(s)) & (self.labels != self.labels[k])
            if near.any():
                self._join([k, *self.trie.similar(s, len(s), self.percent, near)])

    def link_other(self, tokens: np.ndarray) -> int | None:
        """Join all sets similar to one from outside; one of them, or None."""
        near = self._near(self._part_bytes(tokens), len(tokens))
        if not near.any():
            return None
        at = np.searchsorted(self.known, tokens)
        at[at == len(self.known)] = 0
        found = self.trie.similar(np.sort(self.number[at[self.known[at] == tokens]]), len(tokens), self.percent, near)
        if found:
            self._join(found)
            return found[0]
        return None
