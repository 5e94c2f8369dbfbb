"""Byte-pair encoding (BPE) merges in near-linear time in the length of a pre-token.

Tokens form a doubly linked list. Each mergeable adjacent pair is queued in the bucket for its rank, and a
hierarchical bitmap over the buckets gives the lowest non-empty rank by find-first-set. Deletion is lazy:
entries invalidated by a merge stay in the queue and are skipped when popped.
"""

from collections.abc import Mapping, Sequence
from heapq import heappop, heappush
from itertools import accumulate, pairwise


class RankQueue:
    """A bucket priority queue of positions keyed by rank. ``lowest`` is the lowest queued rank, or None if empty."""

    def __init__(self, rank_count: int):
        self.lowest: int | None = None
        self._buckets: dict[int, list[int]] = {}
        # Bits in level 0 mark non-empty buckets; bits in higher levels mark non-zero 64-bit words in the level below.
        self._levels = [[0] * (rank_count // 64 + 1)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * (len(self._levels[-1]) // 64 + 1))

    def push(self, rank: int, position: int) -> None:
        if rank in self._buckets:
            heappush(self._buckets[rank], position)
            return
        self._buckets[rank] = [position]
        if self.lowest is None or rank < self.lowest:
            self.lowest = rank
        for depth, level in enumerate(self._levels):
            word_index, bit = divmod(rank >> 6 * depth, 64)
            level[word_index] |= 1 << bit

    def pop(self) -> int:
        """Remove and return the leftmost position with the lowest rank."""
        bucket = self._buckets[self.lowest]
        if len(bucket) == 1:
            self._close_lowest()
        return heappop(bucket)

    def _close_lowest(self) -> None:
        del self._buckets[self.lowest]
        for depth, level in enumerate(self._levels):
            word_index, bit = divmod(self.lowest >> 6 * depth, 64)
            level[word_index] ^= 1 << bit
            if level[word_index]:
                for bitmap in self._levels[depth::-1]:
                    word_index = (
                        64 * word_index
                        + (bitmap[word_index] & -bitmap[word_index]).bit_length()
                        - 1
                    )
                self.lowest = word_index
                return
        self.lowest = None


def merge_pairs(
    pre_tokens: Sequence[bytes],
    ranks: Mapping[bytes, int],
    token_lengths: Sequence[int],
) -> list[int]:
    """Encode pre-tokens as a flat list of token ids, merging the lowest rank first and the leftmost pair on ties.

    A pre-token already in the vocabulary is emitted as one token. ``token_lengths`` gives the byte length for
    each rank. Pre-tokens share one queue, but merges never cross their boundaries.
    """
    text = b"".join(pre_tokens)
    queue = RankQueue(len(token_lengths))
    # Tokens are indexed by start offset. ``ends`` is 0 for a merged-away token; ``prev`` is -1 at a pre-token's start.
    ends = list(range(1, len(text) + 2))
    prev = list(range(-1, len(text)))
    for span_start, span_end in pairwise(accumulate(map(len, pre_tokens), initial=0)):
        prev[span_start] = prev[span_end] = -1
        if text[span_start:span_end] in ranks:
            ends[span_start:span_end] = [span_end] + [0] * (span_end - span_start - 1)
            continue
        for start in range(span_start, span_end - 1):
            if (rank := ranks.get(text[start : start + 2])) is not None:
                queue.push(rank, start)

    while queue.lowest is not None:
        length = token_lengths[queue.lowest]
        start = queue.pop()
        right_start, stop = ends[start], start + length
        if not right_start or ends[right_start] != stop:
            continue
        ends[start], ends[right_start] = stop, 0
        if prev[stop] >= 0:
            prev[stop] = start
            if (rank := ranks.get(text[start : ends[stop]])) is not None:
                queue.push(rank, start)
        if (
            prev[start] >= 0
            and (rank := ranks.get(text[prev[start] : stop])) is not None
        ):
            queue.push(rank, prev[start])
    return [ranks[text[start:stop]] for start, stop in enumerate(ends[:-1]) if stop]
