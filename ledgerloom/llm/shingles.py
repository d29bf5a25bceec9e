"""Word shingle sets, their bitmap signatures, and pairwise set comparison within a tile."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from ledgerloom.llm.components import UnionFind
from ledgerloom.llm.words import position_weights, hash_ngrams, hash_words

_HASH_BITS, _LENGTH_RANKS = 58, 64
_COMPARISON_BATCH_WORDS = 1 << 18

# Minimum bits per shingle. Narrow signatures are cheap to shuffle and prune unrelated pairs; wide ones also prune
# pairs just below the threshold.
NARROW, WIDE = 1, 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their `shingle_words`-word shingle sets is at least `percent`."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must lie above 0 and up to 100"
            )

    @cached_property
    def _weights(self) -> np.ndarray:
        return position_weights(self.shingle_words)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle fingerprints. A text shorter than a shingle counts as one shingle.

        The high bits of a fingerprint sort longer shingles first, because long words tend to be rare.
        """
        words = text.lower().split()
        if not words:
            return np.empty(0, np.int64)
        weights = self._weights[: len(words)]
        lengths = np.correlate(
            np.fromiter(map(len, words), np.int64, len(words)), np.ones_like(weights)
        )
        length_ranks = _LENGTH_RANKS // 2 - np.minimum(lengths, _LENGTH_RANKS)
        fingerprints = np.sort(
            (length_ranks << _HASH_BITS)
            | (hash_ngrams(hash_words(words), weights) & (2**_HASH_BITS - 1))
        )
        return fingerprints[
            np.concatenate([[True], fingerprints[1:] != fingerprints[:-1]])
        ]

    def prefix_length(self, size: int) -> int:
        """Return the prefix length for prefix filtering.

        It is 25% more than the number of shingles a matching set can lack, so some prefix shingles must be shared.
        """
        return min(size, size * (100 - self.percent) // 80 + 1)

    def covers(self, overlap, size):
        """Check if the overlap meets the threshold against the smallest possible set. Accepts numbers or columns."""
        return 100 * overlap >= self.percent * size

    def is_enough(self, overlap, summed_sizes):
        """Check if two sets with this overlap meet the Jaccard threshold. Accepts numbers, arrays or columns."""
        return (100 + self.percent) * overlap >= self.percent * summed_sizes


def build_bitmap(shingles: np.ndarray, bits_per_shingle: int) -> bytes:
    """Build a signature in which each shingle flips one bit. Its width is a power of two that grows with the set.

    Shared shingles cancel out, so the Hamming distance is a lower bound on the size of the sets' symmetric difference.
    """
    width = max(64, 1 << (bits_per_shingle * len(shingles)).bit_length())
    return np.packbits(
        np.bincount(shingles & (width - 1), minlength=width) & 1
    ).tobytes()


def _fold_bitmaps(bitmaps: Sequence[bytes]) -> np.ndarray:
    """XOR-fold the signatures to the width of the narrowest and stack them as matrix rows."""
    n_words = min(map(len, bitmaps)) // 8
    return np.stack(
        [
            np.bitwise_xor.reduce(np.frombuffer(bitmap, np.uint64).reshape(-1, n_words))
            for bitmap in bitmaps
        ]
    )


def find_candidate_pairs(
    tile: Mapping[str, np.ndarray], similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs in a tile whose overlap upper bounds meet the threshold, ordered by Hamming distance.

    A pair is a `left` and a `right` row in ascending `component` order, at least one of which is a `host`. The overlap
    is bounded by each row's `reach` and by the Hamming distance between their signatures.
    """
    size = tile["size"]
    reach = tile["reach"]
    host = tile["host"]
    component = tile["component"]
    is_eligible = (
        tile["left"][:, None]
        & tile["right"]
        & (component[:, None] < component)
        & (host[:, None] | host)
    )
    left, right = np.nonzero(
        is_eligible
        & similarity.is_enough(np.minimum(reach[:, None], reach), size[:, None] + size)
    )
    if not len(left):
        return left, right
    signatures = _fold_bitmaps(tile["bitmap"])
    distances = np.empty(len(left), np.int64)
    batch_size = max(1, _COMPARISON_BATCH_WORDS // signatures.shape[1])
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        distances[batch] = np.bitwise_count(
            signatures[left[batch]] ^ signatures[right[batch]]
        ).sum(axis=1)
    summed_sizes = size[left] + size[right]
    candidates = np.flatnonzero(
        similarity.is_enough((summed_sizes - distances) // 2, summed_sizes)
    )
    candidates = candidates[np.argsort(distances[candidates], kind="stable")]
    return left[candidates], right[candidates]


def find_spanning_edges(
    tile: Mapping[str, np.ndarray], similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield `doc_id` pairs forming a spanning forest of the tile's similarity graph, verified by exact intersection."""
    forest = UnionFind()
    components = tile["component"].tolist()
    shingle_sets = list(map(similarity.shingles, tile["text"]))
    tile_with_bitmaps = {
        **tile,
        "bitmap": [build_bitmap(shingles, WIDE) for shingles in shingle_sets],
    }
    for left, right in zip(
        *(
            indices.tolist()
            for indices in find_candidate_pairs(tile_with_bitmaps, similarity)
        )
    ):
        if forest.find(components[left]) == forest.find(components[right]):
            continue
        left_set = shingle_sets[left]
        right_set = shingle_sets[right]
        overlap = np.count_nonzero(
            right_set.take(np.searchsorted(right_set, left_set), mode="clip")
            == left_set
        )
        if similarity.is_enough(overlap, len(left_set) + len(right_set)):
            forest.unite(components[left], components[right])
            yield tile["doc_id"][left], tile["doc_id"][right]
