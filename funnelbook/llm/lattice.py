"""Locality-sensitive hashing with the E8 lattice (Jégou, Amsaleg, Schmid and Gros, 2008)."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np

# The 240 shortest vectors of E8: the offsets from a cell to the neighbours that share a face with it.
ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if root.count(0) == 6]
    + [root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0]
)

# Approximate inverse collision probability of two unrelated vectors in one lattice, at the default width.
_CELLS_PER_LATTICE = 100
_TRIAL_TABLES = 2_000
# Approximate cost of verifying one false-positive pair, measured in hash keys.
_KEYS_PER_PAIR = 8
# Pairs within this multiple of the distance threshold collide in any index that finds the true matches.
_NEAR_MISS_FACTOR = 1.5
_TABLES_WORTH_ADDING = 128


def _nearest_even_point(points: np.ndarray) -> np.ndarray:
    """Round to integers; if their sum is odd, round the coordinate with the largest error the other way."""
    rounded = np.rint(points)
    errors = points - rounded
    is_max_error = np.arange(8) == np.abs(errors).argmax(axis=-1)[..., None]
    return rounded + is_max_error * (
        rounded.sum(axis=-1, keepdims=True) % 2
    ) * np.where(errors < 0, -1, 1)


def nearest_e8_point(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point along the last axis, which must have length 8 (Conway and Sloane, 1982)."""
    integer = _nearest_even_point(points)
    half_integer = _nearest_even_point(points - 0.5) + 0.5
    use_integer = ((points - integer) ** 2).sum(axis=-1) <= (
        (points - half_integer) ** 2
    ).sum(axis=-1)
    return np.where(use_integer[..., None], integer, half_integer)


@dataclass(frozen=True)
class LatticeIndex:
    """Hash tables whose cells are products of E8 cells in a random projection of the unit sphere.

    Attributes:
        lattices: Number of 8-dimensional projections per table.
        width: Cell width, in standard deviations of a projected coordinate.
        probes: Number of nearest neighbouring cells to probe per vector in each table.
    """

    tables: int
    lattices: int
    width: float = 2.0
    probes: int = 8
    seed: int = 0

    @classmethod
    def sized_for(
        cls,
        num_vectors: int,
        threshold: float,
        cosines: Sequence[float] = (),
        recall: float = 0.99,
    ) -> "LatticeIndex":
        """Choose enough lattices to separate unrelated vectors, and enough tables for ``recall`` at the threshold.

        Args:
            cosines: Cosine similarities of sampled pairs. Vectors with a common direction are skewed into a few cells,
                so lattices are added while the savings in candidate pairs outweigh the cost of the extra tables.
        """
        lattices = max(math.ceil(math.log(num_vectors + 1, _CELLS_PER_LATTICE)), 3)
        if not (index := cls._with_recall(lattices, threshold, recall)):
            raise ValueError(
                f"a cosine of {threshold} is too low for lattice hashing of {num_vectors} vectors"
            )
        pair_counts, edges = np.histogram(
            cosines, 200, (-1, max(1 - _NEAR_MISS_FACTOR**2 * (1 - threshold), 0))
        )
        p_same_cell = cls(_TRIAL_TABLES, 1, probes=0).meeting_chances(
            (edges[1:] + edges[:-1])[pair_counts > 0] / 2
        )

        def estimate_cost(candidate: LatticeIndex) -> float:
            p_collision = (
                1
                - (
                    1
                    - np.minimum(
                        (candidate.probes + 1) * p_same_cell**candidate.lattices, 1
                    )
                )
                ** candidate.tables
            )
            collisions_per_vector = (
                num_vectors
                * (p_collision @ pair_counts[pair_counts > 0])
                / max(len(cosines), 1)
            )
            return (
                candidate.tables * (candidate.probes + 1)
                + _KEYS_PER_PAIR * collisions_per_vector / 2
            )

        while finer_index := cls._with_recall(index.lattices + 1, threshold, recall):
            if (
                finer_index.tables > _TABLES_WORTH_ADDING
                or estimate_cost(finer_index) > estimate_cost(index) - 1
            ):
                break
            index = finer_index
        return index

    @classmethod
    def _with_recall(
        cls, lattices: int, threshold: float, recall: float
    ) -> "LatticeIndex | None":
        [p_collision] = cls(_TRIAL_TABLES, lattices).meeting_chances(
            np.array([threshold])
        )
        return (
            cls(
                (
                    math.ceil(math.log(1 - recall, 1 - p_collision))
                    if p_collision < 1
                    else 1
                ),
                lattices,
            )
            if p_collision
            else None
        )

    def meeting_chances(self, cosines: np.ndarray) -> np.ndarray:
        """Estimate the per-table collision probability for each cosine; it depends only on the angle of the pair."""
        cells = self.cells(np.array([[1, *cosines], [0, *np.sqrt(1 - cosines**2)]]).T)
        reference, others = cells[:1], cells[1:]
        return (
            ((reference == others[:, :, :1]) | (others == reference[:, :, :1]))
            .any(axis=2)
            .mean(axis=1)
        )

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return hash keys per unit vector and table: the vector's own cell first, then its probed cells."""
        return self.hasher(unit_vectors.shape[1])(unit_vectors)

    def hasher(self, dimensions: int) -> Callable[[np.ndarray], np.ndarray]:
        """Sample projections for the given dimensionality and return a function that computes :meth:`cells`."""
        rng = np.random.default_rng([self.seed, dimensions])
        shape = (self.tables, self.lattices, 8)
        projection = rng.normal(size=(dimensions, *shape)) / self.width
        shift = rng.uniform(0, 2, shape)
        # Keys are linear in the lattice point, so a neighbour's key is the cell's key plus a root's key.
        multipliers = rng.integers(-(2**63), 2**63, shape)
        table_keys = rng.integers(2**63, size=self.tables)
        root_keys = (multipliers @ (2 * ROOTS.T).astype(np.int64)).reshape(
            self.tables, -1
        )

        def hash_vectors(unit_vectors: np.ndarray) -> np.ndarray:
            points = np.tensordot(unit_vectors, projection, 1) + shift
            nearest = nearest_e8_point(points)
            cell_keys = (
                ((2 * nearest).astype(np.int64) * multipliers).sum(axis=(2, 3))
                + table_keys
            )[:, :, None]
            if not self.probes:
                return cell_keys
            probe_scores = ((nearest - points).reshape(-1, 8) @ ROOTS.T).reshape(
                len(unit_vectors), self.tables, -1
            )
            closest = np.argpartition(probe_scores, self.probes, axis=2)[
                :, :, : self.probes
            ]
            return np.concatenate(
                [
                    cell_keys,
                    cell_keys + root_keys[np.arange(self.tables)[:, None], closest],
                ],
                axis=2,
            )

        return hash_vectors
