"""Computes the probability that a random walk over weighted transitions is absorbed with a successful outcome.

Each iteration hash-partitions the states into blocks. A task eliminates all transitions within its block exactly
(Grassmann, Taksar and Heyman, 1985), and a self-join then composes each remaining transition with the next. An
iteration therefore at least doubles the number of steps a transition represents, regardless of the number of states,
and a graph that fits in one block is solved in the first iteration.

A transition (a row of ``moves``) has a ``source``, a ``target`` that is null on absorption, a ``weight``, and a
``gain``: the portion of the weight that ends in success.
"""

import math
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelbook.sources.workspace import materialize

BLOCK_STATES = 1000

_ROUNDING_TOLERANCE = 1e-12


def compute_absorption_probabilities(
    moves: DataFrame, block_size: int = BLOCK_STATES
) -> DataFrame:
    """Return each ``state`` and its success probability ``chance``, which is 0 for omitted states such as dead ends."""
    states = moves.select("source").distinct()
    num_blocks = max(math.ceil(states.count() / block_size), 1)
    previous = states.limit(0).withColumn("before", F.lit(0.0))
    for seed in count():
        merged = moves.groupBy("source", "target").agg(
            F.sum("weight").alias("weight"), F.sum("gain").alias("gain")
        )
        by_block = merged.groupBy(
            F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(num_blocks))
        )
        moves = materialize(
            by_block.applyInArrow(_solve_block_exits, merged.schema.toNullable())
        )
        absorbed = moves.filter("target IS NULL")
        has_grown = F.col("weight") - F.coalesce(
            "before", F.lit(-1)
        ) > _ROUNDING_TOLERANCE * F.col("weight")
        if (
            absorbed.join(previous, "source", "left")
            .filter(has_grown & (F.col("weight") < 1 - _ROUNDING_TOLERANCE))
            .isEmpty()
        ):
            return absorbed.selectExpr("source AS state", "least(gain, 1) AS chance")
        previous = absorbed.selectExpr("source", "weight AS before")
        moves = _square_transitions(moves)


def _square_transitions(moves: DataFrame) -> DataFrame:
    """Compose each transition with its target's outgoing transitions. A dead end absorbs the walk with no gain."""
    outgoing = moves.selectExpr(
        "source AS target", "target AS beyond", "weight AS share", "gain AS gain_share"
    )
    return moves.join(outgoing, "target", "left").selectExpr(
        "source",
        "beyond AS target",
        "weight * coalesce(share, 1) AS weight",
        "coalesce(weight * gain_share, gain) AS gain",
    )


def _solve_block_exits(moves: pa.Table) -> pa.Table:
    """Return each source's first-exit probabilities from the block, always including an absorbing transition."""
    states = pc.unique(moves["source"])
    all_states = pc.unique(
        pa.chunked_array([states, *moves["target"].drop_null().chunks])
    )
    size = len(states)
    failure_col = len(all_states)
    success_col = len(all_states) + 1
    sources = pc.index_in(moves["source"], all_states).to_numpy()
    targets = pc.index_in(moves["target"], all_states).fill_null(failure_col).to_numpy()
    matrix = np.zeros((size, success_col + 1))
    np.add.at(matrix, (sources, success_col), moves["gain"].to_numpy())
    np.add.at(
        matrix,
        (sources, targets),
        (moves["weight"].to_numpy() - moves["gain"].to_numpy()).clip(min=0),
    )

    for state in range(size):
        outgoing = matrix[state, state + 1 :]
        if not outgoing.any():
            matrix[state, failure_col] = 1
        outgoing /= outgoing.sum()
        matrix[state + 1 :, state + 1 :] += np.outer(
            matrix[state + 1 :, state], outgoing
        )
    for state in reversed(range(size)):
        matrix[state, size:] += (
            matrix[state, state + 1 : size] @ matrix[state + 1 :, size:]
        )

    rows, columns = np.nonzero(
        np.column_stack([matrix[:, size:failure_col], np.ones(size)])
    )
    columns += size
    gains = np.where(columns == failure_col, matrix[rows, success_col], 0)
    exits = all_states.take(pa.array(columns, mask=columns == failure_col))
    weights = matrix[rows, columns] + gains
    return pa.table(
        {"source": states.take(rows), "target": exits, "weight": weights, "gain": gains}
    )
