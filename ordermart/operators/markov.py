"""Stationary distribution of a Markov chain with random restarts, as in PageRank."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ordermart.operators.stacking import union_by_name


def compute_stationary_distribution(
    states: DataFrame, transitions: DataFrame, damping: float, tolerance: float = 1e-13
) -> DataFrame:
    """Compute the stationary probability (``share``) of each ``state``.

    ``transitions`` has the columns ``origin``, ``state`` and ``probability``. The chain restarts at a uniformly
    random state with probability ``1 - damping``, and always does so from a state with no outgoing transitions.
    Restarts contribute equally to every state, so it is enough to solve x = 1 + damping * P'x and normalize x
    to sum to 1. This is solved in driver memory, so the states must come from a bounded catalog, not a fact table.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie strictly between 0 and 1.")
    num_iterations = math.ceil(math.log(tolerance * (1 - damping), damping))
    chain = union_by_name(
        transitions.select("origin", "state", "probability"), states.select("state")
    )
    arrow_table = chain.toArrow().sort_by(
        [("state", "ascending"), ("origin", "ascending")]
    )
    states, transitions = (
        arrow_table.filter(pc.is_null(arrow_table["origin"]))["state"],
        arrow_table.drop_null(),
    )
    origins, targets = (
        pc.index_in(transitions[column], states).to_numpy()
        for column in ("origin", "state")
    )
    probabilities = transitions["probability"].to_numpy()
    weights = np.ones(len(states))
    for _ in range(num_iterations):
        weights = 1 + damping * np.bincount(
            targets, weights[origins] * probabilities, len(states)
        )
    return chain.sparkSession.createDataFrame(
        pa.table({"state": states, "share": weights / weights.sum()})
    )
