"""Least-squares network adjustment: estimate node values from measured differences between nodes.

The normal equations are solved by distributed conjugate gradients with a block Jacobi preconditioner, where each block
is solved exactly in one task. Blocks follow the connected components, so most networks converge in one iteration; only
a component too large for one block takes more. The result is independent of block assignment and partitioning.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosift.operators.graph import connected_components
from aerosift.operators.ordering import with_group_row_number
from aerosift.storage.scratch import Workspace, materialize

_VARIABLE_KEY = ["node", "quantity"]


def adjust_network(
    links: DataFrame,
    value_columns: Sequence[str],
    prior_weight: float,
    tolerance: float = 1e-5,
    block_nodes: int = 50_000,
    max_steps: int = 2000,
) -> DataFrame:
    """Estimate ``value_columns`` for each ``node`` by weighted least squares on the differences in ``links``.

    ``links`` has ``node``, its ``zone``, ``other``, ``weight`` and, per value column, the measured node minus other.
    A link between two nodes appears in both directions; one with ``is_fixed`` connects to a fixed point whose values
    are zero. ``prior_weight`` regularises every node towards zero, which gives components without a fixed point a
    unique solution. Nodes in the same zone should be close in the network, which speeds up convergence.

    Every value is within ``tolerance`` of the exact solution. Raises ``ArithmeticError`` if the solver does not
    converge within ``max_steps``.
    """
    # The matrix is diagonally dominant by prior_weight, so the error is bounded by max residual / prior_weight.
    allowed_residual = tolerance * prior_weight
    with Workspace(links.sparkSession) as work:
        links = work.store(links)
        free_links = links.where("NOT is_fixed").select("node", "other", "weight")
        rhs_columns = (
            F.sum(F.col("weight") * F.col(name)).alias(name) for name in value_columns
        )
        diagonal = (F.sum("weight") + prior_weight).alias("diagonal")
        nodes = links.groupBy("node").agg(
            F.min("zone").alias("zone"), diagonal, *rhs_columns
        )
        nodes = work.store(_assign_blocks(nodes, free_links, block_nodes))
        blocks = nodes.select("node", "block")
        couplings = work.store(
            free_links.join(blocks, "node").join(
                blocks.toDF("other", "other_block"), "other"
            )
        )

        equations = nodes.unpivot(
            ["node", "block", "diagonal"], list(value_columns), "quantity", "right"
        )
        solution = _solve_distributed_cg(
            equations, couplings, allowed_residual / 2, max_steps, work
        )
        residuals = _with_weighted_neighbour_sum(solution, couplings, "x").selectExpr(
            "abs(right - diagonal * x + pull) AS residual"
        )
        if not residuals.where(F.col("residual") > allowed_residual).isEmpty():
            raise ArithmeticError(
                f"the network did not settle to within {tolerance} in {max_steps} steps"
            )
        return materialize(
            solution.groupBy("node")
            .pivot("quantity", list(value_columns))
            .agg(F.first("x"))
        )


def _assign_blocks(nodes: DataFrame, links: DataFrame, block_nodes: int) -> DataFrame:
    """Split each component into chunks of at most ``block_nodes`` nodes and hash the chunks into blocks."""
    components = connected_components(links.select("node", "other"))
    labelled = nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    ranked = with_group_row_number(labelled, ["component"], ["zone", "node"], "rank")
    n_buckets = (
        ranked.count() // block_nodes
        + nodes.sparkSession.sparkContext.defaultParallelism
    )
    block = F.expr(
        f"(rank - 1) div {block_nodes} * {n_buckets} + pmod(xxhash64(component), {n_buckets})"
    )
    return ranked.select(*nodes.columns, block.alias("block"))


def _with_weighted_neighbour_sum(
    state: DataFrame, couplings: DataFrame, column: str
) -> DataFrame:
    """Add ``pull``, the weighted sum of ``column`` over each node's neighbours in ``couplings``."""
    neighbours = state.selectExpr("node AS other", "quantity", f"{column} AS value")
    sums = (
        couplings.join(neighbours, "other")
        .groupBy(_VARIABLE_KEY)
        .agg(F.expr("sum(weight * value) AS pull"))
    )
    return state.join(sums, _VARIABLE_KEY, "left").withColumn(
        "pull", F.coalesce("pull", F.lit(0.0))
    )


def _solve_distributed_cg(
    equations: DataFrame,
    couplings: DataFrame,
    tolerance: float,
    max_steps: int,
    work: Workspace,
) -> DataFrame:
    """Add the solution ``x``, using Chronopoulos and Gear's (1989) CG variant with one global reduction per step."""
    intra_block = couplings.where("block = other_block")
    cross_block = couplings.where("block != other_block")
    state = equations.selectExpr(
        "*", "0D AS x", "right AS residual", "0D AS direction", "0D AS pushed"
    )
    columns = state.columns
    schema = state.withColumn("hint", F.lit(None).cast("double")).schema
    previous_rho = alpha = float("inf")
    stored = None
    for _ in range(max_steps):
        blocks = state.groupBy("block").cogroup(
            intra_block.drop("block").groupBy("other_block")
        )
        preconditioned = work.store(blocks.applyInPandas(_solve_block, schema))
        # The block-diagonal matrix times `hint` equals the residual exactly, so only cross-block links need applying.
        previous = stored
        stored = work.store(
            _with_weighted_neighbour_sum(preconditioned, cross_block, "hint")
        )
        work.discard(previous, preconditioned)
        rho, curvature = stored.selectExpr(
            "sum(hint * residual)", "sum(hint * (residual - pull))"
        ).first()
        if not rho:
            return stored.select(columns)
        beta = rho / previous_rho
        previous_rho = rho
        alpha = rho / (curvature - beta * rho / alpha)
        direction_updates = {"direction": F.col("hint") + beta * F.col("direction")}
        direction_updates["pushed"] = (
            F.col("residual") - F.col("pull") + beta * F.col("pushed")
        )
        solution_updates = {"x": F.col("x") + alpha * F.col("direction")}
        solution_updates["residual"] = F.col("residual") - alpha * F.col("pushed")
        state = (
            stored.withColumns(direction_updates)
            .withColumns(solution_updates)
            .select(columns)
        )
        if state.where(F.abs("residual").between(tolerance, float("inf"))).isEmpty():
            break
    return state


def _solve_block(state: pd.DataFrame, links: pd.DataFrame) -> pd.DataFrame:
    """Add ``hint``, the preconditioned residual, by solving the block with all other nodes held fixed."""
    solutions = []
    for _, group in state.groupby("quantity"):
        row, column = (
            pd.Index(group["node"]).get_indexer(links[endpoint])
            for endpoint in ("node", "other")
        )
        system = group["diagonal"].to_numpy(), row, column, links["weight"].to_numpy()
        solutions.append(
            group.assign(hint=_solve_local_cg(*system, group["residual"].to_numpy()))
        )
    return pd.concat(solutions)


def _solve_local_cg(
    diagonal: np.ndarray,
    row: np.ndarray,
    column: np.ndarray,
    weight: np.ndarray,
    rhs: np.ndarray,
) -> np.ndarray:
    """Solve ``A x = rhs``, where ``A`` has the given diagonal and ``-weight`` at each (row, column)."""
    x, residual = np.zeros_like(rhs), rhs.copy()
    direction = residual / diagonal
    rho = initial_rho = residual @ direction
    while rho > 1e-26 * initial_rho:
        matvec = diagonal * direction - np.bincount(
            row, weight * direction[column], len(x)
        )
        alpha = rho / (direction @ matvec)
        x += alpha * direction
        residual -= alpha * matvec
        rho, previous_rho = residual @ (residual / diagonal), rho
        direction = residual / diagonal + rho / previous_rho * direction
    return x
