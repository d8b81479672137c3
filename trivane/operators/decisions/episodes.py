"""Expected episode outcomes on floor grids, computed by propagating the start distribution over the cells.

An agent moves one cell per action, so probability mass that starts in a tile stays within its halo of H cells for H
actions. A grid that fits in one tile is rolled out to completion in the first pass. A larger one takes one pass per H
actions, and each pass processes only the tiles that the agent may occupy at that point, regardless of grid size.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trivane.functions.stencil import OUTCOMES, play_tiles
from trivane.operators.decisions.grid import CELL
from trivane.operators.decisions.tiles import (
    Tiling,
    bundled,
    fits_one_tile,
    tile_copies,
    tile_of,
)
from trivane.operators.relational import grouped_total, with_group_aggregates
from trivane.session import materialize
from trivane.sources.progress import StateTable

_UNDER_WAY, _TOTALS = "under_way", "totals"
_TILE_KEYS = ["grid_id", "tile_x", "tile_y"]
_ROLLOUT_SCHEMA = ", ".join(
    [
        "grid_id bigint, x bigint, y bigint, chance double",
        *(f"{name} double" for name in OUTCOMES),
    ]
)


def expected_outcomes(
    cells: DataFrame, noise: float, max_actions: int, tiling: Tiling
) -> DataFrame:
    """Compute the expected ``OUTCOMES`` of every grid that has a start cell.

    ``cells`` must include the policy action (``arrow``) and the start probability (``chance``).
    """
    return_bound = (
        F.max(F.greatest(F.abs("reward"), F.abs("exit_reward"), F.lit(1.0)))
        * max_actions
    )
    cells = with_group_aggregates(
        cells, ["grid_id"], alone=fits_one_tile(tiling), stake=return_bound
    )
    tiled_cells = materialize(
        tile_copies(
            cells.withColumn("variant_no", F.lit(0)).fillna({"reward": 0.0}), tiling
        )
    )
    table = StateTable(
        cells.sparkSession,
        None,
        F.when(F.col("chance") > 0, _UNDER_WAY).otherwise(_TOTALS),
    )
    tiles = tiled_cells.withColumn("chance", F.col("chance") * F.col("own").cast("int"))
    cell_count = tiled_cells.count()
    for actions_taken in range(0, max_actions, tiling.halo):
        rollout = _roll_out_tiles(
            bundled(tiles, cell_count), noise, max_actions - actions_taken, tiling.halo
        )
        table.commit(
            table.draft(rollout), [_UNDER_WAY], actions=actions_taken + tiling.halo
        )
        if _UNDER_WAY not in table.parts:
            break
        tile_coords = {f"tile_{axis}": tile_of(F.col(axis), tiling) for axis in "xy"}
        active_cells = table.read([_UNDER_WAY]).withColumns(tile_coords)
        active_tiles = materialize(active_cells.select(*_TILE_KEYS).distinct())
        cell_probs = grouped_total(active_cells, [*CELL, *tile_coords], ["chance"])
        tiles = (
            tiled_cells.filter(~F.col("alone"))
            .drop("chance")
            .join(active_tiles, _TILE_KEYS, "left_semi")
        )
        tiles = tiles.join(cell_probs, [*CELL, *tile_coords], "left").fillna(
            {"chance": 0.0}
        )
        cell_count = active_tiles.count() * (tiling.size + 2 * tiling.halo) ** 2
    return grouped_total(table.read([_TOTALS]), ["grid_id"], OUTCOMES)


def _roll_out_tiles(
    tiles: DataFrame, noise: float, remaining_actions: int, halo: int
) -> DataFrame:
    def roll_out_bundle(bundle: pa.Table) -> pa.Table:
        return play_tiles(bundle, noise, remaining_actions, halo)

    return tiles.groupBy("bundle").applyInArrow(roll_out_bundle, _ROLLOUT_SCHEMA)
