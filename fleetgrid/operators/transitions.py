"""Vehicle moves between hexagon cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgrid.functions.geocell import DEFAULT_RESOLUTION, cell_distance, geocell
from fleetgrid.operators.sequences import DEFAULT_CHUNK_S, with_previous
from fleetgrid.session import checkpoint_root

VEHICLE_KEYS = ["operator", "number"]


def position_cells(positions: DataFrame, resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    """(seq, operator, number, event_time, geocell) of every position row."""
    return positions.select(
        "seq", "event_time",
        F.col("vehicle.operator").alias("operator"),
        F.col("vehicle.number").alias("number"),
        geocell("latitude", "longitude", resolution).alias("geocell"))


def cell_changes(positions: DataFrame, resolution: int = DEFAULT_RESOLUTION,
                 chunk_s: int = DEFAULT_CHUNK_S, materialize: bool = True) -> DataFrame:
    """Consecutive positions of a vehicle, in (event_time, seq) order, whose cells differ.

    Identical repeated rows never change the cell, so they need no removal here.
    With `materialize`, the narrow per-row cell table is written once to the
    shared checkpoint folder, since the previous-row lookup reads it twice and
    the cell function should not run twice per row.
    Columns: seq, operator, number, event_time, from_cell, to_cell, distance.
    """
    cells = position_cells(positions, resolution)
    if materialize:
        checkpoint_root(positions.sparkSession)
        cells = cells.checkpoint(eager=True)
    paired = with_previous(cells, VEHICLE_KEYS, "event_time", "seq", "geocell", "from_cell", chunk_s)
    changed = paired.filter(F.col("from_cell").isNotNull() & (F.col("from_cell") != F.col("geocell")))
    return changed.select("seq", "operator", "number", "event_time", "from_cell",
                          F.col("geocell").alias("to_cell"),
                          cell_distance("from_cell", "geocell").alias("distance"))


def cell_transitions(positions: DataFrame, resolution: int = DEFAULT_RESOLUTION,
                     chunk_s: int = DEFAULT_CHUNK_S) -> DataFrame:
    """Moves into an adjacent cell (grid distance 1), at the second position."""
    return (cell_changes(positions, resolution, chunk_s)
            .filter(F.col("distance") == 1)
            .dropDuplicates(["seq"])
            .select("seq", "operator", "number", "event_time", "from_cell", "to_cell"))


def transition_distances(positions: DataFrame, resolution: int = DEFAULT_RESOLUTION,
                         chunk_s: int = DEFAULT_CHUNK_S) -> DataFrame:
    return (cell_changes(positions, resolution, chunk_s)
            .dropDuplicates(["seq"])
            .select("seq", "from_cell", "to_cell", "distance"))
