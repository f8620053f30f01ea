"""Hexagon-cell columns for Spark, backed by Arrow-batched pandas UDFs.

The H3 arithmetic lives in `hexgrid` and runs once per Arrow batch, not per
row. Coordinates are narrowed to float32 before binning, so equal float
values always give equal cells.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetgrid.functions import hexgrid

DEFAULT_RESOLUTION = 9

BOUNDARY_TYPE = T.ArrayType(T.StructType([
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
]))


def _nullable(values: np.ndarray) -> pd.Series:
    s = pd.Series(values, dtype="Int64")
    return s.mask(s < 0)


@F.pandas_udf(T.LongType())
def _cell_udf(lat: pd.Series, lon: pd.Series, res: pd.Series) -> pd.Series:
    if len(lat) == 0:
        return pd.Series([], dtype="Int64")
    cells = hexgrid.latlng_to_cell(lat.to_numpy(dtype=np.float64, na_value=np.nan),
                                   lon.to_numpy(dtype=np.float64, na_value=np.nan), int(res.iloc[0]))
    return _nullable(cells)


@F.pandas_udf(T.IntegerType())
def _distance_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    if len(a) == 0:
        return pd.Series([], dtype="Int32")
    ok = (a.notna() & b.notna()).to_numpy()
    av = a.fillna(0).astype("int64").to_numpy()
    bv = b.fillna(0).astype("int64").to_numpy()
    out = np.full(len(a), -1, dtype=np.int64)
    if ok.any():
        out[ok] = hexgrid.grid_distance(av[ok], bv[ok])
    s = pd.Series(out, dtype="Int32")
    return s.mask(s < 0)


@F.pandas_udf(T.ArrayType(T.LongType()))
def _neighbours_udf(cell: pd.Series) -> pd.Series:
    cells = cell.fillna(0).astype("int64").to_numpy()
    ring = hexgrid.cell_neighbours(cells) if len(cells) else np.zeros((0, 6), dtype=np.int64)
    return pd.Series([sorted(set(r.tolist()) - {c}) for c, r in zip(cells.tolist(), ring)])


@F.pandas_udf(T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())]))
def _centre_udf(cell: pd.Series) -> pd.DataFrame:
    lat, lon = hexgrid.cell_to_latlng(cell.fillna(0).astype("int64").to_numpy())
    return pd.DataFrame({"lat": lat, "lon": lon})


@F.pandas_udf(BOUNDARY_TYPE)
def _boundary_udf(cell: pd.Series) -> pd.Series:
    verts = hexgrid.cell_to_boundary(cell.fillna(0).astype("int64").to_numpy())
    return pd.Series([[{"lat": float(a), "lon": float(b)} for a, b in v] for v in verts])


def _as_float32(c: Column) -> Column:
    return c.cast("float").cast("double")


def geocell(lat: Column | str, lon: Column | str, resolution: int = DEFAULT_RESOLUTION) -> Column:
    """H3 cell (LongType) of a point; coordinates are narrowed to float32 first."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    return _cell_udf(_as_float32(lat), _as_float32(lon), F.lit(resolution))


def cell_distance(a: Column | str, b: Column | str) -> Column:
    """Grid steps between two cells; null when undefined. 1 means adjacent."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return _distance_udf(a, b)


def cell_neighbours(cell: Column | str) -> Column:
    """The cells at grid distance 1, as an array."""
    return _neighbours_udf(F.col(cell) if isinstance(cell, str) else cell)


def cell_centre(cell: Column | str) -> Column:
    """Struct (lat, lon) of the cell centre in degrees."""
    return _centre_udf(F.col(cell) if isinstance(cell, str) else cell)


def cell_boundary(cell: Column | str) -> Column:
    """Array of (lat, lon) vertices, counter-clockwise from the grid's i-axis."""
    return _boundary_udf(F.col(cell) if isinstance(cell, str) else cell)


def cell_hex(cell: Column | str) -> Column:
    """Lower-case hexadecimal id without prefix, as the map front end expects."""
    return F.lower(F.hex(F.col(cell) if isinstance(cell, str) else cell))


def directed_edge(start: Column | str, end: Column | str, resolution: int = DEFAULT_RESOLUTION) -> Column:
    """Id of the edge from a cell to an adjacent one of the same orientation: the start cell with the way to go in it.

    A cell's last digit is its place in its parent, one of seven. Numbered along the lattice these
    places add up modulo 7, so the difference of two neighbours' places is the direction between them.
    """
    start, end = (F.col(c) if isinstance(c, str) else c for c in (start, end))
    places = F.array(*map(F.lit, [0, 2, 1, 3, 4, 6, 5] if resolution % 2 else range(7)))

    def place(digit: Column) -> Column:
        return F.get(places, digit.cast("int"))

    def last_digit(cell: Column) -> Column:
        return F.shiftright(cell, 3 * (15 - resolution)).bitwiseAND(F.lit(7))

    direction = place(F.pmod(place(last_digit(end)) - place(last_digit(start)), F.lit(7)))
    return start + F.lit(1 << 59) + direction.cast("long") * F.lit(1 << 56)
