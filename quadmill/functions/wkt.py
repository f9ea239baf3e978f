"""Parse and validate well-known text (WKT) points, line strings and polygons, with x as longitude and y as latitude."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    forall,
    get,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
)

_NUMBER = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_POSITION = rf" *+{_NUMBER} ++{_NUMBER} *+"
_PATH = rf" *+\({_POSITION}(?:,{_POSITION})*+\) *+"
# Full-match regex for each supported geometry type. Keywords are case-insensitive.
SHAPE_PATTERNS = {
    "point": rf"(?i)\A *+point *+\({_POSITION}\) *+\z",
    "line": rf"(?i)\A *+linestring{_PATH}\z",
    "polygon": rf"(?i)\A *+polygon *+\({_PATH}(?:,{_PATH})*+\) *+\z",
}


def is_valid_coordinate(lon: Column, lat: Column) -> Column:
    return lon.between(-180, 180) & lat.between(-90, 90)


def shape_kind(wkt: Column) -> Column:
    """Classify WKT by syntax as ``point``, ``line`` or ``polygon``, returning null for anything else."""
    return coalesce(
        *(when(wkt.rlike(pattern), kind) for kind, pattern in SHAPE_PATTERNS.items())
    )


def parse_point(wkt: Column) -> Column:
    """Parse a syntactically valid WKT point into a struct of ``x`` and ``y``."""
    return _parse_position(substring_index(substring_index(wkt, "(", -1), ")", 1))


def parse_shape_paths(wkt: Column) -> Column:
    """Parse syntactically valid WKT into arrays of positions: one per ring for a polygon, otherwise a single array."""
    path_strings = regexp_extract_all(wkt, lit(r"\(([^()]*+)\)"), 1)
    return transform(
        path_strings, lambda text: transform(split(text, ","), _parse_position)
    )


def is_well_formed(kind: Column, paths: Column) -> Column:
    """Check that all positions are in range, lines have at least two, and rings are closed and have at least four."""

    def is_valid_path(path: Column) -> Column:
        is_closed_ring = (size(path) >= 4) & (get(path, 0) == get(path, size(path) - 1))
        has_valid_structure = when(kind == "polygon", is_closed_ring).otherwise(
            (kind == "point") | (size(path) >= 2)
        )
        return has_valid_structure & forall(
            path, lambda position: is_valid_coordinate(position["x"], position["y"])
        )

    return forall(paths, is_valid_path)


def _parse_position(text: Column) -> Column:
    x, y = (
        substring_index(trim(text), " ", side).try_cast("double") for side in (1, -1)
    )
    return struct(x.alias("x"), y.alias("y"))
