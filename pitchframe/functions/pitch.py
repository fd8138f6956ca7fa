"""Event codes and pitch geometry.

Coordinates range from 0 to 100 on both axes; the acting team attacks the goal at (100, 50).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import atan2, expr, floor, isnotnull, least, lit, sqrt, when

from pitchframe.functions.values import ColumnOrName, to_column

# Event typeId values.
PASS = 1
TACKLE = 2
FOUL = 3
MISS = 4
GOAL = 5
CARD = 6
SHOTS = (MISS, GOAL)
ACTIONS = (PASS, TACKLE, FOUL, MISS, GOAL)

# Outcome value of a successful event.
SUCCESS = 1

# Ids of the qualifiers that become columns of the clean event log.
QUALIFIER_IDS = {"endX": 1, "endY": 2, "bodyPart": 3, "card": 4}

METRES_PER_X, METRES_PER_Y = 1.05, 0.68
GOAL_WIDTH_METRES = 7.32
ZONES_X, ZONES_Y = 10, 5

_EVENT_COUNT_CONDITIONS = {
    "passes": f"typeId = {PASS}",
    "completedPasses": f"typeId = {PASS} AND outcome = {SUCCESS}",
    "tackles": f"typeId = {TACKLE}",
    "fouls": f"typeId = {FOUL}",
    "shots": f"typeId IN {SHOTS}",
    "goals": f"typeId = {GOAL}",
    "cards": f"typeId = {CARD}",
    "yellowCards": f"typeId = {CARD} AND card = 'yellow'",
    "redCards": f"typeId = {CARD} AND card = 'red'",
}


def event_count_aggs(*names: str) -> list[Column]:
    """Build event count aggregations by name, e.g. passes, completedPasses, shots or redCards."""
    return [
        expr(f"count_if({_EVENT_COUNT_CONDITIONS[name]}) AS {name}") for name in names
    ]


def on_pitch(coordinate: Column) -> Column:
    """Return the coordinate if it is in [0, 100], otherwise null."""
    return when(coordinate.between(0, 100), coordinate)


def distance_metres(
    x: ColumnOrName, y: ColumnOrName, end_x: ColumnOrName, end_y: ColumnOrName
) -> Column:
    """Return the Euclidean distance between two points, in metres."""
    dx = (to_column(end_x) - to_column(x)) * METRES_PER_X
    dy = (to_column(end_y) - to_column(y)) * METRES_PER_Y
    return sqrt(dx * dx + dy * dy)


def goal_distance(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the distance to the centre of the opponent's goal, in metres."""
    return distance_metres(x, y, lit(100.0), lit(50.0))


def goal_angle(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the angle between the goalposts as seen from a point, in radians."""
    dx = (100 - to_column(x)) * METRES_PER_X
    dy = (to_column(y) - 50) * METRES_PER_Y
    return atan2(
        dx * GOAL_WIDTH_METRES, dx * dx + dy * dy - (GOAL_WIDTH_METRES / 2) ** 2
    )


def zone_x(x: ColumnOrName) -> Column:
    """Return the zero-based x zone. Boundaries fall in the higher zone, and 100 in the last."""
    return _zone_index(to_column(x), ZONES_X)


def zone_y(y: ColumnOrName) -> Column:
    """Return the zero-based y zone."""
    return _zone_index(to_column(y), ZONES_Y)


def _zone_index(coordinate: Column, num_zones: int) -> Column:
    index = least(floor(coordinate / (100 / num_zones)), lit(num_zones - 1))
    return when(isnotnull(coordinate), index.cast("int"))
