"""Point-in-polygon tests as Spark higher-order-function expressions.

Polygons are ``array<array<array<array<double>>>>``: parts, rings, vertices,
[lon, lat].  The first ring of a part is its outer boundary; later rings are
holes.  A point is inside a part when a horizontal ray from it crosses the
outer ring an odd number of times, crosses every hole an even number of times,
and the point lies on no edge of any ring.  Crossings use the half-open rule
``(y1 > y) != (y2 > y)`` and a cross-product sign test, so there is no division.
"""

from __future__ import annotations

# Point columns referenced from inside the lambda functions.
PX = "_px"
PY = "_py"

EDGE_STRUCT = "struct<x1:double,y1:double,x2:double,y2:double>"


def ring_edges_sql(ring: str) -> str:
    """Edges of ring ``ring`` (array of [lon, lat]) as structs; the ring is walked
    cyclically, so an unclosed ring is closed and a closed one adds a
    zero-length edge, which changes neither test."""
    return (f"transform(filter(sequence(0, size({ring}) - 1), i -> size({ring}) >= 2), "
            f"i -> named_struct('x1', get(get({ring}, i), 0), 'y1', get(get({ring}, i), 1), "
            f"'x2', get(get({ring}, (i + 1) % size({ring})), 0), "
            f"'y2', get(get({ring}, (i + 1) % size({ring})), 1)))")


def _on_edge(e: str) -> str:
    return (f"(({PX} - {e}.x1) * ({e}.y2 - {e}.y1) = ({PY} - {e}.y1) * ({e}.x2 - {e}.x1) "
            f"AND {PX} BETWEEN least({e}.x1, {e}.x2) AND greatest({e}.x1, {e}.x2) "
            f"AND {PY} BETWEEN least({e}.y1, {e}.y2) AND greatest({e}.y1, {e}.y2))")


def _crosses(e: str) -> str:
    return (f"(({e}.y1 > {PY}) != ({e}.y2 > {PY}) AND CASE WHEN {e}.y2 > {e}.y1 "
            f"THEN ({PX} - {e}.x1) * ({e}.y2 - {e}.y1) < ({PY} - {e}.y1) * ({e}.x2 - {e}.x1) "
            f"ELSE ({PX} - {e}.x1) * ({e}.y2 - {e}.y1) > ({PY} - {e}.y1) * ({e}.x2 - {e}.x1) END)")


def inside_part_sql(p: str) -> str:
    """Strictly inside part ``p`` (struct with bbox, ``outer`` edges, ``holes`` edge lists)."""
    return (f"({PX} >= {p}.xmin AND {PX} <= {p}.xmax AND {PY} >= {p}.ymin AND {PY} <= {p}.ymax "
            f"AND NOT exists({p}.outer, e -> {_on_edge('e')}) "
            f"AND NOT exists({p}.holes, h -> exists(h, e -> {_on_edge('e')})) "
            f"AND size(filter({p}.outer, e -> {_crosses('e')})) % 2 = 1 "
            f"AND NOT exists({p}.holes, h -> size(filter(h, e -> {_crosses('e')})) % 2 = 1))")


def containing_counties_sql(counties: str) -> str:
    """fips of every county in ``counties`` (array of struct<fips, parts>) whose
    parts strictly contain the point (PX, PY); each county at most once."""
    return (f"transform(filter({counties}, c -> exists(c.parts, p -> {inside_part_sql('p')})), "
            f"c -> c.fips)")
