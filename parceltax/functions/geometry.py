"""Planar polygon geometry as Spark column expressions.

Spark has no WKT reader or ``st_contains``, so boundaries are parsed with
built-in string and JSON functions into nested arrays
(polygon -> ring -> vertex -> [lon, lat]) and points are tested with
higher-order functions.  Nothing here is a Python UDF.

Containment rule: a point is inside a polygon part when a ray towards +x
crosses that part's edges (outer ring and holes) an odd number of times and the
point lies on none of them.  Points on an edge or vertex are outside; a point
in a hole is outside that part.  A district contains a point when any of its
parts does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# polygon parts -> rings -> vertices -> (lon, lat)
PARTS_TYPE = "array<array<array<array<double>>>>"

_NUMBER = r"[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"


def wkt_json(wkt: Column) -> Column:
    """Rewrite WKT ``POLYGON`` / ``MULTIPOLYGON`` text as a JSON array nested
    four deep (a ``POLYGON`` becomes a one-part multipolygon), with numbers as
    text, since JSON has no ``.5``, ``0.`` or ``+1``; NULL for other
    geometry kinds or characters.  Keyword case and white space do not matter.
    """
    text = F.regexp_replace(wkt, r"(?U)^\s+|\s+$", "")
    body = F.regexp_replace(text, r"(?i)^(MULTI)?POLYGON\s*", "")
    as_json = F.translate(
        F.regexp_replace(body, rf"({_NUMBER})\s+({_NUMBER})", '["$1","$2"]'), "()", "[]"
    )
    return (
        F.when(~body.rlike(r"^[\s(),0-9.eE+-]+$"), F.lit(None).cast("string"))
        .when(text.rlike(r"(?i)^MULTIPOLYGON\s*\("), as_json)
        .when(text.rlike(r"(?i)^POLYGON\s*\("), F.concat(F.lit("["), as_json, F.lit("]")))
    )


def parse_parts(json_text: Column) -> Column:
    """JSON text of :func:`wkt_json` as ``array<array<array<array<double>>>>``."""
    return F.from_json(json_text, PARTS_TYPE.replace("double", "string")).cast(PARTS_TYPE)


def well_formed(parts: Column) -> Column:
    """True when every part has rings, every ring vertices, and every vertex
    exactly two non-NULL coordinates."""
    return (
        (F.size(parts) > 0)
        & F.forall(parts, lambda rings: F.size(rings) > 0)
        & F.forall(F.flatten(parts), lambda ring: F.size(ring) > 0)
        & F.forall(
            parts_vertices(parts),
            lambda v: (F.size(v) == 2) & v[0].isNotNull() & v[1].isNotNull(),
        )
    )


def parts_vertices(parts: Column) -> Column:
    """All vertices of all rings of all parts, closing points included."""
    return F.flatten(F.flatten(parts))


def closed_ring(ring: Column) -> Column:
    """The ring with its first vertex appended when it does not end there."""
    n = F.size(ring)
    return F.when(
        (n > 1) & ((ring[0][0] != ring[n - 1][0]) | (ring[0][1] != ring[n - 1][1])),
        F.concat(ring, F.array(ring[0])),
    ).otherwise(ring)


def ring_edges(closed: Column) -> Column:
    """The edges of a closed ring as structs of consecutive vertices
    (fields ``0`` and ``1``), in one pass: vertex i paired with i + 1."""
    n = F.greatest(F.size(closed) - 1, F.lit(0))
    return F.arrays_zip(F.slice(closed, 1, n), F.slice(closed, 2, n))


def _side(e: Column, px: Column, py: Column) -> Column:
    """Cross product of the edge direction and (point - edge start)."""
    return (e["x2"] - e["x1"]) * (py - e["y1"]) - (px - e["x1"]) * (e["y2"] - e["y1"])


def near_edges(edges: Column, px: Column, py: Column) -> Column:
    """Edges that can be crossed by the +x ray from the point or touch it:
    their y-span holds the point and they reach to its right."""
    return F.filter(
        edges, lambda e: (e["maxx"] >= px) & (e["miny"] <= py) & (e["maxy"] >= py)
    )


def crossed_keys(near: Column, px: Column, py: Column) -> Column:
    """Part key of every edge the +x ray crosses (half-open in y, so a ray
    through a vertex counts once)."""
    return F.transform(
        F.filter(near, lambda e: ((e["y1"] > py) != (e["y2"] > py))
                 & (_side(e, px, py) * F.signum(e["y2"] - e["y1"]) > 0)),
        lambda e: e["k"],
    )


def touched_keys(near: Column, px: Column, py: Column) -> Column:
    """Part key of every edge the point lies on."""
    return F.transform(
        F.filter(near, lambda e: (e["minx"] <= px) & (_side(e, px, py) == 0)),
        lambda e: e["k"],
    )


def inside_keys(crossed: Column, touched: Column) -> Column:
    """Parts crossed an odd number of times and not touched."""
    return F.filter(
        F.array_distinct(crossed),
        lambda k: (F.size(F.filter(crossed, lambda c: c == k)) % 2 == 1)
        & ~F.exists(touched, lambda t: t == k),
    )
