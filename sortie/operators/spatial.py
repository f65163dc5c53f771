"""Regions on the sphere: polygons from vertices, point-in-polygon tagging, track lines.

Region edges are great-circle arcs.  Each polygon is projected gnomonically about
its centre, which maps great circles to straight lines, so containment becomes a
planar ray-crossing test plus an on-edge test (the boundary counts as inside).

Tagging never shuffles the points: polygons are rasterised to the grid cells their
(arc-aware, padded) bounding box covers, the small ``cell -> candidate polygons``
table is measured and broadcast, and each point tests only its cell's candidates
with array lambdas inside the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortie.operators.joins import bounded_broadcast

DEG = math.pi / 180.0
# Points closer than this (in the projected plane, about radians) to an edge are on it.
EDGE_TOLERANCE = 1e-11
ARC_SAMPLES = 16


def build_polygons(vertices: DataFrame, region: str = "region", order: str = "vertex", lon: str = "lon", lat: str = "lat") -> DataFrame:
    """One closed ring per region: ``(lon, lat)`` structs in vertex order, with the vertex count."""
    ring = F.transform(
        F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"), F.col(lon).alias("lon"), F.col(lat).alias("lat")))),
        lambda v: F.struct(v["lon"].cast("double").alias("lon"), v["lat"].cast("double").alias("lat")),
    )
    return (
        vertices.groupBy(region)
        .agg(ring.alias("ring"))
        .withColumn("n_vertices", F.size("ring").cast("long"))
        .withColumnRenamed(region, "region")
    )


def _unit(lon: Column, lat: Column) -> tuple[Column, Column, Column]:
    la, lo = F.radians(lat), F.radians(lon)
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)


def prepare_polygons(polygons: DataFrame) -> DataFrame:
    """Gnomonic frame, projected edges and arc-aware bounding box of every ring.

    The centre is the normalised mean of the ring's unit vectors (without the
    closing vertex); rings must fit in the hemisphere around it.
    """
    open_ring = F.when(
        (F.element_at("ring", -1)["lon"] == F.element_at("ring", 1)["lon"])
        & (F.element_at("ring", -1)["lat"] == F.element_at("ring", 1)["lat"])
        & (F.size("ring") > 1),
        F.slice("ring", 1, F.size("ring") - 1),
    ).otherwise(F.col("ring"))
    p = polygons.withColumn("_open", open_ring)
    units = F.transform("_open", lambda v: F.struct(*[c.alias(n) for c, n in zip(_unit(v["lon"], v["lat"]), "xyz")]))
    total = F.aggregate(
        units,
        F.struct(F.lit(0.0).alias("x"), F.lit(0.0).alias("y"), F.lit(0.0).alias("z")),
        lambda acc, u: F.struct((acc["x"] + u["x"]).alias("x"), (acc["y"] + u["y"]).alias("y"), (acc["z"] + u["z"]).alias("z")),
    )
    p = p.withColumn("_sum", total)
    norm = F.sqrt(F.col("_sum.x") ** 2 + F.col("_sum.y") ** 2 + F.col("_sum.z") ** 2)
    p = p.withColumns({"cx": F.col("_sum.x") / norm, "cy": F.col("_sum.y") / norm, "cz": F.col("_sum.z") / norm})
    h = F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2)
    # A centre on the earth's axis has no east; any horizontal direction serves.
    p = p.withColumns({"ex": F.when(h > 0, F.try_divide(-F.col("cy"), h)).otherwise(0.0), "ey": F.when(h > 0, F.try_divide(F.col("cx"), h)).otherwise(1.0), "ez": F.lit(0.0)})
    p = p.withColumns(
        {
            "nx": F.col("cy") * F.col("ez") - F.col("cz") * F.col("ey"),
            "ny": F.col("cz") * F.col("ex") - F.col("cx") * F.col("ez"),
            "nz": F.col("cx") * F.col("ey") - F.col("cy") * F.col("ex"),
        }
    )

    def project(v):
        x, y, z = _unit(v["lon"], v["lat"])
        d = x * F.col("cx") + y * F.col("cy") + z * F.col("cz")
        return F.struct(
            ((x * F.col("ex") + y * F.col("ey") + z * F.col("ez")) / d).alias("px"),
            ((x * F.col("nx") + y * F.col("ny") + z * F.col("nz")) / d).alias("py"),
        )

    p = p.withColumn("_proj", F.transform("ring", project))
    edges = F.transform(
        F.sequence(F.lit(1), F.size("_proj") - 1),
        lambda i: F.struct(
            F.element_at("_proj", i)["px"].alias("x1"),
            F.element_at("_proj", i)["py"].alias("y1"),
            F.element_at("_proj", i + 1)["px"].alias("x2"),
            F.element_at("_proj", i + 1)["py"].alias("y2"),
        ),
    )
    p = p.withColumn("edges", F.when(F.size("_proj") > 1, edges).otherwise(F.array()))

    # Points along each projected edge map back onto its great-circle arc.
    def back(px: Column, py: Column) -> Column:
        x = F.col("cx") + px * F.col("ex") + py * F.col("nx")
        y = F.col("cy") + px * F.col("ey") + py * F.col("ny")
        z = F.col("cz") + px * F.col("ez") + py * F.col("nz")
        r = F.sqrt(x * x + y * y + z * z)
        return F.struct(F.degrees(F.asin(z / r)).alias("lat"), F.degrees(F.atan2(y, x)).alias("lon"))

    samples = F.flatten(
        F.transform(
            "edges",
            lambda e: F.transform(
                F.sequence(F.lit(0), F.lit(ARC_SAMPLES)),
                lambda k: back(
                    e["x1"] + (e["x2"] - e["x1"]) * k / ARC_SAMPLES,
                    e["y1"] + (e["y2"] - e["y1"]) * k / ARC_SAMPLES,
                ),
            ),
        )
    )
    p = p.withColumn("_pts", samples)
    lat_span = F.array_max(F.transform("_pts", lambda s: s["lat"])) - F.array_min(F.transform("_pts", lambda s: s["lat"]))
    lon_span = F.array_max(F.transform("_pts", lambda s: s["lon"])) - F.array_min(F.transform("_pts", lambda s: s["lon"]))
    pad_lat = lat_span * 0.01 + 1e-6
    pad_lon = lon_span * 0.01 + 1e-6
    boxed = p.select(
        "region",
        "cx",
        "cy",
        "cz",
        "ex",
        "ey",
        "ez",
        "nx",
        "ny",
        "nz",
        "edges",
        (F.array_min(F.transform("_pts", lambda s: s["lat"])) - pad_lat).alias("lat_min"),
        (F.array_max(F.transform("_pts", lambda s: s["lat"])) + pad_lat).alias("lat_max"),
        (F.array_min(F.transform("_pts", lambda s: s["lon"])) - pad_lon).alias("lon_min"),
        (F.array_max(F.transform("_pts", lambda s: s["lon"])) + pad_lon).alias("lon_max"),
    )
    # A ring around a pole reaches to the pole and covers every longitude.
    ring = F.struct(*boxed.columns)
    north, south = (F.coalesce(_inside(F.lit(0.0), F.lit(lat), ring, False), F.lit(False)) for lat in (90.0, -90.0))
    return boxed.withColumns(
        {
            "lat_min": F.when(south, -90.0).otherwise(F.col("lat_min")),
            "lat_max": F.when(north, 90.0).otherwise(F.col("lat_max")),
            "lon_min": F.when(north | south, -180.0).otherwise(F.col("lon_min")),
            "lon_max": F.when(north | south, 180.0).otherwise(F.col("lon_max")),
        }
    )


def planar_polygons(polygons: DataFrame) -> DataFrame:
    """Edges in plain (lon, lat) coordinates, for an ``edges='planar'`` test."""
    edges = F.transform(
        F.sequence(F.lit(1), F.size("ring") - 1),
        lambda i: F.struct(
            F.element_at("ring", i)["lon"].alias("x1"),
            F.element_at("ring", i)["lat"].alias("y1"),
            F.element_at("ring", i + 1)["lon"].alias("x2"),
            F.element_at("ring", i + 1)["lat"].alias("y2"),
        ),
    )
    return polygons.select(
        "region",
        F.lit(0.0).alias("cx"),
        F.lit(0.0).alias("cy"),
        F.lit(0.0).alias("cz"),
        *[F.lit(0.0).alias(n) for n in ("ex", "ey", "ez", "nx", "ny", "nz")],
        edges.alias("edges"),
        F.array_min(F.transform("ring", lambda v: v["lat"])).alias("lat_min"),
        F.array_max(F.transform("ring", lambda v: v["lat"])).alias("lat_max"),
        F.array_min(F.transform("ring", lambda v: v["lon"])).alias("lon_min"),
        F.array_max(F.transform("ring", lambda v: v["lon"])).alias("lon_max"),
    )


def _cell(value: Column, size: float) -> Column:
    return F.floor(value / size).cast("long")


def region_cells(prepared: DataFrame, cell_degrees: float) -> DataFrame:
    """``cell id -> array of candidate polygons`` for every grid cell a bounding box touches."""
    cells = prepared.withColumn(
        "_clat", F.explode(F.sequence(_cell(F.col("lat_min"), cell_degrees), _cell(F.col("lat_max"), cell_degrees)))
    ).withColumn("_clon", F.explode(F.sequence(_cell(F.col("lon_min"), cell_degrees), _cell(F.col("lon_max"), cell_degrees))))
    poly = F.struct("region", "cx", "cy", "cz", "ex", "ey", "ez", "nx", "ny", "nz", "edges")
    return cells.groupBy("_clat", "_clon").agg(F.collect_list(poly).alias("_cands"))


def _inside(lon: Column, lat: Column, poly: Column, planar: bool) -> Column:
    """Containment of the point in one prepared polygon, boundary included."""
    if planar:
        qx, qy, front = lon, lat, F.lit(True)
    else:
        x, y, z = _unit(lon, lat)
        d = x * poly["cx"] + y * poly["cy"] + z * poly["cz"]
        qx = F.try_divide(x * poly["ex"] + y * poly["ey"] + z * poly["ez"], d)
        qy = F.try_divide(x * poly["nx"] + y * poly["ny"] + z * poly["nz"], d)
        front = d > 0

    def crosses(e):
        return ((e["y1"] > qy) != (e["y2"] > qy)) & (
            qx < e["x1"] + F.try_divide((qy - e["y1"]) * (e["x2"] - e["x1"]), e["y2"] - e["y1"])
        )

    def on_edge(e):
        dx, dy = e["x2"] - e["x1"], e["y2"] - e["y1"]
        wx, wy = qx - e["x1"], qy - e["y1"]
        length2 = dx * dx + dy * dy
        cross = dx * wy - dy * wx
        dot = dx * wx + dy * wy
        tol = EDGE_TOLERANCE if not planar else 1e-9
        return (F.abs(cross) <= tol * F.sqrt(length2)) & (dot >= -tol) & (dot <= length2 + tol)

    parity = F.aggregate(poly["edges"], F.lit(False), lambda acc, e: acc != F.coalesce(crosses(e), F.lit(False)))
    return front & (F.exists(poly["edges"], on_edge) | parity)


def tag_regions(
    points: DataFrame,
    polygons: DataFrame,
    lon: str = "LON_GIN",
    lat: str = "LAT_GIN",
    out: str = "region",
    edges: str = "great_circle",
    cell_degrees: float = 0.5,
    keep_unmatched: bool = True,
) -> DataFrame:
    """Tag each point with every region containing it (one row per region).

    A point in no region (or with a null coordinate) keeps one row with a null
    region when ``keep_unmatched``; otherwise it is dropped.  ``edges`` is
    ``great_circle`` (the default) or ``planar``.
    """
    planar = edges == "planar"
    prepared = planar_polygons(polygons) if planar else prepare_polygons(polygons)
    cells = bounded_broadcast(region_cells(prepared, cell_degrees))
    p = points.withColumns({"_clat": _cell(F.col(lat), cell_degrees), "_clon": _cell(F.col(lon), cell_degrees)})
    joined = p.join(cells, ["_clat", "_clon"], "left")
    hits = F.transform(
        F.filter(F.coalesce(F.col("_cands"), F.array()), lambda poly: _inside(F.col(lon), F.col(lat), poly, planar)),
        lambda poly: poly["region"],
    )
    gen = F.explode_outer(hits) if keep_unmatched else F.explode(hits)
    return joined.drop("_clat", "_clon").withColumn(out, gen).drop("_cands")


def track_path(order: str, lon: str = "LON_GIN", lat: str = "LAT_GIN") -> Column:
    """Aggregate: the ``(lon, lat)`` points of a group in ``order`` (nulls included)."""
    return F.transform(
        F.sort_array(F.collect_list(F.struct(F.col(order).alias("_o"), F.col(lon).alias("lon"), F.col(lat).alias("lat")))),
        lambda s: F.struct(s["lon"].alias("lon"), s["lat"].alias("lat")),
    )


def path_wkt(path: Column) -> Column:
    """A track as WKT ``LINESTRING (lon lat, ...)``; points with a null coordinate are left out."""
    pts = F.filter(path, lambda s: s["lon"].isNotNull() & s["lat"].isNotNull())
    return F.concat(
        F.lit("LINESTRING ("),
        F.array_join(F.transform(pts, lambda s: F.concat_ws(" ", s["lon"].cast("string"), s["lat"].cast("string"))), ", "),
        F.lit(")"),
    )
