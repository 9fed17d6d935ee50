"""Nearest site (a distribution centre, say) for every row of a large table.

When the sites are few (checked), they are carried as literals inside the
query plan and each row picks its nearest with ``array_min`` over
(distance, site id) pairs: no join, no shuffle and no pairs table. Larger
site tables use an exact grid search that only pairs rows with sites in
nearby cells.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.functions.geo import haversine_distance
from storeflow.workspace import cut_lineage

# Most sites that may be carried inside the plan.
MAX_SITES = 5_000
# Up to this many sites, each site's distance is its own expression.
UNROLL_SITES = 64


def nearest_site(df: DataFrame, lat: str, lon: str, sites: DataFrame, site_id: str,
                 site_lat: str, site_lon: str, unit: str = "km",
                 max_sites: int = MAX_SITES) -> DataFrame:
    """Add ``nearest_<site_id>`` and ``distance_<unit>`` for each row of ``df``.

    Distance is the haversine great-circle distance; ties go to the smaller
    site id. Rows with a NULL coordinate get NULLs. Sites with a NULL
    coordinate are ignored. Beyond ``max_sites`` sites the exact grid search
    of :func:`nearest_site_grid` is used instead.
    """
    located = (sites.filter(F.col(site_lat).isNotNull() & F.col(site_lon).isNotNull())
               .select(site_id, site_lat, site_lon))
    rows = located.limit(max_sites + 1).collect()
    if len(rows) > max_sites:
        return nearest_site_grid(df, lat, lon, sites, site_id, site_lat, site_lon, unit=unit)
    if not rows:
        raise ValueError("no site has coordinates")
    if len(rows) <= UNROLL_SITES:
        # One plain expression per site keeps the whole computation in generated code.
        best = F.array_min(F.array(*[
            F.struct(haversine_distance(F.col(lat), F.col(lon), F.lit(float(r[1])),
                                        F.lit(float(r[2])), unit=unit).alias("d"),
                     F.lit(r[0]).alias("id")) for r in rows]))
    else:
        site_array = F.array(*[
            F.struct(F.lit(r[0]).alias("id"), F.lit(float(r[1])).alias("lat"),
                     F.lit(float(r[2])).alias("lon")) for r in rows])

        def pair(s: Column) -> Column:
            dist = haversine_distance(F.col(lat), F.col(lon), s["lat"], s["lon"], unit=unit)
            return F.struct(dist.alias("d"), s["id"].alias("id"))

        best = F.array_min(F.transform(site_array, pair))
    has_point = F.col(lat).isNotNull() & F.col(lon).isNotNull()
    # The nearest pair is computed once in its own projection and then split.
    paired = df.select("*", F.when(has_point, best).alias("__nearest"))
    return paired.select(*[F.col(f"`{c}`") for c in df.columns],
                         F.col("__nearest.id").alias(f"nearest_{site_id}"),
                         F.col("__nearest.d").alias(f"distance_{unit}"))


def nearest_site_grid(df: DataFrame, lat: str, lon: str, sites: DataFrame, site_id: str,
                      site_lat: str, site_lon: str, unit: str = "km",
                      cell_degrees: float = 1.0) -> DataFrame:
    """Exact nearest site for large site tables, by a spatial grid search.

    Sites are bucketed into cells of ``cell_degrees``. Each row first looks at
    the sites in the block of cells around its own (an equi-join on cell ids,
    so only nearby pairs are formed) and keeps the nearest. The answer is
    final when it is no farther than the shortest distance from the row to
    anywhere outside the block; rows not yet settled search a block twice as
    wide, until the block covers the globe. Ties go to the smaller site id.
    Rows with a NULL coordinate get NULLs.
    """
    n_lat = int(math.ceil(180 / cell_degrees))
    n_lon = int(math.ceil(360 / cell_degrees))

    def cell(la: Column, lo: Column) -> tuple[Column, Column]:
        ci = F.least(F.floor((la + 90) / cell_degrees), F.lit(n_lat - 1)).cast("int")
        cj = F.pmod(F.floor((lo + 180) / cell_degrees), F.lit(n_lon)).cast("int")
        return ci, cj

    si, sj = cell(F.col(site_lat), F.col(site_lon))
    located_sites = sites.filter(F.col(site_lat).isNotNull() & F.col(site_lon).isNotNull()).select(
        F.col(site_id).alias("__sid"), F.col(site_lat).alias("__slat"),
        F.col(site_lon).alias("__slon"), si.alias("__ci"), sj.alias("__cj"))

    has_point = F.col(lat).isNotNull() & F.col(lon).isNotNull()
    rows = cut_lineage(df.withColumn("__rid", F.monotonically_increasing_id()))
    ri, rj = cell(F.col(lat), F.col(lon))
    pending = rows.filter(has_point).select("__rid", F.col(lat).alias("__lat"),
                                            F.col(lon).alias("__lon"),
                                            ri.alias("__ri"), rj.alias("__rj"))
    radius = haversine_distance(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0), unit=unit)
    settled = []
    k = 1
    while True:
        offsets = F.sequence(F.lit(-k), F.lit(k))
        covers_globe = 2 * k + 1 >= max(n_lat, n_lon)
        cand = (pending
                .withColumn("__di", F.explode(offsets))
                .withColumn("__dj", F.explode(offsets if 2 * k + 1 < n_lon
                                              else F.sequence(F.lit(0), F.lit(n_lon - 1))))
                .select("*", (F.col("__ri") + F.col("__di")).alias("__ci"),
                        (F.pmod(F.col("__rj") + F.col("__dj"), F.lit(n_lon))
                         if 2 * k + 1 < n_lon else F.col("__dj")).alias("__cj"))
                .filter((F.col("__ci") >= 0) & (F.col("__ci") < n_lat))
                .dropDuplicates(["__rid", "__ci", "__cj"]))
        pairs = cand.join(located_sites, ["__ci", "__cj"])
        dist = haversine_distance(F.col("__lat"), F.col("__lon"), F.col("__slat"),
                                  F.col("__slon"), unit=unit)
        best = pairs.groupBy("__rid", "__lat", "__lon", "__ri", "__rj").agg(
            F.min(F.struct(dist.alias("d"), F.col("__sid").alias("id"))).alias("__best"))
        if covers_globe:
            settled.append(best.select("__rid", "__best"))
            break
        # Shortest distance from the row to any point outside its block: along
        # the meridian to the block's latitude edges, and to the block's
        # bounding meridians (great-circle distance to a meridian).
        lo_edge = (F.col("__ri") - k) * cell_degrees - 90
        hi_edge = (F.col("__ri") + k + 1) * cell_degrees - 90
        lat_gap = F.least(F.col("__lat") - lo_edge, hi_edge - F.col("__lat"))
        west = (F.col("__lon") + 180) - (F.col("__rj") - k) * cell_degrees
        east = (F.col("__rj") + k + 1) * cell_degrees - (F.col("__lon") + 180)
        lon_gap = F.least(west, east)
        to_meridian = F.asin(F.least(F.lit(1.0), F.cos(F.radians(F.col("__lat")))
                                     * F.sin(F.radians(F.least(lon_gap, F.lit(90.0))))))
        bound = F.least(F.radians(lat_gap), to_meridian) * (radius / F.lit(math.radians(1.0)))
        checked = best.withColumn("__bound", bound)
        done = checked.filter(F.col("__best.d") <= F.col("__bound"))
        settled.append(done.select("__rid", "__best"))
        pending = pending.join(done.select("__rid"), "__rid", "left_anti")
        pending = cut_lineage(pending)
        if pending.limit(1).count() == 0:
            break
        k *= 2
    found = settled[0]
    for part in settled[1:]:
        found = found.unionByName(part)
    out = rows.join(found, "__rid", "left")
    return out.select(*[F.col(f"`{c}`") for c in df.columns],
                      F.col("__best.id").alias(f"nearest_{site_id}"),
                      F.col("__best.d").alias(f"distance_{unit}"))
