"""Quadtree tile feeds: seeds, item extraction, the tile walk and tile records.

The walk is stated as joins rather than a loop.  A tile *expands* when it was
landed with status 200 and a readable body, is below the unit's max zoom and
holds a cluster item.  A quadkey is visited when some seed is a prefix of it
(or equal to it) and every tile from that seed down to its parent expands.
For each candidate (a seed or a child of an expanding tile) its prefixes are
exploded and joined with the expanding tiles and the seeds; the longest
non-expanding proper prefix must be shorter than the longest seed prefix.
Joins are keyed by (pass, utility, prefix), so the work spreads across units.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlabels.functions import jsonvalues as J
from gridlabels.functions.numbers import count_from_variant, is_infinite_variant
from gridlabels.functions.polyline import first_vertex, vertices
from gridlabels.operators.common import first_copy

UNIT = ["pass_id", "utility_id"]
# Envelope keys searched, in order, for the item list of a tile.
ENVELOPE_KEYS = ("file_data", "data", "clusters", "outages")
ENVELOPE_INNER = ("clusters", "outages")
# Fields that may hold a count, tried in order when cust_a is null.
COUNT_FALLBACKS = ("cust_aff", "numberOut", "customers", "custOut")


def item_list(v: Column) -> Column:
    """The item list of a parsed tile body (first list found wins, even empty)."""
    paths = ["$"]
    for key in ENVELOPE_KEYS:
        paths.append(f"$.{key}")
        paths.extend(f"$.{key}.{inner}" for inner in ENVELOPE_INNER)
    return F.coalesce(*[J.as_list(v, p) for p in paths])


def item_desc(item: Column) -> Column:
    """The item's 'desc' when the key exists, else the item itself."""
    return F.when(J.has_key(item, "desc"), J.get(item, "$.desc")).otherwise(item)


def cluster_flag(desc: Column) -> Column:
    """A cluster: 'cluster' is JSON true, or the key 'n_out' exists (any value)."""
    return J.is_true(J.get(desc, "$.cluster")) | J.has_key(desc, "n_out")


def landed_tiles(routed: DataFrame) -> DataFrame:
    """The place in file order of the first landed copy of every (unit, quadkey) tile response."""
    tiles = routed.where((F.col("platform") == "kubra") & (F.col("kind") == "tile") & F.col("quadkey").isNotNull())
    return tiles.groupBy(*UNIT, "quadkey").agg(F.min("source_order").alias("source_order"))


def landed_items(routed: DataFrame) -> DataFrame:
    """Items of the first landed copy of every tile.

    Bodies are taken apart where they are read, and copies are told apart by their place in
    file order afterwards, so no body passes through a shuffle.
    """
    tiles = routed.where((F.col("platform") == "kubra") & (F.col("kind") == "tile"))
    items = explode_items(tiles.select(*UNIT, "quadkey", "http_status", "body", "observed_at", "source_order"))
    return items.join(landed_tiles(routed), [*UNIT, "quadkey", "source_order"], "left_semi")


def all_tiles(payloads: DataFrame) -> DataFrame:
    """Every tile response, exact copies once; those without a quadkey are included."""
    return (payloads.where(F.col("kind") == "tile")
            .select(*UNIT, "quadkey", "http_status", "body", "observed_at").distinct())


def explode_items(tiles: DataFrame) -> DataFrame:
    """One row per item of every readable tile: pos, item variant, desc, is_cluster."""
    readable = (tiles.where(F.col("http_status") == 200)
                .withColumn("_v", J.parse("body")).where(F.col("_v").isNotNull()))
    exploded = readable.select(*[c for c in tiles.columns if c != "body"],
                               F.posexplode(item_list(F.col("_v"))).alias("pos", "element"))
    return (exploded.withColumn("desc", item_desc(F.col("element")))
            .withColumn("is_cluster", cluster_flag(F.col("desc"))))


def explode_tile_items(payloads: DataFrame) -> DataFrame:
    items = explode_items(all_tiles(payloads))
    return items.select(*UNIT, "quadkey", F.col("pos").cast("int"),
                        F.to_json("element").alias("item"), "is_cluster")


def seed_tiles(routed: DataFrame) -> DataFrame:
    """Per kubra unit: data directory from its metadata response and its seed quadkeys.

    The directory is ``directory``, or ``data.directory`` where that is missing or empty (null, '',
    false, 0, [] or {}).  A unit with neither has no rows.
    """
    meta = (routed.where((F.col("platform") == "kubra") & (F.col("kind") == "metadata")
                         & (F.col("http_status") == 200))
            .withColumn("_v", J.parse("body")).where(J.is_object("_v")))
    named = [J.get("_v", path) for path in ("$.directory", "$.data.directory")]
    directory = F.coalesce(*[F.when(J.truthy(v), J.text_of(v)) for v in named])
    meta = meta.withColumn("directory", directory).where(F.col("directory").isNotNull())
    firsts = first_copy(meta.select(*UNIT, "directory", "seed_quadkeys", "max_zoom", "source_order"),
                        UNIT)
    return (firsts.select(*UNIT, "directory", "max_zoom",
                          F.explode(F.array_distinct(F.filter("seed_quadkeys", lambda s: s.isNotNull())))
                          .alias("quadkey")))


def tile_walk(routed: DataFrame, items: DataFrame | None = None) -> DataFrame:
    """Visited quadkeys per unit with landed, expands and depth.

    ``items`` are the ``landed_items`` of ``routed``, where a caller has stored them.
    """
    seeds = seed_tiles(routed)
    limits = seeds.select(*UNIT, "max_zoom").distinct()
    landed = landed_tiles(routed)
    clusters = (landed_items(routed) if items is None else items).where("is_cluster").select(*UNIT, "quadkey").distinct()
    expanding = (clusters.join(limits, UNIT).where(F.length("quadkey") < F.col("max_zoom"))
                 .select(*UNIT, "quadkey"))
    children = expanding.select(*UNIT, F.explode(F.transform(
        F.array(*[F.lit(d) for d in "0123"]), lambda d: F.concat(F.col("quadkey"), d))).alias("quadkey"))
    candidates = seeds.select(*UNIT, "quadkey").unionByName(children).distinct()
    n = F.length("quadkey")
    prefixes = candidates.select(*UNIT, "quadkey", F.explode(
        F.when(n >= 1, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))).alias("k"))
    prefixes = prefixes.withColumn("prefix", F.expr("substring(quadkey, 1, k)"))
    flags = (expanding.select(*UNIT, F.col("quadkey").alias("prefix"), F.lit(1).alias("_exp"),
                              F.lit(None).cast("int").alias("_seed"))
             .unionByName(seeds.select(*UNIT, F.col("quadkey").alias("prefix"),
                                       F.lit(None).cast("int").alias("_exp"), F.lit(1).alias("_seed")))
             .groupBy(*UNIT, "prefix").agg(F.max("_exp").alias("_exp"), F.max("_seed").alias("_seed")))
    flagged = prefixes.join(flags, UNIT + ["prefix"], "left")
    per = flagged.groupBy(*UNIT, "quadkey").agg(
        F.max(F.when((F.col("k") < F.length("quadkey")) & F.col("_exp").isNull(), F.col("k")))
        .alias("blocked"),
        F.max(F.when(F.col("_seed").isNotNull(), F.col("k"))).alias("seed_len"))
    seed_only = seeds.where(F.length("quadkey") == 0).select(*UNIT, "quadkey")
    visited = (per.where(F.col("seed_len").isNotNull()
                         & (F.col("seed_len") > F.coalesce(F.col("blocked"), F.lit(0))))
               .select(*UNIT, "quadkey", (F.length("quadkey") - F.col("seed_len")).alias("depth"))
               .unionByName(seed_only.withColumn("depth", F.lit(0))))
    status = (landed.select(*UNIT, "quadkey", F.lit(1).alias("_landed"), F.lit(None).cast("int").alias("_x"))
              .unionByName(expanding.select(*UNIT, "quadkey", F.lit(None).cast("int").alias("_landed"),
                                            F.lit(1).alias("_x")))
              .groupBy(*UNIT, "quadkey").agg(F.max("_landed").alias("_landed"), F.max("_x").alias("_x")))
    return (visited.join(status, UNIT + ["quadkey"], "left")
            .select(*UNIT, "quadkey", F.col("_landed").isNotNull().alias("landed"),
                    F.col("_x").isNotNull().alias("expands"), F.col("depth").cast("int")))


def tile_frontier(walk: DataFrame) -> DataFrame:
    """Visited quadkeys never landed: the tiles a crawler should fetch next."""
    return walk.where(~F.col("landed")).select(*UNIT, "quadkey")


def geometry_text(element: Column) -> Column:
    """item.geom.p when it is a string, or its first element when a non-empty list of strings."""
    p = J.get(element, "$.geom.p")
    first = J.get(p, "$[0]")
    return (F.when(J.is_string(p), F.try_variant_get(p, "$", "string"))
            .when(J.is_string(first), F.try_variant_get(first, "$", "string")))


def decode_geometries(items: DataFrame, precision: int = 5) -> DataFrame:
    """Every vertex of every decodable item point geometry (lat, lon)."""
    line = vertices(geometry_text(F.col("element")), precision)
    found = items.select(*UNIT, "quadkey", F.col("pos").cast("int").alias("item_pos"), F.posexplode(line).alias("pos", "_p"))
    return found.select(*UNIT, "quadkey", "item_pos", "pos", "_p.lat", "_p.lon")


def chosen_count(desc: Column) -> Column:
    """The raw count value: cust_a.val (or scalar cust_a), else the first non-null fallback."""
    cust = J.get(desc, "$.cust_a")
    primary = F.when(J.is_object(cust), J.get(cust, "$.val")).otherwise(cust)
    return F.coalesce(J.json_null_to_sql(primary),
                      *[J.json_null_to_sql(J.get(desc, f"$.{k}")) for k in COUNT_FALLBACKS])


def kept_tile_items(items: DataFrame, walk: DataFrame) -> DataFrame:
    """Of ``landed_items``, those of visited tiles, without the clusters of tiles that expanded."""
    visited = walk.select(*UNIT, "quadkey", "expands")
    return (items.join(visited, UNIT + ["quadkey"])
            .where(~(F.col("is_cluster") & F.col("expands"))))


def tile_records(items: DataFrame, precision: int = 5) -> DataFrame:
    """Outage records from kept tile items (items without a usable count are dropped)."""
    desc = F.col("desc")
    raw = chosen_count(desc)
    lat, lon = first_vertex(geometry_text(F.col("element")), precision)
    return (items.where(J.is_object(desc))
            .withColumn("customers_out", count_from_variant(raw))
            .where(F.col("customers_out").isNotNull())
            .select(*UNIT, "observed_at", "customers_out", lat.alias("latitude"),
                    lon.alias("longitude"), J.text_of(J.get(desc, "$.title")).alias("area_name"),
                    F.lit("kubra").alias("source_platform"),
                    F.coalesce(J.text_of(J.get("element", "$.id")), F.lit("")).alias("raw_id")))


def tile_unit_errors(items: DataFrame) -> DataFrame:
    """Units whose kept items make the whole unit fail: a non-object item or
    desc, or an infinite count."""
    bad = (~J.is_object("element")) | (~J.is_object("desc"))
    inf = is_infinite_variant(chosen_count(F.col("desc")))
    return (items.withColumn("_reason", F.when(bad, "bad_item").when(inf, "infinite_count"))
            .where(F.col("_reason").isNotNull())
            .groupBy(*UNIT).agg(F.min("_reason").alias("reason")))
