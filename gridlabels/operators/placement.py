"""Placing outage records in counties: by code, by point in polygon, or both.

Point placement is an equi-join on a grid cell followed by an exact test.  The
county dimension is cut into cells ``cell_width`` degrees wide and
``band_height`` degrees tall; each cell row lists the counties whose part
bounding boxes cover it, with only the edges of each part that touch the
cell's latitude band.  A record joins exactly one cell row (so the join never
multiplies records).

Every cell is divided once more into small squares.  Where no edge touches a
square, all its points lie in the same counties, and the cell row names them:
most records need no further test.  The others run the ray-casting test on the
row's short edge lists.

The cell table is sized once and broadcast when it fits, which keeps
the record side free of any shuffle; above the limit the join is a shuffle
join whose skewed cells adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlabels.functions import geometry as G
from gridlabels.functions.text import fips_from_area, has_fips_prefix, trim_space
from gridlabels.functions.timeparse import parse_utc
from gridlabels.session import checkpointed

RECORD_COLUMNS = ["pass_id", "utility_id", "observed_at", "customers_out", "latitude",
                  "longitude", "area_name", "source_platform", "raw_id"]

DEFAULT_CELL_WIDTH = 1.0
DEFAULT_BAND_HEIGHT = 0.25
# Squares across and up a cell; powers of two, so that squares and cells never disagree on a point.
SQUARES_ACROSS, SQUARES_UP = 16, 4
# Largest cell table (estimated bytes) that is broadcast to every executor: a part of the
# driver's heap, which holds the table several times while it is sent.
MAX_BROADCAST_BYTES = 128 * 1024 * 1024
_HEAP_PARTS = 16
_BYTES_PER_EDGE = 48
_BYTES_PER_COUNTY_IN_CELL = 96
_BYTES_PER_SQUARE = 40


def is_located(lat: str = "latitude", lon: str = "longitude") -> Column:
    """Both coordinates present and not NaN."""
    return (F.col(lat).isNotNull() & F.col(lon).isNotNull()
            & ~F.isnan(F.col(lat)) & ~F.isnan(F.col(lon)))


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def county_cells(counties: DataFrame, cell_width: float = DEFAULT_CELL_WIDTH,
                 band_height: float = DEFAULT_BAND_HEIGHT) -> DataFrame:
    """Cell table ``(cx, cy, counties array<struct<fips, parts>>)`` of the county dimension."""
    W, H = float(cell_width), float(band_height)
    parts = counties.select("fips", F.posexplode("polygons").alias("part", "rings"))
    parts = parts.select(
        "fips", "part",
        F.expr(f"transform(rings, r -> {G.ring_edges_sql('r')})").alias("ring_edges"),
        F.expr("array_min(transform(get(rings, 0), v -> get(v, 0)))").alias("xmin"),
        F.expr("array_max(transform(get(rings, 0), v -> get(v, 0)))").alias("xmax"),
        F.expr("array_min(transform(get(rings, 0), v -> get(v, 1)))").alias("ymin"),
        F.expr("array_max(transform(get(rings, 0), v -> get(v, 1)))").alias("ymax"),
    ).where(_finite(F.col("xmin")) & _finite(F.col("xmax"))
            & _finite(F.col("ymin")) & _finite(F.col("ymax")))
    bands = parts.withColumn(
        "cy", F.explode(F.sequence(F.floor(F.col("ymin") / H), F.floor(F.col("ymax") / H))))
    in_band = (f"filter(es, e -> floor(least(e.y1, e.y2) / {H!r}) <= cy "
               f"AND floor(greatest(e.y1, e.y2) / {H!r}) >= cy)")
    bands = bands.withColumn("band_edges", F.expr(f"transform(ring_edges, es -> {in_band})"))
    bands = bands.select(
        "fips", "cy",
        F.sequence(F.floor(F.col("xmin") / W), F.floor(F.col("xmax") / W)).alias("cxs"),
        F.struct("xmin", "xmax", "ymin", "ymax",
                 F.coalesce(F.get("band_edges", 0), F.array().cast(f"array<{G.EDGE_STRUCT}>"))
                 .alias("outer"),
                 F.slice("band_edges", 2, 1 << 30).alias("holes")).alias("p"))
    cells = bands.select("fips", "cy", F.explode("cxs").alias("cx"), "p")
    per_county = cells.groupBy("cx", "cy", "fips").agg(F.collect_list("p").alias("parts"))
    return per_county.groupBy("cx", "cy").agg(
        F.collect_list(F.struct("fips", "parts")).alias("counties"))


def _square(x: Column, y: Column, cell_width: float, band_height: float) -> tuple[Column, Column]:
    """Column and row of the square that holds a point, counted over the whole map."""
    return F.floor(x / (cell_width / SQUARES_ACROSS)), F.floor(y / (band_height / SQUARES_UP))


def with_squares(cells: DataFrame, cell_width: float = DEFAULT_CELL_WIDTH, band_height: float = DEFAULT_BAND_HEIGHT) -> DataFrame:
    """Add ``squares`` to a cell table: for each square without edges, the counties around it.

    The array goes row by row from the lower left.  A square that an edge may touch is null.
    """
    edges = (cells.select("cx", "cy", F.explode("counties.parts").alias("parts")).select("cx", "cy", F.explode("parts").alias("p"))
             .select("cx", "cy", F.explode(F.concat(F.array("p.outer"), "p.holes")).alias("ring")).select("cx", "cy", F.inline("ring")))
    # an edge may touch every square between those of its ends
    (x1, y1), (x2, y2) = (_square(F.col(x), F.col(y), cell_width, band_height) for x, y in (("x1", "y1"), ("x2", "y2")))
    left, low = F.col("cx") * SQUARES_ACROSS, F.col("cy") * SQUARES_UP

    def between(a: Column, b: Column, first: Column, n: int) -> Column:
        start, end = F.greatest(F.least(a, b) - first, F.lit(0)), F.least(F.greatest(a, b) - first, F.lit(n - 1))
        return F.when(start <= end, F.sequence(start, end))

    touched = (edges.select("cx", "cy", between(x1, x2, left, SQUARES_ACROSS).alias("across"), between(y1, y2, low, SQUARES_UP).alias("up"))
               .select("cx", "cy", F.explode("across").alias("i"), "up").select("cx", "cy", "i", F.explode("up").alias("j")).distinct()
               .groupBy("cx", "cy").agg(F.collect_set((F.col("j") * SQUARES_ACROSS + F.col("i")).cast("int")).alias("touched")))
    every = F.sequence(F.lit(0), F.lit(SQUARES_ACROSS * SQUARES_UP - 1))
    free = F.array_except(every, F.coalesce("touched", F.array().cast("array<int>")))
    middles = (cells.join(touched, ["cx", "cy"], "left").select("cx", "cy", "counties", F.explode(free).alias("k"))
               .withColumn(G.PX, (left + F.col("k") % SQUARES_ACROSS + 0.5) * (cell_width / SQUARES_ACROSS))
               .withColumn(G.PY, (low + F.floor(F.col("k") / SQUARES_ACROSS) + 0.5) * (band_height / SQUARES_UP)))
    known = (middles.select("cx", "cy", "k", F.expr(G.containing_counties_sql("counties")).alias("around"))
             .groupBy("cx", "cy").agg(F.map_from_entries(F.collect_list(F.struct("k", "around"))).alias("known")))
    squares = F.transform(every, lambda k: F.try_element_at("known", k)).alias("squares")
    return cells.join(known, ["cx", "cy"], "left").select(*cells.columns, squares)


def broadcast_limit(records: DataFrame) -> int:
    """Bytes of a cell table that the driver can send."""
    heap = records.sparkSession._jvm.java.lang.Runtime.getRuntime().maxMemory()
    return min(MAX_BROADCAST_BYTES, heap // _HEAP_PARTS)


def cell_table_bytes(cells: DataFrame) -> int:
    """Estimated in-memory size of a cell table (one small aggregate)."""
    row = cells.select(
        F.size("counties").alias("n"),
        F.aggregate("counties", F.lit(0).cast("bigint"), lambda acc, c: acc + F.aggregate(
            c["parts"], F.lit(0).cast("bigint"),
            lambda a, p: a + F.size(p["outer"]) + F.aggregate(
                p["holes"], F.lit(0).cast("bigint"), lambda b, h: b + F.size(h)))).alias("e"),
    ).agg(F.count("*").alias("cells"), F.sum("n").alias("entries"), F.sum("e").alias("edges")).first()
    cells_n, entries, edges = (row["cells"] or 0), (row["entries"] or 0), (row["edges"] or 0)
    return (32 + _BYTES_PER_SQUARE * SQUARES_ACROSS * SQUARES_UP) * cells_n + _BYTES_PER_COUNTY_IN_CELL * entries + _BYTES_PER_EDGE * edges


def with_point_matches(records: DataFrame, counties: DataFrame,
                       cell_width: float = DEFAULT_CELL_WIDTH,
                       band_height: float = DEFAULT_BAND_HEIGHT,
                       max_broadcast: int | None = None) -> DataFrame:
    """Add ``point_fips``: counties strictly containing the record's point.

    Null for records without a usable point or with a county code; an empty list
    for points in no county.  One output row per input row.
    """
    W, H = float(cell_width), float(band_height)
    # stored once for the size check and the join
    cells = checkpointed(with_squares(checkpointed(county_cells(counties, W, H)), W, H))
    no_cell = F.lit(None).cast("bigint")
    if cell_table_bytes(cells) <= (broadcast_limit(records) if max_broadcast is None else max_broadcast):
        cells = F.broadcast(cells)
    else:
        # far outside any county: spreads records without a point over the shuffle
        no_cell = -F.lit(1 << 40) - F.pmod(F.xxhash64("pass_id", "utility_id", "raw_id"), F.lit(1 << 16))
    located = is_located() & ~has_fips_prefix("area_name")
    finite = located & _finite(F.col("latitude")) & _finite(F.col("longitude"))
    pts = (records
           .withColumn(G.PX, F.when(located, F.col("longitude")))
           .withColumn(G.PY, F.when(located, F.col("latitude")))
           .withColumn("_cx", F.when(finite, F.floor(F.col(G.PX) / W)).otherwise(no_cell))
           .withColumn("_cy", F.when(finite, F.floor(F.col(G.PY) / H))))
    cells = cells.withColumnRenamed("cx", "_cx").withColumnRenamed("cy", "_cy")
    joined = pts.join(cells, on=["_cx", "_cy"], how="left")
    across, up = _square(F.col(G.PX), F.col(G.PY), W, H)
    square = F.pmod(up, F.lit(SQUARES_UP)) * SQUARES_ACROSS + F.pmod(across, F.lit(SQUARES_ACROSS))
    matches = F.coalesce(F.get("squares", F.when(finite, square).cast("int")), F.expr(G.containing_counties_sql("counties")))
    return (joined
            .withColumn("point_fips", F.when(F.col(G.PX).isNotNull(),
                                             F.coalesce(matches, F.array().cast("array<string>"))))
            .drop("_cx", "_cy", "counties", "squares", G.PX, G.PY))


def place_by_fips(records: DataFrame) -> DataFrame:
    """Rows whose area_name starts with 'FIPS:' get the padded code that follows."""
    return (records.where(has_fips_prefix("area_name"))
            .withColumn("fips", fips_from_area("area_name")))


def place_by_point(records: DataFrame, counties: DataFrame, **grid) -> DataFrame:
    """Rows without a county code whose point lies strictly inside a county:
    one row per (row, containing county)."""
    candidates = records.where(~has_fips_prefix("area_name") & is_located())
    return (with_point_matches(candidates, counties, **grid)
            .select(*records.columns, F.explode("point_fips").alias("fips")))


def place_records(records: DataFrame, counties: DataFrame, **grid) -> DataFrame:
    """Bag union of code and point placement in a single pass; unplaced rows are dropped."""
    matched = with_point_matches(records, counties, **grid)
    fips_list = (F.when(has_fips_prefix("area_name"), F.array(fips_from_area("area_name")))
                 .otherwise(F.coalesce(F.col("point_fips"), F.array().cast("array<string>"))))
    return matched.select(*records.columns, F.explode(fips_list).alias("fips"))


def placement_audit(records: DataFrame, counties: DataFrame, **grid) -> DataFrame:
    """How records fare in placement; the four counts sum to n_rows."""
    matched = with_point_matches(records, counties, **grid)
    pre = has_fips_prefix("area_name")
    loc = is_located()
    placed = F.coalesce(F.size("point_fips") > 0, F.lit(False))
    return matched.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(pre).alias("n_precoded"),
        F.count_if(~pre & ~loc).alias("n_no_location"),
        F.count_if(~pre & loc & ~placed).alias("n_outside"),
        F.count_if(~pre & loc & placed).alias("n_point_placed"),
    )


def area_crosswalk(records: DataFrame, counties: DataFrame, **grid) -> DataFrame:
    """The county most located records of each utility's area lie in.

    Areas are compared without surrounding white space and in lower case, and kept apart by
    utility.  ``share`` is the part of the matches in that county, ``n_recovered`` the
    number of records of the area without a location, which can now be placed.
    """
    named = (records.where(~has_fips_prefix("area_name"))
             .withColumn("area", F.lower(trim_space("area_name"))).where("area <> ''"))
    found = with_point_matches(named, counties, **grid).select(
        "utility_id", "area", F.explode_outer("point_fips").alias("fips"), (~is_located()).alias("lost"))
    per_county = found.groupBy("utility_id", "area", "fips").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("lost").alias("n_lost"))
    hit = F.col("fips").isNotNull()
    best = F.min(F.when(hit, F.struct((-F.col("n")).alias("n"), "fips")))
    return (per_county.groupBy("utility_id", "area")
            .agg(best.alias("best"), F.sum(F.when(hit, F.col("n"))).alias("n_matches"), F.sum("n_lost").alias("n_recovered"))
            .where("best IS NOT NULL")
            .select("utility_id", "area", "best.fips", "n_matches", (-F.col("best.n") / F.col("n_matches")).alias("share"),
                    "n_recovered"))


def with_time(records: DataFrame) -> DataFrame:
    """Add ``ts``, observed_at parsed as a UTC timestamp (null when unparsable)."""
    return records.withColumn("ts", parse_utc("observed_at"))
