"""The county dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlabels.functions import jsonvalues as J
from gridlabels.functions.text import pad_code
from gridlabels.session import use_utc


def read_counties(shapes: DataFrame) -> DataFrame:
    """Counties with padded codes and lon/lat multipolygons, plus part and hole counts."""
    return shapes.select(
        pad_code("fips", 5).alias("fips"),
        pad_code("state_fp", 2).alias("state_fp"),
        "name", "polygons",
        F.size("polygons").cast("int").alias("n_parts"),
        F.aggregate("polygons", F.lit(0),
                    lambda acc, part: acc + F.greatest(F.size(part) - 1, F.lit(0))).alias("n_holes"),
        "source_order")


def read_county_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Counties of a GeoJSON feature collection with the properties GEOID, STATEFP and NAME.

    Polygons become multipolygons of one part; holes, order and values stay as they are, and
    coordinates beyond longitude and latitude are left out.  Codes may be text or numbers.
    ``source_order`` is the feature's place in the file, from 0.  A file that is missing or isn't a
    feature collection is an error; one without features gives no rows.
    """
    use_utc(spark)
    files = spark.read.text(path, wholetext=True).select(F.parse_json("value").alias("file"))
    listed = F.coalesce(J.as_list("file", "$.features"), F.raise_error(F.lit(f"{path} has no list of features")).cast("array<variant>"))
    features = files.select(F.posexplode(listed).alias("source_order", "f"))
    ring = "array<array<double>>"
    parts = F.when(J.get("f", "$.geometry.type", "string") == "Polygon", F.array(J.get("f", "$.geometry.coordinates", f"array<{ring}>"))).otherwise(
        J.get("f", "$.geometry.coordinates", f"array<array<{ring}>>"))
    places = F.transform(parts, lambda part: F.transform(part, lambda line: F.transform(line, lambda point: F.slice(point, 1, 2))))
    return features.select(
        pad_code(J.text_of(J.get("f", "$.properties.GEOID")), 5).alias("fips"), pad_code(J.text_of(J.get("f", "$.properties.STATEFP")), 2).alias("state_fp"),
        J.get("f", "$.properties.NAME", "string").alias("name"), places.alias("polygons"), F.col("source_order").cast("bigint"))
