"""Places on the globe: nearest neighbours, and regional clusters of a value.

Places become points on the unit sphere, in a grid of cubes that halve four
times per search step.  A search starts with all coarse cubes and goes down:
each step splits the cubes that may still hold one of the nearest places, and
drops those that are further away than enough others surely are.  Neither the
date line nor the poles are special, and no point meets all places.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratescope.functions.stats import bonferroni, normal_p_value
from ratescope.functions.validity import plain_postal_code
from ratescope.operators.relational import grid_join

EARTH_RADIUS_KM = 6371.0
KM_DECIMALS = 6
#: Edges of the grid's cubes are 2 to the power of minus these numbers: 3200, 800, 200, 50 and 12 km.
GRID_BITS = (1, 3, 5, 7, 9)
#: Larger than any rounding of a distance, in units of the earth's radius.
SLACK = 1e-8
AXES = ("x", "y", "z")


def distance_km(a: str, b: str) -> Column:
    """Great-circle distance of the locations in the columns ``{a}latitude``, ``{a}longitude`` and those of ``b``."""
    lat_a, lon_a, lat_b, lon_b = (F.radians(f"{side}{c}") for side in (a, b) for c in ("latitude", "longitude"))
    h = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _on_sphere(df: DataFrame, prefix: str = "") -> DataFrame:
    lat, lon = F.radians(f"{prefix}latitude"), F.radians(f"{prefix}longitude")
    return df.withColumns({f"{prefix}x": F.cos(lat) * F.cos(lon), f"{prefix}y": F.cos(lat) * F.sin(lon), f"{prefix}z": F.sin(lat)})


def _cell(bits: int) -> Column:
    """Number of the cube that holds a point."""
    at = [F.floor((F.col(a) + 1) * (1 << bits)).cast("long") for a in AXES]
    return F.shiftleft(at[0], 40) + F.shiftleft(at[1], 20) + at[2]


def _cells(places: DataFrame, bits: int, above: int | None) -> DataFrame:
    """The cubes that hold places, with their number, centre, and the cube of the step before."""
    corner = [F.floor((F.first(a) + 1) * (1 << bits)) for a in AXES]
    centre = [((c + 0.5) / (1 << bits) - 1).alias(f"cell_{a}") for c, a in zip(corner, AXES, strict=True)]
    return places.withColumn("cell", _cell(bits)).withColumn("parent", _cell(above) if above is not None else F.lit(0)).groupBy("cell", "parent").agg(
        F.count("*").alias("places"), *centre
    )


def nearest_places(points: DataFrame, places: DataFrame, k: int = 1, others: bool = False) -> DataFrame:
    """The ``k`` places nearest to each point, with fewer rows only if there are fewer places.

    Both sides have ``id, latitude, longitude`` and no id twice.  Returns ``id,
    place, distance_km, rank``.  Of places at the same distance (to 6 decimals),
    smaller ids come first.  With ``others``, a place of the point's own id isn't
    its neighbour.  Points and places without a location are left out.
    """
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    names = {"id": "point", "latitude": "at_latitude", "longitude": "at_longitude"}
    points = _on_sphere(points.where(located).select(*(F.col(c).alias(n) for c, n in names.items())), "at_")
    places = _on_sphere(places.where(located).select("id", "latitude", "longitude"))
    wanted = k + 1 if others else k
    by_far = Window.partitionBy("point").orderBy("far").rowsBetween(Window.unboundedPreceding, 0)
    found, above = None, None
    for bits in GRID_BITS:
        cells = _cells(places, bits, above)
        if found is None:  # at most 56 cubes of this size meet the sphere
            met = grid_join(cells, points, int(points.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        else:
            met = found.join(cells, "parent")
        centre = F.sqrt(reduce(lambda a, b: a + b, [F.pow(F.col(f"cell_{a}") - F.col(f"at_{a}"), 2) for a in AXES]))
        reach = 3**0.5 / 2 / (1 << bits) + SLACK
        met = met.withColumn("near", centre - reach).withColumn("far", centre + reach)
        # The distance within which enough places surely lie.
        met = met.withColumn("enough", F.when(F.sum("places").over(by_far) >= wanted, F.col("far")))
        met = met.withColumn("limit", F.min("enough").over(Window.partitionBy("point")))
        found = met.where(F.col("limit").isNull() | (F.col("near") <= F.col("limit"))).select(*points.columns, F.col("cell").alias("parent"))
        above = bits
    pairs = found.join(places.withColumn("parent", _cell(above)), "parent")
    if others:
        pairs = pairs.where("id != point")
    pairs = pairs.select(F.col("point").alias("id"), F.col("id").alias("place"), distance_km("at_", "").alias("distance_km"))
    order = Window.partitionBy("id").orderBy(F.round("distance_km", KM_DECIMALS), "place")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def communities(businesses: DataFrame) -> DataFrame:
    """``zip5, latitude, longitude`` of every plain postal code with venues: the mean of their locations."""
    venues = businesses.select(plain_postal_code(F.col("postal_code")).alias("zip5"), "latitude", "longitude")
    return venues.where("zip5 IS NOT NULL").groupBy("zip5").agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))


def hospital_places(places: DataFrame, usage: DataFrame) -> DataFrame:
    """``id, latitude, longitude, mean_usage`` of the communities whose postal code has a bed usage."""
    return places.join(usage.select(F.col("zip").alias("zip5"), "mean_usage"), "zip5").withColumnRenamed("zip5", "id")


def nearest_usage(places: DataFrame, usage: DataFrame) -> DataFrame:
    """Each community with its nearest hospital zip, which is itself if it has hospitals, and the bed usage there."""
    hospitals = hospital_places(places, usage)
    own = hospitals.select(F.col("id").alias("zip5"), F.col("id").alias("hospital_zip"), F.lit(0.0).alias("distance_km"))
    rest = places.join(hospitals.select(F.col("id").alias("zip5")), "zip5", "left_anti").withColumnRenamed("zip5", "id")
    near = nearest_places(rest, hospitals).select(F.col("id").alias("zip5"), F.col("place").alias("hospital_zip"), "distance_km")
    values = hospitals.select(F.col("id").alias("hospital_zip"), "mean_usage")
    found = own.unionByName(near).join(values, "hospital_zip")
    return places.select("zip5").join(found, "zip5", "left").select("zip5", "hospital_zip", "distance_km", "mean_usage")


def usage_clusters(hospitals: DataFrame, neighbors: int = 5) -> DataFrame:
    """Do a place and its nearest neighbours together have a higher or lower bed usage than chance would give?

    The mean of each group is compared with the means of random groups of the
    same size, drawn without replacement from all places (the Getis-Ord
    statistic with equal weights).  ``hospitals`` has ``id, latitude, longitude,
    mean_usage``.  The test is null for fewer than ``neighbors`` + 2 places or if
    all have the same usage.
    """
    values = hospitals.select(F.col("id").alias("place"), F.col("mean_usage").alias("value"))
    near = nearest_places(hospitals, hospitals, neighbors, others=True).select("id", "place")
    group = near.unionByName(hospitals.select("id", F.col("id").alias("place"))).join(values, "place")
    means = group.groupBy("id").agg(F.avg("value").alias("group_usage"))
    size = neighbors + 1
    flat = F.round(F.max("mean_usage"), 12) == F.round(F.min("mean_usage"), 12)
    total = hospitals.agg(F.count("*").alias("n"), F.avg("mean_usage").alias("m"), F.stddev_pop("mean_usage").alias("s"), flat.alias("flat")).first()
    n = total.n
    joined = hospitals.join(means, "id")
    if n <= size or total.flat:
        null = F.lit(None).cast("double")
        return joined.select(F.col("id").alias("zip"), "mean_usage", "group_usage", null.alias("z"), null.alias("p_value"), null.alias("p_adjusted"))
    error = total.s * ((n - size) / (size * (n - 1))) ** 0.5
    tested = joined.withColumn("z", (F.col("group_usage") - total.m) / error).withColumn("p_value", normal_p_value(F.col("z")))
    return tested.select(F.col("id").alias("zip"), "mean_usage", "group_usage", "z", "p_value", bonferroni(F.col("p_value"), n).alias("p_adjusted"))
