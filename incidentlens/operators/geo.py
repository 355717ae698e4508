"""Coordinates, hotspot tiers and map layers.

The gazetteer holds (place_name, lat, lon, source) with a primary and a
fallback source per place.  A location takes the primary pair when both of
its values are known, else the fallback pair: the pair is chosen as a whole,
so latitude and longitude never come from different sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentlens.functions.bands import band_color, observed_band, tier_color
from incidentlens.functions.dates import iso_date
from incidentlens.functions.labels import feature_popup, hotspot_popup, risk_popup
from incidentlens.functions.text import squeeze_spaces
from incidentlens.storage import cut_lineage

SOURCE_ORDER = ("primary", "fallback")
#: Letters by which a misspelt name may differ from the place it means.
MOST_CHANGES = 2


def resolved_places(gazetteer: DataFrame, sources=SOURCE_ORDER) -> DataFrame:
    """One row per place: (location, lat, lon, source) from the best source
    whose pair is complete."""
    complete = gazetteer.where(
        F.col("lat").isNotNull() & ~F.isnan("lat") & F.col("lon").isNotNull() & ~F.isnan("lon") & F.col("source").isin(*sources)
    )
    rank = F.create_map(*[F.lit(x) for i, s in enumerate(sources) for x in (s, i)])[F.col("source")]
    best = complete.groupBy("place_name").agg(
        F.min_by(F.struct("lat", "lon", "source"), rank).alias("p")
    )
    return best.select(F.col("place_name").alias("location"), "p.lat", "p.lon", "p.source")


def geocode(locations: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Coordinates for each location (exact name match), NULL when unknown."""
    places = resolved_places(gazetteer)
    return locations.join(places, locations["location"] == places["location"], "left").select(
        locations["location"], places["lat"], places["lon"], places["source"]
    )


def _letter_groups(name: Column, length: Column, start: Column, shift: Column) -> Column:
    """Three groups of letters that part a name of ``length``, read ``shift`` letters
    later; each with the length and its number."""
    cut = lambda n: F.floor(length * n / 3).cast("int")
    return F.array(*[
        F.struct(length.alias("length"), F.lit(n).alias("group"), F.substring(name, start + cut(n) + shift, cut(n + 1) - cut(n)).alias("letters"))
        for n in range(3)
    ])


def locate_misspelt(cities: DataFrame, gazetteer: DataFrame, city: str = "city") -> DataFrame:
    """The place that each distinct city text means, with its distance and coordinates.

    A name equal to a place as stored takes it.  Otherwise case and surplus white space
    are dropped, and the nearest place is taken if at most two letters, and at most a
    quarter of the city's, are inserted, deleted or replaced, and no other is as near.

    Two changes leave at least one of three groups of a place's letters whole, at most
    two letters from its own position.  So only places that share such a group with a
    city are compared, however long the gazetteer is.
    """
    plain = lambda c: squeeze_spaces(F.lower(c))
    places = cut_lineage(resolved_places(gazetteer).select(F.col("location").alias("place_name"), "lat", "lon", plain("location").alias("plain")))
    names = cities.select(F.col(city).alias("city")).where("city is not null").distinct()
    names = cut_lineage(names.join(places.select(F.col("place_name").alias("city"), F.lit(0).alias("distance"), "lat", "lon"), "city", "left"))
    open_ = names.where("distance is null").select("city", plain("city").alias("written"))
    index = places.select("place_name", "plain", F.explode(_letter_groups(F.col("plain"), F.length("plain"), F.lit(1), F.lit(0))).alias("key"))
    moves = F.sequence(F.lit(-MOST_CHANGES), F.lit(MOST_CHANGES))
    wanted = open_.select("city", "written", F.explode(moves).alias("longer")).select("*", F.explode(moves).alias("shift"))
    wanted = wanted.select("city", "written", F.explode(_letter_groups(F.col("written"), F.length("written") + F.col("longer"), F.lit(1), F.col("shift"))).alias("key"))
    distance = F.levenshtein("written", "plain")
    near = wanted.join(index, "key").select("city", "place_name", distance.alias("distance"), F.length("written").alias("letters")).distinct()
    near = near.where((F.col("distance") <= MOST_CHANGES) & (F.col("distance") * 4 <= F.col("letters")))
    nearest = near.groupBy("city", "distance").agg(F.min("place_name").alias("place_name"), F.count("*").alias("places"))
    best = nearest.groupBy("city").agg(F.min(F.struct("distance", "place_name", "places")).alias("best")).where("best.places = 1")
    guessed = open_.join(best, "city", "left").select("city", "best.place_name", "best.distance")
    guessed = guessed.join(places.drop("plain"), "place_name", "left").select("city", "place_name", "distance", "lat", "lon")
    exact = names.where("distance = 0").select("city", F.col("city").alias("place_name"), "distance", "lat", "lon")
    return exact.unionByName(guessed)


def geo_dimension(panel: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Distinct non-NULL panel locations that have coordinates."""
    places = resolved_places(gazetteer)
    located = panel.select("location").where(F.col("location").isNotNull()).distinct()
    return places.join(located, "location", "left_semi").select("location", "lat", "lon")


def attach_coordinates(panel: DataFrame, geo: DataFrame) -> DataFrame:
    """Left-join one coordinate pair per location onto panel rows."""
    return panel.join(geo, "location", "left")


def location_means(panel: DataFrame) -> DataFrame:
    """location, mean_count, periods over each location's panel rows."""
    return panel.groupBy("location").agg(
        F.avg(F.col("incident_count").cast("double")).alias("mean_count"),
        F.count(F.lit(1)).alias("periods"),
    )


def observed_bands(panel: DataFrame, thresholds=(50.0, 150.0)) -> DataFrame:
    means = location_means(panel)
    return means.select("location", "mean_count", observed_band("mean_count", thresholds).alias("band"))


def located_means(panel: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Mean count of each location with coordinates: aggregate first, then
    join the few resulting rows to the gazetteer."""
    return location_means(panel).join(resolved_places(gazetteer).drop("source"), "location")


def risk_markers(panel: DataFrame, gazetteer: DataFrame, thresholds=(50.0, 150.0), radius: float = 10.0) -> DataFrame:
    m = located_means(panel, gazetteer).withColumn("band", observed_band("mean_count", thresholds))
    return m.select(
        "location", "lat", "lon", "mean_count", "band",
        band_color("band").alias("color"),
        F.lit(float(radius)).alias("radius"),
        risk_popup("location", "band", "mean_count").alias("popup"),
    )


def hotspot_markers(tiers: DataFrame) -> DataFrame:
    """Marker per tiered location: radius grows with the mean relative to the
    largest mean of the layer; colour by tier; popup with the mean."""
    top = tiers.agg(F.max("mean_count")).first()[0]
    top = 0.0 if top is None else float(top)
    return tiers.select(
        "location", "lat", "lon", "mean_count", "cluster",
        (F.lit(6.0) + F.lit(6.0) * F.col("mean_count") / F.lit(top + 1.0)).alias("radius"),
        tier_color("cluster").alias("color"),
        hotspot_popup("location", "mean_count").alias("popup"),
    )


def geojson_features(panel: DataFrame, geo: DataFrame) -> DataFrame:
    """One point feature per located panel row, with the written JSON text."""
    rows = panel.join(geo, "location", "inner")
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Point").alias("type"), F.array(F.col("lon"), F.col("lat")).alias("coordinates")).alias("geometry"),
        F.struct(
            iso_date("period").alias("time"),
            feature_popup("location", "incident_count").alias("popup"),
            F.col("incident_count").alias("crime_count"),
        ).alias("properties"),
    )
    return rows.select(
        "location", "period", "lon", "lat",
        iso_date("period").alias("time"),
        feature_popup("location", "incident_count").alias("popup"),
        F.col("incident_count").alias("crime_count"),
        F.to_json(feature).alias("feature_json"),
    )


def period_collections(features: DataFrame) -> DataFrame:
    """One FeatureCollection document per period, features by location.

    A period's group holds one feature per located location, so its size is
    bounded by the number of places, not by the number of incidents.
    """
    grouped = features.groupBy("period").agg(
        F.count(F.lit(1)).alias("feature_count"),
        F.sort_array(F.collect_list(F.struct("location", "feature_json"))).alias("fs"),
    )
    body = F.concat(
        F.lit('{"type":"FeatureCollection","features":['),
        F.array_join(F.transform("fs", lambda s: s["feature_json"]), ","),
        F.lit("]}"),
    )
    return grouped.select("period", "feature_count", body.alias("document"))
