"""Song catalog usage reports and entity resolution for inconsistent names and ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions import text
from playmart.operators.graph import connected_components
from playmart.operators.joins import skew_aware_join
from playmart.plans import star
from playmart.plans.measures import listener_count

_ARTIST_ATTRIBUTES = ["name", "location", "latitude", "longitude"]


def use_by_decade(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count songs, played songs and plays by the decade of each song's earliest known year. Year 0 means unknown."""
    years = (
        star.drop_nulls(catalog, "song_id")
        .groupBy("song_id")
        .agg(F.expr("min(if(year > 0, year, NULL)) AS year"))
    )
    songs = years.join(facts.groupBy("song_id").count(), "song_id", "left")
    return songs.groupBy(F.expr("year - year % 10 AS decade")).agg(
        F.expr("count(*) AS songs"),
        F.expr("count(count) AS played_songs"),
        F.expr("coalesce(sum(count), 0) AS plays"),
    )


def map_grid(facts: DataFrame, artists: DataFrame) -> DataFrame:
    """Count artists, plays and listeners per one-degree grid cell, using each artist's southernmost position."""
    geolocated = star.drop_nulls(artists, "artist_id", "latitude", "longitude")
    positions = geolocated.groupBy("artist_id").agg(
        F.expr("min(struct(latitude, longitude)) AS position")
    )
    cells = positions.selectExpr(
        "artist_id",
        "int(floor(position.latitude)) AS lat_cell",
        "int(floor(position.longitude)) AS lon_cell",
    )
    artist_counts = cells.groupBy("lat_cell", "lon_cell").agg(
        F.expr("count(*) AS artists")
    )
    artist_user_plays = skew_aware_join(
        facts.groupBy("artist_id", "user_id").count(), cells, "artist_id"
    )
    play_stats = artist_user_plays.groupBy("lat_cell", "lon_cell").agg(
        F.sum("count").alias("plays"), listener_count()
    )
    return artist_counts.join(play_stats, ["lat_cell", "lon_cell"], "left").fillna(0)


def canonical_artists(catalog: DataFrame) -> DataFrame:
    """Deduplicate artists by id, keeping the combination of attributes that appears on the most songs.

    ``descriptions`` is the number of distinct combinations. Ties are broken by ascending name, location, latitude
    and longitude, with nulls last.
    """
    variants = star.artist_records(catalog).groupBy("artist_id", *_ARTIST_ATTRIBUTES)
    variants = variants.agg(F.count_distinct("song_id").alias("songs"))
    tiebreak_sql = ", ".join(f"{name} IS NULL, {name}" for name in _ARTIST_ATTRIBUTES)
    canonical = variants.groupBy("artist_id").agg(
        F.expr(f"min(struct(-songs, {tiebreak_sql})) AS best"),
        F.expr("count(*) AS descriptions"),
    )
    return canonical.select(
        "artist_id", *(f"best.{name}" for name in _ARTIST_ATTRIBUTES), "descriptions"
    )


def identity_clusters(catalog: DataFrame) -> DataFrame:
    """Cluster artist ids that are transitively linked by shared names, ignoring case and surrounding spaces.

    The smallest id is the cluster id. Each id is linked only to the smallest id with the same name, so a common
    name produces a star graph rather than all pairs.
    """
    artists = star.drop_nulls(catalog, "artist_id")
    names = (
        artists.select("artist_id", text.normalize_case("artist_name").alias("name"))
        .filter("name <> ''")
        .distinct()
    )
    min_id_per_name = names.groupBy("name").agg(F.min("artist_id").alias("target"))
    edges = skew_aware_join(names, min_id_per_name, "name").selectExpr(
        "artist_id AS source", "target"
    )
    components = connected_components(edges).withColumnRenamed("node", "artist_id")
    sizes = components.groupBy("component").count()
    with_sizes = skew_aware_join(components, sizes, "component")
    return (
        artists.select("artist_id")
        .distinct()
        .join(with_sizes, "artist_id", "left")
        .selectExpr(
            "artist_id",
            "coalesce(component, artist_id) AS cluster_id",
            "coalesce(count, 1) AS cluster_size",
        )
    )


def tolerant_matches(
    events: DataFrame, catalog: DataFrame, tolerance_seconds: int = 1
) -> DataFrame:
    """Match each play to a catalog song, ignoring case, surrounding spaces and Unicode normalization form.

    Picks the nearest duration within the tolerance, then the smallest song id. ``song_id`` and ``length_gap`` are
    null for unmatched plays. Each distinct artist, title and length is matched once, however often it was played.
    """
    plays = star.plays(events).select("event_id", *star.MATCH_KEY)
    play_keys = (
        star.drop_nulls(plays, *star.MATCH_KEY).select(*star.MATCH_KEY).distinct()
    )
    catalog_keys = star.drop_nulls(
        star.catalog_keys(catalog), "song_id", *star.MATCH_KEY
    )
    candidates = catalog_keys.groupBy(*star.MATCH_KEY).agg(
        F.min("song_id").alias("song_id")
    )
    combined = play_keys.unionByName(candidates, allowMissingColumns=True)
    normalized = combined.withColumns(
        {
            "artist_key": text.normalize_unicode("artist"),
            "song_key": text.normalize_unicode("song"),
        }
    )

    # With plays and songs sorted by length, the best match is the previous or next song, avoiding a pairwise join.
    # Lengths are bucketed into bands as wide as the tolerance, and songs are replicated to both adjacent bands.
    band_offsets_sql = "if(song_id IS NULL, array(0), array(-1, 0, 1))"
    banded = normalized.selectExpr(
        "*", f"explode({band_offsets_sql}) AS shift"
    ).withColumn("band", F.expr(f"floor(length / {tolerance_seconds}) + shift"))
    band_window = Window.partitionBy("artist_key", "song_key", "band")
    candidate_sql = "min(if(song_id IS NULL, NULL, named_struct('position', {}, 'song_id', song_id)))"
    neighbours = banded.withColumns(
        {
            "below": F.expr(candidate_sql.format("-length")).over(
                band_window.orderBy("length")
            ),
            "above": F.expr(candidate_sql.format("length")).over(
                band_window.orderBy(F.desc("length"))
            ),
        }
    )
    nearest_sql = """least(
        nvl2(below, named_struct('length_gap', length + below.position, 'song_id', below.song_id), NULL),
        nvl2(above, named_struct('length_gap', above.position - length, 'song_id', above.song_id), NULL)
    )"""
    best_matches = neighbours.filter("song_id IS NULL").selectExpr(
        *star.MATCH_KEY, f"{nearest_sql} AS best"
    )
    return skew_aware_join(
        plays,
        best_matches.filter(f"best.length_gap <= {tolerance_seconds}"),
        star.MATCH_KEY,
        "left",
    ).selectExpr(
        "event_id",
        "best.song_id",
        "CAST(best.length_gap AS decimal(18,5)) AS length_gap",
    )
