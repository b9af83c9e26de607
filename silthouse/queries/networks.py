"""Artist graph queries based on listener transitions and shared track credits."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silthouse import music
from silthouse.music import read_archive, read_table
from silthouse.operators import graph
from silthouse.operators.sessions import count_transitions
from silthouse.operators.star import join_dimension


def artist_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return artist-to-artist edges, weighted by how often users played them consecutively."""
    track_artists = read_table(spark, data_dir, "dim_track").select(
        "track_id", "artist_id"
    )
    plays = read_table(spark, data_dir, "fact_stream")
    artist_plays = join_dimension(plays, track_artists, "track_id", "inner")
    return count_transitions(
        artist_plays, "user_id", ["stream_timestamp", "stream_id"], "artist_id", plays
    )


def artist_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's PageRank in the transition graph. The scores sum to 1."""
    return graph.page_rank(artist_transitions(spark, data_dir)).toDF(
        "artist_id", "score"
    )


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect artist communities with more internal transitions than popularity alone predicts."""
    communities = graph.detect_communities(artist_transitions(spark, data_dir))
    return communities.toDF("artist_id", "community_id", "community_size")


def linked_artist_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of artists that were credited on the same track over time.

    Linking each artist to the track's minimum artist ID connects them without generating all pairs.
    """
    credits = read_archive(spark, data_dir, music.TRACKS).select(
        "track_id", "artist_id"
    )
    min_artist_id = F.min("artist_id").over(Window.partitionBy("track_id"))
    edges = (
        credits.dropna()
        .distinct()
        .select(F.col("artist_id").alias("src"), min_artist_id.alias("dst"))
    )
    return graph.connected_components(edges).toDF("artist_id", "group_id", "group_size")
