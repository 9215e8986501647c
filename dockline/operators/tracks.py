"""Tracks made out of chart entries: regional rankings and groups that sound alike."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockline import schemas, workspace

AUDIO_FEATURES = [name for name in schemas.AUDIO_COLUMNS if name.startswith("af_")]
CLUSTERS = 8
# Independent starts of the clustering; the tightest result counts.
STARTS = 3
MAX_ITERATIONS = 60

# What a catalogue says about a track, each by majority.
AGREED_COLUMNS = ["title", "artist", "album", "duration_ms", "explicit", "release_date"]


def top_tracks(entries: DataFrame, top: int) -> DataFrame:
    """The ``top`` most streamed tracks of every region and their share of its streams.

    ``entries`` should be free of repeated rows.  Entries without a region, a
    track or streams are ignored.  Equal totals go by the track's id.
    """
    known = entries.where(F.col("region").isNotNull() & F.col("track_id").isNotNull() & F.col("streams").isNotNull())
    totals = known.groupBy("region", "track_id").agg(F.min("title").alias("title"), F.sum("streams").alias("total_streams"))
    regions = known.groupBy("region").agg(F.sum("streams").alias("region_streams"))
    # Each task keeps only its best rows of a region before they are ranked together.
    order = Window.partitionBy("region").orderBy(F.desc("total_streams"), "track_id")
    ranked = totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    share = F.when(F.col("region_streams") != 0, F.col("total_streams") / F.col("region_streams"))
    return ranked.join(regions, "region").select("region", "rank", "track_id", "title", "total_streams", share.alias("share"))


def track_sounds(entries: DataFrame) -> DataFrame:
    """Mean audio features of every track; missing and infinite values count as 0."""
    def clean(name: str) -> F.Column:
        value = F.col(name).cast("double")
        return F.when(value.isNull() | F.isnan(value) | (F.abs(value) == float("inf")), 0.0).otherwise(value)

    return entries.where(F.col("track_id").isNotNull()).groupBy("track_id").agg(*[F.avg(clean(name)).alias(name) for name in AUDIO_FEATURES])


def cluster_tracks(sounds: DataFrame, clusters: int = CLUSTERS, starts: int = STARTS) -> DataFrame:
    """Group tracks by their scaled audio features with k-means: ``track_id`` and ``cluster``.

    A single start may end in a poor grouping, so the tightest of several
    counts.  Tracks with equal values share a cluster.
    """
    if sounds.isEmpty():
        return sounds.select("track_id", F.lit(0).alias("cluster"))
    assembled = VectorAssembler(inputCols=AUDIO_FEATURES, outputCol="values").transform(sounds)
    scaler = StandardScaler(inputCol="values", outputCol="features", withMean=True, withStd=True).fit(assembled)
    folder = workspace.run_folder(sounds.sparkSession, "track-sounds")
    scaler.transform(assembled).select("track_id", "features").write.parquet(folder)
    scaled = sounds.sparkSession.read.parquet(folder).persist()
    models = [KMeans(k=clusters, maxIter=MAX_ITERATIONS, tol=0.0, seed=seed).fit(scaled) for seed in range(starts)]
    best = min(models, key=lambda model: model.summary.trainingCost)
    scaled.unpersist()
    return best.transform(scaled).select("track_id", F.col("prediction").alias("cluster"))


def agreed_tracks(entries: DataFrame) -> DataFrame:
    """One record per track, each column with the value that most of its entries give.

    Nulls have no vote, and equal counts go to the smallest value.  The columns
    are decided one by one, so a record may combine several entries.  Values
    are counted before and after the shuffle, and a track that holds most
    entries leaves one row per task and value.  Adds the best ``rank`` and the
    number of ``entries``.
    """
    known = entries.where(F.col("track_id").isNotNull())
    sets = [["track_id", name] for name in AGREED_COLUMNS]
    votes = known.groupingSets(sets, "track_id", *AGREED_COLUMNS).agg(
        F.count("*").alias("votes"), F.min("rank").alias("rank"), F.grouping(AGREED_COLUMNS[0]).alias("other_column"))
    winners = [F.min(F.when(F.col(name).isNotNull(), F.struct(-F.col("votes"), F.col(name).alias("value")))).alias(name) for name in AGREED_COLUMNS]
    records = votes.groupBy("track_id").agg(*winners, F.min("rank").alias("best_rank"), F.sum(F.when(F.col("other_column") == 0, F.col("votes"))).alias("entries"))
    return records.select("track_id", *[F.col(name).getField("value").alias(name) for name in AGREED_COLUMNS], "best_rank", "entries")
