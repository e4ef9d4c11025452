"""The whole clustering job: features, choice of k, fit, outliers, scores,
profiles and names, written as results.

Defaults follow the command-line preset: 3,000 hash buckets, minimum document
frequency 2, k = 5 and at most 50 k-means rounds.  Passing `k=None` sweeps
k over `k_range` instead and keeps the fit with the best composite score.

Only model-sized values reach the driver: the IDF weights, the k centres, the
cluster statistics and a handful of scalars.  The feature rows are persisted
once and reused by every fit and score.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.feature import IDFModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmap.functions.vectors import sparse_parts
from quillmap.operators import cleaning, feed, kmeans, naming, outliers, profiles, quality, requests, stats
from quillmap.operators import features as feat
from quillmap.plans import collection
from quillmap.plans.corpus import corpus
from quillmap.plans.features import stop_words
from quillmap.sources import papers, report
from quillmap.sources.schemas import TABLES
from quillmap.sources.storage import work_folder
from quillmap.sources.tables import read_table

# The categories collected when a run names none.
DEFAULT_CATEGORIES = [
    "cs.AI", "cs.ML", "cs.LG", "cs.CV", "cs.CL", "cs.NE", "cs.IR", "cs.RO", "cs.CR", "cs.DB", "cs.SE", "cs.DS", "cs.DC",
    "math.ST", "math.PR", "math.OC", "math.NA", "stat.ML", "stat.ME", "physics.data-an", "physics.comp-ph",
    "cond-mat.stat-mech", "cond-mat.soft", "q-bio.QM", "q-bio.MN", "q-bio.CB", "q-bio.BM", "econ.EM", "econ.TH", "econ.GN",
]
DEFAULT_CORPUS_SIZE = 5000


@dataclass
class ClusteringRun:
    """Outputs of one run; `results` is the exported folder read back."""

    k: int
    results: DataFrame
    profiles: DataFrame
    summary: DataFrame
    sweep: DataFrame | None
    silhouette: float | None
    paths: dict[str, str]


def run_clustering(
    spark: SparkSession,
    records: DataFrame,
    stop_word_list: Sequence[str],
    labels: DataFrame,
    out: str,
    k: int | None = 5,
    k_range: Sequence[int] = quality.SWEEP_KS,
    num_features: int = feat.NUM_FEATURES,
    min_df: int = feat.MIN_DF,
    max_iter: int = 50,
    seed: int = 123,
    n_words: int = profiles.TOP_WORDS,
    normalize: bool = False,
    exact_quantiles: bool = True,
    report_time: str | None = None,
) -> ClusteringRun:
    """Cluster prepared paper records and write results, profiles, summary and report under `out`."""
    f = feat.tfidf(records, stop_word_list, num_features, min_df, normalize)
    rows = f.rows.drop("words", "tf").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sweep = None
        if k is None:
            sweep, fits = quality.sweep_fits(rows, num_features, k_range)
            papers.write_records(sweep, f"{out}/sweep", mode="overwrite")
            sweep = spark.read.parquet(f"{out}/sweep")
            k = int(quality.choose_k(sweep).first()["k"])
            fit = fits[k]
        else:
            fit = kmeans.fit_kmeans(rows, k, num_features, max_iter=max_iter, seed=seed)
        centres = {i: c for i, c in enumerate(fit.centres)}
        assigned = kmeans.assign_nearest(rows, fit.centres).drop("sq_distance")
        assigned = kmeans.distance_to_centres(assigned, "cluster", centres)
        flagged = outliers.flag_outliers(
            assigned, thresholds=outliers.outlier_thresholds(assigned, exact=exact_quantiles)
        )
        final = outliers.reassign_outliers(flagged, k).persist(StorageLevel.MEMORY_AND_DISK)
        final_stats = kmeans.cluster_statistics(final, "cluster", num_features)
        sil = kmeans.silhouette(final, "cluster", final_stats).first()["silhouette"]
        prof = profiles.cluster_profiles(final, n_words)
        names = naming.name_clusters(prof, labels, outlier_cluster=k)
        labelled = naming.attach_names(final, names)
        paths = {
            "results": f"{out}/results",
            "profiles": f"{out}/profiles",
            "summary": f"{out}/summary",
            "report": f"{out}/report",
        }
        results = papers.write_results(labelled, paths["results"], mode="overwrite", partition_by_cluster=True)
        balance = quality.cluster_balance(final)
        summary = stats.run_summary(final, k, sil, balance)
        papers.write_records(prof, paths["profiles"], mode="overwrite")
        papers.write_records(summary, paths["summary"], mode="overwrite")
        stamp = report_time or spark.sql("SELECT date_format(current_timestamp(), 'yyyy-MM-dd HH:mm:ss')").first()[0]
        report.write_report(report.report_lines(prof, stamp), paths["report"], mode="overwrite")
        final.unpersist()
    finally:
        rows.unpersist()
        f.release()
    return ClusteringRun(
        k=k,
        results=results,
        profiles=spark.read.parquet(paths["profiles"]),
        summary=spark.read.parquet(paths["summary"]),
        sweep=sweep,
        silhouette=sil,
        paths=paths,
    )


def cluster_corpus_summary(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the clustering job with k chosen by the sweep; return each cluster's profile with the run's scores."""
    run = run_clustering(
        spark, corpus(spark, folder), stop_words(spark, folder), read_table(spark, folder, "category_labels"),
        out or work_folder(spark, "clustering"), k=None)
    composite = quality.choose_k(run.sweep).first()["composite"]
    names = run.results.groupBy("cluster").agg(F.max("cluster_name").alias("cluster_name"))
    scores = run.summary.select(
        "cluster", "k", F.lit(composite).alias("composite"), "silhouette", "total_papers", "coefficient_variation",
        "balance_score", "is_balanced")
    return scores.join(names, "cluster").join(run.profiles, "cluster").select(
        *[c for c in scores.columns if c != "cluster"], "cluster", "cluster_name", "size", "percentage", "top_words",
        "top_categories", "sample_titles", "dominant_category", "homogeneity", "category_diversity", "avg_distance",
        "outlier_count")


def collect_and_cluster(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Collect the default corpus from the feed, cluster it in five and return the labelled papers.

    Writes the corpus, the results and the report under `out`; fails when no
    paper is collected.
    """
    out = out or work_folder(spark, "collect-and-cluster")
    asked = spark.createDataFrame(
        [(0, None, "category", DEFAULT_CATEGORIES, None, DEFAULT_CORPUS_SIZE)], TABLES["collection_requests"])
    reqs = requests.validate_collection_requests(asked)
    collected = collection.collected(
        collection.listing(spark, folder), reqs, read_table(spark, folder, "allowed_categories"), shared=False)
    paths = collection.write_collection(reqs, collected, f"{out}/collection")
    papers_found = collection.read_corpora(spark, paths["corpus"]).drop("request_id")
    if papers_found.isEmpty():
        raise ValueError("no paper of the default categories in the feed")
    run = run_clustering(
        spark, papers_found, stop_words(spark, folder), read_table(spark, folder, "category_labels"), f"{out}/clusters", k=5)
    return run.results.select("id", "title", "published", "primary_category", "cluster", "cluster_name")


def save_model(spark: SparkSession, folder: str, path: str, k: int = 5, rounds: int = 3) -> None:
    """Fit k-means from fixed starting centres on the corpus and save its IDF model and centres, replacing earlier ones."""
    f = feat.tfidf(corpus(spark, folder), stop_words(spark, folder))
    rows = f.rows.select("title", "indices", "values").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        start = kmeans.start_centres(rows, k, [F.col("title").asc()], f.num_features)
        centres = kmeans.lloyd_rounds(rows, start, rounds, f.num_features)
    finally:
        rows.unpersist()
        f.release()
    f.idf.write().overwrite().save(f"{path}/idf")
    papers.write_records(kmeans.centres_frame(spark, centres), f"{path}/centres", mode="overwrite")


def label_papers(records: DataFrame, stop_word_list: Sequence[str], path: str) -> DataFrame:
    """Add `cluster` and `sq_distance` to records by the model saved under `path`.

    Every record is labelled on its own; one without known words is the zero vector.
    """
    spark = records.sparkSession
    idf = IDFModel.load(f"{path}/idf")
    centres = [r["center"] for r in spark.read.parquet(f"{path}/centres").orderBy("cluster").collect()]
    tokens = feat.with_tokens(cleaning.clean_text(records), stop_word_list)
    vectors = idf.transform(feat.term_frequencies(tokens, num_features=idf.idf.size))
    parts = sparse_parts("features")
    return kmeans.assign_nearest(
        vectors.withColumns({"indices": parts["indices"], "values": parts["values"]}), centres, digits=9)


def label_new_papers(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Put the newest version of each newly arrived paper into the clusters of the saved model."""
    path = out or work_folder(spark, "model")
    save_model(spark, folder, path)
    arrived = read_table(spark, folder, "feed_arrivals").where(F.col("entry_id").rlike(feed.VERSION_SUFFIX))
    labelled = label_papers(feed.latest_entries(arrived), stop_words(spark, folder), path)
    return labelled.select("paper_id", "entry_id", F.col("cluster").cast("int"), F.col("sq_distance").cast("double"))


def cluster_corpus(spark: SparkSession, folder: str, out: str | None = None, k: int | None = None) -> DataFrame:
    """Prepare the folder's paper records, choose k by a sweep unless given, cluster and return the exported results."""
    run = run_clustering(
        spark,
        corpus(spark, folder),
        stop_words(spark, folder),
        read_table(spark, folder, "category_labels"),
        out or work_folder(spark, "clustering"),
        k=k,
    )
    return run.results.select(*[c for c in run.results.columns]).withColumn("cluster", F.col("cluster").cast("int"))
