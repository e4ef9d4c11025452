"""Readable cluster names, category labels, and names attached to rows.

Names come from an ordered rule list evaluated as one `CASE WHEN` chain over
each cluster's top three words (W) and top two categories (C); the first
matching rule wins.  The rules are data, so a caller can supply their own.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmap.functions.text import WHITE_SPACE_RUN

THEME_DICTIONARY = "backend_short"
RESULTS_DICTIONARY = "results_page"
OUTLIER_NAME = "Mixed/Other Fields"
OUTLIER_THEME = "Mixed"
OUTLIER_KEYWORDS = "Various Topics"


@dataclass(frozen=True)
class NamingRule:
    """A rule fires when W holds one of `words` and (if given) C one of `categories`.

    `name` may use {theme} and {keywords}.
    """

    words: tuple[str, ...]
    name: str
    categories: tuple[str, ...] = field(default=())


# The default rules, in the order they are tried.
DEFAULT_RULES: tuple[NamingRule, ...] = (
    NamingRule(("learning", "model"), "{theme} and Vision Models", ("cs.CV",)),
    NamingRule(("learning", "model"), "{theme} and Language Models", ("cs.CL", "cs.NLP")),
    NamingRule(("learning", "model"), "{theme} and Learning"),
    NamingRule(("data", "analysis"), "Data Analysis ({keywords})"),
    NamingRule(("neural", "network"), "Neural Networks ({theme})"),
    NamingRule(("optimization", "algorithm"), "Algorithms and Optimization"),
    NamingRule(("statistical", "probability"), "Statistical Methods"),
)
FALLBACK_NAME = "{theme} ({keywords})"


def strip_all(col: Column) -> Column:
    """Trim every kind of white space from both ends."""
    return F.regexp_replace(col, f"^{WHITE_SPACE_RUN}|{WHITE_SPACE_RUN}$", "")


def dictionary_labels(labels: DataFrame, dictionary: str) -> DataFrame:
    """(code, label) of one label dictionary; repeated copies fold to one row."""
    return (
        labels.where(F.col("dictionary") == F.lit(dictionary))
        .groupBy("code")
        .agg(F.max("label").alias("label"))
    )


def _template(tmpl: str, theme: Column, keywords: Column) -> Column:
    parts: list[Column] = []
    rest = tmpl
    while rest:
        i_t, i_k = rest.find("{theme}"), rest.find("{keywords}")
        cands = [(i, n, c) for i, n, c in ((i_t, 7, theme), (i_k, 10, keywords)) if i >= 0]
        if not cands:
            parts.append(F.lit(rest))
            break
        i, n, c = min(cands, key=lambda t: t[0])
        if i:
            parts.append(F.lit(rest[:i]))
        parts.append(c)
        rest = rest[i + n:]
    return F.concat(*parts) if parts else F.lit("")


def _has_any(arr: Column, values: Sequence[str]) -> Column:
    return F.arrays_overlap(arr, F.lit(list(values)))


def name_clusters(
    profiles: DataFrame,
    labels: DataFrame,
    outlier_cluster: int | None = None,
    rules: Sequence[NamingRule] = DEFAULT_RULES,
    dictionary: str = THEME_DICTIONARY,
) -> DataFrame:
    """(cluster, cluster_name, cluster_theme, cluster_keywords) from cluster profiles.

    theme: the trimmed label of the top category in `dictionary`, else the code,
    else 'General'; keywords: the top two words with a capital first letter,
    joined by ', '.  The outlier cluster, when given, is 'Mixed/Other Fields'.
    """
    lab = dictionary_labels(labels, dictionary).select(
        F.col("code").alias("_code"), strip_all(F.col("label")).alias("_label")
    )
    p = profiles.select(
        "cluster",
        F.slice(F.transform("top_words", lambda e: e["value"]), 1, 3).alias("_w"),
        F.slice(F.transform("top_categories", lambda e: e["value"]), 1, 2).alias("_c"),
    ).withColumn("_c0", F.get(F.col("_c"), 0))
    p = p.join(lab, p["_c0"] == lab["_code"], "left")
    theme = F.when(F.col("_c0").isNull(), F.lit("General")).otherwise(F.coalesce(F.col("_label"), F.col("_c0")))
    cap = F.transform(F.slice("_w", 1, 2), lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 30)))
    keywords = F.array_join(cap, ", ")
    p = p.withColumns({"cluster_theme": theme, "cluster_keywords": keywords})
    th, kw = F.col("cluster_theme"), F.col("cluster_keywords")
    name: Column | None = None
    for rule in rules:
        cond = _has_any(F.col("_w"), rule.words)
        if rule.categories:
            cond = cond & _has_any(F.col("_c"), rule.categories)
        value = _template(rule.name, th, kw)
        name = F.when(cond, value) if name is None else name.when(cond, value)
    fallback = _template(FALLBACK_NAME, th, kw)
    name = fallback if name is None else name.otherwise(fallback)
    out = p.select(F.col("cluster").cast("int"), name.alias("cluster_name"), "cluster_theme", "cluster_keywords")
    if outlier_cluster is not None:
        is_out = F.col("cluster") == F.lit(outlier_cluster)
        out = out.select(
            "cluster",
            F.when(is_out, F.lit(OUTLIER_NAME)).otherwise(F.col("cluster_name")).alias("cluster_name"),
            F.when(is_out, F.lit(OUTLIER_THEME)).otherwise(F.col("cluster_theme")).alias("cluster_theme"),
            F.when(is_out, F.lit(OUTLIER_KEYWORDS)).otherwise(F.col("cluster_keywords")).alias("cluster_keywords"),
        )
    return out


def label_categories(
    records: DataFrame, labels: DataFrame, dictionary: str = RESULTS_DICTIONARY, category_col: str = "primary_category"
) -> DataFrame:
    """(code, label) for every distinct non-null category; unlabelled codes stand for themselves."""
    codes = records.where(F.col(category_col).isNotNull()).select(F.col(category_col).alias("code")).distinct()
    lab = dictionary_labels(labels, dictionary)
    return codes.join(lab, "code", "left").select(
        "code", F.coalesce(F.col("label"), F.col("code")).alias("label")
    )


def attach_names(df: DataFrame, names: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """Add cluster_name, cluster_theme and cluster_keywords to every row.

    `names` has one row per cluster, so it is broadcast; a cluster without a
    name gets 'Cluster {id}' and two empty strings.
    """
    n = names.select(
        F.col("cluster").alias("_nc"), F.col("cluster_name").alias("_name"),
        F.col("cluster_theme").alias("_theme"), F.col("cluster_keywords").alias("_kw"),
    )
    joined = df.join(F.broadcast(n), df[cluster_col] == n["_nc"], "left")
    return joined.withColumns({
        "cluster_name": F.coalesce(F.col("_name"), F.concat(F.lit("Cluster "), F.col(cluster_col).cast("string"))),
        "cluster_theme": F.coalesce(F.col("_theme"), F.lit("")),
        "cluster_keywords": F.coalesce(F.col("_kw"), F.lit("")),
    }).drop("_nc", "_name", "_theme", "_kw")
