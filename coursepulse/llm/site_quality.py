"""Document quality from the text and from where it was published.

A classifier scores each text by its figures. Sites and their sections have quality
rates of their own, but most have few documents. Hierarchical empirical Bayes shrinks
a section's rate towards its site's, and a site's towards the corpus rate; how far
depends on how much sites differ in the data, estimated by moments. The shrunk rate
shifts the classifier's log-odds.

Sites and sections are summed by grouped aggregation. A document's own evidence is
taken out of its site's sums, so that it is not counted twice.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.common import stored
from coursepulse.llm.quality_rules import text_figures

#: Most labelled rows that the classifier is fitted on.
FIT_ROWS = 20_000
FEATURES = ["symbols", "capitals", "echoes", "repeats", "copied_lines", "long_words", "length"]


def text_features(text: Column) -> dict[str, Column]:
    """Shares between 0 and 1 of a text's words, letters or lines that look like noise."""
    f = text_figures(text)
    share = lambda part, whole: F.least(F.lit(1.0), part / F.greatest(whole, F.lit(1)))
    return {
        "symbols": share(f["n_symbols"], f["n_words"]),
        "capitals": share(f["n_capitals"], f["word_chars"]),
        "echoes": share(f["n_echo_words"], f["n_words"]),
        "repeats": share(f["n_repeat_words"], f["n_words"]),
        "copied_lines": share(f["n_dup_lines"], f["n_words"]),
        "long_words": share(f["word_chars"] / 20, f["n_words"]),
        "length": share(F.log1p(f["n_words"]), F.lit(12)),
    }


def _odds(rate: Column) -> Column:
    safe = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), rate))
    return F.log(safe / (1 - safe))


def _strength(groups: DataFrame, overall: Column) -> Column:
    """Documents that the prior counts for: few if groups differ more than chance explains, many if not."""
    chance = overall * (1 - overall)
    observed = F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - F.col("prior"), 2))
    between = (observed - chance * F.count(F.lit(1))) / F.sum("n")
    return F.greatest(F.lit(1.0), F.least(F.lit(1e6), chance / F.greatest(between, F.lit(1e-9))))


def site_quality(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, site_col: str, section_col: str, label_col: str, fit_rows: int = FIT_ROWS
) -> DataFrame:
    """One row per row of ``docs``: id, text_score, site_rate, section_rate, quality and kept.

    ``labels`` has the id and a label of 1 for good and 0 for bad; rows without a
    label are ignored. Labelled documents count with their label and others with
    their score. ``quality`` is the probability of a good text, ``kept`` whether it is
    0.5 or more. Null texts count as empty. Null sites and sections are groups of
    their own. With labels of one kind only, or none, the classifier has no evidence
    and every text scores the share of good labels (0.5 without labels).
    """
    told = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("__told")).agg(F.max(F.col(label_col).cast("double")).alias("label"))
    figures = docs.select(F.col(id_col).alias("id"), F.col(site_col).alias("site"), F.col(section_col).alias("section"), *[c.alias(n) for n, c in text_features(F.col(text_col)).items()])
    known = stored(figures.join(told, F.col("id") == F.col("__told"), "left").drop("__told"), "quality_figures")
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    sample = stored(known.where("label is not null").orderBy(F.xxhash64("id"), "id").limit(fit_rows), "quality_sample")
    kinds = [row["label"] for row in sample.select("label").distinct().collect()]
    if len(kinds) == 2:
        model = LogisticRegression(featuresCol="features", labelCol="label", regParam=1e-4, maxIter=100).fit(vectors.transform(sample))
        scored = model.transform(vectors.transform(known)).withColumn("text_score", vector_to_array("probability")[1])
    else:
        scored = known.withColumn("text_score", F.lit(float(kinds[0]) if kinds else 0.5))
    scored = stored(scored.select("id", "site", "section", "text_score", F.coalesce("label", "text_score").alias("good")), "quality_scores")

    mean = scored.agg(F.coalesce(F.avg("good"), F.lit(0.5))).first()[0]
    sections = stored(scored.groupBy("site", "section").agg(F.count(F.lit(1)).alias("n"), F.sum("good").alias("good")), "sections")
    sites = stored(sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good")), "sites")
    site_weight = sites.withColumn("prior", F.lit(mean)).agg(_strength(sites, F.lit(mean))).first()[0] or 1.0
    same_site = F.col("a.site").eqNullSafe(F.col("b.site"))
    nested = sections.alias("a").join(sites.alias("b"), same_site).select("a.*", F.col("b.n").alias("site_n"), F.col("b.good").alias("site_good"))
    section_weight = nested.withColumn("prior", F.col("site_good") / F.col("site_n")).agg(_strength(nested, F.lit(mean))).first()[0] or 1.0

    here = F.col("a.site").eqNullSafe(F.col("b.site")) & F.col("a.section").eqNullSafe(F.col("b.section"))
    site_rate = (F.col("site_good") - F.col("a.good") + site_weight * mean) / (F.col("site_n") - 1 + site_weight)
    section_rate = (F.col("b.good") - F.col("a.good") + section_weight * F.col("site_rate")) / (F.col("b.n") - 1 + section_weight)
    quality = 1 / (1 + F.exp(-(_odds(F.col("text_score")) + _odds(F.col("section_rate")) - _odds(F.lit(mean)))))
    return (
        scored.alias("a").join(nested.alias("b"), here)
        .withColumn("site_rate", site_rate).withColumn("section_rate", section_rate).withColumn("quality", quality)
        .select("id", "text_score", "site_rate", "section_rate", "quality", (F.col("quality") >= 0.5).alias("kept"))
    )
