"""Incident-domain classification: features, exact stratified split, forest
and its report."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentlens.functions.hashing import row_hash
from incidentlens.functions.numbers import nan_to_null
from incidentlens.functions.text import null_if_token
from incidentlens.operators import forest
from incidentlens.operators.encoding import build_dictionary, encode
from incidentlens.operators.ordering import positions
from incidentlens.storage import cut_lineage

CODED = {
    "crime_description": "description_code",
    "weapon_used": "weapon_code",
    "victim_gender": "gender_code",
    "city": "city_code",
    "crime_domain": "label",
}
FEATURE_COLUMNS = ("description_code", "weapon_code", "age", "gender_code", "city_code")
#: Features of the boosted classifier: codes without an order, and numbers.
UNORDERED, ORDERED = ("description_code", "weapon_code", "gender_code", "city_code"), ("age",)
#: Draws that a large table gives each tree at least, and rows that one task fits at most.
DRAWS, TASK_ROWS = 1_000_000, 2_000_000
REQUIRED = ("crime_description", "crime_domain", "city")


def _cleaned(incidents: DataFrame) -> DataFrame:
    return incidents.select(
        "report_id",
        *[null_if_token(F.col(c)).alias(c) for c in CODED],
        F.coalesce(nan_to_null("victim_age"), F.lit(0.0)).alias("age"),
    )


def _coded(cleaned: DataFrame, dictionary: DataFrame) -> DataFrame:
    coded = encode(cleaned, dictionary, list(CODED))
    out = coded.select("report_id", *[F.col(src).alias(dst) for src, dst in CODED.items()], "age")
    return out.select("report_id", *FEATURE_COLUMNS, "label")


def feature_matrix(incidents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Classifier rows and the dictionary that coded them.

    Missing-value tokens count as NULL; rows lacking description, domain or
    city are dropped (repeats stay); each coded column is dictionary-encoded
    on the kept rows with NULL as ``nan``; age is victim_age with missing as 0.
    """
    cleaned = _cleaned(incidents)
    kept = cleaned.where(F.col("crime_description").isNotNull() & F.col("crime_domain").isNotNull() & F.col("city").isNotNull())
    dictionary = build_dictionary(kept, list(CODED))
    return _coded(kept, dictionary), dictionary


def unlabelled_matrix(incidents: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Features of the records with description and city but no domain, one row
    per report, coded as ``dictionary`` says; a value it lacks is -1."""
    rows = _cleaned(incidents).where("crime_domain is null and crime_description is not null and city is not null")
    return _coded(one_row_per_report(rows), dictionary).drop("label").fillna(-1, list(FEATURE_COLUMNS))


def class_quotas(rows: DataFrame, label: str = "label", test_share: float = 0.2) -> DataFrame:
    """Test rows per class: floor(share·count), plus one each for the classes
    with the largest remainders (ties by smaller label) until the test set
    has ceil(share·N) rows.  One row per class, so the table is small."""
    # Whole numbers only, so that equal remainders are equal.
    percent = round(test_share * 100)
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    base = F.floor(F.col("count") * percent / 100).cast("long")
    staged = counts.select(
        label, "count", base.alias("base"), (F.col("count") * percent % 100).alias("rem"),
        F.ceil(total * percent / 100).alias("target"), F.sum(base).over(Window.partitionBy()).alias("base_total"),
    )
    order = F.row_number().over(Window.orderBy(F.desc("rem"), F.asc(label)))
    return staged.select(
        label, "count", (F.col("base") + F.when(order <= F.col("target") - F.col("base_total"), 1).otherwise(0)).cast("long").alias("quota")
    )


def stratified_split(rows: DataFrame, content: Sequence[str], label: str = "label", test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Add is_test: exactly each class's quota of rows, chosen by a seeded
    hash of the row's content.  Rows are ranked within their class across
    range partitions, so no class is ever gathered into one task."""
    quotas = class_quotas(rows, label, test_share).select(label, "quota")
    hashed = rows.withColumn("_h", row_hash(list(content), seed))
    ranked = positions(hashed, ["_h", *content], keys=[label], out="_pos")
    joined = ranked.join(quotas, label)
    return joined.withColumn("is_test", F.col("_pos") <= F.col("quota")).drop("_h", "_pos", "quota")


def one_row_per_report(cleaned: DataFrame) -> DataFrame:
    """Copies of a record count once."""
    values = [c for c in cleaned.columns if c != "report_id"]
    return cleaned.groupBy("report_id").agg(F.min(F.struct(*values)).alias("_row")).select("report_id", "_row.*")


def labelled_once(incidents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of :func:`feature_matrix` with one row per report, and their dictionary."""
    kept = one_row_per_report(_cleaned(incidents).dropna(subset=list(REQUIRED)))
    dictionary = build_dictionary(kept, list(CODED))
    return _coded(kept, dictionary), dictionary


def bins_for(rows: DataFrame, features: Sequence[str]) -> int:
    """Bins that keep all whole-number codes of ``features`` apart."""
    highest = rows.agg(F.max(F.greatest(*[F.col(f).cast("double") for f in features]))).first()[0]
    return max(32, int(highest or 0) + 2)


def spread_for_fitting(train: DataFrame) -> DataFrame:
    """Training rows over as many tasks as the cluster runs at once, or more if these
    would be large.

    A forest passes over its rows many times, and a small file is one task.  In each
    pass every task also gives sums for all open nodes, so needless tasks cost as much
    as rows.  Rows have fixed places, so equal rows and seeds give equal forests.
    """
    train = cut_lineage(train)
    tasks = max(train.sparkSession.sparkContext.defaultParallelism, -(-train.count() // TASK_ROWS))
    return train.repartition(tasks, *train.columns).sortWithinPartitions(*train.columns)


def fit_binner(train: DataFrame, features: Sequence[str]) -> Bucketizer:
    """Bins between all values of a feature, or of equal share if it has too many values."""
    cuts = []
    for name in features:
        values = [float(r[0]) for r in train.select(name).distinct().orderBy(name).limit(forest.BINS + 1).collect()]
        if len(values) > forest.BINS:
            values = sorted(set(train.approxQuantile(name, [i / (forest.BINS - 1) for i in range(forest.BINS)], 0.001)))
        between = [(a + b) / 2 for a, b in zip(values, values[1:])] or values
        cuts.append([-math.inf, *between, math.inf])
    return Bucketizer(splitsArray=cuts, inputCols=list(features), outputCols=[f"{name}_bin" for name in features])


def weighted_rows(binned: DataFrame) -> DataFrame:
    """Equal rows as one row with a ``weight``, or as several numbered by ``part``.

    A forest draws its rows for each tree.  So that no draw decides on too much, a row
    stands for at most one in ``DRAWS`` of all; with fewer rows each stays on its own.
    """
    counts = binned.groupBy(*binned.columns).agg(F.count(F.lit(1)).alias("_n"))
    parts = F.ceil(F.col("_n") / max(1, binned.count() // DRAWS)).cast("int")
    return counts.select(*binned.columns, F.posexplode(F.array_repeat(F.col("_n") / parts, parts)).alias("part", "weight"))


def fit_forest(train: DataFrame, features: Sequence[str] = FEATURE_COLUMNS, label: str = "label", num_trees: int = 100, max_depth: int = 10, seed: int = 42) -> forest.Forest:
    """A random forest on codes used as plain numbers (ordered splits).

    The number of bins is fixed, so the cost of a tree doesn't grow with the number of
    different descriptions.  A forest sees only the bins, so rows are binned first and
    equal ones fitted together: the cost grows with the different rows, not with all.
    Every split may use any feature: with 10 levels that is as accurate on held-out
    incidents as 14 levels of splits on a few features each, in a third of the time.
    """
    binner = fit_binner(train, features)
    rows = weighted_rows(binner.transform(train).select(*binner.getOutputCols(), label))
    tasks = max(train.sparkSession.sparkContext.defaultParallelism, -(-train.count() // TASK_ROWS))
    return forest.fit(rows, binner, label, num_trees, max_depth, seed, tasks)


predict = forest.predict


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """rows, correct and accuracy (NULL with no rows)."""
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum((F.col(label) == F.col(prediction)).cast("long")), F.lit(0)).alias("correct"),
    ).withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("rows").cast("double")))


def classification_report(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per label: precision, recall, f1, support; then macro and weighted
    averages.  A ratio with a zero denominator is 0.  Built from the small
    confusion table (label × prediction counts)."""
    pairs = scored.groupBy(F.col(label).cast("string").alias("t"), F.col(prediction).cast("string").alias("p")).agg(F.count(F.lit(1)).alias("n"))
    truth = pairs.groupBy(F.col("t").alias("label")).agg(F.sum("n").alias("support"))
    predicted = pairs.groupBy(F.col("p").alias("label")).agg(F.sum("n").alias("predicted"))
    hits = pairs.where(F.col("t") == F.col("p")).select(F.col("t").alias("label"), F.col("n").alias("tp"))
    labels = truth.select("label").union(predicted.select("label")).distinct()
    per = (
        labels.join(truth, "label", "left").join(predicted, "label", "left").join(hits, "label", "left")
        .select("label", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("support", "predicted", "tp")])
    )

    def ratio(a, b):
        return F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b).cast("double")), F.lit(0.0))

    per = per.select("label", ratio("tp", "predicted").alias("precision"), ratio("tp", "support").alias("recall"), F.col("support").cast("long"))
    per = per.withColumn(
        "f1", F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0))
    ).select("label", "precision", "recall", "f1", "support")
    macro = per.agg(
        F.lit("macro avg").alias("label"), F.avg("precision").alias("precision"), F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"), F.sum("support").cast("long").alias("support"),
    )
    weighted = per.agg(
        F.lit("weighted avg").alias("label"),
        *[F.coalesce(F.try_divide(F.sum(F.col(m) * F.col("support")), F.sum("support").cast("double")), F.lit(0.0)).alias(m) for m in ("precision", "recall", "f1")],
        F.sum("support").cast("long").alias("support"),
    )
    return per.unionByName(macro).unionByName(weighted)
