"""Jobs that compare the present with the past: sudden surges, lasting changes of
level or hotspot tier, and shifts in how incidents are categorised."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentlens.functions.dates import month_start, parse_with_formats
from incidentlens.functions.text import NULL_TOKENS
from incidentlens.operators import geo
from incidentlens.operators.clustering import tiers_per_group
from incidentlens.operators.drift import value_shifts
from incidentlens.operators.panel import monthly_counts
from incidentlens.operators.segments import steady_stretches
from incidentlens.plans.panel_jobs import MONTHLY_COUNTS_SQL, OCCURRENCE_SQL, incidents_panel
from incidentlens.sources.incidents import read_incidents
from incidentlens.sources.reference_tables import read_place_coordinates
from incidentlens.storage import cut_lineage


def surges(counts: DataFrame, months: int = 12, deviations: float = 3.0) -> DataFrame:
    """Whether each (location, period) count lies far above the ``months``
    calendar months before it, in which a month without a row counts as 0.

    Months before a location has a full baseline have no row.  Sums are whole
    numbers, so a constant baseline has a deviation of exactly 0.
    """
    month_no = F.year("period") * 12 + F.month("period")
    by_month = Window.partitionBy("location").orderBy("_month")
    baseline = by_month.rangeBetween(-months, -1)
    exact = F.col("incident_count").cast("decimal(18,0)")
    total = F.coalesce(F.sum(exact).over(baseline), F.lit(0)).cast("decimal(19,0)")
    squares = F.coalesce(F.sum((exact * exact).cast("decimal(36,0)")).over(baseline), F.lit(0)).cast("decimal(36,0)")
    spread = (squares * F.lit(months) - total * total).cast("double")
    staged = counts.withColumn("_month", month_no).select(
        "location", "period", "incident_count",
        (total.cast("double") / months).alias("baseline_mean"),
        F.sqrt(spread / (months * (months - 1))).alias("baseline_dev"),
        F.count("*").over(by_month.rangeBetween(Window.unboundedPreceding, -months)).alias("_older"),
    )
    surge = F.col("incident_count") > F.col("baseline_mean") + deviations * F.col("baseline_dev")
    return staged.where("_older > 0").drop("_older").withColumn("surge", surge)


def location_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the monthly incidents of each location lastingly rose or fell."""
    return steady_stretches(monthly_counts(read_incidents(spark, data_dir)))


def expected_counts(records: DataFrame) -> DataFrame:
    """What each location and month will count once its late records have arrived.

    ``records`` has ``location``, ``period`` and ``reported_at`` per record.  A record
    counts as known if it arrived by the end of the latest month.  How much earlier
    months grew from one month of delay to the next tells how much recent ones still
    will.
    """
    month = lambda c: F.year(c) * 12 + F.month(c)
    delay = F.greatest(month("reported_at") - month("period"), F.lit(0))
    counted = cut_lineage(records.groupBy("location", "period", delay.alias("delay")).agg(F.count("*").alias("n")))
    latest = counted.agg(F.max(month("period"))).first()[0] or 0
    aged = counted.withColumn("age", F.lit(latest) - month("period"))
    known = aged.where("delay <= age")
    # One row per month of delay from here on.
    steps = known.groupBy("age", "delay").agg(F.sum("n").alias("n")).where("age > 0").select(
        "delay", "n", F.explode(F.sequence(F.greatest(F.col("delay") - 1, F.lit(0)), F.col("age") - 1)).alias("d")
    )
    growth = steps.where("delay <= d + 1").groupBy("d").agg(F.sum("n").alias("later"), F.sum(F.when(F.col("delay") <= F.col("d"), F.col("n"))).alias("before"))
    rates = {r["d"]: r["later"] / r["before"] for r in growth.where("before > 0").collect()}
    factors, factor = [1.0], 1.0
    for d in range((aged.agg(F.max("age")).first()[0] or 0) - 1, -1, -1):
        factor *= rates.get(d, 1.0)
        factors.append(factor)
    still = F.get(F.array(*map(F.lit, reversed(factors))), F.col("age"))
    totals = aged.groupBy("location", "period", "age").agg(
        F.coalesce(F.sum(F.when(F.col("delay") <= F.col("age"), F.col("n"))), F.lit(0)).alias("known_count"), F.sum("n").alias("final_count")
    )
    return totals.select("location", "period", "known_count", (F.col("known_count") * still).alias("expected_count"), "final_count")


def reporting_delay_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated final counts of recent months."""
    records = read_incidents(spark, data_dir).select(
        F.col("city").alias("location"), month_start(parse_with_formats("date_of_occurrence")).alias("period"), "reported_at"
    )
    return expected_counts(records.where("period is not null"))


def incident_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a location had far more incidents than in the year before."""
    return surges(monthly_counts(read_incidents(spark, data_dir)))


def tier_changes(panel: DataFrame, gazetteer: DataFrame, max_k: int = 5) -> DataFrame:
    """Hotspot tier of each located place per year beside that of the year
    before; a positive change means that it became a hotter spot."""
    places = geo.resolved_places(gazetteer).select("location")
    means = panel.groupBy("location", "year").agg(F.avg("incident_count").alias("mean_count")).join(places, "location")
    # Each year is read as itself and as the year before.
    tiers = cut_lineage(tiers_per_group(means, "year", max_k))
    before = tiers.select("location", (F.col("year") + 1).alias("year"), F.col("mean_count").alias("previous_mean"), F.col("tier").alias("previous_tier"))
    return tiers.join(before, ["location", "year"]).select(
        "location", "year", "previous_mean", "mean_count", "previous_tier", "tier", (F.col("previous_tier") - F.col("tier")).alias("change")
    )


def hotspot_tier_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each location's hotspot tier changes between consecutive years."""
    return tier_changes(incidents_panel(spark, data_dir), read_place_coordinates(spark, data_dir))


#: The columns whose codes the saved models use.
CATEGORIES = ("city", "crime_description", "victim_gender", "weapon_used", "crime_domain")


def category_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months whose records are categorised otherwise than those of the year before.

    Models and code tables fitted on earlier records then need another look.  Repeated
    records count once.
    """
    return value_shifts(read_incidents(spark, data_dir).dropDuplicates(["report_id"]), CATEGORIES)


# Reference SQL (DuckDB dialect) for the jobs whose result SQL states.
INCIDENT_SURGE_ALERTS_SQL = f"""
WITH c AS ({MONTHLY_COUNTS_SQL}),
b AS (
  SELECT c.location, c.period, c.incident_count, COALESCE(sum(p.incident_count), 0) / 12 AS baseline_mean,
    sqrt((12 * COALESCE(sum(p.incident_count * p.incident_count), 0) - COALESCE(sum(p.incident_count), 0) ** 2) / 132) AS baseline_dev
  FROM c LEFT JOIN c p ON c.location IS NOT DISTINCT FROM p.location AND p.period < c.period AND p.period >= c.period - INTERVAL 12 MONTH
  GROUP BY 1, 2, 3)
SELECT *, incident_count > baseline_mean + 3 * baseline_dev AS surge FROM b
WHERE EXISTS (SELECT 1 FROM c f WHERE f.location IS NOT DISTINCT FROM b.location AND f.period <= b.period - INTERVAL 12 MONTH)"""


REPORTING_DELAY_NOWCAST_SQL = f"""
WITH r AS (
  SELECT city AS location, CAST(date_trunc('month', occurred_at) AS DATE) AS period, greatest(date_diff('month', date_trunc('month', occurred_at), date_trunc('month', reported_at)), 0) AS delay
  FROM (SELECT city, reported_at, {OCCURRENCE_SQL} AS occurred_at FROM incident_reports) WHERE occurred_at IS NOT NULL),
a AS (SELECT *, date_diff('month', period, max(period) OVER ()) AS age FROM r),
g AS (
  SELECT d, CASE WHEN count(*) FILTER (delay <= d) > 0 THEN count(*) FILTER (delay <= d + 1) / count(*) FILTER (delay <= d) ELSE 1 END AS growth
  FROM range((SELECT max(age) FROM a)) t(d) JOIN a ON age > d AND delay <= age GROUP BY d),
t AS (SELECT location, period, any_value(age) AS age, count(*) FILTER (delay <= age) AS known_count, count(*) AS final_count FROM a GROUP BY 1, 2)
SELECT location, period, known_count, known_count * COALESCE((SELECT product(growth) FROM g WHERE d >= age), 1) AS expected_count, final_count FROM t"""


_TOKENS_SQL = ", ".join(f"'{t}'" for t in NULL_TOKENS)
_HELD_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, month, CASE WHEN {c} NOT IN ({_TOKENS_SQL}) THEN {c} END AS value FROM r" for c in CATEGORIES
)
CATEGORY_DRIFT_REPORT_SQL = f"""
WITH r AS (SELECT DISTINCT report_id, CAST(date_trunc('month', reported_at) AS DATE) AS month, {', '.join(CATEGORIES)} FROM incident_reports),
h AS ({_HELD_SQL}),
p AS (SELECT DISTINCT month AS period FROM r WHERE month >= (SELECT min(month) FROM r) + INTERVAL 12 MONTH),
v AS (
  SELECT column_name, period, value, count(*) FILTER (month = period) AS m, count(*) FILTER (month < period) AS b
  FROM p JOIN h ON month BETWEEN period - INTERVAL 12 MONTH AND period GROUP BY 1, 2, 3),
t AS (SELECT *, sum(m) OVER w AS ms, sum(b) OVER w AS bs FROM v WINDOW w AS (PARTITION BY column_name, period)),
g AS (SELECT *, (m + b) * (ms / (ms + bs)) < 5 AS rare FROM t),
c AS (
  SELECT column_name, period, ms, bs, CASE WHEN rare THEN 'rare values' ELSE value END AS value, sum(m) AS m, sum(b) AS b, sum(m) / ms - sum(b) / bs AS change
  FROM g GROUP BY 1, 2, 3, 4, 5, rare),
s AS (
  SELECT column_name, period, CAST(ms AS BIGINT) AS records, sum(abs(change)) / 2 AS shifted_share, count(*) - 1 AS k,
    2 * sum(CASE WHEN m > 0 THEN m * ln(m * (ms + bs) / ((m + b) * ms)) ELSE 0 END + CASE WHEN b > 0 THEN b * ln(b * (ms + bs) / ((m + b) * bs)) ELSE 0 END) AS ratio,
    first(struct_pack(value := value, change := change) ORDER BY round(abs(change), 9) DESC, value NULLS FIRST) AS top
  FROM c GROUP BY 1, 2, 3),
d AS (SELECT *, CASE WHEN k > 0 THEN (cbrt(greatest(ratio, 0) / k) - 1 + 2 / (9 * k)) / sqrt(2 / (9 * k)) END AS deviation FROM s)
SELECT column_name, period, records, shifted_share, deviation, COALESCE(deviation > 4, false) AS drifted, top.value AS most_changed, top.change AS change FROM d"""
