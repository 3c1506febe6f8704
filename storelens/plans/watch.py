"""Reports that tell whether numbers can be trusted and compared: days that
break from the weeks before, a store beside its peers, experiments whose visitors
were split wrongly, and traffic names spelled in several ways."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.expressions import date_between, nan_to_zero, net_revenue
from storelens.operators.dedup import distinct_events
from storelens.plans import channel
from storelens.plans.ads import AD_DAILY_CURRENT_SQL, current_ad_results
from storelens.sources.tables import read_dataset


def _median(values: Column) -> Column:
    """Median of a short array without nulls; the mean of the middle two when even."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def daily_metrics(events: DataFrame, already_unique: bool = False) -> DataFrame:
    """Sessions, orders, net revenue and ad spend per store and day with events.
    Orders are counted in a first grouping by transaction."""
    ev = distinct_events(events, ["tenant", "event_date", "event_name", "transaction_id", "value", "total_discounts",
                                  "shipping_value"], already_unique)
    bought, spent = F.col("event_name") == "purchase", F.col("event_name") == "paid_media"
    per_order = ev.groupBy("tenant", "event_date", F.when(bought, F.col("transaction_id")).alias("order")).agg(
        F.count_if(F.col("event_name") == "session").alias("sessions"),
        F.sum(F.when(bought, nan_to_zero(net_revenue())).otherwise(0.0)).alias("revenue"),
        F.sum(F.when(spent, nan_to_zero("value")).otherwise(0.0)).alias("spend"))
    return per_order.groupBy("tenant", F.col("event_date").alias("date")).agg(
        F.sum("sessions").cast("double").alias("sessions"), F.count("order").cast("double").alias("orders"),
        F.sum("revenue").alias("revenue"), F.sum("spend").alias("spend"))


def daily_metric_anomalies(events: DataFrame, days: int = 28, threshold: float = 3.5,
                           already_unique: bool = False) -> DataFrame:
    """Each store's daily metrics beside the median of the ``days`` before, with
    a modified z-score (distance from that median over the median distance).

    Days without events count as 0, since silence is what broken tracking looks
    like.  Calendars are built from one row per store and day."""
    names = ["sessions", "orders", "revenue", "spend"]
    found = daily_metrics(events, already_unique)
    last = found.agg(F.max("date").alias("last"))
    calendar = found.groupBy("tenant").agg(F.min("date").alias("first")).join(F.broadcast(last)).select(
        "tenant", F.explode(F.sequence("first", "last")).alias("date"))
    filled = calendar.join(found, ["tenant", "date"], "left").select(
        "tenant", "date", F.inline(F.array(*[F.struct(F.lit(n).alias("metric"), F.coalesce(n, F.lit(0.0)).alias("value"))
                                             for n in names])))
    before = Window.partitionBy("tenant", "metric").orderBy("date").rowsBetween(-days, -1)
    t = filled.withColumn("past", F.collect_list("value").over(before)) \
        .withColumn("expected", F.when(F.size("past") == days, _median(F.col("past")))) \
        .withColumn("spread", _median(F.transform("past", lambda v: F.abs(v - F.col("expected")))))
    t = t.withColumn("score", F.when(F.col("spread") > 0, 0.6745 * (F.col("value") - F.col("expected")) / F.col("spread")))
    return t.select("tenant", "date", "metric", "value", "expected", "score",
                    F.coalesce(F.abs("score") > threshold, F.lit(False)).alias("anomalous"))


BENCHMARKS = {"conversion_rate": ("orders", "sessions", 100.0), "average_order_value": ("revenue", "orders", 1.0),
              "roas": ("revenue", "spend", 1.0)}


def store_benchmarks(performance: DataFrame, min_peers: int = 5) -> DataFrame:
    """Each store's monthly conversion rate, order value and return on ad spend
    beside the other stores' median, naming none of them.

    ``performance`` is the channel performance report.  The median of the others
    is read from the middle of all stores' ordered values, skipping the store's
    own place, so stores are not paired with each other.  With fewer than
    ``min_peers`` peers nothing about them is shown."""
    t = performance.groupBy("tenant", F.date_format("event_date", "yyyy-MM").alias("month")).agg(
        *[F.sum(c).alias(c) for c in ("orders", "sessions", "revenue", "spend")])
    values = t.select("tenant", "month", F.inline(F.array(*[
        F.struct(F.lit(name).alias("metric"), F.when(F.col(below) > 0, F.col(above) / F.col(below) * scale).alias("value"))
        for name, (above, below, scale) in BENCHMARKS.items()]))).where(F.col("value").isNotNull())
    same = Window.partitionBy("month", "metric")
    ranked = values.withColumn("place", F.row_number().over(same.orderBy("value", "tenant"))) \
        .withColumn("below", F.rank().over(same.orderBy("value")) - 1) \
        .withColumn("peers", F.count(F.lit(1)).over(same) - 1)
    low, high = F.floor((F.col("peers") + 1) / 2), F.floor(F.col("peers") / 2) + 1
    middle = F.map_from_entries(F.collect_list(F.when(F.col("place").between(low, high + 1), F.struct("place", "value"))).over(same))

    def other(position: Column) -> Column:
        own = position + (position >= F.col("place")).cast("int")
        return F.try_element_at(middle, own.cast("int"))

    shown = F.col("peers") >= min_peers
    return ranked.withColumn("peer_median", F.when(shown, (other(low) + other(high)) / 2)).select(
        "tenant", "month", "metric", "value", F.col("peers").cast("bigint").alias("peers"), "peer_median",
        F.when(shown, F.col("below") / F.col("peers") * 100.0).alias("better_than_percent"))


def experiment_validity(impressions: DataFrame, start=None, end=None, alpha: float = 0.01) -> DataFrame:
    """Whether visitors were split equally between an experiment's variants, by a
    chi-square test over those who saw only one, and how many saw several.
    Rows without a user are skipped."""
    key = ["tenant", "experiment_id"]
    people = impressions.where(date_between("event_date", start, end) & F.col("user_pseudo_id").isNotNull()) \
        .groupBy(*key, "user_pseudo_id").agg(F.collect_set("experiment_variant").alias("seen"))
    once, mixed = F.col("variant") == F.array_min("seen"), F.size("seen") > 1
    arms = people.withColumn("variant", F.explode("seen")).groupBy(*key, "variant").agg(
        F.count_if(once).alias("users"), F.count_if(once & mixed).alias("mixed_users"), F.count_if(~mixed).alias("n"))
    t = arms.groupBy(*key).agg(
        F.count(F.lit(1)).alias("variants"), F.sum("users").alias("users"), F.sum("mixed_users").alias("mixed_users"),
        F.sum("n").cast("double").alias("n"), F.sum(F.col("n").cast("double") * F.col("n")).alias("squares"))
    # The sum of (n - mean)^2 / mean, written so that equal shares give exactly 0.
    chi = F.when((F.col("variants") > 1) & (F.col("n") > 0),
                 (F.col("variants") * F.col("squares") - F.col("n") * F.col("n")) / F.col("n"))
    # Upper tail of the chi-square distribution, from the Apache Commons Math library that Spark ships with.
    tail = F.reflect(F.lit("org.apache.commons.math3.special.Gamma"), F.lit("regularizedGammaQ"),
                     F.greatest((F.col("variants") - 1) / 2.0, F.lit(0.5)), F.coalesce(F.col("chi_square") / 2.0, F.lit(0.0)))
    t = t.withColumn("chi_square", chi).withColumn("p_value", F.when(F.col("chi_square").isNotNull(), tail.cast("double")))
    return t.select(*key, "variants", "users", "mixed_users", (F.col("mixed_users") / F.col("users") * 100.0).alias("mixed_percent"),
                    "chi_square", "p_value", (F.col("p_value") >= alpha).alias("split_as_intended"))


def traffic_name_map(events: DataFrame, ads: DataFrame, already_unique: bool = False) -> DataFrame:
    """Every spelling of a traffic source, medium or campaign with the standard
    name to report it under: the most frequent spelling that differs only in
    case, white space, '_' and '-'.  ``ads`` are current ad results, whose
    campaign names are matched with those of events."""
    fields = ["source", "medium", "campaign"]
    named = distinct_events(events, ["tenant", *fields], already_unique).select("tenant", F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("name")) for f in fields])))
    key, one = ["tenant", "field", "name"], F.count(F.lit(1))
    none = F.lit(0).cast("bigint")
    counts = named.groupBy(*key).agg(one.alias("event_rows")).withColumn("ad_rows", none).unionByName(
        ads.groupBy("tenant", F.lit("campaign").alias("field"), F.col("campaign_name").alias("name"))
        .agg(one.alias("ad_rows")).withColumn("event_rows", none))
    plain = F.trim(F.regexp_replace(F.lower("name"), r"(?U)[\s_-]+", " "))
    names = counts.groupBy(*key).agg(F.sum("event_rows").alias("event_rows"), F.sum("ad_rows").alias("ad_rows")) \
        .withColumn("plain", plain).where(F.col("plain") != "")
    best = F.min(F.struct((-F.col("event_rows") - F.col("ad_rows")).alias("rows"), "name"))
    return names.withColumn("best", best.over(Window.partitionBy("tenant", "field", "plain"))) \
        .select(*key, "event_rows", "ad_rows", F.col("best.name").alias("standard_name"))


# ---------------------------------------------------------------- jobs

def daily_metric_anomalies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_metric_anomalies(read_dataset(spark, base_dir, "site_events"))


def store_benchmarks_job(spark: SparkSession, base_dir: str, min_peers: int = 5) -> DataFrame:
    return store_benchmarks(channel.channel_performance_job(spark, base_dir), min_peers)


def experiment_validity_job(spark: SparkSession, base_dir: str, start=None, end=None, alpha: float = 0.01) -> DataFrame:
    return experiment_validity(read_dataset(spark, base_dir, "experiment_impressions"), start, end, alpha)


def traffic_name_map_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic_name_map(read_dataset(spark, base_dir, "site_events"),
                            current_ad_results(read_dataset(spark, base_dir, "ad_daily")))


# ---------------------------------------------------------------- reference SQL

DAILY_METRIC_ANOMALIES_SQL = """
WITH ev AS (SELECT DISTINCT ON (event_id) *, value - coalesce(total_discounts, 0) + coalesce(shipping_value, 0) AS net
            FROM site_events),
d AS (
  SELECT tenant, event_date AS date, count(*) FILTER (WHERE event_name = 'session') AS sessions,
    count(DISTINCT transaction_id) FILTER (WHERE event_name = 'purchase') AS orders,
    sum(net) FILTER (WHERE event_name = 'purchase' AND NOT isnan(net)) AS revenue,
    sum(value) FILTER (WHERE event_name = 'paid_media' AND NOT isnan(value)) AS spend
  FROM ev GROUP BY ALL),
c AS (
  SELECT tenant, CAST(unnest(generate_series(min(event_date), (SELECT max(event_date) FROM site_events), INTERVAL 1 DAY)) AS DATE) AS date
  FROM site_events GROUP BY tenant),
v AS (
  SELECT c.tenant, c.date, m.metric, CAST(coalesce(CASE m.metric WHEN 'sessions' THEN sessions WHEN 'orders' THEN orders
    WHEN 'revenue' THEN revenue ELSE spend END, 0) AS DOUBLE) AS value
  FROM c LEFT JOIN d USING (tenant, date) CROSS JOIN (VALUES ('sessions'), ('orders'), ('revenue'), ('spend')) m(metric)),
p AS (
  SELECT *, list(value) OVER (PARTITION BY tenant, metric ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS past FROM v),
e AS (SELECT *, CASE WHEN len(past) = 28 THEN list_median(past) END AS expected FROM p),
s AS (SELECT *, list_median(list_transform(past, lambda x: abs(x - expected))) AS spread FROM e),
z AS (SELECT *, CASE WHEN spread > 0 THEN 0.6745 * (value - expected) / spread END AS score FROM s)
SELECT tenant, date, metric, value, expected, score, coalesce(abs(score) > 3.5, false) AS anomalous FROM z
"""

STORE_BENCHMARKS_SQL = f"""
WITH p AS ({channel.CHANNEL_PERFORMANCE_SQL}),
t AS (SELECT tenant, strftime(event_date, '%Y-%m') AS month, sum(orders) AS orders, sum(sessions) AS sessions,
        sum(revenue) AS revenue, sum(spend) AS spend FROM p GROUP BY ALL),
m AS (
  SELECT tenant, month, 'conversion_rate' AS metric, orders / sessions * 100 AS value FROM t WHERE sessions > 0
  UNION ALL SELECT tenant, month, 'average_order_value', revenue / orders FROM t WHERE orders > 0
  UNION ALL SELECT tenant, month, 'roas', revenue / spend FROM t WHERE spend > 0)
SELECT a.tenant, a.month, a.metric, a.value, count(b.value) AS peers,
  CASE WHEN count(b.value) >= 5 THEN median(b.value) END AS peer_median,
  CASE WHEN count(b.value) >= 5 THEN count(*) FILTER (WHERE b.value < a.value) / count(b.value) * 100 END AS better_than_percent
FROM m a LEFT JOIN m b ON a.month = b.month AND a.metric = b.metric AND a.tenant <> b.tenant
GROUP BY ALL
"""

# Without the probability, which DuckDB has no function for.
EXPERIMENT_SPLIT_SQL = """
WITH u AS (
  SELECT tenant, experiment_id, user_pseudo_id, min(experiment_variant) AS variant, count(DISTINCT experiment_variant) AS seen
  FROM experiment_impressions WHERE user_pseudo_id IS NOT NULL GROUP BY ALL),
a AS (SELECT DISTINCT tenant, experiment_id, experiment_variant AS variant FROM experiment_impressions WHERE user_pseudo_id IS NOT NULL),
n AS (
  SELECT a.tenant, a.experiment_id, a.variant, count(u.variant) AS n FROM a LEFT JOIN u ON u.seen = 1 AND a.tenant = u.tenant
    AND a.experiment_id = u.experiment_id AND a.variant = u.variant GROUP BY ALL),
m AS (SELECT *, avg(n) OVER (PARTITION BY tenant, experiment_id) AS m FROM n),
x AS (SELECT tenant, experiment_id, count(*) AS variants,
        CASE WHEN count(*) > 1 AND max(m) > 0 THEN sum((n - m) * (n - m) / m) END AS chi_square FROM m GROUP BY ALL)
SELECT tenant, experiment_id, variants, count(*) AS users, count(*) FILTER (WHERE seen > 1) AS mixed_users,
  count(*) FILTER (WHERE seen > 1) / count(*) * 100 AS mixed_percent, chi_square
FROM u JOIN x USING (tenant, experiment_id) GROUP BY ALL
"""

TRAFFIC_NAME_MAP_SQL = f"""
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM site_events),
r AS (
  SELECT tenant, 'source' AS field, source AS name, 1 AS e, 0 AS a FROM ev
  UNION ALL SELECT tenant, 'medium', medium, 1, 0 FROM ev
  UNION ALL SELECT tenant, 'campaign', campaign, 1, 0 FROM ev
  UNION ALL SELECT tenant, 'campaign', campaign_name, 0, 1 FROM ({AD_DAILY_CURRENT_SQL})),
n AS (
  SELECT tenant, field, name, CAST(sum(e) AS BIGINT) AS event_rows, CAST(sum(a) AS BIGINT) AS ad_rows,
    trim(regexp_replace(lower(name), '[\\s_-]+', ' ', 'g')) AS plain
  FROM r WHERE name IS NOT NULL GROUP BY ALL)
SELECT tenant, field, name, event_rows, ad_rows,
  first(name) OVER (PARTITION BY tenant, field, plain ORDER BY event_rows + ad_rows DESC, name) AS standard_name
FROM n WHERE plain <> ''
"""
