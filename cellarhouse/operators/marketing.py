"""Social-media and e-mail campaign tables and marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarhouse.functions.calendar import period_start
from cellarhouse.functions.text import fold
from cellarhouse.operators.ranking import global_row_number, top_k

FACEBOOK_COLUMNS = ["facebook_date", "facebook_follows", "facebook_interactions",
                    "facebook_link_clicks", "facebook_reach", "facebook_visits"]
INSTAGRAM_COLUMNS = ["instagram_date", "instagram_follows", "instagram_interactions",
                     "instagram_link_clicks", "instagram_reach", "instagram_visits"]
METRICS = ["follows", "interactions", "link_clicks", "reach", "visits"]

CAMPAIGN_COLUMNS = ["unique_id", "email_audience", "send_date", "send_time", "send_weekday",
                    "total_recipients", "successful_deliveries", "soft_bounces", "hard_bounces",
                    "total_bounces", "times_forwarded", "forwarded_opens", "unique_opens",
                    "open_rate", "total_opens", "unique_clicks", "click_rate", "total_clicks",
                    "email_unsubscribes", "abuse_complaints", "times_liked_on_facebook"]


def facebook_clean(raw: DataFrame) -> DataFrame:
    """Silver Facebook table: the report as it is, nothing filled or removed."""
    return raw.select(*FACEBOOK_COLUMNS)


def instagram_clean(raw: DataFrame) -> DataFrame:
    """Silver Instagram table in Facebook's column order; missing follows count as 0."""
    return raw.select("instagram_date",
                      F.coalesce(F.col("instagram_follows"), F.lit(0)).alias("instagram_follows"),
                      F.col("instagram_interaction").alias("instagram_interactions"),
                      "instagram_link_clicks", "instagram_reach", "instagram_visits")


def campaign_clean(raw: DataFrame) -> DataFrame:
    """Silver campaigns: titles and subjects dropped, send timestamp split into
    its calendar date and its time rounded to the nearest second (.500 up).

    The date comes from the unrounded timestamp, so rounding never moves it.
    """
    sent = F.col("send_date")
    rounded = F.timestamp_add("MILLISECOND", F.lit(500), sent)
    return (raw.withColumn("send_time", F.date_format(rounded, "HH:mm:ss"))
               .withColumn("send_date", F.to_date(sent))
               .select(*CAMPAIGN_COLUMNS))


def social_daily(facebook: DataFrame, instagram: DataFrame) -> DataFrame:
    """Facebook and Instagram side by side per Facebook day, with totals and a
    surrogate id in date order.

    Unmatched Facebook days keep null Instagram values and null totals;
    Instagram-only days are absent; repeated dates multiply rows.
    """
    ig = instagram.withColumnRenamed("instagram_date", "_d")
    joined = facebook.join(ig, facebook.facebook_date == ig._d, "left").drop("_d")
    totals = [(F.col(f"facebook_{m}") + F.col(f"instagram_{m}")).alias(f"total_{m}") for m in METRICS]
    cols = (["dates"] + [f"facebook_{m}" for m in METRICS]
            + ["instagram_interactions", "instagram_follows", "instagram_link_clicks",
               "instagram_reach", "instagram_visits"] + [f"total_{m}" for m in METRICS])
    wide = joined.select(F.col("facebook_date").alias("dates"), *[c for c in joined.columns
                                                                  if c != "facebook_date"], *totals)
    wide = wide.select(*cols)
    numbered = global_row_number(wide, [F.col(c).asc_nulls_first() for c in cols], "unique_id")
    return numbered.select("unique_id", *cols)


def social_engagement(facebook: DataFrame, instagram: DataFrame, grain: str = "month") -> DataFrame:
    """Follows, interactions, link clicks, reach and visits per platform and
    period (month, quarter or year), with click-through rate (link clicks
    over reach). The period column is named ``month_start`` for months and
    ``period_start`` otherwise."""
    fb = facebook.select(F.lit("facebook").alias("platform"), F.col("facebook_date").alias("d"),
                         *[F.col(f"facebook_{m}").alias(m) for m in METRICS])
    ig = instagram.select(F.lit("instagram").alias("platform"), F.col("instagram_date").alias("d"),
                          *[F.col(f"instagram_{m}").alias(m) for m in METRICS])
    both = fb.unionByName(ig).where(F.col("d").isNotNull())
    label = "month_start" if grain == "month" else "period_start"
    out = both.groupBy("platform", period_start("d", grain).alias(label)).agg(
        *[F.sum(m).cast("bigint").alias(m) for m in METRICS])
    return out.withColumn("ctr", F.try_divide(F.col("link_clicks").cast("double"),
                                              F.col("reach").cast("double")))


def _rate(num: str, den: str):
    return F.when(F.col(den) != 0, F.col(num).cast("double") / F.col(den).cast("double"))


def email_performance(campaigns: DataFrame, by=None) -> DataFrame:
    """Delivery, bounce, open, click and click-to-open rates per audience (or
    per the grouping columns ``by``), each a ratio of sums over every
    campaign row."""
    keys = by if by is not None else [fold("email_audience").alias("audience")]
    per = campaigns.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.sum("total_recipients").cast("bigint").alias("recipients"),
        F.sum("successful_deliveries").cast("bigint").alias("deliveries"),
        F.sum("total_bounces").cast("bigint").alias("bounces"),
        F.sum("unique_opens").cast("bigint").alias("unique_opens"),
        F.sum("unique_clicks").cast("bigint").alias("unique_clicks"))
    return per.select("*", _rate("deliveries", "recipients").alias("delivery_rate"),
                      _rate("bounces", "recipients").alias("bounce_rate"),
                      _rate("unique_opens", "deliveries").alias("open_rate"),
                      _rate("unique_clicks", "deliveries").alias("click_rate"),
                      _rate("unique_clicks", "unique_opens").alias("ctor"))


def audience_trend(campaigns: DataFrame, grain: str = "month") -> DataFrame:
    """Sends, recipients and unsubscribes per audience and send period."""
    label = "month_start" if grain == "month" else "period_start"
    return (campaigns.where(F.col("send_date").isNotNull())
            .groupBy(fold("email_audience").alias("audience"), period_start("send_date", grain).alias(label))
            .agg(F.count(F.lit(1)).alias("sends"),
                 F.sum("total_recipients").cast("bigint").alias("recipients"),
                 F.sum("email_unsubscribes").cast("bigint").alias("unsubscribes")))


def campaign_weekday_performance(campaigns: DataFrame,
                                 placeholder: str = "1900-01-01") -> DataFrame:
    """E-mail rates by the weekday of the send date (Monday 1 to Sunday 7),
    taken from the date itself rather than the report's weekday text, which
    is sometimes abbreviated. Sends without a real date are left out."""
    dated = campaigns.where(F.col("send_date").isNotNull()
                            & (F.col("send_date") != F.lit(placeholder).cast("date")))
    keys = [(F.weekday("send_date") + 1).alias("day_of_week_num"),
            F.date_format("send_date", "EEEE").alias("day_of_week_name")]
    return email_performance(dated, by=keys)


# Campaign rates as (numerator, denominator) sums per campaign id.
CAMPAIGN_RATES = {"open_rate": ("unique_opens", "successful_deliveries"),
                  "click_rate": ("unique_clicks", "successful_deliveries"),
                  "ctor": ("unique_clicks", "unique_opens")}


def top_campaigns(campaigns: DataFrame, k: int = 10, metric: str = "open_rate") -> DataFrame:
    """The ``k`` campaigns with the best rate (by default unique opens over
    deliveries, summed over repeated reports), ties by id. Campaigns that
    reached nobody are left out."""
    num, den = CAMPAIGN_RATES[metric]
    per = (campaigns.groupBy("unique_id")
           .agg(F.sum("successful_deliveries").cast("bigint").alias("deliveries"),
                F.sum(num).cast("bigint").alias("_num"), F.sum(den).cast("bigint").alias("_den"))
           .where(F.col("deliveries") > 0))
    per = per.withColumn(metric, F.when(F.col("_den") != 0, F.col("_num").cast("double")
                                        / F.col("_den").cast("double")))
    ranked = top_k(per, [F.col(metric).desc_nulls_last(), F.col("unique_id").asc()], k,
                   "campaign_rank")
    return ranked.select("campaign_rank", "unique_id", "deliveries", metric)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, used by the tests.

FACEBOOK_CLEAN_SQL = """
SELECT facebook_date, facebook_follows, facebook_interactions, facebook_link_clicks,
       facebook_reach, facebook_visits FROM facebook_daily
"""

INSTAGRAM_CLEAN_SQL = """
SELECT instagram_date, coalesce(instagram_follows, 0) AS instagram_follows,
       instagram_interaction AS instagram_interactions, instagram_link_clicks,
       instagram_reach, instagram_visits FROM instagram_daily
"""

CAMPAIGN_CLEAN_SQL = """
SELECT unique_id, email_audience, CAST(send_date AS DATE) AS send_date,
       strftime(send_date + INTERVAL 500 MILLISECOND, '%H:%M:%S') AS send_time,
       send_weekday, total_recipients, successful_deliveries, soft_bounces, hard_bounces,
       total_bounces, times_forwarded, forwarded_opens, unique_opens, open_rate, total_opens,
       unique_clicks, click_rate, total_clicks, email_unsubscribes, abuse_complaints,
       times_liked_on_facebook
FROM email_campaigns
"""

SOCIAL_DAILY_SQL = f"""
WITH f AS ({FACEBOOK_CLEAN_SQL}), i AS ({INSTAGRAM_CLEAN_SQL}),
w AS (
  SELECT f.facebook_date AS dates, facebook_follows, facebook_interactions, facebook_link_clicks,
         facebook_reach, facebook_visits, instagram_interactions, instagram_follows,
         instagram_link_clicks, instagram_reach, instagram_visits,
         facebook_follows + instagram_follows AS total_follows,
         facebook_interactions + instagram_interactions AS total_interactions,
         facebook_link_clicks + instagram_link_clicks AS total_link_clicks,
         facebook_reach + instagram_reach AS total_reach,
         facebook_visits + instagram_visits AS total_visits
  FROM f LEFT JOIN i ON f.facebook_date = i.instagram_date)
SELECT CAST(row_number() OVER (ORDER BY dates ASC NULLS FIRST, facebook_follows ASC NULLS FIRST,
          facebook_interactions ASC NULLS FIRST, facebook_link_clicks ASC NULLS FIRST,
          facebook_reach ASC NULLS FIRST, facebook_visits ASC NULLS FIRST,
          instagram_interactions ASC NULLS FIRST, instagram_follows ASC NULLS FIRST,
          instagram_link_clicks ASC NULLS FIRST, instagram_reach ASC NULLS FIRST,
          instagram_visits ASC NULLS FIRST) AS INTEGER) AS unique_id, *
FROM w
"""

SOCIAL_ENGAGEMENT_SQL = f"""
WITH s AS (
  SELECT 'facebook' AS platform, facebook_date AS d, facebook_follows AS follows,
         facebook_interactions AS interactions, facebook_link_clicks AS link_clicks,
         facebook_reach AS reach, facebook_visits AS visits FROM facebook_daily
  UNION ALL
  SELECT 'instagram', instagram_date, instagram_follows, instagram_interactions,
         instagram_link_clicks, instagram_reach, instagram_visits FROM ({INSTAGRAM_CLEAN_SQL}))
SELECT platform, CAST(date_trunc('month', d) AS DATE) AS month_start,
       CAST(sum(follows) AS BIGINT) AS follows, CAST(sum(interactions) AS BIGINT) AS interactions,
       CAST(sum(link_clicks) AS BIGINT) AS link_clicks, CAST(sum(reach) AS BIGINT) AS reach,
       CAST(sum(visits) AS BIGINT) AS visits,
       CASE WHEN sum(reach) = 0 THEN NULL ELSE CAST(sum(link_clicks) AS DOUBLE) / sum(reach) END AS ctr
FROM s WHERE d IS NOT NULL GROUP BY 1, 2
"""

EMAIL_PERFORMANCE_SQL = """
WITH a AS (
  SELECT upper(rtrim(email_audience)) AS audience, count(*) AS campaigns,
         CAST(sum(total_recipients) AS BIGINT) AS recipients,
         CAST(sum(successful_deliveries) AS BIGINT) AS deliveries,
         CAST(sum(total_bounces) AS BIGINT) AS bounces,
         CAST(sum(unique_opens) AS BIGINT) AS unique_opens,
         CAST(sum(unique_clicks) AS BIGINT) AS unique_clicks
  FROM email_campaigns GROUP BY 1)
SELECT *,
  CASE WHEN recipients <> 0 THEN CAST(deliveries AS DOUBLE) / recipients END AS delivery_rate,
  CASE WHEN recipients <> 0 THEN CAST(bounces AS DOUBLE) / recipients END AS bounce_rate,
  CASE WHEN deliveries <> 0 THEN CAST(unique_opens AS DOUBLE) / deliveries END AS open_rate,
  CASE WHEN deliveries <> 0 THEN CAST(unique_clicks AS DOUBLE) / deliveries END AS click_rate,
  CASE WHEN unique_opens <> 0 THEN CAST(unique_clicks AS DOUBLE) / unique_opens END AS ctor
FROM a
"""

AUDIENCE_TREND_SQL = """
SELECT upper(rtrim(email_audience)) AS audience, CAST(date_trunc('month', send_date) AS DATE) AS month_start,
       count(*) AS sends, CAST(sum(total_recipients) AS BIGINT) AS recipients,
       CAST(sum(email_unsubscribes) AS BIGINT) AS unsubscribes
FROM email_campaigns WHERE send_date IS NOT NULL GROUP BY 1, 2
"""

TOP_CAMPAIGNS_SQL = """
WITH c AS (
  SELECT unique_id, CAST(sum(successful_deliveries) AS BIGINT) AS deliveries,
         CAST(sum(unique_opens) AS DOUBLE) / sum(successful_deliveries) AS open_rate
  FROM email_campaigns GROUP BY unique_id HAVING sum(successful_deliveries) > 0)
SELECT CAST(row_number() OVER (ORDER BY open_rate DESC NULLS LAST, unique_id) AS INTEGER) AS campaign_rank,
       unique_id, deliveries, open_rate
FROM c ORDER BY open_rate DESC NULLS LAST, unique_id LIMIT 10
"""

CAMPAIGN_WEEKDAY_PERFORMANCE_SQL = f"""
WITH c AS ({CAMPAIGN_CLEAN_SQL}),
a AS (
  SELECT CAST(isodow(send_date) AS INTEGER) AS day_of_week_num, strftime(send_date, '%A') AS day_of_week_name,
         count(*) AS campaigns,
         CAST(sum(total_recipients) AS BIGINT) AS recipients,
         CAST(sum(successful_deliveries) AS BIGINT) AS deliveries,
         CAST(sum(total_bounces) AS BIGINT) AS bounces,
         CAST(sum(unique_opens) AS BIGINT) AS unique_opens,
         CAST(sum(unique_clicks) AS BIGINT) AS unique_clicks
  FROM c WHERE send_date IS NOT NULL AND send_date <> DATE '1900-01-01' GROUP BY 1, 2)
SELECT *,
  CASE WHEN recipients <> 0 THEN CAST(deliveries AS DOUBLE) / recipients END AS delivery_rate,
  CASE WHEN recipients <> 0 THEN CAST(bounces AS DOUBLE) / recipients END AS bounce_rate,
  CASE WHEN deliveries <> 0 THEN CAST(unique_opens AS DOUBLE) / deliveries END AS open_rate,
  CASE WHEN deliveries <> 0 THEN CAST(unique_clicks AS DOUBLE) / deliveries END AS click_rate,
  CASE WHEN unique_opens <> 0 THEN CAST(unique_clicks AS DOUBLE) / unique_opens END AS ctor
FROM a
"""
