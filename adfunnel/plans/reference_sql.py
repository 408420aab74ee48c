"""Reference SQL for the named jobs, written the slow, literal way.

These statements run on DuckDB over views named ``ads``, ``leads`` and
``purchases`` and state what each job returns by its plain definition:
attribution goes through every lead-purchase pair of a client and window
functions over them, exactly as the rules read. The Spark jobs compute the
same results without building those pairs; the tests compare the two.

Orderings spell out ``NULLS FIRST`` where the Spark side compares structs,
whose fields order nulls first.
"""

from __future__ import annotations

from adfunnel.schemas import ADS_SCHEMA, LEADS_SCHEMA, PURCHASES_SCHEMA

WINDOW_DAYS = 15
SOURCES = "('yandex')"

_KEY = "ad_year_month, d_utm_source, d_utm_medium, d_utm_campaign"
_PAIR = (
    "lead_id, lead_created_at, client_id, ad_year_month, d_utm_source, d_utm_medium, "
    "d_utm_campaign, d_utm_content, purchase_id, purchase_created_at, m_purchase_amount, day_gap"
)
_ATTR = (
    "purchase_id, client_id, lead_id, purchase_created_at, lead_created_at, m_purchase_amount, "
    "ad_year_month, d_utm_source, d_utm_medium, d_utm_campaign, d_utm_content, day_gap"
)
_LEADS = (
    "lead_created_at, lead_id, d_lead_utm_source, d_lead_utm_medium, d_lead_utm_campaign, "
    "d_lead_utm_content, d_lead_utm_term, client_id, loaded_at"
)


def _round2(expr: str) -> str:
    """Scale by 100, round half to even, scale back (matches the Spark side)."""
    return f"(round_even(({expr}) * 100, 0) / 100)"


def _ratio(num: str, den: str) -> str:
    """Quotient of whole cents, rounded; null for a divisor of 0."""
    return _round2(f"CAST({num} * 100 AS DOUBLE) / NULLIF(CAST({den} * 100 AS DOUBLE), 0)")


# The attribution pipeline as chained CTEs; {w} is the window in days.
_PIPELINE = """
clean AS (
  SELECT * FROM leads
  WHERE d_lead_utm_source IN {sources} AND d_lead_utm_medium IS NOT NULL
    AND d_lead_utm_campaign IS NOT NULL AND d_lead_utm_content IS NOT NULL
    AND client_id IS NOT NULL
),
matched AS (
  SELECT a.created_at, strftime(a.created_at, '%Y-%m') AS ad_year_month, a.d_utm_source,
         a.d_utm_medium, a.d_utm_campaign, a.d_utm_content, a.m_clicks, a.m_cost,
         l.lead_id, l.lead_created_at, l.client_id
  FROM ads a JOIN clean l
    ON a.created_at = l.lead_created_at AND a.d_utm_source = l.d_lead_utm_source
   AND a.d_utm_medium = l.d_lead_utm_medium AND a.d_utm_campaign = l.d_lead_utm_campaign
   AND a.d_utm_content = l.d_lead_utm_content
),
pairs AS (
  SELECT m.lead_id, m.lead_created_at, m.client_id, m.ad_year_month, m.d_utm_source,
         m.d_utm_medium, m.d_utm_campaign, m.d_utm_content, p.purchase_id,
         p.purchase_created_at, p.m_purchase_amount,
         CAST(p.purchase_created_at - m.lead_created_at AS INTEGER) AS day_gap
  FROM matched m JOIN purchases p ON m.client_id = p.client_id
),
min_gap AS (
  SELECT purchase_id, CAST(min(day_gap) AS INTEGER) AS min_gap
  FROM pairs WHERE purchase_id IS NOT NULL GROUP BY purchase_id
),
lookback AS (
  SELECT pairs.* FROM pairs JOIN min_gap USING (purchase_id)
  WHERE day_gap = min_gap AND day_gap BETWEEN 0 AND {w}
),
first_per_lead AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY client_id, lead_id
      ORDER BY purchase_created_at, purchase_id, m_purchase_amount NULLS FIRST,
               lead_created_at, ad_year_month, d_utm_source, d_utm_medium,
               d_utm_campaign, d_utm_content) AS rn
    FROM lookback) WHERE rn = 1
),
one_per_purchase AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY client_id, purchase_id ORDER BY lead_id) AS rn
    FROM first_per_lead) WHERE rn = 1
),
attributed AS (
  SELECT * FROM one_per_purchase WHERE m_purchase_amount IS DISTINCT FROM 0
),
nearest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY purchase_id
      ORDER BY day_gap, lead_id, lead_created_at, client_id, ad_year_month, d_utm_source,
               d_utm_medium, d_utm_campaign, d_utm_content, purchase_created_at,
               m_purchase_amount NULLS FIRST) AS rn
    FROM pairs WHERE purchase_id IS NOT NULL AND day_gap BETWEEN 0 AND {w}) WHERE rn = 1
),
nearest_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY client_id, lead_id
      ORDER BY purchase_created_at, purchase_id, m_purchase_amount NULLS FIRST,
               lead_created_at, ad_year_month, d_utm_source, d_utm_medium,
               d_utm_campaign, d_utm_content, day_gap) AS rn
    FROM nearest) WHERE rn = 1
),
attributed_nearest AS (
  SELECT * FROM nearest_first WHERE m_purchase_amount IS DISTINCT FROM 0
),
spend AS (
  SELECT strftime(created_at, '%Y-%m') AS ad_year_month, d_utm_source, d_utm_medium,
         d_utm_campaign, CAST(sum(m_clicks) AS BIGINT) AS clicks,
         CAST(sum(m_cost) AS DECIMAL(28,2)) AS ad_cost
  FROM ads
  WHERE created_at IS NOT NULL AND d_utm_source IS NOT NULL AND d_utm_medium IS NOT NULL
    AND d_utm_campaign IS NOT NULL
  GROUP BY ALL
),
n_leads AS (
  SELECT ad_year_month, d_utm_source, d_utm_medium, d_utm_campaign,
         CAST(count(DISTINCT lead_id) AS BIGINT) AS n_leads
  FROM matched GROUP BY ALL
),
n_sales AS (
  SELECT ad_year_month, d_utm_source, d_utm_medium, d_utm_campaign,
         CAST(count(DISTINCT purchase_id) AS BIGINT) AS n_sales,
         CAST(coalesce(sum(m_purchase_amount), 0) AS DECIMAL(28,2)) AS revenue
  FROM attributed GROUP BY ALL
),
n_sales_nearest AS (
  SELECT ad_year_month, d_utm_source, d_utm_medium, d_utm_campaign,
         CAST(count(DISTINCT purchase_id) AS BIGINT) AS n_sales,
         CAST(coalesce(sum(m_purchase_amount), 0) AS DECIMAL(28,2)) AS revenue
  FROM attributed_nearest GROUP BY ALL
),
funnel AS (
  SELECT s.ad_year_month, s.d_utm_source, s.d_utm_medium, s.d_utm_campaign, s.clicks,
         s.ad_cost, l.n_leads, x.n_sales, x.revenue
  FROM spend s
  LEFT JOIN n_leads l USING (ad_year_month, d_utm_source, d_utm_medium, d_utm_campaign)
  LEFT JOIN n_sales x USING (ad_year_month, d_utm_source, d_utm_medium, d_utm_campaign)
),
funnel_nearest AS (
  SELECT s.ad_year_month, s.d_utm_source, s.d_utm_medium, s.d_utm_campaign, s.clicks,
         s.ad_cost, l.n_leads, x.n_sales, x.revenue
  FROM spend s
  LEFT JOIN n_leads l USING (ad_year_month, d_utm_source, d_utm_medium, d_utm_campaign)
  LEFT JOIN n_sales_nearest x USING (ad_year_month, d_utm_source, d_utm_medium, d_utm_campaign)
),
report AS (
  SELECT *, {cpl} AS cpl, {roas} AS roas FROM funnel WHERE ad_cost <> 0
),
report_nearest AS (
  SELECT *, {cpl} AS cpl, {roas} AS roas FROM funnel_nearest WHERE ad_cost <> 0
)
"""


def with_pipeline(select: str, window_days: int = WINDOW_DAYS) -> str:
    """Prefix a final SELECT with the pipeline CTEs."""
    ctes = _PIPELINE.format(
        w=int(window_days),
        sources=SOURCES,
        cpl=_ratio("ad_cost", "n_leads"),
        roas=_ratio("revenue", "ad_cost"),
    )
    return "WITH " + ctes.strip() + "\n" + select.strip() + "\n"


# --- row filters -------------------------------------------------------------

EMPTY_LEADS_SQL = f"""
SELECT {_LEADS} FROM leads
WHERE d_lead_utm_source IS NULL AND d_lead_utm_medium IS NULL AND d_lead_utm_campaign IS NULL
  AND d_lead_utm_content IS NULL AND d_lead_utm_term IS NULL AND client_id IS NULL
"""

DROP_EMPTY_LEADS_SQL = f"""
SELECT {_LEADS} FROM leads
WHERE NOT (d_lead_utm_source IS NULL AND d_lead_utm_medium IS NULL AND d_lead_utm_campaign IS NULL
  AND d_lead_utm_content IS NULL AND d_lead_utm_term IS NULL AND client_id IS NULL)
"""

INCOMPLETE_LEADS_SQL = f"""
SELECT {_LEADS} FROM leads
WHERE d_lead_utm_source IS NULL OR d_lead_utm_medium IS NULL OR d_lead_utm_campaign IS NULL
"""

LEADS_WITH_ALL_TAGS_SQL = f"""
SELECT {_LEADS} FROM leads
WHERE d_lead_utm_source IS NOT NULL AND d_lead_utm_medium IS NOT NULL
  AND d_lead_utm_campaign IS NOT NULL AND d_lead_utm_content IS NOT NULL
"""

LEADS_WITH_CLIENT_SQL = f"SELECT {_LEADS} FROM leads WHERE client_id IS NOT NULL"

INCOMPLETE_LEADS_FROM_SOURCE_SQL = f"""
SELECT {_LEADS} FROM leads
WHERE d_lead_utm_source = 'yandex' AND (d_lead_utm_medium IS NULL OR d_lead_utm_campaign IS NULL)
"""

LEADS_FROM_ALLOWED_SOURCES_SQL = f"SELECT {_LEADS} FROM leads WHERE d_lead_utm_source IN {SOURCES}"

CLEAN_LEADS_SQL = f"""
SELECT {_LEADS} FROM leads
WHERE d_lead_utm_source IN {SOURCES} AND d_lead_utm_medium IS NOT NULL
  AND d_lead_utm_campaign IS NOT NULL AND d_lead_utm_content IS NOT NULL AND client_id IS NOT NULL
"""

NONZERO_PURCHASES_SQL = """
SELECT purchase_created_at, purchase_id, client_id, m_purchase_amount, loaded_at
FROM purchases WHERE m_purchase_amount IS DISTINCT FROM 0
"""

MACRO_TAG_LEADS_SQL = f"""
SELECT {_LEADS} FROM leads
WHERE coalesce(regexp_matches(d_lead_utm_source, '\\{{[A-Za-z0-9_]+\\}}'), false)
   OR coalesce(regexp_matches(d_lead_utm_medium, '\\{{[A-Za-z0-9_]+\\}}'), false)
   OR coalesce(regexp_matches(d_lead_utm_campaign, '\\{{[A-Za-z0-9_]+\\}}'), false)
   OR coalesce(regexp_matches(d_lead_utm_content, '\\{{[A-Za-z0-9_]+\\}}'), false)
   OR coalesce(regexp_matches(d_lead_utm_term, '\\{{[A-Za-z0-9_]+\\}}'), false)
"""

SOURCE_VARIANT_LEADS_SQL = f"""
SELECT d_lead_utm_source, 'yandex' AS allowed_source,
       CAST(count(DISTINCT lead_id) AS BIGINT) AS n_leads
FROM leads
WHERE d_lead_utm_source IS NOT NULL AND d_lead_utm_source NOT IN {SOURCES}
  AND lower(regexp_replace(d_lead_utm_source,
        '^[\\s\\pZ\\x{{85}}\\x{{1C}}-\\x{{1F}}]+|[\\s\\pZ\\x{{85}}\\x{{1C}}-\\x{{1F}}]+$', '', 'g')) = 'yandex'
GROUP BY d_lead_utm_source
"""

DISTINCT_LEAD_SOURCES_SQL = """
SELECT d_lead_utm_source, CAST(count(*) AS BIGINT) AS n_leads FROM leads GROUP BY d_lead_utm_source
"""

ADS_DEDUP_SQL = """
SELECT created_at, d_utm_source, d_utm_medium, d_utm_campaign, d_utm_content, d_utm_term,
       m_clicks, m_cost, loaded_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY created_at, d_utm_source, d_utm_medium, d_utm_campaign, d_utm_content
    ORDER BY loaded_at DESC, m_clicks DESC, m_cost DESC, d_utm_term ASC NULLS FIRST) AS rn
  FROM ads) WHERE rn = 1
"""

LEADS_UPSERT_SQL = f"""
SELECT {_LEADS} FROM (
  SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY loaded_at DESC) AS rn FROM leads
) WHERE rn = 1
"""

PURCHASES_UPSERT_SQL = """
SELECT purchase_created_at, purchase_id, client_id, m_purchase_amount, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY loaded_at DESC) AS rn
  FROM purchases
) WHERE rn = 1
"""

CSV_ROUND_TRIP_SQL = f"SELECT {_LEADS} FROM leads"

# --- matching and attribution -----------------------------------------------

MATCH_LEADS_TO_ADS_SQL = with_pipeline(
    """
SELECT created_at, ad_year_month, d_utm_source, d_utm_medium, d_utm_campaign, d_utm_content,
       m_clicks, m_cost, lead_id, lead_created_at, client_id
FROM matched
"""
)

UNMATCHED_CLEAN_LEADS_SQL = with_pipeline(
    f"""
SELECT {_LEADS} FROM clean l
WHERE NOT EXISTS (
  SELECT 1 FROM ads a
  WHERE a.created_at = l.lead_created_at AND a.d_utm_source = l.d_lead_utm_source
    AND a.d_utm_medium = l.d_lead_utm_medium AND a.d_utm_campaign = l.d_lead_utm_campaign
    AND a.d_utm_content = l.d_lead_utm_content)
"""
)

LEAD_PURCHASE_PAIRS_SQL = with_pipeline(f"SELECT {_PAIR} FROM pairs")

LEAD_AFTER_PURCHASE_PAIRS_SQL = with_pipeline(
    f"SELECT {_PAIR} FROM pairs WHERE lead_created_at > purchase_created_at"
)

MIN_GAP_BY_PURCHASE_SQL = with_pipeline("SELECT purchase_id, min_gap FROM min_gap")

PAIRS_WITH_MIN_GAP_SQL = with_pipeline(
    f"SELECT {_PAIR}, min_gap FROM pairs JOIN min_gap USING (purchase_id)"
)

LOOKBACK_JOIN_MIN_GAP_SQL = with_pipeline(f"SELECT {_PAIR} FROM lookback")

LOOKBACK_JOIN_NEAREST_PRIOR_SQL = with_pipeline(f"SELECT {_PAIR} FROM nearest")

FIRST_PURCHASE_PER_LEAD_SQL = with_pipeline(f"SELECT {_PAIR} FROM first_per_lead")

ONE_LEAD_PER_PURCHASE_SQL = with_pipeline(f"SELECT {_PAIR} FROM one_per_purchase")

ATTRIBUTE_PURCHASES_SQL = with_pipeline(f"SELECT {_ATTR} FROM attributed")

ATTRIBUTE_PURCHASES_NEAREST_PRIOR_SQL = with_pipeline(f"SELECT {_ATTR} FROM attributed_nearest")

REPEATED_LEAD_PAIRS_SQL = with_pipeline(
    f"""
SELECT {_PAIR} FROM (
  SELECT *, count(*) OVER (PARTITION BY client_id, lead_id) AS n FROM lookback
) WHERE n > 1
"""
)

REPEATED_PURCHASE_PAIRS_SQL = with_pipeline(
    f"""
SELECT {_PAIR} FROM (
  SELECT *, count(*) OVER (PARTITION BY client_id, purchase_id) AS n FROM first_per_lead
) WHERE n > 1
"""
)

EARLIEST_DUPLICATES_SQL = with_pipeline(
    f"""
SELECT {_PAIR}, CAST(row_number() OVER (
    ORDER BY purchase_created_at NULLS FIRST, lead_id NULLS FIRST, purchase_id NULLS FIRST,
             lead_created_at NULLS FIRST, client_id NULLS FIRST, ad_year_month NULLS FIRST,
             d_utm_source NULLS FIRST, d_utm_medium NULLS FIRST, d_utm_campaign NULLS FIRST,
             d_utm_content NULLS FIRST, m_purchase_amount NULLS FIRST, day_gap NULLS FIRST)
  AS INTEGER) AS rank
FROM (
  SELECT * FROM (
    SELECT *, count(*) OVER (PARTITION BY client_id, lead_id) AS n FROM lookback
  ) WHERE n > 1
)
QUALIFY rank <= 5
"""
)

# --- report ------------------------------------------------------------------

SPEND_BY_CAMPAIGN_SQL = with_pipeline(f"SELECT {_KEY}, clicks, ad_cost FROM spend")

LEADS_BY_CAMPAIGN_SQL = with_pipeline(f"SELECT {_KEY}, n_leads FROM n_leads")

SALES_BY_CAMPAIGN_SQL = with_pipeline(f"SELECT {_KEY}, n_sales, revenue FROM n_sales")

FUNNEL_BY_CAMPAIGN_SQL = with_pipeline(
    f"SELECT {_KEY}, clicks, ad_cost, n_leads, n_sales, revenue FROM funnel"
)

COST_PER_LEAD_SQL = with_pipeline(
    f"SELECT {_KEY}, ad_cost, n_leads, {_ratio('ad_cost', 'n_leads')} AS cpl FROM funnel"
)

RETURN_ON_AD_SPEND_SQL = with_pipeline(
    f"SELECT {_KEY}, ad_cost, revenue, {_ratio('revenue', 'ad_cost')} AS roas FROM funnel"
)

CAMPAIGN_REPORT_SQL = with_pipeline(
    f"SELECT {_KEY}, clicks, ad_cost, n_leads, n_sales, revenue, cpl, roas FROM report"
)

CAMPAIGN_REPORT_NEAREST_PRIOR_SQL = with_pipeline(
    f"SELECT {_KEY}, clicks, ad_cost, n_leads, n_sales, revenue, cpl, roas FROM report_nearest"
)

CAMPAIGN_CONTENT_REPORT_SQL = with_pipeline(
    f"""
SELECT s.*, l.n_leads, x.n_sales, x.revenue,
       {_ratio('s.ad_cost', 'l.n_leads')} AS cpl, {_ratio('x.revenue', 's.ad_cost')} AS roas
FROM (
  SELECT strftime(created_at, '%Y-%m') AS ad_year_month, d_utm_source, d_utm_medium,
         d_utm_campaign, d_utm_content, CAST(sum(m_clicks) AS BIGINT) AS clicks,
         CAST(sum(m_cost) AS DECIMAL(28,2)) AS ad_cost
  FROM ads
  WHERE created_at IS NOT NULL AND d_utm_source IS NOT NULL AND d_utm_medium IS NOT NULL
    AND d_utm_campaign IS NOT NULL AND d_utm_content IS NOT NULL
  GROUP BY ALL) s
LEFT JOIN (
  SELECT {_KEY}, d_utm_content, CAST(count(DISTINCT lead_id) AS BIGINT) AS n_leads
  FROM matched GROUP BY ALL) l
  USING (ad_year_month, d_utm_source, d_utm_medium, d_utm_campaign, d_utm_content)
LEFT JOIN (
  SELECT {_KEY}, d_utm_content, CAST(count(DISTINCT purchase_id) AS BIGINT) AS n_sales,
         CAST(coalesce(sum(m_purchase_amount), 0) AS DECIMAL(28,2)) AS revenue
  FROM attributed GROUP BY ALL) x
  USING (ad_year_month, d_utm_source, d_utm_medium, d_utm_campaign, d_utm_content)
WHERE s.ad_cost <> 0
"""
)

DAILY_FUNNEL_SQL = with_pipeline(
    """
SELECT s.*, l.n_leads, x.n_sales, x.revenue
FROM (
  SELECT created_at, d_utm_source, d_utm_medium, d_utm_campaign,
         CAST(sum(m_clicks) AS BIGINT) AS clicks, CAST(sum(m_cost) AS DECIMAL(28,2)) AS ad_cost
  FROM ads
  WHERE created_at IS NOT NULL AND d_utm_source IS NOT NULL AND d_utm_medium IS NOT NULL
    AND d_utm_campaign IS NOT NULL
  GROUP BY ALL) s
LEFT JOIN (
  SELECT lead_created_at AS created_at, d_utm_source, d_utm_medium, d_utm_campaign,
         CAST(count(DISTINCT lead_id) AS BIGINT) AS n_leads
  FROM matched GROUP BY ALL) l
  USING (created_at, d_utm_source, d_utm_medium, d_utm_campaign)
LEFT JOIN (
  SELECT lead_created_at AS created_at, d_utm_source, d_utm_medium, d_utm_campaign,
         CAST(count(DISTINCT purchase_id) AS BIGINT) AS n_sales,
         CAST(coalesce(sum(m_purchase_amount), 0) AS DECIMAL(28,2)) AS revenue
  FROM attributed GROUP BY ALL) x
  USING (created_at, d_utm_source, d_utm_medium, d_utm_campaign)
"""
)

MONTHLY_TOTALS_SQL = with_pipeline(
    f"""
SELECT ad_year_month, clicks, ad_cost, n_leads, n_sales, revenue,
       {_ratio('ad_cost', 'n_leads')} AS cpl, {_ratio('revenue', 'ad_cost')} AS roas
FROM (
  SELECT ad_year_month, CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
         CAST(coalesce(sum(ad_cost), 0) AS DECIMAL(28,2)) AS ad_cost,
         CAST(coalesce(sum(n_leads), 0) AS BIGINT) AS n_leads,
         CAST(coalesce(sum(n_sales), 0) AS BIGINT) AS n_sales,
         CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS revenue
  FROM report GROUP BY ad_year_month)
"""
)

PREVIEW_ROWS_SQL = with_pipeline(
    f"""
SELECT CAST(row_number() OVER (ORDER BY {_KEY}) AS INTEGER) AS rank,
       {_KEY}, clicks, ad_cost, n_leads, n_sales, revenue, cpl, roas
FROM report
QUALIFY rank <= 10
"""
)

MODE_DIFFERENCE_BY_CAMPAIGN_SQL = with_pipeline(
    f"""
SELECT {_KEY},
       CAST(coalesce(a.n_sales, 0) AS BIGINT) AS n_sales_min_gap,
       CAST(coalesce(a.revenue, 0) AS DECIMAL(28,2)) AS revenue_min_gap,
       CAST(coalesce(b.n_sales, 0) AS BIGINT) AS n_sales_nearest,
       CAST(coalesce(b.revenue, 0) AS DECIMAL(28,2)) AS revenue_nearest
FROM report a FULL JOIN report_nearest b USING (ad_year_month, d_utm_source, d_utm_medium, d_utm_campaign)
WHERE coalesce(a.n_sales, 0) <> 0 OR coalesce(a.revenue, 0) <> 0
   OR coalesce(b.n_sales, 0) <> 0 OR coalesce(b.revenue, 0) <> 0
"""
)

SPEND_WITHOUT_LEADS_SQL = with_pipeline(
    f"SELECT {_KEY}, clicks, ad_cost FROM funnel WHERE ad_cost <> 0 AND n_leads IS NULL"
)

ZERO_COST_ATTRIBUTED_SALES_SQL = with_pipeline(
    f"""
SELECT {_ATTR} FROM attributed
WHERE (ad_year_month, d_utm_source, d_utm_medium, d_utm_campaign) IN (
  SELECT (ad_year_month, d_utm_source, d_utm_medium, d_utm_campaign) FROM spend WHERE ad_cost = 0)
"""
)

TIME_TO_PURCHASE_HISTOGRAM_SQL = with_pipeline(
    """
SELECT 'min_gap' AS mode, day_gap, CAST(count(*) AS BIGINT) AS n_sales,
       CAST(coalesce(sum(m_purchase_amount), 0) AS DECIMAL(28,2)) AS revenue
FROM attributed GROUP BY day_gap
UNION ALL
SELECT 'nearest_prior' AS mode, day_gap, CAST(count(*) AS BIGINT) AS n_sales,
       CAST(coalesce(sum(m_purchase_amount), 0) AS DECIMAL(28,2)) AS revenue
FROM attributed_nearest GROUP BY day_gap
"""
)

UNATTRIBUTED_REVENUE_SQL = with_pipeline(
    """
SELECT strftime(p.purchase_created_at, '%Y-%m') AS purchase_month,
       CAST(count(*) AS BIGINT) AS n_purchases,
       CAST(coalesce(sum(p.m_purchase_amount), 0) AS DECIMAL(28,2)) AS revenue,
       CAST(count(a.purchase_id) AS BIGINT) AS n_attributed,
       CAST(coalesce(sum(CASE WHEN a.purchase_id IS NOT NULL THEN p.m_purchase_amount END), 0)
            AS DECIMAL(28,2)) AS attributed_revenue
FROM (SELECT purchase_id, purchase_created_at, m_purchase_amount FROM purchases
      WHERE purchase_id IS NOT NULL
      QUALIFY row_number() OVER (
        PARTITION BY purchase_id
        ORDER BY loaded_at DESC, purchase_created_at NULLS FIRST, m_purchase_amount NULLS FIRST) = 1) p
LEFT JOIN (SELECT DISTINCT purchase_id FROM attributed) a USING (purchase_id)
WHERE p.purchase_created_at IS NOT NULL
GROUP BY 1
"""
)


def window_days_sweep_sql(max_window: int = 30) -> str:
    """Totals of the report for every window 0..max_window and both rules, by brute force."""
    return f"""
WITH clean AS (
  SELECT * FROM leads
  WHERE d_lead_utm_source IN {SOURCES} AND d_lead_utm_medium IS NOT NULL
    AND d_lead_utm_campaign IS NOT NULL AND d_lead_utm_content IS NOT NULL
    AND client_id IS NOT NULL
),
matched AS (
  SELECT a.created_at, strftime(a.created_at, '%Y-%m') AS ad_year_month, a.d_utm_source,
         a.d_utm_medium, a.d_utm_campaign, a.d_utm_content, l.lead_id, l.lead_created_at,
         l.client_id
  FROM ads a JOIN clean l
    ON a.created_at = l.lead_created_at AND a.d_utm_source = l.d_lead_utm_source
   AND a.d_utm_medium = l.d_lead_utm_medium AND a.d_utm_campaign = l.d_lead_utm_campaign
   AND a.d_utm_content = l.d_lead_utm_content
),
pairs AS (
  SELECT m.*, p.purchase_id, p.purchase_created_at, p.m_purchase_amount,
         CAST(p.purchase_created_at - m.lead_created_at AS INTEGER) AS day_gap
  FROM matched m JOIN purchases p ON m.client_id = p.client_id
),
min_gap AS (
  SELECT purchase_id, min(day_gap) AS min_gap FROM pairs
  WHERE purchase_id IS NOT NULL GROUP BY purchase_id
),
windows AS (SELECT CAST(range AS INTEGER) AS w FROM range(0, {int(max_window) + 1})),
lookback AS (
  SELECT w.w, pairs.* FROM pairs JOIN min_gap USING (purchase_id) JOIN windows w
    ON pairs.day_gap BETWEEN 0 AND w.w
  WHERE pairs.day_gap = min_gap.min_gap
),
first_per_lead AS (
  SELECT * FROM lookback
  QUALIFY row_number() OVER (
    PARTITION BY w, client_id, lead_id
    ORDER BY purchase_created_at, purchase_id, m_purchase_amount NULLS FIRST,
             lead_created_at, ad_year_month, d_utm_source, d_utm_medium,
             d_utm_campaign, d_utm_content) = 1
),
min_gap_attr AS (
  SELECT * FROM first_per_lead
  QUALIFY row_number() OVER (PARTITION BY w, client_id, purchase_id ORDER BY lead_id) = 1
),
nearest AS (
  SELECT w.w, pairs.* FROM pairs JOIN windows w ON pairs.day_gap BETWEEN 0 AND w.w
  WHERE pairs.purchase_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY w.w, purchase_id
    ORDER BY day_gap, lead_id, lead_created_at, client_id, ad_year_month, d_utm_source,
             d_utm_medium, d_utm_campaign, d_utm_content, purchase_created_at,
             m_purchase_amount NULLS FIRST) = 1
),
nearest_attr AS (
  SELECT * FROM nearest
  QUALIFY row_number() OVER (
    PARTITION BY w, client_id, lead_id
    ORDER BY purchase_created_at, purchase_id, m_purchase_amount NULLS FIRST,
             lead_created_at, ad_year_month, d_utm_source, d_utm_medium,
             d_utm_campaign, d_utm_content, day_gap) = 1
),
both_modes AS (
  SELECT 'min_gap' AS mode, * FROM min_gap_attr WHERE m_purchase_amount IS DISTINCT FROM 0
  UNION ALL
  SELECT 'nearest_prior' AS mode, * FROM nearest_attr WHERE m_purchase_amount IS DISTINCT FROM 0
),
kept AS (
  SELECT strftime(created_at, '%Y-%m') AS ad_year_month, d_utm_source, d_utm_medium, d_utm_campaign
  FROM ads
  WHERE created_at IS NOT NULL AND d_utm_source IS NOT NULL AND d_utm_medium IS NOT NULL
    AND d_utm_campaign IS NOT NULL
  GROUP BY ALL HAVING sum(m_cost) <> 0
),
per_key AS (
  SELECT mode, w, ad_year_month, d_utm_source, d_utm_medium, d_utm_campaign,
         count(DISTINCT purchase_id) AS n_sales, coalesce(sum(m_purchase_amount), 0) AS revenue
  FROM both_modes JOIN kept USING (ad_year_month, d_utm_source, d_utm_medium, d_utm_campaign)
  GROUP BY ALL
),
grid AS (SELECT m.mode, w.w FROM (VALUES ('min_gap'), ('nearest_prior')) m(mode), windows w)
SELECT grid.mode, grid.w AS window_days,
       CAST(coalesce(sum(per_key.n_sales), 0) AS BIGINT) AS n_sales,
       CAST(coalesce(sum(per_key.revenue), 0) AS DECIMAL(28,2)) AS revenue
FROM grid LEFT JOIN per_key ON grid.mode = per_key.mode AND grid.w = per_key.w
GROUP BY grid.mode, grid.w
"""


WINDOW_DAYS_SWEEP_SQL = window_days_sweep_sql(30)

# --- profiles ----------------------------------------------------------------

COUNT_DISTINCT_IDS_SQL = """
SELECT 'leads' AS table_name, 'lead_id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT lead_id) AS BIGINT) AS n_distinct FROM leads
UNION ALL
SELECT 'purchases', 'purchase_id', CAST(count(*) AS BIGINT),
       CAST(count(DISTINCT purchase_id) AS BIGINT) FROM purchases
"""

KEY_UNIQUENESS_SQL = """
SELECT 'ads' AS table_name, CAST(count(*) AS BIGINT) AS n_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (
          SELECT DISTINCT created_at, d_utm_source, d_utm_medium, d_utm_campaign, d_utm_content
          FROM ads)) AS n_keys
FROM ads
UNION ALL
SELECT 'leads', CAST(count(*) AS BIGINT),
       (SELECT CAST(count(*) AS BIGINT) FROM (
          SELECT DISTINCT lead_created_at, lead_id, d_lead_utm_source, d_lead_utm_medium,
                 d_lead_utm_campaign, d_lead_utm_content FROM leads))
FROM leads
UNION ALL
SELECT 'purchases', CAST(count(*) AS BIGINT),
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT purchase_id, client_id FROM purchases))
FROM purchases
"""


def _column_profile_sql() -> str:
    parts = []
    for table, schema in (("ads", ADS_SCHEMA), ("leads", LEADS_SCHEMA), ("purchases", PURCHASES_SCHEMA)):
        for field in schema.fields:
            parts.append(
                f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, "
                f"'{field.dataType.simpleString()}' AS data_type, CAST(count(*) AS BIGINT) AS n_rows, "
                f"CAST(count({field.name}) AS BIGINT) AS n_non_null FROM {table}"
            )
    return "\nUNION ALL\n".join(parts) + "\n"


COLUMN_PROFILE_SQL = _column_profile_sql()


def _described(table: str, column: str, is_date: bool) -> str:
    v = f"CAST({column} - DATE '1970-01-01' AS DOUBLE)" if is_date else f"CAST({column} AS DOUBLE)"
    std = "CAST(NULL AS DOUBLE)" if is_date else "CASE WHEN count(v) >= 2 THEN stddev_samp(v) END"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, CAST(count(v) AS BIGINT) AS n,
       avg(v) AS mean, {std} AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT {v} AS v FROM {table} WHERE {column} IS NOT NULL)"""


DESCRIBE_TABLE_SQL = "\nUNION ALL".join(
    _described(t, c, d)
    for t, c, d in (
        ("ads", "m_clicks", False),
        ("ads", "m_cost", False),
        ("ads", "created_at", True),
        ("leads", "lead_created_at", True),
        ("purchases", "m_purchase_amount", False),
        ("purchases", "purchase_created_at", True),
    )
) + "\n"


def _box(table: str, column: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, q25, q50, q75, iqr,
       lower_whisker, upper_whisker,
       (SELECT CAST(count(*) AS BIGINT) FROM {table}
         WHERE CAST({column} AS DOUBLE) < lower_whisker
            OR CAST({column} AS DOUBLE) > upper_whisker) AS n_outliers
FROM (
  SELECT q25, q50, q75, iqr,
         least((SELECT min(CAST({column} AS DOUBLE)) FROM {table}
                 WHERE CAST({column} AS DOUBLE) >= q25 - 1.5 * iqr), q25) AS lower_whisker,
         greatest((SELECT max(CAST({column} AS DOUBLE)) FROM {table}
                 WHERE CAST({column} AS DOUBLE) <= q75 + 1.5 * iqr), q75) AS upper_whisker
  FROM (
    SELECT q25, q50, q75, q75 - q25 AS iqr FROM (
      SELECT quantile_cont(CAST({column} AS DOUBLE), 0.25) AS q25,
             quantile_cont(CAST({column} AS DOUBLE), 0.5) AS q50,
             quantile_cont(CAST({column} AS DOUBLE), 0.75) AS q75
      FROM {table} WHERE {column} IS NOT NULL)))"""


BOX_STATS_SQL = "\nUNION ALL".join(
    _box(t, c)
    for t, c in (("purchases", "m_purchase_amount"), ("ads", "m_cost"), ("ads", "m_clicks"))
) + "\n"

OUTLIER_PURCHASES_SQL = f"""
WITH box AS ({_box("purchases", "m_purchase_amount")})
SELECT p.purchase_created_at, p.purchase_id, p.client_id, p.m_purchase_amount, p.loaded_at,
       CASE WHEN CAST(p.m_purchase_amount AS DOUBLE) < box.lower_whisker THEN 'low' ELSE 'high' END AS side
FROM purchases p, box
WHERE CAST(p.m_purchase_amount AS DOUBLE) < box.lower_whisker
   OR CAST(p.m_purchase_amount AS DOUBLE) > box.upper_whisker
"""

NULL_PATTERN_COUNTS_SQL = """
SELECT d_lead_utm_source IS NULL AS source_null, d_lead_utm_medium IS NULL AS medium_null,
       d_lead_utm_campaign IS NULL AS campaign_null, d_lead_utm_content IS NULL AS content_null,
       d_lead_utm_term IS NULL AS term_null, client_id IS NULL AS client_null,
       CAST(count(*) AS BIGINT) AS n_leads
FROM leads GROUP BY ALL
"""

LEAD_SOURCE_MIX_BY_MONTH_SQL = """
SELECT strftime(lead_created_at, '%Y-%m') AS lead_month, d_lead_utm_source,
       CAST(count(DISTINCT lead_id) AS BIGINT) AS n_leads
FROM leads WHERE lead_created_at IS NOT NULL GROUP BY ALL
"""

TOP_CLIENTS_BY_LEADS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_leads DESC, client_id) AS INTEGER) AS rank,
       client_id, n_leads
FROM (SELECT client_id, CAST(count(DISTINCT lead_id) AS BIGINT) AS n_leads
      FROM leads WHERE client_id IS NOT NULL GROUP BY client_id)
QUALIFY rank <= 10
"""

LATE_ARRIVALS_SQL = """
SELECT table_name, event_month, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE delay > 7) AS BIGINT) AS n_late, max(delay) AS max_delay_days
FROM (
  SELECT 'ads' AS table_name, strftime(created_at, '%Y-%m') AS event_month,
         (epoch_us(loaded_at) - CAST(created_at - DATE '1970-01-01' AS BIGINT) * 86400000000)
           / 86400000000.0 AS delay
  FROM ads WHERE created_at IS NOT NULL
  UNION ALL
  SELECT 'leads', strftime(lead_created_at, '%Y-%m'),
         (epoch_us(loaded_at) - CAST(lead_created_at - DATE '1970-01-01' AS BIGINT) * 86400000000)
           / 86400000000.0
  FROM leads WHERE lead_created_at IS NOT NULL
  UNION ALL
  SELECT 'purchases', strftime(purchase_created_at, '%Y-%m'),
         (epoch_us(loaded_at) - CAST(purchase_created_at - DATE '1970-01-01' AS BIGINT) * 86400000000)
           / 86400000000.0
  FROM purchases WHERE purchase_created_at IS NOT NULL
)
GROUP BY ALL
"""

STAGE_ROW_COUNTS_SQL = with_pipeline(
    """
SELECT 'ads' AS stage, CAST(count(*) AS BIGINT) AS n_rows FROM ads
UNION ALL SELECT 'leads', count(*) FROM leads
UNION ALL SELECT 'purchases', count(*) FROM purchases
UNION ALL SELECT 'clean', count(*) FROM clean
UNION ALL SELECT 'matched', count(*) FROM matched
UNION ALL SELECT 'pairs', count(*) FROM pairs
UNION ALL SELECT 'in_window', count(*) FROM lookback
UNION ALL SELECT 'one_per_lead', count(*) FROM first_per_lead
UNION ALL SELECT 'one_per_purchase', count(*) FROM one_per_purchase
UNION ALL SELECT 'attributed', count(*) FROM attributed
UNION ALL SELECT 'spend_groups', count(*) FROM spend
UNION ALL SELECT 'report', count(*) FROM report
"""
)

# --- diagnostics -------------------------------------------------------------

UNMATCHED_LEADS_BY_REASON_SQL = with_pipeline(
    """
SELECT strftime(u.lead_created_at, '%Y-%m') AS lead_year_month,
       CASE
         WHEN NOT EXISTS (SELECT 1 FROM ads a WHERE a.created_at = u.lead_created_at
                            AND a.d_utm_source = u.d_lead_utm_source) THEN 'day'
         WHEN NOT EXISTS (SELECT 1 FROM ads a WHERE a.created_at = u.lead_created_at
                            AND a.d_utm_source = u.d_lead_utm_source
                            AND a.d_utm_medium = u.d_lead_utm_medium) THEN 'medium'
         WHEN NOT EXISTS (SELECT 1 FROM ads a WHERE a.created_at = u.lead_created_at
                            AND a.d_utm_source = u.d_lead_utm_source
                            AND a.d_utm_medium = u.d_lead_utm_medium
                            AND a.d_utm_campaign = u.d_lead_utm_campaign) THEN 'campaign'
         ELSE 'content'
       END AS reason,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT u.lead_id) AS BIGINT) AS n_leads,
       CAST(count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM ads a WHERE a.created_at = u.lead_created_at - 1
           AND a.d_utm_source = u.d_lead_utm_source AND a.d_utm_medium = u.d_lead_utm_medium
           AND a.d_utm_campaign = u.d_lead_utm_campaign
           AND a.d_utm_content = u.d_lead_utm_content)) AS BIGINT) AS n_day_before
FROM (
  SELECT * FROM clean l
  WHERE NOT EXISTS (
    SELECT 1 FROM ads a
    WHERE a.created_at = l.lead_created_at AND a.d_utm_source = l.d_lead_utm_source
      AND a.d_utm_medium = l.d_lead_utm_medium AND a.d_utm_campaign = l.d_lead_utm_campaign
      AND a.d_utm_content = l.d_lead_utm_content)
) u
GROUP BY ALL
"""
)

# Placeholder clients: at least 5% of all leads, those without a client included.
PLACEHOLDER_MIN_SHARE = 0.05

CLIENT_PLACEHOLDER_REPORT_SQL = with_pipeline(
    f"""
, per_client AS (
  SELECT client_id, count(DISTINCT lead_id) AS n FROM leads
  WHERE client_id IS NOT NULL GROUP BY client_id
), placeholder AS (
  SELECT client_id FROM per_client
  WHERE n / CAST((SELECT count(DISTINCT lead_id) FROM leads) AS DOUBLE) >= {PLACEHOLDER_MIN_SHARE}
), lead_parts AS (
  SELECT ad_year_month, d_utm_source, d_utm_medium, d_utm_campaign,
         count(DISTINCT lead_id) AS n_leads,
         count(DISTINCT CASE WHEN client_id IN (SELECT client_id FROM placeholder) THEN lead_id END)
           AS n_leads_placeholder,
         count(DISTINCT CASE WHEN client_id NOT IN (SELECT client_id FROM placeholder) THEN lead_id END)
           AS n_leads_other
  FROM matched GROUP BY ALL
), sale_parts AS (
  SELECT ad_year_month, d_utm_source, d_utm_medium, d_utm_campaign,
         count(DISTINCT purchase_id) AS n_sales,
         count(DISTINCT CASE WHEN client_id IN (SELECT client_id FROM placeholder)
                             THEN purchase_id END) AS n_sales_placeholder,
         CAST(coalesce(sum(m_purchase_amount), 0) AS DECIMAL(28,2)) AS revenue,
         CAST(coalesce(sum(CASE WHEN client_id IN (SELECT client_id FROM placeholder)
                                THEN m_purchase_amount END), 0) AS DECIMAL(28,2)) AS revenue_placeholder
  FROM attributed GROUP BY ALL
)
SELECT s.ad_year_month, s.d_utm_source, s.d_utm_medium, s.d_utm_campaign, s.clicks, s.ad_cost,
       l.n_leads, l.n_leads_placeholder, x.n_sales, x.n_sales_placeholder, x.revenue,
       x.revenue_placeholder,
       {_ratio("s.ad_cost", "l.n_leads")} AS cpl,
       {_ratio("s.ad_cost", "l.n_leads_other")} AS cpl_without_placeholder,
       {_ratio("x.revenue", "s.ad_cost")} AS roas,
       {_ratio("(x.revenue - x.revenue_placeholder)", "s.ad_cost")} AS roas_without_placeholder
FROM spend s
LEFT JOIN lead_parts l USING (ad_year_month, d_utm_source, d_utm_medium, d_utm_campaign)
LEFT JOIN sale_parts x USING (ad_year_month, d_utm_source, d_utm_medium, d_utm_campaign)
WHERE s.ad_cost <> 0
"""
)

SALES_BY_PURCHASE_MONTH_SQL = with_pipeline(
    """
SELECT year_month, d_utm_source, d_utm_medium, d_utm_campaign,
       CAST(count(DISTINCT purchase_id) FILTER (WHERE by_ad) AS BIGINT) AS n_sales_ad_month,
       CAST(coalesce(sum(m_purchase_amount) FILTER (WHERE by_ad), 0) AS DECIMAL(28,2))
         AS revenue_ad_month,
       CAST(count(DISTINCT purchase_id) FILTER (WHERE NOT by_ad) AS BIGINT) AS n_sales_purchase_month,
       CAST(coalesce(sum(m_purchase_amount) FILTER (WHERE NOT by_ad), 0) AS DECIMAL(28,2))
         AS revenue_purchase_month
FROM (
  SELECT ad_year_month AS year_month, true AS by_ad, d_utm_source, d_utm_medium, d_utm_campaign,
         purchase_id, m_purchase_amount FROM attributed
  UNION ALL
  SELECT strftime(purchase_created_at, '%Y-%m'), false, d_utm_source, d_utm_medium, d_utm_campaign,
         purchase_id, m_purchase_amount FROM attributed
) t
WHERE year_month IS NOT NULL
GROUP BY ALL
"""
)


# Query name -> reference SQL, for every job whose result SQL can state exactly.
# --- what happened before, after and since ------------------------------------

# The latest record of every lead and purchase.
_NOW = """
leads_now AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY loaded_at DESC) AS rn FROM leads) WHERE rn = 1
), purchases_now AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY loaded_at DESC) AS rn FROM purchases) WHERE rn = 1
)
"""

PLACEHOLDER_CLIENTS_SQL = f"""
SELECT client_id, count(DISTINCT lead_id) AS n_leads,
       count(DISTINCT lead_id) / CAST((SELECT count(DISTINCT lead_id) FROM leads) AS DOUBLE) AS lead_share
FROM leads WHERE client_id IS NOT NULL GROUP BY client_id
HAVING count(DISTINCT lead_id) / CAST((SELECT count(DISTINCT lead_id) FROM leads) AS DOUBLE) >= {PLACEHOLDER_MIN_SHARE}
"""

CONVERSION_PATHS_SQL = f"""
WITH {_NOW}, visits AS (
  SELECT p.purchase_id, p.client_id, p.m_purchase_amount, l.d_lead_utm_source AS source, l.lead_created_at, l.lead_id
  FROM purchases_now p LEFT JOIN leads_now l
    ON l.client_id = p.client_id AND l.d_lead_utm_source IS NOT NULL
   AND CAST(p.purchase_created_at - l.lead_created_at AS INTEGER) BETWEEN 0 AND {WINDOW_DAYS}
  WHERE p.m_purchase_amount IS DISTINCT FROM 0
), ways AS (
  SELECT purchase_id, client_id, m_purchase_amount,
         coalesce(list(source ORDER BY lead_created_at, lead_id) FILTER (WHERE source IS NOT NULL), []) AS path
  FROM visits GROUP BY purchase_id, client_id, m_purchase_amount
)
SELECT path, count(*) AS n_purchases, count(DISTINCT client_id) AS n_clients,
       CAST(coalesce(sum(m_purchase_amount), 0) AS DECIMAL(28,2)) AS revenue
FROM ways GROUP BY path
"""

CAMPAIGN_PAYBACK_SQL = f"""
WITH {_NOW}, cost AS (
  SELECT strftime(created_at, '%Y-%m') AS ad_year_month, d_utm_source, d_utm_medium, d_utm_campaign,
         CAST(sum(m_cost) AS DECIMAL(28,2)) AS ad_cost
  FROM ads WHERE created_at IS NOT NULL AND d_utm_source IS NOT NULL AND d_utm_medium IS NOT NULL AND d_utm_campaign IS NOT NULL
  GROUP BY ALL HAVING sum(m_cost) <> 0
), touches AS (
  SELECT l.client_id, l.lead_created_at, strftime(a.created_at, '%Y-%m') AS ad_year_month, a.d_utm_source, a.d_utm_medium, a.d_utm_campaign,
         row_number() OVER (PARTITION BY l.client_id ORDER BY l.lead_created_at, l.lead_id) AS rn
  FROM leads_now l JOIN ads a
    ON a.created_at = l.lead_created_at AND a.d_utm_source = l.d_lead_utm_source AND a.d_utm_medium = l.d_lead_utm_medium
   AND a.d_utm_campaign = l.d_lead_utm_campaign AND a.d_utm_content = l.d_lead_utm_content
  WHERE l.d_lead_utm_source IN {SOURCES} AND l.client_id IS NOT NULL
), clients AS (SELECT * FROM touches WHERE rn = 1
), bought AS (
  SELECT c.*, p.m_purchase_amount,
         CAST((year(p.purchase_created_at) - year(c.lead_created_at)) * 12 + month(p.purchase_created_at) - month(c.lead_created_at) AS INTEGER)
           AS months_since
  FROM clients c JOIN purchases_now p USING (client_id)
  WHERE p.purchase_created_at >= c.lead_created_at AND p.m_purchase_amount IS DISTINCT FROM 0
), cells AS (
  SELECT {_KEY}, 0 AS months_since FROM cost UNION SELECT {_KEY}, months_since FROM bought
)
SELECT c.ad_year_month, c.d_utm_source, c.d_utm_medium, c.d_utm_campaign, c.months_since, s.ad_cost,
  (SELECT count(*) FROM clients x WHERE x.ad_year_month = c.ad_year_month AND x.d_utm_source = c.d_utm_source
     AND x.d_utm_medium = c.d_utm_medium AND x.d_utm_campaign = c.d_utm_campaign) AS n_clients,
  count(DISTINCT b.client_id) FILTER (WHERE b.months_since = c.months_since) AS n_buyers,
  count(b.client_id) FILTER (WHERE b.months_since = c.months_since) AS n_purchases,
  CAST(coalesce(sum(b.m_purchase_amount) FILTER (WHERE b.months_since = c.months_since), 0) AS DECIMAL(28,2)) AS revenue,
  CAST(coalesce(sum(b.m_purchase_amount), 0) AS DECIMAL(28,2)) AS cumulative_revenue
FROM cells c JOIN cost s USING ({_KEY})
LEFT JOIN bought b ON b.ad_year_month = c.ad_year_month AND b.d_utm_source = c.d_utm_source AND b.d_utm_medium = c.d_utm_medium
  AND b.d_utm_campaign = c.d_utm_campaign AND b.months_since <= c.months_since
GROUP BY c.ad_year_month, c.d_utm_source, c.d_utm_medium, c.d_utm_campaign, c.months_since, s.ad_cost
"""

CLOSE_DAYS = 10

# A full state of all tables per closing date, and one for now, each reported on its own.
MONTH_CLOSE_RESTATEMENT_SQL = f"""
WITH closings AS (
  SELECT DISTINCT strftime(created_at, '%Y-%m') AS closing,
         date_trunc('month', created_at) + INTERVAL 1 MONTH + INTERVAL {CLOSE_DAYS} DAY AS closes_at
  FROM ads WHERE created_at IS NOT NULL
  UNION ALL SELECT 'now', TIMESTAMP '2999-01-01'
), spend AS (
  SELECT closing, strftime(created_at, '%Y-%m') AS ad_year_month, d_utm_source, d_utm_medium, d_utm_campaign, sum(m_cost) AS ad_cost
  FROM closings JOIN ads ON loaded_at < closes_at
  WHERE created_at IS NOT NULL AND d_utm_source IS NOT NULL AND d_utm_medium IS NOT NULL AND d_utm_campaign IS NOT NULL
  GROUP BY ALL HAVING sum(m_cost) <> 0
), lead_state AS (
  SELECT * FROM (SELECT closing, leads.*, row_number() OVER (PARTITION BY closing, lead_id ORDER BY loaded_at DESC) AS rn
                 FROM closings JOIN leads ON loaded_at < closes_at) WHERE rn = 1
), purchase_state AS (
  SELECT * FROM (SELECT closing, purchases.*, row_number() OVER (PARTITION BY closing, purchase_id ORDER BY loaded_at DESC) AS rn
                 FROM closings JOIN purchases ON loaded_at < closes_at) WHERE rn = 1
), ad_state AS (
  SELECT DISTINCT closing, created_at, d_utm_source, d_utm_medium, d_utm_campaign, d_utm_content FROM closings JOIN ads ON loaded_at < closes_at
), matched AS (
  SELECT l.closing, l.client_id, l.lead_id, l.lead_created_at, strftime(a.created_at, '%Y-%m') AS ad_year_month,
         a.d_utm_source, a.d_utm_medium, a.d_utm_campaign
  FROM lead_state l JOIN ad_state a
    ON a.closing = l.closing AND a.created_at = l.lead_created_at AND a.d_utm_source = l.d_lead_utm_source
   AND a.d_utm_medium = l.d_lead_utm_medium AND a.d_utm_campaign = l.d_lead_utm_campaign AND a.d_utm_content = l.d_lead_utm_content
  WHERE l.d_lead_utm_source IN {SOURCES} AND l.client_id IS NOT NULL
), latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY closing, client_id ORDER BY lead_created_at DESC, lead_id) AS rn FROM matched)
  WHERE rn = 1
), sales AS (
  SELECT * FROM (
    SELECT l.closing, {", ".join("l." + c for c in _KEY.split(", "))}, p.purchase_id, p.m_purchase_amount,
           row_number() OVER (PARTITION BY l.closing, l.client_id ORDER BY p.purchase_created_at, p.purchase_id) AS nth
    FROM latest l JOIN purchase_state p ON p.closing = l.closing AND p.client_id = l.client_id
    WHERE CAST(p.purchase_created_at - l.lead_created_at AS INTEGER) BETWEEN 0 AND {WINDOW_DAYS})
  WHERE nth = 1 AND m_purchase_amount IS DISTINCT FROM 0
), lead_counts AS (
  SELECT closing, {_KEY}, count(DISTINCT lead_id) AS n_leads FROM matched GROUP BY ALL
), sale_counts AS (
  SELECT closing, {_KEY}, count(DISTINCT purchase_id) AS n_sales, sum(m_purchase_amount) AS revenue FROM sales GROUP BY ALL
), reports AS (
  SELECT closing, {_KEY}, ad_cost, coalesce(n_leads, 0) AS n_leads, coalesce(n_sales, 0) AS n_sales, coalesce(revenue, 0) AS revenue
  FROM spend LEFT JOIN lead_counts USING (closing, {_KEY}) LEFT JOIN sale_counts USING (closing, {_KEY})
  WHERE closing IN ('now', ad_year_month)
)
SELECT {_KEY},
  CAST(coalesce(sum(ad_cost) FILTER (WHERE closing <> 'now'), 0) AS DECIMAL(28,2)) AS closed_ad_cost,
  CAST(coalesce(sum(n_leads) FILTER (WHERE closing <> 'now'), 0) AS BIGINT) AS closed_n_leads,
  CAST(coalesce(sum(n_sales) FILTER (WHERE closing <> 'now'), 0) AS BIGINT) AS closed_n_sales,
  CAST(coalesce(sum(revenue) FILTER (WHERE closing <> 'now'), 0) AS DECIMAL(28,2)) AS closed_revenue,
  CAST(coalesce(sum(ad_cost) FILTER (WHERE closing = 'now'), 0) AS DECIMAL(28,2)) AS final_ad_cost,
  CAST(coalesce(sum(n_leads) FILTER (WHERE closing = 'now'), 0) AS BIGINT) AS final_n_leads,
  CAST(coalesce(sum(n_sales) FILTER (WHERE closing = 'now'), 0) AS BIGINT) AS final_n_sales,
  CAST(coalesce(sum(revenue) FILTER (WHERE closing = 'now'), 0) AS DECIMAL(28,2)) AS final_revenue
FROM reports GROUP BY {_KEY}
"""


_SPACE = r"[\s\x0B\p{Z}\x{85}\x{1C}-\x{1F}]+"


def _folded(tag: str) -> str:
    return f"lower(regexp_replace({tag}, '^{_SPACE}|{_SPACE}$', '', 'g'))"


def _known(tag: str) -> str:
    return f"CASE WHEN NOT regexp_matches({tag}, '\\{{[A-Za-z0-9_]+\\}}') THEN nullif({_folded(tag)}, '') END"


LEAD_TAG_REPAIR_SQL = f"""
WITH {_NOW}, known AS (
  SELECT *, {_known("d_lead_utm_source")} AS s, {_known("d_lead_utm_medium")} AS m,
         {_known("d_lead_utm_campaign")} AS c, {_known("d_lead_utm_content")} AS t
  FROM leads_now
), fits AS (
  SELECT DISTINCT l.lead_id, a.d_utm_source, a.d_utm_medium, a.d_utm_campaign, a.d_utm_content
  FROM known l JOIN ads a
    ON a.created_at = l.lead_created_at AND (c IS NOT NULL OR t IS NOT NULL)
   AND coalesce(s = {_folded("a.d_utm_source")}, s IS NULL) AND coalesce(m = {_folded("a.d_utm_medium")}, m IS NULL)
   AND coalesce(c = {_folded("a.d_utm_campaign")}, c IS NULL) AND coalesce(t = {_folded("a.d_utm_content")}, t IS NULL)
  WHERE a.d_utm_source IS NOT NULL AND a.d_utm_medium IS NOT NULL AND a.d_utm_campaign IS NOT NULL AND a.d_utm_content IS NOT NULL
), single AS (
  SELECT * FROM fits QUALIFY count(*) OVER (PARTITION BY lead_id) = 1
), counted AS (
  SELECT lead_id, l.lead_created_at, l.client_id, d_utm_source, d_utm_medium, d_utm_campaign, d_utm_content,
         CAST(d_lead_utm_source IS DISTINCT FROM d_utm_source AS INTEGER) + CAST(d_lead_utm_medium IS DISTINCT FROM d_utm_medium AS INTEGER)
         + CAST(d_lead_utm_campaign IS DISTINCT FROM d_utm_campaign AS INTEGER)
         + CAST(d_lead_utm_content IS DISTINCT FROM d_utm_content AS INTEGER) AS n_changed
  FROM single JOIN leads_now l USING (lead_id)
)
SELECT * FROM counted WHERE n_changed > 0
"""

SEARCH_PHRASE_SALES_SQL = f"""
WITH {_NOW}, placeholders AS ({PLACEHOLDER_CLIENTS_SQL}), terms AS (
  SELECT lead_id, client_id, lead_created_at,
         list_filter(regexp_split_to_array(lower(d_lead_utm_term), '{_SPACE}'), lambda x: x <> '') AS words
  FROM leads_now WHERE d_lead_utm_term IS NOT NULL
), places AS (
  SELECT *, unnest(range(1, len(words) + 1)) AS place FROM terms
), phrases AS (
  SELECT DISTINCT lead_id, client_id, lead_created_at, array_to_string(words[place:place + n - 1], ' ') AS phrase
  FROM places, (VALUES (1), (2), (3)) lengths(n) WHERE place + n - 1 <= len(words)
), bought AS (
  SELECT f.phrase, f.lead_id, p.purchase_id, p.m_purchase_amount
  FROM phrases f JOIN purchases_now p
    ON p.client_id = f.client_id AND CAST(p.purchase_created_at - f.lead_created_at AS INTEGER) BETWEEN 0 AND {WINDOW_DAYS}
  WHERE p.m_purchase_amount IS DISTINCT FROM 0 AND f.client_id NOT IN (SELECT client_id FROM placeholders)
), sales AS (
  SELECT phrase, count(*) AS n_purchases, sum(m_purchase_amount) AS revenue
  FROM (SELECT DISTINCT phrase, purchase_id, m_purchase_amount FROM bought) GROUP BY phrase
), buyers AS (SELECT phrase, count(DISTINCT lead_id) AS n_buying_leads FROM bought GROUP BY phrase)
SELECT phrase, count(*) AS n_leads, coalesce(any_value(n_buying_leads), 0) AS n_buying_leads,
       coalesce(any_value(n_purchases), 0) AS n_purchases, CAST(coalesce(any_value(revenue), 0) AS DECIMAL(28,2)) AS revenue
FROM phrases LEFT JOIN sales USING (phrase) LEFT JOIN buyers USING (phrase) GROUP BY phrase
"""

REFERENCE_SQL = {
    "empty_leads": EMPTY_LEADS_SQL,
    "drop_empty_leads": DROP_EMPTY_LEADS_SQL,
    "incomplete_leads": INCOMPLETE_LEADS_SQL,
    "leads_with_all_tags": LEADS_WITH_ALL_TAGS_SQL,
    "leads_with_client": LEADS_WITH_CLIENT_SQL,
    "incomplete_leads_from_source": INCOMPLETE_LEADS_FROM_SOURCE_SQL,
    "leads_from_allowed_sources": LEADS_FROM_ALLOWED_SOURCES_SQL,
    "clean_leads": CLEAN_LEADS_SQL,
    "nonzero_purchases": NONZERO_PURCHASES_SQL,
    "macro_tag_leads": MACRO_TAG_LEADS_SQL,
    "source_variant_leads": SOURCE_VARIANT_LEADS_SQL,
    "distinct_lead_sources": DISTINCT_LEAD_SOURCES_SQL,
    "ads_dedup": ADS_DEDUP_SQL,
    "leads_upsert": LEADS_UPSERT_SQL,
    "purchases_upsert": PURCHASES_UPSERT_SQL,
    "csv_round_trip": CSV_ROUND_TRIP_SQL,
    "match_leads_to_ads": MATCH_LEADS_TO_ADS_SQL,
    "unmatched_clean_leads": UNMATCHED_CLEAN_LEADS_SQL,
    "lead_purchase_pairs": LEAD_PURCHASE_PAIRS_SQL,
    "lead_after_purchase_pairs": LEAD_AFTER_PURCHASE_PAIRS_SQL,
    "min_gap_by_purchase": MIN_GAP_BY_PURCHASE_SQL,
    "pairs_with_min_gap": PAIRS_WITH_MIN_GAP_SQL,
    "lookback_join_min_gap": LOOKBACK_JOIN_MIN_GAP_SQL,
    "lookback_join_nearest_prior": LOOKBACK_JOIN_NEAREST_PRIOR_SQL,
    "first_purchase_per_lead": FIRST_PURCHASE_PER_LEAD_SQL,
    "one_lead_per_purchase": ONE_LEAD_PER_PURCHASE_SQL,
    "attribute_purchases": ATTRIBUTE_PURCHASES_SQL,
    "attribute_purchases_nearest_prior": ATTRIBUTE_PURCHASES_NEAREST_PRIOR_SQL,
    "repeated_lead_pairs": REPEATED_LEAD_PAIRS_SQL,
    "repeated_purchase_pairs": REPEATED_PURCHASE_PAIRS_SQL,
    "earliest_duplicates": EARLIEST_DUPLICATES_SQL,
    "spend_by_campaign": SPEND_BY_CAMPAIGN_SQL,
    "leads_by_campaign": LEADS_BY_CAMPAIGN_SQL,
    "sales_by_campaign": SALES_BY_CAMPAIGN_SQL,
    "funnel_by_campaign": FUNNEL_BY_CAMPAIGN_SQL,
    "cost_per_lead": COST_PER_LEAD_SQL,
    "return_on_ad_spend": RETURN_ON_AD_SPEND_SQL,
    "campaign_report": CAMPAIGN_REPORT_SQL,
    "campaign_report_nearest_prior": CAMPAIGN_REPORT_NEAREST_PRIOR_SQL,
    "campaign_content_report": CAMPAIGN_CONTENT_REPORT_SQL,
    "daily_funnel": DAILY_FUNNEL_SQL,
    "monthly_totals": MONTHLY_TOTALS_SQL,
    "preview_rows": PREVIEW_ROWS_SQL,
    "mode_difference_by_campaign": MODE_DIFFERENCE_BY_CAMPAIGN_SQL,
    "spend_without_leads": SPEND_WITHOUT_LEADS_SQL,
    "zero_cost_attributed_sales": ZERO_COST_ATTRIBUTED_SALES_SQL,
    "time_to_purchase_histogram": TIME_TO_PURCHASE_HISTOGRAM_SQL,
    "unattributed_revenue": UNATTRIBUTED_REVENUE_SQL,
    "window_days_sweep": WINDOW_DAYS_SWEEP_SQL,
    "count_distinct_ids": COUNT_DISTINCT_IDS_SQL,
    "key_uniqueness": KEY_UNIQUENESS_SQL,
    "column_profile": COLUMN_PROFILE_SQL,
    "describe_table": DESCRIBE_TABLE_SQL,
    "box_stats": BOX_STATS_SQL,
    "outlier_purchases": OUTLIER_PURCHASES_SQL,
    "null_pattern_counts": NULL_PATTERN_COUNTS_SQL,
    "lead_source_mix_by_month": LEAD_SOURCE_MIX_BY_MONTH_SQL,
    "top_clients_by_leads": TOP_CLIENTS_BY_LEADS_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "stage_row_counts": STAGE_ROW_COUNTS_SQL,
    "unmatched_leads_by_reason": UNMATCHED_LEADS_BY_REASON_SQL,
    "client_placeholder_report": CLIENT_PLACEHOLDER_REPORT_SQL,
    "sales_by_purchase_month": SALES_BY_PURCHASE_MONTH_SQL,
    "placeholder_clients": PLACEHOLDER_CLIENTS_SQL,
    "conversion_paths": CONVERSION_PATHS_SQL,
    "campaign_payback": CAMPAIGN_PAYBACK_SQL,
    "month_close_restatement": MONTH_CLOSE_RESTATEMENT_SQL,
    "lead_tag_repair": LEAD_TAG_REPAIR_SQL,
    "search_phrase_sales": SEARCH_PHRASE_SALES_SQL,
}
