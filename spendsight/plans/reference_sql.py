"""Reference SQL for the jobs, written for DuckDB over the same input tables.

Each constant states, as plain SQL over views named after the input tables
(``ad_performance``, ``campaign_meta``, ``channel_rates``, ``sheet_*``), what
one job returns. The tests run both and compare. The SQL is deliberately
written the direct way (whole-table windows, joins before aggregation): it is
a specification, not an execution plan.

DuckDB divides decimals in floating point, so rounded ratios are computed in
exact integer arithmetic by ``_half_up`` and ``_half_even``.
"""

from __future__ import annotations

# The two audience-label repairs: 'ä€' -> en dash, then 'â€“' -> hyphen.
_FIRST_REPAIR = "replace({x}, 'ä€', '–')"
_BOTH_REPAIRS = "replace(replace({x}, 'ä€', '–'), 'â€“', '-')"


def _repair1(x: str) -> str:
    return _FIRST_REPAIR.format(x=x)


def _repair2(x: str) -> str:
    return _BOTH_REPAIRS.format(x=x)


def _unit(places: int) -> str:
    return "1" if places == 0 else "0." + "0" * (places - 1) + "1"


def _scaled(n: str, d: str, places: int, ns: int, ds: int) -> tuple[str, str]:
    a = f"(CAST(({n}) * {10 ** ns} AS HUGEINT) * {10 ** (ds + places)})"
    b = f"(CAST(({d}) * {10 ** ds} AS HUGEINT) * {10 ** ns})"
    return a, b


def _half_up(n: str, d: str, places: int, ns: int = 0, ds: int = 0) -> str:
    """n / d rounded half away from zero to ``places``; NULL on 0 or NULL divisor.

    ``ns``/``ds`` are the decimal scales of n and d (0 for integers).
    """
    a, b = _scaled(n, d, places, ns, ds)
    return (f"(CASE WHEN ({d}) IS NULL OR ({d}) = 0 OR ({n}) IS NULL THEN NULL ELSE "
            f"CAST((CASE WHEN ({a} < 0) <> ({b} < 0) THEN -1 ELSE 1 END) * "
            f"((2 * abs({a}) + abs({b})) // (2 * abs({b}))) AS DECIMAL(38,0)) * {_unit(places)} END)")


def _half_even(n: str, d: str, places: int, ns: int = 0, ds: int = 0) -> str:
    """n / d rounded half to even to ``places``; NULL on 0 or NULL divisor."""
    a, b = _scaled(n, d, places, ns, ds)
    q, r = f"(abs({a}) // abs({b}))", f"(abs({a}) % abs({b}))"
    bump = f"(CASE WHEN 2 * {r} > abs({b}) OR (2 * {r} = abs({b}) AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    return (f"(CASE WHEN ({d}) IS NULL OR ({d}) = 0 OR ({n}) IS NULL THEN NULL ELSE "
            f"CAST((CASE WHEN ({a} < 0) <> ({b} < 0) THEN -1 ELSE 1 END) * ({q} + {bump}) "
            f"AS DECIMAL(38,0)) * {_unit(places)} END)")


_FACT = ("fact AS (SELECT * FROM ad_performance QUALIFY row_number() OVER "
         "(PARTITION BY performance_id ORDER BY loaded_at DESC) = 1)")
_CAMPAIGNS = ("campaigns AS (SELECT * FROM campaign_meta QUALIFY row_number() OVER "
              "(PARTITION BY campaign_id ORDER BY updated_at DESC) = 1)")
_CTR = _half_up("clicks", "impressions", 4)
_ROI = _half_up("revenue - cost", "cost", 2, 2, 2)
_WIDE = (
    "wide AS (SELECT f.*, c.campaign_name, c.creative_asset, ch.channel, "
    f"{_repair2('f.target_audience')} AS audience_name, f.region AS region_name, "
    f"year(f.date) AS year, month(f.date) AS month, {_CTR.replace('clicks', 'f.clicks').replace('impressions', 'f.impressions')} AS ctr "
    "FROM fact f JOIN campaigns c ON f.campaign_id = c.campaign_id "
    "JOIN channel_rates ch ON f.channel_id = ch.channel_id "
    "WHERE f.target_audience IS NOT NULL AND f.region IS NOT NULL)")
_AUDIENCE = (
    "audience AS (SELECT CAST(row_number() OVER (ORDER BY audience_name) AS INTEGER) AS audience_id, "
    "audience_name FROM (SELECT DISTINCT "
    f"{_repair1('target_audience')} AS audience_name FROM ad_performance "
    "WHERE target_audience IS NOT NULL))")
_REGION = (
    "region_dim AS (SELECT CAST(row_number() OVER (ORDER BY region_name) AS INTEGER) AS region_id, "
    "region_name FROM (SELECT DISTINCT region AS region_name FROM ad_performance "
    "WHERE region IS NOT NULL))")
_DATE_ID = ("CASE WHEN date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31' "
            "THEN CAST(strftime(date, '%Y%m%d') AS INTEGER) END")


def _with(*ctes: str) -> str:
    return "WITH " + ", ".join(ctes) + " "


def _sum0(col: str, typ: str) -> str:
    return f"CAST(COALESCE(SUM({col}), 0) AS {typ}) AS {col}"


# --- star modelling ----------------------------------------------------------

STAR_FACT_SQL = _with(_FACT, _AUDIENCE, _REGION) + (
    "SELECT f.performance_id, f.date, " + _DATE_ID.replace("date", "f.date") + " AS date_id, "
    "f.campaign_id, f.channel_id, a.audience_id, r.region_id, f.impressions, f.clicks, f.leads, "
    "f.applications, f.enrollments, f.cost, f.revenue, "
    f"CAST({_half_up('f.clicks', 'f.impressions', 4)} AS DECIMAL(10,4)) AS ctr, "
    f"CAST({_half_up('f.enrollments', 'f.clicks', 4)} AS DECIMAL(10,4)) AS conversion_rate, "
    f"CAST({_half_up('f.revenue - f.cost', 'f.cost', 2, 2, 2)} AS DECIMAL(12,2)) AS roi "
    f"FROM fact f LEFT JOIN audience a ON {_repair1('f.target_audience')} = a.audience_name "
    "LEFT JOIN region_dim r ON f.region = r.region_name")

REPAIRED_FACT_LABELS_SQL = _with(_FACT) + (
    "SELECT performance_id, CASE WHEN performance_id > 0 THEN "
    f"{_repair1('target_audience')} ELSE target_audience END AS target_audience FROM fact")

AUDIENCE_DIMENSION_SQL = _with(_AUDIENCE) + "SELECT audience_id, audience_name FROM audience"

REPAIRED_AUDIENCE_NAMES_SQL = _with(_AUDIENCE) + (
    "SELECT audience_id, replace(audience_name, 'â€“', '-') AS audience_name FROM audience")

REGION_DIMENSION_SQL = _with(_REGION) + "SELECT region_id, region_name FROM region_dim"

AUDIENCE_KEYS_SQL = _with(_FACT, _AUDIENCE) + (
    "SELECT f.performance_id, a.audience_id FROM fact f LEFT JOIN audience a "
    f"ON {_repair1('f.target_audience')} = a.audience_name")

REGION_KEYS_SQL = _with(_FACT, _REGION) + (
    "SELECT f.performance_id, r.region_id FROM fact f LEFT JOIN region_dim r "
    "ON f.region = r.region_name")

NORMALIZED_FACT_SQL = _with(_FACT, _AUDIENCE, _REGION) + (
    "SELECT f.performance_id, f.date, f.campaign_id, f.channel_id, a.audience_id, r.region_id, "
    "f.impressions, f.clicks, f.leads, f.applications, f.enrollments, f.cost, f.revenue "
    f"FROM fact f LEFT JOIN audience a ON {_repair1('f.target_audience')} = a.audience_name "
    "LEFT JOIN region_dim r ON f.region = r.region_name")

FACT_CTR_SQL = _with(_FACT) + f"SELECT performance_id, CAST({_CTR} AS DECIMAL(10,4)) AS ctr FROM fact"

FACT_CONVERSION_RATE_SQL = _with(_FACT) + (
    f"SELECT performance_id, CAST({_half_up('enrollments', 'clicks', 4)} AS DECIMAL(10,4)) "
    "AS conversion_rate FROM fact")

FACT_ROI_SQL = _with(_FACT) + f"SELECT performance_id, CAST({_ROI} AS DECIMAL(12,2)) AS roi FROM fact"

DATE_KEYS_SQL = _with(_FACT) + f"SELECT performance_id, {_DATE_ID} AS date_id FROM fact"

REPORT_COLUMNS_SQL = _with(_FACT) + (
    f"SELECT performance_id, CAST({_half_up('cost', 'clicks', 6, 2, 0)} AS DECIMAL(18,6)) AS cpc, "
    f"CAST({_half_up('cost', 'leads', 6, 2, 0)} AS DECIMAL(18,6)) AS cpl, "
    f"CAST({_half_up('revenue', 'cost', 6, 2, 2)} AS DECIMAL(18,6)) AS roas, "
    "CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month FROM fact")

FACT_ROW_NUMBERS_SQL = _with(_FACT) + (
    "SELECT performance_id, row_number() OVER (ORDER BY performance_id) AS row_number FROM fact")

CURRENT_CAMPAIGNS_SQL = _with(_CAMPAIGNS) + (
    "SELECT campaign_id, campaign_name, objective, start_date, end_date, budget, campaign_type, "
    "creative_type, creative_asset, manager, conversion_goal, updated_at FROM campaigns")

WIDE_VIEW_SQL = _with(_FACT, _CAMPAIGNS, _WIDE) + (
    "SELECT performance_id, date, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, "
    "campaign_id, campaign_name, creative_asset, channel, audience_name, region_name, impressions, "
    "clicks, leads, applications, enrollments, cost, revenue, CAST(ctr AS DECIMAL(10,4)) AS ctr, "
    "CAST(revenue AS DOUBLE) / NULLIF(CAST(cost AS DOUBLE), 0) AS roas FROM wide")

# --- reports over the star ---------------------------------------------------

CAMPAIGN_REVENUE_SQL = _with(_FACT, _CAMPAIGNS) + (
    "SELECT c.campaign_name, CAST(SUM(f.revenue) AS DECIMAL(22,2)) AS total_revenue "
    "FROM fact f JOIN campaigns c ON f.campaign_id = c.campaign_id GROUP BY c.campaign_name")

CAMPAIGN_PROFIT_SQL = _with(_FACT, _CAMPAIGNS) + (
    "SELECT campaign_name, total_cost, total_revenue, "
    "CAST(total_revenue - total_cost AS DECIMAL(23,2)) AS profit FROM ("
    "SELECT c.campaign_name, CAST(SUM(f.cost) AS DECIMAL(22,2)) AS total_cost, "
    "CAST(SUM(f.revenue) AS DECIMAL(22,2)) AS total_revenue "
    "FROM fact f JOIN campaigns c ON f.campaign_id = c.campaign_id GROUP BY c.campaign_name) "
    "ORDER BY profit DESC NULLS LAST, campaign_name")

_ROI_ROWS = f"roi_rows AS (SELECT *, {_ROI} AS roi FROM fact)"
_CAMPAIGN_ROI = (
    "campaign_roi AS (SELECT c.campaign_name, "
    f"CAST({_half_up('SUM(f.roi)', 'COUNT(f.roi)', 2, 2, 0)} AS DECIMAL(16,2)) AS avg_roi "
    "FROM roi_rows f JOIN campaigns c ON f.campaign_id = c.campaign_id GROUP BY c.campaign_name)")

HIGH_ROI_CAMPAIGNS_SQL = _with(_FACT, _CAMPAIGNS, _ROI_ROWS, _CAMPAIGN_ROI) + (
    "SELECT campaign_name, avg_roi FROM campaign_roi WHERE avg_roi > 0.5 "
    "ORDER BY avg_roi DESC, campaign_name")

ABOVE_AVERAGE_ROI_CAMPAIGNS_SQL = _with(_FACT, _CAMPAIGNS, _ROI_ROWS, _CAMPAIGN_ROI) + (
    "SELECT campaign_name, avg_roi FROM campaign_roi "
    "WHERE avg_roi * (SELECT COUNT(roi) FROM roi_rows) > (SELECT SUM(roi) FROM roi_rows) "
    "ORDER BY avg_roi DESC, campaign_name")

AUDIENCE_ENROLLMENTS_SQL = _with(_FACT) + (
    f"SELECT {_repair2('target_audience')} AS audience_name, "
    "CAST(SUM(enrollments) AS BIGINT) AS total_enrollments FROM fact "
    "WHERE target_audience IS NOT NULL GROUP BY 1 "
    "ORDER BY total_enrollments DESC NULLS LAST, audience_name")

CTR_OUTLIERS_SQL = _with(_FACT, f"ctr_rows AS (SELECT date, revenue, {_CTR} AS ctr FROM fact)") + (
    "SELECT date, CAST(ctr AS DECIMAL(10,4)) AS ctr, revenue FROM ctr_rows "
    "WHERE ctr * (SELECT COUNT(ctr) FROM ctr_rows) > 2 * (SELECT SUM(ctr) FROM ctr_rows) "
    "ORDER BY ctr DESC")

WEEKEND_PERFORMANCE_SQL = _with(_FACT, _ROI_ROWS) + (
    "SELECT isodow(date) IN (6, 7) AS is_weekend, CAST(SUM(revenue) AS DECIMAL(22,2)) AS total_revenue, "
    f"CAST({_half_up('SUM(roi)', 'COUNT(roi)', 6, 2, 0)} AS DECIMAL(16,6)) AS avg_roi "
    "FROM roi_rows WHERE date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31' GROUP BY 1")

TOP_CAMPAIGNS_SQL = _with(_FACT) + (
    "SELECT campaign_id, CAST(SUM(enrollments) AS BIGINT) AS total_enrollments FROM fact "
    "GROUP BY campaign_id ORDER BY total_enrollments DESC NULLS LAST, campaign_id ASC NULLS FIRST "
    "LIMIT 3")

_SPENT = ("spent AS (SELECT f.campaign_id, CAST(SUM(f.cost) AS DECIMAL(22,2)) AS total_spent "
          "FROM fact f GROUP BY f.campaign_id)")

BUDGET_PACING_SQL = _with(_FACT, _CAMPAIGNS, _SPENT) + (
    "SELECT * FROM (SELECT c.campaign_id, c.campaign_name, c.budget, s.total_spent, "
    "CAST(" + _half_up("100 * s.total_spent", "c.budget * (c.end_date - c.start_date + 1)", 2, 2, 2)
    + " AS DECIMAL(38,2)) AS spend_pct, c.end_date FROM spent s JOIN campaigns c "
    "ON s.campaign_id = c.campaign_id) WHERE spend_pct > 90 ORDER BY spend_pct DESC, campaign_id")

LEAD_CONVERSION_SQL = _with(_FACT) + (
    "SELECT campaign_id, total_leads, total_enrollments, CAST("
    + _half_up("100 * total_enrollments", "total_leads", 2)
    + " AS DECIMAL(38,2)) AS lead_to_enroll_pct FROM (SELECT campaign_id, "
    "CAST(SUM(leads) AS BIGINT) AS total_leads, CAST(SUM(enrollments) AS BIGINT) AS total_enrollments "
    "FROM fact GROUP BY campaign_id) ORDER BY lead_to_enroll_pct ASC NULLS FIRST, "
    "campaign_id ASC NULLS FIRST")

TOP_SEGMENTS_SQL = _with(_FACT) + (
    "SELECT audience_name, region_name, roi_multiple, enrollments, total_cost FROM ("
    "SELECT *, CAST(" + _half_up("total_revenue", "total_cost", 2, 2, 2) + " AS DECIMAL(38,2)) AS roi_multiple "
    f"FROM (SELECT {_repair2('target_audience')} AS audience_name, region AS region_name, "
    "CAST(SUM(cost) AS DECIMAL(22,2)) AS total_cost, CAST(SUM(revenue) AS DECIMAL(22,2)) AS total_revenue, "
    "CAST(SUM(enrollments) AS BIGINT) AS enrollments FROM fact "
    "WHERE target_audience IS NOT NULL AND region IS NOT NULL GROUP BY 1, 2)) "
    "WHERE roi_multiple > 1.5 AND total_cost > 10000 "
    "ORDER BY roi_multiple DESC, audience_name, region_name LIMIT 10")

_LATE = "date_diff('day', date, CAST(loaded_at AS DATE)) > 30"

LATE_ARRIVAL_PROFILE_SQL = _with(_FACT) + (
    "SELECT t.channel_id, ch.channel, records, late_records, "
    f"CAST({_half_up('100 * late_records', 'records', 2)} AS DECIMAL(24,2)) AS late_record_pct, "
    "revenue, late_revenue, "
    f"CAST({_half_up('100 * late_revenue', 'revenue', 2, 2, 2)} AS DECIMAL(24,2)) AS late_revenue_pct "
    "FROM (SELECT channel_id, COUNT(*) AS records, "
    f"COUNT(*) FILTER (WHERE {_LATE}) AS late_records, "
    "CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(22,2)) AS revenue, "
    f"CAST(COALESCE(SUM(revenue) FILTER (WHERE {_LATE}), 0) AS DECIMAL(22,2)) AS late_revenue "
    "FROM fact GROUP BY channel_id) t LEFT JOIN channel_rates ch ON t.channel_id = ch.channel_id "
    "ORDER BY t.channel_id ASC NULLS FIRST")


CAMPAIGN_SCORECARD_SQL = _with(_FACT, _CAMPAIGNS) + (
    "SELECT campaign_id, campaign_name, cost, revenue, leads, enrollments, "
    f"CAST({_half_up('revenue', 'cost', 2, 2, 2)} AS DECIMAL(38,2)) AS roas, "
    "CAST(" + _half_up("100 * cost", "budget * (end_date - start_date + 1)", 2, 2, 2)
    + " AS DECIMAL(38,2)) AS spend_pct, "
    f"CAST({_half_up('100 * enrollments', 'leads', 2)} AS DECIMAL(38,2)) AS lead_to_enroll_pct "
    "FROM (SELECT c.campaign_id, c.campaign_name, c.budget, c.start_date, c.end_date, "
    "CAST(SUM(f.cost) AS DECIMAL(22,2)) AS cost, CAST(SUM(f.revenue) AS DECIMAL(22,2)) AS revenue, "
    "CAST(SUM(f.leads) AS BIGINT) AS leads, CAST(SUM(f.enrollments) AS BIGINT) AS enrollments "
    "FROM fact f JOIN campaigns c ON f.campaign_id = c.campaign_id "
    "GROUP BY c.campaign_id, c.campaign_name, c.budget, c.start_date, c.end_date)")

# --- reports over the wide table ---------------------------------------------

_W = _with(_FACT, _CAMPAIGNS, _WIDE)
_D22, _BIG = "DECIMAL(22,2)", "BIGINT"

OVERALL_PERFORMANCE_SQL = _W + (
    "SELECT total_cost, total_revenue, CAST("
    + _half_even("total_revenue", "total_cost", 2, 2, 2) + " AS DECIMAL(38,2)) AS roas FROM ("
    "SELECT CAST(COALESCE(SUM(cost), 0) AS DECIMAL(22,2)) AS total_cost, "
    "CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(22,2)) AS total_revenue FROM wide)")

CAMPAIGN_PERFORMANCE_SQL = _W + (
    f"SELECT campaign_name, {_sum0('cost', _D22)}, {_sum0('revenue', _D22)}, {_sum0('leads', _BIG)}, "
    f"{_sum0('enrollments', _BIG)} FROM wide GROUP BY campaign_name ORDER BY revenue DESC, campaign_name")

CHANNEL_PERFORMANCE_SQL = _W + (
    f"SELECT channel, {_sum0('cost', _D22)}, {_sum0('revenue', _D22)}, {_sum0('clicks', _BIG)}, "
    f"{_sum0('impressions', _BIG)} FROM wide GROUP BY channel ORDER BY channel")

REGION_PERFORMANCE_SQL = _W + (
    f"SELECT region_name, {_sum0('revenue', _D22)}, {_sum0('cost', _D22)}, {_sum0('enrollments', _BIG)} "
    "FROM wide GROUP BY region_name ORDER BY region_name")

CHANNEL_CTR_SQL = _W + (
    "SELECT channel, AVG(ctr) AS avg_ctr FROM wide GROUP BY channel "
    "ORDER BY avg_ctr DESC NULLS LAST, channel")

CAMPAIGN_ROAS_SQL = _W + (
    "SELECT campaign_name, CAST(SUM(revenue) AS DOUBLE) / NULLIF(CAST(SUM(cost) AS DOUBLE), 0) AS roas "
    "FROM wide GROUP BY campaign_name ORDER BY campaign_name")

MONTHLY_REVENUE_SQL = _W + (
    f"SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, {_sum0('revenue', _D22)} "
    "FROM wide WHERE date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2")

AUDIENCE_PERFORMANCE_SQL = _W + (
    f"SELECT audience_name, {_sum0('revenue', _D22)}, {_sum0('enrollments', _BIG)}, {_sum0('leads', _BIG)} "
    "FROM wide GROUP BY audience_name ORDER BY audience_name")

REGION_COST_REVENUE_SQL = _W + (
    f"SELECT region_name, {_sum0('cost', _D22)}, {_sum0('revenue', _D22)} FROM wide "
    "GROUP BY region_name ORDER BY region_name")

CHANNEL_COST_REVENUE_SQL = _W + (
    f"SELECT channel, {_sum0('cost', _D22)}, {_sum0('revenue', _D22)} FROM wide "
    "GROUP BY channel ORDER BY channel")

CHANNEL_FUNNEL_SQL = _W + (
    f"SELECT channel, {_sum0('impressions', _BIG)}, {_sum0('clicks', _BIG)}, {_sum0('leads', _BIG)}, "
    f"{_sum0('applications', _BIG)}, {_sum0('enrollments', _BIG)} FROM wide GROUP BY channel ORDER BY channel")

CAMPAIGN_FUNNEL_SQL = _W + (
    f"SELECT campaign_name, {_sum0('leads', _BIG)}, {_sum0('applications', _BIG)}, "
    f"{_sum0('enrollments', _BIG)} FROM wide GROUP BY campaign_name ORDER BY campaign_name")


CAMPAIGN_FUNNEL_RATES_SQL = _W + (
    "SELECT campaign_name, clicks, leads, applications, enrollments, "
    f"CAST({_half_even('100 * leads', 'clicks', 2)} AS DECIMAL(24,2)) AS click_to_lead_pct, "
    f"CAST({_half_even('100 * applications', 'leads', 2)} AS DECIMAL(24,2)) AS lead_to_application_pct, "
    f"CAST({_half_even('100 * enrollments', 'applications', 2)} AS DECIMAL(24,2)) "
    "AS application_to_enrollment_pct FROM ("
    f"SELECT campaign_name, {_sum0('clicks', _BIG)}, {_sum0('leads', _BIG)}, "
    f"{_sum0('applications', _BIG)}, {_sum0('enrollments', _BIG)} FROM wide "
    "GROUP BY campaign_name) ORDER BY campaign_name")


AUDIENCE_REGION_ROI_TREND_SQL = _W + (
    "SELECT audience_name, region_name, year, month, cost, revenue, roas, "
    "rank() OVER (PARTITION BY year, month ORDER BY roas DESC NULLS LAST) AS rank_in_month FROM ("
    "SELECT *, CAST(" + _half_even("revenue", "cost", 2, 2, 2) + " AS DECIMAL(38,2)) AS roas FROM ("
    f"SELECT audience_name, region_name, year, month, {_sum0('cost', _D22)}, "
    f"{_sum0('revenue', _D22)} FROM wide WHERE date IS NOT NULL "
    "GROUP BY audience_name, region_name, year, month)) "
    "ORDER BY audience_name, region_name, year, month")


def _share_sql(measure: str) -> str:
    return _W + (
        f"SELECT channel, {measure}, CAST("
        + _half_even(f"100 * {measure}", f"SUM({measure}) OVER ()", 1, 2, 2)
        + f" AS DOUBLE) AS share_pct FROM (SELECT channel, {_sum0(measure, _D22)} FROM wide "
        "GROUP BY channel) ORDER BY channel")


CHANNEL_SPEND_SHARE_SQL = _share_sql("cost")
CHANNEL_REVENUE_SHARE_SQL = _share_sql("revenue")

CHANNEL_RATIOS_SQL = _W + (
    "SELECT channel, AVG(ctr) AS avg_ctr, "
    f"AVG({_half_up('cost', 'clicks', 6, 2, 0)}) AS avg_cpc, "
    f"AVG({_half_up('cost', 'leads', 6, 2, 0)}) AS avg_cpl FROM wide GROUP BY channel ORDER BY channel")

AUDIENCE_ENGAGEMENT_SQL = _W + (
    f"SELECT audience_name, {_sum0('clicks', _BIG)}, {_sum0('leads', _BIG)}, {_sum0('enrollments', _BIG)} "
    "FROM wide GROUP BY audience_name ORDER BY audience_name")

CREATIVE_PERFORMANCE_SQL = _W + (
    f"SELECT creative_asset, {_sum0('clicks', _BIG)}, {_sum0('leads', _BIG)}, {_sum0('revenue', _D22)} "
    "FROM wide WHERE creative_asset IS NOT NULL GROUP BY creative_asset ORDER BY creative_asset")

MONTHLY_PERFORMANCE_SQL = _W + (
    f"SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, {_sum0('revenue', _D22)}, "
    f"{_sum0('cost', _D22)} FROM wide WHERE date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2")

REGION_CHANNEL_PERFORMANCE_SQL = _W + (
    "SELECT region_name, channel, cost, revenue, enrollments, CAST("
    + _half_even("revenue", "cost", 2, 2, 2) + " AS DECIMAL(38,2)) AS roas FROM ("
    f"SELECT region_name, channel, {_sum0('cost', _D22)}, {_sum0('revenue', _D22)}, "
    f"{_sum0('enrollments', _BIG)} FROM wide GROUP BY 1, 2) ORDER BY region_name, channel")

MONTHLY_CHANNEL_TREND_SQL = _W + (
    ", monthly AS (SELECT channel, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, "
    f"{_sum0('revenue', _D22)}, {_sum0('cost', _D22)} FROM wide WHERE date IS NOT NULL GROUP BY 1, 2, 3) "
    "SELECT m.channel, m.year, m.month, m.revenue, m.cost, CAST("
    + _half_even("100 * (m.revenue - p.revenue)", "p.revenue", 1, 2, 2)
    + " AS DOUBLE) AS revenue_change_pct FROM monthly m LEFT JOIN monthly p ON p.channel = m.channel "
    "AND p.year * 12 + p.month + 1 = m.year * 12 + m.month ORDER BY 1, 2, 3")

REGION_PERFORMANCE_COLLATED_SQL = _W + (
    "SELECT MIN(region_name) AS region_name, "
    "CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(22,2)) AS revenue, "
    "CAST(COALESCE(SUM(cost), 0) AS DECIMAL(22,2)) AS cost, "
    "CAST(COALESCE(SUM(enrollments), 0) AS BIGINT) AS enrollments "
    "FROM wide GROUP BY lower(strip_accents(region_name)) ORDER BY region_name")

# --- audits and profiles -----------------------------------------------------

_RAW_FACT_COLUMNS = [
    ("performance_id", "bigint"), ("date", "date"), ("campaign_id", "string"),
    ("channel_id", "int"), ("target_audience", "string"), ("impressions", "int"),
    ("clicks", "int"), ("leads", "int"), ("applications", "int"), ("enrollments", "int"),
    ("cost", "decimal(12,2)"), ("revenue", "decimal(12,2)"), ("region", "string"),
    ("loaded_at", "timestamp")]
_NUMERIC = ["impressions", "clicks", "leads", "applications", "enrollments", "cost", "revenue"]

_DUPLICATES = (
    "dups AS ("
    "SELECT 'ad_performance' AS table_name, 'performance_id' AS key_column, "
    "CAST(performance_id AS VARCHAR) AS key_value, COUNT(*) AS row_count FROM ad_performance "
    "WHERE performance_id IS NOT NULL GROUP BY performance_id HAVING COUNT(*) > 1 "
    "UNION ALL SELECT 'campaign_meta', 'campaign_id', campaign_id, COUNT(*) FROM campaign_meta "
    "WHERE campaign_id IS NOT NULL GROUP BY campaign_id HAVING COUNT(*) > 1 "
    "UNION ALL SELECT 'channel_rates', 'channel_id', CAST(channel_id AS VARCHAR), COUNT(*) "
    "FROM channel_rates WHERE channel_id IS NOT NULL GROUP BY channel_id HAVING COUNT(*) > 1 "
    "UNION ALL SELECT 'audience', 'audience_name', audience_name, COUNT(*) FROM ("
    "SELECT replace(label, 'â€“', '-') AS audience_name FROM (SELECT DISTINCT "
    f"{_repair1('target_audience')} AS label FROM ad_performance WHERE target_audience IS NOT NULL)) "
    "GROUP BY audience_name HAVING COUNT(*) > 1)")

DUPLICATE_KEYS_SQL = _with(_DUPLICATES) + "SELECT * FROM dups"

MISSING_REQUIRED_SQL = _with(_FACT) + (
    "SELECT performance_id, loaded_at, 'performance_id' AS column_name FROM fact "
    "WHERE performance_id IS NULL UNION ALL "
    "SELECT performance_id, loaded_at, 'date' AS column_name FROM fact WHERE date IS NULL")

_ORPHANS = (
    "orphans AS ("
    "SELECT 'campaign' AS relationship, campaign_id AS key_value, COUNT(*) AS row_count FROM fact "
    "WHERE campaign_id IS NOT NULL AND campaign_id NOT IN "
    "(SELECT campaign_id FROM campaign_meta WHERE campaign_id IS NOT NULL) GROUP BY campaign_id "
    "UNION ALL SELECT 'channel', CAST(channel_id AS VARCHAR), COUNT(*) FROM fact "
    "WHERE channel_id IS NOT NULL AND channel_id NOT IN "
    "(SELECT channel_id FROM channel_rates WHERE channel_id IS NOT NULL) GROUP BY channel_id "
    "UNION ALL SELECT 'calendar', strftime(date, '%Y-%m-%d'), COUNT(*) FROM fact "
    "WHERE date IS NOT NULL AND date NOT BETWEEN DATE '2024-01-01' AND DATE '2025-12-31' "
    "GROUP BY date)")

ORPHAN_KEYS_SQL = _with(_FACT, _ORPHANS) + "SELECT * FROM orphans"


def _scorecard_row(audit: str, subject: str, source: str, where: str) -> str:
    return (f"SELECT '{audit}' AS audit, '{subject}' AS subject, COUNT(*) AS violations, "
            f"CAST(COALESCE(SUM(row_count), 0) AS BIGINT) AS affected_rows FROM {source} WHERE {where}")


STAR_INTEGRITY_AUDIT_SQL = _with(_FACT, _DUPLICATES, _ORPHANS) + " UNION ALL ".join([
    _scorecard_row("duplicate_keys", "ad_performance.performance_id", "dups",
                   "table_name = 'ad_performance'"),
    _scorecard_row("duplicate_keys", "campaign_meta.campaign_id", "dups",
                   "table_name = 'campaign_meta'"),
    _scorecard_row("duplicate_keys", "channel_rates.channel_id", "dups",
                   "table_name = 'channel_rates'"),
    _scorecard_row("duplicate_keys", "audience.audience_name", "dups", "table_name = 'audience'"),
    "SELECT 'missing_required', 'fact.date', COUNT(*), COUNT(*) FROM fact WHERE date IS NULL",
    _scorecard_row("orphan_keys", "fact.campaign_id", "orphans", "relationship = 'campaign'"),
    _scorecard_row("orphan_keys", "fact.channel_id", "orphans", "relationship = 'channel'"),
    _scorecard_row("orphan_keys", "fact.date", "orphans", "relationship = 'calendar'"),
])

COLUMN_INFO_SQL = " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, '{t}' AS data_type, "
    f"COUNT({c}) AS non_null_count, COUNT(*) AS total_rows FROM ad_performance"
    for i, (c, t) in enumerate(_RAW_FACT_COLUMNS))

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(COUNT(*) - COUNT({c}) AS BIGINT) AS null_count "
    "FROM ad_performance" for c, _ in _RAW_FACT_COLUMNS)

DESCRIBE_COLUMNS_SQL = _with(_FACT) + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(x) AS count, AVG(x) AS mean, STDDEV_SAMP(x) AS std, "
    "MIN(x) AS min, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, "
    f"quantile_cont(x, 0.75) AS q75, MAX(x) AS max FROM (SELECT CAST({c} AS DOUBLE) AS x FROM fact)"
    for c in _NUMERIC)

PREVIEW_FACT_SQL = _with(_FACT) + "SELECT * FROM fact ORDER BY performance_id LIMIT 5"

_CORRELATED = [*_NUMERIC, "ctr", "roas"]
_CORR_ROWS = ("corr_rows AS (SELECT " + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _NUMERIC)
              + ", CAST(ctr AS DOUBLE) AS ctr, "
              "CAST(revenue AS DOUBLE) / NULLIF(CAST(cost AS DOUBLE), 0) AS roas FROM wide)")


def _corr(a: str, b: str) -> str:
    if a == b:
        return f"CASE WHEN COUNT({a}) >= 2 AND VAR_SAMP({a}) > 0 THEN 1.0 END"
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (f"COVAR_SAMP({a}, {b}) / NULLIF(STDDEV_SAMP({a}) FILTER (WHERE {both}) * "
            f"STDDEV_SAMP({b}) FILTER (WHERE {both}), 0)")


CORRELATION_MATRIX_SQL = _with(_FACT, _CAMPAIGNS, _WIDE, _CORR_ROWS) + " UNION ALL ".join(
    f"SELECT '{a}' AS \"column\", " + ", ".join(
        f"CAST({_corr(a, b)} AS DOUBLE) AS {b}" for b in _CORRELATED) + " FROM corr_rows"
    for a in _CORRELATED)

SPEND_REVENUE_REGRESSION_SQL = _W + (
    "SELECT channel, n, slope, my - slope * mx AS intercept, r2 FROM ("
    "SELECT channel, COUNT(*) AS n, AVG(x) AS mx, AVG(y) AS my, "
    "CASE WHEN COUNT(*) >= 2 AND VAR_SAMP(x) > 0 THEN COVAR_SAMP(x, y) / VAR_SAMP(x) END AS slope, "
    "CASE WHEN COUNT(*) >= 2 AND VAR_SAMP(x) > 0 AND VAR_SAMP(y) > 0 THEN "
    "COVAR_SAMP(x, y) * COVAR_SAMP(x, y) / (VAR_SAMP(x) * VAR_SAMP(y)) END AS r2 "
    "FROM (SELECT channel, CAST(cost AS DOUBLE) AS x, CAST(revenue AS DOUBLE) AS y FROM wide "
    "WHERE cost IS NOT NULL AND revenue IS NOT NULL) GROUP BY channel)")

# --- validation and the workbook export ---------------------------------------

_NEGATIVE_COUNT = " OR ".join(f"{c} < 0" for c in _NUMERIC[:5])
_RULES = [
    ("date_missing", "date IS NULL"),
    ("campaign_id_too_long", "length(campaign_id) > 10"),
    ("target_audience_too_long", "length(target_audience) > 20"),
    ("region_too_long", "length(region) > 20"),
    ("negative_count", _NEGATIVE_COUNT),
    ("negative_money", "cost < 0 OR revenue < 0"),
]

CONFORMING_FACT_SQL = "SELECT * FROM ad_performance WHERE " + " AND ".join(
    f"NOT COALESCE({cond}, FALSE)" for _, cond in _RULES)

REJECTED_FACT_ROWS_SQL = " UNION ALL ".join(
    f"SELECT performance_id, loaded_at, '{code}' AS reason FROM ad_performance WHERE {cond}"
    for code, cond in _RULES)

_SHEET = ("sheet AS (SELECT * REPLACE ("
          + ", ".join(f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}"
                      for m in ["cost_inr", "revenue_inr", "ctr", "roas", "cpc", "cpl"])
          + ") FROM sheet_performance)")
_SHEET_MATCHED = (
    "matched AS (SELECT s.*, c.campaign_name, c.creative_asset, ch.channel, a.target_audience, "
    "r.region FROM sheet s JOIN campaigns c ON s.campaign_id = c.campaign_id "
    "JOIN channel_rates ch ON s.channel_id = ch.channel_id "
    "JOIN sheet_audiences a ON s.target_audience_id = a.target_audience_id "
    "JOIN sheet_regions r ON s.region_id = r.region_id)")

WORKBOOK_WIDE_TABLE_SQL = _with(_CAMPAIGNS, _SHEET, _SHEET_MATCHED) + (
    "SELECT record_id, campaign_id, campaign_name, creative_asset, channel, target_audience, region, "
    "impressions, clicks, leads, applications, enrollments, cost_inr, revenue_inr, ctr, roas, cpc, "
    "cpl, date_year, date_month_index FROM matched")

WORKBOOK_OVERALL_PERFORMANCE_SQL = _with(_CAMPAIGNS, _SHEET, _SHEET_MATCHED) + (
    "SELECT total_cost, total_revenue, round_even(total_revenue / NULLIF(total_cost, 0), 2) AS roas "
    "FROM (SELECT COALESCE(SUM(cost_inr), 0.0) AS total_cost, "
    "COALESCE(SUM(revenue_inr), 0.0) AS total_revenue FROM matched)")

WORKBOOK_CHANNEL_PERFORMANCE_SQL = _with(_CAMPAIGNS, _SHEET, _SHEET_MATCHED) + (
    "SELECT channel, COALESCE(SUM(cost_inr), 0.0) AS cost_inr, "
    "COALESCE(SUM(revenue_inr), 0.0) AS revenue_inr, "
    "CAST(COALESCE(SUM(clicks), 0) AS BIGINT) AS clicks, "
    "CAST(COALESCE(SUM(impressions), 0) AS BIGINT) AS impressions "
    "FROM matched GROUP BY channel ORDER BY channel")

WORKBOOK_REPORT_COLUMNS_SQL = _with(_SHEET) + (
    "SELECT record_id, "
    "COALESCE(ctr, CAST(clicks AS DOUBLE) / NULLIF(CAST(impressions AS DOUBLE), 0)) AS ctr, "
    "COALESCE(roas, revenue_inr / NULLIF(cost_inr, 0)) AS roas, "
    "COALESCE(cpc, cost_inr / NULLIF(CAST(clicks AS DOUBLE), 0)) AS cpc, "
    "COALESCE(cpl, cost_inr / NULLIF(CAST(leads AS DOUBLE), 0)) AS cpl, "
    "date_year AS year, date_month_index AS month FROM sheet")

PUBLISHED_STAR_COUNTS_SQL = (
    "SELECT 'fact' AS table_name, COUNT(DISTINCT performance_id) AS row_count FROM ad_performance "
    "UNION ALL SELECT 'campaign', COUNT(DISTINCT campaign_id) FROM campaign_meta "
    "UNION ALL SELECT 'channel', COUNT(*) FROM channel_rates "
    f"UNION ALL SELECT 'audience', COUNT(DISTINCT {_repair1('target_audience')}) FROM ad_performance "
    "UNION ALL SELECT 'region', COUNT(DISTINCT region) FROM ad_performance "
    "UNION ALL SELECT 'calendar', CAST(DATE '2025-12-31' - DATE '2024-01-01' + 1 AS BIGINT)")

DASHBOARD_CUBE_SQL = f"""
WITH {_FACT}, {_CAMPAIGNS}, {_WIDE},
rows AS (SELECT *, strftime(date, '%Y-%m') AS ym FROM wide),
cube AS (SELECT channel, region_name, audience_name, ym, grouping(ym) AS all_months,
  count(DISTINCT campaign_id) AS campaigns, coalesce(sum(impressions), 0) AS impressions,
  coalesce(sum(clicks), 0) AS clicks, coalesce(sum(leads), 0) AS leads,
  coalesce(sum(applications), 0) AS applications, coalesce(sum(enrollments), 0) AS enrollments,
  coalesce(sum(cost), 0) AS cost, coalesce(sum(revenue), 0) AS revenue
  FROM rows GROUP BY CUBE (channel, region_name, audience_name, ym))
SELECT channel, region_name, audience_name, ym AS month, campaigns, impressions, clicks, leads,
  applications, enrollments, cost, revenue, {_half_even('revenue', 'cost', 2, 2, 2)} AS roas
FROM cube WHERE all_months = 1 OR ym IS NOT NULL"""

_CAMPAIGN_LIMITS = {"campaign_id": 10, "campaign_name": 100, "campaign_type": 30, "conversion_goal": 30,
                    "creative_type": 30, "manager": 50, "objective": 50}
_too_long = lambda limits: "list_filter([" + ", ".join(
    f"CASE WHEN length({c}) > {n} THEN '{c}_too_long' END" for c, n in limits.items()) + "], lambda x: x IS NOT NULL)"

VALIDATE_STAR_DIMENSIONS_SQL = f"""
SELECT 'campaign_meta' AS table_name, campaign_id AS row_key, updated_at, {_too_long(_CAMPAIGN_LIMITS)} AS reasons
FROM campaign_meta
UNION ALL SELECT 'channel_rates', CAST(channel_id AS VARCHAR), NULL, {_too_long({"channel": 20, "remarks": 100})}
FROM channel_rates"""


MONTH_END_CLOSINGS_SQL = """
WITH closings AS (SELECT DISTINCT date_trunc('month', loaded_at)::date AS closing FROM ad_performance),
known AS (
  SELECT closing, p.* FROM closings JOIN ad_performance p ON date_trunc('month', p.loaded_at)::date <= closing
  QUALIFY row_number() OVER (PARTITION BY closing, performance_id ORDER BY loaded_at DESC) = 1),
totals AS (
  SELECT closing, date_trunc('month', date)::date AS activity, count(*) AS records,
         coalesce(sum(cost), 0) AS cost, coalesce(sum(revenue), 0) AS revenue
  FROM known WHERE date IS NOT NULL GROUP BY ALL),
earlier AS (SELECT closing, lag(closing) OVER (ORDER BY closing) AS before FROM closings)
SELECT year(t.closing) AS close_year, month(t.closing) AS close_month, year(t.activity) AS year,
       month(t.activity) AS month, t.records, t.cost, t.revenue, t.revenue - b.revenue AS revenue_change
FROM totals t JOIN earlier e ON e.closing = t.closing
LEFT JOIN totals b ON b.closing = e.before AND b.activity = t.activity
"""

DAILY_BUDGET_LEDGER_SQL = """
WITH days AS (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::date AS day),
versions AS (SELECT DISTINCT campaign_id, budget, start_date, end_date, updated_at FROM campaign_meta),
in_force AS (
  SELECT campaign_id, day, budget, start_date, end_date FROM versions, days
  QUALIFY row_number() OVER (PARTITION BY campaign_id, day ORDER BY updated_at::date <= day DESC,
    CASE WHEN updated_at::date <= day THEN updated_at END DESC, updated_at) = 1),
fact AS (SELECT * FROM ad_performance
  QUALIFY row_number() OVER (PARTITION BY performance_id ORDER BY loaded_at DESC) = 1),
spent AS (SELECT campaign_id, date AS day, coalesce(sum(cost), 0) AS spent FROM fact GROUP BY ALL),
ledger AS (
  SELECT f.campaign_id, f.day,
         CASE WHEN f.day BETWEEN start_date AND end_date THEN coalesce(budget, 0) ELSE 0 END AS planned,
         coalesce(s.spent, 0) AS spent
  FROM in_force f LEFT JOIN spent s ON s.campaign_id = f.campaign_id AND s.day = f.day
  WHERE f.day BETWEEN start_date AND end_date OR s.day IS NOT NULL)
SELECT *, sum(planned) OVER running AS planned_to_date, sum(spent) OVER running AS spent_to_date
FROM ledger WINDOW running AS (PARTITION BY campaign_id ORDER BY day)
"""

RECONCILE_WORKBOOK_STAR_SQL = """
WITH fact AS (SELECT * FROM ad_performance
  QUALIFY row_number() OVER (PARTITION BY performance_id ORDER BY loaded_at DESC) = 1),
s AS (SELECT campaign_id, channel_id, year(date) AS year, month(date) AS month, count(*) AS records,
             sum(enrollments) AS enrollments, sum(cost) AS cost, sum(revenue) AS revenue
      FROM fact GROUP BY ALL),
w AS (SELECT campaign_id, channel_id, date_year AS year, date_month_index AS month, count(*) AS records,
             sum(enrollments) AS enrollments, sum(cost_inr) FILTER (NOT isnan(cost_inr)) AS cost,
             sum(revenue_inr) FILTER (NOT isnan(revenue_inr)) AS revenue
      FROM sheet_performance GROUP BY ALL),
both_sides AS (
  SELECT coalesce(s.campaign_id, w.campaign_id) AS campaign_id, coalesce(s.channel_id, w.channel_id) AS channel_id,
         coalesce(s.year, w.year) AS year, coalesce(s.month, w.month) AS month,
         coalesce(s.records, 0) AS star_records, coalesce(w.records, 0) AS workbook_records,
         coalesce(s.enrollments, 0)::bigint AS star_enrollments,
         coalesce(w.enrollments, 0)::bigint AS workbook_enrollments,
         coalesce(s.cost, 0) AS star_cost, coalesce(w.cost, 0) AS workbook_cost,
         coalesce(s.revenue, 0) AS star_revenue, coalesce(w.revenue, 0) AS workbook_revenue
  FROM s FULL JOIN w ON s.campaign_id IS NOT DISTINCT FROM w.campaign_id
    AND s.channel_id IS NOT DISTINCT FROM w.channel_id
    AND s.year IS NOT DISTINCT FROM w.year AND s.month IS NOT DISTINCT FROM w.month)
SELECT *, star_records = workbook_records AND star_enrollments = workbook_enrollments
          AND abs(star_cost::double - workbook_cost) < 0.01
          AND abs(star_revenue::double - workbook_revenue) < 0.01 AS agrees
FROM both_sides
"""

REVENUE_BRIDGE_SQL = _with(_FACT, _CAMPAIGNS, _WIDE, """
months AS (SELECT channel, campaign_id, year * 12 + month AS m, coalesce(sum(cost), 0) AS cost,
             coalesce(sum(revenue), 0) AS revenue FROM wide WHERE date IS NOT NULL GROUP BY ALL),
steps AS (
  SELECT coalesce(n.channel, o.channel) AS channel, coalesce(n.m, o.m + 1) AS m, n.revenue, o.revenue AS old_revenue,
         n.m IS NOT NULL AS is_on, o.m IS NOT NULL AS was_on,
         CASE WHEN o.cost = 0 THEN 0 ELSE (n.cost - o.cost)::double * o.revenue::double / o.cost::double END AS spend
  FROM months n FULL JOIN months o ON n.channel = o.channel AND n.campaign_id = o.campaign_id AND n.m = o.m + 1)""") + """
SELECT channel, CAST((m - 1) // 12 AS INTEGER) AS year, CAST((m - 1) % 12 + 1 AS INTEGER) AS month,
       coalesce(sum(old_revenue), 0)::DECIMAL(22,2) AS previous_revenue,
       coalesce(sum(revenue) FILTER (WHERE NOT was_on), 0)::DECIMAL(22,2) AS started,
       coalesce(-sum(old_revenue) FILTER (WHERE NOT is_on), 0)::DECIMAL(22,2) AS ended,
       coalesce(sum(spend) FILTER (WHERE is_on AND was_on), 0) AS spend_effect,
       coalesce(sum((revenue - old_revenue)::double - spend) FILTER (WHERE is_on AND was_on), 0) AS return_effect,
       coalesce(sum(revenue), 0)::DECIMAL(22,2) AS revenue
FROM steps GROUP BY channel, m HAVING bool_or(is_on) ORDER BY channel, year, month"""

CHANNELS_LIKE_FOR_LIKE_SQL = _with(_FACT, _CAMPAIGNS, _WIDE, """
cells AS (SELECT channel, campaign_id, region_name, audience_name, year, month, sum(cost) AS cost,
            coalesce(sum(revenue), 0) AS revenue FROM wide WHERE date IS NOT NULL GROUP BY ALL HAVING sum(cost) > 0),
scaled AS (SELECT *, CAST(cost * 100 AS HUGEINT) AS c, CAST(revenue * 100 AS HUGEINT) AS r FROM cells)""") + """
SELECT a.channel, b.channel AS other_channel, count(*) AS cells, count(*) FILTER (WHERE a.r * b.c > b.r * a.c) AS wins,
       count(*) FILTER (WHERE a.r * b.c < b.r * a.c) AS losses, sum(a.revenue)::double / sum(a.cost)::double AS roas,
       sum(b.revenue)::double / sum(b.cost)::double AS other_roas
FROM scaled a JOIN scaled b USING (campaign_id, region_name, audience_name, year, month)
WHERE a.channel < b.channel GROUP BY ALL ORDER BY a.channel, other_channel"""

_TRAITS = ["channel", "region_name", "audience_name", "objective", "campaign_type", "creative_type"]
LOSS_MAKING_SEGMENTS_SQL = _with(_FACT, _CAMPAIGNS, _WIDE, f"""
losing AS (SELECT {", ".join(_TRAITS)}, coalesce(sum(cost), 0)::DECIMAL(22,2) AS cost,
             coalesce(sum(revenue), 0)::DECIMAL(22,2) AS revenue
           FROM wide JOIN (SELECT campaign_id, objective, campaign_type, creative_type FROM campaigns) USING (campaign_id)
           GROUP BY CUBE ({", ".join(_TRAITS)})
           HAVING coalesce(sum(revenue), 0) < sum(cost) AND sum(cost) > 10000)""") + f"""
SELECT * FROM losing s WHERE NOT EXISTS (
  SELECT 1 FROM losing b WHERE ({", ".join(f"b.{t}" for t in _TRAITS)}) IS DISTINCT FROM ({", ".join(f"s.{t}" for t in _TRAITS)})
    AND {" AND ".join(f"(b.{t} IS NULL OR b.{t} = s.{t})" for t in _TRAITS)})"""

BUDGET_CUT_PLAN_SQL = _with(_FACT, _CAMPAIGNS, """
past AS (SELECT campaign_id, coalesce(sum(revenue), 0)::double / nullif(sum(cost), 0)::double AS past_return
         FROM fact WHERE date < DATE '2025-10-01' GROUP BY campaign_id),
plans AS (SELECT campaign_id, CAST(budget * greatest(0, date_diff('day', greatest(start_date, DATE '2025-10-01'),
            least(end_date, DATE '2025-12-31')) + 1) AS DECIMAL(22,2)) AS planned FROM campaigns WHERE end_date IS NOT NULL),
ranked AS (SELECT campaign_id, planned, past_return,
             sum(planned) OVER (ORDER BY past_return DESC NULLS LAST, campaign_id ROWS UNBOUNDED PRECEDING) AS so_far,
             CAST(CAST(sum(planned) OVER () * 100 AS HUGEINT) // 2 AS DECIMAL(30,0)) * 0.01 AS money
           FROM plans LEFT JOIN past USING (campaign_id) WHERE planned > 0)""") + """
SELECT campaign_id, planned, past_return,
       CAST(greatest(0, least(planned, money - (so_far - planned))) AS DECIMAL(22,2)) AS granted FROM ranked"""

_REVISED = ["budget", "campaign_name", "campaign_type", "conversion_goal", "creative_asset", "creative_type", "end_date",
            "manager", "objective", "start_date"]
CAMPAIGN_REVISION_RESULTS_SQL = _with(_FACT, f"""
versions AS (SELECT DISTINCT * FROM campaign_meta),
changes AS (SELECT campaign_id, updated_at, CASE WHEN row_number() OVER w = 1 THEN [] ELSE list_filter([
              {", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in _REVISED)}],
              lambda x: x IS NOT NULL) END AS changed
            FROM versions WINDOW w AS (PARTITION BY campaign_id ORDER BY updated_at)),
counted AS (SELECT campaign_id, performance_id, any_value(enrollments) AS enrollments, any_value(cost) AS cost,
              any_value(revenue) AS revenue,
              coalesce(max(updated_at) FILTER (WHERE CAST(updated_at AS DATE) <= date), min(updated_at)) AS updated_at
            FROM fact JOIN (SELECT campaign_id, updated_at FROM versions) USING (campaign_id)
            WHERE date IS NOT NULL GROUP BY campaign_id, performance_id),
results AS (SELECT campaign_id, updated_at, any_value(changed) AS changed, count(performance_id) AS records,
              coalesce(sum(enrollments), 0)::BIGINT AS enrollments, coalesce(sum(cost), 0)::DECIMAL(22,2) AS cost,
              coalesce(sum(revenue), 0)::DECIMAL(22,2) AS revenue
            FROM changes LEFT JOIN counted USING (campaign_id, updated_at) GROUP BY campaign_id, updated_at),
returns AS (SELECT *, revenue::double / nullif(cost, 0)::double AS roas FROM results)""") + """
SELECT *, roas - lag(roas) OVER (PARTITION BY campaign_id ORDER BY updated_at) AS roas_change FROM returns"""

_SHEET_COUNTS = ["record_id", "channel_id", "target_audience_id", "region_id", *_NUMERIC[:5], "date_year",
                 "date_month_index", "budget", "avg_cpm", "avg_cpc"]
_SHEET_MEASURES = ["cost_inr", "revenue_inr", "ctr", "roas", "cpc", "cpl"]
_SHEET_TEXTS = ["campaign_id", "campaign_name", "objective", "start_date", "end_date", "campaign_type", "creative_type",
                "creative_asset", "manager", "conversion_goal", "channel", "remarks", "target_audience", "region"]
_SHEET_CORRELATED = [*_NUMERIC[:5], "cost_inr", "revenue_inr", "ctr", "roas"]


def _profile(c: str) -> str:
    figures = "NULL, " * 7 if c in _SHEET_TEXTS else (
        f"AVG({c}), STDDEV_SAMP({c}), MIN({c}), quantile_cont({c}, 0.25), quantile_cont({c}, 0.5), "
        f"quantile_cont({c}, 0.75), MAX({c}), ")
    return (f"SELECT '{c}' AS column_name, COUNT({c}) AS filled, COUNT(*) - COUNT({c}) AS missing, {figures}"
            + ", ".join(_corr(c, x) if c in _SHEET_CORRELATED else "NULL" for x in _SHEET_CORRELATED) + " FROM joined")


WORKBOOK_PROFILE_SQL = f"""
WITH campaigns AS (SELECT * EXCLUDE (updated_at) FROM campaign_meta
  QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY updated_at DESC) = 1),
joined AS (
  SELECT {", ".join(_SHEET_TEXTS)}, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _SHEET_COUNTS)},
         {", ".join(f"CASE WHEN isfinite({c}) THEN {c} END AS {c}" for c in _SHEET_MEASURES)}
  FROM sheet_performance JOIN campaigns USING (campaign_id) JOIN channel_rates USING (channel_id)
  JOIN sheet_audiences USING (target_audience_id) JOIN sheet_regions USING (region_id)),
profile(column_name, filled, missing, mean, std, min, q25, q50, q75, max,
        {", ".join(f"corr_{c}" for c in _SHEET_CORRELATED)}) AS (
  {" UNION ALL ".join(_profile(c) for c in [*_SHEET_TEXTS, *_SHEET_COUNTS, *_SHEET_MEASURES])})
SELECT * FROM profile"""

WORKBOOK_DASHBOARD_SQL = """
WITH campaigns AS (SELECT * FROM campaign_meta
  QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY updated_at DESC) = 1),
matched AS (
  SELECT p.* REPLACE (CASE WHEN isfinite(cost_inr) THEN cost_inr END AS cost_inr,
                      CASE WHEN isfinite(revenue_inr) THEN revenue_inr END AS revenue_inr,
                      CASE WHEN isfinite(ctr) THEN ctr END AS ctr, CASE WHEN isfinite(cpc) THEN cpc END AS cpc,
                      CASE WHEN isfinite(cpl) THEN cpl END AS cpl),
         campaign_name, creative_asset, channel, target_audience, region
  FROM sheet_performance p JOIN campaigns USING (campaign_id) JOIN channel_rates USING (channel_id)
  JOIN sheet_audiences USING (target_audience_id) JOIN sheet_regions USING (region_id)),
members AS (
  SELECT 'overall' AS dimension, 'all' AS member, * FROM matched
  UNION ALL SELECT 'campaign', campaign_name, * FROM matched
  UNION ALL SELECT 'channel', channel, * FROM matched
  UNION ALL SELECT 'region', region, * FROM matched
  UNION ALL SELECT 'audience', target_audience, * FROM matched
  UNION ALL SELECT 'creative_asset', creative_asset, * FROM matched WHERE creative_asset IS NOT NULL
  UNION ALL SELECT 'month', date_year || '-' || date_month_index, * FROM matched),
sums AS (
  SELECT dimension, member, coalesce(sum(impressions), 0)::bigint AS impressions,
         coalesce(sum(clicks), 0)::bigint AS clicks, coalesce(sum(leads), 0)::bigint AS leads,
         coalesce(sum(applications), 0)::bigint AS applications,
         coalesce(sum(enrollments), 0)::bigint AS enrollments, coalesce(sum(cost_inr), 0) AS cost_inr,
         coalesce(sum(revenue_inr), 0) AS revenue_inr, avg(ctr) AS avg_ctr, avg(cpc) AS avg_cpc,
         avg(cpl) AS avg_cpl
  FROM members GROUP BY ALL)
SELECT s.dimension, s.member, s.impressions, s.clicks, s.leads, s.applications, s.enrollments, s.cost_inr,
       s.revenue_inr, s.revenue_inr / nullif(s.cost_inr, 0) AS roas,
       100 * s.cost_inr / nullif(o.cost_inr, 0) AS cost_share_pct,
       100 * s.revenue_inr / nullif(o.revenue_inr, 0) AS revenue_share_pct, s.avg_ctr, s.avg_cpc, s.avg_cpl
FROM sums s, (SELECT cost_inr, revenue_inr FROM sums WHERE dimension = 'overall') o
"""


REFERENCE_SQL = {
    "build_campaign_star": STAR_FACT_SQL,
    "read_star_fact": STAR_FACT_SQL,
    "repair_fact_labels": REPAIRED_FACT_LABELS_SQL,
    "audience_dimension": AUDIENCE_DIMENSION_SQL,
    "repair_audience_names": REPAIRED_AUDIENCE_NAMES_SQL,
    "region_dimension": REGION_DIMENSION_SQL,
    "attach_audience_key": AUDIENCE_KEYS_SQL,
    "attach_region_key": REGION_KEYS_SQL,
    "normalized_fact": NORMALIZED_FACT_SQL,
    "fact_ctr": FACT_CTR_SQL,
    "fact_conversion_rate": FACT_CONVERSION_RATE_SQL,
    "fact_roi": FACT_ROI_SQL,
    "attach_date_key": DATE_KEYS_SQL,
    "report_columns": REPORT_COLUMNS_SQL,
    "assign_fact_row_ids": FACT_ROW_NUMBERS_SQL,
    "upsert_campaign_versions": CURRENT_CAMPAIGNS_SQL,
    "wide_view": WIDE_VIEW_SQL,
    "campaign_revenue": CAMPAIGN_REVENUE_SQL,
    "campaign_profit": CAMPAIGN_PROFIT_SQL,
    "high_roi_campaigns": HIGH_ROI_CAMPAIGNS_SQL,
    "above_average_roi_campaigns": ABOVE_AVERAGE_ROI_CAMPAIGNS_SQL,
    "audience_enrollments": AUDIENCE_ENROLLMENTS_SQL,
    "ctr_outliers": CTR_OUTLIERS_SQL,
    "weekend_performance": WEEKEND_PERFORMANCE_SQL,
    "top_campaigns": TOP_CAMPAIGNS_SQL,
    "budget_pacing": BUDGET_PACING_SQL,
    "lead_conversion": LEAD_CONVERSION_SQL,
    "late_arrival_profile": LATE_ARRIVAL_PROFILE_SQL,
    "top_segments": TOP_SEGMENTS_SQL,
    "campaign_scorecard": CAMPAIGN_SCORECARD_SQL,
    "overall_performance": OVERALL_PERFORMANCE_SQL,
    "campaign_performance": CAMPAIGN_PERFORMANCE_SQL,
    "channel_performance": CHANNEL_PERFORMANCE_SQL,
    "region_performance": REGION_PERFORMANCE_SQL,
    "channel_ctr": CHANNEL_CTR_SQL,
    "campaign_roas": CAMPAIGN_ROAS_SQL,
    "monthly_revenue": MONTHLY_REVENUE_SQL,
    "audience_performance": AUDIENCE_PERFORMANCE_SQL,
    "region_cost_revenue": REGION_COST_REVENUE_SQL,
    "channel_cost_revenue": CHANNEL_COST_REVENUE_SQL,
    "channel_funnel": CHANNEL_FUNNEL_SQL,
    "campaign_funnel": CAMPAIGN_FUNNEL_SQL,
    "campaign_funnel_rates": CAMPAIGN_FUNNEL_RATES_SQL,
    "audience_region_roi_trend": AUDIENCE_REGION_ROI_TREND_SQL,
    "channel_spend_share": CHANNEL_SPEND_SHARE_SQL,
    "channel_revenue_share": CHANNEL_REVENUE_SHARE_SQL,
    "channel_ratios": CHANNEL_RATIOS_SQL,
    "audience_engagement": AUDIENCE_ENGAGEMENT_SQL,
    "creative_performance": CREATIVE_PERFORMANCE_SQL,
    "monthly_performance": MONTHLY_PERFORMANCE_SQL,
    "region_channel_performance": REGION_CHANNEL_PERFORMANCE_SQL,
    "dashboard_cube": DASHBOARD_CUBE_SQL,
    "validate_star_dimensions": VALIDATE_STAR_DIMENSIONS_SQL,
    "monthly_channel_trend": MONTHLY_CHANNEL_TREND_SQL,
    "region_performance_collated": REGION_PERFORMANCE_COLLATED_SQL,
    "duplicate_keys": DUPLICATE_KEYS_SQL,
    "missing_required": MISSING_REQUIRED_SQL,
    "orphan_keys": ORPHAN_KEYS_SQL,
    "star_integrity_audit": STAR_INTEGRITY_AUDIT_SQL,
    "column_info": COLUMN_INFO_SQL,
    "null_counts": NULL_COUNTS_SQL,
    "describe_columns": DESCRIBE_COLUMNS_SQL,
    "preview_fact": PREVIEW_FACT_SQL,
    "correlation_matrix": CORRELATION_MATRIX_SQL,
    "spend_revenue_regression": SPEND_REVENUE_REGRESSION_SQL,
    "conform_raw_fact": CONFORMING_FACT_SQL,
    "rejected_fact_rows": REJECTED_FACT_ROWS_SQL,
    "workbook_wide_table": WORKBOOK_WIDE_TABLE_SQL,
    "workbook_overall_performance": WORKBOOK_OVERALL_PERFORMANCE_SQL,
    "workbook_channel_performance": WORKBOOK_CHANNEL_PERFORMANCE_SQL,
    "workbook_report_columns": WORKBOOK_REPORT_COLUMNS_SQL,
    "workbook_dashboard": WORKBOOK_DASHBOARD_SQL,
    "workbook_profile": WORKBOOK_PROFILE_SQL,
    "revenue_bridge": REVENUE_BRIDGE_SQL,
    "budget_cut_plan": BUDGET_CUT_PLAN_SQL,
    "campaign_revision_results": CAMPAIGN_REVISION_RESULTS_SQL,
    "channels_like_for_like": CHANNELS_LIKE_FOR_LIKE_SQL,
    "loss_making_segments": LOSS_MAKING_SEGMENTS_SQL,
    "reconcile_workbook_star": RECONCILE_WORKBOOK_STAR_SQL,
    "month_end_closings": MONTH_END_CLOSINGS_SQL,
    "daily_budget_ledger": DAILY_BUDGET_LEDGER_SQL,
    "publish_star_tables": PUBLISHED_STAR_COUNTS_SQL,
}
