"""DuckDB statements of the alert queries, used to check the Spark plans.

They state the tests the slow, obvious way: a zero-filled series of every day of both periods
for every company, ``avg`` and ``stddev_samp`` of the differences, and the Student-t tail from
the closed-form series terms ``Gamma(k + 1/2) / (Gamma(1/2) Gamma(k + 1))`` (even degrees of
freedom) and ``Gamma(k + 1) Gamma(3/2) / Gamma(k + 3/2)`` (odd), computed with ``lgamma``.
"""

from __future__ import annotations

from shiplens.operators.periods import COMPARISONS, MONTHLY, MONTHLY_YOY, RECENCY_DAYS, SIX_MONTHLY, THREE_MONTHLY, YOY

DEFAULT_AS_OF_SQL = "DATE '2024-07-01'"


def _spec_values(comparisons) -> str:
    return ", ".join(f"('{a.name}', {a.n_days}, {a.lag_days}, {str(a.gated).lower()})" for a in comparisons)


def _base(comparisons, as_of: str = DEFAULT_AS_OF_SQL) -> str:
    return f"""WITH spec(alert, n, lag, gated) AS (VALUES {_spec_values(comparisons)}),
periods AS (
  SELECT alert, n, lag, gated,
         CAST({as_of} - n AS DATE) AS recent_start, CAST({as_of} - 1 AS DATE) AS recent_end,
         CAST({as_of} - n - lag AS DATE) AS previous_start, CAST({as_of} - 1 - lag AS DATE) AS previous_end
  FROM spec
), companies AS (
  SELECT company, min(date_generated) AS first_date, max(date_generated) AS last_date
  FROM shipments WHERE company IS NOT NULL GROUP BY company
), day_counts AS (
  SELECT company, CAST(date_generated AS DATE) AS day, count(bol) AS c, coalesce(sum(charge), 0.0) AS ch
  FROM shipments WHERE company IS NOT NULL AND date_generated IS NOT NULL GROUP BY ALL
), offsets AS (
  SELECT p.*, CAST(r.k AS INTEGER) AS k FROM periods p, range(0, 366) r(k) WHERE r.k < p.n
), pairs AS (
  SELECT c.company, o.alert, o.n, o.k, CAST(o.previous_start + o.k AS DATE) AS previous_day,
         CAST(o.recent_start + o.k AS DATE) AS recent_day,
         coalesce(pc.c, 0) AS prev, coalesce(rc.c, 0) AS rec, coalesce(pc.ch, 0.0) AS prev_ch, coalesce(rc.ch, 0.0) AS rec_ch
  FROM companies c CROSS JOIN offsets o
  LEFT JOIN day_counts pc ON pc.company = c.company AND pc.day = o.previous_start + o.k
  LEFT JOIN day_counts rc ON rc.company = c.company AND rc.day = o.recent_start + o.k
), stats AS (
  SELECT company, alert, any_value(n) AS n, sum(rec) AS recent_count, sum(prev) AS previous_count,
         avg(prev - rec) AS mean_d, stddev_samp(prev - rec) AS sd_d, bool_and(prev = rec) AS all_zero
  FROM pairs GROUP BY company, alert
), tstat AS (
  SELECT *, CASE WHEN sd_d > 0 THEN mean_d / (sd_d / sqrt(n)) END AS t FROM stats
), tail AS (
  SELECT *, n - 1 AS nu, atan(abs(t) / sqrt(n - 1)) AS theta, (n - 1) / ((n - 1) + t * t) AS c2 FROM tstat
), pvals AS (
  SELECT *,
    CASE WHEN all_zero THEN NULL
         WHEN t IS NULL THEN 0.0
         WHEN nu % 2 = 0 THEN 1 - sin(theta) * list_sum(list_transform(range(0, (nu - 2) // 2 + 1),
              lambda k: exp(lgamma(k + 0.5) - lgamma(k + 1) - lgamma(0.5) + k * ln(c2))))
         ELSE 1 - 2 / pi() * (theta + sin(theta) * cos(theta) * list_sum(list_transform(range(0, (nu - 3) // 2 + 1),
              lambda k: exp(lgamma(k + 1) + lgamma(1.5) - lgamma(k + 1.5) + k * ln(c2)))))
    END AS p
  FROM tail
), results AS (
  SELECT v.company, v.alert, v.n, v.recent_count, v.previous_count, v.t, v.p, pr.gated,
         coalesce(CAST(c.first_date AS DATE) <= pr.previous_start
                  AND CAST(c.last_date AS DATE) >= pr.recent_end - {RECENCY_DAYS}, false) AS testable
  FROM pvals v JOIN periods pr USING (alert) JOIN companies c USING (company)
), statuses AS (
  SELECT *,
    CASE WHEN gated AND NOT testable THEN 'Not Enough Data'
         WHEN p IS NULL THEN CASE WHEN gated THEN 'No p-value' ELSE 'Not Enough Data' END
         WHEN p < 0.01 AND recent_count > previous_count THEN 'Significantly More'
         WHEN p < 0.01 AND recent_count < previous_count THEN 'Significantly Less'
         WHEN p < 0.01 THEN 'Error'
         ELSE 'No Significant Difference' END AS status
  FROM results
)
"""


def single_alert_sql(spec) -> str:
    return _base([spec]) + """SELECT company, recent_count, previous_count,
       CASE WHEN gated AND NOT testable THEN NULL ELSE t END AS t_stat,
       CASE WHEN gated AND NOT testable THEN NULL ELSE p END AS p_value, status
FROM statuses
"""


ALERT_MONTHLY_SQL = single_alert_sql(MONTHLY)
ALERT_MONTHLY_YOY_SQL = single_alert_sql(MONTHLY_YOY)
ALERT_YOY_SQL = single_alert_sql(YOY)
ALERT_SIX_MONTHLY_SQL = single_alert_sql(SIX_MONTHLY)
ALERT_THREE_MONTHLY_SQL = single_alert_sql(THREE_MONTHLY)

PAIRED_TTEST_STATS_SQL = _base(COMPARISONS) + """SELECT company, alert, CAST(n AS INTEGER) AS n_days, recent_count, previous_count,
       t AS t_stat, p AS p_value
FROM statuses
"""

COMPANY_ALERT_STATUSES_SQL = _base(COMPARISONS) + "SELECT company, alert, status FROM statuses\n"

PAIRED_DAILY_COUNTS_SQL = _base(COMPARISONS) + """SELECT company, alert, CAST(k AS INTEGER) AS day_offset, previous_day, recent_day,
       prev AS previous_count, rec AS recent_count, prev - rec AS diff
FROM pairs
"""

ALERT_PERIOD_TOTALS_SQL = _base(COMPARISONS) + """SELECT company, alert, sum(rec) AS recent_count, sum(prev) AS previous_count,
       sum(rec_ch) AS recent_charge, sum(prev_ch) AS previous_charge
FROM pairs GROUP BY company, alert
"""

ZERO_FILLED_DAILY_SERIES_SQL = _base(COMPARISONS) + """SELECT company, alert, 'recent' AS period, recent_day AS day, rec AS shipment_count, rec_ch AS charge FROM pairs
UNION ALL
SELECT company, alert, 'previous', previous_day, prev, prev_ch FROM pairs
"""

ALERT_HISTORY_GATE_SQL = _base([a for a in COMPARISONS if a.gated]) + f"""SELECT c.company, p.alert, c.first_date, c.last_date,
       coalesce(CAST(c.first_date AS DATE) <= p.previous_start AND CAST(c.last_date AS DATE) >= p.recent_end - {RECENCY_DAYS}, false) AS testable
FROM companies c CROSS JOIN periods p
"""


def _statuses_at(as_of_sql: str) -> str:
    return _base(COMPARISONS, as_of_sql) + "SELECT company, alert, status FROM statuses"


COMPANY_STATUS_CHANGES_SQL = f"""WITH old AS ({_statuses_at("DATE '2024-06-01'")}),
new AS ({_statuses_at("DATE '2024-07-01'")})
SELECT old.company, old.alert, old.status AS old_status, new.status AS new_status
FROM old JOIN new USING (company, alert) WHERE old.status <> new.status
"""

BACKTEST_RUN_DATES = [f"DATE '{y}-{m:02d}-01'" for y, m in [(2023, m) for m in range(7, 13)] + [(2024, m) for m in range(1, 8)]]

ALERT_BACKTEST_MONTHLY_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({d} AS DATE) AS as_of, company, alert, status FROM ({_statuses_at(d)})" for d in BACKTEST_RUN_DATES
) + "\n"
