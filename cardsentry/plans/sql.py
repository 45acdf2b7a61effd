"""Reference SQL shared by the jobs' own checks.

Each job that has an exact SQL statement of its result keeps it as a
module constant next to its code (``<JOB>_SQL``); these fragments are the
common parts: repeats collapsed and times parsed strictly as ISO-8601.
"""

# Strict ISO-8601 instant ('Z' or offset, up to six fraction digits), else NULL.
PARSED_PAYMENTS = r"""
p AS (SELECT DISTINCT * FROM payments),
t AS (
  SELECT *,
    CASE WHEN regexp_full_match(transaction_time,
           '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
         THEN TRY_CAST(transaction_time AS TIMESTAMPTZ) END AS ts
  FROM p),
u AS (SELECT *, epoch_us(ts) AS us FROM t)
"""

ZONE_CASE = """CASE country
  WHEN 'FR' THEN 'Europe/Paris' WHEN 'US' THEN 'America/New_York' WHEN 'TR' THEN 'Europe/Istanbul'
  WHEN 'PL' THEN 'Europe/Warsaw' WHEN 'ES' THEN 'Europe/Madrid' WHEN 'IT' THEN 'Europe/Rome'
  WHEN 'RO' THEN 'Europe/Bucharest' WHEN 'GB' THEN 'Europe/London' WHEN 'NL' THEN 'Europe/Amsterdam'
  WHEN 'DE' THEN 'Europe/Berlin' ELSE 'UTC' END"""

USER_ORDER = "PARTITION BY user_id ORDER BY us NULLS LAST, transaction_id"
