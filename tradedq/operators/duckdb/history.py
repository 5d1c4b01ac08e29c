"""Expected-result SQL (DuckDB) of the trade book's history, the booking quarantine and the CSV load."""

from tradedq.operators.duckdb.common import CLEAN_CTES, FORWARDS, PERMITTED, parse_date, parse_money, parse_ts
from tradedq.schemas import TRADE_COLUMNS

_TYPED = ", ".join(
    f"{parse_date(c)} AS {c}" if c.endswith("_date") else f"{parse_ts(c)} AS {c}" if c == "booking_timestamp" else c for c in TRADE_COLUMNS
)
_ORDER = ", ".join(f"{c} NULLS FIRST" for c in ["booking_timestamp", parse_money("notional_amount"), *TRADE_COLUMNS])
_VERSIONS = f"""typed AS (SELECT {_TYPED} FROM trimmed),
versions AS (
  SELECT *, row_number() OVER trade AS version FROM (SELECT DISTINCT * FROM typed WHERE trade_id IS NOT NULL)
  WINDOW trade AS (PARTITION BY trade_id ORDER BY {_ORDER})
)"""

_CHANGES = ", ".join(
    f"CASE WHEN v.{c} IS DISTINCT FROM p.{c} THEN '{c}' END" for c in TRADE_COLUMNS if c not in ("trade_id", "booking_timestamp")
)

TRADE_VERSION_HISTORY = f"""WITH {CLEAN_CTES}, {_VERSIONS}
SELECT {", ".join(f"v.{c}" for c in TRADE_COLUMNS)}, v.version, n.booking_timestamp AS valid_to,
       CASE WHEN p.version IS NULL THEN [] ELSE list_filter([{_CHANGES}], lambda x: x IS NOT NULL) END AS changed_columns
FROM versions v
LEFT JOIN versions p ON p.trade_id = v.trade_id AND p.version = v.version - 1
LEFT JOIN versions n ON n.trade_id = v.trade_id AND n.version = v.version + 1
"""

_REASONS = f"""[
    CASE WHEN trade_id IS NULL OR trade_date IS NULL OR counterparty_id IS NULL OR notional_amount IS NULL OR instrument_type IS NULL THEN 'V1' END,
    CASE WHEN instrument_type IS NULL OR instrument_type NOT IN {PERMITTED} THEN 'V2' END,
    CASE WHEN counterparty_id IS NULL OR counterparty_id NOT IN (SELECT counterparty_id FROM counterparty_limits WHERE counterparty_id IS NOT NULL) THEN 'V3' END,
    CASE WHEN value_date < trade_date OR (instrument_type IN {FORWARDS} AND maturity_date <= value_date) THEN 'V4_V5' END,
    CASE WHEN {parse_money("notional_amount")} <= 0 THEN 'V6' END,
    CASE WHEN status = 'ACTIVE' AND trade_repository_ref IS NULL THEN 'V13' END]"""

# A run of failing versions is numbered by how many versions passed before it.
FAILURE_RESOLUTION_HISTORY = f"""WITH {CLEAN_CTES}, {_VERSIONS},
judged AS (SELECT *, {_REASONS} AS reasons FROM versions),
ruled AS (
  SELECT trade_id, version, booking_timestamp, rule_id, coalesce(list_contains(reasons, rule_id), false) AS fails
  FROM judged, (SELECT unnest(['V1', 'V2', 'V3', 'V4_V5', 'V6', 'V13']) AS rule_id)
),
runs AS (
  SELECT *, count(*) FILTER (WHERE NOT fails) OVER (PARTITION BY trade_id, rule_id ORDER BY version) AS passed FROM ruled
)
SELECT f.trade_id, f.rule_id, f.opened_version, o.booking_timestamp AS opened_at,
       CASE WHEN n.version IS NULL THEN 'OPEN' ELSE 'RESOLVED' END AS state, n.booking_timestamp AS resolved_at
FROM (SELECT trade_id, rule_id, min(version) AS opened_version, max(version) AS last_version
      FROM runs WHERE fails GROUP BY trade_id, rule_id, passed) f
JOIN versions o ON o.trade_id = f.trade_id AND o.version = f.opened_version
LEFT JOIN versions n ON n.trade_id = f.trade_id AND n.version = f.last_version + 1
"""

# Exposure at each instant as the sum of the amounts that the trades' current bookings gained and lost.
LIMIT_BREACH_EPISODES = f"""WITH {CLEAN_CTES},
timed AS (SELECT *, {parse_ts("booking_timestamp")} AS t, {parse_money("notional_amount")} AS amount FROM trimmed),
effective AS (
  SELECT trade_id, t, CASE WHEN status = 'ACTIVE' AND instrument_type IN {PERMITTED} THEN counterparty_id END AS cp, coalesce(amount, 0) AS amount
  FROM timed
  QUALIFY row_number() OVER (PARTITION BY trade_id, t ORDER BY amount DESC NULLS LAST, {", ".join(f"{c} DESC NULLS LAST" for c in TRADE_COLUMNS)}) = 1
),
steps AS (
  SELECT cp, t, 1 AS n, amount FROM effective
  UNION ALL
  SELECT lag(cp) OVER w, t, -1, -lag(amount) OVER w FROM effective WINDOW w AS (PARTITION BY trade_id ORDER BY t NULLS FIRST)
),
book AS (
  SELECT cp, t, sum(sum(n)) OVER w AS n, sum(sum(amount)) OVER w AS exposure
  FROM steps WHERE cp IS NOT NULL GROUP BY cp, t WINDOW w AS (PARTITION BY cp ORDER BY t NULLS FIRST)
),
judged AS (
  SELECT cp, l.lim, t, exposure, n > 0 AND exposure > l.lim AS breach FROM book
  JOIN (SELECT DISTINCT counterparty_id, {parse_money("credit_limit_eur")} AS lim FROM counterparty_limits) l
    ON l.counterparty_id = cp AND l.lim IS NOT NULL
),
spans AS (
  SELECT *, lead(t) OVER w AS next_t, count(*) FILTER (WHERE NOT breach) OVER w AS span FROM judged
  WINDOW w AS (PARTITION BY cp, lim ORDER BY t NULLS FIRST)
)
SELECT cp AS counterparty_id, CAST(lim AS DECIMAL(24,6)) AS credit_limit_eur,
       arg_min_null(t, coalesce(t, TIMESTAMP '0001-01-01')) AS breach_start,
       arg_max_null(next_t, coalesce(t, TIMESTAMP '0001-01-01')) AS breach_end,
       CAST(max(exposure) AS DECIMAL(38,6)) AS peak_exposure_eur
FROM spans WHERE breach GROUP BY cp, lim, span
"""

LIMIT_HEADROOM_HISTORY = f"""WITH held AS (
  SELECT {parse_date("report_date")} AS d, counterparty_id AS cp, sum({parse_money("net_notional_eur")}) AS pos
  FROM position_summary WHERE {parse_date("report_date")} IS NOT NULL GROUP BY ALL
),
approved AS (
  SELECT counterparty_id AS cp, coalesce({parse_date("approved_date")}, DATE '0001-01-01') AS d, {parse_money("credit_limit_eur")} AS lim
  FROM counterparty_limits
),
found AS (
  SELECT *, (SELECT min(lim) FROM approved a WHERE a.cp = held.cp AND a.d = (SELECT max(d) FROM approved b WHERE b.cp = held.cp AND b.d <= held.d)) AS lim
  FROM held
)
SELECT d AS report_date, cp AS counterparty_id, CAST(pos AS DECIMAL(38,6)) AS position_eur, CAST(lim AS DECIMAL(24,6)) AS credit_limit_eur,
       CAST(lim - pos AS DECIMAL(38,6)) AS headroom_eur, CASE WHEN lim <> 0 THEN CAST(pos AS DOUBLE) / CAST(lim AS DOUBLE) END AS utilisation
FROM found
"""

STREAM_QUARANTINE = f"""WITH {CLEAN_CTES.replace("FROM raw_transactions", ", " + ", ".join(f"{c} AS stored_{c}" for c in TRADE_COLUMNS) + " FROM raw_transactions")},
typed AS (SELECT {_TYPED}, {", ".join(f"stored_{c}" for c in TRADE_COLUMNS)} FROM trimmed),
judged AS (SELECT *, list_filter({_REASONS}, lambda x: x IS NOT NULL) AS reasons FROM typed)
SELECT {", ".join(f"stored_{c} AS {c}" for c in TRADE_COLUMNS)}, reasons,
       CASE WHEN len(reasons) = 0 THEN 'ACCEPTED' ELSE 'QUARANTINED' END AS outcome
FROM judged
"""

_NO_EMPTY = ", ".join(f"nullif({c}, '') AS {c}" for c in TRADE_COLUMNS)
LOAD_CSV_EXPORTS = f"SELECT {_NO_EMPTY} FROM raw_transactions"
