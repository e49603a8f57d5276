"""Plain SQL statements of what the jobs return, for checking them with DuckDB.

Each constant is one self-contained query over the topic archives registered as
views under their table names. They restate the jobs' rules in the most direct
form (window functions, correlated lookups, brute-force joins) and share
nothing with the Spark code, so a disagreement points at a bug in one of them.
"""

from __future__ import annotations

from keyflow.schemas import TOPICS

_NUM = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _field_ok(v: str, name: str, kind: str) -> str:
    t = f"json_type({v}, '$.{name}')"
    s = f"json_extract_string({v}, '$.{name}')"
    if kind == "string":
        return f"coalesce({t} = 'VARCHAR', false)"
    if kind == "double":
        return (
            f"coalesce({t} IN ('BIGINT','UBIGINT','DOUBLE','NULL') "
            f"OR ({t} = 'VARCHAR' AND regexp_full_match({s}, '{_NUM}')), false)"
        )
    if kind == "int":
        d = f"TRY_CAST({s} AS DOUBLE)"
        return (
            f"coalesce(({t} IN ('BIGINT','UBIGINT','DOUBLE') "
            f"OR ({t} = 'VARCHAR' AND regexp_full_match({s}, '{_NUM}'))) "
            f"AND {d} = floor({d}) AND {d} BETWEEN -2147483648 AND 2147483647, false)"
        )
    if kind == "array<string>":
        return (
            f"coalesce({t} = 'ARRAY' AND coalesce(list_bool_and(list_transform("
            f"json_type({v}, '$.{name}[*]'), lambda x: x = 'VARCHAR')), true), false)"
        )
    raise ValueError(kind)


def _field_value(v: str, name: str, kind: str) -> str:
    t = f"json_type({v}, '$.{name}')"
    s = f"json_extract_string({v}, '$.{name}')"
    if kind == "string":
        return s
    if kind == "double":
        return f"CASE WHEN {t} = 'NULL' THEN 'NaN'::DOUBLE ELSE CAST({s} AS DOUBLE) END"
    if kind == "int":
        return f"CAST(CAST({s} AS DOUBLE) AS INTEGER)"
    if kind == "array<string>":
        return f"json_extract_string({v}, '$.{name}[*]')"
    raise ValueError(kind)


def _json_string(expr: str) -> str:
    return (
        f"CASE WHEN {expr} IS NOT NULL AND json_valid({expr}) AND json_type({expr}) = 'VARCHAR' "
        f"THEN json_extract_string({expr}, '$') END"
    )


def decoded(table: str, distinct: bool = True) -> str:
    """SELECT of ``table`` as key_text, partition, offset, ts, tombstone, decoded and fields."""
    key_fmt, layout = TOPICS[table]
    key = "decode(key)" if key_fmt == "raw" else _json_string("decode(key)")
    v = "decode(value)"
    src = f"(SELECT DISTINCT * FROM {table})" if distinct else table
    cols = [
        f"{key} AS key_text",
        '"partition"',
        '"offset"',
        '"timestamp" AS ts',
        "value IS NULL AS tombstone",
    ]
    if layout == "raw":
        cols += [f"{v} AS text", "value IS NOT NULL AS decoded"]
    elif layout == "json-string":
        cols += [f"{_json_string(v)} AS text", f"({_json_string(v)}) IS NOT NULL AS decoded"]
    else:
        ok = " AND ".join(_field_ok("v", n, k) for n, k in layout)
        guard = (
            "CASE WHEN v IS NULL THEN false WHEN NOT json_valid(v) THEN false "
            f"WHEN json_type(v) <> 'OBJECT' THEN false ELSE ({ok}) END"
        )
        cols.append(f"{guard} AS decoded")
        for n, k in layout:
            cols.append(f"CASE WHEN {guard} THEN {_field_value('v', n, k)} END AS \"{n}\"")
        return f"SELECT {', '.join(cols)} FROM (SELECT *, {v} AS v FROM {src})"
    return f"SELECT {', '.join(cols)} FROM {src}"


# -- paid orders and its stages ----------------------------------------------

_ORDERS = f"orders AS ({decoded('user_orders')})"
_PROFILES = f"profiles AS ({decoded('profile_changes', distinct=False)})"
_DISCOUNTS = f"""discounts AS (
  SELECT key_text AS profile_key, "profile", amount AS discount, "offset" FROM (
    SELECT *, row_number() OVER (PARTITION BY key_text ORDER BY "offset" DESC) AS rn
    FROM ({decoded('discount_changes')}) WHERE key_text IS NOT NULL)
  WHERE rn = 1 AND decoded)"""
_PAYMENTS = f"payments AS ({decoded('payment_events')})"
_AS_OF = """as_of AS (
  SELECT o.*, (SELECT p.text FROM profiles p WHERE p.key_text = o.key_text AND p.ts <= o.ts
               ORDER BY p."offset" DESC LIMIT 1) AS profile,
         (SELECT count(*) FROM profiles p WHERE p.key_text = o.key_text AND p.ts <= o.ts) AS n_before
  FROM orders o WHERE o.decoded AND o.key_text IS NOT NULL)"""

ORDERS_WITH_PROFILE_SQL = f"""
WITH {_ORDERS}, {_PROFILES}, {_AS_OF}
SELECT "orderId" AS order_id, key_text AS user_key, profile, ts, "partition", "offset"
FROM as_of WHERE profile IS NOT NULL
"""

ORDERS_WITHOUT_PROFILE_SQL = f"""
WITH {_ORDERS}, {_PROFILES}, {_AS_OF}
SELECT "orderId" AS order_id, key_text AS user_key,
       CASE WHEN n_before = 0 THEN 'none' ELSE 'deleted' END AS reason, "partition", "offset"
FROM as_of WHERE profile IS NULL
"""

DISCOUNTED_ORDERS_SQL = f"""
WITH {_ORDERS}, {_PROFILES}, {_DISCOUNTS}, {_AS_OF}
SELECT "orderId" AS order_id, key_text AS user_key, a.profile, d.discount,
       a.amount - d.discount AS amount, "partition", a."offset"
FROM as_of a JOIN discounts d ON d.profile_key = a.profile
"""

ORDERS_WITHOUT_DISCOUNT_SQL = f"""
WITH {_ORDERS}, {_PROFILES}, {_DISCOUNTS}, {_AS_OF}
SELECT "orderId" AS order_id, key_text AS user_key, profile, "partition", "offset"
FROM as_of a WHERE profile IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM discounts d WHERE d.profile_key = a.profile)
"""

DISCOUNT_LOOKUP_SQL = f"""
WITH {_DISCOUNTS}
SELECT profile_key, "profile", discount AS amount, "offset" FROM discounts
"""

_PAID_ROWS = f"""
WITH {_ORDERS}, {_PROFILES}, {_DISCOUNTS}, {_PAYMENTS}, {_AS_OF},
paid AS (
  SELECT a."orderId" AS order_id, a."userId" AS user_id, a.products, a.amount - d.discount AS amount,
         greatest(a.ts, p.ts) AS ts, a."partition" AS order_partition, a."offset" AS order_offset,
         p."partition" AS payment_partition, p."offset" AS payment_offset, a.profile
  FROM as_of a JOIN discounts d ON d.profile_key = a.profile
  JOIN payments p ON p.decoded AND p.key_text = a."orderId" AND p.status = 'PAID'
   AND abs(epoch_ms(p.ts) - epoch_ms(a.ts)) <= 300000)
"""

PAID_ORDERS_SQL = _PAID_ROWS + """
SELECT order_id, user_id, products, amount, ts, order_partition, order_offset,
       payment_partition, payment_offset FROM paid
"""

PAID_REVENUE_BY_PROFILE_SQL = _PAID_ROWS + """
SELECT profile, count(*) AS paid_rows, count(DISTINCT (order_partition, order_offset)) AS orders,
       sum(CASE WHEN NOT isnan(amount) THEN amount END) AS revenue
FROM paid GROUP BY profile
"""

PAID_ORDERS_PER_USER_SQL = _PAID_ROWS + """
SELECT user_id, count(*) AS paid_rows, count(DISTINCT (order_partition, order_offset)) AS paid_orders,
       min(CASE WHEN NOT isnan(amount) THEN amount END) AS min_amount,
       max(CASE WHEN NOT isnan(amount) THEN amount END) AS max_amount
FROM paid GROUP BY user_id
"""

DUPLICATE_PAID_ORDERS_SQL = _PAID_ROWS + """
SELECT order_partition, order_offset, any_value(order_id) AS order_id, count(*) AS emitted
FROM paid GROUP BY order_partition, order_offset HAVING count(*) > 1
"""

NEGATIVE_AMOUNT_ORDERS_SQL = _PAID_ROWS + """
SELECT DISTINCT order_partition, order_offset, order_id, user_id, amount
FROM paid WHERE amount < 0 AND NOT isnan(amount)
"""

ORDER_PAYMENT_MATCHES_SQL = f"""
WITH {_ORDERS}, {_PAYMENTS}
SELECT o."orderId" AS order_id, p.status, epoch_ms(p.ts) - epoch_ms(o.ts) AS gap_ms,
       greatest(o.ts, p.ts) AS ts, o."partition" AS order_partition, o."offset" AS order_offset,
       p."partition" AS payment_partition, p."offset" AS payment_offset
FROM orders o JOIN payments p ON o.decoded AND p.decoded AND p.key_text = o."orderId"
 AND abs(epoch_ms(p.ts) - epoch_ms(o.ts)) <= 300000
"""

UNPAID_ORDERS_SQL = f"""
WITH {_ORDERS}, {_PAYMENTS}
SELECT "orderId" AS order_id, key_text AS user_key, amount, ts, "partition", "offset"
FROM orders o WHERE decoded AND NOT EXISTS (
  SELECT 1 FROM payments p WHERE p.decoded AND p.key_text = o."orderId" AND p.status = 'PAID'
    AND abs(epoch_ms(p.ts) - epoch_ms(o.ts)) <= 300000)
"""

ORDER_PAYMENT_LATENCY_SQL = f"""
WITH {_ORDERS}, {_PAYMENTS}
SELECT any_value(o."orderId") AS order_id, o."partition", o."offset", min(p.ts) AS first_paid_ts,
       epoch_ms(min(p.ts)) - epoch_ms(any_value(o.ts)) AS gap_ms, count(*) AS paid_count
FROM orders o JOIN payments p ON o.decoded AND p.decoded AND p.key_text = o."orderId"
 AND p.status = 'PAID' AND abs(epoch_ms(p.ts) - epoch_ms(o.ts)) <= 300000
GROUP BY o."partition", o."offset"
"""

ORPHAN_PAYMENTS_SQL = f"""
WITH {_ORDERS}, {_PAYMENTS}
SELECT key_text AS order_key, status, ts, "partition", "offset" FROM payments p
WHERE decoded AND key_text IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM orders o WHERE o.decoded AND o."orderId" = p.key_text)
"""

PAYMENT_PAID_FLAGS_SQL = f"""
WITH {_PAYMENTS}
SELECT key_text AS order_key, status, coalesce(status = 'PAID', false) AS is_paid, "partition", "offset"
FROM payments WHERE decoded
"""

PAYMENT_STATUS_COUNTS_SQL = f"""
WITH {_PAYMENTS}
SELECT status, count(*) AS payments, count(DISTINCT key_text) AS orders
FROM payments WHERE decoded GROUP BY status
"""

# -- words ---------------------------------------------------------------------

_TOKENS = f"""lines AS (SELECT "partition", "offset", ts, text FROM ({decoded('text_lines')}) WHERE decoded),
tok AS (
  SELECT *, CASE WHEN text = '' THEN ['']
                 WHEN rtrim(lower(text), ' ') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(lower(text), ' '), ' ') END AS toks
  FROM lines),
occ AS (
  SELECT "partition", "offset", ts, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS position,
         unnest(toks) AS word
  FROM tok)"""

WORD_COUNT_SQL = f"""
WITH {_TOKENS}
SELECT word, count(*) AS count FROM occ GROUP BY word
"""

WORD_TOKENS_SQL = f"""
WITH {_TOKENS}
SELECT "partition", "offset", position, word AS token FROM occ
"""

WORD_COUNT_UPDATES_SQL = f"""
WITH {_TOKENS}
SELECT word, row_number() OVER (PARTITION BY word ORDER BY ts, "partition", "offset", position) AS count, ts
FROM occ
"""

WORD_LAST_SEEN_SQL = f"""
WITH {_TOKENS}
SELECT word, count(*) AS count, max(ts) AS last_ts FROM occ GROUP BY word
"""

TOP_WORDS_SQL = f"""
WITH {_TOKENS}, counts AS (SELECT word, count(*) AS count FROM occ GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM counts ORDER BY count DESC, word LIMIT 100
"""

# -- order stream ----------------------------------------------------------------

DECODE_USER_ORDERS_SQL = f"""
WITH {_ORDERS}
SELECT "partition", "offset", key_text AS user_key, "orderId" AS order_id, "userId" AS user_id,
       products, amount, decoded, ts FROM orders
"""

DEDUP_USER_ORDERS_SQL = "SELECT DISTINCT * FROM user_orders"

EXPENSIVE_ORDERS_SQL = f"""
WITH {_ORDERS}
SELECT key_text AS user_key, "orderId" AS order_id, amount, "partition", "offset"
FROM orders WHERE decoded AND amount > 1000 AND NOT isnan(amount)
"""

ORDER_PRODUCT_LISTS_SQL = f"""
WITH {_ORDERS}
SELECT key_text AS user_key, products, "partition", "offset" FROM orders WHERE decoded
"""

ORDER_PRODUCTS_SQL = f"""
WITH {_ORDERS}
SELECT key_text AS user_key, unnest(products) AS product,
       CAST(generate_subscripts(products, 1) - 1 AS INTEGER) AS position, "partition", "offset"
FROM orders WHERE decoded
"""

ORDERS_BY_ORDER_ID_SQL = f"""
WITH {_ORDERS}
SELECT "orderId" AS order_key, key_text AS user_key, amount, ts, "partition", "offset"
FROM orders WHERE decoded
"""

PRODUCT_COUNTS_SQL = f"""
WITH {_ORDERS}, items AS (SELECT "partition", "offset", unnest(products) AS product FROM orders WHERE decoded)
SELECT product, count(*) AS occurrences, count(DISTINCT ("partition", "offset")) AS orders
FROM items GROUP BY product
"""

USER_ORDER_COUNTS_SQL = f"""
WITH {_ORDERS}
SELECT key_text AS user_key, count(*) AS orders FROM orders
WHERE decoded AND key_text IS NOT NULL GROUP BY key_text
"""

RUNNING_ORDER_COUNTS_SQL = f"""
WITH {_ORDERS}
SELECT key_text AS user_key, "partition", "offset",
       row_number() OVER (PARTITION BY key_text ORDER BY "offset", "partition") AS orders_so_far
FROM orders WHERE decoded AND key_text IS NOT NULL
"""

# -- changelogs ------------------------------------------------------------------


def _latest(table: str, fields: str) -> str:
    return f"""
WITH v AS ({decoded(table, distinct=False)}),
w AS (SELECT *, row_number() OVER (PARTITION BY key_text ORDER BY "offset" DESC) AS rn
      FROM v WHERE key_text IS NOT NULL)
SELECT {fields} FROM w WHERE rn = 1 AND decoded
"""


LATEST_PROFILES_SQL = _latest("profile_changes", 'key_text AS user_key, text AS profile, "offset", ts')
LATEST_MEMBERS_SQL = _latest(
    "member_changes", 'key_text AS user_key, "userId" AS user_id, name, age, "offset", ts'
)
LATEST_PERSONS_SQL = _latest("person_changes", 'key_text AS user_key, id, name, age, "offset", ts')

MEMBERS_AS_OF_SQL = f"""
WITH v AS ({decoded('member_changes', distinct=False)}),
w AS (SELECT *, row_number() OVER (PARTITION BY key_text ORDER BY "offset" DESC) AS rn
      FROM v WHERE key_text IS NOT NULL AND ts <= TIMESTAMPTZ '2026-03-05 00:00:00+00')
SELECT key_text AS user_key, "userId" AS user_id, name, age, "offset" FROM w WHERE rn = 1 AND decoded
"""


def _compacted(table: str) -> str:
    return f"""
SELECT key, value, topic, "partition", "offset", "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rn
  FROM {table} WHERE key IS NOT NULL) WHERE rn = 1
"""


COMPACT_PROFILE_CHANGELOG_SQL = _compacted("profile_changes")
COMPACT_MEMBER_CHANGELOG_SQL = _compacted("member_changes")

DECODE_MEMBER_CHANGES_SQL = f"""
SELECT "partition", "offset", key_text AS user_key, tombstone, decoded, "userId" AS user_id, name, age
FROM ({decoded('member_changes')})
"""

PROFILE_CHURN_SQL = f"""
WITH v AS ({decoded('profile_changes')})
SELECT key_text AS user_key, count(text) AS changes, count(*) FILTER (WHERE text IS NULL) AS deletes,
       count(DISTINCT text) AS distinct_profiles, arg_max(text IS NOT NULL, "offset") AS live
FROM v WHERE key_text IS NOT NULL GROUP BY key_text
"""

# -- notes and events ------------------------------------------------------------

_NOTES = f"notes AS ({decoded('order_notes')})"
_PAID_NOTES = f"paidn AS ({decoded('paid_notes')})"
_MEMBERS = f"members AS ({decoded('member_changes', distinct=False)})"

ORDER_DESCRIPTIONS_SQL = f"""
WITH {_NOTES}, {_MEMBERS},
a AS (
  SELECT n.*, (SELECT m FROM members m WHERE m.key_text = n.key_text AND m.ts <= n.ts
               ORDER BY m."offset" DESC LIMIT 1) AS m
  FROM notes n WHERE n.decoded AND n.key_text IS NOT NULL)
SELECT key_text AS user_key,
       'UserId: ''' || m."userId" || '''. OrderId: ''' || "orderId" || '''. Ordered ''' || "text" ||
       '''. user name: ''' || m.name || ''', age: ''' || CAST(m.age AS VARCHAR) || '''' AS line,
       ts, "partition", "offset"
FROM a WHERE m.decoded
"""

ORDER_PAYMENT_PAIRS_SQL = f"""
WITH {_NOTES}, {_PAID_NOTES}
SELECT n.key_text AS user_key, n."orderId" || ' : ' || p."paidId" AS line, greatest(n.ts, p.ts) AS ts,
       n."partition" AS order_partition, n."offset" AS order_offset,
       p."partition" AS paid_partition, p."offset" AS paid_offset
FROM notes n JOIN paidn p ON n.decoded AND p.decoded AND n.key_text = p.key_text
 AND abs(epoch_ms(p.ts) - epoch_ms(n.ts)) <= 10000
"""

UNPAIRED_ORDER_NOTES_SQL = f"""
WITH {_NOTES}, {_PAID_NOTES}
SELECT key_text AS user_key, "orderId" AS order_id, ts, "partition", "offset" FROM notes n
WHERE decoded AND key_text IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM paidn p WHERE p.decoded AND p.key_text = n.key_text
   AND abs(epoch_ms(p.ts) - epoch_ms(n.ts)) <= 10000)
"""

_EVENTS_AS_OF = f"""
WITH ev AS ({decoded('activity_events')}), persons AS ({decoded('person_changes', distinct=False)}),
a AS (
  SELECT e.*, (SELECT p FROM persons p WHERE p.key_text = e.key_text AND p.ts <= e.ts
               ORDER BY p."offset" DESC LIMIT 1) AS p
  FROM ev e WHERE e.decoded AND e.key_text IS NOT NULL)
"""

ENRICH_EVENTS_SQL = _EVENTS_AS_OF + """
SELECT key_text AS user_key, p.id AS user_id, "text" AS event_text, p.name, p.age, ts, "partition", "offset"
FROM a WHERE p.decoded
"""

EVENTS_WITHOUT_PERSON_SQL = _EVENTS_AS_OF + """
SELECT key_text AS user_key, CASE WHEN p IS NULL THEN 'none' ELSE 'deleted' END AS reason,
       ts, "partition", "offset"
FROM a WHERE p IS NULL OR NOT p.decoded
"""

ENRICHED_EVENTS_PER_USER_SQL = _EVENTS_AS_OF + """,
e AS (SELECT key_text AS user_key, p.name AS name, p.age AS age, ts, "partition", "offset" FROM a WHERE p.decoded)
SELECT user_key, count(*) AS events, max(ts) AS last_ts,
       arg_max(name, (ts, "partition", "offset")) AS name, arg_max(age, (ts, "partition", "offset")) AS age
FROM e GROUP BY user_key
"""

# -- factors and lines -----------------------------------------------------------

_FACTORS = f"""f AS (
  SELECT *, CASE WHEN regexp_full_match(text, '[+-]?[0-9]+')
                  AND TRY_CAST(text AS HUGEINT) BETWEEN -2147483648 AND 2147483647
             THEN CAST(TRY_CAST(text AS HUGEINT) AS INTEGER) END AS value
  FROM ({decoded('factor_inputs')}))"""

PARSE_FACTOR_VALUES_SQL = f"""
WITH {_FACTORS}
SELECT key_text AS account, "partition", "offset", text, value FROM f WHERE text IS NOT NULL
"""

FACTOR_QUARANTINE_SQL = f"""
WITH {_FACTORS}, r AS (SELECT DISTINCT * FROM factor_inputs)
SELECT f.key_text AS account, f."partition", f."offset", decode(r.value) AS raw,
       CASE WHEN f.text IS NULL THEN 'undecodable' ELSE 'invalid_integer' END AS reason
FROM f JOIN r ON f."partition" = r."partition" AND f."offset" = r."offset"
WHERE f.key_text IS NOT NULL AND NOT f.tombstone AND f.value IS NULL
"""

RUNNING_PRODUCT_SQL = f"""
WITH {_FACTORS},
v AS (SELECT key_text AS account, "partition", "offset", value FROM f
      WHERE key_text IS NOT NULL AND value IS NOT NULL),
l AS (SELECT *, list(value) OVER (PARTITION BY account ORDER BY "offset", "partition"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS vals FROM v)
SELECT account, "partition", "offset",
       CAST(list_reduce(list_transform(vals, lambda x: CAST(x AS BIGINT)),
            lambda a, x: ((a * x + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648)
            AS INTEGER) AS product
FROM l
"""

RUNNING_PRODUCT_STATE_SQL = f"""
WITH {_FACTORS},
v AS (SELECT key_text AS account, value FROM f WHERE key_text IS NOT NULL AND value IS NOT NULL)
SELECT account,
       CAST(list_reduce(list_transform(list(value), lambda x: CAST(x AS BIGINT)),
            lambda a, x: ((a * x + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648)
            AS INTEGER) AS product,
       count(*) AS inputs
FROM v GROUP BY account
"""

INGEST_KEYED_LINES_SQL = """
SELECT source_file, line_no, substr(line, 1, strpos(line, ',') - 1) AS key,
       substr(line, strpos(line, ',') + 1) AS value
FROM order_lines WHERE strpos(line, ',') > 0
"""

# -- archive health ----------------------------------------------------------------


def _health(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows, count(*) AS records,
       (SELECT count(*) FROM {table}) - count(*) AS copies,
       count(*) FILTER (WHERE key_text IS NULL) AS null_keys,
       count(*) FILTER (WHERE tombstone) AS tombstones,
       count(*) FILTER (WHERE NOT tombstone AND NOT decoded) AS undecodable
FROM ({decoded(table)})"""


TOPIC_HEALTH_SQL = " UNION ALL ".join(_health(t) for t in TOPICS)


def _lateness(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, count(*) AS records, count(*) FILTER (WHERE late > 0) AS late,
       coalesce(max(late) FILTER (WHERE late > 0), 0) AS max_lateness_ms
FROM (SELECT max(epoch_ms("timestamp")) OVER (PARTITION BY "partition" ORDER BY "offset"
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - epoch_ms("timestamp") AS late
      FROM (SELECT DISTINCT * FROM {table}))"""


LATE_RECORD_REPORT_SQL = " UNION ALL ".join(
    _lateness(t)
    for t in [
        "user_orders",
        "payment_events",
        "text_lines",
        "order_notes",
        "paid_notes",
        "activity_events",
        "profile_changes",
    ]
)


HOURLY_PAID_REVENUE_SQL = _PAID_ROWS + """
SELECT date_trunc('hour', ts) AS hour, count(*) AS paid_rows,
       count(DISTINCT (order_partition, order_offset)) AS orders,
       sum(CASE WHEN NOT isnan(amount) THEN amount END) AS revenue
FROM paid GROUP BY 1
"""

PROFILE_CHANGES_PER_DAY_SQL = f"""
WITH v AS ({decoded('profile_changes')})
SELECT CAST(ts AS DATE) AS day, count(text) AS changes, count(*) FILTER (WHERE text IS NULL) AS deletes,
       count(DISTINCT key_text) AS users
FROM v WHERE key_text IS NOT NULL GROUP BY 1
"""

MEMBER_HISTORY_SQL = f"""
WITH m AS (SELECT DISTINCT key_text, "partition", "offset", ts, decoded, userId, name, age
           FROM ({decoded('member_changes')}) WHERE key_text IS NOT NULL),
h AS (SELECT *, (SELECT min(n.ts) FROM m n WHERE n.key_text = m.key_text AND n."offset" > m."offset") AS valid_to FROM m)
SELECT key_text AS user_key, userId AS user_id, name, age, ts AS valid_from, valid_to, "partition", "offset"
FROM h WHERE decoded AND (valid_to IS NULL OR valid_to > ts)
"""

PAYMENT_RETRY_CHAINS_SQL = f"""
WITH {_PAYMENTS}
SELECT key_text AS order_key, list(status ORDER BY ts, "partition", "offset") AS statuses,
       list(ts ORDER BY ts, "partition", "offset") AS times,
       regexp_matches(string_agg('<' || status || '>', '' ORDER BY ts, "partition", "offset"), '(?s)<FAILED>.*<PAID>') AS paid_after_failure
FROM payments WHERE decoded AND key_text IS NOT NULL GROUP BY key_text
"""

PAYMENT_FAULTS_SQL = f"""
WITH {_PAYMENTS}, steps AS (
  SELECT key_text AS order_key, status, ts, "partition", "offset", lag(status) OVER w AS before
  FROM payments WHERE decoded AND key_text IS NOT NULL AND status IN ('PAID', 'REFUNDED')
  WINDOW w AS (PARTITION BY key_text ORDER BY "offset")),
paid AS (
  SELECT *, last_value(CASE WHEN status = 'PAID' AND before IS DISTINCT FROM 'PAID' THEN ts END IGNORE NULLS) OVER (
    PARTITION BY order_key ORDER BY "offset" ROWS UNBOUNDED PRECEDING) AS paid_ts FROM steps)
SELECT order_key, CASE status WHEN 'PAID' THEN 'double_charge' ELSE 'refund_without_payment' END AS fault, ts,
       CASE status WHEN 'PAID' THEN paid_ts END AS paid_ts, "partition", "offset"
FROM paid WHERE status = 'PAID' AND before = 'PAID' OR status = 'REFUNDED' AND before IS DISTINCT FROM 'PAID'
"""

# -- users and products -----------------------------------------------------------

ACTIVITY_SESSIONS_SQL = f"""
WITH {_ORDERS}, ev AS (SELECT key_text, ts FROM ({decoded('activity_events')}) WHERE decoded AND key_text IS NOT NULL),
gaps AS (SELECT *, coalesce(epoch_ms(ts) - epoch_ms(lag(ts) OVER (PARTITION BY key_text ORDER BY ts)) > 1800000, true) AS begins FROM ev),
numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY key_text ORDER BY ts) AS session FROM gaps),
sessions AS (SELECT key_text AS user_key, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS events
             FROM numbered GROUP BY key_text, session)
SELECT user_key, started_at, ended_at, events, count(DISTINCT o."orderId") AS orders
FROM sessions LEFT JOIN orders o ON o.decoded AND o.key_text = user_key
     AND o.ts BETWEEN started_at AND ended_at + INTERVAL 30 MINUTE
GROUP BY user_key, started_at, ended_at, events
"""

CUSTOMER_OVERVIEW_SQL = f"""
WITH m AS ({LATEST_MEMBERS_SQL}), p AS ({LATEST_PROFILES_SQL}),
o AS (SELECT key_text AS k, count(*) AS n, max(ts) AS ts FROM ({decoded('user_orders')}) WHERE decoded GROUP BY key_text),
e AS (SELECT key_text AS k, count(*) AS n, max(ts) AS ts FROM ({decoded('activity_events')}) WHERE decoded GROUP BY key_text),
x AS (SELECT user_id, count(*) AS n, sum(CASE WHEN NOT isnan(amount) THEN amount END) AS amount
      FROM (SELECT DISTINCT user_id, order_partition, order_offset, amount FROM ({PAID_ORDERS_SQL})) GROUP BY user_id),
users AS (SELECT user_key FROM m UNION SELECT user_key FROM p UNION SELECT k FROM o UNION SELECT k FROM e)
SELECT u.user_key, m.name, m.age, p.profile, coalesce(o.n, 0) AS orders, coalesce(x.n, 0) AS paid_orders,
       coalesce(x.amount, 0.0) AS paid_amount, coalesce(e.n, 0) AS events, greatest(o.ts, e.ts) AS last_seen
FROM users u LEFT JOIN m ON m.user_key = u.user_key LEFT JOIN p ON p.user_key = u.user_key
     LEFT JOIN o ON o.k = u.user_key LEFT JOIN e ON e.k = u.user_key LEFT JOIN x ON x.user_id = u.user_key
WHERE u.user_key IS NOT NULL
"""

FREQUENT_PRODUCT_PAIRS_SQL = f"""
WITH {_ORDERS}, items AS (SELECT DISTINCT "partition", "offset", unnest(products) AS product FROM orders WHERE decoded),
n AS (SELECT count(*) AS n FROM orders WHERE decoded),
single AS (SELECT product, count(*) AS c FROM items GROUP BY product),
pairs AS (SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders
          FROM items a JOIN items b ON a."partition" = b."partition" AND a."offset" = b."offset" AND a.product < b.product
          GROUP BY a.product, b.product)
SELECT product_a, product_b, orders, orders * n / (a.c * b.c) AS lift
FROM pairs, n, single a, single b
WHERE a.product = product_a AND b.product = product_b AND orders * 1000 >= n
"""

# -- fields, erasure, replays, hourly totals, user directory -------------------

_OBJECT_TABLES = [table for table, (_, layout) in TOPICS.items() if isinstance(layout, list)]
_OBJECTS = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, "timestamp" AS ts, decode(value) AS v FROM (SELECT DISTINCT * FROM {t})
        WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'""" for t in _OBJECT_TABLES)

TOPIC_FIELDS_SQL = f"""
WITH o AS ({_OBJECTS}),
f AS (SELECT table_name, ts, unnest(json_keys(v)) AS field, v FROM o),
t AS (SELECT table_name, ts, field, json_type(json_extract(v, '$."' || field || '"')) AS t FROM f),
n AS (SELECT table_name, count(*) AS objects FROM o GROUP BY table_name)
SELECT table_name, field, CASE WHEN t = 'VARCHAR' THEN 'string' WHEN t IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(t) ELSE 'number' END AS json_type,
       count(*) AS records, any_value(objects) AS objects, min(ts) AS first_ts, max(ts) AS last_ts
FROM t JOIN n USING (table_name) GROUP BY ALL
"""

_USER_TABLES = [t for t in TOPICS if t not in ("discount_changes", "payment_events", "text_lines", "factor_inputs")]


def _mentions(table: str) -> str:
    key = "decode(key)" if TOPICS[table][0] == "raw" else _json_string("decode(key)")
    text = lambda name: (f"CASE WHEN json_valid(decode(value)) AND json_type(decode(value), '$.{name}') = 'VARCHAR' "
                         f"THEN json_extract_string(decode(value), '$.{name}') END")
    return f"""SELECT '{table}' AS table_name, "partition", "offset", {key} AS key_text, {text('userId')} AS user_id, {text('id')} AS id
               FROM (SELECT DISTINCT * FROM {table}) WHERE value IS NOT NULL"""


ERASE_DELETED_USERS_SQL = f"""
WITH m AS (SELECT *, row_number() OVER (PARTITION BY key_text ORDER BY "offset" DESC) AS rn
           FROM ({decoded('member_changes')}) WHERE key_text IS NOT NULL),
gone AS (SELECT key_text AS name FROM m WHERE rn = 1 AND tombstone),
r AS ({" UNION ALL ".join(_mentions(t) for t in _USER_TABLES)}),
ids AS (SELECT user_id FROM r WHERE table_name = 'member_changes' AND user_id IS NOT NULL AND key_text IN (FROM gone)),
e AS (SELECT table_name, "partition", "offset" FROM r
      WHERE coalesce(key_text IN (FROM gone), false) OR coalesce(user_id IN (FROM gone), false) OR coalesce(id IN (FROM gone), false)
         OR (table_name = 'member_changes' AND key_text IS NULL
             AND (coalesce(user_id IN (FROM ids), false) OR coalesce(id IN (FROM ids), false)))),
o AS (SELECT "orderId" AS order_id FROM ({decoded('user_orders')}) WHERE decoded
      AND ("partition", "offset") IN (SELECT ("partition", "offset") FROM e WHERE table_name = 'user_orders')),
p AS (SELECT d."partition", d."offset", key_text, d."orderId" AS order_id FROM ({decoded('payment_events')}) d WHERE NOT tombstone),
named AS ({_mentions('payment_events')})
FROM e UNION ALL
SELECT 'payment_events', "partition", "offset" FROM (
  SELECT "partition", "offset" FROM p WHERE coalesce(key_text IN (FROM o), false) OR coalesce(order_id IN (FROM o), false)
  UNION SELECT "partition", "offset" FROM named WHERE coalesce(user_id IN (FROM gone), false) OR coalesce(id IN (FROM gone), false))
"""

REPLAY_DISCOUNT_ERRORS_SQL = f"""
WITH c AS ({decoded('discount_changes')}), today AS ({DISCOUNTED_ORDERS_SQL}), paid AS ({ORDER_PAYMENT_LATENCY_SQL}),
o AS (SELECT o.*, today.discount AS replay_discount,
             (SELECT c.amount FROM c WHERE c.key_text = o.profile AND c.ts <= o.ts ORDER BY c."offset" DESC LIMIT 1) AS true_discount
      FROM ({ORDERS_WITH_PROFILE_SQL}) o LEFT JOIN today USING ("partition", "offset"))
SELECT order_id, user_key, profile, replay_discount, true_discount, true_discount - replay_discount AS overcharge, "partition", "offset"
FROM o WHERE replay_discount IS DISTINCT FROM true_discount
  AND EXISTS (SELECT 1 FROM paid WHERE paid."partition" = o."partition" AND paid."offset" = o."offset")
"""

HOURLY_ORDER_TOTALS_SQL = f"""
WITH o AS (SELECT *, max(ts) OVER (PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
           FROM ({decoded('user_orders')})),
x AS (SELECT date_trunc('hour', ts) AS hour, CASE WHEN isnan(amount) THEN 0 ELSE amount END AS amount,
             coalesce(clock >= date_trunc('hour', ts) + INTERVAL 70 MINUTES, false) AS late FROM o WHERE decoded)
SELECT hour, count(*) FILTER (NOT late) AS orders, coalesce(sum(amount) FILTER (NOT late), 0) AS amount,
       count(*) FILTER (late) AS late_orders, coalesce(sum(amount) FILTER (late), 0) AS late_amount
FROM x GROUP BY hour
"""

USER_DIRECTORY_SQL = f"""
WITH m AS ({LATEST_MEMBERS_SQL}), p AS ({LATEST_PERSONS_SQL})
SELECT user_key, CASE WHEN p.ts IS NULL OR m.ts >= p.ts THEN m.name ELSE p.name END AS name,
       CASE WHEN p.ts IS NULL OR m.ts >= p.ts THEN m.age ELSE p.age END AS age,
       m.ts IS NOT NULL AS in_members, p.ts IS NOT NULL AS in_persons, greatest(m.ts, p.ts) AS updated_at
FROM m FULL JOIN p USING (user_key)
"""

PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH f AS ({FREQUENT_PRODUCT_PAIRS_SQL}), o AS ({decoded('user_orders')}), n AS (SELECT count(*) AS n FROM o WHERE decoded),
s AS (SELECT product_a AS known, product_b AS product, sqrt(orders * lift / n) AS similarity FROM f, n
      UNION ALL SELECT product_b, product_a, sqrt(orders * lift / n) FROM f, n),
u AS (SELECT DISTINCT key_text AS user_key, unnest(products) AS known FROM o WHERE decoded AND key_text IS NOT NULL),
r AS (SELECT user_key, product, round(sum(similarity), 9) AS score FROM u JOIN s USING (known)
      WHERE (user_key, product) NOT IN (SELECT (user_key, known) FROM u WHERE known IS NOT NULL) GROUP BY user_key, product)
SELECT *, row_number() OVER (PARTITION BY user_key ORDER BY score DESC, product) AS rank FROM r QUALIFY rank <= 10
"""
