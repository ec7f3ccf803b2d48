"""Reference SQL for the registered queries, written for DuckDB.

Each constant states in plain SQL what one query returns, over the raw
export tables registered as views under their own names
(``client_records``, ``line_item_details`` ...).  They are an independent
second statement of each query's meaning: the tests run them through DuckDB
and compare their rows with the Spark jobs of ``crmforge.jobs``.

The SQL is assembled from small fragments that spell out the shared rules
once: null tokens, the opening totals row, number, phone, boolean and
date-time cleaning, and keep-the-last-row deduplication.  Queries whose
result holds minted ids, placeholders or written files have no entry here.
"""

from __future__ import annotations

from crmforge.sources.exports import NULL_TOKENS

AS_OF = "TIMESTAMP '2025-01-01 00:00:00'"

# Value columns of every export table, in file order (line_no comes first).
EXPORT_COLUMNS = {
    "locations": ["location_record_id", "external_id", "location_name", "address_city", "address_state"],
    "client_records": ["client_record_id", "external_id", "first_name", "last_name", "email_address",
                       "mobile_phone", "home_phone", "work_phone", "birthdate", "address_city",
                       "address_state", "address_zip", "address_line_one", "address_line_two",
                       "referral_source_name", "sms_marketing_enabled", "email_marketing_enabled",
                       "created_at_utc"],
    "staff_records": ["staff_record_id", "external_id", "first_name", "last_name", "email_address",
                      "mobile_phone", "role_id", "role_name"],
    "service_records": ["service_record_id", "external_id", "service_name", "category_id",
                        "category_name", "is_active", "default_price"],
    "package_sales": ["package_name", "location_name", "gross_package_sales", "net_package_sales",
                      "package_sales_tax"],
    "appointment_services": ["appointment_service_record_id", "location_id", "appointment_id",
                             "client_id", "staff_id", "service_id", "staff_requested", "start_on",
                             "start_at", "end_at", "cancellation_reason", "cancelled_at_utc",
                             "appointment_state"],
    "payment_records": ["transaction_id", "created_on", "location_name", "client_name", "order_number",
                        "payment_method", "note", "transaction_amount"],
    "product_sale_totals": ["retail_product_name", "product_brand_name", "net_retail_product_sales",
                            "retail_product_sales_tax", "product_quantity_sold", "sales_per_order"],
    "campaign_results": ["campaign_type_name", "appointments_completed", "appointments_booked",
                         "appointment_sales"],
    "client_sale_totals": ["client_name", "client_mobile", "gross_sales", "net_sales", "service_count",
                           "service_sales", "net_retail_product_sales", "net_package_sales",
                           "order_count"],
    "line_item_details": ["sale_id", "sale_date", "location_name", "client_name", "staff_name",
                          "service_name", "retail_product_name", "membership_name", "package_name",
                          "sale_type", "line_item_type", "gross_sales", "discount_amount", "refunds",
                          "net_sales", "sales_tax"],
}
TABLES = list(EXPORT_COLUMNS)


def _lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_TOKENS = ", ".join(_lit(t) for t in NULL_TOKENS)


# ------------------------------------------------------------------ value rules

def num(x: str) -> str:
    """Text parsing fully as a decimal (optional sign, point, exponent) as DOUBLE, else NULL."""
    return (f"(CASE WHEN regexp_full_match({x}, '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*') "
            f"THEN TRY_CAST(trim({x}) AS DOUBLE) END)")


def is_num(x: str) -> str:
    return f"regexp_full_match({x}, '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*')"


def phone(x: str) -> str:
    d = f"regexp_replace({x}, '[^0-9]', '', 'g')"
    return f"(CASE WHEN length({d}) = 10 THEN '+1' || {d} WHEN length({d}) > 0 THEN '+' || {d} END)"


def boolean(x: str) -> str:
    return (f"(CASE WHEN {x} IS NULL THEN NULL WHEN {is_num(x)} THEN {num(x)} <> 0 "
            f"ELSE lower({x}) = 'true' END)")


_TIME = r"(\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d+)?)?(?:\s*([AaPp][Mm]))?"
_THEN = rf"(?:\s+{_TIME})?$"
_MONTH = "([A-Za-z]{3}|(?i:january|february|march|april|june|july|august|september|october|november|december))"
# (pattern, kind, group of year, first number, second number); hour, minute, second, am/pm and offset follow as groups 4 to 8
_LAYOUTS = [
    (r"^(\d{4})-(\d{1,2})-(\d{1,2})(?:(?:T|\s+)" + _TIME + r"\s*(Z|[+-]\d{2}:?\d{2})?)?$", "iso", 1, 2, 3),
    (r"^(\d{4})/(\d{1,2})/(\d{1,2})" + _THEN, "num", 1, 2, 3),
    (r"^(\d{4})(\d{2})(\d{2})" + _THEN, "num", 1, 2, 3),
    (r"^(\d{1,2})[/-](\d{1,2})[/-](\d{4})" + _THEN, "md", 3, 1, 2),
    (r"^(\d{1,2}) " + _MONTH + r" (\d{4})" + _THEN, "mon", 3, 2, 1),
    ("^" + _MONTH + r" (\d{1,2}),? (\d{4})" + _THEN, "mon", 3, 1, 2),
]
_MONTHS = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"


def ts(x: str) -> str:
    """Mixed date text to TIMESTAMP; month first unless the first number exceeds 12."""
    s = f"trim({x})"
    cases = []
    for pat, kind, gy, ga, gb in _LAYOUTS:
        p = _lit(pat)

        def g(i, default=None):
            e = f"nullif(regexp_extract({s}, {p}, {i}), '')"
            return e if default is None else f"coalesce(TRY_CAST({e} AS INTEGER), {default})"

        y = f"TRY_CAST({g(gy)} AS INTEGER)"
        if kind == "mon":
            a = f"list_position({_MONTHS}, lower({g(ga)})[:3])"
            b = f"TRY_CAST({g(gb)} AS INTEGER)"
            month, day = a, b
        else:
            a, b = f"TRY_CAST({g(ga)} AS INTEGER)", f"TRY_CAST({g(gb)} AS INTEGER)"
            if kind == "md":
                month = f"(CASE WHEN {a} > 12 THEN {b} ELSE {a} END)"
                day = f"(CASE WHEN {a} > 12 THEN {a} ELSE {b} END)"
            else:
                month, day = a, b
        h, mi, sec, ap = g(4, 0), g(5, 0), g(6, 0), f"upper({g(7)})"
        hour = (f"(CASE WHEN {ap} IS NULL THEN {h} WHEN {h} BETWEEN 1 AND 12 THEN "
                f"{h} % 12 + (CASE WHEN {ap} = 'PM' THEN 12 ELSE 0 END) END)")
        late = (f" - to_minutes(coalesce(TRY_CAST(left({g(8)}, 3) AS INTEGER) * 60 + "
                f"TRY_CAST(left({g(8)}, 1) || right({g(8)}, 2) AS INTEGER), 0))") if kind == "iso" else ""
        text = f"printf('%04d-%02d-%02d %02d:%02d:%02d', {y}, {month}, {day}, {hour}, {mi}, {sec})"
        cases.append(f"WHEN regexp_matches({s}, {p}) THEN "
                     f"(CASE WHEN {y} >= 1 AND {hour} <= 23 AND {mi} <= 59 AND {sec} <= 59 "
                     f"THEN TRY_CAST({text} AS TIMESTAMP){late} END)")
    return "(CASE " + " ".join(cases) + " END)"


def full_name(first: str, last: str) -> str:
    return f"(CASE WHEN {first} IS NULL AND {last} IS NULL THEN NULL ELSE concat_ws(' ', {first}, {last}) END)"


# ------------------------------------------------------------------ table fragments

def scanned(t: str) -> str:
    """CTE ``<t>_v``: the export with null tokens as NULL."""
    cols = ", ".join(f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}"
                     for c in EXPORT_COLUMNS[t])
    return f"{t}_v AS (SELECT line_no, {cols} FROM {t})"


def body(t: str) -> str:
    """CTE ``<t>_b``: the scanned export without its opening 'All' totals row."""
    first = EXPORT_COLUMNS[t][0]
    return (f"{t}_b AS (SELECT * FROM {t}_v WHERE NOT (line_no = (SELECT min(line_no) FROM {t}_v) "
            f"AND {first} IS NOT DISTINCT FROM 'All'))")


def latest(name: str, src: str, key: str) -> str:
    """CTE: per non-blank key the last row, with the key's first line as ``first_line_no``."""
    return (f"{name} AS (SELECT * FROM (SELECT *, min(line_no) OVER (PARTITION BY {key}) AS first_line_no, "
            f"row_number() OVER (PARTITION BY {key} ORDER BY line_no DESC) AS _rn FROM {src} "
            f"WHERE {key} IS NOT NULL AND {key} <> '') WHERE _rn = 1)")


def with_(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def first_of(x: str) -> str:
    """x on the lowest line_no of the group, nulls kept (DuckDB's arg_min skips null values)."""
    return f"(list({x} ORDER BY line_no))[1]"


def tables(*names: str) -> list[str]:
    out = []
    for t in names:
        out += [scanned(t), body(t)]
    return out


BUSINESS = [latest("biz", "locations_b", "location_record_id"),
            "business AS (SELECT coalesce((SELECT location_record_id FROM biz ORDER BY first_line_no "
            "LIMIT 1), 'default') AS business_source_id)"]

SERVICE_LINE = "coalesce(contains(lower(line_item_type), 'service'), false)"
PACKAGE_LINE = "coalesce(contains(lower(line_item_type), 'package'), false)"
PRODUCT_LINE = ("coalesce(contains(lower(line_item_type), 'product') "
                "OR contains(lower(line_item_type), 'retail'), false)")

CLIENTS = [latest("cli", "client_records_b", "client_record_id"),
           f"clients AS (SELECT client_record_id AS source_id, first_line_no, "
           f"{full_name('first_name', 'last_name')} AS full_name FROM cli)",
           "first_client AS (SELECT full_name, arg_min(source_id, first_line_no) AS client_source_id "
           "FROM clients WHERE full_name IS NOT NULL GROUP BY full_name)"]

PACKAGES = [latest("pkg", "package_sales_b", "package_name")]
SERVICES = [latest("svc", "service_records_b", "service_record_id")]

FIRST_PURCHASES = [
    f"purchases AS (SELECT client_name, package_name, min(line_no) AS first_line_no, "
    f"{first_of(ts('sale_date'))} AS purchase_date, "
    f"{first_of('coalesce(' + num('net_sales') + ', 0.0)')} AS paid_price FROM line_item_details_b "
    f"WHERE {PACKAGE_LINE} AND client_name IS NOT NULL AND package_name IS NOT NULL "
    f"GROUP BY client_name, package_name)",
    f"derived_purchases AS (SELECT p.client_name, p.package_name, k.package_name AS package_source_id, "
    f"p.first_line_no, p.purchase_date, p.paid_price, {num('k.gross_package_sales')} AS original_price, "
    f"'active' AS status FROM purchases p JOIN pkg k ON p.package_name = k.package_name)"]

CONTAINMENT = [
    "pk AS (SELECT package_name AS package_source_id, lower(package_name) AS p FROM pkg)",
    "sv AS (SELECT service_record_id AS service_source_id, lower(service_name) AS s, default_price "
    "FROM svc WHERE service_name IS NOT NULL)",
    "pairs AS (SELECT package_source_id, service_source_id, default_price FROM pk JOIN sv ON "
    "contains(s, p) OR len(list_filter(string_split(s, ' '), lambda w: length(w) >= 4 AND contains(p, w))) > 0)"]

BOOKING_KEY = ("CASE WHEN appointment_service_record_id IS NULL OR appointment_service_record_id = '' "
               "THEN appointment_id ELSE appointment_service_record_id END")

BOOKING_LINES = [
    f"bk AS (SELECT *, {BOOKING_KEY} AS appointment_key FROM appointment_services_b)",
    f"first_service_line AS (SELECT sale_id, {first_of(num('net_sales'))} AS price "
    f"FROM line_item_details_b WHERE {SERVICE_LINE} GROUP BY sale_id)",
    f"booking_lines AS (SELECT b.line_no, b.appointment_key, b.service_id, b.staff_id, "
    f"{ts('b.start_at')} AS start_time, {ts('b.end_at')} AS end_time, "
    f"coalesce(b.appointment_state, 'completed') AS status, f.price FROM bk b "
    f"LEFT JOIN first_service_line f ON f.sale_id = b.appointment_key "
    f"WHERE b.appointment_key IS NOT NULL AND b.appointment_key <> '' "
    f"AND b.service_id IS NOT NULL AND b.service_id <> '')"]

PRODUCT_LINES = [
    f"first_brand AS (SELECT retail_product_name, {first_of('product_brand_name')} AS brand "
    "FROM product_sale_totals_v GROUP BY retail_product_name)",
    f"product_lines AS (SELECT l.line_no, l.retail_product_name AS product_name, 1.0 AS quantity, "
    f"{num('l.net_sales')} AS unit_price, {num('l.net_sales')} AS total_price, "
    f"{num('l.sales_tax')} AS tax, b.brand FROM line_item_details_b l "
    f"LEFT JOIN first_brand b ON b.retail_product_name = l.retail_product_name "
    f"WHERE {PRODUCT_LINE} AND l.retail_product_name IS NOT NULL)"]


# ------------------------------------------------------------------ sources

def _scan_exports() -> str:
    parts = []
    for t, cols in EXPORT_COLUMNS.items():
        nulls = " + ".join(f"({c} IS NULL)::BIGINT" for c in cols)
        parts.append(f"SELECT '{t}' AS \"table\", count(*)::BIGINT AS rows, "
                     f"coalesce(sum({nulls}), 0)::BIGINT AS null_cells FROM {t}_v")
    return with_(*[scanned(t) for t in TABLES]) + "\nUNION ALL\n".join(parts)


SCANNED_TABLE_SIZES = _scan_exports()


def _drop_summary() -> str:
    parts = [f"SELECT '{t}' AS \"table\", (SELECT count(*) FROM {t}_v)::BIGINT AS rows_in, "
             f"(SELECT count(*) FROM {t}_b)::BIGINT AS rows_out, "
             f"(SELECT count(*) FROM {t}_v) > (SELECT count(*) FROM {t}_b) AS dropped" for t in TABLES]
    return with_(*tables(*TABLES)) + "\nUNION ALL\n".join(parts)


SUMMARY_ROW_DROPS = _drop_summary()


# ------------------------------------------------------------------ mapping and cleaning

MAPPED_CLIENT_FIELDS = with_(*tables("client_records")) + """
SELECT line_no, client_record_id AS source_id, external_id, first_name, last_name,
       email_address AS email, mobile_phone, home_phone, work_phone, birthdate AS date_of_birth,
       address_city AS city, address_state AS state, address_zip AS zip,
       address_line_one AS address_line1, address_line_two AS address_line2,
       referral_source_name AS referral_source, sms_marketing_enabled, email_marketing_enabled,
       created_at_utc AS created_at
FROM client_records_b"""

COERCED_BOOKINGS = with_(*tables("appointment_services")) + f"""
SELECT line_no, appointment_service_record_id AS source_id, appointment_id, client_id, staff_id,
       service_id, location_id, staff_requested, {ts('start_on')} AS start_date, start_at AS start_time,
       end_at AS end_time, cancellation_reason, {ts('cancelled_at_utc')} AS cancelled_at,
       appointment_state AS state
FROM appointment_services_b"""

SERVICE_COLUMNS_CAST = with_(*tables("service_records")) + r"""
SELECT line_no, service_record_id,
       CASE WHEN regexp_full_match(external_id, '[+-]?\d+') THEN TRY_CAST(external_id AS BIGINT) END
           AS external_id,
       service_name, category_id, category_name,
       CASE WHEN is_active = 'True' THEN true WHEN is_active = 'False' THEN false END AS is_active,
       CASE WHEN regexp_full_match(default_price, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN TRY_CAST(default_price AS DOUBLE) END AS default_price
FROM service_records_v"""

CLIENTS_IN_MODEL = with_(*tables("client_records")) + f"""
SELECT line_no, client_record_id AS source_id, external_id, first_name, last_name,
       {full_name('first_name', 'last_name')} AS full_name, email_address AS email,
       {phone('mobile_phone')} AS mobile_phone, {phone('home_phone')} AS home_phone,
       {phone('work_phone')} AS work_phone, {ts('birthdate')} AS date_of_birth,
       address_city AS city, address_state AS state, address_zip AS zip,
       address_line_one AS address_line1, address_line_two AS address_line2,
       CAST(NULL AS VARCHAR) AS gender, referral_source_name AS referral_source, true AS is_active,
       coalesce({boolean('sms_marketing_enabled')}, false) AS sms_marketing_enabled,
       coalesce({boolean('email_marketing_enabled')}, false) AS email_marketing_enabled,
       coalesce({ts('created_at_utc')}, {AS_OF}) AS created_at, {AS_OF} AS updated_at,
       MAP()::MAP(VARCHAR, VARCHAR) AS metadata
FROM client_records_b"""

BOOKING_KEYS = with_(*tables("appointment_services")) + f"""
SELECT line_no, {BOOKING_KEY} AS key FROM appointment_services_b
WHERE {BOOKING_KEY} IS NOT NULL AND {BOOKING_KEY} <> ''"""

LINE_ITEM_CLASSES = with_(*tables("line_item_details")) + f"""
SELECT line_no, {PACKAGE_LINE} AS is_package, {SERVICE_LINE} AS is_service, {PRODUCT_LINE} AS is_product
FROM line_item_details_b"""

SALE_TIMESTAMPS = with_(*tables("line_item_details")) + f"""
SELECT line_no, sale_date, {ts('sale_date')} AS sale_at FROM line_item_details_v"""

CLEANED_CLIENT_PHONES = with_(*tables("client_records")) + f"""
SELECT line_no, {phone('mobile_phone')} AS mobile_phone, {phone('home_phone')} AS home_phone,
       {phone('work_phone')} AS work_phone
FROM client_records_v"""

PAYMENT_AMOUNTS = with_(*tables("payment_records")) + f"""
SELECT line_no, {num('transaction_amount')} AS amount,
       CAST(trunc({num('transaction_amount')}) AS BIGINT) AS amount_int,
       coalesce({num('transaction_amount')}, 0.0) AS amount_or_zero
FROM payment_records_v"""

SERVICE_FLAGS = with_(*tables("service_records")) + f"""
SELECT line_no, is_active AS is_active_text, {boolean('is_active')} AS is_active FROM service_records_v"""

FILLED_SALE_TOTALS = with_(*tables("product_sale_totals")) + f"""
SELECT line_no, retail_product_name AS product_name, {AS_OF} AS transaction_date,
       coalesce({num('net_retail_product_sales')}, 0.0) AS subtotal,
       {num('retail_product_sales_tax')} AS tax_amount,
       coalesce({num('net_retail_product_sales')}, 0.0) + coalesce({num('retail_product_sales_tax')}, 0.0)
           AS total
FROM product_sale_totals_b"""

FILLED_LINE_AMOUNTS = with_(*tables("line_item_details", "product_sale_totals"), *PRODUCT_LINES) + """
SELECT line_no, quantity, coalesce(unit_price, 0.0) AS unit_price,
       coalesce(total_price, quantity * coalesce(unit_price, 0.0)) AS total_price
FROM product_lines"""

BOOKING_LINE_KEYS = with_(*tables("appointment_services")) + """
SELECT line_no, CASE WHEN appointment_id <> '' AND service_id <> ''
                     THEN appointment_id || '_' || service_id END AS line_key
FROM appointment_services_v"""


# ------------------------------------------------------------------ checks

# (entity, table, field, expression of the mapped and cleaned value)
_REQUIRED = [
    ("business", "locations", "name", "location_name"),
    ("client", "client_records", "first_name", "first_name"),
    ("client", "client_records", "last_name", "last_name"),
    ("professional", "staff_records", "first_name", "first_name"),
    ("professional", "staff_records", "last_name", "last_name"),
    ("service", "service_records", "name", "service_name"),
    ("appointment", "appointment_services", "start_date", ts("start_on")),
    ("appointment", "appointment_services", "state", "appointment_state"),
    ("payment", "payment_records", "amount", num("transaction_amount")),
    ("payment", "payment_records", "created_on", ts("created_on")),
    ("product_sale", "product_sale_totals", "product_name", "retail_product_name"),
    ("product_sale", "product_sale_totals", "net_sales", num("net_retail_product_sales")),
]


def _required_values() -> str:
    used = sorted({t for _, t, _, _ in _REQUIRED})
    parts = [f"SELECT '{e}' AS entity, line_no, '{f}' AS field FROM {t}_b WHERE ({x}) IS NULL"
             for e, t, f, x in _REQUIRED]
    return with_(*tables(*used)) + "\nUNION ALL\n".join(parts)


MISSING_REQUIRED_VALUES = _required_values()

# (entity, table, field, source column, type)
_TYPED = [
    ("service", "service_records", "default_price", "default_price", "number"),
    ("appointment", "appointment_services", "start_date", "start_on", "date"),
    ("payment", "payment_records", "amount", "transaction_amount", "number"),
    ("payment", "payment_records", "created_on", "created_on", "datetime"),
    ("product_sale", "product_sale_totals", "net_sales", "net_retail_product_sales", "number"),
]


def _typed_values() -> str:
    used = sorted({t for _, t, _, _, _ in _TYPED})
    parts = []
    for e, t, f, c, ty in _TYPED:
        bad = f"NOT {is_num(c)}" if ty == "number" else f"{ts(c)} IS NULL"
        parts.append(f"SELECT '{e}' AS entity, line_no, '{f}' AS field, {c} AS value FROM {t}_b "
                     f"WHERE {c} IS NOT NULL AND {bad}")
    return with_(*tables(*used)) + "\nUNION ALL\n".join(parts)


INVALID_TYPED_VALUES = _typed_values()

EMAIL_RE = r"[A-Za-z0-9_.+-]+@[A-Za-z0-9-]+\.[A-Za-z0-9.-]+"
PHONE_RE = r"\+?[0-9]{10,15}"

INVALID_EMAILS = with_(*tables("client_records", "staff_records")) + f"""
SELECT 'client_records' AS "table", line_no, email_address AS email FROM client_records_v
WHERE email_address IS NOT NULL AND NOT regexp_full_match(email_address, {_lit(EMAIL_RE)})
UNION ALL
SELECT 'staff_records' AS "table", line_no, email_address AS email FROM staff_records_v
WHERE email_address IS NOT NULL AND NOT regexp_full_match(email_address, {_lit(EMAIL_RE)})"""

INVALID_MOBILE_PHONES = with_(*tables("client_records")) + f"""
SELECT line_no, mobile_phone FROM (SELECT line_no, {phone('mobile_phone')} AS mobile_phone FROM client_records_b)
WHERE mobile_phone IS NOT NULL
  AND NOT regexp_full_match(regexp_replace(mobile_phone, '[^0-9+]', '', 'g'), {_lit(PHONE_RE)})"""

APPOINTMENT_STATES_SQL = "('arrived', 'cancelled', 'confirmed', 'final', 'no_show')"

INVALID_APPOINTMENT_STATES = with_(*tables("appointment_services")) + f"""
SELECT line_no, appointment_state AS state FROM appointment_services_b
WHERE appointment_state IS NOT NULL AND appointment_state NOT IN {APPOINTMENT_STATES_SQL}"""

ZIP_PREFIX_FAILURES = with_(*tables("client_records")) + """
SELECT line_no, address_zip AS zip FROM client_records_b
WHERE address_zip IS NOT NULL AND NOT regexp_matches(address_zip, '^(?:[0-9]{5})')"""

PAYMENT_AMOUNTS_OUT_OF_RANGE = with_(*tables("payment_records")) + f"""
SELECT line_no, amount FROM (SELECT line_no, {num('transaction_amount')} AS amount FROM payment_records_b)
WHERE amount < 0 OR amount > 10000"""


def _issue(entity: str, src: str, field: str, rule: str, cond: str, value: str, detail: str) -> str:
    label = "coalesce(source_id, 'unknown')"
    return (f"SELECT '{entity}' AS entity, {label} AS row_id, '{field}' AS field, '{rule}' AS rule, "
            f"{value} AS value, 'warning' AS severity, "
            f"'{entity}:' || {label} || ' - ' || {detail} AS message FROM {src} WHERE {cond}")


def _required(entity, src, f):
    return _issue(entity, src, f, "required", f"{f} IS NULL", "CAST(NULL AS VARCHAR)",
                  f"'{f} has no value'")


def _typed(entity, src, f, rule, ty, bad):
    return _issue(entity, src, f, rule, f"{f} IS NOT NULL AND {bad}", f"CAST({f} AS VARCHAR)",
                  f"'Invalid {ty} value for ''{f}'': ' || CAST({f} AS VARCHAR)")


_EMAIL_BAD = f"NOT regexp_full_match(email, {_lit(EMAIL_RE)})"
_PHONE_BAD = f"NOT regexp_full_match(regexp_replace(mobile_phone, '[^0-9+]', '', 'g'), {_lit(PHONE_RE)})"

_MAPPED = {
    "business": ("locations", "SELECT location_record_id AS source_id, location_name AS name FROM locations_b"),
    "client": ("client_records", f"SELECT client_record_id AS source_id, first_name, last_name, "
                                 f"email_address AS email, {phone('mobile_phone')} AS mobile_phone "
                                 f"FROM client_records_b"),
    "professional": ("staff_records", f"SELECT staff_record_id AS source_id, first_name, last_name, "
                                      f"email_address AS email FROM staff_records_b"),
    "service": ("service_records", "SELECT service_record_id AS source_id, service_name AS name, "
                                   "default_price FROM service_records_b"),
    "appointment": ("appointment_services", f"SELECT appointment_service_record_id AS source_id, "
                                            f"{ts('start_on')} AS start_date, appointment_state AS state "
                                            f"FROM appointment_services_b"),
    "payment": ("payment_records", f"SELECT transaction_id AS source_id, {num('transaction_amount')} AS amount, "
                                   f"{ts('created_on')} AS created_on FROM payment_records_b"),
    "product_sale": ("product_sale_totals", f"SELECT retail_product_name AS source_id, "
                                            f"retail_product_name AS product_name, "
                                            f"{num('net_retail_product_sales')} AS net_sales "
                                            f"FROM product_sale_totals_b"),
}

_RULES = {
    "business": [lambda s: _required("business", s, "name")],
    "client": [lambda s: _required("client", s, "first_name"), lambda s: _required("client", s, "last_name"),
               lambda s: _typed("client", s, "email", "email", "email", _EMAIL_BAD),
               lambda s: _typed("client", s, "mobile_phone", "phone", "phone", _PHONE_BAD)],
    "professional": [lambda s: _required("professional", s, "first_name"),
                     lambda s: _required("professional", s, "last_name"),
                     lambda s: _typed("professional", s, "email", "email", "email", _EMAIL_BAD)],
    "service": [lambda s: _required("service", s, "name")],
    "appointment": [lambda s: _required("appointment", s, "start_date"),
                    lambda s: _required("appointment", s, "state"),
                    lambda s: _issue("appointment", s, "state", "allowed_values",
                                     f"state IS NOT NULL AND state NOT IN {APPOINTMENT_STATES_SQL}",
                                     "state", "'Value ' || state || ' for ''state'' is not one of "
                                              "arrived, cancelled, confirmed, final, no_show'")],
    "payment": [lambda s: _required("payment", s, "amount"), lambda s: _required("payment", s, "created_on")],
    "product_sale": [lambda s: _required("product_sale", s, "product_name"),
                     lambda s: _required("product_sale", s, "net_sales")],
}


def _client_issues() -> str:
    table, sel = _MAPPED["client"]
    return (with_(*tables(table), f"m AS ({sel})")
            + "\nUNION ALL\n".join(r("m") for r in _RULES["client"]))


CLIENT_ISSUES = _client_issues()


def _all_issues() -> str:
    ctes = tables(*[t for t, _ in _MAPPED.values()])
    parts = []
    for entity, (table, sel) in _MAPPED.items():
        ctes.append(f"m_{entity} AS ({sel})")
        parts += [r(f"m_{entity}") for r in _RULES[entity]]
    # Derived client packages: client and package ids are required, the purchase date a datetime.
    ctes = ctes + tables("line_item_details", "package_sales") + PACKAGES + FIRST_PURCHASES
    ctes.append("m_client_package AS (SELECT CAST(NULL AS VARCHAR) AS source_id, "
                "client_name AS client_id, package_source_id AS package_id, purchase_date "
                "FROM derived_purchases)")
    parts += [_required("client_package", "m_client_package", f)
              for f in ("client_id", "package_id", "purchase_date")]
    return with_(*ctes) + "\nUNION ALL\n".join(parts)


EXPORT_ISSUES = _all_issues()


# ------------------------------------------------------------------ joins and lookups

PAYMENTS_WITH_CLIENT_TOTALS = with_(*tables("payment_records", "client_sale_totals")) + """
SELECT p.line_no AS line_no_x, c.line_no AS line_no_y, p.client_name
FROM payment_records_v p LEFT JOIN client_sale_totals_v c ON p.client_name IS NOT DISTINCT FROM c.client_name"""

PROFESSIONALS_WITH_BUSINESS = with_(*tables("locations", "staff_records"), *BUSINESS,
                                    latest("stf", "staff_records_b", "staff_record_id")) + """
SELECT staff_record_id AS source_id, business_source_id FROM stf, business"""

PURCHASE_ORPHANS = with_(*tables("line_item_details", "package_sales", "client_records"), *PACKAGES,
                         *FIRST_PURCHASES, *CLIENTS) + """
SELECT d.client_name, d.package_name, f.client_source_id IS NULL AS client_missing,
       k.package_name IS NULL AS package_missing
FROM purchases d LEFT JOIN first_client f ON f.full_name = d.client_name
LEFT JOIN pkg k ON k.package_name = d.package_name
WHERE f.client_source_id IS NULL OR k.package_name IS NULL"""

PAYMENT_CLIENT_LINKS = with_(*tables("payment_records", "client_records"), *CLIENTS,
                             latest("pay", "payment_records_b", "transaction_id")) + """
SELECT p.transaction_id AS source_id, p.client_name, f.client_source_id,
       f.client_source_id IS NOT NULL AS client_resolved
FROM pay p LEFT JOIN first_client f ON f.full_name = p.client_name"""

SERVICE_IDS_BY_NAME = with_(*tables("line_item_details", "service_records")) + f"""
, first_service AS (SELECT service_name, {first_of('service_record_id')} AS service_source_id
                   FROM service_records_v WHERE service_name IS NOT NULL GROUP BY service_name)
SELECT l.line_no, l.service_name, f.service_source_id FROM line_item_details_b l
LEFT JOIN first_service f ON f.service_name = l.service_name
WHERE {SERVICE_LINE} AND l.service_name IS NOT NULL"""

PACKAGE_SERVICE_MATCHES = with_(*tables("package_sales", "service_records"), *PACKAGES, *SERVICES,
                                *CONTAINMENT) + """
SELECT package_source_id, service_source_id FROM pairs"""

DEFAULT_PACKAGE_COMPONENTS = with_(*tables("package_sales", "service_records"), *PACKAGES, *SERVICES,
                                   *CONTAINMENT) + """
, first3 AS (SELECT service_record_id FROM svc ORDER BY first_line_no LIMIT 3)
SELECT pk.package_source_id, f.service_record_id AS service_source_id, true AS imputed
FROM pk CROSS JOIN first3 f
WHERE pk.package_source_id NOT IN (SELECT package_source_id FROM pairs)"""


# ------------------------------------------------------------------ aggregations

LATEST_CLIENT_ROWS = with_(*tables("client_records"), latest("cli", "client_records_b", "client_record_id")) + """
SELECT client_record_id AS source_id, first_line_no, line_no AS last_line_no, email_address AS email,
       mobile_phone FROM cli"""

FIRST_PACKAGE_PURCHASES = with_(*tables("line_item_details"), FIRST_PURCHASES[0]) + """
SELECT client_name, package_name, first_line_no, purchase_date, paid_price FROM purchases"""

LINE_ITEM_CLIENTS = with_(*tables("line_item_details")) + """
SELECT client_name, min(line_no) AS first_line_no, count(*)::BIGINT AS lines
FROM line_item_details_b WHERE client_name IS NOT NULL GROUP BY client_name"""

PACKAGE_CLIENT_SOURCE = with_(*tables("line_item_details", "client_sale_totals", "client_records")) + f"""
, c AS (
  SELECT 1 AS priority, 'line_item_details' AS source, count(*) AS rows FROM line_item_details_b
      WHERE {PACKAGE_LINE} AND client_name IS NOT NULL
  UNION ALL SELECT 2, 'client_sale_totals', count(*) FROM client_sale_totals_b WHERE client_name IS NOT NULL
  UNION ALL SELECT 3, 'client_records', count(*) FROM client_records_b)
SELECT 'client_package' AS derivation, source, rows::BIGINT AS rows FROM c WHERE rows > 0
ORDER BY priority LIMIT 1"""


def _round2(x: str) -> str:
    return f"round(CAST({x} AS DECIMAL(38, 10)), 2)::DOUBLE"


def _per_column(select_for) -> str:
    parts = []
    for t, cols in EXPORT_COLUMNS.items():
        for i, c in enumerate(cols):
            parts.append(select_for(t, c, i + 1))
    return "\nUNION ALL\n".join(parts)


def _stats(t: str, c: str, pos: int) -> str:
    return (f"SELECT '{t}' AS \"table\", '{c}' AS \"column\", count(*)::BIGINT AS rows, "
            f"count(DISTINCT {c})::BIGINT AS distinct_count, "
            f"CASE WHEN count(*) > 0 THEN {_round2(f'100.0 * count(DISTINCT {c}) / count(*)')} ELSE 0.0 END "
            f"AS distinct_pct, CASE WHEN count(*) > 0 THEN {_round2(f'100.0 * count(*) FILTER ({c} IS NULL) / count(*)')} "
            f"ELSE 0.0 END AS null_pct FROM {t}_v")


COLUMN_PROFILES = with_(*[scanned(t) for t in TABLES]) + _per_column(_stats)

INT_RE = r"\s*[+-]?\d+\s*"


def _inferred(t: str, c: str, pos: int) -> str:
    nn = f"{c} IS NOT NULL"
    return (f"SELECT '{t}' AS \"table\", '{c}' AS \"column\", CASE "
            f"WHEN count({c}) = 0 THEN 'float64' "
            f"WHEN count({c}) = count(*) AND bool_and(regexp_full_match({c}, {_lit(INT_RE)})) THEN 'int64' "
            f"WHEN bool_and({is_num(c)}) FILTER ({nn}) THEN 'float64' "
            f"WHEN count({c}) = count(*) AND bool_and(lower({c}) IN ('true', 'false')) THEN 'bool' "
            f"WHEN coalesce(bool_or({ts(c)} IS NOT NULL) FILTER ({nn}), false) THEN 'datetime' "
            f"ELSE 'object' END AS inferred_type FROM {t}_v")


INFERRED_COLUMN_TYPES = with_(*[scanned(t) for t in TABLES]) + _per_column(_inferred)


def _samples(t: str, c: str, pos: int) -> str:
    return (f"SELECT '{t}' AS \"table\", '{c}' AS \"column\", rank::BIGINT AS rank, "
            f"CASE WHEN length(v) > 100 THEN left(v, 100) || '...' ELSE v END AS value FROM "
            f"(SELECT {c} AS v, row_number() OVER (ORDER BY line_no) AS rank FROM {t}_v WHERE {c} IS NOT NULL) "
            f"WHERE rank <= 3")


COLUMN_SAMPLES = with_(*[scanned(t) for t in TABLES]) + _per_column(_samples)


# ------------------------------------------------------------------ derivations

DERIVED_CLIENT_PACKAGES = with_(*tables("line_item_details", "package_sales"), *PACKAGES,
                                *FIRST_PURCHASES) + """
SELECT client_name, package_name, package_source_id, purchase_date, paid_price, original_price, status
FROM derived_purchases"""

DERIVED_BOOKING_LINES = with_(*tables("appointment_services", "line_item_details"), *BOOKING_LINES) + """
SELECT * FROM booking_lines"""

DERIVED_LINES_FROM_SALES = with_(*tables("line_item_details", "service_records")) + f"""
, first_service AS (SELECT service_name, {first_of('service_record_id')} AS service_source_id
                   FROM service_records_v WHERE service_name IS NOT NULL GROUP BY service_name)
SELECT l.line_no, l.sale_id AS appointment_key,
       coalesce(f.service_source_id, 'service_' || replace(lower(l.service_name), ' ', '_')) AS service_id,
       l.staff_name AS staff, {num('l.net_sales')} AS price, 'completed' AS status
FROM line_item_details_b l LEFT JOIN first_service f ON f.service_name = l.service_name
WHERE {SERVICE_LINE} AND l.sale_id IS NOT NULL AND l.service_name IS NOT NULL"""

DERIVED_PACKAGE_COMPONENTS = with_(*tables("package_sales", "service_records"), *PACKAGES, *SERVICES,
                                   *CONTAINMENT) + f"""
SELECT package_source_id, service_source_id, 1::BIGINT AS quantity, {num('default_price')} AS unit_price
FROM pairs"""

DERIVED_PRODUCT_LINES = with_(*tables("line_item_details", "product_sale_totals"), *PRODUCT_LINES) + """
SELECT * FROM product_lines"""

PRODUCT_LINES_FROM_TOTALS = with_(*tables("product_sale_totals")) + f"""
, q AS (SELECT line_no, retail_product_name AS product_name, {num('product_quantity_sold')} AS qty,
              coalesce({num('net_retail_product_sales')}, 0.0) AS net,
              coalesce({num('retail_product_sales_tax')}, 0.0) AS tax
        FROM product_sale_totals_b WHERE retail_product_name IS NOT NULL)
SELECT line_no, product_name, CASE WHEN qty IS NULL OR qty <= 0 THEN 1.0 ELSE qty END AS quantity,
       net / (CASE WHEN qty IS NULL OR qty <= 0 THEN 1.0 ELSE qty END) AS unit_price,
       net AS total_price, tax FROM q"""


# ------------------------------------------------------------------ entities

RESOLVED_BUSINESSES = with_(*tables("locations"), BUSINESS[0]) + """
SELECT location_record_id AS source_id, location_name AS name, address_city AS city,
       address_state AS state, first_line_no FROM biz
UNION ALL
SELECT 'default', 'Default Business', NULL, NULL, NULL WHERE NOT EXISTS (SELECT 1 FROM biz)"""

RESOLVED_CLIENTS = with_(*tables("locations", "client_records"), *BUSINESS,
                         latest("cli", "client_records_b", "client_record_id")) + f"""
SELECT client_record_id AS source_id, first_name, last_name, {full_name('first_name', 'last_name')} AS full_name,
       email_address AS email, {phone('mobile_phone')} AS mobile_phone, {ts('created_at_utc')} AS created_at,
       business_source_id
FROM cli, business"""

RESOLVED_PROFESSIONALS = with_(*tables("locations", "staff_records"), *BUSINESS,
                               latest("stf", "staff_records_b", "staff_record_id")) + f"""
SELECT staff_record_id AS source_id, first_name, last_name, email_address AS email,
       {phone('mobile_phone')} AS mobile_phone, role_id, role_name, business_source_id
FROM stf, business"""

RESOLVED_SERVICES = with_(*tables("locations", "service_records"), *BUSINESS, *SERVICES) + f"""
SELECT service_record_id AS source_id, service_name AS name, category_id, category_name,
       {num('default_price')} AS base_price, {boolean('is_active')} AS is_active, business_source_id
FROM svc, business"""

RESOLVED_PACKAGES = with_(*tables("locations", "package_sales"), *BUSINESS, *PACKAGES) + f"""
SELECT package_name AS source_id, package_name AS name, {num('gross_package_sales')} AS list_price,
       {num('net_package_sales')} AS net_price, {num('package_sales_tax')} AS tax, business_source_id
FROM pkg, business"""

RESOLVED_PACKAGE_COMPONENTS = with_(*tables("package_sales", "service_records"), *PACKAGES, *SERVICES,
                                    *CONTAINMENT) + f"""
SELECT package_source_id || '_' || service_source_id AS source_id, package_source_id, service_source_id,
       1::BIGINT AS quantity, {num('default_price')} AS unit_price
FROM pairs"""

APPOINTMENTS = [f"bkk AS (SELECT *, {BOOKING_KEY} AS booking_key FROM appointment_services_b)",
                latest("appt", "bkk", "booking_key"),
                latest("cli", "client_records_b", "client_record_id"),
                latest("stf", "staff_records_b", "staff_record_id")]

RESOLVED_APPOINTMENTS = with_(*tables("locations", "appointment_services", "client_records", "staff_records"),
                              *BUSINESS, *APPOINTMENTS) + f"""
SELECT a.booking_key AS source_id, a.client_id AS client_source_id,
       a.client_id IS NOT NULL AND a.client_id IN (SELECT client_record_id FROM cli) AS client_resolved,
       a.staff_id AS professional_source_id,
       a.staff_id IS NOT NULL AND a.staff_id IN (SELECT staff_record_id FROM stf) AS professional_resolved,
       a.service_id, a.location_id, a.appointment_state AS status,
       coalesce({ts('a.start_at')}, {ts('a.start_on')}) AS scheduled_at, {ts('a.end_at')} AS end_at,
       {ts('a.cancelled_at_utc')} AS cancelled_at, a.cancellation_reason, business_source_id
FROM appt a, business"""

RESOLVED_APPOINTMENT_LINES = with_(*tables("appointment_services", "line_item_details", "service_records",
                                           "staff_records", "client_records"),
                                   *SERVICES, *BOOKING_LINES, *APPOINTMENTS) + """
, kept AS (SELECT * FROM booking_lines WHERE appointment_key IN (SELECT booking_key FROM appt)
                                       AND service_id IN (SELECT service_record_id FROM svc)
           QUALIFY row_number() OVER (PARTITION BY appointment_key, service_id ORDER BY line_no DESC) = 1)
SELECT appointment_key || '_' || service_id AS source_id, appointment_key AS appointment_source_id,
       service_id AS service_source_id, staff_id AS professional_source_id,
       staff_id IS NOT NULL AND staff_id IN (SELECT staff_record_id FROM stf) AS professional_resolved,
       status, price, start_time, end_time
FROM kept"""

RESOLVED_PAYMENTS = with_(*tables("locations", "payment_records", "client_records"), *BUSINESS, *CLIENTS,
                          latest("pay", "payment_records_b", "transaction_id")) + f"""
SELECT p.transaction_id AS source_id, {num('p.transaction_amount')} AS amount, {ts('p.created_on')} AS paid_at,
       p.payment_method AS method, p.order_number, p.note AS notes, p.client_name, f.client_source_id,
       f.client_source_id IS NOT NULL AS client_resolved, false AS is_refund, business_source_id
FROM pay p LEFT JOIN first_client f ON f.full_name = p.client_name, business"""

RESOLVED_CLIENT_PACKAGES = with_(*tables("line_item_details", "package_sales", "client_records"), *PACKAGES,
                                 *FIRST_PURCHASES, *CLIENTS) + """
, linked AS (SELECT f.client_source_id, d.package_source_id, d.purchase_date, d.original_price, d.paid_price,
                    d.status, d.first_line_no
             FROM derived_purchases d JOIN first_client f ON f.full_name = d.client_name
             QUALIFY row_number() OVER (PARTITION BY f.client_source_id, d.package_source_id
                                        ORDER BY d.first_line_no DESC) = 1)
SELECT client_source_id || '_' || package_source_id AS source_id, client_source_id, package_source_id,
       purchase_date, original_price, paid_price, status
FROM linked"""

RESOLVED_OUTREACH = with_(*tables("locations", "campaign_results"), *BUSINESS,
                          latest("camp", "campaign_results_b", "campaign_type_name")) + """
SELECT campaign_type_name AS source_id, campaign_type_name AS campaign_name, appointments_booked,
       appointments_completed, appointment_sales, business_source_id
FROM camp, business"""

RESOLVED_PRODUCT_SALES = with_(*tables("locations", "product_sale_totals"), *BUSINESS,
                               latest("ps", "product_sale_totals_b", "retail_product_name")) + f"""
SELECT retail_product_name AS source_id, retail_product_name AS product_name, product_brand_name AS brand_name,
       {AS_OF} AS transaction_date, coalesce({num('net_retail_product_sales')}, 0.0) AS subtotal,
       {num('retail_product_sales_tax')} AS tax,
       coalesce({num('net_retail_product_sales')}, 0.0) + coalesce({num('retail_product_sales_tax')}, 0.0)
           AS total,
       'completed' AS status, business_source_id
FROM ps, business"""


def _entity_counts() -> str:
    ctes = (tables(*TABLES) + BUSINESS + CLIENTS + PACKAGES + SERVICES + CONTAINMENT + FIRST_PURCHASES
            + BOOKING_LINES + APPOINTMENTS[:1] + [latest("appt", "bkk", "booking_key"),
                                                   latest("stf", "staff_records_b", "staff_record_id"),
                                                   latest("pay", "payment_records_b", "transaction_id"),
                                                   latest("camp", "campaign_results_b", "campaign_type_name"),
                                                   latest("ps", "product_sale_totals_b", "retail_product_name")]
            + PRODUCT_LINES)
    counts = {
        "business": "SELECT greatest(count(*), 1) FROM biz",
        "client": "SELECT count(*) FROM cli",
        "professional": "SELECT count(*) FROM stf",
        "service": "SELECT count(*) FROM svc",
        "package": "SELECT count(*) FROM pkg",
        "package_component": "SELECT count(*) FROM pairs",
        "appointment": "SELECT count(*) FROM appt",
        "appointment_line": ("SELECT count(DISTINCT (appointment_key, service_id)) FROM booking_lines "
                             "WHERE appointment_key IN (SELECT booking_key FROM appt) "
                             "AND service_id IN (SELECT service_record_id FROM svc)"),
        "payment": "SELECT count(*) FROM pay",
        "client_package": ("SELECT count(DISTINCT (f.client_source_id, d.package_source_id)) "
                           "FROM derived_purchases d JOIN first_client f ON f.full_name = d.client_name"),
        "outreach_message": "SELECT count(*) FROM camp",
        "product_sale": "SELECT count(*) FROM ps",
        "product_sale_line": ("SELECT count(DISTINCT l.product_name) FILTER (p.retail_product_name IS NOT NULL) "
                              "+ count(*) FILTER (p.retail_product_name IS NULL) FROM product_lines l "
                              "LEFT JOIN ps p ON p.retail_product_name = l.product_name"),
    }
    parts = [f"SELECT '{e}' AS entity, ({q})::BIGINT AS rows" for e, q in counts.items()]
    return with_(*ctes) + "\nUNION ALL\n".join(parts)


CANONICAL_ENTITY_COUNTS = _entity_counts()


# ------------------------------------------------------------------ whole-run reports

def _profile() -> str:
    stats = _per_column(_stats)
    types = _per_column(_inferred)
    samples = _per_column(_samples)
    positions = ", ".join(f"('{t}', '{c}', {i + 1})" for t, cols in EXPORT_COLUMNS.items()
                          for i, c in enumerate(cols))
    return (with_(*[scanned(t) for t in TABLES], f"st AS ({stats})", f"ty AS ({types})",
                  f"sa AS ({samples})",
                  f"pos AS (SELECT * FROM (VALUES {positions}) AS p(\"table\", \"column\", position))")
            + """SELECT st."table", st."column", st.rows, st.distinct_count, st.distinct_pct, st.null_pct,
       ty.inferred_type,
       coalesce((SELECT list(value ORDER BY rank) FROM sa
                 WHERE sa."table" = st."table" AND sa."column" = st."column"), []::VARCHAR[]) AS samples
FROM st JOIN ty USING ("table", "column") JOIN pos USING ("table", "column")""")


EXPORT_PROFILES = _profile()

ENTITY_ROWS_WRITTEN = CANONICAL_ENTITY_COUNTS

VALIDATION_REPORT_COUNTS = f"""
SELECT 0::BIGINT AS errors, count(*)::BIGINT AS warnings, false AS has_errors
FROM ({EXPORT_ISSUES})"""

RUN_SUMMARY = f"""
SELECT (SELECT sum(rows) FROM ({CANONICAL_ENTITY_COUNTS}))::BIGINT AS entities_total,
       {len(TABLES)}::BIGINT AS files_processed, 0::BIGINT AS errors,
       (SELECT count(*) FROM ({EXPORT_ISSUES}))::BIGINT AS warnings, false AS critical"""

_TABLE_LIST = ", ".join(f"'{t}'" for t in TABLES)

NORMALIZED_HEADERS = f"""
WITH cols AS (
  SELECT table_name AS "table", column_name AS "column", ordinal_position::BIGINT AS position,
         regexp_replace(replace(lower(column_name), ' ', '_'), '[^a-z0-9_]', '', 'g') AS base
  FROM information_schema.columns WHERE table_name IN ({_TABLE_LIST}))
SELECT "table", "column", position,
       CASE WHEN row_number() OVER (PARTITION BY "table", base ORDER BY position) = 1 THEN base
            ELSE base || '_' || row_number() OVER (PARTITION BY "table", base ORDER BY position) END
           AS normalized
FROM cols"""

FILE_INVENTORY = f"""
WITH cols AS (
  SELECT table_name AS "table", list(column_name ORDER BY ordinal_position) AS column_names
  FROM information_schema.columns WHERE table_name IN ({_TABLE_LIST}) GROUP BY table_name),
sizes AS ({" UNION ALL ".join(f"SELECT '{t}' AS \"table\", count(*)::BIGINT AS rows FROM {t}" for t in TABLES)})
SELECT "table", column_names, len(column_names)::BIGINT AS columns, rows, CAST(NULL AS VARCHAR) AS error
FROM cols JOIN sizes USING ("table")"""


# ------------------------------------------------------------------ engagement

CLIENT_VISIT_SUMMARY = f"""
WITH c AS ({RESOLVED_CLIENTS}),
a AS ({RESOLVED_APPOINTMENTS}),
p AS ({RESOLVED_PAYMENTS}),
v AS (SELECT client_source_id AS source_id, count(*) AS booked_services,
             count(*) FILTER (lower(trim(status)) IN ('final', 'arrived')) AS attended_services,
             count(*) FILTER (lower(trim(status)) = 'cancelled') AS cancelled_services,
             count(*) FILTER (lower(trim(status)) = 'no_show') AS no_show_services,
             min(scheduled_at) FILTER (lower(trim(status)) IN ('final', 'arrived')) AS first_visit_at,
             max(scheduled_at) FILTER (lower(trim(status)) IN ('final', 'arrived')) AS last_visit_at
      FROM a WHERE client_resolved GROUP BY client_source_id),
pay AS (SELECT client_source_id AS source_id, count(*) AS payments, sum(amount) AS paid_total
        FROM p WHERE client_resolved GROUP BY client_source_id)
SELECT c.source_id, c.full_name,
       coalesce(v.booked_services, 0)::BIGINT AS booked_services,
       coalesce(v.attended_services, 0)::BIGINT AS attended_services,
       coalesce(v.cancelled_services, 0)::BIGINT AS cancelled_services,
       coalesce(v.no_show_services, 0)::BIGINT AS no_show_services,
       v.first_visit_at, v.last_visit_at,
       coalesce(pay.payments, 0)::BIGINT AS payments, coalesce(pay.paid_total, 0.0) AS paid_total,
       date_diff('day', CAST(v.last_visit_at AS DATE), DATE '2025-01-01')::BIGINT AS days_since_last_visit
FROM c LEFT JOIN v USING (source_id) LEFT JOIN pay USING (source_id)"""

LAPSED_CLIENTS = with_(*tables("appointment_services", "client_records", "staff_records"), *APPOINTMENTS) + f"""
, a AS (SELECT booking_key, appointment_id, client_id, service_id, staff_id, line_no,
               coalesce({ts('start_at')}, {ts('start_on')}) AS scheduled_at
        FROM appt
        WHERE client_id IN (SELECT client_record_id FROM cli)
          AND lower(trim(appointment_state)) IN ('final', 'arrived')),
per AS (SELECT client_id AS source_id, count(*) AS attended_services, count(DISTINCT appointment_id) AS visits, max(scheduled_at) AS last_visit_at,
               arg_max({{'service_id': service_id, 'professional': staff_id}}, (scheduled_at, line_no))
                   FILTER (scheduled_at IS NOT NULL) AS last
        FROM a GROUP BY client_id)
SELECT p.source_id, {full_name('c.first_name', 'c.last_name')} AS full_name,
       p.attended_services::BIGINT AS attended_services, p.last_visit_at,
       date_diff('day', CAST(p.last_visit_at AS DATE), DATE '2025-01-01')::BIGINT AS days_since_last_visit,
       p.last.service_id AS last_service_id, p.last.professional AS last_professional_source_id
FROM per p JOIN cli c ON c.client_record_id = p.source_id
WHERE p.visits >= 2
  AND date_diff('day', CAST(p.last_visit_at AS DATE), DATE '2025-01-01') > 180"""
