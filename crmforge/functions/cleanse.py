"""Column expressions that clean raw CRM export text.

Every cleaner is written as a Spark SQL expression over its input and
returned as a ``Column``, so the work stays inside whole-stage codegen on the
executors and the plan is built with one call to Spark per column.  Inputs
are column names or SQL expressions such as ``"sale_date"`` or
``"_f.net_sales"`` (quote names holding spaces with backticks).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = str

# A number is text that parses fully as a decimal with an optional sign,
# point and exponent.  '$', ',' and '%' are not understood.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# English month names, in calendar order; exports also write their first three letters.
MONTHS = ["January", "February", "March", "April", "May", "June",
          "July", "August", "September", "October", "November", "December"]
_MONTH = "((?i:" + "|".join(f"{m[:3]}(?:{m[3:]})?" for m in MONTHS) + "))"

_CLOCK = r"(\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d+)?)?(?:\s*([AaPp][Mm]))?"
_TIME = rf"(?:\s+{_CLOCK})?"

# Accepted date layouts, tried in this order, and the canonical text that each is
# rewritten into: 'kind|year|a|b|hour|minute|second|am/pm|offset'.  a and b are month
# and day, or the two numbers of an 'md' date, which reads month first unless the
# first exceeds 12.  'mon' dates name the month in English.
DATE_LAYOUTS = [
    # 2024-03-04, also followed by ' 10:15[:00]' or 'T10:15[:00]' and then 'Z' or '+02:00'
    (r"^(\d{4})-(\d{1,2})-(\d{1,2})(?:(?:T|\s+)" + _CLOCK + r"\s*(Z|[+-]\d{2}:?\d{2})?)?$", "iso|$1|$2|$3|$4|$5|$6|$7|$8"),
    # 2024/03/04
    (r"^(\d{4})/(\d{1,2})/(\d{1,2})" + _TIME + "$", "ymd|$1|$2|$3|$4|$5|$6|$7|"),
    # 03/04/2024 or 03-04-2024
    (r"^(\d{1,2})[/-](\d{1,2})[/-](\d{4})" + _TIME + "$", "md|$3|$1|$2|$4|$5|$6|$7|"),
    # 04 Mar 2024 or 4 March 2024
    (r"^(\d{1,2}) " + _MONTH + r" (\d{4})" + _TIME + "$", "mon|$3|$2|$1|$4|$5|$6|$7|"),
    # Mar 04, 2024 or March 4, 2024
    ("^" + _MONTH + r" (\d{1,2}),? (\d{4})" + _TIME + "$", "mon|$3|$1|$2|$4|$5|$6|$7|"),
    # 20240304
    (r"^(\d{4})(\d{2})(\d{2})" + _TIME + "$", "ymd|$1|$2|$3|$4|$5|$6|$7|"),
]


# The commonest layout, which a cast reads many times faster than the full parser does.
PLAIN_TIMESTAMP = r"^(?!0000)\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2})?$"

# Every accepted layout starts this way (after leading spaces): 1-4 digits and a
# separator, eight digits, or letters, a space and a digit.  Text that fails this
# cheap test cannot parse, so it can skip the full parser.
DATE_HINT = r"^\s*(\d{1,4}[-/ ]|\d{8}(\s|$)|[A-Za-z]{3,9} \d)"


def sql_text(s: str) -> str:
    """A Spark SQL string literal holding ``s`` exactly."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_blank(c: Column) -> Column:
    """True when the value is null or the empty string (whitespace is a value)."""
    return c.isNull() | (c == F.lit(""))


def blank_to_null(c: Column) -> Column:
    """The value, or null when it is blank."""
    return F.when(~is_blank(c), c)


def number_sql(e: str) -> str:
    return f"CASE WHEN {e} RLIKE {sql_text(NUMBER_PATTERN)} THEN TRY_CAST(TRIM({e}) AS DOUBLE) END"


def is_number_sql(e: str) -> str:
    return f"({e} RLIKE {sql_text(NUMBER_PATTERN)})"


def boolean_sql(e: str) -> str:
    return (f"CASE WHEN {e} IS NULL THEN CAST(NULL AS BOOLEAN) "
            f"WHEN {is_number_sql(e)} THEN ({number_sql(e)}) <> 0.0 "
            f"ELSE lower({e}) = 'true' END")


def phone_sql(e: str) -> str:
    d = f"regexp_replace({e}, '[^0-9]', '')"
    return (f"CASE WHEN length({d}) = 10 THEN concat('+1', {d}) "
            f"WHEN length({d}) > 0 THEN concat('+', {d}) END")


def timestamp_sql(e: str) -> str:
    s = f"trim({e})"
    cases = " ".join(f"WHEN {s} RLIKE {sql_text(p)} THEN regexp_replace({s}, {sql_text(p)}, {sql_text(canonical)})"
                     for p, canonical in DATE_LAYOUTS)
    parts = f"split(CASE {cases} END, '[|]', -1)"

    # The parts are bound once as a lambda variable, so the expression that
    # reads them stays small however often it refers to them.
    def part(i: int) -> str:
        return f"nullif(try_element_at(_ts_parts, {i}), '')"

    kind = part(1)
    year = f"TRY_CAST({part(2)} AS INT)"
    a, b = f"TRY_CAST({part(3)} AS INT)", f"TRY_CAST({part(4)} AS INT)"
    months = ", ".join(f"'{m[:3].lower()}', {i + 1}" for i, m in enumerate(MONTHS))
    month = (f"(CASE WHEN {kind} = 'mon' THEN try_element_at(map({months}), lower(left({part(3)}, 3))) "
             f"WHEN {kind} = 'md' AND {a} > 12 THEN {b} ELSE {a} END)")
    day = f"(CASE WHEN {kind} = 'md' AND {a} > 12 THEN {a} ELSE {b} END)"
    hour = f"coalesce(TRY_CAST({part(5)} AS INT), 0)"
    minute = f"coalesce(TRY_CAST({part(6)} AS INT), 0)"
    second = f"coalesce(TRY_CAST({part(7)} AS INT), 0)"
    marker = f"upper({part(8)})"
    hour_ok = f"(CASE WHEN {marker} IS NULL THEN {hour} <= 23 ELSE {hour} BETWEEN 1 AND 12 END)"
    hour24 = (f"(CASE WHEN {marker} IS NULL THEN {hour} WHEN {marker} = 'AM' THEN {hour} % 12 "
              f"ELSE {hour} % 12 + 12 END)")
    ts = (f"try_make_timestamp_ntz({year}, {month}, {day}, {hour24}, {minute}, "
          f"CAST({second} AS DECIMAL(8,6)))")
    # Minutes ahead of UTC: none for 'Z' and without an offset.
    offset = f"replace({part(9)}, ':', '')"
    ahead = f"coalesce(TRY_CAST(left({offset}, 3) AS INT) * 60 + TRY_CAST(concat(left({offset}, 1), right({offset}, 2)) AS INT), 0)"
    ts = f"{ts} - make_dt_interval(0, 0, {ahead})"
    ok = f"{year} >= 1 AND {hour_ok} AND {minute} <= 59 AND {second} <= 59"
    parsed = f"try_element_at(transform(array({parts}), _ts_parts -> CASE WHEN {ok} THEN {ts} END), 1)"
    return f"CASE WHEN {s} RLIKE {sql_text(PLAIN_TIMESTAMP)} THEN TRY_CAST({s} AS TIMESTAMP_NTZ) ELSE {parsed} END"


def may_be_timestamp(c: ColumnOrName) -> Column:
    """False for text that no accepted layout can read; a cheap guard before ``clean_timestamp``."""
    return F.expr(f"{_name(c)} RLIKE {sql_text(DATE_HINT)}")


def _name(c: ColumnOrName) -> str:
    if isinstance(c, str):
        return c
    raise TypeError("pass a column name or SQL expression text, not a Column")


def is_number_text(c: ColumnOrName) -> Column:
    """True when the text parses fully as a decimal number."""
    return F.expr(is_number_sql(_name(c)))


def clean_number(c: ColumnOrName) -> Column:
    """Text to double; bad or null input gives null."""
    return F.expr(number_sql(_name(c)))


def clean_integer(c: ColumnOrName) -> Column:
    """Text to long by truncating the parsed number toward zero."""
    return F.expr(f"TRY_CAST(({number_sql(_name(c))}) AS BIGINT)")


def clean_number_or_zero(c: ColumnOrName) -> Column:
    """Text to double with bad or null input counted as 0.0, for sums."""
    return F.expr(f"coalesce({number_sql(_name(c))}, 0.0D)")


def clean_boolean(c: ColumnOrName) -> Column:
    """Numeric text is true when non-zero; other text only when it equals 'true' in any case."""
    return F.expr(boolean_sql(_name(c)))


def clean_phone(c: ColumnOrName) -> Column:
    """Keep digits: ten digits get '+1', any other count '+', none gives null."""
    return F.expr(phone_sql(_name(c)))


def clean_timestamp(c: ColumnOrName) -> Column:
    """Mixed date/time text to ``timestamp_ntz`` at second precision.

    Dates: 'YYYY-MM-DD', 'YYYY/MM/DD', 'YYYYMMDD', 'MM/DD/YYYY', 'MM-DD-YYYY',
    'DD Mon YYYY' and 'Mon DD, YYYY', with short or full month names.  'HH:MM[:SS]'
    may follow, with an optional AM/PM; an ISO time may end in 'Z' or an offset and
    is then turned into UTC.  Two-number dates read month first, day first when the
    first number exceeds 12.  Impossible dates, words and null give null.
    """
    return F.expr(timestamp_sql(_name(c)))
