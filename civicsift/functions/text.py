"""Column expressions on text: keys, addresses, wards, file names.

All are built from Spark built-ins, so they run inside whole-stage code
generation on the executors.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicsift import config

# Unicode white space as Python's str.strip() sees it: Java's Unicode \s
# plus the four ASCII information separators.
_WS = r"[\s\x1c-\x1f]"
_STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"

FULLWIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space (U+3000 included)."""
    return F.regexp_replace(col(c), _STRIP_PATTERN, "")


def is_blank(c) -> Column:
    """True for null or a string of white space only."""
    return F.coalesce(strip_ws(c) == F.lit(""), F.lit(True))


def ascii_digits(c) -> Column:
    """Map full-width digits to ASCII digits."""
    return F.translate(col(c), FULLWIDTH_DIGITS, ASCII_DIGITS)


def full_address(pref, city, address) -> Column:
    """Geocoder query address: drop one leading prefecture, then one leading
    city, then prepend both.  Comparison is exact."""
    p, c, a = col(pref), col(city), col(address)
    rest = F.when(F.startswith(a, p), F.substr(a, F.length(p) + 1)).otherwise(a)
    rest = F.when(F.startswith(rest, c), F.substr(rest, F.length(c) + 1)).otherwise(rest)
    return F.concat(p, c, rest)


def extract_ward(address, excluded=config.TOKYO_SPECIAL_WARDS) -> Column:
    """Leftmost-longest run of non-'市', non-space characters ending in '区';
    null when absent or one of the excluded names.  Most addresses hold no '区' and are not searched."""
    ward = F.regexp_extract(col(address), r"(?U)[^市\s]+区", 0)
    return F.when(F.contains(col(address), F.lit("区")) & (ward != "") & ~ward.isin(list(excluded)), ward)


def add_suffix(name, suffix: str) -> Column:
    """Insert ``suffix`` before a trailing lower-case '.csv', else append it."""
    n = col(name)
    if not suffix:
        return n
    return F.when(
        F.endswith(n, F.lit(".csv")),
        F.concat(F.substr(n, F.lit(1), F.length(n) - 4), F.lit(suffix), F.lit(".csv")),
    ).otherwise(F.concat(n, F.lit(suffix)))


def kind_of(mime_type) -> Column:
    """'folder', 'shortcut' or 'file' from a Drive MIME type."""
    m = col(mime_type)
    return (
        F.when(m == config.FOLDER_MIME, F.lit("folder"))
        .when(m == config.SHORTCUT_MIME, F.lit("shortcut"))
        .otherwise(F.lit("file"))
    )


def is_append_name(name, city) -> Column:
    """Name matches '{city}_normalized_*append.csv', '*' any text, exactly."""
    n, c = col(name), col(city)
    prefix = F.concat(c, F.lit(config.APPEND_INFIX))
    return (
        F.startswith(n, prefix)
        & F.endswith(n, F.lit(config.APPEND_SUFFIX))
        & (F.length(n) >= F.length(prefix) + len(config.APPEND_SUFFIX))
    )


# --- numbers -----------------------------------------------------------------

_INT_PATTERN = r"(?U)^\s*[+-]?\d(?:_?\d)*\s*$"


def to_int(c) -> Column:
    """Python int() of a string as a long: outer white space, sign, ASCII or
    full-width digits, single underscores between digits.  Null when the text
    is not such an integer or does not fit in 64 bits."""
    s = col(c)
    cleaned = F.regexp_replace(ascii_digits(strip_ws(s)), "_", "")
    return F.when(s.rlike(_INT_PATTERN), cleaned.try_cast("bigint"))


def _first_present(text: Column, seps_arr: Column) -> Column:
    """The highest-priority separator that occurs in ``text``, or null."""
    return F.get(F.filter(seps_arr, lambda x: F.instr(text, x) > 0), 0)


def natural_key(number, seps=config.NUMBER_SEPARATORS) -> Column:
    """Natural sort key of a polling-place number.

    Returns ``struct(non_numeric, m, n, text)``; the first rule that applies
    wins: empty; '第<digits>投票区'; '<int><sep><int>' by separator priority;
    leading digits then text; a whole integer; otherwise non-numeric.  The
    separator rules use higher-order functions over the separator list, so
    the expression stays small whatever the number of separators.

    The rules cost many times what reading a number takes.  So the most common
    forms take a shortcut that gives the same key: plain ASCII integers,
    '<int>-<int>', '第<int>投票区', and '<int><text>' with or without '-<int>'
    at its end.  The rules see the other numbers only.
    """
    s = F.coalesce(col(number), F.lit(""))

    def key(m, n, text):
        return F.struct(F.lit(False).alias("non_numeric"), m.cast("bigint").alias("m"), n.cast("bigint").alias("n"),
                        text.alias("text"))

    # Up to 18 digits always fit in a long.  '-' is the first separator tried, so numbers are
    # split there.  Texts with other separators, '第' or a line feed are left to the rules.
    zero, empty, digits, end = F.lit(0), F.lit(""), "[0-9]{1,18}", r"(?:\r?\n|\r)?\z"
    barred = "".join(re.escape(x) for x in seps) + r"\n第"
    lead, last = F.regexp_extract(s, "^[0-9]+", 0), F.substring_index(s, "-", -1)
    # Applied through ``transform``, the rules stay out of the generated code, which would
    # otherwise grow too large to be compiled.
    by_rules = F.get(F.transform(F.array(s), lambda x: _key_by_rules(x, seps)), 0)
    if seps[0] != "-":
        return by_rules
    return (
        F.when(s == "", key(zero, zero, empty))
        .when(s.rlike(rf"^{digits}{end}"), key(s, zero, empty))
        .when(s.rlike(rf"^{digits}-{digits}{end}"), key(F.substring_index(s, "-", 1), last, empty))
        .when(s.rlike(rf"^第{digits}投票区"), key(F.regexp_extract(s, "^第([0-9]+)", 1), zero, empty))
        .when(s.rlike(rf"^{digits}[^\p{{Nd}}\p{{IsWhite_Space}}\x1c-\x1f{barred}][^{barred}]*(-{digits})?\z"),
              key(lead, F.when(F.contains(s, F.lit("-")), last).otherwise(F.lit("0")), F.substr(s, F.length(lead) + 1)))
        .otherwise(by_rules)
    )


def _key_by_rules(s: Column, seps) -> Column:
    """The key of ``natural_key`` by its rules, one after another."""
    seps_arr = F.array(*[F.lit(x) for x in seps])

    def key(non_numeric, m, n, text):
        return F.struct(
            F.lit(non_numeric).alias("non_numeric"),
            m.cast("bigint").alias("m"),
            n.cast("bigint").alias("n"),
            text.alias("text"),
        )

    zero, empty = F.lit(0), F.lit("")

    # Rule 2: voting district "第n投票区".
    district = F.regexp_extract(s, r"(?U)第(\d+)投票区", 1)
    district_m = to_int(district)
    rule2 = F.when((district != "") & district_m.isNotNull(), key(False, district_m, zero, empty))

    # Rule 3: head and tail around the first occurrence of each separator,
    # tried in priority order; the tail is cut at its own first separator.
    def split_at(sep):
        pos = F.instr(s, sep)
        tail = F.substr(s, pos + F.length(sep))
        cut_sep = _first_present(tail, seps_arr)
        cut = F.when(cut_sep.isNull(), tail).otherwise(
            F.substr(tail, F.lit(1), F.instr(tail, cut_sep) - 1))
        tail_blank = strip_ws(tail) == ""
        head_m = to_int(F.substr(s, F.lit(1), pos - 1))
        tail_n = F.when(tail_blank, zero.cast("bigint")).otherwise(to_int(cut))
        return F.struct(
            ((pos > 0) & head_m.isNotNull() & tail_n.isNotNull()).alias("ok"),
            head_m.alias("m"), tail_n.alias("n"))

    # The head before the separator must be an integer, so a separator has
    # to occur inside or right after the leading run of integer characters
    # (white space, sign, underscore, digits); other values skip the rule.
    sep_class = "".join(re.escape(x) for x in seps)
    has_sep = s.rlike(r"(?U)^[\s+\-_\d]*[" + sep_class + "]")
    occurring = F.filter(seps_arr, lambda x: F.instr(s, x) > 0)
    hits = F.slice(F.filter(F.transform(occurring, split_at), lambda c: c["ok"]), 1, 1)
    rule3 = F.when(has_sep, F.get(F.transform(hits, lambda hit: key(False, hit["m"], hit["n"], empty)), 0))

    # Rule 4: leading digits followed by text.  '.' stops at LF only, as in
    # Python's default mode.
    lead = F.regexp_extract(s, r"(?Ud)^(\d+)(\D.*)", 1)
    text = F.regexp_extract(s, r"(?Ud)^(\d+)(\D.*)", 2)
    lead_m = to_int(lead)
    sep4 = _first_present(text, seps_arr)
    after = F.when(sep4.isNotNull(), F.substr(text, F.instr(text, sep4) + F.length(sep4)))
    after_digits = F.regexp_extract(F.coalesce(after, F.lit("")), r"(?U)^(\d+)", 1)
    rule4_n = F.when(after_digits != "", to_int(after_digits)).otherwise(zero.cast("bigint"))
    rule4 = F.when(
        (lead != "") & lead_m.isNotNull() & rule4_n.isNotNull(),
        key(False, lead_m, rule4_n, text),
    )

    # Rule 5: the whole string is an integer.
    whole = to_int(s)
    rule5 = F.when(whole.isNotNull(), key(False, whole, zero, empty))

    return F.when(s == "", key(False, zero, zero, empty)).otherwise(
        F.coalesce(rule2, rule3, rule4, rule5, key(True, zero, zero, s)))


# --- coordinates ---------------------------------------------------------------

_DIGITS = r"\d(?:_?\d)*"
_FLOAT_PATTERN = (
    rf"^[+-]?(?:(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?"
    r"|(?i:nan|inf|infinity))$"
)


def is_valid_coordinate(c) -> Column:
    """Python float() acceptance of a coordinate cell: after trimming Unicode
    white space and mapping full-width digits, a decimal number (sign, digits,
    point, exponent, single underscores between digits) or nan/inf/infinity
    in any case.  Null cells are invalid.  Plain decimals are told at first sight."""
    s = ascii_digits(strip_ws(col(c)))
    return F.coalesce(col(c).rlike(r"^[0-9]+(?:\.[0-9]+)?$") | s.rlike(_FLOAT_PATTERN), F.lit(False))


def coordinate(c) -> Column:
    """The number in a valid coordinate cell; null for other cells and for nan and infinity."""
    s = F.replace(ascii_digits(strip_ws(col(c))), F.lit("_"), F.lit(""))
    return F.when(is_valid_coordinate(c) & ~s.rlike("(?i)[na]"), s.try_cast("double"))
