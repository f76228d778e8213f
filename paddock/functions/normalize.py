"""Column normalisation: guarded casts, odds, money, distance, dates, places.

Every function maps Columns to a Column with built-in Spark expressions, so
it runs inside whole-stage code generation.  Malformed text never aborts a
job: a value that does not parse becomes NULL.

Regular expressions are Java's.  `\\z` is used for "end of text" because
Java's `$` also matches before a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ALL_DIGITS = r"^[0-9]+\z"
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
UNSIGNED_DECIMAL = r"^[0-9]*\.?[0-9]+\z"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """NULL for NULL or ''."""
    c = col_(c)
    return F.when(c != "", c)


def trimmed(c) -> Column:
    """Spaces trimmed from both ends (other whitespace kept)."""
    return F.trim(col_(c))


def guarded_int(c, pattern: str = ALL_DIGITS) -> Column:
    """Integer when the untrimmed text matches `pattern`, else NULL."""
    c = col_(c)
    return F.when(c.rlike(pattern), c.try_cast("int"))


def guarded_decimal(c, precision: int, scale: int, pattern: str = UNSIGNED_DECIMAL) -> Column:
    c = col_(c)
    return F.when(c.rlike(pattern), c.try_cast(f"decimal({precision},{scale})"))


def first_valid(*cols) -> Column:
    return F.coalesce(*cols)


def leading_int(c) -> Column:
    """The integer formed by the leading digits (`113*` gives 113)."""
    digits = F.regexp_extract(col_(c), r"^([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def parse_date(c) -> Column:
    """`yyyy-MM-dd` or `MMMM d, yyyy` (surrounding spaces ignored), else NULL."""
    t = F.trim(col_(c))
    return F.coalesce(
        F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(t, "yyyy-MM-dd")),
        F.try_to_date(t, "MMMM d, yyyy"),
    )


def parse_iso_timestamp(c) -> Column:
    """ISO date or date-time text to `timestamp_ntz`; a zone offset is dropped.

    The text must start with a full date, so time-only or year-only strings
    (which Spark's cast would complete with today's date or January 1st)
    give NULL.
    """
    t = F.trim(col_(c))
    local = F.regexp_replace(t, r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z", "")
    return F.when(
        t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\z"),
        local.try_cast("timestamp_ntz"),
    )


def parse_published(c) -> Column:
    """Article dates: ISO date or timestamp, or `MMMM d, yyyy` / `MMM d, yyyy`."""
    t = F.trim(col_(c))
    return F.coalesce(
        parse_iso_timestamp(t),
        F.try_to_timestamp(t, F.lit("MMMM d, yyyy")).cast("timestamp_ntz"),
        F.try_to_timestamp(t, F.lit("MMM d, yyyy")).cast("timestamp_ntz"),
    )


def odds_decimal(c) -> Column:
    """Fractional `a/b` to a/b (NULL for b = 0), decimal `d.d` as is, else NULL.

    The stake is not included: `5/2` is 2.5.  Tested on the untrimmed text.
    """
    c = col_(c)
    num = F.split_part(c, F.lit("/"), F.lit(1)).try_cast("decimal(18,0)")
    den = F.split_part(c, F.lit("/"), F.lit(2)).try_cast("decimal(18,0)")
    return (
        F.when(c.rlike(r"^[0-9]+/[0-9]+\z"), F.try_divide(num, den).try_cast("decimal(18,6)"))
        .when(c.rlike(r"^[0-9]+\.[0-9]+\z"), c.try_cast("decimal(18,6)"))
    )


def money(c, precision: int = 10, scale: int = 2) -> Column:
    """Payout text to an amount: digits and dots kept.

    NULL for NULL, '', '-', text without any digit, or text that does not
    form a number once reduced (`$1,204.60` gives 1204.60).
    """
    c = col_(c)
    kept = F.regexp_replace(c, r"[^0-9.]", "")
    return F.when(
        c.isNotNull() & (c != "") & (c != "-") & c.rlike("[0-9]"),
        kept.try_cast(f"decimal({precision},{scale})"),
    )


def digits_amount(c, precision: int = 12, scale: int = 2) -> Column:
    """All digits of the text joined into an integer amount; NULL if none."""
    digits = F.regexp_replace(col_(c), r"[^0-9]", "")
    return F.when(digits != "", digits.try_cast(f"decimal({precision},{scale})"))


def purse_amount(c) -> Column:
    """Purse text to an amount.

    Only text containing `$` followed by digits or commas is read, and then
    every digit of the whole text is kept (`$1,000.50` gives 100050, the
    source system's rule).  `$0` gives 0.
    """
    c = col_(c)
    return F.when(c.rlike(r"\$[0-9,]+"), digits_amount(c, 18, 2))


def distance_furlongs(c) -> Column:
    """Distance text to furlongs: yards / 220, furlongs, miles x 8.

    The unit is chosen by searching the upper-cased text for digits followed
    by Y, then F, then M.  The value is the integer at the very start of the
    original text, immediately followed by that letter in upper case; any
    other form (fractions, lower-case units, mixed units) gives NULL.
    """
    c = col_(c)
    u = F.upper(c)

    def lead(letter: str) -> Column:
        n = F.regexp_extract(c, rf"^([0-9]+){letter}", 1)
        return F.when(n != "", n.try_cast("decimal(18,0)"))

    return (
        F.when(u.rlike("[0-9]+Y"), (lead("Y") / F.lit(220)).try_cast("decimal(18,6)"))
        .when(u.rlike("[0-9]+F"), lead("F").try_cast("decimal(18,6)"))
        .when(u.rlike("[0-9]+M"), (lead("M") * F.lit(8)).try_cast("decimal(18,6)"))
    )


# Surface names looked for in upper-cased distance text, first match wins.
SURFACES = [("DIRT", "Dirt"), ("TURF", "Turf"), ("SYNTHETIC", "Synthetic"), ("ALL WEATHER", "All Weather")]


def surface_type(c) -> Column:
    u = F.upper(col_(c))
    out = None
    for needle, label in SURFACES:
        cond = u.contains(needle)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return F.coalesce(out, F.lit("Unknown"))


def one_line(c) -> Column:
    """Line feeds become spaces, carriage returns are dropped, then trimmed."""
    return F.trim(F.translate(F.regexp_replace(col_(c), "\n", " "), "\r", ""))


# Country rules: the first lower-case substring found wins; otherwise USA.
COUNTRY_RULES = [
    (["australia"], "Australia"),
    (["hong kong"], "Hong Kong"),
    (["canada"], "Canada"),
    (["puerto rico"], "Puerto Rico"),
    (["united kingdom", "england", "uk"], "United Kingdom"),
    (["ireland"], "Ireland"),
    (["france"], "France"),
    (["japan"], "Japan"),
    (["dubai", "uae"], "United Arab Emirates"),
]

# Region rules tried before the state rules: (lower-case text searched for,
# code or None, suffix removed from the city text).
REGION_RULES = [
    ("queensland, australia", "QLD", ", Queensland, Australia"),
    ("new south wales, australia", "NSW", ", New South Wales, Australia"),
    ("victoria, australia", "VIC", ", Victoria, Australia"),
    ("western australia", "WA", ", Western Australia"),
    ("south australia", "SA", ", South Australia"),
    ("tasmania, australia", "TAS", ", Tasmania, Australia"),
    ("northern territory, australia", "NT", ", Northern Territory, Australia"),
    ("hong kong", None, ", Hong Kong"),
    ("puerto rico", "PR", ", Puerto Rico"),
    ("ontario, canada", "ON", ", Ontario, Canada"),
    ("quebec, canada", "QC", ", Quebec, Canada"),
    ("british columbia, canada", "BC", ", British Columbia, Canada"),
    ("alberta, canada", "AB", ", Alberta, Canada"),
    ("manitoba, canada", "MB", ", Manitoba, Canada"),
    ("saskatchewan, canada", "SK", ", Saskatchewan, Canada"),
    ("nova scotia, canada", "NS", ", Nova Scotia, Canada"),
    ("new brunswick, canada", "NB", ", New Brunswick, Canada"),
    ("newfoundland, canada", "NL", ", Newfoundland, Canada"),
    ("prince edward island, canada", "PE", ", Prince Edward Island, Canada"),
    ("yukon, canada", "YT", ", Yukon, Canada"),
    ("northwest territories, canada", "NT", ", Northwest Territories, Canada"),
    ("nunavut, canada", "NU", ", Nunavut, Canada"),
]

# US state names and postal codes, alphabetical by name; the first name
# contained in the lower-cased text wins (so "west virginia" gives VA).
US_STATES = [
    ("alabama", "AL"), ("alaska", "AK"), ("arizona", "AZ"), ("arkansas", "AR"),
    ("california", "CA"), ("colorado", "CO"), ("connecticut", "CT"), ("delaware", "DE"),
    ("florida", "FL"), ("georgia", "GA"), ("hawaii", "HI"), ("idaho", "ID"),
    ("illinois", "IL"), ("indiana", "IN"), ("iowa", "IA"), ("kansas", "KS"),
    ("kentucky", "KY"), ("louisiana", "LA"), ("maine", "ME"), ("maryland", "MD"),
    ("massachusetts", "MA"), ("michigan", "MI"), ("minnesota", "MN"), ("mississippi", "MS"),
    ("missouri", "MO"), ("montana", "MT"), ("nebraska", "NE"), ("nevada", "NV"),
    ("new hampshire", "NH"), ("new jersey", "NJ"), ("new mexico", "NM"), ("new york", "NY"),
    ("north carolina", "NC"), ("north dakota", "ND"), ("ohio", "OH"), ("oklahoma", "OK"),
    ("oregon", "OR"), ("pennsylvania", "PA"), ("rhode island", "RI"), ("south carolina", "SC"),
    ("south dakota", "SD"), ("tennessee", "TN"), ("texas", "TX"), ("utah", "UT"),
    ("vermont", "VT"), ("virginia", "VA"), ("washington", "WA"), ("west virginia", "WV"),
    ("wisconsin", "WI"), ("wyoming", "WY"),
]

_TWO_LETTER_TAIL = r", [A-Z]{2}\z"


def _chain(pairs, default=None) -> Column:
    out = None
    for cond, value in pairs:
        v = value if isinstance(value, Column) else F.lit(value)
        out = F.when(cond, v) if out is None else out.when(cond, v)
    return out.otherwise(default if isinstance(default, Column) else F.lit(default))


def location_country(c, rules=COUNTRY_RULES) -> Column:
    low = F.lower(col_(c))
    pairs = []
    for needles, label in rules:
        cond = None
        for n in needles:
            cond = low.contains(n) if cond is None else (cond | low.contains(n))
        pairs.append((cond, label))
    return F.coalesce(_chain(pairs), F.lit("USA"))


def _plain_canada(low: Column) -> Column:
    return low.endswith(", canada") & ~low.like("%,%,%")


def location_state(c, regions=REGION_RULES, states=US_STATES) -> Column:
    c = col_(c)
    low = F.lower(c)
    pairs = [(low.contains(needle), code) for needle, code, _ in regions]
    pairs.append((_plain_canada(low), None))
    pairs.append((c.rlike(_TWO_LETTER_TAIL), F.trim(F.split_part(c, F.lit(","), F.lit(-1)))))
    pairs += [(low.contains(name), code) for name, code in states]
    return _chain(pairs)


def _strip(c: Column, suffix: str) -> Column:
    pattern = "(?i)" + "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in suffix)
    return F.trim(F.regexp_replace(c, pattern, ""))


def location_city(c, regions=REGION_RULES) -> Column:
    c = col_(c)
    low = F.lower(c)
    pairs = [(low.contains(needle), _strip(c, suffix)) for needle, _, suffix in regions]
    pairs.append((_plain_canada(low), _strip(c, ", Canada")))
    pairs.append((c.rlike(_TWO_LETTER_TAIL), F.trim(F.regexp_replace(c, _TWO_LETTER_TAIL, ""))))
    pairs.append((low.contains("county,"), F.trim(F.split_part(c, F.lit(","), F.lit(1)))))
    return _chain(pairs, F.trim(c))
