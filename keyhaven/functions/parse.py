"""Column expressions that parse the feed's free text.

Every parser is a pure expression over one or two string columns, built from
Spark's own string, regex and higher-order array functions, so a whole feed
partition is parsed inside generated code without leaving the JVM.
Unparseable text becomes NULL instead of failing the row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whole-cell values a CSV reader treats as missing (pandas' default NA tokens).
NA_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
             "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")

PIPE = " | "
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
FLOAT_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
ISO_DATE = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
US_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: Column | str) -> Column:
    """NULL for an empty cell or a missing-value token; other text unchanged.

    ``isin`` over literals is planned as a hash-set lookup, so the 19 tokens
    cost one probe per value.
    """
    c = col_of(c)
    return F.when(c.isin(*NA_TOKENS), F.lit(None).cast("string")).otherwise(c)


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space (Unicode-aware, like Python's ``str.strip``)."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")


def split_on(c: Column | str, separator: str) -> Column:
    """Split on a literal separator, keeping empty pieces (like Python's ``str.split(sep)``)."""
    return F.split(col_of(c), re.escape(separator), -1)


def words(c: Column | str) -> Column:
    """White-space separated words of the stripped text (like Python's ``str.split()``)."""
    s = strip(c)
    return F.when(s == "", F.array().cast("array<string>")).otherwise(F.split(s, r"(?U)\s+", -1))


def nullif_empty(c: Column) -> Column:
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def plain_decimal(c: Column | str, precision: int = 18, scale: int = 2, stripped: bool = False) -> Column:
    """A plain number (sign, digits, fraction) rounded half away from zero; anything else NULL."""
    s = col_of(c) if stripped else strip(c)
    # Only the first digit that goes decides the rounding; further ones must not round it first.
    value = F.round(F.regexp_replace(s, rf"(\.[0-9]{{{scale + 1}}})[0-9]+", "$1").try_cast("decimal(38,10)"), scale)
    return F.when(s.rlike(PLAIN_NUMBER), value.try_cast(f"decimal({precision},{scale})"))


def truncated_int(c: Column | str, stripped: bool = False) -> Column:
    """A plain number truncated toward zero ('12.7' is 12); anything else NULL."""
    s = col_of(c) if stripped else strip(c)
    return F.when(s.rlike(PLAIN_NUMBER),
                  F.regexp_replace(s, r"(\.[0-9])[0-9]+", "$1").try_cast("decimal(38,10)").try_cast("int"))


def float_text_decimal(c: Column, precision: int = 18, scale: int = 2) -> Column:
    """Text Python's ``float`` accepts (padding and exponent allowed) as a rounded decimal."""
    s = strip(c)
    return F.when(c.rlike(FLOAT_TEXT), F.round(s.try_cast("decimal(38,10)"), scale)
                  .try_cast(f"decimal({precision},{scale})"))


def parse_date(c: Column | str, stripped: bool = False) -> Column:
    """``yyyy-M-d``, ``M/d/yyyy`` or ``M/d/yy``; impossible calendar dates and other text are NULL.

    A regular expression admits only the three shapes (one- or two-digit
    month and day); Spark's strict date parser then rejects impossible
    dates.  Two-digit years below 70 are 20yy, the others 19yy.
    """
    s = col_of(c) if stripped else strip(c)
    four_digit_year = F.regexp_replace(F.regexp_replace(s, r"/([0-6][0-9])$", "/20$1"), r"/([7-9][0-9])$", "/19$1")
    return (F.when(s.rlike(ISO_DATE), F.try_to_date(s, "yyyy-M-d"))
            .when(s.rlike(US_DATE), F.try_to_date(four_digit_year, "M/d/yyyy")))


# ---------------------------------------------------------------- records

def address_stages(source: str, names=("address", "city", "state", "zip_code")) -> list[dict[str, Column]]:
    """Projection levels that add street address, city, state and zip parsed from ``source``.

    With four or more words the last is the zip and the one before the
    state; the city is the rightmost run of words starting with an upper-case
    letter among the rest, and the other words, in order, are the address.
    Shorter text is kept whole as the address.  The word array and the run
    bounds each get their own level, so each is computed once.
    """
    tag = f"_addr_{names[0]}"
    toks, n, rest, caps, end, start = (F.col(f"{tag}_{k}") for k in ("toks", "n", "rest", "caps", "end", "start"))
    idx = F.sequence(F.lit(0), F.greatest(n - 3, F.lit(0)))
    k = n - 2
    city = F.when(end.isNotNull(), F.array_join(F.slice(rest, start + 1, end - start + 1), " "))
    street_words = F.when(end.isNull(), rest).otherwise(
        F.concat(F.slice(rest, 1, start), F.slice(rest, end + 2, F.greatest(k - end - 1, F.lit(0)))))
    long_enough = n >= 4
    raw = F.col(source)
    return [
        {f"{tag}_toks": words(source)},
        {f"{tag}_n": F.size(toks), f"{tag}_rest": F.slice(toks, 1, F.greatest(F.size(toks) - 2, F.lit(1)))},
        {f"{tag}_caps": F.transform(rest, lambda t: t.rlike(r"^\p{Lu}"))},
        {f"{tag}_end": F.array_max(F.filter(idx, lambda i: F.get(caps, i)))},
        {f"{tag}_start": F.coalesce(F.array_max(F.filter(idx, lambda i: (i < end) & ~F.get(caps, i))) + 1, F.lit(0))},
        {names[0]: F.when(raw.isNull(), F.lit(None).cast("string"))
                    .when(long_enough, nullif_empty(F.array_join(street_words, " "))).otherwise(raw),
         names[1]: F.when(long_enough, nullif_empty(city)),
         names[2]: F.when(long_enough, F.get(toks, n - 2)),
         names[3]: F.when(long_enough, F.get(toks, n - 1))},
    ]


def apply_stages(df: DataFrame, *stage_lists: list[dict[str, Column]]) -> DataFrame:
    """Apply several parsers' projection levels together, one ``withColumns`` per level.

    Level i of every parser is added in the same projection, so the plan
    grows by a handful of projections however many fields are parsed.
    Temporary columns (names starting with an underscore) are dropped at the end.
    """
    depth = max(len(stages) for stages in stage_lists)
    for level in range(depth):
        merged: dict[str, Column] = {}
        for stages in stage_lists:
            if level < len(stages):
                merged.update(stages[level])
        df = df.withColumns(merged)
    temporary = [c for c in df.columns if c.startswith(("_addr_", "_words_", "_cp_"))]
    return df.drop(*temporary)


def with_address_parts(df: DataFrame, source: str, names=("address", "city", "state", "zip_code")) -> DataFrame:
    """Add street address, city, state and zip parsed from ``source`` (see :func:`address_stages`)."""
    return apply_stages(df, address_stages(source, names))


BED_BATH = r"([0-9]+BR|Studio)/([0-9]+(\.[0-9]+)?)BA"


def bed_bath(c: Column | str) -> dict[str, Column]:
    """Bedrooms and bathrooms from the first ``<n>BR/<x>BA`` or ``Studio/<x>BA`` (exact case)."""
    c = col_of(c)
    found = F.coalesce(c.rlike(BED_BATH), F.lit(False))
    bed = F.regexp_extract(c, BED_BATH, 1)
    bath = F.regexp_extract(c, BED_BATH, 2)
    bedrooms = F.when(bed == "Studio", F.lit(0)).otherwise(F.regexp_replace(bed, "BR$", "").try_cast("decimal(38,0)"))
    return {
        "bedrooms": F.when(found, bedrooms.try_cast("smallint")),
        "bathrooms": F.when(found, F.round(bath.try_cast("decimal(38,10)"), 1).try_cast("decimal(3,1)")),
    }


def name_stages(source: str, first: str, last: str) -> list[dict[str, Column]]:
    """Projection levels adding the first word and the remaining words (joined by single spaces).

    Blank or NULL text gives NULL for both.
    """
    tmp = f"_words_{first}"
    toks = F.col(tmp)
    has = F.coalesce(F.size(toks) > 0, F.lit(False))
    return [{tmp: words(source)},
            {first: F.when(has, F.get(toks, 0)),
             last: F.when(has, F.array_join(F.slice(toks, 2, F.greatest(F.size(toks) - 1, F.lit(1))), " "))}]


def with_name_parts(df: DataFrame, source: str, first: str, last: str) -> DataFrame:
    """Add first and last names split from ``source`` (see :func:`name_stages`)."""
    return apply_stages(df, name_stages(source, first, last))


def _scaled(part: Column, plain: Column) -> Column:
    return (F.when(part.contains("M"), plain * 1000000)
            .when(part.contains("K"), plain * 1000)
            .otherwise(plain))


def client_profile_stages(source: str, prefix: str = "") -> list[dict[str, Column]]:
    """Projection levels adding name, profession, budget bounds and notes from ``name | profession | budget | notes``.

    Fields are stripped; a missing field is NULL.  The budget needs the word
    ``Budget`` and a hyphen; each bound is scaled by its own ``M`` or ``K``.
    When the upper bound does not parse, it is NULL and the lower bound stays
    unscaled; when the lower bound does not parse, both are NULL.
    """
    out = {k: f"{prefix}{k}" for k in ("name", "profession", "budget_min", "budget_max", "notes")}
    tag = f"_cp_{prefix}"
    fields, budget = F.col(f"{tag}fields"), F.col(f"{tag}budget")
    parts = F.col(f"{tag}parts")
    lo_text, hi_text = F.get(parts, 0), F.get(parts, 1)
    lo_plain, hi_plain = F.col(f"{tag}lo"), F.col(f"{tag}hi")
    rest = F.replace(budget, F.lit("Budget "), F.lit(""))
    ok = F.col(f"{tag}range") & lo_plain.isNotNull()
    lo = F.when(ok & hi_plain.isNotNull(), _scaled(lo_text, lo_plain)).when(ok, lo_plain)
    hi = F.when(ok & hi_plain.isNotNull(), _scaled(hi_text, hi_plain))
    return [
        {f"{tag}fields": split_on(F.col(source), PIPE)},
        {out["name"]: strip(F.get(fields, 0)), out["profession"]: strip(F.get(fields, 1)),
         f"{tag}budget": strip(F.get(fields, 2)), out["notes"]: strip(F.get(fields, 3))},
        {f"{tag}range": F.coalesce(budget.contains("Budget") & rest.contains("-"), F.lit(False)),
         f"{tag}parts": split_on(rest, "-")},
        {f"{tag}lo": float_text_decimal(F.regexp_replace(lo_text, "[MK]", ""), 30, 10),
         f"{tag}hi": float_text_decimal(F.regexp_replace(hi_text, "[MK]", ""), 30, 10)},
        {out["budget_min"]: lo.try_cast("decimal(14,2)"), out["budget_max"]: hi.try_cast("decimal(14,2)")},
    ]


def with_client_profile(df: DataFrame, source: str, prefix: str = "") -> DataFrame:
    """Add the parsed client record fields (see :func:`client_profile_stages`)."""
    return apply_stages(df, client_profile_stages(source, prefix))


def contact_parts(details: Column | str, name: Column) -> dict[str, Column]:
    """Email (less ``<name>: ``) and phone from ``<name>: email | phone``."""
    fields = split_on(col_of(details), PIPE)
    usable = name.isNotNull() & (name != "") & (F.size(fields) >= 2)
    usable = F.coalesce(usable, F.lit(False))
    return {
        "email": F.when(usable, F.replace(F.get(fields, 0), F.concat(name, F.lit(": ")), F.lit(""))),
        "phone": F.when(usable, F.get(fields, 1)),
    }


def commission_split(c: Column | str) -> dict[str, Column]:
    """Listing and selling amounts from ``Listing: x, Selling: y``; the last parseable value wins."""
    parts = split_on(col_of(c), ", ")

    def amounts(label: str, exclude: str | None) -> Column:
        chosen = F.filter(parts, lambda p: p.contains(label) & (~p.contains(exclude) if exclude else F.lit(True)))
        values = F.transform(chosen, lambda p: float_text_decimal(F.replace(p, F.lit(label), F.lit("")), 18, 2))
        return F.try_element_at(F.filter(values, lambda v: v.isNotNull()), F.lit(-1))

    return {"listing_amount": amounts("Listing:", None), "selling_amount": amounts("Selling:", "Listing:")}
