"""Plain-Python statements of the feed parsers, row at a time, used to test the Spark jobs."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

NA = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A",
      "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}


def na(v):
    return None if v is None or v in NA else v


def plain_decimal(v, places=2):
    if v is None:
        return None
    t = v.strip()
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return None
    d = Decimal(t).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    return d if abs(d) < Decimal(10) ** 16 else None


def trunc_int(v):
    if v is None:
        return None
    t = v.strip()
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return None
    i = int(Decimal(t))
    return i if -2**31 <= i < 2**31 else None


def parse_date(v):
    if v is None:
        return None
    t = v.strip()
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", t)
    if m:
        y, mo, d = int(m[1]), int(m[2]), int(m[3])
    else:
        m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})", t)
        if not m:
            return None
        mo, d, y = int(m[1]), int(m[2]), int(m[3])
        if len(m[3]) == 2:
            y += 2000 if y < 70 else 1900
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


def address(v):
    if v is None:
        return None
    parts = v.strip().split()
    if len(parts) < 4:
        return (v, None, None, None)
    rest = parts[:-2]
    caps = [p[0].isupper() for p in rest]
    end = max((i for i, c in enumerate(caps) if c), default=None)
    if end is None:
        return (" ".join(rest) or None, None, parts[-2], parts[-1])
    start = end
    while start > 0 and caps[start - 1]:
        start -= 1
    city = " ".join(rest[start:end + 1]) or None
    street = " ".join(rest[:start] + rest[end + 1:]) or None
    return (street, city, parts[-2], parts[-1])


def bed_bath(v):
    if v is None:
        return (None, None)
    m = re.search(r"([0-9]+BR|Studio)/([0-9]+(\.[0-9]+)?)BA", v)
    if not m:
        return (None, None)
    bed = 0 if m[1] == "Studio" else int(m[1][:-2])
    bath = Decimal(m[2]).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
    return (bed if bed < 32768 else None, bath if bath < 100 else None)


def name(v):
    if v is None:
        return (None, None)
    parts = v.split()
    if not parts:
        return (None, None)
    return (parts[0], " ".join(parts[1:]))


def _float(t):
    if t is None or not re.fullmatch(r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*", t):
        return None
    return Decimal(t.strip())


def profile(v):
    if v is None:
        return None
    parts = v.split(" | ")
    f = [parts[i].strip() if len(parts) > i else None for i in range(4)]
    lo = hi = None
    b = f[2]
    if b and "Budget" in b:
        s = b.replace("Budget ", "")
        if "-" in s:
            bp = s.split("-")
            a = _float(bp[0].replace("M", "").replace("K", ""))
            c = _float(bp[1].replace("M", "").replace("K", ""))
            if a is not None:
                lo = a
                if c is not None:
                    lo = a * (1000000 if "M" in bp[0] else 1000 if "K" in bp[0] else 1)
                    hi = c * (1000000 if "M" in bp[1] else 1000 if "K" in bp[1] else 1)
    q = Decimal("0.01")
    return (f[0], f[1], lo.quantize(q, ROUND_HALF_UP) if lo is not None else None,
            hi.quantize(q, ROUND_HALF_UP) if hi is not None else None, f[3])


def contacts(details, buyer_info):
    n = profile(buyer_info)[0] if buyer_info is not None else None
    if not n or details is None:
        return (None, None)
    parts = details.split(" | ")
    if len(parts) < 2:
        return (None, None)
    return (parts[0].replace(f"{n}: ", ""), parts[1])


def splits(v):
    if v is None:
        return (None, None)
    lst = sel = None
    for part in v.split(", "):
        if "Listing:" in part:
            x = _float(part.replace("Listing:", "").strip())
            if x is not None:
                lst = x.quantize(Decimal("0.01"), ROUND_HALF_UP)
        elif "Selling:" in part:
            x = _float(part.replace("Selling:", "").strip())
            if x is not None:
                sel = x.quantize(Decimal("0.01"), ROUND_HALF_UP)
    return (lst, sel)


def visits(seq, v):
    out = []
    if v is None:
        return out
    for pos, piece in enumerate(v.split(" | ")):
        fields = piece.strip().split(" - ")
        if len(fields) < 2:
            continue
        d = parse_date(fields[0].strip())
        if d is None:
            continue
        kind = "inspection" if fields[1].strip() == "Final walkthrough" else "showing"
        att = fields[2].strip() if len(fields) > 2 else ""
        out_ = fields[3].strip() if len(fields) > 3 else ""
        out.append((seq, pos, d, kind, att, out_, piece))
    return out


DOC_TYPES = {"Title Report": "title_report", "Appraisal": "appraisal", "Disclosure": "disclosure",
             "Contract": "contract", "Inspection": "inspection_report", "Insurance": "insurance", "Survey": "other"}


def documents(seq, v):
    if v is None:
        return []
    out = []
    for pos, piece in enumerate(v.split(", ")):
        d = piece.strip()
        if d:
            out.append((seq, pos, d, DOC_TYPES.get(d, "other")))
    return out


def lease_period(row, as_of=dt.date(2024, 12, 31)):
    text = row["lease_start_end"]
    start = end = None
    if text is not None and " - " in text and len(text.split(" - ")) == 2:
        a, b = text.split(" - ")
        start, end = parse_date(a), parse_date(b)
    if start is None:
        start = parse_date(row["closing_date"]) or as_of
        end = start + dt.timedelta(days=365)
    return (start, end)
