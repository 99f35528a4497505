"""Plain-Python versions of the cleaning and a few analyses, used as test oracles.

They read the same Parquet tables row by row with the ``csv`` module and
exact ``Fraction``/``Decimal`` arithmetic, sharing no code with the library.
"""

from __future__ import annotations

import csv
import datetime as dt
import re
import statistics
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pyarrow.parquet as pq

_NUM = re.compile(r"^[+-]?\d+(\.\d+)?$")
_WHOLE = re.compile(r"^[+-]?\d+(\.0+)?$")
_DATE_SHAPES = [
    (re.compile(r"^\d{4}-\d{2}-\d{2}$"), "%Y-%m-%d"),
    (re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), "%Y-%m-%d %H:%M:%S"),
    (re.compile(r"^\d{2}-[A-Za-z]{3}-\d{4}$"), "%d-%b-%Y"),
    (re.compile(r"^\d{2} [A-Za-z]{3} \d{4}$"), "%d %b %Y"),
]


def read_rows(path):
    return pq.read_table(path).to_pylist()


def _date(v):
    if v is None:
        return None
    v = v.strip()
    for rx, fmt in _DATE_SHAPES:
        if rx.match(v):
            try:
                return dt.datetime.strptime(v, fmt).date()
            except ValueError:
                return None
    return None


def _price(v):
    if v is None or not _NUM.match(v.strip()):
        return None
    d = Decimal(v.strip()).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return d if abs(d) < Decimal(10) ** 10 else None


def _volume(v):
    if v is None or not _WHOLE.match(v.strip()):
        return None
    n = int(v.strip().split(".")[0])
    return n if -(2**63) <= n < 2**63 else None


def half_away(x: Fraction, places: int) -> Decimal:
    exact = x * 10**places
    units = int(abs(exact) + Fraction(1, 2))
    return Decimal(units if exact >= 0 else -units).scaleb(-places)


def typed_lines(rows, prefix, key_fn, date_names, values, skip_bad_headers):
    """``(key, landed_at, line_no, date, {value: parsed}, line_text)`` per data line."""
    copies = defaultdict(list)
    for r in rows:
        copies[(r["file_name"], r["landed_at"])].append(r)
    out, skipped = [], []
    for (name, landed), lines in copies.items():
        m = re.match("^" + prefix + r"(.+)\.csv$", name)
        if not m or name == "stock_master.csv":
            continue
        lines.sort(key=lambda r: r["line_no"])
        head = [x for x in lines if x["line_no"] == 1]
        if not head:
            continue
        text = head[0]["line_text"]
        text = text[1:] if text.startswith("﻿") else text
        text = text[:-1] if text.endswith("\r") else text
        cols = [c.strip().upper().replace(" ", "_") for c in next(csv.reader([text]))] if text else [""]
        date_pos = next((cols.index(n) for n in date_names if n in cols), None)
        pos = {v: (cols.index(v.upper()) if v.upper() in cols else None) for v in values}
        missing = (["TRADE_DATE"] if date_pos is None else []) + [v.upper() for v in values if pos[v] is None and v != "volume"]
        if "volume" in values and pos["volume"] is None:
            missing.append("VOLUME")
        if missing:
            if skip_bad_headers:
                skipped.append((name, landed, missing))
                continue
            raise ValueError(f"{name} lacks {missing}")
        key = key_fn(m.group(1))
        for ln in lines:
            if ln["line_no"] <= 1:
                continue
            t = ln["line_text"]
            t = t[:-1] if t.endswith("\r") else t
            if t == "":
                continue
            fields = next(csv.reader([t]))

            def get(p):
                return fields[p] if p is not None and p < len(fields) else None

            parsed = {v: (_volume(get(pos[v])) if v == "volume" else _price(get(pos[v]))) for v in values}
            out.append((key, landed, ln["line_no"], _date(get(date_pos)), parsed, ln["line_text"]))
    return out, skipped


def clean(rows, kind):
    """Cleaned bars as ``{(key, date): (values..., daily_return_pct)}``."""
    if kind == "stock":
        typed, _ = typed_lines(rows, "stock_", lambda k: k, ["DATE"], ["open", "high", "low", "close", "volume"], False)
        values = ["open", "high", "low", "close", "volume"]
    else:
        typed, _ = typed_lines(rows, "index_", lambda k: k.replace("_", " "), ["DATE", "HISTORICALDATE"], ["open", "high", "low", "close"], True)
        values = ["open", "high", "low", "close"]
    best = {}
    for key, landed, line_no, date, parsed, _ in typed:
        if date is None or parsed["close"] is None or parsed["close"] <= 0:
            continue
        k = (key, date)
        if k not in best or (landed, line_no) > best[k][0]:
            best[k] = ((landed, line_no), parsed)
    by_key = defaultdict(list)
    for (key, date), (_, parsed) in best.items():
        by_key[key].append((date, parsed))
    out = {}
    for key, bars in by_key.items():
        bars.sort(key=lambda b: b[0])
        prev = None
        for date, parsed in bars:
            c = parsed["close"]
            ret = None
            if prev is not None:
                x = (Fraction(c) / Fraction(prev) - 1) * 100
                if abs(x) <= 50:
                    ret = half_away(x, 4)
            out[(key, date)] = tuple(parsed[v] for v in values) + (ret,)
            prev = c
    return out


def sector_risk_return(bars, listings):
    """Per sector: ``(n, avg4, ann2, sd4, annsd2, ratio2)`` from pooled non-NULL returns."""
    sector = {r["symbol"]: r["sector"] for r in listings}
    pooled = defaultdict(list)
    for (sym, _), vals in bars.items():
        if sym in sector and vals[-1] is not None:
            pooled[sector[sym]].append(vals[-1])
    out = {}
    for s, rs in pooled.items():
        n = len(rs)
        total = sum(Fraction(r) for r in rs)
        mean = total / n
        sd = statistics.stdev([float(r) for r in rs]) if n > 1 else None
        ann_sd = sd * 252**0.5 if sd is not None else None
        ratio = round(float(mean) * 252 / ann_sd, 2) if sd else None
        out[s] = (n, float(half_away(mean, 4)), float(half_away(mean * 252, 2)),
                  None if sd is None else round(sd, 4), None if sd is None else round(ann_sd, 2), ratio)
    return out


def range_drawdown(bars, start, end):
    per = defaultdict(list)
    for (name, date), vals in bars.items():
        if start <= date <= end:
            per[name].append((date, vals[3]))
    out = {}
    for name, xs in per.items():
        hi = max(c for _, c in xs)
        lo = min(c for _, c in xs)
        out[name] = (min(d for d, _ in xs), max(d for d, _ in xs), hi, lo, float(half_away((Fraction(lo) / Fraction(hi) - 1) * 100, 2)))
    return out


def true_drawdown_recovery(bars, start, end):
    per = defaultdict(list)
    for (name, date), vals in bars.items():
        per[name].append((date, vals[3]))
    out = {}
    for name, xs in per.items():
        xs.sort()
        rng = [(d, c) for d, c in xs if start <= d <= end]
        if not rng:
            continue
        peak, best = None, None
        for d, c in rng:
            peak = c if peak is None else max(peak, c)
            r = Fraction(c) / Fraction(peak)
            if best is None or r < best[0]:
                best = (r, d, c, peak)
        r, t_date, t_close, p_close = best
        peak_date = min(d for d, c in rng if c == p_close and d <= t_date)
        rec = None
        if t_close < p_close:
            rec = next((d for d, c in xs if d > t_date and c >= p_close), None)
        bars_n = None if rec is None else sum(1 for d, _ in xs if t_date < d <= rec)
        out[name] = (peak_date, p_close, t_date, float(half_away((r - 1) * 100, 2)), rec, bars_n)
    return out


def monthly_leaders_sum(bars, benchmark):
    sums = defaultdict(lambda: Decimal(0))
    for (name, date), vals in bars.items():
        if name == benchmark:
            continue
        k = (name, date.strftime("%Y-%m"))
        sums[k] += vals[-1] if vals[-1] is not None else Decimal(0)
    months = defaultdict(list)
    for (name, month), s in sums.items():
        months[month].append((-s, name))
    return {m: (min(v)[1], -min(v)[0]) for m, v in months.items()}
