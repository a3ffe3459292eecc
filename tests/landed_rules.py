"""Line-by-line Python statements of the landed-file rules, for checking the Spark jobs.

Slow and single-process on purpose: they read every line with Python's csv
module and apply the rules literally, so they share no code with the library.
"""

from __future__ import annotations

import csv
import datetime as dt
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

TIME = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")
NUMBER_CHARACTERS = set("0123456789+-.eE")


def strip_cr(line):
    return line[:-1] if line.endswith("\r") else line


def quoted(line, drop_trailing=True):
    line = strip_cr(line)
    fields = [f.strip(" ") for f in next(csv.reader([line]))] if line != "" else [""]
    if drop_trailing:
        while fields and fields[-1] == "":
            fields.pop()
    return fields


def plain(line):
    fields = strip_cr(line).split(",")
    while fields and fields[-1] == "":
        fields.pop()
    return fields


def parse_time(text):
    if text is None or not TIME.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def parse_money(text):
    if not text or not set(text) <= NUMBER_CHARACTERS:
        return None
    try:
        value = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < 10**16 else None


def exact(text):
    """The number itself, None for any other text."""
    if not text or not set(text) <= NUMBER_CHARACTERS:
        return None
    try:
        return Decimal(text)
    except InvalidOperation:
        return None


def cents(total):
    return total.quantize(Decimal("0.01"), ROUND_HALF_UP)


def get(fields, i):
    return fields[i - 1] if len(fields) >= i else None


def nonempty(v):
    return None if v == "" else v


def of_kind(lines, kind):
    return [r for r in lines if r["file_name"].startswith(f"landing/{kind}/")]


def activity_ingest(lines):
    out = []
    for r in of_kind(lines, "activity"):
        fs = quoted(r["line"])
        if fs and fs[0] == "LogID":
            continue
        ts = parse_time(get(fs, 5))
        issue = "field_count" if len(fs) != 5 else ("bad_timestamp" if ts is None else None)
        out.append((r["file_name"], r["line_no"], *[nonempty(get(fs, i)) for i in range(1, 5)], ts, issue))
    return out


def transactions_ingest(lines):
    out = []
    for r in of_kind(lines, "transactions"):
        fs = quoted(r["line"])
        if fs and fs[0] == "TransactionID":
            continue
        number = exact(get(fs, 6))
        rev = parse_money(get(fs, 6))
        if rev != number:
            rev = None
        ts = parse_time(get(fs, 7))
        q = get(fs, 5)
        qty = int(q) if q is not None and re.fullmatch(r"[+-]?\d{1,10}", q) and -2**31 <= int(q) < 2**31 else None
        issue = ("field_count" if len(fs) != 7 else "bad_revenue" if number is None
                 else "bad_timestamp" if ts is None else None)
        out.append((r["file_name"], r["line_no"], *[nonempty(get(fs, i)) for i in range(1, 5)],
                    qty, rev, ts, issue))
    return out


def catalog_lines(lines):
    out = []
    for r in sorted(of_kind(lines, "catalog"), key=lambda r: (r["file_name"], r["line_no"])):
        if r["line_no"] == 1:
            continue
        fs = quoted(r["line"], drop_trailing=False)
        if len(fs) < 4:
            continue
        out.append((fs[0], fs[1], fs[2], parse_money(fs[3])))
    return out


def catalog_ingest(lines):
    cur = {}
    for pid, name, cat, price in catalog_lines(lines):
        if pid != "":
            cur[pid] = (pid, name, cat, price)
    return list(cur.values())


def ingest_issue_counts(lines):
    c = Counter()
    for row in activity_ingest(lines):
        if row[-1]:
            c[("activity", row[-1])] += 1
    for row in transactions_ingest(lines):
        if row[-1]:
            c[("transactions", row[-1])] += 1
    return [(k, i, n) for (k, i), n in c.items()]


def user_lines(lines):
    c = Counter()
    for r in of_kind(lines, "activity"):
        fs = plain(r["line"])
        if (fs and fs[0] == "LogID") or len(fs) < 2:
            continue
        u = fs[1].strip(" ")
        if u:
            c[u] += 1
    return c


def engaged_users_job(lines, k=10):
    c = user_lines(lines)
    return sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:k]


def engagement_levels_job(lines, k=10):
    best = {}
    for u, n in user_lines(lines).items():
        if n not in best or u < best[n]:
            best[n] = u
    return [(best[n], n) for n in sorted(best, reverse=True)[:k]]


def product_conversion_job(lines):
    inter = Counter()
    for r in of_kind(lines, "activity"):
        fs = quoted(r["line"])
        if not fs or fs[0] == "LogID" or len(fs) < 4 or fs[3] == "":
            continue
        inter[fs[3]] += 1
    sales, rev, cat = Counter(), defaultdict(Decimal), {}
    for r in of_kind(lines, "transactions"):
        fs = quoted(r["line"])
        if not fs or fs[0] == "TransactionID" or len(fs) < 6 or fs[3] == "":
            continue
        money = exact(fs[5])
        if money is None:
            continue
        p = fs[3]
        sales[p] += 1
        rev[p] += money
        if fs[2] != "":
            ts = parse_time(get(fs, 7))
            key = (ts is not None, ts or dt.datetime.min, fs[2])
            if p not in cat or key > cat[p]:
                cat[p] = key
    out = []
    for p in set(inter) | set(sales):
        i, s = inter.get(p, 0), sales.get(p, 0)
        out.append((p, cat[p][2] if p in cat else None, i, s, s / i if i else 0.0, cents(rev.get(p, Decimal(0)))))
    return out


def category_conversion_job(lines):
    agg = defaultdict(lambda: [0, 0])
    for p, c, i, s, _, _ in product_conversion_job(lines):
        agg[c][0] += i
        agg[c][1] += s
    return [(c, i, s, s / i if i else 0.0) for c, (i, s) in agg.items()]


def hourly_job(lines):
    c = Counter()
    for r in of_kind(lines, "transactions"):
        fs = quoted(r["line"])
        if not fs or fs[0] == "TransactionID" or len(fs) != 7 or fs[2] == "":
            continue
        ts = parse_time(fs[6])
        if ts is not None:
            c[(fs[2], ts.hour)] += 1
    return [(cat, h, n) for (cat, h), n in c.items()]


def peak_hour_job(lines):
    best = {}
    for cat, h, n in hourly_job(lines):
        if cat not in best or (n, -h) > (best[cat][1], -best[cat][0]):
            best[cat] = (h, n)
    return [(c, h, n) for c, (h, n) in best.items()]


def top_products_job(lines, n=3):
    cur = {}
    for pid, name, cat, price in catalog_lines(lines):
        cur[pid] = (name, cat, price)
    tot = defaultdict(Decimal)
    for r in of_kind(lines, "transactions"):
        fs = quoted(r["line"], drop_trailing=False)
        if fs[0] == "TransactionID" or len(fs) < 6:
            continue
        money = exact(fs[5])
        if money is not None:
            tot[fs[3]] += money
    by_cat = defaultdict(list)
    for p, t in tot.items():
        if p in cur and cur[p][1] not in ("", None):
            by_cat[cur[p][1]].append((t, p))
    out = []
    for cat, items in by_cat.items():
        items.sort(key=lambda tp: (-tp[0], tp[1]))
        for rank, (t, p) in enumerate(items[:n], 1):
            out.append((cat, p, cur[p][0], cents(t), cur[p][2], rank))
    return out


def unreadable_revenue_lines(lines):
    n = 0
    for r in of_kind(lines, "transactions"):
        fs = quoted(r["line"])
        if fs and fs[0] != "TransactionID" and len(fs) >= 6 and exact(fs[5]) is None:
            n += 1
    return n


def unparsable_transaction_lines(lines):
    n = 0
    for r in of_kind(lines, "transactions"):
        fs = quoted(r["line"], drop_trailing=False)
        if fs[0] == "TransactionID":
            continue
        if len(fs) < 6 or exact(fs[5]) is None:
            n += 1
    return n
