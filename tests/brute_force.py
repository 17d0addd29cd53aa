"""A plain-Python, row-by-row version of the catalogue pipeline, used only to check the Spark jobs.

It reads the landed Parquet tables with pandas and follows the documented
rules directly with the ``json`` and ``re`` modules.
"""

import datetime as dt
import json
import math
import os
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
WS_RUN = re.compile("[" + re.escape(WS) + "]+")
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def load(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def _ts(value):
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return None
    stamp = pd.Timestamp(value)
    if stamp.tzinfo is not None:
        stamp = stamp.tz_convert("UTC").tz_localize(None)
    return stamp.to_pydatetime()


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _bool(v):
    return v if isinstance(v, bool) else None


def _none(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def loads(text):
    if text is None:
        return False, None
    try:
        return True, json.loads(text)
    except (ValueError, TypeError):
        return False, None


# ------------------------------------------------------------------ app list and details


def valid_apps(folder):
    best = {}
    for r in load(folder, "app_envelopes").itertuples():
        ok, page = loads(r.body)
        apps = page.get("applist", {}).get("apps") if ok and isinstance(page, dict) and isinstance(page.get("applist"), dict) else None
        if not isinstance(apps, list):
            continue
        for pos, app in enumerate(apps):
            if not isinstance(app, dict):
                continue
            appid, name = _int(app.get("appid")), _text(app.get("name"))
            if appid is None or name is None or name == "":
                continue
            key = (_ts(r.fetched_at), r.envelope_id, pos)
            if appid not in best or key < best[appid][0]:
                best[appid] = (key, name)
    return {appid: name for appid, (_, name) in best.items()}


def resolved(folder):
    best = {}
    for r in load(folder, "detail_responses").itertuples():
        status = _none(r.http_status)
        if not 1 <= r.attempt <= 3 or (status == 429 and r.attempt != 3):
            continue
        key = (_ts(r.landed_at), r.response_id)
        if r.appid not in best or key < best[r.appid][0]:
            best[r.appid] = (key, status, r.body)
    return {appid: (key[0], status, body) for appid, (key, status, body) in best.items()}


def classify(appid, status, body):
    if status is None:
        return "Network error", None
    status = int(status)
    if status == 429:
        return "Too Many Requests - Skipped", None
    if status != 200:
        return f"HTTP {status}", None
    ok, doc = loads(body)
    if not ok:
        return "Network error", None
    if not isinstance(doc, dict) or str(appid) not in doc:
        return "No valid data", None
    entry = doc[str(appid)]
    if not (isinstance(entry, dict) and entry.get("success") is True):
        return "Invalid App ID", None
    data = entry.get("data")
    if not isinstance(data, dict):
        return "No valid data", None
    kind = data.get("type")
    if kind != "game":
        return f"Not a game (Type: {'None' if kind is None else _text(kind)} )", data
    return "Success", data


def detail_run(folder):
    """(new ledger rows, stored games) of one collection run against the earlier ledger."""
    listed = valid_apps(folder)
    prior = set(load(folder, "prior_ledger").appid)
    ledger, stored = [], []
    for appid, (landed, status, body) in resolved(folder).items():
        if appid not in listed or appid in prior:
            continue
        verdict, data = classify(appid, status, body)
        name = (_text(data.get("name")) or "") if verdict == "Success" else ""
        ledger.append((appid, name, verdict))
        if verdict == "Success":
            stored.append((appid, _int(data.get("steam_appid")), landed, data))
    return ledger, stored


# ------------------------------------------------------------------ documents


def _struct(v, fields):
    if not isinstance(v, dict):
        return None
    return {name: conv(v.get(name)) for name, conv in fields.items()}


def _array(v, conv):
    return [conv(x) for x in v] if isinstance(v, list) else None


def _genre_id(v):
    if _int(v) is not None:
        return str(v)
    return v if isinstance(v, str) else None


def _studio(v):
    return "N/A" if v is None else ", ".join(x for x in v if x is not None)


def prune(data):
    return {
        "steam_appid": _int(data.get("steam_appid")),
        "type": _text(data.get("type")),
        "name": _text(data.get("name")),
        "about_the_game": _text(data.get("about_the_game")),
        "is_free": _bool(data.get("is_free")),
        "supported_languages": _text(data.get("supported_languages")),
        "developers": _array(data.get("developers"), _text),
        "publishers": _array(data.get("publishers"), _text),
        "price_overview": _struct(data.get("price_overview"), {"currency": _text, "discount_percent": _int, "initial": _int, "final": _int}),
        "categories": _array(data.get("categories"), lambda c: _struct(c, {"id": _int, "description": _text})),
        "genres": _array(data.get("genres"), lambda g: _struct(g, {"id": _genre_id, "description": _text})),
        "recommendations": _struct(data.get("recommendations"), {"total": _int}),
        "release_date": _struct(data.get("release_date"), {"coming_soon": _bool, "date": _text}),
        "ratings": _struct(data.get("ratings"), {
            "esrb": lambda e: _struct(e, {"rating": _text, "descriptors": _text}),
            "pegi": lambda p: _struct(p, {"rating": _text}),
        }),
    }


def parse_languages(markup):
    if markup is None or markup == "":
        return [], []
    audio = sorted(set(re.findall(r"<strong>([^\n]*?)</strong>", markup)))
    pieces = [p.strip(WS) for p in re.sub(r"<[^>\n]*>", "", markup).split(",")]
    return audio, sorted(p for p in pieces if p not in audio)


def games(folder):
    """Deduplicated games (type exactly 'game'): steam_appid -> pruned document."""
    _, stored = detail_run(folder)
    arrival = sorted(stored, key=lambda s: (s[2], s[0]))
    first = {}
    for appid, _doc_appid, _landed, data in arrival:
        doc = prune(data)
        if doc["steam_appid"] is not None and doc["steam_appid"] not in first:
            first[doc["steam_appid"]] = doc
    return {k: v for k, v in first.items() if v["type"] == "game"}


def store_date(text):
    if text is None:
        return None
    m = re.fullmatch(r"([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4})", WS_RUN.sub(" ", text))
    if not m or m.group(1).lower() not in MONTHS:
        return None
    try:
        return dt.date(int(m.group(3)), MONTHS.index(m.group(1).lower()) + 1, int(m.group(2)))
    except ValueError:
        return None


def overall_info(g):
    out = []
    for sid, d in g.items():
        rd = d["release_date"] or {}
        out.append((sid, d["type"], d["name"] if d["name"] is not None else "N/A", store_date(rd.get("date")),
                    bool(rd.get("coming_soon")) if rd.get("coming_soon") is not None else False,
                    d["about_the_game"] if d["about_the_game"] is not None else "N/A", _studio(d["developers"]), _studio(d["publishers"])))
    return out


def pricing_info(g):
    out = []
    for sid, d in g.items():
        p = d["price_overview"] or {}
        out.append((sid, d["is_free"] if d["is_free"] is not None else False, p.get("currency") if p.get("currency") is not None else "N/A",
                    p.get("discount_percent") if p.get("discount_percent") is not None else 0, p.get("initial"), p.get("final")))
    return out


def gametype_info(g):
    out = []
    for sid, d in g.items():
        cats, genres = d["categories"], d["genres"]
        if not cats or not genres:
            continue
        last = genres[-1]
        if last is None or last["id"] in (None, "", "0"):
            continue
        total = (d["recommendations"] or {}).get("total")
        for pos, c in enumerate(cats):
            if c is None or c["id"] in (None, 0):
                continue
            gid = int(last["id"]) if re.fullmatch(r"\s*[+-]?[0-9]+\s*", last["id"]) else None
            out.append((sid, pos, c["id"], c["description"], gid, last["description"], total))
    return out


def language_info(g):
    return [(sid, pos, lang) for sid, d in g.items() for pos, lang in enumerate(parse_languages(d["supported_languages"])[1])]


def content_info(g):
    out = []
    for sid, d in g.items():
        r = d["ratings"] or {}
        esrb, pegi = r.get("esrb") or {}, r.get("pegi") or {}
        out.append((sid, esrb.get("rating"), esrb.get("descriptors"), pegi.get("rating")))
    return out


# ------------------------------------------------------------------ statistics and report tables


def _count(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", v):
        return int(v)
    return None


def stats_rows(folder):
    _, stored = detail_run(folder)
    wanted = {doc_appid for _, doc_appid, _, _ in stored if doc_appid is not None}
    best = {}
    for r in load(folder, "stats_responses").itertuples():
        ok, body = loads(r.body)
        if _none(r.http_status) != 200 or not ok or not isinstance(body, dict) or not body or r.steam_appid not in wanted:
            continue
        key = (_ts(r.fetched_at), r.response_id)
        if r.steam_appid not in best or key < best[r.steam_appid][0]:
            best[r.steam_appid] = (key, body)
    out = {}
    for sid, (_, b) in best.items():
        tags = b.get("tags")
        if isinstance(tags, list) and not tags:
            tags = {}
        elif isinstance(tags, dict):
            tags = {k: _count(v) for k, v in tags.items()}
        else:
            tags = None
        owners = b.get("owners") if isinstance(b.get("owners"), str) else None
        out[sid] = {"positive": _count(b.get("positive")), "negative": _count(b.get("negative")), "owners": owners,
                    "median_forever": _count(b.get("median_forever")), "median_2weeks": _count(b.get("median_2weeks")),
                    "ccu": _count(b.get("ccu")), "tags": tags}
    return out


def owners_mid(text):
    if text is None:
        return None
    s = re.sub(r"[,\s]", "", text)
    m = re.fullmatch(r"([+-]?[0-9]+)\.\.([+-]?[0-9]+)", s)
    if m:
        return (int(m.group(1)) + int(m.group(2))) // 2
    return int(s) if re.fullmatch(r"[+-]?[0-9]+", s) else None


def overall(folder):
    g = games(folder)
    st = stats_rows(folder)
    rates = {r.currency: Decimal(str(r.rate)) for r in load(folder, "currency_rates").itertuples()}
    info = {r[0]: r for r in overall_info(g)}
    out = []
    for sid, is_free, currency, _disc, _init, final in pricing_info(g):
        if currency in rates and final is not None and final > 0:
            final = int((Decimal(final) * rates[currency]).quantize(Decimal(1), rounding=ROUND_HALF_UP))
            currency = "USD"
        s = st.get(sid, {})
        pos, neg = s.get("positive"), s.get("negative")
        ratio = pos / (pos + neg) if pos is not None and neg is not None and pos + neg != 0 else None
        owners = owners_mid(s.get("owners"))
        price_usd = final / 100.0 if final is not None else None
        revenue = price_usd * owners if price_usd is not None and owners is not None else None
        i = info[sid]
        out.append((sid, i[2], i[3], i[4], is_free, currency, final, owners, pos, neg, ratio, price_usd, revenue))
    return out


def tags_table(folder):
    out = []
    for sid, s in stats_rows(folder).items():
        if not s["tags"]:
            out.append((sid, None, None))
        else:
            out.extend((sid, t, v) for t, v in s["tags"].items())
    return out


def languages_table(folder, remap=False):
    aliases = dict(zip(load(folder, "language_aliases").alias, load(folder, "language_aliases").language))
    out = []
    for sid, pos, entry in language_info(games(folder)):
        for piece, line in enumerate(entry.split("\n")):
            lang = line.strip(WS)
            out.append((sid, pos, piece, aliases.get(lang, lang) if remap else lang))
    return out


TITLE_STOP = {"The", "-", "Playtest", "A", "&", "Of", ":", "Collector's", "To", "In", "Edition", "I"}


def title_word_counts(folder):
    c = Counter()
    for row in overall(folder):
        if row[1] is not None:
            c.update(w for w in WS_RUN.split(row[1]) if w and w not in TITLE_STOP)
    return c


def tag_frequency(folder):
    return Counter(t for _, t, _ in tags_table(folder) if t is not None)


def released_languages(folder, exclude=()):
    rel = {r[0]: r[2].year for r in overall(folder)
           if r[3] is False and r[2] is not None and dt.date(2010, 1, 1) <= r[2] < dt.date(2025, 1, 1)}
    return [(sid, pos, piece, rel[sid], lang) for sid, pos, piece, lang in languages_table(folder, remap=True)
            if sid in rel and lang not in exclude]


def language_year_counts(folder, exclude=()):
    c = Counter((year, lang) for _, _, _, year, lang in released_languages(folder, exclude) if lang is not None)
    return [(y, lang, n) for (y, lang), n in c.items()]


def top_uncommon(folder, k=15):
    common = ["English", "French", "Italian", "German", "Spanish - Spain", "Spanish - Latin America"]
    per = defaultdict(list)
    for y, lang, n in language_year_counts(folder, common):
        per[lang].append((y, n))
    ranked = sorted(per.items(), key=lambda kv: (-len(kv[1]), min(y for y, _ in kv[1]), kv[0]))[:k]
    return [(i + 1, lang, len(v), min(y for y, _ in v), sum(n for _, n in v)) for i, (lang, v) in enumerate(ranked)]


def cloud_weights(texts, stopwords=(), max_terms=200):
    import regex

    stop = {s.lower() for s in stopwords}
    counts = Counter()
    for text in texts:
        if text is None:
            continue
        for tok in regex.findall(r"[\p{L}\p{Nd}_][\p{L}\p{Nd}_']+", text):
            if tok.lower().endswith("'s"):
                tok = tok[:-2]
            if regex.fullmatch(r"\p{Nd}+", tok):
                continue
            tok = tok.lower()
            if tok not in stop:
                counts[tok] += 1
    merged = Counter()
    for term, n in counts.items():
        if term.endswith("s") and not term.endswith("ss") and term[:-1] in counts:
            merged[term[:-1]] += n
        else:
            merged[term] += n
    top = sorted(merged.items(), key=lambda kv: (-kv[1], kv[0]))[:max_terms]
    best = top[0][1] if top else 1
    return [(t, n, n / best) for t, n in top]


def tag_texts(folder):
    return [t for _, t, _ in tags_table(folder) if t is not None]


def title_texts(folder):
    return [r[1] for r in overall(folder)]


def collection(folder):
    """(appid, steam_appid, ingest_seq, chunk) of stored documents numbered by (landed_at, appid)."""
    _, stored = detail_run(folder)
    arrival = sorted(stored, key=lambda s: (s[2], s[0]))
    return [(appid, _int(data.get("steam_appid")), i, i // 1000) for i, (appid, _d, _l, data) in enumerate(arrival)]


def duplicate_groups(folder):
    seqs = defaultdict(list)
    for _appid, sid, seq, _chunk in collection(folder):
        if sid is not None:
            seqs[sid].append(seq)
    return [(sid, len(v), sorted(v), len(v) - 1) for sid, v in seqs.items() if len(v) > 1]


def parsed_languages(folder):
    _, stored = detail_run(folder)
    return [(appid, *parse_languages(prune(data)["supported_languages"])) for appid, _d, _l, data in stored]


def gametype_all(g):
    out = []
    for sid, d in g.items():
        cats, genres = d["categories"], d["genres"]
        if not cats or not genres:
            continue
        total = (d["recommendations"] or {}).get("total")
        for cpos, c in enumerate(cats):
            if c is None or c["id"] in (None, 0):
                continue
            for gpos, ge in enumerate(genres):
                if ge is None or ge["id"] in (None, "", "0"):
                    continue
                gid = int(ge["id"]) if re.fullmatch(r"\s*[+-]?[0-9]+\s*", ge["id"]) else None
                out.append((sid, cpos, c["id"], c["description"], gid, ge["description"], total, gpos))
    return out


def invalid_languages(folder):
    valid = set(load(folder, "language_names").language)
    return [r for r in languages_table(folder) if r[3] is not None and r[3] not in valid]


# ------------------------------------------------------------------ every response that returned a game


def answers(folder):
    """response_id -> (steam_appid, requested_at, landed_at, pruned document), whatever the attempt."""
    found = {}
    for r in load(folder, "detail_responses").itertuples():
        verdict, data = classify(r.appid, _none(r.http_status), r.body)
        if verdict == "Success" and _int(data.get("steam_appid")) is not None:
            found[r.response_id] = (_int(data["steam_appid"]), _ts(r.requested_at), _ts(r.landed_at), prune(data))
    return found


def in_cents(folder, currency, price):
    """Currency and price after conversion with the exact rate, rounded half away from zero."""
    rates = dict(zip(*load(folder, "currency_rates")[["currency", "rate"]].to_numpy().T))
    if price is None or price <= 0 or currency not in rates:
        return currency, price
    return "USD", int((Decimal(price) * Decimal(rates[currency])).quantize(Decimal(1), ROUND_HALF_UP))
