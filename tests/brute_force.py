"""Straightforward single-machine versions of the record and metadata jobs.

They follow the job descriptions line by line with Python's ``json`` and
``re`` on small tables, so the Spark jobs can be checked against them.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

ALT = ["Also known as", "Arabic", "Cantonese", "Chinese", "French", "Hangul", "Hebrew", "Hepburn", "Japanese",
       "Literally", "Mandarin", "McCune–Reischauer", "Original title", "Polish", "Revised Romanization",
       "Romanized", "Russian", "Simplified", "Traditional", "Yiddish"]
MERGED = {
    "director": ["Directed by", "Director"],
    "writers": ["Written by", "Story by", "Screenplay by", "Screen story by", "Adaptation by", "Writer(s)"],
    "producers": ["Producer", "Produced by", "Producer(s)"],
    "composers": ["Theme music composer", "Music by", "Composer(s)"],
    "editors": ["Edited by", "Editor(s)"],
    "distributor": ["Distributed by", "Distributor"],
    "country": ["Country of origin", "Country"],
    "running_time_text": ["Length", "Running time"],
    "release_date_text": ["Released", "Release Date", "Original release", "Release date"],
    "production_company": ["Productioncompany ", "Productioncompanies ", "Production company(s)"],
}
MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
FORM_A = r"\$\s*\d+\.?\d*\s*[mb]illi?on"
FORM_B = r"\$\s*\d{1,3}(?:[,.]\d{3})+(?!\s[mb]illion)"
D1 = rf"(?:{MONTHS})\s[123]\d,\s\d{{4}}"
D2 = r"\d{4}.[01]\d.[123]\d"
D3 = rf"(?:{MONTHS})\s\d{{4}}"
D4 = r"\d{4}"
DURATION = r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m"
ABSENT = object()


def read_rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def records(tables_dir: str) -> list[tuple[int, str, dict]]:
    return [(r["ordinal"], r["record"], json.loads(r["record"])) for r in read_rows(tables_dir, "wiki_film_records")]


def compact(v) -> str:
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def field_text(v):
    if v is ABSENT or v is None:
        return None
    return v if isinstance(v, str) else compact(v)


def joined(v):
    if isinstance(v, str):
        return v
    if isinstance(v, list) and all(isinstance(e, str) for e in v):
        return " ".join(v)
    return None


def first_present(rec: dict, keys):
    for k in keys:
        if k in rec:
            return rec[k]
    return ABSENT


def is_film(rec: dict) -> bool:
    return "imdb_link" in rec and ("Director" in rec or "Directed by" in rec) and "No. of episodes" not in rec


def imdb_id(rec: dict):
    link = rec.get("imdb_link")
    if not isinstance(link, str):
        return None
    m = re.search(r"tt[0-9]{7}", link)
    return m.group(0) if m else None


def money(text):
    if text is None:
        return None
    m = re.search(f"({FORM_A})|({FORM_B})", text, flags=re.IGNORECASE)
    if not m:
        return None
    if m.group(1):
        digits = re.sub(r"[^\d.]", "", m.group(1))
        try:
            n = float(digits)
        except ValueError:
            return None
        return n * (10**6 if "mill" in m.group(1).lower() else 10**9)
    try:
        return float(re.sub(r"[$,\s]", "", m.group(2)))
    except ValueError:
        return None


def prep_box(text):
    return None if text is None else re.sub(r"\$.*[-—–](?![a-z])", "$", text)


def prep_budget(text):
    return None if text is None else re.sub(r"\[\d+\]\s*", "", prep_box(text))


def date(text):
    if text is None:
        return None
    m = re.search(f"({D1})|({D2})|({D3})|({D4})", text)
    if not m:
        return None
    s = m.group(0)
    try:
        if m.group(1):
            mon, day, year = re.match(r"(\w+)\s(\d+),\s(\d{4})", s).groups()
            return dt.date(int(year), MONTHS.split("|").index(mon) + 1, int(day))
        if m.group(2):
            return dt.date(int(s[0:4]), int(s[5:7]), int(s[8:10]))
        if m.group(3):
            mon, year = re.match(r"(\w+)\s(\d{4})", s).groups()
            return dt.date(int(year), MONTHS.split("|").index(mon) + 1, 1)
        return dt.date(int(s), 1, 1)
    except ValueError:
        return None


def minutes(text):
    if text is None:
        return None
    m = re.search(DURATION, text)
    if not m:
        return 0.0

    def num(g):
        try:
            return float(g)
        except (TypeError, ValueError):
            return 0.0

    h, mi, only = (num(g) for g in m.groups())
    return h * 60 + mi if only == 0 else only


def dedup(tables_dir: str):
    films = [(o, r, rec) for o, r, rec in records(tables_dir) if is_film(rec)]
    best = {}
    for o, r, rec in films:
        k = imdb_id(rec)
        if k not in best or o < best[k][0]:
            best[k] = (o, r, rec)
    return [(o, k, r, rec) for k, (o, r, rec) in best.items()]


def clean_wiki(tables_dir: str) -> list[tuple]:
    out = []
    for o, k, _, rec in dedup(tables_dir):
        alt = {a: rec[a] for a in ALT if a in rec}
        box = joined(rec.get("Box office"))
        bud = joined(rec.get("Budget"))
        rel = first_present(rec, MERGED["release_date_text"])
        run = first_present(rec, MERGED["running_time_text"])
        rel_t = joined(rel) if rel is not ABSENT else None
        run_t = joined(run) if run is not ABSENT else None
        out.append((
            o, k, field_text(rec.get("url", ABSENT)), field_text(rec.get("title", ABSENT)),
            field_text(rec.get("imdb_link", ABSENT)),
            field_text(first_present(rec, MERGED["director"])), field_text(first_present(rec, MERGED["writers"])),
            field_text(first_present(rec, MERGED["producers"])), field_text(rec.get("Starring", ABSENT)),
            field_text(first_present(rec, MERGED["composers"])), field_text(rec.get("Cinematography", ABSENT)),
            field_text(first_present(rec, MERGED["editors"])),
            field_text(first_present(rec, MERGED["production_company"])),
            field_text(first_present(rec, MERGED["distributor"])), field_text(first_present(rec, MERGED["country"])),
            field_text(rec.get("Language", ABSENT)), field_text(rec.get("Based on", ABSENT)),
            compact(alt) if alt else None,
            money(prep_box(box)), money(prep_budget(bud)), date(rel_t), minutes(run_t),
        ))
    return out


def convert(text, target):
    if text is None or text == "":
        return None
    t = text.strip(" ")
    if target == "bigint":
        if re.fullmatch(r"[+-]?[0-9]+", t) and -(2**63) <= int(t) < 2**63:
            return int(t)
        return None
    if target == "double":
        return float(t) if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t) else None
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        try:
            return dt.date(int(t[:4]), int(t[5:7]), int(t[8:]))
        except ValueError:
            return None
    return None


def clean_metadata(tables_dir: str) -> list[dict]:
    out = []
    for r in read_rows(tables_dir, "film_metadata"):
        if r["adult"] != "False":
            continue
        r = dict(r)
        del r["adult"]
        r["video"] = r["video"] == "True"
        for c, t in (("id", "bigint"), ("budget", "bigint"), ("popularity", "double"), ("release_date", "date")):
            r[c] = convert(r[c], t)
        out.append(r)
    return out


def build_movies(tables_dir: str) -> list[tuple]:
    cols = ["ordinal", "imdb_id", "url", "title", "imdb_link", "director", "writers", "producers", "starring",
            "composers", "cinematography", "editors", "production_company", "distributor", "country", "language",
            "based_on", "alt_titles", "box_office", "budget", "release_date", "running_time"]
    wiki = [dict(zip(cols, row)) for row in clean_wiki(tables_dir)]
    meta = clean_metadata(tables_dir)
    out = []
    for w in wiki:
        for m in meta:
            if w["imdb_id"] is None or w["imdb_id"] != m["imdb_id"]:
                continue

            def fill(mv, wv):
                return wv if mv == 0 else (None if mv is None else float(mv))

            out.append((
                m["imdb_id"], m["id"], m["title"], m["original_title"], m["tagline"], m["belongs_to_collection"],
                w["url"], w["imdb_link"], fill(m["runtime"], w["running_time"]), fill(m["budget"], w["budget"]),
                fill(m["revenue"], w["box_office"]), m["release_date"], m["popularity"], m["vote_average"],
                m["vote_count"], m["genres"], m["original_language"], m["overview"], m["spoken_languages"],
                w["country"], m["production_companies"], m["production_countries"], w["distributor"],
                w["producers"], w["director"], w["starring"], w["cinematography"], w["editors"], w["writers"],
                w["composers"], w["based_on"],
            ))
    return out
