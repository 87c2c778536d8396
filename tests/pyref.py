"""Plain-Python versions of the jobs, used as brute-force references in tests.

They follow the stated rules record by record with the standard library, on
small tables loaded into memory, so that the Spark jobs can be compared with
an independent implementation.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict

FIELDS = ("url", "title", "author", "description", "scraped_at", "source")
RECORD = FIELDS + ("body",)
REQUIRED = ("url", "title", "author")
CRITICAL = ("description", "scraped_at", "source")


def parse(payload):
    """(kind, doc) as Python's json module sees the payload."""
    try:
        doc = json.loads(payload)
    except Exception:
        return "malformed", None
    if isinstance(doc, dict):
        return ("envelope" if "articles" in doc else "header_only"), doc
    if isinstance(doc, list):
        return "list", doc
    return "malformed", None


def records_of(kind, doc):
    if kind == "envelope":
        recs = doc.get("articles")
        return recs if isinstance(recs, list) else None
    if kind == "list":
        return doc
    return None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def read_envelopes(files):
    out = {}
    for f in files:
        kind, doc = parse(f["payload"])
        recs = records_of(kind, doc)
        obj = kind in ("envelope", "header_only")
        count = doc.get("articles_count") if obj else None
        out[f["file_path"]] = {
            "kind": kind,
            "session_id": as_text(doc.get("session_id")) if obj else None,
            "timestamp": as_text(doc.get("timestamp")) if obj else None,
            "articles_count": int(count) if isinstance(count, (int, float)) and not isinstance(count, bool) else None,
            "has_count": bool(obj and "articles_count" in doc),
            "n_records": len(recs) if recs is not None else None,
            "records": recs,
        }
    return out


def keys_of(recs):
    ks = set()
    for r in recs or []:
        ks.update(r.keys())
    return ks


def rejection(info):
    kind, recs = info["kind"], info["records"]
    if kind == "malformed":
        return "malformed", []
    if kind == "header_only":
        return "no_articles", []
    if not recs:
        return "empty", []
    ks = keys_of(recs)
    miss = [f for f in REQUIRED if f not in ks]
    if miss:
        return "missing_required", miss
    miss = [f for f in CRITICAL if f not in ks]
    if miss:
        return "missing_critical", miss
    return None, []


def py_len(s):
    return None if s is None else len(s)


def py_words(s):
    return None if s is None else len(s.split())


def load_rows(files, sites):
    """Rows of the full load, keyed by (file_path, pos)."""
    env = read_envelopes(files)
    out = {}
    for path, info in env.items():
        reason, _ = rejection(info)
        if reason:
            continue
        name = path.rsplit("/", 1)[-1]
        site_src = None
        for s in sites:
            if name.startswith(s["session_prefix"]):
                site_src = s["source_name"]
        ks = keys_of(info["records"])
        for i, r in enumerate(info["records"], start=1):
            row = {f: as_text(r.get(f)) for f in RECORD}
            for f in ("url", "title", "author", "description"):
                if f in ks and row[f] is None:
                    row[f] = ""
            if "source" in ks and row["source"] is None:
                row["source"] = site_src
            row.update(
                title_length=py_len(row["title"]),
                body_length=py_len(row["body"]),
                title_word_count=py_words(row["title"]),
                body_word_count=py_words(row["body"]),
                session_id=info["session_id"],
                timestamp=info["timestamp"],
                articles_count=info["articles_count"],
            )
            out[(path, i)] = row
    return out


def canonical(url):
    return None if url is None else url.split("#", 1)[0]


def jaccard_pairs(stories, threshold=0.8):
    """All pairs by brute force: (a, b) -> jaccard over letter/digit token sets."""
    import regex

    sets = {}
    for key, title in stories:
        toks = set(regex.findall(r"[\p{L}\p{N}]+", (title or "").lower()))
        if toks:
            sets[key] = toks
    keys = sorted(sets)
    out = {}
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            inter = len(sets[a] & sets[b])
            union = len(sets[a] | sets[b])
            if inter * 5 >= union * 4:
                out[(a, b)] = inter / union
    return out


def components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    out = {}
    for members in groups.values():
        cid = min(members)
        for m in members:
            out[m] = (cid, len(members))
    return out


def quantile_rank(n, q):
    return math.ceil(q * n)



def crawl_pipeline(listing, story, crawls, sites):
    """Crawl links, enriched links and envelopes by a plain loop over each crawl."""
    from articleflow.functions.html import page_anchors, page_metas

    site = {s["site_id"]: s for s in sites}
    pages = {}
    for row in listing:
        if row["html"] is not None:
            pages[(row["crawl_id"], row["page_rank"])] = row
    meta = {}
    for f in story:
        if f["status"] == 200 and f["html"] is not None:
            meta[f["fetch_id"]] = (f, page_meta(page_metas(f["html"])))
    links, envs = {}, {}
    for c in crawls:
        s = site.get(c["site_id"])
        marker = s["url_marker"] if s else None
        kept, seen = [], set()
        home = 0
        for rank in (0, 1):
            if rank == 1 and home >= c["min_articles"]:
                break
            page = pages.get((c["crawl_id"], rank))
            if page is None:
                continue
            anchors = [a for a in page_anchors(page["html"], page["page_url"]) if a[1] is not None]
            anchors.sort(key=lambda a: (a[1], a[0]))
            for dom_pos, sel, href, url, text in anchors:
                if marker is None or url is None or marker not in url or len(text) <= 5 or url in seen:
                    continue
                seen.add(url)
                kept.append((url, text[:200], rank, sel, dom_pos))
            if rank == 0:
                home = len(kept)
        links[c["crawl_id"]] = kept
        arts = []
        limit = max(c["max_fetch"], c["min_articles"])
        for pos, (url, title, *_rest) in enumerate(kept, start=1):
            if pos > limit:
                break
            author, desc, when, fid = "By Unknown", "", c["started_at"], None
            if pos <= c["max_fetch"]:
                best = None
                for f, (a, d) in meta.values():
                    if f["crawl_id"] == c["crawl_id"] and canonical(f["url"]) == canonical(url):
                        k = (f["fetched_at"], f["fetch_id"])
                        if best is None or k > best[0]:
                            best = (k, f, a, d)
                if best:
                    _, f, author, desc = best
                    when, fid = f["fetched_at"], f["fetch_id"]
            arts.append(dict(url=url, title=title, author=author, description=desc,
                             scraped_at=when.isoformat(), source=s["source_name"] if s else None, fetch_id=fid))
        ts = c["finished_at"] or c["started_at"]
        envs[c["crawl_id"]] = dict(session_id=c["session_id"], timestamp=ts.isoformat(), articles=arts)
    return links, envs


def page_meta(metas):
    """(author, description) from a page's meta tags."""
    tag = next((m for m in metas if m[0] == "author"), None)
    if tag is None:
        tag = next((m for m in metas if m[1] == "article:author"), None)
    content = tag[2] if tag else None
    author = "By " + content.strip() if content else "By Unknown"
    desc = next((m[2] for m in metas if m[0] == "description"), None)
    return author, desc if desc is not None else ""
