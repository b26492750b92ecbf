"""Row-at-a-time Python versions of the request rules, written
independently of the Spark code (standard-library URL, address and UUID
handling), used to check the Spark jobs on small tables."""

from __future__ import annotations

import ipaddress
import re
import urllib.parse
from datetime import timedelta

CONTROL = re.compile(r"[\x00-\x1f\x7f]")
BAD_PERCENT = re.compile(r"%(?![0-9A-Fa-f]{2})")
UUID_FORMS = [
    re.compile(r"[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}"),
    re.compile(r"[0-9A-Fa-f]{32}"),
    re.compile(r"\{[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}\}"),
    re.compile(r"\{[0-9A-Fa-f]{32}\}"),
]
LOCAL = ["http://localhost", "http://0.0.0.0"]


def blank(v):
    return "" if v is None else v


def split_url(text):
    """(ok, origin, host, path) for a page URL."""
    text = blank(text)
    if CONTROL.search(text):
        return False, None, None, None
    parts = urllib.parse.urlsplit(text)
    netloc, path, fragment = parts.netloc, parts.path, parts.fragment
    if BAD_PERCENT.search(netloc + path + ("#" + fragment if "#" in text else "")):
        return False, None, None, None
    host = netloc.rsplit("@", 1)[-1]
    if host.startswith("["):
        rest = host[host.find("]") + 1:]
        if rest and not re.fullmatch(r":[0-9]*", rest):
            return False, None, None, None
    elif ":" in host and not re.fullmatch(r"[0-9]*", host.rsplit(":", 1)[1]):
        return False, None, None, None
    try:
        decoded = urllib.parse.unquote_to_bytes(path).decode("utf-8")
    except UnicodeDecodeError:
        return False, None, None, None
    return True, parts.scheme.lower() + "://" + host, host, decoded


def trim(s):
    return s.strip(" \t\n\r\x0b\x0c\u0085   　")


def client_ip(h):
    first = trim(blank(h["x_forwarded_for"]).split(",")[0])
    if first:
        return first
    real = trim(blank(h["x_real_ip"]))
    if real:
        return real
    if blank(h["x_appengine_addr"]):
        return h["x_appengine_addr"]
    peer = trim(blank(h["remote_addr"]))
    m = re.fullmatch(r"\[([^\[\]]*)\]:([^:\[\]]*)", peer) or re.fullmatch(r"([^:\[\]]*):([^:\[\]]*)", peer)
    return m.group(1) if m else "unknown"


def canonical(ip):
    if ip is None or "%" in ip or "/" in ip:
        return None
    try:
        a = ipaddress.ip_address(ip)
    except ValueError:
        return None
    if isinstance(a, ipaddress.IPv6Address) and a.ipv4_mapped is not None:
        return f"::ffff:{a.ipv4_mapped}"
    return a.compressed


def visitor(cookie):
    """(visitor_id or None for new, is_new, valid)."""
    cookie = blank(cookie)
    if cookie == "":
        return None, True, True
    if any(f.fullmatch(cookie) for f in UUID_FORMS):
        d = re.sub(r"[{}\-]", "", cookie).lower()
        return f"{d[:8]}-{d[8:12]}-{d[12:16]}-{d[16:20]}-{d[20:]}", False, True
    return None, False, False


def patterns(sources, deployment, kind):
    out = set()
    for s in sources:
        if s["deployment"] != deployment:
            continue
        out |= {p for p in (s["domain"] if kind == "domain" else s["github"]) or [] if p is not None}
        if kind == "domain" and not s["production"]:
            out |= set(LOCAL)
    return out


def repo_status(repo, at, checks):
    """(status, url) from the latest check at or before ``at``; among checks
    at one instant the lowest status, then the smallest location, wins."""
    earlier = [c for c in checks if c["repo"] == repo and c["checked_at"] <= at]
    if not earlier:
        return None, None
    latest = max(c["checked_at"] for c in earlier)
    same = [c for c in earlier if c["checked_at"] == latest]
    best = min(same, key=lambda c: (c["status"], c["location"] is None, c["location"] or ""))
    status, location = best["status"], best["location"]
    if status == 200:
        return status, "https://github.com/" + repo
    if status == 301 and blank(location) != "":
        return status, location
    return status, None


def classify(hits, sources, checks, deployment="live"):
    """hit_id -> dict(outcome, reason, visit fields...) for every distinct hit."""
    domains = patterns(sources, deployment, "domain")
    owners = patterns(sources, deployment, "github")
    out = {}
    for h in hits:
        if h["hit_id"] in out:
            continue
        if h["method"] == "OPTIONS":
            out[h["hit_id"]] = {"outcome": "options"}
            continue
        ip = client_ip(h)
        cip = canonical(ip)
        vid, is_new, valid = visitor(h["cookie_vid"])
        badge = h["mode"] == "github"
        r = {"badge": badge, "ip": cip, "raw_ip": ip, "visitor_id": vid, "is_new": is_new, "valid": valid,
             "created_at": h["received_at"], "origin": None}
        reason = None
        if not badge:
            ok, origin, host, path = split_url(h["page_url"])
            r["origin"] = origin
            tokens = blank(h["report"]).split(" ")
            r["want_page"], r["want_site"] = "page" in tokens, "site" in tokens
            if not ok:
                reason = "bad_url"
            elif not any(p in origin for p in domains):
                reason = "origin_not_allowed"
            r.update(hostname=host, path=path, ua=blank(h["client_ua"]), referer=blank(h["referer"]))
        else:
            repo = h["repo"]
            owner = None
            if "github-camo" not in blank(h["user_agent"]):
                reason = "not_camo"
            elif repo is None:
                reason = "missing_repo"
            elif len(repo.split("/")) != 2:
                reason = "bad_repo"
            else:
                owner = repo.split("/")[0]
                if not any(p in owner for p in owners):
                    reason = "owner_not_allowed"
                else:
                    status, url = repo_status(repo, h["received_at"], checks)
                    r["status"], r["repo_url"] = status, url
                    if url is None:
                        reason = "repo_not_found"
            r.update(hostname="github.com", path=r.get("repo_url"), ua=blank(h["user_agent"]), referer="")
            r["owner"] = owner
        r["passed_mode"] = reason is None
        if reason is None and (len(r["hostname"]) > 255 or cip is None or not valid):
            reason = "invalid_row"
        r["reason"] = reason
        r["outcome"] = reason or ("badge_visit" if badge else "plain_visit")
        out[h["hit_id"]] = r
    return out


def days_param(raw):
    m = re.match(r"\s*([+-]?[0-9]+)", blank(raw))
    if not m:
        return 30
    v = int(m.group(1))
    return v if 1 <= v <= 365 else 30


def minus_days(ts, days):
    return ts - timedelta(days=days)
