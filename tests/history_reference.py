"""A plain-Python, run-by-run statement of type-2 product history, for tests."""

from __future__ import annotations

import hashlib


def _key(v):
    # NULL first, then the value; used for the ascending tie order.
    return (v is not None, v if v is not None else 0)


def _text_key(v):
    return (v is not None, v.encode("utf-8") if v is not None else b"")


def current_rows(rows):
    """rows: dicts of one extract (raw layout). One staged row per non-NULL id."""
    best = {}
    for r in rows:
        if r["id"] is None:
            continue
        k = (
            # greatest updated_at first, NULL oldest
            (0, 0) if r["updated_at"] is None else (1, r["updated_at"]),
        )
        tie = (_text_key(r["title"]), _key(r["price"]), _text_key(r["description"]),
               _text_key(r["category"]), _text_key(r["image"]), _text_key(r["rating"]))
        cur = best.get(r["id"])
        if cur is None or (k > cur[0]) or (k == cur[0] and tie < cur[1]):
            best[r["id"]] = (k, tie, r)
    out = {}
    for pid, (_, _, r) in best.items():
        out[pid] = {
            "product_name": r["title"].upper() if r["title"] is not None else None,
            "product_description": r["description"], "price": r["price"],
            "category": r["category"], "last_updated": r["updated_at"],
        }
    return out


def build_history(runs, close_missing=True):
    """runs: list of (run_time, {product_id: values}) in run order. Returns version dicts."""
    versions = []
    open_by_key = {}
    for t, current in runs:
        for pid in list(open_by_key):
            if pid not in current and close_missing:
                open_by_key.pop(pid)["valid_to"] = t
        for pid, vals in current.items():
            v = open_by_key.get(pid)
            if v is not None and (v["product_name"], v["price"]) == (vals["product_name"], vals["price"]):
                continue
            if v is not None:
                v["valid_to"] = t
            nv = {"product_id": pid, **vals, "valid_from": t, "valid_to": None}
            nv["scd_id"] = hashlib.md5(f"{pid}-{t:%Y-%m-%d %H:%M:%S}".encode()).hexdigest()
            versions.append(nv)
            open_by_key[pid] = nv
    return versions
