"""Sequential, row-at-a-time statements of the rules, used as test oracles.

They read small tables into Python and apply each rule one record at a
time, exactly as the rules are worded, so the set-based Spark jobs can be
compared against them.
"""

from __future__ import annotations

import json
import re
import unicodedata

_DIGITS = re.compile(r"[+-]?[0-9]+")
_MIN, _MAX = -(2**63), 2**63 - 1


def json_long(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if _MIN <= v <= _MAX else None
    if isinstance(v, str) and _DIGITS.fullmatch(v):
        n = int(v)
        return n if _MIN <= n <= _MAX else None
    return None


def json_text(v):
    return v if isinstance(v, str) else None


def fold(s):
    """Equality ignoring case, accents and trailing spaces (approximation of the collation)."""
    if s is None:
        return None
    s = s.rstrip(" ")
    s = unicodedata.normalize("NFKD", s)
    s = "".join(c for c in s if not unicodedata.combining(c))
    return s.casefold()


def load_object(text):
    if text is None:
        return None
    try:
        if isinstance(text, (bytes, bytearray)):
            text = bytes(text).decode("utf-8")
        j = json.loads(text)
    except (ValueError, UnicodeDecodeError):
        return None
    return j if isinstance(j, dict) else None


def parse_request(body):
    j = load_object(body)
    if j is None:
        return None, None, "malformed"
    acc = json_text(j.get("accountId"))
    acc = acc if acc else None
    amt = json_long(j.get("amountCents"))
    if acc is None:
        return acc, amt, "missing_account"
    if amt is None:
        return acc, amt, "bad_amount"
    return acc, amt, None


def post_sequential(requests, running):
    """requests: iterable of (request_id, body); running: list of (account_id, balance, next_seq)."""
    state = {fold(a): [a, b, s] for a, b, s in running}
    seen = set()
    lines = []
    for rid, body in sorted(requests, key=lambda r: r[0]):
        if rid in seen:
            continue
        seen.add(rid)
        acc, amt, reason = parse_request(body)
        if reason:
            continue
        st = state.setdefault(fold(acc), [acc, 0, 0])
        st[1] += amt
        st[2] += 1
        lines.append((rid, acc, amt, st[2], st[1]))
    return lines, {k: (v[0], v[1], v[2]) for k, v in state.items()}


def decode_value(value):
    """(readable, op, has_after, fields) following the envelope rules."""
    j = load_object(value)
    if j is None:
        return False, None, False, {}
    ev = j["payload"] if isinstance(j.get("payload"), dict) else j
    op = json_text(ev.get("op"))
    after = ev.get("after")
    if not isinstance(after, dict):
        return True, op, False, {}
    fields = {f: json_text(after.get(f)) for f in ("tx_id", "account_id")}
    fields.update({f: json_long(after.get(f)) for f in ("amount_cents", "event_seq", "balance_after")})
    fields["created_at"] = json_text(after.get("created_at"))
    return True, op, True, fields


def deliveries_of(records):
    """records: (topic, partition, offset, value); returns ordered deliveries."""
    one = {}
    for t, p, o, v in records:
        one[(t, p, o)] = v
    out = []
    for (t, p, o), v in sorted(one.items(), key=lambda kv: (kv[0][1], kv[0][2], kv[0][0])):
        readable, op, has_after, f = decode_value(v)
        if not (readable and op in ("c", "r") and has_after):
            continue
        if not f["tx_id"] or not f["account_id"]:
            continue
        out.append((t, p, o, f["tx_id"], f["account_id"], f["event_seq"] or 0, f["balance_after"] or 0))
    return out


def project_sequential(deliveries, projection, processed):
    """Apply deliveries one by one; returns (labels, projection dict, processed set)."""
    proj = {fold(r[0]): list(r) for r in projection}
    done = {fold(t) for t in processed}
    labels = []
    for t, p, o, tx, acc, seq, bal in deliveries:
        k = fold(acc)
        if fold(tx) in done:
            labels.append(((t, p, o), "duplicate"))
            continue
        done.add(fold(tx))
        row = proj.get(k)
        if row is None:
            proj[k] = [acc, bal, seq, tx]
            labels.append(((t, p, o), "inserted"))
        elif row[2] >= seq:
            labels.append(((t, p, o), "stale"))
        else:
            row[1], row[2], row[3] = bal, seq, tx
            labels.append(((t, p, o), "updated"))
    return labels, proj, done


def post_then_project(requests, running, projection, processed):
    """Post requests sequentially, then apply each new line as an insert event in request order."""
    lines, _ = post_sequential(requests, running)
    proj = {fold(r[0]): list(r) for r in projection}
    done = {fold(t) for t in processed}
    for rid, acc, amt, seq, bal in lines:
        tx = ("line", rid)
        k = fold(acc)
        done.add(tx)
        row = proj.get(k)
        if row is None:
            proj[k] = [acc, bal, seq, tx]
        elif row[2] < seq:
            row[1], row[2], row[3] = bal, seq, tx
    return proj
