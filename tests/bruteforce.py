"""Brute-force, Spark-free statements of what the jobs compute, for comparing small inputs.

Everything here is plain Python over pandas frames: an RFC 4180 tokenizer that
remembers which fields were quoted, the integer and decimal rules, the item
document, and JSON payload parsing by the consumer's rules.
"""

from __future__ import annotations

import json
import math
import re

from docflow import schemas

INT_RE = re.compile(r"[+-]?[0-9]+")
DEC_RE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
WS = " \t\r\x0b\x0c"


def tokenize(text: str) -> list[list[tuple[str, bool]]]:
    """Records of (field text, was quoted); line breaks inside quotes kept, CR before LF outside dropped."""
    records: list[list[tuple[str, bool]]] = []
    fields: list[tuple[str, bool]] = []
    i, n = 0, len(text)
    at_line_start = True
    while i < n:
        if at_line_start:
            j = text.find("\n", i)
            line = text[i:] if j < 0 else text[i:j]
            if line.strip(WS) == "":
                i = n if j < 0 else j + 1
                continue
            at_line_start = False
        k = i
        while k < n and text[k] in " \t":
            k += 1
        if k < n and text[k] == '"':
            k += 1
            buf = []
            while k < n:
                c = text[k]
                if c == '"':
                    if k + 1 < n and text[k + 1] == '"':
                        buf.append('"')
                        k += 2
                        continue
                    k += 1
                    break
                buf.append(c)
                k += 1
            tail_start = k
            while k < n and text[k] not in ",\n":
                k += 1
            tail = text[tail_start:k].strip(WS)
            fields.append(("".join(buf) + tail, True))
        else:
            start = i
            while k < n and text[k] not in ",\n":
                k += 1
            fields.append((text[start:k].strip(WS), False))
        if k >= n or text[k] == "\n":
            records.append(fields)
            fields = []
            at_line_start = True
        i = k + 1
    if fields:
        records.append(fields)
    return records


def parse_int(s):
    if s is None or not INT_RE.fullmatch(s):
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


def parse_dec(s):
    if s is None or not DEC_RE.fullmatch(s):
        return None
    return float(s)


def file_records(text: str) -> list[dict]:
    """Typed records of one export file (header line skipped), each with its ``field_count`` and ``reason``."""
    first_nl = text.find("\n")
    body = "" if first_nl < 0 else text[first_nl + 1:]
    out = []
    for fields in tokenize(body):
        vals = [(None if v == "" else v) for v, _ in fields]
        texts = (vals + [None] * 51)[:51]
        rec = {}
        bad = False
        for (name, kind), t in zip(schemas.ITEM_COLUMNS, texts):
            if kind == schemas.INT:
                rec[name] = parse_int(t)
                bad |= t is not None and rec[name] is None
            elif kind == schemas.DOUBLE:
                rec[name] = parse_dec(t)
                bad |= t is not None and rec[name] is None
            else:
                rec[name] = t
        if len(fields) != 51:
            reason = "field_count"
        elif bad:
            reason = "bad_number"
        elif rec["_id"] is None or rec["type"] is None:
            reason = "missing_id"
        else:
            reason = None
        rec["reason"] = reason
        out.append(rec)
    return out


def landed_records(files, lines) -> list[dict]:
    """All records of all landed files with ``path``, ``landed_at`` and ``position``."""
    lines = lines.drop_duplicates(["file_id", "line_no"]).sort_values(["file_id", "line_no"])
    by_file = {fid: "".join(x + "\n" for x in g.line) for fid, g in lines.groupby("file_id")}
    out = []
    for f in files.itertuples():
        for pos, rec in enumerate(file_records(by_file.get(f.file_id, ""))):
            rec.update(path=f.path, landed_at=f.landed_at, position=pos)
            out.append(rec)
    return out


def document(rec: dict) -> dict:
    doc = {c: rec[c] for c in schemas.DOCUMENT_SCALARS}
    doc["dimension"] = {c: rec[c] for c in schemas.DIMENSION_COLUMNS}
    doc["options"] = {
        "attribute1": {c: rec[c] for c in schemas.ATTRIBUTE1_COLUMNS},
        "attribute2": {c: rec[c] for c in schemas.ATTRIBUTE2_COLUMNS},
    }
    return doc


def drop_nulls(x):
    if isinstance(x, dict):
        return {k: drop_nulls(v) for k, v in x.items() if v is not None}
    return x


def canonical(obj) -> str:
    """JSON text with sorted keys and numbers as floats, for comparing parsed documents."""
    def norm(x):
        if isinstance(x, dict):
            return {k: norm(v) for k, v in x.items()}
        if isinstance(x, bool):
            return x
        if isinstance(x, (int, float)):
            return float(x)
        return x
    return json.dumps(norm(obj), sort_keys=True, ensure_ascii=False)


def message_of(rec: dict) -> tuple:
    return (rec["_id"], canonical(drop_nulls(document(rec))))


def record_order(rec: dict) -> tuple:
    return (rec["landed_at"], rec["path"], rec["position"])


def latest_documents(records: list[dict]) -> dict:
    best = {}
    for r in records:
        if r["_id"] is None:
            continue
        if r["_id"] not in best or record_order(r) > record_order(best[r["_id"]]):
            best[r["_id"]] = r
    return best


def first_per_id(records: list[dict]) -> list[dict]:
    best = {}
    for r in records:
        k = r["_id"]
        if k not in best or record_order(r) < record_order(best[k]):
            best[k] = r
    return list(best.values())


# ---- JSON payloads -------------------------------------------------------------------------

def _scalar(v, kind):
    if v is None:
        return None
    if kind == schemas.STRING:
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, (int, float)):
            return json.dumps(v)
        return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    if isinstance(v, bool):
        return None
    if kind == schemas.INT:
        return v if isinstance(v, int) and -(2**31) <= v < 2**31 else None
    if kind == schemas.DOUBLE:
        return float(v) if isinstance(v, (int, float)) else None
    return None


def _struct(v, names):
    if not isinstance(v, dict):
        return None
    return {c: _scalar(v.get(c), schemas.COLUMN_TYPES[c]) for c in names}


def _reject_constant(name):
    raise ValueError(f"{name} is not JSON")


def parse_payload(text):
    """The 41 payload fields of a JSON text by the consumer's rules; all None when not one object."""
    fields = {c: None for c in schemas.PAYLOAD_SCALARS}
    fields["dimension"] = None
    fields["options"] = None
    if text is None:
        return fields
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return fields
    if not isinstance(obj, dict):
        return fields
    for c in schemas.PAYLOAD_SCALARS:
        fields[c] = _scalar(obj.get(c), schemas.COLUMN_TYPES[c])
    fields["dimension"] = _struct(obj.get("dimension"), schemas.DIMENSION_COLUMNS)
    opts = obj.get("options")
    if isinstance(opts, dict):
        fields["options"] = {
            "attribute1": _struct(opts.get("attribute1"), schemas.ATTRIBUTE1_COLUMNS),
            "attribute2": _struct(opts.get("attribute2"), schemas.ATTRIBUTE2_COLUMNS),
        }
    return fields


def flat_payload(p: dict) -> tuple:
    dim = p["dimension"] or {}
    opts = p["options"] or {}
    a1 = opts.get("attribute1") or {}
    a2 = opts.get("attribute2") or {}
    leaves = ([dim.get(c) for c in schemas.DIMENSION_COLUMNS] + [a1.get(c) for c in schemas.ATTRIBUTE1_COLUMNS]
              + [a2.get(c) for c in schemas.ATTRIBUTE2_COLUMNS])
    return tuple(p[c] for c in schemas.PAYLOAD_SCALARS) + tuple(leaves)


def norm_value(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v
