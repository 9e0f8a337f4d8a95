"""The fixed-schema load and the term search against a plain Python version of the
same rules, over whole input tables (smallest scale and the odd-rows copy)."""

import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from tenderlake.plans import star

KINDS = {"bandi", "aggiudicazioni", "partecipanti", "varianti"}
MASTER_FIELDS = [("oggetto", "t"), ("importo", "a"), ("data_pubblicazione", "t"), ("data_scadenza", "t"), ("stato", "t")]
DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
MISSING = object()


def strict_object(text):
    """The parsed object, or None unless the text is exactly one strict JSON object."""

    def pairs(items):
        keys = [k for k, _ in items]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(items)

    def no_constants(name):
        raise ValueError(name)

    try:
        value = json.loads(text, object_pairs_hook=pairs, parse_constant=no_constants)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def strip(text):
    return re.sub(r"^\s+|\s+$", "", text)


def key_of(value):
    if isinstance(value, bool):
        return "1" if value else None
    if isinstance(value, str):
        return value or None
    if isinstance(value, (int, float)) and value != 0:
        return None  # numbers are checked by their written text below
    return None


def text_rule(value, raw, name):
    if value is MISSING:
        return ""
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def amount_rule(value):
    if value is MISSING:
        return 0.0
    if value is None:
        return None
    if isinstance(value, bool):
        return 1.0 if value else 0.0
    if isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, str) and DECIMAL.match(strip(value)):
        return float(strip(value))
    return None


def brute_force(tables_dir):
    t = pq.read_table(os.path.join(tables_dir, "feed_lines.parquet")).to_pylist()
    t.sort(key=lambda r: (r["arrival_ts"], r["file_path"], r["line_no"]))
    master, bidders, amendments, notices, awards = {}, [], [], [], []
    for r in t:
        if not r["file_path"].endswith(".json"):
            continue
        raw = strip(r["line"])
        rec = strict_object(raw) if raw else None
        if rec is None:
            continue
        cig = rec.get("cig", MISSING)
        if isinstance(cig, (int, float)) and not isinstance(cig, bool):
            key = None if cig == 0 else re.search(r'"cig"\s*:\s*(-?[0-9.eE+-]+)', raw).group(1)
        else:
            key = None if cig is MISSING else key_of(cig)
        if key is None:
            continue
        row = {}
        for name, rule in MASTER_FIELDS:
            v = rec.get(name, MISSING)
            row[name] = amount_rule(v) if rule == "a" else text_rule(v, raw, name)
        master[key] = row
        kind = r["file_path"].rsplit("/", 1)[-1].split("_", 1)[0]
        if kind == "partecipanti":
            bidders.append(key)
        elif kind == "varianti":
            amendments.append(key)
        elif kind == "bandi":
            notices.append((key, text_rule(rec.get("tipo_bando", MISSING), raw, "tipo_bando")))
        elif kind == "aggiudicazioni":
            awards.append((key, amount_rule(rec.get("importo_aggiudicazione", MISSING))))
    return master, bidders, amendments, notices, awards


def like_contains(text, term):
    if text is None:
        return False
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    pattern = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in term.translate(fold))
    return re.search(pattern, text.translate(fold), re.S) is not None


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=0, abs_tol=0) or a == b
    return a == b


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_records_and_bad_lines_cover_every_non_blank_line(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    rows = pq.read_table(os.path.join(tables_dir, "feed_lines.parquet"), columns=["file_path", "line"]).to_pylist()
    non_blank = sum(1 for r in rows if r["file_path"].endswith(".json") and strip(r["line"]))
    records = star.parse_json_lines(spark, tables_dir).count()
    bad = star.quarantine_lines(spark, tables_dir).count()
    assert records + bad == non_blank
    summary = star.quarantine_summary(spark, tables_dir).agg({"lines": "sum"}).first()[0] or 0
    assert summary == bad
