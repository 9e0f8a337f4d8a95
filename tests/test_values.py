"""The jobs over the smallest feed against the same rules in plain Python."""

import json
import re
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tenderlake.plans import star, wide

NULLS = {"", "null", "n/a", "nan", "none"}
WORDS = {w: True for w in ("1", "true", "yes", "y", "t")} | {w: False for w in ("0", "false", "no", "n", "f")}
DECIMAL = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", re.ASCII)


class Number(str):
    """A JSON number as it was written."""


def parse(line):
    """A line's members in written order, or None if it isn't exactly one object."""

    def members(pairs):
        if len({k for k, _ in pairs}) < len(pairs):
            raise ValueError("a key stands twice")
        return dict(pairs)

    def refuse(word):
        raise ValueError(word)

    try:
        value = json.loads(line, object_pairs_hook=members, parse_int=Number, parse_float=Number, parse_constant=refuse)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def compact(v):
    if isinstance(v, Number):
        return str(v)
    if isinstance(v, dict):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + compact(x) for k, x in v.items()) + "}"
    if isinstance(v, list):
        return "[" + ",".join(map(compact, v)) + "]"
    return json.dumps(v, ensure_ascii=False)


def is_text(v):
    return isinstance(v, str) and not isinstance(v, Number)


def as_text(v):
    return None if v is None else v if is_text(v) else compact(v)


def key_of(v):
    if is_text(v):
        return v or None
    return str(v) if isinstance(v, Number) and float(v) else "1" if v is True else None


def number_of(v):
    if isinstance(v, bool):
        return float(v)
    if isinstance(v, str) and DECIMAL.fullmatch(v.strip()):
        return float(v.strip())
    return None


def vote(v):
    if isinstance(v, bool):
        return "BOOLEAN"
    if isinstance(v, Number):
        return "INT" if re.fullmatch(r"-?\d+", v) and -(2**63) <= int(v) < 2**63 else "DOUBLE"
    return "VARCHAR" if is_text(v) else "JSON"


def present(v):
    return v is not None and not (is_text(v) and v.strip().lower() in NULLS)


class Feed:
    """The feed's records in canonical order, and what the rules make of them."""

    def __init__(self, folder):
        rows = [r for r in pq.read_table(f"{folder}/feed_lines.parquet").to_pylist() if r["file_path"].endswith(".json")]
        rows.sort(key=lambda r: (r["arrival_ts"], r["file_path"], r["line_no"]))
        self.files = list(dict.fromkeys(r["file_path"] for r in rows))
        for r in rows:
            r["raw"] = r["line"].strip()
            r["record"] = parse(r["raw"])
            r["name"] = r["file_path"].rsplit("/", 1)[-1]
        self.bad = [r for r in rows if r["record"] is None and r["raw"]]
        self.rows = [r for r in rows if r["record"] is not None]
        votes, self.longest, self.order = defaultdict(dict), defaultdict(int), {}
        for r in self.rows:
            r["fields"] = {}
            for key, value in r["record"].items():
                r["fields"].pop(key.lower().replace(" ", "_"), None)
                r["fields"][key.lower().replace(" ", "_")] = (key, value)
            r["cig"] = key_of(r["record"].get("cig"))
            r["wide"] = key_of(r["fields"].get("cig", (None, None))[1])
            for name, (_, value) in r["fields"].items():
                if value is not None:
                    n, first = votes[name].get(vote(value), (0, r["line_id"]))
                    votes[name][vote(value)] = n + 1, first
                    self.order.setdefault(name, len(self.order) + 1)
                    self.longest[name] = max(self.longest[name], len(value) if is_text(value) else 0)
        self.votes = votes
        place = {r["line_id"]: i for i, r in enumerate(self.rows)}
        self.types = {f: max(v, key=lambda t: (v[t][0], -place[v[t][1]])) for f, v in votes.items()}
        self.keyed = [r for r in self.rows if r["cig"]]
        self.wide = [r for r in self.rows if r["wide"]]

    def columns(self):
        taken, names = {"created_at", "source_file", "batch_id"}, {}
        for field in sorted(self.types, key=self.order.get):
            name = "".join(c for c in field.replace("-", "_") if c.isalnum() or c == "_")
            if len(name) > 64:
                name = "".join(c for c in name if c.isalnum())[:8]
            names[field] = next(n for n in (name, *(f"{name}{i}" for i in range(1, 99))) if n not in taken)
            taken.add(names[field])
        return names

    def cleaned(self, type_name, change):
        return [
            (r["line_id"], f, change(v)) for r in self.wide for f, (_, v) in r["fields"].items()
            if self.types.get(f) == type_name and present(v)]


@pytest.fixture(scope="module")
def fed(small_dir):
    return Feed(small_dir)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def same(df, expected):
    assert rows_of(df) == sorted(expected, key=repr)


def same_json(df, expected, place):
    """Equal but for how the JSON text at ``place`` is written."""
    read = lambda row: (*row[:place], json.dumps(json.loads(row[place], parse_float=lambda s: float(Decimal(s))), sort_keys=True), *row[place + 1 :])
    level = lambda row: tuple(json.dumps(x) if i == place else x for i, x in enumerate(row))
    numbers = lambda rows: sorted((level((*r[:place], _numbers(json.loads(r[place])), *r[place + 1 :])) for r in map(read, rows)), key=repr)
    assert numbers(tuple(r) for r in df.collect()) == numbers(expected)


def _numbers(v):
    if isinstance(v, dict):
        return {k: _numbers(x) for k, x in v.items()}
    return [_numbers(x) for x in v] if isinstance(v, list) else float(v) if isinstance(v, int) and not isinstance(v, bool) else v


def test_lineage_and_archive(spark, small_dir, fed):
    index = {p: i for i, p in enumerate(fed.files, 1)}
    same(star.tag_lineage(spark, small_dir, run_epoch=77), [
        (r["line_id"], r["name"], r["file_path"], index[r["file_path"]], f"77_{index[r['file_path']]}") for r in fed.rows])
    own = lambda v: str(int(v)) if isinstance(v, bool) else str(v) if isinstance(v, str) else None
    same(star.raw_archive(spark, small_dir), [(i, own(r["record"].get("cig")), r["raw"], r["name"]) for i, r in enumerate(fed.rows, 1)])


def test_keys_and_counts(spark, small_dir, fed):
    keys = {r["cig"] for r in fed.keyed}
    count = lambda key, kind: sum(r["cig"] == key and r["name"].split("_")[0] == kind for r in fed.keyed)
    same(star.distinct_keys(spark, small_dir), [(len(keys),)])
    same(star.child_counts(spark, small_dir), [(k, count(k, "partecipanti"), count(k, "varianti")) for k in keys])
    assert star.orphan_rows(spark, small_dir).count() == 0
    total = {"master": len(keys), "archive": len(fed.rows), "bidders": sum(r["name"].startswith("partecipanti_") for r in fed.keyed)}
    profile = {(r["table_name"], r["column_name"]): (r["data_type"], r["rows"], r["non_null"]) for r in star.warehouse_profile(spark, small_dir).collect()}
    assert {name: profile[name, "cig"][1] for name in total} == total
    last = {r["cig"]: r["record"] for r in fed.keyed}
    assert profile["master", "importo"] == ("double", len(keys), sum("importo" not in x or number_of(x["importo"]) is not None for x in last.values()))
    assert profile["master", "stato"] == ("string", len(keys), sum(x.get("stato", "") is not None for x in last.values()))


def test_orphans_are_reported(spark):
    from tenderlake.operators import star as operators

    master = spark.createDataFrame([("A",)], "cig string")
    child = spark.createDataFrame([(1, "A"), (2, "a"), (3, "B"), (4, "B")], "id bigint, cig string")
    same(operators.orphan_rows(master, {"notices": child, "awards": child.limit(0)}), [("notices", 2, "a"), ("notices", 3, "B"), ("notices", 4, "B")])


def test_file_reports(spark, small_dir, fed):
    count = lambda rows, path: sum(r["file_path"] == path for r in rows)
    total, summary = 0, []
    for i, path in enumerate(fed.files, 1):
        total += count(fed.rows, path)
        summary.append((i, path, count(fed.rows, path), count(fed.bad, path), total, 100.0 * i / len(fed.files)))
    same(star.import_summary(spark, small_dir), summary)
    ledger = sorted(pq.read_table(f"{small_dir}/load_ledger.parquet").to_pylist(), key=lambda r: (r["processed_at"], r["entry_id"]))
    done = {r["file_path"] for r in ledger if r["status"] == "completed"}
    expected = {r["file_path"]: (r["status"], None) for r in ledger} | {p: ("completed", count(fed.rows, p)) for p in fed.files if p not in done}
    same(star.file_ledger(spark, small_dir), [(p, *x) for p, x in expected.items()])


def test_profile_of_fields(spark, small_dir, fed):
    same_json(wide.normalize_field_names(spark, small_dir), [
        (r["line_id"], f, key, compact(v)) for r in fed.rows for f, (key, v) in r["fields"].items()], 3)
    same(wide.field_type_histogram(spark, small_dir), [(f, t, *n) for f, v in fed.votes.items() for t, n in v.items()])
    same(wide.field_max_length(spark, small_dir), [(f, fed.longest[f]) for f in fed.types])
    same(wide.majority_type(spark, small_dir), [(f, t, fed.order[f]) for f, t in fed.types.items()])
    width = lambda f: min(2 * fed.longest[f], 16383)
    sized = {f: t if t != "VARCHAR" else "TEXT" if width(f) > 1000 else f"VARCHAR({width(f)})" for f, t in fed.types.items()}
    same(wide.size_column_types(spark, small_dir), sized.items())
    same(wide.sanitize_columns(spark, small_dir), fed.columns().items())


def test_cleaned_values(spark, small_dir, fed):
    texts = [(r["line_id"], f, v if present(v) else None) for r in fed.wide for f, (_, v) in r["fields"].items() if is_text(v) and f != "cig"]
    same(wide.clean_null_tokens(spark, small_dir), texts)
    same(wide.coerce_double(spark, small_dir), fed.cleaned("DOUBLE", number_of))
    same(wide.coerce_int(spark, small_dir), fed.cleaned("INT", lambda v: None if number_of(v) is None else int(number_of(v))))
    same(wide.coerce_boolean(spark, small_dir), fed.cleaned("BOOLEAN", lambda v: v if isinstance(v, bool) else WORDS.get(as_text(v).strip().lower())))
    same(wide.coerce_string(spark, small_dir), fed.cleaned("VARCHAR", lambda v: as_text(v)[:1000]))


def test_wide_rows_and_side_tables(spark, small_dir, fed):
    first = {r["wide"]: r["line_id"] for r in reversed(fed.wide)}
    same(wide.dedupe_first_wins(spark, small_dir), [(k, i, sum(r["wide"] == k for r in fed.wide)) for k, i in first.items()])
    side = [(r, f, compact(v)) for r in fed.wide for f, (_, v) in r["fields"].items() if fed.types.get(f) == "JSON" and present(v)]
    same_json(wide.split_side_tables(spark, small_dir), [(r["line_id"], r["wide"], f, v) for r, f, v in side], 3)
    last = {(f, r["wide"]): (v, r["name"]) for r, f, v in side}
    same_json(wide.upsert_side_tables(spark, small_dir), [(*k, *x) for k, x in last.items()], 2)
    columns = {name: field for field, name in fed.columns().items()}
    found = {r["line_id"]: r for r in wide.project_wide(spark, small_dir).collect()}
    assert set(found) == {r["line_id"] for r in fed.wide}
    for r in fed.wide:
        values = {columns[c]: x for c, x in found[r["line_id"]]["fields"].items() if columns[c] != "cig"}
        for f, (_, v) in r["fields"].items():
            kind = fed.types.get(f)
            if f == "cig" or kind in (None, "JSON"):
                assert f == "cig" or f not in values
            elif kind == "VARCHAR":
                assert values.get(f) == (as_text(v)[:1000] if present(v) else None)
            elif kind in ("INT", "DOUBLE"):
                number = number_of(v) if present(v) else None
                assert (values.get(f) and float(values[f])) == (number if number is None or kind == "DOUBLE" else int(number))
    layout = {"INT": "bigint", "DOUBLE": "double", "BOOLEAN": "boolean"}
    names = fed.columns()
    fields = [(names[f], layout.get(fed.types[f], "string")) for f in sorted(fed.types, key=fed.order.get) if f != "cig"]
    fields = [("cig", "string"), *fields, ("created_at", "timestamp"), ("source_file", "string"), ("batch_id", "string")]
    assert [tuple(r)[1:] for r in wide.write_wide(spark, small_dir).orderBy("position").collect()] == fields
