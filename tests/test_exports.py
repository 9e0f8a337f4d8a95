"""CSV staging round trips and SQL value tuples that parse back to the same values."""

import tempfile
from tenderlake.sinks import sqlscript as Q

# Bidder rows made up for the test, with the awkward values a staging file must keep.
ODD_BIDDERS = [
    (1, "A1", "00123", "  padded  ", 1.1),
    (2, "A1", "", 'quote " and, comma', None),
    (3, "A2", None, "line\nbreak\r\nand tab\t", 0.1 + 0.2),
    (4, "A3", "x", "", -0.0),
    (5, "A4", "y", None, 1e300),
    (6, "A5", "àèìòù", "back\\slash 'single'", 123456789.123456789),
]


def parse_tuple(text):
    """Parse '(a, b, ...)' SQL values: NULL, numbers, quoted text with '' and \\\\."""
    body = text[1:-1]
    out, i = [], 0
    while i < len(body):
        if body[i] == "'":
            j, buf = i + 1, []
            while True:
                if body[j] == "\\":
                    buf.append(body[j + 1])
                    j += 2
                elif body[j] == "'" and j + 1 < len(body) and body[j + 1] == "'":
                    buf.append("'")
                    j += 2
                elif body[j] == "'":
                    break
                else:
                    buf.append(body[j])
                    j += 1
            out.append("".join(buf))
            i = j + 1
        else:
            j = body.find(", ", i)
            j = len(body) if j < 0 else j
            token = body[i:j]
            out.append(None if token == "NULL" else token if token == "NOW()" else float(token))
            i = j
        if body.startswith(", ", i):
            i += 2
    return out


def test_master_tuple_parses_back(spark):
    rows = [
        ("K'1", "it's a \\ test\n", 1e7, None, "", "  x "),
        ("K2", None, None, "2024-01-01", "01/02/2024", "ok"),
        ("K3", "%_", 0.1, "a", "b", "c"),
    ]
    df = spark.createDataFrame(rows, "cig string, oggetto string, importo double, data_pubblicazione string, data_scadenza string, stato string")
    for (src, got) in zip(rows, df.select(Q.master_tuple().alias("t")).collect()):
        assert parse_tuple(got["t"]) == [*src, "NOW()"]


def test_statements_are_bounded_and_ordered(spark):
    rows = [("f1", 1, "bandi", n, f"({n})") for n in range(1, 8)] + [("f1", 1, "cig", 1, "(0)")]
    df = spark.createDataFrame(rows, "file_path string, file_index bigint, table_name string, rn bigint, tuple string")
    got = sorted((r["table_name"], r["statement_no"], r["rows"]) for r in Q.statements(df, 3).collect())
    assert got == [("bandi", 1, 3), ("bandi", 2, 3), ("bandi", 3, 1), ("cig", 1, 1)]
    text = {r["statement_no"]: r["text"] for r in Q.statements(df, 3).filter("table_name = 'bandi'").collect()}
    assert text[1].endswith("VALUES\n(1),\n(2),\n(3);")
