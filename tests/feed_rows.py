"""Feed lines made up for tests."""

import datetime as dt


def lines_frame(spark, files):
    """A feed-lines frame from {path: [line, ...]}; files arrive in the order given."""
    rows = []
    base = dt.datetime(2024, 1, 1)
    for i, (path, lines) in enumerate(files.items()):
        for n, line in enumerate(lines, start=1):
            rows.append(((i + 1) * 1000 + n, path, n, line, base + dt.timedelta(hours=i)))
    return spark.createDataFrame(rows, "line_id bigint, file_path string, line_no int, line string, arrival_ts timestamp_ntz")
