"""Revisit resolution against a plain search for the latest earlier response."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tablecraft.llm.revisits import resolve_revisits

SCHEMA = "record_id long, url string, time timestamp, status int, headers map<string,string>, content string, resolved string, _source int, `a.b` int"


def test_latest_earlier_response(spark):
    """Captures are made up for the test."""
    pick = random.Random(1)
    start = datetime(2024, 5, 1)
    rows = [(0, None, start, 304, None, None, "x"), (1, "http://a.com/1", None, 304, None, None, "x"), (2, "http://b.com/", start, 200, None, "b", "x"), (3, "https://www.b.com#t", start, 304, None, None, "x")]
    for i in range(10, 300):
        status = pick.choice([200, 304, 304, 404])
        tag = {"etag": str(pick.randrange(2)), "date": str(i), "server": str(i)}
        rows.append((i, f"http://a.com/{pick.randrange(4)}", start + timedelta(hours=pick.randrange(400)), status, tag, f"c{i}" if status == 200 else None, "x"))
    rows = [(*r, 5, 6) for r in rows]
    got = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert all((r["_source"], r["a.b"]) == (5, 6) for r in got.values())
    assert len(got) == len(rows) and got[3].content == "b" and not got[0].resolved and not got[1].resolved
    for i, url, time, status, headers, content, *_ in rows[4:]:
        before = max(((r[2], r[0], r) for r in rows[4:] if status == 304 and r[3] == 200 and r[1] == url and r[2] <= time), default=None, key=lambda x: x[:2])
        if before and before[2][4]["etag"] == headers["etag"]:
            assert (got[i].source_id, got[i].content) == (before[1], before[2][5])
            assert got[i].headers == {"etag": headers["etag"], "date": str(i), "server": str(before[1])}
        else:
            assert (got[i].resolved, got[i].source_id, got[i].content, got[i].headers) == (False, None, content, headers)
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).collect() == []
