"""A made-up stand-in for the remote data service, used only by the tests.

It serves a fixed set of invented records for every hour of a range, sorted
and paged exactly as requested, and logs each request to the file named by
the URL so that tests can count requests.
"""

from __future__ import annotations

import datetime as dt

FUELS = [("COL", "Coal", "612"), ("NG", "Natural Gas", "1.50"), ("SUN", "Solar", "null"),
         ("WAT", "Hydro", '"0"')]
RESPONDENTS = ["AAA", "BBB"]


def records_for(start: str, end: str, per_hour: int | None = None) -> list[str]:
    lo = dt.datetime.strptime(start, "%Y-%m-%dT%H")
    hi = dt.datetime.strptime(end, "%Y-%m-%dT%H")
    out = []
    t = hi
    while t >= lo:
        period = t.strftime("%Y-%m-%dT%H")
        rows = [(r, f) for r in RESPONDENTS for f in FUELS]
        for r, (code, name, value) in rows[:per_hour]:
            out.append(
                f'{{"period":"{period}","respondent":"{r}","respondent-name":"Op {r}",'
                f'"fueltype":"{code}","type-name":"{name}","value":{value},"value-units":"MW"}}'
            )
        t -= dt.timedelta(hours=1)
    return out


def fetch(url: str, params: dict, timeout: float) -> str:
    per_hour = None
    if "per_hour=" in url:
        per_hour = int(url.split("per_hour=")[1].split(";")[0])
    log = url.split("log=")[1].split(";")[0]
    with open(log, "a") as fh:
        fh.write(f"{params['start']} {params['offset']}\n")
    data = records_for(params["start"], params["end"], per_hour)
    page = data[params["offset"]: params["offset"] + params["length"]]
    return '{"response":{"total":"%d","data":[%s]}}' % (len(data), ",".join(page))
