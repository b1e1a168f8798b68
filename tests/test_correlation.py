import datetime
import math

import numpy as np

from pnlcube.operators import correlation


def test_blocks_give_every_pair_once(spark, monkeypatch):
    monkeypatch.setattr(correlation, "BLOCK_SERIES", 3)
    draw, start = np.random.default_rng(5), datetime.date(2021, 1, 4)
    series = {f"s{i:02}": {int(d): float(draw.normal()) for d in draw.choice(30, 12, False)} for i in range(11)}
    series["constant"] = dict.fromkeys(range(30), 0.1)
    series["nearly constant"] = {d: 1e6 + d % 3 / 1000 for d in range(30)}
    series["constant at first"] = {d: 0.0 if d < 20 else float(d) for d in range(30)}
    series["short"] = {3: 1.0, 4: 2.0}
    series["apart"] = {99: 1.0}
    rows = [(n, start + datetime.timedelta(d), v) for n, values in series.items() for d, v in values.items()]
    daily = spark.createDataFrame(rows, "name string, day date, pnl double")
    found = correlation.correlations(daily, "name", "day", "pnl").collect()
    got = {(r.a, r.b): (r.common_days, r.correlation) for r in found}
    want = {}
    for a, x in series.items():
        for b, y in series.items():
            days = sorted(x.keys() & y.keys())
            if a < b and days:
                p, q = [x[d] for d in days], [y[d] for d in days]
                varies = len(set(p)) > 1 and len(set(q)) > 1
                want[a, b] = len(days), float(np.corrcoef(p, q)[0, 1]) if varies else None
    assert len(found) == len(got) and got.keys() == want.keys()
    for pair, (days, value) in want.items():
        assert got[pair][0] == days, pair
        assert (got[pair][1] is None) == (value is None), pair
        assert value is None or math.isclose(got[pair][1], value, abs_tol=1e-9), pair
