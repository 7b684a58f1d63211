"""Runtime outliers agree with fences from exact quartiles wherever the
sketch's small rank error cannot matter."""

import numpy as np
import pandas as pd
import pytest

from screenstats import jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_runtime_outliers(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    titles = pd.read_parquet(f"{folder}/title_basics.parquet")
    known = titles[titles.runtimeMinutes.notna()]
    got = {r.tconst: (r.low_fence, r.high_fence) for r in jobs.runtime_outliers(spark, folder).collect()}
    for kind, g in known.groupby(known.titleType.fillna("<null>")):
        values = np.sort(g.runtimeMinutes.to_numpy())
        n = len(values)
        # any value whose rank is within 1 % of n of the exact quartile rank
        q1_range = values[max(0, int(np.ceil(0.25 * n)) - 1 - n // 100 - 1): int(np.ceil(0.25 * n)) + n // 100 + 1]
        q3_range = values[max(0, int(np.ceil(0.75 * n)) - 1 - n // 100 - 1): int(np.ceil(0.75 * n)) + n // 100 + 1]
        lows = [a - 3 * (b - a) for a in q1_range for b in q3_range]
        highs = [b + 3 * (b - a) for a in q1_range for b in q3_range]
        for t, v in zip(g.tconst, g.runtimeMinutes):
            if v < min(lows) or v > max(highs):
                assert t in got, (kind, t, v)
            elif max(lows) <= v <= min(highs):
                assert t not in got, (kind, t, v)
