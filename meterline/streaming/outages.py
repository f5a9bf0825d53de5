"""Alerts for antennas that fall silent, and for those that come back.

The state is one row per antenna: its last message and whether an alert was raised since.
A timer per antenna raises the alert as soon as the topic's newest message is late enough, so
nobody has to wait for the silent antenna itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

SILENT, BACK = "silent", "back"
_ALERTS = "antenna_id string, alert_ts timestamp, alert string"


def _follow(silence_us: int):
    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last, alerted = state.get if state.exists else (None, False)
        alerts = []
        if state.hasTimedOut:
            alerts.append((last + silence_us, SILENT))
            alerted = True
        else:
            seen = np.sort(np.concatenate([b["micros"].to_numpy("int64") for b in batches]))
            before = seen[:1] if last is None else np.array([last])
            gaps = np.flatnonzero(np.diff(np.concatenate((before, seen))) > silence_us)
            for i in gaps.tolist():
                if i or not alerted:
                    alerts.append((int(seen[i - 1] if i else before[0]) + silence_us, SILENT))
                alerts.append((int(seen[i]), BACK))
            last, alerted = int(seen[-1]), False
            # Timers go off when the watermark, a millisecond behind, has passed them.
            state.setTimeoutTimestamp((last + silence_us) // 1000 - 1)
        state.update((last, alerted))
        if alerts:
            times, kinds = zip(*alerts)
            yield pd.DataFrame({"antenna_id": key[0], "alert_ts": pd.to_datetime(times, unit="us", utc=True), "alert": kinds})

    return follow


def antenna_outages(decoded: DataFrame, silence_minutes: int = 120, delay: str = "1 millisecond") -> DataFrame:
    """A stream of alerts from decoded messages: `silent` once an antenna's last message is older
    than `silence_minutes`, and `back` with its next one.

    Time is arrival time. Messages must arrive in order but for `delay`, by which alerts wait;
    older ones are left out. Messages without an antenna only show that time has passed.
    """
    # The filter names the event time as well; otherwise Spark would apply it before the
    # watermark, and messages without an antenna would no longer move the clock.
    known = F.when(F.col("arrival_ts").isNotNull(), F.col("antenna_id")).isNotNull()
    seen = decoded.select("arrival_ts", "antenna_id").withWatermark("arrival_ts", delay).where(known)
    timed = seen.select("arrival_ts", "antenna_id", F.unix_micros("arrival_ts").alias("micros"))
    follow = _follow(silence_minutes * 60_000_000)
    return timed.groupBy("antenna_id").applyInPandasWithState(follow, _ALERTS, "last long, alerted boolean", "append", GroupStateTimeout.EventTimeTimeout)
