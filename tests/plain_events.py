"""The connection facts and what follows from them, worked out row by row in plain Python."""

import os
import re
from collections import defaultdict
from datetime import datetime

import pyarrow.parquet as pq

STAMP = re.compile(r"(\d{1,2})/(\d{1,2})/(\d\d) (\d{1,2}):(\d\d)")


def read_time(text):
    found = STAMP.fullmatch(text or "")
    if not found:
        return None
    month, day, year, hour, minute = map(int, found.groups())
    try:
        return datetime(2000 + year, month, day, hour, minute)
    except ValueError:
        return None


def last(text):
    """Sort key that puts a missing text after all others."""
    return (text is None, text or "")


class Events:
    def __init__(self, folder):
        self.selected, self.created, self.dropped = (
            pq.read_table(os.path.join(folder, f"{name}_events.parquet")).to_pylist()
            for name in ("selected", "created", "disconnected")
        )
        for row in (*self.selected, *self.created, *self.dropped):
            row["time"] = read_time(row["timestamp"])

    @staticmethod
    def cell(row):
        key = row["user_id"], row["institution_name"], row["data_provider"]
        return None if None in key else key

    def attempts_by_cell(self, kind=None):
        found = defaultdict(list)
        for row in self.selected:
            if self.cell(row) and row["time"] and kind in (None, row["type"]):
                found[self.cell(row)].append(row)
        return found

    def facts(self):
        attempts, best = self.attempts_by_cell(), {}
        for made in self.created:
            for tried in attempts.get(self.cell(made), ()):
                if made["time"] and tried["time"] < made["time"]:
                    age = made["time"] - tried["time"]
                    key = (made["time"] - age, made, tried)
                    held = best.get(made["credential_id"])
                    if held is None or self.preferred(key, held):
                        best[made["credential_id"]] = key
        drops = defaultdict(list)
        for row in self.dropped:
            if row["credential_id"] is not None and row["time"]:
                drops[row["credential_id"]].append(row["time"])
        out = []
        for credential, (_, made, tried) in best.items():
            later = [t for t in drops[credential] if t > made["time"]] if credential is not None else []
            drop = min(later, default=None)
            hours = int((drop - made["time"]).total_seconds() // 3600) if drop else None
            names = ("user_id", "institution_name", "data_provider", "event_id", "credential_id")
            out.append(
                {n: made[n] for n in names}
                | {"created_at": made["time"], "created_date": made["time"].date(), "source": tried["source"]}
                | {"disconnected_at": drop, "hrs_diff": hours, "successful_connection": int(drop is None or hours > 24)}
            )
        return out

    @staticmethod
    def preferred(new, held):
        order = lambda key: (key[1]["time"], last(key[1]["event_id"]), last(key[2]["event_id"]), last(key[2]["source"]))
        return new[0] > held[0] or new[0] == held[0] and order(new) < order(held)
