"""A small hand-made set of events with known results.

The ids, users and institution names are made up for the tests.
"""

from __future__ import annotations

from linkfunnel.sources.events import EVENT_COLUMNS, EVENT_SCHEMA, from_frames

SELECTED = """
s01,u1,8/1/24 9:00,Alder,p1,connect,web,
s02,u1,8/1/24 9:30,Alder,p1,connect,mobile,
s03,u1,8/1/24 10:00,Alder,p1,connect,web,
s04,u2,8/1/24 9:00,Alder,p1,connect,web,
s05,u2,8/2/24 11:58,Alder,p1,connect,web,
s06,u3,8/1/24 9:00,Birch,p1,connect,web,
s07,u3,8/2/24 0:30,Cedar,p2,connect,mobile,
s08,u4,8/1/24 9:00,Alder,p2,,web,
s09,u5,8/1/24 9:00,Dogwood,p1,connect,web,
s10,u5,8/1/24 9:00,Dogwood,p1,connect,mobile,
s11,u6,8/1/24 11:00,Elm,p1,connect,web,
s12,u7,8/1/24 9:00,Elm,p1,connect,web,
s12,u7,8/1/24 9:00,Elm,p1,connect,web,
s13,u8,8/1/24 9:00,Elm,p1,connect,web,
s14,u9,8/1/24 9:10,Elm,p1,connect,web,
"""

CREATED = """
c01,u1,8/1/24 10:00,Alder,p1,created,,k1
c02,u2,8/1/24 10:00,Alder,p1,created,,k2
c03,u2,8/2/24 12:00,Alder,p1,created,,k3
c04,u3,8/1/24 10:00,Birch,p1,created,,k4
c05,u3,8/2/24 1:00,Cedar,p2,created,,k5
c06,u4,8/1/24 10:00,Alder,p2,created,,k6
c07,u5,8/1/24 10:00,Dogwood,p1,created,,k7
c07,u5,8/1/24 10:00,Dogwood,p1,created,,k7
c08,u6,8/1/24 10:00,Elm,p1,created,,k8
c09,u8,8/1/24 10:00,Elm,p1,,,
c10,u9,8/1/24 10:00,Elm,p1,created,,
"""

DISCONNECTED = """
d01,u1,8/1/24 10:00,Alder,p1,disconnected,,k1
d02,u2,8/2/24 10:59,Alder,p1,disconnected,,k2
d03,u2,8/5/24 10:00,Alder,p1,disconnected,,k2
d04,u2,8/3/24 13:00,Alder,p1,disconnected,,k3
d05,u3,8/1/24 23:30,Birch,p1,disconnected,,k4
d06,u4,8/1/24 10:01,Alder,p2,disconnected,,k6
d07,u7,8/1/24 12:00,Elm,p1,disconnected,,k99
d08,u3,8/10/24 1:00,Cedar,p2,,,k5
"""


def parse_rows(text: str) -> list[tuple]:
    rows = []
    for line in text.strip().splitlines():
        fields = line.split(",")
        rows.append(tuple(f if f != "" else None for f in fields))
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def golden_events(spark):
    return from_frames(
        frame(spark, parse_rows(SELECTED)),
        frame(spark, parse_rows(CREATED)),
        frame(spark, parse_rows(DISCONNECTED)),
    )


def event_row(event_id, user_id, timestamp, institution, provider, type_, source=None, credential=None) -> tuple:
    return (event_id, user_id, timestamp, institution, provider, type_, source, credential)


__all__ = ["EVENT_COLUMNS", "golden_events", "event_row", "frame", "parse_rows"]
