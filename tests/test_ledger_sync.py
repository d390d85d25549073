"""The stored ledger kept in step with a small made-up mirror of the site."""

import os
import zipfile

import pytest

from carelake.plans.ledger_sync import read_synced_ledger, sync_ledger
from carelake.plans.site import Site
from carelake.sinks.tables import read_current
from carelake.sources import listing

HEAD = "line_id;DATA;REG_ANS;CD_CONTA_CONTABIL;VL_SALDO_INICIAL;VL_SALDO_FINAL\n"


class Mirror:
    """Archives with the time stamps their listing shows."""

    def __init__(self, root):
        self.root, self.site, self.stamps = root, Site(f"file://{root}", index="index.html"), {}

    def put(self, name, stamp, *lines):
        path = f"{self.root}/{self.site.ledger}/{name}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with zipfile.ZipFile(path, "w") as zf:
            zf.writestr("a.csv", HEAD + "".join(f"{n};2025-01-01; 000001 ;311;1,00;{closing}\n" for n, closing in lines))
        self.stamps[name] = stamp

    def list(self):
        folder = f"{self.root}/{self.site.ledger}"
        years = sorted({name[:4] for name in self.stamps})
        os.makedirs(folder, exist_ok=True)
        with open(f"{folder}/index.html", "w") as f:
            f.write("".join(f'<a href="{y}/">{y}/</a> 2026-01-01 00:00 -\n' for y in years))
        for year in years:
            with open(f"{folder}/{year}/index.html", "w") as f:
                f.write("".join(f'<a href="{n[5:]}">{n[5:]}</a> {s}  1.2M\n' for n, s in self.stamps.items() if n[:4] == year))


def rows(df):
    return sorted((r.line_id, r.source_file, float(r.movement), r.fetched_in) for r in df.collect())


def test_visits_take_only_what_changed(spark, scratch):
    mirror, store = Mirror(f"{scratch}/site"), f"{scratch}/store"
    mirror.put("2024/4T2024.zip", "2025-01-01 10:00", (1, "2,00"))
    mirror.put("2025/1T2025.zip", "2025-05-01 10:00", (2, "3,00"), (3, "4,00"))
    mirror.put("2025/2T2025.zip", "2025-08-01 10:00", (4, "5,00"))
    mirror.list()
    first = rows(sync_ledger(spark, mirror.site, store, f"{scratch}/w1"))
    assert first == [(1, "2024/4T2024.zip", 1.0, 1), (2, "2025/1T2025.zip", 2.0, 1), (3, "2025/1T2025.zip", 3.0, 1), (4, "2025/2T2025.zip", 4.0, 1)]

    mirror.put("2024/4T2024.zip", "2025-01-01 10:00", (1, "999,00"))  # same time stamp and size: not fetched
    mirror.put("2025/1T2025.zip", "2025-05-02 10:00", (2, "3,50"))
    mirror.put("2025/3T2025.zip", "2025-11-01 10:00", (5, "6,00"))
    del mirror.stamps["2025/2T2025.zip"]
    mirror.list()
    second = rows(sync_ledger(spark, mirror.site, store, f"{scratch}/w2"))
    assert second == [(1, "2024/4T2024.zip", 1.0, 1), (2, "2025/1T2025.zip", 2.5, 2), (5, "2025/3T2025.zip", 5.0, 2)]
    assert rows(sync_ledger(spark, mirror.site, store, f"{scratch}/w3")) == second
    outcomes = {r.source_file: (r.outcome, r.fetched_in) for r in read_current(spark, f"{store}/archives").collect()}
    assert outcomes == {"2024/4T2024.zip": ("fetched", 1), "2025/1T2025.zip": ("fetched", 2), "2025/2T2025.zip": ("withdrawn", None), "2025/3T2025.zip": ("fetched", 2)}


def test_failures_keep_earlier_lines_and_are_made_up_for(spark, scratch):
    mirror, store = Mirror(f"{scratch}/site"), f"{scratch}/store"
    mirror.list()
    with pytest.raises(ValueError, match="lists no ledger archive"):
        sync_ledger(spark, mirror.site, store, f"{scratch}/w0")
    mirror.put("2025/1T2025.zip", "2025-05-01 10:00", (1, "2,00"))
    mirror.list()
    before = rows(sync_ledger(spark, mirror.site, store, f"{scratch}/w1"))

    mirror.put("2025/1T2025.zip", "2025-05-02 10:00", (1, "3,00"))
    broken = f"{scratch}/site/{mirror.site.ledger}/2025/1T2025.zip"
    with open(broken, "wb") as f:
        f.write(b"no archive")
    mirror.stamps["2025/2T2025.zip"] = "2025-08-01 10:00"  # listed, but not there
    mirror.list()
    assert rows(sync_ledger(spark, mirror.site, store, f"{scratch}/w2")) == before
    outcomes = {r.source_file: r.outcome for r in read_current(spark, f"{store}/archives").collect()}
    assert outcomes == {"2025/1T2025.zip": "unreadable", "2025/2T2025.zip": "absent"}

    mirror.put("2025/1T2025.zip", "2025-05-02 10:00", (1, "3,00"))
    mirror.put("2025/2T2025.zip", "2025-08-01 10:00", (2, "x"))  # a malformed amount fails the visit
    mirror.list()
    with pytest.raises(Exception):
        sync_ledger(spark, mirror.site, store, f"{scratch}/w3")
    assert rows(read_synced_ledger(spark, store)) == before
    mirror.put("2025/2T2025.zip", "2025-08-01 10:00", (2, "5,00"))
    assert rows(sync_ledger(spark, mirror.site, store, f"{scratch}/w4")) == [(1, "2025/1T2025.zip", 2.0, 3), (2, "2025/2T2025.zip", 4.0, 3)]


def test_entries_of_a_listing(spark):
    page = """<!-- <a href="no.zip">no</a> 2020-01-01 00:00 1K -->
    <tr><td><A title='<b>' HREF="a.zip">a 2019-01-01 00:00</A></td><td align="right">2026-04-13 09:30  </td><td>1.2M</td></tr>
    <a href='b.zip'>b</a>   13-Apr-2026 09:30   1234
    <a name="x">x</a> 2026-04-13 09:30 5K <a href="c/">c</a> -"""
    found = listing.listed_entries(spark.createDataFrame([("u/", page)], "url string, html string")).collect()
    assert [tuple(r)[1:] for r in found] == [("a.zip", "2026-04-13 09:30", "1.2M"), ("b.zip", "13-Apr-2026 09:30", "1234"), ("c/", "", "")]
