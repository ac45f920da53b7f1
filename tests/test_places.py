"""The nationwide table of polling places and conflicts within final lists.

All lists here are made up for the tests."""

from __future__ import annotations

import math
from collections import defaultdict

from civicsift.operators import consolidate
from civicsift.plans import jobs
from world import HEADER_NOTE, World, body

FULLWIDTH = str.maketrans("０１２３４５６７８９", "0123456789")


def _number(cell):
    """Python's own reading of a coordinate; None where it refuses."""
    try:
        value = float(cell.translate(FULLWIDTH))
    except ValueError:
        return None
    return value if math.isfinite(value) else None


def _point(lat, long):
    lat, long = _number(lat), _number(long)
    return (lat, long) if lat is not None and long is not None and abs(lat) <= 90 and abs(long) <= 180 else None


def _distance(a, b):
    (p1, l1), (p2, l2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def test_both_outputs_hold_every_final_row_once(spark, sf_small):
    lists = jobs.finalize_site_lists(spark, sf_small).collect()
    targets = {r.row_num: r for r in jobs.registry_targets(spark, sf_small).collect()}
    first = {}
    for n, t in sorted(targets.items()):
        first.setdefault((t.prefecture, t.city, t.folder_id), n)
    lists = {(r.row_num, r.position): r for r in lists if r.row_num in first.values()}
    typed = {(r.row_num, r.position): r for r in jobs.national_site_table(spark, sf_small).collect()}
    rest = {(r.row_num, r.position): r for r in jobs.quarantined_sites(spark, sf_small).collect()}
    assert typed and rest and not set(typed) & set(rest)
    assert set(typed) | set(rest) == set(lists)
    for key, row in typed.items():
        listed, target = lists[key], targets[row.row_num]
        assert (row.lat, row.long) == _point(listed.lat, listed.long)
        assert (row.prefecture, row.city) == (target.prefecture, target.city)
        assert (row.number, row.address, row.name, row.note) == (listed.number, listed.address, listed.name, listed.note)
    for key, row in rest.items():
        assert _point(row.lat, row.long) is None
        assert row == lists[key]


def _sites(spark, *rows):
    w = World(spark).group(2, "東京都", "青市", "G1")
    w.csv("F1", "G1", "青市_normalized.csv", body(HEADER_NOTE, *rows))
    return consolidate.final_sites(consolidate.merge_records(w.df("sheet_rows"), w.df("drive_items"), w.df("csv_bodies")))


def test_site_conflicts_match_a_plain_model(spark, sf_small):
    sites = consolidate.final_sites(jobs._merge_records(spark, sf_small))
    held = defaultdict(list)
    for r in sites.collect():
        if r.number and r.name:
            held[r.row_num, r.number, r.name].append(r)
    expected = {}
    for key, rows in held.items():
        if len(rows) > 1:
            last = max(rows, key=lambda r: (r.file_rank, r.record_no))
            here = _point(last.lat, last.long)
            far = [_distance(here, _point(r.lat, r.long)) for r in rows if r is not last and here and _point(r.lat, r.long)]
            expected[key] = (len(rows), len({r.address for r in rows}), sorted(r.position for r in rows), last.position,
                             max(far, default=None))
    got = {(r.row_num, r.number, r.name): r for r in jobs.site_conflicts(spark, sf_small).collect()}
    assert expected and set(got) == set(expected)
    for key, (*exact, distance) in expected.items():
        row = got[key]
        assert [row.n_rows, row.n_addresses, row.positions, row.latest_position] == exact
        assert (row.max_distance_m is None) == (distance is None)
        assert distance is None or math.isclose(row.max_distance_m, distance, rel_tol=1e-6, abs_tol=0.01)
