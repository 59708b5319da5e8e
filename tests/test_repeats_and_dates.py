"""Repeated register lines and typing delays, against stated values and a search of every line's neighbours."""

import datetime as dt
import math
import random
from statistics import median

import pytest

from helpers import rows_of
from legajo.operators import entry_dates, repeats
from legajo.sources.tables import SCHEMAS

FIELDS = [f.name for f in SCHEMAS["case_intake"].fields]


def intake(spark, lines):
    """Register lines from (row_id, sheet_row, other columns)."""
    rows = []
    for row_id, sheet_row, given in lines:
        line = dict(source_file="a.xlsx", dependencia="J1", fecha_ingreso="2024-01-02", ipp="1", tipo_tramite=None,
                    caratula_anonimizada="x", responsable=None, delito="hurto", observaciones=None) | given
        rows.append(tuple({"row_id": row_id, "sheet_row": sheet_row, **line}[f] for f in FIELDS))
    return spark.createDataFrame(rows, SCHEMAS["case_intake"])


BLANK = dict(fecha_ingreso=None, ipp=None, caratula_anonimizada=None, delito=None)


def test_lines_repeat_only_equal_content(spark):
    found = repeats.find_repeats(intake(spark, [
        (1, 9, {}), (2, 5, {"ipp": " 1 "}), (3, 5, {"delito": "hurto\t"}),       # one content, edges aside
        (4, 2, {"delito": "Hurto"}), (5, 2, {"observaciones": ""}), (6, 2, {"dependencia": "J2"}),
        (7, 2, {"ipp": "1x", "caratula_anonimizada": ""}), (8, 2, {"ipp": "1", "caratula_anonimizada": "x", "delito": None}),
        (9, 1, BLANK), (10, 1, BLANK), (11, 3, BLANK | {"tipo_tramite": ""}), (12, 4, BLANK | {"tipo_tramite": " "}),
    ]))
    assert rows_of(found) == sorted([(1, 2, True, 3), (2, 2, False, 3), (3, 2, True, 3),
                                     (11, 11, False, 2), (12, 11, True, 2)], key=repr)


def register(seed):
    """Two workbooks with late, undated and repeated sheet rows: made up for the test."""
    rng, lines, row_id = random.Random(seed), [], 0
    for name, n in (("a.xlsx", 700), ("b.xlsx", 20), ("c.xlsx", 1)):
        for k in range(n):
            row_id += 1
            day = dt.date(2019, 6, 1) + dt.timedelta(days=k // 2 - (rng.randrange(500) if rng.random() < 0.2 else 0))
            text = rng.choice(["s/d", None, "2023-02-30"]) if rng.random() < 0.15 else rng.choice([f"{day}", f" {day} 13:00:00"])
            lines.append((row_id, rng.randrange(k, k + 3), {"source_file": name, "dependencia": name[0], "fecha_ingreso": text,
                                                          "ipp": rng.choice(["PP-00-01-000001-20/01 ", "x", None])}))
    return lines


def neighbours(lines):
    """(line, own day, days around it) for every line, by walking through its workbook."""
    def day(text):
        try:
            return dt.date.fromisoformat((text or "").strip()[:10])
        except ValueError:
            return None
    for name in {x[2]["source_file"] for x in lines}:
        ordered = sorted((x for x in lines if x[2]["source_file"] == name), key=lambda x: (x[1], x[0]))
        days = [day(x[2]["fecha_ingreso"]) for x in ordered]
        for i, x in enumerate(ordered):
            before = [d for d in days[:i] if d][-25:]
            after = [d for d in days[i + 1:] if d][:25]
            yield x, days[i], [d.toordinal() for d in before + [days[i]] * (days[i] is not None) + after]


@pytest.mark.parametrize("piece", [25, 60, 100_000])
def test_delays_equal_a_walk_through_the_workbooks(spark, piece):
    lines = register(piece)
    want = {}
    for x, own, around in neighbours(lines):
        if own:
            late = max(0, math.floor(median(around) - own.toordinal()))
            band = sum(late > high for high in (7, 30, 90, 180, 365))
            want.setdefault(x[2]["dependencia"], [0] * 6)[band] += 1
    found = {}
    for r in entry_dates.late_entry_audit(intake(spark, lines), piece).orderBy("dependencia", "orden").collect():
        found.setdefault(r.dependencia, []).append(r.lineas)
        assert r.porcentaje == pytest.approx(100 * r.lineas / sum(want[r.dependencia]))
        assert r.tramo == ("0-7", "8-30", "31-90", "91-180", "181-365", "366+")[r.orden - 1]
    assert found == want


@pytest.mark.parametrize("piece", [25, 100_000])
def test_proposed_dates_equal_a_walk_through_the_workbooks(spark, piece):
    lines = register(piece)
    want = {}
    for x, own, around in neighbours(lines):
        if own is None:
            date = dt.date.fromordinal(math.floor(median(around))) if around else None
            year = 2020 if "/" in (x[2]["ipp"] or "") else None
            want[x[0]] = (date, year, date.year == year if date and year else None)
    found = entry_dates.undated_line_recovery(intake(spark, lines), piece).collect()
    assert {r.row_id: (r.fecha_propuesta, r.anio_ipp, r.confirmada) for r in found} == want
