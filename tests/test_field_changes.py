"""Daily field changes on small rows made up for the test."""

from __future__ import annotations

import datetime as dt

from runlens.plans.field_changes import changed_fields, daily_requests


def test_each_day_starts_from_the_one_before(spark, tmp_path):
    columns = ("row_no long, sheet string, phone string, date string, rp_name string, rp_duedate string, rp_apptdate string, "
               "rp_ispregnant string, rp_ispuerperium string, rp_isaux_decl string, rp_isvocal_decl string, "
               "rp_prosperapal string, rp_auxBB string, ext_clues string, ext_folio string")

    def row(no, sheet, phone, date, name="", pregnant="", clinic=""):
        return (no, sheet, phone, date, name, "a punto", "", pregnant, "", "", "", "", "", clinic, "")

    roster = spark.createDataFrame([
        row(1, "estatus", "2", "1/03/2026", pregnant="1"),      # nobody has this phone yet
        row(2, "capturadas", "1", "01/03/2026", name="Eva"),
        row(3, "capturadas", "1", "01/03/2026", name="Ana"),    # back to the name that the day began with
        row(4, "altas_remotas", "2", "02/03/2026", name="Luz", clinic="k"),
        row(5, "estatus", "2", "03/03/2026", pregnant="0"),
        row(6, "estatus", " ", "03/03/2026", pregnant="0"),
        row(7, "estatus", "1", "pronto", pregnant="0"),
        row(8, "rescate", "1", "03/03/2026", name="Sol"),
    ], columns)
    clinics = spark.createDataFrame([("k", "1"), ("k", "2")], "clues string, cl_treatmentArm string")
    contacts = spark.createDataFrame([("c1", ["tel:+521"], {"rp_name": "Ana"})],
                                     "uuid string, urns array<string>, fields map<string,string>")
    requests = daily_requests(roster, clinics, str(tmp_path))
    got = {tuple(r) for r in changed_fields(requests, contacts).collect()}
    first, second, third = (dt.date(2026, 3, d) for d in (1, 2, 3))
    new = "tel:+522"
    assert got == {
        (first, "c1", "rp_datemodified", None, "01/03/2026"),
        (second, new, "rp_name", None, "Luz"), (second, new, "ext_clues", None, "k"),
        (second, new, "ext_cl_treatmentarm", None, "2"), (second, new, "rp_datemodified", None, "02/03/2026"),
        # Status rows keep their date cells as they are; sign-ups have the placeholder blanked.
        (third, new, "rp_duedate", None, "a punto"), (third, new, "rp_ispregnant", None, "0"), (third, new, "rp_datemodified", "02/03/2026", "03/03/2026"),
    }
    assert [r.row_no for r in spark.read.parquet(f"{tmp_path}/unresolved").collect()] == [6]
