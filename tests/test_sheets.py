"""CSV exports of worksheets read as text tables, and the daily report, worked by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from runlens.plans import exports, reports
from runlens.sources import csv
from runlens.sources.schemas import columns, schema


def test_latin_csv_is_read_as_stripped_text(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_bytes('clave,Región,nota\r\n007, Ñuñoa ,"dos ""líneas""\r\ny más"\r\n,\xa0,1.50\r\n'.encode("latin-1"))
    table = csv.scan_text_csv(spark, str(path))
    assert [t for _, t in table.dtypes] == ["string"] * 3
    rows = [tuple(r) for r in table.collect()]
    assert rows == [("007", "Ñuñoa", 'dos "líneas"\r\ny más'), ("", "", "1.50")] or rows == [
        ("007", "Ñuñoa", 'dos "líneas"\ny más'), ("", "", "1.50")]
    assert csv.scan_text_csv(spark, str(path), subset=["nota"]).columns == ["nota"]
    assert csv.scan_text_csv(spark, str(path), strip=False).first()[1] == " Ñuñoa "


def test_worksheets_with_other_headers_are_matched_by_name(spark, tmp_path):
    for sheet, text in {"norte": "a,b\n1,2\n", "sur": "c,a\n3, 4\n5,\n"}.items():
        (tmp_path / f"sheet={sheet}").mkdir()
        (tmp_path / f"sheet={sheet}" / "export.csv").write_text(text)
    read = lambda *names: {(r.sheet, r.a, r.b, r.c) for r in csv.scan_worksheets(spark, str(tmp_path), *names).collect()}
    assert read() == {("norte", "1", "2", None), ("sur", " 4", None, "3"), ("sur", "", None, "5")}
    assert csv.scan_worksheets(spark, str(tmp_path), ["norte"]).columns == ["sheet", "a", "b"]


def test_daily_report_writes_both_tables(spark, tmp_path):
    # Made-up report rows of two days, and one contact each that is and isn't on the worklist.
    blank = {c: "" for c in columns("report_sheets")}
    sheets = [blank | {"row_no": i, "region": "norte", "fecha": day, "observaciones": "Sí, $5"} for i, day in enumerate(
        ["15/03/2026", "16/03/2026", "15/03/2026"])]
    contacts = [(who, phone, "2026-03-15T12:00:00Z", "0", "1", *[""] * 7) for who, phone in (("a", "+521"), ("b", ""))]
    spark.createDataFrame([tuple(r[c] for c in columns("report_sheets")) for r in sheets], schema("report_sheets")).write.parquet(
        f"{tmp_path}/report_sheets.parquet")
    spark.createDataFrame(contacts, schema("processed_contacts")).write.parquet(f"{tmp_path}/processed_contacts.parquet")
    out = str(tmp_path / "out")
    found = {r.table_name: (r.rows, r.path) for r in reports.daily_report(spark, str(tmp_path), "15/03/2026", out).collect()}
    assert found == {"field_report": (2, f"{out}/field_report"), "worklist": (1, f"{out}/worklist")}
    written = csv.read_csv(spark, f"{out}/field_report", schema("report_sheets"))
    assert {r.observaciones for r in written.collect()} == {"Si, 5"}
    assert [r.contact for r in reports.read_worklist(spark, f"{out}/worklist").where(F.col("row_no") == 2).collect()] == ["a"]


def test_exports_are_compressed_unless_asked_otherwise(spark, tmp_path):
    df = spark.createDataFrame([("a\nb", "")], "x string, y string")
    for options, suffix in [({}, ".csv.gz"), ({"compression": "none"}, ".csv")]:
        path = csv.write_csv(df, str(tmp_path / suffix), **options)
        assert all(p.name.endswith(suffix) for p in (tmp_path / suffix).glob("part-*"))
        assert csv.read_csv(spark, path, df.schema).collect() == df.collect()


def test_every_refreshed_export_is_compressed(spark, sf0001, tmp_path):
    rows = {r.table_name: r.rows for r in exports.refresh_all(spark, sf0001, str(tmp_path)).collect()}
    assert all(list((tmp_path / name).glob("part-*.csv.gz")) and not list((tmp_path / name).glob("part-*.csv")) for name in rows)
