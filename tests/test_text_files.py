"""Loading claims from text files with made-up faults."""

import datetime as dt

from claimlake.sources.schemas import CLAIMS
from claimlake.sources.text import CSV_OPTIONS, load_text_claims

#: What stands in the file for a column, and what is loaded.
DATES = [("2024-02-29", dt.date(2024, 2, 29)), ("2023-02-29", None), ("2024-1-5", None), ("2024", None), ("n/a", None), (" 2024-03-01 ", dt.date(2024, 3, 1)), (None, None), ("", None)]
AMOUNTS = [("12.50", 12.5), ("-50", -50.0), ("1e3", 1000.0), ("NaN", None), ("n/a", None), ("12,50", None), ("1.0d", None), ("Infinity", None)]
TEXTS = ["plain", "", None, "  edges \t", 'a "quoted" text', "two\nlines", "a\r\nb", "007"]


def test_values_survive_or_are_reported(spark, tmp_path):
    columns = [f.name for f in CLAIMS.fields]
    rows = []
    for i, ((date, _), (amount, _), text) in enumerate(zip(DATES, AMOUNTS, TEXTS)):
        row = dict.fromkeys(columns) | {"claim_id": f"C{i}", "batch_id": "001", "service_date": date, "paid_amount": amount, "diagnosis_description": text}
        rows.append((*row.values(), "more"))
    source = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in [*columns, "extra"])).repartition(3)
    source.write.options(**CSV_OPTIONS).csv(str(tmp_path / "in"))
    got = {r.claim_id: r for r in load_text_claims(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()}
    assert len(got) == len(rows)
    reports = set()
    for i, ((date, day), (amount, value), text) in enumerate(zip(DATES, AMOUNTS, TEXTS)):
        r = got[f"C{i}"]
        assert (r.batch_id, r.service_date, r.paid_amount, r.diagnosis_description, r.extra) == ("001", day, value, text, "more")
        bad = [c for c, given, read in (("service_date", date, day), ("paid_amount", amount, value)) if given not in (None, "", "NaN") and read is None]
        assert r.rejected_columns == (";".join(bad) or None)
        reports |= {("001", f"C{i}", c, date if c == "service_date" else amount) for c in bad}
    found = spark.read.parquet(str(tmp_path / "out" / "rejected_values"))
    assert {tuple(r) for r in found.collect()} == reports and found.count() == len(reports)
