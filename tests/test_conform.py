"""Conforming rows to declared types; the rows are made up for the test."""

from datetime import datetime
from fxloom.operators.snapshots import decode_payloads
from fxloom.sources.documents import read_snapshot_files


def test_read_snapshot_files(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"response": {"date": "2024-01-02", "base": "RUB", "rates": {"USD": 0.015625}}}')
    (tmp_path / "b.json").write_text("<html>not json</html>")
    docs = decode_payloads(read_snapshot_files(spark, str(tmp_path)), "value")
    got = sorted((r.source.rsplit("/", 1)[-1], r.accepted, r.reason) for r in docs.collect())
    assert got == [("a.json", True, None), ("b.json", False, "not_json")]
