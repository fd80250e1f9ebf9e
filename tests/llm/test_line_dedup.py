"""Lines go where most pages of their host hold them, and stay elsewhere."""

from __future__ import annotations

from pyspark.sql import functions as F

from logweave.llm.line_dedup import drop_site_boilerplate, host_of, visible_lines

SCHEMA = "page_id bigint, url string, html string, host string, common string"


def test_lines_common_on_a_host_are_dropped(spark):
    menu = "<nav><a href='/'>Home</a></nav>"
    rows = [(i, f"https://A.example/{i}", f"{menu}<p>text {i}</p><p>{'note' if i < 3 else 'own'}</p>") for i in range(10)]
    rows += [(20 + i, f"http://b.example:80/{i}", f"{menu if i == 0 else ''}<p>note</p>") for i in range(2)]
    rows += [(30, None, f"{menu}alone"), (31, "https://a.example/null", None)]
    got = {r["page_id"]: (r["host"], r["text"], r["n_lines"], r["n_dropped"]) for r in drop_site_boilerplate(
        spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)).collect()}
    assert got[1] == ("a.example", "text 1\nnote", 3, 1)  # 3 of 11 pages hold the note
    assert got[5] == ("a.example", "text 5", 3, 2)
    assert got[20] == ("b.example", "Home", 2, 1)  # both pages hold the note, one the menu
    assert got[30] == (None, "Home\nalone", 2, 0)
    assert got[31] == ("a.example", "", 0, 0)
    assert drop_site_boilerplate(spark.createDataFrame([], SCHEMA)).count() == 0


def test_visible_lines_and_hosts(spark):
    html = "<!DOCTYPE html><title>T</title><script>if (a<b) '<p>'</script><p>One <b>bold</b> word<br>1 < 2<!-- x --> "
    row = spark.createDataFrame([(html,)], "html string").select(visible_lines(F.col("html"))).first()
    assert row[0] == ["T", "One bold word", "1 < 2"]
    urls = ["http://u:p@Host.org:8080/x", "//no", "mailto:a@b", None, "https://h?q"]
    got = spark.createDataFrame([(u,) for u in urls], "url string").select(host_of(F.col("url"))).collect()
    assert [r[0] for r in got] == ["host.org", None, None, None, "h"]
