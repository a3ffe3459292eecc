"""Reading keyed JSON report lines back, damaged ones included."""

from __future__ import annotations

from storepulse.sinks.reports import read_keyed_json


def test_only_whole_exact_lines_are_read(spark, tmp_path):
    good = ['"Toys, Games"\t["a \\"b\\", [c]",1.50,2.00]', '"Home Décor"\t["x\\\\",7,null]', '"E"\t[null, -3.5, 1.100]']
    bad = [  # lines damaged for this test
        '"X"\t["X",1.50,2.00] junk', '"W"\t["W",1.50,2.00]]', '"R"\t["r",1.555,2.00]', '"T" ["t",1,2]',
        '"S"\t["s",1]', '"N"\t["n",null,2]', 'K\t["k",1,2]', '"B"\t["b\\q",1,2]', '"Q"\t["q",1,2', '']
    (tmp_path / "part-0").write_text("\n".join(good + bad) + "\n", encoding="utf-8")
    (tmp_path / "other").write_text(good[0], encoding="utf-8")
    rows, malformed = read_keyed_json(spark, str(tmp_path))
    got = {(r.category, r.product_name, str(r.total_revenue), str(r.price)) for r in rows.collect()}
    assert got == {("Toys, Games", 'a "b", [c]', "1.50", "2.00"), ("Home Décor", "x\\", "7.00", "None"),
                   ("E", None, "-3.50", "1.10")}
    assert sorted(r.line for r in malformed.collect()) == sorted(bad)
