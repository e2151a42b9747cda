"""Header rule, validation, quarantine and per-file status on hand-built files."""

from decimal import Decimal

from conftest import HEADER, make_lines, sale_line, tab

from storeledger.operators.headers import drop_header_lines, first_lines
from storeledger.plans import diagnostics
from storeledger.plans import sales as sp


def test_first_line_is_header_even_when_data(spark):
    data = sale_line('"0001"', '"01"', "5.00")
    lines = make_lines(spark, {"a.csv": [HEADER, data], "b.csv": [data, "other"]})
    got = {r.extract_file: r.first_line for r in first_lines(lines).collect()}
    assert got == {"a.csv": HEADER, "b.csv": data}


def test_header_copies_dropped_per_file_only(spark):
    data = sale_line('"0001"', '"01"', "5.00")
    lines = make_lines(
        spark,
        {
            "a.csv": [HEADER, data, HEADER, HEADER.lower(), data],
            "b.csv": [data, HEADER, data, data + " "],
        },
    )
    kept = sorted((r.extract_file, r.line_no) for r in drop_header_lines(lines).collect())
    # a.csv: both header copies go, the lower-case variant stays.
    # b.csv (no header): its first data line and every exact copy go.
    assert kept == [("a.csv", 2), ("a.csv", 4), ("a.csv", 5), ("b.csv", 2), ("b.csv", 4)]


def test_import_keys_amounts_and_repeats(spark):
    lines = make_lines(
        spark,
        {
            "a.csv": [
                HEADER,
                sale_line('"0001000973"', '"0043"', '" 20.41 "'),
                sale_line('"0001000973"', '"0043"', '" 20.41 "'),
                sale_line('"00"7', "0000", "1.2345E+03"),
                sale_line("0A1", '"00B2"', "0.005") + "\tnote\twith\ttabs",
            ]
        },
    )
    rows = sorted(tuple(r) for r in sp.import_sales(lines).collect())
    assert rows == [
        ("a.csv", 2, "43", "1000973", Decimal("20.41")),
        ("a.csv", 3, "43", "1000973", Decimal("20.41")),
        ("a.csv", 4, "", "7", Decimal("1234.50")),
        ("a.csv", 5, "B2", "A1", Decimal("0.01")),
    ]


def test_quoted_tab_shifts_fields(spark):
    shifted = tab("x", '"0001"', '"01"', '"desc with', 'tab"', *([""] * 8), "9.99", "12.00")
    lines = make_lines(spark, {"a.csv": [HEADER, shifted]})
    rows = sp.import_sales(lines).collect()
    # Field 13 is now the 14th raw field, the amount moved to field 14.
    assert [r.amount for r in rows] == [Decimal("9.99")]
    odd = diagnostics.quoted_tab_lines(lines).collect()
    assert [(r.line_no, r.field_count, r.first_odd_field) for r in odd] == [(2, 15, 3)]


def test_malformed_line_rejects_whole_file(spark):
    good = sale_line('"0001"', '"01"', "5.00")
    lines = make_lines(
        spark,
        {
            "blank.csv": [HEADER, good, ""],
            "short.csv": [HEADER, good, tab("a", "b", "c")],
            "amount.csv": [HEADER, good, sale_line('"0099"', '"77"', "12,50")],
            "nan.csv": [HEADER, sale_line('"0099"', '"77"', "NaN"), good],
            "fine.csv": [HEADER, good],
            "header_only.csv": [HEADER],
        },
    )
    assert {r.extract_file for r in sp.import_sales(lines).collect()} == {"fine.csv"}
    quarantine = sorted(tuple(r) for r in diagnostics.malformed_extract_lines(lines).collect())
    assert quarantine == [
        ("amount.csv", 3, sale_line('"0099"', '"77"', "12,50"), "bad_amount"),
        ("blank.csv", 3, "", "short"),
        ("nan.csv", 2, sale_line('"0099"', '"77"', "NaN"), "bad_amount"),
        ("short.csv", 3, tab("a", "b", "c"), "short"),
    ]


def test_float32_mode_accepts_type_suffix(spark):
    lines = make_lines(spark, {"a.csv": [HEADER, sale_line('"0001"', '"01"', "12.5f")]})
    assert sp.import_sales(lines, "exact").count() == 0
    assert [r.amount for r in sp.import_sales(lines, "float32").collect()] == [Decimal("12.5")]


def test_file_validation_status(spark):
    good = sale_line('"0001"', '"01"', "5.00")
    lines = make_lines(
        spark,
        {"ok.csv": [HEADER, good, HEADER], "bad.csv": [HEADER, good, "", tab("q")], "h.csv": [HEADER]},
    )
    files = spark.createDataFrame([("ok.csv",), ("bad.csv",), ("h.csv",), ("empty.csv",)], "extract_file string")
    got = {r.extract_file: tuple(r)[1:] for r in diagnostics.extract_file_validation(lines, files).collect()}
    assert got == {
        "ok.csv": (3, 2, 0, None, "passed"),
        "bad.csv": (4, 1, 2, 3, "failed"),
        "h.csv": (1, 1, 0, None, "passed"),
        "empty.csv": (0, 0, 0, None, "empty"),
    }


def test_duplicate_lines_counted_per_file(spark):
    a = sale_line('"0001"', '"01"', "5.00")
    lines = make_lines(spark, {"f.csv": [HEADER, a, a, "", "", a], "g.csv": [HEADER, a]})
    got = sorted(tuple(r) for r in diagnostics.duplicate_extract_lines(lines).collect())
    assert got == [("f.csv", "", 2, 4), ("f.csv", a, 3, 2)]


def test_file_facts_decide_failures_in_one_aggregate(spark):
    from storeledger.operators.headers import plan_import

    good = sale_line('"0001"', '"01"', "5.00")
    short = tab("only", "three", "fields")
    lines = make_lines(
        spark,
        {
            "copies.csv": [HEADER, good, HEADER, good],
            "lower.csv": [HEADER, good, HEADER.lower()],
            "headerless.csv": [good, good, sale_line('"0002"', '"01"', "6.00")],
            "short_first.csv": [short, good, short, short],
            "two_bad.csv": [HEADER, short, tab("x")],
            "one_bad_repeated.csv": [HEADER, short, short],
            "header_only.csv": [HEADER, HEADER],
        },
    )
    plan = plan_import(lines)
    assert sorted(plan.failed_names) == ["lower.csv", "one_bad_repeated.csv", "two_bad.csv"]
    heads = {r.extract_file: r.first_line for r in plan.heads.collect()}
    assert heads["short_first.csv"] == short and heads["headerless.csv"] == good
    imported = sorted((r.extract_file, r.line_no) for r in sp.import_sales(lines).collect())
    assert imported == [("copies.csv", 2), ("copies.csv", 4), ("headerless.csv", 3), ("short_first.csv", 2)]


def test_import_plan_fallback_matches_collected_plan(spark):
    from storeledger.operators.headers import plan_import

    good = sale_line('"0001"', '"01"', "5.00")
    lines = make_lines(
        spark,
        {"a.csv": [HEADER, good, HEADER], "b.csv": [HEADER, good, "bad"], "c.csv": [good, good, sale_line('"7"', '"2"', "1.50")]},
    )
    collected = plan_import(lines)
    distributed = plan_import(lines, max_rows=1)
    assert collected.failed_names == ["b.csv"] and distributed.failed_names is None
    for plan in (collected, distributed):
        body = sp.passing_body(lines, plan=plan)
        assert sorted((r.extract_file, r.line_no) for r in body.collect()) == [("a.csv", 2), ("c.csv", 3)]
        assert [r.extract_file for r in plan.rejected(lines).select("extract_file").distinct().collect()] == ["b.csv"]
