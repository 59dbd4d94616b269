"""Tests for the CSV readers. All file contents, including malformed values, are synthetic."""

import csv
import gzip
import io
import random
import re
from datetime import date, datetime
from itertools import cycle

import pytest
from pyspark.sql.functions import spark_partition_id

from shelfcast import load_sales
from shelfcast.operators.coercion import normalize_types
from shelfcast.schema import SALES_COLUMNS
from shelfcast.sources import csv_files, csv_lines
from shelfcast.sources.csv_files import (
    HOLIDAY_TYPES,
    STORE_TYPES,
    read_holidays_csv,
    read_sales_csv,
    read_stores_csv,
)
from shelfcast.sources.csv_lines import read_ordered_records, read_records
from shelfcast.sources.files import HadoopFileSystem
from tests.builders import NAN, collect_column, settings, table, collect_tuples
from tests.comparison import assert_same_table

LINE_ENDINGS = {
    "lf": ["\n"],
    "crlf": ["\r\n"],
    "cr": ["\r"],
    "mixed": ["\n", "\r", "\r\n", "\n\n"],
}
SALES_HEADER = "date,store_nbr,family,sales,onpromotion\n"
STORES_CSV = 'cluster,type,state,city,store_nbr\n3,D,North,"Quay, Old",1\nNA,,,,2\n'
HOLIDAYS_CSV = """date,type,locale,locale_name,description,transferred
2017-01-02,Event,Local,Elsewhere," Night
market ",False
,Holiday,National,All,Undated,
2017-01-02,Holiday,National,All,Second,True
"""


@pytest.fixture
def write(tmp_path):
    def write_file(name, text):
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
        return str(path)

    return write_file


def test_invalid_values_and_missing_fields_become_null(spark, write):
    lines = "2017/01/03, 1.9 ,\tTEA,1e1,NA\nsoon,x,,NaN,yes\n20170104,2\n"
    path = write("sales.csv", SALES_HEADER + lines)
    assert collect_tuples(read_sales_csv(spark, path), SALES_COLUMNS) == [
        (date(2017, 1, 3), 1, "TEA", 10.0, None),
        (date(2017, 1, 4), 2, None, None, None),
        (None, None, None, None, None),
    ]


def test_each_file_is_parsed_with_its_own_header(spark, write, tmp_path):
    write("in/a b%20.csv", SALES_HEADER + "2017-01-01,1,TEA,5,0\n")
    reordered_header = "onpromotion,sales,family,store_nbr,date,a.b\r\n"
    write("in/b[1].csv", reordered_header + "2,6,JAM,7,2017-01-02,x\r\n")
    write(
        "in/c.csv.gz",
        "\ufeff" + SALES_HEADER.replace(",", " , ") + "2017-01-03,1,OIL,7,0\n",
    )
    write("in/empty.csv", "")
    sales = read_sales_csv(spark, str(tmp_path / "in"))
    assert sales.columns == [*SALES_COLUMNS, "a.b"]
    assert [tuple(row)[1:] for row in sales.orderBy("date").collect()] == [
        (1, "TEA", 5, 0, None),
        (7, "JAM", 6, 2, "x"),
        (1, "OIL", 7, 0, None),
    ]


@pytest.mark.parametrize(
    "extra", [[], ["two\nlines", '"\n"', "x\n\ny"]], ids=["flat", "broken"]
)
def test_text_is_preserved_across_file_splits(spark, tmp_path, extra):
    notes = [
        'say "hi", twice',
        "back\\",
        '\\"',
        "棚卸し ✓",
        "#1",
        "x" * 10_000,
        *extra,
    ] * 20
    with open(tmp_path / "sales.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator="\n")
        writer.writerow(["note", "row_id", *SALES_COLUMNS])
        writer.writerows(
            [note, n, "2017-01-01", 1, "TEA", 1, 0] for n, note in enumerate(notes)
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "30000"}):
        sales = read_sales_csv(spark, str(tmp_path / "*.csv"))
        assert collect_column(sales, "note", "row_id") == notes
        assert sales.rdd.getNumPartitions() > 1


def test_field_can_span_many_lines_and_splits(spark, write):
    family = "\n".join(map(str, range(12_000)))
    path = write(
        "sales.csv",
        f'{SALES_HEADER}2017-01-01,1,"{family}",5,0\n2017-01-02,1,TEA,6,0\n',
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "15000"}):
        assert collect_column(read_sales_csv(spark, path), "family", "date") == [
            family,
            "TEA",
        ]


@pytest.mark.parametrize("split_bytes", [30, 150])
def test_records_are_independent_of_split_boundaries(spark, write, split_bytes):
    rng = random.Random(split_bytes)
    lines = [
        "a,b",
        'a,"b',
        'b"',
        '"',
        '",c',
        'a","b',
        "",
        '"a","b"',
        'x""y',
        'a"b',
        'a,"',
        '",","',
    ]
    files = [rng.choices(lines, k=6 * split_bytes) for _ in range(2)] + [['a,"'] * 41]
    paths = [
        write(f"{n}.csv", "\n".join(["", "a,b", *body])) for n, body in enumerate(files)
    ]
    for num_columns in (2, 3):
        with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
            records = read_records(spark, paths, num_columns, "\n")
        assert sorted(records.collect()) == sorted(
            read_ordered_records(spark, paths, num_columns).collect()
        )


def to_csv_text(rows: list[list], endings: list[str]) -> str:
    """Serialize rows with ``csv.writer``, cycling through ``endings`` as line terminators."""

    def format_row(row: list) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(row)
        return buffer.getvalue().removesuffix("\r\n")

    return "".join(
        format_row(row) + ending for row, ending in zip(rows, cycle(endings))
    )


def test_random_text_round_trips_with_any_line_ending(spark, write, tmp_path):
    rng = random.Random(1)
    alphabet = 'ab,,""\r\n\n\N{LINE SEPARATOR}'
    expected = []
    for name, endings in LINE_ENDINGS.items():
        texts = [
            "".join(rng.choices(alphabet, k=rng.randint(1, 9))) for _ in range(800)
        ]
        rows = [(note, f"{name} {n}", texts[-n]) for n, note in enumerate(texts[:400])]
        csv_rows = [
            [note, label, "2017-01-01", 1, 5, 0, family] for note, label, family in rows
        ]
        header = [
            "note",
            "label",
            "date",
            "store_nbr",
            "sales",
            "onpromotion",
            "family",
        ]
        write(f"in/{name}.csv", to_csv_text([header, *csv_rows], endings))
        expected += rows
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        sales = read_sales_csv(spark, str(tmp_path / "in"))

    assert collect_tuples(
        sales.where("sales = 5"), ["note", "label", "family"]
    ) == sorted(expected)
    assert sales.count() == len(expected) and sales.rdd.getNumPartitions() > 20


@pytest.mark.parametrize("name", ["lf", "crlf", "cr"])
def test_large_multiline_file_is_partitioned_with_any_line_ending(spark, write, name):
    text = make_thousand_row_csv({20: '1,0,"two\nlines"'}).replace(
        "\n", *LINE_ENDINGS[name]
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        sales = read_sales_csv(spark, write("sales.csv", text))
    partition_sizes = collect_column(
        sales.groupBy(spark_partition_id()).count(), "count", "count"
    )
    assert sum(partition_sizes) == 1000 and partition_sizes[-1] < 150


@pytest.mark.parametrize("name", LINE_ENDINGS)
def test_quoted_line_breaks_are_preserved_in_all_inputs(spark, write, name):
    texts = ["a\r\nb", "a\rb", "a\nb", "\r\n\r\n", "plain"]
    records = [(n, f"2017-01-0{n}", text) for n, text in enumerate(texts, 1)]
    tables = {
        "sales.csv.gz": [
            SALES_COLUMNS,
            *([day, n, text, 1, 0] for n, day, text in records),
        ],
        "stores.csv": [STORE_TYPES, *([n, text, "", "", 1] for n, _, text in records)],
        "holidays.csv": [
            HOLIDAY_TYPES,
            *([day, *[""] * 3, text, ""] for _, day, text in records),
        ],
    }
    paths = [
        write(file, "\ufeff" + to_csv_text(rows, LINE_ENDINGS[name]))
        for file, rows in tables.items()
    ]

    loaded = collect_tuples(
        load_sales(spark, *paths), ["family", "city", "holiday_name"], "date"
    )
    assert loaded == [(text,) * 3 for text in texts]
    holidays = read_holidays_csv(spark, paths[-1])
    assert collect_tuples(holidays, ["holiday_seq", "holiday_name"]) == list(
        enumerate(texts, 1)
    )


@pytest.mark.parametrize("note", ["two\nlines", "\nbelow"])
def test_splits_resolve_records_locally_when_all_are_multiline(spark, write, note):
    path = write(
        "sales.csv", make_thousand_row_csv(dict.fromkeys(range(1000), f'1,0,"{note}"'))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8000"}):
        lines = csv_lines._read_lines(spark, [path], "\n")
    line_counts = dict(
        csv_lines._classify_quoted_lines(lines).groupBy("lane").count().collect()
    )
    assert (
        sum(line_counts.values()) == 2000
        and line_counts.pop(None) <= 4 * len(line_counts) < 30
    )


def test_only_multiline_records_are_shuffled(spark, write):
    sales = read_sales_csv(
        spark, write("sales.csv", make_thousand_row_csv({20: '1,0,"two\nlines"'}))
    )
    plan = sales._jdf.queryExecution().executedPlan().toString()
    single_line_plan, _, multiline_plan = plan.partition("ObjectHashAggregate")

    assert not re.search("Python|InArrow|InPandas", plan)
    assert "Scan" in single_line_plan and "hashpartitioning" not in single_line_plan
    assert re.search(
        "hashpartitioning.*BroadcastHashJoin[^\n]*Inner", multiline_plan, re.DOTALL
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffled = read_sales_csv(
            spark, write("copy.csv", make_thousand_row_csv({20: '1,0,"two\nlines"'}))
        )
        assert_same_table(shuffled, sales)


def make_thousand_row_csv(overrides: dict[int, str]) -> str:
    rows = (f"{n},2017-01-01,1,TEA,{overrides.get(n, '1,0,')}" for n in range(1000))
    return "\n".join([f"row_id,{SALES_HEADER.strip()},note", *rows])


@pytest.mark.parametrize(
    ("fields", "read"), [('"12,0,', (None, None)), ('1,0,12" pizza', (1, '12" pizza'))]
)
def test_unbalanced_quote_drops_no_rows_and_keeps_file_splittable(
    spark, write, fields, read
):
    path = write(
        "sales.csv", make_thousand_row_csv({10: fields, 20: '1,0,"a, b"', 30: '1,0,""'})
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        sales = read_sales_csv(spark, path)
        assert collect_column(sales, "row_id", "row_id") == list(range(1000))
        assert collect_tuples(sales.where("row_id = 10"), ["sales", "note"]) == [read]
        assert sales.rdd.getNumPartitions() > 5


def test_line_breaks_are_preserved_alongside_unclosed_quotes(spark, write):
    overrides = {10: '"12,0,', 20: '1,0,"a\n,,,,,,\n""b"""', 30: '"3,0,'}
    overrides |= {40: '1,0,12"', 999: '1,0,"x'}
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        sales = read_sales_csv(
            spark, write("sales.csv", make_thousand_row_csv(overrides))
        )
        assert collect_column(sales, "row_id", "row_id") == list(range(1000))
        notes = collect_column(sales.dropna(subset="note"), "note", "row_id")
        assert notes == ['a\n,,,,,,\n"b"', '12"', "x"]
        assert collect_column(sales.where("sales IS NULL"), "row_id", "row_id") == [
            10,
            30,
        ]


def test_headers_are_detected_without_opening_files_individually(
    spark, write, tmp_path, monkeypatch
):
    monkeypatch.delattr(HadoopFileSystem, "first_line")
    for n in range(5):
        write(f"in/{n}.csv", f"\n{SALES_HEADER}2017-01-01,{n},TEA,5,0\n")
    assert read_sales_csv(spark, str(tmp_path / "in")).count() == 5


def test_multiline_option_preserves_text_and_keeps_file_splittable(spark, write):
    path = write(
        "sales.csv",
        make_thousand_row_csv({10: '"12,0,', 20: '1,0,"a\nb"'}).replace("\n", "\r\n"),
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        sales = read_sales_csv(spark, path, multiline=True)
        assert collect_column(sales.dropna(subset="note"), "note", "row_id") == [
            "a\r\nb"
        ]
        assert sales.count() == 1000 and sales.rdd.getNumPartitions() > 5


def test_disabling_multiline_skips_layout_detection(
    spark, write, tmp_path, monkeypatch
):
    monkeypatch.delattr(csv_files, "file_layouts")
    write("in/a.csv", f'{SALES_HEADER}2017-01-01,1,"TEA",5,0\n')
    assert (
        read_sales_csv(spark, str(tmp_path / "in"), multiline=False).first().family
        == "TEA"
    )

    write("in/b.csv", "date,store_nbr,family,onpromotion,sales\n2017-01-01,1,TEA,0,5\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_sales_csv(spark, str(tmp_path / "in"), multiline=False).collect()


def test_reads_stores_with_expected_types(spark, write):
    stores = read_stores_csv(spark, write("stores.csv", STORES_CSV))
    assert stores.dtypes[0] == ("store_nbr", "bigint") and stores.dtypes[-1] == (
        "cluster",
        "int",
    )
    assert collect_tuples(stores, stores.columns) == [
        (1, "Quay, Old", "North", "D", 3),
        (2, None, None, None, None),
    ]


def test_holidays_preserve_file_order(spark, write):
    holidays = read_holidays_csv(spark, write("holidays.csv", HOLIDAYS_CSV))
    assert collect_tuples(holidays, ["holiday_seq", "holiday_name", "transferred"]) == [
        (1, "Night\nmarket", False),
        (2, "Undated", None),
        (3, "Second", True),
    ]
    assert collect_column(holidays.where("transferred"), "holiday_seq") == [3]


def test_rejects_multiple_holiday_files(spark, write, tmp_path):
    write("in/a.csv", HOLIDAYS_CSV)
    write("in/b.csv", HOLIDAYS_CSV)
    with pytest.raises(ValueError, match="single file"):
        read_holidays_csv(spark, str(tmp_path / "in"))


@pytest.mark.parametrize(
    ("match", "on_shared_date"),
    [("first", ["Night\nmarket"]), ("all", ["Night\nmarket", "Second"])],
)
def test_load_sales_left_joins_stores_and_holidays(spark, write, match, on_shared_date):
    sales_path = write(
        "sales.csv",
        SALES_HEADER + "2017-01-02,1,TEA,5,0\n2017-01-03,9,TEA,6,0\n,1,TEA,7,0\n",
    )
    paths = (
        sales_path,
        write("stores.csv", STORES_CSV),
        write("holidays.csv", HOLIDAYS_CSV),
    )
    loaded = load_sales(spark, *paths, holiday_match=match)
    assert collect_tuples(loaded, ["sales", "city", "holiday_name"]) == [
        *((5, "Quay, Old", name) for name in on_shared_date),
        (6, None, None),
        (7, "Quay, Old", "Undated"),
    ]


def test_extra_column_is_renamed_on_collision_with_store_attribute(spark, write):
    sales_path = write(
        "sales.csv", "type," + SALES_HEADER + "refund,2017-01-02,1,TEA,-5,0\n"
    )
    loaded = load_sales(
        spark,
        sales_path,
        write("stores.csv", STORES_CSV),
        write("holidays.csv", HOLIDAYS_CSV),
    )
    assert collect_tuples(loaded, ["booked_type", "type"]) == [("refund", "D")]


@pytest.mark.parametrize(
    ("present", "named"), [(0, "sales"), (1, "stores"), (2, "holidays")]
)
def test_error_reports_first_missing_input(spark, write, tmp_path, present, named):
    paths = [write("any.csv", "not,even,valid\n")] * present + [
        str(tmp_path / "gone")
    ] * 3
    with pytest.raises(FileNotFoundError, match=f"{named} input not found: .*gone"):
        load_sales(spark, *paths[:3])


def test_error_reports_missing_column(spark, write):
    with pytest.raises(ValueError, match="sales.csv lacks .*: onpromotion"):
        read_sales_csv(spark, write("sales.csv", "date,store_nbr,family,sales\n"))


@pytest.mark.parametrize(
    ("date_type", "given"),
    [("timestamp_ntz", datetime(2017, 1, 3, 23)), ("int", 20170103)],
)
def test_non_csv_sources_are_cast_to_sales_schema(spark, date_type, given):
    schema = (
        f"date {date_type}, store_nbr double, family int, sales int, onpromotion float"
    )
    normalized = normalize_types(table(spark, schema, [(given, 1.9, 7, 5, NAN)]))
    assert [dtype for _, dtype in normalized.dtypes] == [
        "date",
        "bigint",
        "string",
        "double",
        "double",
    ]
    assert collect_tuples(normalized, SALES_COLUMNS) == [
        (date(2017, 1, 3), 1, "7", 5.0, None)
    ]
