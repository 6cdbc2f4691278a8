"""Reading import payloads, and the tables that a load writes. The payloads are made up, many broken on purpose."""

import json
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.helpers import (
    assert_same_rows,
    parse_ts,
    expected_rows,
    create_df,
    physical_plan,
    collect_rows,
    read_table_rows,
)
from tests.shops import EDGE_CASE_SHOP, PASSWORD, SMALL_SHOP, import_row, write_shop
from tillhouse.audits.queries import constraint_scorecard
from tillhouse.functions.value_forms import type_violation_sql, cast_value_sql
from tillhouse.imports.parsing import check_rows, parse_payloads
from tillhouse.plans import loads
from tillhouse.schema import IMPORT_ROWS, BASE_TABLES, Kind

# Text, and either the value that it is read as or why it does not fit.
VALUE_FORMS = {
    Kind.ID: {
        "-9223372036854775808": -(2**63),
        "0" * 30 + "7": 7,
        "-0": 0,
        "9223372036854775808": "out_of_range",
        **dict.fromkeys(
            ["", " 1", "1 ", "1\n", "+1", "1.0", "1e3", "٣", "-"], "bad_form"
        ),
    },
    Kind.INT: {"2147483647": 2**31 - 1, "-2147483649": "out_of_range"},
    Kind.MONEY: {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.00" + "4" + "9" * 60: Decimal("1.00"),
        "0" * 60 + "5": Decimal(5),
        "99999999.994": Decimal("99999999.99"),
        "99999999.995": "out_of_range",
        "9" * 5000: "out_of_range",
        **dict.fromkeys([".5", "5.", "1,5", "1e2", "NaN"], "bad_form"),
    },
    Kind.TIME: {
        "2020-02-29": parse_ts("2020-02-29"),
        "2022-03-13 02:30:00.5": parse_ts("2022-03-13 02:30:00.500"),
        **dict.fromkeys(["2021-02-29", "0000-01-01", "2021-1-1"], "bad_form"),
        **dict.fromkeys(["2021-01-01T00:00:00", "2021-01-01 00:00"], "bad_form"),
        **dict.fromkeys(
            [
                "2021-01-01 24:00:00",
                "2021-01-01 23:59:60",
                "2021-01-01 00:00:00.1234567",
            ],
            "bad_form",
        ),
    },
    Kind.FLAG: {"1": True, "0": False, "true": "bad_form", "01": "bad_form"},
    Kind.UUID: {
        "ABCDEF01-0000-0000-0000-00000000000A": "abcdef01-0000-0000-0000-00000000000a",
        "0" * 32: "bad_form",
    },
    Kind.TEXT: {
        "": "",
        "🌿🌿🌿   ": "🌿🌿🌿   ",
        " abc": "too_long",
        "abc\t": "too_long",
    },
}

PAYLOADS = {
    "{}": {},
    ' {"a": null, "A": "null"}\n': {"a": None, "A": "null"},
    '{"a": 1.50, "b":-0, "c" : 1e3, "d": 12345678.905, "e": true}': {
        "a": "1.50",
        "b": "-0",
        "c": "1e3",
        "d": "12345678.905",
        "e": "true",
    },
    r'{"a": "x\": 1.50", "b": "at 10:30\\", "c": 2.0}': {
        "a": 'x": 1.50',
        "b": "at 10:30\\",
        "c": "2.0",
    },
    '{"a": [1,2]}': {"a": "[1,2]"},
    '{"a": {"w":1.5}, "c": 1.0}': {"a": '{"w":1.5}', "c": "1.0"},
    '{"b": [1.50, 12345678.905]}': {"b": "[1.50, 12345678.905]"},
    '{"a": [{"]\\"": "é\\n"},\n[]], "b": "\\": ["}': {
        "a": '[{"]\\"": "é\\n"},\n[]]',
        "b": '": [',
    },
    **dict.fromkeys(
        [
            '{"a": "1"},null] junk',
            '{"a": "1"},{"end": "x"}]',
            '{"a": [1,}',
            '{"a": [1}}',
            '{"a": {b}}',
        ]
    ),
    json.dumps({"a": '\\"' * 20_000, "b": 1}): {"a": '\\"' * 20_000, "b": "1"},
    **dict.fromkeys(
        [
            "",
            "null",
            "5",
            '"a"',
            "[]",
            '[{"a": "1"}]',
            '{"a": "1"',
            "{'a': '1'}",
            '{"a": "1",}',
        ]
    ),
    **dict.fromkeys(
        [
            '{"a": "1"} x',
            '{"a": "1"},{"a": "2"}',
            '{"a": "1"}]',
            '{"a": 01}',
            '{"a": 1.}',
            '{"a": NaN}',
        ]
    ),
}


@pytest.mark.parametrize("kind", VALUE_FORMS)
def test_value_forms(spark, kind):
    texts = create_df(spark, "text string", [(text,) for text in VALUE_FORMS[kind]])
    judged = texts.selectExpr(
        "text", f"{type_violation_sql('text', kind, max_length=3)} AS misfit"
    )
    read = collect_rows(
        judged.selectExpr(
            "*", f"if(misfit IS NULL, {cast_value_sql('text', kind)}, NULL)"
        )
    )
    assert {text: misfit or value for text, misfit, value in read} == VALUE_FORMS[kind]


def test_only_json_objects_are_read_and_numbers_keep_their_text(spark):
    rows = create_df(
        spark,
        IMPORT_ROWS.ddl,
        [
            (seq, parse_ts("2023-01-01"), None, text)
            for seq, text in enumerate(PAYLOADS)
        ],
    )
    assert [
        row.fields for row in parse_payloads(rows).orderBy("seq").collect()
    ] == list(PAYLOADS.values())


def test_a_repeated_name_gives_one_of_its_values(spark):
    payload = '{"characteristic_type": "a", "characteristic_type": "b", "characteristic_name": "c"}'
    row = check_rows(
        create_df(
            spark,
            IMPORT_ROWS.ddl,
            [(1, parse_ts("2023-01-01"), "characteristic_values", payload)],
        )
    ).first()
    assert (row.reason, row.characteristic_type in ("a", "b")) == (None, True)


def test_a_refused_category_takes_its_whole_branch_with_it(spark, tmp_path):
    def category(seq, category_id, parent_id):
        return import_row(
            seq,
            "categories",
            category_id=category_id,
            category_name="Name",
            parent_id=parent_id,
        )

    hanging = [category(number, 1000 + number, 1001 + number) for number in range(100)]
    rooted = [
        category(200 + number, 2000 + number, 2001 + number if number < 99 else 1)
        for number in range(100)
    ]
    cycle = [
        category(400, 3000, 3001),
        category(401, 3001, 3000),
        category(402, 3002, 3000),
    ]
    shop = write_shop(
        tmp_path,
        **SMALL_SHOP,
        import_rows=[*hanging, *rooted, *cycle, category(500, 1000, 1)],
    )
    reasons = Counter(
        row.reason for row in loads.load_categories(spark, shop).collect()
    )
    assert reasons == {"orphan": 100, None: 103, "duplicate": 1}


@pytest.mark.parametrize(
    "load, made, left",
    [
        (loads.load_price_history, 1, 1),
        (loads.load_products, 2, 2),
        (loads.load_orders, 2, 1),
    ],
)
def test_a_load_parses_once_and_keeps_only_what_its_result_reads(
    spark, awkward_shop, monkeypatch, load, made, left
):
    plans, write = {}, DataFrameWriter.parquet

    def note_plan(writer, path):
        plans[path] = physical_plan(writer._df)
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", note_plan)
    assert_same_rows(
        collect_rows(load(spark, awkward_shop)),
        expected_rows(awkward_shop, load.__name__),
    )
    scratch = [
        Path(path.removeprefix("file:")) for path in plans if "_staging" not in path
    ]
    assert sum("from_json" in plan for plan in plans.values()) == 1
    assert (len(scratch), sum(path.exists() for path in scratch)) == (made, left)


class TestFullLoad:
    @pytest.fixture(scope="class")
    @staticmethod
    def loaded(spark, awkward_shop, tmp_path_factory):
        folder = str(tmp_path_factory.mktemp("loaded"))
        loads.load_imports(spark, awkward_shop, folder)
        return folder

    def test_every_row_is_in_its_table_or_in_quarantine(self, loaded, awkward_shop):
        log = read_table_rows(loaded, "import_log")
        added = Counter(target for _, target, outcome in log if outcome == "loaded")
        assert sorted(row[0] for row in log) == sorted(
            {row[0] for row in EDGE_CASE_SHOP["import_rows"]}
        )
        for table in BASE_TABLES:
            assert (
                len(read_table_rows(loaded, table.name))
                == len(EDGE_CASE_SHOP[table.name]) + added[table.name]
            )
        quarantine = read_table_rows(
            loaded, "quarantine", "seq", "target_table", "outcome"
        )
        assert Counter(quarantine) == Counter(row for row in log if row[2] != "loaded")

    def test_no_password_is_written(self, loaded):
        assert all(
            PASSWORD not in str(read_table_rows(loaded, path.stem))
            for path in Path(loaded).glob("*.parquet")
        )

    def test_a_loaded_primary_address_demotes_the_stored_one(
        self, loaded, awkward_shop
    ):
        stored = {
            row[1]: row[0]
            for row in expected_rows(awkward_shop, "single_primary_address")
            if row[-1]
        }
        new = {
            row[3]: row[2]
            for row in expected_rows(awkward_shop, "load_addresses")
            if row[-1]
        }
        assert stored.keys() & new.keys()
        primaries = [
            (row[1], row[0]) for row in read_table_rows(loaded, "addresses") if row[-1]
        ]
        assert sorted(primaries) == sorted((stored | new).items())

    def test_category_lists_agree_with_the_link_table(self, loaded):
        listed = {
            (row[0], entry)
            for row in read_table_rows(loaded, "categories")
            for entry in row[3]
            if entry is not None
        }
        assert sorted(listed) == sorted(
            read_table_rows(loaded, "category_characteristics")
        )

    def test_the_load_adds_no_violation(self, spark, loaded, awkward_shop):
        before = {
            row[:2]: row[2]
            for row in collect_rows(constraint_scorecard(spark, awkward_shop))
        }
        after = {
            row[:2]: row[2] for row in collect_rows(constraint_scorecard(spark, loaded))
        }
        assert all(after[rule] <= count for rule, count in before.items())

    def test_a_rerun_loads_no_row_twice(self, spark, loaded, awkward_shop, out_dir):
        lines = Counter(read_table_rows(loaded, "order_details"))
        assert (
            loads.load_order_lines(spark, [loaded, awkward_shop], out_dir).count() == 0
        )
        assert Counter(read_table_rows(out_dir, "order_details")) == lines
