"""Test the command-line interface and its settings file."""

import gzip
from datetime import date

import pytest

from bateia.cli import main
from bateia.jobs import JOBS
from bateia.quality.gate import STANDARD_RULES, ForeignKeyRule, RowRule, UniqueRule
from bateia.settings import SettingsError, read_settings
from tests.support import collect_sorted_rows, write_extracts, write_files
from tests.workbooks import workbook_bytes

SETTINGS_TOML = """
[rules]
calendar_end = 2027-12-31
date_formats = ["dd.MM.yyyy"]
state_codes = { RS = ["RIO GRANDE DO SUL"] }

[[gate]]
name = "dated"
table = "refined_fact_sales"
condition = "order_date = '2025-01-31'"

[[gate]]
name = "one_line"
table = "refined_fact_sales"
key = "order_id"

[[gate]]
name = "shipped"
table = "refined_fact_sales"
key = "order_id"
parent = "refined_fact_logistics"
parent_key = "order_id"
"""


@pytest.fixture
def settings_file(tmp_path):
    return (
        lambda text: f"{write_files(tmp_path, {'settings.toml': text})}/settings.toml"
    )


def test_settings_override_only_specified_defaults(settings_file):
    settings = read_settings(settings_file(SETTINGS_TOML))
    assert (settings.rules.calendar_end, settings.rules.sla_days) == (
        date(2027, 12, 31),
        3,
    )
    assert settings.rules.state_names == {"RIO GRANDE DO SUL": ("RS",)}
    assert [type(rule) for rule in settings.gate] == [
        RowRule,
        UniqueRule,
        ForeignKeyRule,
    ]
    assert read_settings(settings_file("")).gate == STANDARD_RULES


@pytest.mark.parametrize(
    "text",
    ["[rules]\nsla = 5", "[rule]\nsla_days = 5", '[[gate]]\nname = "a"\ntable = "t"'],
)
def test_invalid_settings_are_rejected(settings_file, text):
    with pytest.raises(SettingsError):
        read_settings(settings_file(text))


def test_job_uses_business_and_quality_gate_rules_from_settings(
    spark, tmp_path, settings_file
):
    order = {"order_id": "O1", "order_date": "31.01.2025"}
    extracts = write_extracts(
        tmp_path / "extracts", erp_order_items=[order], erp_order_headers=[order]
    )
    output = str(tmp_path / "report")
    main(
        [
            "run",
            "dq_contract_gate",
            "--extracts",
            extracts,
            "--settings",
            settings_file(SETTINGS_TOML),
            "--output",
            output,
        ]
    )
    failure_counts = dict(
        collect_sorted_rows(spark.read.parquet(output), "rule_name", "failed_rows")
    )
    assert failure_counts == {"dated": 0, "one_line": 0, "shipped": 1}


def test_jobs_command_lists_all_jobs_and_shows_details(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(JOBS)
    assert all(description.endswith(".") for description in descriptions.values())
    main(["jobs", "incremental_fct_sales"])
    assert "--set cutoffs=2025-11-01,2025-12-01" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments, message",
    [
        (["order_summary"], "needs --extracts or --warehouse"),
        (["stream_fact_sales", "--warehouse", "w"], "needs --extracts to"),
    ],
)
def test_missing_arguments_fail_fast_with_error_message(arguments, message):
    with pytest.raises(SystemExit, match=message):
        main(["run", *arguments])


def test_missing_table_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="deliveries has not been built"):
        main(["run", "dedupe_deliveries", "--warehouse", str(tmp_path)])


def test_check_command_reports_landing_zone_issues_before_ingestion(spark, tmp_path):
    order_headers_csv = "order_id;order_date;customer_code;vendor\nO1;;;\n"
    contents = {
        "erp_order_headers/a.csv": order_headers_csv,
        "erp_order_headers/b.csv.gz": gzip.compress(order_headers_csv.encode()),
        "sales_channels/c.xlsx": workbook_bytes([("Nome_Canal",), ("Loja",)]),
        "invoices/d.csv": "number\n",
    }
    main(
        [
            "check",
            write_files(tmp_path / "landing", contents),
            "--output",
            str(tmp_path / "findings"),
        ]
    )
    findings_df = spark.read.parquet(str(tmp_path / "findings"))
    assert collect_sorted_rows(
        findings_df.filter("file_name RLIKE '/[b-d]|sellers'")
    ) == [
        ("erp_order_headers/b.csv.gz", "copy of", "erp_order_headers/a.csv"),
        ("erp_order_headers/b.csv.gz", "extra column", "vendor"),
        ("erp_order_headers/b.csv.gz", "missing column", "seller_id"),
        ("invoices/d.csv", "unknown feed", None),
        ("sales_channels/c.xlsx", "missing column", "id_canal"),
        ("sellers", "no files", None),
    ]
