import pytest

from martwright.catalog import QUERIES
from martwright.cli import main
from tests.datasets import SMALL_EXPORT
from tests.support import write_text_files


def test_load_check_query_and_merge(spark, tmp_path, capsys):
    export_dir = write_text_files(tmp_path / "export", SMALL_EXPORT)
    mart_dir = str(tmp_path / "mart")

    def run_cli(*args):
        main(args)
        return capsys.readouterr().out

    assert "order_detail" in run_cli("load", export_dir, mart_dir, "--strict")
    assert "All constraints hold" in run_cli("check", mart_dir)
    sql = "SELECT city FROM customer WHERE first_name = :name"
    assert "Porto" in run_cli("sql", mart_dir, sql, "--param", "name=Ana")
    assert "South" in run_cli("sql", mart_dir, run_cli("report-sql", "sales_by_region"))
    assert "Norway" in run_cli(
        "load-table", "country", export_dir, mart_dir, "--strict"
    )
    assert "inserted" in run_cli("merge", export_dir, mart_dir)
    assert "Portugal" in run_cli("run", "sales_by_country", mart_dir)
    tables_output = run_cli("tables", mart_dir)
    assert "table=customer." in tables_output
    assert "2020-02-29" in run_cli("run", "renumber_mart_keys", mart_dir)
    assert run_cli("tables", mart_dir) == tables_output


def test_run_accepts_typed_parameters_and_saves_result(spark, sample, tmp_path):
    result_path = str(tmp_path / "result")
    main(
        [
            "run",
            "overdue_customers",
            sample,
            "--param",
            "as_of=2023-06-30",
            "--save",
            result_path,
        ]
    )
    assert (
        str(spark.read.parquet(result_path).agg({"last_order_date": "max"}).first()[0])
        < "2023-06-30"
    )


def test_list_prints_every_query_with_its_docstring(capsys):
    main(["list"])
    stdout = capsys.readouterr().out
    assert all(
        name in stdout and query.__doc__ in stdout for name, query in QUERIES.items()
    )


def test_invalid_input_exits_with_error_message(spark, awkward):
    for args, message in [
        (["run", "nothing", awkward], "no query named nothing"),
        (
            ["run", "overdue_customers", awkward, "--param", "as_of=soon"],
            "takes no as_of=soon",
        ),
        (["sql", awkward, "SELEC"], "PARSE_SYNTAX_ERROR"),
        (["check", awkward], "foreign_key"),
    ]:
        with pytest.raises(SystemExit, match=message):
            main(args)
