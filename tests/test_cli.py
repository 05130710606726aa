"""End-to-end tests of the warehouse lifecycle through the CLI."""

from pathlib import Path

from loanmill.cli import main
from loanmill.plans.warehouse import Warehouse
from loanmill.quality.checks import DataTestError
from tests.support import make_loan, write_csv


def test_pipeline_from_landing_files_to_exports(spark, tmp_path, capsys):
    def run_cli(command: str, day: int, *options) -> str:
        common_args = [
            "--warehouse",
            tmp_path / "warehouse",
            "--run-time",
            f"2021-06-{day}T06:00",
        ]
        assert main([command, *map(str, common_args), *map(str, options)]) == 0
        return capsys.readouterr().out

    landing_dir = tmp_path / "landing"
    write_csv(landing_dir / "a.csv", make_loan(1), make_loan(2, addr_state="NY"))
    assert "fct_loans" in run_cli("refresh", 28, "--landing", landing_dir)

    write_csv(landing_dir / "b.csv", make_loan(1, loan_status="Default"))
    run_cli("load", 29, "--landing", landing_dir)
    run_cli("merge", 29)
    run_cli("test", 29)
    assert "dim_date" in run_cli("superseded", 29)
    assert "Mature Era" in run_cli("dashboard", 29, "--terms", 36)
    assert "status\tDefault\t1\t10000\t100.0" in run_cli(
        "kpis", 29, "--vintage-years", 2017
    )
    assert "portfolio\tAll\t0" in run_cli("kpis", 29, "--grades", "G")

    (export_path,) = run_cli(
        "export", 29, "--to", tmp_path / "exports", "--regions", "West"
    ).split()
    assert Path(export_path).read_text().splitlines()[1:] == [
        "Default,Loss,1,0.0,13.0,702,0.0,0.0"
    ]

    Warehouse(spark, tmp_path / "warehouse").models().register_views()
    assert spark.sql("SELECT sum(net_loss_amount) FROM fct_loans").first()[0] == 3000


def test_failed_data_test_writes_all_violations_and_exits_with_1(
    spark, tmp_path, capsys, monkeypatch
):
    def raise_data_test_error(*_):
        raise DataTestError({"unique on fct_loans.loan_id": spark.range(300)})

    monkeypatch.setattr("loanmill.cli.build", raise_data_test_error)
    assert main(["build", "--warehouse", str(tmp_path)]) == 1
    test_name, path = capsys.readouterr().out.splitlines()[0].split(": ")
    assert (test_name, spark.read.parquet(path).count()) == (
        "unique on fct_loans.loan_id",
        300,
    )
