import pytest

from almoner.catalog import entry_points
from almoner.cli import main


def test_list_describes_every_entry_point(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(entry_points())
    assert all(line.endswith(".") for line in lines)


def test_run_writes_job_output_and_saves_result(spark, small_dir, tmp_path):
    main(
        [
            "run",
            "load_budgets",
            "--data",
            small_dir,
            "--out",
            str(tmp_path),
            "--save",
            f"{tmp_path}/r",
            "--format",
            "csv",
        ]
    )
    assert (tmp_path / "core" / "dim_budget" / "_SUCCESS").exists()
    assert (
        next((tmp_path / "r").glob("*.csv"))
        .read_text(encoding="utf-8")
        .startswith("budget_id,fiscal_year,")
    )


def test_run_passes_options_to_query(spark, small_dir, tmp_path):
    main(
        [
            "run",
            "register_page",
            "--data",
            small_dir,
            "--set",
            "offset=7",
            "--set",
            "size=2",
            "--save",
            f"{tmp_path}/r",
        ]
    )
    assert sorted(
        row.place for row in spark.read.parquet(f"{tmp_path}/r").collect()
    ) == [8, 9]


def test_sql_can_query_views_and_tables(spark, small_dir, capsys):
    count_query = "SELECT count(*) FROM fact_beneficiaries"
    statement = f"SELECT sum(beneficiary_count) = ({count_query}) AS ties FROM v_status_breakdown"
    main(["sql", "--data", small_dir, statement])
    assert "|true|" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["load_budgets"], "needs --out"),
        (["first_records", "--out", "x"], "stores nothing"),
        (["first_records", "--every", "1 minute"], "not a stream"),
        (["first_records", "--set", "size=3"], "are: none"),
        (["register_page", "--set", "size=few"], "are: offset (int), size (int)"),
    ],
)
def test_run_rejects_invalid_options(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(["run", "--data", "x", *arguments])
    assert complaint in capsys.readouterr().err
