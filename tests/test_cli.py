"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from tillbook import cli

JANUARY_ARGS = "--start 2026-01-01 --end 2026-01-31"


def test_job_reads_output_of_previous_job(spark, output, sample_data, tmp_path):
    input_dir = str(sample_data / "sf0.001")
    purged_dir = str(tmp_path / "purged")

    def count_deleted_sale_findings(*table_dirs: str) -> int:
        cli.main(
            ["audit", "--tables", *table_dirs, "--output", output.folder, "--cap", "5"]
        )
        return output.read("findings").filter("kind = 'LIXO_VENDA_ELIMINADA'").count()

    cli.main(["purge-cancelled-sales", "--tables", input_dir, "--output", purged_dir])

    assert count_deleted_sale_findings(input_dir) > 0
    assert count_deleted_sale_findings(purged_dir, input_dir) == 0


def test_date_type_and_limit_options_are_passed_to_job(spark, output, sample_data):
    path_args = ["--tables", str(sample_data / "sf0.001"), "--output", output.folder]
    options = f"{JANUARY_ARGS} --types terminal --limit 1".split()

    cli.main(["rankings", *path_args, *options])

    rankings_df = output.read("rankings/2026-01-01_2026-01-31")
    assert set(rankings_df.select("report_type", "position").collect()) == {
        ("terminal", 1)
    }


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        ("report-backlog --cutoff 2026-01-01 --batch-size 10", "backlog"),
        ("reconcile", "unbalanced_sales resent_payments sale_id_gaps high_water_marks"),
        (f"kpis {JANUARY_ARGS}", "kpis portfolio_kpis"),
        (
            f"analyst-tables {JANUARY_ARGS}",
            "tenders product_hierarchy category_margins commissions abc_classes",
        ),
        ("directory-listings", "users_by_store stores_by_user"),
        ("answer-logins", "login_matches"),
        ("estimates", "distinct_customers ticket_quantiles sync_lag best_sellers"),
        ("profile-customers --today 2026-03-15", "customer_segments frequent_sets"),
        (
            f"merge-customers {JANUARY_ARGS}",
            "duplicate_parties merged_customer_ranking",
        ),
        (
            f"complete-catalogue {JANUARY_ARGS}",
            "suggested_groups estimated_costs corrected_margins",
        ),
        (
            f"combine-owners {JANUARY_ARGS}",
            "owner_groups product_matches owner_ranking",
        ),
        (f"outlook {JANUARY_ARGS}", "unusual_days revenue_forecast cancellation_risk"),
    ],
)
def test_job_writes_expected_tables(spark, output, sample_data, job, tables):
    cli.main(
        [
            *job.split(),
            "--tables",
            str(sample_data / "sf0.001"),
            "--output",
            output.folder,
        ]
    )

    assert {path.name for path in Path(output.folder).iterdir()} == set(tables.split())
    assert all(table in output for table in tables.split())


def test_missing_table_exits_with_one_line_error(spark, output, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["audit", "--tables", str(tmp_path), "--output", output.folder])

    assert capsys.readouterr().err == "tillbook: The table 'stores' was not found\n"


@pytest.mark.parametrize(
    "arguments",
    [
        "load --tables data --output data/",
        "extract --tables data --output out",
        "audit --tables data --output out --cap 0",
        "kpis --tables data --output out --start 2026-01-02 --end 2026-01-01",
        "period-kpis --tables data --output out --today 2026-02-30",
        "rankings --tables data --output out --start 2026-01-01 --end 2026-01-02 --types family",
    ],
)
def test_invalid_arguments_are_rejected_before_job_starts(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments.split())
