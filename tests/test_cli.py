from datetime import date

import pytest

from coverlens import cli
from coverlens.forecast.ensembles import ForestSetting
from coverlens.plans.catalogue import JOBS
from coverlens.sources.storage import read_table
from tests.support import rows


def parse_command_line(line):
    return cli.build_parser().parse_args(line.split())


@pytest.mark.parametrize("name", JOBS)
def test_every_job_has_a_help_page(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        parse_command_line(f"{name} --help")
    assert "folder" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("line", "option", "value"),
    [
        ("policy_master in --as-of 2020-01-31", "as_of", date(2020, 1, 31)),
        (
            "premium_extract in --product-groups 100,105",
            "product_groups",
            ("100", "105"),
        ),
        ("clean_contracts in --impute false", "impute", False),
        ("premium_forecast_linear in --intercept none", "intercept", None),
        ("status_drilldown in --position -1", "position", -1),
        (
            'sales_class_knn in --neighbours {"manhattan":4}',
            "neighbours",
            {"manhattan": 4},
        ),
        (
            'premium_forecast_forest in --grid [{"trees":7}]',
            "grid",
            (ForestSetting(trees=7),),
        ),
    ],
)
def test_options_are_converted_to_parameter_types(line, option, value):
    assert getattr(parse_command_line(line), option) == value


def test_invalid_value_error_includes_option_name(capsys):
    with pytest.raises(SystemExit, match="2"):
        parse_command_line("clean_contracts in --impute perhaps")
    assert "--impute" in capsys.readouterr().err.splitlines()[-1]


def test_run_passes_options_to_job_and_saves_result(spark, small, folder):
    args = parse_command_line(
        f"premium_forecast_seasonal {small} --zone DE --horizon 2 --save {folder.path}"
    )
    cli.run(spark, args)
    forecast_df = read_table(folder).filter("phase = 'future'")
    assert set(rows(forecast_df, "zone_united", "premium_month")) == {
        ("DE", date(2023, 1, 1)),
        ("DE", date(2023, 2, 1)),
    }
