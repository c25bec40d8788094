import json

import pytest
from tests.support import get_single_data_file
from wardline import cli
from wardline.storage import write_note


def read_reports(output_dir):
    return {
        file.parent: file.read_text() for file in output_dir.glob("reports/**/part-*")
    }


def run_refresh_cli(base_dir, *options):
    (base_dir / "mapping.csv").write_text(
        "a,description\n,\nb,description\n,\nc,description\n"
    )
    path_args = {
        "--extracts": "extracts",
        "--mappings": "mapping.csv",
        "--output": "out",
    }
    cli.main(
        [
            "refresh",
            *options,
            *(f"{flag}={base_dir / name}" for flag, name in path_args.items()),
        ]
    )


def report(base_dir, name):
    return json.loads(get_single_data_file(base_dir / "out/reports" / name).read_text())


def test_columns_missing_from_all_files_are_reported_and_not_validated(spark, tmp_path):
    (tmp_path / "extracts").write_text(
        "age,readmitted\n[60-70),<30\n?,NO\n[100-110),NO\n"
    )
    run_refresh_cli(tmp_path, "--unusable=load")
    quality = report(tmp_path, "quality")
    assert (
        len(quality["absent_columns"]) == 48
        and quality["missing_and_duplicates"]["column_count"] == 2
    )
    assert quality["missing_and_duplicates"]["duplicates_by_encounter_id"] is None
    assert all(name.startswith("age_") for name in quality["logical_checks"])
    assert get_single_data_file(
        tmp_path / "out/reports/summaries/readmission_by_age"
    ).read_text().splitlines() == [
        "age,n_encounters,readmission_rate",
        "[100-110),1,0.0",
        "[60-70),1,1.0",
        ",1,0.0",
    ]
