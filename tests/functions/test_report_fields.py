from datetime import date

from pyspark.sql.functions import col

from tests.builders import evaluate_expression
from wardcast.functions.report_fields import patient_count, region_code, report_day


def assert_parses(parser, valid_cases: dict, invalid_inputs: list) -> None:
    expected = valid_cases | dict.fromkeys([*invalid_inputs, None, "", " "])
    assert (
        dict(
            zip(
                expected,
                evaluate_expression(parser(col("field")), "field string", expected),
            )
        )
        == expected
    )


def test_report_day_parses_date_ignoring_time_and_offset():
    valid_inputs = [
        "2024-02-29",
        " 2024/02/29 ",
        "02/29/2024",
        "2024-02-29T23:59:59-11:00",
        "02/29/2024 any\ntext",
    ]
    invalid_inputs = [
        "2023-02-29",
        "29/02/2024",
        "2024-2-29",
        "2024-02/29",
        "2024-02-29t1",
        "2024-02-29\n",
        "0000-01-01",
    ]
    assert_parses(
        report_day, dict.fromkeys(valid_inputs, date(2024, 2, 29)), invalid_inputs
    )


def test_region_code_pads_to_two_digits_without_truncation():
    valid_cases = {
        "1": "01",
        "10": "10",
        "100": "100",
        " 007 ": "07",
        "0": "00",
        "999999999": "999999999",
    }
    assert_parses(
        region_code,
        valid_cases,
        ["-1", "+1", "1.0", "0000000001", "99999999999", "７", "7\n"],
    )


def test_patient_count_accepts_integers_up_to_nine_digits():
    valid_cases = {"12": 12, " -3 ": -3, "-0": 0, "000000007": 7}
    assert_parses(patient_count, valid_cases, ["1.0", "+1", "1e3", "1000000000", "-"])
