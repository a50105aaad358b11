from itertools import product

from pyspark.sql.functions import col, transform

from tests.builders import evaluate_expression
from tests.plain import csv_rows
from wardcast.functions import csv_text


def parse_csv_rows(texts: list[str]) -> list:
    return evaluate_expression(
        transform(csv_text.lines(col("text")), csv_text.fields), "text string", texts
    )


def test_parses_quoted_fields_with_commas_quotes_and_line_breaks():
    text = 'a,"b,1","say ""hi""",\r\n\n"two\r\nlines",back\\,""\n'
    assert parse_csv_rows([text]) == [
        [["a", "b,1", 'say "hi"', ""], ["two\r\nlines", "back\\", ""]]
    ]


def test_matches_reference_parser_on_all_short_inputs():
    texts = [
        "".join(chars)
        for length in range(7)
        for chars in product('a,"\r\n', repeat=length)
    ]
    assert parse_csv_rows(texts) == [csv_rows(text) for text in texts]


def test_parses_long_texts_and_fields_without_truncation():
    many_lines = 'x,"y"\n' * 200_000
    long_field = '"' + 'z""' * 500_000 + '"'
    parsed_lines, parsed_field, parsed_unclosed_quote = parse_csv_rows(
        [many_lines, long_field, many_lines + '"']
    )
    assert parsed_lines == [["x", "y"]] * 200_000
    assert parsed_field == [['z"' * 500_000]]
    assert parsed_unclosed_quote is None


def test_strips_only_leading_bom():
    stripped_text = csv_text.strip_bom(col("text"))
    assert evaluate_expression(
        stripped_text, "text string", ["\ufeffa", "\ufeff\ufeffa", "a\ufeff"]
    ) == ["a", "\ufeffa", "a\ufeff"]
