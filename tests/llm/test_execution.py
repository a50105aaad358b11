from pathlib import Path

import pytest

from tests.builders import fail_first_attempt
from tests.checking import to_sorted_rows
from tests.llm.corpus import documents, make_edge_case_rows, table
from wardcast.llm.execution import look_up
from wardcast.llm.line_dedup import dedup_lines
from wardcast.llm.substring_dedup import remove_repeated_windows
from wardcast.operators.skew import BROADCAST_ROWS_CONF


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("uses", ["uses", None])
def test_lookup_above_broadcast_threshold_matches_join(spark, setting, how, uses):
    setting(BROADCAST_ROWS_CONF, 20)
    skewed_df = table(
        spark, [(key,) for key in [*range(50), *[7] * 40, *[99] * 30, None]], "key long"
    )
    lookup_df = table(
        spark,
        [(key, 41 if key == 7 else 1) for key in range(30)],
        "key long, uses long",
    )
    assert to_sorted_rows(
        look_up(skewed_df, lookup_df, ["key"], uses, how)
    ) == to_sorted_rows(skewed_df.join(lookup_df, "key", how))


@pytest.mark.parametrize(
    ("operator", "n_lasting"), [(dedup_lines, 1), (remove_repeated_windows, 2)]
)
def test_task_retries_do_not_change_results_or_leak_checkpoints(
    spark, operator, n_lasting
):
    docs_df = documents(spark, make_edge_case_rows())
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    expected = to_sorted_rows(operator(docs_df))
    existing_paths = set(checkpoint_dir.iterdir())
    assert to_sorted_rows(operator(fail_first_attempt(docs_df))) == expected
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == n_lasting
