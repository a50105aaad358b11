import re
from pathlib import Path

from wardcast.catalog import discover_dataset_jobs

ROOT = Path(__file__).resolve().parents[1]


def test_job_docs_match_docstrings():
    documented_jobs = re.findall(
        r"^\| `(\w+)` \| .* \| (.*) \|$",
        (ROOT / "docs" / "jobs.md").read_text(),
        re.MULTILINE,
    )
    assert dict(documented_jobs) == {
        name: job.__doc__ for name, job in discover_dataset_jobs().items()
    }
