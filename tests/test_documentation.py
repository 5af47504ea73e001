import re
from pathlib import Path

from driftboard.cli import COMMANDS
from driftboard.plans.catalogue import get_all_plans

REPO_ROOT = Path(__file__).parents[1]


def test_docs_list_every_query():
    text = (REPO_ROOT / "docs/queries.md").read_text(encoding="utf-8")
    assert re.findall(r"^- `(\w+)`", text, re.MULTILINE) == list(get_all_plans())


def test_readme_mentions_every_command():
    text = (REPO_ROOT / "README.md").read_text(encoding="utf-8")
    assert [command.name for command in COMMANDS if command.name not in text] == []
