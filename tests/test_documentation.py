"""Tests that the documentation mentions every CLI command."""

import re
from pathlib import Path

from ticketloom.cli import build_parser

PROJECT_ROOT = Path(__file__).parents[1]


def test_every_command_is_documented():
    commands = re.findall(r"^ {4}([\w-]+)", build_parser().format_help(), re.MULTILINE)
    docs = "".join(
        path.read_text("utf-8")
        for path in (
            PROJECT_ROOT / "README.md",
            PROJECT_ROOT / "docs" / "operations.md",
        )
    )
    assert "enrich" in commands
    assert [
        name
        for name in commands
        if f"`{name}`" not in docs and f"ticketloom {name} " not in docs
    ] == []
