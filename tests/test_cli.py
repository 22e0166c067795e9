"""Test the command-line interface."""

import shutil

import pytest

from ordermart.cli import REPORTS, main
from ordermart.queries import sql
from ordermart.sources import replay
from ordermart.sources.archive import read_lines


def test_help_lists_every_report(capsys):
    with pytest.raises(SystemExit):
        main(["report", "--help"])
    help_text = capsys.readouterr().out
    assert "top_product_last_month" in REPORTS
    assert all(name in help_text for name in REPORTS)
