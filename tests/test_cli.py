"""Command-line arguments of the jobs (parsing only; the jobs themselves are tested elsewhere)."""

from __future__ import annotations

import pytest

from portada.cli import _parser


def test_backfill_takes_one_raw_source():
    args = _parser().parse_args(["backfill", "--raw-folder", "store", "--rules", "r",
                                 "--table", "t"])
    assert (args.job, args.raw, args.raw_folder, args.report) == ("backfill", None, "store", None)
    with pytest.raises(SystemExit):
        _parser().parse_args(["backfill", "--raw", "a", "--raw-folder", "b", "--rules", "r",
                              "--table", "t"])


def test_stream_defaults_to_catching_up_once():
    args = _parser().parse_args(["stream", "--source", "in", "--rules", "r", "--out", "o"])
    assert args.continuous is False and args.max_files is None
    args = _parser().parse_args(["stream", "--source", "in", "--rules", "r", "--out", "o",
                                 "--max-files", "50", "--continuous"])
    assert args.continuous and args.max_files == 50
