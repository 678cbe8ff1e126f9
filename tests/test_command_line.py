"""Tests for command-line parsing of job directories and options."""

import pytest

from modelyard import __main__ as command_line


@pytest.mark.parametrize("job", command_line.JOBS)
def test_every_job_requires_input_and_output_dirs(job, capsys):
    with pytest.raises(SystemExit):
        command_line.build_parser().parse_args([job])
    assert "required: --input-dir, --output-dir" in capsys.readouterr().err
