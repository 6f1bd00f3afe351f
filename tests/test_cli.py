import pytest

from tests.support.compare import query
from tillstar.cli import main
from tillstar.jobs import JOBS


def test_lists_all_jobs(capsys):
    main(["jobs"])
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in JOBS)


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["--set", "colour=1"], "has no option colour"),
        (["--set", "cutoff=soon"], "cannot read cutoff=soon"),
        (["--save-as", "scores"], "needs --warehouse"),
    ],
)
def test_invalid_options_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(["run", "repurchase_model", "--source", "unused", *arguments])
    assert complaint in capsys.readouterr().err
