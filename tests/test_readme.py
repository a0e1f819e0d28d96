import re
from pathlib import Path

from tablecontext.cli import jobs

README = Path(__file__).parents[1].joinpath("README.md").read_text()


def test_readme_examples_run(spark, capsys):
    exec(
        "\n".join(re.findall(r"```python\n(.*?)```", README, re.DOTALL)),
        {"spark": spark},
    )
    stdout = capsys.readouterr().out
    assert "|1000|" in stdout and '{"forecast":' in stdout


def test_readme_lists_all_jobs():
    assert re.findall(r"^- `(\w+)`: ", README, re.MULTILINE) == list(jobs())
