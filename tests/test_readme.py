import re
from pathlib import Path

from panewright.plans.catalog import JOBS

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_every_job_is_listed():
    assert [name for name in JOBS if f"`{name}`" not in README] == []


def test_python_examples_run(spark, odd_dir, tmp_path):
    examples = "\n".join(re.findall(r"```python\n(.*?)```", README, re.DOTALL))
    examples = examples.replace('"data"', f'"{odd_dir}"').replace(
        '"out/', f'"{tmp_path}/'
    )
    exec(examples, {"spark": spark})
    assert sorted(path.name for path in tmp_path.iterdir()) == ["panes", "pieces"]
