import os
import subprocess
import sys
from pathlib import Path

from tests.llm.support import collect_ordered_by_id, write_documents


def test_job_runs_when_executors_cannot_import_package(spark, tmp_path):
    # Synthetic license notice.
    dataset_dir = write_documents(tmp_path, ["MIT License", None])
    repo_root = str(Path(__file__).parents[2])
    script = f"import sys; sys.path.append({repo_root!r}); from playmart.llm.__main__ import main; main()"
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [
        sys.executable,
        "-c",
        script,
        "license_labels",
        dataset_dir,
        str(tmp_path / "result"),
    ]
    subprocess.run(
        command, cwd=tmp_path, env=env, check=True, capture_output=True, timeout=300
    )
    assert collect_ordered_by_id(
        spark.read.parquet(str(tmp_path / "result")), "labels"
    ) == ["mit", ""]
