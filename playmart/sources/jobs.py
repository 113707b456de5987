"""Named jobs that inspect the raw sources in a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.runtime import new_scratch_path
from playmart.sources.dataset import Dataset
from playmart.sources.files import list_files, restore_files
from playmart.sources.json_records import extract_paths

# JSON paths for the user, the page and the client metadata sent by newer apps.
CLIENT_PATHS = {
    "user_text": "$['userId']",
    "page": "$.page",
    "app_version": "$.client.app.version",
    "net_type": "$.client['net type']",
    "screen_width": "$.client.screen[0]",
    "screen_height": "$.client.screen[1]",
}


def source_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived log files and list those a load would find under the ``log`` prefix, with their sizes."""
    root = new_scratch_path(spark, "delivery")
    restore_files(Dataset(spark, data_dir).log_records(), root)
    return list_files(spark, root, prefix="log")


def json_paths_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract nested client fields from the archived log lines using JSON paths."""
    return extract_paths(Dataset(spark, data_dir).log_records(), CLIENT_PATHS)
