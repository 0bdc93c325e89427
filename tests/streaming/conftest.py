import os

import pytest

from fleetwake.sources.topics import FolderTopic
from fleetwake.streaming.runner import StreamSettings
from tests.support.tables import write_table


class FileTopicSource:
    """A file-backed topic that streams one file per micro-batch, in arrival order."""

    def __init__(self, spark, folder):
        self._spark = spark
        self._folder = folder
        self.topic = FolderTopic(str(folder))
        self.files = []
        folder.mkdir()

    def add(self, *messages):
        file = self._folder / f"{len(self.files)}.parquet"
        staging_file = file.with_name(f".{file.name}")
        write_table(staging_file, "topic_messages", messages)
        os.utime(staging_file, (len(self.files) + 1,) * 2)
        self.files.append(staging_file.rename(file))

    def stream(self):
        return self.topic.stream(self._spark, max_per_batch=1)


@pytest.fixture
def inbox(spark, tmp_path):
    return FileTopicSource(spark, tmp_path / "topic")


@pytest.fixture
def settings(spark, tmp_path):
    return StreamSettings.catch_up(spark, str(tmp_path))
