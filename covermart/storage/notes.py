"""Key-value metadata, such as job progress, stored alongside a job's data."""

import json
from collections.abc import Mapping

from pyspark.sql import SparkSession

from covermart.storage.scratch import resolve_hadoop_path


class MetadataStore:
    """Stores one small JSON file per entity in a directory. Readers never see a partial write."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def subjects(self) -> list[str]:
        """List the entities that have a metadata file."""
        fs, pattern = resolve_hadoop_path(self._spark, f"{self._folder}/*.json")
        file_names = [
            status.getPath().getName() for status in fs.globStatus(pattern) or []
        ]
        return [name.removesuffix(".json") for name in file_names]

    def read(self, entity: str) -> dict[str, str]:
        """Return an entity's metadata, or an empty dict if it has none."""
        fs, path = resolve_hadoop_path(self._spark, f"{self._folder}/{entity}.json")
        if not fs.exists(path):
            return {}
        stream = fs.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, entity: str, values: Mapping[str, str]) -> None:
        """Replace an entity's metadata by writing a temporary file and renaming it into place."""
        fs, temp_path = resolve_hadoop_path(
            self._spark, f"{self._folder}/{entity}.draft"
        )
        stream = fs.create(temp_path, True)
        try:
            stream.write(json.dumps(values).encode())
        finally:
            stream.close()
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        rename_options = self._spark.sparkContext._gateway.new_array(
            hadoop.Options.Rename, 1
        )
        rename_options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        file_context.rename(
            temp_path, hadoop.Path(f"{self._folder}/{entity}.json"), rename_options
        )
