"""Tables that a job keeps between its steps, in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import work_dir


class Scratch:
    """A new folder for one run. Saved tables cut lineage and outlive lost executors."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.path = work_dir(spark, label)
        self.count = 0

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return it as read from there."""
        self.count += 1
        path = f"{self.path}/{self.count}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def add_file(self, name: str, content: bytes) -> None:
        """Write a small file, and have every executor fetch a copy that ``SparkFiles.get(name)`` finds."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        out = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).create(path)
        out.write(bytearray(content))
        out.close()
        self.spark.sparkContext.addFile(f"{self.path}/{name}")

    def drop(self, *tables: DataFrame) -> None:
        """Delete saved tables of this run that nothing reads any more."""
        for df in tables:
            folders = {file.rsplit("/", 1)[0] for file in df.inputFiles()}
            for folder in folders:
                if self.path.split(":", 1)[-1].lstrip("/") in folder:
                    path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
                    path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
