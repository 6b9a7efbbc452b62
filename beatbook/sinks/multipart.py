"""Concatenate files with a multipart upload, one part per task.

Python workers cannot access Hadoop file systems or their credentials and encryption settings, so
the task is a small Java class compiled with Janino, which ships with Spark.
"""

import math
import tempfile
from contextlib import closing
from functools import lru_cache
from itertools import accumulate
from pathlib import Path
from zipfile import ZipFile

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession

from beatbook import storage

# S3 allows at most 10,000 parts, and all but the last must be at least 5 MB.
_PART_BYTES, _MAX_PARTS = 16 * 2**20, 10_000
_UPLOAD_TASK_SOURCE = Path(__file__).with_name("PartUpload.java")


@lru_cache(maxsize=4)
def _compile_and_load_class(context: SparkContext, source: Path) -> JavaObject:
    """Compile a Java file, distribute it to the executors as a JAR and return the loaded class."""
    compiler = context._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(source.read_text(encoding="utf-8"))
    jar_path = Path(
        tempfile.mkdtemp(dir=context._temp_dir),
        f"{storage.generate_unique_name(source.stem)}.jar",
    )
    with ZipFile(jar_path, "x") as archive:
        for class_name, bytecode in compiler.getBytecodes().items():
            archive.writestr(f"{class_name.replace('.', '/')}.class", bytecode)
    context._jsc.addJar(str(jar_path))
    return compiler.getClassLoader().loadClass(f"beatbook.{source.stem}")


def concat_by_multipart_upload(
    spark: SparkSession, sizes: dict[str, int], file: str
) -> None:
    """Concatenate the files in `sizes`, in order, into `file`. Abort the upload on failure."""
    context, jvm = spark.sparkContext, spark._jvm
    offsets = [0, *accumulate(sizes.values())]
    part_bytes = max(_PART_BYTES, math.ceil(offsets[-1] / _MAX_PARTS))
    part_numbers = list(range(1, math.ceil(offsets[-1] / part_bytes) + 1))
    (constructor,) = _compile_and_load_class(
        context, _UPLOAD_TASK_SOURCE
    ).getConstructors()
    hadoop_conf = jvm.org.apache.spark.util.SerializableConfiguration(
        spark._jsc.hadoopConfiguration()
    )
    fs, path = storage._resolve(spark, file)
    with closing(fs.createMultipartUploader(path.getParent()).build()) as uploader:
        upload_handle = uploader.startUpload(path).get()
        try:
            task_args = [
                hadoop_conf,
                upload_handle,
                path,
                list(sizes),
                offsets,
                part_bytes,
            ]
            task = constructor.newInstance(jvm.java.util.ArrayList(task_args).toArray())
            part_handles = (
                spark._jsc.parallelize(part_numbers, len(part_numbers))
                .map(task)
                .collect()
            )
            uploader.complete(
                upload_handle, path, dict(zip(part_numbers, part_handles))
            ).get()
        except BaseException:
            uploader.abort(upload_handle, path).get()
            raise
