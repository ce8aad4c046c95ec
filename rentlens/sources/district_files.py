"""One CSV file per district, written by many tasks and put in place whole.

Spreadsheets expect a single file with a byte-order mark and a header.  To write one without
sending a district through one task, every task writes its share of a district as a part.
Then the parts are joined, which copies bytes but handles no rows, and the finished file
takes the place of the earlier one in a single step.  Only parts that Spark has committed
count, so a task that runs twice adds no row.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StructField

from rentlens.session import file_system, work_path

MARK = b"\xef\xbb\xbf"
# Rows of one part.
PART_ROWS = 500_000


def _written(field: StructField) -> Column:
    """A value as the files hold it: empty if missing, quoted only where it must be."""
    value = F.col(field.name)
    if isinstance(field.dataType, DateType):
        return F.coalesce(F.date_format(value, "yyyy-MM-dd"), F.lit(""))
    text = value.cast("string")
    if isinstance(field.dataType, DoubleType):
        # Spreadsheets show 12000000 as it is, but not 1.2E7.
        text = F.when(value == value.try_cast("bigint"), value.try_cast("bigint").cast("string")).otherwise(text)
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike('[",\\r\\n]'), quoted).otherwise(text), F.lit(""))


def export_by_district(df: DataFrame, folder: str, suffix: str, part_rows: int = PART_ROWS) -> DataFrame:
    """Write ``<folder>/<district><suffix>`` for every district of ``df``.

    Columns keep their order, ``district`` is left out.  Returns one row per file:
    ``district, file_name, has_bom, header``, as read back from it.  A district without
    rows gets no file; an earlier file of it stays.
    """
    spark = df.sparkSession
    fields = [f for f in df.schema.fields if f.name != "district"]
    parts = work_path(spark, "export", fresh=True)
    (df.select("district", F.concat_ws(",", *map(_written, fields)).alias("line"))
     .write.partitionBy("district").option("maxRecordsPerFile", part_rows).text(parts))
    files, root = file_system(spark, parts)
    name_of = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
    shares = {name_of(s.getPath().getName().removeprefix("district=")): s.getPath()
              for s in files.listStatus(root) if s.isDirectory()}
    header = MARK + (",".join(f.name for f in fields) + "\n").encode()

    def put(district: str) -> tuple:
        pieces = [s.getPath() for s in files.listStatus(shares[district]) if not s.getPath().getName().startswith(("_", "."))]
        name = f"{district}{suffix}"
        _join(spark, header, pieces, f"{folder.rstrip('/')}/{name}")
        return district, name, *_first_record(spark, f"{folder.rstrip('/')}/{name}", len(header))

    with ThreadPoolExecutor(8) as pool:
        written = list(pool.map(put, sorted(shares)))
    return spark.createDataFrame(written, "district string, file_name string, has_bom boolean, header string")


def _join(spark: SparkSession, header: bytes, pieces: list, target: str) -> None:
    """Write ``header`` and the files ``pieces`` to a new file, and let it replace ``target``."""
    hadoop = spark._jvm.org.apache.hadoop
    files, path = file_system(spark, target)
    draft = hadoop.fs.Path(path.getParent(), f".{path.getName()}.draft")
    settings = spark._jsc.hadoopConfiguration()
    out = files.create(draft)
    try:
        out.write(bytearray(header))
        for piece in pieces:
            part = files.open(piece)
            try:
                hadoop.io.IOUtils.copyBytes(part, out, settings, False)
            finally:
                part.close()
    finally:
        out.close()
    rename = getattr(hadoop.fs, "Options$Rename")
    overwrite = spark._sc._gateway.new_array(rename, 1)
    overwrite[0] = rename.OVERWRITE
    hadoop.fs.FileContext.getFileContext(path.toUri(), settings).rename(
        files.makeQualified(draft), files.makeQualified(path), overwrite)


def _first_record(spark: SparkSession, name: str, length: int) -> tuple[bool, str]:
    files, path = file_system(spark, name)
    stream = files.open(path)
    try:
        start = bytes(stream.readNBytes(length))
    finally:
        stream.close()
    return start.startswith(MARK), start.removeprefix(MARK).split(b"\n")[0].decode()
