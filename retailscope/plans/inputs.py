"""Shared inputs of the report jobs: raw lines, clean lines, the customer table.

Every job reads the tables of one data folder (``data_dir``) and derives what
it needs with Spark; nothing is precomputed outside the job.

Most reports start from the scored customer table.  Within one Spark
application it is built once per data folder and kept as a reliable
checkpoint (in the shared checkpoint folder, so it survives executor loss);
later reports read that copy.  The copy is keyed by the size and modification
time of every file of the lines table, so new or changed files trigger a
rebuild.  ``reuse=False`` always rebuilds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailscope.operators.cleaning import clean_lines
from retailscope.operators.markets import flag_members, member_ids
from retailscope.operators.rfm import build_customer_table
from retailscope.session import checkpoint
from retailscope.sources.lines import read_retail_lines, table_path

DEFAULT_MARKET = "Germany"
DEFAULT_BASELINE = "United Kingdom"


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_retail_lines(spark, data_dir)


def clean(spark: SparkSession, data_dir: str, dedupe: bool = True) -> DataFrame:
    """Clean lines; ``dedupe=False`` when only copy-insensitive aggregates follow."""
    return clean_lines(raw_lines(spark, data_dir), dedupe=dedupe)


_BUILT: dict[tuple, DataFrame] = {}


def _fingerprint(spark: SparkSession, path: str) -> tuple:
    """(file, size, modification time) of every data file under ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return ()
    it = fs.listFiles(hpath, True)
    out = []
    while it.hasNext():
        st = it.next()
        out.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(sorted(out))


def customers(spark: SparkSession, data_dir: str, reuse: bool = True) -> DataFrame:
    """The scored customer table (copies are collapsed inside the build)."""
    return customers_and_lines(spark, data_dir, reuse)[0]


def customers_and_lines(spark: SparkSession, data_dir: str, reuse: bool = True) -> tuple[DataFrame, DataFrame]:
    lines = clean(spark, data_dir, dedupe=False)
    if not reuse:
        return build_customer_table(lines), lines
    key = (
        spark.sparkContext.applicationId,
        data_dir,
        _fingerprint(spark, table_path(data_dir, "retail_lines")),
    )
    cust = _BUILT.get(key)
    if cust is None:
        cust = checkpoint(build_customer_table(lines))
        _BUILT[key] = cust
    return cust, lines


def flagged_customers(spark: SparkSession, data_dir: str, market: str) -> DataFrame:
    """Customer table with ``in_market`` for one market's members."""
    cust, lines = customers_and_lines(spark, data_dir)
    return flag_members(cust, member_ids(lines, market))
