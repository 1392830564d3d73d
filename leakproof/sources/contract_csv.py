"""Read a CSV export under a fixed, closed header.

The export must start with a header whose names equal the declared columns
exactly, in case and order, and every line must hold exactly that many
fields.  Values stay text as in the file: white space and case are kept, an
unquoted empty field is null and a quoted empty field (``""``) is the empty
string.  Any violation fails the read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from leakproof.workspace import materialize

# Marks a null on read.  It cannot occur in a file, so only an unquoted empty
# field (which the CSV parser reports as the null value) reads as null.
_NULL_MARK = "\u0000null\u0000"


def csv_write_options() -> dict[str, str]:
    """Options that write a table so that :func:`read_contract_csv` gives it back."""
    return {
        "header": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "encoding": "UTF-8",
        "escape": '"',
    }


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as UTF-8 CSV with a header; never over an existing path."""
    df.write.mode("errorifexists").options(**csv_write_options()).csv(path)


def read_contract_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """All rows of the CSV at ``path`` as text columns named ``columns``.

    Raises if a header is absent or differs from ``columns`` in any name, case
    or order, or if any line is ragged.  The scan reads every column of every
    line before returning (column pruning would otherwise hide ragged lines),
    and the checked rows are checkpointed so later use does not re-read.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    reader = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .option("multiLine", "true")
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", _NULL_MARK)
        .option("emptyValue", "")
    )
    key = "spark.sql.caseSensitive"
    before = spark.conf.get(key)
    # The header check compares names case-sensitively only under this
    # setting, which is read when the scan is planned.
    spark.conf.set(key, "true")
    try:
        return materialize(reader.csv(path))
    finally:
        spark.conf.set(key, before)
