"""File sinks. Each writes a folder of part files, overwriting any existing output at that path."""

from pyspark.sql import DataFrame

from cityshade.functions.text import BYTE_ORDER_MARK


def write_csv(df: DataFrame, path: str, byte_order_mark: bool = False) -> None:
    """Write UTF-8 CSV with a header, preserving quotes, line breaks and surrounding whitespace in values.

    Spreadsheets need the byte-order mark to display accented characters. Spark has no option for it, so it is
    prepended to the first column name.
    """
    if byte_order_mark:
        df = df.toDF(BYTE_ORDER_MARK + df.columns[0], *df.columns[1:])
    df.write.csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_json(df: DataFrame, path: str) -> None:
    """Write UTF-8 JSON Lines, including null fields."""
    df.write.json(path, mode="overwrite", ignoreNullFields=False)


def write_lines(
    lines_df: DataFrame, path: str, partition_col: str, order_col: str, text_col: str
) -> None:
    """Write `text_col` as UTF-8 lines, sorted by `order_col`, into `<partition_col>=<value>` folders.

    A large partition is split across several tasks and therefore several numbered part files.
    """
    sorted_df = lines_df.repartitionByRange(
        partition_col, order_col
    ).sortWithinPartitions(partition_col, order_col)
    sorted_df.select(partition_col, text_col).write.partitionBy(partition_col).mode(
        "overwrite"
    ).text(path)
