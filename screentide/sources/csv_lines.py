"""CSV files that were delivered as a table of (file_id, line_no, raw_line)."""

from pyspark.sql import DataFrame

from screentide.functions.expressions import named

# CSV readers do not treat a line of only spaces, control characters or a BOM as a header.
IS_HEADER = r"line_no = 1 AND raw_line RLIKE r'[^\x00-\x20\x{FEFF}]'"
IS_DATA = "line_no != 1 AND trim(raw_line) != ''"

LINES_PER_PART = 100_000


def restore_files(
    lines_df: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Reconstruct the CSV files under `folder`, preserving line order.

    Large files are split into parts that each repeat the header, so no task writes more than
    `lines_per_part` lines of a file. A missing or blank header is replaced with a placeholder,
    because a CSV reader would otherwise treat the first data line as the header.
    """
    parts_df = lines_df.selectExpr("*", f"line_no DIV {lines_per_part} AS part")
    headers_df = (
        parts_df.groupBy("file_id", "part")
        .agg(*named(header=f"max(raw_line) FILTER (WHERE {IS_HEADER})"))
        .selectExpr(
            "file_id",
            "bigint(NULL) AS line_no",
            "coalesce(max(header) OVER (PARTITION BY file_id), 'header') AS raw_line",
            "part",
        )
    )
    (
        headers_df.unionByName(parts_df.where("line_no != 1"))
        .repartition("file_id", "part")
        .sortWithinPartitions("file_id", "part", "line_no")
        .select("file_id", "part", "raw_line")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy("file_id", "part")
        .text(folder)
    )
