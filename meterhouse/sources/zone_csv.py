"""Read and write published zone lookup CSV files, and validate draft versions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    when,
)

from meterhouse.warehouse.tables import DIM_ZONE

# Maps zone dimension columns to their names in the CSV header.
HEADER = {
    "location_id": "LocationID",
    "borough": "Borough",
    "zone": "Zone",
    "service_zone": "service_zone",
}

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A field either contains no quotes, or is quoted with embedded quotes escaped by doubling.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_ID_FIELD_PATTERN = r'("[0-9]{0,9}"|[0-9]{0,9})'
_VALID_LINE_PATTERN = (
    rf"\A{_ID_FIELD_PATTERN},{_FIELD_PATTERN},{_FIELD_PATTERN},{_FIELD_PATTERN}\z"
)


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a lookup CSV into the zone dimension schema. Fails on a bad header or malformed line.

    Only unquoted empty fields are null: `N/A`, `NULL` and quoted empty strings stay as strings.
    """
    schema = ", ".join(
        f"{HEADER[column]} {dtype}" for column, dtype in DIM_ZONE.columns.items()
    )
    df = spark.read.options(**_CSV_OPTIONS).csv(
        path,
        schema,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
        nullValue="\0",
    )
    return df.toDF(*DIM_ZONE.columns)


def write_zone_csv(zones: DataFrame, path: str) -> None:
    """Write zones to a new folder as CSV that round-trips exactly through `read_zone_csv`."""
    zones.select(*HEADER).toDF(*HEADER.values()).write.options(**_CSV_OPTIONS).csv(path)


def read_draft_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lookup files as text lines, numbered within each file, for `validate_zone_drafts`."""
    lines = posexplode(split("value", r"\r?\n")).alias("line_id", "line_text")
    return spark.read.text(path, wholetext=True).select("_metadata.file_name", lines)


def validate_zone_drafts(lines: DataFrame) -> DataFrame:
    """Parse the data lines of draft lookups, flag any issues, and accept or reject each file.

    `lines` has `line_id`, `file_name` and `line_text`. Spark's CSV reader silently repairs stray
    and unclosed quotes, which are typical of a truncated file, so lines are validated against a
    regex instead. A file is rejected if any of its lines has an issue.
    """
    headers = lines.groupBy("file_name").agg(F.min("line_id").alias("line_id"))
    text = col("line_text")
    parsed = (
        lines.join(headers, ["file_name", "line_id"], "left_anti")
        .filter(text != "")
        .select(
            "line_id",
            "file_name",
            text.rlike(_VALID_LINE_PATTERN).alias("sound"),
            *(
                _extract_field(text, i).alias(name)
                for i, name in enumerate(HEADER, start=1)
            ),
        )
        .withColumn("location_id", col("location_id").cast("int"))
    )
    key_counts = parsed.groupBy("file_name", "location_id").agg(
        count("*").alias("uses")
    )
    validated = parsed.join(
        key_counts, ["file_name", "location_id"], "left"
    ).withColumn(
        "issue",
        when(~col("sound"), "malformed")
        .when(isnull("location_id"), "null_key")
        .when(col("uses") > 1, "duplicate_key")
        .when(isnull("borough"), "null_borough"),
    )
    file_status = validated.groupBy("file_name").agg(
        (count("issue") == 0).alias("file_accepted")
    )
    return validated.join(file_status, "file_name").select(
        "line_id", "file_name", *HEADER, "issue", "file_accepted"
    )


def _extract_field(line: Column, group_index: int) -> Column:
    """Extract and unquote a CSV field. Returns null if it is empty or the line is malformed."""
    raw_field = regexp_extract(line, _VALID_LINE_PATTERN, group_index)
    unquoted = replace(regexp_replace(raw_field, r'\A"|"\z', ""), lit('""'), lit('"'))
    return nullif(unquoted, lit(""))
